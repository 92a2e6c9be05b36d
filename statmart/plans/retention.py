"""Retention job: permanently discard expired backups and restore retained versions.

A value's last update time can depend on any earlier delivery, so expired deliveries are first compacted
into a yearly rollup as of the latest of them. Merges and restores use that rollup as their baseline.
"""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.errors import InputError
from statmart.functions.times import to_epoch_micros, utc_or_now
from statmart.operators.deliveries import merge_deliveries, rollup_history
from statmart.plans.snapshots import (
    update_revised_rollup,
    compacted_rollup,
    current_snapshot,
    first_uncompacted,
)
from statmart.scratch import temporary_stages
from statmart.sources.archive import RETENTION
from statmart.sources.lake import Lake


class RestoredVersion(NamedTuple):
    """A version's ``rows`` as delivered, and its ``rollup`` as returned by `Retention.rollups`."""

    rows: DataFrame
    rollup: DataFrame


class Retention:
    """Manages a lake's delivery backups using only stored data; the landed files are not required.

    A backup expires if it was replaced more than ``keep`` before ``now`` (default: the latest delivery time).
    """

    def __init__(
        self, lake: Lake, now: datetime | None = None, keep: timedelta = RETENTION
    ):
        self._lake = lake
        self._dataset = current_snapshot(lake)
        self._compacted = compacted_rollup(lake)
        self._age = (now, keep)

    def expire(self) -> list[str]:
        """Discard expired backups and return all delivery folders that are no longer referenced.

        No files are deleted. Each step completes before the next starts, so an interrupted call is safe to
        retry. This is a no-op if there is nothing to discard.
        """
        history = self._dataset.history
        start = first_uncompacted(self._lake)
        if expired_ids := self._dataset.expired_names(*self._age):
            update_revised_rollup(self._lake, history)
            if start is None or start <= expired_ids[-1]:
                with temporary_stages(self._lake.spark):
                    merged = merge_deliveries(
                        self._compacted.read(), history.read(start, expired_ids[-1] + 1)
                    )
                    self._compacted.replace(merged, mark=expired_ids[-1])
            history.discard(through=self._compacted.mark())
        return history.table.superseded()

    def rollups(self) -> DataFrame:
        """Return the yearly rollup of every retained version, with its ``fetched_at`` and ``version_ts``.

        ``last_updated`` is the time of the delivery that last changed the value, even if it was discarded.
        """
        return self._rollups_of(self._kept())

    def restore(self, fetched_at: datetime) -> RestoredVersion:
        """Return a retained or current version without writing. Raise `InputError` if expired or unknown."""
        if (delivery_id := to_epoch_micros(fetched_at)) not in self._kept():
            raise InputError(
                f"The delivery of {utc_or_now(fetched_at).isoformat()} has expired or never landed"
            )
        return RestoredVersion(
            self._dataset.history.read(delivery_id, delivery_id + 1),
            self._rollups_of([delivery_id]),
        )

    def _kept(self) -> list[int]:
        start = first_uncompacted(self._lake)
        return [
            ts
            for ts in self._dataset.kept_names(*self._age)
            if start is None or ts >= start
        ]

    def _rollups_of(self, delivery_ids: list[int]) -> DataFrame:
        history = self._dataset.history
        start = first_uncompacted(self._lake)
        deliveries = history.read(start, max(delivery_ids, default=0) + 1)
        versions = rollup_history(
            deliveries, history.sequence(start), self._compacted.read()
        )
        return versions.filter(F.unix_micros("fetched_at").isin(delivery_ids)).select(
            "fetched_at",
            "country_name",
            "year",
            "version_ts",
            "total_arrivals",
            "last_updated",
        )
