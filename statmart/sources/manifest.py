"""A small JSON manifest that describes a store's contents and is updated atomically."""

import json
import uuid
from bisect import bisect_left
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

from statmart.sources.folders import exists, resolve_hadoop_path


@dataclass(frozen=True)
class Manifest:
    """A JSON document versioned as sequentially numbered files. Earlier versions must never be deleted.

    The latest version is found by exponential search, which avoids a directory listing. Each version is written
    to a temporary file and renamed once complete. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        """Return the latest version's content, or an empty dict if none has been written."""
        if not (latest_version := self._newest()):
            return {}
        file_system, path = resolve_hadoop_path(self.spark, self._file(latest_version))
        with closing(file_system.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def write(self, content: dict) -> None:
        """Commit ``content`` as the next version."""
        file_system, temp_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/draft-{uuid.uuid4().hex}"
        )
        with closing(file_system.create(temp_path)) as stream:
            stream.write(json.dumps(content).encode())
        target_path = self._file(self._newest() + 1)
        if not file_system.rename(
            temp_path, resolve_hadoop_path(self.spark, target_path)[1]
        ):
            raise RuntimeError(
                f"Could not write {target_path}; is another job writing here?"
            )

    def _newest(self) -> int:
        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:010d}.json"
