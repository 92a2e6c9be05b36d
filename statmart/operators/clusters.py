"""K-means clustering of countries by their distribution of visa types.

MLlib's k-means samples its initial centroids per partition, so its result depends on the file layout. This
implementation initialises the clusters from each country's dominant visa type instead. That is deterministic,
and each iteration can only improve on the initial assignment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import VISA_AXES
from statmart.functions.sql_text import comma_separated
from statmart.operators.visas import visa_values
from statmart.scratch import stage

# Fixed-point scale factor. Shares are summed as integers so that centroids don't depend on row order.
_RESOLUTION = 10**15
# A country counts as reassigned only if its squared distance improves by more than this margin.
_MARGIN = 1e-12

# The centroid of each non-empty cluster, keyed by the index of the axis it was initialised from.
Centres = Mapping[int, Sequence[float]]


def cluster_visa_profiles(
    visa_feed: DataFrame, axes: Sequence[str] = VISA_AXES, tolerance: float = 0.01
) -> DataFrame:
    """Return each country's ``total``, ``cluster`` (at most one per axis) and ``distance`` to its centroid.

    Converges once the fraction of countries closer to another centroid is at most ``tolerance``.
    Each iteration runs one aggregation that returns a row per cluster.
    """
    num_axes = len(axes)
    assigned = profiles = stage(_build_profiles(visa_feed, axes), "visa-profiles")
    centroids, _ = _compute_centroids(
        assigned.selectExpr("*", "false AS has_moved"), num_axes
    )
    while centroids:
        reassigned = _assign_clusters(assigned, centroids, num_axes)
        new_centroids, reassigned_fraction = _compute_centroids(reassigned, num_axes)
        if reassigned_fraction <= tolerance:
            break
        # Restart from the staged profiles so the query plan doesn't grow with each iteration.
        assigned, centroids = (
            _assign_clusters(profiles, centroids, num_axes),
            new_centroids,
        )

    # Renumber the clusters consecutively, skipping empty ones.
    cluster_ids = comma_separated(
        sum(other < slot for other in centroids) for slot in range(num_axes)
    )
    return _with_distances(assigned, centroids, num_axes).selectExpr(
        "country",
        "total",
        f"array({cluster_ids})[slot] AS cluster",
        "sqrt(distances[slot]) AS distance",
    )


def _build_profiles(visa_feed: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Compute the ``total``, visa ``shares`` and dominant axis (``slot``) of each country with arrivals."""
    return (
        visa_values(visa_feed, axes)
        .selectExpr(
            "country", "transform(values, people -> greatest(people, 0)) AS values"
        )
        .selectExpr(
            "*", "aggregate(values, 0L, (total, people) -> total + people) AS total"
        )
        .filter("total > 0")
        .selectExpr(
            "country",
            "total",
            "int(array_position(values, array_max(values))) - 1 AS slot",
            "transform(values, people -> people / total) AS shares",
        )
    )


def _assign_clusters(
    assigned: DataFrame, centroids: Centres, num_axes: int
) -> DataFrame:
    """Assign each profile to the ``slot`` of its nearest centroid, and flag reassignments in ``has_moved``."""
    return _with_distances(assigned, centroids, num_axes).withColumns(
        {
            "slot": F.expr("int(array_position(distances, array_min(distances))) - 1"),
            "has_moved": F.expr(f"distances[slot] > array_min(distances) + {_MARGIN}"),
        }
    )


def _compute_centroids(assigned: DataFrame, num_axes: int) -> tuple[Centres, float]:
    """Return the centroid of each cluster and the fraction of profiles that were reassigned."""
    sums = (
        f"sum(CAST(bigint(shares[{axis}] * {_RESOLUTION}) AS decimal(18)))"
        for axis in range(num_axes)
    )
    measures = [
        "count(*) AS size",
        f"array({comma_separated(sums)}) AS sums",
        "count_if(has_moved) AS moved",
    ]
    clusters = assigned.groupBy("slot").agg(*map(F.expr, measures)).collect()
    centroids = {
        row.slot: [int(total) / (row.size * _RESOLUTION) for total in row.sums]
        for row in clusters
    }
    return centroids, sum(row.moved for row in clusters) / max(
        sum(row.size for row in clusters), 1
    )


def _with_distances(
    profiles: DataFrame, centroids: Centres, num_axes: int
) -> DataFrame:
    """Add the squared Euclidean ``distances`` to each centroid, with null for empty clusters."""

    def build_distance_expr(slot: int) -> str:
        terms = (
            f"pow(shares[{axis}] - {share!r}D, 2)"
            for axis, share in enumerate(centroids.get(slot, ()))
        )
        return " + ".join(terms) or "double(NULL)"

    return profiles.withColumn(
        "distances",
        F.expr(f"array({comma_separated(map(build_distance_expr, range(num_axes)))})"),
    )
