"""Point-in-time matching of captured URLs against blocklists and allowlists, as of their fetch time.

Each list is a changelog of timestamped entries. An entry is valid until it expires or is superseded by the
next entry for the same list and pattern. Each capture is expanded into its candidate patterns, equi-joined to
the entries, and filtered to those whose validity interval contains the fetch time.

The join key also includes a time bin, whose width depends on the interval's length. This limits a capture to
a few dozen candidate entries per list and pattern, however often that pattern has been updated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.llm.addresses import parse_url_parts
from statmart.llm.batches import column_named
from statmart.operators.joins import join_lookup
from statmart.operators.numbering import number_rows
from statmart.operators.shaping import with_parsed
from statmart.scratch import stage

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# Step between consecutive scales. A time bin at scale s spans 2 ** s microseconds.
_SCALE_STEP = 6
# Intervals longer than a _WIDEST_SCALE bin (51 days) use _ALL_TIME, since few of them fit end to end.
_WIDEST_SCALE, _ALL_TIME = 42, 63


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Compute ``valid_from`` and ``valid_to`` for the entries of a changelog.

    The input has ``list_name``, ``pattern``, ``action`` and ``listed_at``. A pattern is a domain, which also
    matches subdomains, with an optional path prefix. A pattern with a query matches only the exact path, and
    only if all of its parameters are present. The action is ``block``, ``allow`` or ``remove``. An optional
    ``expires_at`` column ends an entry early. ``valid_from`` is inclusive; ``valid_to`` is exclusive, and
    null for open-ended entries.

    Entries without a host, a timestamp or a known action are ignored. Entries with the same list, pattern and
    timestamp are deduplicated by action (``block`` over ``allow`` over ``remove``), then by latest expiry.
    """
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    parsed = entries.withColumn(
        "pattern", parse_url_parts(r"regexp_replace(pattern, r'^\s*\*\.', '')")
    )
    labels, segments, parameters = (
        F.col("pattern")[part] for part in ("labels", "segments", "parameters")
    )
    valid_entries = parsed.select(
        "list_name",
        _build_url_pattern(labels, segments, parameters).alias("pattern"),
        F.size(labels).alias("labels"),
        F.size(segments).alias("depth"),
        parameters.alias("parameters"),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.array_position(F.lit([REMOVE, ALLOW, BLOCK]), F.lower("action")).alias(
            "strength"
        ),
        F.lower("action").alias("action"),
        expiry.cast("timestamp").alias("expires_at"),
    ).filter("labels > 0 AND valid_from IS NOT NULL AND strength > 0")
    top_entry = F.expr(
        "max(struct(strength, expires_at IS NULL AS lasts, expires_at, action)) AS entry"
    )
    grouped = valid_entries.groupBy(
        "list_name", "pattern", "labels", "depth", "parameters", "valid_from"
    )
    changes = grouped.agg(top_entry)
    # Self-join on row number to find the next change. A window would send a pattern's full history to one task.
    numbered = number_rows(changes, ["pattern", "list_name", "valid_from"], "place")
    current_key, previous_key = (
        f"struct(list_name, pattern, place - {offset} AS place) AS key"
        for offset in (0, 1)
    )
    next_changes = numbered.selectExpr(previous_key, "valid_from AS next")
    joined = numbered.selectExpr("*", current_key).join(next_changes, "key", "left")
    intervals = joined.selectExpr(
        *changes.columns, "entry.action", "least(next, entry.expires_at) AS valid_to"
    )
    return intervals.filter(
        f"action != '{REMOVE}' AND (valid_to IS NULL OR valid_to > valid_from)"
    ).drop("entry")


def apply_blocklist(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add a ``blocked`` flag and the applied ``rule`` from `validity_intervals` (null if none matches).

    Among matching entries valid at fetch time, precedence goes to the longest domain, then the longest path,
    then the most parameters. Ties go to ``block``, then to the first list by name. URLs and patterns are
    normalised with `parse_url_parts` and matched on whole labels, segments and parameters; scheme, user, port
    and fragment are ignored.

    A capture with a null URL, no host or a null timestamp matches nothing and isn't blocked. An empty list
    blocks nothing. Skewed hosts and URLs are salted.
    """
    # Key an entry with a query by its longest parameter, which is likely to be the most selective.
    longest_parameter = (
        "array_max(transform(parameters, one -> struct(length(one), one))).one"
    )
    join_key = F.expr(
        f"concat_ws('?', substring_index(pattern, '?', 1), {longest_parameter})"
    )
    intervals = stage(
        _bin_intervals(validity_intervals(entries)).withColumn("key", join_key),
        "list-intervals",
    )
    # Each capture is looked up once per distinct entry shape, so fan-out doesn't scale with the entry count.
    shape = F.expr("array(labels, depth, scale, int(size(parameters) > 0))")
    shapes = intervals.select(F.collect_set(shape)).first()[0]
    max_labels, max_depth, _, has_queries = map(max, zip([0] * 4, *shapes))

    # Truncate URLs to the parts that a pattern could match, so many captures deduplicate to one probe.
    projected = captures.select(
        column_named(url_column), column_named(time_column), F.struct("*")
    )
    url_parts = parse_url_parts("url", max_depth + has_queries)
    parsed = with_parsed(projected.toDF("url", "time", "capture"), url=url_parts)
    probe = F.struct(
        F.reverse(F.slice(F.reverse("url.labels"), 1, max_labels)).alias("labels"),
        "url.segments",
        F.when(F.lit(bool(has_queries)), F.col("url.parameters")).alias("parameters"),
        F.col("time").cast("timestamp").alias("time"),
    )
    keyed = parsed.select(probe.alias("probe"), "capture")

    lookups = _build_lookup_keys(keyed.select("probe").distinct(), shapes)
    candidates = join_lookup(
        lookups,
        intervals,
        ["key", "cell"],
        spread_by=["probe"],
        how="inner",
        costly=True,
    )
    matching = candidates.filter(
        "forall(parameters, one -> array_contains(probe.parameters, one))"
    )
    active = matching.filter(
        "valid_from <= probe.time AND (valid_to IS NULL OR probe.time < valid_to)"
    )
    rule = F.struct("list_name", "pattern", "action", "valid_from", "valid_to")
    specificity_order = -F.col("labels"), -F.col("depth"), -F.size("parameters")
    precedence = F.struct(
        *specificity_order, F.col("action") != BLOCK, "list_name", "pattern"
    )
    applied_rules = stage(
        active.groupBy("probe").agg(F.min_by(rule, precedence).alias("rule")),
        "url-verdicts",
    )

    joined = join_lookup(
        keyed, applied_rules, ["probe"], spread_by=["to_json(capture)"]
    )
    passthrough_columns = [
        name for name in captures.columns if name.lower() not in ("blocked", "rule")
    ]
    blocked = F.col("rule.action").eqNullSafe(BLOCK).alias("blocked")
    return joined.select(
        *(F.col("capture")[name].alias(name) for name in passthrough_columns),
        blocked,
        "rule",
    )


def _bin_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into the time bins (``cell``) it overlaps, at the smallest ``scale`` wide enough."""
    start = F.unix_micros("valid_from")
    end = F.unix_micros("valid_to")
    min_scale = F.ceil(F.log2(end - start) / _SCALE_STEP).cast("int") * _SCALE_STEP
    scaled = intervals.withColumn(
        "scale", F.when(min_scale <= _WIDEST_SCALE, min_scale).otherwise(_ALL_TIME)
    )
    bins = (
        _time_bin(bound, F.col("scale"))
        for bound in (start, F.coalesce(end - 1, F.lit(2**63 - 1)))
    )
    return scaled.withColumn("cell", F.explode(F.array_distinct(F.array(*bins))))


def _build_lookup_keys(probes: DataFrame, shapes: list[list[int]]) -> DataFrame:
    """Generate the join keys (``key`` and ``cell``) of each ``probe`` for every compatible entry shape."""
    exploded = probes.withColumn(
        "shape", F.explode(F.lit(shapes).cast("array<array<int>>"))
    )
    labels, depth, scale, has_query = (F.col("shape")[i] for i in range(4))
    path_fits = (depth == F.size("probe.segments")) | (
        depth < F.size("probe.segments")
    ) & (has_query == 0)
    parameter = F.explode(
        F.when(has_query == 1, F.col("probe.parameters")).otherwise(F.array(F.lit("")))
    )
    candidates = exploded.filter(
        (labels <= F.size("probe.labels")) & path_fits
    ).withColumn("one", parameter)
    domain = F.slice("probe.labels", -labels, labels)
    path = F.slice("probe.segments", 1, depth)
    join_key = _build_url_pattern(domain, path, F.array("one")).alias("key")
    return candidates.select(
        "probe", join_key, _time_bin(F.unix_micros("probe.time"), scale)
    )


def _time_bin(microseconds: Column, scale: Column) -> Column:
    bin_index = F.call_function("shiftright", microseconds, scale)
    return F.struct(scale.alias("scale"), bin_index.alias("number")).alias("cell")


def _build_url_pattern(labels: Column, segments: Column, parameters: Column) -> Column:
    query = F.nullif(F.array_join(parameters, "&"), F.lit(""))
    return F.concat_ws(
        "?", F.concat_ws("/", F.array_join(labels, "."), segments), query
    )
