"""Measure what each filter removes under every filter order, and how much it overlaps with other filters.

The input is scanned once. Each row gets a bitmask of the filters that it fails, and Spark counts the rows
per mask. The rows that pass a set of filters don't depend on filter order, so a Gray-code traversal of the
mask counts gives the survivor count of every subset. Any step of any order is a difference of two such counts.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.llm.batches import (
    Batches,
    integer_id,
    list_array,
    map_batches,
    text_blocks,
    text_or_empty,
)
from statmart.llm.words import split_on_whitespace
from statmart.operators.joins import join_lookup
from statmart.scratch import stage

TEXT_FILTERS = "ABCDE"
# Seven filters produce 35,280 steps per part, and eight would produce about nine times as many.
MAX_FILTERS = 7

_SCREENED_SCHEMA = (
    "id long, part string, A boolean, B boolean, C boolean, D boolean, digest binary"
)
_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: int, before: int, after: int>>"


@dataclass(frozen=True)
class TextThresholds:
    """Thresholds for the first four `TEXT_FILTERS`.

    A text fails A with fewer than ``min_words`` words, B if less than ``min_distinct_percent`` of them are
    distinct, C if more than ``max_upper_percent`` of its code points are A to Z, and D if it contains a match
    for the ``symbols`` regex.
    """

    min_words: int = 50
    min_distinct_percent: int = 65
    max_upper_percent: int = 5
    symbols: str = "[#$%&*|]"


def screen_texts(
    docs: DataFrame,
    limits: TextThresholds = TextThresholds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "source",
) -> DataFrame:
    """Return each row's ``id``, ``part``, and whether its full text fails each of the `TEXT_FILTERS`.

    A to D are defined by `TextThresholds`. E flags a duplicate of a text with a smaller integer id, in any part.
    Words are case-sensitive and delimited by spaces and U+0009 to U+000D. A null text or part is treated as
    empty. Rows with the same id don't cause each other to fail E, and a null id is neither smaller nor greater
    than any other. Empty input produces empty output. Very long texts are evaluated in full, so a few numbers
    per word must fit in a task's memory.

    Only SHA-256 digests are shuffled, not the texts, and skewed digests are salted.
    """
    rows = docs.select(
        integer_id(id_column),
        text_or_empty(part_column).alias("part"),
        text_or_empty(text_column).alias("text"),
    )
    # Spark's built-in counting would allocate an object per match or word, and a long text has millions.
    n_upper = F.octet_length("text") - F.octet_length(
        F.regexp_replace("text", "[A-Z]+", "")
    )
    flagged = rows.select(
        "*",
        (
            100 * n_upper.cast("long")
            > limits.max_upper_percent * F.length("text").cast("long")
        ).alias("C"),
        F.col("text").rlike(limits.symbols).alias("D"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    screened = stage(
        map_batches(flagged, partial(_apply_word_filters, limits), _SCREENED_SCHEMA),
        "screened-texts",
    )
    groups = screened.groupBy("digest").agg(
        F.expr("min(id) AS first_id"), F.expr("count(*) AS count")
    )
    duplicates = stage(groups.filter("count > 1"), "copied-texts")
    joined = join_lookup(
        screened,
        duplicates.drop("count"),
        ["digest"],
        spread_by=["id"],
        key_counts=duplicates,
    )
    return joined.selectExpr("id", "part", *"ABCD", "(first_id < id) IS TRUE AS E")


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    *,
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, given each filter's failure condition.

    ``filter_order`` is the filter names joined by ``separator``. Row counts are per part and include zeros:

    - ``kept`` and ``removed``: rows remaining after the step and rows removed by it;
    - ``redundant``: rows that fail the step's filter but were removed earlier;
    - ``unique_fails``: rows that fail only the step's filter;
    - one column per name in ``losses``: rows removed by the step that meet that condition;
    - ``shapley``: the filter's ``removed`` summed over all orders, i.e. its Shapley value times the order count.

    Null conditions are treated as false, and a null part as empty. Duplicate rows are all counted. Empty input
    produces empty output. Each task shuffles one row per part and mask, regardless of the part's size.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters")
    losses = losses or {}
    subset_counts = count_subset_survivors(
        df, list(filters.values()), part=part, tallies=list(losses.values())
    )
    shapley = F.array(
        *(F.expr(_shapley_sql(1 << i, len(filters))) for i in range(len(filters)))
    )
    steps = F.from_json(
        F.lit(json.dumps(list(_iter_permutation_steps(list(filters), separator)))),
        _STEPS_SCHEMA,
    )
    exploded = subset_counts.select("part", "states", shapley.alias("shapley")).select(
        "*", F.inline(steps)
    )

    def count_removed(before: str, after: str, tally_index: int = 0) -> Column:
        return F.expr(
            f"states[{tally_index}][{before}] - states[{tally_index}][{after}]"
        )

    filter_bit = "after - before"
    full_mask = str(2 ** len(filters) - 1)
    return exploded.select(
        "part",
        "filter_order",
        "step",
        F.expr("states[0][after] AS kept"),
        count_removed("before", "after").alias("removed"),
        (count_removed("0", filter_bit) - count_removed("before", "after")).alias(
            "redundant"
        ),
        count_removed(f"{full_mask} - ({filter_bit})", full_mask).alias("unique_fails"),
        *(
            count_removed("before", "after", i).alias(name)
            for i, name in enumerate(losses, 1)
        ),
        F.expr("shapley[filter] AS shapley"),
    )


def count_subset_survivors(
    df: DataFrame,
    filters: Sequence[Column],
    *,
    part: Column | None = None,
    tallies: Sequence[Column] = (),
) -> DataFrame:
    """Count the rows that pass each subset of the filters, returned as ``states`` for each ``part``.

    ``states[0][subset]`` counts all passing rows, and each later array counts those that meet the corresponding
    condition in ``tallies``. Filter ``i`` is bit ``2 ** i`` of a subset. Nulls are handled as in `audit_filters`.
    """
    part = F.lit("") if part is None else F.coalesce(part.cast("string"), F.lit(""))
    mask = sum(
        (F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters)),
        F.lit(0),
    )
    flagged = df.select(part, mask, F.array(F.lit(True), *tallies)).toDF(
        "part", "mask", "meets"
    )
    n_subsets = 2 ** len(filters)
    n_tallies = len(tallies) + 1
    counts = F.array(*(F.count_if(F.col("meets")[i]) for i in range(n_tallies)))
    mask_counts = flagged.groupBy("part", "mask").agg(counts.alias("counts"))
    part_counts = mask_counts.groupBy("part").agg(
        F.expr("collect_list(struct(mask, counts)) AS cells")
    )

    def compute_subset_counts(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            sparse = batch["cells"].flatten()
            dense = np.zeros((n_subsets, len(batch), n_tallies), np.int64)
            indices = (
                sparse.field("mask").to_numpy(),
                batch["cells"].value_parent_indices().to_numpy(),
            )
            dense[indices] = (
                sparse.field("counts").flatten().to_numpy().reshape(-1, n_tallies)
            )
            subset_counts = np.moveaxis(gray_code_survivor_counts(dense), 0, -1).ravel()
            by_tally = list_array(
                np.arange(0, len(subset_counts) + 1, n_subsets), subset_counts
            )
            by_part = list_array(np.arange(0, len(by_tally) + 1, n_tallies), by_tally)
            yield {"part": batch["part"], "states": by_part}

    return map_batches(
        part_counts, compute_subset_counts, "part string, states array<array<long>>"
    )


def gray_code_survivor_counts(mask_counts: np.ndarray) -> np.ndarray:
    """Compute the survivor count of every filter subset from the row counts per failure mask.

    Each step toggles one filter. Each mask tracks how many active filters it fails. Its rows are subtracted
    from the survivor count when that counter becomes nonzero, and added back when it returns to zero.
    """
    masks = np.arange(len(mask_counts))
    failures = np.zeros(len(mask_counts), int)
    subset_counts = np.empty_like(mask_counts)
    survivors = mask_counts.sum(axis=0)
    active_mask = 0
    subset_counts[active_mask] = survivors
    for step in range(1, len(mask_counts)):
        toggled_bit = step & -step
        active_mask ^= toggled_bit
        delta = 1 if active_mask & toggled_bit else -1
        is_affected = masks & toggled_bit > 0
        failures[is_affected] += delta
        survivors = survivors - delta * mask_counts[
            is_affected & (failures == max(delta, 0))
        ].sum(axis=0)
        subset_counts[active_mask] = survivors
    return subset_counts


def _apply_word_filters(limits: TextThresholds, batches: Batches) -> Iterator[dict]:
    """Replace the text column with failure flags for the word-count filters, A and B."""
    for batch in batches:
        for block in (batch[rows] for rows in text_blocks(batch["text"])):
            words = split_on_whitespace(block["text"])
            n_words = np.diff(words.offsets)
            yield {
                **{name: block[name] for name in block.column_names if name != "text"},
                "A": n_words < limits.min_words,
                "B": 100 * words.n_distinct() < limits.min_distinct_percent * n_words,
            }


def _iter_permutation_steps(names: Sequence[str], separator: str) -> Iterator[dict]:
    """Yield each step of every filter permutation, with bitmasks of the filters applied before and after it."""
    for order in permutations(range(len(names))):
        label = separator.join(names[i] for i in order)
        for step, (filter_index, after) in enumerate(
            zip(order, accumulate(1 << i for i in order)), 1
        ):
            subsets = {"before": after - (1 << filter_index), "after": after}
            yield {
                "filter_order": label,
                "step": step,
                "filter": filter_index,
                **subsets,
            }


def _shapley_sql(filter_bit: int, n_filters: int) -> str:
    """Build SQL summing a filter's marginal removals over subsets of the others, weighted by permutation count."""
    terms = []
    for before in (subset for subset in range(2**n_filters) if not subset & filter_bit):
        n_orders = math.factorial(before.bit_count()) * math.factorial(
            n_filters - 1 - before.bit_count()
        )
        terms.append(
            f"{n_orders} * (states[0][{before}] - states[0][{before | filter_bit}])"
        )
    return " + ".join(terms)
