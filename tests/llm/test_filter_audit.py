"""Tests for the filter audit against a row-by-row evaluation of every filter order. All texts are synthetic."""

import random
from collections import Counter
from itertools import compress, permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statmart.llm import queries, queries_sql
from statmart.llm.filter_audit import (
    audit_filters,
    gray_code_survivor_counts,
    screen_texts,
)
from statmart.session import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.faults import fail_first_task_attempt
from tests.llm.helpers import assert_matches_corpus_sql, with_extra_columns


def words(count, distinct=None):
    return " ".join(f"w{i % (distinct or count)}" for i in range(count))


# Maps each text to the filters it fails when screened in isolation.
EDGE_CASES = {
    "": "A",
    words(49): "A",
    words(50): "",
    words(49) + "\N{NO-BREAK SPACE}x": "A",
    words(49) + "\vx": "",
    words(100, 65): "",
    words(100, 64): "B",
    "a a A": "AC",
    "A" + "😀" * 19: "A",
    "A" + "É" * 18: "AC",
    "a|b": "AD",
    words(300_000) + " %": "D",
    "X& X&": "ABCD",
}


def brute_force_audit(rows, filter_names):
    """Yield the expected audit for rows of (part, failed filter names, whether the row counts as a loss)."""
    for part in {row[0] for row in rows}:
        part_rows, steps, shapley = (
            [row for row in rows if row[0] == part],
            [],
            Counter(),
        )
        for order in permutations(filter_names):
            remaining = part_rows
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if name in row[1]]
                remaining = [row for row in remaining if name not in row[1]]
                redundant = sum(name in row[1] for row in part_rows) - len(removed)
                metrics = (
                    len(remaining),
                    len(removed),
                    redundant,
                    sum(row[1] == {name} for row in part_rows),
                )
                steps.append(
                    (
                        name,
                        ">".join(order),
                        step,
                        *metrics,
                        sum(row[2] for row in removed),
                    )
                )
                shapley[name] += len(removed)
        yield from ((part, *metrics, shapley[name]) for name, *metrics in steps)


@pytest.mark.parametrize("n_filters", [1, 3, 5])
def test_gray_code_counts_survivors_for_every_filter_subset(n_filters):
    masks = np.arange(2**n_filters)
    counts = np.random.default_rng(1).integers(100, size=(len(masks), 4))
    assert np.array_equal(
        gray_code_survivor_counts(counts),
        [counts[masks & subset == 0].sum(axis=0) for subset in masks],
    )


@pytest.mark.parametrize("names", [["mask"], ["mask", "states", "kept", "step"]])
def test_audit_steps_match_brute_force(spark, names):
    rng = random.Random(1)
    parts = [None, "", "hot", "hot", "b"]
    flags = [True, False, False, None]
    rows = [
        (rng.choice(parts), *rng.choices(flags, k=len(names) + 1)) for _ in range(300)
    ]
    rows.append(("clean", *[False] * (len(names) + 1)))
    df = create_local_df(
        spark, rows, f"origin string, {' boolean, '.join(names)} boolean, part boolean"
    )
    audit_df = audit_filters(
        fail_first_task_attempt(df.repartition(3)),
        {name: F.col(name) for name in names},
        part=F.col("origin"),
        losses={"marked": F.col("part")},
        separator=">",
    )
    reference_rows = [
        (row[0] or "", set(compress(names, row[1:])), bool(row[-1])) for row in rows
    ]
    assert_rows(audit_df, brute_force_audit(reference_rows, names))


def test_screening_at_filter_threshold_boundaries(corpus):
    docs = with_extra_columns(
        corpus(enumerate(EDGE_CASES)), "source", "A", "id", "words", "digest"
    )
    failed = [
        (id_, "".join(compress("ABCDE", flags)))
        for id_, _, *flags in collect_rows(screen_texts(docs))
    ]
    assert sorted(failed) == list(enumerate(EDGE_CASES.values()))


def test_flags_duplicate_only_if_smaller_id_has_same_text(corpus, as_if_large):
    rows = {
        (1, None): False,
        (2, ""): True,
        (3, " "): False,
        (5, "hot"): False,
        (None, "hot"): False,
    }
    rows |= {(id_, "hot"): True for id_ in range(6, 300)}
    screened_df = screen_texts(
        corpus([*rows, (5, "hot")]).withColumn("source", F.lit(None))
    )
    expected = [(id_, "", is_duplicate) for (id_, _), is_duplicate in rows.items()]
    assert_rows(screened_df.select("id", "part", "E"), [*expected, (5, "", False)])


def test_empty_input_returns_no_rows(corpus):
    screened_df = screen_texts(with_extra_columns(corpus([]), "source"))
    assert audit_filters(screened_df, {"A": F.col("A")}).isEmpty()


def test_rejects_too_many_filters(corpus):
    with pytest.raises(ValueError, match="from 1 to 7 filters"):
        audit_filters(corpus([]), dict.fromkeys("abcdefgh", F.lit(True)))


def test_job_matches_sql(spark, sample_dir):
    result_df = queries.filter_interactions(spark, sample_dir)
    assert_matches_corpus_sql(result_df, queries_sql.FILTER_INTERACTIONS, sample_dir)


def test_job_matches_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(2)
    texts = [None, *(text for text in EDGE_CASES if len(text) < 1000)]
    documents = {
        "text": rng.choices(texts, k=60),
        "source": rng.choices([None, "", "a", "b"], k=60),
    }
    labels = {name: rng.choices([0, 1, None], k=60) for name in ("quality", "toxic")}
    pq.write_table(
        pa.table({"doc_id": range(60), **documents}), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": range(20, 80), **labels}), tmp_path / "labels.parquet"
    )
    result_df = queries.filter_interactions(spark, str(tmp_path))
    assert_matches_corpus_sql(result_df, queries_sql.FILTER_INTERACTIONS, str(tmp_path))
