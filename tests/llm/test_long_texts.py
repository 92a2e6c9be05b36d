"""Tests that synthetic texts with millions of words, capitals or lines are fully processed on a small heap."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from statmart.llm import queries
from statmart.llm.filter_audit import screen_texts
from statmart.llm.quality_rules import filter_and_strip_boilerplate
from statmart.session import start_session

PROSE = "\n".join(
    [
        "The ferry left the harbour before dawn, and most of the passengers slept until the coast appeared.",
        "Nobody on board had expected such calm water, so breakfast was served on the open deck instead.",
    ]
)
BLANK_LINE_COUNT = 24 << 20


def report(data_dir: str) -> None:
    """Print the results for the tables in ``data_dir`` as JSON. Runs in a subprocess to get its own JVM heap."""
    settings = {
        "spark.master": "local[2]",
        "spark.driver.memory": "1800m",
        "spark.sql.shuffle.partitions": 2,
    }
    spark = start_session(
        settings={**settings, "spark.checkpoint.dir": f"{data_dir}/scratch"}
    )
    docs = queries.read_table(spark, data_dir, "documents")
    results = {
        "screened": screen_texts(queries.read_table(spark, data_dir, "shouted")).drop(
            "part"
        ),
        "judged": queries.quality_verdicts(spark, data_dir).select(
            "doc_id", "n_words", "kept"
        ),
        "cleaned": filter_and_strip_boilerplate(docs).selectExpr(
            "doc_id", "length(text)"
        ),
    }
    print(json.dumps({name: sorted(df.collect()) for name, df in results.items()}))


@pytest.fixture(scope="module")
def results(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("long-texts")
    tables = {
        "shouted": {
            "doc_id": [1],
            "text": ["ABC " * (8 << 20) + "#"],
            "source": ["web"],
        },
        "documents": {
            "doc_id": [1, 2],
            "text": [PROSE + "\n" * BLANK_LINE_COUNT + "\n| HOME | LOGIN |", "| | |"],
        },
        "labels": {"doc_id": [1, 2], "quality": [1, 0]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    command = [
        sys.executable,
        "-c",
        f"from {__name__} import report; report({str(data_dir)!r})",
    ]
    stdout = subprocess.check_output(
        command, cwd=Path(__file__).parents[2], timeout=600
    )
    return json.loads(stdout.splitlines()[-1])


def test_screens_32_mib_uppercase_text_without_truncation(results):
    assert results["screened"] == [[1, False, True, True, True, False]]


def test_assesses_labelled_text_with_millions_of_lines(results):
    assert results["judged"] == [[1, len(PROSE.split()) + 5, True], [2, 3, False]]


def test_strips_boilerplate_after_millions_of_lines(results):
    assert results["cleaned"] == [[1, len(PROSE) + BLANK_LINE_COUNT]]
