"""Edge-case text generation and assertion helpers."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import assert_rows, collect_rows

# Text fragments that tokenizers treat specially.
FRAGMENTS = [
    *"aaeeinst   \n\r\t'.,;!-=0123é",
    *(
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "</w>",
        "  ",
        " " * 8,
        "é",
        "ΟΣ",
        "İ",
        "Жук",
    ),
    *"▁ 　 ﻿\x00\x1c\x85漢😀\U0001e4d0",
]


def generate_edge_case_texts(count: int, seed: int = 1) -> list[str]:
    """Generate random strings of `FRAGMENTS`, single-character runs, an empty text and two very long texts."""
    rng = random.Random(seed)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 30))) for _ in range(count)
    ]
    char_runs = [
        character * length for character in "a =\n0" for length in range(1, 40)
    ]
    return [
        "",
        *random_texts,
        *char_runs,
        "ab" * 20_000,
        "some words, again and again. " * 5000,
    ]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encode(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    """Return the reference token ids from the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, plus one whose name requires quoting."""
    return df.select("*", *(F.lit("clutter").alias(name) for name in (*names, "a.b c")))


def assert_matches_corpus_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = pa.table(connection.sql(sql))
    actual = actual_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, collect_rows(expected))
