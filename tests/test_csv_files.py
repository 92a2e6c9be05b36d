"""Compare split-based CSV reads with Python's csv module. All files are synthetic, and some are malformed."""

import csv
import io
import random

import pytest

from statmart.errors import InputError
from statmart.sources import csv_files
from statmart.sources.csv_files import scan_csv
from tests.compare import assert_rows

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = '\r\n"first\nname",,third\r\n'


def parse_reference_records(*texts):
    rows_by_file = [
        [row for row in csv.reader(io.StringIO(text, newline="")) if row][1:]
        for text in texts
    ]
    padded_rows = ((row + [""] * 3)[:3] for rows in rows_by_file for row in rows)
    return [
        (*(cell or None for cell in row), line_no)
        for line_no, row in enumerate(padded_rows, 1)
    ]


def write(directory, *texts):
    for index, text in enumerate(texts):
        (directory / f"{index}.csv").write_bytes((BYTE_ORDER_MARK + text).encode())
    return str(directory)


def well_formed(n_rows, seed):
    rng, buffer = random.Random(seed), io.StringIO()
    fragments = ["a", "é😀", " ", ",", '"', "\n", "\r\n", "\r", "\n\n", "\0", "\\"]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(n_rows)
    ]
    rows[n_rows // 2][1] = 'a cell that spans "many" splits,\n' * 300
    csv.writer(buffer).writerows(rows)
    return HEADER + buffer.getvalue()


def test_file_read_in_many_splits_matches_python_reader(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    text = well_formed(3000, seed=1)
    df = scan_csv(spark, write(tmp_path, text))
    assert df.columns == ["first\nname", "_c1", "third", "file_id", "line_no"]
    assert_rows(df.drop("file_id"), parse_reference_records(text))
    assert (
        csv_files._read_lines_with_quote_states(spark, str(tmp_path))
        .select("start")
        .distinct()
        .count()
        > 25
    )


@pytest.mark.usefixtures("as_if_large")
def test_multiple_files_with_malformed_quoting_match_python_reader(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 300})
    rng = random.Random(2)
    noise = [
        "".join(rng.choices(['"', '"', ",", "a", "b", "\n", "\r", "\r\n"], k=3000))
        for _ in range(2)
    ]
    texts = [
        HEADER + noise[0] + "z",
        "",
        HEADER,
        "\n" * 700 + HEADER + noise[1] + "z",
        HEADER + '"cut, off',
    ]
    df = scan_csv(spark, write(tmp_path, *texts))
    assert_rows(df.drop("file_id"), parse_reference_records(*texts))


def test_existing_line_no_column_is_preserved(spark, tmp_path):
    assert_rows(
        scan_csv(spark, write(tmp_path, " Line_No,path\n7,x\n")).drop("file_id"),
        [("7", "x")],
    )


def test_filter_with_cast_is_not_evaluated_on_header_row(spark, tmp_path):
    assert_rows(
        scan_csv(spark, write(tmp_path, "n\n1\n2\n"))
        .filter("int(n) = 2")
        .select("line_no"),
        [(2,)],
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    with pytest.raises(InputError, match="different headers"):
        scan_csv(spark, write(tmp_path, "a,b\n1,2", "b,a\n2,1"))
