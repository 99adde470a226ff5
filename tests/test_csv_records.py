"""Tests for splitting multiline CSV files across tasks. All test data is synthetic."""

import csv
import gzip
import random

import pytest

from tests.support.sessions import configured
from tests.support.tables import sorted_tuples
from tillworks.sources.csv import CsvFormat, land_feed
from tillworks.sources.csv_records import extract_records

SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "700"}
CSV_FRAGMENTS = [
    "a",
    "b c",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "青",
    "#",
    '","',
    "\0",
]


def write(path, rows, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([["A\nA", "B", "C"], *rows])


def load_feed_rows(spark, folder, csv_format=CsvFormat()):
    with configured(spark, SMALL_PARTITION_CONF):
        df = land_feed(spark, str(folder), list("abc"), layout=csv_format).rows
        return sorted_tuples(df, "row_id", *"abc")


def with_row_ids(rows):
    return [
        (row_id, *(field or None for field in row))
        for row_id, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quoted_line_breaks_across_partition_boundaries(
    spark, tmp_path, line_end
):
    rng = random.Random(0)
    rows = [
        ["".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(6))) for _ in "abc"]
        for _ in range(900)
    ]
    rows[400][1] = 'x,""\ny,"z"\n' * 500
    write(tmp_path / "big.csv", rows, line_end)
    assert load_feed_rows(spark, tmp_path) == with_row_ids(rows)

    with configured(spark, SMALL_PARTITION_CONF):
        lines_df = spark.read.text(str(tmp_path), lineSep="\n")
        assert lines_df.rdd.getNumPartitions() > 20
        assert extract_records(lines_df, "\n").irregular_files is None


def test_irregular_files_are_read_unsplit_without_affecting_other_files(
    spark, tmp_path
):
    (tmp_path / "1 stray quotes.csv").write_text(
        'H\n5" nail,x,y\nb,c,d\n6" bolt,"e\nf",g\n'
    )
    (tmp_path / "2 blank lines.csv").write_bytes(
        b'\r\nH\r\n\r\n"h\r\n\r\ni",j\r\n\r\nk,l,m,n'
    )
    (tmp_path / "3 carriage returns.csv").write_bytes(b"H\ro,p,q\rr,s,t\r")
    (tmp_path / "4 header only.csv").write_text("H\n")
    (tmp_path / "5 empty.csv").write_text("")
    (tmp_path / "6 packed.csv.gz").write_bytes(gzip.compress(b'H\n"u\nv",w,x\n'))
    (tmp_path / "7 never closed.csv").write_text('H\ny,"z\nz')
    (tmp_path / "8 no character.csv").write_text('H\n"\uffff",1,2\n')
    assert load_feed_rows(spark, tmp_path) == with_row_ids(
        [
            *(['5" nail', "x", "y"], "bcd", ['6" bolt', "e\nf", "g"]),
            *(["h\r\n\r\ni", "j", ""], "klm", "opq", "rst"),
            *(["u\nv", "w", "x"], ["y", "z\nz", ""], "\uffff12"),
        ]
    )
