"""CSV readers for typed master data files and raw feeds ingested as strings.

Files have a header and follow RFC 4180, so quoted fields can contain commas, doubled quotes and line
breaks. Columns are mapped by position, spaces are preserved, and empty fields are read as null.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    regexp_extract,
    unix_timestamp,
)
from pyspark.sql.types import StructType

from tillworks.functions.text import parse_as, parse_date
from tillworks.operators.sequencing import add_preceding_sums
from tillworks.session import stage
from tillworks.sources.csv_records import (
    BLOCK_KEY_COLUMNS,
    extract_records,
    parse_record,
    with_source_metadata,
)
from tillworks.sources.schemas import build_string_schema

_PATH_DATE_PATTERN = r".*([0-9]{4}-[0-9]{2}-[0-9]{2})"


@dataclass(frozen=True)
class CsvFormat:
    """Line ending and multiline options for CSV files.

    By default, lines end in LF or CRLF and embedded line breaks are preserved exactly. Large files
    are split across tasks in either mode, but disabling `multiline` saves a shuffle for feeds with
    no embedded line breaks. `line_end` sets a custom line separator. If it is unset, files with
    malformed quoting have their separator auto-detected and normalized to LF inside fields.
    """

    multiline: bool = True
    line_end: str | None = None


def _read_raw_rows(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    layout: CsvFormat,
    **options: str,
) -> DataFrame:
    """Read rows as strings with the `with_source_metadata` columns. The result is safe to reuse."""
    schema, options = build_string_schema(columns), options | {
        "recursiveFileLookup": "true"
    }

    def read_with_builtin_parser() -> DataFrame:
        dialect = {
            "multiLine": layout.multiline,
            "lineSep": layout.line_end,
            "escape": '"',
        }
        return with_source_metadata(
            spark.read.options(**options).csv(path, schema, header=True, **dialect)
        )

    if not layout.multiline:
        return stage(read_with_builtin_parser())
    line_sep = layout.line_end or "\n"
    records = extract_records(
        spark.read.options(**options).text(path, lineSep=line_sep), line_sep
    )
    rows = (
        records.rows.where("record_no > 1")
        .withColumn("fields", parse_record("record", schema))
        .selectExpr(
            "source_file", "0L AS block_start", "record_no AS position", "fields.*"
        )
    )
    if records.irregular_files is None:
        return rows
    # Files with malformed quoting can only be parsed sequentially from the start.
    irregular_rows = read_with_builtin_parser().join(
        records.irregular_files, "source_file", "left_semi"
    )
    return rows.union(stage(irregular_rows))


def read_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    layout: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read all CSV files under a path, with every column as a string."""
    return _read_raw_rows(spark, path, columns, layout).select(*columns)


def read_typed_csv(
    spark: SparkSession, path: str, schema: str, layout: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read CSV files with the given schema. Values that cannot be parsed become null."""
    return read_text(spark, path, StructType.fromDDL(schema).names, layout).select(
        parse_columns(schema)
    )


def parse_columns(schema: str) -> list[Column]:
    """Return expressions that parse each schema field from the string column of the same name."""
    fields = StructType.fromDDL(schema)
    return [parse_as(f.name, f.dataType.simpleString()).alias(f.name) for f in fields]


class LandedBatch(NamedTuple):
    """Newly ingested rows and the `source_file` path of each new file."""

    rows: DataFrame
    files: DataFrame


def land_feed(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    last_row_id: int = 0,
    layout: CsvFormat = CsvFormat(),
    landed_files: DataFrame | None = None,
) -> LandedBatch:
    """Ingest new feed files as strings, adding `source_file`, `file_date` and a sequential `row_id`.

    Files in `landed_files` are excluded, and those older than every new file are not opened.
    `file_date` is the last yyyy-MM-dd in the path. Rows are numbered in arrival order: by date, file
    and position. Positions are consecutive within a block, so only per-block row counts are sorted.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS source_file",
        "unix_seconds(modificationTime) AS modified",
    )
    if landed_files is not None:
        files = files.join(landed_files, "source_file", "left_anti")
    files = stage(files.hint("rebalance"))
    earliest_mtime = files.agg(coalesce(F.min("modified"), unix_timestamp())).first()[0]
    modified_after = (
        f"{datetime.fromtimestamp(earliest_mtime - 1, UTC):%Y-%m-%dT%H:%M:%S}"
    )

    rows = _read_raw_rows(
        spark, path, columns, layout, modifiedAfter=modified_after, timeZone="UTC"
    )
    block_stats = (
        rows.groupBy(BLOCK_KEY_COLUMNS)
        .agg(F.min("position").alias("first_position"), count("*").alias("size"))
        .join(files, "source_file", "left_semi")
        .withColumn(
            "file_date",
            parse_date(regexp_extract("source_file", _PATH_DATE_PATTERN, 1)),
        )
    )
    block_offsets = stage(
        add_preceding_sums(
            block_stats, [], ["file_date", *BLOCK_KEY_COLUMNS], earlier=col("size")
        )
    )
    row_id = expr("position - first_position + earlier") + (last_row_id + 1)
    numbered_rows = rows.join(block_offsets, BLOCK_KEY_COLUMNS).select(
        row_id.alias("row_id"), "file_date", "source_file", *columns
    )
    return LandedBatch(numbered_rows, files.select("source_file"))
