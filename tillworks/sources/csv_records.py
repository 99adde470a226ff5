"""Parallel record boundary detection for multiline CSV files.

A task that starts mid-file cannot tell whether a line break ends a record. That depends on quote
parity: it does only if an even number of quotes precede it in the file. Each block is therefore read
as plain lines, and its records are counted for both possible initial states: outside and inside a
quoted field. A running total over the blocks then resolves each block's actual state and assigns a
record number to every line.

Quote parity is only reliable with RFC 4180 quoting, so every line is validated. Files that fail
validation are reported as irregular and yield no records here.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    every,
    expr,
    from_csv,
    lit,
    octet_length,
    replace,
    rtrim,
    some,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillworks.session import stage, stage_and_aggregate

BLOCK_KEY_COLUMNS = ["source_file", "block_start"]

_BLANK_LINES = ("", "\r")
# `from_csv` treats this character as a line break, so files containing it are flagged as irregular.
_SENTINEL_CHAR = "\uffff"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


class CsvRecords(NamedTuple):
    """Extracted records (`source_file`, `record_no`, `record`) and the irregular files, if any."""

    rows: DataFrame
    irregular_files: DataFrame | None


def parse_record(record_column: str, schema: str) -> Column:
    """Parse a CSV record, setting a sentinel escape character so NUL is not treated as one."""
    return from_csv(
        record_column,
        schema,
        {"escape": '"', "charToEscapeQuoteEscaping": _SENTINEL_CHAR},
    )


def with_source_metadata(df: DataFrame) -> DataFrame:
    """Add each row's source file, block offset and a `position` that increments within the block."""
    return df.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS position",
        "*",
    )


def extract_records(lines: DataFrame, line_sep: str) -> CsvRecords:
    """Assemble text lines into CSV records, numbered from 1 per file and skipping blank lines."""
    line_stats = stage(_count_records_by_quote_state(with_source_metadata(lines)))
    block_states, has_irregular_files = stage_and_aggregate(
        _resolve_block_states(line_stats), some("is_irregular")
    )

    starts_in_quotes = col("opens_inside") != col("is_flipped")
    numbered_lines = line_stats.join(
        block_states.where("NOT is_irregular"), BLOCK_KEY_COLUMNS
    ).select(
        *BLOCK_KEY_COLUMNS,
        *("position", "value"),
        (col("records_before") + _select_by_quote_state("begun")).alias("record_no"),
        (starts_in_quotes | col("flips")).alias("is_part"),
    )
    sorted_lines = sort_array(collect_list(struct("block_start", "position", "value")))
    multiline_records = (
        numbered_lines.where("is_part")
        .groupBy("source_file", "record_no")
        .agg(array_join(sorted_lines["value"], line_sep).alias("value"))
    )
    single_line_records = numbered_lines.where(
        ~col("is_part") & ~col("value").isin(*_BLANK_LINES)
    )
    records = single_line_records.select(multiline_records.columns).union(
        multiline_records
    )
    record = rtrim("value", lit("\r")).alias("record")
    irregular_files = (
        block_states.where("is_irregular").select("source_file").distinct()
    )
    return CsvRecords(
        records.select("source_file", "record_no", record),
        irregular_files if has_irregular_files else None,
    )


def _count_records_by_quote_state(lines: DataFrame) -> DataFrame:
    """Add running record counts (`begun_*`) and validity flags (`fits_*`) for both initial block states.

    `flips` marks lines with an odd number of quotes, which toggle the quote state.
    """
    value, quote = col("value"), lit('"')
    quote_count = octet_length(value) - octet_length(replace(value, quote, lit("")))
    running_window = (
        Window.partitionBy(BLOCK_KEY_COLUMNS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    toggles_state = col("flips")
    is_state_toggled = (
        count_if(toggles_state).over(running_window) % 2 == 1
    ) != toggles_state

    def build_state_columns(
        initial_state: str, starts_in_quotes: Column
    ) -> dict[str, Column]:
        prefix, suffix = (
            when(is_open, quote)
            for is_open in (starts_in_quotes, starts_in_quotes != toggles_state)
        )
        balanced_line = concat_ws("", prefix, value, suffix)
        is_well_formed = ~value.rlike(r'["\r\n]') | balanced_line.rlike(_RECORD_PATTERN)
        return {
            f"begun_{initial_state}": count_if(
                ~starts_in_quotes & ~value.isin(*_BLANK_LINES)
            ).over(running_window),
            f"fits_{initial_state}": is_well_formed & ~value.contains(_SENTINEL_CHAR),
        }

    lines_with_parity = lines.withColumn("flips", quote_count % 2 == 1).withColumn(
        "is_flipped", is_state_toggled
    )
    columns = build_state_columns("outside", col("is_flipped")) | build_state_columns(
        "inside", ~col("is_flipped")
    )
    return lines_with_parity.withColumns(columns)


def _resolve_block_states(line_stats: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state and record offset, and flag irregular files."""
    file_window = Window.partitionBy("source_file")
    preceding_window = file_window.orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_stats = line_stats.groupBy(BLOCK_KEY_COLUMNS).agg(
        count_if("flips").alias("flip_count"),
        *(F.max(name).alias(name) for name in ("begun_outside", "begun_inside")),
        *(every(name).alias(name) for name in ("fits_outside", "fits_inside")),
    )
    starts_in_quotes = zeroifnull(F.sum("flip_count").over(preceding_window)) % 2 == 1
    has_unclosed_quote = F.sum("flip_count").over(file_window) % 2 == 1
    return block_stats.withColumn("opens_inside", starts_in_quotes).select(
        *BLOCK_KEY_COLUMNS,
        "opens_inside",
        zeroifnull(F.sum(_select_by_quote_state("begun")).over(preceding_window)).alias(
            "records_before"
        ),
        (
            has_unclosed_quote
            | ~every(_select_by_quote_state("fits")).over(file_window)
        ).alias("is_irregular"),
    )


def _select_by_quote_state(column_prefix: str) -> Column:
    return expr(f"IF(opens_inside, {column_prefix}_inside, {column_prefix}_outside)")
