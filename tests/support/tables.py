"""Helpers for writing and reading small input tables without Spark, and for comparing results."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources.master_files import ENTITY_FILE_SCHEMAS
from tillworks.sources.schemas import INPUT_TABLES

NOON = datetime(2021, 6, 30, 12)
ZERO = Decimal(0)

# Defaults for non-nullable columns, used when a test does not specify a value.
_COLUMN_DEFAULTS = {
    "order_feed": {"loaded_utc": NOON},
    "staged_rows": {"loaded_utc": NOON},
    "customers": {"status": "ACTIVE", "created_utc": NOON},
    "products": {"product_name": "Thing", "status": "ACTIVE"},
    "promotions": {
        "effective_from": date(2000, 1, 1),
        "times_redeemed": 0,
        "is_active": True,
    },
    "stock_levels": {"warehouse_id": 1, "warehouse_active": True}
    | dict.fromkeys(["qty_on_hand", "qty_allocated", "qty_on_order"], 0),
    "order_headers": {"customer_id": 1, "status": "COMPLETED", "currency_code": "USD"}
    | {"order_no": "ORD", "warehouse_id": 1}
    | dict.fromkeys(["order_date", "created_utc", "modified_utc"], NOON)
    | dict.fromkeys(["subtotal", "discount_total", "tax_total", "shipping_total"], ZERO)
    | dict.fromkeys(["grand_total", "paid_amount"], ZERO),
    "order_lines": {"order_id": 1, "line_no": 1, "product_id": 1, "qty": 1}
    | dict.fromkeys(["qty_shipped", "qty_returned"], 0)
    | dict.fromkeys(
        ["unit_price", "line_discount", "tax_rate", "line_tax", "line_total"], ZERO
    ),
    "payments": {"order_id": 1, "payment_method": "CARD", "currency_code": "USD"}
    | {"status": "CAPTURED", "processed_utc": NOON},
    "stock_movements": {"warehouse_id": 1, "product_id": 1, "created_utc": NOON},
    "work_requests": {"requested_utc": NOON},
    "merge_requests": {"requested_utc": NOON},
}

# Optional tables: the warehouse falls back to its settings when they are missing.
_LOOKUP_TABLES = ("countries", "warehouses")

_TABLE_SCHEMAS = INPUT_TABLES | {
    "entity_rows": "row_id bigint, entity string, "
    + ", ".join(
        f"{name} struct<{fields}>" for name, fields in ENTITY_FILE_SCHEMAS.items()
    )
}


@cache
def _schema(table: str) -> pa.Schema:
    schema = to_arrow_schema(StructType.fromDDL(_TABLE_SCHEMAS[table]))
    if table != "entity_rows":
        return schema
    string_structs = (
        f.with_type(pa.struct(dict.fromkeys(f.type.names, pa.string())))
        for f in [*schema][2:]
    )
    return pa.schema([*[*schema][:2], *string_structs])


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to one Parquet file. The first (ID) column defaults to the 1-based row number."""
    schema = _schema(table)
    rows_with_defaults = [
        {schema.names[0]: row_number} | _COLUMN_DEFAULTS.get(table, {}) | row
        for row_number, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows_with_defaults, schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables, plus an empty table for every other required input."""
    for name in {*INPUT_TABLES} - {*_LOOKUP_TABLES} | {*tables}:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    """Read a table as a list of dicts, filling missing schema columns with None."""
    null_row = dict.fromkeys(_schema(table).names)
    return [
        null_row | row for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def make_staged_row(feed: str, **fields: object) -> dict:
    """Build a `staged_rows` row, keeping `row_id` and `loaded_utc` at the top level if given."""
    metadata = {
        name: fields.pop(name) for name in ("row_id", "loaded_utc") if name in fields
    }
    return {"feed": feed, feed: fields, **metadata}


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `folder` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in _TABLE_SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting columns or expressions."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], label: str = "rows"
) -> None:
    """Assert that two multisets of rows are equal, reporting a sample of any differences."""
    actual_counts = Counter(map(tuple, actual))
    expected_counts = Counter(map(tuple, expected))
    extra, missing = (
        sorted(diff, key=str)[:4]
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not extra and not missing
    ), f"{label}\nunexpected: {extra}\nmissing:    {missing}"
