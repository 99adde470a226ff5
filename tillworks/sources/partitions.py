"""Table partitioning, chosen to minimize the data rewritten by updates and scanned by daily jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, year

# These tables get only a few rows per day, so daily partitions would produce many small files.
YEAR_PARTITION_COLUMNS = {
    "journal_lines": "entry_date",
    "live_settlements": "settlement_date",
    "reconciliations": "recon_date",
    "settlement_alerts": "recon_date",
    "settlements": "settlement_date",
}
DAY_PARTITION_COLUMNS = {
    "daily_sales": "summary_date",
    "inventory_snapshot": "snapshot_date",
}
DATE_PARTITION_COLUMNS = YEAR_PARTITION_COLUMNS | DAY_PARTITION_COLUMNS

# Each daily partition has one row per warehouse and category, regardless of sales volume.
SINGLE_FILE_PARTITION_TABLES = {"daily_sales"}

# Updates target recent rows, whose IDs are close together. An order's rows share the same
# partition value across tables.
ID_PARTITION_COLUMNS = {
    "addresses": "first_customer_id",
    "customers": "customer_id",
    "journals": "journal_id",
    "loyalty_transactions": "loyalty_txn_id",
    "order_headers": "order_id",
    "order_lines": "order_id",
    "payments": "order_id",
    "products": "product_id",
    "purchase_order_lines": "purchase_order_id",
    "purchase_orders": "purchase_order_id",
    "stock_balances": "product_id",
    "stock_ledger": "ledger_id",
    "stock_levels": "product_id",
}
IDS_PER_BLOCK = 1_000_000
NUM_ID_PARTITIONS = 4096

_WRITERS_PER_BLOCK = 8


def get_partition_expr(table: str) -> Column | None:
    """Return the partition expression, or None for unpartitioned (small or never updated) tables."""
    if table in ID_PARTITION_COLUMNS:
        value = _block(ID_PARTITION_COLUMNS[table])
    elif table in DATE_PARTITION_COLUMNS:
        value = (
            year(YEAR_PARTITION_COLUMNS[table])
            if table in YEAR_PARTITION_COLUMNS
            else col(DAY_PARTITION_COLUMNS[table])
        )
    else:
        return None
    return coalesce(value.cast("string"), lit("none"))


def get_partition_for_date(table: str, day: date) -> str:
    """Return the partition value for `day` in a date-partitioned table."""
    return str(day.year if table in YEAR_PARTITION_COLUMNS else day)


def repartition_for_write(
    table: str, df: DataFrame, as_they_are: bool = False
) -> DataFrame:
    """Add the `partition` column and repartition to avoid writing many small files.

    `as_they_are` skips the shuffle, except for tables with a single file per partition.
    """
    partition_expr = get_partition_expr(table)
    if partition_expr is None:
        return df
    partitioned_df = df.withColumn("partition", partition_expr)
    if table in SINGLE_FILE_PARTITION_TABLES:
        return partitioned_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "partition"
        )
    if as_they_are:
        return partitioned_df
    # Adaptive query execution coalesces small shuffle partitions and splits skewed ones.
    salted_df = partitioned_df.withColumn("_writer", _writer(df.columns[:3]))
    return salted_df.hint("rebalance", "partition", "_writer").drop("_writer")


def merged(
    table: str, existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `existing_df` by key, repartitioning as in `repartition_for_write`.

    A single shuffle and sort both matches the keys and clusters the output files, which end up
    sorted by key. Keys are unique, so grouping by key block limits skew even if one order
    accounts for most of the lines.
    """
    partition_expr = get_partition_expr(table)
    shuffle_columns = {}
    if partition_expr is not None:
        shuffle_columns = {"partition": partition_expr, "_writer": _writer(keys)}
    if table in ID_PARTITION_COLUMNS and ID_PARTITION_COLUMNS[table] not in keys:
        shuffle_columns["_block"] = _block(keys[0])
    combined_df = existing_df.selectExpr("*", "false AS _new").union(
        updates_df.selectExpr("*", "true")
    )
    if shuffle_columns:
        combined_df = combined_df.withColumns(shuffle_columns).repartition(
            *shuffle_columns
        )
    is_current = col("_new") == F.max("_new").over(
        Window.partitionBy(*shuffle_columns, *keys)
    )
    current_df = combined_df.withColumn("_current", is_current).where("_current")
    return current_df.drop("_new", "_current", "_writer", "_block")


def _block(id_column: str) -> Column:
    return expr(f"pmod({id_column} div {IDS_PER_BLOCK}, {NUM_ID_PARTITIONS})")


def _writer(columns: Sequence[str]) -> Column:
    return pmod(F.hash(*columns), lit(_WRITERS_PER_BLOCK))
