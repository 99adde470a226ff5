"""Partition pruning for reading the large history tables by date or by order.

Headers, lines and payments are all partitioned by the same order ID ranges, so a set of orders maps
to the same partitions in all three. A date does not map to partitions, since an old order can change
at any time. The small index table `history_days` therefore lists the partitions containing each
date. It is append-only: a stale entry only costs an unnecessary read, and partitions written since
the last index update are always read.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from tillworks.functions.dates import Dates, is_on_dates
from tillworks.operators.joins import union_all
from tillworks.plans.bookkeeping import (
    append_changes,
    mark_read,
    get_last_read_commit,
    read_unconsumed_rows,
)
from tillworks.session import stage_and_aggregate
from tillworks.sources.partitions import get_partition_expr
from tillworks.sources.warehouse import Partitions, Warehouse, overwrite_unpartitioned

# The columns that jobs use to filter each table by date.
DATE_COLUMNS = {
    "order_headers": ("order_date", "modified_utc"),
    "payments": ("processed_utc",),
    "stock_ledger": ("created_utc",),
}
ORDER_TABLES = ("order_headers", "order_lines", "payments")

_INDEXING_CONSUMER = "history indexing"


def index_history(warehouse: Warehouse) -> None:
    """Partition any unpartitioned order data and update the `history_days` index.

    Runs after the first are incremental, reading only partitions written since the previous run.
    """

    def build_index_entries(table: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{table}.{name}', to_date({name})" for name in DATE_COLUMNS[table]
        )
        unpivot_expr = expr(
            f"stack({len(DATE_COLUMNS[table])}, {stack_args}) AS (time_column, day)"
        )
        partition = get_partition_expr(table).alias("partition_name")
        return read_unconsumed_rows(warehouse, table, _INDEXING_CONSUMER).select(
            unpivot_expr, partition
        )

    partitioning_changes = {
        table: overwrite_unpartitioned(warehouse.read(table, partitions=[None]))
        for table in ORDER_TABLES
        if None in warehouse.partitions(table)
    }
    if partitioning_changes:
        warehouse.commit(partitioning_changes)
    entries = union_all(*map(build_index_entries, DATE_COLUMNS)).distinct()
    new_entries = entries.join(
        warehouse.read("history_days"), entries.columns, "left_anti"
    )
    warehouse.commit(
        append_changes(history_days=new_entries)
        | mark_read(warehouse, _INDEXING_CONSUMER)
    )


def find_partitions_for_dates(
    warehouse: Warehouse, table: str, column: str, dates: Dates
) -> Partitions:
    """Return the partitions that may contain rows whose `column` falls on one of `dates`."""
    last_indexed_commit = get_last_read_commit(warehouse, _INDEXING_CONSUMER)
    if dates is None or last_indexed_commit is None:
        return None
    entries = warehouse.read("history_days").where(
        col("time_column") == f"{table}.{column}"
    )
    (indexed_partitions,) = (
        entries.where(is_on_dates("day", dates))
        .agg(collect_set("partition_name"))
        .first()
    )
    return {*indexed_partitions} | warehouse.partitions(
        table, after=last_indexed_commit
    )


def read_rows_for_dates(
    warehouse: Warehouse, table: str, column: str, dates: Dates
) -> DataFrame:
    """Read the rows whose `column` falls on one of `dates`."""
    partitions = find_partitions_for_dates(warehouse, table, column, dates)
    return warehouse.read(table, partitions=partitions).where(
        is_on_dates(column, dates)
    )


def find_partitions_for_orders(warehouse: Warehouse, df: DataFrame) -> Partitions:
    """Return the partitions for the order IDs in `df`, or None if there is nothing to prune."""
    if len(warehouse.partitions("order_headers") - {None}) < 2:
        return None
    return df.agg(collect_set(get_partition_expr("order_headers"))).first()[0]


def read_rows_for_orders(
    warehouse: Warehouse, df: DataFrame, *tables: str
) -> list[DataFrame]:
    """Read each of the requested `ORDER_TABLES`, filtered to the order IDs in `df`.

    These are usually a small subset of all orders. Staging the IDs gives Spark a size estimate,
    so it can filter the partitions without shuffling them.
    """
    order_ids, partitions = stage_and_aggregate(
        df.select("order_id").distinct(),
        collect_set(get_partition_expr("order_headers")),
    )
    read_partitions = partial(warehouse.read, partitions=partitions)
    return [
        read_partitions(table).join(order_ids, "order_id", "left_semi")
        for table in tables
    ]
