"""Streaming updates to settlements and stock balances.

Late-arriving rows are always counted, so there is no watermark. Running totals are stored in the
output tables, and each micro-batch upserts only the rows it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, struct

from tillworks.functions.money import zero_if_null
from tillworks.functions.retail import (
    STOCK_KEY,
    needs_reorder,
    qty_available,
    signed_qty,
)
from tillworks.operators.settlements import (
    SETTLEMENT_KEY,
    aggregate_daily_payments,
    with_fees,
)
from tillworks.operators.stock import QUANTITY_COLUMNS
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.schemas import INPUT_TABLES
from tillworks.sources.warehouse import Warehouse, upsert
from tillworks.streaming.runner import FeedFolder, ingest_new_files


def _join_stored_rows(
    totals_df: DataFrame, existing_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left join each key's existing row as the struct column `was`, which is null for new keys."""
    return totals_df.join(
        existing_df.select(*join_keys, struct("*").alias("was")), join_keys, "left"
    )


def stream_settlements(
    warehouse: Warehouse, feed: FeedFolder, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate new payment files into `live_settlements`, restating dates with late payments."""

    def merge_batch(batch_df: DataFrame) -> None:
        totals_df = aggregate_daily_payments(batch_df)
        sum_columns = totals_df.drop(*SETTLEMENT_KEY).columns
        restated_df = _join_stored_rows(
            totals_df, warehouse.read("live_settlements"), SETTLEMENT_KEY
        )
        restated_df = restated_df.withColumns(
            {c: col(c) + zero_if_null(f"was.{c}") for c in sum_columns}
        )
        warehouse.commit(
            {
                "live_settlements": upsert(
                    with_fees(restated_df, settings), *SETTLEMENT_KEY
                )
            }
        )

    ingest_new_files(
        warehouse, "settlements", feed, INPUT_TABLES["payments"], merge_batch
    )
    return warehouse.read("live_settlements")


def stream_stock_balances(
    warehouse: Warehouse, feed: FeedFolder, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply new stock movement files to `stock_balances`, seeding new rows from `stock_levels`."""

    def merge_batch(batch_df: DataFrame) -> None:
        totals_df = batch_df.groupBy(STOCK_KEY).agg(
            count("*").alias("moves"),
            F.sum(signed_qty()).alias("net_qty"),
            F.max("created_utc").alias("latest"),
        )
        balances_df = (
            _join_stored_rows(totals_df, warehouse.read("stock_balances"), STOCK_KEY)
            .join(warehouse.read("stock_levels"), STOCK_KEY, "left")
            .fillna(0, QUANTITY_COLUMNS)
            .withColumns(
                {
                    "movement_count": zero_if_null("was.movement_count") + col("moves"),
                    "last_movement_utc": greatest("was.last_movement_utc", "latest"),
                    "qty_on_hand": coalesce("was.qty_on_hand", "qty_on_hand")
                    + col("net_qty"),
                }
            )
            .withColumns(
                {
                    "qty_available": qty_available(),
                    "below_reorder": needs_reorder(settings),
                }
            )
        )
        warehouse.commit({"stock_balances": upsert(balances_df, *STOCK_KEY)})

    ingest_new_files(
        warehouse, "stock_balances", feed, INPUT_TABLES["stock_movements"], merge_batch
    )
    return warehouse.read("stock_balances")
