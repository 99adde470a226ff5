"""Streaming ingestion of order lines by day, holding each order until all of its lines are valid.

Released lines are appended to `released_lines`. The rest are stored in `held_lines` with their
reject reasons and retried in every micro-batch. `order_releases` tracks each order's release count,
so batches never need to scan previously released lines.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, to_date

from tillworks.operators import feeds
from tillworks.operators.intake import MAX_DATE, get_valid_from_dates, schedule_releases
from tillworks.operators.joins import semi_join, union_all
from tillworks.operators.order_buckets import ORDER_REF
from tillworks.plans.bookkeeping import append_changes, feed_rows, overwrite_changes
from tillworks.session import run_in_parallel, materialize, stage
from tillworks.sources.schemas import INPUT_TABLES
from tillworks.sources.warehouse import ProgressMarker, Warehouse
from tillworks.streaming.runner import FeedFolder, ingest_new_files

_OPEN_DAY_MARKER = "order intake open day"


def stream_order_intake(
    warehouse: Warehouse, feed: FeedFolder, exhausted: bool = False
) -> DataFrame:
    """Ingest new order line files, which must land in arrival order.

    A day's intake closes once a line from a later day is seen, so results do not depend on batch
    boundaries. Set `exhausted` when the feeds are complete to also close the remaining days.
    Returns every line ingested so far, whether released or held.
    """
    customers_df, skus_df = _load_known_keys(warehouse)

    def process_pending_lines(open_day: date, *incoming_dfs: DataFrame) -> None:
        first_day = date.fromordinal(warehouse.mark(_OPEN_DAY_MARKER) or 1)
        pending_df = union_all(
            warehouse.read("held_lines").drop("reject_reason"), *incoming_dfs
        )
        prior_releases_df = _get_prior_releases(
            pending_df, warehouse.read("order_releases")
        )
        lines_df = stage(
            schedule_releases(
                pending_df,
                customers_df,
                skus_df,
                prior_releases_df,
                first_day,
                open_day,
            )
        )
        released_lines_df = lines_df.where(isnotnull("released_on"))
        releases_df = released_lines_df.groupBy(ORDER_REF).agg(
            F.max("release_no").alias("release_no")
        )
        warehouse.commit(
            append_changes(
                released_lines=released_lines_df,
                order_releases=releases_df.sortWithinPartitions(ORDER_REF),
            )
            | overwrite_changes(held_lines=lines_df.where(isnull("released_on")))
        )

    def merge_batch(batch_df: DataFrame) -> None:
        lines_df = feeds.clean_order_feed(batch_df).withColumn(
            "arrived_on", to_date("loaded_utc")
        )
        incoming_df = materialize(lines_df.drop("loaded_utc", "content_order"))
        latest_day = incoming_df.agg(F.max("arrived_on")).collect()[0][0]
        if latest_day is not None:
            process_pending_lines(latest_day, incoming_df)
            open_day_ordinal = max(
                latest_day.toordinal(), warehouse.mark(_OPEN_DAY_MARKER) or 1
            )
            warehouse.commit({_OPEN_DAY_MARKER: ProgressMarker(open_day_ordinal)})

    ingest_new_files(
        warehouse, "order_intake", feed, INPUT_TABLES["order_feed"], merge_batch
    )
    if exhausted:
        process_pending_lines(MAX_DATE)
    return union_all(*warehouse.read_all("released_lines", "held_lines"))


def _get_prior_releases(pending_df: DataFrame, releases_df: DataFrame) -> DataFrame:
    """Return prior releases of the pending orders. The range filter enables Parquet data skipping."""
    min_ref, max_ref = pending_df.agg(F.min(ORDER_REF), F.max(ORDER_REF)).first()
    return semi_join(
        releases_df.where(col(ORDER_REF).between(min_ref, max_ref)),
        pending_df,
        ORDER_REF,
    )


def _load_known_keys(warehouse: Warehouse) -> list[DataFrame]:
    new_customers_df = feeds.clean_customer_feed(feed_rows(warehouse, "customer"))
    new_products_df = feeds.clean_product_feed(feed_rows(warehouse, "product"))
    return run_in_parallel(
        warehouse.spark,
        lambda: materialize(
            get_valid_from_dates(
                warehouse.read("customers"), new_customers_df, "customer_no"
            )
        ),
        lambda: materialize(
            get_valid_from_dates(warehouse.read("products"), new_products_df, "sku")
        ),
    )
