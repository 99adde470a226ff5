"""Streaming upserts of customers and exchange rates.

Each stream tracks which feed rows its values came from, so out-of-order rows never overwrite newer
data. Customers have high cardinality, so they are tracked in Spark's state store. The number of
rates is bounded by the number of dates, so they are tracked in a small table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillworks.functions.money import zero_if_null
from tillworks.operators import customers, feeds
from tillworks.operators.fx import RATE_KEY, filter_valid_rates
from tillworks.operators.joins import semi_join
from tillworks.plans.bookkeeping import append_changes, upsert_changes
from tillworks.session import materialize
from tillworks.sources.schemas import INPUT_TABLES
from tillworks.sources.warehouse import Warehouse, upsert
from tillworks.streaming.runner import FeedFolder, ingest_new_files


def stream_customer_upserts(warehouse: Warehouse, feed: FeedFolder) -> DataFrame:
    """Upsert staged rows from new files into `customers`.

    Returns every customer with its cumulative feed row count and maximum feed row ID.

    Streamed rows keep their source system IDs. Once the warehouse has assigned its own customer row
    IDs, customer numbers generated for streamed rows get an "S" in their prefix to avoid collisions.
    """
    has_assigned_ids = warehouse.has("landed_customer") or warehouse.partitions(
        "staged_rows", after=0
    )
    prefix = customers.CUSTOMER_NO_PREFIX + ("S" if has_assigned_ids else "")

    def aggregate_latest_details(stream_df: DataFrame) -> DataFrame:
        cleaned_df = feeds.clean_customer_feed(
            feeds.read_staged_feed(stream_df, "customer")
        )
        return customers.get_latest_details(
            customers.normalize_feed_details(cleaned_df, prefix)
        )

    def merge_batch(latest_df: DataFrame) -> None:
        existing_df = warehouse.read("customers")
        last_id = warehouse.last_id("customers")
        changed_df = customers.upsert_customers(existing_df, latest_df, last_id)
        warehouse.commit(
            upsert_changes(customers=changed_df)
            | append_changes(customer_feed_log=latest_df)
        )

    schema = INPUT_TABLES["staged_rows"]
    ingest_new_files(
        warehouse, "customers", feed, schema, merge_batch, aggregate_latest_details
    )
    progress_exprs = (F.max(name).alias(name) for name in ("feed_rows", "last_row_id"))
    state_df = (
        warehouse.read("customer_feed_log").groupBy("customer_no").agg(*progress_exprs)
    )
    current_df = warehouse.read("customers").select(customers.PROFILE_COLUMNS)
    return current_df.join(state_df, "customer_no", "left").withColumn(
        "feed_rows", zero_if_null("feed_rows")
    )


def stream_fx_rate_upserts(warehouse: Warehouse, feed: FeedFolder) -> DataFrame:
    """Upsert staged rows from new files into `fx_rates`.

    The rate with the latest load date takes precedence, with ties broken by the highest rate.
    Returns every rate with its load date and feed row count.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        updates_df = filter_valid_rates(
            feeds.clean_fx_feed(feeds.read_staged_feed(batch_df, "fx"))
        ).selectExpr(
            *RATE_KEY, "rate", "to_date(loaded_utc) AS loaded_on", "1L AS feed_rows"
        )
        latest_rate = F.max(struct("loaded_on", "rate")).alias("winner")
        latest_df = materialize(
            semi_join(warehouse.read("fx_feed_state"), updates_df, RATE_KEY)
            .unionByName(updates_df)
            .groupBy(RATE_KEY)
            .agg(latest_rate, F.sum("feed_rows").alias("feed_rows"))
            .select(*RATE_KEY, "winner.*", "feed_rows")
        )
        warehouse.commit(
            upsert_changes(fx_rates=latest_df)
            | {"fx_feed_state": upsert(latest_df, *RATE_KEY)}
        )

    ingest_new_files(
        warehouse, "fx_rates", feed, INPUT_TABLES["staged_rows"], merge_batch
    )
    state_df = warehouse.read("fx_feed_state").drop("rate")
    current_df = warehouse.read("fx_rates").join(state_df, RATE_KEY, "left")
    return current_df.withColumn("feed_rows", zero_if_null("feed_rows"))
