"""Release scheduling for pending order lines.

Each daily intake releases an order's pending lines only if all of them pass validation that day.
Customers and products are only ever added, so a valid line stays valid. Each line therefore blocks
its order from its arrival date until it becomes valid, and an order is released at the end of each
run of overlapping intervals. Merging these intervals gives all release dates at once, without
iterating over days.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillworks.functions.dates import date_literal
from tillworks.functions.money import zero_if_null
from tillworks.functions.verdicts import is_true
from tillworks.operators.joins import join_summary, union_all
from tillworks.operators.order_buckets import ORDER_REF
from tillworks.operators.order_facts import line_reject_reason

MAX_DATE = date.max

_MIN_DATE_SQL = "DATE'0001-01-01'"


def get_valid_from_dates(master: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Return the date from which each key is valid for ordering, as `<key>_from`.

    Active master rows are valid on any date. A key missing from the master is valid from the date
    it first appears in the cleaned feed.
    """
    combined = union_all(master.select(key, "status"), feed.select(key, "loaded_utc"))
    valid_from_sql = f"""CASE WHEN count(status) = 0 THEN min(to_date(loaded_utc))
                     WHEN bool_or(status = 'ACTIVE') THEN {_MIN_DATE_SQL} END"""
    return combined.groupBy(key).agg(expr(valid_from_sql).alias(f"{key}_from"))


def schedule_releases(
    pending_lines: DataFrame,
    customers: DataFrame,
    skus: DataFrame,
    released: DataFrame,
    start_date: date,
    open_date: date,
) -> DataFrame:
    """Schedule releases from `start_date` up to but excluding `open_date`, which is still loading.

    `pending_lines` are cleaned lines with an `arrived_on` date; `customers` and `skus` come from
    `get_valid_from_dates`. Each line gets either `released_on` and a `release_no` that continues
    its order's sequence in `released`, or a `reject_reason` explaining why it is still pending.
    """
    cutoff = date_literal(open_date)
    is_valid_sql = "customer_no_from IS NOT NULL AND sku_from IS NOT NULL AND qty > 0"
    ready_date = when(
        expr(is_valid_sql), greatest("waiting_since", "customer_no_from", "sku_from")
    )
    enriched_lines = (
        pending_lines.withColumn(
            "waiting_since", greatest("arrived_on", date_literal(start_date))
        )
        .join(customers, "customer_no", "left")
        .join(skus, "sku", "left")
    )
    arrivals = (
        enriched_lines.where(isnotnull(ORDER_REF))
        .groupBy(ORDER_REF, "waiting_since")
        .agg(F.max(ready_date.otherwise(date_literal(MAX_DATE))).alias("ready_on"))
    )
    last_releases = released.groupBy(ORDER_REF).agg(
        F.max("release_no").alias("earlier")
    )
    releases = (
        _compute_release_dates(arrivals)
        .where(col("released_on") < cutoff)
        .join(last_releases, ORDER_REF, "left")
        .withColumn("release_no", col("release_no") + zero_if_null("earlier"))
    )
    line_reason = line_reject_reason(
        is_true(col("customer_no_from") < cutoff), is_true(col("sku_from") < cutoff)
    )
    missing_ref_reason = when(isnull(ORDER_REF), "missing order reference")
    reason = coalesce(
        line_reason, missing_ref_reason, lit("waiting for the rest of its order")
    )
    return join_summary(enriched_lines, releases, [ORDER_REF, "waiting_since"]).select(
        *pending_lines.columns,
        "released_on",
        "release_no",
        when(isnull("released_on"), reason).alias("reject_reason"),
    )


def _compute_release_dates(arrivals: DataFrame) -> DataFrame:
    # Window partitions stay small: an order has at most one row per day, regardless of line count.
    order_window = Window.partitionBy(ORDER_REF)
    arrival_window = order_window.orderBy("waiting_since")
    blocked_until = F.max("ready_on").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_release = ~is_true(col("waiting_since") <= blocked_until)
    numbered = arrivals.withColumn("starts", is_new_release).withColumn(
        "release_no", count_if("starts").over(arrival_window).cast("int")
    )
    released_on = (
        F.max("ready_on").over(order_window.orderBy("release_no")).alias("released_on")
    )
    return numbered.select(ORDER_REF, "waiting_since", "release_no", released_on)
