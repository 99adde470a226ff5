"""Build the shop order fact table from six raw text feeds.

Source amounts are in whole copper (100 copper = 1 gold). Ids are matched exactly, without trimming.
Duplicate ids are resolved by keeping the most recently ingested row.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    to_date,
    when,
)

from tillworks.functions.dates import moment, month_start
from tillworks.functions.money import zero_if_null
from tillworks.functions.text import (
    normalize_text,
    parse_date,
    parse_rounded,
    parse_time,
    titled,
)
from tillworks.functions.verdicts import first_reason, is_true
from tillworks.operators.joins import top_row_per_key, join_summary

GOLD = "decimal(18,2)"


def _parse_number_or_zero(column: str) -> Column:
    return zero_if_null(parse_rounded(column))


def _copper_and_gold_columns(prefix: str, copper: Column) -> list[Column]:
    gold = (copper * Decimal("0.01")).cast(GOLD)
    return [copper.alias(f"{prefix}_copper"), gold.alias(f"{prefix}_gold")]


def _deduplicate_latest(raw: DataFrame, key_col: str) -> DataFrame:
    return top_row_per_key(
        raw.where(isnotnull(key_col)).drop("loaded_utc"), [key_col], "row_id"
    )


def clean_shop_orders(raw: DataFrame) -> DataFrame:
    """Deduplicate and parse raw orders; an unparseable discount defaults to 0."""
    return _deduplicate_latest(raw, "order_id").select(
        "order_id",
        "customer_id",
        "shop_id",
        parse_time("ordered_at").alias("ordered_at"),
        normalize_text("status").alias("order_status"),
        normalize_text("channel").alias("order_channel"),
        *_copper_and_gold_columns("discount", _parse_number_or_zero("discount_copper")),
    )


def aggregate_order_items(raw: DataFrame) -> DataFrame:
    """Aggregate quantity, lines, distinct products and gross per order; unparseable numbers are 0."""
    quantity = _parse_number_or_zero("quantity")
    return raw.groupBy("order_id").agg(
        F.sum(quantity).alias("item_quantity"),
        count("*").alias("line_count"),
        count_distinct("potion_sku").alias("distinct_potions"),
        *_copper_and_gold_columns(
            "gross_revenue",
            F.sum(quantity * _parse_number_or_zero("unit_price_copper")),
        ),
    )


def aggregate_order_payments(raw: DataFrame) -> DataFrame:
    """Sum successful payments per order, with the count and latest timestamp of all attempts."""
    is_successful = is_true(normalize_text("status") == "success")
    paid_amount = F.sum(
        when(is_successful, _parse_number_or_zero("amount_copper")).otherwise(0)
    )
    return raw.groupBy("order_id").agg(
        *_copper_and_gold_columns("paid_amount", paid_amount),
        F.max(parse_time("paid_at")).alias("latest_paid_at"),
        count("*").alias("payment_attempt_count"),
        bool_or(is_successful).alias("is_paid"),
    )


def get_current_memberships(raw: DataFrame) -> DataFrame:
    """Return each customer's guild membership with the latest end date, even if it has expired.

    A null end date is treated as 2999-12-31. Ties are broken by latest start date and then highest
    id, with nulls ranking highest.
    """
    start_date = parse_date("valid_from")
    sort_key = struct(
        coalesce(parse_date("valid_to"), expr("DATE'2999-12-31'")),
        start_date.isNull(),
        start_date,
        isnull("membership_id"),
        "membership_id",
        "row_id",
    )
    memberships = raw.where(isnotnull("customer_id")).drop("loaded_utc")
    current = top_row_per_key(memberships, ["customer_id"], sort_key)
    return current.select(
        "customer_id", "guild_id", normalize_text("tier").alias("guild_tier")
    )


def clean_shop_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate and parse raw customers, expanding the region abbreviation."""
    region = when(normalize_text("home_region") == "nr", "Northern Reaches")
    return _deduplicate_latest(raw, "customer_id").select(
        "customer_id",
        col("full_name").alias("customer_name"),
        normalize_text("email").alias("customer_email"),
        region.otherwise(titled("home_region")).alias("home_region"),
        titled("favored_discipline").alias("favored_discipline"),
        parse_date("signed_up_at").alias("signed_up_at"),
        parse_rounded("birth_year", "int").alias("birth_year"),
    )


def clean_shops(raw: DataFrame) -> DataFrame:
    """Deduplicate and parse raw shops."""
    return _deduplicate_latest(raw, "shop_id").select(
        "shop_id",
        "shop_name",
        col("city").alias("shop_city"),
        titled("region").alias("shop_region"),
        parse_date("opened_at").alias("opened_at"),
    )


def order_profitability(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    memberships: DataFrame,
    shops: DataFrame,
    loaded_at: datetime,
) -> DataFrame:
    """Build one fact row per order from the raw feeds; columns from unmatched feeds are null."""
    fact = (
        clean_shop_orders(orders)
        .join(aggregate_order_items(items), "order_id", "left")
        .join(aggregate_order_payments(payments), "order_id", "left")
    )
    customer_dim = clean_shop_customers(customers).join(
        get_current_memberships(memberships), "customer_id", "full"
    )
    fact = join_summary(
        fact.join(customer_dim, "customer_id", "left"), clean_shops(shops), "shop_id"
    )
    payment_state = first_reason(
        (col("is_paid"), "paid"),
        (col("order_status").isin("cancelled", "canceled"), "cancelled"),
    )
    return fact.select(
        "order_id",
        "customer_id",
        "customer_name",
        "customer_email",
        "home_region",
        "favored_discipline",
        "guild_id",
        "guild_tier",
        "shop_id",
        "shop_name",
        "shop_city",
        "shop_region",
        "ordered_at",
        to_date("ordered_at").alias("ordered_date"),
        "order_status",
        "order_channel",
        "item_quantity",
        "line_count",
        "distinct_potions",
        "gross_revenue_copper",
        "gross_revenue_gold",
        "discount_copper",
        "discount_gold",
        *_copper_and_gold_columns(
            "net_revenue", expr("gross_revenue_copper - discount_copper")
        ),
        "paid_amount_copper",
        "paid_amount_gold",
        "latest_paid_at",
        "payment_attempt_count",
        payment_state.otherwise("unpaid").alias("payment_state"),
        is_true(expr("home_region = shop_region")).alias("is_home_region_order"),
        moment(loaded_at).alias("loaded_at"),
    )


def aggregate_shop_order_metrics(fact: DataFrame) -> DataFrame:
    """Aggregate order counts and revenue by month, region, channel and payment state."""
    amount_cols = (
        "gross_revenue_gold",
        "discount_gold",
        "net_revenue_gold",
        "paid_amount_gold",
    )
    month = month_start("ordered_date").alias("order_month")
    return fact.groupBy(month, "shop_region", "order_channel", "payment_state").agg(
        count("*").alias("order_count"),
        zero_if_null(F.sum("item_quantity")).alias("item_quantity"),
        *(zero_if_null(F.sum(name)).cast(GOLD).alias(name) for name in amount_cols),
        count_if("is_home_region_order").alias("home_region_orders"),
    )
