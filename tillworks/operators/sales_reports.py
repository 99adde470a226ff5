"""Sales reports. Amounts are summed as billed unless a report states that they are in USD."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    row_number,
    when,
    year,
)

from tillworks.functions.dates import month_start
from tillworks.functions.money import (
    convert_currency,
    divide,
    to_money,
    zero_if_null,
    total,
)
from tillworks.functions.retail import (
    LAPSE_DAYS,
    value_at_cost,
    is_reportable,
    line_gross,
    order_placed_date,
)
from tillworks.functions.verdicts import first_reason
from tillworks.operators.fx import ANALYSIS_PLACES, RateLookup
from tillworks.operators.joins import union_all
from tillworks.operators.products import CATEGORY
from tillworks.operators.totals import discount_share, order_gross

VIP_SPEND_USD = 12_000

# 2^14 registers give distinct counts a standard error of 0.8%.
_BUYER_SKETCH_BITS = 14

# Keeps the rank error of a quantile near 0.02% of the group.
_QUANTILE_SKETCH_SIZE = 16_384


def _join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join lines to products to add cost and category; a null category becomes 0."""
    product_lookup = products.select(
        "product_id", zero_if_null("category_id").alias("category_id"), "unit_cost"
    )
    return lines.join(product_lookup, "product_id")


def _filter_warehouse_orders(orders: DataFrame) -> DataFrame:
    return orders.where(is_reportable() & isnotnull("warehouse_id")).select(
        "order_id",
        order_placed_date().alias("summary_date"),
        "warehouse_id",
        "discount_total",
    )


def _aggregate_daily_sales(sales_lines: DataFrame, discount: Column) -> DataFrame:
    grain = ["summary_date", "warehouse_id", "category_id"]
    per_order = sales_lines.groupBy(*grain, "order_id").agg(
        F.sum("qty").alias("units"),
        F.sum(line_gross()).alias("gross"),
        F.sum(discount).alias("discount"),
        F.sum(value_at_cost("qty")).alias("cost"),
    )
    net = total("gross") - total("discount")
    return per_order.groupBy(grain).agg(
        F.count("*").alias("order_count"),
        F.sum("units").alias("units_sold"),
        total("gross").alias("gross_revenue"),
        total("discount").alias("discount_total"),
        to_money(net).alias("net_revenue"),
        to_money(net - total("cost")).alias("est_margin"),
    )


def build_billed_daily_sales(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by day, warehouse and category, net of line discounts only."""
    sales_lines = _join_products(lines, products).join(
        _filter_warehouse_orders(orders), "order_id"
    )
    return _aggregate_daily_sales(sales_lines, col("line_discount"))


def daily_sales_summary(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by day, warehouse and category, prorating header discounts across lines."""
    enriched_lines = _join_products(lines, products)
    warehouse_orders = _filter_warehouse_orders(orders)
    has_discount = zero_if_null("discount_total") != 0
    discounted = warehouse_orders.where(has_discount)
    gross = order_gross(enriched_lines.join(discounted, "order_id", "left_semi"))
    headers = union_all(
        warehouse_orders.where(~has_discount),
        discounted.join(gross, "order_id", "left"),
    )
    share = zero_if_null(discount_share(col("order_gross")))
    return _aggregate_daily_sales(
        enriched_lines.join(headers, "order_id"), col("line_discount") + share
    )


def product_revenue(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each product's revenue net of line discounts, units, and first and last order dates."""
    order_dates = orders.where(is_reportable()).select(
        "order_id", order_placed_date().alias("day")
    )
    sales = (
        lines.join(order_dates, "order_id")
        .groupBy("product_id")
        .agg(
            total(line_gross() - col("line_discount")).alias("net_revenue"),
            F.sum("qty").alias("units_sold"),
            F.min("day").alias("first_order_date"),
            F.max("day").alias("last_order_date"),
        )
    )
    return products.select("product_id", "product_name", "category_id").join(
        sales, "product_id"
    )


def _rank_top_n(
    revenue: DataFrame, key_col: str, name_col: str, count: int
) -> DataFrame:
    """Rank the top `count` rows by net revenue, applying the limit before the global window."""
    sort_order = [desc("net_revenue"), key_col]
    rank = row_number().over(Window.orderBy(sort_order)).alias("revenue_rank")
    top_rows = revenue.orderBy(sort_order).limit(count)
    return top_rows.select(key_col, rank, name_col, "net_revenue", "units_sold")


def _filter_by_category(df: DataFrame, category_id: int | None) -> DataFrame:
    return df if category_id is None else df.where(col("category_id") == category_id)


def rank_top_products(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    start_date: date,
    end_date: date,
    count: int = 20,
    category_id: int | None = None,
) -> DataFrame:
    """Rank the top products by net revenue in an inclusive date range; ties go to the lower id."""
    period_orders = orders.where(order_placed_date().between(start_date, end_date))
    revenue = product_revenue(
        period_orders, lines, _filter_by_category(products, category_id)
    )
    return _rank_top_n(revenue, "product_id", "product_name", count)


def rank_top_categories(
    daily_sales: DataFrame,
    products: DataFrame,
    start_date: date,
    end_date: date,
    count: int = 20,
    category_id: int | None = None,
) -> DataFrame:
    """Rank the top categories by net revenue in an inclusive date range, using `daily_sales`."""
    revenue = (
        _filter_by_category(daily_sales, category_id)
        .where(col("summary_date").between(start_date, end_date))
        .groupBy("category_id")
        .agg(
            total("net_revenue").alias("net_revenue"),
            F.sum("units_sold").alias("units_sold"),
        )
        .join(CATEGORY.members(products), "category_id")
    )
    return _rank_top_n(revenue, "category_id", "category_name", count)


def customer_ltv(orders: DataFrame, rates: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's lifetime spend in USD, LTV score (halved if lapsed) and segment.

    `as_of` only determines which customers have lapsed; later orders are still included.
    """
    sales = orders.where(is_reportable()).select(
        "customer_id", order_placed_date().alias("day"), "currency_code", "grand_total"
    )
    customer_totals = (
        RateLookup(rates, ANALYSIS_PLACES)
        .attach(sales, "day")
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first_order_date"),
            F.max("day").alias("last_order_date"),
            F.count("*").alias("order_count"),
            total(convert_currency(col("grand_total"), col("fx.rate"))).alias(
                "total_net_spend"
            ),
        )
    )
    spend = col("total_net_spend")
    order_count = col("order_count")
    is_lapsed = datediff(lit(as_of), "last_order_date") > LAPSE_DAYS
    score = when(is_lapsed, spend * Decimal("0.5")).otherwise(spend)
    segment = first_reason(
        (spend >= VIP_SPEND_USD, "VIP"),
        (is_lapsed, "LAPSED"),
        (order_count == 1, "NEW"),
    )
    return customer_totals.select(
        "*",
        to_money(divide(spend, order_count)).alias("avg_order_value"),
        score.cast("decimal(18,2)").alias("ltv_score"),
        segment.otherwise("REGULAR").alias("segment"),
    )


def estimate_distinct_buyers(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate distinct buyers per category for each month and its trailing 12-month window.

    Distinct counts are not additive, but HLL sketches can be merged, so the lines are read once.
    """
    buyers = orders.where(is_reportable()).select(
        "order_id", "customer_id", month_start("order_date").alias("month_start")
    )
    monthly_sketches = (
        _join_products(lines, products)
        .join(buyers, "order_id")
        .groupBy("month_start", "category_id")
        .agg(
            F.count("*").alias("line_count"),
            hll_sketch_agg("customer_id", _BUYER_SKETCH_BITS).alias("sketch"),
        )
    )
    # Each window partition has one row per calendar month, regardless of the category's volume.
    month_number = year("month_start") * 12 + month("month_start")
    trailing_12m = (
        Window.partitionBy("category_id").orderBy(month_number).rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "month_start",
        "category_id",
        "line_count",
        hll_sketch_estimate("sketch").alias("buyers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_12m)).alias(
            "buyers_12m"
        ),
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and currency.

    Totals are scaled by 10,000 and sketched as integers rather than floats, so every estimate
    exactly matches an actual order total.
    """
    scaled_total = (col("grand_total") * 10_000).cast("bigint")
    monthly_sketches = (
        orders.where(is_reportable())
        .groupBy(month_start("order_date").alias("month_start"), "currency_code")
        .agg(
            F.count("*").alias("order_count"),
            kll_sketch_agg_bigint(scaled_total, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_percentile(percent: int) -> Column:
        estimate = kll_sketch_get_quantile_bigint("sketch", lit(percent / 100))
        return to_money(estimate * Decimal("0.0001")).alias(f"p{percent}")

    return monthly_sketches.select("*", *map(estimate_percentile, (50, 90, 99))).drop(
        "sketch"
    )
