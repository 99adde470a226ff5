"""Build the analytical order fact tables from the cleaned order feed.

Lines are validated individually, and an order is accepted only if none of its lines is rejected.
Amounts are checked only on accepted orders, so nothing on a rejected order can fail a job.
Order ids are ranks, so they can change between rebuilds; `external_order_ref` is the stable key.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    every,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from tillworks.functions.geography import base_tax_rate, tax_rate
from tillworks.functions.money import to_money, zero_if_null
from tillworks.functions.retail import has_status, line_gross
from tillworks.functions.verdicts import first_reason, is_accepted
from tillworks.operators.feeds import restore_content_order, compact_content_order
from tillworks.operators.fx import ANALYSIS_PLACES, RateLookup
from tillworks.operators.joins import join_summary
from tillworks.operators.masters import DERIVED_ID_FLOOR
from tillworks.operators.order_buckets import (
    BUCKET,
    ORDER_REF,
    OrderBuckets,
    assign_global_counters,
    line_no,
    over_order_window,
    raise_price_overflow,
)
from tillworks.operators.pricing import resolve_prices
from tillworks.operators.promotions import (
    DISCOUNTING_TYPES,
    discount_amount,
    promotion_reject_reason,
    with_promotion,
)
from tillworks.session import stage
from tillworks.settings import DEFAULT_SETTINGS, Settings

HEADER_FIELDS = (
    "customer_no",
    "customer_id",
    "order_date",
    "currency_code",
    "promo_code",
    "source_system",
)
_FACT_HEADER_FIELDS = ("customer_id", "order_date", "currency_code", "source_system")
_PRODUCT_PRICING_COLUMNS = ("category_id", "list_price", "prices")

# A line id is the order id followed by three digits, which limits the number of lines per order.
MAX_FACT_LINES = 1000


def _customer_reject_reason(has_customer: Column) -> Column:
    return first_reason(
        (isnull("customer_no"), "missing customer no"),
        (~has_customer, expr("concat('unknown customer ', customer_no)")),
    )


def _product_reject_reason(has_product: Column) -> Column:
    return first_reason(
        (~has_product, expr("concat('unknown sku ', coalesce(sku, '(null)'))")),
        (expr("qty IS NULL OR qty <= 0"), "bad qty"),
    )


def line_reject_reason(has_customer: Column, has_product: Column) -> Column:
    """Return the first reject reason for a cleaned feed line, or null if it is valid."""
    return coalesce(
        _customer_reject_reason(has_customer), _product_reject_reason(has_product)
    )


def validate_order_lines(
    feed: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    for_pricing: bool = False,
) -> DataFrame:
    """Join each cleaned line to its active customer and product, and add its `reject_reason`.

    With `for_pricing`, the product's category and prices are included to avoid a later join.
    """
    is_active = has_status("ACTIVE")
    pricing_columns = _PRODUCT_PRICING_COLUMNS if for_pricing else ()
    active_customers = customers.where(is_active).select(
        "customer_no", "customer_id", "country_code"
    )
    active_products = products.where(is_active).select(
        "sku", "product_id", *pricing_columns
    )
    reject_reason = coalesce(
        "_buyer_reason", _product_reject_reason(isnotnull("product_id"))
    )
    return (
        feed.join(active_customers, "customer_no", "left")
        .withColumn("_buyer_reason", _customer_reject_reason(isnotnull("customer_id")))
        .join(active_products, "sku", "left")
        .withColumn("reject_reason", reject_reason)
        .drop("_buyer_reason")
    )


def with_product_pricing(validated: DataFrame, products: DataFrame) -> DataFrame:
    """Join the product's category and prices onto the lines, unless they are already present."""
    if {*_PRODUCT_PRICING_COLUMNS} <= {*validated.columns}:
        return validated
    return validated.join(
        products.select("product_id", *_PRODUCT_PRICING_COLUMNS), "product_id", "left"
    )


def build_accepted_order_headers(validated: DataFrame, default_date: date) -> DataFrame:
    """Build one header for each order that has no rejected lines.

    Lines may have conflicting header values, so each field takes its maximum. Orders with no
    parseable date use `default_date`.
    """
    header_aggs = [
        F.max(name).alias(name) for name in HEADER_FIELDS if name in validated.columns
    ]
    return (
        validated.where(isnotnull(ORDER_REF))
        .groupBy(ORDER_REF)
        .agg(
            *header_aggs,
            count("*").alias("line_count"),
            every(is_accepted()).alias("is_clean"),
        )
        .where("is_clean")
        .drop("is_clean")
        .withColumn("order_date", coalesce("order_date", lit(default_date)))
    )


def filter_accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the validated lines of accepted orders."""
    lines_with_ref = validated.where(isnotnull(ORDER_REF))
    rejected_refs = lines_with_ref.where(~is_accepted()).select(ORDER_REF).distinct()
    return join_summary(lines_with_ref, rejected_refs, ORDER_REF, "left_anti")


def with_price_and_tax(
    lines: DataFrame, products: DataFrame, rates: DataFrame, lenient: bool = False
) -> DataFrame:
    """Add a price and tax rate to each validated line, using its own customer, date and currency."""
    country = col("country_code")
    rate_lookup = RateLookup(rates, ANALYSIS_PLACES)
    priced = resolve_prices(
        with_product_pricing(lines, products), rate_lookup, lenient=lenient
    )
    return priced.withColumns(
        {
            "base_tax_rate": base_tax_rate(country),
            "tax_rate": tax_rate(country, col("category_id")),
        }
    )


def price_order_lines(
    validated: DataFrame, products: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the lines of accepted orders with their prices and tax rates."""
    return with_price_and_tax(filter_accepted_lines(validated), products, rates).select(
        "row_id",
        ORDER_REF,
        "customer_id",
        "order_date",
        "product_id",
        "qty",
        "unit_price",
        "price_source",
        "base_tax_rate",
        "tax_rate",
    )


def with_promoted_category(df: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add the `promoted_category` for each row's promo code, if it has one."""
    promo_categories = promotions.selectExpr(
        "promo_code", "category_id AS promoted_category"
    )
    return df.join(promo_categories, "promo_code", "left")


def _unchecked_gross() -> Column:
    """Return a line's gross in an overflow-safe type, for use while its order may still be rejected."""
    return expr("unit_price * qty")


def price_and_merge_lines(
    validated: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    promotions: DataFrame,
    buckets: OrderBuckets,
) -> DataFrame:
    """Price and merge lines per order and product for both fact tables, scanning `validated` once.

    A merged line takes the price and tax rate of its first feed line in content order, and `quoted`
    sums the gross of all its feed lines. Rejected lines stay unmerged, with their id in `rejected_row`.
    """
    priced = with_price_and_tax(
        compact_content_order(validated), products, rates, lenient=True
    )
    lines = with_promoted_category(priced, promotions).withColumn(
        "overflows", expr("unit_price IS NULL AND price_source <> 'NONE'")
    )
    derived_columns = {
        "first": struct(
            restore_content_order().alias("turn"), "unit_price", "tax_rate"
        ),
        "quoted": _unchecked_gross(),
        "code": struct("promo_code", "promoted_category"),
        "rejected_row": when(~is_accepted() & ~buckets.is_oversized(), col("row_id")),
    }
    max_agg_columns = (
        *_FACT_HEADER_FIELDS,
        "code",
        "category_id",
        "overflows",
        "reject_reason",
    )
    agg_funcs = dict.fromkeys(max_agg_columns, F.max) | {
        "first": F.min,
        "quoted": F.sum,
    }
    merged = buckets.merge_lines(
        lines, agg_funcs, derived_columns, apart=["rejected_row"]
    )
    return merged.select("*", "first.*").drop("first")


def number_orders(merged: DataFrame) -> DataFrame:
    """Validate, total and number the orders within their buckets; a no-op if already numbered.

    The first line of an accepted order carries its `header`. Rejected orders keep only their invalid
    lines. The result is checkpointed, so both fact tables and `rejected_lines` can reuse it.
    """
    if "order_id" in merged.columns:
        return merged
    is_clean = col("is_clean")
    is_first_line = col("line_no") == 1
    flagged = (
        merged.withColumns(
            {
                "is_clean": over_order_window(every("is_clean")),
                "code": over_order_window(F.max("code")),
            }
        )
        .where(is_clean | isnotnull("rejected_row"))
        .withColumn("unit_price", when(is_clean, col("unit_price")))
    )
    is_promoted = col("category_id") == col("code.promoted_category")
    header_aggs = {
        name: F.max(name) for name in (*_FACT_HEADER_FIELDS, "overflows")
    } | {
        "quoted": F.sum("quoted"),
        "category_gross": F.sum(when(is_promoted, col("quoted")).otherwise(0)),
        "billed": F.sum(line_gross()),
        "tax_total": F.sum(to_money(line_gross() * col("tax_rate"))),
    }
    header = struct(
        "code.promo_code",
        *(over_order_window(agg).alias(name) for name, agg in header_aggs.items()),
    )
    with_headers = flagged.withColumns(
        {"header": header, "line_no": when(is_clean, line_no("turn"))}
    )
    lines = with_headers.select(
        BUCKET,
        ORDER_REF,
        "turn",
        "line_no",
        "product_id",
        "qty",
        "unit_price",
        "tax_rate",
        "overflows",
        "rejected_row",
        "reject_reason",
        when(is_first_line, col("header")).alias("header"),
    )
    return assign_global_counters(lines, "turn", order_id=is_first_line)


def rejected_lines(
    merged: DataFrame, validated: DataFrame, buckets: OrderBuckets
) -> DataFrame:
    """Return the `row_id`, order reference and `reject_reason` of each rejected line.

    Only lines that `merged` does not track individually are revalidated: those with no order
    reference, and those of oversized orders.
    """
    tracked_rejects = merged.where(isnotnull("rejected_row")).withColumnRenamed(
        "rejected_row", "row_id"
    )
    untracked_rejects = validated.where(
        isnull(ORDER_REF) | buckets.is_oversized()
    ).where(~is_accepted())
    output_columns = ["row_id", ORDER_REF, "reject_reason"]
    return tracked_rejects.select(output_columns).union(
        untracked_rejects.select(output_columns)
    )


def order_lines_fact(merged: DataFrame) -> DataFrame:
    """Build the order lines fact table from the merged lines of accepted orders, adding ids and tax.

    An order with more than `MAX_FACT_LINES` products fails the job to prevent duplicate ids.
    """
    error_message = concat(
        lit(f"More than {MAX_FACT_LINES} products on order "), ORDER_REF
    )
    overflow_checks = first_reason(
        (col("line_no") > MAX_FACT_LINES, raise_error(error_message)),
        (col("overflows"), raise_price_overflow()),
    )
    lines = (
        number_orders(merged)
        .where(isnotnull("line_no"))
        .withColumns(
            {
                "order_id": col("order_id") + DERIVED_ID_FLOOR,
                "line_no": overflow_checks.otherwise(col("line_no")),
                "line_tax": to_money(line_gross() * col("tax_rate")),
            }
        )
    )
    return lines.select(
        (col("order_id") * MAX_FACT_LINES + col("line_no")).alias("order_line_id"),
        "order_id",
        "line_no",
        "product_id",
        "qty",
        "unit_price",
        to_money(0).alias("line_discount"),
        "tax_rate",
        "line_tax",
        to_money(line_gross() + col("line_tax")).alias("line_total"),
    )


def _apply_discounts(
    orders: DataFrame, promotions: DataFrame, category_fallback: bool
) -> DataFrame:
    """Validate each order's promo code and compute its discount from `subtotal` or `category_gross`."""
    is_order_level = isnull("category_id")
    if category_fallback:
        is_order_level |= zero_if_null("category_gross") == 0
    discount_base = when(is_order_level, col("subtotal")).otherwise(
        col("category_gross")
    )
    invalid_reason = when(isnotnull("promo_code"), promotion_reject_reason())
    is_discountable = col("promo_type").isin(*DISCOUNTING_TYPES) & isnotnull("subtotal")
    discount = when(
        isnull("invalid_reason") & is_discountable, discount_amount(discount_base)
    ).otherwise(0)
    return (
        with_promotion(orders, promotions)
        .withColumn("invalid_reason", invalid_reason)
        .withColumn("discount_total", to_money(discount))
    )


def evaluate_order_promotions(
    validated: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    promotions: DataFrame,
    default_date: date,
    category_fallback: bool = True,
) -> DataFrame:
    """Validate the promo code and compute the discount for each accepted order that has a code.

    Codes are not redeemed, so this does not count toward usage limits. With `category_fallback`, a
    category percentage discount applies to the whole order if it has no items in that category.
    """
    orders = build_accepted_order_headers(validated, default_date).where(
        isnotnull("promo_code")
    )
    promo_orders = orders.select(ORDER_REF, "order_date", "promo_code")
    promo_orders = stage(with_promoted_category(promo_orders, promotions))
    promo_categories = promo_orders.select(ORDER_REF, "promoted_category")
    order_totals = (
        with_price_and_tax(validated.join(promo_categories, ORDER_REF), products, rates)
        .withColumn("quoted", line_gross())
        .groupBy(ORDER_REF)
        .agg(
            to_money(F.sum("quoted")).alias("subtotal"),
            expr(
                "sum(IF(category_id = promoted_category, quoted, 0)) AS category_gross"
            ),
        )
    )
    return _apply_discounts(
        promo_orders.join(order_totals, ORDER_REF), promotions, category_fallback
    ).select(ORDER_REF, "promotion_id", "invalid_reason", "subtotal", "discount_total")


def orders_fact(
    merged: DataFrame,
    promotions: DataFrame,
    default_date: date,
    settings: Settings = DEFAULT_SETTINGS,
    category_fallback: bool = True,
) -> DataFrame:
    """Build the orders fact table: a CONFIRMED row per accepted order, with totals and promo outcome."""
    overflow_check = when(col("overflows"), raise_price_overflow())
    headers = (
        number_orders(merged)
        .where("line_no = 1")
        .select("order_id", ORDER_REF, "header.*")
    )
    orders = headers.withColumns(
        {
            "order_id": col("order_id") + DERIVED_ID_FLOOR,
            "order_date": coalesce(overflow_check, "order_date", lit(default_date)),
            "subtotal": to_money(col("quoted")),
            "billed": to_money(zero_if_null("billed")),
            "tax_total": to_money(zero_if_null("tax_total")),
        }
    )
    discounted = _apply_discounts(orders, promotions, category_fallback)
    return discounted.select(
        "order_id",
        format_string("ORD-%08d", "order_id").alias("order_no"),
        ORDER_REF,
        "customer_id",
        "order_date",
        lit("CONFIRMED").alias("status"),
        "currency_code",
        "promotion_id",
        col("billed").alias("subtotal"),
        "discount_total",
        "tax_total",
        to_money(0).alias("shipping_total"),
        to_money(expr("billed - discount_total + tax_total")).alias("grand_total"),
        lit(settings.default_warehouse_id).cast("bigint").alias("warehouse_id"),
        "source_system",
        col("invalid_reason").alias("promo_reject_reason"),
    )
