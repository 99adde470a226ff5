"""Import feed lines as operational orders: validation, pricing, tax, promotions and allocation."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tillworks.functions.dates import moment
from tillworks.functions.geography import home_currency, tax_rate
from tillworks.functions.money import to_money, zero_if_null
from tillworks.functions.retail import line_gross, qty_available
from tillworks.functions.verdicts import first_reason, is_accepted
from tillworks.operators.documents import doc_number
from tillworks.operators.fx import RateLookup
from tillworks.operators.joins import join_summary
from tillworks.operators.order_buckets import (
    BUCKET,
    ORDER_REF,
    OrderBuckets,
    assign_global_counters,
    line_no,
    filter_valid_order_lines,
    over_order_window,
    raise_price_overflow,
)
from tillworks.operators.order_facts import with_product_pricing, with_promoted_category
from tillworks.operators.pricing import resolve_prices
from tillworks.operators.promotions import (
    increment_redemption_counts,
    redeem_in_sequence,
    promotion_reject_reason,
    with_promotion,
)
from tillworks.operators.stock import compute_reserved_stock
from tillworks.operators.totals import line_amounts
from tillworks.session import run_in_parallel, stage
from tillworks.settings import DEFAULT_SETTINGS, Settings

_HEADER_COLUMNS = ["buyer", "order_date", "currency_code", "code"]
_LINES_PER_BLOCK = 1_000_000


def prepare_import_lines(
    validated_lines: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    promotions: DataFrame,
    buckets: OrderBuckets,
    business_date: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the lines of fully valid and priced orders, with order totals on each line.

    Lines are merged to one per order and product, using the price of the first feed line. Order
    and line IDs are assigned from 1, sorted by order reference.
    """
    # Pack lookup values into structs with their source fields to avoid large joins in the buckets.
    # If any feed line has no price, the lookup must succeed even when the first line's price is used.
    packed_columns = {
        "buyer": struct("customer_no", "customer_id", "country_code"),
        "code": struct("promo_code", "promoted_category"),
        "first": struct("row_id", "unit_price"),
        "needs_price": isnull("unit_price"),
    }
    fallback_prices = {
        c: when(isnull("unit_price"), col(c)) for c in ("list_price", "prices")
    }
    enriched = with_product_pricing(validated_lines, products).withColumns(
        fallback_prices
    )
    aggs = dict.fromkeys(
        (*_HEADER_COLUMNS, "needs_price", "category_id", "list_price", "prices"), F.max
    )
    merged = buckets.merge_lines(
        with_promoted_category(enriched, promotions),
        aggs | {"first": F.min},
        packed_columns,
    )

    country = col("buyer.country_code")
    defaults = {
        "order_date": coalesce("order_date", lit(business_date)),
        "currency_code": coalesce(
            "currency_code", home_currency(country, settings.countries)
        ),
        "unit_price": expr("IF(needs_price, NULL, first.unit_price)"),
    }
    lines = filter_valid_order_lines(merged, _HEADER_COLUMNS).withColumns(defaults)
    priced_lines = resolve_prices(lines, RateLookup(rates), lenient=True).select(
        BUCKET,
        ORDER_REF,
        "buyer.customer_id",
        "order_date",
        "currency_code",
        "code.promo_code",
        "product_id",
        "first.row_id",
        "qty",
        coalesce("first.unit_price", "unit_price").alias("unit_price"),
        expr("price_source <> 'NONE' AS has_price"),
        tax_rate(country, col("category_id")).alias("tax_rate"),
        expr("category_id = code.promoted_category AS is_promoted"),
    )
    counters = {"order_id": col("line_no") == 1, "order_line_id": lit(True)}
    return assign_global_counters(
        _with_order_totals(priced_lines), "row_id", **counters
    )


def extract_order_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each order, since every line includes the order header and totals."""
    return lines.where("line_no = 1")


def _with_order_totals(lines: DataFrame) -> DataFrame:
    """Filter to fully priced orders and add the order totals to each line."""

    def sum_over_order(amount: Column) -> Column:
        return to_money(zero_if_null(over_order_window(F.sum(amount))))

    totals = {
        "line_no": line_no("row_id"),
        "line_count": over_order_window(count("*")),
        "subtotal": sum_over_order(line_gross()),
        "tax_total": sum_over_order(to_money(line_gross() * col("tax_rate"))),
        "category_gross": sum_over_order(when(col("is_promoted"), line_gross())),
    }
    return (
        lines.withColumn("has_price", over_order_window(every("has_price")))
        .where("has_price")
        .withColumn("unit_price", coalesce("unit_price", raise_price_overflow()))
        .withColumns(totals)
        .drop("has_price", "is_promoted")
    )


class OrderImportResult(NamedTuple):
    """Rows inserted or updated by an order import, plus the rejected promo codes."""

    orders: DataFrame
    lines: DataFrame
    redemptions: DataFrame
    refused_codes: DataFrame
    promotions: DataFrame
    stock: DataFrame


def book_orders(
    lines: DataFrame,
    promotions: DataFrame,
    stock: DataFrame,
    business_date: date,
    auto_confirm: bool = True,
    settings: Settings = DEFAULT_SETTINGS,
) -> OrderImportResult:
    """Create orders from `prepare_import_lines`, allocating capped promotions and stock in ID order.

    An order with a rejected promo code is still created, without the discount. With `auto_confirm`,
    orders are confirmed and reserve any available stock; otherwise they stay NEW.
    """
    orders = extract_order_headers(lines).select(
        ORDER_REF,
        "order_id",
        "customer_id",
        "order_date",
        "currency_code",
        "promo_code",
        "line_count",
        "subtotal",
        "tax_total",
        "category_gross",
    )
    warehouse_id = lit(settings.default_warehouse_id).cast("bigint")
    reservable_stock = stock.where(
        (col("warehouse_id") == warehouse_id) & lit(auto_confirm)
    )
    promo_results, reservations = run_in_parallel(
        orders.sparkSession,
        lambda: _redeem_promo_codes(orders, promotions),
        lambda: _compute_reservations(lines, reservable_stock),
    )
    accepted_codes = promo_results.where(is_accepted())
    redemptions = accepted_codes.select(
        "promotion_id",
        "order_id",
        "discount_applied",
        moment(business_date).alias("redeemed_utc"),
    )
    discount = to_money(zero_if_null("discount_applied"))
    new_orders = (
        orders.join(accepted_codes.drop("promo_code"), "order_id", "left")
        .join(reservations, "order_id", "left")
        .withColumns(
            {
                "order_no": doc_number("ORD", "order_date", "order_id"),
                "status": lit("CONFIRMED" if auto_confirm else "NEW"),
                "warehouse_id": warehouse_id,
                "discount_total": discount,
                "shipping_total": to_money(0),
                "grand_total": to_money(col("subtotal") - discount + col("tax_total")),
                "paid_amount": to_money(0),
                "qty_allocated": zero_if_null("served"),
                "created_utc": moment(business_date),
                "modified_utc": moment(business_date),
            }
        )
    )
    line_defaults = dict.fromkeys(
        ("line_discount", "qty_shipped", "qty_returned"), lit(0)
    )
    return OrderImportResult(
        new_orders,
        lines.withColumns(line_defaults).withColumns(line_amounts()),
        redemptions,
        promo_results.where(~is_accepted()).select(
            "order_id", "promo_code", "reject_reason"
        ),
        increment_redemption_counts(promotions, redemptions),
        compute_reserved_stock(
            lines.withColumn("warehouse_id", warehouse_id), reservable_stock
        ),
    )


def _compute_reservations(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate one warehouse's stock in line order and return the `served` quantity per order.

    Demand is aggregated by product and block of line IDs. Only blocks with stock remaining for
    the product have their lines sorted, each in its own window partition.
    """
    block_key = ["product_id", "block"]

    def preceding_sum(column: str, partition_by: list[str], order_by: str) -> Column:
        return F.sum(column).over(
            Window.partitionBy(partition_by).orderBy(order_by)
        ) - col(column)

    demand = lines.withColumn("block", expr(f"order_line_id div {_LINES_PER_BLOCK}"))
    block_supply = (
        demand.groupBy(block_key)
        .agg(F.sum("qty").alias("wanted"))
        .join(stock.where(qty_available() > 0), "product_id")
        .withColumn(
            "supply", qty_available() - preceding_sum("wanted", ["product_id"], "block")
        )
        .where("supply > 0")
        .select(*block_key, "supply")
    )
    remaining = greatest(
        col("supply") - preceding_sum("qty", block_key, "order_line_id"), lit(0)
    )
    return stage(
        demand.join(block_supply, block_key)
        .withColumn("served", least("qty", remaining))
        .where("served > 0")
        .groupBy("order_id")
        .agg(F.sum("served").alias("served"))
    )


def _redeem_promo_codes(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    claims = with_promotion(orders.where(isnotnull("promo_code")), promotions)
    results = redeem_in_sequence(
        claims.withColumn("reject_reason", promotion_reject_reason()), "order_id"
    )
    result_columns = ["promotion_id", "discount_applied", "reject_reason"]
    return stage(results.select("order_id", "promo_code", *result_columns))


def explain_rejects(rejected_lines: DataFrame) -> DataFrame:
    """Return a reject reason for each unimported line, falling back to an order-level reason."""
    invalid_orders = rejected_lines.where(~is_accepted()).select(
        ORDER_REF, lit(True).alias("is_faulty")
    )
    reason = first_reason(
        (~is_accepted(), col("reject_reason")),
        (isnull(ORDER_REF), "missing order reference"),
        (col("is_faulty"), "another line of the order was rejected"),
    ).otherwise("a line of the order has no price")
    flagged_lines = join_summary(rejected_lines, invalid_orders.distinct(), ORDER_REF)
    return flagged_lines.select("row_id", ORDER_REF, reason.alias("reject_reason"))
