"""Batch processing of requests to create orders and add order lines."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)

from tillworks.functions.geography import home_currency, tax_rate
from tillworks.functions.money import to_money, zero_if_null
from tillworks.functions.retail import has_status, order_placed_date
from tillworks.functions.verdicts import first_reason, is_accepted, outcome
from tillworks.operators.addresses import select_default_ship_addresses
from tillworks.operators.documents import doc_number, number_accepted_requests
from tillworks.operators.fx import RateLookup
from tillworks.operators.joins import (
    top_row_per_key,
    join_summary,
    semi_join,
    upsert,
    union_all,
)
from tillworks.operators.pricing import resolve_prices
from tillworks.operators.sequencing import add_global_row_number, add_preceding_sums
from tillworks.operators.totals import recalc_totals
from tillworks.session import run_in_parallel, materialize
from tillworks.settings import DEFAULT_SETTINGS, Settings

EDITABLE_STATUSES = ("NEW", "CONFIRMED")

_AMOUNT_COLUMNS = (
    "subtotal",
    "discount_total",
    "tax_total",
    "shipping_total",
    "grand_total",
)
_ORDER_PRODUCT_KEY = ["order_id", "product_id"]


class CreateOrdersResult(NamedTuple):
    """The outcome of each request, and the order headers created for accepted requests."""

    outcomes: DataFrame
    orders: DataFrame


def create_orders(
    requests: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    last_order_id: int,
    settings: Settings = DEFAULT_SETTINGS,
) -> CreateOrdersResult:
    """Create an empty order for each request whose customer is active.

    Currency and shipping address default to the customer's home currency and default shipping
    address. The billing address defaults to the order's shipping address.
    """
    active_customers = customers.where(has_status("ACTIVE"))
    customer_defaults = active_customers.join(
        select_default_ship_addresses(addresses), "customer_id", "left"
    ).select(
        "customer_id",
        "status",
        home_currency(col("country_code"), settings.countries).alias("home_currency"),
        "default_address_id",
    )
    ship_to = coalesce("ship_address_id", "default_address_id")
    validated = join_summary(requests, customer_defaults, "customer_id").select(
        "request_id",
        "requested_utc",
        when(isnull("status"), "Customer not found or not active").alias(
            "reject_reason"
        ),
        "customer_id",
        coalesce("currency_code", "home_currency").alias("currency_code"),
        ship_to.alias("ship_address_id"),
        coalesce("bill_address_id", ship_to).alias("bill_address_id"),
    )
    numbered = number_accepted_requests(
        validated, "order_id", last_order_id
    ).withColumn("order_no", doc_number("ORD", "requested_utc", "order_id"))
    orders = numbered.where(is_accepted()).withColumns(
        {
            "status": lit("NEW"),
            "warehouse_id": lit(settings.default_warehouse_id).cast("bigint"),
            **dict.fromkeys((*_AMOUNT_COLUMNS, "paid_amount"), to_money(0)),
            **dict.fromkeys(
                ("order_date", "created_utc", "modified_utc"), col("requested_utc")
            ),
        }
    )
    outcome_columns = outcome(
        "order_id",
        "order_no",
        "customer_id",
        "currency_code",
        "ship_address_id",
        "bill_address_id",
    )
    return CreateOrdersResult(numbered.select(outcome_columns), orders)


class AddLinesResult(NamedTuple):
    """The outcome of each request, the orders with recalculated totals, and all of their lines."""

    outcomes: DataFrame
    orders: DataFrame
    lines: DataFrame


def price_line_additions(
    requests: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Enrich add-line requests with the order's `status`, a unit price and a tax rate."""
    headers = orders.join(
        customers.select("customer_id", "country_code"), "customer_id"
    ).select(
        "order_id",
        "status",
        order_placed_date().alias("order_date"),
        "currency_code",
        "country_code",
    )
    active_products = products.where(has_status("ACTIVE")).select(
        "product_id", "sku", "category_id", "list_price", "prices"
    )
    enriched = (
        requests.select(
            "request_id", "requested_utc", *_ORDER_PRODUCT_KEY, "qty", "override_price"
        )
        .join(headers, "order_id", "left")
        .join(active_products, "product_id", "left")
    )
    return resolve_prices(enriched, RateLookup(rates), "override_price").select(
        "request_id",
        "requested_utc",
        *_ORDER_PRODUCT_KEY,
        "qty",
        "status",
        "unit_price",
        isnotnull("sku").alias("is_sold"),
        tax_rate(col("country_code"), col("category_id")).alias("tax_rate"),
    )


def addition_reject_reason() -> Column:
    """Return the reject reason for a priced add-line request, or null if it is valid."""
    return first_reason(
        (expr("qty IS NULL OR qty <= 0"), "Qty must be positive"),
        (isnull("status"), "Order not found"),
        (~has_status(*EDITABLE_STATUSES), "Order not editable in current status"),
        (~col("is_sold"), "Product not found or discontinued"),
        (isnull("unit_price"), "Could not resolve price for product"),
    )


def resolve_target_lines(
    additions: DataFrame, lines: DataFrame, last_line_id: int
) -> DataFrame:
    """Resolve the target line for each order and product, before any additions are applied.

    The target is the product's first existing line, or else a new zero-quantity line with the first
    addition's price and tax rate. `added` holds the total quantity to add.
    """
    addition_totals = additions.groupBy(_ORDER_PRODUCT_KEY).agg(
        F.min("request_id").alias("first_request"),
        min_by("unit_price", "request_id").alias("first_price"),
        min_by("tax_rate", "request_id").alias("first_tax_rate"),
        F.sum("qty").alias("added"),
    )
    existing_lines = top_row_per_key(
        lines, _ORDER_PRODUCT_KEY, bitwise_not("order_line_id")
    )
    is_existing = isnotnull("order_line_id")
    numbered = add_global_row_number(
        addition_totals.join(existing_lines, _ORDER_PRODUCT_KEY, "left"),
        [is_existing, "order_id", "first_request"],
        "new_id",
        last_line_id,
    )
    line_offsets = (
        union_all(
            lines.select("order_id", "line_no"), numbered.select("order_id", "new_id")
        )
        .groupBy("order_id")
        .agg((zero_if_null(F.max("line_no")) + 1 - F.min("new_id")).alias("line_shift"))
    )
    target_lines = join_summary(numbered, line_offsets, "order_id").withColumns(
        {
            "order_line_id": coalesce("order_line_id", "new_id"),
            "line_no": expr("coalesce(line_no, CAST(new_id + line_shift AS int))"),
            "unit_price": coalesce("unit_price", "first_price"),
            "tax_rate": coalesce("tax_rate", "first_tax_rate"),
            **{
                name: zero_if_null(name)
                for name in ("qty", "qty_shipped", "qty_returned")
            },
            **{
                name: zero_if_null(name)
                for name in ("line_discount", "line_tax", "line_total")
            },
        }
    )
    return target_lines.select(*lines.columns, "added")


def apply_line_additions(lines: DataFrame, target_lines: DataFrame) -> DataFrame:
    """Increment each target line's quantity by `added` and upsert the result into `lines`."""
    updated_lines = target_lines.withColumn("qty", col("qty") + col("added")).drop(
        "added"
    )
    return upsert(lines, updated_lines, "order_line_id")


def add_order_lines(
    requests: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    last_line_id: int,
) -> AddLinesResult:
    """Add products to open orders. Existing lines have their quantity increased at the same price.

    `lines` is checkpointed, so it should contain only the lines of orders the requests reference.
    """
    spark = requests.sparkSession
    priced = price_line_additions(requests, orders, customers, products, rates)
    validated, existing_lines = run_in_parallel(
        spark,
        lambda: materialize(
            priced.withColumn("reject_reason", addition_reject_reason())
        ),
        lambda: materialize(lines),
    )
    additions = validated.where(is_accepted())
    increments = additions.selectExpr(
        "request_id", "reject_reason", *_ORDER_PRODUCT_KEY, "qty AS gain"
    )
    target_lines, running_totals = run_in_parallel(
        spark,
        lambda: materialize(
            resolve_target_lines(additions, existing_lines, last_line_id)
        ),
        lambda: add_preceding_sums(
            increments, _ORDER_PRODUCT_KEY, ["request_id"], gained=col("gain")
        ),
    )
    accepted = running_totals.join(target_lines, _ORDER_PRODUCT_KEY).selectExpr(
        "request_id",
        "reject_reason",
        "order_id",
        "line_no",
        "qty + gained + gain AS line_qty",
        "unit_price",
        "tax_rate",
    )
    modified_orders = additions.groupBy("order_id").agg(
        max_by("requested_utc", "request_id").alias("modified_utc")
    )
    totals = recalc_totals(
        orders.drop("modified_utc").join(modified_orders, "order_id"),
        apply_line_additions(
            semi_join(existing_lines, target_lines, "order_id"), target_lines
        ),
    )
    return AddLinesResult(
        union_all(accepted, validated.where(~is_accepted()).select(outcome())), *totals
    )
