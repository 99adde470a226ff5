"""Create purchase orders from requests or from low-stock reorder runs.

A requested purchase order uses the request ID. One created by a reorder run uses its negated
document counter, so the IDs never collide and later requests can reference either kind.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from tillworks.functions.geography import home_currency
from tillworks.functions.money import to_money, zero_if_null
from tillworks.functions.retail import STOCK_KEY
from tillworks.functions.verdicts import (
    first_reason,
    is_accepted,
    is_missing,
    is_true,
    outcome,
)
from tillworks.operators.documents import (
    doc_number,
    get_final_counters,
    number_accepted_requests,
)
from tillworks.operators.joins import join_summary
from tillworks.operators.line_specs import parse_spec_items
from tillworks.operators.products import DEFAULT_LEAD_TIME_DAYS, SUPPLIER
from tillworks.operators.sequencing import add_global_row_number
from tillworks.operators.stock import get_or_create_stock_rows
from tillworks.operators.stock_reports import reorder_recommendations
from tillworks.session import materialize
from tillworks.settings import DEFAULT_SETTINGS, Settings

_INVALID_SUPPLIER_REASON = "Supplier not found or inactive"


class PurchaseResult(NamedTuple):
    """New draft purchase orders, stock rows with updated `qty_on_order`, and the new counter.

    `outcomes` has one row per request, or one per warehouse and supplier for a reorder run.
    """

    outcomes: DataFrame
    orders: DataFrame
    lines: DataFrame
    stock: DataFrame
    counters: DataFrame


def _line_aggregates() -> list[Column]:
    return [
        count("qty_ordered").alias("line_count"),
        F.sum("qty_ordered").alias("total_qty"),
        expr("sum(unit_cost * qty_ordered) AS total_cost"),
    ]


def _build_draft_headers(
    numbered: DataFrame, order_date: Column, settings: Settings
) -> DataFrame:
    """Populate the header columns of accepted orders. No currency conversion is applied to costs."""
    lead_time = coalesce("lead_time_days", lit(DEFAULT_LEAD_TIME_DAYS))
    return numbered.withColumns(
        {
            "po_number": doc_number("PO", order_date),
            "status": lit("DRAFT"),
            "order_date": order_date,
            "expected_date": date_add(order_date, lead_time),
            "currency_code": home_currency(col("supplier_country"), settings.countries),
            "line_count": zero_if_null("line_count"),
            "total_cost": when(is_accepted(), to_money(col("total_cost"))),
        }
    )


def _build_purchase_result(
    outcomes: DataFrame, orders: DataFrame, lines: DataFrame, stock: DataFrame
) -> PurchaseResult:
    ordered_quantities = lines.groupBy(STOCK_KEY).agg(
        F.sum("qty_ordered").alias("ordered")
    )
    updated_stock = get_or_create_stock_rows(ordered_quantities, stock).withColumn(
        "qty_on_order", col("qty_on_order") + col("ordered")
    )
    lines = lines.withColumn("qty_received", lit(0).cast("bigint"))
    return PurchaseResult(
        outcomes, orders, lines, updated_stock, get_final_counters(orders, "PO")
    )


def create_purchase_orders(
    requests: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    last_counter: int,
    settings: Settings = DEFAULT_SETTINGS,
) -> PurchaseResult:
    """Create a draft order per request. Skips unknown products; cost defaults to the product's."""
    costs = products.selectExpr(
        "product_id AS ref_id", "product_id", "unit_cost AS product_cost"
    )
    items = materialize(
        parse_spec_items(requests, "CREATE_PO")
        .join(costs, "ref_id", "left")
        .select(
            "request_id",
            col("item_no").alias("line_no"),
            "product_id",
            when(isnotnull("product_id"), col("qty")).alias("qty_ordered"),
            coalesce("unit_cost", "product_cost", lit(0)).alias("unit_cost"),
            isnull("unit_cost").alias("has_default_cost"),
            is_missing("ref_id", "qty").alias("is_malformed"),
        )
    )
    totals = items.groupBy("request_id").agg(
        *_line_aggregates(), bool_or("is_malformed").alias("is_bad")
    )
    reason = first_reason(
        (~is_true("supplier_active"), _INVALID_SUPPLIER_REASON),
        (isnull("warehouse_id"), "Missing warehouse"),
        (col("is_bad"), "Bad line spec"),
    )
    request_headers = requests.select(
        "request_id", "requested_utc", "supplier_id", "warehouse_id"
    )
    validated = join_summary(
        request_headers.join(totals, "request_id", "left"),
        SUPPLIER.members(products),
        "supplier_id",
    ).withColumns({"reject_reason": reason, "purchase_order_id": col("request_id")})
    numbered = number_accepted_requests(validated, "counter", last_counter)
    drafts = _build_draft_headers(numbered, to_date("requested_utc"), settings)
    outcome_columns = outcome(
        "po_number",
        "supplier_id",
        "warehouse_id",
        "expected_date",
        "currency_code",
        "line_count",
        "total_qty",
        "total_cost",
    )
    orders = drafts.where(is_accepted())
    lines = items.where(isnotnull("product_id")).join(
        orders.select(
            "request_id", "requested_utc", "purchase_order_id", "warehouse_id"
        ),
        "request_id",
    )
    return _build_purchase_result(drafts.select(outcome_columns), orders, lines, stock)


def run_reorder(
    stock: DataFrame,
    products: DataFrame,
    order_date: date,
    last_counter: int,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_id: int | None = None,
) -> PurchaseResult:
    """Create one draft order per active warehouse and supplier for stock at its reorder point.

    Inactive suppliers are reported and skipped without blocking the others.
    """
    key = ["warehouse_id", "supplier_id"]
    reorder_lines = reorder_recommendations(
        stock.where("warehouse_active"), products, settings, warehouse_id
    ).select(
        *key,
        "product_id",
        col("recommended_order_qty").alias("qty_ordered"),
        zero_if_null("unit_cost").alias("unit_cost"),
    )
    reorder_lines = add_global_row_number(
        reorder_lines, [*key, "product_id"], "position"
    )
    totals = reorder_lines.groupBy(key).agg(
        *_line_aggregates(), F.min("position").alias("first_position")
    )
    validated = totals.join(SUPPLIER.members(products), "supplier_id").withColumn(
        "reject_reason", when(~is_true("supplier_active"), _INVALID_SUPPLIER_REASON)
    )
    numbered = add_global_row_number(
        validated, [~is_accepted(), *key], "counter", last_counter
    )
    orders = _build_draft_headers(
        numbered.where(is_accepted()), lit(order_date), settings
    ).withColumn("purchase_order_id", -col("counter"))
    lines = reorder_lines.join(
        orders.select(*key, "purchase_order_id", "first_position"), key
    ).withColumn("line_no", expr("CAST(position - first_position + 1 AS int)"))
    return _build_purchase_result(
        numbered.select(*key, "reject_reason", "line_count"), orders, lines, stock
    )
