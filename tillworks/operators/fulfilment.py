"""Order confirmation, shipping and cancellation.

Each transition applies to an order at most once. If an order's first request is accepted, later
ones are rejected because the status has changed; if it is rejected, they are rejected for the same
reason. Only the first request per order therefore needs to be evaluated.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, min_by, when

from tillworks.functions.money import zero_if_null, total
from tillworks.functions.retail import STOCK_KEY, value_at_cost, has_status
from tillworks.functions.verdicts import first_reason, is_accepted, is_true, outcome
from tillworks.operators.joins import join_summary, semi_join
from tillworks.operators.loyalty import compute_earned_points, points_earned
from tillworks.operators.stock import (
    apply_movements,
    adjust_allocations,
    subtract_allocated_qty,
    build_movements,
    reserve_available_stock,
    compute_reserved_stock,
    allocate_supply,
    with_costs,
)
from tillworks.session import materialize
from tillworks.settings import DEFAULT_SETTINGS, Settings

SHIPPABLE_STATUSES = ("PAID", "PICKING", "SHIPPED")
SHIPPED_STATUSES = ("SHIPPED", "COMPLETED")
RESERVING_STATUSES = ("CONFIRMED", "ONHOLD", "PICKING", "PAID")

_LINE_SORT_COLUMNS = ["request_id", "order_line_id"]


def confirm_reject_reason() -> Column:
    """Return the confirm reject reason from `status`, warehouse and `has_lines`, or null."""
    return first_reason(
        (isnull("status"), "Order not found"),
        (~has_status("NEW"), "Only NEW orders can be confirmed"),
        (isnull("warehouse_id"), "Order has no warehouse assigned"),
        (~is_true("has_lines"), "Cannot confirm an empty order"),
    )


def ship_reject_reason() -> Column:
    """Return the ship reject reason from `status`, warehouse and `has_unshipped`, or null."""
    return first_reason(
        (isnull("status"), "Order not found"),
        (~has_status(*SHIPPABLE_STATUSES), "Order not in a shippable status"),
        (~is_true("has_unshipped"), "Nothing left to ship"),
        (isnull("warehouse_id"), "Order has no warehouse assigned"),
    )


def cancel_reject_reason() -> Column:
    """Return the cancel reject reason from `status`, or null."""
    return first_reason(
        (isnull("status"), "Order not found"),
        (has_status(*SHIPPED_STATUSES), "Shipped orders must go through returns"),
        (has_status("CANCELLED"), "Order already cancelled"),
    )


def _first_request_per_order(
    requests: DataFrame, orders: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each order's first request, left-joined to the order header."""
    first_requests = requests.groupBy("order_id").agg(
        F.min("request_id").alias("request_id"),
        *(
            min_by(name, "request_id").alias(name)
            for name in ("requested_utc", *extra_columns)
        ),
    )
    return first_requests.join(orders, "order_id", "left")


def _flag_orders(lines: DataFrame, flag_column: str) -> DataFrame:
    return lines.select("order_id").distinct().withColumn(flag_column, lit(True))


def _outcomes(
    requests: DataFrame, first_requests: DataFrame, duplicate_reason: str, *columns: str
) -> DataFrame:
    """Build all request outcomes, rejecting repeats of an accepted one with `duplicate_reason`."""
    first_results = first_requests.selectExpr(
        "order_id",
        "request_id AS first_request",
        "reject_reason AS first_reason",
        *columns,
    )
    reason = first_reason(
        (isnull("first_request"), "Order not found"),
        (isnotnull("first_reason"), col("first_reason")),
        (expr("request_id <> first_request"), duplicate_reason),
    )
    joined = join_summary(
        requests.select("request_id", "order_id"), first_results, "order_id"
    )
    return joined.withColumn("reject_reason", reason).select(
        outcome("order_id", *columns)
    )


def _with_status(accepted: DataFrame, status: Column | str) -> DataFrame:
    return accepted.withColumns(
        {"status": lit(status), "modified_utc": col("requested_utc")}
    )


def _get_line_demand(
    accepted: DataFrame, lines: DataFrame, *extra_columns: str
) -> DataFrame:
    return lines.join(accepted, "order_id").select(
        *STOCK_KEY, *_LINE_SORT_COLUMNS, "qty", *extra_columns
    )


class ConfirmationResult(NamedTuple):
    """Request outcomes and the updated order and stock rows."""

    outcomes: DataFrame
    orders: DataFrame
    stock: DataFrame


def confirm_orders(
    requests: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    stock: DataFrame,
    allocations: DataFrame,
) -> ConfirmationResult:
    """Reserve stock for new orders in request order.

    An order that cannot be fully allocated goes on hold unless its request allows a backorder, and
    keeps any partial allocation either way. Quantities in `allocations` are not reserved again.
    """
    first_requests = materialize(
        _first_request_per_order(requests, orders, "allow_backorder")
        .join(_flag_orders(lines, "has_lines"), "order_id", "left")
        .withColumn("reject_reason", confirm_reject_reason())
    )
    demand = _get_line_demand(
        first_requests.where(is_accepted()),
        subtract_allocated_qty(lines, allocations),
        "held",
    )
    allocation_totals = (
        reserve_available_stock(demand, stock, _LINE_SORT_COLUMNS)
        .groupBy("request_id")
        .agg(
            expr("sum(held + qty) AS qty_requested"),
            expr("sum(held + served) AS qty_allocated"),
            expr("bool_or(served < qty) AS is_short"),
        )
    )
    is_on_hold = col("is_short") & ~is_true("allow_backorder")
    first_requests = materialize(
        first_requests.join(allocation_totals, "request_id", "left")
    ).withColumn("new_status", when(is_on_hold, "ONHOLD").otherwise("CONFIRMED"))
    outcome_columns = ("new_status", "qty_requested", "qty_allocated")
    return ConfirmationResult(
        _outcomes(
            requests,
            first_requests,
            "Only NEW orders can be confirmed",
            *outcome_columns,
        ),
        _with_status(first_requests.where(is_accepted()), col("new_status")),
        compute_reserved_stock(demand, stock),
    )


class ShippingResult(NamedTuple):
    """Request outcomes and the rows inserted or updated by accepted requests."""

    outcomes: DataFrame
    shipments: DataFrame
    shipment_lines: DataFrame
    orders: DataFrame
    lines: DataFrame
    movements: DataFrame
    stock: DataFrame
    points: DataFrame


def build_shipment_documents(
    shipped_orders: DataFrame, shipped_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build shipment headers and lines, using the request id as the shipment id."""
    headers = shipped_orders.selectExpr(
        "request_id AS shipment_id",
        "order_id",
        "warehouse_id",
        "carrier",
        "tracking_no",
        "'SHIPPED' AS status",
        "requested_utc AS shipped_utc",
    )
    return headers, shipped_lines.selectExpr(
        "request_id AS shipment_id", "order_line_id", "units AS qty"
    )


def build_shipping_movements(shipped_lines: DataFrame) -> DataFrame:
    """Build outbound stock movements for the shipped `units` of each order line."""
    return build_movements(
        shipped_lines, "SHIP", "units", "ORDER", "order_id", "order_line_id"
    )


def ship_orders(
    requests: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> ShippingResult:
    """Ship all outstanding units on paid orders, regardless of stock, and complete the orders."""
    unshipped_lines = lines.where("qty > qty_shipped")
    first_requests = materialize(
        _first_request_per_order(requests, orders, "carrier", "tracking_no")
        .join(_flag_orders(unshipped_lines, "has_unshipped"), "order_id", "left")
        .withColumns(
            {
                "reject_reason": ship_reject_reason(),
                "points_earned": points_earned(settings),
            }
        )
    )
    shipped_orders = first_requests.where(is_accepted())
    shipped_lines = unshipped_lines.join(
        shipped_orders.select(
            "order_id", "request_id", "requested_utc", "warehouse_id"
        ),
        "order_id",
    )
    shipped_lines = materialize(
        with_costs(
            shipped_lines.selectExpr("*", "qty - qty_shipped AS units"), products
        )
    )
    shipment_totals = shipped_lines.groupBy("order_id").agg(
        count("*").alias("lines_shipped"),
        F.sum("units").alias("units_shipped"),
        total(value_at_cost("units")).alias("cost_shipped"),
    )
    outcomes = _outcomes(
        requests,
        first_requests.join(shipment_totals, "order_id", "left"),
        "Order not in a shippable status",
        "lines_shipped",
        "units_shipped",
        "cost_shipped",
        "points_earned",
    )
    movements = build_shipping_movements(shipped_lines)
    remaining_allocation = expr("greatest(qty_allocated + net_qty, 0)")
    return ShippingResult(
        outcomes,
        *build_shipment_documents(shipped_orders, shipped_lines),
        _with_status(shipped_orders, "COMPLETED"),
        shipped_lines.withColumn("qty_shipped", col("qty")),
        movements,
        apply_movements(stock, movements).withColumn(
            "qty_allocated", remaining_allocation
        ),
        compute_earned_points(shipped_orders, settings, "requested_utc"),
    )


class CancellationResult(NamedTuple):
    """Request outcomes and the updated order, stock and payment rows."""

    outcomes: DataFrame
    orders: DataFrame
    stock: DataFrame
    payments: DataFrame


def get_cancellable_orders(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested orders that are eligible for cancellation."""
    return semi_join(
        orders.where(cancel_reject_reason().isNull()), requests, "order_id"
    )


def cancel_orders(
    requests: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    stock: DataFrame,
) -> CancellationResult:
    """Cancel unshipped orders, releasing their stock and refunding captured payments.

    Reservations are not recorded per order, so a line releases its ordered quantity, capped at the
    quantity still allocated. Refunded payments keep their sign, and loyalty points are unchanged.
    """
    first_requests = materialize(
        _first_request_per_order(requests, orders).withColumn(
            "reject_reason", cancel_reject_reason()
        )
    )
    cancelled_orders = first_requests.where(is_accepted())
    reserved_lines = _get_line_demand(
        cancelled_orders.where(has_status(*RESERVING_STATUSES)), lines
    )
    released_lines = materialize(
        allocate_supply(reserved_lines, stock, col("qty_allocated"), _LINE_SORT_COLUMNS)
    )
    refunded_payments = payments.where(has_status("CAPTURED")).join(
        cancelled_orders.where("paid_amount > 0"), "order_id", "left_semi"
    )
    release_totals = released_lines.groupBy("request_id").agg(
        F.sum("served").alias("qty_released")
    )
    refund_totals = refunded_payments.groupBy("order_id").agg(
        count("*").alias("payments_refunded"), total("amount").alias("amount_refunded")
    )
    measures = ("qty_released", "payments_refunded", "amount_refunded")
    results = (
        first_requests.join(release_totals, "request_id", "left")
        .join(refund_totals, "order_id", "left")
        .withColumns(
            {"previous_status": col("status")} | {m: zero_if_null(m) for m in measures}
        )
    )
    return CancellationResult(
        _outcomes(
            requests, results, "Order already cancelled", "previous_status", *measures
        ),
        _with_status(cancelled_orders, "CANCELLED").withColumn("paid_amount", lit(0)),
        adjust_allocations(stock, released_lines, -col("served")),
        refunded_payments.withColumn("status", lit("REFUNDED")),
    )
