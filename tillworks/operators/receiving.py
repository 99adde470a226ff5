"""Receive deliveries against purchase orders."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from tillworks.functions.money import zero_if_null, total
from tillworks.functions.retail import value_at_cost, has_status
from tillworks.functions.verdicts import first_reason, is_accepted, is_missing, outcome
from tillworks.operators.joins import join_summary, union_all
from tillworks.operators.line_specs import parse_spec_items
from tillworks.operators.sequencing import add_preceding_sums
from tillworks.operators.stock import apply_movements, build_movements
from tillworks.session import materialize

_PO_ID = "purchase_order_id"
_LINE_KEY = [_PO_ID, "line_no"]
_SEQUENCE_COLUMNS = ["request_id", "turn"]
_PO_CLOSED_REASON = "PO already closed"


class ReceivingResult(NamedTuple):
    """The outcome of each request, and the rows inserted or updated by accepted requests.

    `deliveries` holds the `units` received on a purchase order line for each request item.
    """

    outcomes: DataFrame
    deliveries: DataFrame
    orders: DataFrame
    lines: DataFrame
    movements: DataFrame
    stock: DataFrame
    products: DataFrame


def receive_purchase_orders(
    requests: DataFrame,
    purchase_orders: DataFrame,
    purchase_lines: DataFrame,
    products: DataFrame,
    stock: DataFrame,
) -> ReceivingResult:
    """Receive goods in request order until each order is complete; later requests are rejected.

    A request without a line spec receives everything outstanding, and over-receipt is allowed.
    Each received product's unit cost is updated to that of its latest receipt.
    """
    requests = requests.selectExpr(
        "request_id", "requested_utc", f"target_request_id AS {_PO_ID}", "line_spec"
    )
    lines = purchase_lines.selectExpr(
        *_LINE_KEY,
        "product_id",
        "unit_cost",
        "qty_ordered - qty_received AS outstanding",
    )
    items = materialize(
        parse_spec_items(requests, "RECEIVE_PO", _PO_ID)
        .withColumnsRenamed({"ref_id": "line_no", "item_no": "turn"})
        .join(lines, _LINE_KEY, "left")
    )
    validated_requests = materialize(
        _validate_independently(requests, purchase_orders, items)
    )
    valid_requests = validated_requests.where(is_accepted())
    spec_items = (
        items.where("qty > 0")
        .join(valid_requests, "request_id", "left_semi")
        .select(*_SEQUENCE_COLUMNS, *lines.columns, col("qty").alias("units"))
    )
    closing_requests = materialize(
        _find_closing_requests(valid_requests, spec_items, lines)
    )
    deliveries = materialize(
        _compute_deliveries(spec_items, lines, closing_requests).join(
            valid_requests.select("request_id", "requested_utc", "warehouse_id"),
            "request_id",
        )
    )

    request_totals = deliveries.groupBy("request_id").agg(
        F.sum("units").alias("units"), total(value_at_cost("units")).alias("value")
    )
    reason = when(expr("request_id > closed_by"), _PO_CLOSED_REASON).otherwise(
        col("reject_reason")
    )
    outcomes = (
        validated_requests.join(closing_requests, _PO_ID, "left")
        .join(request_totals, "request_id", "left")
        .withColumn("reject_reason", reason)
        .select(
            outcome(
                target_request_id=col(_PO_ID),
                units_received=zero_if_null("units"),
                value_received=zero_if_null("value"),
                status_after=expr("IF(request_id = closed_by, 'RECEIVED', 'PARTIAL')"),
            )
        )
    )
    units_per_line = deliveries.groupBy(_LINE_KEY).agg(F.sum("units").alias("units"))
    movements = build_receipt_movements(deliveries)
    remaining_on_order = expr("greatest(qty_on_order - net_qty, 0)")
    return ReceivingResult(
        outcomes,
        deliveries,
        purchase_orders.join(closing_requests, _PO_ID)
        .withColumn("status", expr("IF(closed_by IS NULL, 'PARTIAL', 'RECEIVED')"))
        .select(purchase_orders.columns),
        purchase_lines.join(units_per_line, _LINE_KEY)
        .withColumn("qty_received", expr("qty_received + units"))
        .select(purchase_lines.columns),
        movements,
        apply_movements(stock, movements).withColumn(
            "qty_on_order", remaining_on_order
        ),
        apply_last_cost(products, deliveries),
    )


def build_receipt_movements(deliveries: DataFrame) -> DataFrame:
    """Build RECEIPT stock movements for deliveries, at the unit cost of their lines."""
    return build_movements(deliveries, "RECEIPT", "units", "PO", _PO_ID, "turn")


def apply_last_cost(products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the delivered products with the unit cost of their latest delivery."""
    latest_cost = max_by("unit_cost", struct(_SEQUENCE_COLUMNS)).alias("unit_cost")
    return products.drop("unit_cost").join(
        deliveries.groupBy("product_id").agg(latest_cost), "product_id"
    )


def _validate_independently(
    requests: DataFrame, purchase_orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Validate each request, assuming no other request closes its order first."""
    malformed_flags = items.groupBy("request_id").agg(
        bool_or(is_missing("qty", "outstanding")).alias("is_bad")
    )
    reason = first_reason(
        (expr(f"status IS NULL OR {_PO_ID} >= request_id"), "PO not found"),
        (has_status("RECEIVED", "CANCELLED"), _PO_CLOSED_REASON),
        (col("is_bad"), "Bad line spec"),
    )
    return (
        requests.join(malformed_flags, "request_id", "left")
        .join(purchase_orders.select(_PO_ID, "status", "warehouse_id"), _PO_ID, "left")
        .select(
            "request_id",
            "requested_utc",
            _PO_ID,
            "warehouse_id",
            isnull("line_spec").alias("takes_all"),
            reason.alias("reject_reason"),
        )
    )


def _find_closing_requests(
    valid_requests: DataFrame, spec_items: DataFrame, lines: DataFrame
) -> DataFrame:
    """Find the closing request (`closed_by`), if any, for each order with a valid request.

    Received quantities only increase, so this is the request that completes the last outstanding
    line, unless a receive-all request (`swept_by`) comes first.
    """
    line_completions = (
        add_preceding_sums(
            spec_items, _LINE_KEY, _SEQUENCE_COLUMNS, earlier=col("units")
        )
        .where("earlier < outstanding AND earlier + units >= outstanding")
        .select(_PO_ID, col("request_id").alias("filled_by"))
    )
    combined = union_all(
        valid_requests.select(_PO_ID, "request_id", "takes_all"),
        lines.where("outstanding > 0").select(_PO_ID, "outstanding"),
        line_completions,
    )
    return (
        combined.groupBy(_PO_ID)
        .agg(
            F.min("request_id").alias("first_request"),
            expr("min(IF(takes_all, request_id, NULL)) AS swept_by"),
            expr("count(filled_by) = count(outstanding) AS is_filled"),
            F.max("filled_by").alias("last_fill"),
        )
        .where(isnotnull("first_request"))
        .selectExpr(
            _PO_ID,
            "swept_by",
            "least(swept_by, IF(is_filled, coalesce(last_fill, first_request), NULL)) AS closed_by",
        )
    )


def _compute_deliveries(
    spec_items: DataFrame, lines: DataFrame, closing_requests: DataFrame
) -> DataFrame:
    """Return spec items received until the order closes, plus any receive-all remainder."""
    received_items = spec_items.join(closing_requests, _PO_ID).where(
        "closed_by IS NULL OR request_id <= closed_by"
    )
    units_per_line = received_items.groupBy(_LINE_KEY).agg(
        F.sum("units").alias("earlier")
    )
    remainders = (
        join_summary(
            lines.join(closing_requests.where("closed_by = swept_by"), _PO_ID),
            units_per_line,
            _LINE_KEY,
        )
        .withColumns(
            {
                "request_id": col("swept_by"),
                "units": col("outstanding") - zero_if_null("earlier"),
            }
        )
        .where("units > 0")
        .withColumn("turn", col("line_no"))
    )
    columns = [*_SEQUENCE_COLUMNS, *_LINE_KEY, "product_id", "unit_cost", "units"]
    return received_items.select(columns).unionByName(remainders.select(columns))
