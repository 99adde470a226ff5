"""Derive request outcomes and new table rows from a converged replay."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, max_by, struct, when

from tillworks.functions.money import zero_if_null
from tillworks.functions.retail import has_status
from tillworks.functions.verdicts import is_accepted
from tillworks.operators import fulfilment, receiving, returns, totals
from tillworks.operators.joins import upsert, union_all
from tillworks.operators.loyalty import compute_earned_points
from tillworks.operators.payments import assign_payment_ids
from tillworks.operators.replay.orders import OrderRequestQueue
from tillworks.operators.replay.purchases import with_point_in_time_costs
from tillworks.operators.replay.settle import ConvergedReplay
from tillworks.operators.replay.stock import build_manual_movements
from tillworks.session import stage
from tillworks.settings import Settings


class OrderReplayResult(NamedTuple):
    """The outcomes of order requests, and the rows they insert or update."""

    outcomes: DataFrame
    orders: DataFrame
    lines: DataFrame
    shipments: DataFrame
    shipment_lines: DataFrame
    returns: returns.Returns
    payments: DataFrame
    points: DataFrame


def order_effects(
    queue: OrderRequestQueue,
    replay: ConvergedReplay,
    payments: DataFrame,
    last_payment_id: int,
    last_return_counter: int,
    settings: Settings,
) -> OrderReplayResult:
    """Compute all changes to orders, payments and loyalty points from a converged replay."""
    orders, lines = _compute_final_order_totals(queue, replay)
    lines = stage(lines)
    all_lines = upsert(replay.lines, lines, "order_line_id")
    posted_returns = returns.post_returns(
        *_get_point_in_time_returns(replay), all_lines, last_return_counter, settings
    )
    captured_payments = queue.payments.join(
        replay.accepted("PAY"), "request_id", "left_semi"
    )
    new_payments = assign_payment_ids(
        union_all(
            captured_payments.withColumn("status", lit("CAPTURED")),
            posted_returns.refunds,
        ),
        last_payment_id,
    )
    refunded_payments = (
        union_all(payments, new_payments)
        .where(has_status("CAPTURED"))
        .join(
            replay.accepted("CANCEL").where("paid_amount > 0"), "order_id", "left_semi"
        )
        .withColumn("status", lit("REFUNDED"))
    )
    carriers = queue.requests.select("request_id", "carrier", "tracking_no")
    shipped_orders = replay.accepted("SHIP").join(carriers, "request_id")
    return OrderReplayResult(
        _outcomes(replay, posted_returns.returns),
        orders,
        upsert(lines, posted_returns.lines, "order_line_id"),
        *fulfilment.build_shipment_documents(shipped_orders, replay.parcels),
        posted_returns,
        upsert(new_payments, refunded_payments, "payment_id"),
        union_all(
            compute_earned_points(shipped_orders, settings, "requested_utc"),
            new_payments.where("txn_type = 'REDEEM'"),
        ),
    )


def stock_ledger(
    replay: ConvergedReplay,
    deliveries: DataFrame,
    products: DataFrame,
    *extra_movements: DataFrame
) -> DataFrame:
    """Return all stock movements with costs; `extra_movements` are restock and submitted ones."""
    uncosted = union_all(
        fulfilment.build_shipping_movements(replay.parcels),
        build_manual_movements(replay.steps),
        *extra_movements,
    )
    costed = with_point_in_time_costs(uncosted, deliveries, products)
    return union_all(costed, receiving.build_receipt_movements(deliveries))


def _outcomes(replay: ConvergedReplay, posted_returns: DataFrame) -> DataFrame:
    common_columns = ["request_id", "reject_reason", "order_id"]
    rma_numbers = posted_returns.selectExpr(
        "return_id AS request_id", "rma_number AS doc_number"
    )
    validated_returns = replay.returns.selectExpr(
        *common_columns, "status AS order_status"
    )
    return union_all(
        replay.verdicts.where("action <> 'RETURN'").select(
            *common_columns, "order_status"
        ),
        validated_returns.join(rma_numbers, "request_id", "left"),
    )


def _get_point_in_time_returns(replay: ConvergedReplay) -> tuple[DataFrame, DataFrame]:
    """Get validated returns and their items, with order and line totals as of each request."""
    order_snapshots = replay.verdicts.select(
        "request_id", "is_retotalled", *returns.RETURN_ORDER_COLUMNS
    )
    validated_returns = replay.returns.drop(*returns.RETURN_ORDER_COLUMNS).join(
        order_snapshots, "request_id"
    )
    recalculated_totals = replay.lines.select(
        "order_line_id", totals.line_amounts()["line_total"].alias("restated")
    )
    items = (
        replay.items.join(
            order_snapshots.select("request_id", "is_retotalled"), "request_id"
        )
        .join(recalculated_totals, "order_line_id")
        .withColumn("line_total", expr("IF(is_retotalled, restated, line_total)"))
    )
    return validated_returns, items


def _compute_final_order_totals(
    queue: OrderRequestQueue, replay: ConvergedReplay
) -> totals.TotalsResult:
    """Compute the orders updated by accepted requests, and their lines before any returns."""
    accepted_requests = replay.verdicts.where(
        is_accepted() & (col("action") != "RETURN")
    )
    accepted_claims = replay.history.claims.where(is_accepted()).select(
        "request_id",
        struct("request_id", "promotion_id", "discount_applied").alias("claim"),
    )
    changes = stage(
        accepted_requests.join(accepted_claims, "request_id", "left")
        .groupBy("order_id")
        .agg(
            max_by("order_status", "request_id").alias("new_status"),
            max_by("requested_utc", "request_id").alias("last_changed_utc"),
            F.sum("order_amount").alias("received"),
            F.max("claim").alias("claim"),
            expr("bool_or(action IN ('ADD_LINE', 'APPLY_PROMO')) AS is_retotalled"),
            expr("bool_or(action = 'SHIP') AS is_shipped"),
            expr("bool_or(action = 'CANCEL') AS is_cancelled"),
        )
    )
    paid_amount = col("paid_amount") + zero_if_null("received")
    orders = queue.orders.join(changes, "order_id").withColumns(
        {
            "status": col("new_status"),
            "modified_utc": col("last_changed_utc"),
            "paid_amount": when(col("is_cancelled"), 0).otherwise(paid_amount),
            "promotion_id": coalesce("claim.promotion_id", "promotion_id"),
            "discount_total": coalesce("claim.discount_applied", "discount_total"),
            "discount_apportioned": when(isnull("claim"), col("discount_apportioned")),
        }
    )
    qty_shipped = expr("IF(is_shipped, greatest(qty, qty_shipped), qty_shipped)")
    lines = replay.lines.join(changes, "order_id").withColumn(
        "qty_shipped", qty_shipped
    )
    recalculated = totals.recalc_totals(
        orders.where("is_retotalled"), lines.where("is_retotalled")
    )
    return totals.TotalsResult(
        union_all(recalculated.orders, orders.where("NOT is_retotalled")).select(
            queue.orders.columns
        ),
        union_all(recalculated.lines, lines.where("NOT is_retotalled")).select(
            queue.lines.columns
        ),
    )
