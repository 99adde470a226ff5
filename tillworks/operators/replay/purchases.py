"""Replay purchase order requests and derive the resulting product costs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, struct

from tillworks.functions.money import to_money
from tillworks.functions.verdicts import outcome
from tillworks.operators.chains import follow_links
from tillworks.operators.joins import upsert, union_all
from tillworks.operators.line_specs import filter_by_action
from tillworks.operators.purchasing import create_purchase_orders
from tillworks.operators.receiving import receive_purchase_orders
from tillworks.operators.replay.stock import stock_events
from tillworks.operators.sequencing import add_preceding_value
from tillworks.operators.stock import with_costs
from tillworks.session import stage
from tillworks.settings import Settings

_PO_ID_COL = "purchase_order_id"
_PO_LINE_KEY = [_PO_ID_COL, "line_no"]
_EVENT_ORDER = ["request_id", "turn"]


class PurchaseReplayResult(NamedTuple):
    """Request outcomes, inserted or updated purchase orders and lines, and their stock events."""

    outcomes: DataFrame
    orders: DataFrame
    lines: DataFrame
    counters: DataFrame
    deliveries: DataFrame
    stock_events: DataFrame


def replay_purchases(
    requests: DataFrame,
    existing_orders: DataFrame,
    existing_lines: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    last_counter: int,
    settings: Settings,
) -> PurchaseReplayResult:
    """Create all purchase orders, process their receipts, and then correct the default costs."""
    created = create_purchase_orders(
        filter_by_action(requests, "CREATE_PO"), products, stock, last_counter, settings
    )
    new_orders = created.orders.select(existing_orders.columns)
    new_lines = stage(created.lines)
    all_lines = union_all(existing_lines, new_lines)
    received = receive_purchase_orders(
        filter_by_action(requests, "RECEIVE_PO"),
        union_all(existing_orders, new_orders),
        all_lines,
        products,
        stock,
    )
    inherited_costs = stage(_resolve_inherited_costs(all_lines, received.deliveries))
    deliveries = stage(_apply_inherited_costs(received.deliveries, inherited_costs))
    totals = (
        _apply_inherited_costs(new_lines, inherited_costs)
        .groupBy(_PO_ID_COL)
        .agg(to_money(expr("sum(unit_cost * qty_ordered)")).alias("new_total"))
    )
    orders = upsert(new_orders, received.orders, _PO_ID_COL).join(
        totals, _PO_ID_COL, "left"
    )
    return PurchaseReplayResult(
        outcomes=union_all(
            created.outcomes.select(outcome(doc_number=col("po_number"))),
            received.outcomes.select(outcome()),
        ),
        orders=orders.withColumn("total_cost", coalesce("new_total", "total_cost")),
        lines=_apply_inherited_costs(
            upsert(new_lines, received.lines, _PO_LINE_KEY), inherited_costs
        ),
        counters=created.counters,
        deliveries=deliveries,
        stock_events=union_all(
            stock_events(new_lines, "CREATE_PO", "qty_ordered"),
            stock_events(deliveries, "RECEIVE_PO", "units"),
        ),
    )


def _po_line_struct() -> Column:
    return struct(_PO_ID_COL, col("line_no").cast("int").alias("line_no"))


def _resolve_inherited_costs(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Resolve the cost of new lines that omit it and follow a delivery of the same product.

    The cost comes from the last delivered line, which may have inherited its own in the same way.
    """
    default_cost_lines = lines.where("has_default_cost").withColumn(
        "turn", col("line_no")
    )
    events = union_all(
        deliveries.select(
            "product_id", *_EVENT_ORDER, _po_line_struct().alias("delivered")
        ),
        default_cost_lines.select(
            "product_id", *_EVENT_ORDER, _po_line_struct().alias("node")
        ),
    )
    links = add_preceding_value(
        events, ["product_id"], _EVENT_ORDER, "delivered", "next"
    ).select("node", "next")
    source_costs = lines.select(
        _po_line_struct().alias("end"), col("unit_cost").alias("inherited")
    )
    return (
        follow_links(links.dropna())
        .join(source_costs, "end")
        .select("node.*", "inherited")
    )


def _apply_inherited_costs(df: DataFrame, inherited_costs: DataFrame) -> DataFrame:
    joined = df.join(inherited_costs, _PO_LINE_KEY, "left")
    return joined.withColumn("unit_cost", coalesce("inherited", "unit_cost")).drop(
        "inherited"
    )


def with_point_in_time_costs(
    movements: DataFrame, deliveries: DataFrame, products: DataFrame
) -> DataFrame:
    """Cost each movement from its product's latest prior delivery, defaulting to the product cost.

    A submitted movement keeps its own cost, if set, and sorts before its `ahead_of` request.
    """
    if "unit_cost" not in movements.columns:
        return _with_last_receipt_costs(movements, deliveries, products)
    filled_movements = _with_last_receipt_costs(
        movements.where(isnull("unit_cost")), deliveries, products
    )
    return union_all(filled_movements, movements.where(isnotnull("unit_cost")))


def _with_last_receipt_costs(
    movements: DataFrame, deliveries: DataFrame, products: DataFrame
) -> DataFrame:
    receipt_exprs = "unit_cost AS paid", "NULL AS unit_cost", "NULL AS ahead_of"
    events = union_all(
        movements, deliveries.selectExpr("product_id", *_EVENT_ORDER, *receipt_exprs)
    )
    sequenced = events.withColumn("place", coalesce("request_id", "ahead_of"))
    forward_filled = add_preceding_value(
        sequenced, ["product_id"], ["place", "turn"], "paid", "last_paid"
    )
    cost = coalesce("unit_cost", "last_paid").alias("unit_cost")
    costed = forward_filled.where(isnull("paid")).select(
        *movements.drop("unit_cost").columns, cost
    )
    return with_costs(costed, products)
