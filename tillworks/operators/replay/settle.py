"""Reconcile orders and stock by fixed-point iteration."""

import logging
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from tillworks.functions.verdicts import is_accepted
from tillworks.operators import returns
from tillworks.operators.folding import CHUNK_ROWS
from tillworks.operators.fulfilment import RESERVING_STATUSES
from tillworks.operators.joins import replace_by_keys, union_all
from tillworks.operators.line_specs import filter_by_action
from tillworks.operators.replay.orders import OrderHistory, OrderRequestQueue
from tillworks.operators.replay.stock import (
    FoldedStock,
    fold_stock_events,
    find_short_confirmations,
    stock_events,
)
from tillworks.operators.stock import subtract_allocated_qty
from tillworks.session import run_in_parallel, stage

log = logging.getLogger(__name__)

# Each pass adds a join to the tables' query plans, and every later read rebroadcasts its keys.
_MAX_INCREMENTAL_PASSES = 3


class ConvergedReplay(NamedTuple):
    """The state of a queue replay once orders and stock have converged.

    `verdicts` holds every order request, `lines` those orders' lines with all accepted additions,
    and `parcels` the units shipped per line. `returns` and `items` are the validated returns and
    their items, and `steps` holds the stock levels just after each request.
    """

    history: OrderHistory
    verdicts: DataFrame
    lines: DataFrame
    parcels: DataFrame
    returns: DataFrame
    items: DataFrame
    steps: DataFrame

    def accepted(self, action: str) -> DataFrame:
        """Return the accepted requests for an action, each with its order's prior state."""
        return filter_by_action(self.verdicts, action).where(is_accepted())


def replay_until_converged(
    queue: OrderRequestQueue,
    stock: DataFrame,
    allocations: DataFrame,
    non_order_events: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
) -> ConvergedReplay:
    """Recompute orders and stock alternately until the order milestones converge.

    `non_order_events` are the stock events of requests unrelated to an order. After the first pass,
    only the orders whose milestones changed and the products they affect are recomputed.
    """
    confirmations = queue.confirmations()
    unreserved_lines = subtract_allocated_qty(
        queue.lines_before(confirmations, "confirmed_at"), allocations
    )
    fixed_events = stage(
        union_all(
            non_order_events,
            _build_order_stock_events(confirmations, unreserved_lines, "CONFIRM"),
        )
    )

    steps = fold_stock_events(stock, fixed_events, chunk_rows=chunk_rows)
    stock_state = FoldedStock(fixed_events, fixed_events.limit(0), steps)
    history = queue.history(find_short_confirmations(stock_state.steps))
    pending_queue = queue
    effects, events = _derive_order_effects(pending_queue, history, chunk_rows)
    for pass_number in count(1):
        provisional_requests = pending_queue.requests.where(
            col("action").isin("CANCEL", "SHIP", "RETURN")
        )
        stock_state = stock_state.revised(
            stock, provisional_requests, events, chunk_rows
        )
        history = queue.revised(history, find_short_confirmations(stock_state.steps))
        if history.moved.isEmpty():
            log.info("Orders and stock agree after %d passes", pass_number)
            claims, *tables = _stage_in_parallel(
                history.claims, queue.verdicts(history), *effects
            )
            return ConvergedReplay(
                history._replace(claims=claims), *tables, stock_state.steps
            )
        if pass_number % _MAX_INCREMENTAL_PASSES == 0:
            history, effects = OrderHistory(
                *_stage_in_parallel(*history)
            ), _stage_in_parallel(*effects)
        pending_queue = queue.of(history.moved)
        updated_effects, events = _derive_order_effects(
            pending_queue, history.of(history.moved), chunk_rows
        )
        effects = [
            replace_by_keys(old, history.moved, new)
            for old, new in zip(effects, updated_effects)
        ]


def _stage_in_parallel(*tables: DataFrame) -> list[DataFrame]:
    return run_in_parallel(
        tables[0].sparkSession, *(partial(stage, df) for df in tables)
    )


def _build_order_stock_events(
    orders: DataFrame, lines: DataFrame, action: str
) -> DataFrame:
    orders_with_warehouse = orders.where(isnotnull("warehouse_id"))
    return stock_events(
        lines.where("qty > 0").join(orders_with_warehouse, "order_id"), action, "qty"
    )


def _derive_order_effects(
    queue: OrderRequestQueue, history: OrderHistory, chunk_rows: int
) -> tuple[list[DataFrame], DataFrame]:
    """Derive order lines, shipped lines, returns, return items and stock events from `history`."""
    validated_requests, lines = run_in_parallel(
        queue.requests.sparkSession,
        lambda: stage(queue.verdicts(history)),
        lambda: stage(queue.lines_before(history.milestones, "frozen_at")),
    )
    accepted_requests = validated_requests.where(is_accepted()).select(
        "request_id", "requested_utc", "action", "order_id", "status", "warehouse_id"
    )
    shipped_lines = stage(
        lines.where("qty > qty_shipped")
        .join(filter_by_action(accepted_requests, "SHIP"), "order_id")
        .withColumn("units", expr("qty - qty_shipped"))
    )
    orders_to_release = filter_by_action(accepted_requests, "CANCEL").where(
        col("status").isin(*RESERVING_STATUSES)
    )

    return_requests = filter_by_action(queue.requests, "RETURN")
    return_items = stage(returns.build_return_items(return_requests, lines))
    return_requests = return_requests.select("request_id", "restock", "note").join(
        accepted_requests, "request_id"
    )
    validated_returns = returns.validate_returns(
        return_requests, return_items, shipped_lines, chunk_rows
    )
    restock_movements = returns.build_restock_movements(
        validated_returns, return_items
    ).withColumnRenamed("created_utc", "requested_utc")
    events = union_all(
        _build_order_stock_events(orders_to_release, lines, "CANCEL"),
        stock_events(shipped_lines, "SHIP", "units"),
        stock_events(restock_movements, "RETURN", "qty"),
    )
    return [lines, shipped_lines, validated_returns, return_items], events
