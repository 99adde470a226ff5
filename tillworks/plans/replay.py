"""Job that replays the request queue across all action types; see `tillworks.operators.replay`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.functions.verdicts import outcome
from tillworks.operators.folding import CHUNK_ROWS
from tillworks.operators.joins import upsert, union_all
from tillworks.operators.line_specs import filter_by_action
from tillworks.operators.order_entry import CreateOrdersResult, create_orders
from tillworks.operators.promotions import (
    increment_redemption_counts,
    build_redemptions,
)
from tillworks.operators.receiving import apply_last_cost
from tillworks.operators.replay import effects, stock
from tillworks.operators.replay.ledger import replay_journals
from tillworks.operators.replay.orders import OrderRequestQueue, filter_order_requests
from tillworks.operators.replay.purchases import replay_purchases
from tillworks.operators.replay.settle import replay_until_converged
from tillworks.operators.replay.submitted import interleave_movements
from tillworks.operators.stock import is_large_variance
from tillworks.plans.bookkeeping import (
    ACTIONS,
    MOVEMENT_POSTING_CONSUMER,
    REPLAY,
    read_all_addresses,
    append_changes,
    get_last_counter,
    ledger_append_changes,
    mark_read,
    read_pending_movements,
    read_pending_requests,
    commit_request_outcomes,
    upsert_changes,
)
from tillworks.plans.history import ORDER_TABLES, find_partitions_for_orders
from tillworks.plans.loyalty import points_changes
from tillworks.session import run_in_parallel, small_broadcasts, stage
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.schemas import conform_to_schema
from tillworks.sources.warehouse import Warehouse


def replay_work_requests(
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    chunk_rows: int = CHUNK_ROWS,
    post_movements: bool = False,
) -> DataFrame:
    """Apply all pending requests in a single commit, as if run sequentially by `request_id`.

    Each request follows the rules of its own job but sees the state left by all earlier requests,
    so one queue can create an order, add lines, and confirm, pay and ship it. Returns each
    request's `reject_reason` or, if accepted, the affected order, its resulting status, and the
    number of any document created.

    With `post_movements`, each pending stock movement is posted just before the first request that
    was made after it, so that confirmations, transfers and counts see the effects of both.
    """
    with small_broadcasts(warehouse.spark):
        return _replay(warehouse, settings, chunk_rows, post_movements)


def _replay(
    warehouse: Warehouse, settings: Settings, chunk_rows: int, post_movements: bool
) -> DataFrame:
    requests = stage(read_pending_requests(warehouse))
    partitions = find_partitions_for_orders(warehouse, requests)
    headers, lines, payments = (
        warehouse.read(table, partitions=partitions) for table in ORDER_TABLES
    )
    stock_levels, products = warehouse.read_all("stock_levels", "products")
    journal_tables = warehouse.read_all("journals", "journal_lines")
    purchase_tables = warehouse.read_all("purchase_orders", "purchase_order_lines")
    (create_result, queue), journal_result, purchase_result, submitted_movements = (
        run_in_parallel(
            warehouse.spark,
            lambda: _create_orders_and_queue(
                warehouse, requests, headers, lines, settings
            ),
            lambda: replay_journals(
                requests, *journal_tables, get_last_counter(warehouse, "JNL"), settings
            ),
            lambda: replay_purchases(
                requests,
                *purchase_tables,
                products,
                stock_levels,
                get_last_counter(warehouse, "PO"),
                settings,
            ),
            lambda: (
                [interleave_movements(read_pending_movements(warehouse), requests)]
                if post_movements
                else []
            ),
        )
    )
    non_order_events = union_all(
        stock.build_manual_events(requests),
        purchase_result.stock_events,
        *map(stock.submitted_events, submitted_movements),
    )
    converged = replay_until_converged(
        queue, stock_levels, warehouse.read("allocations"), non_order_events, chunk_rows
    )

    last_ids = warehouse.last_id("payments"), get_last_counter(warehouse, "RMA")
    order_effects = effects.order_effects(
        queue, converged, payments, *last_ids, settings
    )
    redemptions = build_redemptions(converged.history.claims)
    movements = effects.stock_ledger(
        converged,
        purchase_result.deliveries,
        products,
        order_effects.returns.movements,
        *submitted_movements,
    )
    changes = upsert_changes(
        order_headers=upsert(create_result.orders, order_effects.orders, "order_id"),
        order_lines=order_effects.lines,
        payments=order_effects.payments,
        promotions=increment_redemption_counts(
            warehouse.read("promotions"), redemptions
        ),
        stock_levels=stock.compute_closing_stock(
            stock_levels, converged.steps, *submitted_movements
        ),
        purchase_orders=purchase_result.orders,
        purchase_order_lines=purchase_result.lines,
        products=apply_last_cost(products, purchase_result.deliveries),
        journals=journal_result.journals,
        doc_counters=union_all(
            journal_result.counters,
            purchase_result.counters,
            order_effects.returns.counters,
        ),
    )
    changes |= append_changes(
        redemptions=redemptions,
        shipments=order_effects.shipments,
        shipment_lines=order_effects.shipment_lines,
        returns=order_effects.returns.returns,
        return_lines=order_effects.returns.return_lines,
        stock_count_alerts=stock.counts(converged.steps).where(
            is_large_variance(settings)
        ),
        journal_lines=journal_result.lines,
    )
    changes |= ledger_append_changes(warehouse, movements) | points_changes(
        warehouse, order_effects.points
    )
    if post_movements:
        changes |= mark_read(warehouse, MOVEMENT_POSTING_CONSUMER)

    unknown_requests = requests.where(~col("action").isin(*ACTIONS))
    combined_outcomes = union_all(
        create_result.outcomes.selectExpr(
            "*", "'NEW' AS order_status", "order_no AS doc_number"
        ),
        order_effects.outcomes,
        stock.build_manual_outcomes(requests, converged.steps),
        purchase_result.outcomes,
        journal_result.outcomes,
        unknown_requests.selectExpr("request_id", "'Unknown action' AS reject_reason"),
    ).select(outcome("order_id", "order_status", "doc_number"))
    outcomes = requests.select("request_id", "action").join(
        combined_outcomes, "request_id"
    )
    return commit_request_outcomes(warehouse, REPLAY, outcomes, changes)


def _create_orders_and_queue(
    warehouse: Warehouse,
    requests: DataFrame,
    existing_orders: DataFrame,
    lines: DataFrame,
    settings: Settings,
) -> tuple[CreateOrdersResult, OrderRequestQueue]:
    create_result = create_orders(
        filter_by_action(requests, "CREATE_ORDER"),
        warehouse.read("customers"),
        read_all_addresses(warehouse),
        warehouse.last_id("order_headers"),
        settings,
    )
    return create_result, OrderRequestQueue(
        stage(filter_order_requests(requests, create_result.orders)),
        existing_orders.unionByName(
            conform_to_schema(create_result.orders, existing_orders.schema)
        ),
        lines,
        *warehouse.read_all("customers", "products", "promotions", "fx_rates"),
        warehouse.last_id("order_lines"),
    )
