"""Inventory and purchasing jobs."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from tillworks.functions.retail import has_status
from tillworks.functions.verdicts import is_accepted
from tillworks.operators import purchasing, receiving, stock
from tillworks.plans.bookkeeping import (
    MOVEMENT_POSTING_CONSUMER,
    append_changes,
    get_last_counter,
    ledger_append_changes,
    mark_read,
    read_pending_movements,
    read_pending_requests,
    overwrite_changes,
    commit_request_outcomes,
    upsert_changes,
)
from tillworks.plans.history import find_partitions_for_orders
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.warehouse import ChangeSet, Warehouse, append

log = logging.getLogger(__name__)


def post_stock_movements(warehouse: Warehouse) -> DataFrame:
    """Post pending movements to the ledger and stock levels; return a summary per stock row."""
    opening_stock, products = warehouse.read_all("stock_levels", "products")
    movements = stock.to_ledger_rows(read_pending_movements(warehouse))
    commit_result = warehouse.commit(
        ledger_append_changes(warehouse, stock.with_costs(movements, products))
        | upsert_changes(stock_levels=stock.apply_movements(opening_stock, movements))
        | mark_read(warehouse, MOVEMENT_POSTING_CONSUMER)
    )
    return stock.summarize_movements(opening_stock, commit_result["stock_ledger"])


def allocate_stock(warehouse: Warehouse) -> DataFrame:
    """Reserve stock once for each line of every new order and return the allocations.

    This is for businesses that allocate before order confirmation. Confirmation then reserves only
    the remaining quantity.
    """
    orders, stock_levels = warehouse.read_all("order_headers", "stock_levels")
    partitions = find_partitions_for_orders(warehouse, orders.where(has_status("NEW")))
    lines = warehouse.read("order_lines", partitions=partitions)
    lines = lines.join(warehouse.read("allocations"), "order_line_id", "left_anti")
    demand = stock.get_new_order_demand(orders, lines)
    allocation_changes = {
        "allocations": lambda: append(stock.allocate_stock(demand, stock_levels))
    }
    stock_changes = upsert_changes(
        stock_levels=stock.compute_reserved_stock(demand, stock_levels)
    )
    return warehouse.commit(allocation_changes | stock_changes)["allocations"]


def insert_missing_stock_rows(warehouse: Warehouse) -> DataFrame:
    """Insert and return empty stock rows for products that a warehouse sells but has no row for."""
    missing_rows = stock.build_missing_stock_rows(
        *warehouse.read_all("stock_levels", "order_headers", "order_lines", "products")
    )
    return warehouse.commit(append_changes(stock_levels=missing_rows))["stock_levels"]


def _stock_changes(warehouse: Warehouse, result: stock.StockChange) -> ChangeSet:
    return ledger_append_changes(warehouse, result.movements) | upsert_changes(
        stock_levels=result.stock
    )


def transfer_stock(warehouse: Warehouse) -> DataFrame:
    """Apply each TRANSFER request whose source warehouse has sufficient stock."""
    result = stock.transfer_stock(
        read_pending_requests(warehouse, "TRANSFER"),
        *warehouse.read_all("stock_levels", "products"),
    )
    changes = _stock_changes(warehouse, result)
    return commit_request_outcomes(warehouse, "TRANSFER", result.outcomes, changes)


def apply_stock_counts(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Adjust stock to match each COUNT request; write large variances to `stock_count_alerts`."""
    result = stock.apply_stock_counts(
        read_pending_requests(warehouse, "COUNT"),
        *warehouse.read_all("stock_levels", "products"),
        settings,
    )
    alerts = result.outcomes.where("is_alert").drop("reject_reason", "is_alert")
    changes = _stock_changes(warehouse, result) | append_changes(
        stock_count_alerts=alerts
    )
    return commit_request_outcomes(warehouse, "COUNT", result.outcomes, changes)


def _purchase_changes(result: purchasing.PurchaseResult) -> ChangeSet:
    order_changes = append_changes(
        purchase_orders=result.orders, purchase_order_lines=result.lines
    )
    return order_changes | upsert_changes(
        stock_levels=result.stock, doc_counters=result.counters
    )


def create_purchase_orders(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create a draft purchase order for each CREATE_PO request."""
    result = purchasing.create_purchase_orders(
        read_pending_requests(warehouse, "CREATE_PO"),
        *warehouse.read_all("products", "stock_levels"),
        get_last_counter(warehouse, "PO"),
        settings,
    )
    return commit_request_outcomes(
        warehouse, "CREATE_PO", result.outcomes, _purchase_changes(result)
    )


def receive_purchase_orders(warehouse: Warehouse) -> DataFrame:
    """Receive the goods for each RECEIVE_PO request into stock and update product costs."""
    result = receiving.receive_purchase_orders(
        read_pending_requests(warehouse, "RECEIVE_PO"),
        *warehouse.read_all(
            "purchase_orders", "purchase_order_lines", "products", "stock_levels"
        ),
    )
    changes = ledger_append_changes(warehouse, result.movements) | upsert_changes(
        purchase_orders=result.orders,
        purchase_order_lines=result.lines,
        stock_levels=result.stock,
        products=result.products,
    )
    return commit_request_outcomes(warehouse, "RECEIVE_PO", result.outcomes, changes)


def run_reorder(
    warehouse: Warehouse,
    business_date: date,
    what_if: bool = False,
    warehouse_id: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create and return draft purchase orders for low stock; set `what_if` for a dry run.

    Reorders skipped because of an inactive supplier are written to `rejected_reorders`.
    """
    result = purchasing.run_reorder(
        *warehouse.read_all("stock_levels", "products"),
        business_date,
        get_last_counter(warehouse, "PO"),
        settings,
        warehouse_id,
    )
    rejects = result.outcomes.where(~is_accepted())
    if skipped_count := rejects.count():
        log.warning("Skipped %d reorders whose supplier is not active", skipped_count)
    if not what_if:
        warehouse.commit(
            _purchase_changes(result) | overwrite_changes(rejected_reorders=rejects)
        )
    return result.orders.select(
        "warehouse_id",
        "supplier_id",
        "po_number",
        "status",
        "expected_date",
        "currency_code",
        "line_count",
        "total_qty",
        "total_cost",
    )
