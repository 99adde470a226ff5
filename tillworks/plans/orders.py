"""Order lifecycle jobs.

Each request-driven job processes all pending requests for its action and returns their outcomes.
Outcomes, including rejections and their reasons, are stored in `<action>_outcomes`.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tillworks.functions.money import to_money
from tillworks.functions.text import cleaned
from tillworks.operators import (
    fulfilment,
    order_entry,
    order_import,
    payments,
    promotions,
    returns,
    totals,
)
from tillworks.operators.feeds import clean_order_feed
from tillworks.operators.order_buckets import OrderBuckets
from tillworks.operators.order_facts import validate_order_lines
from tillworks.operators.stock import apply_movements, with_costs
from tillworks.plans.bookkeeping import (
    read_all_addresses,
    append_changes,
    get_last_counter,
    ledger_append_changes,
    mark_processed,
    read_pending_feed,
    read_pending_requests,
    overwrite_changes,
    commit_request_outcomes,
    upsert_changes,
)
from tillworks.plans.history import read_rows_for_orders
from tillworks.plans.loyalty import points_changes
from tillworks.session import run_in_parallel, materialize, spread, stage
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.warehouse import Warehouse, append


def _read_pending_with_orders(
    warehouse: Warehouse, action: str, *tables: str
) -> list[DataFrame]:
    """Return an action's pending requests, then each table's rows for the referenced orders."""
    requests = read_pending_requests(warehouse, action)
    return [requests, *read_rows_for_orders(warehouse, requests, *tables)]


def import_orders(
    warehouse: Warehouse,
    business_date: date,
    auto_confirm: bool = True,
    feed_dates: bool = True,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Import pending feed lines as orders and return the new orders.

    Lines that are not imported stay unprocessed for retry and are written to `rejected_lines` with
    their reasons. Rejected promo codes are logged in `refused_codes`. If `feed_dates` is False,
    the business date is used for every order's date, pricing and promotions.
    """
    raw_feed = read_pending_feed(warehouse, "order")
    customers, products, rates, promotions_df, stock = warehouse.read_all(
        "customers", "products", "fx_rates", "promotions", "stock_levels"
    )

    def clean_and_validate(df: DataFrame) -> DataFrame:
        cleaned_feed = clean_order_feed(df, strict=True)
        dated_feed = (
            cleaned_feed
            if feed_dates
            else cleaned_feed.withColumn("order_date", lit(business_date))
        )
        return validate_order_lines(dated_feed, customers, products, for_pricing=True)

    validated_feed, buckets, last_order_id, last_line_id = run_in_parallel(
        warehouse.spark,
        lambda: clean_and_validate(spread(raw_feed, "row_id")),
        lambda: OrderBuckets(raw_feed),
        lambda: warehouse.last_id("order_headers"),
        lambda: warehouse.last_id("order_lines"),
    )
    import_lines = order_import.prepare_import_lines(
        validated_feed, products, rates, promotions_df, buckets, business_date, settings
    ).withColumns(
        {
            "order_id": col("order_id") + last_order_id,
            "order_line_id": col("order_line_id") + last_line_id,
        }
    )
    imported_refs = order_import.extract_order_headers(import_lines).select(
        col("external_order_ref").alias("imported")
    )
    is_imported = cleaned("external_order_ref") == col("imported")
    booking_args = (
        import_lines,
        promotions_df,
        stock,
        business_date,
        auto_confirm,
        settings,
    )
    result, unprocessed_rows = run_in_parallel(
        warehouse.spark,
        lambda: order_import.book_orders(*booking_args),
        lambda: stage(raw_feed.join(imported_refs, is_imported, "left_anti")),
    )
    warehouse.commit(
        append_changes(
            order_headers=result.orders,
            redemptions=result.redemptions,
            refused_codes=result.refused_codes,
        )
        | {"order_lines": append(result.lines, in_id_order=True)}
        | upsert_changes(promotions=result.promotions, stock_levels=result.stock)
        | overwrite_changes(
            rejected_lines=order_import.explain_rejects(
                clean_and_validate(unprocessed_rows)
            )
        )
        | mark_processed(warehouse, "order", but=unprocessed_rows)
    )
    return result.orders.select(
        "external_order_ref",
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "currency_code",
        "promotion_id",
        "line_count",
        "subtotal",
        "discount_total",
        "tax_total",
        "grand_total",
        "qty_allocated",
    )


def create_orders(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create an empty order for each CREATE_ORDER request."""
    result = order_entry.create_orders(
        read_pending_requests(warehouse, "CREATE_ORDER"),
        warehouse.read("customers"),
        read_all_addresses(warehouse),
        warehouse.last_id("order_headers"),
        settings,
    )
    changes = append_changes(order_headers=result.orders)
    return commit_request_outcomes(warehouse, "CREATE_ORDER", result.outcomes, changes)


def add_order_lines(warehouse: Warehouse) -> DataFrame:
    """Add a priced and taxed line for each ADD_LINE request and recalculate order totals."""
    result = order_entry.add_order_lines(
        *_read_pending_with_orders(
            warehouse, "ADD_LINE", "order_headers", "order_lines"
        ),
        *warehouse.read_all("customers", "products", "fx_rates"),
        warehouse.last_id("order_lines"),
    )
    changes = upsert_changes(order_headers=result.orders, order_lines=result.lines)
    return commit_request_outcomes(warehouse, "ADD_LINE", result.outcomes, changes)


def redeem_promotions(warehouse: Warehouse) -> DataFrame:
    """Redeem each APPLY_PROMO code, up to its redemption limit, and recalculate order totals."""
    result = promotions.redeem_promotions(
        *_read_pending_with_orders(
            warehouse, "APPLY_PROMO", "order_headers", "order_lines"
        ),
        *warehouse.read_all("products", "promotions"),
    )
    changes = append_changes(redemptions=result.redemptions) | upsert_changes(
        promotions=result.promotions,
        order_headers=result.orders,
        order_lines=result.lines,
    )
    return commit_request_outcomes(warehouse, "APPLY_PROMO", result.outcomes, changes)


def confirm_orders(warehouse: Warehouse) -> DataFrame:
    """Reserve stock for each CONFIRM request, then confirm the order or put it on hold."""
    result = fulfilment.confirm_orders(
        *_read_pending_with_orders(
            warehouse, "CONFIRM", "order_headers", "order_lines"
        ),
        *warehouse.read_all("stock_levels", "allocations"),
    )
    changes = upsert_changes(order_headers=result.orders, stock_levels=result.stock)
    return commit_request_outcomes(warehouse, "CONFIRM", result.outcomes, changes)


def capture_payments(warehouse: Warehouse) -> DataFrame:
    """Record the payment for each PAY request and mark the orders that are now paid."""
    result = payments.capture_payments(
        *_read_pending_with_orders(warehouse, "PAY", "order_headers"),
        warehouse.read("fx_rates"),
        warehouse.last_id("payments"),
    )
    changes = append_changes(payments=result.payments) | upsert_changes(
        order_headers=result.orders
    )
    return commit_request_outcomes(warehouse, "PAY", result.outcomes, changes)


def ship_orders(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ship the order for each SHIP request, posting stock movements and awarding loyalty points."""
    result = fulfilment.ship_orders(
        *_read_pending_with_orders(warehouse, "SHIP", "order_headers", "order_lines"),
        *warehouse.read_all("products", "stock_levels"),
        settings,
    )
    changes = (
        append_changes(shipments=result.shipments, shipment_lines=result.shipment_lines)
        | ledger_append_changes(warehouse, result.movements)
        | upsert_changes(
            order_headers=result.orders,
            order_lines=result.lines,
            stock_levels=result.stock,
        )
        | points_changes(warehouse, result.points)
    )
    return commit_request_outcomes(warehouse, "SHIP", result.outcomes, changes)


def cancel_orders(warehouse: Warehouse) -> DataFrame:
    """Cancel the order for each CANCEL request, releasing stock and refunding payments."""
    result = fulfilment.cancel_orders(
        *_read_pending_with_orders(
            warehouse, "CANCEL", "order_headers", "order_lines", "payments"
        ),
        warehouse.read("stock_levels"),
    )
    changes = upsert_changes(
        order_headers=result.orders, stock_levels=result.stock, payments=result.payments
    )
    return commit_request_outcomes(warehouse, "CANCEL", result.outcomes, changes)


def process_returns(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Process each RETURN request: issue a refund, restock the goods and reverse loyalty points."""
    result = returns.process_returns(
        *_read_pending_with_orders(warehouse, "RETURN", "order_headers", "order_lines"),
        get_last_counter(warehouse, "RMA"),
        settings,
    )
    refunds = payments.assign_payment_ids(result.refunds, warehouse.last_id("payments"))
    changes = (
        append_changes(
            returns=result.returns, return_lines=result.return_lines, payments=refunds
        )
        | ledger_append_changes(
            warehouse, with_costs(result.movements, warehouse.read("products"))
        )
        | upsert_changes(
            order_lines=result.lines,
            stock_levels=apply_movements(
                warehouse.read("stock_levels"), result.movements
            ),
            doc_counters=result.counters,
        )
        | points_changes(warehouse, refunds)
    )
    return commit_request_outcomes(warehouse, "RETURN", result.outcomes, changes)


def _write_totals(warehouse: Warehouse, result: totals.TotalsResult) -> DataFrame:
    orders = materialize(result.orders)
    warehouse.commit(overwrite_changes(order_headers=orders, order_lines=result.lines))
    return orders


def recalc_order_totals(warehouse: Warehouse) -> DataFrame:
    """Recalculate all order totals with the current method and return the changed orders."""
    result = totals.recalc_totals(*warehouse.read_all("order_headers", "order_lines"))
    return (
        _write_totals(warehouse, result)
        .where(totals.totals_changed() | (col("lines_changed") > 0))
        .select("order_id", *totals.HEADER_TOTAL_COLUMNS, "lines_changed")
    )


def reprocess_orders(
    warehouse: Warehouse, changeover: date = totals.METHOD_CUTOVER_DATE
) -> DataFrame:
    """Recalculate all totals with the method in effect on each order's date; return changed orders."""
    result = totals.reprocess_orders(
        *warehouse.read_all("order_headers", "order_lines"), changeover
    )
    grand_total_delta = to_money(col("grand_total") - col("was.grand_total"))
    return (
        _write_totals(warehouse, result)
        .where(totals.totals_changed())
        .select(
            "order_id",
            "method",
            *totals.HEADER_TOTAL_COLUMNS,
            grand_total_delta.alias("grand_change"),
        )
    )


def repair_chosen_orders(
    warehouse: Warehouse,
    order_ids: DataFrame,
    spread_discounts: bool = True,
    changeover: date = totals.METHOD_CUTOVER_DATE,
) -> DataFrame:
    """Recalculate totals for the distinct `order_ids` with the method in effect on each order's date.

    Returns each id with its `method` or a `reject_reason`, and appends these rows to
    `repair_outcomes`. See `totals.reprocess_orders` for `spread_discounts`.
    """
    distinct_ids = stage(order_ids.select(col("order_id").cast("bigint")).distinct())
    headers, lines = read_rows_for_orders(
        warehouse, distinct_ids, "order_headers", "order_lines"
    )
    matched_orders = stage(headers)
    matched_lines = stage(lines.join(matched_orders, "order_id", "left_semi"))
    result = totals.reprocess_orders(
        matched_orders, matched_lines, changeover, spread_discounts
    )
    outcomes = distinct_ids.join(result.orders, "order_id", "left").select(
        "order_id",
        "method",
        when(isnull("method"), "Order not found").alias("reject_reason"),
    )
    changes = upsert_changes(order_headers=result.orders, order_lines=result.lines)
    return warehouse.commit(changes | append_changes(repair_outcomes=outcomes))[
        "repair_outcomes"
    ]
