"""Jobs that rebuild the report tables. Where a job takes `dates`, None means all dates."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from tillworks.functions.dates import Dates, is_on_dates, utc_now
from tillworks.functions.retail import order_placed_date
from tillworks.operators import sales_reports, shop, stock_reports
from tillworks.operators.fulfilment import get_cancellable_orders
from tillworks.operators.line_specs import filter_by_action
from tillworks.plans.bookkeeping import feed_rows, publish
from tillworks.plans.history import (
    find_partitions_for_dates,
    read_rows_for_dates,
    read_rows_for_orders,
)
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.warehouse import TableChange, Warehouse, overwrite_dates

log = logging.getLogger(__name__)

SHOP_FEEDS = (
    "shop_order",
    "shop_item",
    "shop_payment",
    "shop_customer",
    "shop_membership",
    "shop",
)

_SALES_TABLES = ("order_headers", "order_lines", "products")


def _collect_order_dates(orders: DataFrame) -> set[date]:
    """Collect the distinct order dates to the driver; at most one row per calendar day."""
    return {
        order_date
        for (order_date,) in orders.select(order_placed_date()).distinct().collect()
    }


def _daily_sales_change(
    warehouse: Warehouse, dates: Dates, without: DataFrame | None = None
) -> TableChange:
    """Build the daily sales overwrite for `dates`. Lines share partitions with their orders."""
    partitions = find_partitions_for_dates(
        warehouse, "order_headers", "order_date", dates
    )
    orders, lines = (
        warehouse.read(table, partitions=partitions) for table in _SALES_TABLES[:2]
    )
    if without is not None:
        orders = orders.join(without, "order_id", "left_anti")
    report = sales_reports.build_billed_daily_sales(
        orders.where(is_on_dates("order_date", dates)),
        lines,
        warehouse.read("products"),
    )
    return overwrite_dates(report, dates)


def _snapshot_change(
    warehouse: Warehouse, snapshot_date: date, settings: Settings
) -> TableChange:
    stock, products = warehouse.read_all("stock_levels", "products")
    snapshot = stock_reports.inventory_snapshot(
        stock, products, snapshot_date, settings
    )
    return overwrite_dates(snapshot, [snapshot_date])


def build_daily_sales(warehouse: Warehouse, dates: Dates = None) -> DataFrame:
    """Rebuild `daily_sales` for the given dates from billed amounts and return the rebuilt rows."""
    return warehouse.commit({"daily_sales": _daily_sales_change(warehouse, dates)})[
        "daily_sales"
    ]


def restate_daily_sales(warehouse: Warehouse) -> set[date]:
    """Exclude orders pending cancellation from `daily_sales` and return the rebuilt dates."""
    requests = filter_by_action(warehouse.read("work_requests"), "CANCEL")
    cancellable_orders = get_cancellable_orders(
        *read_rows_for_orders(warehouse, requests, "order_headers"), requests
    )
    dates = _collect_order_dates(cancellable_orders)
    if dates:
        warehouse.commit(
            {
                "daily_sales": _daily_sales_change(
                    warehouse, dates, without=cancellable_orders
                )
            }
        )
    return dates


def build_inventory_snapshot(
    warehouse: Warehouse, business_date: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write current stock as the business date's snapshot, leaving other dates unchanged."""
    change = _snapshot_change(warehouse, business_date, settings)
    return warehouse.commit({"inventory_snapshot": change})["inventory_snapshot"]


def build_customer_ltv(warehouse: Warehouse, business_date: date) -> DataFrame:
    """Rebuild the customer lifetime value report."""
    orders, rates = warehouse.read_all("order_headers", "fx_rates")
    return publish(
        warehouse,
        "customer_ltv",
        sales_reports.customer_ltv(orders, rates, business_date),
    )


def refresh_reports(
    warehouse: Warehouse,
    business_date: date,
    catch_up: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Rebuild daily sales and the inventory snapshot for a business date, then customer LTV.

    Daily sales are also rebuilt for the order date of any older order modified on the business
    date. With `catch_up`, they are backfilled for all dates.
    """
    dates = None
    if not catch_up:
        modified_orders = read_rows_for_dates(
            warehouse, "order_headers", "modified_utc", [business_date]
        )
        dates = {business_date} | _collect_order_dates(modified_orders)
    warehouse.commit(
        {
            "daily_sales": _daily_sales_change(warehouse, dates),
            "inventory_snapshot": _snapshot_change(warehouse, business_date, settings),
        }
    )
    build_customer_ltv(warehouse, business_date)


def build_daily_sales_summary(warehouse: Warehouse) -> DataFrame:
    """Rebuild the daily sales summary, which allocates header discounts across order lines."""
    report = sales_reports.daily_sales_summary(*warehouse.read_all(*_SALES_TABLES))
    return publish(warehouse, "daily_sales_summary", report)


def build_product_revenue(warehouse: Warehouse) -> DataFrame:
    """Rebuild the report of revenue per product."""
    report = sales_reports.product_revenue(*warehouse.read_all(*_SALES_TABLES))
    return publish(warehouse, "product_revenue", report)


def build_reorder_recommendations(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the reorder recommendations report."""
    stock, products = warehouse.read_all("stock_levels", "products")
    report = stock_reports.reorder_recommendations(stock, products, settings)
    return publish(warehouse, "reorder_recommendations", report)


def low_stock(
    warehouse: Warehouse,
    business_date: date,
    warehouse_id: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return purchasing's low-stock report from the date's snapshot, falling back to current stock."""
    products = warehouse.read("products")
    snapshot = warehouse.read("inventory_snapshot", [business_date])
    if snapshot.isEmpty():
        stock = warehouse.read("stock_levels")
        return stock_reports.low_stock_report(stock, products, settings, warehouse_id)
    purchase_tables = warehouse.read_all("purchase_orders", "purchase_order_lines")
    return stock_reports.low_stock_with_open_pos(
        snapshot, products, *purchase_tables, warehouse_id
    )


def load_order_profitability(warehouse: Warehouse) -> DataFrame:
    """Rebuild the order profitability fact table from the shop feeds and log its row count."""
    feeds = (feed_rows(warehouse, feed) for feed in SHOP_FEEDS)
    fact_df = publish(
        warehouse, "order_profitability", shop.order_profitability(*feeds, utc_now())
    )
    log.info("Loaded %d rows into order_profitability", fact_df.count())
    return fact_df
