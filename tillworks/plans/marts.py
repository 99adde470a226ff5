"""Full refresh of the analytical data marts from the raw feeds and master tables.

The marts are derived from all feed rows, processed or not, and do not modify operational tables.
Each is written as `mart_<name>`.
"""

from datetime import date

from pyspark.sql import DataFrame

from tillworks.operators import (
    feeds,
    order_facts,
    quality,
    sales_reports,
    stock_reports,
)
from tillworks.operators.customers import build_customer_master
from tillworks.operators.daily_journals import sales_journal_lines
from tillworks.operators.fx import upsert_rates
from tillworks.operators.journals import journal_balance
from tillworks.operators.loyalty import loyalty_accruals
from tillworks.operators.order_buckets import OrderBuckets
from tillworks.operators.products import build_product_master
from tillworks.operators.quality import (
    expect_accepted_values,
    expect_foreign_key,
    expect_not_null,
    expect_unique,
)
from tillworks.plans.bookkeeping import (
    compute_control_totals,
    feed_rows,
    overwrite_changes,
)
from tillworks.plans.data_tests import ORDER_STATUSES, Findings, run_data_tests
from tillworks.session import run_in_parallel, spread
from tillworks.settings import ACCOUNTS, DEFAULT_SETTINGS, Settings
from tillworks.sources.warehouse import Warehouse

# The column summed to produce each mart's control total.
MART_CONTROL_COLUMNS = {
    "order_lines_fact": "line_total",
    "orders_fact": "grand_total",
    "loyalty_accruals": "points",
    "sales_journal_lines": "debit_amount",
    "journal_balance": "variance_amount",
    "daily_sales_summary": "net_revenue",
    "customer_ltv": "total_net_spend",
    "product_revenue": "net_revenue",
    "inventory_snapshot": "stock_value",
    "low_stock_report": "qty_available",
    "reorder_recommendations": "estimated_cost",
}

# Each mart's primary key and additional non-nullable columns.
_MART_GRAINS = {
    "order_lines_fact": (
        ["order_line_id"],
        ["order_id", "product_id", "qty", "unit_price"],
    ),
    "orders_fact": (
        ["order_id"],
        [
            "external_order_ref",
            "customer_id",
            "order_date",
            "currency_code",
            "grand_total",
            "warehouse_id",
        ],
    ),
    "loyalty_accruals": (
        ["order_id"],
        ["customer_id", "order_date", "net_amount", "points"],
    ),
    "sales_journal_lines": (
        ["journal_line_key"],
        ["entry_date", "gl_account_id", "account_code"],
    ),
    "journal_balance": (["entry_date", "source"], []),
    "daily_sales_summary": (["summary_date", "warehouse_id", "category_id"], []),
    "customer_ltv": (
        ["customer_id"],
        [
            "first_order_date",
            "last_order_date",
            "order_count",
            "total_net_spend",
            "avg_order_value",
            "ltv_score",
            "segment",
        ],
    ),
    "product_revenue": (["product_id"], []),
    "inventory_snapshot": (["snapshot_date", "warehouse_id", "product_id"], []),
    "low_stock_report": (["warehouse_id", "product_id"], []),
    "reorder_recommendations": (["warehouse_id", "product_id"], ["supplier_id"]),
}

MART_TESTS = (
    *(expect_unique(f"mart_{name}", *key) for name, (key, _) in _MART_GRAINS.items()),
    *(
        expect_not_null(f"mart_{name}", key[-1], key + required)
        for name, (key, required) in _MART_GRAINS.items()
    ),
    expect_unique("mart_orders_fact", "external_order_ref"),
    expect_foreign_key("mart_orders_fact", "customer_id", "mart_customers"),
    expect_foreign_key("mart_order_lines_fact", "order_id", "mart_orders_fact"),
    expect_foreign_key("mart_order_lines_fact", "product_id", "mart_products"),
    expect_foreign_key("mart_loyalty_accruals", "order_id", "mart_orders_fact"),
    expect_foreign_key("mart_loyalty_accruals", "customer_id", "mart_customers"),
    expect_foreign_key("mart_customer_ltv", "customer_id", "mart_customers"),
    expect_accepted_values("mart_orders_fact", "order_id", "status", ORDER_STATUSES),
    expect_accepted_values("mart_loyalty_accruals", "order_id", "txn_type", ["EARN"]),
    expect_accepted_values(
        "mart_sales_journal_lines", "journal_line_key", "account_code", ACCOUNTS
    ),
    expect_accepted_values(
        "mart_customer_ltv",
        "customer_id",
        "segment",
        ["VIP", "LAPSED", "NEW", "REGULAR"],
    ),
    quality.expect_totals_match("mart_orders_fact", "mart_order_lines_fact"),
    quality.expect_balanced(lambda read_table: read_table("mart_journal_balance")),
)


def build_marts(
    warehouse: Warehouse, business_date: date, settings: Settings = DEFAULT_SETTINGS
) -> Findings:
    """Rebuild all marts in dependency order, publish them atomically and run their data tests.

    A test failure does not roll back the marts; failing rows are written to `mart_test_failures`.
    """
    with warehouse.together():
        customers, products, rates = _build_masters(warehouse, settings)
        orders, lines = _build_facts(
            warehouse, customers, products, rates, business_date, settings
        )
        stock = warehouse.read("stock_levels")
        journal_lines, *_ = _write_marts(
            warehouse,
            sales_journal_lines=sales_journal_lines(orders, lines, products, rates),
            loyalty_accruals=loyalty_accruals(orders, settings),
            daily_sales_summary=sales_reports.daily_sales_summary(
                orders, lines, products
            ),
            customer_ltv=sales_reports.customer_ltv(orders, rates, business_date),
            product_revenue=sales_reports.product_revenue(orders, lines, products),
            inventory_snapshot=stock_reports.inventory_snapshot(
                stock, products, business_date, settings
            ),
            low_stock_report=stock_reports.low_stock_report(stock, products, settings),
            reorder_recommendations=stock_reports.reorder_recommendations(
                stock, products, settings
            ),
        )
        _write_marts(warehouse, journal_balance=journal_balance(journal_lines))
    return run_data_tests(warehouse, MART_TESTS, "mart_test_failures")


def compute_mart_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the row count and control total of each stored mart."""
    marts = {
        name: (warehouse.read(f"mart_{name}"), column)
        for name, column in MART_CONTROL_COLUMNS.items()
    }
    return compute_control_totals(marts, "mart")


def _write_marts(warehouse: Warehouse, **marts: DataFrame) -> list[DataFrame]:
    changes = overwrite_changes(**{f"mart_{name}": df for name, df in marts.items()})
    return list(warehouse.commit(changes).values())


def _build_masters(warehouse: Warehouse, settings: Settings) -> list[DataFrame]:
    customer_feed = feeds.clean_customer_feed(feed_rows(warehouse, "customer"))
    product_feed = feeds.clean_product_feed(feed_rows(warehouse, "product"))
    rate_feed = feeds.clean_fx_feed(feed_rows(warehouse, "fx"))
    customers, products = run_in_parallel(
        warehouse.spark,
        lambda: build_customer_master(
            warehouse.read("customers"), customer_feed, settings
        ),
        lambda: build_product_master(warehouse.read("products"), product_feed),
    )
    rates = upsert_rates(warehouse.read("fx_rates"), rate_feed)
    return _write_marts(
        warehouse, customers=customers, products=products, fx_rates=rates
    )


def _build_facts(
    warehouse: Warehouse,
    customers: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    business_date: date,
    settings: Settings,
) -> list[DataFrame]:
    raw_feed = feed_rows(warehouse, "order")
    promotions = warehouse.read("promotions")
    feed = feeds.clean_order_feed(spread(raw_feed, "row_id"))
    buckets = OrderBuckets(raw_feed)
    validated_lines = order_facts.validate_order_lines(
        feeds.compact_content_order(feed), customers, products, for_pricing=True
    )
    merged_lines = order_facts.price_and_merge_lines(
        validated_lines, products, rates, promotions, buckets
    )
    merged_lines = order_facts.number_orders(merged_lines)
    orders = order_facts.orders_fact(merged_lines, promotions, business_date, settings)
    lines = order_facts.order_lines_fact(merged_lines)
    rejects = order_facts.rejected_lines(merged_lines, validated_lines, buckets)
    return _write_marts(
        warehouse, orders_fact=orders, order_lines_fact=lines, rejected_lines=rejects
    )[:2]
