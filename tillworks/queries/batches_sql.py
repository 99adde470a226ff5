"""DuckDB reference queries for the control totals of the multi-step batch jobs."""

from tillworks.queries import (
    finance_sql,
    inventory_sql,
    loyalty_sql,
    masters_sql,
    order_facts_sql,
    orders_sql,
    reports_sql,
)
from tillworks.queries.sql_terms import (
    AS_OF_DATE,
    build_control_totals_query,
    total,
    override_tables,
)

REFRESH_REPORTS = f"""
SELECT report, report_date, count(*) AS row_count, {total("amount")} AS control_total
FROM (SELECT 'daily_sales' AS report, summary_date AS report_date, net_revenue AS amount
      FROM ({reports_sql.DAILY_SALES_AS_BILLED})
      UNION ALL
      SELECT 'inventory_snapshot', {AS_OF_DATE}, stock_value FROM ({inventory_sql.INVENTORY_SNAPSHOT})
      UNION ALL
      SELECT 'customer_ltv', {AS_OF_DATE}, total_net_spend FROM ({reports_sql.CUSTOMER_LTV}))
GROUP BY 1, 2
"""

_MASTER_CTES = {
    "customers": "all_customers",
    "products": "all_products",
    "fx_rates": "all_rates",
}


def _using_master_ctes(query: str) -> str:
    return override_tables(query, **_MASTER_CTES)


def _using_order_ctes(query: str) -> str:
    return override_tables(
        query, **_MASTER_CTES, order_headers="all_orders", order_lines="all_lines"
    )


_MART_TOTALS = build_control_totals_query(
    "mart",
    order_lines_fact=("all_lines", "line_total"),
    orders_fact=("all_orders", "grand_total"),
    loyalty_accruals=(_using_order_ctes(loyalty_sql.LOYALTY_ACCRUALS), "points"),
    sales_journal_lines=("journal", "debit_amount"),
    journal_balance=(
        "(SELECT sum(debit_amount - credit_amount) AS gap FROM journal GROUP BY entry_date)",
        "gap",
    ),
    daily_sales_summary=(
        _using_order_ctes(reports_sql.DAILY_SALES_SUMMARY),
        "net_revenue",
    ),
    customer_ltv=(_using_order_ctes(reports_sql.CUSTOMER_LTV), "total_net_spend"),
    product_revenue=(_using_order_ctes(reports_sql.PRODUCT_REVENUE), "net_revenue"),
    inventory_snapshot=(
        _using_master_ctes(inventory_sql.INVENTORY_SNAPSHOT),
        "stock_value",
    ),
    low_stock_report=(
        _using_master_ctes(inventory_sql.LOW_STOCK_REPORT),
        "qty_available",
    ),
    reorder_recommendations=(
        _using_master_ctes(inventory_sql.REORDER_RECOMMENDATIONS),
        "estimated_cost",
    ),
)

BUILD_MARTS = f"""
WITH all_customers AS MATERIALIZED ({masters_sql.CUSTOMER_MASTER}),
all_products AS MATERIALIZED (
    SELECT master.*, prices, supplier_name
    FROM ({masters_sql.PRODUCT_MASTER}) master LEFT JOIN products USING (product_id)),
all_rates AS MATERIALIZED ({masters_sql.LOAD_FX_RATES}),
all_orders AS MATERIALIZED {_using_master_ctes(order_facts_sql.ORDERS_FACT)},
all_lines AS MATERIALIZED {_using_master_ctes(order_facts_sql.ORDER_LINES_FACT)},
journal AS MATERIALIZED {_using_order_ctes(finance_sql.SALES_JOURNAL_LINES)}
{_MART_TOTALS}
"""

_DAILY_ENTRIES = f"""
({finance_sql.SALES_JOURNAL_FROM_ACTIVITY}) UNION ALL ({finance_sql.RETURNS_JOURNAL})
"""

_BATCH_TOTALS = build_control_totals_query(
    "output_name",
    fx_rates=("all_rates", None),
    customers=("all_customers", None),
    products=("all_products", "list_price"),
    order_headers=("all_orders", "grand_total"),
    order_lines=("all_lines", "line_total"),
    stock_levels=("stock", "qty_allocated"),
    rejected_lines=("rejects", None),
    journal_lines=(_using_master_ctes(_DAILY_ENTRIES), "debit_amount"),
    settlements=(f"({finance_sql.BUILD_SETTLEMENTS})", "net_amount"),
    reconciliations=(f"({finance_sql.BUILD_SETTLEMENTS})", "0"),
    daily_sales=(_using_order_ctes(reports_sql.DAILY_SALES_AS_BILLED), "net_revenue"),
    inventory_snapshot=(
        override_tables(
            inventory_sql.INVENTORY_SNAPSHOT, **_MASTER_CTES, stock_levels="stock"
        ),
        "stock_value",
    ),
    customer_ltv=(_using_order_ctes(reports_sql.CUSTOMER_LTV), "total_net_spend"),
    purchase_orders=(
        override_tables(
            inventory_sql.RUN_REORDER, **_MASTER_CTES, stock_levels="stock"
        ),
        "total_cost",
    ),
)

NIGHTLY_BATCH = f"""
WITH all_rates AS MATERIALIZED ({masters_sql.LOAD_FX_RATES}),
all_customers AS MATERIALIZED ({masters_sql.LOAD_CUSTOMERS}),
all_products AS MATERIALIZED ({masters_sql.LOADED_PRODUCTS}),
imported AS MATERIALIZED {_using_master_ctes(orders_sql.IMPORT_ORDERS)},
imported_lines AS MATERIALIZED {_using_master_ctes(orders_sql.IMPORTED_LINES)},
all_orders AS MATERIALIZED (
    FROM order_headers UNION ALL BY NAME SELECT *, 1 AS warehouse_id FROM imported),
all_lines AS MATERIALIZED (
    FROM order_lines UNION ALL BY NAME
    SELECT order_id, product_id, qty, unit_price, line_discount, line_total FROM imported_lines),
stock AS MATERIALIZED (
    SELECT s.* REPLACE (qty_allocated + ifnull(taken, 0) AS qty_allocated)
    FROM stock_levels s LEFT JOIN (
        SELECT warehouse_id, product_id, sum(reserved)::BIGINT AS taken
        FROM imported_lines GROUP BY 1, 2) USING (warehouse_id, product_id)),
rejects AS (
    FROM order_feed f
    ANTI JOIN imported i ON i.external_order_ref = trim(f.external_order_ref, ' '))
{_BATCH_TOTALS}
"""
