"""DuckDB SQL equivalents of the exact (non-approximate) sales reports."""

from tillworks.queries.masters_sql import CATEGORIES, ORDER_USD_RATES
from tillworks.queries.sql_terms import (
    AS_OF_DATE,
    LINE_GROSS,
    REPORTABLE_STATUS_FILTER,
    round_money,
    divide_rounded,
    times,
    total,
    override_tables,
)

_SALES_LINES = f"""(
    SELECT *, order_date::DATE AS sold_on, sum({LINE_GROSS}) OVER (PARTITION BY order_id) AS order_gross
    FROM (FROM order_headers WHERE status {REPORTABLE_STATUS_FILTER})
    JOIN order_lines USING (order_id) JOIN products USING (product_id))"""

_LAST_YEAR_FILTER = f"BETWEEN DATE '2020-07-01' AND {AS_OF_DATE}"


def _build_daily_sales_query(allocated_discount: str) -> str:
    return f"""
    SELECT * EXCLUDE (goods), {round_money("gross_revenue - discount_total")} AS net_revenue,
           {round_money("net_revenue - goods")} AS est_margin
    FROM (SELECT sold_on AS summary_date, warehouse_id, ifnull(category_id, 0) AS category_id,
                 count(DISTINCT order_id) AS order_count, sum(qty)::BIGINT AS units_sold,
                 {total(LINE_GROSS)} AS gross_revenue,
                 {total(f"line_discount + ifnull({allocated_discount}, 0)")} AS discount_total,
                 {total(times("unit_cost", "qty"))} AS goods
          FROM {_SALES_LINES} WHERE warehouse_id IS NOT NULL GROUP BY 1, 2, 3)"""


DAILY_SALES_SUMMARY = _build_daily_sales_query(
    divide_rounded(times("discount_total", LINE_GROSS), "order_gross")
)

DAILY_SALES_AS_BILLED = _build_daily_sales_query("0")

RESTATE_DAILY_SALES = f"""
WITH dropped AS (
    FROM order_headers SEMI JOIN (FROM work_requests WHERE action = 'CANCEL') USING (order_id)
    WHERE status NOT IN ('SHIPPED', 'COMPLETED', 'CANCELLED')),
kept AS (FROM order_headers ANTI JOIN dropped USING (order_id))
SELECT *, summary_date IN (SELECT order_date::DATE FROM dropped) AS restated
FROM {override_tables(DAILY_SALES_AS_BILLED, order_headers="kept")}
"""

CUSTOMER_LTV = f"""
SELECT * EXCLUDE (lapsed), {round_money(divide_rounded("total_net_spend", "order_count"))} AS avg_order_value,
       round({times("total_net_spend", "IF(lapsed, 0.5, 1)")}, 2)::DECIMAL(18,2) AS ltv_score,
       CASE WHEN total_net_spend >= 12000 THEN 'VIP' WHEN lapsed THEN 'LAPSED'
            ELSE IF(order_count = 1, 'NEW', 'REGULAR') END AS segment
FROM (SELECT customer_id, min(order_date)::DATE AS first_order_date,
             max(order_date)::DATE AS last_order_date, count(*) AS order_count,
             {total(round_money(times("grand_total", "usd_rate")))} AS total_net_spend,
             last_order_date < {AS_OF_DATE} - 365 AS lapsed
      FROM order_headers JOIN ({ORDER_USD_RATES}) USING (order_id)
      WHERE status {REPORTABLE_STATUS_FILTER} GROUP BY 1)
"""

PRODUCT_REVENUE = f"""
SELECT product_id, product_name, category_id, {total(f"{LINE_GROSS} - line_discount")} AS net_revenue,
       sum(qty)::BIGINT AS units_sold, min(sold_on) AS first_order_date,
       max(sold_on) AS last_order_date
FROM {_SALES_LINES} GROUP BY 1, 2, 3
"""

TOP_PRODUCTS = f"""
WITH recent AS (FROM order_headers WHERE order_date::DATE {_LAST_YEAR_FILTER})
SELECT product_id, (rank() OVER (ORDER BY net_revenue DESC, product_id))::INT AS revenue_rank,
       product_name, net_revenue, units_sold
FROM {override_tables(PRODUCT_REVENUE, order_headers="recent")} QUALIFY revenue_rank <= 20
"""

TOP_CATEGORIES = f"""
SELECT category_id, (rank() OVER (ORDER BY net DESC, category_id))::INT AS revenue_rank,
       category_name, net AS net_revenue, units AS units_sold
FROM (SELECT category_id, {total("net_revenue")} AS net, sum(units_sold)::BIGINT AS units
      FROM ({DAILY_SALES_AS_BILLED}) WHERE summary_date {_LAST_YEAR_FILTER} GROUP BY 1)
JOIN ({CATEGORIES}) USING (category_id) QUALIFY revenue_rank <= 20
"""
