"""DuckDB SQL for the feed, config, calendar and document numbering queries."""

from tillworks.queries.sql_terms import (
    trim_to_null,
    day,
    doc_number,
    feed,
    parse_integer,
    items,
    number,
)


def _clean_columns(*columns: str) -> str:
    return ", ".join(f"{trim_to_null(f'raw.{name}')} AS {name}" for name in columns)


def _line_seq(*sort_columns: str) -> str:
    order_by = ", ".join(f"raw.{name} NULLS LAST" for name in sort_columns)
    return f"row_number() OVER (ORDER BY {order_by}, row_id) AS line_seq"


CLEAN_ORDER_FEED = f"""
SELECT row_id, {_line_seq("external_order_ref", "sku", "qty", "unit_price_text")},
       {_clean_columns("external_order_ref", "customer_no")}, {day("order_date_text")} AS order_date,
       {_clean_columns("sku")}, {number("raw.qty", "INT")} AS qty,
       {number("unit_price_text")} AS unit_price, {_clean_columns("promo_code")},
       coalesce({trim_to_null("raw.currency_code")}, 'USD') AS currency_code, {_clean_columns("source_system")}
FROM order_feed raw
"""

CLEAN_CUSTOMER_FEED = f"""
SELECT row_id, {_line_seq("customer_no", "email")},
       {_clean_columns("customer_no", "first_name", "last_name", "email", "phone", "country")}
FROM {feed("customer")} raw
"""

CLEAN_PRODUCT_FEED = f"""
SELECT row_id, {_line_seq("sku", "product_name")},
       {_clean_columns("sku", "product_name", "category_name", "supplier_name")},
       {number("raw.unit_cost")} AS unit_cost, {number("raw.list_price")} AS list_price
FROM {feed("product")} raw
"""

CLEAN_FX_FEED = f"""
SELECT row_id, {_line_seq("from_currency", "to_currency", "rate_date")},
       {_clean_columns("from_currency", "to_currency")}, {day("raw.rate_date")} AS rate_date,
       {number("raw.rate", "DECIMAL(18,8)")} AS rate
FROM {feed("fx")} raw
"""

EXPLODE_LINE_SPECS = f"""
SELECT request_id, item_no, action, {parse_integer("f1")} AS ref_id, {parse_integer("f2")} AS qty,
       CASE WHEN action = 'CREATE_PO' THEN {number("f3")} END AS unit_cost
FROM ({items("RETURN")} UNION ALL {items("RECEIVE_PO")} UNION ALL {items("CREATE_PO")})
UNION ALL BY NAME
SELECT request_id, item_no, action, {trim_to_null("f1")} AS account_code,
       {number("f2")} AS debit_amount, {number("f3")} AS credit_amount
FROM {items("POST_JOURNAL")}
"""


def _setting_expr(key: str) -> str:
    return f"(max(param_value) FILTER (param_key = '{key}'))"


def _fee_expr(payment_method: str) -> str:
    fee_rate = number(
        _setting_expr(f"settlement.fee.{payment_method}"), "DECIMAL(18,6)"
    )
    return f"coalesce({fee_rate}, 0) AS fee_{payment_method.lower()}"


CONFIG_VALUES = f"""
SELECT coalesce({trim_to_null(_setting_expr("default.warehouse.code"))}, 'WH01') AS default_warehouse_code,
       coalesce({number(_setting_expr("loyalty.points.per.currency.unit"), "DECIMAL(18,6)")}, 1)
           AS points_rate,
       coalesce({number(_setting_expr("reorder.default.point"), "INT")}, 10) AS default_reorder_point,
       coalesce({number(_setting_expr("reorder.default.qty"), "INT")}, 50) AS default_reorder_qty,
       coalesce({number(_setting_expr("stockcount.variance.alert"), "INT")}, 25)
           AS count_alert_threshold,
       coalesce({number(_setting_expr("recon.tolerance"))}, 0.01) AS recon_tolerance,
       {_fee_expr("CARD")}, {_fee_expr("PAYPAL")}, {_fee_expr("GIFTCARD")}, {_fee_expr("STORECREDIT")}
FROM {feed("setting")}
"""

BUILD_CALENDAR = """
SELECT d::DATE AS calendar_date, (dayofweek(d) + 1)::INT AS day_of_week, dayname(d) AS day_name,
       isodow(d) >= 6 AS is_weekend, month(d)::INT AS month_num, monthname(d) AS month_name,
       quarter(d)::INT AS quarter_num, year(d)::INT AS year_num,
       year(d - INTERVAL 1 MONTH)::INT AS fiscal_year,
       month(d - INTERVAL 2 MONTH)::INT AS fiscal_period, false AS is_holiday
FROM (SELECT unnest(generate_series(TIMESTAMP '2015-01-01',
                                    max(order_date)::DATE + INTERVAL 2 YEAR, INTERVAL 1 DAY)) AS d
      FROM order_headers)
"""

ASSIGN_DOC_NUMBERS = f"""
SELECT request_id, prefix, row_number() OVER (PARTITION BY prefix ORDER BY request_id) AS counter,
       {doc_number("prefix", "requested_utc", "counter")} AS doc_number
FROM work_requests
JOIN (VALUES ('CREATE_ORDER', 'ORD'), ('CREATE_PO', 'PO'), ('RETURN', 'RMA'),
             ('POST_JOURNAL', 'JNL')) prefixes(action, prefix) USING (action)
"""
