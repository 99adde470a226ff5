"""The data quality tests in DuckDB SQL."""

from tillworks.queries.finance_sql import SUBMITTED_LINES
from tillworks.queries.sql_terms import LINE_GROSS, feed, round_money, total

_REQUIRED_COLUMNS = [
    f"{table}.{column}"
    for table, columns in {
        "order_headers": "customer_id order_date currency_code grand_total warehouse_id",
        "order_lines": "order_id product_id qty unit_price",
        "order_feed": "external_order_ref customer_no sku qty",
    }.items()
    for column in columns.split()
]

_UNIQUE_KEYS = [
    "order_headers.order_no",
    "order_lines.order_id+line_no",
    "order_lines.order_id+product_id",
    "shop.shop_id",
    "shop_customer.customer_id",
    "shop_membership.membership_id",
    "shop_order.order_id",
    "shop_item.order_item_id",
    "shop_payment.payment_id",
]

_FOREIGN_KEYS = {
    "order_headers.customer_id": "customers",
    "customers.merged_into_id": "customers",
    "order_headers.promotion_id": "promotions",
    "order_lines.order_id": "order_headers",
    "payments.order_id": "order_headers",
    "work_requests.order_id": "order_headers",
    "order_lines.product_id": "products",
    "stock_levels.product_id": "products",
    "stock_movements.product_id": "products",
}

_ACCEPTED_VALUES = {
    "order_headers.status": "NEW CONFIRMED ONHOLD PAID SHIPPED COMPLETED CANCELLED",
    "payments.payment_method": "CARD PAYPAL GIFTCARD STORECREDIT",
    "payments.status": "AUTHORIZED CAPTURED REFUNDED FAILED VOID",
    "stock_movements.movement_type": "RECEIPT SHIP ADJUST TRANSFER_IN TRANSFER_OUT RETURN",
    "customers.status": "ACTIVE INACTIVE MERGED BLOCKED",
    "products.status": "ACTIVE DISCONTINUED",
}


def _build_not_null_check(rule: str) -> str:
    table, column = rule.split(".")
    return (
        f"SELECT '{rule}' AS rule, #1 AS record_id FROM {table} WHERE {column} IS NULL"
    )


def _build_unique_check(rule: str) -> str:
    table, key = rule.split(".")
    key_expr = key.replace("+", " || '|' || ")
    return f"""
    SELECT '{rule}' AS rule, {key_expr} AS key_value, count(*) AS row_count
    FROM {feed(table) if table.startswith("shop") else table}
    WHERE key_value IS NOT NULL GROUP BY 2 HAVING count(*) > 1"""


def _build_relationship_check(rule: str) -> str:
    table, column = rule.split(".")
    return f"""
    SELECT '{rule}' AS rule, {column} AS missing_id, count(*) AS row_count FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {_FOREIGN_KEYS[rule]}) GROUP BY 2"""


def _build_accepted_values_check(rule: str) -> str:
    table, column = rule.split(".")
    return f"""
    SELECT '{rule}' AS rule, #1 AS record_id, {column} AS found_value FROM {table}
    WHERE {column} NOT IN {tuple(_ACCEPTED_VALUES[rule].split())}"""


CHECK_REQUIRED_VALUES = " UNION ALL ".join(
    map(_build_not_null_check, _REQUIRED_COLUMNS)
)

CHECK_UNIQUE_KEYS = " UNION ALL ".join(map(_build_unique_check, _UNIQUE_KEYS))

CHECK_RELATIONSHIPS = " UNION ALL ".join(map(_build_relationship_check, _FOREIGN_KEYS))

CHECK_ACCEPTED_VALUES = " UNION ALL ".join(
    map(_build_accepted_values_check, _ACCEPTED_VALUES)
)

CHECK_ORDER_TOTALS = f"""
SELECT order_id, subtotal, {total(LINE_GROSS)} AS line_subtotal, tax_total,
       {total("line_tax")} AS line_tax_total
FROM order_headers JOIN order_lines USING (order_id) GROUP BY 1, 2, 4
HAVING greatest(abs(subtotal - line_subtotal), abs(tax_total - line_tax_total)) > 0.005
"""

JOURNAL_BALANCE = f"""
SELECT *, {round_money("debit_amount - credit_amount")} AS variance_amount,
       abs(variance_amount) <= 0.005 AS is_balanced
FROM (SELECT entry_date, source, {total("debit_amount")} AS debit_amount,
             {total("credit_amount")} AS credit_amount
      FROM ({SUBMITTED_LINES}) WHERE entry_date IS NOT NULL AND source IS NOT NULL GROUP BY 1, 2)
"""

_CHECKS = {
    "check_required_values": (_REQUIRED_COLUMNS, CHECK_REQUIRED_VALUES),
    "check_unique_keys": (_UNIQUE_KEYS, CHECK_UNIQUE_KEYS),
    "check_relationships": (list(_FOREIGN_KEYS), CHECK_RELATIONSHIPS),
    "check_accepted_values": (list(_ACCEPTED_VALUES), CHECK_ACCEPTED_VALUES),
    "check_order_totals": (
        ["order_totals"],
        f"SELECT 'order_totals' AS rule FROM ({CHECK_ORDER_TOTALS})",
    ),
    "journal_balance": (
        ["balanced"],
        f"SELECT 'balanced' AS rule FROM ({JOURNAL_BALANCE}) WHERE NOT is_balanced",
    ),
}

RUN_DATA_TESTS = " UNION ALL ".join(f"""
    SELECT '{check_name}' AS check_name, declared AS rule, count(found.rule) AS failures,
           failures = 0 AS passed
    FROM unnest({rules}) rules(declared) LEFT JOIN ({failures_sql}) found ON found.rule = declared
    GROUP BY declared""" for check_name, (rules, failures_sql) in _CHECKS.items())
