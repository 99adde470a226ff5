"""DuckDB SQL for the journal, settlement and receivables queries."""

from tillworks.queries.loyalty_sql import RETURN_REFUNDS
from tillworks.queries.masters_sql import LOAD_FX_RATES, ORDER_USD_RATES
from tillworks.queries.sql_terms import (
    AS_OF_DATE,
    REPORTABLE_STATUS_FILTER,
    trim_to_null,
    convert,
    doc_number,
    items,
    lookup_fx_rate,
    round_money,
    number,
    divide_rounded,
    times,
    total,
    override_tables,
)

_ACCOUNT_CODES = "['1200', '1300', '2200', '4000', '5000', '9999']"

SUBMITTED_LINES = f"""
SELECT request_id, item_no AS line_no, entry_date, source, {trim_to_null("f1")} AS account_code,
       ifnull({number("f2")}, 0) AS debit_amount, ifnull({number("f3")}, 0) AS credit_amount
FROM {items("POST_JOURNAL")}
"""

_VALID_ACCOUNT_LINES = (
    f"(FROM ({SUBMITTED_LINES}) WHERE account_code IN {_ACCOUNT_CODES})"
)

_JOURNAL_COUNTER = "count(*) FILTER (reject_reason IS NULL) OVER (ORDER BY request_id)"

POST_JOURNALS = f"""
SELECT request_id, reject_reason,
       IF(reject_reason IS NULL, {doc_number("'JNL'", "requested_utc", _JOURNAL_COUNTER)}, NULL)
           AS journal_no,
       line_count, debits AS debit_amount, credits AS credit_amount
FROM (SELECT request_id, requested_utc, count(line_no) AS line_count,
             {total("debit_amount")} AS debits, {total("credit_amount")} AS credits,
             CASE WHEN r.entry_date IS NULL OR r.source IS NULL THEN 'Missing date or source'
                  WHEN abs(debits - credits) > 0.005 THEN 'Journal does not balance'
             END AS reject_reason
      FROM work_requests r LEFT JOIN {_VALID_ACCOUNT_LINES} USING (request_id)
      WHERE action = 'POST_JOURNAL' GROUP BY 1, 2, r.entry_date, r.source)
"""

_POSTED_JOURNALS = f"""(
    FROM work_requests SEMI JOIN (FROM ({POST_JOURNALS}) WHERE reject_reason IS NULL)
        USING (request_id))"""

REVERSE_JOURNALS = f"""
WITH judged AS (
    SELECT r.request_id, j.request_id AS journal, j.note,
           CASE WHEN j.request_id IS NULL THEN 'Journal not found'
                WHEN rank() OVER (PARTITION BY j.request_id ORDER BY r.request_id) > 1
                    THEN 'Only POSTED journals can be reversed' END AS reject_reason
    FROM work_requests r
    LEFT JOIN {_POSTED_JOURNALS} j ON j.request_id = r.target_request_id AND j.request_id < r.request_id
    WHERE r.action = 'REVERSE_JOURNAL')
SELECT j.request_id, line_no, reject_reason, entry_date, 'MANUAL' AS source,
       concat('REVERSAL of ', journal, ': ', note) AS description, account_code,
       l.credit_amount AS debit_amount, l.debit_amount AS credit_amount
FROM judged j JOIN {_VALID_ACCOUNT_LINES} l ON l.request_id = journal WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT request_id, 0 AS line_no, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

_SALES_LEGS = """
('1200', gross, 0), ('4000', 0, net), ('2200', 0, tax), ('5000', goods, 0), ('1300', 0, goods),
('9999', IF(gross < net + tax, net + tax - gross, 0), IF(gross > net + tax, gross - net - tax, 0))
"""

_RETURNS_LEGS = """
('4000', net, 0), ('2200', tax, 0), ('1200', 0, gross), ('1300', goods, 0), ('5000', 0, goods)
"""


def _daily_entries_sql(
    source: str, legs_sql: str, billing_sql: str, costs_sql: str
) -> str:
    sum_exprs = ", ".join(
        f"{total(name)} AS {name}" for name in ("gross", "net", "tax", "goods")
    )
    return f"""
    SELECT entry_date, account_code, '{source}' AS source, {round_money("debit")} AS debit_amount,
           {round_money("credit")} AS credit_amount
    FROM (SELECT entry_date, {sum_exprs} FROM ({billing_sql} UNION ALL BY NAME {costs_sql}) GROUP BY 1),
         LATERAL (VALUES {legs_sql}) legs(account_code, debit, credit)
    WHERE gross <> 0 OR goods <> 0"""


def _movement_costs_sql(movement_type: str) -> str:
    return f"""
    SELECT created_utc::DATE AS entry_date,
           {times("ifnull(m.unit_cost, p.unit_cost)", "abs(qty)")} AS goods
    FROM stock_movements m LEFT JOIN products p USING (product_id)
    WHERE movement_type = '{movement_type}'"""


_TO_USD_AT_MODIFIED_DATE = ("currency_code", "'USD'", "modified_utc::DATE")

_PAID_ORDERS = f"""
SELECT modified_utc::DATE AS entry_date, {convert("grand_total", *_TO_USD_AT_MODIFIED_DATE)} AS gross,
       {convert("subtotal - discount_total", *_TO_USD_AT_MODIFIED_DATE)} AS net,
       {convert("tax_total", *_TO_USD_AT_MODIFIED_DATE)} AS tax
FROM order_headers WHERE status IN ('PAID', 'SHIPPED', 'COMPLETED')
"""

SALES_JOURNAL_FROM_ACTIVITY = _daily_entries_sql(
    "SALES", _SALES_LEGS, _PAID_ORDERS, _movement_costs_sql("SHIP")
)

_REFUNDS = f"""
SELECT refunded_on AS entry_date, gross, {round_money(times("gross", "ratio"))} AS tax, gross - tax AS net
FROM (SELECT *, {convert("refund", "currency_code", "'USD'", "refunded_on")} AS gross,
             ifnull({divide_rounded("tax_total", "grand_total", 6)}, 0) AS ratio
      FROM ({RETURN_REFUNDS}))
"""

RETURNS_JOURNAL = _daily_entries_sql(
    "RETURNS", _RETURNS_LEGS, _REFUNDS, _movement_costs_sql("RETURN")
)

_DAILY_LINES = (
    f"FROM ({SALES_JOURNAL_FROM_ACTIVITY}) UNION ALL FROM ({RETURNS_JOURNAL})"
)

_CORRECTED_COUNTER = """dense_rank() OVER (
    ORDER BY entry_kind <> 'ORIGINAL', entry_date, journal, entry_kind = 'REPOST')"""

REPOST_JOURNALS = f"""
WITH posted AS MATERIALIZED ({_DAILY_LINES}),
loaded_rates AS MATERIALIZED ({LOAD_FX_RATES}),
due AS MATERIALIZED ({override_tables(_DAILY_LINES, fx_rates="loaded_rates")}),
stale AS (
    SELECT DISTINCT entry_date, source, true AS is_stale
    FROM ((FROM posted EXCEPT FROM due) UNION ALL (FROM due EXCEPT FROM posted))),
ledger(entry_date, account_code, journal, debit_amount, credit_amount, is_stale, entry_kind) AS (
    SELECT *, 'ORIGINAL' FROM posted LEFT JOIN stale USING (entry_date, source)
    UNION ALL
    SELECT entry_date, account_code, source, credit_amount, debit_amount, false, 'REVERSAL'
    FROM posted JOIN stale USING (entry_date, source)
    UNION ALL
    SELECT due.*, false, 'REPOST' FROM due JOIN stale USING (entry_date, source))
SELECT entry_date, journal, entry_kind, account_code,
       {doc_number("'JNL'", "entry_date", _CORRECTED_COUNTER)} AS journal_no,
       IF(entry_kind = 'REVERSAL', 'MANUAL', journal) AS source,
       IF(is_stale, 'REVERSED', 'POSTED') AS status, debit_amount, credit_amount
FROM ledger
"""

_BOOKED_ORDERS = (
    "(FROM order_headers WHERE status IN ('CONFIRMED', 'PAID', 'SHIPPED', 'COMPLETED'))"
)

_BOOKED_IN_USD = f"""
SELECT order_date::DATE AS entry_date, {times("grand_total", "usd_rate")} AS gross,
       {times("subtotal - discount_total", "usd_rate")} AS net,
       {times("tax_total", "usd_rate")} AS tax
FROM {_BOOKED_ORDERS} JOIN ({ORDER_USD_RATES}) USING (order_id)
"""

_BOOKED_COSTS = f"""
SELECT order_date::DATE AS entry_date, {times("unit_cost", "qty")} AS goods
FROM {_BOOKED_ORDERS} JOIN order_lines USING (order_id) JOIN products USING (product_id)
"""

SALES_JOURNAL_LINES = f"""
SELECT md5(concat_ws('-', entry_date, source, account_code, debit_amount, credit_amount))
           AS journal_line_key,
       entry_date, source, 'Daily sales' AS description,
       list_position({_ACCOUNT_CODES}, account_code)::BIGINT AS gl_account_id, account_code,
       debit_amount, credit_amount
FROM ({_daily_entries_sql("SALES", _SALES_LEGS, _BOOKED_IN_USD, _BOOKED_COSTS)})
WHERE (debit_amount, credit_amount) <> (0, 0)
"""

_FEE_RATE = (
    "CASE payment_method WHEN 'CARD' THEN 0.029 WHEN 'PAYPAL' THEN 0.034 ELSE 0 END"
)

BUILD_SETTLEMENTS = f"""
SELECT processed_utc::DATE AS settlement_date, payment_method, {total("amount")} AS gross_amount,
       {round_money(times("gross_amount", _FEE_RATE))} AS fee_amount,
       {round_money("gross_amount - fee_amount")} AS net_amount, 'OPEN' AS status
FROM payments p WHERE p.status IN ('CAPTURED', 'REFUNDED') GROUP BY 1, 2
"""


def _sum_for_account(account_code: str, amount_expr: str) -> str:
    return total(f"IF(account_code = '{account_code}', {amount_expr}, 0)")


FINANCE_CLOSE = f"""
SELECT ifnull(entry_date, settlement_date) AS business_date,
       {_sum_for_account("1200", "debit_amount")} AS sales_receivable,
       {_sum_for_account("1200", "credit_amount")} AS refunds,
       {_sum_for_account("5000", "debit_amount - credit_amount")} AS cost_of_goods,
       {_sum_for_account("9999", "credit_amount - debit_amount")} AS suspense,
       {total("debit_amount")} AS total_debit, {total("credit_amount")} AS total_credit,
       {total("gross_amount")} AS settled_gross, {total("fee_amount")} AS settlement_fees,
       count(payment_method) AS matched_methods
FROM (({SALES_JOURNAL_FROM_ACTIVITY}) UNION ALL ({RETURNS_JOURNAL})
      UNION ALL BY NAME ({BUILD_SETTLEMENTS}))
GROUP BY 1
"""

FISCAL_TRIAL_BALANCE = f"""
SELECT month_start, account_code, year(month_start - INTERVAL 1 MONTH)::INT AS fiscal_year,
       month(month_start - INTERVAL 2 MONTH)::INT AS fiscal_period, debits AS debit_amount,
       credits AS credit_amount, {round_money("sum(debits - credits) OVER months")} AS closing_balance
FROM (SELECT date_trunc('month', entry_date)::DATE AS month_start, account_code,
             {total("debit_amount")} AS debits, {total("credit_amount")} AS credits
      FROM (({SALES_JOURNAL_FROM_ACTIVITY}) UNION ALL ({RETURNS_JOURNAL})
            UNION ALL BY NAME (FROM {_VALID_ACCOUNT_LINES} SEMI JOIN {_POSTED_JOURNALS} USING (request_id))
            UNION ALL BY NAME (FROM ({REVERSE_JOURNALS}) WHERE reject_reason IS NULL))
      GROUP BY 1, 2)
WINDOW months AS (PARTITION BY account_code ORDER BY month_start)
"""

_TO_ORDER_CURRENCY = ("p.currency_code", "h.currency_code", "processed_utc::DATE")
_TO_USD = ("p.currency_code", "'USD'", "processed_utc::DATE")

CONVERT_PAYMENT_CURRENCY = f"""
SELECT payment_id, {convert("amount", *_TO_ORDER_CURRENCY)} AS order_amount,
       {lookup_fx_rate(*_TO_ORDER_CURRENCY)} IS NULL AS order_rate_missing,
       {convert("amount", *_TO_USD)} AS usd_amount,
       {lookup_fx_rate(*_TO_USD)} IS NULL AS usd_rate_missing
FROM payments p JOIN order_headers h USING (order_id)
"""

OPEN_RECEIVABLES = f"""
SELECT order_id, customer_id, currency_code, ifnull(received, 0) AS captured_amount,
       {round_money("grand_total - captured_amount")} AS balance_due,
       CASE WHEN balance_due < 0 THEN 'OVERPAID' WHEN received IS NULL THEN 'UNPAID'
            ELSE 'PARTIAL' END AS balance_state,
       ({AS_OF_DATE} - order_date::DATE)::INT AS age_days
FROM order_headers LEFT JOIN (
    SELECT order_id, {total("order_amount")} AS received
    FROM payments JOIN ({CONVERT_PAYMENT_CURRENCY}) USING (payment_id)
    WHERE status = 'CAPTURED' GROUP BY 1) USING (order_id)
WHERE status {REPORTABLE_STATUS_FILTER} AND abs(balance_due) > 0.01
"""
