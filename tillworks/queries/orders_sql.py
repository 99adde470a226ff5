"""The order import, order request and totals recalculation queries in DuckDB SQL."""

from tillworks.queries.order_facts_sql import PROMO_REJECT_REASON, VALIDATED_LINES
from tillworks.queries.quality_sql import CHECK_ORDER_TOTALS
from tillworks.queries.sql_terms import (
    AS_OF_DATE,
    LINE_GROSS,
    trim_to_null,
    convert,
    doc_number,
    home_currency,
    parse_integer,
    lookup_list_price,
    round_money,
    divide_rounded,
    tax_rate,
    times,
    total,
)

_LAST_ORDER_ID = "(SELECT ifnull(max(order_id), 0) FROM order_headers)"

_PERCENT_DISCOUNT = round_money(
    times("IF(p.category_id IS NULL, subtotal, in_category)", "discount_pct * 0.01")
)

_DISCOUNT = f"""
least(subtotal, ifnull(CASE promo_type WHEN 'PCT' THEN {_PERCENT_DISCOUNT}
                                       WHEN 'AMOUNT' THEN discount_amt END, 0))
"""


def served(supply: str, order_by: str) -> str:
    """Build SQL for a line's allocation: the increase in min(cumulative demand, supply)."""
    demand = "greatest(qty, 0)"
    cap = f"greatest({supply}, 0)"
    cumulative_demand = f"sum({demand}) OVER (PARTITION BY warehouse_id, product_id ORDER BY {order_by})"
    return f"(least({cumulative_demand}, {cap}) - least({cumulative_demand} - {demand}, {cap}))::BIGINT"


_IMPORT_CTES = f"""
WITH checked AS (
    SELECT v.* REPLACE ({trim_to_null("raw.currency_code")} AS currency_code),
           reject_reason IS NULL AND {parse_integer("raw.qty")} IS NOT NULL AS passes
    FROM ({VALIDATED_LINES}) v JOIN order_feed raw USING (row_id)
    WHERE v.external_order_ref IS NOT NULL),
heads AS (
    SELECT h.*, customer_id, country_code,
           ifnull(given_currency, {home_currency("country_code")}) AS currency_code
    FROM (SELECT external_order_ref, max(customer_no) AS customer_no,
                 ifnull(max(order_date), {AS_OF_DATE}) AS order_date,
                 max(currency_code) AS given_currency, max(promo_code) AS promo_code
          FROM checked GROUP BY 1 HAVING bool_and(passes)) h
    JOIN customers USING (customer_no)),
priced AS (
    SELECT external_order_ref, row_id, product_id, category_id, qty,
           coalesce(unit_price, {lookup_list_price("l.product_id", "h.currency_code", "h.order_date")},
                    {convert("list_price", "'USD'", "h.currency_code", "h.order_date")}) AS price,
           {tax_rate("h.country_code", "category_id")} AS tax_rate
    FROM checked l JOIN heads h USING (external_order_ref)),
merged AS (
    SELECT external_order_ref, product_id, category_id, tax_rate, sum(qty)::BIGINT AS qty,
           arg_min(price, row_id) AS unit_price, count(*) AS feed_lines, 1::BIGINT AS warehouse_id
    FROM priced ANTI JOIN (FROM priced WHERE price IS NULL) USING (external_order_ref)
    GROUP BY 1, 2, 3, 4),
new_lines AS (
    SELECT m.*, {_LAST_ORDER_ID} + dense_rank() OVER (ORDER BY external_order_ref) AS order_id,
           {round_money("0")} AS line_discount, {round_money(times(LINE_GROSS, "tax_rate"))} AS line_tax,
           {round_money(times(LINE_GROSS, "1 + tax_rate"))} AS line_total,
           {served("qty_on_hand - qty_allocated", "external_order_ref")} AS reserved
    FROM merged m LEFT JOIN stock_levels USING (warehouse_id, product_id)),
summed AS (
    SELECT h.*, order_id, count(*) AS line_count, {total(LINE_GROSS)} AS subtotal,
           {total("line_tax")} AS tax_total, sum(reserved)::BIGINT AS qty_allocated,
           sum({LINE_GROSS}) FILTER (l.category_id = p.category_id) AS in_category
    FROM heads h JOIN new_lines l USING (external_order_ref)
    LEFT JOIN promotions p USING (promo_code) GROUP BY ALL),
redeemed AS (
    SELECT order_id, promotion_id, {_DISCOUNT} AS discount
    FROM summed JOIN promotions p USING (promo_code) WHERE {PROMO_REJECT_REASON} IS NULL
    QUALIFY (times_redeemed + rank() OVER (PARTITION BY promotion_id ORDER BY order_id)
             > max_redemptions) IS NOT TRUE)
"""

IMPORTED_LINES = f"{_IMPORT_CTES} SELECT * FROM new_lines"

IMPORT_ORDERS = f"""{_IMPORT_CTES}
SELECT external_order_ref, order_id, customer_id, order_date, 'CONFIRMED' AS status, currency_code,
       promotion_id, line_count, subtotal, ifnull(discount, 0) AS discount_total, tax_total,
       {round_money("subtotal - discount_total + tax_total")} AS grand_total, qty_allocated
FROM summed LEFT JOIN redeemed USING (order_id)
"""

CREATE_ORDERS = f"""
WITH asked AS (FROM work_requests WHERE action = 'CREATE_ORDER'),
opened AS (
    SELECT request_id, requested_utc, customer_id,
           {_LAST_ORDER_ID} + rank() OVER (ORDER BY request_id) AS new_id,
           ifnull(currency_code, {home_currency("country_code")}) AS currency,
           (SELECT first(a.address_id ORDER BY a.is_default IS TRUE DESC, a.address_id)
            FROM unnest(addresses) entries(a)
            WHERE a.address_type = 'SHIP' AND a.address_id IS NOT NULL) AS address
    FROM asked JOIN customers USING (customer_id) WHERE status = 'ACTIVE')
SELECT request_id, IF(new_id IS NULL, 'Customer not found or not active', NULL) AS reject_reason,
       new_id AS order_id, {doc_number("'ORD'", "o.requested_utc", "new_id")} AS order_no,
       o.customer_id, currency AS currency_code, address AS ship_address_id,
       address AS bill_address_id
FROM asked LEFT JOIN opened o USING (request_id)
"""

ADD_ORDER_LINES = f"""
WITH quoted AS (
    SELECT request_id, order_id, product_id, qty, h.status, p.status AS product_status,
           coalesce(override_price,
                    {lookup_list_price("r.product_id", "h.currency_code", "h.order_date::DATE")},
                    {convert("list_price", "'USD'", "h.currency_code", "h.order_date::DATE")})
               AS price,
           {tax_rate("country_code", "category_id")} AS rate
    FROM work_requests r
    LEFT JOIN (SELECT o.*, country_code FROM order_headers o JOIN customers USING (customer_id)) h
        USING (order_id)
    LEFT JOIN products p USING (product_id)
    WHERE action = 'ADD_LINE'),
judged AS (
    SELECT *, CASE WHEN (qty > 0) IS NOT TRUE THEN 'Qty must be positive'
                   WHEN status IS NULL THEN 'Order not found'
                   WHEN status NOT IN ('NEW', 'CONFIRMED')
                       THEN 'Order not editable in current status'
                   WHEN product_status IS DISTINCT FROM 'ACTIVE'
                       THEN 'Product not found or discontinued'
                   WHEN price IS NULL THEN 'Could not resolve price for product'
              END AS reject_reason
    FROM quoted),
applied AS (
    SELECT request_id, order_id, s.line_no, ifnull(s.qty, 0) + sum(j.qty) OVER turn AS line_qty,
           ifnull(unit_price, first(price) OVER turn) AS unit_price,
           ifnull(tax_rate, first(rate) OVER turn) AS tax_rate,
           first(request_id) OVER turn AS opener
    FROM judged j
    LEFT JOIN (SELECT DISTINCT ON (order_id, product_id) * FROM order_lines
               ORDER BY order_line_id) s USING (order_id, product_id)
    WHERE reject_reason IS NULL
    WINDOW turn AS (PARTITION BY order_id, product_id ORDER BY request_id))
SELECT request_id, reject_reason, a.order_id,
       CASE WHEN reject_reason IS NULL THEN ifnull(a.line_no,
           (SELECT ifnull(max(line_no), 0) FROM order_lines l WHERE l.order_id = a.order_id)
           + dense_rank() OVER (PARTITION BY a.order_id, a.line_no IS NULL ORDER BY opener))::INT
       END AS line_no,
       line_qty::BIGINT AS line_qty, unit_price, tax_rate
FROM judged LEFT JOIN applied a USING (request_id)
"""


def _build_once_per_order_ctes(action: str, checks: str, duplicate_reason: str) -> str:
    """Build the `judged` and `accepted` request CTEs for an action allowed once per order."""
    return f"""
    judged AS (
        SELECT request_id, allow_backorder, h.*,
               CASE WHEN status IS NULL THEN 'Order not found' {checks}
                    WHEN rank() OVER (PARTITION BY h.order_id ORDER BY request_id) > 1
                        THEN '{duplicate_reason}' END AS reject_reason
        FROM work_requests r LEFT JOIN order_headers h ON h.order_id = r.order_id
        WHERE action = '{action}'),
    accepted AS (FROM judged WHERE reject_reason IS NULL)"""


_CONFIRM_CHECKS = """
WHEN status <> 'NEW' THEN 'Only NEW orders can be confirmed'
WHEN h.warehouse_id IS NULL THEN 'Order has no warehouse assigned'
WHEN h.order_id NOT IN (SELECT order_id FROM order_lines) THEN 'Cannot confirm an empty order'
"""

CONFIRM_ORDERS = f"""
WITH {_build_once_per_order_ctes("CONFIRM", _CONFIRM_CHECKS, "Only NEW orders can be confirmed")},
reserved AS (
    SELECT request_id, order_id, allow_backorder, qty,
           {served("qty_on_hand - qty_allocated", "request_id, order_line_id")} AS got
    FROM accepted JOIN order_lines USING (order_id)
    LEFT JOIN stock_levels USING (warehouse_id, product_id))
SELECT request_id, reject_reason, r.* EXCLUDE (request_id)
FROM judged LEFT JOIN (
    SELECT request_id, order_id,
           IF(bool_or(got < qty AND allow_backorder IS NOT TRUE), 'ONHOLD', 'CONFIRMED')
               AS new_status,
           sum(qty)::BIGINT AS qty_requested, sum(got)::BIGINT AS qty_allocated
    FROM reserved GROUP BY 1, 2) r USING (request_id)
"""

CAPTURE_PAYMENTS = f"""
WITH judged AS (
    SELECT request_id, order_id, status, grand_total, paid_amount, amount, requested_utc,
           ifnull(r.currency_code, h.currency_code) AS paid_in, h.currency_code AS billed_in,
           CASE WHEN status IS NULL THEN 'Order not found'
                WHEN status IN ('CANCELLED', 'COMPLETED') THEN 'Cannot pay a closed order'
                WHEN amount IS NULL OR payment_method IS NULL THEN 'Missing amount or method'
           END AS reject_reason
    FROM work_requests r LEFT JOIN order_headers h USING (order_id) WHERE action = 'PAY'),
booked AS (
    SELECT *, {round_money("paid_amount + sum(order_amount) OVER turn")} AS paid_after
    FROM (SELECT *, {convert("amount", "paid_in", "billed_in", "requested_utc::DATE")} order_amount
          FROM judged WHERE reject_reason IS NULL)
    WINDOW turn AS (PARTITION BY order_id ORDER BY request_id))
SELECT request_id, j.reject_reason, b.order_id, order_amount, paid_after,
       IF(b.status = 'CONFIRMED' AND b.grand_total <= max(paid_after) OVER turn, 'PAID', b.status)
           AS status_after
FROM judged j LEFT JOIN booked b USING (request_id)
WINDOW turn AS (PARTITION BY b.order_id ORDER BY request_id)
"""

_SHIP_CHECKS = """
WHEN status NOT IN ('PAID', 'PICKING', 'SHIPPED') THEN 'Order not in a shippable status'
WHEN h.order_id NOT IN (SELECT order_id FROM order_lines WHERE qty > qty_shipped)
    THEN 'Nothing left to ship'
WHEN h.warehouse_id IS NULL THEN 'Order has no warehouse assigned'
"""

SHIP_ORDERS = f"""
WITH {_build_once_per_order_ctes("SHIP", _SHIP_CHECKS, "Order not in a shippable status")}
SELECT request_id, reject_reason, s.* EXCLUDE (request_id)
FROM judged LEFT JOIN (
    SELECT request_id, order_id, count(*) AS lines_shipped,
           sum(qty - qty_shipped)::BIGINT AS units_shipped,
           {total(times("unit_cost", "qty - qty_shipped"))} AS cost_shipped,
           greatest(floor(max(subtotal - discount_total)), 0)::BIGINT AS points_earned
    FROM accepted JOIN order_lines USING (order_id) LEFT JOIN products USING (product_id)
    WHERE qty > qty_shipped GROUP BY 1, 2) s USING (request_id)
"""

_CANCEL_CHECKS = """
WHEN status IN ('SHIPPED', 'COMPLETED') THEN 'Shipped orders must go through returns'
WHEN status = 'CANCELLED' THEN 'Order already cancelled'
"""

CANCEL_ORDERS = f"""
WITH {_build_once_per_order_ctes("CANCEL", _CANCEL_CHECKS, "Order already cancelled")},
effects AS (
    SELECT request_id, {served("qty_allocated", "request_id, order_line_id")} AS released
    FROM accepted JOIN order_lines USING (order_id)
    JOIN stock_levels USING (warehouse_id, product_id)
    WHERE status IN ('CONFIRMED', 'ONHOLD', 'PICKING', 'PAID')
    UNION ALL BY NAME
    SELECT request_id, amount FROM accepted JOIN payments p USING (order_id)
    WHERE paid_amount > 0 AND p.status = 'CAPTURED')
SELECT request_id, reject_reason, c.* EXCLUDE (request_id)
FROM judged LEFT JOIN (
    SELECT request_id, order_id, status AS previous_status,
           ifnull(sum(released), 0)::BIGINT AS qty_released, count(amount) AS payments_refunded,
           {total("amount")} AS amount_refunded
    FROM accepted LEFT JOIN effects USING (request_id) GROUP BY 1, 2, 3) c USING (request_id)
"""

_ORDER_GROSS_DIVISOR = (
    f"ifnull(nullif(sum({LINE_GROSS}) OVER (PARTITION BY order_id), 0), 1)"
)


def _build_recalc_ctes(apportion_condition: str) -> str:
    """Build the `new_lines` and `new_orders` CTEs, apportioning discounts for matching orders."""
    discount_share = divide_rounded(times("discount_total", LINE_GROSS), "order_gross")
    return f"""
    WITH new_lines AS (
        SELECT *, {round_money(f"IF({apportion_condition}, {discount_share}, 0)")} AS part,
               {LINE_GROSS} - line_discount - part AS net, {round_money(times("net", "tax_rate"))} AS tax,
               {round_money(times("net", "1 + tax_rate"))} AS billed
        FROM (SELECT *, {_ORDER_GROSS_DIVISOR} AS order_gross FROM order_lines)
        JOIN order_headers USING (order_id)),
    new_orders AS (
        SELECT h.*, ifnull(IF({apportion_condition}, net, gross), 0) AS new_subtotal,
               ifnull(tax, 0) AS new_tax, ifnull(stale, 0)::BIGINT AS lines_changed,
               (ifnull(net + tax, 0) + shipping_total - IF({apportion_condition}, 0, discount_total))
                   ::DECIMAL(18,4) AS new_grand
        FROM order_headers h LEFT JOIN (
            SELECT order_id, {total(LINE_GROSS)} AS gross, {total("net")} AS net, {total("tax")} AS tax,
                   count_if(l.tax <> line_tax OR billed <> line_total) AS stale
            FROM new_lines l GROUP BY 1) USING (order_id))"""


_TOTALS_CHANGED = (
    "(new_subtotal, new_tax, new_grand) <> (o.subtotal, o.tax_total, o.grand_total)"
)

RECALC_ORDER_TOTALS = f"""{_build_recalc_ctes("false")}
SELECT order_id, new_subtotal AS subtotal, new_tax AS tax_total, new_grand AS grand_total,
       lines_changed
FROM new_orders o WHERE lines_changed > 0 OR {_TOTALS_CHANGED}
"""

REPROCESS_ORDERS = f"""{_build_recalc_ctes("year(created_utc) < 2020")}
SELECT order_id, IF(year(created_utc) < 2020, 'APPORTIONED', 'CURRENT') AS method,
       new_subtotal AS subtotal, new_tax AS tax_total, new_grand AS grand_total,
       {round_money("new_grand - o.grand_total")} AS grand_change
FROM new_orders o WHERE {_TOTALS_CHANGED}
"""

REPAIR_CHOSEN_ORDERS = f"""{_build_recalc_ctes("year(created_utc) < 2020")},
sums AS (
    SELECT order_id, sum(line_discount) AS discounts, sum(part) AS parts, sum(line_total) AS stored,
           sum(billed) AS billed,
           sum(net + part + {round_money(times("net + part", "tax_rate"))}) AS unspread
    FROM new_lines GROUP BY 1)
SELECT order_id,
       CASE WHEN chosen THEN IF(year(created_utc) < 2020, 'APPORTIONED', 'CURRENT') END AS method,
       IF(chosen, new_subtotal, subtotal) AS subtotal, IF(chosen, new_tax, tax_total) AS tax_total,
       IF(chosen, new_grand, grand_total) AS grand_total,
       {round_money("ifnull(discounts + IF(chosen, parts, 0), 0)")} AS line_discount_sum,
       {round_money("ifnull(IF(chosen, billed, stored), 0)")} AS line_total_sum,
       {round_money("IF(method = 'APPORTIONED', ifnull(unspread, 0) + shipping_total, NULL)")}
           AS unspread_grand_total
FROM new_orders LEFT JOIN sums USING (order_id)
LEFT JOIN (SELECT order_id, true AS chosen FROM ({CHECK_ORDER_TOTALS})) USING (order_id)
"""

APPORTION_HEADER_DISCOUNTS = f"""{_build_recalc_ctes("true")}
SELECT order_line_id, order_id, part AS discount_share,
       {round_money("l.line_discount + part")} AS line_discount, tax AS line_tax, billed AS line_total,
       new_grand AS order_grand_total
FROM new_lines l JOIN new_orders o USING (order_id) WHERE o.discount_total <> 0
"""
