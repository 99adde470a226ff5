"""DuckDB SQL for the loyalty queries."""

from tillworks.queries.sql_terms import (
    REPORTABLE_STATUS_FILTER,
    round_money,
    divide_rounded,
    tier,
    times,
)

RETURN_REFUNDS = """
SELECT payment_id, -amount AS refund, processed_utc::DATE AS refunded_on, h.*
FROM payments p JOIN order_headers h USING (order_id)
WHERE payment_method = 'STORECREDIT' AND p.status = 'REFUNDED' AND amount < 0
"""

LOYALTY_ACCRUALS = f"""
SELECT order_id, customer_id, order_date::DATE AS order_date, currency_code,
       {round_money("subtotal - discount_total")} AS net_amount, 1::DECIMAL(18,6) AS points_rate,
       floor(net_amount)::BIGINT AS points, 'EARN' AS txn_type
FROM order_headers WHERE status {REPORTABLE_STATUS_FILTER} AND subtotal - discount_total >= 1
"""

LOYALTY_CLAWBACKS = f"""
SELECT payment_id, order_id, customer_id, refund AS refund_amount,
       ifnull({divide_rounded("grand_total - tax_total", "grand_total", 6)}, 1)::DECIMAL(18,6)
           AS net_factor,
       -floor({times("refund", "net_factor")})::BIGINT AS points, 'REDEEM' AS txn_type
FROM ({RETURN_REFUNDS})
"""

POST_LOYALTY = f"""
WITH postings AS (
    SELECT h.customer_id, ifnull(points, 0) AS points
    FROM order_headers h LEFT JOIN ({LOYALTY_ACCRUALS}) USING (order_id)
    WHERE status IN ('SHIPPED', 'COMPLETED')
    UNION ALL SELECT customer_id, points FROM ({LOYALTY_CLAWBACKS}))
SELECT customer_id, loyalty IS NULL AS newly_enrolled, txn_count,
       (ifnull(loyalty.points_balance, 0) + net)::BIGINT AS points_balance,
       (ifnull(loyalty.lifetime_points, 0) + ifnull(earned, 0))::BIGINT AS lifetime_points,
       {tier("lifetime_points")} AS tier
FROM customers JOIN (
    SELECT customer_id, count(nullif(points, 0)) AS txn_count, sum(points) AS net,
           sum(points) FILTER (points > 0) AS earned
    FROM postings GROUP BY 1) USING (customer_id)
"""

LOYALTY_LEDGER = f"""
WITH postings AS (
    SELECT h.customer_id, 'EARN' AS txn_type, ifnull(points, 0) AS points, order_id,
           NULL::BIGINT AS payment_id, modified_utc AS created_utc
    FROM order_headers h LEFT JOIN ({LOYALTY_ACCRUALS}) USING (order_id)
    WHERE status IN ('SHIPPED', 'COMPLETED')
    UNION ALL
    SELECT customer_id, txn_type, points, c.order_id, payment_id, processed_utc
    FROM ({LOYALTY_CLAWBACKS}) c JOIN payments USING (payment_id)),
accounts AS (
    SELECT customer_id, ifnull(loyalty.points_balance, 0) AS opening,
           IF(loyalty IS NULL,
              (SELECT ifnull(max(loyalty.loyalty_account_id), 0) FROM customers)
                  + rank() OVER (PARTITION BY loyalty IS NULL ORDER BY customer_id),
              loyalty.loyalty_account_id) AS loyalty_account_id
    FROM customers SEMI JOIN postings USING (customer_id))
SELECT row_number() OVER in_turn AS loyalty_txn_id, loyalty_account_id, p.*,
       (opening + sum(points) OVER (
           PARTITION BY customer_id ORDER BY created_utc, order_id, payment_id NULLS FIRST))::BIGINT
           AS balance_after
FROM postings p JOIN accounts USING (customer_id) WHERE points <> 0
WINDOW in_turn AS (ORDER BY created_utc, order_id, payment_id NULLS FIRST)
"""

ENROLL_AND_RETIER_LOYALTY = f"""
SELECT customer_id, loyalty.loyalty_account_id, 'RETIERED' AS change,
       ifnull(loyalty.lifetime_points, 0) AS lifetime_points, loyalty.tier AS old_tier,
       {tier("lifetime_points")} AS new_tier
FROM customers WHERE loyalty IS NOT NULL AND old_tier IS DISTINCT FROM new_tier
UNION ALL
SELECT customer_id,
       (SELECT ifnull(max(loyalty.loyalty_account_id), 0) FROM customers)
           + rank() OVER (ORDER BY customer_id),
       'ENROLLED', 0, NULL, 'BRONZE'
FROM customers WHERE loyalty IS NULL AND status = 'ACTIVE'
"""
