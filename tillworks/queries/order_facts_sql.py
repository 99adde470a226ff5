"""The pipeline stages from the order feed to the order fact tables in DuckDB SQL."""

from tillworks.queries.feeds_sql import CLEAN_ORDER_FEED
from tillworks.queries.sql_terms import (
    AS_OF_DATE,
    LINE_GROSS,
    convert,
    lookup_list_price,
    round_money,
    tax_rate,
    times,
    total,
)

VALIDATED_LINES = f"""
SELECT f.*, c.customer_id, c.country_code, p.product_id, p.category_id, p.list_price,
       CASE WHEN f.customer_no IS NULL THEN 'missing customer no'
            WHEN c.customer_id IS NULL THEN concat('unknown customer ', f.customer_no)
            WHEN p.product_id IS NULL THEN concat('unknown sku ', ifnull(f.sku, '(null)'))
            WHEN (f.qty > 0) IS NOT TRUE THEN 'bad qty' END AS reject_reason
FROM ({CLEAN_ORDER_FEED}) f
LEFT JOIN (FROM customers WHERE status = 'ACTIVE') c USING (customer_no)
LEFT JOIN (FROM products WHERE status = 'ACTIVE') p USING (sku)
"""

PROMO_REJECT_REASON = """
CASE WHEN p.promotion_id IS NULL THEN 'Unknown promo code'
     WHEN NOT p.is_active THEN 'Promotion inactive'
     WHEN order_date::DATE NOT BETWEEN p.effective_from AND ifnull(p.effective_to, 'infinity')
         THEN 'Promotion not in effective window'
     WHEN subtotal < p.min_spend THEN 'Subtotal below minimum spend'
     WHEN p.max_redemptions <= p.times_redeemed THEN 'Promotion fully redeemed' END
"""

_PERCENT_DISCOUNT_AMOUNT = round_money(
    times("ifnull(nullif(in_category, 0), subtotal)", "discount_pct * 0.01")
)

_PIPELINE_CTES = f"""
WITH validated AS ({VALIDATED_LINES}),
good AS (
    FROM validated WHERE external_order_ref IS NOT NULL
    QUALIFY count(reject_reason) OVER (PARTITION BY external_order_ref) = 0),
accepted AS (
    SELECT external_order_ref, max(COLUMNS('^customer_(no|id)$')),
           ifnull(max(order_date), {AS_OF_DATE}) AS order_date, max(currency_code) AS currency_code,
           max(COLUMNS('^(promo_code|source_system)$')), count(*) AS line_count
    FROM good GROUP BY external_order_ref),
numbered AS (
    SELECT *, 100000 + rank() OVER (ORDER BY external_order_ref) AS order_id FROM accepted),
offers AS (
    SELECT *, {lookup_list_price("g.product_id", "g.currency_code", "g.order_date")} AS listed,
           {convert("list_price", "'USD'", "g.currency_code", "g.order_date", 10)} AS converted
    FROM good g),
priced AS (
    SELECT * REPLACE (coalesce(unit_price, listed, converted) AS unit_price),
           CASE WHEN unit_price IS NOT NULL THEN 'FEED' WHEN listed IS NOT NULL THEN 'LISTED'
                WHEN converted IS NOT NULL THEN 'CONVERTED' ELSE 'NONE' END AS price_source,
           {tax_rate("country_code")} AS base_tax_rate,
           {tax_rate("country_code", "category_id")} AS tax_rate
    FROM offers),
merged AS (
    SELECT * REPLACE ((sum(qty) OVER same_product)::BIGINT AS qty) FROM priced
    WINDOW same_product AS (PARTITION BY external_order_ref, product_id)
    QUALIFY line_seq = min(line_seq) OVER same_product),
fact_lines AS (
    SELECT order_id, (rank() OVER (PARTITION BY order_id ORDER BY line_seq))::INT AS line_no,
           product_id, qty, unit_price, {round_money("0")} AS line_discount, tax_rate,
           {round_money(times(LINE_GROSS, "tax_rate"))} AS line_tax,
           {round_money(f"{LINE_GROSS} + line_tax")} AS line_total
    FROM merged JOIN numbered USING (external_order_ref)),
coded AS (
    SELECT a.external_order_ref, a.order_date, a.promo_code,
           {round_money(f"sum({LINE_GROSS})")} AS subtotal,
           sum({LINE_GROSS}) FILTER (l.category_id = p.category_id) AS in_category
    FROM accepted a JOIN priced l USING (external_order_ref)
    LEFT JOIN promotions p ON p.promo_code = a.promo_code
    WHERE a.promo_code IS NOT NULL GROUP BY 1, 2, 3),
discounts AS (
    SELECT external_order_ref, promotion_id, {PROMO_REJECT_REASON} AS invalid_reason, subtotal,
           CASE WHEN invalid_reason IS NOT NULL OR subtotal IS NULL THEN 0
                WHEN promo_type = 'AMOUNT' THEN least(subtotal, ifnull(discount_amt, 0))
                WHEN promo_type = 'PCT' THEN least(subtotal, ifnull({_PERCENT_DISCOUNT_AMOUNT}, 0))
                ELSE 0 END AS discount_total
    FROM coded LEFT JOIN promotions p USING (promo_code))
"""

VALIDATE_ORDER_LINES = f"""
SELECT row_id, external_order_ref, customer_id, product_id, qty, reject_reason
FROM ({VALIDATED_LINES})
"""

ACCEPTED_ORDERS = f"{_PIPELINE_CTES} SELECT * FROM accepted"

PRICE_ORDER_LINES = f"""{_PIPELINE_CTES}
SELECT row_id, external_order_ref, customer_id, order_date, product_id, qty, unit_price,
       price_source, base_tax_rate, tax_rate
FROM priced
"""

ORDER_PROMOTIONS = f"{_PIPELINE_CTES} SELECT * FROM discounts"

ORDER_LINES_FACT = f"{_PIPELINE_CTES} SELECT order_id * 1000 + line_no AS order_line_id, * FROM fact_lines"

ORDERS_FACT = f"""{_PIPELINE_CTES}
SELECT order_id, printf('ORD-%08d', order_id) AS order_no, external_order_ref, customer_id,
       order_date, 'CONFIRMED' AS status, currency_code, promotion_id, gross AS subtotal,
       ifnull(d.discount_total, 0) AS discount_total, tax AS tax_total,
       {round_money("0")} AS shipping_total,
       {round_money("gross + tax - ifnull(d.discount_total, 0)")} AS grand_total,
       1::BIGINT AS warehouse_id, source_system, invalid_reason AS promo_reject_reason
FROM numbered
JOIN (SELECT order_id, {total(LINE_GROSS)} AS gross, {total("line_tax")} AS tax
      FROM fact_lines GROUP BY order_id) USING (order_id)
LEFT JOIN discounts d USING (external_order_ref)
"""
