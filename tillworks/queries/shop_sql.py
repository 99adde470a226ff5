"""DuckDB SQL equivalents of the shop queries."""

from tillworks.queries.sql_terms import day, feed, number, parse_timestamp


def _whole(expr: str) -> str:
    return f"ifnull({number(expr, 'BIGINT')}, 0)"


def _gold(copper: str) -> str:
    return f"(({copper})::DECIMAL(30,0) * 0.01)::DECIMAL(18,2)"


def _trim_and_lower(expr: str) -> str:
    return f"lower(trim({expr}, ' '))"


def _title_case(expr: str) -> str:
    words = f"[upper(word[1]) || word[2:] FOR word IN string_split({_trim_and_lower(expr)}, ' ')]"
    return f"array_to_string({words}, ' ')"


def _select_latest_records(feed_name: str, key: str) -> str:
    return f"""(SELECT DISTINCT ON ({key}) * FROM {feed(feed_name)}
        WHERE {key} IS NOT NULL ORDER BY row_id DESC)"""


CLEAN_SHOPS = f"""
SELECT shop_id, shop_name, city AS shop_city, {_title_case("region")} AS shop_region,
       {day("raw.opened_at")} AS opened_at
FROM {_select_latest_records("shop", "shop_id")} raw
"""

CLEAN_SHOP_CUSTOMERS = f"""
SELECT customer_id, full_name AS customer_name, {_trim_and_lower("email")} AS customer_email,
       IF({_trim_and_lower("raw.home_region")} = 'nr', 'Northern Reaches', {_title_case("raw.home_region")})
           AS home_region,
       {_title_case("raw.favored_discipline")} AS favored_discipline,
       {day("raw.signed_up_at")} AS signed_up_at, {number("raw.birth_year", "INT")} AS birth_year
FROM {_select_latest_records("shop_customer", "customer_id")} raw
"""

CURRENT_MEMBERSHIPS = f"""
SELECT DISTINCT ON (customer_id) customer_id, guild_id, {_trim_and_lower("tier")} AS guild_tier
FROM {feed("shop_membership")} WHERE customer_id IS NOT NULL
ORDER BY ifnull({day("valid_to")}, DATE '2999-12-31') DESC, {day("valid_from")} DESC NULLS FIRST,
         membership_id DESC NULLS FIRST, row_id DESC
"""

# The order fact table, excluding `loaded_at` because it changes on every run.
SHOP_ORDERS = f"""
SELECT order_id, customer_id, customer_name, customer_email, home_region, favored_discipline,
       guild_id, guild_tier, shop_id, shop_name, shop_city, shop_region,
       {parse_timestamp("o.ordered_at")} AS ordered_at, ({parse_timestamp("o.ordered_at")})::DATE AS ordered_date,
       {_trim_and_lower("status")} AS order_status, {_trim_and_lower("channel")} AS order_channel,
       item_quantity, line_count, distinct_potions,
       gross AS gross_revenue_copper, {_gold("gross")} AS gross_revenue_gold,
       discount AS discount_copper, {_gold("discount")} AS discount_gold,
       gross - discount AS net_revenue_copper, {_gold("gross - discount")} AS net_revenue_gold,
       paid AS paid_amount_copper, {_gold("paid")} AS paid_amount_gold, latest_paid_at,
       attempts AS payment_attempt_count,
       IF(successes > 0, 'paid', IF(order_status SIMILAR TO 'cancell?ed', 'cancelled', 'unpaid'))
           AS payment_state,
       (home_region = shop_region) IS TRUE AS is_home_region_order
FROM (SELECT *, {_whole("discount_copper")} AS discount
      FROM {_select_latest_records("shop_order", "order_id")}) o
LEFT JOIN ({CLEAN_SHOP_CUSTOMERS}) USING (customer_id)
LEFT JOIN ({CURRENT_MEMBERSHIPS}) USING (customer_id)
LEFT JOIN ({CLEAN_SHOPS}) USING (shop_id)
LEFT JOIN (
    SELECT order_id, sum({_whole("quantity")})::BIGINT AS item_quantity, count(*) AS line_count,
           count(DISTINCT potion_sku) AS distinct_potions,
           sum({_whole("quantity")} * {_whole("unit_price_copper")})::BIGINT AS gross
    FROM {feed("shop_item")} GROUP BY 1) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS attempts, max({parse_timestamp("paid_at")}) AS latest_paid_at,
           count_if({_trim_and_lower("status")} = 'success') AS successes,
           sum(IF({_trim_and_lower("status")} = 'success', {_whole("amount_copper")}, 0))::BIGINT AS paid
    FROM {feed("shop_payment")} GROUP BY 1) USING (order_id)
"""

_GOLD_SUMS = ", ".join(
    f"ifnull(sum({metric}_gold), 0)::DECIMAL(18,2) AS {metric}_gold"
    for metric in ("gross_revenue", "discount", "net_revenue", "paid_amount")
)

SHOP_ORDER_METRICS = f"""
SELECT date_trunc('month', ordered_date)::DATE AS order_month, shop_region, order_channel,
       payment_state, count(*) AS order_count,
       ifnull(sum(item_quantity), 0)::BIGINT AS item_quantity, {_GOLD_SUMS},
       count(*) FILTER (is_home_region_order) AS home_region_orders
FROM ({SHOP_ORDERS}) GROUP BY 1, 2, 3, 4
"""
