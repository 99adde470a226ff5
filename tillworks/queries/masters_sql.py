"""The customer, product and exchange rate queries in DuckDB SQL."""

from tillworks.queries.feeds_sql import (
    CLEAN_CUSTOMER_FEED,
    CLEAN_FX_FEED,
    CLEAN_PRODUCT_FEED,
    CONFIG_VALUES,
)
from tillworks.queries.sql_terms import (
    REPORTABLE_STATUS_FILTER,
    convert,
    lookup_fx_rate,
    lookup_latest_quote,
    round_money,
    divide_rounded,
    total,
    override_tables,
)

_CUSTOMER_DETAIL_COLUMNS = ("first_name", "last_name", "email", "phone", "country_code")

FEED_CUSTOMERS = f"""
SELECT customer_no, min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS feed_rows,
       {", ".join(f"arg_max({name}, row_id) AS {name}" for name in _CUSTOMER_DETAIL_COLUMNS)}
FROM (SELECT row_id, coalesce(customer_no, 'CUST-' || row_id) AS customer_no, first_name,
             last_name, lower(email) AS email, phone,
             CASE WHEN lower(country) IN ('united kingdom', 'uk', 'britain', 'england') THEN 'GB'
                  WHEN lower(country) IN ('ireland', 'eire') THEN 'IE'
                  WHEN lower(country) IN ('united states', 'usa', 'america') THEN 'US'
                  WHEN lower(country) IN ('germany', 'deutschland') THEN 'DE'
                  WHEN lower(country) = 'france' THEN 'FR' WHEN lower(country) = 'canada' THEN 'CA'
                  WHEN length(country) = 2 THEN upper(country) END AS country_code
      FROM ({CLEAN_CUSTOMER_FEED}))
GROUP BY customer_no
"""

LOAD_CUSTOMERS = f"""
SELECT customer_no,
       coalesce(c.customer_id, (SELECT coalesce(max(customer_id), 0) FROM customers)
           + row_number() OVER (PARTITION BY c.customer_id IS NULL ORDER BY first_row_id))
           AS customer_id,
       {", ".join(f"coalesce(f.{name}, c.{name}) AS {name}" for name in _CUSTOMER_DETAIL_COLUMNS)},
       coalesce(c.status, 'ACTIVE') AS status,
       CASE WHEN c.customer_id IS NULL THEN 'INSERTED' WHEN first_row_id IS NULL THEN 'UNTOUCHED'
            ELSE 'MATCHED' END AS load_action
FROM customers c FULL JOIN ({FEED_CUSTOMERS}) f USING (customer_no)
"""

CUSTOMER_MASTER = f"""
SELECT customer_no, customer_id, {", ".join(_CUSTOMER_DETAIL_COLUMNS)}, status, false AS is_new FROM customers
UNION ALL
SELECT customer_no,
       (SELECT greatest(100000, max(customer_id)) FROM customers)
           + rank() OVER (ORDER BY customer_no),
       first_name, last_name, email, phone, coalesce(code, country), 'ACTIVE', true
FROM ({CLEAN_CUSTOMER_FEED}) f
ANTI JOIN customers USING (customer_no)
LEFT JOIN (VALUES ('US', 'united states'), ('GB', 'united kingdom'), ('IE', 'ireland'),
                  ('DE', 'germany'), ('FR', 'france'), ('CA', 'canada')) countries(code, name)
  ON lower(country) IN (lower(code), name)
WHERE customer_no IS NOT NULL
QUALIFY line_seq = min(line_seq) OVER (PARTITION BY customer_no)
"""

CUSTOMER_ORDER_DEFAULTS = f"""
WITH placed AS (
    SELECT customer_id, is_new, IF(is_new, coalesce(
               (SELECT arg_min(c.country_code, country_id) FROM countries c
                WHERE lower(country) IN (lower(c.country_code), lower(country_name))),
               country), m.country_code) AS country_code
    FROM ({CUSTOMER_MASTER}) m
    LEFT JOIN (SELECT customer_no, arg_min_null(country, line_seq) AS country
               FROM ({CLEAN_CUSTOMER_FEED}) GROUP BY 1) USING (customer_no))
SELECT placed.*, region, ifnull(default_currency, 'USD') AS currency_code,
       (SELECT min(warehouse_id) FROM warehouses, ({CONFIG_VALUES})
        WHERE warehouse_code = default_warehouse_code) AS warehouse_id
FROM placed
LEFT JOIN (SELECT DISTINCT ON (country_code) * FROM countries ORDER BY country_id)
    USING (country_code)
"""

_MISMATCHED_COLUMNS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in (*_CUSTOMER_DETAIL_COLUMNS, "status")
)

AUDIT_CUSTOMER_LOAD_PARITY = f"""
SELECT customer_no,
       CASE WHEN b.is_new IS NULL THEN 'ONLY_OLD' WHEN a.load_action IS NULL THEN 'ONLY_NEW'
            WHEN concat_ws(',', {_MISMATCHED_COLUMNS}) = '' THEN 'IDENTICAL' ELSE 'DIFFERENT' END AS verdict,
       CASE WHEN verdict = 'DIFFERENT' THEN concat_ws(',', {_MISMATCHED_COLUMNS}) END AS differing_columns
FROM ({LOAD_CUSTOMERS}) a FULL JOIN ({CUSTOMER_MASTER}) b USING (customer_no)
"""

FIND_DUPLICATE_CUSTOMERS = """
WITH people AS (
    SELECT customer_id, lower(trim(email, ' ')) AS mail, lower(trim(last_name, ' ')) AS surname,
           coalesce(phone, '') AS tel
    FROM customers WHERE status = 'ACTIVE'),
oldest AS (
    SELECT customer_id, 'email' AS way, min(customer_id) OVER (PARTITION BY mail) AS target_id
    FROM people WHERE mail <> ''
    UNION ALL
    SELECT customer_id, 'name', min(customer_id) OVER (PARTITION BY surname, tel)
    FROM people WHERE surname || tel <> '')
SELECT customer_id AS source_id, target_id, bool_or(way = 'email') AS by_email,
       bool_or(way = 'name') AS by_name_phone
FROM oldest WHERE customer_id > target_id GROUP BY ALL
"""

MERGE_CHAIN_SURVIVORS = """
WITH RECURSIVE walk AS (
    SELECT customer_id AS origin, merged_into_id AS reached, [customer_id] AS visited
    FROM customers WHERE status = 'MERGED'
    UNION ALL
    SELECT origin, c.merged_into_id, list_append(visited, c.customer_id)
    FROM walk JOIN customers c ON c.customer_id = reached AND c.status = 'MERGED'
    WHERE NOT list_contains(visited, reached))
SELECT origin AS customer_id,
       CASE WHEN s.status = 'MERGED' THEN 'CYCLE' WHEN s.status IS NULL THEN 'BROKEN'
            ELSE 'RESOLVED' END AS outcome,
       CASE WHEN outcome = 'RESOLVED' THEN reached END AS survivor_id,
       CASE WHEN outcome = 'RESOLVED' THEN s.status END AS survivor_status,
       CASE WHEN outcome = 'RESOLVED' THEN len(visited)::INT END AS hops
FROM walk LEFT JOIN customers s ON s.customer_id = reached
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY origin)
"""

CATEGORIES = """
SELECT category_id, max(category_name) AS category_name
FROM products WHERE category_id IS NOT NULL GROUP BY ALL
"""

SUPPLIERS = """
SELECT supplier_id, max(supplier_name) AS supplier_name, max(supplier_country) AS supplier_country,
       max(lead_time_days) AS lead_time_days, max(supplier_active) AS supplier_active
FROM products WHERE supplier_id IS NOT NULL GROUP BY ALL
"""


def _extended_dimension_sql(dimension: str, existing_sql: str, id_floor: str) -> str:
    return f"""(
        SELECT *, false AS is_new FROM ({existing_sql})
        UNION ALL BY NAME
        SELECT (SELECT coalesce(greatest({id_floor}, max({dimension}_id)), 0) FROM products)
                   + row_number() OVER (ORDER BY {dimension}_name) AS {dimension}_id,
               {dimension}_name, true AS is_new, 7 AS lead_time_days, true AS supplier_active
        FROM (SELECT {dimension}_name FROM ({CLEAN_PRODUCT_FEED}) WHERE {dimension}_name IS NOT NULL
              EXCEPT SELECT {dimension}_name FROM ({existing_sql})))"""


def _resolved_feed_sql(id_floor: str) -> str:
    return f"""(
        SELECT f.*,
               (SELECT max(category_id) FROM {_extended_dimension_sql("category", CATEGORIES, id_floor)} c
                WHERE c.category_name = f.category_name) AS category_id,
               (SELECT max(supplier_id) FROM {_extended_dimension_sql("supplier", SUPPLIERS, id_floor)} s
                WHERE s.supplier_name = f.supplier_name) AS supplier_id
        FROM ({CLEAN_PRODUCT_FEED}) f WHERE sku IS NOT NULL)"""


EXTEND_CATEGORIES_AND_SUPPLIERS = f"""
SELECT 'SUPPLIER' AS kind, supplier_id AS member_id, supplier_name AS name,
       supplier_country AS country_code, lead_time_days, supplier_active AS is_active, is_new
FROM {_extended_dimension_sql("supplier", SUPPLIERS, "100000")}
UNION ALL
SELECT 'CATEGORY', category_id, category_name, NULL, NULL, NULL, is_new
FROM {_extended_dimension_sql("category", CATEGORIES, "100000")}
"""

PRODUCT_MASTER = f"""
SELECT sku, product_id, product_name, category_id, supplier_id, unit_cost, list_price, weight_g,
       status, false AS is_new
FROM products
UNION ALL
SELECT sku, (SELECT greatest(100000, max(product_id)) FROM products) + rank() OVER (ORDER BY sku),
       product_name, category_id, supplier_id, unit_cost, list_price, NULL, 'ACTIVE', true
FROM {_resolved_feed_sql("100000")} ANTI JOIN products USING (sku)
QUALIFY line_seq = min(line_seq) OVER (PARTITION BY sku)
"""

_PRODUCT_VALUE_COLUMNS = (
    "product_name",
    "category_id",
    "supplier_id",
    "unit_cost",
    "list_price",
)

_SUPPLIER_COLUMNS = ", ".join(
    f"CASE WHEN s.supplier_id IS NULL THEN p.{name} ELSE s.{name} END AS {name}"
    for name in (
        "supplier_name",
        "supplier_country",
        "lead_time_days",
        "supplier_active",
    )
)

LOADED_PRODUCTS = f"""
SELECT sku,
       coalesce(p.product_id, (SELECT coalesce(max(product_id), 0) FROM products)
           + row_number() OVER (PARTITION BY p.product_id IS NULL ORDER BY sku)) AS product_id,
       {", ".join(f"coalesce(f.{name}, p.{name}) AS {name}" for name in _PRODUCT_VALUE_COLUMNS)},
       coalesce(p.status, 'ACTIVE') AS status,
       CASE WHEN p.product_id IS NULL THEN 'INSERTED' WHEN f.product_name IS NULL THEN 'UNTOUCHED'
            ELSE 'MATCHED' END AS load_action,
       p.prices, {_SUPPLIER_COLUMNS}
FROM products p
FULL JOIN (SELECT sku, {", ".join(f"max({name}) AS {name}" for name in _PRODUCT_VALUE_COLUMNS)}
           FROM {_resolved_feed_sql("NULL")} GROUP BY sku HAVING count(product_name) > 0) f USING (sku)
LEFT JOIN {_extended_dimension_sql("supplier", SUPPLIERS, "NULL")} s
  ON s.supplier_id = f.supplier_id AND f.supplier_id IS DISTINCT FROM p.supplier_id
"""

LOAD_PRODUCTS = f"""
SELECT sku, product_id, {", ".join(_PRODUCT_VALUE_COLUMNS)}, status, load_action FROM ({LOADED_PRODUCTS})
"""

VALID_FEED_RATES = f"""
SELECT * FROM ({CLEAN_FX_FEED})
WHERE from_currency || to_currency IS NOT NULL AND rate_date IS NOT NULL AND rate IS NOT NULL
"""

LOAD_FX_RATES = f"""
SELECT from_currency, to_currency, rate_date, coalesce(fed, stored.rate) AS rate,
       CASE WHEN stored.rate IS NULL THEN 'INSERTED' WHEN fed IS NULL THEN 'UNTOUCHED'
            ELSE 'MATCHED' END AS load_action
FROM fx_rates stored
FULL JOIN (SELECT from_currency, to_currency, rate_date, max(rate) AS fed
           FROM ({VALID_FEED_RATES}) GROUP BY ALL) USING (from_currency, to_currency, rate_date)
"""

FX_RATE_TABLE = f"""
WITH direct AS ({LOAD_FX_RATES})
SELECT from_currency, to_currency, rate_date, 0 AS rate_priority, rate::DECIMAL(20,10) AS rate
FROM direct
UNION ALL
SELECT to_currency, from_currency, rate_date, 1, {divide_rounded("1", "rate", 10)}::DECIMAL(20,10)
FROM direct
"""

_TO_USD = ("currency_code", "'USD'", "order_date::DATE")
_FROM_USD = ("'USD'", "currency_code", "order_date::DATE")

ORDER_USD_RATES = f"""
WITH quotes AS (
    SELECT order_id, currency_code = 'USD' AS same, {lookup_fx_rate(*_TO_USD, 10)} AS known,
           {lookup_latest_quote(*_TO_USD)} AS direct,
           {lookup_latest_quote(*_TO_USD, "fx.rate_date")} AS direct_on,
           {lookup_latest_quote(*_FROM_USD, divide_rounded("1", "fx.rate", 10))} AS inverse,
           {lookup_latest_quote(*_FROM_USD, "fx.rate_date")} AS inverse_on
    FROM order_headers)
SELECT order_id, coalesce(known, 1)::DECIMAL(20,10) AS usd_rate,
       CASE WHEN same THEN 'SAME' WHEN direct IS NOT NULL THEN 'DIRECT'
            WHEN inverse IS NOT NULL THEN 'INVERSE' ELSE 'MISSING' END AS rate_kind,
       CASE rate_kind WHEN 'DIRECT' THEN direct_on WHEN 'INVERSE' THEN inverse_on END AS rate_date,
       coalesce(CASE WHEN same THEN 1 WHEN direct_on IS NULL OR inverse_on > direct_on THEN inverse
                     ELSE direct END, 1)::DECIMAL(20,10) AS newest_usd_rate
FROM quotes
"""

_FOREIGN_CURRENCY_SALES = f"""
SELECT order_date::DATE AS order_date, currency_code, count(*) AS order_count,
       {total("usd")} AS usd, min(order_id) AS order_id
FROM (SELECT *, {convert("grand_total", *_TO_USD)} AS usd FROM order_headers
      WHERE status {REPORTABLE_STATUS_FILTER} AND currency_code <> 'USD')
GROUP BY 1, 2
"""

STALE_RATE_EXPOSURE = f"""
WITH loaded AS ({LOAD_FX_RATES})
SELECT order_date, currency_code, stale.order_count, stale.usd AS usd_before,
       fresh.usd AS usd_after, {round_money("fresh.usd - stale.usd")} AS drift,
       (order_date - used.rate_date)::INT AS rate_age_days
FROM ({_FOREIGN_CURRENCY_SALES}) stale
JOIN {override_tables(_FOREIGN_CURRENCY_SALES, fx_rates="loaded")} fresh USING (order_date, currency_code)
JOIN ({ORDER_USD_RATES}) used ON used.order_id = stale.order_id
"""
