"""DuckDB SQL for the inventory and purchasing queries."""

from tillworks.queries.masters_sql import SUPPLIERS
from tillworks.queries.orders_sql import served
from tillworks.queries.sql_terms import (
    AS_OF_DATE,
    doc_number,
    home_currency,
    parse_integer,
    items,
    round_money,
    number,
    divide_rounded,
    times,
    total,
)

SIGNED_MOVEMENTS = """
SELECT *, CASE WHEN movement_type IN ('RECEIPT', 'RETURN', 'TRANSFER_IN') THEN abs(qty::BIGINT)
               WHEN movement_type IN ('SHIP', 'TRANSFER_OUT') THEN -abs(qty::BIGINT)
               ELSE qty END AS signed
FROM stock_movements
"""

_STOCK_AVAILABILITY = """(
    SELECT *, qty_on_hand::BIGINT - qty_allocated AS qty_available,
           qty_available + qty_on_order <= ifnull(reorder_point, 10) AS is_low
    FROM stock_levels JOIN products USING (product_id))"""

POST_STOCK_MOVEMENTS = f"""
SELECT warehouse_id, product_id, s.qty_on_hand IS NULL AS is_new,
       count(movement_id) AS movement_count, ifnull(sum(signed), 0)::BIGINT AS net_qty,
       {total(times("ifnull(m.unit_cost, p.unit_cost)", "signed"))} AS net_value,
       ifnull(s.qty_on_hand, 0) + net_qty AS qty_on_hand
FROM stock_levels s FULL JOIN ({SIGNED_MOVEMENTS}) m USING (warehouse_id, product_id)
LEFT JOIN products p USING (product_id)
GROUP BY 1, 2, s.qty_on_hand
"""

_FIFO_ORDER = "order_date, order_id, order_line_id"

ALLOCATE_STOCK = f"""
SELECT order_line_id, warehouse_id, product_id, qty::BIGINT AS qty_requested, got AS qty_allocated,
       greatest(qty - got, 0) AS qty_short,
       (opening - sum(got) OVER (PARTITION BY warehouse_id, product_id ORDER BY {_FIFO_ORDER}))::BIGINT
           AS available_after
FROM (SELECT *, greatest(qty_on_hand - qty_allocated, 0) AS opening,
             {served("qty_on_hand - qty_allocated", _FIFO_ORDER)} AS got
      FROM order_headers JOIN order_lines USING (order_id)
      LEFT JOIN stock_levels USING (warehouse_id, product_id)
      WHERE status = 'NEW' AND warehouse_id IS NOT NULL)
"""

APPLY_STOCK_COUNTS = """
WITH asked AS (FROM work_requests WHERE action = 'COUNT'),
counts AS (
    SELECT request_id, warehouse_id, product_id,
           coalesce(lag(qty) OVER (PARTITION BY warehouse_id, product_id ORDER BY request_id),
                    qty_on_hand, 0)::BIGINT AS system_qty,
           qty::BIGINT AS counted_qty, counted_qty - system_qty AS adjustment,
           abs(adjustment) > 25 AS is_alert
    FROM asked LEFT JOIN stock_levels USING (warehouse_id, product_id)
    WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND qty IS NOT NULL)
SELECT request_id, IF(counted_qty IS NULL, 'Missing argument', NULL) AS reject_reason,
       counts.* EXCLUDE (request_id)
FROM asked LEFT JOIN counts USING (request_id)
"""

INSERT_MISSING_STOCK_ROWS = """
SELECT * EXCLUDE (warehouse_active, last_counted_utc), false AS is_new FROM stock_levels
UNION ALL
SELECT *, 0, 0, 0, NULL, NULL, true
FROM (SELECT warehouse_id, product_id
      FROM order_headers JOIN order_lines USING (order_id) JOIN products USING (product_id)
      WHERE warehouse_id IS NOT NULL
      EXCEPT SELECT warehouse_id, product_id FROM stock_levels)
"""

_PURCHASE_CTES = f"""
WITH po_items AS (
    SELECT request_id, item_no AS line_no, {parse_integer("f1")} AS product_id,
           {parse_integer("f2")} AS ordered, {number("f3")} AS given_cost
    FROM {items("CREATE_PO")}),
po_requests AS (
    SELECT request_id, requested_utc, warehouse_id, s.*,
           CASE WHEN supplier_active IS NOT TRUE THEN 'Supplier not found or inactive'
                WHEN warehouse_id IS NULL THEN 'Missing warehouse'
                WHEN request_id IN (SELECT request_id FROM po_items
                                    WHERE product_id IS NULL OR ordered IS NULL)
                    THEN 'Bad line spec' END AS reject_reason
    FROM work_requests LEFT JOIN ({SUPPLIERS}) s USING (supplier_id) WHERE action = 'CREATE_PO'),
raised AS (FROM po_requests WHERE reject_reason IS NULL),
po_lines AS (
    SELECT request_id AS po, warehouse_id, line_no, product_id, ordered,
           coalesce(given_cost, unit_cost, 0) AS line_cost
    FROM raised JOIN po_items USING (request_id) JOIN products USING (product_id))
"""

CREATE_PURCHASE_ORDERS = f"""{_PURCHASE_CTES}
SELECT request_id, reject_reason, drafts.* EXCLUDE (request_id)
FROM po_requests LEFT JOIN (
    SELECT request_id,
           {doc_number("'PO'", "requested_utc", "rank() OVER (ORDER BY request_id)")} AS po_number,
           supplier_id, warehouse_id,
           requested_utc::DATE + ifnull(lead_time_days, 7) AS expected_date,
           {home_currency("supplier_country")} AS currency_code, ifnull(n, 0) AS line_count,
           total_qty, total_cost
    FROM raised LEFT JOIN (
        SELECT po, count(*) AS n, sum(ordered)::BIGINT AS total_qty,
               {total(times("line_cost", "ordered"))} AS total_cost
        FROM po_lines GROUP BY po) ON po = request_id) drafts USING (request_id)
"""

_RECEIPT_CTES = f"""{_PURCHASE_CTES},
listed AS (
    SELECT request_id, target_request_id AS po, {parse_integer("f1")} AS line_no,
           {parse_integer("f2")} AS units
    FROM {items("RECEIVE_PO")}),
asked AS (
    SELECT request_id, target_request_id AS po, line_spec IS NULL AS takes_all,
           (po < request_id AND po IN (SELECT request_id FROM raised)) IS TRUE AS is_found,
           request_id IN (SELECT request_id FROM listed LEFT JOIN po_lines USING (po, line_no)
                          WHERE units IS NULL OR ordered IS NULL) AS is_bad
    FROM work_requests WHERE action = 'RECEIVE_PO'),
steps AS (
    SELECT *, sum(own) OVER (PARTITION BY po, line_no ORDER BY request_id) AS so_far,
           IF(takes_all, greatest(ordered - so_far, 0), own) AS received
    FROM (SELECT a.*, l.* EXCLUDE (po), ifnull(sum(units) FILTER (units > 0), 0) AS own
          FROM asked a LEFT JOIN po_lines l USING (po) LEFT JOIN listed USING (request_id, line_no)
          WHERE is_found AND NOT is_bad GROUP BY ALL)),
results AS (
    SELECT request_id, po, sum(received)::BIGINT AS units_received,
           {total(times("line_cost", "received"))} AS value_received,
           IF(bool_or(NOT takes_all AND so_far < ordered), 'PARTIAL', 'RECEIVED') AS status_after
    FROM steps GROUP BY 1, 2),
closings AS (
    SELECT po, min(request_id) AS closed_by FROM results WHERE status_after = 'RECEIVED' GROUP BY 1)
"""

RECEIVE_PURCHASE_ORDERS = f"""{_RECEIPT_CTES}
SELECT j.request_id, reject_reason, r.po AS target_request_id, units_received, value_received,
       status_after
FROM (SELECT request_id, CASE WHEN NOT is_found THEN 'PO not found'
                              WHEN closed_by < request_id THEN 'PO already closed'
                              WHEN is_bad THEN 'Bad line spec' END AS reject_reason
      FROM asked LEFT JOIN closings USING (po)) j
LEFT JOIN results r ON r.request_id = j.request_id AND reject_reason IS NULL
"""

LOW_STOCK_REPORT = f"""
SELECT warehouse_id, product_id, sku, product_name, supplier_name, qty_available,
       qty_on_order::BIGINT AS on_order
FROM {_STOCK_AVAILABILITY} WHERE is_low
"""

LOW_STOCK_WITH_OPEN_POS = f"""{_RECEIPT_CTES}
SELECT low.* REPLACE (ifnull(owed, 0)::BIGINT AS on_order)
FROM ({LOW_STOCK_REPORT}) low LEFT JOIN (
    SELECT warehouse_id, product_id, sum(units) AS owed
    FROM (SELECT po, warehouse_id, product_id, ordered AS units FROM po_lines
          UNION ALL SELECT po, warehouse_id, product_id, -received FROM steps)
    ANTI JOIN closings USING (po) GROUP BY 1, 2) USING (warehouse_id, product_id)
"""

REORDER_RECOMMENDATIONS = f"""
SELECT warehouse_id, supplier_id, product_id,
       ifnull(reorder_qty, 50)::BIGINT AS recommended_order_qty, unit_cost,
       {round_money(times("ifnull(unit_cost, 0)", "recommended_order_qty"))} AS estimated_cost
FROM {_STOCK_AVAILABILITY} WHERE is_low AND status = 'ACTIVE' AND supplier_id IS NOT NULL
"""

RUN_REORDER = f"""
SELECT warehouse_id, supplier_id,
       {doc_number("'PO'", AS_OF_DATE, "rank() OVER (ORDER BY warehouse_id, supplier_id)")} AS po_number,
       'DRAFT' AS status, {AS_OF_DATE} + ifnull(max(lead_time_days), 7) AS expected_date,
       {home_currency("max(supplier_country)")} AS currency_code, count(*) AS line_count,
       sum(recommended_order_qty)::BIGINT AS total_qty, {total("estimated_cost")} AS total_cost
FROM ({REORDER_RECOMMENDATIONS}) JOIN stock_levels USING (warehouse_id, product_id)
JOIN ({SUPPLIERS}) USING (supplier_id)
WHERE warehouse_active AND supplier_active GROUP BY 1, 2
"""

INVENTORY_SNAPSHOT = f"""
SELECT {AS_OF_DATE} AS snapshot_date, warehouse_id, product_id, qty_on_hand::BIGINT AS qty_on_hand,
       qty_allocated::BIGINT AS qty_allocated, qty_available,
       {round_money(times("ifnull(unit_cost, 0)", "qty_on_hand"))} AS stock_value,
       is_low::INT AS below_reorder
FROM {_STOCK_AVAILABILITY}
"""

STOCK_BALANCE_HISTORY = f"""
SELECT d.*, (ifnull(qty_on_hand, 0) + sum(qty_in - qty_out) OVER days)::BIGINT AS closing_qty,
       (lead(balance_date) OVER days - balance_date)::INT AS days_held
FROM (SELECT warehouse_id, product_id, created_utc::DATE AS balance_date,
             ifnull(sum(signed) FILTER (signed > 0), 0)::BIGINT AS qty_in,
             ifnull(-sum(signed) FILTER (signed < 0), 0)::BIGINT AS qty_out
      FROM ({SIGNED_MOVEMENTS}) GROUP BY 1, 2, 3) d
LEFT JOIN stock_levels USING (warehouse_id, product_id)
WINDOW days AS (PARTITION BY warehouse_id, product_id ORDER BY balance_date)
"""

RECEIPT_COST_VALUATION = f"""
SELECT product_id, units_received, last_cost,
       {round_money(divide_rounded("paid", "units_received"))} AS average_cost,
       ifnull(held, 0)::BIGINT AS qty_on_hand,
       {round_money(times("last_cost", "qty_on_hand"))} AS value_at_last,
       {round_money(times("average_cost", "qty_on_hand"))} AS value_at_average
FROM (SELECT product_id, sum(signed)::BIGINT AS units_received,
             last(unit_cost ORDER BY created_utc, movement_id) AS last_cost,
             sum({times("unit_cost", "signed")}) AS paid
      FROM ({SIGNED_MOVEMENTS})
      WHERE movement_type = 'RECEIPT' AND qty <> 0 AND unit_cost IS NOT NULL GROUP BY 1)
SEMI JOIN products USING (product_id)
LEFT JOIN (SELECT product_id, sum(qty_on_hand) AS held FROM stock_levels GROUP BY 1)
    USING (product_id)
"""
