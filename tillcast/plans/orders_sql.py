"""DuckDB SQL equivalents of the order jobs."""

from tillcast.plans.shared_sql import SOLD_LINES_CTE

ORDER_LINES_EXTRACT = """
SELECT * FROM raw_orders JOIN raw_order_items USING (order_id)
WHERE order_date BETWEEN TIMESTAMP '2025-04-01 00:00:00' AND TIMESTAMP '2025-06-30 00:00:00'
"""

DAILY_SALES_FROM_ORDERS = f"""
WITH {SOLD_LINES_CTE} SELECT date, store, item, sum(quantity)::BIGINT AS sales FROM sold_lines GROUP BY ALL
"""

RESTAURANT_LIST = "SELECT DISTINCT restaurant_id FROM raw_orders"

RESTAURANT_MENUS = """
SELECT DISTINCT restaurant_id, item_id, item_name
FROM raw_orders JOIN raw_order_items USING (order_id) WHERE restaurant_id IS NOT NULL
"""

ITEM_AVERAGE_QUANTITY = """
SELECT item_id, count(*) AS line_count, avg(quantity) AS item_avg_quantity
FROM raw_order_items WHERE item_id IS NOT NULL AND quantity IS NOT NULL GROUP BY item_id
"""

RESTAURANT_AVERAGE_REVENUE = f"""
WITH {SOLD_LINES_CTE}
SELECT restaurant_id, count(DISTINCT order_date::DATE) AS trading_days,
    sum(total_amount) / count(DISTINCT order_date::DATE) AS restaurant_avg_revenue
FROM placed_orders WHERE isfinite(total_amount) GROUP BY restaurant_id
"""

ORDER_SOURCE_AUDIT = """
WITH variants AS (
    SELECT *, count(*) AS copies FROM raw_orders WHERE order_id IS NOT NULL GROUP BY ALL
), headers AS (
    SELECT order_id, sum(copies)::BIGINT AS copies, count(*) AS variants, max(total_amount) AS total
    FROM variants GROUP BY order_id
), lines AS (
    SELECT order_id, count(*) AS lines, sum(quantity * unit_price) FILTER (isfinite(unit_price)) AS priced
    FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id,
    CASE WHEN copies IS NULL THEN 'no_order' WHEN lines IS NULL THEN 'no_lines' WHEN variants > 1 THEN 'reused_id'
        WHEN copies > 1 THEN 'repeated' WHEN total IS NULL OR NOT isfinite(total) THEN 'no_total'
        WHEN abs(total - coalesce(priced, 0)) > 0.005 THEN 'total_mismatch' END AS issue,
    coalesce(copies, 0) AS order_rows, coalesce(lines, 0) AS line_rows, coalesce(priced, 0) AS line_total
FROM headers h FULL JOIN lines l USING (order_id)
WHERE issue IS NOT NULL
"""
