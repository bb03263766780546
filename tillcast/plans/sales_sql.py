"""DuckDB SQL equivalents of the sales jobs."""

from tillcast.plans.shared_sql import LONG_SERIES_CTE, PARSED_FEED_CTE, SALES_DAYS_CTE

# Excludes the load's processing_timestamp column.
LOADED_SALES = f"WITH {PARSED_FEED_CTE} SELECT date, store, item, sales FROM valid_feed"

SALES_FEED_REJECTS = f"""
WITH {PARSED_FEED_CTE}
SELECT line_id, f.date, f.store, f.item, f.sales, [name FOR name IN [
    CASE WHEN p.date IS NULL THEN 'date' END, CASE WHEN p.store IS NULL THEN 'store' END,
    CASE WHEN p.item IS NULL THEN 'item' END, CASE WHEN p.sales IS NULL THEN 'sales' END
] IF name IS NOT NULL] AS bad_fields
FROM sales_feed f JOIN parsed_feed p USING (line_id)
WHERE line_id NOT IN (SELECT line_id FROM valid_feed)
"""

SALES_HISTORY_UPSERT = f"""
WITH {SALES_DAYS_CTE}, {PARSED_FEED_CTE}, decided AS (
    SELECT store, item, date, h.sales AS old_sales, processing_timestamp, f.sales AS new_sales, delivered_at,
        CASE WHEN f.sales IS NULL THEN 'kept' WHEN h.sales IS NULL THEN 'inserted'
            WHEN processing_timestamp >= delivered_at THEN 'kept' ELSE 'updated' END AS action
    FROM sales_days h FULL JOIN feed_days f USING (store, item, date)
)
SELECT store, item, date, if(action = 'kept', old_sales, new_sales) AS sales,
    if(action = 'kept', processing_timestamp, delivered_at) AS processing_timestamp, action
FROM decided
"""

SALES_QUALITY_REPORT = """
SELECT count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
    (SELECT count(*) FROM (SELECT DISTINCT store FROM raw_sales_data)) AS store_count,
    (SELECT count(*) FROM (SELECT DISTINCT item FROM raw_sales_data)) AS item_count,
    count(date) AS total_dates, count(store) AS total_stores, count(item) AS total_items, count(sales) AS total_sales,
    count(sales) / nullif(count(*), 0) AS completeness, avg(sales) AS sales_mean, stddev_samp(sales) AS sales_stddev,
    min(sales) AS sales_min, max(sales) AS sales_max
FROM raw_sales_data
"""

SERIES_READINESS_REPORT = """
SELECT *, count(*) FILTER (ready) OVER () AS ready_series, count(*) OVER () AS total_series
FROM (
    SELECT store, item, count(*) AS record_count, min(date) AS start_date, max(date) AS end_date,
        (max(date) - min(date) + 1)::INT AS days_of_data, coalesce(max(date) - min(date) >= 89, false) AS ready
    FROM raw_sales_data WHERE store IS NOT NULL AND item IS NOT NULL GROUP BY store, item
)
"""

TRAILING_WINDOW_SUMMARY = """
SELECT count(*) AS row_count, avg(sales) AS sales_mean, min(sales) AS sales_min, max(sales) AS sales_max
FROM raw_sales_data WHERE date BETWEEN '2025-04-01' AND '2025-06-30'
"""

SALES_REPEAT_AUDIT = f"""
WITH {SALES_DAYS_CTE}
SELECT store, item, date, count(r.sales) AS row_count, count(DISTINCT r.sales) AS distinct_values,
    min(r.sales) AS min_sales, max(r.sales) AS max_sales, d.sales AS kept_sales
FROM raw_sales_data r JOIN sales_days d USING (store, item, date)
GROUP BY ALL HAVING count(r.sales) > 1
"""

SALES_GAP_REPORT = f"""
WITH {SALES_DAYS_CTE}, steps AS (
    SELECT *, lead(date) OVER (PARTITION BY store, item ORDER BY date) AS next_date FROM sales_days
)
SELECT store, item, date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - date - 1)::INT AS missing_days
FROM steps WHERE next_date > date + 1
"""

TRAINING_FRAMES = f"""
WITH {SALES_DAYS_CTE}, {LONG_SERIES_CTE}
SELECT store, item, date::TIMESTAMP AS ds, sales AS y,
    (row_number() OVER (PARTITION BY store, item ORDER BY date))::INT AS position
FROM sales_days JOIN long_series USING (store, item)
"""

DAILY_SALES_GRID = f"""
WITH {SALES_DAYS_CTE}, grid AS (
    SELECT store, item, unnest(generate_series(min(date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS date
    FROM sales_days GROUP BY store, item
)
SELECT store, item, date, coalesce(d.sales, 0) AS sales, d.sales IS NOT NULL AS observed
FROM grid LEFT JOIN sales_days d USING (store, item, date)
"""

STORE_OUTAGE_REPORT = """
WITH steps AS (
    SELECT store, date, lead(date, 1, DATE '2025-07-01') OVER (PARTITION BY store ORDER BY date) AS next_date
    FROM (SELECT DISTINCT store, date FROM raw_sales_data WHERE store IS NOT NULL AND date <= '2025-06-30')
)
SELECT store, date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - date - 1)::INT AS missing_days,
    next_date = '2025-07-01' AS ongoing
FROM steps WHERE next_date > date + 1
"""

SALES_SPIKE_REPORT = f"""
WITH {SALES_DAYS_CTE}, compared AS (
    SELECT store, item, date, sales,
        coalesce(list(sales::DOUBLE) OVER (by_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), []) AS earlier,
        coalesce(list(sales::DOUBLE) OVER (by_date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING), []) AS later
    FROM sales_days WINDOW by_date AS (PARTITION BY store, item ORDER BY date)
)
SELECT store, item, date, sales, list_median(earlier || later) AS usual_sales,
    greatest(1.4826 * list_mad(earlier || later), sqrt(abs(usual_sales) + 1)) AS spread,
    abs(sales - usual_sales) / spread AS distance
FROM compared WHERE distance > 12
    AND (len(earlier) < 3 OR 2 * abs(sales - list_median(earlier)) >= abs(sales - usual_sales))
    AND (len(later) < 3 OR 2 * abs(sales - list_median(later)) >= abs(sales - usual_sales))
"""
