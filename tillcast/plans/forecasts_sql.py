"""DuckDB SQL equivalents of the forecast table jobs."""

from tillcast.plans.shared_sql import (
    REQUEST_FORECAST_JOIN_CONDITION,
    LATEST_FORECASTS_CTE,
    LONG_SERIES_CTE,
    VALID_REQUESTS_CTE,
)

_COMPLETE = """coalesce(store IS NOT NULL AND item IS NOT NULL AND forecast_date IS NOT NULL
    AND isfinite(yhat) AND isfinite(yhat_lower) AND isfinite(yhat_upper), false)"""

_PREDICTIONS = """list(
    {item_id: item, forecast_date: forecast_date, predicted_demand: yhat, yhat_lower: yhat_lower}
    ORDER BY forecast_date, item)"""

FORECAST_RUN_APPEND = f"""
SELECT date_trunc('hour', created_at) AS run_hour, count(*) FILTER (fit) AS stored_rows,
    count(*) FILTER (NOT fit) AS rejected_rows, count(DISTINCT (store, item)) FILTER (fit) AS series,
    coalesce(sum(greatest(0, yhat)) FILTER (fit), 0) AS total_yhat,
    coalesce(sum(greatest(0, yhat_lower)) FILTER (fit), 0) AS total_lower
FROM (SELECT *, {_COMPLETE} AS fit FROM forecasts WHERE created_at IS NOT NULL)
GROUP BY run_hour
"""

FORECAST_DATABASE_STORE = f"""
WITH {LATEST_FORECASTS_CTE}
SELECT * REPLACE (
    greatest(0, yhat) AS yhat, greatest(0, yhat_lower) AS yhat_lower, greatest(0, yhat_upper) AS yhat_upper)
FROM latest WHERE forecast_date > '2025-06-30' AND {_COMPLETE}
"""

FORECAST_HISTORY_COMPACTION = """
FROM forecasts
QUALIFY store IS NULL OR item IS NULL OR forecast_date IS NULL OR created_at IS NULL OR row_number() OVER (
    PARTITION BY store, item, forecast_date, created_at::DATE ORDER BY created_at DESC, id DESC) = 1
"""

LATEST_FORECASTS = f"""
WITH {LATEST_FORECASTS_CTE} SELECT store, item, forecast_date, yhat, yhat_lower, yhat_upper, model_version, created_at, id FROM latest
"""

FORECAST_TABLE_AUDIT = f"""
WITH marked AS (
    SELECT *, date_trunc('hour', created_at) AS run_hour, {_COMPLETE} AS fit FROM forecasts
), counted AS (
    SELECT *, count(DISTINCT forecast_date) FILTER (fit) OVER (PARTITION BY run_hour, store, item) AS dates FROM marked
)
SELECT run_hour, count(*) AS row_count, count(*) FILTER (NOT fit) AS incomplete_rows,
    count(*) FILTER (fit AND (yhat < 0 OR yhat_lower < 0 OR yhat_upper < 0)) AS negative_rows,
    count(*) FILTER (fit AND (yhat_lower > yhat OR yhat > yhat_upper)) AS crossed_rows,
    count(*) FILTER (fit) - count(DISTINCT (store, item, forecast_date)) FILTER (fit) AS repeated_rows,
    count(DISTINCT (store, item)) FILTER (fit) AS series,
    count(DISTINCT (store, item)) FILTER (fit AND dates < 15) AS short_series
FROM counted GROUP BY run_hour
"""

FORECAST_REVISIONS = """
WITH per_run AS (
    FROM forecasts
    WHERE store IS NOT NULL AND item IS NOT NULL AND forecast_date IS NOT NULL AND created_at IS NOT NULL
        AND isfinite(yhat)
    QUALIFY row_number() OVER (
        PARTITION BY store, item, forecast_date, date_trunc('hour', created_at) ORDER BY created_at DESC, id DESC) = 1
), paths AS (
    SELECT store, item, forecast_date, list(yhat ORDER BY created_at) AS path FROM per_run GROUP BY ALL
)
SELECT store, item, forecast_date, len(path) AS runs, path[1] AS first_yhat, path[-1] AS last_yhat,
    list_max([abs(path[i + 1] - path[i]) FOR i IN range(1, len(path))]) AS largest_step,
    list_sum([abs(path[i + 1] - path[i]) FOR i IN range(1, len(path))]) AS total_movement
FROM paths WHERE len(path) > 1
"""

FORECAST_COVERAGE_GAPS = f"""
WITH {LONG_SERIES_CTE}, expected AS (
    SELECT store, item, DATE '2025-06-30' + unnest(range(1, 16))::INT AS forecast_date
    FROM long_series SEMI JOIN (FROM raw_sales_data WHERE date = '2025-06-30' AND sales IS NOT NULL) USING (store, item)
)
SELECT store, item, count(*)::INT AS missing_days, min(forecast_date) AS first_missing,
    (SELECT max(created_at) FROM forecasts f WHERE f.store = e.store AND f.item = e.item) AS last_created_at
FROM expected e ANTI JOIN (FROM forecasts WHERE isfinite(yhat)) USING (store, item, forecast_date)
GROUP BY store, item
"""

CHAIN_DEMAND_TOTALS = f"""
WITH {LATEST_FORECASTS_CTE}, memberships AS (
    SELECT unnest(['item', 'store', 'chain']) AS level, unnest([item::VARCHAR, store::VARCHAR, 'all']) AS member,
        forecast_date, greatest(0, yhat) AS units
    FROM latest WHERE forecast_date BETWEEN '2025-07-01' AND '2025-07-15' AND isfinite(yhat)
)
SELECT level, member, forecast_date, count(*) AS series, sum(units) AS predicted_demand FROM memberships GROUP BY ALL
"""

ITEM_DEMAND_SUMMARY = f"""
WITH {LATEST_FORECASTS_CTE}, names AS (
    SELECT item_id AS item, item_name FROM raw_order_items WHERE item_name IS NOT NULL GROUP BY item_id, item_name
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, item_name) = 1
), totals AS (
    SELECT store, item, sum(yhat) AS units, sum(yhat_lower) / nullif(sum(yhat_upper), 0) AS confidence_score,
        if(count(*) > 1, regr_slope(yhat, day(forecast_date)), 0) AS slope, abs(avg(yhat)) / 100 AS threshold
    FROM latest WHERE forecast_date BETWEEN '2025-07-01' AND '2025-07-15' AND {_COMPLETE} GROUP BY store, item
)
SELECT store, item, item_name, try_cast(round(round(units, 6)) AS BIGINT) AS forecasted_quantity, confidence_score,
    CASE WHEN slope - threshold > 1e-9 THEN 'increasing' WHEN -slope - threshold > 1e-9 THEN 'decreasing'
        ELSE 'stable' END AS trend
FROM totals LEFT JOIN names USING (item)
"""

STORE_FORECAST_HISTORY = """
SELECT id, store::VARCHAR AS restaurant_id,
    row_number() OVER (PARTITION BY store ORDER BY forecast_date NULLS LAST, item NULLS LAST, id) AS position,
    item AS item_id, forecast_date, yhat AS predicted_demand, yhat_lower
FROM forecasts WHERE store IS NOT NULL
"""

# Omits the timestamp generated by the job.
STORE_RESPONSES = f"""
WITH {LATEST_FORECASTS_CTE}
SELECT store::VARCHAR AS restaurant_id, count(*)::INT AS total_items_forecasted, {_PREDICTIONS} AS predictions
FROM latest GROUP BY store
"""

FORECAST_REQUEST_RESPONSES = f"""
WITH {LATEST_FORECASTS_CTE}, {VALID_REQUESTS_CTE}, answers AS (
    SELECT request_id, {_PREDICTIONS} AS found
    FROM valid_requests JOIN latest ON {REQUEST_FORECAST_JOIN_CONDITION} GROUP BY request_id
)
SELECT request_id, request_id IN (SELECT request_id FROM valid_requests) AS valid,
    coalesce(len(found), 0)::INT AS total_items_forecasted, coalesce(found, []) AS predictions
FROM forecast_requests LEFT JOIN answers USING (request_id)
"""

REQUEST_SERVICE_REPORT = f"""
WITH {VALID_REQUESTS_CTE}, answers AS (
    SELECT request_id, count(DISTINCT (item, forecast_date)) FILTER (item IS NOT NULL) AS found,
        length * coalesce(list_unique(item_ids), count(DISTINCT item)) AS wanted
    FROM valid_requests LEFT JOIN forecasts ON {REQUEST_FORECAST_JOIN_CONDITION} AND item IS NOT NULL AND created_at <= received_at
    GROUP BY request_id, length, item_ids
)
SELECT received_at::DATE AS date, count(*) AS requests, count(*) FILTER (found > 0 AND found = wanted) AS answered,
    count(*) FILTER (found > 0 AND found < wanted) AS partly_answered, count(*) FILTER (found = 0) AS unanswered,
    count(*) FILTER (found IS NULL) AS invalid
FROM forecast_requests LEFT JOIN answers USING (request_id) GROUP BY date
"""

STORE_REVENUE_OUTLOOK = f"""
WITH {LATEST_FORECASTS_CTE}, prices AS (
    SELECT item_id AS item, unit_price FROM raw_order_items WHERE isfinite(unit_price) AND unit_price > 0
    GROUP BY item_id, unit_price QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, unit_price) = 1
)
SELECT store, forecast_date, sum(greatest(0, yhat)) AS predicted_demand,
    coalesce(sum(greatest(0, yhat) * unit_price), 0) AS revenue,
    coalesce(sum(greatest(0, yhat)) FILTER (unit_price IS NULL), 0) AS unpriced_demand
FROM latest LEFT JOIN prices USING (item)
WHERE forecast_date BETWEEN '2025-07-01' AND '2025-07-15' AND isfinite(yhat) GROUP BY store, forecast_date
"""
