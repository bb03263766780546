"""DuckDB reference queries for each streaming job's output once all input has been processed."""

from tillcast.plans.shared_sql import (
    REQUEST_FORECAST_JOIN_CONDITION,
    LATEST_FORECASTS_CTE,
    PARSED_FEED_CTE,
    SALES_DAYS_CTE,
    SOLD_LINES_CTE,
    LATEST_ADVANCE_FORECASTS_CTE,
    VALID_REQUESTS_CTE,
    window_features_sql,
)

STREAM_SALES_UPSERT = f"""
WITH {PARSED_FEED_CTE} SELECT store, item, date, sales, delivered_at AS processing_timestamp FROM feed_days
"""

STREAM_DEMAND_FEATURES = f"""
WITH {SALES_DAYS_CTE}, next_days AS (SELECT store, item, max(date) + 1 AS date FROM sales_days GROUP BY store, item)
SELECT * RENAME (date AS feature_date) FROM ({window_features_sql("next_days", "sales_days")})
"""

STREAM_FORECAST_ERRORS = f"""
WITH {SALES_DAYS_CTE}, {LATEST_ADVANCE_FORECASTS_CTE}
SELECT store, date, count(*) AS item_count, sum(sales)::BIGINT AS actual_units, sum(yhat) AS predicted_units,
    sum(abs(yhat - sales)) AS absolute_error
FROM standing JOIN sales_days USING (store, item, date) GROUP BY store, date
"""

STREAM_SALES_QUALITY = """
SELECT processing_timestamp::DATE AS load_date, count(*) AS row_count,
    count(*) FILTER (date IS NULL OR store IS NULL OR item IS NULL OR sales IS NULL) AS incomplete_rows,
    count(*) FILTER (sales < 0) AS negative_rows, count(*) FILTER (date < processing_timestamp::DATE - 1) AS late_rows,
    count(DISTINCT store) AS store_count, avg(sales) AS sales_mean, min(sales) AS sales_min, max(sales) AS sales_max
FROM raw_sales_data WHERE processing_timestamp IS NOT NULL GROUP BY load_date
"""

STREAM_DAILY_SALES = f"""
WITH {SOLD_LINES_CTE}
SELECT date, store, item, sum(quantity)::BIGINT AS sales, count(*) AS line_count FROM sold_lines GROUP BY ALL
"""

STREAM_RESTAURANT_REVENUE = f"""
WITH {SOLD_LINES_CTE}
SELECT restaurant_id, order_date::DATE AS date, count(*) AS order_count,
    coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue
FROM placed_orders GROUP BY ALL
"""

STREAM_LATEST_FORECASTS = f"""
WITH {LATEST_FORECASTS_CTE}
SELECT store, item, forecast_date, yhat, yhat_lower, yhat_upper, model_version, created_at AS created_timestamp
FROM latest
"""

# Excludes the message column because it contains the send timestamp.
LAST_NOTIFICATIONS = """
SELECT date_trunc('hour', created_at) AS run_hour, 'new_predictions' AS type, count(*) AS prediction_count,
    list({
        store: store, item: item, forecast_date: forecast_date,
        yhat: yhat, yhat_lower: yhat_lower, yhat_upper: yhat_upper, model_version: model_version
    } ORDER BY id)[:5] AS preview
FROM forecasts WHERE created_at IS NOT NULL GROUP BY run_hour
"""

STREAM_REQUEST_ANSWERS = f"""
WITH {VALID_REQUESTS_CTE}
SELECT request_id, item AS item_id, forecast_date, yhat AS predicted_demand, yhat_lower
FROM valid_requests JOIN forecasts ON {REQUEST_FORECAST_JOIN_CONDITION} AND item IS NOT NULL AND created_at <= received_at
QUALIFY row_number() OVER (PARTITION BY request_id, item, forecast_date ORDER BY created_at DESC, id DESC) = 1
"""
