"""DuckDB SQL equivalents of the prediction jobs that do not fit a model."""

from tillcast.plans.shared_sql import (
    CURRENT_MODELS_CTE,
    CLIPPED_FORECAST_COLUMNS,
    LONG_SERIES_CTE,
    SALES_DAYS_CTE,
    SCORED_CTE,
)

BATCH_PREDICTION_RUN = f"""
WITH {CURRENT_MODELS_CTE}, {LONG_SERIES_CTE}, model_days AS (
    SELECT *, last_sold + unnest(range(1, 16))::INT AS ds FROM current_models JOIN long_series USING (store, item)
), {SCORED_CTE}
SELECT store, item, ds AS forecast_date, {CLIPPED_FORECAST_COLUMNS}, model_version FROM scored
"""

SHARED_MODEL_PREDICTION_RUN = f"""
WITH {CURRENT_MODELS_CTE}, {LONG_SERIES_CTE}, model_days AS (
    SELECT *, unnest(generate_series(first_date, last_date + 15, INTERVAL 1 DAY))::DATE AS ds
    FROM (FROM current_models ORDER BY store, item LIMIT 1)
), {SCORED_CTE}
SELECT s.store, s.item, ds AS forecast_date, {CLIPPED_FORECAST_COLUMNS}, model_version
FROM long_series s JOIN scored ON ds > last_sold
"""

SHORT_SERIES_FORECAST = f"""
WITH {SALES_DAYS_CTE}, pooled AS (
    FROM sales_days QUALIFY count(*) OVER (PARTITION BY store, item) >= 90
), short_days AS (
    SELECT store, item, max(date) + unnest(range(1, 16))::INT AS forecast_date, count(*) AS n_obs, avg(sales) AS level
    FROM sales_days GROUP BY store, item HAVING count(*) < 90
), means AS (
    SELECT *, (SELECT avg(sales) FROM pooled p WHERE p.item = s.item) AS overall,
        (SELECT avg(sales) FROM pooled p WHERE p.item = s.item AND isodow(date) = isodow(forecast_date)) AS on_weekday
    FROM short_days s
)
SELECT store, item, forecast_date, n_obs,
    coalesce(CASE WHEN overall > 0 THEN on_weekday / overall END, 1) AS weekday_index,
    greatest(0, level * weekday_index) AS yhat
FROM means
"""
