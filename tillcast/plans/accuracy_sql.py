"""DuckDB SQL reference implementations of the accuracy jobs."""

from tillcast.plans.shared_sql import SALES_DAYS_CTE, LATEST_ADVANCE_FORECASTS_CTE

FORECAST_ACCURACY_BY_SERIES = f"""
WITH {SALES_DAYS_CTE}, {LATEST_ADVANCE_FORECASTS_CTE}
SELECT store, item, count(*) AS days, avg(abs(yhat - sales)) AS mae, avg((yhat - sales) ** 2) AS mse,
    avg(yhat - sales) AS bias, sum(abs(yhat - sales)) / nullif(sum(abs(sales)), 0) AS wape
FROM standing JOIN sales_days USING (store, item, date) GROUP BY store, item
"""

FORECAST_ACCURACY_BY_LEAD = f"""
WITH {SALES_DAYS_CTE}, per_lead AS (
    SELECT *, forecast_date AS date, (forecast_date - created_at::DATE)::INT AS lead_days
    FROM forecasts WHERE isfinite(yhat) AND isfinite(yhat_lower) AND isfinite(yhat_upper) AND lead_days >= 1
    QUALIFY row_number() OVER (PARTITION BY store, item, forecast_date, lead_days ORDER BY created_at DESC, id DESC) = 1
)
SELECT coalesce(model_version, 'unknown') AS model_version, lead_days, count(*) AS pairs,
    avg(abs(yhat - sales)) AS mae, avg((yhat - sales) ** 2) AS mse,
    count(*) FILTER (sales BETWEEN yhat_lower AND yhat_upper) / count(*) AS coverage
FROM per_lead JOIN sales_days USING (store, item, date) GROUP BY 1, 2
"""

FORECAST_SKILL_BY_STORE = f"""
WITH {SALES_DAYS_CTE}, {LATEST_ADVANCE_FORECASTS_CTE}
SELECT f.store, count(*) AS days, avg(abs(yhat - d.sales)) AS forecast_mae, avg(abs(b.sales - d.sales)) AS baseline_mae,
    forecast_mae / nullif(baseline_mae, 0) AS error_ratio
FROM standing f
JOIN sales_days d ON d.store = f.store AND d.item = f.item AND d.date = f.date
JOIN sales_days b ON b.store = f.store AND b.item = f.item
    AND b.date = f.date - 7 * ceil((f.date - created_at::DATE) / 7)::INT
GROUP BY f.store
"""

SALES_OUTSIDE_BOUNDS = f"""
WITH {SALES_DAYS_CTE}, {LATEST_ADVANCE_FORECASTS_CTE}
SELECT store, item, date, sales, id AS forecast_id, yhat, if(sales > yhat_upper, 'above', 'below') AS direction,
    if(sales > yhat_upper, sales - yhat_upper, yhat_lower - sales) AS excess
FROM standing JOIN sales_days USING (store, item, date)
WHERE isfinite(yhat_lower) AND isfinite(yhat_upper) AND yhat_lower <= yhat_upper
    AND sales NOT BETWEEN yhat_lower AND yhat_upper
"""
