"""DuckDB SQL equivalents of the saved model jobs."""

from tillcast.plans.shared_sql import (
    CURRENT_MODELS_CTE,
    LONG_SERIES_CTE,
    SALES_DAYS_CTE,
    SCORED_CTE,
)

SAVED_MODEL_LOAD = f"""
WITH {CURRENT_MODELS_CTE}
SELECT model_id, run_id, store, item,
    CASE WHEN store IS NULL OR item IS NULL THEN 'no_key'
        WHEN y_scale IS NULL OR k IS NULL OR m IS NULL OR sigma IS NULL
            OR changepoints_t IS NULL OR delta IS NULL OR beta IS NULL THEN 'failed_fit'
        WHEN first_date IS NULL OR last_date IS NULL OR last_date <= first_date THEN 'bad_range'
        WHEN len(beta) <> 34 OR len(delta) <> len(changepoints_t) THEN 'bad_shape'
        WHEN model_id IN (SELECT model_id FROM usable_models) THEN 'usable' ELSE 'not_finite' END AS status
FROM saved_models
WHERE run_id = (
    SELECT run_id FROM training_runs WHERE status = 'FINISHED' ORDER BY started_at DESC, run_id DESC LIMIT 1)
"""


def _parse_setting_sql(name: str, pattern: str, data_type: str) -> str:
    value_sql = f"[p.setting FOR p IN params IF regexp_full_match(p.name, '[ -~]*') AND lower(p.name) = '{name}'][-1]"
    return f"CASE WHEN regexp_full_match(lower({value_sql}), '{pattern}') THEN try_cast({value_sql} AS {data_type}) END AS {name}"


TRAINING_RUN_SUMMARY = f"""
SELECT run_id, status, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
    {_parse_setting_sql("daily_seasonality", "true|false", "BOOLEAN")},
    {_parse_setting_sql("weekly_seasonality", "true|false", "BOOLEAN")},
    {_parse_setting_sql("yearly_seasonality", "true|false", "BOOLEAN")},
    {_parse_setting_sql("interval_width", "[0-9]+([.][0-9]+)?", "DOUBLE")},
    {_parse_setting_sql("changepoint_prior_scale", "[0-9]+([.][0-9]+)?", "DOUBLE")},
    {_parse_setting_sql("seasonality_prior_scale", "[0-9]+([.][0-9]+)?", "DOUBLE")},
    (SELECT count(*) FROM saved_models s WHERE s.run_id = r.run_id) AS models,
    (SELECT count(DISTINCT (store, item)) FROM saved_models s
        WHERE s.run_id = r.run_id AND store IS NOT NULL AND item IS NOT NULL) AS series,
    (SELECT count(*) FROM saved_models s WHERE s.run_id = r.run_id AND beta IS NULL) AS failed_fits
FROM training_runs r
"""

SERIES_FORECAST_STATUS = f"""
WITH {CURRENT_MODELS_CTE}, series AS (
    SELECT store, item, count(*) FILTER (date IS NOT NULL AND sales IS NOT NULL) AS history_rows
    FROM raw_sales_data WHERE store IS NOT NULL AND item IS NOT NULL GROUP BY store, item
)
SELECT store, item, history_rows,
    CASE WHEN history_rows < 90 THEN 'short' WHEN c.model_id IS NOT NULL THEN 'ready'
        WHEN EXISTS (FROM saved_models a WHERE a.store = s.store AND a.item = s.item) THEN 'bad_model'
        ELSE 'no_model' END AS status,
    CASE WHEN history_rows >= 90 THEN c.model_id END AS model_id
FROM series s LEFT JOIN current_models c USING (store, item)
"""

SERIES_DUE_FOR_RETRAINING = f"""
WITH {CURRENT_MODELS_CTE}, {LONG_SERIES_CTE}, counted AS (
    SELECT store, item, model_id, count(DISTINCT date) FILTER (model_id IS NULL OR date > last_date) AS new_days,
        count(DISTINCT date) FILTER (date BETWEEN first_date AND last_date AND processing_timestamp > created_at)
            AS revised_days
    FROM raw_sales_data JOIN long_series USING (store, item) LEFT JOIN current_models USING (store, item)
    WHERE sales IS NOT NULL GROUP BY store, item, model_id
)
SELECT *, CASE WHEN model_id IS NULL THEN 'no_model' WHEN revised_days > 0 THEN 'revised' ELSE 'new_data' END AS reason
FROM counted WHERE new_days > 0 OR revised_days > 0
"""

SAVED_MODEL_DRIFT = f"""
WITH {CURRENT_MODELS_CTE}, {SALES_DAYS_CTE}, model_days AS (
    SELECT *, date AS ds FROM current_models JOIN sales_days USING (store, item) WHERE date > last_date
), {SCORED_CTE}
SELECT store, item, model_id, count(*) AS days, sqrt(avg((sales - greatest(0, curve)) ** 2)) AS rmse,
    rmse > 1.959964 * abs(sigma * y_scale) AS drifted
FROM scored GROUP BY store, item, model_id, sigma, y_scale
"""

FORECAST_COMPONENTS = f"""
WITH {CURRENT_MODELS_CTE}, model_days AS (
    SELECT *, unnest(generate_series(first_date, last_date + 15, INTERVAL 1 DAY))::DATE AS ds FROM current_models
), {SCORED_CTE}
SELECT store, item, ds, trend, trend - 1.959964 * abs(y_scale) * sqrt(v) AS trend_lower,
    trend + 1.959964 * abs(y_scale) * sqrt(v) AS trend_upper, yearly, weekly, daily,
    yearly + weekly + daily AS additive_terms, 0::DOUBLE AS multiplicative_terms,
    curve AS yhat, curve - margin AS yhat_lower, curve + margin AS yhat_upper
FROM scored
"""
