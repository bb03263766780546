"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The queries read each input table from a view of the same name and assume each job's default parameters.
"""

SALES_DAYS_CTE = """sales_days AS (
    SELECT store, item, date, sales, processing_timestamp
    FROM raw_sales_data
    WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store, item, date ORDER BY processing_timestamp DESC NULLS LAST, sales DESC) = 1
)"""

LONG_SERIES_CTE = """long_series AS (
    SELECT store, item, max(date) AS last_sold
    FROM raw_sales_data
    WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL
    GROUP BY store, item HAVING count(*) >= 90
)"""

PARSED_FEED_CTE = r"""parsed_feed AS (
    SELECT line_id, delivered_at,
        CASE WHEN regexp_full_match(trim(date, ' '), '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
            AND trim(date, ' ') NOT LIKE '0000%' THEN try_cast(left(trim(date, ' '), 10) AS DATE) END AS date,
        CASE WHEN regexp_full_match(trim(store, ' '), '[0-9]{1,18}') THEN try_cast(store AS BIGINT) END AS store,
        CASE WHEN regexp_full_match(trim(item, ' '), '[0-9]{1,18}') THEN try_cast(item AS BIGINT) END AS item,
        CASE WHEN regexp_full_match(trim(sales, ' '), '-?[0-9]{1,18}(\.[0-9]+)?')
            THEN try_cast(split_part(sales, '.', 1) AS BIGINT) END AS sales
    FROM sales_feed
), valid_feed AS (
    FROM parsed_feed WHERE date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL
), feed_days AS (
    FROM valid_feed
    QUALIFY row_number() OVER (PARTITION BY store, item, date ORDER BY delivered_at DESC, sales DESC) = 1
)"""

SOLD_LINES_CTE = """placed_orders AS (
    SELECT DISTINCT * FROM raw_orders WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL
), sold_lines AS (
    SELECT order_date::DATE AS date, restaurant_id AS store, item_id AS item, quantity
    FROM placed_orders JOIN raw_order_items USING (order_id)
    WHERE item_id IS NOT NULL AND quantity IS NOT NULL
)"""

LATEST_FORECASTS_CTE = """latest AS (
    FROM forecasts
    WHERE store IS NOT NULL AND item IS NOT NULL AND forecast_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store, item, forecast_date ORDER BY created_at DESC NULLS LAST, id DESC) = 1
)"""

LATEST_ADVANCE_FORECASTS_CTE = """standing AS (
    SELECT * RENAME (forecast_date AS date)
    FROM forecasts
    WHERE isfinite(yhat) AND created_at < forecast_date::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY store, item, forecast_date ORDER BY created_at DESC, id DESC) = 1
)"""

VALID_REQUESTS_CTE = """read_requests AS (
    SELECT request_id, received_at, restaurant_id, item_ids,
        CASE WHEN forecast_days IS NULL THEN 7
            WHEN regexp_full_match(forecast_days, '[0-9]{1,4}') THEN try_cast(forecast_days AS INT) END AS length,
        CASE WHEN start_date IS NULL THEN received_at::DATE + 1
            WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND start_date NOT LIKE '0000%'
            THEN try_cast(start_date AS DATE) END AS first_day
    FROM forecast_requests
), valid_requests AS (
    FROM read_requests WHERE restaurant_id IS NOT NULL AND length > 0 AND first_day IS NOT NULL
)"""

REQUEST_FORECAST_JOIN_CONDITION = """restaurant_id = store::VARCHAR
    AND forecast_date >= first_day AND forecast_date < first_day + length
    AND (item_ids IS NULL OR list_contains(item_ids, item::VARCHAR))"""

CURRENT_MODELS_CTE = """usable_models AS (
    FROM saved_models
    WHERE store IS NOT NULL AND item IS NOT NULL AND last_date > first_date
        AND len(beta) = 34 AND len(delta) = len(changepoints_t)
        AND list_bool_and([
            coalesce(isfinite(x), false) FOR x IN [y_scale, k, m, sigma] || beta || delta || changepoints_t])
), current_models AS (
    FROM usable_models
    QUALIFY row_number() OVER (PARTITION BY store, item ORDER BY created_at DESC NULLS LAST, model_id DESC) = 1
)"""

# Scores the "model_days" relation, which must contain the model columns and a date column "ds".
SCORED_CTE = """timed AS (
    SELECT *, (ds - first_date) / (last_date - first_date) AS t, 2 * pi() * (ds - DATE '1970-01-01') AS angle
    FROM model_days
), parts AS (
    SELECT *,
        y_scale * (m + k * t + coalesce(list_sum([
            delta[j] * greatest(0, t - changepoints_t[j]) FOR j IN range(1, len(delta) + 1)]), 0)) AS trend,
        y_scale * list_sum([
            beta[2 * i - 1] * sin(i * angle / 365.25) + beta[2 * i] * cos(i * angle / 365.25)
            FOR i IN range(1, 11)]) AS yearly,
        y_scale * list_sum([
            beta[2 * i + 19] * sin(i * angle / 7) + beta[2 * i + 20] * cos(i * angle / 7)
            FOR i IN range(1, 4)]) AS weekly,
        y_scale * list_sum([
            beta[2 * i + 25] * sin(i * angle) + beta[2 * i + 26] * cos(i * angle) FOR i IN range(1, 5)]) AS daily,
        coalesce(2 * len(delta) * list_avg([abs(x) FOR x IN delta]) ** 2 * greatest(0, t - 1) ** 3 / 3, 0) AS v
    FROM timed
), scored AS (
    SELECT *, trend + yearly + weekly + daily AS curve, 1.959964 * abs(y_scale) * sqrt(sigma ** 2 + v) AS margin
    FROM parts
)"""

CLIPPED_FORECAST_COLUMNS = """greatest(0, curve) AS yhat,
    greatest(0, curve - margin) AS yhat_lower, greatest(0, curve + margin) AS yhat_upper"""


def window_features_sql(targets: str, daily_sales: str) -> str:
    """Build a query that adds lag and rolling features to ``targets`` from the prior seven days of ``daily_sales``."""
    return f"""
    SELECT t.*,
        max(d.sales) FILTER (d.date = t.date - 1)::DOUBLE AS demand_lag_1,
        max(d.sales) FILTER (d.date = t.date - 7)::DOUBLE AS demand_lag_7,
        avg(d.sales) AS demand_rolling_mean_7,
        stddev_samp(d.sales) AS demand_rolling_std_7
    FROM {targets} t LEFT JOIN (SELECT *, date + unnest([1, 2, 3, 4, 5, 6, 7]) AS feeds FROM {daily_sales}) d
        ON d.store = t.store AND d.item = t.item AND d.feeds = t.date
    GROUP BY ALL"""
