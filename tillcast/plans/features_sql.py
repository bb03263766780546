"""DuckDB SQL equivalents of the feature jobs."""

from tillcast.plans.shared_sql import (
    SALES_DAYS_CTE,
    SOLD_LINES_CTE,
    window_features_sql,
)

DEMAND_WINDOW_FEATURES = f"""
WITH {SALES_DAYS_CTE} {window_features_sql("(SELECT store, item, date, sales FROM sales_days)", "sales_days")}
"""

CALENDAR_FEATURES = f"""
WITH {SALES_DAYS_CTE}, terms AS (
    SELECT store, item, date, sales, dayofyear(date)::INT AS day_of_year, month(date)::INT AS month,
        (isodow(date) - 1)::INT AS day_of_week, (isodow(date) > 5)::INT AS is_weekend,
        CASE WHEN strftime(date, '%m-%d') IN ('01-01', '07-04', '11-24', '12-25') THEN 50
            WHEN strftime(date, '%m-%d') >= '12-16' THEN 25 ELSE 0 END AS holiday_boost,
        30 * sin(2 * pi() * dayofyear(date) / 365.25) AS annual_wave,
        0.02::DOUBLE * (date - DATE '2023-07-01') AS linear_growth
    FROM sales_days
)
SELECT * EXCLUDE (sales),
    greatest(0, trunc(sales - 15 * is_weekend - holiday_boost - annual_wave - linear_growth))::BIGINT AS base_units
FROM terms
"""

FEATURE_TABLE_BUILD = f"""
WITH {SOLD_LINES_CTE}, demand AS (
    SELECT store, item, date, sum(quantity) AS sales FROM sold_lines GROUP BY ALL
), revenue AS (
    SELECT restaurant_id AS store, order_date::DATE AS date, sum(total_amount) AS taken
    FROM placed_orders WHERE isfinite(total_amount) GROUP BY ALL
), windowed AS ({window_features_sql("demand", "demand")})
SELECT store::VARCHAR AS restaurant_id, item::VARCHAR AS item_id, date::TIMESTAMP AS event_timestamp,
    demand_lag_1, demand_lag_7, demand_rolling_mean_7, demand_rolling_std_7,
    (SELECT avg(quantity) FROM sold_lines s WHERE s.item = w.item AND s.date < w.date) AS item_avg_quantity,
    (SELECT avg(taken) FROM revenue r WHERE r.store = w.store AND r.date < w.date) AS restaurant_avg_revenue,
    isodow(date) - 1 AS day_of_week, (isodow(date) > 5)::BIGINT AS is_weekend
FROM windowed w
"""

FEATURE_BACKFILL = f"""
WITH {SALES_DAYS_CTE}, old_days AS (
    FROM raw_sales_data
    WHERE sales IS NOT NULL AND (processing_timestamp IS NULL OR processing_timestamp < '2025-06-24 02:00:00')
    QUALIFY row_number() OVER (
        PARTITION BY store, item, date ORDER BY processing_timestamp DESC NULLS LAST, sales DESC) = 1
), compared AS (
    SELECT store, item, date, if(o.sales IS NULL, 'inserted', 'updated') AS action, n.sales,
        o.sales IS DISTINCT FROM n.sales AS changed
    FROM sales_days n LEFT JOIN old_days o USING (store, item, date)
), affected AS (
    SELECT * EXCLUDE (changed) FROM compared a WHERE EXISTS (
        FROM compared c
        WHERE c.changed AND c.store = a.store AND c.item = a.item AND a.date BETWEEN c.date AND c.date + 7)
)
{window_features_sql("affected", "sales_days")}
"""

ONLINE_FEATURE_SNAPSHOT = """
FROM demand_features
WHERE restaurant_id IS NOT NULL AND item_id IS NOT NULL
    AND event_timestamp BETWEEN TIMESTAMP '2024-07-01 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY restaurant_id, item_id ORDER BY event_timestamp DESC,
    demand_lag_1 DESC NULLS LAST, demand_lag_7 DESC NULLS LAST, demand_rolling_mean_7 DESC NULLS LAST,
    demand_rolling_std_7 DESC NULLS LAST, item_avg_quantity DESC NULLS LAST, restaurant_avg_revenue DESC NULLS LAST,
    day_of_week DESC NULLS LAST, is_weekend DESC NULLS LAST) = 1
"""

_LOOKED_UP = """looked_up AS (
    SELECT l.*, f.event_timestamp AS feature_timestamp, f.* EXCLUDE (restaurant_id, item_id, event_timestamp)
    FROM feature_lookups l LEFT JOIN demand_features f
        ON f.restaurant_id = l.restaurant_id AND f.item_id = l.item_id
        AND f.event_timestamp BETWEEN l.event_timestamp - INTERVAL 365 DAY AND l.event_timestamp
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY f.event_timestamp DESC,
        demand_lag_1 DESC NULLS LAST, demand_lag_7 DESC NULLS LAST, demand_rolling_mean_7 DESC NULLS LAST,
        demand_rolling_std_7 DESC NULLS LAST, item_avg_quantity DESC NULLS LAST,
        restaurant_avg_revenue DESC NULLS LAST) = 1
)"""

POINT_IN_TIME_FEATURES = f"""
WITH {_LOOKED_UP}
SELECT lookup_id, restaurant_id, item_id, event_timestamp, feature_timestamp, demand_lag_1, demand_lag_7 FROM looked_up
"""

PREDICTION_FEATURE_VECTORS = f"""
WITH {_LOOKED_UP}
SELECT lookup_id,
    (('0x' || left(md5(restaurant_id), 8))::BIGINT % 100)::INT AS restaurant_bucket,
    (('0x' || left(md5(item_id), 8))::BIGINT % 50)::INT AS item_bucket,
    [
        isodow(event_timestamp) - 1, month(event_timestamp), (isodow(event_timestamp) > 5)::INT,
        if(isfinite(demand_lag_1), demand_lag_1, 25), if(isfinite(demand_lag_7), demand_lag_7, 30),
        if(isfinite(demand_rolling_mean_7), demand_rolling_mean_7, 28),
        if(isfinite(demand_rolling_std_7), demand_rolling_std_7, 5),
        if(isfinite(item_avg_quantity), item_avg_quantity, 40),
        if(isfinite(restaurant_avg_revenue), restaurant_avg_revenue, 15000), 100
    ]::DOUBLE[] AS other_slots
FROM looked_up WHERE restaurant_id IS NOT NULL AND item_id IS NOT NULL AND event_timestamp IS NOT NULL
"""

SALES_WITH_STORED_FEATURES = f"""
WITH {SALES_DAYS_CTE}, newest AS (
    SELECT store, item, date, sales, event_timestamp, demand_lag_1, demand_lag_7,
        event_timestamp >= (date - 365)::TIMESTAMP AS live
    FROM sales_days LEFT JOIN demand_features
        ON restaurant_id = store::VARCHAR AND item_id = item::VARCHAR AND event_timestamp <= date::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY store, item, date
        ORDER BY event_timestamp DESC, demand_lag_1 DESC NULLS LAST, demand_lag_7 DESC NULLS LAST) = 1
)
SELECT store, item, date, sales, CASE WHEN live THEN 'found' WHEN NOT live THEN 'expired' ELSE 'missing' END AS status,
    CASE WHEN live THEN event_timestamp END AS feature_timestamp,
    CASE WHEN live THEN demand_lag_1 END AS demand_lag_1, CASE WHEN live THEN demand_lag_7 END AS demand_lag_7
FROM newest
"""

STORED_FEATURE_HEALTH = f"""
WITH featured AS ({SALES_WITH_STORED_FEATURES})
SELECT f.store, count(*) FILTER (f.status = 'found') AS found_days,
    count(*) FILTER (f.status = 'expired') AS expired_days, count(*) FILTER (f.status = 'missing') AS missing_days,
    avg(f.date - f.feature_timestamp::DATE) AS mean_age_days,
    avg(abs(f.demand_lag_1::DOUBLE - before.sales)) FILTER (isfinite(f.demand_lag_1)) AS lag_1_mae
FROM featured f LEFT JOIN featured before ON (before.store, before.item, before.date + 1) = (f.store, f.item, f.date)
GROUP BY f.store
"""

ORDERS_TO_FEATURE_LOOKUPS = f"""
WITH stored AS ({FEATURE_TABLE_BUILD}), online AS (
    FROM stored WHERE event_timestamp BETWEEN TIMESTAMP '2025-07-01' - INTERVAL 365 DAY AND TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY restaurant_id, item_id ORDER BY event_timestamp DESC) = 1
)
SELECT l.*, s.event_timestamp AS feature_timestamp, s.demand_lag_1, s.demand_lag_7,
    o.event_timestamp AS online_timestamp, o.demand_lag_1 AS online_lag_1, o.demand_lag_7 AS online_lag_7
FROM feature_lookups l
LEFT JOIN online o ON o.restaurant_id = l.restaurant_id AND o.item_id = l.item_id
LEFT JOIN stored s ON s.restaurant_id = l.restaurant_id AND s.item_id = l.item_id
    AND s.event_timestamp BETWEEN l.event_timestamp - INTERVAL 365 DAY AND l.event_timestamp
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY s.event_timestamp DESC) = 1
"""
