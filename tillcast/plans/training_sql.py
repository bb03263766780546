"""DuckDB SQL equivalents of the jobs that build the per-series model inputs."""

from tillcast.plans.shared_sql import SALES_DAYS_CTE

_SCALED_DAYS = """scaled_days AS (
    SELECT *, count(*) OVER series AS n, greatest(max(abs(sales)) OVER series, 1)::DOUBLE AS y_scale,
        (date - min(date) OVER series) / (max(date) OVER series - min(date) OVER series) AS t,
        (row_number() OVER (PARTITION BY store, item ORDER BY date) - 1)::INT AS row_index
    FROM sales_days WINDOW series AS (PARTITION BY store, item)
)"""

MODEL_DESIGN_ROWS = f"""
WITH {SALES_DAYS_CTE}, {_SCALED_DAYS}
SELECT store, item, date, t, y_scale, sales / y_scale AS y_scaled,
    flatten([
        [sin(2 * pi() * cycles * (date - DATE '1970-01-01')), cos(2 * pi() * cycles * (date - DATE '1970-01-01'))]
        FOR cycles IN [i / 365.25 FOR i IN range(1, 11)] || [i / 7 FOR i IN range(1, 4)] || [1, 2, 3, 4]
    ]) AS terms
FROM scaled_days WHERE n >= 90
"""

TREND_CHANGEPOINTS = f"""
WITH {SALES_DAYS_CTE}, {_SCALED_DAYS}, sized AS (
    SELECT store, item, 4 * count(*) // 5 - 1 AS last_row, least(25, last_row) AS changepoints
    FROM sales_days GROUP BY store, item
), placed AS (
    SELECT store, item, j::INT AS j, round(j * last_row / changepoints)::INT AS row_index
    FROM (SELECT *, unnest(range(1, changepoints + 1)) AS j FROM sized)
)
SELECT store, item, j, row_index, date, t FROM placed JOIN scaled_days USING (store, item, row_index)
"""
