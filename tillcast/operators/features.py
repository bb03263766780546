"""Demand features computed from daily sales and orders. To avoid leakage, they use only data from earlier days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.functions import dates
from tillcast.functions.values import to_whole_units
from tillcast.operators.orders import daily_revenue, daily_sales, distinct_orders
from tillcast.operators.sales import (
    PRECEDENCE,
    by_date,
    preaggregate_hot_series,
    series_window,
    select_latest_reports,
)
from tillcast.operators.skew import HotKeys, salted_join
from tillcast.schemas import COMPUTED_FEATURES, SALES_KEY, SERIES_KEY, WINDOW_FEATURES
from tillcast.sources.locations import materialize

WINDOW_DAYS = 7


def with_rolling_statistics(df: DataFrame, window_exprs: Sequence[str]) -> DataFrame:
    """Add the rolling mean and sample standard deviation of a week's sales, given one nullable SQL expression per day.

    Each step is a separate projection, because a single expression would generate code too large to compile.
    """
    day_cols = {f"day_{index}": F.expr(expr) for index, expr in enumerate(window_exprs)}

    def sum_sql(template: str) -> str:
        return f"({' + '.join(template.format(day=day) for day in day_cols)})"

    return (
        df.withColumns(day_cols)
        .withColumn("known_days", F.expr(sum_sql("double({day} IS NOT NULL)")))
        .withColumn(
            "demand_rolling_mean_7",
            F.expr(f"try_divide({sum_sql('coalesce({day}, 0D)')}, known_days)"),
        )
        .withColumns(
            {
                day: F.expr(f"coalesce({day} - demand_rolling_mean_7, 0D)")
                for day in day_cols
            }
        )
        .selectExpr(
            *df.columns,
            "demand_rolling_mean_7",
            f"if(known_days > 1, sqrt({sum_sql('{day} * {day}')} / (known_days - 1)), NULL) AS demand_rolling_std_7",
        )
    )


def with_window_features(sales: DataFrame) -> DataFrame:
    """Add sales lagged by 1 and 7 calendar days, and the mean and sample standard deviation of the previous seven days.

    Missing days are excluded rather than treated as zero. A series has one row per date, so the previous week lies
    within the seven preceding rows. Using ``lag`` is faster than a range frame, which Spark re-aggregates for each row.
    """
    offsets = range(1, WINDOW_DAYS + 1)
    date_window = by_date()
    lagged = sales.select(
        "*",
        *(
            F.lag(name, offset).over(date_window).alias(f"{name}_{offset}")
            for name in ("date", "sales")
            for offset in offsets
        ),
    )

    def lagged_sales(lag_days: int) -> Column:
        cases = (
            f"WHEN datediff(date, date_{offset}) = {lag_days} THEN sales_{offset}"
            for offset in offsets[:lag_days]
        )
        return F.expr(f"double(CASE {' '.join(cases)} END)")

    lags = {"demand_lag_1": lagged_sales(1), "demand_lag_7": lagged_sales(WINDOW_DAYS)}
    window_exprs = [
        f"if(datediff(date, date_{offset}) <= {WINDOW_DAYS}, double(sales_{offset}), NULL)"
        for offset in offsets
    ]
    return (
        with_rolling_statistics(lagged, window_exprs)
        .withColumns(lags)
        .select(*sales.columns, *WINDOW_FEATURES)
    )


def filter_last_week(sales: DataFrame) -> DataFrame:
    """Return deduplicated sales for the last seven calendar days of each series, as needed for next-day features."""
    recency = F.dense_rank().over(
        Window.partitionBy(*SERIES_KEY).orderBy(F.desc("date"))
    )
    # The rank filter lets each task drop all but seven dates of a series before the shuffle.
    recent_reports = (
        preaggregate_hot_series(sales)
        .withColumn("recency", recency)
        .filter(F.col("recency") <= WINDOW_DAYS)
    )
    return (
        select_latest_reports(recent_reports)
        .withColumn("last_day", F.max("date").over(series_window()))
        .filter(F.datediff("last_day", "date") < WINDOW_DAYS)
        .select(*SALES_KEY, *PRECEDENCE)
    )


def next_day_features(recent_sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``filter_last_week`` output into window features for ``feature_date``, the day after each series ends."""
    spans_full_week = F.datediff(F.max("date"), F.min("date")) == WINDOW_DAYS - 1
    return recent_sales.groupBy(*SERIES_KEY).agg(
        F.date_add(F.max("date"), 1).alias("feature_date"),
        F.max_by("sales", "date").cast("double").alias("demand_lag_1"),
        F.when(spans_full_week, F.min_by("sales", "date"))
        .cast("double")
        .alias("demand_lag_7"),
        F.avg("sales").alias("demand_rolling_mean_7"),
        F.stddev_samp("sales").alias("demand_rolling_std_7"),
        *extra_aggs,
    )


def feature_dependency_dates(sales: DataFrame) -> DataFrame:
    """Return the dates whose features depend on ``sales``, plus the dates needed to recompute those features."""
    date_range = F.sequence(
        F.date_sub("date", WINDOW_DAYS), F.date_add("date", WINDOW_DAYS)
    )
    return sales.select("date").distinct().select(F.explode(date_range).alias("date"))


def compute_feature_upserts(stored_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Return the feature rows to upsert, with their ``action``, when ``new_sales`` supersede stored daily sales.

    A row is affected if sales are new or changed on its own date or on any of the previous seven days.
    ``stored_sales`` must cover the ``feature_dependency_dates`` of ``new_sales``.
    """
    merged_sales = (
        stored_sales.select(*SALES_KEY, F.col("sales").alias("stored_sales"))
        .unionByName(new_sales.select(*SALES_KEY, "sales"), allowMissingColumns=True)
        .repartition(*SERIES_KEY)
        .groupBy(*SALES_KEY)
        .agg(
            F.max("stored_sales").alias("before"),
            F.coalesce(F.max("sales"), F.max("stored_sales")).alias("sales"),
        )
    )
    change_date = F.when(~F.col("sales").eqNullSafe(F.col("before")), F.col("date"))
    action = F.when(F.col("before").isNull(), "inserted").otherwise("updated")
    return (
        with_window_features(
            merged_sales.withColumn("last_change", F.max(change_date).over(by_date()))
        )
        .filter(F.datediff("date", "last_change") <= WINDOW_DAYS)
        .select(*SALES_KEY, action.alias("action"), "sales", *WINDOW_FEATURES)
    )


def with_calendar_features(sales: DataFrame, growth_origin: date) -> DataFrame:
    """Add calendar features and ``base_units``, the daily sales net of weekend, holiday, annual and growth effects."""
    features = sales.withColumns(
        {
            "day_of_year": F.dayofyear("date"),
            "month": F.month("date"),
            "day_of_week": F.weekday("date"),
            "is_weekend": dates.is_weekend("date"),
            "holiday_boost": dates.holiday_boost("date"),
            "annual_wave": dates.annual_wave("date"),
            "linear_growth": dates.linear_growth("date", growth_origin),
        }
    )
    adjusted_sales = (
        F.col("sales")
        - dates.WEEKEND_BOOST * F.col("is_weekend")
        - F.col("holiday_boost")
    )
    return features.withColumn(
        "base_units",
        to_whole_units(adjusted_sales - F.col("annual_wave") - F.col("linear_growth")),
    )


def order_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the eight demand features for every restaurant, item and day with orders, in the feature table's schema.

    The two running averages are computed over daily totals, so a hot item or restaurant has one window row per day.
    """

    def prior_days_window(key: str) -> WindowSpec:
        return (
            Window.partitionBy(key)
            .orderBy("date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    demand = materialize(daily_sales(orders, items), "daily_demand")
    cumulative_units, cumulative_lines = (
        F.sum(F.sum(name)).over(prior_days_window("item"))
        for name in ("sales", "line_count")
    )
    item_averages = demand.groupBy("item", "date").agg(
        (cumulative_units / cumulative_lines).alias("item_avg_quantity")
    )
    store_averages = daily_revenue(distinct_orders(orders)).select(
        F.col("restaurant_id").alias("store"),
        "date",
        F.avg("revenue")
        .over(prior_days_window("restaurant_id"))
        .alias("restaurant_avg_revenue"),
    )
    hot_keys = HotKeys.of(demand, ["item", "date"])
    return (
        salted_join(
            with_window_features(demand),
            item_averages,
            ["item", "date"],
            ["store"],
            hot=hot_keys,
        )
        .join(store_averages, ["store", "date"])
        .withColumns(
            {
                "restaurant_id": F.col("store").cast("string"),
                "item_id": F.col("item").cast("string"),
                "event_timestamp": dates.day_start("date"),
                "day_of_week": F.weekday("date"),
                "is_weekend": dates.is_weekend("date"),
            }
        )
        .to(COMPUTED_FEATURES)
    )
