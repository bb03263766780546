"""Deduplication, quality checks and planning aggregates for the append-only forecast table.

Runs overlap, so each date has multiple forecasts. The latest ``created_at`` takes precedence, with ties broken by the
highest ``id``. A *run* is one clock hour of ``created_at``.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import (
    hour_start,
    to_calendar_date,
    horizon_dates,
    timestamp,
)
from tillcast.functions.values import all_finite, all_not_null, clip_at_zero
from tillcast.operators.sales import filter_complete_rows
from tillcast.operators.skew import HotKeys, keep_max_per_key, salted_join
from tillcast.schemas import FORECAST_KEY, FORECAST_VALUE_COLUMNS, SERIES_KEY
from tillcast.settings import HORIZON_DAYS, MIN_HISTORY

RECENCY_ORDER = ["created_at", "id"]

# A forecast is trending when its daily slope exceeds this fraction of its mean by more than floating-point error.
TREND_RELATIVE_THRESHOLD = 0.01
TREND_EPSILON = 1e-9


def run_hour() -> Column:
    """Return ``created_at`` truncated to the hour, which identifies the row's run."""
    return hour_start("created_at").alias("run_hour")


def run_id_from_timestamp(timestamp_column: str) -> Column:
    """Format a timestamp as the stored id of its run, such as ``2025-06-30T22``."""
    return F.regexp_replace(
        F.substring_index(F.col(timestamp_column).cast("string"), ":", 1), " ", "T"
    )


def is_complete() -> Column:
    """Check whether a row has a non-null forecast key and all three forecast values are finite."""
    return all_not_null(*FORECAST_KEY) & all_finite(*FORECAST_VALUE_COLUMNS)


def within_horizon(as_of: date, horizon: int = HORIZON_DAYS) -> Column:
    """Check whether the forecast date falls within the ``horizon`` days after ``as_of``."""
    return F.col("forecast_date").between(
        as_of + timedelta(days=1), as_of + timedelta(days=horizon)
    )


def floored(forecasts: DataFrame) -> DataFrame:
    """Clip the forecast and each of its bounds at 0 independently."""
    return forecasts.withColumns(
        {name: clip_at_zero(name) for name in FORECAST_VALUE_COLUMNS}
    )


def latest(
    forecasts: DataFrame, value_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest row per series and forecast date, unchanged. Pass ``value_columns`` to prune other columns."""
    projected = (
        forecasts
        if value_columns is None
        else forecasts.select(*FORECAST_KEY, *RECENCY_ORDER, *value_columns)
    )
    return keep_max_per_key(
        projected.filter(all_not_null(*FORECAST_KEY)),
        ["forecast_date", *SERIES_KEY],
        RECENCY_ORDER,
    )


def select_publishable(forecasts: DataFrame, as_of: date) -> DataFrame:
    """Return the latest forecasts for dates after ``as_of``, clipped at 0.

    Incomplete rows are dropped, with no fallback to an older forecast.
    """
    return floored(
        latest(forecasts.filter(F.col("forecast_date") > as_of)).filter(is_complete())
    )


def compact_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep the latest row per series, forecast date and creation date. Rows with a null in any of these are all kept."""
    keyed = forecasts.withColumns(
        {
            "created_on": to_calendar_date("created_at"),
            "kept_apart": F.when(
                ~all_not_null(*FORECAST_KEY, "created_at"), F.col("id")
            ),
        }
    )
    return keep_max_per_key(
        keyed, [*FORECAST_KEY, "created_on", "kept_apart"], RECENCY_ORDER
    ).select(forecasts.columns)


def daily_checksums(forecasts: DataFrame) -> DataFrame:
    """Compute a row count and id checksum per creation date, to detect dates that gained rows."""
    by_day = forecasts.groupBy(to_calendar_date("created_at").alias("created_on"))
    return by_day.agg(
        F.count("*").alias("row_count"), F.bit_xor(F.xxhash64("id")).alias("checksum")
    )


def created_on_any(dates: Sequence[date | None]) -> Column:
    """Check whether a row was created on one of ``dates``. None matches rows with a null ``created_at``."""
    non_null_dates = [day for day in dates if day is not None]
    # Data skipping only prunes older files when the predicate compares the raw column.
    matches_date = (
        F.col("created_at") >= timestamp(min(non_null_dates, default=date.max))
    ) & to_calendar_date("created_at").isin(non_null_dates)
    return matches_date | F.isnull("created_at") if None in dates else matches_date


def rejection_reason() -> Column:
    """Return the reason a prediction cannot be stored, or null if it is valid."""
    return (
        F.when(F.col("created_at").isNull(), "no creation time")
        .when(~all_not_null(*FORECAST_KEY), "no store, item or date")
        .when(~all_finite(*FORECAST_VALUE_COLUMNS), "a value is missing or not finite")
    )


def forecast_counts(forecasts: DataFrame, *keys: str | Column) -> DataFrame:
    """Count ``forecast_rows`` and distinct ``series``, overall or grouped by ``keys``."""
    return forecasts.groupBy(*keys).agg(
        F.count("*").alias("forecast_rows"),
        F.count_distinct(*SERIES_KEY).alias("series"),
    )


def storage_summary(stored: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count stored and rejected rows per run, with the series count and forecast totals of the stored rows."""
    combined = stored.unionByName(
        rejected.filter(all_not_null("created_at")).select("created_at"),
        allowMissingColumns=True,
    )
    return combined.groupBy(run_hour()).agg(
        F.count("yhat").alias("stored_rows"),
        F.count_if(F.col("yhat").isNull()).alias("rejected_rows"),
        F.count_distinct(*SERIES_KEY).alias("series"),
        F.coalesce(F.sum("yhat"), F.lit(0.0)).alias("total_yhat"),
        F.coalesce(F.sum("yhat_lower"), F.lit(0.0)).alias("total_lower"),
    )


def audit_runs(forecasts: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Count each run's incomplete, negative, out-of-bounds and duplicate rows, and its series with a partial horizon."""
    complete = is_complete()
    within_bounds = F.col("yhat").between(F.col("yhat_lower"), F.col("yhat_upper"))
    count_exprs = {
        "row_count": F.count("*"),
        "incomplete_rows": F.count_if(~complete),
        "negative_rows": F.count_if(complete & (F.least(*FORECAST_VALUE_COLUMNS) < 0)),
        "crossed_rows": F.count_if(complete & ~within_bounds),
    }
    per_series = forecasts.groupBy(run_hour(), *SERIES_KEY).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.count_distinct(F.when(complete, F.col("forecast_date"))).alias("dates"),
    )
    return per_series.groupBy("run_hour").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.sum(F.col("row_count") - F.col("incomplete_rows") - F.col("dates")).alias(
            "repeated_rows"
        ),
        F.count_if(F.col("dates") > 0).alias("series"),
        F.count_if(F.col("dates").between(1, horizon - 1)).alias("short_series"),
    )


def summarize_revisions(forecasts: DataFrame) -> DataFrame:
    """Summarize forecast changes across runs for each series and date covered by at least two runs."""
    valid = forecasts.filter(
        all_not_null(*FORECAST_KEY, "created_at") & all_finite("yhat")
    )
    with_run_hour = valid.select(*FORECAST_KEY, run_hour(), *RECENCY_ORDER, "yhat")
    latest_per_run = keep_max_per_key(
        with_run_hour, [*FORECAST_KEY, "run_hour"], RECENCY_ORDER
    )
    previous_yhat = F.lag("yhat").over(
        Window.partitionBy(*FORECAST_KEY).orderBy("run_hour")
    )
    return (
        latest_per_run.withColumn("step", F.abs(F.col("yhat") - previous_yhat))
        .groupBy(*FORECAST_KEY)
        .agg(
            F.count("*").alias("runs"),
            F.min_by("yhat", "run_hour").alias("first_yhat"),
            F.max_by("yhat", "run_hour").alias("last_yhat"),
            F.max("step").alias("largest_step"),
            F.sum("step").alias("total_movement"),
        )
        .filter(F.col("runs") > 1)
    )


def demand_totals(
    forecasts: DataFrame, as_of: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Sum the latest forecasts for each date in the horizon at item, store and chain level in a single aggregation."""
    upcoming = latest(
        forecasts.filter(within_horizon(as_of, horizon)), ["yhat"]
    ).filter(all_finite("yhat"))
    grouping_sets = [
        ["forecast_date", "item"],
        ["forecast_date", "store"],
        ["forecast_date"],
    ]
    level = (
        F.when(all_not_null("item"), "item")
        .when(all_not_null("store"), "store")
        .otherwise("chain")
    )
    return (
        upcoming.groupingSets(grouping_sets, *FORECAST_KEY)
        .agg(
            F.count("*").alias("series"),
            F.sum(clip_at_zero("yhat")).alias("predicted_demand"),
        )
        .select(
            level.alias("level"),
            F.coalesce(F.coalesce("item", "store").cast("string"), F.lit("all")).alias(
                "member"
            ),
            "forecast_date",
            "series",
            "predicted_demand",
        )
    )


def demand_summary(
    forecasts: DataFrame,
    item_names: DataFrame,
    as_of: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Summarize each series over the horizon with a total quantity, a trend label and a ``confidence_score``.

    The score is the summed lower bound divided by the summed upper bound. It measures interval tightness and is not a
    probability.
    """
    in_horizon = forecasts.filter(within_horizon(as_of, horizon))
    upcoming = latest(in_horizon, FORECAST_VALUE_COLUMNS).filter(is_complete())
    slope = F.regr_slope("yhat", F.datediff("forecast_date", F.lit(as_of)))
    threshold = TREND_RELATIVE_THRESHOLD * F.abs(F.avg("yhat")) + TREND_EPSILON
    trend = (
        F.when(slope > threshold, "increasing")
        .when(-slope > threshold, "decreasing")
        .otherwise("stable")
    )
    summary = upcoming.groupBy(*SERIES_KEY).agg(
        F.round(F.round(F.sum("yhat"), 6))
        .try_cast("bigint")
        .alias("forecasted_quantity"),
        F.try_divide(F.sum("yhat_lower"), F.sum("yhat_upper")).alias(
            "confidence_score"
        ),
        trend.alias("trend"),
    )
    with_item_names = salted_join(
        summary,
        item_names,
        ["item"],
        ["store"],
        "left",
        HotKeys.of(in_horizon, ["item"]),
    )
    return with_item_names.select(
        *SERIES_KEY, "item_name", "forecasted_quantity", "confidence_score", "trend"
    )


def revenue_outlook(
    forecasts: DataFrame, prices: DataFrame, as_of: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Compute predicted demand, ``revenue`` at ``prices``, and unpriced demand per store and date in the horizon."""
    in_horizon = forecasts.filter(within_horizon(as_of, horizon))
    upcoming = latest(in_horizon, ["yhat"]).filter(all_finite("yhat"))
    units = clip_at_zero("yhat")
    return (
        salted_join(
            upcoming,
            prices,
            ["item"],
            ["store"],
            "left",
            HotKeys.of(in_horizon, ["item"]),
        )
        .groupBy("store", "forecast_date")
        .agg(
            F.sum(units).alias("predicted_demand"),
            F.sum(units * F.coalesce("unit_price", F.lit(0.0))).alias("revenue"),
            F.sum(F.when(F.col("unit_price").isNull(), units).otherwise(0.0)).alias(
                "unpriced_demand"
            ),
        )
    )


def find_coverage_gaps(
    sales: DataFrame,
    forecasts: DataFrame,
    as_of: date,
    horizon: int = HORIZON_DAYS,
    min_rows: int = MIN_HISTORY,
) -> DataFrame:
    """Find series with a sales record on ``as_of`` and enough history that lack a forecast for a date in the horizon."""
    expected_series = (
        filter_complete_rows(sales)
        .groupBy(*SERIES_KEY)
        .agg(
            ((F.count("*") >= min_rows) & F.bool_or(F.col("date") == as_of)).alias(
                "expected"
            )
        )
        .filter("expected")
    )
    covered_date = F.when(
        within_horizon(as_of, horizon) & all_finite("yhat"), F.col("forecast_date")
    )
    coverage = forecasts.groupBy(*SERIES_KEY).agg(
        F.collect_set(covered_date).alias("covered"),
        F.max("created_at").alias("last_created_at"),
    )
    missing_dates = F.array_except(
        horizon_dates(F.lit(as_of), horizon), F.coalesce("covered", F.array())
    )
    return (
        expected_series.join(coverage, SERIES_KEY, "left")
        .withColumns(
            {
                "missing_days": F.size(missing_dates),
                "first_missing": F.array_min(missing_dates),
            }
        )
        .filter(F.col("missing_days") > 0)
        .select(*SERIES_KEY, "missing_days", "first_missing", "last_created_at")
    )
