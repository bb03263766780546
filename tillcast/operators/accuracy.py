"""Accuracy of stored forecasts against actual sales. A day without a sales row is treated as unknown, not zero."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import to_calendar_date
from tillcast.functions.values import all_finite
from tillcast.operators.forecasts import RECENCY_ORDER, floored, latest, within_horizon
from tillcast.operators.quality import approx_quantiles
from tillcast.operators.sales import sales_days_since
from tillcast.operators.skew import keep_max_per_key, salted_join
from tillcast.schemas import FORECAST_KEY, FORECAST_VALUE_COLUMNS, SALES_KEY, SERIES_KEY
from tillcast.settings import DEFAULT_SETTINGS, HORIZON_DAYS
from tillcast.sources.locations import materialize

DEFAULT_COVERAGE = DEFAULT_SETTINGS.interval_width

# Each lead time's scale factor is shrunk toward the pooled factor, which is weighted as this many forecast/actual pairs.
POOLED_PAIRS = 40


def _lead_days(date_col: str = "forecast_date") -> Column:
    return F.datediff(date_col, to_calendar_date("created_at"))


def _forecast_error() -> Column:
    return F.col("yhat") - F.col("sales")


def _filter_advance_forecasts(forecasts: DataFrame) -> DataFrame:
    return forecasts.filter(all_finite("yhat") & (_lead_days() >= 1))


def _sales_since_first_forecast(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    return sales_days_since(
        sales, _filter_advance_forecasts(forecasts).agg(F.min("forecast_date"))
    )


def _select_with_lead_days(forecasts: DataFrame, *columns: str) -> DataFrame:
    return _filter_advance_forecasts(forecasts).select(
        *SERIES_KEY,
        F.col("forecast_date").alias("date"),
        _lead_days().alias("lead_days"),
        *columns,
    )


def filter_forecasts_for_sales(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Filter forecasts to the (store, date) pairs in ``sales``. The date range predicate enables file skipping."""
    min_date, max_date = (
        sales.agg(agg_fn("date")).scalar() for agg_fn in (F.min, F.max)
    )
    store_days = sales.select("store", F.col("date").alias("forecast_date")).distinct()
    in_range = forecasts.filter(F.col("forecast_date").between(min_date, max_date))
    return in_range.join(store_days, store_days.columns, "left_semi")


def latest_advance_forecasts(
    forecasts: DataFrame, value_cols: Sequence[str] = ("yhat",)
) -> DataFrame:
    """Return, for each series and ``date``, the latest finite forecast created before that date."""
    return latest(_filter_advance_forecasts(forecasts), value_cols).withColumnRenamed(
        "forecast_date", "date"
    )


def scored_days(
    forecasts: DataFrame, sales: DataFrame, value_cols: Sequence[str] = ("yhat",)
) -> DataFrame:
    """Inner join daily sales to ``latest_advance_forecasts``, adding forecast id, creation time and ``value_cols``."""
    return latest_advance_forecasts(forecasts, value_cols).join(
        _sales_since_first_forecast(forecasts, sales), SALES_KEY
    )


def error_metrics(error: Column) -> list[Column]:
    """Return the ``mae`` and ``mse`` aggregate expressions for an error column."""
    return [F.avg(F.abs(error)).alias("mae"), F.avg(error * error).alias("mse")]


def accuracy_by_series(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute forecast error metrics per series. ``wape`` is the absolute error as a fraction of units sold."""
    return (
        scored_days(forecasts, sales)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("days"),
            *error_metrics(_forecast_error()),
            F.avg(_forecast_error()).alias("bias"),
            F.try_divide(
                F.sum(F.abs(_forecast_error())),
                F.sum(F.abs(F.col("sales").cast("double"))),
            ).alias("wape"),
        )
    )


def accuracy_by_version_and_lead(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute error metrics and prediction interval ``coverage`` per model version and lead time."""
    lead_forecasts = _select_with_lead_days(
        forecasts.filter(all_finite(*FORECAST_VALUE_COLUMNS)),
        *RECENCY_ORDER,
        *FORECAST_VALUE_COLUMNS,
        "model_version",
    )
    is_covered = F.col("sales").between(F.col("yhat_lower"), F.col("yhat_upper"))
    return (
        keep_max_per_key(lead_forecasts, [*SALES_KEY, "lead_days"], RECENCY_ORDER)
        .join(_sales_since_first_forecast(forecasts, sales), SALES_KEY)
        .groupBy(
            F.coalesce("model_version", F.lit("unknown")).alias("model_version"),
            "lead_days",
        )
        .agg(
            F.count("*").alias("pairs"),
            *error_metrics(_forecast_error()),
            F.avg(is_covered.cast("int")).alias("coverage"),
        )
    )


def skill_by_store(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare each store's MAE with a seasonal naive baseline: the last same-weekday sales known at forecast time."""

    def baseline_date(date_col: str) -> Column:
        return F.date_sub(date_col, (7 * F.ceil(_lead_days(date_col) / 7)).cast("int"))

    actuals = sales_days_since(
        sales,
        _filter_advance_forecasts(forecasts).agg(F.min(baseline_date("forecast_date"))),
    )
    baselines = actuals.select(
        *SERIES_KEY,
        F.col("date").alias("baseline_date"),
        F.col("sales").alias("baseline"),
    )
    return (
        latest_advance_forecasts(forecasts)
        .join(actuals, SALES_KEY)
        .withColumn("baseline_date", baseline_date("date"))
        .join(baselines, [*SERIES_KEY, "baseline_date"])
        .groupBy("store")
        .agg(
            F.count("*").alias("days"),
            F.avg(F.abs(_forecast_error())).alias("forecast_mae"),
            F.avg(F.abs(F.col("baseline").cast("double") - F.col("sales"))).alias(
                "baseline_mae"
            ),
        )
        .withColumn("error_ratio", F.try_divide("forecast_mae", "baseline_mae"))
    )


def find_interval_breaches(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return daily sales outside their prediction interval, ignoring intervals with non-finite or inverted bounds."""
    is_valid_interval = all_finite("yhat_lower", "yhat_upper") & (
        F.col("yhat_lower") <= F.col("yhat_upper")
    )
    excess_above = F.col("sales") - F.col("yhat_upper")
    excess_below = F.col("yhat_lower") - F.col("sales")
    return (
        scored_days(forecasts, sales, FORECAST_VALUE_COLUMNS)
        .filter(is_valid_interval)
        .select(
            *SALES_KEY,
            "sales",
            F.col("id").alias("forecast_id"),
            "yhat",
            F.when(excess_above > 0, "above").otherwise("below").alias("direction"),
            F.greatest(excess_above, excess_below).alias("excess"),
        )
        .filter(F.col("excess") > 0)
    )


def relative_error_quantiles(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the approximate median and central 95% range of relative error per lead time, over all advance forecasts."""
    pairs = salted_join(
        _select_with_lead_days(forecasts, "id", "yhat"),
        _sales_since_first_forecast(forecasts, sales),
        SALES_KEY,
        ["id"],
    )
    relative_error = (F.col("sales") - F.col("yhat")) / F.greatest("yhat", F.lit(1.0))
    return pairs.groupBy("lead_days").agg(
        F.count("*").alias("pairs"),
        *approx_quantiles(
            relative_error,
            {"error_low": 0.025, "error_median": 0.5, "error_high": 0.975},
        ),
    )


def calibrate_intervals(
    forecasts: DataFrame,
    sales: DataFrame,
    as_of: date,
    horizon: int = HORIZON_DAYS,
    coverage: float = DEFAULT_COVERAGE,
) -> DataFrame:
    """Return the latest forecasts within the horizon, with prediction intervals calibrated on historical errors.

    For each lead time, ``stretch`` is the scale factor that past intervals needed to reach the target ``coverage`` of
    sales up to ``as_of``. Lead times with fewer forecast/actual ``pairs`` are shrunk more toward the factor pooled over
    all lead times. With no history, or for a zero-width interval, ``stretch`` is null and the stored interval is kept.
    """
    # Use the upper bound for the half width because the lower bound may have been clipped.
    half_width = F.col("yhat_upper") - F.col("yhat")
    is_valid_interval = all_finite(*FORECAST_VALUE_COLUMNS) & (half_width > 0)
    past_forecasts = forecasts.filter(
        is_valid_interval & (F.col("forecast_date") <= as_of)
    )
    scale_factors = materialize(
        keep_max_per_key(
            _select_with_lead_days(
                past_forecasts, *RECENCY_ORDER, "yhat", "yhat_upper"
            ),
            [*SALES_KEY, "lead_days"],
            RECENCY_ORDER,
        )
        .join(_sales_since_first_forecast(past_forecasts, sales), SALES_KEY)
        .rollup("lead_days")
        .agg(
            F.count("*").alias("pairs"),
            *approx_quantiles(F.abs(_forecast_error()) / half_width, {"own": coverage}),
        ),
        "stretches",
    )
    pooled_factor = (
        scale_factors.filter(F.col("lead_days").isNull()).select("own").scalar()
    )
    lead_weight = F.col("pairs") / (F.col("pairs") + POOLED_PAIRS)
    margin = F.when(is_valid_interval, F.col("stretch") * half_width)
    # Safe to broadcast: there is one scale factor per lead time, so the date range bounds the table size.
    calibrated = (
        latest(forecasts.filter(within_horizon(as_of, horizon)), FORECAST_VALUE_COLUMNS)
        .filter(all_finite(*FORECAST_VALUE_COLUMNS))
        .withColumn("lead_days", _lead_days())
        .join(F.broadcast(scale_factors), "lead_days", "left")
        .withColumn(
            "stretch",
            pooled_factor + F.zeroifnull(lead_weight * (F.col("own") - pooled_factor)),
        )
        .select(
            *FORECAST_KEY,
            "lead_days",
            F.zeroifnull("pairs").alias("pairs"),
            F.when(is_valid_interval, F.col("stretch")).alias("stretch"),
            "yhat",
            F.coalesce(F.col("yhat") - margin, "yhat_lower").alias("yhat_lower"),
            F.coalesce(F.col("yhat") + margin, "yhat_upper").alias("yhat_upper"),
        )
    )
    return floored(calibrated)


def store_day_errors(scored_sales: DataFrame) -> DataFrame:
    """Sum actual units, predicted units and absolute error per store and date, from daily sales with a ``yhat`` column."""
    return scored_sales.groupBy("store", "date").agg(
        F.count("*").alias("item_count"),
        F.sum("sales").alias("actual_units"),
        F.sum("yhat").alias("predicted_units"),
        F.sum(F.abs(_forecast_error())).alias("absolute_error"),
    )
