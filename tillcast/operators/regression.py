"""Lightweight per-series models: calendar effects, autoregression, and a fallback for series with short history."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import dates
from tillcast.functions.values import all_not_null, clip_at_zero
from tillcast.operators.features import WINDOW_DAYS
from tillcast.operators.sales import by_date, series_window
from tillcast.operators.skew import salted_join
from tillcast.schemas import DOUBLE, FORECAST_KEY, SERIES_KEY, table
from tillcast.settings import DAYS_PER_YEAR, HORIZON_DAYS, MIN_HISTORY
from tillcast.sources.locations import materialize

CALENDAR_PENALTY = 0.01
LAG_PENALTY = 1.0


def fit_ridge_by_series(
    df: DataFrame,
    target: Column,
    features: Mapping[str, Column],
    penalty: float,
    min_rows: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Fit a ridge regression for each series with at least ``min_rows`` observations.

    Returns ``intercept``, one weight column per feature, ``n_obs`` and ``rmse``. The L2 ``penalty`` does not apply to
    the intercept. Spark aggregates each series to its means and covariances, leaving one small linear system to solve.
    Rows whose target and features are all null are ignored.
    """
    n_vars = len(features) + 1
    var_names = [f"variable_{index}" for index in range(n_vars)]
    fields = [*features, "intercept", "rmse"]

    @F.arrow_udf(table(**dict.fromkeys(fields, DOUBLE)))
    def solve(counts: pa.Array, means: pa.Array, covariances: pa.Array) -> pa.Array:
        mean = means.flatten().to_numpy().reshape(-1, n_vars)
        row, column = np.triu_indices(n_vars)
        cov = np.empty((len(mean), n_vars, n_vars))
        cov[:, row, column] = cov[:, column, row] = (
            covariances.flatten().to_numpy().reshape(-1, len(row))
        )
        system = cov[:, :-1, :-1] + (penalty / counts.to_numpy())[
            :, None, None
        ] * np.eye(n_vars - 1)
        weights = (np.linalg.pinv(system, hermitian=True) @ cov[:, :-1, -1:])[..., 0]
        resid_coefs = np.column_stack([-weights, np.ones(len(mean))])
        mse = np.maximum(np.einsum("si,sij,sj->s", resid_coefs, cov, resid_coefs), 0)
        return pa.StructArray.from_arrays(
            [*weights.T, (resid_coefs * mean).sum(axis=1), np.sqrt(mse)], fields
        )

    moments = (
        df.withColumns(
            {
                name: value.cast("double")
                for name, value in zip(var_names, [*features.values(), target])
            }
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count(var_names[-1]).alias("n_obs"),
            F.array(*(F.avg(name) for name in var_names)).alias("means"),
            F.array(
                *(
                    F.covar_pop(*pair)
                    for pair in combinations_with_replacement(var_names, 2)
                )
            ).alias("covariances"),
            *extra_aggs,
        )
        .filter(F.col("n_obs") >= max(min_rows, 1))
    )
    solved = moments.withColumn("solution", solve("n_obs", "means", "covariances"))
    return solved.select("*", "solution.*").drop("means", "covariances", "solution")


def fit_calendar_effects(
    daily_sales: DataFrame, min_days: int = MIN_HISTORY
) -> DataFrame:
    """Fit base demand, yearly growth, and additive weekend, holiday and annual seasonality effects per series."""
    features = {
        "growth": F.datediff("date", "first_date") / DAYS_PER_YEAR,
        "weekend_effect": dates.is_weekend("date"),
        "holiday_effect": dates.holiday_boost("date") / dates.HOLIDAY_BOOST,
        "annual_effect": dates.annual_wave("date", amplitude=1.0),
    }
    with_first_date = daily_sales.withColumn(
        "first_date", F.min("date").over(series_window())
    )
    effects = fit_ridge_by_series(
        with_first_date, F.col("sales"), features, CALENDAR_PENALTY, min_days
    )
    return effects.select(
        *SERIES_KEY, "n_obs", F.col("intercept").alias("base"), *features, "rmse"
    )


def _lag_features(lags: list[Column], day: Column) -> dict[str, Column]:
    """Build the features for ``day``, keyed by weight name. ``lags`` holds the prior week's sales, newest first."""
    return {
        "yesterday_weight": lags[0],
        "last_week_weight": lags[-1],
        "mean_weight": sum(lags) / WINDOW_DAYS,
        "weekend_weight": dates.is_weekend(day),
    }


def fit_lag_models(daily_sales: DataFrame, min_days: int = MIN_HISTORY) -> DataFrame:
    """Fit a per-series autoregression on the prior week. Includes ``last_date`` and the ``final_week`` of sales.

    Only days preceded by seven consecutive days of data are used for training. Series that do not end with seven
    consecutive days are dropped.
    """

    def has_consecutive_lags(n_days: int) -> Column:
        return F.datediff("date", F.lag("date", n_days).over(by_date())) == n_days

    lagged = daily_sales.withColumns(
        {
            **{
                f"lag_{lag}": F.lag(F.col("sales").cast("double"), lag).over(by_date())
                for lag in range(WINDOW_DAYS + 1)
            },
            "trains": has_consecutive_lags(WINDOW_DAYS),
            "ends": has_consecutive_lags(WINDOW_DAYS - 1)
            & F.lead("date").over(by_date()).isNull(),
        }
    )
    is_train = F.col("trains")
    is_last = F.col("ends")
    lags = [F.col(f"lag_{lag}") for lag in range(WINDOW_DAYS + 1)]
    models = fit_ridge_by_series(
        lagged,
        F.when(is_train, F.col("sales")),
        {
            name: F.when(is_train, value)
            for name, value in _lag_features(lags[1:], F.col("date")).items()
        },
        LAG_PENALTY,
        min_days,
        F.array(*(F.max(F.when(is_last, lag_col)) for lag_col in lags[:-1])).alias(
            "final_week"
        ),
        F.max(F.when(is_last, F.col("date"))).alias("last_date"),
    )
    return models.filter(all_not_null("last_date"))


def lag_forecast(
    daily_sales: DataFrame, horizon: int = HORIZON_DAYS, min_days: int = MIN_HISTORY
) -> DataFrame:
    """Forecast recursively with ``fit_lag_models``, using each prediction as the first lag of the next day."""

    def predict_next(history: Column, day: Column) -> Column:
        features = _lag_features([history[lag] for lag in range(WINDOW_DAYS)], day)
        yhat = sum(
            (F.col(weight) * value for weight, value in features.items()),
            F.col("intercept"),
        )
        return F.concat(F.array(clip_at_zero(yhat)), history)

    trajectory = F.aggregate(
        dates.horizon_dates("last_date", horizon), "final_week", predict_next
    )
    step = F.col("index") + 1
    return (
        fit_lag_models(daily_sales, min_days)
        .select(
            "*",
            F.posexplode(F.reverse(F.slice(trajectory, 1, horizon))).alias(
                "index", "yhat"
            ),
        )
        .select(
            *SERIES_KEY,
            step.alias("step"),
            F.date_add("last_date", step).alias("forecast_date"),
            "yhat",
        )
    )


def fallback_forecast(
    daily_sales: DataFrame, horizon: int = HORIZON_DAYS, min_days: int = MIN_HISTORY
) -> DataFrame:
    """Forecast each short series as its mean times a weekday index pooled from the same item's longer series."""
    sales = F.col("sales").cast("double")
    weekdays = range(7)
    weekday_sales = [
        F.when(F.weekday("date") == weekday, sales) for weekday in weekdays
    ]
    weekday_totals = [
        F.struct(F.count(col).alias("n_obs"), F.sum(col).alias("units"))
        for col in weekday_sales
    ]
    series = daily_sales.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_obs"),
        F.sum(sales).alias("units"),
        F.max("date").alias("last_date"),
        F.array(*weekday_totals).alias("weekdays"),
    )
    series = materialize(series, "weekday_totals")

    def pooled_mean(totals: Column) -> Column:
        return F.try_divide(F.sum(totals["units"]), F.sum(totals["n_obs"]))

    item_mean = pooled_mean(F.struct("units", "n_obs"))
    indexes = (
        F.when(item_mean > 0, pooled_mean(F.col("weekdays")[weekday]) / item_mean)
        for weekday in weekdays
    )
    patterns = (
        series.filter(F.col("n_obs") >= min_days)
        .groupBy("item")
        .agg(F.array(*indexes).alias("pattern"))
    )
    weekday_index = F.coalesce(F.get("pattern", F.weekday("forecast_date")), F.lit(1.0))
    return (
        salted_join(
            series.filter(F.col("n_obs") < min_days),
            patterns,
            ["item"],
            ["store"],
            "left",
        )
        .withColumn(
            "forecast_date", F.explode(dates.horizon_dates("last_date", horizon))
        )
        .select(
            *FORECAST_KEY,
            "n_obs",
            weekday_index.alias("weekday_index"),
            clip_at_zero(F.col("units") / F.col("n_obs") * weekday_index).alias("yhat"),
        )
    )
