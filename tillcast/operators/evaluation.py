"""Holdout evaluation of the per-series model.

The train/test split happens within each series' row, so the holdout data stays with the model and no join is needed.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.values import all_not_null, clip_at_zero
from tillcast.operators.accuracy import error_metrics
from tillcast.operators.fitting import fit
from tillcast.operators.scoring import score
from tillcast.schemas import SERIES_KEY
from tillcast.settings import (
    DEFAULT_SETTINGS,
    HORIZON_DAYS,
    MIN_HISTORY,
    ModelSettings,
    with_max_seasonal_orders,
)


def holdout_days(cutoff: Column, horizon: int) -> Column:
    """Return the ``history`` entries in the ``horizon`` days after ``cutoff``, aliased as ``held_out``."""
    return F.filter(
        "history", lambda entry: F.datediff(entry["date"], cutoff).between(1, horizon)
    ).alias("held_out")


def fit_with_holdout(
    series: DataFrame,
    cutoffs: Column,
    candidates: Sequence[ModelSettings] = (DEFAULT_SETTINGS,),
    horizon: int = HORIZON_DAYS,
    min_days: int = MIN_HISTORY,
) -> DataFrame:
    """Fit one model per series, cutoff and candidate, keeping the ``horizon`` days after the cutoff in ``held_out``.

    ``series`` comes from ``fitting.histories`` and ``cutoffs`` is a date array column. A fit needs ``min_days`` days.
    """
    splits = (
        series.filter(F.size("history") > min_days)
        .select(*SERIES_KEY, "history", F.explode(cutoffs).alias("cutoff"))
        .withColumns(
            {
                "held_out": holdout_days(F.col("cutoff"), horizon),
                "history": F.filter(
                    "history", lambda entry: entry["date"] <= F.col("cutoff")
                ),
            }
        )
    )
    return fit(splits.filter(F.size("history") >= min_days), *candidates)


def forecast_holdout(
    fits: DataFrame, candidates: Sequence[ModelSettings] = (DEFAULT_SETTINGS,)
) -> DataFrame:
    """Forecast each holdout day using the output of ``fit_with_holdout``, skipping failed fits."""
    return score(
        fits.filter(all_not_null("sigma")),
        F.inline("held_out"),
        with_max_seasonal_orders(candidates),
    ).select(
        *SERIES_KEY,
        "cutoff",
        "candidate",
        "date",
        F.col("n_obs").alias("train_days"),
        "sales",
        clip_at_zero("yhat").alias("yhat"),
    )


def fit_with_trailing_holdout(
    series: DataFrame,
    candidates: Sequence[ModelSettings] = (DEFAULT_SETTINGS,),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Run ``fit_with_holdout``, holding out the last ``horizon`` calendar days of each series."""
    return fit_with_holdout(
        series, F.array(F.date_sub("last_sales_date", horizon)), candidates, horizon
    )


def holdout_errors(holdout_forecasts: DataFrame) -> DataFrame:
    """Return each series' holdout actuals and predictions in date order, with their MAE and MSE."""
    sorted_pairs = F.sort_array(F.collect_list(F.struct("date", "sales", "yhat")))
    return holdout_forecasts.groupBy(*SERIES_KEY, "train_days").agg(
        sorted_pairs["sales"].alias("actual"),
        sorted_pairs["yhat"].alias("predicted"),
        *error_metrics(F.col("yhat") - F.col("sales")),
    )


def rank_candidates(
    holdout_forecasts: DataFrame, candidates: Sequence[ModelSettings]
) -> DataFrame:
    """Compute holdout ``mae`` per series and candidate. Flag the lowest as ``chosen``; ties go to the simpler model."""
    # The prior scale is part of the row key, so it is an exact decimal. The extra entry forces at least decimal(3, 2).
    prior_scales = F.lit(
        [Decimal(repr(candidate.changepoint_prior_scale)) for candidate in candidates]
        + [Decimal("1.00")]
    )
    yearly_orders = F.lit([candidate.yearly_order for candidate in candidates])
    param_cols = {
        "changepoint_prior_scale": prior_scales[F.col("candidate")],
        "yearly_order": yearly_orders[F.col("candidate")],
    }
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "mae", "yearly_order", "changepoint_prior_scale", "candidate"
    )
    return (
        holdout_forecasts.groupBy(*SERIES_KEY, "candidate")
        .agg(
            F.count("*").alias("test_days"),
            F.avg(F.abs(F.col("yhat") - F.col("sales"))).alias("mae"),
        )
        .withColumns(param_cols)
        .select(
            *SERIES_KEY,
            *param_cols,
            "test_days",
            "mae",
            (F.row_number().over(rank_window) == 1).alias("chosen"),
        )
    )
