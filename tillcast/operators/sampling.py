"""Monte Carlo estimates of forecast uncertainty, which capture the heavy tails that closed-form intervals miss.

Spark computes each model's point forecast. Tasks sample only the deviations from it and return their quantiles, so raw
samples never leave a task. Samples depend only on the seed and the series, so they are reproducible regardless of
partitioning.
"""

from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.curve import mean_abs_slope_change
from tillcast.functions.dates import horizon_dates
from tillcast.functions.values import clip_at_zero
from tillcast.operators.forecasts import floored
from tillcast.operators.scoring import scoring_days, score
from tillcast.operators.skew import spread
from tillcast.schemas import DOUBLES, SERIES_KEY
from tillcast.settings import DEFAULT_SETTINGS, HORIZON_DAYS, ModelSettings

DEFAULT_DRAWS = 1000
MODELS_PER_BATCH = 32
DEFAULT_SERVICE_LEVEL = 0.95


def _simulate_deviations(
    horizon: int,
    draws: int,
    seed: int,
    noise: float,
    changes_per_day: float,
    size: float,
) -> np.ndarray:
    """Simulate deviations from the point forecast, in sales units, as an array of shape ``(horizon, draws)``."""
    rng = np.random.default_rng(seed % 2**64)
    # Sample the changepoints of all draws as one Poisson process, then assign each to a random day and draw.
    n_changes = rng.poisson(changes_per_day * horizon * draws)
    flat_idx = rng.integers(horizon * draws, size=n_changes)
    deltas = rng.laplace(0, size, n_changes)
    slope_changes = np.bincount(flat_idx, deltas, horizon * draws).reshape(
        horizon, draws
    )
    partial_day_offset = np.bincount(
        flat_idx, deltas * rng.random(n_changes), horizon * draws
    ).reshape(horizon, draws)
    trend = (slope_changes.cumsum(axis=0) - partial_day_offset).cumsum(axis=0)
    return trend + noise * rng.standard_normal((horizon, draws))


def _summarize_simulations(
    summarize: Callable[[np.ndarray], np.ndarray], seed: int, horizon: int, draws: int
) -> Column:
    """Return an array column of per-model results from applying ``summarize`` to batched ``_simulate_deviations``."""

    @F.arrow_udf(DOUBLES)
    def simulate_and_summarize(model_params: pa.Array) -> pa.Array:
        summaries = []
        for batch in batched(model_params.to_pylist(), MODELS_PER_BATCH):
            # Each model has its own seed, so its result does not depend on the other models in the batch.
            summaries.extend(
                summarize(
                    np.stack(
                        [
                            _simulate_deviations(horizon, draws, **params)
                            for params in batch
                        ]
                    )
                )
            )
        return pa.array(summaries, pa.list_(pa.float64()))

    span_days = F.datediff("last_date", "first_date")
    simulation_params = F.struct(
        F.xxhash64(F.lit(seed), *SERIES_KEY).alias("seed"),
        F.abs(F.col("y_scale") * F.col("sigma")).alias("noise"),
        (F.size("delta") / span_days).alias("changes_per_day"),
        (F.abs("y_scale") * mean_abs_slope_change() / span_days).alias("size"),
    )
    return simulate_and_summarize(simulation_params)


def sampled_intervals(
    models: DataFrame,
    seed: int,
    horizon: int = HORIZON_DAYS,
    draws: int = DEFAULT_DRAWS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast the days after each usable model's training range, with intervals from simulated demand quantiles."""
    tail_prob = (1 - settings.interval_width) / 2

    def compute_daily_margins(deviations: np.ndarray) -> np.ndarray:
        return np.hstack(np.quantile(deviations, [tail_prob, 1 - tail_prob], axis=2))

    sampled = spread(models).withColumn(
        "margins", _summarize_simulations(compute_daily_margins, seed, horizon, draws)
    )
    step = F.datediff("date", "last_date") - 1
    intervals = score(
        sampled, scoring_days(horizon_dates("last_date", horizon)), settings
    ).select(
        *SERIES_KEY,
        F.col("date").alias("forecast_date"),
        "yhat",
        (F.col("yhat") + F.get("margins", step)).alias("yhat_lower"),
        (F.col("yhat") + F.get("margins", step + horizon)).alias("yhat_upper"),
    )
    return floored(intervals)


def stock_levels(
    models: DataFrame,
    seed: int,
    service_level: float = DEFAULT_SERVICE_LEVEL,
    horizon: int = HORIZON_DAYS,
    draws: int = DEFAULT_DRAWS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each usable model's ``expected_total`` over the horizon and the ``stock_level`` for ``service_level``.

    Summing the daily upper bounds would overstock, because noise largely cancels out across days.
    """

    def compute_total_margin(deviations: np.ndarray) -> np.ndarray:
        return np.quantile(deviations.sum(axis=1), service_level, axis=1, keepdims=True)

    safety_stock = _summarize_simulations(compute_total_margin, seed, horizon, draws)[0]
    sampled = spread(models).withColumn("safety_stock", safety_stock)
    return (
        score(sampled, scoring_days(horizon_dates("last_date", horizon)), settings)
        .groupBy(*SERIES_KEY)
        .agg(
            clip_at_zero(F.sum("yhat")).alias("expected_total"),
            clip_at_zero(F.sum("yhat") + F.max("safety_stock")).alias("stock_level"),
        )
    )
