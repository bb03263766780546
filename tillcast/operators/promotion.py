"""Per-series model selection among the saved model, a newly fitted per-series model and the global boosted model.

``series`` holds rows from ``fitting.histories``, and ``saved_models`` has at most one usable model per series.
"""

from datetime import date

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.values import all_not_null, clip_at_zero
from tillcast.operators import boosting
from tillcast.operators.evaluation import holdout_days
from tillcast.operators.forecasts import floored
from tillcast.operators.scoring import score
from tillcast.schemas import SERIES_KEY
from tillcast.settings import MIN_HISTORY

# In priority order: a candidate is selected only if it is strictly better than those listed before it.
CANDIDATE_MODELS = SAVED, PER_SERIES, BOOSTED = ("saved", "per_series", "boosted")

NO_WINNER_REASON = (
    "no sales during the test, no saved model, and too few days for a model of its own"
)


def predict_boosted_paths(
    series: DataFrame, gbt_model: GBTRegressionModel | None, cutoff: date, horizon: int
) -> DataFrame:
    """Return boosted forecasts in ``ahead`` from two ``start`` dates per series: the cutoff and its last sales date."""
    start = F.explode(
        F.array_distinct(F.array(F.lit(cutoff), "last_sales_date"))
    ).alias("start")
    return boosting.predict_recursive(
        gbt_model, series.select(*SERIES_KEY, "history", start), F.col("start"), horizon
    )


def backtest_errors(
    series: DataFrame,
    saved_models: DataFrame,
    per_series_forecasts: DataFrame,
    boosted_paths: DataFrame,
    cutoff: date,
    test_days: int,
) -> DataFrame:
    """Compute each candidate model's ``error`` on each holdout sales day, using only data up to the cutoff.

    ``per_series_forecasts`` comes from ``forecast_holdout``, and ``boosted_paths`` from ``predict_boosted_paths``.
    The ``contender`` column identifies the candidate.
    """
    holdout = series.select(*SERIES_KEY, holdout_days(F.lit(cutoff), test_days))
    saved_forecasts = score(
        holdout.join(saved_models, SERIES_KEY), F.inline("held_out")
    )
    boosted_forecasts = (
        holdout.join(boosted_paths.filter(F.col("start") == cutoff), SERIES_KEY)
        .select(*SERIES_KEY, "ahead", F.inline("held_out"))
        .withColumn("yhat", F.element_at("ahead", F.datediff("date", F.lit(cutoff))))
    )
    return (
        _candidate_errors(saved_forecasts, SAVED)
        .union(_candidate_errors(per_series_forecasts, PER_SERIES))
        .union(_candidate_errors(boosted_forecasts, BOOSTED))
    )


def select_best_models(
    series: DataFrame, saved_models: DataFrame, errors: DataFrame
) -> DataFrame:
    """Return each candidate's mean absolute error per series, with the ``winner`` and its ``backtest_mae``.

    A series with no holdout sales falls back to its saved model, then to a per-series model if it has enough history.
    Every series gets a row, with a ``reason`` if no model was selected.
    """
    error_by_model = {
        name: F.when(F.col("contender") == name, F.col("error"))
        for name in CANDIDATE_MODELS
    }
    metrics = errors.groupBy(*SERIES_KEY).agg(
        *(
            F.avg(F.abs(error)).alias(f"{name}_mae")
            for name, error in error_by_model.items()
        ),
        F.sqrt(F.avg(error_by_model[BOOSTED] ** 2)).alias("boosted_rmse"),
    )
    best_mae = F.least(*(f"{name}_mae" for name in CANDIDATE_MODELS))
    winner = F.coalesce(
        *(F.when(F.col(f"{name}_mae") == best_mae, name) for name in CANDIDATE_MODELS),
        F.when(all_not_null("saved_model_id"), SAVED).when(
            F.col("history_rows") >= MIN_HISTORY, PER_SERIES
        ),
    )
    return (
        series.drop("history")
        .join(metrics, SERIES_KEY, "left")
        .join(
            saved_models.select(*SERIES_KEY, F.col("model_id").alias("saved_model_id")),
            SERIES_KEY,
            "left",
        )
        .withColumns({"winner": winner, "backtest_mae": best_mae})
        .withColumn("reason", F.when(F.isnull("winner"), NO_WINNER_REASON))
    )


def boosted_forecast(
    series: DataFrame, boosted_paths: DataFrame, horizon: int, z_score: float
) -> DataFrame:
    """Build forecast rows from the boosted model.

    The model has no prediction interval, so the bounds are derived from each series' ``boosted_rmse``.
    """
    future_paths = series.join(boosted_paths, SERIES_KEY).filter(
        F.col("start") == F.col("last_sales_date")
    )
    yhat = F.col("predicted")
    margin = z_score * F.col("boosted_rmse")
    forecasts = future_paths.select(
        "*", F.posexplode(F.slice("ahead", 1, horizon)).alias("step", "predicted")
    ).select(
        *SERIES_KEY,
        F.date_add("last_sales_date", F.col("step") + 1).alias("forecast_date"),
        yhat.alias("yhat"),
        (yhat - margin).alias("yhat_lower"),
        (yhat + margin).alias("yhat_upper"),
        F.lit(boosting.MODEL_VERSION).alias("model_version"),
    )
    return floored(forecasts)


def _candidate_errors(predictions: DataFrame, candidate: str) -> DataFrame:
    error = clip_at_zero("yhat") - F.col("sales")
    return predictions.select(
        *SERIES_KEY, F.lit(candidate).alias("contender"), error.alias("error")
    )
