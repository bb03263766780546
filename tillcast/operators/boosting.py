"""A global gradient-boosted tree model that predicts each day's sales from the preceding week.

Series differ in scale by orders of magnitude, so the target is the log ratio of a day's sales to the recent level of
its series. All features are discretised into fixed bins. Rows with identical bins are aggregated into one weighted row,
which gives the same trees under squared loss. The training set size is therefore bounded by the number of bin
combinations rather than sales rows, and the trees do not depend on sampling or row order.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import is_weekend
from tillcast.functions.values import hash_bucket, clip_at_zero
from tillcast.operators.feature_store import (
    FEATURE_DEFAULTS,
    ITEM_BUCKETS,
    RESTAURANT_BUCKETS,
)
from tillcast.operators.features import WINDOW_DAYS, with_rolling_statistics
from tillcast.sources.locations import materialize

MODEL_VERSION = "boosted_v1"

# Materialize recursive predictions after this many days to truncate the lineage, as a deep plan is slow to optimise.
DAYS_PER_PASS = 5

# Bin edges for the relative lags and the level (both on the log scale), and for the relative weekly standard deviation.
LAG_EDGES = (-0.8, -0.4, -0.2, -0.07, 0.07, 0.2, 0.4, 0.8)
LEVEL_EDGES = (0.01, 0.7, 1.5, 2.5, 3.5)
SPREAD_EDGES = (0.001, 0.15, 0.3, 0.6, 1.0)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of the tree ensemble."""

    trees: int = 8
    depth: int = 5
    step_size: float = 0.35
    min_leaf_share: float = 0.0005


DEFAULT_BOOSTING = BoostingSettings()


def train(
    features: DataFrame, settings: BoostingSettings = DEFAULT_BOOSTING
) -> GBTRegressionModel | None:
    """Train a model on daily sales with window features. Return ``None`` if the input is empty."""
    feature_cols = _categorical_features()
    log_ratio = _log_units("sales") - F.col("log_level")
    training_data = materialize(
        _with_log_features(features)
        .select(*feature_cols.values(), log_ratio.alias("ratio"))
        .groupBy(*feature_cols)
        .agg(F.avg("ratio").alias("label"), F.count("*").alias("days")),
        "boosting_cells",
    )
    if training_data.isEmpty():
        return None
    regressor = GBTRegressor(
        weightCol="days",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size,
        minWeightFractionPerNode=settings.min_leaf_share,
        maxBins=max(RESTAURANT_BUCKETS, ITEM_BUCKETS) + 1,
        seed=0,
    )
    return regressor.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            training_data
        )
    )


def predict(model: GBTRegressionModel | None, features: DataFrame) -> DataFrame:
    """Add ``predicted`` units to rows with a series key, date and window features. Without a model, use the recent level."""
    return _build_predictor(model)(features)


def _build_predictor(
    model: GBTRegressionModel | None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``predict`` function for ``model``, building its expressions once for reuse across DataFrames."""
    feature_cols = _categorical_features()
    predicted = clip_at_zero(F.expm1(F.col("log_level") + F.col("prediction"))).alias(
        "predicted"
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")

    def with_predictions(features: DataFrame) -> DataFrame:
        binned = _with_log_features(features).select("*", *feature_cols.values())
        log_ratios = (
            model.transform(assembler.transform(binned))
            if model
            else binned.withColumn("prediction", F.lit(0.0))
        )
        return log_ratios.select(*features.columns, predicted)

    return with_predictions


def predict_recursive(
    model: GBTRegressionModel | None, series: DataFrame, cutoff: Column, horizon: int
) -> DataFrame:
    """Replace each series' ``history`` with ``ahead``, the predicted units for the ``horizon`` days after ``cutoff``.

    As in training, each day is predicted from the preceding week, with earlier predictions fed back as sales.
    History after ``cutoff`` is ignored.
    """

    def sales_on(day: Column) -> Column:
        return F.get(
            "history.sales", F.array_position("history.date", day).cast("int") - 1
        ).cast("double")

    initial_window = F.array(
        *(
            sales_on(F.date_sub(cutoff, offset))
            for offset in reversed(range(WINDOW_DAYS))
        )
    )
    passthrough_cols = [name for name in series.columns if name != "history"]
    state = series.select(
        *passthrough_cols,
        initial_window.alias("units"),
        F.date_add(cutoff, 1).alias("date"),
    )
    window_exprs = [f"element_at(units, {index})" for index in range(-WINDOW_DAYS, 0)]
    lags = {
        "demand_lag_1": F.expr(window_exprs[-1]),
        "demand_lag_7": F.expr(window_exprs[0]),
    }
    # A generator prevents the optimiser from inlining each step's expressions into the next.
    next_state = F.expr(
        "inline(array(struct(array_append(units, predicted) AS units, date + 1 AS date)))"
    )
    with_predictions = _build_predictor(model)
    for steps in batched(range(horizon), DAYS_PER_PASS):
        for _ in steps:
            state = with_predictions(
                with_rolling_statistics(state, window_exprs).withColumns(lags)
            ).select(*passthrough_cols, next_state)
        state = materialize(state, "predicted_days")
    return state.select(
        *passthrough_cols, F.slice("units", WINDOW_DAYS + 1, horizon).alias("ahead")
    )


def _log_units(units_col: str) -> Column:
    return F.expr(f"log1p(if({units_col} < 0, 0, {units_col}))")


def _with_log_features(features: DataFrame) -> DataFrame:
    """Add ``log_level`` (log1p of the rolling mean), and the two lags and rolling standard deviation relative to it."""
    default_level = F.log1p(F.lit(FEATURE_DEFAULTS["demand_rolling_mean_7"]))
    with_level = features.withColumn(
        "log_level", F.coalesce(_log_units("demand_rolling_mean_7"), default_level)
    )
    return with_level.withColumns(
        {
            "relative_lag_1": _log_units("demand_lag_1") - F.col("log_level"),
            "relative_lag_7": _log_units("demand_lag_7") - F.col("log_level"),
            "relative_spread": F.col("demand_rolling_std_7") / F.exp("log_level"),
        }
    )


def _categorical_features() -> dict[str, Column]:
    """Return the model's nominal feature columns by name. The last category of each encodes a missing value."""

    def bucketize(name: str, edges: tuple[float, ...]) -> tuple[Column, int]:
        bin_index_sql = " + ".join(f"double({name} > {edge}D)" for edge in edges)
        return F.expr(f"int({bin_index_sql})"), len(edges) + 1

    # Ids add little signal once sales are scaled by the level. Without a level, only the ids distinguish series.
    is_level_missing = F.col("demand_rolling_mean_7").isNull()
    categories = {
        "store_input": (
            F.when(is_level_missing, hash_bucket("store", RESTAURANT_BUCKETS)),
            RESTAURANT_BUCKETS,
        ),
        "item_input": (
            F.when(is_level_missing, hash_bucket("item", ITEM_BUCKETS)),
            ITEM_BUCKETS,
        ),
        "weekday_input": (F.weekday("date"), 7),
        "month_input": (F.month("date") - 1, 12),
        "weekend_input": (is_weekend("date"), 2),
        "lag_1_input": bucketize("relative_lag_1", LAG_EDGES),
        "lag_7_input": bucketize("relative_lag_7", LAG_EDGES),
        "level_input": bucketize("log_level", LEVEL_EDGES),
        "spread_input": bucketize("relative_spread", SPREAD_EDGES),
    }
    return {
        name: F.coalesce(category, F.lit(cardinality)).alias(
            name, metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality + 1}}
        )
        for name, (category, cardinality) in categories.items()
    }
