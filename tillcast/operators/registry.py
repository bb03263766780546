"""Model registry queries: validate saved models, summarize training runs and find series that need retraining."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tillcast.functions.values import all_not_null, is_finite_array
from tillcast.operators.skew import keep_max_per_key
from tillcast.schemas import MODEL_ARRAY_COLUMNS, MODEL_SCALAR_COLUMNS, SERIES_KEY
from tillcast.settings import DEFAULT_SETTINGS, MIN_HISTORY, ModelSettings

RECENCY_ORDER = ["created_at", "model_id"]
CURVE_COLUMNS = ["first_date", "last_date", *MODEL_SCALAR_COLUMNS, *MODEL_ARRAY_COLUMNS]

# Maps each setting logged by every training run to the parser for its string value.
RUN_SETTINGS = {}


def model_status(settings: ModelSettings = DEFAULT_SETTINGS) -> Column:
    """Return ``usable`` or a saved model's first validation failure. Invalid models are labelled instead of raising."""
    has_valid_range = F.coalesce(F.col("last_date") > F.col("first_date"), F.lit(False))
    has_valid_shape = (F.size("beta") == settings.seasonal_terms) & (
        F.size("delta") == F.size("changepoints_t")
    )
    parameters = F.concat(F.array(*MODEL_SCALAR_COLUMNS), *MODEL_ARRAY_COLUMNS)
    return (
        F.when(~all_not_null(*SERIES_KEY), "no_key")
        .when(~all_not_null(*MODEL_SCALAR_COLUMNS, *MODEL_ARRAY_COLUMNS), "failed_fit")
        .when(~has_valid_range, "bad_range")
        .when(~has_valid_shape, "bad_shape")
        .when(~is_finite_array(parameters), "not_finite")
        .otherwise("usable")
    )


def usable(models: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the models that are valid for scoring."""
    return models.filter(model_status(settings) == "usable")


def current_models(
    models: DataFrame, *columns: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest usable model per series, with its id, creation time and the requested ``columns``."""
    return keep_max_per_key(
        usable(models, settings).select(*SERIES_KEY, *RECENCY_ORDER, *columns),
        SERIES_KEY,
        RECENCY_ORDER,
    )


def pad_to_layout(
    models: DataFrame, model_settings: ModelSettings, layout: ModelSettings
) -> DataFrame:
    """Zero-pad each season in ``beta`` from the Fourier order of ``model_settings`` to that of ``layout``."""
    if model_settings.seasons == layout.seasons:
        return models
    parts, start = [], 1
    for season, layout_season in zip(model_settings.seasons, layout.seasons):
        padding = F.array_repeat(F.lit(0.0), 2 * (layout_season.order - season.order))
        parts += [F.slice("beta", start, 2 * season.order), padding]
        start += 2 * season.order
    return models.withColumn(
        "beta",
        F.when(F.size("beta") == model_settings.seasonal_terms, F.concat(*parts)),
    )


def first_usable_model(
    models: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest usable model of the first series by store then item, or an empty DataFrame if none is usable."""
    return (
        usable(models, settings)
        .orderBy(*SERIES_KEY, *(F.desc(name) for name in RECENCY_ORDER))
        .limit(1)
    )


def finished_runs(runs: DataFrame) -> DataFrame:
    """Return the training runs with status ``FINISHED``."""
    return runs.filter(F.col("status") == "FINISHED")


def filter_by_runs(models: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the models saved by ``runs``. The few run ids are collected into one array to avoid a skewed join."""
    return models.filter(
        F.array_contains(runs.agg(F.collect_set("run_id")).scalar(), F.col("run_id"))
    )


def get_run_models(
    models: DataFrame, runs: DataFrame, run_id: int | None = None
) -> DataFrame:
    """Return all models of a run with their ``status``. Defaults to the finished run with the latest start time."""
    latest_run = finished_runs(runs).agg(
        F.max(F.struct("started_at", "run_id"))["run_id"]
    )
    target_run_id = latest_run.scalar() if run_id is None else F.lit(run_id)
    return models.filter(F.col("run_id") == target_run_id).withColumn(
        "status", model_status()
    )


def summarize_runs(runs: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per training run with its duration, its settings as typed columns, and its model counts."""

    def get_setting(name: str) -> Column:
        matches = F.filter(
            "params", lambda param: param["name"].rlike(rf"(?i)\A{name}\z")
        )
        return F.try_element_at(matches, F.lit(-1))["setting"]

    model_counts = models.groupBy("run_id").agg(
        F.count("*").alias("models"),
        F.count_distinct(*SERIES_KEY).alias("series"),
        F.count_if(F.col("beta").isNull()).alias("failed_fits"),
    )
    # Subtract the TIMESTAMP_NTZ values and convert the interval, so the duration is independent of the session time zone.
    duration_seconds = (
        (F.col("ended_at") - F.col("started_at"))
        .cast("interval second")
        .cast("decimal(24,6)")
        .cast("double")
    )
    run_details = runs.select(
        "run_id",
        "status",
        duration_seconds.alias("seconds"),
        *(parse(get_setting(name)).alias(name) for name, parse in RUN_SETTINGS.items()),
    )
    return run_details.join(model_counts, "run_id", "left").fillna(
        0, ["models", "series", "failed_fits"]
    )


def with_forecast_status(
    series: DataFrame,
    models: DataFrame,
    *columns: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    min_rows: int = MIN_HISTORY,
) -> DataFrame:
    """Add a ``status`` to each ``summarize_series_history`` row: short, no_model, bad_model or ready.

    Ready series also get the id and requested ``columns`` of their latest usable model. These are null for other series.
    """
    flagged_models = models.select(
        *SERIES_KEY,
        (model_status(settings) == "usable").alias("usable"),
        *RECENCY_ORDER,
        *columns,
    )
    status = (
        F.when(F.col("history_rows") < min_rows, "short")
        .when(F.col("usable").isNull(), "no_model")
        .when(~F.col("usable"), "bad_model")
        .otherwise("ready")
    )
    return series.join(
        keep_max_per_key(flagged_models, SERIES_KEY, ["usable", *RECENCY_ORDER]),
        SERIES_KEY,
        "left",
    ).select(
        *series.columns,
        status.alias("status"),
        *(
            F.when(status == "ready", F.col(name)).alias(name)
            for name in ("model_id", *columns)
        ),
    )


def due_for_retraining(
    daily_sales: DataFrame, models: DataFrame, min_rows: int = MIN_HISTORY
) -> DataFrame:
    """Find series with enough history that lack a usable model, or have new or revised sales since training.

    ``daily_sales`` is the output of ``deduplicate_sales``.
    """
    is_new = F.col("model_id").isNull() | (F.col("date") > F.col("last_date"))
    in_training_range = F.col("date").between(F.col("first_date"), F.col("last_date"))
    is_revised = in_training_range & (
        F.col("processing_timestamp") > F.col("created_at")
    )
    reason = (
        F.when(F.col("model_id").isNull(), "no_model")
        .when(F.col("revised_days") > 0, "revised")
        .when(F.col("new_days") > 0, "new_data")
    )
    return (
        daily_sales.filter(F.col("history_rows") >= min_rows)
        .join(current_models(models, "first_date", "last_date"), SERIES_KEY, "left")
        .groupBy(*SERIES_KEY, "model_id")
        .agg(
            F.count_if(is_new).alias("new_days"),
            F.count_if(is_revised).alias("revised_days"),
        )
        .withColumn("reason", reason)
        .filter(all_not_null("reason"))
    )
