"""Dashboard notifications for each run's new predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.values import all_not_null
from tillcast.operators.forecasts import run_hour
from tillcast.schemas import FORECAST_KEY, FORECAST_VALUE_COLUMNS

PREVIEW_ROWS = 5
NOTIFICATION_TYPE = "new_predictions"


def build_run_previews(forecasts: DataFrame, existing_previews: DataFrame) -> DataFrame:
    """Compute ``prediction_count`` and ``first_rows`` by id per run in ``forecasts``, merging in ``existing_previews``."""
    prediction = F.struct(
        *FORECAST_KEY, *FORECAST_VALUE_COLUMNS, "model_version"
    ).alias("prediction")
    predictions = forecasts.filter(all_not_null("created_at")).select(
        run_hour(), "id", prediction
    )
    # Filtering on the row number lets each task keep only its top rows per run before the shuffle.
    first_rows = (
        predictions.withColumn(
            "place", F.row_number().over(Window.partitionBy("run_hour").orderBy("id"))
        )
        .filter(F.col("place") <= PREVIEW_ROWS)
        .groupBy("run_hour")
        .agg(
            F.sort_array(F.collect_list(F.struct("id", "prediction"))).alias(
                "first_rows"
            )
        )
    )
    previews = (
        predictions.groupBy("run_hour")
        .agg(F.count("*").alias("prediction_count"))
        .join(first_rows, "run_hour")
    )
    previous_state = existing_previews.select(
        "run_hour", F.struct("prediction_count", "first_rows").alias("before")
    )
    merged_rows = F.concat("first_rows", F.coalesce("before.first_rows", F.array()))
    return previews.join(previous_state, "run_hour", "left").select(
        "run_hour",
        (
            F.col("prediction_count") + F.coalesce("before.prediction_count", F.lit(0))
        ).alias("prediction_count"),
        F.slice(F.sort_array(merged_rows), 1, PREVIEW_ROWS).alias("first_rows"),
    )


def with_messages(previews: DataFrame, notification_time: datetime) -> DataFrame:
    """Add the dashboard notification's ``type``, ``preview`` and JSON ``message`` to each ``build_run_previews`` row."""
    payload = F.struct(
        "type",
        F.lit(notification_time.isoformat()).alias("timestamp"),
        F.col("prediction_count").alias("count"),
        F.col("preview").alias("predictions"),
    )
    notifications = previews.withColumns(
        {"type": F.lit(NOTIFICATION_TYPE), "preview": F.col("first_rows.prediction")}
    )
    return notifications.withColumn(
        "message", F.to_json(payload, {"ignoreNullFields": "false"})
    )
