"""Streaming jobs for forecasts and requests: the serving table, dashboard notifications and request answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from tillcast.functions.dates import utc_now
from tillcast.operators import serving
from tillcast.operators.forecasts import latest
from tillcast.operators.notifications import build_run_previews, with_messages
from tillcast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FORECAST_KEY,
    FORECAST_VALUE_COLUMNS,
    FORECASTS,
    TEXT,
    TIMESTAMP,
    table,
)
from tillcast.session import run_concurrently
from tillcast.sources.inputs import Inputs, read_stream, read_table
from tillcast.sources.snapshot_table import reduce_by, upsert_by
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.runner import AVAILABLE_NOW, Pace, batch_run_id, run_stream

ANSWERS = table(
    request_id=BIGINT,
    item_id=BIGINT,
    forecast_date=DATE,
    predicted_demand=DOUBLE,
    yhat_lower=DOUBLE,
)

_PREDICTION = StructType(
    [
        FORECASTS[name]
        for name in (*FORECAST_KEY, *FORECAST_VALUE_COLUMNS, "model_version")
    ]
)
NOTIFICATIONS = table(
    run_hour=TIMESTAMP,
    type=TEXT,
    prediction_count=BIGINT,
    preview=ArrayType(_PREDICTION),
    message=TEXT,
    first_rows=ArrayType(table(id=BIGINT, prediction=_PREDICTION)),
)


def stream_latest_forecasts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    pace: Pace = AVAILABLE_NOW,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest forecast per store, item and day into the serving table as runs are appended.

    Forecasts are ranked by creation time, not arrival order, so a late-arriving run never overwrites a newer one.
    """
    warehouse = warehouse or Warehouse(spark)
    serving_table = warehouse.daily_table(
        "serving_forecasts", FORECASTS, "forecast_date"
    )
    serving_table.create()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        serving_table.merge(
            batch,
            reduce_by(
                FORECAST_KEY,
                lambda stored, updates: latest(stored.unionByName(updates)),
            ),
        )

    forecasts = read_stream(spark, inputs, "forecasts", pace.max_files)
    run_stream(forecasts, process_batch, warehouse, "serving_forecasts", pace)
    result = serving_table.read().withColumnRenamed("created_at", "created_timestamp")
    return result.select(
        *FORECAST_KEY, *FORECAST_VALUE_COLUMNS, "model_version", "created_timestamp"
    )


def forecast_notification_stream(
    spark: SparkSession,
    inputs: Inputs,
    *,
    pace: Pace = AVAILABLE_NOW,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Notify the dashboard of each run's prediction count and preview, and return the latest message per run.

    Each batch appends one message per affected run to ``notification_outbox``, with the run's cumulative count.
    """
    warehouse = warehouse or Warehouse(spark)
    outbox = warehouse.run_table("notification_outbox", NOTIFICATIONS)
    last_sent = warehouse.snapshot_table("last_notifications", NOTIFICATIONS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        messages = with_messages(build_run_previews(batch, last_sent.read()), utc_now())
        # A replayed batch reuses the messages it already wrote to the outbox to avoid double-counting.
        last_sent.merge(
            outbox.append(batch_run_id(batch_id), messages), upsert_by(["run_hour"])
        )

    run_stream(
        read_stream(spark, inputs, "forecasts", pace.max_files),
        process_batch,
        warehouse,
        "notifications",
        pace,
    )
    return last_sent.read().drop("first_rows")


def stream_request_answers(
    spark: SparkSession,
    inputs: Inputs,
    *,
    pace: Pace = AVAILABLE_NOW,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Answer each incoming forecast request once, and record invalid requests with a rejection reason.

    An answer has one row per item and day, using the latest forecast as of the time the request was received. This
    point-in-time lookup gives the same answer even if the request is processed late.
    """
    warehouse = warehouse or Warehouse(spark)
    requests = read_stream(spark, inputs, "forecast_requests", pace.max_files)
    answers_table = warehouse.run_table("request_answers", ANSWERS)
    quarantine_table = warehouse.run_table(
        "request_answers_invalid", serving.invalid_requests(requests).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        forecasts = serving.forecasts_asked_for(
            batch, read_table(spark, inputs, "forecasts")
        )
        run_concurrently(
            spark,
            lambda: answers_table.append(
                batch_run_id(batch_id), serving.answers_when_received(batch, forecasts)
            ),
            lambda: quarantine_table.append(
                batch_run_id(batch_id), serving.invalid_requests(batch)
            ),
        )

    run_stream(requests, process_batch, warehouse, "request_answers", pace)
    return answers_table.read().drop("run_id")
