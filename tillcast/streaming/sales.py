"""Streaming jobs for point-of-sale totals: current sales, next-day features, forecast errors and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import accuracy, feed, quality
from tillcast.operators.features import filter_last_week, next_day_features
from tillcast.operators.sales import PRECEDENCE, filter_complete_rows, sales_days
from tillcast.operators.skew import keep_max_per_key
from tillcast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    SALES_KEY,
    SERIES_KEY,
    TIMESTAMP,
    table,
)
from tillcast.session import run_concurrently
from tillcast.sources.inputs import Inputs, read_stream, read_table
from tillcast.sources.locations import materialize
from tillcast.sources.snapshot_table import overwrite_parts, reduce_by, upsert_by
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.runner import AVAILABLE_NOW, Pace, batch_run_id, run_stream

CURRENT_SALES = table(
    store=BIGINT, item=BIGINT, date=DATE, sales=BIGINT, processing_timestamp=TIMESTAMP
)
SCORED_DAYS = table(
    store=BIGINT,
    item=BIGINT,
    date=DATE,
    sales=BIGINT,
    processing_timestamp=TIMESTAMP,
    yhat=DOUBLE,
)
FORECAST_ERRORS = table(
    store=BIGINT,
    date=DATE,
    item_count=BIGINT,
    actual_units=BIGINT,
    predicted_units=DOUBLE,
    absolute_error=DOUBLE,
)

# Partition the feature snapshot into blocks of 64 consecutive store IDs, with at most 4,096 partitions.
STORE_BLOCK = "pmod(shiftright(store, 6), 4096)"


def _merge_latest_reports(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    def keep_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return keep_max_per_key(
            existing.unionByName(updates), ["date", *SERIES_KEY], PRECEDENCE
        )

    return reduce_by(SALES_KEY, keep_latest)(stored, arrived)


def stream_sales_upsert(
    spark: SparkSession,
    inputs: Inputs,
    *,
    pace: Pace = AVAILABLE_NOW,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the sales feed into a table with one row per series and day, and quarantine invalid lines.

    Keeps the record with the latest delivery time, breaking ties by highest sales, so arrival order does not matter.
    """
    warehouse = warehouse or Warehouse(spark)
    lines = read_stream(spark, inputs, "sales_feed", pace.max_files)
    sales_table = warehouse.daily_table("current_sales", CURRENT_SALES, "date")
    quarantine_table = warehouse.run_table(
        "current_sales_quarantine", feed.rejected_lines(lines).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: sales_table.merge(
                feed.parse_valid_lines(batch), _merge_latest_reports
            ),
            lambda: quarantine_table.append(
                batch_run_id(batch_id), feed.rejected_lines(batch)
            ),
        )

    run_stream(lines, process_batch, warehouse, "current_sales", pace)
    return sales_table.read()


def stream_demand_features(
    spark: SparkSession,
    inputs: Inputs,
    *,
    pace: Pace = AVAILABLE_NOW,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the next-day lag and rolling features of each series as sales and corrections arrive.

    Each row also stores the last seven days of its series. The latest date never decreases, so older days are not
    needed again.
    """
    warehouse = warehouse or Warehouse(spark)

    def build_features(recent_sales: DataFrame) -> DataFrame:
        return next_day_features(
            recent_sales,
            F.collect_list(F.struct("date", *PRECEDENCE)).alias("recent_days"),
        )

    def refresh_features(stored: DataFrame, arrived: DataFrame) -> DataFrame:
        return build_features(
            filter_last_week(
                stored.select(*SERIES_KEY, F.inline("recent_days")).unionByName(arrived)
            )
        )

    sales = filter_complete_rows(
        read_stream(spark, inputs, "raw_sales_data", pace.max_files)
    )
    snapshot = warehouse.snapshot_table(
        "next_day_features", build_features(sales).schema, STORE_BLOCK
    )
    merge_features = reduce_by(SERIES_KEY, refresh_features)
    run_stream(
        sales,
        lambda batch, _: snapshot.merge(batch, merge_features),
        warehouse,
        "next_day_features",
        pace,
    )
    return snapshot.read().drop("recent_days")


def stream_forecast_errors(
    spark: SparkSession,
    inputs: Inputs,
    *,
    pace: Pace = AVAILABLE_NOW,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Track each store's daily forecast error as sales arrive.

    Totals for each affected day are recomputed from its latest sales, so corrections fully replace earlier values.
    """
    warehouse = warehouse or Warehouse(spark)
    scored_table = warehouse.daily_table("scored_sales_days", SCORED_DAYS, "date")
    errors_table = warehouse.daily_table("forecast_errors", FORECAST_ERRORS, "date")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        forecasts = accuracy.filter_forecasts_for_sales(
            read_table(spark, inputs, "forecasts"), batch
        )
        scored = materialize(
            accuracy.latest_advance_forecasts(forecasts).join(
                sales_days(batch), SALES_KEY
            ),
            "scored_days",
        )
        affected_partitions = scored_table.merge(
            scored.select(SCORED_DAYS.names), _merge_latest_reports
        )
        errors_table.merge(
            accuracy.store_day_errors(scored_table.read(affected_partitions)),
            overwrite_parts,
        )

    sales = read_stream(spark, inputs, "raw_sales_data", pace.max_files)
    run_stream(sales, process_batch, warehouse, "forecast_errors", pace)
    return errors_table.read()


def stream_sales_quality(
    spark: SparkSession,
    inputs: Inputs,
    *,
    pace: Pace = AVAILABLE_NOW,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain a data quality report per load date, so that bad uploads are visible immediately.

    Each row counts distinct stores and incomplete, negative and late records. A record is late if it was loaded more
    than one day after the sale.
    """
    warehouse = warehouse or Warehouse(spark)
    running_stats = quality.load_tallies(
        read_stream(spark, inputs, "raw_sales_data", pace.max_files)
    )
    stats_table = warehouse.dated_table(
        "load_tallies", running_stats.schema, "load_date"
    )
    report_table = warehouse.snapshot_table(
        "load_quality", quality.load_report(stats_table.read([])).schema
    )

    def keep_max_row_count(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return keep_max_per_key(
            stored.unionByName(updates), ["load_date", "store_block"], ["row_count"]
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Persist the batch because the merge reads it twice, and each read would otherwise update Spark's state store.
        affected_partitions = stats_table.merge(batch.persist(), keep_max_row_count)
        batch.unpersist()
        report_table.merge(
            quality.load_report(stats_table.read(affected_partitions)),
            upsert_by(["load_date"]),
        )

    run_stream(running_stats, process_batch, warehouse, "load_quality", pace)
    return report_table.read()
