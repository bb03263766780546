"""Jobs that load the sales table, report on its data quality and prepare it for training."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import timestamp, utc_now
from tillcast.operators import feed, quality, sales
from tillcast.plans.readers import read_series_days
from tillcast.schemas import BIGINT, DATE, SALES_KEY, TEXT, TIMESTAMP, table
from tillcast.session import run_concurrently
from tillcast.settings import DEFAULT_AS_OF, LOOKBACK_DAYS
from tillcast.sources.inputs import Inputs, read_validated_table, read_table
from tillcast.sources.snapshot_table import upsert_by
from tillcast.sources.warehouse import Warehouse, make_run_id

log = logging.getLogger(__name__)

SALES_HISTORY = table(
    store=BIGINT,
    item=BIGINT,
    date=DATE,
    sales=BIGINT,
    processing_timestamp=TIMESTAMP,
    last_action=TEXT,
    merge_id=TEXT,
)


def _quarantine_invalid_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert invalid feed lines into the quarantine table by ``line_id``, so reloads do not create duplicates.

    Returns only the invalid lines from the current feed.
    """
    rejected_lines = feed.rejected_lines(lines)
    quarantine_table = warehouse.dated_table(
        "sales_feed_quarantine", rejected_lines.schema, "delivered_at"
    )
    quarantine_table.merge(rejected_lines, upsert_by(["line_id"]))
    return rejected_lines


def sales_history_load(
    spark: SparkSession,
    inputs: Inputs,
    *,
    clock: datetime | None = None,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the sales table with the valid feed lines and quarantine the invalid ones.

    Duplicates are retained, and every row gets ``clock`` as its processing timestamp. A feed whose columns do not
    match the declared schema is rejected before anything is written.
    """
    warehouse, clock = warehouse or Warehouse(spark), clock or utc_now()
    lines = read_validated_table(spark, inputs, "sales_feed")
    loaded_sales, rejected_lines = run_concurrently(
        spark,
        lambda: warehouse.overwrite_sales(
            feed.parse_valid_lines(lines).withColumn(
                "processing_timestamp", timestamp(clock)
            )
        ),
        lambda: _quarantine_invalid_lines(warehouse, lines),
    )
    log.info(
        "Wrote %d sales rows; quarantined %d lines",
        *run_concurrently(spark, loaded_sales.count, rejected_lines.count)
    )
    return loaded_sales


def sales_feed_rejects(
    spark: SparkSession, inputs: Inputs, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine feed lines that fail to parse so they can be corrected upstream.

    Each row contains the raw line, with the names of its invalid fields in ``bad_fields``.
    """
    lines = read_validated_table(spark, inputs, "sales_feed")
    return _quarantine_invalid_lines(warehouse or Warehouse(spark), lines).drop(
        "delivered_at"
    )


def sales_history_upsert(
    spark: SparkSession, inputs: Inputs, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the feed into the daily sales history, rewriting only the affected date partitions.

    The first run seeds the history from the sales table. Returns the merged table with this merge's ``action`` for
    each row: ``inserted``, ``updated`` or ``kept``.
    """
    warehouse, merge_id = warehouse or Warehouse(spark), make_run_id("merge", utc_now())
    lines = read_validated_table(spark, inputs, "sales_feed")
    history_table = warehouse.dated_table(
        "sales_history", SALES_HISTORY, "date", rebalance=False
    )

    def upsert_feed() -> None:
        if not history_table.exists():
            preaggregated_sales = sales.preaggregate_hot_series(
                read_table(spark, inputs, "raw_sales_data")
            )
            initial_history = sales.sales_days(
                sales.repartition_by_date_range(preaggregated_sales)
            )
            history_table.replace(
                initial_history.withColumns(
                    {"last_action": F.lit(None), "merge_id": F.lit(None)}
                )
            )
        updates = sales.sales_days(feed.parse_valid_lines(lines))
        history_table.merge(
            updates, lambda target, source: sales.merge_offers(target, source, merge_id)
        )

    run_concurrently(
        spark, upsert_feed, lambda: _quarantine_invalid_lines(warehouse, lines)
    )
    action = F.when(F.col("merge_id") == merge_id, F.col("last_action")).otherwise(
        "kept"
    )
    return history_table.read().select(
        *SALES_KEY, "sales", "processing_timestamp", action.alias("action")
    )


def sales_quality_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a single-row profile of the raw sales table as a data quality check before training.

    Includes the row count, date range, distinct store and item counts, non-null counts per column, and the mean,
    standard deviation and range of sales.
    """
    return quality.quality_report(read_table(spark, inputs, "raw_sales_data"))


def series_readiness_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    max_store: int | None = None,
    max_item: int | None = None
) -> DataFrame:
    """Report each series' history length and how many series span the 90 days required for forecasting.

    ``ready`` depends only on the first and last date; use ``sales_gap_report`` to find missing dates in between.
    ``max_store`` and ``max_item`` set upper bounds on the IDs included.
    """
    coverage = quality.series_coverage(
        read_table(spark, inputs, "raw_sales_data"), max_store, max_item
    )
    return quality.readiness_report(coverage)


def trailing_window_summary(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = DEFAULT_AS_OF,
    lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the row count and the mean and range of sales in the training window ending on ``as_of``.

    The window covers that date and the preceding ``lookback_days``. Rows are not cleaned, so data issues stay visible.
    """
    window_sales = sales.filter_lookback_window(
        read_table(spark, inputs, "raw_sales_data"), as_of, lookback_days
    )
    return quality.sales_summary(window_sales)


def sales_repeat_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Audit duplicate sales records to distinguish redeliveries from corrections.

    Returns one row per duplicated series and date. ``distinct_values`` above 1 indicates conflicting records, and
    ``kept_sales`` is the deduplicated value used by all other jobs.
    """
    return quality.find_duplicate_days(read_table(spark, inputs, "raw_sales_data"))


def sales_gap_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the missing date ranges within each series.

    Only gaps between two observed dates count, not late starts or early ends. A zero-sales record counts as observed.
    """
    return quality.find_gaps(
        sales.filter_complete_rows(read_table(spark, inputs, "raw_sales_data"))
    )


def store_outage_report(
    spark: SparkSession, inputs: Inputs, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the date ranges in which a store has no records, indicating lost uploads rather than zero sales.

    Any row with a store and a date counts as a record. An outage that extends through ``as_of`` is marked ``ongoing``.
    """
    return quality.find_outages(read_table(spark, inputs, "raw_sales_data"), as_of)


def sales_spike_report(
    spark: SparkSession, inputs: Inputs, *, factor: float = quality.SPIKE_FACTOR
) -> DataFrame:
    """List daily sales outliers that are likely data entry errors.

    A single outlier sets its series' scale and widens all of its prediction intervals. ``distance`` is the absolute
    deviation from ``usual_sales`` (the median of the surrounding days), in units of ``spread``.
    """
    return quality.find_spikes(read_series_days(spark, inputs), factor)


def approx_sales_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile sales by month in a single pass, for tables too large for exact aggregation.

    Row counts are exact. Distinct store, item and series counts are accurate to about 1%, and the median, 95th and
    99th percentiles of sales to a tenth of a percentile.
    """
    return quality.monthly_profile(read_table(spark, inputs, "raw_sales_data"))


def approx_item_demand_ranges(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate typical per-store demand by item and weekday, as a guide for new stores.

    The median and the 2.5% and 97.5% quantiles are computed over the daily sales of all stores.
    """
    return quality.item_demand_ranges(read_series_days(spark, inputs))


def training_frames(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the model input columns ``ds`` and ``y`` for every series with at least 90 records.

    Records are counted before deduplication. ``position`` is each remaining row's number within its series, ordered by
    date. Missing dates are not filled.
    """
    return sales.build_training_frames(
        sales.deduplicate_sales(read_table(spark, inputs, "raw_sales_data"))
    )


def daily_sales_grid(
    spark: SparkSession, inputs: Inputs, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per series and date from its first sale through ``as_of``, for models that cannot handle gaps.

    Missing dates are zero-filled with ``observed`` set to false, so totals are unchanged.
    """
    return sales.fill_missing_days(read_series_days(spark, inputs), as_of)
