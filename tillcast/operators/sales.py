"""Clean and deduplicate raw point-of-sale reports into daily time series.

The sales table may contain multiple reports for the same day. These operators first deduplicate it to *daily sales*,
one row per series and date, keeping the latest complete report and breaking ties by the highest quantity. Reports are
never summed. Even a hot series is then bounded by the number of calendar days, so it is safe to sort, window or fit in
one task.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.functions.dates import day_start
from tillcast.functions.values import all_not_null
from tillcast.operators.skew import HotKeys, partition_count_for_rows
from tillcast.schemas import SALES_KEY, SERIES_KEY
from tillcast.settings import LOOKBACK_DAYS, MIN_HISTORY

PRECEDENCE = ["processing_timestamp", "sales"]


def by_date() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def series_window() -> WindowSpec:
    """Return an unbounded window over each series. It shares a single sort and pass with ``by_date``."""
    return by_date().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def filter_complete_rows(sales: DataFrame) -> DataFrame:
    """Keep rows with a non-null store, item, date and quantity."""
    return sales.filter(all_not_null(*SALES_KEY, "sales"))


def filter_lookback_window(
    sales: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep rows dated from ``lookback_days`` before ``as_of`` through ``as_of``, inclusive."""
    return sales.filter(
        F.col("date").between(as_of - timedelta(days=lookback_days), as_of)
    )


def filter_series(sales: DataFrame, store: int, item: int) -> DataFrame:
    """Keep the rows of a single series."""
    return sales.filter((F.col("store") == store) & (F.col("item") == item))


def sales_days(sales: DataFrame) -> DataFrame:
    """The sales days, each with the winner's ``processing_timestamp`` and the day's number of complete ``reports``.

    Days are shuffled independently of each other. Work that needs whole series should start from ``series_days``.
    """
    # Input is roughly ordered by date, so grouping by date first makes the aggregate's local sort much cheaper.
    return (
        filter_complete_rows(sales)
        .groupBy("date", *SERIES_KEY)
        .agg(F.max(F.struct(*PRECEDENCE)).alias("kept"), F.count("*").alias("reports"))
        .select(*SALES_KEY, "kept.sales", "kept.processing_timestamp", "reports")
    )


def deduplicate_sales(sales: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """The sales days, each with the winner's ``processing_timestamp`` and its series' number of ``history_rows``.

    They leave their one shuffle grouped by series and in date order, so windows, aggregates and joins per series
    need no other. Pass the ``hot`` series if they are known, to save the scan that finds them.
    """
    return select_latest_reports(preaggregate_hot_series(sales, hot))


def preaggregate_hot_series(sales: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return complete reports, with hot series pre-aggregated by day. ``reports`` counts each row's source rows."""
    reports = filter_complete_rows(sales).select(
        *SALES_KEY, "sales", "processing_timestamp", F.lit(1).alias("reports")
    )
    hot = (
        HotKeys.of(sales.filter(all_not_null(*SERIES_KEY)), SERIES_KEY)
        if hot is None
        else hot
    )
    return hot.route(reports, hot=sales_days)


def select_latest_reports(reports: DataFrame) -> DataFrame:
    """Keep the latest report per series and date, and add the series' total report count as ``history_rows``.

    Expects the output of ``preaggregate_hot_series``.
    """
    dedup_window = Window.partitionBy(*SERIES_KEY).orderBy("date", *PRECEDENCE)
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = reports.withColumns(
        {
            "superseded": F.lead("date").over(dedup_window).eqNullSafe(F.col("date")),
            "history_rows": F.sum("reports").over(unbounded_window),
        }
    )
    return flagged.filter(~F.col("superseded")).drop("superseded", "reports")


def sales_days_since(sales: DataFrame, start_date_df: DataFrame) -> DataFrame:
    """Return daily sales on or after the scalar date in ``start_date_df``. The filter lets the scan skip old files."""
    return sales_days(sales.filter(F.col("date") >= start_date_df.scalar()))


def summarize_series_history(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the date range and count (``history_rows``, including duplicates) of each series' complete reports."""
    sales_date = F.when(F.col("sales").isNotNull(), F.col("date"))
    return (
        sales.filter(all_not_null(*SERIES_KEY))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count(sales_date).alias("history_rows"),
            F.min(sales_date).alias("first_sales_date"),
            F.max(sales_date).alias("last_sales_date"),
            *extra_aggs,
        )
    )


def build_training_frames(days: DataFrame, min_rows: int = MIN_HISTORY) -> DataFrame:
    """Build the model inputs ``ds`` and ``y``, numbered by date, for series with at least ``min_rows`` reports.

    Expects the output of ``deduplicate_sales``.
    """
    return days.filter(F.col("history_rows") >= min_rows).select(
        *SERIES_KEY,
        day_start("date").alias("ds"),
        F.col("sales").alias("y"),
        F.row_number().over(by_date()).alias("position"),
    )


def fill_missing_days(days: DataFrame, end_date: date) -> DataFrame:
    """Zero-fill missing days from each series' first date through ``end_date``. ``observed`` flags the original rows.

    Each row is exploded over the gap that follows it, which avoids joining a calendar table.
    """
    gap_end = F.coalesce(F.date_sub(F.lead("date").over(by_date()), 1), F.lit(end_date))
    observed = F.col("offset") == 0
    return (
        days.filter(F.col("date") <= end_date)
        .withColumn("gap_end", gap_end)
        .select(
            *SERIES_KEY,
            "sales",
            F.posexplode(F.sequence("date", "gap_end")).alias("offset", "date"),
        )
        .select(
            *SALES_KEY,
            F.when(observed, F.col("sales")).otherwise(0).alias("sales"),
            observed.alias("observed"),
        )
    )


def repartition_for_gap_fill(days: DataFrame, end_date: date) -> DataFrame:
    """Repartition daily sales by series, sizing the partition count for the output of ``fill_missing_days``."""
    first_dates = (
        days.filter(F.col("date") <= end_date)
        .groupBy(*SERIES_KEY)
        .agg(F.min("date").alias("first"))
    )
    (filled_row_count,) = first_dates.agg(
        F.sum(F.datediff(F.lit(end_date), "first") + 1)
    ).first()
    return days.repartition(
        partition_count_for_rows(days.sparkSession, filled_row_count or 0), *SERIES_KEY
    )


def repartition_by_date_range(df: DataFrame) -> DataFrame:
    """Range-partition by date and series. Partitions are balanced as long as each key has few duplicates.

    Grouping by date and series then needs no further shuffle, and each task writes to only a few monthly partitions.
    """
    return df.repartitionByRange("date", *SERIES_KEY)


def merge_offers(history: DataFrame, updates: DataFrame, merge_id: str) -> DataFrame:
    """Upsert daily sales into ``history``. An existing row is replaced only if its timestamp is strictly older or null.

    Inserted and updated rows record ``merge_id`` and ``last_action``; all other rows are unchanged.
    """
    source = updates.select(
        *SALES_KEY,
        *PRECEDENCE,
        F.lit(merge_id).alias("merge_id"),
        F.lit(False).alias("stored"),
    )
    combined = history.withColumn("stored", F.lit(True)).unionByName(
        source, allowMissingColumns=True
    )
    latest = F.max(
        F.struct("processing_timestamp", "stored", "sales", "last_action", "merge_id")
    )
    action = (
        F.when(F.col("stored"), F.col("last_action"))
        .when(F.col("rivals") > 1, "updated")
        .otherwise("inserted")
    )
    return (
        repartition_by_date_range(combined)
        .groupBy("date", *SERIES_KEY)
        .agg(latest.alias("winner"), F.count("*").alias("rivals"))
        .select(*SALES_KEY, "winner.*", "rivals")
        .withColumn("last_action", action)
        .select(history.columns)
    )
