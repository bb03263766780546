"""Data quality reports on the size, completeness and coverage of the sales table."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import to_calendar_date, month_start
from tillcast.functions.values import ColumnOrName, all_not_null
from tillcast.operators.sales import (
    by_date,
    filter_complete_rows,
    summarize_series_history,
)
from tillcast.operators.skew import HotKeys
from tillcast.schemas import SALES_KEY, SERIES_KEY
from tillcast.settings import MIN_HISTORY
from tillcast.sources.locations import materialize

# Relative error is at most 1 / QUANTILE_ACCURACY for quantile ranks, and about 1.04 / sqrt(2 ** SKETCH_BITS) for
# distinct counts.
QUANTILE_ACCURACY = 1000
SKETCH_BITS = 14

# Spike detection: the window size in sales days on each side, and the threshold as a multiple of the window's spread.
SPIKE_NEIGHBOUR_DAYS = 7
SPIKE_FACTOR = 12.0

# Ratio of standard deviation to median absolute deviation for a normal distribution.
MAD_TO_STDDEV = 1.4826


def approx_quantiles(
    column: ColumnOrName, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return aggregates that estimate the named quantiles of a column from a single bounded-size sketch."""
    estimates = F.percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def _sales_range() -> list[Column]:
    return [F.min("sales").alias("sales_min"), F.max("sales").alias("sales_max")]


def sales_summary(sales: DataFrame) -> DataFrame:
    """Return a single row with the row count and the mean, minimum and maximum sales."""
    return sales.agg(
        F.count("*").alias("row_count"),
        F.avg("sales").alias("sales_mean"),
        *_sales_range(),
    )


def quality_report(sales: DataFrame) -> DataFrame:
    """Profile the raw table in a single scan, returning one row. A null store or item counts as one distinct value."""

    def count_distinct_with_null(key: str) -> Column:
        return (
            F.count_distinct(key) + (F.count(key) < F.count("*")).cast("bigint")
        ).alias(f"{key}_count")

    return sales.agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_distinct_with_null("store"),
        count_distinct_with_null("item"),
        F.count("date").alias("total_dates"),
        F.count("store").alias("total_stores"),
        F.count("item").alias("total_items"),
        F.count("sales").alias("total_sales"),
        F.try_divide(F.count("sales"), F.count("*")).alias("completeness"),
        F.avg("sales").alias("sales_mean"),
        F.stddev_samp("sales").alias("sales_stddev"),
        *_sales_range(),
    )


def series_coverage(
    sales: DataFrame, max_store: int | None = None, max_item: int | None = None
) -> DataFrame:
    """Materialize ``summarize_series_history`` with the count and date range of all rows, including incomplete ones."""
    for key, limit in (("store", max_store), ("item", max_item)):
        if limit is not None:
            sales = sales.filter(F.col(key) <= limit)
    coverage_aggs = (
        F.count("*").alias("record_count"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
    )
    return materialize(
        summarize_series_history(sales, *coverage_aggs), "series_coverage"
    )


def readiness_report(coverage: DataFrame, min_days: int = MIN_HISTORY) -> DataFrame:
    """Report each ``series_coverage`` row's date span, whether it reaches ``min_days``, and how many series do."""
    spans = (
        coverage.select(*SERIES_KEY, "record_count", "start_date", "end_date")
        .withColumn("days_of_data", F.datediff("end_date", "start_date") + 1)
        .withColumn(
            "ready", F.coalesce(F.col("days_of_data") >= min_days, F.lit(False))
        )
    )
    totals = spans.agg(
        F.struct(F.count_if("ready").alias("ready"), F.count("*").alias("total"))
    ).scalar()
    return spans.withColumns(
        {"ready_series": totals["ready"], "total_series": totals["total"]}
    )


def find_duplicate_days(sales: DataFrame) -> DataFrame:
    """Find duplicate sales keys, reporting how their values differ and which value deduplication keeps."""
    complete_sales = filter_complete_rows(sales)
    key_window = Window.partitionBy("date", *SERIES_KEY)

    def keep_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("repeated", F.count("*").over(key_window) > 1)
            .filter("repeated")
            .drop("repeated")
        )

    # Nearly all keys are unique. Filtering them out first reduces the shuffle for both aggregations.
    return (
        HotKeys.of(complete_sales, SALES_KEY)
        .route(complete_sales, ordinary=keep_duplicates)
        .groupBy(*SALES_KEY, "sales")
        .agg(
            F.count("*").alias("reports"), F.max("processing_timestamp").alias("newest")
        )
        .groupBy(*SALES_KEY)
        .agg(
            F.sum("reports").alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.min("sales").alias("min_sales"),
            F.max("sales").alias("max_sales"),
            F.max(F.struct("newest", "sales"))["sales"].alias("kept_sales"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_outages(sales: DataFrame, as_of: date) -> DataFrame:
    """Find each store's date gaps between its first record and ``as_of``, flagging those still ``ongoing``."""
    store_sales = sales.filter(all_not_null("store") & (F.col("date") <= as_of))
    # Add a sentinel date the day after as_of so that trailing gaps are detected.
    with_sentinel = store_sales.withColumn(
        "date", F.explode(F.array("date", F.date_add(F.lit(as_of), 1)))
    )
    return find_gaps(with_sentinel, ["store"]).withColumn(
        "ongoing", F.col("gap_end") == as_of
    )


def find_gaps(sales: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Find each range of consecutive missing dates between two observed dates, per ``keys`` (by default, per series).

    Dates are shuffled as 64-day bitmasks, which also deduplicates them.
    """
    epoch_day = F.unix_date("date")
    buckets = sales.groupBy(
        *keys, (epoch_day - F.pmod(epoch_day, F.lit(64))).alias("first_day")
    )
    masks = buckets.agg(F.bit_or(_bit_mask(epoch_day)).alias("mask"))
    # A day with both its neighbours present cannot border a gap.
    mask = F.col("mask")
    interior_mask = mask.bitwiseAND(F.shiftleft(mask, 1)).bitwiseAND(
        F.shiftrightunsigned(mask, 1)
    )
    boundary_dates = (
        masks.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.getbit(mask.bitwiseXOR(interior_mask), "offset") == 1)
        .select(
            *keys,
            F.date_from_unix_date(F.col("first_day") + F.col("offset")).alias("date"),
            (F.getbit(F.shiftleft(mask, 1), "offset") == 0).alias("opens_run"),
        )
    )
    return (
        boundary_dates.withColumn(
            "gap_start",
            F.date_add(
                F.lag("date").over(Window.partitionBy(*keys).orderBy("date")), 1
            ),
        )
        .filter(F.col("opens_run") & (F.col("gap_start") < F.col("date")))
        .select(
            *keys,
            "gap_start",
            F.date_sub("date", 1).alias("gap_end"),
            F.datediff("date", "gap_start").alias("missing_days"),
        )
    )


def find_spikes(daily_sales: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Find days whose sales deviate from the median of neighbouring sales days by over ``factor`` times the spread.

    The spread is based on the neighbours' median absolute deviation, so nearby outliers cannot mask each other. It is
    floored at the Poisson standard deviation to allow for random variation in counts. A day consistent with the three
    or more days on one side of it is treated as a level shift, not a spike. Single-day series are never flagged.
    """

    def array_median(name: str) -> Column:
        size = F.size(name)
        return (
            F.get(name, F.shiftright(size - 1, 1)) + F.get(name, F.shiftright(size, 1))
        ) / 2

    def collect_neighbours(shift: Callable[..., Column]) -> Column:
        shifted_sales = (
            shift("sales", offset + 1).over(by_date()).cast("double")
            for offset in range(SPIKE_NEIGHBOUR_DAYS)
        )
        return F.sort_array(F.array_compact(F.array(*shifted_sales)))

    def is_consistent_with(name: str) -> Column:
        return (F.size(name) >= 3) & (
            2 * F.abs(F.col("sales") - array_median(name)) < deviation
        )

    local_median = F.col("usual_sales")
    deviation = F.abs(F.col("sales") - F.col("usual_sales"))
    poisson_stddev = F.sqrt(F.abs(local_median) + 1)
    return (
        daily_sales.withColumns(
            {"before": collect_neighbours(F.lag), "after": collect_neighbours(F.lead)}
        )
        .withColumn("nearby", F.sort_array(F.concat("before", "after")))
        .withColumn("usual_sales", array_median("nearby"))
        # The generator blocks predicate pushdown, so the arrays are computed once instead of inlined into each filter.
        .select(
            *SALES_KEY,
            "sales",
            F.inline(F.array(F.struct("before", "after", "nearby", "usual_sales"))),
        )
        .filter(
            (deviation > factor * poisson_stddev)
            & ~is_consistent_with("before")
            & ~is_consistent_with("after")
        )
        .withColumn(
            "deviations",
            F.sort_array(
                F.transform("nearby", lambda units: F.abs(units - local_median))
            ),
        )
        .withColumn(
            "spread",
            F.greatest(MAD_TO_STDDEV * array_median("deviations"), poisson_stddev),
        )
        .select(
            *SALES_KEY,
            "sales",
            "usual_sales",
            "spread",
            (deviation / F.col("spread")).alias("distance"),
        )
        .filter(F.col("distance") > factor)
    )


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(position, F.lit(64)).cast("int")
    )


def monthly_profile(sales: DataFrame) -> DataFrame:
    """Compute each month's exact row count, and approximate distinct key counts and sales quantiles.

    Sketches are shuffled instead of raw rows.
    """

    def approx_distinct(column: ColumnOrName) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))

    return (
        sales.filter(all_not_null("date"))
        .groupBy(month_start("date").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            approx_distinct("store").alias("store_count"),
            approx_distinct("item").alias("item_count"),
            approx_distinct(
                F.when(all_not_null(*SERIES_KEY), F.xxhash64(*SERIES_KEY))
            ).alias("series_count"),
            *approx_quantiles(
                "sales", {"sales_p50": 0.5, "sales_p95": 0.95, "sales_p99": 0.99}
            ),
        )
    )


def item_demand_ranges(daily_sales: DataFrame) -> DataFrame:
    """Estimate the median and central 95% range of daily sales per item and weekday, across all stores."""
    return daily_sales.groupBy("item", F.weekday("date").alias("day_of_week")).agg(
        F.count("*").alias("days"),
        *approx_quantiles(
            "sales", {"sales_low": 0.025, "sales_median": 0.5, "sales_high": 0.975}
        ),
    )


def load_tallies(sales: DataFrame) -> DataFrame:
    """Compute partial aggregates per load date and block of 64 store ids, for a batch or streaming DataFrame.

    Streaming does not support distinct aggregations, so a bitmask tracks stores to give an exact count with little state.
    """
    return (
        sales.filter(all_not_null("processing_timestamp"))
        .withColumn("load_date", to_calendar_date("processing_timestamp"))
        .groupBy("load_date", F.shiftright("store", 6).alias("store_block"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~all_not_null(*SALES_KEY, "sales")).alias("incomplete_rows"),
            F.count_if(F.col("sales") < 0).alias("negative_rows"),
            F.count_if(F.datediff("load_date", "date") > 1).alias("late_rows"),
            F.bit_or(_bit_mask(F.col("store"))).alias("stores_seen"),
            F.count("sales").alias("sales_count"),
            F.sum(F.col("sales").cast("double")).alias("sales_sum"),
            *_sales_range(),
        )
    )


def load_report(partial_aggregates: DataFrame) -> DataFrame:
    """Roll up the output of ``load_tallies`` into a data quality report per load date."""
    return partial_aggregates.groupBy("load_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "incomplete_rows", "negative_rows", "late_rows")
        ),
        F.coalesce(F.sum(F.bit_count("stores_seen")), F.lit(0)).alias("store_count"),
        F.try_divide(F.sum("sales_sum"), F.sum("sales_count")).alias("sales_mean"),
        F.min("sales_min").alias("sales_min"),
        F.max("sales_max").alias("sales_max"),
    )
