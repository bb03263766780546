"""Jobs that compute demand features, maintain the feature tables, and run point-in-time feature lookups."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import timestamp
from tillcast.operators import feature_store, features
from tillcast.operators.sales import sales_days, deduplicate_sales
from tillcast.operators.skew import HotKeys, tasks_sized_for
from tillcast.plans.readers import read_order_tables, read_series_days
from tillcast.schemas import (
    BIGINT,
    COMPUTED_FEATURES,
    DATE,
    DOUBLE,
    ENTITY_KEY,
    FEATURE_EXPORTS,
    SALES_KEY,
    WINDOW_FEATURES,
    table,
)
from tillcast.session import run_concurrently
from tillcast.settings import (
    DEFAULT_AS_OF,
    HISTORY_START,
    NIGHTLY_RUN_TIME,
    training_day,
)
from tillcast.sources.feature_files import read_feature_files
from tillcast.sources.inputs import Inputs, read_table
from tillcast.sources.locations import materialize
from tillcast.sources.snapshot_table import upsert_by
from tillcast.sources.warehouse import Warehouse

SALES_FEATURES = table(
    store=BIGINT,
    item=BIGINT,
    date=DATE,
    sales=BIGINT,
    **dict.fromkeys(WINDOW_FEATURES, DOUBLE)
)

LAST_TRAINING = datetime.combine(training_day(DEFAULT_AS_OF), NIGHTLY_RUN_TIME)


def _end_of_day(day: date) -> datetime:
    return datetime.combine(day + timedelta(days=1), time())


def demand_window_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Add 1-day and 7-day lags and the 7-day rolling mean and standard deviation to each series' daily sales.

    Windows span calendar days and exclude the current day to prevent target leakage. A feature is null if its input
    days are missing.
    """
    return features.with_window_features(read_series_days(spark, inputs))


def calendar_features(
    spark: SparkSession, inputs: Inputs, *, growth_origin: date = HISTORY_START
) -> DataFrame:
    """Add date parts and the chain's standard weekend, holiday, annual and growth effects to each sales day.

    ``base_units`` is the day's sales with those effects removed, which makes days comparable.
    """
    return features.with_calendar_features(
        read_series_days(spark, inputs), growth_origin
    ).drop("sales")


def feature_table_build(
    spark: SparkSession, inputs: Inputs, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the order feature table, with one row per restaurant, item and day that has orders.

    Each row holds lag and rolling demand, item and restaurant running averages, and the weekday. Features use only
    earlier days' data, so they were available at the row's ``event_timestamp`` (midnight at the start of the day).
    """
    feature_table = (warehouse or Warehouse(spark)).snapshot_table(
        "order_features", COMPUTED_FEATURES
    )
    orders, order_items = read_order_tables(spark, inputs)
    with tasks_sized_for(order_items):
        feature_table.replace(features.order_features(orders, order_items))
    return feature_table.read()


def load_feature_files(
    warehouse: Warehouse, input_dir: str, batch_id: str
) -> DataFrame:
    """Load a batch of CSV exports into the feature table, and quarantine rows that are malformed or lack a key.

    Reloading the same ``batch_id`` overwrites that batch. Returns the batch's stored rows.
    """
    # Parse once, with all columns, so both outputs agree on which rows are malformed.
    parsed_rows = materialize(
        read_feature_files(warehouse.spark, input_dir), "feature_files"
    )
    is_valid = F.col("reason").isNull()
    loaded_rows, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.snapshot_table("demand_features", FEATURE_EXPORTS).put(
            batch_id, parsed_rows.filter(is_valid)
        ),
        lambda: warehouse.save_report(
            "demand_features_quarantine", batch_id, parsed_rows.filter(~is_valid)
        ),
    )
    return loaded_rows


def feature_backfill(
    spark: SparkSession,
    inputs: Inputs,
    *,
    since: datetime = LAST_TRAINING,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert lag and rolling features for sales loaded at or after ``since``, and return the changed rows.

    Assumes the table covers all sales loaded before ``since``; the first run initializes it from those sales. Later
    runs read only the newly loaded sales and the partitions within a week of them, and rewrite only changed partitions.
    """
    sales = read_table(spark, inputs, "raw_sales_data")
    is_new = F.col("processing_timestamp") >= timestamp(since)
    feature_table = (warehouse or Warehouse(spark)).dated_table(
        "sales_features", SALES_FEATURES, "date"
    )
    if not feature_table.exists():
        historical_sales = sales.filter(
            F.col("processing_timestamp").isNull() | ~is_new
        )
        feature_table.replace(
            features.with_window_features(deduplicate_sales(historical_sales))
        )

    new_sales = sales.filter(is_new)
    existing_features = feature_table.read(
        feature_table.parts_of(features.feature_dependency_dates(new_sales))
    )
    changes = materialize(
        features.compute_feature_upserts(existing_features, sales_days(new_sales)),
        "feature_changes",
    )
    feature_table.merge(changes.drop("action"), upsert_by(SALES_KEY))
    return changes


def online_feature_snapshot(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = DEFAULT_AS_OF,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain a snapshot of the latest feature row per restaurant and item for low-latency lookups.

    Upserts each key's latest export as of the end of ``as_of``, and deletes keys whose latest row is more than 365 days
    old.
    """
    snapshot = (warehouse or Warehouse(spark)).snapshot_table(
        "online_features", FEATURE_EXPORTS
    )
    snapshot.merge(
        read_table(spark, inputs, "demand_features"),
        lambda existing, exports: feature_store.current_features(
            existing.unionByName(exports), _end_of_day(as_of)
        ),
    )
    return snapshot.read()


def point_in_time_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Join each lookup to the two lag features as of its timestamp.

    Values come from the latest feature row at most 365 days before the lookup, or are null if there is none. Later rows
    are never used, which prevents data leakage in training sets.
    """
    return feature_store.features_as_of(
        read_table(spark, inputs, "feature_lookups"),
        read_table(spark, inputs, "demand_features"),
    )


def stored_feature_lookups(
    spark: SparkSession,
    inputs: Inputs,
    *,
    warehouse: Warehouse,
    as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return point-in-time and online features for each lookup from the table written by ``feature_table_build``.

    Online features come from ``online_order_features``, which is first refreshed to the end of ``as_of``.
    """
    offline_features = warehouse.read("order_features")
    lookups = read_table(spark, inputs, "feature_lookups")
    online_table = warehouse.snapshot_table("online_order_features", COMPUTED_FEATURES)
    with tasks_sized_for(offline_features):
        online_table.replace(
            feature_store.current_features(offline_features, _end_of_day(as_of))
        )
    enriched_lookups = feature_store.features_as_of(lookups, offline_features)
    return feature_store.with_online_lags(
        enriched_lookups, online_table.read(), HotKeys.of(lookups, ENTITY_KEY)
    )


def orders_to_feature_lookups(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = DEFAULT_AS_OF,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the feature store pipeline end to end: compute features from orders, store them, and serve lookups.

    Each lookup gets lag features as of its own timestamp and as of the end of ``as_of``.
    """
    warehouse = warehouse or Warehouse(spark)
    feature_table_build(spark, inputs, warehouse=warehouse)
    return stored_feature_lookups(spark, inputs, warehouse=warehouse, as_of=as_of)


def prediction_feature_vectors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the 12 model inputs for each lookup with non-null IDs and timestamp.

    The inputs are the hash buckets of the two IDs, then weekday, month and weekend flag, the six numeric features as of
    the lookup timestamp, and a constant. Missing features are imputed with fixed defaults.
    """
    return feature_store.build_prediction_vectors(
        read_table(spark, inputs, "feature_lookups"),
        read_table(spark, inputs, "demand_features"),
    )


def sales_with_stored_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build a training set by joining daily sales to the stored lag features as of the start of each day.

    ``status`` indicates whether the feature row was found, expired or missing.
    """
    return feature_store.with_stored_lags(
        read_table(spark, inputs, "raw_sales_data"),
        read_table(spark, inputs, "demand_features"),
    )


def stored_feature_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report feature coverage, freshness and consistency with point-of-sale data for each store.

    Features come from an external system, and stale or inconsistent values silently degrade predictions.
    """
    return feature_store.feature_health_by_store(
        sales_with_stored_features(spark, inputs)
    )
