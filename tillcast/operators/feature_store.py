"""Point-in-time retrieval of stored features. Entity ids are strings and must match exactly."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import dates
from tillcast.functions.parsing import parse_id
from tillcast.functions.values import all_not_null, finite_or_null, hash_bucket
from tillcast.operators.as_of import as_of_join
from tillcast.operators.sales import (
    by_date,
    preaggregate_hot_series,
    select_latest_reports,
)
from tillcast.operators.skew import HotKeys, keep_max_per_key, salted_join
from tillcast.schemas import (
    CALENDAR_FEATURES,
    ENTITY_KEY,
    LAG_FEATURES,
    NUMERIC_FEATURES,
    SALES_KEY,
    SERIES_KEY,
)
from tillcast.settings import FEATURE_TTL_DAYS

RESTAURANT_BUCKETS = 100
ITEM_BUCKETS = 50

# Default values for missing features in a prediction vector, and the constant used as its last element.
FEATURE_DEFAULTS = {
    "demand_lag_1": 25.0,
    "demand_lag_7": 30.0,
    "demand_rolling_mean_7": 28.0,
    "demand_rolling_std_7": 5.0,
    "item_avg_quantity": 40.0,
    "restaurant_avg_revenue": 15000.0,
}
LAST_SLOT = 100.0


def _is_within_ttl(as_of: Column, ttl_days: int) -> Column:
    return F.col("version.feature_timestamp") >= as_of - dates.days(ttl_days)


def features_as_of(
    lookups: DataFrame,
    features: DataFrame,
    feature_names: Sequence[str] = LAG_FEATURES,
    ttl_days: int = FEATURE_TTL_DAYS,
) -> DataFrame:
    """Add the named features and their ``feature_timestamp`` from the latest row at or before each lookup's timestamp.

    They are null if no row falls within ``ttl_days``. Ties go to the largest values, in ``feature_names`` order.
    """
    versions = features.select(
        *ENTITY_KEY, F.col("event_timestamp").alias("feature_timestamp"), *feature_names
    )
    return (
        as_of_join(
            lookups,
            versions,
            ENTITY_KEY,
            "event_timestamp",
            "feature_timestamp",
            ["lookup_id"],
        )
        .withColumn(
            "version",
            F.when(
                _is_within_ttl(F.col("event_timestamp"), ttl_days), F.col("version")
            ),
        )
        .select(*lookups.columns, "version.*")
    )


def with_stored_lags(
    sales: DataFrame, features: DataFrame, ttl_days: int = FEATURE_TTL_DAYS
) -> DataFrame:
    """Return daily sales with lag features as of the start of each day, and a ``status`` of found, expired or missing."""
    versions = features.select(
        *(
            parse_id(entity_col).alias(series_col)
            for entity_col, series_col in zip(ENTITY_KEY, SERIES_KEY)
        ),
        F.col("event_timestamp").alias("feature_timestamp"),
        *LAG_FEATURES,
    )
    # Join features before deduplicating each day's reports, so that both steps share one shuffle.
    reports = preaggregate_hot_series(sales).withColumn(
        "day_start", dates.day_start("date")
    )
    joined = as_of_join(
        reports,
        versions,
        SERIES_KEY,
        "day_start",
        "feature_timestamp",
        hot=HotKeys.of(versions, SERIES_KEY),
    )
    is_fresh = _is_within_ttl(F.col("day_start"), ttl_days)
    return (
        select_latest_reports(joined)
        .withColumns(
            {
                "status": F.when(is_fresh, "found")
                .when(~is_fresh, "expired")
                .otherwise("missing"),
                "version": F.when(is_fresh, F.col("version")),
            }
        )
        .select(*SALES_KEY, "sales", "status", "version.*")
    )


def feature_health_by_store(sales_with_lags: DataFrame) -> DataFrame:
    """Summarise feature availability, age and error per store from the output of ``with_stored_lags``.

    ``lag_1_mae`` compares the stored ``demand_lag_1`` with the previous day's actual sales, where both are known.
    """
    has_previous_day = F.datediff("date", F.lag("date").over(by_date())) == 1
    previous_day_sales = F.when(has_previous_day, F.lag("sales").over(by_date()))
    return (
        sales_with_lags.withColumn(
            "lag_1_error",
            finite_or_null("demand_lag_1").cast("double") - previous_day_sales,
        )
        .groupBy("store")
        .agg(
            *(
                F.count_if(F.col("status") == status).alias(f"{status}_days")
                for status in ("found", "expired", "missing")
            ),
            F.avg(
                F.datediff("date", dates.to_calendar_date("feature_timestamp"))
            ).alias("mean_age_days"),
            F.avg(F.abs("lag_1_error")).alias("lag_1_mae"),
        )
    )


def build_prediction_vectors(lookups: DataFrame, features: DataFrame) -> DataFrame:
    """Build the twelve model inputs for each lookup without nulls: two hashed ids and ten values in ``other_slots``."""
    event_date = dates.to_calendar_date("event_timestamp")
    imputed_features = [
        F.coalesce(finite_or_null(name), F.lit(FEATURE_DEFAULTS[name]))
        for name in NUMERIC_FEATURES
    ]
    feature_array = F.array(
        F.weekday(event_date),
        F.month(event_date),
        dates.is_weekend(event_date),
        *imputed_features,
        F.lit(LAST_SLOT),
    )
    return features_as_of(
        lookups.filter(all_not_null(*lookups.columns)), features, NUMERIC_FEATURES
    ).select(
        "lookup_id",
        hash_bucket("restaurant_id", RESTAURANT_BUCKETS).alias("restaurant_bucket"),
        hash_bucket("item_id", ITEM_BUCKETS).alias("item_bucket"),
        feature_array.alias("other_slots"),
    )


def current_features(
    features: DataFrame, as_of: datetime, ttl_days: int = FEATURE_TTL_DAYS
) -> DataFrame:
    """Return the latest unexpired row per restaurant and item at ``as_of``. Ties go to the largest feature values."""
    as_of_ts = dates.timestamp(as_of)
    unexpired = features.filter(
        all_not_null(*ENTITY_KEY)
        & F.col("event_timestamp").between(as_of_ts - dates.days(ttl_days), as_of_ts)
    )
    return keep_max_per_key(
        unexpired,
        ENTITY_KEY,
        ["event_timestamp", *NUMERIC_FEATURES, *CALENDAR_FEATURES],
    )


def with_online_lags(
    lookups: DataFrame, snapshot: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the lag features and their timestamp from a ``current_features`` snapshot, ignoring the lookup timestamp."""
    online_features = snapshot.select(
        *ENTITY_KEY,
        F.col("event_timestamp").alias("online_timestamp"),
        *(F.col(name).alias(name.replace("demand", "online")) for name in LAG_FEATURES),
    )
    return salted_join(lookups, online_features, ENTITY_KEY, ["lookup_id"], "left", hot)
