"""Schemas of the input tables and the tables maintained by the jobs.

A *store* is a restaurant and a *series* is a (store, item) pair. Timestamps are timezone-naive and represent UTC.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
FLOAT = FloatType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
DOUBLES = ArrayType(DoubleType())

SERIES_KEY = ["store", "item"]
SALES_KEY = [*SERIES_KEY, "date"]
FORECAST_KEY = [*SERIES_KEY, "forecast_date"]
FORECAST_VALUE_COLUMNS = ["yhat", "yhat_lower", "yhat_upper"]
MODEL_SCALAR_COLUMNS = ["y_scale", "k", "m", "sigma"]
MODEL_ARRAY_COLUMNS = ["changepoints_t", "delta", "beta"]
ENTITY_KEY = ["restaurant_id", "item_id"]
LAG_FEATURES = ["demand_lag_1", "demand_lag_7"]
WINDOW_FEATURES = [*LAG_FEATURES, "demand_rolling_mean_7", "demand_rolling_std_7"]
NUMERIC_FEATURES = [*WINDOW_FEATURES, "item_avg_quantity", "restaurant_avg_revenue"]
CALENDAR_FEATURES = ["day_of_week", "is_weekend"]


def table(**columns: DataType | tuple[DataType, str]) -> StructType:
    """Build a schema of nullable columns, each specified as a type or a (type, comment) tuple."""
    return StructType(
        [
            (
                StructField(name, spec[0], metadata={"comment": spec[1]})
                if isinstance(spec, tuple)
                else StructField(name, spec)
            )
            for name, spec in columns.items()
        ]
    )


SALES = table(
    date=(DATE, "Business day of the till total"),
    store=(BIGINT, "Restaurant that sold the item"),
    item=(BIGINT, "Menu item"),
    sales=(BIGINT, "Units sold that day, net of returns"),
    processing_timestamp=(TIMESTAMP, "When the row was loaded, in UTC"),
)

SALES_FEED = table(
    line_id=BIGINT, delivered_at=TIMESTAMP, date=TEXT, store=TEXT, item=TEXT, sales=TEXT
)

ORDERS = table(
    order_id=BIGINT,
    restaurant_id=BIGINT,
    customer_id=BIGINT,
    order_date=TIMESTAMP,
    total_amount=DOUBLE,
)

ORDER_ITEMS = table(
    order_id=BIGINT, item_id=BIGINT, item_name=TEXT, quantity=BIGINT, unit_price=DOUBLE
)

ORDER_LINES = StructType([*ORDERS, *ORDER_ITEMS[1:]])

FORECASTS = table(
    id=(BIGINT, "Identifier of the row"),
    created_at=(TIMESTAMP, "When the forecast was made, in UTC"),
    store=(BIGINT, "Restaurant that the forecast is for"),
    item=(BIGINT, "Menu item"),
    forecast_date=(DATE, "Day that the forecast is for"),
    yhat=(DOUBLE, "Expected units"),
    yhat_lower=(DOUBLE, "Lower end of the forecast interval"),
    yhat_upper=(DOUBLE, "Upper end of the forecast interval"),
    model_version=(TEXT, "Label of the model behind the forecast"),
)

SAVED_MODELS = table(
    model_id=BIGINT,
    run_id=BIGINT,
    created_at=TIMESTAMP,
    store=BIGINT,
    item=BIGINT,
    model_version=TEXT,
    first_date=DATE,
    last_date=DATE,
    **dict.fromkeys(MODEL_SCALAR_COLUMNS, DOUBLE),
    **dict.fromkeys(MODEL_ARRAY_COLUMNS, DOUBLES),
)

# The result of fitting one series. ``fitted`` holds the fitted value for each observation in the series' history.
FIT_RESULT = table(
    error=TEXT,
    converged=BooleanType(),
    n_obs=BIGINT,
    first_date=DATE,
    last_date=DATE,
    **dict.fromkeys(MODEL_SCALAR_COLUMNS, DOUBLE),
    **dict.fromkeys(MODEL_ARRAY_COLUMNS, DOUBLES),
    regressor_weights=DOUBLES,
    rmse=DOUBLE,
    input_example=ArrayType(table(ds=DATE, y=BIGINT)),
    fitted=DOUBLES,
)

# The warehouse's models table, one row per run and series. ``history`` and ``fitted`` are null unless a job retains them.
TRAINED_MODELS = table(
    model_id=BIGINT,
    run_id=TEXT,
    created_at=TIMESTAMP,
    store=BIGINT,
    item=BIGINT,
    model_version=TEXT,
    status=TEXT,
    reason=TEXT,
    history_rows=BIGINT,
    history=ArrayType(table(date=DATE, sales=BIGINT)),
    **{
        field.name: field.dataType
        for field in FIT_RESULT
        if field.name not in ("error", "converged")
    },
)

TRAINING_RUNS = table(
    run_id=BIGINT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    status=TEXT,
    params=ArrayType(table(name=TEXT, setting=TEXT)),
)


def _feature_schema(numeric_type: DataType) -> StructType:
    return table(
        **dict.fromkeys(ENTITY_KEY, TEXT),
        event_timestamp=TIMESTAMP,
        **dict.fromkeys(NUMERIC_FEATURES, numeric_type),
        **dict.fromkeys(CALENDAR_FEATURES, BIGINT),
    )


FEATURE_EXPORTS = _feature_schema(FLOAT)
COMPUTED_FEATURES = _feature_schema(DOUBLE)

FEATURE_LOOKUPS = table(
    lookup_id=BIGINT, restaurant_id=TEXT, item_id=TEXT, event_timestamp=TIMESTAMP
)

FORECAST_REQUESTS = table(
    request_id=BIGINT,
    received_at=TIMESTAMP,
    restaurant_id=TEXT,
    forecast_days=TEXT,
    item_ids=ArrayType(TEXT),
    start_date=TEXT,
)

RUN_LOG = table(
    run_id=TEXT,
    finished_at=TIMESTAMP,
    params=MapType(TEXT, TEXT),
    metrics=MapType(TEXT, DOUBLE),
)

INPUT_TABLES = {
    "raw_sales_data": SALES,
    "sales_feed": SALES_FEED,
    "raw_orders": ORDERS,
    "raw_order_items": ORDER_ITEMS,
    "forecasts": FORECASTS,
    "saved_models": SAVED_MODELS,
    "training_runs": TRAINING_RUNS,
    "demand_features": FEATURE_EXPORTS,
    "feature_lookups": FEATURE_LOOKUPS,
    "forecast_requests": FORECAST_REQUESTS,
}
