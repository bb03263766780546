"""Streaming jobs for orders and order lines: daily sales per series and daily revenue per restaurant.

Duplicates and join matches can arrive arbitrarily late, so each batch's new rows are appended to a log. A batch reads
only the log partitions that cover its order IDs or dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import to_calendar_date
from tillcast.operators.orders import (
    daily_revenue,
    distinct_orders,
    line_totals,
    roll_up,
)
from tillcast.schemas import BIGINT, DATE, DOUBLE, ORDERS, SALES_KEY, table
from tillcast.session import run_concurrently
from tillcast.sources.inputs import Inputs, read_stream
from tillcast.sources.locations import materialize
from tillcast.sources.snapshot_table import sum_by, reduce_by
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming.batch_log import BatchLog
from tillcast.streaming.runner import AVAILABLE_NOW, Pace, run_stream

LINE_TOTALS = table(order_id=BIGINT, item_id=BIGINT, units=BIGINT, lines=BIGINT)
DAILY_SALES = table(
    date=DATE, store=BIGINT, item=BIGINT, sales=BIGINT, line_count=BIGINT
)
DAILY_REVENUE = table(
    restaurant_id=BIGINT, date=DATE, order_count=BIGINT, revenue=DOUBLE
)

# The logs are partitioned into blocks of 2 ** ID_BLOCK_BITS consecutive order IDs. Block numbers are taken modulo
# ID_BLOCKS, so non-sequential IDs cannot create one directory per ID.
ID_BLOCK_BITS = 16
ID_BLOCKS = 4096


def stream_daily_sales(
    spark: SparkSession,
    inputs: Inputs,
    *,
    pace: Pace = AVAILABLE_NOW,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally aggregate units ordered per day, store and item from the order and order line streams.

    A line is counted once both it and its order have arrived, whichever comes first. Orders are deduplicated.
    """
    warehouse = warehouse or Warehouse(spark)
    block = F.pmod(F.shiftright("order_id", ID_BLOCK_BITS), ID_BLOCKS)
    order_log = BatchLog(warehouse.root / "daily_sales_orders", ORDERS, block)
    line_log = BatchLog(warehouse.root / "daily_sales_lines", LINE_TOTALS, block)
    sales_table = warehouse.dated_table("daily_sales", DAILY_SALES, "date")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        blocks = order_log.blocks_of(batch)
        order_ids = batch.select("order_id").distinct()
        old_orders = order_log.before(batch_id, blocks).join(
            order_ids, "order_id", "left_semi"
        )
        old_lines = line_log.before(batch_id, blocks).join(
            order_ids, "order_id", "left_semi"
        )
        orders = distinct_orders(
            batch.filter("is_order AND order_id IS NOT NULL").select(ORDERS.names)
        )
        new_orders, new_lines = run_concurrently(
            spark,
            lambda: _materialize_and_log(
                order_log, batch_id, orders.subtract(old_orders)
            ),
            lambda: _materialize_and_log(
                line_log, batch_id, line_totals(batch.filter("NOT is_order"))
            ),
        )
        # Count each (order, line) pair once, in the batch where the second side of the join arrives.
        increments = roll_up(new_orders, old_lines.unionByName(new_lines)).unionByName(
            roll_up(old_orders, new_lines)
        )
        sales_table.merge(increments, reduce_by(SALES_KEY, sum_by(SALES_KEY)), batch_id)

    order_stream = read_stream(spark, inputs, "raw_orders", pace.max_files).withColumn(
        "is_order", F.lit(True)
    )
    line_stream = read_stream(
        spark, inputs, "raw_order_items", pace.max_files
    ).withColumn("is_order", F.lit(False))
    combined_stream = order_stream.unionByName(line_stream, allowMissingColumns=True)
    run_stream(combined_stream, process_batch, warehouse, "daily_sales", pace)
    return sales_table.read()


def stream_restaurant_revenue(
    spark: SparkSession,
    inputs: Inputs,
    *,
    pace: Pace = AVAILABLE_NOW,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally aggregate order count and revenue per restaurant and day.

    An order that matches an earlier one in every column is dropped as a duplicate, no matter how late it arrives.
    """
    warehouse = warehouse or Warehouse(spark)
    order_log = BatchLog(
        warehouse.root / "daily_revenue_orders", ORDERS, to_calendar_date("order_date")
    )
    revenue_table = warehouse.dated_table("daily_revenue", DAILY_REVENUE, "date")
    key_cols = ["restaurant_id", "date"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_orders = distinct_orders(batch).subtract(
            order_log.before(batch_id, order_log.blocks_of(batch))
        )
        increments = daily_revenue(
            _materialize_and_log(order_log, batch_id, new_orders)
        ).fillna({"revenue": 0.0})
        revenue_table.merge(increments, reduce_by(key_cols, sum_by(key_cols)), batch_id)

    run_stream(
        read_stream(spark, inputs, "raw_orders", pace.max_files),
        process_batch,
        warehouse,
        "daily_revenue",
        pace,
    )
    return revenue_table.read()


def _materialize_and_log(
    batch_log: BatchLog, batch_id: int, df: DataFrame
) -> DataFrame:
    """Materialize a batch's new rows to avoid recomputation, append them to the batch log, and return them."""
    df = materialize(df, "new_rows")
    batch_log.append(batch_id, df)
    return df
