"""Input readers shared by multiple job modules."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.sales import deduplicate_sales
from tillcast.schemas import SALES_KEY
from tillcast.sources.inputs import Inputs, read_table


def read_series_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the sales table, deduplicated to one row per series and date and partitioned by series."""
    return deduplicate_sales(read_table(spark, inputs, "raw_sales_data")).select(
        *SALES_KEY, "sales"
    )


def read_order_tables(
    spark: SparkSession, inputs: Inputs
) -> tuple[DataFrame, DataFrame]:
    """Read the raw orders and order items tables."""
    return read_table(spark, inputs, "raw_orders"), read_table(
        spark, inputs, "raw_order_items"
    )
