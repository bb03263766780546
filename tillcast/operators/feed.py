"""Parsing and validation of the raw sales feed, whose fields arrive as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.parsing import (
    parse_day_ignoring_time,
    parse_digits,
    parse_units,
)
from tillcast.functions.values import all_not_null

_FIELD_PARSERS = {
    "date": parse_day_ignoring_time,
    "store": parse_digits,
    "item": parse_digits,
    "sales": parse_units,
}


def _parsed_columns() -> dict[str, Column]:
    return {name: parser(F.trim(name)) for name, parser in _FIELD_PARSERS.items()}


def parse_valid_lines(feed: DataFrame) -> DataFrame:
    """Return the lines whose four fields all parse as sales rows, with the delivery time as ``processing_timestamp``."""
    # Use a generator so the fields are parsed once. Predicate pushdown would copy a plain projection into the filter.
    fields = F.inline(
        F.array(
            F.struct(*(value.alias(name) for name, value in _parsed_columns().items()))
        )
    )
    return feed.select(
        fields, F.col("delivered_at").alias("processing_timestamp")
    ).filter(all_not_null(*_FIELD_PARSERS))


def rejected_lines(feed: DataFrame) -> DataFrame:
    """Return the lines that fail to parse, exactly as delivered, with the invalid field names in ``bad_fields``."""
    bad_fields = F.array_compact(
        F.array(
            *(F.when(value.isNull(), name) for name, value in _parsed_columns().items())
        )
    )
    return feed.filter(~all_not_null(*_parsed_columns().values())).withColumn(
        "bad_fields", bad_fields
    )
