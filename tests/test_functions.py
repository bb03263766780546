"""Tests for column expressions on individual values. The malformed strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.building import at
from tillcast.functions import dates, values


def evaluate_on_literals(spark, column_fn, inputs):
    def to_literal(value):
        if isinstance(value, datetime):
            return dates.timestamp(value)
        return F.lit(list(value) if isinstance(value, tuple) else value)

    return list(
        spark.range(1)
        .select([column_fn(to_literal(value)) for value in inputs])
        .first()
    )


def test_hash_buckets_are_deterministic_and_uniformly_distributed(spark):
    assert evaluate_on_literals(
        spark, lambda text: values.hash_bucket(text, 100), ["restaurant_123"]
    ) == [9]
    assert evaluate_on_literals(
        spark, lambda text: values.hash_bucket(text, 50), ["item_001"]
    ) == [19]
    bucket_sizes = dict(
        spark.range(50_000).groupBy(values.hash_bucket("id", 50)).count().collect()
    )
    assert bucket_sizes == pytest.approx(dict.fromkeys(range(50), 1000), rel=0.15)


def test_horizon_below_one_day_is_rejected(spark):
    with pytest.raises(ValueError, match="horizon"):
        dates.horizon_dates("date", 0)
