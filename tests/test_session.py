"""Tests for Spark session defaults and concurrent step execution."""

import pytest

from tests.conftest import SESSION_ZONE
from tillcast.session import SQL_DEFAULTS, run_concurrently


def test_defaults_apply_only_to_unset_config_keys(spark):
    expected = SQL_DEFAULTS | {"spark.sql.session.timeZone": SESSION_ZONE}
    assert {key: spark.conf.get(key) for key in SQL_DEFAULTS} == expected


def test_failing_step_raises_after_other_steps_finish(spark):
    completed_results = []
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: completed_results.append(spark.range(4).count()),
        )
    assert completed_results == [4]
