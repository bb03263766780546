"""Compare jobs that have exact results with their DuckDB reference queries, and run every job on empty tables."""

import inspect

import pytest

from tests.comparing import assert_matches_sql, connect_duckdb
from tillcast.cli import jobs
from tillcast.plans import (
    accuracy_sql,
    features_sql,
    forecasts_sql,
    models_sql,
    orders_sql,
    prediction_sql,
    sales_sql,
    training_sql,
)
from tillcast.streaming import results_sql


def needs_only_inputs(job):
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "inputs"]


JOBS = {name: job for name, job in jobs().items() if needs_only_inputs(job)}

BATCH_SQL = (
    accuracy_sql,
    features_sql,
    forecasts_sql,
    models_sql,
    orders_sql,
    prediction_sql,
    sales_sql,
    training_sql,
)

# Each reference query is named after its job in uppercase. Columns containing the current time are not compared.
STATEMENTS = {
    name: (getattr(module, name.upper()), [])
    for name in JOBS
    for module in (*BATCH_SQL, results_sql)
    if hasattr(module, name.upper())
} | {
    "sales_history_load": (sales_sql.LOADED_SALES, ["processing_timestamp"]),
    "forecast_notification_stream": (results_sql.LAST_NOTIFICATIONS, ["message"]),
}


def assert_job_matches_sql(spark, inputs, name):
    sql, ignored_columns = STATEMENTS[name]
    result = JOBS[name](spark, inputs).drop(*ignored_columns).toArrow()
    assert_matches_sql(result, connect_duckdb(inputs), sql)
    return result


@pytest.mark.parametrize("name", STATEMENTS)
def test_sample_tables(spark, sample, name):
    assert_job_matches_sql(spark, sample, name)


@pytest.mark.parametrize("name", STATEMENTS)
def test_edge_case_tables_with_hot_keys(spark, odd, hot_keys, name):
    assert assert_job_matches_sql(spark, odd, name).num_rows > 0


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(spark, empty, name):
    if name in STATEMENTS:
        assert_job_matches_sql(spark, empty, name)
    else:
        assert JOBS[name](spark, empty).collect() == []
