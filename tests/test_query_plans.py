"""Tests for physical query plans: shuffle counts, scan pushdown and placement of Python operators."""

import re

import pytest

from tests.building import at, day, write_tables
from tests.comparing import assert_equal_tables
from tillcast.operators import skew
from tillcast.plans import evaluation, features, models, prediction, sales
from tillcast.sources.inputs import read_table
from tillcast.sources.snapshot_table import upsert_by

SHUFFLE_PATTERN = r"Exchange (?!SinglePartition)"
PYTHON_OPERATOR_PATTERN = r"MapInArrow|ArrowEvalPython|BatchEvalPython|InPandas"


@pytest.fixture
def plan_of(spark, sample, capsys, written):
    """Yield a helper that explains every DataFrame a job writes or returns, with automatic broadcast joins disabled."""

    def explain_job(job, inputs=sample, **options):
        written.clear()
        for df in (job(spark, inputs, **options), *written):
            df.explain()
        return capsys.readouterr().out

    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield explain_job
    for key in conf_overrides:
        spark.conf.unset(key)


def test_sales_table_bucketed_by_series_avoids_shuffle(spark, sample, plan_of):
    read_table(spark, sample, "raw_sales_data").write.bucketBy(
        4, "store", "item"
    ).saveAsTable("bucketed_sales")
    inputs = {"raw_sales_data": spark.table("bucketed_sales")}
    for job in (features.demand_window_features, evaluation.rolling_backtest):
        assert not re.search(SHUFFLE_PATTERN, plan_of(job, inputs))
        assert_equal_tables(job(spark, inputs), job(spark, sample))


def test_upsert_into_new_table_avoids_join(spark, sample, warehouse, capsys):
    forecasts_df = read_table(spark, sample, "forecasts")
    upsert_by(["id"])(
        warehouse.snapshot_table("new", forecasts_df.schema).read(), forecasts_df
    ).explain()
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (sales.series_readiness_report, "raw_sales_data.parquet", 1),
        # The stored sales window is scanned once each for the quality report, coverage and model fitting.
        (prediction.startup_train_and_forecast, "raw_sales_data/rows_", 3),
        (prediction.startup_shared_model_forecast, "raw_sales_data/rows_", 3),
    ],
)
def test_large_tables_have_no_redundant_scans(plan_of, job, table, scans):
    assert len(re.findall(f"FileScan .*/{table}", plan_of(job))) == scans


@pytest.fixture
def many_orders(spark, tmp_path, monkeypatch):
    """Write one order, line item and lookup per store, enough for 4x the session's shuffle partitions at 4 rows each."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4)
    stores = range(16 * skew.shuffle_partition_count(spark))
    return write_tables(
        tmp_path,
        raw_orders=[(store, store, 1, at(day(-2)), 5.0) for store in stores],
        raw_order_items=[(store, 1, "soup", 1, 5.0) for store in stores],
        feature_lookups=[(store, str(store), "1", at(day(0))) for store in stores],
    )


def count_rows_per_file(df):
    return [count for _, count in df.groupBy("_metadata.file_path").count().collect()]


def test_feature_write_and_lookup_partitions_scale_with_row_count(
    spark, many_orders, warehouse, plan_of
):
    plan = plan_of(features.orders_to_feature_lookups, many_orders, warehouse=warehouse)
    for table in ("order_features", "online_order_features"):
        rows_per_file = count_rows_per_file(warehouse.read(table))
        assert (
            sum(rows_per_file) == 16 * skew.shuffle_partition_count(spark)
            and max(rows_per_file) < 16
        )
    timeline_partitions = re.search(
        r"hashpartitioning\(restaurant_id#\w+, item_id#\w+, (\d+)\)", plan
    )[1]
    assert int(timeline_partitions) == 8 * skew.shuffle_partition_count(spark)


def test_fit_partition_count_accounts_for_zero_filled_days(spark, many_orders, plan_of):
    plan = plan_of(prediction.orders_to_forecast, many_orders)
    assert re.findall(r"hashpartitioning\(store#\w+, item#\w+, (\d+)\)", plan) == [
        str(12 * skew.shuffle_partition_count(spark))
    ]
