"""Fixtures for the Spark session and input datasets shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark import AccumulatorParam
from pyspark.sql import DataFrameWriter

from tests.building import write_tables
from tests.odd_tables import generate_edge_case_tables
from tillcast.operators.skew import HOT_ROWS_SETTING
from tillcast.schemas import INPUT_TABLES
from tillcast.session import BATCH_BYTES_SETTING, build_session
from tillcast.sources.warehouse import Warehouse

# Results must not depend on the time zone, so the session and the JVM use different zones that both observe DST.
SESSION_ZONE = "America/New_York"
MACHINE_ZONE = "Australia/Adelaide"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": f"-Duser.timezone={MACHINE_ZONE}",
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.sql.session.timeZone": SESSION_ZONE,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Sample dataset for a chain of three restaurants."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample():
    """Sample dataset for thirty restaurants, used in accuracy tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Small edge-case tables with nulls, duplicates, ties and non-finite values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Dataset in which every input table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, [])
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet during the test, so its plan and files can be inspected."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


@pytest.fixture
def largest_batch(spark, monkeypatch):
    """Unset the batch size limit and return an accumulator of the largest ``mapInArrow`` input batch, in bytes."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        addInPlace = staticmethod(max)

    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        def track_batch_sizes(batches):
            for batch in batches:
                max_batch_bytes.add(batch.nbytes)
                yield batch

        return original_map_in_arrow(
            df, lambda batches: func(track_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    spark.conf.unset(BATCH_BYTES_SETTING)
    return max_batch_bytes


@pytest.fixture
def hot_keys(spark):
    """Lower the hot-key threshold to one row, so small tables exercise the skew-handling code paths."""
    spark.conf.set(HOT_ROWS_SETTING, "1")
    yield
    spark.conf.unset(HOT_ROWS_SETTING)


@pytest.fixture(params=["ordinary", "hot"])
def either_way(request):
    """Run a test once without hot keys and once with them."""
    if request.param == "hot":
        request.getfixturevalue("hot_keys")
