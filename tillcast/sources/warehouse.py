"""The warehouse: a root directory and a catalog database that hold all job outputs."""

import hashlib
import logging
from collections.abc import Mapping
from datetime import date, datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions.dates import timestamp, utc_now
from tillcast.schemas import FORECAST_KEY, FORECASTS, RUN_LOG, SALES, TRAINED_MODELS
from tillcast.sources.locations import Location, scratch_folder
from tillcast.sources.run_table import RunTable
from tillcast.sources.snapshot_table import SnapshotTable, overwrite_parts

log = logging.getLogger(__name__)

SALES_TABLE = "raw_sales_data"
FORECAST_TABLE = "forecast_results"
PERIODS = ("day", "week", "month")
DEFAULT_PERIOD = "month"

_PARTITIONS_PER_STATEMENT = 500


class Warehouse:
    """Manages the tables under ``root``, which defaults to a new scratch directory (useful for trial runs).

    The sales and forecast tables are also registered in the catalog for SQL access. By default, the ``database`` name
    is derived from the root path, so two warehouses never share a table by accident.

    Upserted tables are partitioned by ``period``, and an upsert rewrites the affected partitions. Use "day" if the data
    is so large that rewriting a month is slow. The period cannot be changed once such a table exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str | None = None,
        period: str = DEFAULT_PERIOD,
    ):
        if period not in PERIODS:
            raise ValueError(f"the period must be one of: {', '.join(PERIODS)}")
        self.spark = spark
        self.period = period
        self.root = Location(
            spark, root or scratch_folder(spark, "warehouse")
        ).qualified()
        self.database = (
            database
            or f"forecasting_{hashlib.sha256(self.root.path.encode()).hexdigest()[:12]}"
        )
        self.forecasts = self.run_table(FORECAST_TABLE, FORECASTS)
        self.models = self.snapshot_table("models", TRAINED_MODELS)
        self.run_log = self.snapshot_table("run_log", RUN_LOG, "run_id")
        self._sales = self.snapshot_table(SALES_TABLE, SALES)
        self._created = False

    def run_table(self, name: str, schema: StructType) -> RunTable:
        """Return the append-only table with the given name."""
        return RunTable(self.root / name, schema)

    def snapshot_table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_expr: str | None = None,
    ) -> SnapshotTable:
        """Return the snapshot table with the given name. Only the name is required for reads."""
        return SnapshotTable(self.root / name, schema, partition_expr)

    def dated_table(
        self, name: str, schema: StructType, date_col: str, rebalance: bool = True
    ) -> SnapshotTable:
        """Return a snapshot table partitioned by ``date_col`` (a date or timestamp), truncated to the period."""
        date_expr = f"CAST({date_col} AS DATE)"
        partition_expr = (
            date_expr
            if self.period == "day"
            else f"trunc({date_expr}, '{self.period}')"
        )
        return SnapshotTable(self.root / name, schema, partition_expr, rebalance)

    def daily_table(
        self, name: str, schema: StructType, date_col: str
    ) -> SnapshotTable:
        """Return a snapshot table partitioned by day regardless of ``period``, for frequent streaming updates."""
        return self.snapshot_table(name, schema, f"CAST({date_col} AS DATE)")

    def read(self, name: str) -> DataFrame:
        """Read the current rows of any stored table, so that one job's output can be another's input."""
        table = self.snapshot_table(name)
        return (
            table.read()
            if table.exists()
            else self.spark.read.parquet(table.folder.path)
        )

    def catalog_name(self, table_name: str) -> str:
        """Return the qualified Spark SQL name of the sales or forecast table."""
        return f"`{self.database}`.`{table_name}`"

    def create_tables(self) -> None:
        """Create the database and the sales and forecast tables, with their comments, if they do not exist."""
        if self._created:
            return
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.root.path)}"
        )
        self._create_table(
            SALES_TABLE,
            SALES,
            self._sales_folder(),
            "COMMENT 'Daily till totals per store and item'",
        )
        forecast_clauses = "COMMENT 'Demand forecasts' PARTITIONED BY (run_id STRING)"
        self._create_table(
            FORECAST_TABLE, FORECASTS, self.forecasts.folder.path, forecast_clauses
        )
        self._register_unknown_runs()
        self._created = True

    def sales(self) -> DataFrame:
        """Return the sales table."""
        self.create_tables()
        return self.spark.table(self.catalog_name(SALES_TABLE))

    def overwrite_sales(self, df: DataFrame) -> DataFrame:
        """Overwrite the sales table's data, preserving its definition, and return the table.

        Data is written to a new directory before the table location changes, so a failed load leaves old data intact.
        """
        self.create_tables()
        self._sales.replace(df)
        self.spark.sql(
            f"ALTER TABLE {self.catalog_name(SALES_TABLE)} SET LOCATION {_quote_sql_string(self._sales_folder())}"
        )
        return self.sales()

    def append_forecasts(
        self, run_id: str, df: DataFrame, created_at: datetime | None = None
    ) -> DataFrame:
        """Append one run's forecasts atomically and idempotently, and return the stored rows."""
        self.create_tables()
        stored = self.forecasts.append(
            run_id,
            with_run_metadata(df, F.lit(run_id), timestamp(created_at or utc_now())),
        )
        self._register_forecast_runs([run_id])
        return stored

    def append_forecast_runs(self, df: DataFrame) -> None:
        """Atomically append each forecast run that is not yet stored. ``df`` must already include run metadata."""
        self.create_tables()
        appended_runs = self.forecasts.append_runs(df)
        self._register_unknown_runs()
        log.info(
            "Appended %d runs to %s", len(appended_runs), self.forecasts.folder.path
        )

    def save_report(self, name: str, run_id: str, df: DataFrame) -> DataFrame:
        """Write a report with its ``run_id``, overwriting any earlier attempt, and return the stored rows."""
        return (
            self.snapshot_table(name)
            .put(run_id, df.withColumn("run_id", F.lit(run_id)))
            .drop("run_id")
        )

    def log_run(
        self, run_id: str, params: Mapping[str, object], metrics: DataFrame
    ) -> None:
        """Record a finished run. ``metrics`` is one row with a numeric column per metric."""
        entry = self.run_log.put(
            run_id,
            _build_log_entries(params, metrics.withColumn("run_id", F.lit(run_id))),
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "Finished run %s in %s: %s",
                run_id,
                self.root.path,
                entry.first().metrics,
            )

    def log_runs(self, params: Mapping[str, object], metrics: DataFrame) -> None:
        """Record several finished runs. ``metrics`` has one row per ``run_id``."""
        self.run_log.merge(_build_log_entries(params, metrics), overwrite_parts)

    def finished_runs(self) -> list[str]:
        """Return the run IDs recorded in the run log."""
        return self.run_log.parts()

    def _sales_folder(self) -> str:
        (folder,) = self._sales.folders() or [f"{self._sales.folder.path}/empty"]
        return folder

    def _create_table(
        self, name: str, schema: StructType, folder: str, clauses: str
    ) -> None:
        Location(self.spark, folder).make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name(name)} ({schema.toDDL()}) USING parquet {clauses} "
            f"LOCATION {_quote_sql_string(folder)}"
        )

    def _register_unknown_runs(self) -> None:
        """Register stored forecast partitions that are missing from the catalog.

        Partitions can be missing if the catalog is session-scoped, or if a job stopped right after writing a run.
        """
        if stored_run_ids := self.forecasts.runs():
            partitions = self.spark.sql(
                f"SHOW PARTITIONS {self.catalog_name(FORECAST_TABLE)}"
            ).collect()
            self._register_forecast_runs(
                sorted(
                    set(stored_run_ids)
                    - {row[0].removeprefix("run_id=") for row in partitions}
                )
            )

    def _register_forecast_runs(self, run_ids: list[str]) -> None:
        for chunk in batched(run_ids, _PARTITIONS_PER_STATEMENT):
            partitions = " ".join(
                f"PARTITION (run_id = {_quote_sql_string(run_id)})" for run_id in chunk
            )
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name(FORECAST_TABLE)} ADD IF NOT EXISTS {partitions}"
            )


def make_run_id(job_name: str, as_of: date | datetime, *options: object) -> str:
    """Build a deterministic run ID from a job name and a date or timestamp. A rerun resumes or replaces that run.

    Jobs with immutable runs pass the ``options`` that affect their output, so different options produce a different ID.
    """
    base_id = f"{job_name}-{as_of.isoformat().replace(':', '').replace('+', '_')}"
    return (
        f"{base_id}-{hashlib.sha256(repr(options).encode()).hexdigest()[:8]}"
        if options
        else base_id
    )


def with_run_metadata(df: DataFrame, run_id: Column, created_at: Column) -> DataFrame:
    """Add ``run_id``, ``created_at`` and a deterministic forecast ``id`` that is stable across task retries."""
    return df.withColumns(
        {
            "id": F.xxhash64(run_id, *FORECAST_KEY),
            "created_at": created_at,
            "run_id": run_id,
        }
    )


def _build_log_entries(params: Mapping[str, object], metrics: DataFrame) -> DataFrame:
    metric_cols = [name for name in metrics.columns if name != "run_id"]
    return metrics.select(
        "run_id",
        timestamp(utc_now()).alias("finished_at"),
        F.create_map(
            *(F.lit(str(item)) for pair in params.items() for item in pair)
        ).alias("params"),
        F.map_from_arrays(
            F.lit(metric_cols), F.array(*metric_cols).cast("array<double>")
        ).alias("metrics"),
    )


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
