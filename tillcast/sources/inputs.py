"""Read input tables with their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.schemas import INPUT_TABLES
from tillcast.sources.locations import Location

# A job's inputs: either a directory containing ``<name>.parquet`` for each table, or a mapping from table name to
# a Parquet path or a DataFrame from any other source, such as a catalog, a database or a stream.
Inputs = str | Mapping[str, str | DataFrame]


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def _resolve_source(inputs: Inputs, name: str) -> str | DataFrame:
    return inputs[name] if isinstance(inputs, Mapping) else f"{inputs}/{name}.parquet"


def with_path_overrides(inputs: Inputs, **overrides: str | DataFrame) -> Inputs:
    """Return ``inputs`` with some table sources overridden, for example to read forecasts from a warehouse."""
    if unknown_tables := overrides.keys() - INPUT_TABLES.keys():
        raise ValueError(f"there is no input table {', '.join(sorted(unknown_tables))}")
    known_tables = inputs if isinstance(inputs, Mapping) else INPUT_TABLES
    return {name: _resolve_source(inputs, name) for name in known_tables} | overrides


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    schema = INPUT_TABLES[name]
    source = _resolve_source(inputs, name)
    if isinstance(source, DataFrame):
        return _declared(source, schema)
    return spark.read.schema(schema).parquet(source).select(schema.names)


def read_validated_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Like ``read_table``, but raise if a column is missing or has the wrong type instead of reading it as null."""
    source = _resolve_source(inputs, name)
    actual_types = dict(
        (source if isinstance(source, DataFrame) else spark.read.parquet(source)).dtypes
    )
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in INPUT_TABLES[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return read_table(spark, inputs, name)


def read_stream(
    spark: SparkSession, inputs: Inputs, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream an input table from the supplied DataFrame, or from its path with up to ``max_files`` per micro-batch."""
    schema = INPUT_TABLES[name]
    source = _resolve_source(inputs, name)
    if isinstance(source, DataFrame):
        return _declared(source, schema)
    if Location(spark, source).is_file():
        # The file stream source rejects a path to a single file, but accepts a glob pattern that matches it.
        parent, separator, filename = source.rpartition("/")
        source = f"{parent}{separator}{{{filename}}}"
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(source)
        .select(schema.names)
    )


def _declared(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
