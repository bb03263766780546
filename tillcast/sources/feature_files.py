"""Read and write feature exports as CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillcast.functions.values import all_not_null
from tillcast.schemas import ENTITY_KEY, FEATURE_EXPORTS, TEXT
from tillcast.sources.locations import unique_name

# RFC 4180 quoting, preserving whitespace and microseconds. An unquoted empty field is null and "" is an empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# By default the reader also parses a quoted empty field as null. Setting nullValue to a random string prevents that.
_NULL_SENTINEL = unique_name("null")


def write_feature_files(features: DataFrame, path: str) -> None:
    """Write features as CSV files to a new directory."""
    features.select(FEATURE_EXPORTS.names).write.options(
        **_CSV_OPTIONS, timestampNTZFormat=_TIMESTAMP_FORMAT
    ).csv(path)


def read_feature_files(spark: SparkSession, path: str) -> DataFrame:
    """Read exported features with the declared schema, adding a rejection ``reason`` to each invalid row.

    The read fails if a file's header does not match the schema. Corrupt records are kept in ``unparsed``.
    IDs may contain line breaks, so files are not splittable: prefer many files over a single large one.
    """
    df = (
        spark.read.schema(StructType([*FEATURE_EXPORTS, StructField("unparsed", TEXT)]))
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL)
        .csv(path, enforceSchema=False, columnNameOfCorruptRecord="unparsed")
    )
    reason = (
        F.when(all_not_null("unparsed"), "the line does not parse")
        .when(~all_not_null(*ENTITY_KEY), "an id is missing")
        .when(~all_not_null("event_timestamp"), "the event time is missing")
    )
    return df.withColumn("reason", reason)
