"""Skew-tolerant joins between documents and narrow lookup tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.texts import text_or_empty
from tillcast.operators.skew import shuffle_partition_count
from tillcast.session import with_setting
from tillcast.sources.locations import materialize, unique_name

# Tables of fixed-width keys are broadcast up to this many rows. Larger tables are shuffled.
MAX_BROADCAST_KEYS = 500_000

# A key is hot if it accounts for more than 1 / CROWDED_KEYS of the rows, so there are fewer than this many hot keys.
CROWDED_KEYS = 10_000

KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Write options for incompressible rows of about a megabyte. By default, Parquet would buffer 100 rows before its first
# size check, and a scan would load thousands at once.
LARGE_ROWS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


def document_key() -> Column:
    """Return a join key that tolerates null or duplicate IDs. Only rows with the same ID and text share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize the DataFrame to shared scratch storage and return it with its row count."""
    materialized_df = materialize(df, label)
    return materialized_df, materialized_df.count()


def materialize_and_free_shuffles(
    df: DataFrame, label: str, write_options: Mapping[str, object] | None = None
) -> DataFrame:
    """Materialize the DataFrame and have Spark clean up its shuffle files without waiting for garbage collection."""
    with with_setting(
        df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    ):
        return materialize(df, label, write_options)


def materialize_with_row_ids(
    df: DataFrame, label: str, write_options: Mapping[str, object] | None = None
) -> DataFrame:
    """Add a unique ``row`` ID and materialize the result, so the IDs stay stable across task retries."""
    return materialize(
        df.withColumn("row", F.monotonically_increasing_id()), label, write_options
    )


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a table of ``count`` fixed-width rows if it is small enough."""
    return F.broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys


def hash_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest key hashes. Only about twice that many rows are sorted."""
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 1)
    candidates = df.filter(
        key_hash / 2.0**63 <= (2 * max_rows + 100) / max(df.count(), 1)
    )
    return candidates.orderBy(key_hash).limit(max_rows)


def select_documents(
    docs: DataFrame, keys: DataFrame, max_keys: int, how: str = "left_semi"
) -> DataFrame:
    """Semi-join (or anti-join) documents to ``keys`` on ``document_key``. ``keys`` has at most ``max_keys`` rows."""
    key_alias = unique_name("key")
    return docs.join(
        broadcast_if_small(keys.toDF(key_alias), max_keys),
        document_key() == F.col(key_alias),
        how,
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key with that key's row count in ``count_col``.

    Lookup rows for hot keys are broadcast, so the matching rows stay distributed across the tasks that read them.
    Both inputs are read more than once and should be materialized.
    """
    skew_threshold = (lookup_df.agg(F.sum(count_col)).first()[0] or 0) // CROWDED_KEYS
    hot_lookup_df = F.broadcast(
        lookup_df.filter(F.col(count_col) > max(skew_threshold, 1))
    )
    non_skewed_df = df.join(hot_lookup_df, keys, "left_anti").join(lookup_df, keys)
    return df.join(hot_lookup_df, keys).unionByName(non_skewed_df)


def with_duplicate_index(df: DataFrame, key: str, skew_threshold: int) -> DataFrame:
    """Add ``repeat``, a zero-based index among identical rows. It is null for keys with at most ``skew_threshold`` rows.

    Hash partitioning cannot separate identical rows, and their file positions depend on the physical layout. They are
    therefore counted before the shuffle and regenerated in chunks of ``skew_threshold`` that any task can process.
    """
    key_alias = unique_name("key")
    key_counts = df.groupBy(F.col(key).alias(key_alias)).count()
    hot_keys, count = materialize_and_count(
        key_counts.filter(F.col("count") > skew_threshold).select(key_alias),
        "crowded_keys",
    )
    if not count:
        return df.withColumn("repeat", F.lit(None).cast("long"))
    hot_keys = broadcast_if_small(hot_keys, count)
    join_condition = F.col(key).eqNullSafe(F.col(key_alias))
    last_index = F.col("count") - 1
    indexed_df = (
        df.join(hot_keys, join_condition, "left_semi")
        .select(F.struct("*").alias("row"))
        .groupBy("row")
        .count()
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_index, F.lit(skew_threshold)))
        )
        .repartition(shuffle_partition_count(df.sparkSession), "row", "first")
        .select(
            "row.*",
            F.explode(
                F.sequence(
                    "first", F.least(F.col("first") + skew_threshold - 1, last_index)
                )
            ).alias("repeat"),
        )
    )
    return df.join(hot_keys, join_condition, "left_anti").unionByName(
        indexed_df, allowMissingColumns=True
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by ``decisions``, which holds each row's ``document_key`` as ``key`` and a ``kept`` flag.

    If only some of the duplicate rows sharing a key are marked as kept, retain the one whose JSON form sorts first.
    """
    decisions_by_key = decisions.groupBy("key").agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("untouched")
    )
    affected_keys, count = materialize_and_count(
        decisions_by_key.filter(~F.col("untouched")), "dropped_documents"
    )
    unaffected_docs = select_documents(
        docs, affected_keys.select("key"), count, "left_anti"
    )
    duplicate_keys = affected_keys.filter("one_stays").select("key")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_docs = select_documents(docs, duplicate_keys, count).select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    return unaffected_docs.union(
        duplicate_docs.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def binary_search(
    low: Column, high: Column, predicate: Callable[[Column], Column], steps: int
) -> Column:
    """Return the smallest integer from ``low`` to ``high`` that satisfies ``predicate``, or ``high`` if none does.

    ``predicate`` must be monotonic (once true, it stays true), and the range must be shorter than 2 ** steps.
    """

    def make_bounds(start: Column, end: Column) -> Column:
        return F.struct(start.cast("long").alias("low"), end.cast("long").alias("high"))

    def bisect_bounds(bounds: Column, _: Column) -> Column:
        mid = bounds.low + F.shiftright(bounds.high - bounds.low, 1)
        converged_case = F.when(bounds.low >= bounds.high, bounds)
        return converged_case.when(
            predicate(mid), make_bounds(bounds.low, mid)
        ).otherwise(make_bounds(mid + 1, bounds.high))

    return F.aggregate(
        F.array_repeat(F.lit(0), steps),
        make_bounds(low, high),
        bisect_bounds,
        lambda bounds: bounds.low,
    )
