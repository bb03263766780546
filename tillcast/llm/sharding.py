"""Partition a corpus into contiguous shards, minimising the largest shard without splitting any group.

Groups are ordered by SHA-256, which shuffles the corpus deterministically. A binary search finds the minimum feasible
shard capacity, testing each candidate by greedy packing, and that packing also gives the shard boundaries. The search
is written entirely in Spark SQL expressions.

To avoid searching over every group, group sizes are aggregated into a tree of blocks. The search starts with the
top-level blocks and assumes that a block can be split anywhere, a relaxation that can only lower the capacity. Blocks
that contain a boundary are then expanded into their children and the search is repeated. Once every boundary falls
between two groups, the capacity is both feasible and minimal.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.lookups import CROWDED_KEYS, binary_search
from tillcast.llm.texts import text_or_empty
from tillcast.sources.locations import materialize, unique_name

# Storage overhead per document, in bytes: a 64-bit length field.
RECORD_OVERHEAD = 8

# Bottom-level blocks hold up to roughly this many groups. All other blocks have up to 2 ** BRANCH_BITS children.
BLOCK_GROUPS = 256
BRANCH_BITS = 10

# Slots are numbered within hash buckets (lanes) of about this many rows. Beyond MAX_LANES buckets, each grows instead.
LANE_ROWS = 32
MAX_LANES = 200_000

# Duplicate rows differ only in their read position, so groups with more rows than this are salted with the row ID.
CROWDED_ROWS = 100_000

_ROOT_BLOCK = 1


def document_size() -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus the record overhead."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def with_shards(
    df: DataFrame, shards: int, size: Column | None = None, group: Column | None = None
) -> DataFrame:
    """Add a ``shard`` index below ``shards`` and a zero-based ``slot`` index within each shard.

    By default, rows are sized by ``document_size`` and grouped by text. A null group is treated as the empty string,
    and a size that is null or below 1 counts as 1. A group of at least the average shard size gets one of the first
    shards to itself, so that it does not inflate the capacity of the others. With few groups, trailing shards are empty.

    Each row, including duplicates, gets its own slot. Output columns overwrite existing columns with the same names.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    meta_col = unique_name("sharding")
    group = (
        text_or_empty()
        if group is None
        else F.coalesce(group.cast("string"), F.lit(""))
    )
    metadata = F.struct(
        F.unhex(F.sha2(group, 256)).alias("key"),
        F.greatest(
            (document_size() if size is None else size).cast("long"), F.lit(1)
        ).alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    sized = materialize(df.withColumn(meta_col, metadata), "sized_rows")
    groups = (
        sized.select(f"{meta_col}.*")
        .groupBy("key")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    )
    groups = materialize(groups, "groups")
    totals = groups.agg(F.count("*"), F.sum("size"), F.sum("rows")).first()
    group_count, total_size, row_count = (total or 0 for total in totals)

    oversized = _find_oversized_keys(groups, total_size, shards)
    bounds = _find_shard_boundaries(
        groups.filter(~F.col("key").isin(oversized)),
        group_count,
        shards - len(oversized),
    )
    key = F.col(meta_col).key
    bounds_array = _key_array_literal(bounds)
    range_idx = binary_search(
        F.lit(0),
        F.lit(len(bounds)),
        lambda i: bounds_array[i] > key,
        len(bounds).bit_length(),
    )
    shard = F.when(
        key.isin(oversized), F.array_position(_key_array_literal(oversized), key) - 1
    ).otherwise(len(oversized) + range_idx)

    skewed_groups = (
        groups.filter(F.col("rows") > CROWDED_ROWS)
        .orderBy(F.desc("rows"), "key")
        .limit(CROWDED_KEYS)
    )
    salt = F.when(
        key.isin([row.key for row in skewed_groups.collect()]), F.col(meta_col).row
    )
    buckets_per_shard = 1 + min(row_count // LANE_ROWS, MAX_LANES) // shards
    bucket = F.pmod(F.xxhash64(key, "doc_id", salt), F.lit(buckets_per_shard))
    sharded = sized.withColumns(
        {"shard": shard.cast("int"), f"{meta_col}_lane": bucket}
    )
    return _with_slots(
        sharded, f"{meta_col}_lane", [key, F.col("doc_id"), F.col(meta_col).row]
    ).drop(meta_col)


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write the documents to a new directory as Parquet partitioned by ``shard``, with a sorted slot range per file."""
    sharded = (
        with_shards(docs, shards)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sharded.write.partitionBy("shard").parquet(path)


def _find_oversized_keys(
    groups: DataFrame, total_size: int, shards: int
) -> list[bytes]:
    """Return group keys, largest group first, while each group is at least the average size of the remaining shards."""
    keys = []
    for key, size in (
        groups.select("key", "size")
        .orderBy(F.desc("size"), "key")
        .limit(shards - 1)
        .collect()
    ):
        if size * (shards - len(keys)) < total_size:
            break
        keys.append(key)
        total_size -= size
    return keys


def _find_shard_boundaries(
    groups: DataFrame, group_count: int, shards: int
) -> list[bytes]:
    """Return the start key of each shard after the first, at the minimum feasible capacity."""
    tree = _build_block_tree(groups, group_count)
    expanded = {_ROOT_BLOCK}
    while True:
        spans = tree.filter(
            F.col("parent").isin(expanded) & ~F.col("block").isin(expanded)
        )
        cuts = _minimax_cuts(spans, shards).collect()
        if not any(cut.divisible for cut in cuts):
            return [cut.key for cut in cuts]
        expanded |= {cut.block for cut in cuts if cut.divisible}


def _build_block_tree(groups: DataFrame, group_count: int) -> DataFrame:
    """Return one row per block and per group, with its minimum ``key``, total ``size`` and ``parent`` block.

    A ``block`` ID is the common bit prefix of its keys, preceded by a sentinel 1 bit. Groups have block ID 0.
    """
    bits = (group_count // BLOCK_GROUPS).bit_length()
    shifts = range(0, max(bits, 1), BRANCH_BITS)
    key_prefix = F.shiftright(
        F.conv(F.hex(F.substring("key", 1, 7)), 16, 10).cast("long"), 56 - bits
    )
    members = groups.select(
        "key",
        "size",
        (key_prefix + (_ROOT_BLOCK << BRANCH_BITS * len(shifts))).alias("parent"),
    )
    blocks = (
        members.withColumn(
            "block",
            F.explode(F.array(*(F.shiftright("parent", shift) for shift in shifts))),
        )
        .groupBy("block")
        .agg(
            F.min("key").alias("key"),
            F.sum("size").alias("size"),
            (F.count("*") > 1).alias("divisible"),
        )
        .withColumn("parent", F.shiftright("block", BRANCH_BITS))
    )
    leaves = members.withColumns(
        {"block": F.lit(0).cast("long"), "divisible": F.lit(False)}
    )
    return materialize(blocks, "blocks").unionByName(leaves)


def _minimax_cuts(spans: DataFrame, shards: int) -> DataFrame:
    """Return the span containing the start of each shard after the first, in order.

    The spans are the children of the few expanded blocks, so they fit in a single row. Their number grows with the
    shard count but only logarithmically with the group count: a few thousand per shard for tens of billions of groups.
    """
    end_offset = F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("key"))
    aggregated = spans.withColumn("end", end_offset).agg(
        F.sort_array(
            F.collect_list(F.struct("end", "size", "key", "block", "divisible"))
        ).alias("spans"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("total"),
    )
    sorted_spans = F.col("spans")
    total = F.col("total")
    zero = F.lit(0).cast("long")

    def find_span(offset: Column) -> Column:
        return sorted_spans[
            binary_search(
                F.lit(0),
                F.size(sorted_spans) - 1,
                lambda i: sorted_spans[i].end > offset,
                31,
            )
        ]

    def find_shard_end(start: Column, capacity: Column) -> Column:
        limit = start + capacity
        cut = _evaluate_once(
            find_span(limit),
            lambda span: F.when(span.divisible, limit).otherwise(
                span.end - span["size"]
            ),
        )
        return F.when(limit >= total, total).otherwise(cut)

    def is_feasible(capacity: Column) -> Column:
        return (
            F.aggregate(
                F.array_repeat(zero, shards),
                zero,
                lambda acc, _: find_shard_end(acc, capacity),
            )
            == total
        )

    def find_shard_starts(capacity: Column) -> Column:
        def append_start(starts: Column, _: Column) -> Column:
            return F.concat(
                starts, F.array(find_shard_end(F.element_at(starts, -1), capacity))
            )

        return F.aggregate(
            F.array_repeat(zero, shards - 1),
            F.array(zero).cast("array<long>"),
            append_start,
        )

    starts = _evaluate_once(
        binary_search(F.lit(1), total, is_feasible, 63), find_shard_starts
    )
    cuts = F.transform(
        F.filter(starts, lambda start: (start > 0) & (start < total)), find_span
    )
    return aggregated.select(F.inline(cuts))


def _with_slots(df: DataFrame, bucket_col: str, order_by: list[Column]) -> DataFrame:
    """Add ``slot``: the row's index within its bucket, offset by the row count of the shard's preceding buckets."""
    preceding = (
        Window.partitionBy("shard")
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_col = f"{bucket_col}_start"
    offsets = df.groupBy("shard", bucket_col).agg(
        F.zeroifnull(F.sum(F.count("*")).over(preceding)).alias(offset_col)
    )
    slot = (
        F.col(offset_col)
        + F.row_number().over(
            Window.partitionBy("shard", bucket_col).orderBy(*order_by)
        )
        - 1
    )
    columns = [
        f"`{name.replace('`', '``')}`"
        for name in df.withColumn("slot", F.lit(0)).drop(bucket_col).columns
    ]
    return (
        df.join(F.broadcast(offsets), ["shard", bucket_col])
        .withColumn("slot", slot)
        .select(columns)
    )


def _key_array_literal(keys: list[bytes]) -> Column:
    return F.array(*map(F.lit, keys)).cast("array<binary>")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]
