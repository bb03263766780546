"""Incremental exact deduplication of a corpus that is ingested in batches.

A new batch first groups its own duplicates by SHA-256. The 64-bit digests of its groups are then probed against the
binary fuse filters of each earlier snapshot. Only the positives are joined to that snapshot's groups, and only the
texts of those candidate pairs are reread and compared byte by byte. Sealing a batch makes it the next snapshot.

Texts are duplicates if they are identical after lowercasing A-Z. Null text is treated as empty.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.fuse_filter import FuseFilter
from tillcast.llm.lookups import (
    KEY_TYPE,
    skew_join,
    broadcast_if_small,
    materialize_and_count,
    document_key,
    filter_kept_documents,
    select_documents,
)
from tillcast.llm.texts import ascii_lower, text_or_empty
from tillcast.session import run_concurrently
from tillcast.sources.locations import materialize, scratch_folder

# Target number of digests stored per filter, and probed at a time per task.
BUCKET_DIGESTS = 100_000

_KEEPER = f"struct<key: {KEY_TYPE}, row: long>"
_FILTERS = "bucket long, seed long, segment_length long, cells binary, buckets long"


@dataclass(frozen=True)
class DocumentBatch:
    """An immutable batch of documents and the folder of its index tables. The index never copies the text."""

    documents: DataFrame
    folder: str

    @classmethod
    def index(cls, documents: DataFrame, folder: str | None = None) -> Self:
        """Hash the documents and group duplicates, writing to a new ``folder`` or, by default, to scratch space."""
        batch = cls(
            documents, folder or scratch_folder(documents.sparkSession, "batch")
        )
        documents.select(
            F.struct(
                document_key().alias("key"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("member"),
            F.unhex(F.sha2(ascii_lower(text_or_empty()), 256)).alias("sha256"),
        ).write.parquet(f"{batch.folder}/rows")
        groups = batch.rows.groupBy("sha256").agg(
            F.max("member").alias("keeper"), F.count("*").alias("group_size")
        )
        groups.withColumn("digest", digest_of(F.col("sha256"))).write.parquet(
            f"{batch.folder}/groups"
        )
        return batch

    @property
    def rows(self) -> DataFrame:
        return self._read("rows", f"member {_KEEPER}, sha256 binary")

    @property
    def groups(self) -> DataFrame:
        """One row per distinct text. Rows with the same ``digest`` form an exact-match bucket."""
        return self._read(
            "groups", f"sha256 binary, keeper {_KEEPER}, group_size long, digest long"
        )

    @cached_property
    def distinct_texts(self) -> int:
        return self.groups.count()

    def seal(self, bucket_digests: int = BUCKET_DIGESTS) -> "Snapshot":
        """Write this batch's fuse filters and return it as a snapshot. A folder can be sealed only once."""
        num_buckets = 1 + self.distinct_texts // bucket_digests

        def build_filter(digests: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.of(digests["digest"].to_numpy())
            return pa.Table.from_pylist(
                [
                    {
                        "bucket": digests["bucket"][0],
                        **fuse_filter._asdict(),
                        "buckets": num_buckets,
                    }
                ]
            )

        digests = self.groups.select(
            "digest", F.pmod("digest", F.lit(num_buckets)).alias("bucket")
        )
        digests.groupBy("bucket").applyInArrow(build_filter, _FILTERS).write.parquet(
            f"{self.folder}/filters"
        )
        return Snapshot(self.documents, self.folder)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.documents.sparkSession.read.schema(schema).parquet(
            f"{self.folder}/{table}"
        )


class Snapshot(DocumentBatch):
    """A sealed batch. Use ``Snapshot(documents, folder)`` to open one sealed by an earlier job."""

    def screen(self, batch: DocumentBatch) -> DataFrame:
        """Return the batch's distinct digests that may be in this snapshot, with a false positive rate of 1/256.

        There are no false negatives. Digests are shuffled to their filter. If the batch is larger than the snapshot,
        each filter is replicated across several salted keys (``lane``).
        """
        filters = self._read("filters", _FILTERS)
        num_buckets = filters.agg(F.max("buckets")).first()[0] or 1
        num_replicas = 1 + batch.distinct_texts // (num_buckets * BUCKET_DIGESTS)

        def probe_filter(digests: pa.Table, filter_rows: pa.Table) -> pa.Table:
            keys = digests["digest"].unique().to_numpy()
            fuse_filters = [
                FuseFilter(**fields)
                for fields in filter_rows.select(FuseFilter._fields).to_pylist()
            ]
            return pa.table(
                {
                    "digest": (
                        keys[fuse_filters[0].may_contain(keys)]
                        if fuse_filters
                        else keys[:0]
                    )
                }
            )

        digests = batch.groups.select(
            "digest", F.pmod("digest", F.lit(num_buckets * num_replicas)).alias("lane")
        )
        replicas = filters.withColumn(
            "lane",
            F.explode(
                F.sequence("bucket", F.lit(num_buckets * num_replicas - 1), "buckets")
            ),
        )
        return (
            digests.groupBy("lane")
            .cogroup(replicas.groupBy("lane"))
            .applyInArrow(probe_filter, "digest long")
        )

    def matches(self, batch: DocumentBatch) -> DataFrame:
        """Return one row per text in both the batch and this snapshot, with its ``new`` and ``old`` groups."""
        candidates, num_rows = materialize_and_count(self.screen(batch), "positives")

        def get_candidates(side: DocumentBatch, name: str) -> DataFrame:
            groups = side.groups.join(
                broadcast_if_small(candidates, num_rows), "digest", "left_semi"
            )
            return groups.select(
                "digest", F.struct("sha256", "keeper", "group_size").alias(name)
            )

        pairs, num_rows = materialize_and_count(
            get_candidates(batch, "new").join(get_candidates(self, "old"), "digest"),
            "bucket_pairs",
        )
        text_pairs = pairs
        for name, side in (("new", batch), ("old", self)):
            candidate_docs = select_documents(
                side.documents, pairs.select(f"{name}.keeper.key"), num_rows
            )
            texts = candidate_docs.select(
                document_key().alias("key"), text_or_empty().alias(f"{name}_text")
            ).distinct()
            text_pairs = text_pairs.join(
                texts, F.col(f"{name}.keeper.key") == F.col("key")
            ).drop("key")
        return text_pairs.filter(
            ascii_lower(F.col("new_text")) == ascii_lower(F.col("old_text"))
        ).select("new", "old")


def digest_of(sha256: Column) -> Column:
    """Return the 64-bit filter and join key. It collides across billions of texts, hence the byte comparison."""
    return F.xxhash64(sha256)


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the ``document_key`` of each row.

    The input is split into ``batches`` id ranges, each checked against the snapshots of earlier ranges; the result
    does not depend on their number. Exactly one row per duplicate group is kept: the one with the largest id, with
    nulls ordered first and ties broken arbitrarily.

    Text is never truncated. Every input row, including duplicates, yields one output row. Other columns are ignored.
    """
    quantiles = [i / batches for i in range(batches)]
    bounds = sorted(
        set(
            (
                docs.agg(
                    F.percentile_approx(F.col("doc_id").cast("long"), quantiles)
                ).first()[0]
                or []
            )[1:]
        )
    )
    batch_dfs = [
        docs.filter(_id_between(low, high))
        for low, high in pairwise([None, *bounds, None])
    ]
    *snapshots, latest_batch = run_concurrently(
        docs.sparkSession,
        *(lambda df=df: DocumentBatch.index(df).seal() for df in batch_dfs[:-1]),
        lambda: DocumentBatch.index(batch_dfs[-1]),
    )
    return _merge_duplicate_groups(snapshots, latest_batch)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the rows selected by ``find_exact_duplicates``."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def deduplicate_against_snapshots(
    batch: DocumentBatch, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return the document with the largest id for each text in the batch that is not in any snapshot."""
    new_groups = batch.groups
    for snapshot in snapshots:
        new_groups = new_groups.join(
            snapshot.matches(batch).select("new.sha256"), "sha256", "left_anti"
        )
    canonical = new_groups.select(
        F.col("keeper").alias("member"), F.lit(True).alias("kept")
    )
    keep_flags = batch.rows.join(canonical, "member", "left").select(
        "member.key", F.isnotnull("kept").alias("kept")
    )
    return filter_kept_documents(batch.documents, keep_flags)


def _merge_duplicate_groups(
    snapshots: Sequence[Snapshot], batch: DocumentBatch
) -> DataFrame:
    """Merge matching groups across the snapshots and the batch, then join the group totals back to every row."""
    parts = [*snapshots, batch]
    partial_groups = [
        part.groups.drop("digest").withColumn("part", F.lit(i))
        for i, part in enumerate(parts)
    ]
    for part_index, part in enumerate(parts):
        for snapshot_index, snapshot in enumerate(snapshots[:part_index]):
            old_to_new = F.col("old").withField("part", F.lit(part_index))
            new_to_old = F.col("new").withField("part", F.lit(snapshot_index))
            partial_groups.append(
                snapshot.matches(part).select(F.inline(F.array(old_to_new, new_to_old)))
            )
    totals = (
        reduce(DataFrame.unionByName, partial_groups)
        .groupBy("part", "sha256")
        .agg(F.max("keeper").alias("keeper"), F.sum("group_size").alias("group_size"))
    )
    rows = reduce(
        DataFrame.union,
        (part.rows.withColumn("part", F.lit(i)) for i, part in enumerate(parts)),
    )
    return skew_join(
        rows, materialize(totals, "copy_groups"), ["part", "sha256"], "group_size"
    ).select(
        "member.key.doc_id",
        F.col("keeper.key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("member") == F.col("keeper")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "member.key",
    )


def _id_between(low: int | None, high: int | None) -> Column:
    """Build the predicate ``low < doc_id <= high``, where None is unbounded. Null ids belong to the first range."""
    above_low = F.lit(True) if low is None else F.col("doc_id") > low
    return (
        above_low
        if high is None
        else above_low & (F.isnull("doc_id") | (F.col("doc_id") <= high))
    )
