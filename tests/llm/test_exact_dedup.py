"""Tests for fuse filters, snapshots and exact deduplication."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql
from tests.llm.corpora import documents, create_docs_from_texts, generate_text, table
from tillcast.llm import exact_dedup, lookups
from tillcast.llm.exact_dedup import (
    DocumentBatch,
    Snapshot,
    drop_exact_duplicates,
    deduplicate_against_snapshots,
    find_exact_duplicates,
)
from tillcast.llm.fuse_filter import FuseFilter
from tillcast.llm.queries import exact_copies
from tillcast.llm.queries_sql import EXACT_COPIES


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1000, 100_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    members, non_members = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 50_000), [size]
    )
    fuse_filter = FuseFilter.of(np.tile(members, 2))
    assert fuse_filter.may_contain(members).all()
    assert fuse_filter.may_contain(non_members).mean() < 1.5 / 256
    assert len(fuse_filter.cells) < 1.22 * size + 500


def test_exact_duplicates_match_reference_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    assert_matches_sql(exact_copies(spark, corpus), connection, EXACT_COPIES)


def test_digest_collisions_are_resolved_by_content_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "digest_of", lambda sha256: F.xxhash64(sha256) % 4)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(lookups, "CROWDED_KEYS", 1)
    rows = [
        (
            doc_id,
            "A Crowd" if doc_id % 3 == 0 else generate_text(doc_id % 50, 5).title(),
        )
        for doc_id in range(120)
    ]
    rows += [(500, "a crowd"), (-1, generate_text(1, 5))]
    connection = duckdb.connect().register("documents", table(rows))
    assert_matches_sql(
        find_exact_duplicates(documents(spark, rows), batches=3).drop("key"),
        connection,
        EXACT_COPIES,
    )


def test_deduplicates_new_batch_against_sealed_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 100)
    existing_docs = create_docs_from_texts(
        spark, [f"text {doc_id}" for doc_id in range(300)]
    )
    DocumentBatch.index(existing_docs, str(tmp_path / "old")).seal(bucket_digests=100)
    snapshot = Snapshot(existing_docs, str(tmp_path / "old"))
    batch = DocumentBatch.index(
        documents(
            spark, [(doc_id, f"TEXT {doc_id // 2}") for doc_id in range(500, 3000)]
        )
    )

    assert 50 <= snapshot.screen(batch).count() < 70
    assert collect_sorted_rows(
        deduplicate_against_snapshots(batch, [snapshot]), "doc_id"
    ) == [(doc_id,) for doc_id in range(601, 3000, 2)]


def test_keeps_one_row_on_ties_and_preserves_schema(spark):
    rows = [(7, "a", "z", {"x": 1}), (7, "a", "y", None), (3, "A", "x", None)]
    rows += [(None, None, "w", None), (None, "", "v", None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, key string, row map<string, int>"
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [
        (doc_id, text or "")
        for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ] == [(None, ""), (7, "a")]
