"""Tests for minimax sharding against a dynamic programming reference."""

import random
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    sort_nulls_first,
    create_docs_from_texts,
    generate_text,
    read_rows,
)
from tillcast.llm import sharding
from tillcast.llm.queries import balanced_shards
from tillcast.llm.sharding import with_shards, write_shards


def find_min_capacity(sizes, num_shards):
    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:cut]), solve(cut, remaining_shards - 1))
            for cut in range(start, len(sizes) + 1)
        )

    return solve(0, num_shards)


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture
def deep_tree(monkeypatch):
    """Reduce the block size and fan-out so that a few hundred groups need a multi-level tree."""
    monkeypatch.setattr(sharding, "BLOCK_GROUPS", 16)
    monkeypatch.setattr(sharding, "BRANCH_BITS", 3)


@pytest.mark.parametrize(
    ("shards", "deep"), [(1, False), (3, False), (11, False), (3, True), (11, True)]
)
def test_contiguous_cuts_minimize_max_shard_size(spark, request, shards, deep):
    if deep:
        request.getfixturevalue("deep_tree")
    rng = random.Random(shards)
    group_sizes = Counter()
    rows = [
        (doc_id, f"group {rng.randrange(250)}", rng.randint(1, 200))
        for doc_id in range(400)
    ]
    df = spark.createDataFrame(rows, "doc_id long, name string, size long")
    sharded_rows = with_shards(df, shards, F.col("size"), F.col("name")).collect()
    sharded_rows.sort(key=lambda row: sha256(row.name.encode()).digest())
    for row in sharded_rows:
        group_sizes[row.name] += row.size

    assert [row.shard for row in sharded_rows] == sorted(
        row.shard for row in sharded_rows
    )
    assert len({(row.name, row.shard) for row in sharded_rows}) == len(group_sizes)
    max_shard_size = max(
        sum(row.size for row in sharded_rows if row.shard == shard)
        for shard in range(shards)
    )
    assert max_shard_size == find_min_capacity(tuple(group_sizes.values()), shards)
    assert_contiguous_slots((row.shard, row.slot) for row in sharded_rows)


def test_tree_search_prunes_groups_without_changing_cuts(spark, request, monkeypatch):
    df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), (F.col("id") * 7919 % 500 + 1).alias("size")
    )

    def compute_shard_sizes():
        return collect_sorted_rows(
            with_shards(df, 3, F.col("size"), F.col("doc_id"))
            .groupBy("shard")
            .sum("size")
        )

    def minimax_cuts_spy(spans, shards):
        span_counts.append(spans.count())
        return original_minimax_cuts(spans, shards)

    expected = compute_shard_sizes()
    span_counts = []
    original_minimax_cuts = sharding._minimax_cuts
    request.getfixturevalue("deep_tree")
    monkeypatch.setattr(sharding, "_minimax_cuts", minimax_cuts_spy)
    assert compute_shard_sizes() == expected and max(span_counts) < 150


def test_hot_key_gets_one_shard_and_other_shards_stay_balanced(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CROWDED_ROWS", 10)
    rows = [(7, generate_text(0, 10))] * 300 + [
        (doc_id, generate_text(doc_id, 10)) for doc_id in range(1, 601)
    ]
    sharded_rows = with_shards(
        spark.createDataFrame(rows, "doc_id long, text string"), 5
    ).collect()
    counts = Counter(row.shard for row in sharded_rows)
    assert (
        counts.pop(0) == 300
        and len(counts) == 4
        and all(135 < count < 165 for count in counts.values())
    )
    assert_contiguous_slots((row.shard, row.slot) for row in sharded_rows)


def test_every_document_is_assigned_a_shard_without_python_udfs(spark, corpus, capsys):
    result_df = balanced_shards(spark, corpus)
    rows = collect_sorted_rows(result_df)
    encoded_texts = [
        (doc_id, (text or "").encode()) for doc_id, text in read_rows(corpus)
    ]
    expected = sort_nulls_first(
        (doc_id, len(data) + 8, crc32(data), "bytes") for doc_id, data in encoded_texts
    )
    assert [row[:4] for row in rows] == expected
    assert len({(row[2], row[4]) for row in rows}) == len(
        {data for _, data in encoded_texts}
    )
    assert all(0 <= row[4] < 24 and row[6] is None for row in rows)
    assert_contiguous_slots(row[4:6] for row in rows)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|NestedLoop", capsys.readouterr().out)


def test_written_shards_do_not_depend_on_partitioning(spark, tmp_path):
    docs = create_docs_from_texts(
        spark, [generate_text(seed % 70) for seed in range(100)]
    )
    write_shards(docs.repartition(3), str(tmp_path / "shards"), 2)
    columns = ["doc_id", "text", "shard", "slot"]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == collect_sorted_rows(with_shards(docs, 2), *columns)
