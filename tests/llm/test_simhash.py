"""Tests for SimHash, pigeonhole Hamming search and connected components against brute-force references."""

import random
from itertools import combinations, pairwise, product
from unittest.mock import Mock

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    sort_nulls_first,
    create_docs_from_texts,
    generate_text,
    read_rows,
    split_into_words,
)
from tillcast.llm import hamming
from tillcast.llm.components import connected_components, reduce_edges
from tillcast.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
    build_bit_mask,
)
from tillcast.llm.queries import near_copies
from tillcast.llm.simhash import drop_near_copies


def fingerprint(text):
    words = split_into_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_components(fingerprints, max_distance):
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {value: min(component) for value, component in components.items()}


def test_fingerprints_and_components_match_brute_force(spark, corpus):
    rows = [(doc_id, fingerprint(text)) for doc_id, text in read_rows(corpus)]
    roots = compute_expected_components([value for _, value in rows], 4)
    doc_ids_by_root = {}
    for doc_id, value in rows:
        doc_ids_by_root.setdefault(roots[value], []).extend(
            [] if doc_id is None else [doc_id]
        )
    actual = collect_sorted_rows(
        near_copies(spark, corpus), "doc_id", "fingerprint", "component_id", "kept"
    )
    expected = sort_nulls_first(
        (doc_id, f"{value:016x}", min(doc_ids_by_root[roots[value]], default=None))
        for doc_id, value in rows
    )
    assert [row[:3] for row in actual] == expected
    assert sum(is_kept for *_, is_kept in actual) == len(doc_ids_by_root)


@pytest.mark.parametrize(
    ("max_distance", "partitions", "probe_cost"),
    [(4, 4, 30), (4, 2, 30), (1, 3, 30), (4, 4, 0.05), (3, 3, 0.02)],
)
def test_hamming_edges_preserve_connectivity_for_skewed_fingerprints(
    spark, monkeypatch, max_distance, partitions, probe_cost
):
    # A very low probe cost triggers meet-in-the-middle search for the densest part of the cluster.
    meet_in_middle_spy = Mock(wraps=hamming._halfway_neighbours)
    monkeypatch.setattr(hamming, "_halfway_neighbours", meet_in_middle_spy)
    monkeypatch.setattr(hamming, "PROBE_COST", probe_cost)
    monkeypatch.setattr(hamming, "partition_count", lambda *_: partitions)
    rng = random.Random(max_distance)
    centres = [build_bit_mask(rng.sample(range(20, 64), 22)) for _ in range(150)]
    fingerprints = {
        centre ^ build_bit_mask(rng.sample(range(64), num_flips))
        for centre in centres
        for num_flips in (0, 1, 4, 5)
    }
    fingerprints |= {
        centres[0] ^ build_bit_mask(rng.sample(range(0, 64, 5), 3)) for _ in range(400)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    components_df = connected_components(
        find_hamming_edges(fingerprints_df, max_distance, bucket_size=16)
    )
    roots = compute_expected_components(fingerprints, max_distance)
    assert dict(collect_sorted_rows(components_df)) == {
        node: root for node, root in roots.items() if node != root
    }
    assert meet_in_middle_spy.called == (probe_cost < 1)


def test_thresholds_minimize_cost_under_sum_constraint():
    cost_increments = np.random.default_rng(0).exponential(size=(3, 50, 5))
    costs = [
        np.pad(partition.cumsum(axis=1), ((0, 0), (1, 0)))
        for partition in cost_increments
    ]
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs).T.tolist()):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: sum(
                cost[row, t + 1] for cost, t in zip(costs, allocation)
            ),
        )


def test_correlated_bits_are_grouped_and_larger_corpora_use_fewer_partitions():
    bit_group_ids = np.arange(64) % 4
    groups = group_correlated_bits(
        np.where(bit_group_ids[:, None] == bit_group_ids, -0.8, 0.1), 4
    )
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]
    assert [
        hamming.partition_count(corpus_size, 4)
        for corpus_size in (10**5, 10**8, 10**10)
    ] == [4, 3, 2]


def test_reduce_edges_collapses_clique_to_star_graph():
    batches = np.array_split(np.array(list(combinations(range(50), 2))).T, 40, axis=1)
    assert np.hstack(list(reduce_edges(batches, held_links=100))).T.tolist() == [
        [node, 0] for node in range(1, 50)
    ]
    flushed_batches = list(reduce_edges(batches, held_links=10))
    assert (
        len(flushed_batches) > 1
        and next(reduce_edges(flushed_batches))[1].tolist() == [0] * 49
    )


def test_connected_components_maps_long_chain_to_single_root(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairwise(nodes)], "node long, root long"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 100)
    ]


def test_keeps_first_document_of_each_near_duplicate_cluster(spark):
    texts = [
        generate_text(1, 3000),
        generate_text(2, 3000),
        None,
        " ",
        *(f"{generate_text(1, 3000)} edit{i}" for i in range(20)),
    ]
    assert collect_sorted_rows(
        drop_near_copies(create_docs_from_texts(spark, texts))
    ) == list(enumerate(texts[:3]))
