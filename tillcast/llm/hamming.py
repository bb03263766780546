"""Hamming distance search over 64-bit fingerprints, using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to d - m + 1.
Any two fingerprints within distance d are then within the threshold in at least one partition. Every such allocation
finds all matches, so each fingerprint uses the one that is estimated to produce the fewest candidates.

In a very large cluster of near-duplicates, every allocation returns much of the cluster, making the cost quadratic.
These dense fingerprints skip probing. They stay in the index for other fingerprints to find, and are matched to each
other by a meet-in-the-middle search with a fixed cost per fingerprint.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import reduce_edges
from tillcast.llm.lookups import broadcast_if_small, materialize_and_count
from tillcast.llm.texts import Batches, slice_ranges, split_batches
from tillcast.operators.skew import spread

BITS = 64

# Each probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 30

# Candidate counts are estimated from exact histograms over sub-partitions of at most this many bits.
HISTOGRAM_BITS = 8

# Index buckets with more fingerprints than this are split across tasks.
BUCKET_SIZE = 256

_BUCKET = ["partition", "signature"]


@dataclass(frozen=True)
class DistanceHistogram:
    """The fraction of all fingerprints at each Hamming distance from each of the sorted, masked ``values``."""

    mask: int
    values: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions and the distance histograms that cover them."""

    bits: list[int]
    histograms: list[DistanceHistogram]

    def costs(
        self, fingerprints: np.ndarray, total_count: int, max_distance: int
    ) -> np.ndarray:
        """Estimate each fingerprint's search cost at every threshold from -1 to ``max_distance``."""
        pmf = np.eye(1, max_distance + 1).repeat(len(fingerprints), axis=0)
        for histogram in self.histograms:
            chunk_pmf = histogram.shares[
                np.searchsorted(histogram.values, fingerprints & histogram.mask)
            ]
            pmf = np.stack(
                [
                    (pmf[:, : d + 1] * chunk_pmf[:, d::-1]).sum(1)
                    for d in range(max_distance + 1)
                ],
                1,
            )
        probe_counts = np.array(
            [comb(len(self.bits), distance) for distance in range(max_distance + 1)],
            float,
        )
        return np.pad(
            (total_count * pmf + PROBE_COST * probe_counts).cumsum(axis=1),
            ((0, 0), (1, 0)),
        )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each task reduces its verified
    neighbours to star graphs, so a cluster of similar fingerprints never expands to one row per pair.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    total_count = fingerprints.count()
    bit_groups = group_correlated_bits(
        _compute_bit_correlations(fingerprints, total_count),
        partition_count(total_count, max_distance),
    )
    partitions = _build_bit_partitions(fingerprints, bit_groups, max_distance)

    index = fingerprints.select("fingerprint", _projections(bit_groups).alias(*_BUCKET))
    probes = _build_probes(fingerprints, partitions, total_count, max_distance)
    slice_counts = index.groupBy(*_BUCKET).agg(
        F.ceil(F.count("*") / bucket_size).alias("slices")
    )
    hot_buckets = broadcast_if_small(
        *materialize_and_count(
            slice_counts.filter(F.col("slices") > 1), "crowded_buckets"
        )
    )

    dense_df = _find_dense_fingerprints(probes, hot_buckets, max_distance, bucket_size)
    if dense_df is None:
        neighbours = _find_verified_neighbours(probes, index, hot_buckets, max_distance)
    else:
        probe_matches = _find_verified_neighbours(
            probes.join(dense_df, "fingerprint", "left_anti"),
            index,
            hot_buckets,
            max_distance,
        )
        neighbours = probe_matches.unionByName(
            _halfway_neighbours(dense_df, max_distance)
        )
    return neighbours.mapInArrow(_neighbours_to_star_edges, "node long, root long")


def build_bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return (sum(1 << bit for bit in bits) + 2**63) % 2**64 - 2**63


def partition_count(total_count: int, max_distance: int) -> int:
    """Return the partition count with the lowest probe and verification cost for random fingerprints."""

    def estimate_cost(count: int) -> float:
        thresholds = [
            len(split) - 1 for split in np.array_split(range(max_distance + 1), count)
        ]
        num_probes = sum(
            comb(BITS // count, distance)
            for threshold in thresholds
            for distance in range(threshold + 1)
        )
        return num_probes * (PROBE_COST + total_count / 2 ** (BITS // count))

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def group_correlated_bits(correlations: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into ``count`` evenly sized partitions, greedily grouping the most correlated unassigned bits."""
    abs_corr = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, bit_groups = list(range(BITS)), []
    for split in np.array_split(range(BITS), count):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < len(split):
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        bit_groups.append(group)
    return bit_groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the lowest-cost valid thresholds, indexed [partition, fingerprint], given each ``BitPartition.costs``.

    Threshold t uses t + 1 units of a budget of d + 1, all of which must be allocated. Dynamic programming tracks the
    minimum cost of allocating each number of units to the partitions processed so far.
    """
    row_indices = np.arange(len(costs[0]))
    budget = costs[0].shape[1] - 1
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : units + 1] + min_costs[:, units::-1]
            for units in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining = np.full(len(row_indices), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[row_indices, remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _compute_bit_correlations(fingerprints: DataFrame, total_count: int) -> np.ndarray:
    def count_cooccurrences(batches: Batches) -> Batches:
        cooccurrences = np.zeros((BITS, BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            ).astype(float)
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(BITS * BITS), "together": cooccurrences.ravel()}
        )

    joint_probs = np.zeros((BITS, BITS))
    cell_counts = (
        fingerprints.mapInArrow(count_cooccurrences, "cell long, together double")
        .groupBy("cell")
        .sum("together")
    )
    for cell, count in cell_counts.collect():
        joint_probs.flat[cell] = count / max(total_count, 1)
    means = joint_probs.diagonal()
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    return (joint_probs - np.outer(means, means)) / np.outer(stddevs, stddevs)


def _build_bit_partitions(
    fingerprints: DataFrame, bit_groups: list[list[int]], max_distance: int
) -> list[BitPartition]:
    chunks = [
        chunk.tolist()
        for bits in bit_groups
        for chunk in np.array_split(bits, ceil(len(bits) / HISTOGRAM_BITS))
    ]
    counts_df = (
        fingerprints.select(_projections(chunks).alias("piece", "value"))
        .groupBy("piece", "value")
        .count()
    )
    value_counts = np.array(sorted(counts_df.collect()), np.int64).reshape(-1, 3)

    def build_histogram(chunk_id: int) -> DistanceHistogram:
        _, values, counts = value_counts[value_counts[:, 0] == chunk_id].T
        distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
        distance_counts = np.stack(
            [(distances == distance) @ counts for distance in range(max_distance + 1)],
            axis=1,
        )
        return DistanceHistogram(
            build_bit_mask(chunks[chunk_id]),
            values,
            distance_counts / max(counts.sum(), 1),
        )

    return [
        BitPartition(
            bits,
            [
                build_histogram(chunk_id)
                for chunk_id, chunk in enumerate(chunks)
                if chunk[0] in bits
            ],
        )
        for bits in bit_groups
    ]


def _projections(bit_groups: list[list[int]]) -> Column:
    """Explode to one row per bit group, with the group's index and the fingerprint masked to its bits."""
    return F.posexplode(
        F.array(
            *(
                F.col("fingerprint").bitwiseAND(build_bit_mask(bits))
                for bits in bit_groups
            )
        )
    )


def _build_probes(
    fingerprints: DataFrame,
    partitions: list[BitPartition],
    total_count: int,
    max_distance: int,
) -> DataFrame:
    """Return the index buckets each fingerprint must probe under its allocated thresholds."""

    def enumerate_probes(batches: Batches) -> Batches:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(
                [
                    partition.costs(values, total_count, max_distance)
                    for partition in partitions
                ]
            )
            for partition_id, partition in enumerate(partitions):
                for threshold in set(thresholds[partition_id].tolist()) - {-1}:
                    selected = values[thresholds[partition_id] == threshold]
                    flip_masks = _enumerate_flip_masks(partition.bits, threshold)
                    for row_slice in slice_ranges(
                        np.full(len(selected), flip_masks.nbytes)
                    ):
                        signatures = (
                            (selected[row_slice, None] & build_bit_mask(partition.bits))
                            ^ flip_masks
                        ).ravel()
                        yield pa.record_batch(
                            {
                                "fingerprint": selected[row_slice].repeat(
                                    len(flip_masks)
                                ),
                                "partition": np.full(
                                    len(signatures), partition_id, np.int32
                                ),
                                "signature": signatures,
                            }
                        )

    return fingerprints.mapInArrow(
        enumerate_probes, "fingerprint long, partition int, signature long"
    )


def _find_dense_fingerprints(
    probes: DataFrame, hot_buckets: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame | None:
    """Return the fingerprints whose candidates cost more to verify than a meet-in-the-middle search, or None."""
    max_slices = (
        PROBE_COST
        * sum(comb(BITS, num_flips) for num_flips in range(ceil(max_distance / 2) + 1))
        / bucket_size
    )
    if (hot_buckets.agg(F.sum("slices")).first()[0] or 0) <= max_slices:
        return None
    slice_counts = (
        probes.join(hot_buckets, _BUCKET)
        .groupBy("fingerprint")
        .agg(F.sum("slices").alias("slices"))
    )
    dense_df, count = materialize_and_count(
        slice_counts.filter(F.col("slices") > max_slices).select("fingerprint"),
        "dense_fingerprints",
    )
    return broadcast_if_small(dense_df, count) if count else None


def _find_verified_neighbours(
    probes: DataFrame, index: DataFrame, hot_buckets: DataFrame, max_distance: int
) -> DataFrame:
    """Return other fingerprints within ``max_distance`` as ``near``, for each probe and bucket slice with a match."""
    num_slices = F.coalesce("slices", F.lit(1))
    buckets = (
        index.join(hot_buckets, _BUCKET, "left")
        .groupBy(*_BUCKET, F.pmod(F.xxhash64("fingerprint"), num_slices).alias("slice"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    slice_ids = F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("slice")
    probes = probes.join(hot_buckets, _BUCKET, "left").select(
        "fingerprint", *_BUCKET, slice_ids
    )

    def is_neighbour(candidate: Column) -> Column:
        return (
            F.bit_count(candidate.bitwiseXOR(F.col("fingerprint"))) <= max_distance
        ) & (candidate != F.col("fingerprint"))

    verified = probes.join(buckets, [*_BUCKET, "slice"]).filter(
        F.exists("members", is_neighbour)
    )
    return verified.select(
        "fingerprint", F.filter("members", is_neighbour).alias("near")
    )


def _halfway_neighbours(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find neighbours with a meet-in-the-middle search, avoiding pairwise comparisons.

    Two fingerprints match if and only if some midpoint lies within half of ``max_distance`` of both. For odd distances,
    one side rounds down and the other up. The group size per midpoint is bounded by the number of flip masks.
    """
    flip_masks = F.expr(
        f"array({', '.join(f'{mask}L' for mask in _enumerate_flip_masks(range(BITS), ceil(max_distance / 2)))})"
    )
    inner_fingerprint = F.when(
        F.bit_count("flip") <= max_distance // 2, F.col("fingerprint")
    )
    return (
        spread(fingerprints)
        .select("fingerprint", F.explode(flip_masks).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
        .agg(
            F.min(inner_fingerprint).alias("fingerprint"),
            F.collect_list("fingerprint").alias("near"),
        )
        .filter(F.isnotnull("fingerprint") & (F.size("near") > 1))
        .drop("point")
    )


def _neighbours_to_star_edges(batches: Batches) -> Batches:
    def extract_edges(batch: pa.RecordBatch) -> np.ndarray:
        sources = (
            batch["fingerprint"]
            .to_numpy()
            .repeat(batch["near"].value_lengths().to_numpy())
        )
        return np.stack([sources, batch["near"].flatten().to_numpy()])

    for edges in reduce_edges(map(extract_edges, split_batches(batches, "near"))):
        yield pa.record_batch(list(edges), ["node", "root"])


def _enumerate_flip_masks(bits: Sequence[int], max_flips: int) -> np.ndarray:
    """Return every XOR mask that flips at most ``max_flips`` of the given bits."""
    return np.array(
        [
            build_bit_mask(subset)
            for num_flips in range(max_flips + 1)
            for subset in combinations(bits, num_flips)
        ]
    )
