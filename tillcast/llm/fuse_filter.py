"""The binary fuse filter of Graf and Lemire (2022): a static set of 64-bit keys using about nine bits per key.

There are no false negatives, and the false positive rate is 1/256.
"""

import math
from itertools import count
from typing import NamedTuple, Self

import numpy as np

from tillcast.llm.texts import splitmix64


class FuseFilter(NamedTuple):
    """A key matches if its fingerprint equals the XOR of its three ``cells``, which lie in consecutive segments."""

    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a filter from the given keys. Order and duplicates do not affect the result."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # The paper's segment length and space factor for three cells per key.
        segment_length = 1 << min(16, int(math.log(size, 3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        for seed in count():
            cells = np.zeros(
                (max(3, math.ceil(capacity / segment_length)) + seed // 4)
                * segment_length,
                np.uint8,
            )
            positions, fingerprints = _hash_keys(keys, seed, segment_length, len(cells))
            layers = _peel(positions, len(cells))
            if sum(len(key_idx) for key_idx, _ in layers) == len(keys):
                for key_idx, cell_idx in reversed(layers):
                    cells[cell_idx] = fingerprints[key_idx] ^ np.bitwise_xor.reduce(
                        cells[positions[key_idx]], axis=1
                    )
                return cls(seed, segment_length, cells.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        positions, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(self.cells)
        )
        return fingerprints == np.bitwise_xor.reduce(
            np.frombuffer(self.cells, np.uint8)[positions], axis=1
        )


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three cell positions and the 8-bit fingerprint of each key."""
    hashes = splitmix64(keys, seed)
    first_segment = (
        (hashes >> 32) * np.uint64(num_cells // segment_length - 2) >> 32
    ).astype(np.int64)
    offsets = splitmix64(hashes).view(np.uint16).reshape(-1, 4)[:, :3] & (
        segment_length - 1
    )
    return (
        first_segment[:, None] + np.arange(3)
    ) * segment_length + offsets, hashes.astype(np.uint8)


def _peel(positions: np.ndarray, num_cells: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Peel keys from singleton cells, layer by layer. Return each layer's key indices and singleton cells."""
    degrees = np.bincount(positions.ravel(), minlength=num_cells)
    key_idx_sums = np.zeros(num_cells, np.int64)
    np.add.at(key_idx_sums, positions.ravel(), np.arange(len(positions)).repeat(3))
    layers = []
    singletons = np.flatnonzero(degrees == 1)
    while len(singletons):
        key_idx, first_idx = np.unique(key_idx_sums[singletons], return_index=True)
        layers.append((key_idx, singletons[first_idx]))
        affected_cells = positions[key_idx].ravel()
        np.subtract.at(degrees, affected_cells, 1)
        np.subtract.at(key_idx_sums, affected_cells, key_idx.repeat(3))
        singletons = affected_cells[degrees[affected_cells] == 1]
    return layers
