"""The log-frequency Bloom filter of Talbot and Osborne (2007): approximate counts in a few bits each.

A count c is quantised to level 1 + floor(log2 c), and its key is inserted once for every level up to that. A lookup
probes successive levels until the first miss. Levels can be overestimated but never underestimated.
"""

from dataclasses import dataclass
from itertools import combinations, count

import numpy as np

from tillcast.llm.texts import splitmix64

# Each (key, level) sets three bits in each of two 64-bit words, so a probe needs only two memory reads. At this many
# bits per entry, the false positive rate is about 0.5%.
BITS_PER_ENTRY = 12

_THREE_BIT_MASKS = np.array(
    [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)], np.uint64
)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Convert counts to log-scale levels. A count of 0 maps to level 0."""
    return np.frexp(counts)[1]


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric midpoint of each level's range."""
    upper_bounds = 2.0 ** np.arange(128)
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return (keys.view(np.uint64) % np.uint64(num_shards)).astype(np.int32)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build the bit array for distinct keys and their counts, sized to keep the false positive rate constant."""
    levels = quantise(counts)
    words = np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, "<u8")
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for seed in (2 * level, 2 * level + 1):
            np.bitwise_or.at(words, *_get_bit_positions(keys, seed, len(words)))
    return words.tobytes()


@dataclass(frozen=True)
class CountFilter:
    """A sharded filter. Shards are concatenated in ``data`` and delimited by the byte ``offsets``."""

    data: bytes | bytearray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up the stored level of each key."""
        words = np.frombuffer(self.data, "<u8")
        key_levels = np.zeros(len(keys), np.int8)
        shard_ids = get_shard_ids(keys, len(self.offsets) - 1)
        starts = self.offsets[shard_ids] // 8
        sizes = np.diff(self.offsets // 8)[shard_ids]
        active = np.flatnonzero(sizes)
        for level in count(1):
            for seed in (2 * level, 2 * level + 1):
                word_indices, masks = _get_bit_positions(
                    keys[active], seed, sizes[active]
                )
                active = active[words[starts[active] + word_indices] & masks == masks]
            if not len(active):
                return key_levels
            key_levels[active] = level


def _get_bit_positions(
    keys: np.ndarray, seed: int, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index in its shard (high half of the hash) and three-bit mask (low half)."""
    hashes = splitmix64(keys, seed)
    high = (hashes >> 32).view(np.int64)
    low = (hashes & 0xFFFFFFFF).view(np.int64)
    return high * num_words >> 32, _THREE_BIT_MASKS[low * len(_THREE_BIT_MASKS) >> 32]
