"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven bytes triggers a content-defined chunk boundary about once per block size, and each
chunk is hashed to one character. An edit therefore changes only the characters of the chunks that it touches. The
fingerprint format is ``block size:signature:signature at twice the block size``.
"""

import string
from itertools import pairwise
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.texts import make_row_udf, text_or_empty, with_struct_fields

WINDOW_BYTES = 7
MIN_BLOCK = 3

# The initial block size is the smallest expected to give at most TARGET_CHUNKS chunks. Repetitive text can deviate
# widely, so the block size is then adjusted until the chunk count is in this range, or as close below it as possible.
TARGET_CHUNKS = 64
MIN_CHUNKS, MAX_CHUNKS = 16, 128

# Signatures score 0 unless they share a substring of this length, or of a third of the shorter signature.
MIN_COMMON_SUBSTRING = 7

_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_POWERS = np.array(
    [pow(0x9E3779B1, power + 1, 2**32) for power in range(WINDOW_BYTES)], np.uint32
)


def with_fingerprints(docs: DataFrame, output: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each document's text. Empty or null text gives ``3::``.

    Text is never truncated. Every input row, including duplicates, yields one output row. An existing column named
    ``output`` is overwritten.
    """
    return docs.withColumn(output, fingerprint(text_or_empty()))


def with_similarity(docs: DataFrame, *other_cols: str) -> DataFrame:
    """Add each document's ``fingerprint`` and compare it with other text columns, such as earlier revisions.

    For each other column X, adds ``X_fingerprint`` and ``near_X``, its ``fingerprint_similarity`` to the document.
    """

    def compare_texts(*texts: bytes) -> tuple[str | float, ...]:
        doc_hash, *other_hashes = map(_fingerprint, texts)
        return (
            doc_hash,
            *other_hashes,
            *(_compute_similarity(doc_hash, other) for other in other_hashes),
        )

    hash_cols = ["fingerprint", *(f"{name}_fingerprint" for name in other_cols)]
    score_cols = [f"near_{name}" for name in other_cols]
    fields = [f"`{name}` string" for name in hash_cols] + [
        f"`{name}` double" for name in score_cols
    ]
    texts = [text_or_empty(name).cast("binary") for name in ("text", *other_cols)]
    return with_struct_fields(
        docs,
        make_row_udf(compare_texts, ", ".join(fields))(*texts),
        *hash_cols,
        *score_cols,
    )


def fingerprint(text: Column) -> Column:
    """Compute a deterministic fingerprint of the full text. Empty or null text gives ``3::``."""
    return make_row_udf(_fingerprint, "string")(
        F.coalesce(text.cast("binary"), F.lit(b""))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is ``1 - edit distance / total length`` for signatures of the same block size, where a substitution
    costs two. Equal fingerprints score 1, and those whose block sizes differ by more than a factor of two score 0.
    """
    return make_row_udf(_compute_similarity, "double")(left, right)


def _fingerprint(data: bytes) -> str:
    hashes = _rolling_hashes(data)
    block_size = MIN_BLOCK
    while block_size * TARGET_CHUNKS < len(data):
        block_size *= 2
    boundaries = _find_chunk_boundaries(hashes, block_size)
    while len(boundaries) < MIN_CHUNKS and block_size > MIN_BLOCK:
        boundaries = _find_chunk_boundaries(hashes, block_size := block_size // 2)
    while len(boundaries) >= MAX_CHUNKS:
        boundaries = _find_chunk_boundaries(hashes, block_size := block_size * 2)
    return f"{block_size}:{_compute_signature(data, boundaries)}:{_compute_signature(data, _find_chunk_boundaries(hashes, 2 * block_size))}"


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Compute the polynomial hash of the window ending at each byte."""
    padded = np.frombuffer(bytes(WINDOW_BYTES - 1) + data, np.uint8).astype(np.uint32)
    hashes = np.zeros(len(data), np.uint32)
    for start, power in enumerate(_POWERS):
        hashes += padded[start : start + len(data)] * power
    return hashes


def _find_chunk_boundaries(hashes: np.ndarray, block_size: int) -> np.ndarray:
    """Find boundaries where the hash is in the top 1 / block_size of its range. Each also applies at half that size."""
    return np.flatnonzero(hashes > 2**32 - 1 - 2**32 // block_size) + 1


def _compute_signature(data: bytes, boundaries: np.ndarray) -> str:
    chunk_spans = pairwise([0, *boundaries.tolist(), len(data)])
    return "".join(
        [
            _ALPHABET[crc32(data[start:end]) % 64]
            for start, end in chunk_spans
            if start < end
        ]
    )


def _compute_similarity(left: str | None, right: str | None) -> float | None:
    if left is None or right is None:
        return None
    if left == right:
        return 1.0
    left_sigs = _parse_signatures(left)
    right_sigs = _parse_signatures(right)
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in left_sigs.keys() & right_sigs.keys()
        ),
        default=0.0,
    )


def _parse_signatures(fuzzy_hash: str) -> dict[int, str]:
    block_size, fine, coarse = fuzzy_hash.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _signature_similarity(left: str, right: str) -> float:
    min_length = max(1, min(MIN_COMMON_SUBSTRING, len(left) // 3, len(right) // 3))
    if not any(
        left[start : start + min_length] in right
        for start in range(len(left) - min_length + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion edit distance between two strings using Hyyrö's bit-parallel algorithm."""
    char_masks, full_mask = {}, (1 << len(left)) - 1
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()
