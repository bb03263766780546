"""SimHash near-duplicate detection: cluster documents into connected components by fingerprint Hamming distance."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillcast.llm.components import connected_components
from tillcast.llm.hamming import BITS, find_hamming_edges
from tillcast.llm.lookups import (
    skew_join,
    document_key,
    filter_kept_documents,
    materialize_with_row_ids,
)
from tillcast.llm.texts import make_row_udf, text_or_empty
from tillcast.sources.locations import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# Count bits over this many shingles at a time so that the sums do not overflow uint16.
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint in which a bit is set if it is set in the XXH64 of more than half of the shingles.

    The text is ASCII-lowercased and split into words on ASCII whitespace. Repeated shingles count each time. A text
    with fewer than ``shingle_size`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint(data: bytes | None) -> int:
        words = (data or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, start, None)
                    for start in range(min(shingle_size, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        ).astype(">u8")
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
        )

    return make_row_udf(fingerprint, "long")(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``component_size``, ``kept`` and ``key`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the minimum ID in the
    component, and is null only if all of its IDs are null. Exactly one row with that ID is kept per component. Texts
    with no words share fingerprint 0 and get no special treatment. Texts are read once and never shuffled, and
    fingerprints are deduplicated before the search.

    Texts are never truncated. Each input row, including duplicates, produces one output row. Other columns are ignored.
    """
    fingerprint = simhash(text_or_empty(), shingle_size)
    hashed_docs = materialize_with_row_ids(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("without_id"), "key", "row")
    nodes = hashed_docs.groupBy("fingerprint").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes, "distinct_fingerprints")

    roots = connected_components(
        find_hamming_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    membership = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    membership = materialize(membership, "rooted_fingerprints")
    components = membership.groupBy("root").agg(
        F.min("keeper").alias("keeper"),
        F.sum("copies").alias("component_size"),
        F.count("*").alias("fingerprints"),
    )
    lookup = skew_join(
        membership.drop("keeper"),
        materialize(components, "components"),
        ["root"],
        "fingerprints",
    )
    return skew_join(
        hashed_docs,
        materialize(lookup, "fingerprint_classes"),
        ["fingerprint"],
        "copies",
    ).select(
        "key.doc_id",
        "fingerprint",
        F.col("keeper.key.doc_id").alias("component_id"),
        "component_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "key",
    )


def drop_near_copies(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Remove near-duplicates, keeping the one document per component that ``find_near_duplicates`` selects."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_size, max_distance)
    )
