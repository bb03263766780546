"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

All n-grams in the training texts are counted and stored, without frequency pruning. The filter is a table of shards
that grows with the corpus. It is broadcast if it fits within a size limit; otherwise the probes are shuffled to the
shards. Both strategies produce identical scores.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillcast.llm.count_filter import (
    CountFilter,
    build_shard,
    get_shard_ids,
    dequantise,
)
from tillcast.llm.lookups import (
    KEY_TYPE,
    LARGE_ROWS,
    document_key,
    materialize_with_row_ids,
    materialize_and_free_shuffles,
)
from tillcast.llm.texts import (
    SLICE_BYTES,
    Batches,
    unflatten_lists,
    splitmix64,
    sizes_to_offsets,
    rebatch,
    split_batches,
    text_or_empty,
)
from tillcast.llm.words import END, Vocabulary, count_words, tokenize
from tillcast.session import prefer_small_batches
from tillcast.sources.locations import Location

# Every Python worker holds its own copy of a broadcast filter.
MAX_BROADCAST_BYTES = 16 << 20

# Probes are larger than their texts, so they are shuffled in this many passes, with only one pass on disk at a time.
PROBE_WAVES = 3

# In each pass, a task sorts the probes for about this many shards, or about this many text blocks and their responses.
PIECES_PER_TASK = 3

# The end token doubles as the start token, since its count equals the number of text starts.
_START_TOKEN_HASH = np.uint64(xxh64_intdigest(END.encode()))
_SCORES_SCHEMA = f"key {KEY_TYPE}, n_tokens long, score double"


@dataclass(frozen=True)
class Smoothing:
    """Interpolation with a Dirichlet prior: P(w | h) = (c(h w) + a P(w | shorter h)) / (c(h) + a).

    The weight a = ``novelty`` * sqrt(c(h)) tracks the number of distinct words following h under Heaps' law. The base
    case is a unigram model with add-one smoothing.
    """

    order: int = 2
    novelty: float = 30.0

    def __post_init__(self):
        if self.order < 1 or not self.novelty > 0:
            raise ValueError("order and novelty must be positive")


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model.

    ``filter`` is a materialized table with the ``bits`` and ``size`` of each ``shard``, numbered 0 to ``shards`` - 1.
    """

    filter: DataFrame
    shards: int
    vocabulary: Vocabulary
    smoothing: Smoothing

    def save(self, path: str) -> None:
        """Write the model to a new directory. Settings are written last, so a partial save cannot be loaded."""
        self.filter.write.options(**LARGE_ROWS).parquet(f"{path}/filter")
        self.vocabulary.counts.write.parquet(f"{path}/vocabulary")
        sizes = {
            "shards": self.shards,
            "tokens": self.vocabulary.tokens,
            "words": self.vocabulary.size,
        }
        settings = json.dumps(sizes | {"smoothing": asdict(self.smoothing)})
        Location(self.filter.sparkSession, f"{path}/settings.json").write_text(settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        settings = json.loads(Location(spark, f"{path}/settings.json").read_text())
        vocabulary = Vocabulary(
            spark.read.parquet(f"{path}/vocabulary"),
            settings["tokens"],
            settings["words"],
        )
        smoothing = Smoothing(**settings["smoothing"])
        return cls(
            spark.read.parquet(f"{path}/filter"),
            settings["shards"],
            vocabulary,
            smoothing,
        )


def train_language_model(
    docs: DataFrame,
    smoothing: Smoothing = Smoothing(),
    ngrams_per_shard: int = 2_000_000,
) -> LanguageModel:
    """Count all n-grams up to the model order and store them in the filter. Duplicate rows are counted each time."""
    prefer_small_batches(docs.sparkSession)
    vocabulary = count_words(docs)
    num_shards = 1 + vocabulary.tokens * smoothing.order // ngrams_per_shard

    def count_ngrams(batches: Batches) -> Batches:
        for batch in rebatch(batches):
            yield _count_ngrams_by_shard(batch["text"], smoothing.order, num_shards)

    def build_filter_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.int64), np.empty(0)
        for batch in rebatch(batches, "keys", 4 * SLICE_BYTES):
            keys, inverse = np.unique(
                np.concatenate([keys, batch["keys"].flatten()]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, batch["counts"].flatten()])
            )
        bits = build_shard(keys, counts)
        yield pa.record_batch(
            {"shard": pa.array(shard_key), "size": [len(bits)], "bits": [bits]}
        )

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        count_ngrams, "shard int, keys array<long>, counts array<int>"
    )
    by_shard = partial_counts.repartition(num_shards, "shard").groupBy("shard")
    filter_df = by_shard.applyInArrow(
        build_filter_shard, "shard int, size long, bits binary"
    )
    return LanguageModel(
        materialize_and_free_shuffles(filter_df, "count_filter", LARGE_ROWS),
        num_shards,
        vocabulary,
        smoothing,
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``key`` (its ``document_key``), ``n_tokens``, log10 ``score`` and ``perplexity``.

    An empty or null text is scored as a single end token. A model trained on an empty corpus contains only the unknown
    token and gives every text a score of 0.

    Texts are never truncated. Each input row, including duplicates, produces one output row. Other columns are ignored.
    """
    prefer_small_batches(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    filter_size = model.filter.agg(F.sum("size")).first()[0] or 0
    scores = (
        _score_by_broadcast if filter_size <= max_broadcast_bytes else _score_by_shuffle
    )(texts, model)
    return scores.select(
        "key.doc_id",
        "*",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _score_by_broadcast(texts: DataFrame, model: LanguageModel) -> DataFrame:
    smoothing = model.smoothing
    add_one_total = model.vocabulary.add_one_total
    shard_sizes = dict(model.filter.select("shard", "size").collect())
    shard_offsets = sizes_to_offsets(
        [shard_sizes.get(shard_id, 0) for shard_id in range(model.shards)]
    )
    filter_bytes = bytearray(shard_offsets[-1])
    for shard_id, bits in model.filter.select("shard", "bits").toLocalIterator():
        filter_bytes[shard_offsets[shard_id] : shard_offsets[shard_id + 1]] = bits
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(filter_bytes)

    def score_batches(batches: Batches) -> Batches:
        count_filter = CountFilter(broadcast_filter.value, shard_offsets)
        for batch in split_batches(batches):
            yield _scores(
                batch["key"],
                *_hash_tokens(batch["text"]),
                count_filter.levels,
                smoothing,
                add_one_total,
            )

    return texts.mapInArrow(score_batches, _SCORES_SCHEMA)


def _score_by_shuffle(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts by shuffling n-gram probes to the filter shards.

    Probes are deduplicated within each text block, so frequent n-grams cause little skew. A task holds one block or
    shard at a time and sorts only a few, regardless of the total. Responses omit the keys and contain only the
    quantised count levels, in probe order.
    """
    smoothing = model.smoothing
    add_one_total = model.vocabulary.add_one_total
    num_shards = model.shards

    def build_blocks(batches: Batches) -> Batches:
        for batch in rebatch(batches):
            yield _serialize_block(batch["key"], *_hash_tokens(batch["text"]))

    def build_probes(batches: Batches) -> Batches:
        for block in split_batches(batches, "tokens", limit=1):
            ngrams = _compute_ngram_keys(*_deserialize_block(block), smoothing.order)
            keys = np.sort(
                np.concatenate([[_START_TOKEN_HASH], *(keys for keys, _ in ngrams)])
            )
            probes = _group_by_shard(
                keys[np.append(True, keys[1:] != keys[:-1])], num_shards
            )
            yield probes.append_column("row", pa.repeat(block["row"][0], len(probes)))

    def probe_shards(batches: Batches) -> Batches:
        current_shard, bits = None, b""
        for batch in batches:
            for start, end in pairwise(_run_offsets(batch["shard"].to_numpy())):
                if batch["shard"][start].as_py() != current_shard:
                    current_shard = batch["shard"][start].as_py()
                    bits = batch["bits"][start].as_py() or b""
                probes = batch[start:end].select(["row", "shard", "keys"]).drop_null()
                levels = CountFilter(bits, np.array([0, len(bits)])).levels(
                    probes["keys"].flatten().to_numpy()
                )
                sizes = probes["keys"].value_lengths().to_numpy()
                yield probes.drop_columns("keys").append_column(
                    "levels", unflatten_lists(levels, sizes_to_offsets(sizes))
                )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            levels = np.empty(len(keys), np.int8)
            levels_by_shard = responses.sort_by("shard")["levels"].combine_chunks()
            levels[_argsort_by_shard(get_shard_ids(keys, num_shards), num_shards)] = (
                levels_by_shard.flatten().to_numpy()
            )
            return levels

        return pa.table(
            _scores(
                block["texts"][0].values,
                *_deserialize_block(block),
                lookup_levels,
                smoothing,
                add_one_total,
            )
        )

    def run_scoring_pass(pass_df: DataFrame, num_partitions: int) -> DataFrame:
        responses = (
            pass_df.mapInArrow(build_probes, "shard int, keys array<long>, row long")
            .unionByName(model.filter.select("shard", "bits"), allowMissingColumns=True)
            .repartition(num_partitions, "shard")
            .sortWithinPartitions("shard", F.isnull("bits"))
            .mapInArrow(probe_shards, "row long, shard int, levels array<byte>")
        )
        grouped_blocks, grouped_responses = (
            df.repartition(num_partitions, "row").groupBy("row")
            for df in (pass_df, responses)
        )
        return materialize_and_free_shuffles(
            grouped_blocks.cogroup(grouped_responses).applyInArrow(
                score_block, _SCORES_SCHEMA
            ),
            "scores",
        )

    block_schema = f"texts array<{KEY_TYPE}>, tokens binary, at array<long>"
    blocks = materialize_with_row_ids(
        texts.mapInArrow(build_blocks, block_schema), "token_blocks", LARGE_ROWS
    )
    num_work_items = max(num_shards, blocks.count() // PROBE_WAVES)
    num_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        num_work_items // PIECES_PER_TASK,
    )
    pass_dfs = (
        blocks.filter(F.pmod(F.xxhash64("row"), PROBE_WAVES) == pass_id)
        for pass_id in range(PROBE_WAVES)
    )
    return reduce(
        DataFrame.union,
        [run_scoring_pass(pass_df, num_partitions) for pass_df in pass_dfs],
    )


def _scores(
    doc_keys: pa.Array,
    tokens: np.ndarray,
    offsets: np.ndarray,
    lookup_levels: Callable[[np.ndarray], np.ndarray],
    smoothing: Smoothing,
    add_one_total: int,
) -> pa.RecordBatch:
    """Score tokenized texts. ``lookup_levels`` is called once, with all distinct n-gram keys in ascending order."""
    ngrams = _compute_ngram_keys(tokens, offsets, smoothing.order)
    unique_keys, inverse = np.unique(
        np.concatenate([[_START_TOKEN_HASH], *(keys for keys, _ in ngrams)]),
        return_inverse=True,
    )
    counts = dequantise(lookup_levels(unique_keys))[inverse]
    start_count, (lower_order_counts, *higher_order_counts) = counts[0], counts[
        1:
    ].reshape(smoothing.order, -1)
    probability = np.minimum((lower_order_counts + 1) / add_one_total, 1)
    for ngram_counts, (_, in_bounds) in zip(higher_order_counts, ngrams[1:]):
        context_counts = (
            _lag_within_text(lower_order_counts, offsets, start_count) * in_bounds
        )
        # An n-gram cannot be more frequent than its prefix or suffix, so capping it corrects many filter errors.
        lower_order_counts = np.minimum(
            ngram_counts, np.minimum(context_counts, lower_order_counts)
        )
        prior_weight = smoothing.novelty * np.sqrt(np.maximum(context_counts, 1))
        probability = (lower_order_counts + prior_weight * probability) / (
            context_counts + prior_weight
        )
    scores = np.add.reduceat(np.log10(probability), offsets[:-1])
    return pa.record_batch(
        {"key": doc_keys, "n_tokens": np.diff(offsets), "score": scores}
    )


def _count_ngrams_by_shard(
    texts: pa.Array, order: int, num_shards: int
) -> pa.RecordBatch:
    """Return the distinct n-gram keys in the texts and their ``counts``, in the format of ``_group_by_shard``."""
    keys = np.concatenate(
        [
            keys[in_bounds]
            for keys, in_bounds in _compute_ngram_keys(*_hash_tokens(texts), order)
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return _group_by_shard(keys, num_shards, counts=counts.astype(np.int32))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, token_ids, offsets = tokenize(texts)
    hashes = np.fromiter(
        map(xxh64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[token_ids], offsets


def _compute_ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, return the key of the n-gram ending at each token and an in-bounds mask.

    An n-gram is in bounds if it fits within its text, including the start token.
    """
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    ngrams = [(tokens, positions >= 0)]
    for length in range(2, order + 1):
        context_keys = _lag_within_text(ngrams[-1][0], offsets, _START_TOKEN_HASH)
        ngrams.append(
            (splitmix64(context_keys, length) + tokens, positions >= length - 2)
        )
    return ngrams


def _lag_within_text(
    values: np.ndarray, offsets: np.ndarray, fill_value: np.generic
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _group_by_shard(
    keys: np.ndarray, num_shards: int, **value_columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty shard, with a list of its ``keys`` and a matching list for each value column."""
    shard_ids = get_shard_ids(keys, num_shards)
    sort_indices = _argsort_by_shard(shard_ids, num_shards)
    offsets = _run_offsets(shard_ids[sort_indices])
    columns = {"keys": keys.view(np.int64), **value_columns}
    list_columns = {
        name: unflatten_lists(column[sort_indices], offsets)
        for name, column in columns.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[sort_indices[offsets[:-1]]], **list_columns}
    )


def _argsort_by_shard(shard_ids: np.ndarray, num_shards: int) -> np.ndarray:
    return np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")


def _run_offsets(shard_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))


def _serialize_block(
    doc_keys: pa.Array, tokens: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Serialize a block of texts into a single row with compressed tokens."""
    return pa.record_batch(
        {
            "texts": unflatten_lists(doc_keys, [0, len(doc_keys)]),
            "tokens": [pa.compress(tokens.view(np.uint8), "zstd", asbytes=True)],
            "at": unflatten_lists(offsets, [0, len(offsets)]),
        }
    )


def _deserialize_block(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    offsets = block["at"][0].values.to_numpy()
    tokens = pa.decompress(block["tokens"][0].as_buffer(), 8 * int(offsets[-1]), "zstd")
    return np.frombuffer(tokens, np.uint64), offsets
