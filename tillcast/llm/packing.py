"""Pack examples into training sequences with joint limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): among the pieces that still fit, each
step selects the one whose demand vector has the largest weighted dot product with the sequence's remaining capacity.
Pieces are hash-partitioned into pools, which also shuffles the corpus, and the pools are packed in parallel.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.llm.byte_bpe import load_encoder
from tillcast.llm.lookups import with_duplicate_index
from tillcast.llm.texts import (
    Batches,
    ddl_to_arrow_type,
    unflatten_lists,
    flatten_bytes,
    broadcast_model,
    make_batch_udf,
    text_or_empty,
)
from tillcast.llm.token_cache import MAX_CACHED_WORDS, ID_TYPE, read_tokenizer_file
from tillcast.sources.locations import unique_name

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1

# Larger pools reduce padding but make each placement slower.
POOL_PIECES = 4096

# Typical bytes per token, used only to size the pools before tokenization.
_USUAL_TOKEN_BYTES = 4

_PIECES = "array<struct<start: long, length: long, loss_tokens: long, doc_tokens: long, ids: binary>>"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence. Each piece counts as one segment."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be positive")


def pack_documents(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    cached_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Split documents with ``tokenize_and_split`` and assign each piece a ``sequence_id`` and ``offset``.

    All rows, including duplicates, are packed without truncation. A long text spans several pieces, and an empty or
    null text contributes only its end token. Empty input produces no pieces, and extra columns are ignored.
    """
    pieces = tokenize_and_split(
        docs, limits, prompt, tokenizer_path, end_id, cached_words
    )
    return with_placements(pieces, limits, estimate_piece_count(docs, limits, prompt))


def tokenize_and_split(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    cached_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenize each row, splitting it only if it exceeds the limits of a single sequence.

    An example is the token ids of the optional ``prompt`` column (excluded from the loss), followed by those of
    ``text`` and ``end_id`` (included in the loss). An empty or null text therefore yields one token. Each piece has
    ``doc_id``, ``start`` (token offset in the example), ``length``, ``loss_tokens`` (number of trailing tokens included
    in the loss), ``doc_tokens`` and ``ids`` (little-endian 32-bit).
    If a ``doc_id`` has more rows than fit in a pool, ``repeat`` indexes the duplicates to spread them across pools.
    Lowering ``cached_words`` is slower but saves about 160 bytes per word per worker, and does not affect the output.
    """
    spark = docs.sparkSession
    encoder_bc = broadcast_model(
        spark,
        load_encoder(
            read_tokenizer_file(spark, tokenizer_path, TOKENIZER_FILE), cached_words
        ),
    )
    end_token = np.array([end_id], ID_TYPE)
    pieces_type = ddl_to_arrow_type(_PIECES)

    def tokenize_batch(prompts: pa.Array, texts: pa.Array) -> pa.Array:
        prompt_ids, text_ids = (
            np.split(ids, offsets[1:-1])
            for ids, offsets in map(encoder_bc.value.encode, (prompts, texts))
        )
        pieces = [
            _split_into_pieces(
                np.concatenate([prefix, target, end_token]), len(prefix), limits
            )
            for prefix, target in zip(prompt_ids, text_ids)
        ]
        return pa.array(pieces, pieces_type)

    examples = docs.select(
        F.col("doc_id").cast("long"),
        _prompt_text(prompt).alias("prompt"),
        text_or_empty().alias("text"),
    )
    pieces = make_batch_udf(tokenize_batch, _PIECES)("prompt", "text")
    return with_duplicate_index(examples, "doc_id", POOL_PIECES).select(
        "doc_id", F.inline_outer(pieces), "repeat"
    )


def estimate_piece_count(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> int:
    """Estimate the number of pieces from the byte length of each document."""
    size_bytes = F.octet_length(text_or_empty()).cast("long") + F.octet_length(
        _prompt_text(prompt)
    )
    piece_bytes = _USUAL_TOKEN_BYTES * min(limits.tokens, limits.loss_tokens)
    return docs.agg(F.sum(1 + F.floor(size_bytes / piece_bytes))).first()[0] or 0


def with_placements(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    piece_count: int | None = None,
) -> DataFrame:
    """Pack rows contiguously by ``length`` and ``loss_tokens``, adding ``sequence_id`` and ``offset`` columns.

    Nulls count as 0, and a piece that exceeds a limit on its own raises an error. Ties are broken by a hash of the
    whole row, so the result does not depend on input partitioning. Passing ``piece_count``, even an estimate, avoids
    counting the rows. Exact duplicate rows hash to the same pool, which is packed in bounded batches.
    """
    pieces = pieces.drop("sequence_id", "offset")
    num_pools = (
        1 + (pieces.count() if piece_count is None else piece_count) // POOL_PIECES
    )
    hash_col = unique_name("draw")
    pool_col = unique_name("pool")

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for batch in _coalesce_batches(batches, 3 * POOL_PIECES):
            batch = batch.sort_by(hash_col).drop_columns([hash_col, pool_col])
            lengths, loss_tokens = (
                batch[name].fill_null(0).to_numpy()
                for name in ("length", "loss_tokens")
            )
            sequence_ids, offsets = place(lengths, loss_tokens, limits)
            batch = batch.append_column(
                "sequence_id",
                pa.array((num_sequences + sequence_ids) * num_pools + key[0].as_py()),
            )
            yield batch.append_column("offset", pa.array(offsets))
            num_sequences += sequence_ids.max() + 1

    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in pieces.dtypes
        if "map<" not in dtype
    ]
    pooled_df = pieces.withColumn(hash_col, F.xxhash64(*hashable_cols)).withColumn(
        pool_col, F.pmod(hash_col, F.lit(num_pools))
    )
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return pooled_df.groupBy(pool_col).applyInArrow(pack_pool, schema)


def place(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack one pool and return each piece's zero-based sequence id and token offset."""
    capacity = np.array(astuple(limits))
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens], axis=1)
    if ((demands < 0) | (demands > capacity)).any():
        raise ValueError(f"a piece does not fit {limits}")
    unique_demands, group_ids = np.unique(demands, axis=0, return_inverse=True)
    pending_by_group = [[] for _ in unique_demands]
    for piece_idx, group_id in enumerate(group_ids.tolist()):
        pending_by_group[group_id].append(piece_idx)
    # Normalise each dimension by its limit and weight it by the pool's mean demand.
    weighted_demands = (
        unique_demands * demands.mean(axis=0) / capacity.astype(float) ** 3
    ).T.copy()
    group_demands = unique_demands.T.copy()
    num_pending = len(lengths)
    sequence_ids = np.zeros(num_pending, np.int64)
    offsets = np.zeros(num_pending, np.int64)
    sequence_id, free_capacity = 0, capacity.copy()
    while num_pending:
        cutoff = np.searchsorted(group_demands[0], free_capacity[0], "right")
        fits = (group_demands[1, :cutoff] <= free_capacity[1]) & (
            group_demands[2, :cutoff] <= free_capacity[2]
        )
        if not fits.any():
            sequence_id = sequence_id + 1
            free_capacity = capacity.copy()
            continue
        group_id = np.where(
            fits, free_capacity @ weighted_demands[:, :cutoff], -1
        ).argmax()
        piece_idx = pending_by_group[group_id].pop()
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            limits.tokens - free_capacity[0],
        )
        free_capacity -= unique_demands[group_id]
        num_pending -= 1
        if not pending_by_group[group_id]:
            group_demands[1, group_id] = limits.segments + 1
    return sequence_ids, offsets


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Build one row per ``sequence_id`` with equal-length ``input_ids``, ``segment_ids`` (1-based) and ``loss_mask``.

    Sequences are padded to the token limit, unless their length is a power of two. Padding has segment 0 and no loss.
    """

    def unpack_ids(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        return unflatten_lists(
            data.view(ID_TYPE).astype(np.int32), offsets // ID_TYPE.itemsize
        )

    def repeat_value(value: Column | int | bool, count: Column) -> Column:
        return F.array_repeat(F.lit(value), count.cast("int"))

    def build_loss_mask(piece: Column) -> Column:
        return F.concat(
            repeat_value(False, piece.length - piece.loss_tokens),
            repeat_value(True, piece.loss_tokens),
        )

    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(
            F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
        ).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        limits.tokens - F.col("n_tokens")
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids))
    segment_ids = F.transform(
        "pieces", lambda piece, idx: repeat_value(idx + 1, piece.length)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(
            make_batch_udf(unpack_ids, "array<int>")(ids),
            repeat_value(pad_id, pad_length),
        ).alias("input_ids"),
        F.concat(F.flatten(segment_ids), repeat_value(0, pad_length)).alias(
            "segment_ids"
        ),
        F.concat(
            F.flatten(F.transform("pieces", build_loss_mask)),
            repeat_value(False, pad_length),
        ).alias("loss_mask"),
    )


def _coalesce_batches(batches: Batches, min_rows: int) -> Batches:
    """Concatenate consecutive batches until each has at least ``min_rows`` rows. The last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _prompt_text(column: str | None) -> Column:
    return F.lit("") if column is None else text_or_empty(column)


def _split_into_pieces(
    ids: np.ndarray, prompt_tokens: int, limits: SequenceLimits
) -> list[tuple]:
    pieces, start = [], 0
    while start < len(ids):
        loss_start = max(start, prompt_tokens)
        end = min(len(ids), start + limits.tokens, loss_start + limits.loss_tokens)
        pieces.append(
            (
                start,
                end - start,
                max(0, end - loss_start),
                len(ids),
                ids[start:end].tobytes(),
            )
        )
        start = end
    return pieces
