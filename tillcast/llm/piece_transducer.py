"""SentencePiece encoding as the shortest path through weighted finite-state transducers, and decoding as the inverse.

A model compiles into three transducers over the tropical semiring (min, +):

* N, the normaliser, which deterministically rewrites characters and spaces.
* L, the lexicon, which maps each piece to its id and each out-of-vocabulary character to the ids of its bytes.
  Without byte fallback, it emits one unknown id for each run of such characters.
* G, which assigns each piece a weight based on the preceding piece.

A text's ids are the output of the shortest path through text ∘ N ∘ L ∘ G, which is expanded lazily. In a
unigram model, a piece's weight is its negative log probability and G adds no cost. BPE scores are merge ranks, which
are not additive along a path, so every piece has weight 1 and G assigns infinite weight to adjacent pairs that BPE
would not produce. Exactly one path has finite weight: the BPE tokenization (Berglund and van der Merwe, 2023).
"""

import re
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE,
    UNKNOWN,
    USER_DEFINED,
    Piece,
    PieceModel,
)
from tillcast.llm.piece_normaliser import Normaliser
from tillcast.llm.texts import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    sizes_to_offsets,
    broadcast_model,
    make_batch_udf,
    text_or_empty,
    with_struct_fields,
)
from tillcast.llm.token_cache import ID_TYPE, WordEncoder, read_tokenizer_file

MODEL_FILE = "piece_bpe_32k.model"

# Added to the maximum piece weight to get the weight of a fallback arc.
FALLBACK_PENALTY = 10.0

# Weight of a user-defined piece in a unigram model, per byte after the first.
SYMBOL_BYTE_WEIGHT = -0.1

_CACHED_PAIRS = 200_000
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")

# (input text, output ids packed as bytes, weight)
Arc = tuple[str, bytes, float]


def with_piece_ids(
    docs: DataFrame, model_path: str | None = None, decode: bool = False
) -> DataFrame:
    """Add an ``ids`` column of token ids, without BOS or EOS tokens. An empty or null text yields an empty array.

    If ``decode`` is set, also add the ``decoded`` text of those ids in the same pass.

    Texts are never truncated. Each input row, including duplicates, produces one output row. Output columns overwrite
    existing columns with the same names.
    """
    model = PieceModel.parse(
        read_tokenizer_file(docs.sparkSession, model_path, MODEL_FILE)
    )
    tokenizer_bc = broadcast_model(
        docs.sparkSession, (PieceEncoder(model), PieceDecoder(model))
    )
    output_fields = (
        {"ids": "array<int>", "decoded": "string"} if decode else {"ids": "array<int>"}
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder, decoder = tokenizer_bc.value
        ids, offsets = encoder.encode(texts)
        id_lists = unflatten_lists(ids.astype(np.int32), offsets)
        return pa.StructArray.from_arrays(
            [id_lists, decoder.decode(id_lists)] if decode else [id_lists],
            list(output_fields),
        )

    encoded = make_batch_udf(
        encode_batch,
        ", ".join(f"{name} {dtype}" for name, dtype in output_fields.items()),
    )(text_or_empty())
    return with_struct_fields(docs, encoded, *output_fields)


def with_decoded_text(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column. A literal U+2581 in the source text decodes to a space.

    A null array decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids decode as the
    unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder = PieceDecoder(
        PieceModel.parse(read_tokenizer_file(df.sparkSession, model_path, MODEL_FILE))
    )
    return df.withColumn(
        "decoded",
        make_batch_udf(decoder.decode, "string")(F.coalesce("ids", F.array())),
    )


class PieceEncoder(WordEncoder):
    """Encode text using the transducers compiled from a SentencePiece model.

    Two bytes that are never adjacent in any piece force a token boundary, so text is split into words at those
    boundaries and each word is encoded independently.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self._is_bpe = model.algorithm == BPE
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._ids = {
            (piece.kind, piece.text): ID_TYPE.type(idx).tobytes()
            for idx, piece in enumerate(model.pieces)
        }
        self._fallback_weight = (
            max(map(self._piece_weight, self._scores)) + FALLBACK_PENALTY
        )
        self._unknown = (
            None
            if model.byte_fallback
            else [piece.kind for piece in model.pieces].index(UNKNOWN)
        )
        self._symbols = model.symbols
        vocabulary = [*self._scores, *self._symbols]
        self._alphabet = {text for text in vocabulary if len(text) == 1}
        self._normalise = Normaliser(model)
        # Lookup table indexed by byte pair. Never split before a UTF-8 continuation byte.
        self._never_joined = np.arange(1 << 16) & 0xC0 != 0x80
        self._never_joined[
            [256 * a + b for text in vocabulary for a, b in pairwise(text.encode())]
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = super().encode(self._normalise(texts.cast(pa.string())))
        return (
            (ids, offsets)
            if self._unknown is None
            else _collapse_piece_runs(self._unknown, ids, offsets)
        )

    def starts_word(self, data: np.ndarray) -> np.ndarray:
        return self._never_joined[np.roll(data, 1).astype(np.uint16) << 8 | data]

    def encode_words(self, words: pa.Array) -> list[bytes]:
        encode_word = (
            self._path_through_symbols
            if self._is_bpe and self._symbols
            else self._shortest_path
        )
        return list(
            map(
                encode_word,
                words.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            )
        )

    def _path_through_symbols(self, word: str) -> bytes:
        """Match user-defined pieces leftmost-longest, as BPE requires, and run the path search only between them."""
        parts = enumerate(self._symbol.split(word))
        return b"".join(
            self._ids[USER_DEFINED, part] if idx % 2 else self._shortest_path(part)
            for idx, part in parts
        )

    def _lattice(self, word: str) -> Iterable[tuple[int, Arc]]:
        """Return the arcs of word ∘ L as ``(last character index, arc)`` pairs, sorted by index."""
        arcs = self._lexicon.iter(word)
        if self._alphabet.issuperset(word):
            return arcs
        fallbacks = [
            (idx, (char, self._fallback_ids(char), self._fallback_weight))
            for idx, char in enumerate(word)
            if char not in self._alphabet
        ]
        return sorted([*arcs, *fallbacks], key=lambda arc: arc[0])

    def _fallback_ids(self, char: str) -> bytes:
        if self._unknown is not None:
            return ID_TYPE.type(self._unknown).tobytes()
        return b"".join(self._ids[BYTE, f"<0x{byte:02X}>"] for byte in char.encode())

    def _shortest_path(self, word: str) -> bytes:
        """Run Viterbi over the lattice. One state per position suffices, as G adds no cost or allows only one path."""
        pair_weight = self._pair_weight
        best_states = [(0.0, "", b"", None)] + [(inf, "", b"", None)] * len(word)
        for end_idx, (text, ids, weight) in self._lattice(word):
            prev_state = best_states[end_idx + 1 - len(text)]
            distance = prev_state[0] + weight
            if (
                distance < best_states[end_idx + 1][0]
                and (distance := distance + pair_weight(prev_state[1], text)) < inf
            ):
                best_states[end_idx + 1] = (distance, text, ids, prev_state)
        output, state = [], best_states[-1]
        while state:
            _, _, ids, state = state
            output.append(ids)
        return b"".join(reversed(output))

    @cached_property
    def _lexicon(self) -> ahocorasick.Automaton:
        lexicon = ahocorasick.Automaton()
        for text in self._scores:
            lexicon.add_word(
                text, (text, self._ids[NORMAL, text], self._piece_weight(text))
            )
        for text in self._symbols:
            lexicon.add_word(
                text,
                (
                    text,
                    self._ids[USER_DEFINED, text],
                    SYMBOL_BYTE_WEIGHT * (len(text.encode()) - 1),
                ),
            )
        lexicon.make_automaton()
        return lexicon

    @cached_property
    def _symbol(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self._symbols))})")

    @cached_property
    def _pair_weight(self) -> Callable[[str, str], float]:
        """The arc weight function of G. BPE weights are computed lazily and cached."""
        return (
            lru_cache(_CACHED_PAIRS)(self._merge_weight)
            if self._is_bpe
            else lambda left, right: 0.0
        )

    def _piece_weight(self, text: str) -> float:
        return 1.0 if self._is_bpe else -self._scores[text]

    def _merge_weight(self, left: str, right: str) -> float:
        """Return 0 if BPE merges (best rank first, leftmost on ties) reproduce this pair of pieces, else infinity."""
        symbols = list(left + right)
        while (
            max(
                ranks := [self._scores.get(a + b, -inf) for a, b in pairwise(symbols)],
                default=-inf,
            )
            > -inf
        ):
            idx = ranks.index(max(ranks))
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return 0.0 if symbols == ([left, right] if left else [right]) else inf


class PieceDecoder:
    """Deterministically invert N ∘ L: map each id to fixed bytes and strip the leading space added by N."""

    def __init__(self, model: PieceModel):
        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes([int(piece.text[1:-1], 16)])
            return (
                {CONTROL: "", UNKNOWN: model.unknown_text}
                .get(piece.kind, piece.text.replace(SPACE, " "))
                .encode()
            )

        strip_leading_space = model.adds_leading_space or model.collapses_spaces
        self._spellings = pa.array(map(decode_piece, model.pieces), pa.large_binary())
        self._is_silent = np.array([piece.kind == CONTROL for piece in model.pieces])
        self._drops_space = np.array(
            [
                strip_leading_space and piece.text.startswith(SPACE)
                for piece in model.pieces
            ]
        )
        self._is_extra_space = np.array(
            [model.collapses_spaces and piece.text == SPACE for piece in model.pieces]
        )
        self._unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        non_control_mask = ~self._is_silent[ids]
        offsets = sizes_to_offsets(non_control_mask)[
            sizes_to_offsets(id_lists.value_lengths().to_numpy())
        ]
        ids = ids[non_control_mask]
        data, byte_offsets = flatten_bytes(self._spellings.take(ids))
        space_counts = self._leading_spaces(
            np.append(ids, self._unknown), offsets[:-1]
        ).tolist()
        texts = unflatten_bytes(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [
                _decode_utf8(text[num_spaces:])
                for text, num_spaces in zip(texts, space_counts)
            ],
            pa.string(),
        )

    def _leading_spaces(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Count the leading spaces to strip from each text: at most one, or all if the model collapses spaces."""
        content_indices = np.flatnonzero(~self._is_extra_space[ids])
        content_starts = content_indices[np.searchsorted(content_indices, starts)]
        return content_starts - starts + self._drops_space[ids[content_starts]]


def _collapse_piece_runs(
    piece_id: int, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of ``piece_id`` within each text and return the updated ids and offsets."""
    keep_mask = np.append((ids != piece_id) | (np.roll(ids, 1) != piece_id), True)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], sizes_to_offsets(keep_mask)[offsets]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
