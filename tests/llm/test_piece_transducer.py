"""Tests comparing the transducer with SentencePiece on a public BPE model and hand-written unigram models."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.building import collect_sorted_rows
from tests.llm.corpora import sort_nulls_first, read_rows
from tillcast.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)
from tillcast.llm.piece_transducer import (
    MODEL_FILE,
    PieceDecoder,
    PieceEncoder,
    with_decoded_text,
)
from tillcast.llm.queries import sentencepiece_ids
from tillcast.llm.texts import unflatten_lists

FRAGMENTS = [
    *"abcthe  ▁\n\t.,01é漢😀\0",
    "the",
    "ing",
    "   ",
    "<s>",
    "<0x41>",
    "====",
    "aaaa",
    "ǆ",
    "Ａｂ",
    "e\u0301",
]
SYMBOLS = ["<Turn>", "<Turn>a", "a<T", "Ａ", "▁<b>"]
FRAGMENTS += [*SYMBOLS, "<b>", "urn>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
    max_size=4,
)


def encode_proto_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_pieces(pieces):
    entries = (
        encode_proto_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in pieces
    )
    return b"".join(encode_proto_field(1, entry) for entry in entries)


def unigram_model(byte_fallback=True):
    """Serialize a synthetic unigram model, with scores chosen so that only permutations of the same pieces tie."""
    scores = {
        "▁": -2,
        "a": -3.01,
        "b": -3.13,
        "c": -4.37,
        "ab": -4.5,
        "bc": -3.7,
        "▁a": -4.9,
        "▁abc": -9.9,
        "the": -3,
    }
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL)]
    pieces += [
        (f"<0x{byte:02X}>", 0, BYTE if byte_fallback else CONTROL)
        for byte in range(256)
    ]
    pieces += [(text, score, NORMAL) for text, score in scores.items()]
    return serialize_pieces(pieces) + encode_proto_field(
        2, bytes([0x98, 0x02, byte_fallback])
    )


def normalising_model():
    """Return the unigram model with SentencePiece's NFKC rules. Concatenated protobuf messages merge when parsed."""
    whitespace_options = dict.fromkeys(
        ["add_dummy_prefix", "escape_whitespaces", "remove_extra_whitespaces"], True
    )
    return (
        unigram_model()
        + SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf", **whitespace_options
        ).serialized_model_proto()
    )


def bpe_model():
    return (Path(os.environ["TOKENIZER_DIR"]) / MODEL_FILE).read_bytes()


def add_user_symbols(model_proto):
    vocab = {piece.text for piece in PieceModel.parse(model_proto).pieces}
    return model_proto + serialize_pieces(
        (text, 0, USER_DEFINED) for text in SYMBOLS if text not in vocab
    )


MODELS = {
    "bpe": bpe_model,
    "bpe with symbols": lambda: add_user_symbols(bpe_model()),
    "unigram": unigram_model,
    "unigram without byte fallback": lambda: unigram_model(byte_fallback=False),
    "normalising": normalising_model,
    "normalising with symbols": lambda: add_user_symbols(normalising_model()),
}


@pytest.fixture(scope="module", params=MODELS)
def coders(request):
    model_proto = MODELS[request.param]()
    model = PieceModel.parse(model_proto)
    return (
        PieceEncoder(model),
        PieceDecoder(model),
        SentencePieceProcessor(model_proto=model_proto),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_shortest_path_encoding_matches_sentencepiece(coders, texts):
    encoder, _, reference = coders
    assert unflatten_lists(*encoder.encode(pa.array(texts))).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 266) | st.integers(257, 266), max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(coders, lists):
    _, decoder, reference = coders
    decoded = decoder.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids) or "" for ids in lists]


@pytest.mark.parametrize("base", [unigram_model, normalising_model])
def test_path_cost_matches_sentencepiece_despite_overlapping_symbol_ties(base):
    rng = random.Random(1)

    def compute_path_cost(ids):
        path_pieces = [model.pieces[piece_id] for piece_id in ids]
        fallback_text = bytes(
            int(text[1:-1], 16) for text, _, kind in path_pieces if kind == BYTE
        ).decode()
        symbol_bonus = sum(
            0.1 * (len(text.encode()) - 1)
            for text, _, kind in path_pieces
            if kind == USER_DEFINED
        )
        return (
            19.9 * len(fallback_text)
            - sum(piece.score for piece in path_pieces)
            - symbol_bonus
        )

    vocab = {piece.text for piece in PieceModel.parse(base()).pieces}
    for _ in range(30):
        symbols = sorted(
            {"".join(rng.choices("abxé▁漢", k=rng.randint(1, 4))) for _ in range(8)}
            - vocab
        )
        model_proto = base() + serialize_pieces(
            (text, 0, USER_DEFINED) for text in symbols
        )
        model, reference = PieceModel.parse(model_proto), SentencePieceProcessor(
            model_proto=model_proto
        )
        texts = [
            "".join(rng.choices([*"abcxé 漢", *symbols], k=rng.randint(0, 12)))
            for _ in range(400)
        ]
        actual = unflatten_lists(
            *PieceEncoder(model).encode(pa.array(texts))
        ).to_pylist()
        assert list(map(compute_path_cost, actual)) == pytest.approx(
            [compute_path_cost(reference.encode(text)) for text in texts], abs=1e-4
        )


def test_document_encoding_matches_sentencepiece_and_round_trips(spark, corpus):
    reference = SentencePieceProcessor(model_proto=bpe_model())
    expected = sort_nulls_first(
        (doc_id, reference.encode(text or ""), True)
        for doc_id, text in read_rows(corpus)
    )
    assert (
        collect_sorted_rows(
            sentencepiece_ids(spark, corpus), "doc_id", "ids", "round_trip"
        )
        == expected
    )


def test_decoding_handles_null_empty_and_out_of_range_ids(spark):
    ids_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, -1, 32_000])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(with_decoded_text(ids_df), "doc_id", "decoded") == [
        (0, ""),
        (1, ""),
        (2, " ⁇ " * 3),
    ]


def test_rejects_model_with_unused_pieces():
    with pytest.raises(ValueError, match="unused pieces"):
        PieceModel.parse(unigram_model() + serialize_pieces([("abc", 0, UNUSED)]))
