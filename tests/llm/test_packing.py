"""Tests for token ids against the reference tokenizer, and for the limits and layout of packed sequences."""

import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    create_docs_from_texts,
    generate_text,
    read_rows,
)
from tillcast.llm import packing
from tillcast.llm.byte_bpe import load_encoder
from tillcast.llm.packing import (
    TOKENIZER_FILE,
    SequenceLimits,
    assemble_sequences,
    pack_documents,
    place,
)
from tillcast.llm.queries import packed_pieces
from tillcast.llm.texts import unflatten_lists

FRAGMENTS = [
    *"as'  \n\t.!1é漢😀\x1c\x85\xa0 \u3000",
    "'re",
    "the",
    "   ",
    "<|endoftext|>",
    "2025",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
    max_size=4,
)


def read_tokenizer_definition(name=TOKENIZER_FILE):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def load_reference_encoder(name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    return load_encoder(
        read_tokenizer_definition(request.param)
    ), load_reference_encoder(request.param)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_word_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    assert unflatten_lists(*encoder.encode(pa.array(texts))).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_packs_every_token_exactly_once_with_little_padding(spark, corpus):
    reference_encode = load_reference_encoder()
    expected = []
    sequences = defaultdict(list)
    for doc_id, text in read_rows(corpus):
        ids = np.array([*reference_encode(text), 1], "<u4")
        pieces = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(piece), crc32(piece), len(ids))
            for start, piece in pieces.items()
        ]
    actual = collect_sorted_rows(packed_pieces(spark, corpus))
    assert [row[:5] for row in actual] == sort_nulls_first(expected)

    for _, _, length, _, _, sequence_id, offset, _ in actual:
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 2048
    assert len(sequences) <= 1.01 * sum(row[2] for row in actual) / 2048 + 1


def test_packs_complementary_examples_together():
    lengths = np.array([50, 50] * 20)
    loss_tokens = np.array([45, 5] * 20)
    sequence_ids, _ = place(
        lengths, loss_tokens, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    )
    assert np.bincount(sequence_ids, loss_tokens).tolist() == [50] * 20
    with pytest.raises(ValueError, match="does not fit"):
        place(lengths, loss_tokens, SequenceLimits(loss_tokens=44))


def test_instruction_packing_respects_all_limits_and_masks_prompts(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_PIECES", 40)
    # Synthetic question-answer pairs.
    rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 40),
            generate_text(-doc_id, doc_id % 7 * 4),
        )
        for doc_id in range(90)
    ]
    rows.append((90, None, None))
    limits = SequenceLimits(tokens=96, segments=3, loss_tokens=40)
    reference_encode = load_reference_encoder()
    examples = spark.createDataFrame(rows, "doc_id long, question string, text string")
    pieces = pack_documents(examples, limits, prompt="question")
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, limits).collect()
    }
    for row in sequences.values():
        assert (
            len(row.input_ids)
            == len(row.segment_ids)
            == len(row.loss_mask)
            in (96, row.n_tokens)
        )
        assert (
            max(row.segment_ids) <= 3
            and sum(row.loss_mask) <= 40
            and row.n_tokens <= 96
        )

    tokens_by_doc = defaultdict(list)
    for doc_id, _, length, sequence_id, offset in collect_sorted_rows(
        pieces, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        tokens = list(
            zip(sequences[sequence_id].input_ids, sequences[sequence_id].loss_mask)
        )
        tokens_by_doc[doc_id] += tokens[offset : offset + length]
    for doc_id, question, answer in rows:
        ids_by_mask = {
            False: reference_encode(question),
            True: [*reference_encode(answer), 1],
        }
        assert tokens_by_doc[doc_id] == [
            (token, loss_mask)
            for loss_mask, ids in ids_by_mask.items()
            for token in ids
        ]


@pytest.mark.parametrize("crowded_id", [7, None])
def test_hot_key_duplicates_are_distributed_across_pools(
    spark, monkeypatch, crowded_id
):
    monkeypatch.setattr(packing, "POOL_PIECES", 64)
    rows = [(crowded_id, generate_text(0, 10))] * 300 + [
        (crowded_id, None),
        *((seed, generate_text(seed, 10)) for seed in range(600)),
    ]
    docs = documents(spark, rows)
    reference_encode = load_reference_encoder()
    pieces = pack_documents(docs).select(
        "doc_id", "length", "repeat", "sequence_id", "offset"
    )
    actual = collect_sorted_rows(pieces)
    assert [row[:2] for row in actual] == sort_nulls_first(
        (doc_id, len(reference_encode(text)) + 1) for doc_id, text in rows
    )

    n_pools = 1 + len(rows) // 64
    assert max(Counter(row[3] % n_pools for row in actual).values()) < 100
    assert (
        collect_sorted_rows(pack_documents(docs.repartition(3)), *pieces.columns)
        == actual
    )


def test_layout_is_independent_of_partitioning_and_batch_size(spark):
    docs = create_docs_from_texts(
        spark, [generate_text(seed % 5, 100 + seed % 3) for seed in range(60)]
    )
    expected = collect_sorted_rows(pack_documents(docs.coalesce(1)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert collect_sorted_rows(pack_documents(docs.repartition(3))) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
