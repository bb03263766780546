"""Tests for count filter error rates, and for language model scores against exact counts."""

import re
from collections import Counter
from math import log10, sqrt
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    create_docs_from_texts,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_into_words,
)
from tillcast.llm.count_filter import CountFilter, build_shard, quantise, dequantise
from tillcast.llm.language_model import (
    LanguageModel,
    Smoothing,
    score_documents,
    train_language_model,
)
from tillcast.llm.queries import language_model_scores
from tillcast.llm.words import count_words, unigram_scores
from tillcast.sources import locations


def is_held_out(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2


def add_one_smoothed_score(tokens, counts):
    total = counts.total() + len(counts) + 1
    return sum(log10((counts[token] + 1) / total) for token in tokens)


def compute_reference_scores(train_texts, texts, smoothing):
    """Score ``texts`` with a reference model that uses a dictionary instead of the count filter."""
    counts = Counter()
    for tokens in (["", *split_into_words(text), ""] for text in train_texts):
        for length in range(1, smoothing.order + 1):
            counts.update(
                tuple(tokens[end - length : end])
                for end in range(max(2, length), len(tokens) + 1)
            )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    approx_counts = Counter(
        dict(zip(counts, dequantise(quantise(np.array(list(counts.values()))))))
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (approx_counts[ngram] + 1) / total
        prior = smoothing.novelty * sqrt(max(approx_counts[ngram[:-1]], 1))
        return (approx_counts[ngram] + prior * probability(ngram[1:])) / (
            approx_counts[ngram[:-1]] + prior
        )

    return [
        sum(
            log10(probability(tokens[max(0, end - smoothing.order) : end]))
            for end in range(2, len(tokens) + 1)
        )
        for tokens in (("", *split_into_words(text), "") for text in texts)
    ]


def test_count_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**63, size=40_000)
    counts = np.append(rng.zipf(1.5, 20_000), np.zeros(20_000))
    bits = build_shard(keys[:20_000], counts[:20_000])
    levels = CountFilter(bits, np.array([0, len(bits)])).levels(keys)
    assert (levels >= quantise(counts)).all()
    assert (levels > quantise(counts)).mean() < 0.015
    assert quantise(np.array([0, 1, 2, 3, 4, 7, 8])).tolist() == [0, 1, 2, 2, 3, 3, 4]


def test_unigram_baseline_matches_exact_counts(spark, corpus):
    rows = [
        (doc_id, is_held_out(doc_id), [*split_into_words(text), ""])
        for doc_id, text in read_rows(corpus)
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    expected = sort_nulls_first(
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            add_one_smoothed_score(tokens, counts),
        )
        for doc_id, held_out, tokens in rows
    )
    actual = collect_sorted_rows(language_model_scores(spark, corpus))
    assert [row[:6] for row in actual] == [
        (*row[:4], counts.total(), pytest.approx(row[4])) for row in expected
    ]
    assert all(-np.inf < row[6] < 0 for row in actual)


def test_unigram_scores_are_exact_when_vocabulary_exceeds_broadcast_limit(spark):
    train_texts = [generate_text(seed) for seed in range(20)] + ["y" * 99]
    texts = [generate_text(0), generate_text(99), "y" * 99, None]
    counts = Counter(
        token for text in train_texts for token in [*split_into_words(text), ""]
    )
    scores = unigram_scores(
        create_docs_from_texts(spark, texts),
        count_words(create_docs_from_texts(spark, train_texts)),
        broadcast_words=5,
    )
    expected = [
        (
            doc_id,
            pytest.approx(
                add_one_smoothed_score([*split_into_words(text), ""], counts)
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(scores, "key.doc_id", "base_score") == expected


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_shuffle_scores_match_quantised_reference(spark, tmp_path, order):
    train_texts = [generate_text(seed % 40, 200) for seed in range(50)] + ["", "ka"]
    smoothing = Smoothing(order)
    texts = [generate_text(seed, 200) for seed in (0, 20, 77)] + [
        "never seen",
        "ka",
        None,
    ]
    model = train_language_model(
        create_docs_from_texts(spark, train_texts), smoothing, ngrams_per_shard=2000
    )
    broadcast_scores = collect_sorted_rows(
        score_documents(create_docs_from_texts(spark, texts), model), "doc_id", "score"
    )
    model.save(str(tmp_path))
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    shuffle_scores = collect_sorted_rows(
        score_documents(
            create_docs_from_texts(spark, texts), loaded_model, max_broadcast_bytes=0
        ),
        "doc_id",
        "score",
    )
    assert model.shards > 4 and shuffle_scores == broadcast_scores
    assert [score for _, score in broadcast_scores] == pytest.approx(
        compute_reference_scores(train_texts, texts, smoothing), rel=0.01
    )


def test_ngram_model_outperforms_baseline_on_held_out_documents(spark, larger_sample):
    held_out_df = language_model_scores(spark, larger_sample).filter("held_out")
    score, baseline = held_out_df.groupBy().sum("score", "base_score").first()
    assert baseline < score < 0


def test_model_trained_on_empty_corpus_returns_zero_scores(spark):
    scores = score_documents(
        documents(spark, make_edge_case_rows()),
        train_language_model(documents(spark, [])),
    )
    assert collect_sorted_rows(scores, "score", "perplexity") == [(0, 1)] * len(
        make_edge_case_rows()
    )


def test_batch_and_row_group_sizes_are_bounded_for_large_partition(
    spark, tmp_path, monkeypatch, largest_batch
):
    # Synthetic texts of 1,000 numbers each, totalling 20 MB in a single partition.
    text_expr = "array_join(transform(sequence(1, 1000), place -> string(pmod(xxhash64(id, place), 900000))), ' ')"
    docs = spark.range(3000, numPartitions=1).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    monkeypatch.setattr(
        locations,
        "scratch_folder",
        lambda _, purpose: str(tmp_path / locations.unique_name(purpose)),
    )
    model = train_language_model(docs.filter("doc_id < 100"), ngrams_per_shard=50_000)
    shuffle_scores = collect_sorted_rows(
        score_documents(docs, model, max_broadcast_bytes=0), "doc_id", "score"
    )
    assert 0 < largest_batch.value < 6 << 20
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert (
        max(
            footer.row_group(i).total_byte_size
            for footer in footers
            for i in range(footer.num_row_groups)
        )
        < 12 << 20
    )
    assert shuffle_scores[::100] == collect_sorted_rows(
        score_documents(docs.filter("doc_id % 100 = 0"), model), "doc_id", "score"
    )


def test_build_and_probe_parallelism_scales_with_filter_size(spark, written, capsys):
    docs = create_docs_from_texts(
        spark, [generate_text(seed, 200) for seed in range(20)]
    )
    model = train_language_model(docs, ngrams_per_shard=200)
    score_documents(docs, model, max_broadcast_bytes=0)
    for df in written:
        df.explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((shard|row)#\w+, (\d+)\)", capsys.readouterr().out
    )
    probe_partitions = max(spark.sparkContext.defaultParallelism, model.shards // 3)
    probe_shuffles = [
        ("row", probe_partitions),
        ("row", probe_partitions),
        ("shard", probe_partitions),
    ]
    assert model.shards > 30
    assert [(key, int(n_partitions)) for key, n_partitions in shuffles] == [
        ("shard", model.shards),
        *probe_shuffles * 3,
    ]
