"""Tests for piecewise fingerprints: sensitivity to edits, and edit distance."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    create_docs_from_texts,
    make_edge_case_rows,
    generate_text,
)
from tillcast.llm.fuzzy_hash import (
    MAX_CHUNKS,
    edit_distance,
    fingerprint_similarity,
    with_fingerprints,
    with_similarity,
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(prev_row[j + 1], row[-1])
            )
    assert edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("words", [150, 20_000])
def test_similarity_tracks_fraction_of_unchanged_text(spark, words):
    text = generate_text(1, words)
    other_text = generate_text(2, words)
    middle = len(text) // 2
    revisions = [
        text,
        "A new opening. " + text,
        text[:-3] + "END",
        text[:middle] + other_text[middle:],
        other_text,
    ]
    docs = create_docs_from_texts(spark, revisions).withColumn("old", F.lit(text))
    _, (identical, prefixed, end_edited, half_replaced, unrelated) = zip(
        *collect_sorted_rows(with_similarity(docs, "old"), "doc_id", "near_old")
    )
    assert (
        identical == 1
        and prefixed > 0.9
        and end_edited > 0.9
        and 0.35 < half_replaced < 0.75
        and unrelated == 0
    )


def test_adjacent_block_sizes_are_comparable_and_distant_sizes_are_not(spark):
    pairs = [
        ("6:x:ABCDEFGH", "12:ABCDEFGH:y"),
        ("3:ABCDEFGH:ABCDEFGH", "12:ABCDEFGH:y"),
        ("3::", "3::"),
        ("3::", None),
    ]
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], ["number", "a", "b"]
    )
    assert collect_sorted_rows(
        pairs_df, "number", fingerprint_similarity(F.col("a"), F.col("b"))
    ) == [(0, 1), (1, 0), (2, 1), (3, None)]


def test_repetitive_text_fingerprints_are_bounded_and_include_suffix(spark):
    texts = [
        pattern * 50_000 + suffix
        for pattern in ("a", "ab", "\0", "one two three ")
        for suffix in ("x", "yz")
    ]
    fingerprints = [
        row.fingerprint
        for row in with_fingerprints(create_docs_from_texts(spark, texts)).collect()
    ]
    assert (
        len(set(fingerprints)) == len(texts)
        and max(map(len, fingerprints)) < 2 * MAX_CHUNKS + 16
    )


def test_edge_case_rows_have_one_fingerprint_per_distinct_text(spark):
    actual = {
        (row.text or "", row.fingerprint)
        for row in with_fingerprints(documents(spark, make_edge_case_rows())).collect()
    }
    assert (
        len(actual) == len({text or "" for _, text in make_edge_case_rows()})
        and ("", "3::") in actual
    )
    assert with_fingerprints(documents(spark, [])).collect() == []
