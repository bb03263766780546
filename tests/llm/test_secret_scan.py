"""Tests for secret detection rules against reference regexes, and for the Markov models on unseen strings.

All credentials are synthetic.
"""

import random
import re
import string
import sys
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import collect_sorted_rows
from tests.llm.corpora import sort_nulls_first, create_docs_from_texts, read_rows
from tillcast.llm.queries import read_table, secret_findings
from tillcast.llm.secret_scan import (
    generate_training_samples,
    rule_spans,
    train_secret_model,
    with_secrets,
)

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"\"' :=é😀xſ",
    "Token",
    "API_key",
    "apikey",
    "passwd",
    "ſecret",
    "AKIA",
    "ABCDEFG7",
    "0123456789ab",
    "abc",
]


def expected_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, larger_sample):
    return train_secret_model(
        generate_training_samples(read_table(spark, larger_sample, "documents"))
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert rule_spans(text) == expected_spans(text)


@pytest.mark.parametrize(
    "letters",
    [
        string.ascii_letters + "+/",
        string.ascii_lowercase,
        string.ascii_uppercase,
        "ABCDEF",
    ],
)
def test_model_detects_unseen_random_strings(model, letters):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(letters + string.digits, k=rng.randint(24, 48)))
        for _ in range(300)
    ]
    assert len(model.find(" ".join(keys))) >= 0.95 * len(keys)


def test_low_false_positive_rate_on_identifiers_and_ordinary_documents(model, sample):
    identifiers = {
        name
        for module in list(sys.modules.values())
        for name in dir(module)
        if len(name) >= 16
    }
    assert len(identifiers) > 1000 and len(
        model.find(" ".join(identifiers))
    ) <= 0.02 * len(identifiers)
    assert not [
        span
        for _, text in read_rows(sample)
        if not rule_spans(text)
        for span in model.find(text)
    ]


def test_model_adds_spans_without_duplicating_rule_spans(spark, model):
    text = "😀 use xK9fQ2mZ7pL4vB8nR3tY6wJ1 or token=Zq8Lw3Xv9Bn2Km7Pc4Rt6Hy1"
    (row,) = with_secrets(create_docs_from_texts(spark, [text]), model).collect()
    assert row.rule_spans == [("assign", 34, 64)] and row.spans == [
        ("random", 6, 30),
        ("assign", 34, 64),
    ]


def test_model_learns_from_provided_labels(spark):
    rows = [
        ("ab" * 50, True),
        ("cd" * 50, False),
        ("é\n", False),
        ("", True),
        (None, True),
        ("cdcd", None),
    ]
    model = train_secret_model(
        spark.createDataFrame(rows, "value string, is_random boolean")
    )
    assert model.find(f"{'cd' * 10} {'ab' * 10}") == [("random", 21, 41)]


def test_findings_report_counts_and_digest_of_rule_spans(spark, corpus):
    def summarize_spans(spans):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            *(sum(span[0] == kind for span in spans) for kind in RULES),
            sha256(serialized.encode()).hexdigest(),
        )

    expected = sort_nulls_first(
        (doc_id, *summarize_spans(expected_spans(text)))
        for doc_id, text in read_rows(corpus)
    )
    assert collect_sorted_rows(secret_findings(spark, corpus).drop("spans")) == expected
