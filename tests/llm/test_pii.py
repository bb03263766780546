"""Tests for plain and obfuscated PII detection and redaction. All addresses and numbers are synthetic."""

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import collect_sorted_rows
from tests.llm.corpora import sort_nulls_first, read_rows
from tillcast.llm.pii import detect_pii, personal_spans, redact_pii
from tillcast.llm.queries import personal_data_findings


def extract_digits(text):
    return [int(char) for char in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
PLAIN_FRAGMENTS = [
    *"@@..  -+_()é😀",
    "a",
    "b.c",
    "1",
    ".1",
    ".25",
    "0256",
    "00001",
    "4111 1111",
    "11111111",
    "+49 30",
]
OBFUSCATED_FRAGMENTS = [
    *"\u200b＠１оİ",
    " at ",
    " AT ",
    " dot ",
    "[at]",
    " (dot) ",
    "one",
    " Two",
    " five ",
    "plus ",
    " . ",
]
ESCAPES = [
    "&#64;",
    "&#x2E;",
    "&#49;",
    "&#1;",
    "&#xD800;",
    "&#9999999;",
    "%40",
    "&nbsp;",
]


def expected_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(
            pattern, text if kind != "email" or "@" in text else ""
        )
        if is_valid(match[0])
    ]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(PLAIN_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_detect_pii_matches_reference_regexes(text):
    assert detect_pii(text) == expected_spans(text)


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(PLAIN_FRAGMENTS + OBFUSCATED_FRAGMENTS * 2 + ESCAPES),
        min_size=8,
        max_size=40,
    ).map("".join)
)
def test_deobfuscation_preserves_plain_spans_and_stays_in_bounds(text):
    plain_spans, spans = personal_spans(text)
    assert plain_spans == expected_spans(text) and set(plain_spans) <= set(spans)
    assert all(0 <= start < end <= len(text) for _, start, end in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ann [at] example [dot] org"),
        ("email", "ann.lee(AT)mail{.}example.org"),
        ("email", "ann dot lee at example DOT org"),
        ("email", "ann AT example.org"),
        ("email", "ann @ example . org"),
        ("email", "аnn＠exa\u200bmple．оrg"),
        ("email", "&#97;nn&commat;example&#x2e;or&#103;"),
        ("email", "ann%40example%2Eorg"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "192 dot 0 dot 2 dot 17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "４１１１ １１１１ １１１１ ١١١١"),
        ("card", "Four one, one-one 1111 1111 111 one"),
        ("phone", "%2B1&nbsp;202&nbsp;555&nbsp;0143"),
        ("phone", "plus one (202) five five five 0143"),
        ("phone", "+vier neun drei null fünf fünf fünf null eins"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguised):
    prefix = "İ😀\u00ad (dot) one two three four; then "
    plain_spans, spans = personal_spans(f"{prefix}{disguised}; done")
    assert (plain_spans, spans) == (
        [],
        [(kind, len(prefix), len(prefix) + len(disguised))],
    )


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org",
        "one or two at the dot",
        "we met at one point in time",
        "v1.2.3",
        "one two three four",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert personal_spans(text) == ([], [])


@pytest.mark.parametrize(
    "unit",
    [
        *"a1 о",
        "a@",
        "1 ",
        "+1",
        "one ",
        "a dot ",
        "a at ",
        "a at b dot ",
        "[at]",
        "%40",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    personal_spans(unit * 30_000 + " at x.y")
    assert time.process_time() - start_time < 3


def test_redaction_merges_overlapping_spans_and_updates_length(spark):
    pii_text = "mail +49301234567@example.org or bo [at] example [dot] org."
    rows = [(1, pii_text, len(pii_text)), (2, "clean", 99), (3, None, None), (4, "", 0)]
    redacted_df = redact_pii(
        spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    )
    assert collect_sorted_rows(redacted_df) == [
        (1, "mail [EMAIL] or [EMAIL].", 24),
        *rows[1:],
    ]


def test_findings_report_counts_and_digest_of_plain_spans(spark, corpus):
    def summarize_spans(spans):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            *(sum(span[0] == kind for span in spans) for kind in RULES),
            sha256(serialized.encode()).hexdigest(),
        )

    expected = sort_nulls_first(
        (doc_id, *summarize_spans(expected_spans(text or "")))
        for doc_id, text in read_rows(corpus)
    )
    assert (
        collect_sorted_rows(personal_data_findings(spark, corpus).drop("spans"))
        == expected
    )
