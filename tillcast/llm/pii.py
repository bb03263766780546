"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The same detectors run on both the original and the deobfuscated text. Matches found only after deobfuscation are mapped
back to source offsets, so every span refers to the original text.
"""

import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.deobfuscation import DeobfuscatedText
from tillcast.llm.spans import SPANS_TYPE, Span, redact, find_uncovered
from tillcast.llm.texts import make_row_udf, text_or_empty, with_struct_fields

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``plain_spans`` (PII matched in the original text) and ``spans`` (which also includes obfuscated PII).

    Both are sorted in ``KINDS`` order, then by start offset, and are empty for an empty or null text.

    Texts are never truncated. Each input row, including duplicates, produces one output row. Output columns overwrite
    existing columns with the same names.
    """
    spans_struct = make_row_udf(
        personal_spans, f"plain_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    )(text_or_empty())
    return with_struct_fields(docs, spans_struct, "plain_spans", "spans")


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``. Nulls are preserved.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """

    def redact_or_none(text: str) -> str | None:
        # Repeat until nothing matches, since redacting one number in a run of digits can expose another.
        redacted = text
        while spans := personal_spans(redacted)[1]:
            redacted = redact(redacted, spans)
        return None if redacted == text else redacted

    redacted_text = make_row_udf(redact_or_none, "string")(text_or_empty())
    columns = {"text": F.coalesce(redacted_text, "text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.coalesce(
            F.length(redacted_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(columns)


def personal_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return ``(plain_spans, spans)`` for a text, where ``spans`` also includes obfuscated PII."""
    plain_spans = detect_pii(text)
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text == text:
        return plain_spans, plain_spans
    mapped_spans = [
        (kind, *deobfuscated.source_span(start, end))
        for kind, start, end in detect_pii(deobfuscated.text)
    ]
    return plain_spans, sorted(
        plain_spans + find_uncovered(mapped_spans, plain_spans),
        key=lambda span: (KINDS.index(span[0]), *span[1:]),
    )


def detect_pii(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches per PII kind and drop any that fail validation. Runs in linear time."""
    return [
        *(("email", start, end) for start, end in _find_emails(text)),
        *(
            ("ip", *match.span())
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        *(
            ("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        *(
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    ]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans: match each domain, then scan back for the local part, never past the previous @ or address."""
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_card_number(digits: list[int]) -> bool:
    """Return whether the number has 16 to 19 digits and passes the Luhn check."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
