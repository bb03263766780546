"""Helpers for arrays of (kind, start, end) text spans. Offsets are in code points and the end is exclusive."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int]

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged and take the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_uncovered(spans: list[Span], known_spans: list[Span]) -> list[Span]:
    """Return the spans with at least one character not covered by ``known_spans``."""
    covered = bytearray(max((end for _, _, end in [*spans, *known_spans]), default=0))
    for _, start, end in known_spans:
        covered[start:end] = b"\1" * (end - start)
    return [(kind, start, end) for kind, start, end in spans if 0 in covered[start:end]]


def count_by_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
