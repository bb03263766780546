"""Transducers that deobfuscate personal data while tracking character offsets in the source text."""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from html import unescape
from urllib.parse import unquote

from tillcast.llm.homoglyphs import normalise_homoglyph

# A transducer takes a text and emits edits as (source start, source end, replacement).
Edit = tuple[int, int, str]

# The names of the digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

# Spelled-out digits are converted only in runs of at least this many digits, to avoid matching ordinary prose.
MIN_DIGIT_RUN = 4

_AT_NAMES = "at|arroba|arobase"
_DOT_NAMES = "dot|punkt|punto|point"

_DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT = rf"(?:[0-9]|(?<![^\W\d])(?:{'|'.join(_DIGIT_BY_NAME)})(?![^\W\d]))"
_DIGIT_RUN = re.compile(
    rf"(?<!\w)(?:plus ?)?{_DIGIT}(?:(?: (?:{_DOT_NAMES}|dash) |[ ,.()-]{{0,3}}){_DIGIT}){{{MIN_DIGIT_RUN - 1},}}+"
)
_RUN_PART = re.compile(rf"plus ?| (?:{_DOT_NAMES}|dash) |[^\W\d]+")
_SYMBOL_BY_NAME = {"plus": "+", "dash": "-"} | dict.fromkeys(_DOT_NAMES.split("|"), ".")

_ESCAPE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus|nbsp);|%(?:40|2[bBeE])"
)
_MAY_BE_HOMOGLYPH = re.compile(r"[^\x00-\x7f\xc0-\xff]")
_BRACKETED = re.compile(
    rf"[\[({{<] ?(?:({_AT_NAMES}|@)|{_DOT_NAMES}|\.) ?[\])}}>] {{0,3}}"
)
# "point" is excluded because between words it is usually an ordinary word, not an obfuscated dot.
_SPOKEN_DOT = re.compile(r" (?:dot|punkt|punto|\.) ")
_DOMAIN = re.compile(
    rf"(?: (?:{_AT_NAMES}|@) |@)(?=([a-z0-9-]++(?:(?:{_SPOKEN_DOT.pattern}|\.)[a-z0-9-]++)++))"
)
_SPOKEN_NAME_PART = re.compile(rf"(?<=[a-z0-9])({_SPOKEN_DOT.pattern})[a-z0-9._%+-]+$")

# Maximum length of the local part of an email address.
_MAX_NAME_LENGTH = 64


class EditedText:
    """A text with edits applied. The edits must be sorted and non-overlapping."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        parts, source_pos, output_length = [], 0, 0
        # Per edit, _starts holds the output start and _edits holds (output end, source start, source end).
        self._starts, self._edits = [0], [(0, 0, 0)]
        for start, end, replacement in edits:
            parts += [source[source_pos:start], replacement]
            self._starts.append(output_length + start - source_pos)
            output_length = self._starts[-1] + len(replacement)
            source_pos = end
            self._edits.append((output_length, start, end))
        self.text = "".join([*parts, source[source_pos:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the edited text back to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        output_end, start, end = self._edits[bisect_right(self._starts, position) - 1]
        offset = position - output_end
        return (start, end) if offset < 0 else (end + offset, end + offset + 1)


class DeobfuscatedText:
    """A text with all transducers applied in sequence, each to the output of the previous one."""

    def __init__(self, source: str):
        self.text, self._steps = source, []
        for transducer in (
            escapes,
            homoglyphs,
            bracketed_signs,
            spelled_digits,
            spoken_addresses,
        ):
            if edits := list(transducer(self.text)):
                self._steps.append(EditedText(self.text, edits))
                self.text = self._steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for step in reversed(self._steps):
            start, end = step.source_span(start, end)
        return start, end


def escapes(text: str) -> Iterator[Edit]:
    """Decode HTML character references such as ``&#64;``, and the URL escapes of ``@``, ``.`` and ``+``."""
    for match in _ESCAPE.finditer(text) if "&" in text or "%" in text else ():
        yield *match.span(), unescape(unquote(match[0]))


def homoglyphs(text: str) -> Iterator[Edit]:
    """Normalise homoglyphs to ASCII and remove invisible characters."""
    for match in _MAY_BE_HOMOGLYPH.finditer(text) if not text.isascii() else ():
        if (normalised := normalise_homoglyph(match[0])) != match[0]:
            yield *match.span(), normalised


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)``, ``[.]`` and similar forms with their symbol, stripping surrounding spaces."""
    prev_end = 0
    for match in _BRACKETED.finditer(_lower(text)):
        prefix = text[max(prev_end, match.start() - 3) : match.start()]
        yield match.start() - len(prefix) + len(prefix.rstrip(" ")), match.end(), (
            "@" if match[1] else "."
        )
        prev_end = match.end()


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits and symbols in a digit run, removing separators between adjacent digit names."""
    text = _lower(text)
    for run in _DIGIT_RUN.finditer(text):
        prev_digit_end = None
        for part in _RUN_PART.finditer(text, *run.span()):
            word = part[0].strip()
            if (
                word in _DIGIT_BY_NAME
                and prev_digit_end
                and not text[prev_digit_end : part.start()].strip(" ,-")
            ):
                yield prev_digit_end, part.start(), ""
            yield *part.span(), _DIGIT_BY_NAME.get(word) or _SYMBOL_BY_NAME[word]
            prev_digit_end = part.end() if word in _DIGIT_BY_NAME else None


def spoken_addresses(text: str) -> list[Edit]:
    """Restore spelled-out email addresses such as ``jo dot li at example dot org``.

    A plain "at" is too common to trigger a match by itself, so ``look at example.org`` is left unchanged.
    """
    lowered, edits = _lower(text), {}
    for at_match in _DOMAIN.finditer(lowered):
        dot_spans = [
            dot.span() for dot in _SPOKEN_DOT.finditer(lowered, *at_match.span(1))
        ]
        start = at_match.start()
        while part := _SPOKEN_NAME_PART.search(
            lowered, max(0, start - _MAX_NAME_LENGTH), start
        ):
            dot_spans.append(part.span(1))
            start = part.start()
        if dot_spans or text[at_match.start() : at_match.end()] not in (
            "@",
            " at ",
            " At ",
        ):
            edits |= {at_match.span(): "@"} | dict.fromkeys(dot_spans, ".")
    return _drop_overlapping_edits(
        [(*span, symbol) for span, symbol in sorted(edits.items())]
    )


def _drop_overlapping_edits(edits: list[Edit]) -> list[Edit]:
    non_overlapping = []
    for edit in edits:
        if not non_overlapping or edit[0] >= non_overlapping[-1][1]:
            non_overlapping.append(edit)
    return non_overlapping


def _lower(text: str) -> str:
    """Lowercase the text, preserving offsets. Only the dotted capital I would otherwise expand to two characters."""
    return text.replace("İ", "i").lower()
