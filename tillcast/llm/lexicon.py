"""Whole-word and phrase matching in potentially obfuscated text, using a single Aho-Corasick automaton."""

import re
import sys
import unicodedata
from collections.abc import Sequence
from functools import cached_property

import ahocorasick
import numpy as np

from tillcast.llm.homoglyphs import normalise_homoglyph

# Leetspeak substitutions. "1" can mean either "i" or "l", so ``_spellings`` handles it instead.
SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}

_UNSEEN, _INVISIBLE, _SPACE = 0, 1, ord(" ")
_COMBINING_ACCENTS = range(0x300, 0x370)
_BANG_INSIDE_WORD = re.compile(r"!(?<=\w!)(?=[a-z0-9])")


class TextNormaliser:
    """Normalises text to lowercase, deobfuscated words with a single space before and after each."""

    @cached_property
    def _folded(self) -> np.ndarray:
        """Lazily populated lookup table from each code point to its folded form."""
        return np.zeros(sys.maxunicode + 1, "<u4")

    def __call__(self, text: str) -> str:
        text = _BANG_INSIDE_WORD.sub("i", unicodedata.normalize("NFC", text))
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        folded = self._folded[code_points]
        if not folded.all():
            for code_point in np.unique(code_points[folded == _UNSEEN]).tolist():
                self._folded[code_point] = _fold(chr(code_point))
            folded = self._folded[code_points]
        folded = folded[folded != _INVISIBLE]
        keep_mask = folded != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        return " " + folded[keep_mask].tobytes().decode("utf-32-le")


class TermMatcher:
    """Matches terms as whole words, ignoring matches inside an exception phrase."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._terms, self._exceptions = terms, exceptions

    def find(self, text: str) -> tuple[list[int], int]:
        """Return the index in ``terms`` of every match, and the text's word count."""
        normalised, matches = self._fold(text), []
        for end, (length, term_index) in (
            sorted(self._automaton.iter(normalised)) if len(self._automaton) else ()
        ):
            if term_index is None:
                while matches and matches[-1][0] >= end - length:
                    matches.pop()
            else:
                matches.append((end - length, term_index))
        return [term_index for _, term_index in matches], normalised.count(" ") - 1

    @cached_property
    def _fold(self) -> TextNormaliser:
        return TextNormaliser()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        phrases = {
            self._fold(term): term_index for term_index, term in enumerate(self._terms)
        }
        phrases |= dict.fromkeys(map(self._fold, self._exceptions))
        variants = {
            spelling: term_index
            for phrase, term_index in phrases.items()
            for spelling in _spellings(phrase)
        }
        automaton = ahocorasick.Automaton()
        for phrase, term_index in (variants | phrases).items():
            if phrase.strip():
                automaton.add_word(phrase, (len(phrase), term_index))
        automaton.make_automaton()
        return automaton


def _spellings(phrase: str) -> set[str]:
    """Return variants of the phrase with "1" replacing any single "i" or "l", every "i", every "l", or all of both."""
    single_substitutions = {
        phrase[:pos] + "1" + phrase[pos + 1 :]
        for pos, letter in enumerate(phrase)
        if letter in "il"
    }
    return single_substitutions | {
        re.sub(pattern, "1", phrase) for pattern in ("i", "l", "[il]")
    }


def _fold(char: str) -> int:
    if not normalise_homoglyph(char):
        return _INVISIBLE
    # If a letter has no Latin homoglyph, fall back to its other case so that both cases fold to the same character.
    case_variants = [
        normalise_homoglyph(form).lower()
        for form in (char, char.lower()[0], char.upper())
        if len(form) == 1
    ]
    folded = next((form for form in case_variants if form.isascii()), case_variants[0])[
        0
    ]
    folded = SUBSTITUTIONS.get(folded, folded)
    if ord(folded) in _COMBINING_ACCENTS:
        return _INVISIBLE
    return ord(folded) if unicodedata.category(folded)[0] in "LMN" else _SPACE
