"""SentencePiece text normalisation, implemented as a cascade of deterministic transducers."""

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.piece_model import SPACE, PieceModel


class Normaliser:
    """Apply the model's character map, if any, followed by its whitespace rules."""

    def __init__(self, model: PieceModel):
        self._character_map = (
            CharacterMap(model.character_map, model.symbols)
            if model.character_map
            else None
        )
        self._adds_leading_space = model.adds_leading_space
        self._collapses_spaces = model.collapses_spaces

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Normalise each text. The cascade is deterministic, so each input has exactly one output string."""
        is_empty = pc.equal(texts, "")
        if self._character_map:
            texts = pa.array(
                map(self._character_map, texts.cast(pa.binary()).to_pylist()),
                pa.string(),
            )
        if self._collapses_spaces:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
        if self._adds_leading_space:
            texts = pc.if_else(is_empty, texts, pc.utf8_replace_slice(texts, 0, 0, " "))
        texts = pc.replace_substring(texts, " ", SPACE)
        return pc.utf8_rtrim(texts, SPACE) if self._collapses_spaces else texts


class CharacterMap:
    """Apply rewrite rules such as NFKC using leftmost-longest matching. User-defined symbols are left unchanged.

    The model stores the rules as a byte-level double-array trie, where the arc leaving a state on a given byte has
    index ``state ^ byte``. Each accepting state points into a table of null-terminated replacements.
    """

    def __init__(self, precompiled_map: bytes, symbols: list[str]):
        trie_size = int.from_bytes(precompiled_map[:4], "little")
        units = np.frombuffer(precompiled_map, "<u4", trie_size // 4, 4).astype(
            np.int64
        )
        self._labels = units & 0x800000FF
        self._accepts = units & 0x100 > 0
        self._outputs = units & 0x7FFFFFFF
        self._targets = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._replacements = precompiled_map[4 + trie_size :]
        self._symbol = (
            re.compile(f"(?=({'|'.join(map(re.escape, symbols))}))".encode())
            if symbols
            else None
        )

    def __call__(self, text: bytes) -> bytes:
        matches = {
            start: (
                length,
                self._replacements[offset : self._replacements.index(0, offset)],
            )
            for start, (length, offset) in self._longest_rules(
                np.frombuffer(text, np.uint8)
            ).items()
        }
        if self._symbol:
            matches |= {
                match.start(): (len(match[1]), match[1])
                for match in self._symbol.finditer(text)
            }
        parts, cursor = [], 0
        for start, (length, replacement) in sorted(matches.items()):
            if start >= cursor:
                parts += [text[cursor:start], replacement]
                cursor = start + length
        return b"".join([*parts, text[cursor:]])

    def _longest_rules(self, data: np.ndarray) -> dict[int, tuple[int, int]]:
        """Map start positions to their longest match's length and replacement offset, using a vectorised trie walk."""
        matches, length = {}, 0
        starts = np.arange(len(data))
        states = np.full(len(data), self._targets[0])
        while len(starts):
            next_bytes = data.take(starts + length, mode="clip")
            has_transition = (starts + length < len(data)) & (
                self._labels[states ^ next_bytes] == next_bytes
            )
            starts = starts[has_transition]
            arcs = (states ^ next_bytes)[has_transition]
            length = length + 1
            states = self._targets[arcs]
            is_accepting = self._accepts[arcs]
            matches.update(
                zip(
                    starts[is_accepting].tolist(),
                    zip(repeat(length), self._outputs[states[is_accepting]].tolist()),
                )
            )
        return matches
