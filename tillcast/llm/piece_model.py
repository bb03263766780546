"""Parse the vocabulary and normaliser settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple, Self

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2

# The marker that represents a space in piece text.
SPACE = "▁"


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    adds_leading_space: bool
    collapses_spaces: bool
    unknown_text: str

    @property
    def symbols(self) -> list[str]:
        """The user-defined pieces, longest first. They are neither normalised nor merged with adjacent pieces."""
        return sorted(
            (piece.text for piece in self.pieces if piece.kind == USER_DEFINED),
            key=len,
            reverse=True,
        )

    @classmethod
    def parse(cls, data: bytes) -> Self:
        """Parse a unigram or BPE model, rejecting unsupported features that would silently produce wrong ids."""
        model_fields = list(_fields(data))
        trainer, normaliser, denormaliser = (
            dict(_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (2, 3, 5)
        )
        entries = (
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == 1
        )
        pieces = [
            Piece(entry[1].decode(), entry.get(2, 0.0), entry.get(3, NORMAL))
            for entry in entries
        ]
        algorithm = trainer.get(3, UNIGRAM)
        unsupported = {
            "word or character pieces": algorithm not in (UNIGRAM, BPE),
            "spaces at the end of pieces": trainer.get(24),
            "rules for decoding": denormaliser.get(2),
            "unescaped spaces": not normaliser.get(5, True),
            "unused pieces": any(piece.kind == UNUSED for piece in pieces),
            "spaces in user-defined pieces": any(
                kind == USER_DEFINED and " " in text for text, _, kind in pieces
            ),
        }
        if detected_features := [
            feature for feature, present in unsupported.items() if present
        ]:
            raise ValueError(
                f"models with {' or '.join(detected_features)} are not supported"
            )
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(trainer.get(35)),
            character_map=normaliser.get(2, b""),
            adds_leading_space=bool(normaliser.get(3, True)),
            collapses_spaces=bool(normaliser.get(4, True)),
            unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` for each field of a Protocol Buffers message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        elif wire_type == 2:
            yield field_number, stream.read(_read_varint(stream))
        elif wire_type == 5:
            yield field_number, struct.unpack("<f", stream.read(4))[0]
        else:
            raise ValueError("not a SentencePiece model")


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)
