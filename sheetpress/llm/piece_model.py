"""Read the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from sheetpress.llm.character_map import CharacterMap

# Piece types, model types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by piece id, and its text normalisation settings."""

    spellings: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    character_map: CharacterMap | None
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model.

        Raises ``ValueError`` for unsupported features that would cause incorrect encoding.
        """
        pieces = []
        specs = {_TRAINER: {}, _NORMALISER: {}}
        for field_number, message in _iter_proto_fields(Path(path).read_bytes()):
            if field_number == _PIECE:
                pieces.append(dict(_iter_proto_fields(message)))
            elif field_number in specs:
                specs[field_number].update(_iter_proto_fields(message))
        trainer_spec = specs[_TRAINER]
        normaliser_spec = specs[_NORMALISER]
        charsmap = normaliser_spec.get(_CHARACTER_MAP)
        model = cls(
            spellings=[piece[_SPELLING].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=[piece.get(_KIND, NORMAL) for piece in pieces],
            is_bpe=trainer_spec.get(_MODEL_TYPE) == _BPE,
            character_map=CharacterMap(charsmap) if charsmap else None,
            dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        )
        error_conditions = {
            "is neither unigram nor BPE": trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
            > _BPE,
            "has no byte fallback": not trainer_spec.get(_BYTE_FALLBACK),
            "does not mark spaces": not normaliser_spec.get(_ESCAPE_SPACES, True),
            "ends its words with the space": trainer_spec.get(_SPACE_AS_SUFFIX),
            "has user-defined or unused pieces": {USER_DEFINED, UNUSED}
            & set(model.kinds),
            "has pieces that span words": any(
                SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in model.spellings
            ),
        }
        if errors := [
            reason for reason, applies in error_conditions.items() if applies
        ]:
            raise ValueError(f"{path} is not supported: it {' and '.join(errors)}")
        return model

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to the id of its byte fallback piece, such as ``<0x0A>``."""
        pieces = enumerate(zip(self.spellings, self.kinds))
        return {int(piece[1:-1], 16): i for i, (piece, kind) in pieces if kind == BYTE}


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            length = 8 if wire_type == 1 else 4
            if wire_type == 2:
                length, position = _read_varint(message, position)
            value = message[position : position + length]
            position = position + length
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, position + i + 1
    raise ValueError("the file is not a SentencePiece model")
