"""Reads the vocabulary from a SentencePiece model file in protobuf format."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from clustermill.errors import InvalidInputError

# Piece types defined by the model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary pieces with their scores and types, indexed by token id. Higher-scoring pieces are merged first."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    adds_space: bool = True
    unknown_surface: str = " ⁇ "


def read_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no text normalisation; raise ``InvalidInputError`` for other models."""
    fields = list(_fields(Path(path).read_bytes()))
    pieces = [
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normaliser = (
        dict(_fields(dict(fields).get(spec_field, b"")))
        for spec_field in (_TRAINER, _NORMALISER)
    )
    types = [piece.get(_TYPE, NORMAL) for piece in pieces]
    violations = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "normalises text": normaliser.get(_CHARACTER_MAP)
        or normaliser.get(_SQUEEZE_SPACES, 1),
        "marks spaces in another way": trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_ESCAPE_SPACES, 1),
        "has user-defined or unused pieces": set(types)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if reasons := [reason for reason, applies in violations.items() if applies]:
        raise InvalidInputError(f"The model {path} {' and '.join(reasons)}.")
    return PieceModel(
        pieces=[piece[_TEXT].decode() for piece in pieces],
        scores=[
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ],
        types=types,
        adds_space=bool(normaliser.get(_DUMMY_PREFIX, 1)),
        unknown_surface=trainer.get(
            _UNKNOWN_SURFACE, PieceModel.unknown_surface.encode()
        ).decode(),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: an integer for a varint, otherwise the raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset
