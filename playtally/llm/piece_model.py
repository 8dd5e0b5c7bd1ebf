"""Parse the vocabulary of a SentencePiece ``.model`` file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# The marker that represents a space inside pieces.
WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
PIECES, TRAINER_SPEC = 1, 2
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
VARINT, LENGTH_DELIMITED = 0, 2
FIXED_WIDTHS = {1: 8, 5: 4}

UNKNOWN_SURFACE = " ⁇ ".encode()


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with word boundary markers replaced by plain spaces."""

    serialized: bytes
    merges_pairs: bool
    """True if the scores rank BPE merges, False if they are unigram piece scores."""
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]
    """The decoded bytes of each token, indexed by id."""

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Read a unigram or BPE model. Other kinds and user-defined pieces are refused."""
        fields = list(_fields(serialized))
        trainer_spec = b"".join(
            value for field_number, value in fields if field_number == TRAINER_SPEC
        )
        model_type = dict(_fields(trainer_spec)).get(MODEL_TYPE, UNIGRAM)
        if model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")

        ids = {}
        scores = {}
        byte_ids = {}
        surfaces = []
        unknown_id = 0
        entries = (
            dict(_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        )
        for piece_id, entry in enumerate(entries):
            piece = entry[PIECE_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " ")
            piece_type = entry.get(PIECE_KIND, NORMAL)
            if piece_type == NORMAL:
                ids[piece] = piece_id
                (scores[piece],) = struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))
                surface = piece.encode()
            elif piece_type == BYTE:
                surface = bytes([int(piece.strip("<>"), 16)])
                byte_ids[surface[0]] = piece_id
            elif piece_type == UNKNOWN:
                surface, unknown_id = UNKNOWN_SURFACE, piece_id
            elif piece_type == CONTROL:
                surface = b""
            else:
                raise ValueError(
                    f"user-defined and unused pieces are not supported: {piece!r}"
                )
            surfaces.append(surface)
        return cls(
            serialized, model_type == BPE, ids, scores, byte_ids, unknown_id, surfaces
        )

    def fallback(self, character: str) -> list[int]:
        """Encode an out-of-vocabulary character as byte ids if available, else the unknown id."""
        if not self.byte_ids:
            return [self.unknown_id]
        return [self.byte_ids[byte] for byte in character.encode()]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, position = _read_varint(message, position)
            yield field_number, value
            continue
        if wire_type == LENGTH_DELIMITED:
            length, position = _read_varint(message, position)
        else:
            length = FIXED_WIDTHS[wire_type]
        yield field_number, message[position : position + length]
        position += length


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
