"""Load SentencePiece BPE models and convert texts to their initial BPE symbols.

These models have no pre-tokenization pattern and apply merges to the whole text. However, no merge
can join two characters that are never adjacent in a piece, so splitting between such characters
preserves the token count. This yields roughly word-sized pre-tokens, which repeat often and only
need to be counted once.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermill.llm.pre_tokens import pre_tokenize

# Protobuf field numbers in the model file, followed by the piece type and model type enum values.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_BPE_MODEL_TYPE = 2

# Protobuf wire types, with the byte sizes of the fixed-width ones.
_VARINT, _FIXED_BYTES = 0, {1: 8, 5: 4}

# SentencePiece's whitespace marker. In input text it is equivalent to a space.
_SPACE_MARK = "▁"

_CODE_POINT_BITS = 21


class CharacterAlphabet(NamedTuple):
    """A character-level alphabet with byte fallback for out-of-vocabulary characters.

    Attributes:
        symbols: the symbol id of each character in the vocabulary.
        neighbours: the sorted code point pairs that are adjacent in at least one piece.
        prefix: the string prepended to every non-empty text.
        squeezes: whether to collapse repeated spaces and strip leading and trailing ones.
    """

    symbols: dict[str, int]
    neighbours: np.ndarray
    prefix: str
    squeezes: bool

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's prefix and whitespace normalization."""
        if self.squeezes:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
        prefixed = pc.utf8_replace_slice(texts, 0, 0, self.prefix)
        texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        return pc.utf8_rtrim(texts, " ") if self.squeezes else texts

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries that no merge crosses, in the format of ``pre_tokenize``."""
        return pre_tokenize(texts, self._opens_stretch)

    def spell(self, pre_token: bytes) -> list[int]:
        """Return the initial symbol ids of a pre-token, before any merges."""
        symbol_ids = []
        for character in pre_token.decode():
            symbol = self.symbols.get(character)
            symbol_ids += character.encode() if symbol is None else [symbol]
        return symbol_ids

    def _opens_stretch(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        pairs = code_points[:-1].astype(np.int64) << _CODE_POINT_BITS | code_points[1:]
        is_start = is_text_start.copy()
        is_start[1:-1] |= ~pc.is_in(pairs, pa.array(self.neighbours)).to_numpy(
            zero_copy_only=False
        )
        return is_start


class SentencePieceModel(NamedTuple):
    """The ``scores`` and ``symbols`` of normal pieces, plus the user-defined (``added``) pieces.

    Pieces are stored with plain spaces. Their symbol ids start at 256, after the byte symbols.
    """

    scores: dict[str, float]
    symbols: dict[str, int]
    added: tuple[str, ...]
    alphabet: CharacterAlphabet


def read_sentencepiece_model(path: str | Path) -> SentencePieceModel:
    """Read a BPE model that uses byte fallback and has no character normalization map."""
    model_fields = defaultdict(list)
    for field_number, value in _fields(Path(path).read_bytes()):
        model_fields[field_number].append(value)
    pieces = [dict(_fields(piece)) for piece in model_fields[_PIECES]]
    trainer, normalizer = (
        dict(_fields(b"".join(model_fields[n]))) for n in (_TRAINER, _NORMALIZER)
    )

    def get_scores(piece_type: int) -> dict[str, float]:
        # Pieces containing a plain space can never match, since input spaces become markers.
        selected = (
            p
            for p in pieces
            if p.get(_KIND, _NORMAL) == piece_type and b" " not in p[_TEXT]
        )
        return {
            p[_TEXT].decode().replace(_SPACE_MARK, " "): _decode_float(p.get(_SCORE))
            for p in selected
        }

    scores = get_scores(_NORMAL)
    unsupported = {
        "model_type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "byte_fallback": not trainer.get(_BYTE_FALLBACK),
        "treat_whitespace_as_suffix": trainer.get(_SPACE_AS_SUFFIX),
        "normalizer": normalizer.get(_CHARACTER_MAP)
        or not normalizer.get(_ESCAPE_SPACES, True),
        "pieces": get_scores(_UNUSED) or not set("".join(scores)) <= scores.keys(),
    }
    if features := [name for name, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"{path} is not a plain SentencePiece BPE; see its {', '.join(features)}"
        )

    symbols = {piece: symbol for symbol, piece in enumerate(scores, start=256)}
    pairs = {
        ord(a) << _CODE_POINT_BITS | ord(b)
        for piece in scores
        for a, b in pairwise(piece)
    }
    alphabet = CharacterAlphabet(
        {piece: symbol for piece, symbol in symbols.items() if len(piece) == 1},
        np.array(sorted(pairs), np.int64),
        " " if normalizer.get(_DUMMY_PREFIX, True) else "",
        bool(normalizer.get(_REMOVE_EXTRA_SPACES, True)),
    )
    return SentencePieceModel(
        scores, symbols, tuple(get_scores(_USER_DEFINED)), alphabet
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            if (size := _FIXED_BYTES.get(wire_type)) is None:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for offset in range(start, len(message)):
        value |= (message[offset] & 0x7F) << 7 * (offset - start)
        if message[offset] < 0x80:
            return value, offset + 1
    raise ValueError("The model file is cut short")


def _decode_float(value: bytes | None) -> float:
    return struct.unpack("<f", value)[0] if value else 0.0
