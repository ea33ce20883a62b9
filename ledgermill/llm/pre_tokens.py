"""Vectorized pre-tokenization for byte-level BPE.

The standard pattern splits text into runs of letters, numbers, whitespace and other characters.
Each run includes one preceding space, and seven English contractions are separate pre-tokens. Every
boundary depends only on a few nearby characters, so operations on code point arrays can replace the
regular expression.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgermill.llm.arrays import get_bytes_and_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that form a contraction after an apostrophe.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

_SURROGATES = range(0xD800, 0xE000)


class ByteAlphabet(NamedTuple):
    """The byte-level BPE alphabet, with the character class of every code point."""

    classes: np.ndarray

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Return the texts unchanged, as this tokenizer applies no normalization."""
        return texts

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pre-tokens, in the format of ``pre_tokenize``."""
        return pre_tokenize(texts, self._opens)

    def spell(self, pre_token: bytes) -> bytes:
        """Return the initial symbols of a pre-token, which are its bytes."""
        return pre_token

    def _opens(self, code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        return _pre_token_start_mask(
            code_points, self.classes[code_points], is_text_start
        )


def character_classes() -> np.ndarray:
    """Classify every code point, using the Unicode version that ``tokenizers`` was built with."""
    from tokenizers import Regex, normalizers

    code_points = np.r_[
        : _SURROGATES.start, _SURROGATES.stop : sys.maxunicode + 1
    ].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[_to_code_points(matched_chars)] = char_class
    return classes


def pre_tokenize(
    texts: pa.Array, start_mask_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of pre-tokens and each text's offset into it, then the total count.

    ``start_mask_fn`` takes the code points and a mask of text starts, and returns a mask of
    pre-token starts. Null and empty texts produce no pre-tokens.
    """
    data, offsets = get_bytes_and_offsets(texts)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True
    code_points = _to_code_points(data.tobytes().decode())
    starts = char_offsets[start_mask_fn(code_points, is_text_start)]
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
    return pre_tokens, np.searchsorted(starts, offsets)


def _pre_token_start_mask(
    code_points: np.ndarray, char_classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Mark pre-token starts. Like ``is_text_start``, the mask ends with an extra true sentinel."""
    is_start = is_text_start.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run; a plain space joins the next pre-token.
    last_spaces = np.flatnonzero(
        (char_classes == SPACE) & is_start[1:] & ~is_text_start[1:]
    )
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
