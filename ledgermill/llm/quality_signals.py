"""Labeling function votes and hashed features for the quality classifier.

Votes are based on the Unicode categories of each word's characters, on repetition, and on word
surprisal under a byte bigram model of the corpus. None requires a language-specific vocabulary.
"""

from __future__ import annotations

import string
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgermill.llm.arrays import mix64, sorted_distinct, get_bytes_and_offsets
from ledgermill.llm.words import SpanHasher, TokenizedTexts

GOOD, ABSTAIN, JUNK = 1, 0, -1

FEATURE_BITS = 18
NUM_BYTE_PAIRS = 1 << 16


class LabelingFunction(NamedTuple):
    """A rule that votes on the fraction of words with a flaw, abstaining between its thresholds."""

    flaw: str
    good_below: float
    junk_above: float
    fewest_words: int


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", 0.05, 0.2, 3),
    LabelingFunction("no_letters", 0.1, 0.25, 3),
    LabelingFunction("capitals", 0.15, 0.4, 3),
    LabelingFunction("doubled_marks", 0.05, 0.2, 1),
    LabelingFunction("stutter", 0.1, 0.3, 4),
    LabelingFunction("repeated_phrases", 0.1, 0.5, 12),
    LabelingFunction("unpunctuated", 0.97, 0.995, 40),
    LabelingFunction("numbers", 0.3, 0.7, 8),
    LabelingFunction("garbled", 0.02, 0.1, 1),
    LabelingFunction("surprising", 0.2, 0.5, 8),
)

_LOWER = 1
_UPPER = 2
_UNCASED = 4
_DIGIT = 8
_PUNCTUATION = 16
_SYMBOL = 32
_GARBLED = 64
_LETTER = _LOWER | _UPPER | _UNCASED

# Character types by Unicode category or its first letter. Unlisted categories count as garbled.
_CHAR_TYPE_BY_CATEGORY = {
    "Ll": _LOWER,
    "Lu": _UPPER,
    "L": _UNCASED,
    "Nd": _DIGIT,
    "P": _PUNCTUATION,
}
_CHAR_TYPE_BY_CATEGORY |= {"N": _SYMBOL, "S": _SYMBOL, "M": 0, "Z": 0, "Cf": 0}

# ASCII punctuation that is common in prose. The rest counts as symbols.
_PROSE_PUNCTUATION = ".,;:!?'\"()-"

# Mojibake from decoding UTF-8 as Windows-1252: the most common lead bytes, and continuation bytes.
_MOJIBAKE_LEAD_CHARS = list(map(ord, "ÂÃÄÅÎÏÐÑØÙâã"))
_MOJIBAKE_CONTINUATION_CHARS = list(
    map(ord, bytes(range(0x80, 0xC0)).decode("cp1252", "ignore"))
)

# A word has high surprisal if its bits per byte exceed this multiple of the corpus average.
_SURPRISAL_THRESHOLD = 2.0

# Word classes, in order: garbled, has a symbol, has a digit, has no letter, high surprisal, plain.
# Each prior is the initial log-odds for a text made up of that class. The scorer stays close to the
# prior for classes that are too rare in the training sample.
_CLASS_PRIORS = (-40, -8, -8, -8, -10, 0)
_CLASSES = np.arange(1, len(_CLASS_PRIORS) + 1, dtype=np.uint64)


def _get_char_type(character: str) -> int:
    if character in string.whitespace:
        return 0
    if character in string.punctuation:
        return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL
    category = unicodedata.category(character) if character != "\ufffd" else "C"
    return _CHAR_TYPE_BY_CATEGORY.get(
        category, _CHAR_TYPE_BY_CATEGORY.get(category[0], _GARBLED)
    )


_ASCII_CHAR_TYPES = np.uint8(
    [_get_char_type(chr(code)) for code in range(128)] + [0] * 128
)
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(range(256)).lower().replace(b"\t\n\x0b\x0c\r", b" " * 5), np.uint8
)


def count_byte_pairs(texts: pa.Array) -> np.ndarray:
    """Count adjacent byte pairs after normalizing ASCII case and whitespace."""
    return np.bincount(
        _encode_byte_pairs(*get_bytes_and_offsets(texts)), minlength=NUM_BYTE_PAIRS
    )


def build_surprisal_table(pair_counts: np.ndarray) -> np.ndarray:
    """Return the surprisal of each pair's second byte, normalized by the corpus average."""
    smoothed_counts = pair_counts.reshape(256, 256) + 0.01
    bits = np.log2(smoothed_counts.sum(axis=1, keepdims=True) / smoothed_counts)
    return np.float32(bits / np.average(bits, weights=smoothed_counts)).ravel()


def prior_weights() -> np.ndarray:
    """Return the initial weight of each hashed feature."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[mix64(_CLASSES) >> (64 - FEATURE_BITS)] = _CLASS_PRIORS
    return weights


def _encode_byte_pairs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each normalized byte with the previous one, using a space at the start of each text."""
    normalized = _BYTE_NORMALIZATION_TABLE[data]
    previous = np.empty(len(data) + 1, np.uint16)
    previous[1:], previous[offsets] = normalized, ord(" ")
    return previous[:-1] << 8 | normalized


def _get_char_types_by_byte(data: np.ndarray) -> np.ndarray:
    """Return the type of each character, stored at the offset of its first byte."""
    char_types = _ASCII_CHAR_TYPES[data]
    lead_offsets = np.flatnonzero(data >= 0xC0)
    code_points = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct_codes = sorted_distinct(code_points)
    distinct_types = np.uint8(
        [_get_char_type(chr(code)) for code in distinct_codes.tolist()]
    )
    char_types[lead_offsets] = distinct_types[
        np.searchsorted(distinct_codes, code_points)
    ]
    is_mojibake = np.isin(code_points[:-1], _MOJIBAKE_LEAD_CHARS) & np.isin(
        code_points[1:], _MOJIBAKE_CONTINUATION_CHARS
    )
    char_types[lead_offsets[:-1][is_mojibake & (np.diff(lead_offsets) == 2)]] = _GARBLED
    return char_types


class TextSignals:
    """Word-level quality signals for a batch of texts, given a ``build_surprisal_table`` result."""

    def __init__(self, texts: pa.Array, surprise: np.ndarray):
        self.words = words = TokenizedTexts(texts)
        self._hashes = words.hashes()
        self._kinds = np.bitwise_or.reduceat(
            _get_char_types_by_byte(words.data), words.starts
        )
        self._lengths = words.ends - words.starts
        last_bytes = words.data[words.ends - 1]
        self._marks = np.where(
            _ASCII_CHAR_TYPES[last_bytes] >= _PUNCTUATION, last_bytes, 0
        )
        is_doubled = (self._lengths > 1) & (words.data[words.ends - 2] == last_bytes)
        self._doubled_marks = is_doubled & (self._marks != 0) & (last_bytes != ord("."))
        self._stutters = (self._hashes == np.roll(self._hashes, 1)) & (words.places > 0)
        byte_surprisal = np.append(
            surprise[_encode_byte_pairs(words.data, words.offsets)], np.float32(0)
        )
        word_surprisal = np.add.reduceat(
            byte_surprisal, np.stack([words.starts, words.ends], 1).ravel()
        )[::2]
        self._is_surprising = word_surprisal > _SURPRISAL_THRESHOLD * self._lengths

    def votes(self) -> np.ndarray:
        """Return a vote matrix with a row per text and a column per labeling function."""
        word_counts = self.words.counts
        flaw_counts = self._flawed_words()
        votes = np.zeros((len(word_counts), len(LABELING_FUNCTIONS)), np.int8)
        for column, labeling_fn in zip(votes.T, LABELING_FUNCTIONS):
            column[
                flaw_counts[labeling_fn.flaw] < labeling_fn.good_below * word_counts
            ] = GOOD
            column[
                flaw_counts[labeling_fn.flaw] > labeling_fn.junk_above * word_counts
            ] = JUNK
            column[word_counts < labeling_fn.fewest_words] = ABSTAIN
        return votes

    def features(self) -> np.ndarray:
        """Return four rows of hashed features: word, word class, word shape and shape bigram."""
        char_types = self._kinds
        class_masks = [
            char_types & char_type != 0 for char_type in (_GARBLED, _SYMBOL, _DIGIT)
        ]
        class_masks += [char_types & _LETTER == 0, self._is_surprising]
        shapes = classes = np.select(class_masks, _CLASSES[:-1], _CLASSES[-1])
        length_bucket = np.searchsorted([1, 3, 12, 24], self._lengths)
        for component in (
            char_types,
            self._marks,
            self._doubled_marks,
            self._stutters,
            length_bucket,
        ):
            shapes = shapes << 8 | component.astype(np.uint64)
        shapes = mix64(shapes)
        shape_bigrams = mix64(3 * shapes + np.roll(shapes, 1) * (self.words.places > 0))
        hashes = np.stack([self._hashes, mix64(classes), shapes, shape_bigrams])
        return (hashes >> (64 - FEATURE_BITS)).astype(np.int64)

    def _flawed_words(self) -> dict[str, np.ndarray]:
        """Count the words with each flaw in each text."""
        char_types = self._kinds
        text_indices = self.words.owners
        n_texts = len(self.words.counts)
        flaw_masks = {
            "symbols": char_types & _SYMBOL != 0,
            "no_letters": char_types & (_LETTER | _DIGIT) == 0,
            "capitals": (char_types & _LETTER == _UPPER) & (self._lengths > 2),
            "doubled_marks": self._doubled_marks,
            "stutter": self._stutters,
            "unpunctuated": char_types & _PUNCTUATION == 0,
            "numbers": char_types & (_LETTER | _DIGIT) == _DIGIT,
            "garbled": char_types & _GARBLED != 0,
            "surprising": self._is_surprising,
        }
        counts = {
            flaw: np.bincount(text_indices[mask], minlength=n_texts)
            for flaw, mask in flaw_masks.items()
        }
        return counts | {"repeated_phrases": self._repeated_phrases()}

    def _repeated_phrases(self) -> np.ndarray:
        """Count the duplicate word trigrams in each text, excluding first occurrences."""
        word_counts = self.words.counts
        starts = self.words.window_starts(3)
        trigram_hashes = SpanHasher(self._hashes).of(starts, starts + 3) >> 24
        distinct_keys = sorted_distinct(
            self.words.owners[starts] << 40 | trigram_hashes.astype(np.int64)
        )
        return np.maximum(word_counts - 2, 0) - np.bincount(
            distinct_keys >> 40, minlength=len(word_counts)
        )
