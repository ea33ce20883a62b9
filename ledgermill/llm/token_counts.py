"""Count the BPE tokens in texts without materializing the tokens.

Each pre-token starts as a linked list of symbols: its bytes, or its characters for a SentencePiece
model. A min-heap holds all adjacent pairs that have a merge rule. The lowest-ranked pair is popped
and merged, and the two resulting pairs are pushed, until the heap is empty. The token count is the
number of initial symbols minus the number of merges.

Counting is partition-local and needs no shuffle. Each task processes a distinct pre-token once and
stores its count in a bounded cache.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    ifnull,
    lit,
    make_valid_utf8,
    octet_length,
)

from ledgermill.llm.arrays import iter_text_slices
from ledgermill.llm.frames import pack_columns, unpack_columns
from ledgermill.llm.piece_models import CharacterAlphabet, read_sentencepiece_model
from ledgermill.llm.pre_tokens import ByteAlphabet, character_classes

# Per-task cache limits: the maximum number of entries and the maximum pre-token length in bytes.
_REMEMBERED, _LONGEST_REMEMBERED = 1 << 19, 64

# Bytes that a byte-level vocabulary maps to their own code point. The remaining bytes map, in
# order, to the characters starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class MergeRules(NamedTuple):
    """The tokenizer data needed to count tokens. The first 256 symbol IDs are the byte values.

    Attributes:
        ranks: merge ranks, indexed by left symbol and then right symbol.
        merged: the symbol produced by each merge, indexed like ``ranks``.
        added: added tokens, such as end-of-text, that count as one token wherever they occur.
        alphabet: splits texts into pre-tokens and encodes pre-tokens as symbols.
    """

    ranks: list[dict[int, int]]
    merged: list[dict[int, int]]
    added: tuple[str, ...]
    alphabet: ByteAlphabet | CharacterAlphabet


def read_merge_rules(path: str | Path) -> MergeRules:
    """Load BPE rules from a SentencePiece ``.model`` file or a byte-level ``tokenizers`` file.

    Tokenizers with unsupported settings that affect token counts are rejected. Executors do not
    need access to the file.
    """
    return (
        _read_sentencepiece_rules(path)
        if Path(path).suffix == ".model"
        else _read_byte_level_rules(path)
    )


def _read_sentencepiece_rules(path: str | Path) -> MergeRules:
    """Derive a merge for any two pieces that concatenate to a third. Equal scores share a rank."""
    scores, symbol_ids, added_tokens, alphabet = read_sentencepiece_model(path)
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks, merged = ([{} for _ in range(256 + len(symbol_ids))] for _ in range(2))
    for piece, score in scores.items():
        for split_at in range(1, len(piece)):
            if (left := symbol_ids.get(piece[:split_at])) and (
                right := symbol_ids.get(piece[split_at:])
            ):
                ranks[left][right], merged[left][right] = (
                    rank_by_score[score],
                    symbol_ids[piece],
                )
    return MergeRules(ranks, merged, added_tokens, alphabet)


def _read_byte_level_rules(path: str | Path) -> MergeRules:
    tokenizer = json.loads(Path(path).read_bytes())
    if unsupported := _find_unsupported_features(tokenizer):
        raise ValueError(
            f"{path} is not a plain byte-level BPE; see its {', '.join(unsupported)}"
        )
    code_points = iter(range(256, 512))
    symbol_ids = {
        chr(byte if byte in _PRINTABLE_BYTES else next(code_points)): byte
        for byte in range(256)
    }
    if not symbol_ids.keys() <= tokenizer["model"]["vocab"].keys():
        raise ValueError(f"{path} lacks a token for some bytes")
    for token in tokenizer["model"]["vocab"]:
        symbol_ids.setdefault(token, len(symbol_ids))

    ranks = [{} for _ in symbol_ids]
    merged = [{} for _ in symbol_ids]
    for rank, pair in enumerate(tokenizer["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[symbol_ids[left]][symbol_ids[right]] = rank
        merged[symbol_ids[left]][symbol_ids[right]] = symbol_ids[left + right]
    added_tokens = tuple(token["content"] for token in tokenizer["added_tokens"])
    return MergeRules(ranks, merged, added_tokens, ByteAlphabet(character_classes()))


def count_tokens(
    docs_df: DataFrame, rules: MergeRules, text_column: str = "text", limit: int = 1024
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length), ``n_tokens`` and an ``over_limit`` flag to every row.

    No BOS or EOS token is added. Each special token within a text counts as one token, but
    SentencePiece control symbols are treated as ordinary text.

    Null and empty texts have zero bytes and zero tokens. Texts are never truncated, and a text with
    exactly ``limit`` tokens is not over the limit. Invalid UTF-8 bytes are counted as replacement
    characters. Duplicate rows are preserved, and empty input gives empty output. Other columns are
    preserved unless they share a name with one of the three output columns.
    """
    # Broadcast plain values only, since this package's classes may be unavailable on executors.
    alphabet_cls = type(rules.alphabet)
    plain_rules = rules._replace(alphabet=tuple(rules.alphabet))
    broadcast_rules = docs_df.sparkSession.sparkContext.broadcast(tuple(plain_rules))

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        *rule_fields, alphabet_fields = broadcast_rules.value
        counter = TokenCounter(MergeRules(*rule_fields, alphabet_cls(*alphabet_fields)))
        for texts in batches:
            counts = [
                counter.count(texts[row_slice]) for row_slice in iter_text_slices(texts)
            ]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    n_tokens = arrow_udf(count_batches, "long")(make_valid_utf8("text"))
    counts_df = pack_columns(docs_df, text=col(text_column).cast("string")).withColumn(
        "n_tokens", n_tokens
    )
    return unpack_columns(
        counts_df,
        n_bytes=ifnull(octet_length("text"), lit(0)).cast("long"),
        n_tokens=col("n_tokens"),
        over_limit=col("n_tokens") > limit,
    )


class TokenCounter:
    """Per-task token counter that caches the count of each pre-token."""

    def __init__(self, rules: MergeRules):
        self._rules = rules
        self._added = "|".join(
            map(re.escape, sorted(rules.added, key=len, reverse=True))
        )
        self._known: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        texts = self._rules.alphabet.normalize(texts.fill_null(""))
        if not self._added:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._added)
        counts_with_separator = self._count_ordinary(segments.values) + 1
        return _sums(counts_with_separator, segments.offsets.to_numpy()) - 1

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, offsets = self._rules.alphabet.cut(texts)
        encoded = pre_tokens.dictionary_encode()
        get_cached = self._known.get
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [get_cached(word) or self._learn(word) for word in distinct_words], np.int64
        )
        return _sums(counts[encoded.indices.to_numpy()], offsets)

    def _learn(self, word: bytes) -> int:
        symbols = self._rules.alphabet.spell(word)
        count = len(symbols) - count_merges(symbols, self._rules)
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self._known) == _REMEMBERED:
                self._known.clear()
            self._known[word] = count
        return count


def count_merges(word: Sequence[int], rules: MergeRules) -> int:
    """Count the BPE merges applied to a pre-token, lowest rank first and leftmost first on ties."""
    ranks = rules.ranks
    merged = rules.merged
    length = len(word)
    # A merged symbol takes the index of its left part. The None sentinel also serves as index -1.
    symbols: list[int | None] = [*word, None]
    next_index = list(range(1, length + 2))
    prev_index = list(range(-1, length))
    heap = [
        rank * length + left
        for left in range(length - 1)
        if (rank := ranks[word[left]].get(word[left + 1])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = divmod(heappop(heap), length)
        right = next_index[left]
        # Skip stale heap entries, where either symbol was already consumed by another merge.
        if symbols[left] is None or ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        before = prev_index[left]
        after = next_index[right]
        symbol = merged[symbols[left]][symbols[right]]
        symbols[left], symbols[right], next_index[left], prev_index[after] = (
            symbol,
            None,
            after,
            left,
        )
        n_merges += 1
        if (rank := ranks[symbol].get(symbols[after])) is not None:
            heappush(heap, rank * length + left)
        if before >= 0 and (rank := ranks[symbols[before]].get(symbol)) is not None:
            heappush(heap, rank * length + before)
    return n_merges


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[offsets])


def _find_unsupported_features(tokenizer: dict) -> list[str]:
    """Return the settings that would make counts differ from the ``tokenizers`` library."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_token_flags = ("single_word", "lstrip", "rstrip")
    added_tokens = tokenizer["added_tokens"]
    is_byte_level_split = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    features = {
        "normalizer": tokenizer.get("normalizer"),
        "pre_tokenizer": not is_byte_level_split
        or pre_tokenizer.get("add_prefix_space"),
        "model": model.get("type", "BPE") != "BPE"
        or any(map(model.get, model_options)),
        "added_tokens": any(
            token.get(flag) for token in added_tokens for flag in added_token_flags
        ),
    }
    return [name for name, is_used in features.items() if is_used]
