"""Vectorized byte-pair encoding (BPE).

The pre-tokens of a batch are concatenated into one flat array. Each iteration finds the lowest-ranked pair of every
pre-token and merges them all with a few array operations. Pre-tokens with no mergeable pair left are filtered out.

A very long pre-token would need one iteration for each of its thousands of distinct merges. It is therefore split
periodically at boundaries that no merge rule can cross, and the pieces are processed in parallel. This does not change
the resulting token ids.
"""

from __future__ import annotations

import json
import re
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stakebook.llm.ragged import (
    TokenizedTexts,
    get_utf8_buffers,
    lengths_to_offsets,
    concat_list_groups,
)

# Split pattern for tokenizers with an end-of-word suffix. The others use the ByteLevel pre-tokenizer's built-in regex.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Latin, Greek and Cyrillic letters that normalization either leaves unchanged or maps to a single lowercase letter.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]+$"

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Sentinel ranks: the symbol has no merge rule with its right neighbor, or it is the last in its sequence.
_NO_MERGE = np.iinfo(np.int32).max - 1
_END_RANK = _NO_MERGE + 1

# Larger than any symbol id, so a pair of ids packs into one unique key.
_HASH_BASE = 0x9E3779B1

# Searching for split points only pays off if some sequence is at least this long, and only at this iteration interval.
_LONG_SEQUENCE, _ROUNDS_PER_SPLIT = 4096, 8


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, because adjacent pairs share a symbol (as in "aaa")."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    if is_run_start.all():
        return positions
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) % 2 == 0
    ]


class MergeRules:
    """BPE merge table, built from rows of (left, right, merged) symbol ids in ascending rank order."""

    def __init__(self, rules: np.ndarray):
        self._pairs = pd.Index(self._pair_keys(rules[:, 0], rules[:, 1]))
        self._merged = rules[:, 2].astype(np.int32)

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * _HASH_BASE + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(self._pair_keys(left, right)).astype(np.int32)
        return np.where(ranks < 0, _NO_MERGE, ranks)

    @cached_property
    def _joinable(self) -> pd.Index:
        """Keys of adjacent symbols that may eventually merge, found by recursively expanding each rule's boundary."""
        left, right = np.divmod(self._pairs.to_numpy(), _HASH_BASE)
        pairs = pd.DataFrame({"left": left, "right": right})
        for side, boundary_symbols in (("left", right), ("right", left)):
            expansions = pd.DataFrame({side: self._merged, "end": boundary_symbols})
            levels = [pairs]
            while len(levels[-1]):
                next_level = (
                    levels[-1]
                    .merge(expansions, on=side)
                    .drop(columns=side)
                    .rename(columns={"end": side})
                )
                levels.append(next_level.drop_duplicates())
            pairs = pd.concat(levels).drop_duplicates()
        return pd.Index(
            self._pair_keys(pairs["left"].to_numpy(), pairs["right"].to_numpy())
        )

    def _final_gaps(self, symbols: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return safe split points: the positions of symbols that can never merge with what follows them."""
        candidates = np.flatnonzero(ranks == _NO_MERGE)
        return candidates[
            self._joinable.get_indexer(
                self._pair_keys(symbols[candidates], symbols[candidates + 1])
            )
            < 0
        ]

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply the merge rules and return the final symbols of each sequence. Sequences must be non-empty."""
        output_ids = np.full(len(symbols), -1, np.int32)
        symbols, source_indices = symbols.astype(np.int32), np.arange(
            len(symbols), dtype=np.int32
        )
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = _END_RANK
        has_long_sequence = np.diff(offsets).max(initial=0) >= _LONG_SEQUENCE
        iteration = 0
        while len(symbols):
            if has_long_sequence and iteration % _ROUNDS_PER_SPLIT == 0:
                ranks[self._final_gaps(symbols, ranks)] = _END_RANK
            iteration += 1
            boundaries = np.append(0, np.flatnonzero(ranks == _END_RANK) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, boundaries[:-1]), np.diff(boundaries)
            )
            is_active = min_ranks < _NO_MERGE
            finished = np.flatnonzero(~is_active)
            output_ids[source_indices[finished]] = symbols[finished]

            merge_positions = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_positions + 1] = self._merged[ranks[merge_positions]]
            is_active[merge_positions] = False
            active = np.flatnonzero(is_active)
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_positions + 1] = True
            symbols = symbols[active]
            source_indices = source_indices[active]
            ranks = ranks[active]
            is_new = is_new[active]

            stale = np.flatnonzero(
                (is_new | np.roll(is_new, -1)) & (ranks != _END_RANK)
            )
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])
        has_output = output_ids >= 0
        return pa.ListArray.from_arrays(
            lengths_to_offsets(has_output)[offsets], output_ids[has_output]
        )


def _byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(fallback_codes))
        for byte in range(256)
    ]


def _is_supported(config: dict) -> bool:
    match config["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            is_split_supported = not config["normalizer"]
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            is_split_supported = pattern == _WORD_SPLIT_PATTERN
        case _:
            is_split_supported = False
    model = config["model"]
    normalizer = config["normalizer"] or {"normalizers": []}
    return (
        is_split_supported
        and model["type"] == "BPE"
        and not (
            model.get("continuing_subword_prefix")
            or model.get("ignore_merges")
            or model.get("dropout")
        )
        and all(
            step in _SUPPORTED_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


class BytePairEncoder:
    """A byte-level BPE tokenizer with an optional end-of-word suffix, loaded from a ``tokenizers`` JSON file.

    The ids match that library's with ``add_special_tokens=False``; a special token that occurs literally in a text is
    encoded as its id. The file is read on the driver, so executors don't need access to it.
    """

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        if not _is_supported(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        model = config["model"]
        vocabulary = config["model"]["vocab"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = MergeRules(
            np.array(
                [
                    [vocabulary[part] for part in (*pair, "".join(pair))]
                    for pair in merges
                ]
            )
        )
        alphabet = _byte_alphabet()
        word_suffix = model.get("end_of_word_suffix") or ""
        self._byte_of = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocabulary[char + word_suffix] for char in alphabet], np.int32
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        delimiters = set(string.punctuation + "\n").difference(*self._special_ids)
        self._ends_letters = np.isin(
            np.arange(256), [ord(delimiter) for delimiter in delimiters]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = self._words(texts)
        return words.join(self._encode_words(words.distinct))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token ids."""
        words = self._words(texts)
        return words.total(
            self._encode_words(words.distinct).value_lengths().to_numpy()
        )

    def _words(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words at boundaries that neither normalization nor a pre-token can cross.

        Splits occur before the last space preceding a word, after a single newline, and between a letter and a
        following delimiter (punctuation or newline).
        """
        data, offsets = get_utf8_buffers(texts)
        next_is_non_space = np.roll(~_IS_WHITESPACE_LEAD_BYTE[data], -1)
        next_is_non_space[offsets[offsets > 0] - 1] = False
        prev_bytes = np.roll(data, 1)
        is_single_newline = (
            (data == 0x0A)
            & next_is_non_space
            & (prev_bytes > 0x20)
            & (prev_bytes < 0x7F)
        )
        ends_word = self._ends_letters[data] & _IS_LETTER[prev_bytes]
        return TokenizedTexts.cut(
            data,
            offsets,
            (data == 0x20) & next_is_non_space
            | np.roll(is_single_newline, 1)
            | ends_word,
        )

    def _pre_tokens(self, word: str) -> list[bytes]:
        """Normalize and pre-tokenize a word with the tokenizer's own components, to match its Unicode version."""
        if word in self._special_ids:
            return [word.encode()]
        if self._special.search(word):
            return [
                token
                for part in self._special.split(word)
                for token in self._pre_tokens(part)
            ]
        normalized = self._normalizer.normalize_str(word) if self._normalizer else word
        tokens = self._pre_tokenizer.pre_tokenize_str(normalized)
        return [token.translate(self._byte_of).encode("latin-1") for token, _ in tokens]

    def _plain_pre_tokens(self, words: pa.Array) -> pa.Array:
        """Convert each plain word to one pre-token, left-trimming and lowercasing if the tokenizer does so to a probe."""
        (probe,) = self._pre_tokens(" A")
        words = words if probe.startswith(b" ") else pc.ascii_ltrim(words, " ")
        return words if probe.endswith(b"A") else pc.utf8_lower(words)

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        special_indices = pc.index_in(
            pre_tokens, pa.array(list(self._special_ids), pa.large_string())
        )
        data, offsets = get_utf8_buffers(
            pc.if_else(special_indices.is_valid(), "?", pre_tokens)
        )
        symbols = self._byte_ids[data]
        last_indices = offsets[1:] - 1
        special_ids = pa.array(list(self._special_ids.values()), pa.int32()).take(
            special_indices
        )
        symbols[last_indices] = pc.coalesce(
            special_ids, pa.array(self._last_byte_ids[data[last_indices]])
        ).to_numpy()
        return self._rules.apply(symbols, offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._merge(self._plain_pre_tokens(words.filter(is_plain)))
        other_pre_tokens = [
            self._pre_tokens(word) for word in words.filter(~is_plain).to_pylist()
        ]
        merged = self._merge(
            pa.array(list(chain.from_iterable(other_pre_tokens)), pa.large_string())
        )
        other_ids = concat_list_groups(
            merged, lengths_to_offsets([len(tokens) for tokens in other_pre_tokens])
        )
        input_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(input_order)
