"""Document-level text features that separate prose from lists, spam and noise in any space-delimited language.

Counts are log-transformed and ratios are converted to smoothed log-odds, so both are roughly normally distributed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stakebook.llm.ragged import (
    TokenizedTexts,
    get_utf8_buffers,
    lengths_to_segment_ids,
)

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "full_stops",
    "commas",
    "symbols",
    "short_words",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
)

_SHORT_WORD_CHARS = 3

# ASCII character classes to count. Each character belongs to the first class that contains it.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, ".", ",", punctuation)
_BYTE_TO_CHAR_CLASS = np.uint8(
    [
        [char in char_class for char_class in (*_CHAR_CLASSES, char)].index(True)
        for char in map(chr, range(256))
    ]
)


def _log_odds(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return smoothed log-odds. Smoothing grows by 1% of ``total``, so a zero count scores similarly at any length."""
    smoothing = 0.5 + total / 100
    return np.log((count + smoothing) / (total - count + smoothing))


def _count_occurrences(
    text_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text ID, code and occurrence count of each distinct (text ID, code) pair."""
    pairs, counts = np.unique(text_ids << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Values are always finite and independent of the other texts."""

    def sum_per_text(ids: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(ids, weights, len(texts))

    data, offsets = get_utf8_buffers(texts)
    class_ids = _BYTE_TO_CHAR_CLASS[data]
    n_lower, n_upper, n_digits, n_full_stops, n_commas, n_symbols = (
        np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id in range(len(_CHAR_CLASSES))
    )
    n_bytes = np.diff(offsets)

    words = TokenizedTexts.split(texts)
    n_words = np.diff(words.offsets)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    codes = words.codes
    text_ids = lengths_to_segment_ids(n_words)
    word_text_ids, _, word_counts = _count_occurrences(text_ids, codes)
    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, word_text_ids, word_counts)
    n_adjacent_repeats = sum_per_text(
        text_ids[1:][(codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])]
    )

    in_same_text = text_ids[2:] == text_ids[:-2]
    trigrams = _encode_pairs(_encode_pairs(codes[:-2], codes[1:-1]), codes[2:])
    trigram_text_ids, _, trigram_counts = _count_occurrences(
        text_ids[2:][in_same_text], trigrams[in_same_text]
    )

    lines = TokenizedTexts.cut(data, offsets, np.roll(data == ord("\n"), 1))
    line_text_ids, line_codes, line_counts = _count_occurrences(
        lengths_to_segment_ids(np.diff(lines.offsets)), lines.codes
    )
    duplicate_line_bytes = (line_counts - 1) * pc.binary_length(
        lines.distinct
    ).to_numpy()[line_codes]

    statistics = {
        "words": np.log1p(n_words),
        "word_length": np.log((words.total(word_lengths) + 1) / (n_words + 1)),
        "words_per_line": np.log((n_words + 1) / (np.diff(lines.offsets) + 1)),
        "capitals": _log_odds(n_upper, n_lower + n_upper),
        "digits": _log_odds(n_digits, n_bytes),
        "full_stops": _log_odds(n_full_stops, n_bytes),
        "commas": _log_odds(n_commas, n_bytes),
        "symbols": _log_odds(n_symbols, n_bytes),
        "short_words": _log_odds(
            words.total(word_lengths <= _SHORT_WORD_CHARS), n_words
        ),
        "repeated_words": _log_odds(
            sum_per_text(word_text_ids, word_counts - 1), n_words
        ),
        "commonest_word": _log_odds(max_word_counts, n_words),
        "doubled_words": _log_odds(n_adjacent_repeats, n_words),
        "repeated_triples": _log_odds(
            sum_per_text(trigram_text_ids, trigram_counts - 1), n_words
        ),
        "repeated_lines": _log_odds(
            sum_per_text(line_text_ids, duplicate_line_bytes), n_bytes
        ),
    }
    return np.column_stack([statistics[name] for name in STATISTICS])
