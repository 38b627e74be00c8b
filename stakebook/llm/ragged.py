"""Ragged array utilities: variable-length sequences stored as a flat array plus start offsets."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Non-ASCII whitespace and punctuation from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_batch_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences totalling at most ``max_elements``. A longer sequence is its own batch."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, side="right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of ``texts``, and their offsets. The array must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so that expensive operations run once per distinct word.

    Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
    ) -> TokenizedTexts:
        """Split the output of ``get_utf8_buffers`` before each byte flagged in ``is_word_start``, keeping all bytes."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase the texts and tokenize them on whitespace and punctuation."""
        return cls.at_ascii_marks(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
            )
        )

    @classmethod
    def at_ascii_marks(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize the texts on non-alphanumeric ASCII characters."""
        data, text_offsets = get_utf8_buffers(texts)
        word_mask = _IS_WORD_BYTE[data]
        filtered_offsets = text_offsets - np.searchsorted(
            np.flatnonzero(~word_mask), text_offsets
        )
        return cls.cut(
            data[word_mask], filtered_offsets, ~np.roll(word_mask, 1)[word_mask]
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per distinct word, over the words of each text."""
        return np.diff(lengths_to_offsets(word_values[self.codes])[self.offsets])

    def join(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate ``word_lists``, which has one list per distinct word, over the words of each text."""
        return concat_list_groups(word_lists.take(self.codes), self.offsets)


def concat_list_groups(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
