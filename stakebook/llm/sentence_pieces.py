"""SentencePiece encoding and decoding of whole documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stakebook.llm.corpus import BATCH_BYTES, BATCH_BYTES, map_text_batches
from stakebook.llm.piece_lattice import PieceLattice
from stakebook.llm.ragged import (
    TokenizedTexts,
    get_utf8_buffers,
    lengths_to_offsets,
    iter_batch_slices,
)

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Sentinel bytes that never occur in UTF-8. During decoding, _CONTROL represents a control id, which ends a run of byte
# pieces, and _INVALID replaces the 0xFF byte piece, which would otherwise collide with _CONTROL.
_CONTROL, _INVALID = b"\xff", b"\xfe"


class PieceCodec:
    """A codec for a unigram or BPE model file, which is read on the driver.

    The SentencePiece library is only used to parse the model and normalise text. Pieces must not cross word boundaries
    or be user-defined; models trained with the default settings meet both requirements.
    """

    def __init__(self, path: str | Path):
        self._model = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id, piece in enumerate(map(model.id_to_piece, range(len(model)))):
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]).replace(_CONTROL, _INVALID))
            elif model.is_control(piece_id):
                surfaces.append(_CONTROL)
            elif model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                self._ids[piece] = piece_id
                surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self._ids
        ):
            raise ValueError(f"{path} has pieces that reach across words")
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._adds_mark = model.normalize("a").startswith(WORD_BOUNDARY_MARKER)

    @cached_property
    def _lattice(self) -> PieceLattice:
        """Build the lattice lazily, in the process that uses it.

        BPE models are detected by their integer scores (negated ranks); unigram log probabilities are fractional.
        """
        scores = dict(
            zip(self._ids, self._model.get_score(list(self._ids.values())), strict=True)
        )
        return PieceLattice(
            scores, merges=all(score.is_integer() for score in scores.values())
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_lattice"}

    def _ids_of(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids. Unknown characters use byte fallback if available, or else one unknown id per run."""
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self._model.unk_id()]:
                ids.append(self._model.unk_id())
        return ids

    def _marked_words(self, texts: pa.Array) -> TokenizedTexts:
        """Normalise the texts, which turns spaces into boundary markers, and split before each run of markers."""
        normalized = [self._model.normalize(text) for text in texts.to_pylist()]
        data, offsets = get_utf8_buffers(pa.array(normalized, pa.large_string()))
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_marker = (
            (data == first)
            & (np.roll(data, -1) == second)
            & (np.roll(data, -2) == third)
        )
        return TokenizedTexts.cut(data, offsets, is_marker & ~np.roll(is_marker, 3))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._marked_words(texts)
        order = pc.sort_indices(words.distinct).to_numpy()
        ids, offsets = [], [0]
        for pieces in self._lattice.split(
            words.distinct.take(order).to_numpy(zero_copy_only=False)
        ):
            ids += self._ids_of(pieces)
            offsets.append(len(ids))
        return words.join(
            pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())).take(
                np.argsort(order)
            )
        )

    def _text_of(self, raw: bytes, ids: pa.Array) -> str:
        """Decode ``raw``, stripping the leading space added by normalisation and replacing each invalid UTF-8 byte."""
        raw = raw.lstrip(_CONTROL)
        if self._adds_mark and raw.startswith(b" "):
            first_id = next(
                piece_id
                for piece_id in ids.to_numpy().tolist()
                if not self._model.is_control(piece_id)
            )
            raw = raw[
                self._model.id_to_piece(first_id).startswith(WORD_BOUNDARY_MARKER) :
            ]
        try:
            return raw.decode()
        except UnicodeDecodeError:
            escaped = "".join(
                part.decode(errors="surrogateescape") for part in raw.split(_CONTROL)
            )
            return re.sub(r"[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", escaped)

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text, or to None if the list is null or has a null or out-of-vocabulary id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._surfaces)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        surfaces_per_text = pa.ListArray.from_arrays(
            offsets, surfaces, mask=ids.is_null()
        )
        joined = pc.binary_join(surfaces_per_text, pa.scalar(b"", surfaces.type))
        return [
            None if raw is None else self._text_of(raw, row.values)
            for raw, row in zip(joined.to_pylist(), ids)
        ]


def encode_pieces(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add ``ids`` (without BOS or EOS) and ``round_trip``, which is true if decoding reproduces the text exactly.

    The round trip fails if normalisation changes the text, or if the text contains the word boundary marker, which
    decodes to a space. Each row is encoded independently, including duplicates, without a shuffle. Null or empty text
    yields no ids, and empty input yields an empty DataFrame.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [ids, pc.equal(pa.array(codec.decode(ids), texts.type), texts)]

    # Larger batches amortize the cost of the trie over more words.
    return map_text_batches(
        docs, encode_batch, "ids array<int>, round_trip boolean", 2 * BATCH_BYTES
    )


def decode_pieces(ids: Column | str, codec: PieceCodec) -> Column:
    """Decode an array of ids to text. The result is null if the array is null or has a null or out-of-vocabulary id."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch.offsets.to_numpy(), BATCH_BYTES // 4
            ):
                yield pa.array(codec.decode(batch[batch_slice]), pa.string())

    return decode(ids)
