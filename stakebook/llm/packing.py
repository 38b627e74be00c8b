"""Pack examples into training sequences subject to multiple capacity limits.

Each example consumes tokens, one segment and loss tokens, and a sequence has a limit on each. This is vector bin
packing, solved here with the dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011):
repeatedly add the example whose demand vector has the largest dot product with the sequence's remaining capacity.

Examples are hash-partitioned by key into pools, which are packed independently. This bounds per-task memory, spreads a
very large source or document across all pools, and makes the result independent of input partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stakebook.llm.byte_pairs import BytePairEncoder
from stakebook.llm.corpus import map_text_batches
from stakebook.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from stakebook.llm.token_counts import count_tokens

POOL_EXAMPLES = 8192

# Used only to size the pools, to avoid tokenizing the corpus twice. A token is at least one byte, so in the worst case
# a pool is three times its target size.
_ESTIMATED_BYTES_PER_TOKEN = 3


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"limits must be positive: {self}")


def bin_pack(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each row of ``demands`` a sequence index and an offset in the first dimension.

    No row may exceed ``capacity``. Dimensions are normalized by capacity and weighted by total demand, so the most
    constrained one dominates. Examples with equal demands are interchangeable, so only distinct vectors are scored.
    """
    unique_demands, group_ids, pending_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(group_ids, kind="stable")
    queue_ends = np.cumsum(pending_counts)
    weighted_demands = unique_demands * (
        demands.sum(axis=0) / capacity.astype(float) ** 3
    )
    demands_by_dim = np.ascontiguousarray(unique_demands.T)
    sequences = np.empty(len(demands), np.int64)
    offsets = np.empty(len(demands), np.int64)
    sequence, remaining_capacity = 0, capacity
    for _ in range(len(demands)):
        fits = (demands_by_dim <= remaining_capacity[:, None]).all(axis=0) & (
            pending_counts > 0
        )
        if not fits.any():
            sequence = sequence + 1
            remaining_capacity = capacity
            fits = pending_counts > 0
        best_group = np.where(fits, weighted_demands @ remaining_capacity, -1).argmax()
        example_idx = queue[queue_ends[best_group] - pending_counts[best_group]]
        sequences[example_idx], offsets[example_idx] = (
            sequence,
            capacity[0] - remaining_capacity[0],
        )
        pending_counts[best_group] -= 1
        remaining_capacity = remaining_capacity - unique_demands[best_group]
    return sequences, offsets


def _pack_pool(
    pool_id: int, examples: pa.StructArray, key: Sequence[str], limits: SequenceLimits
) -> pa.Table:
    sort_keys = pa.table(
        {column: examples.field(column) for column in (*key, "length", "loss_tokens")}
    )
    examples = examples.take(
        pc.sort_indices(
            sort_keys, [(column, "ascending") for column in sort_keys.column_names]
        )
    )
    length = examples.field("length").fill_null(-1).to_numpy()
    demands = np.column_stack(
        [length, np.ones_like(length), examples.field("loss_tokens").fill_null(0)]
    )
    capacity = np.array(astuple(limits))
    is_valid = ((demands >= 0) & (demands <= capacity)).all(axis=1)
    sequences, offsets = np.zeros((2, len(demands)), np.int64)
    sequences[is_valid], offsets[is_valid] = bin_pack(demands[is_valid], capacity)
    sequence_ids = pa.array((pool_id << 32) + sequences, mask=~is_valid)
    offsets = pa.array(offsets, mask=~is_valid)
    return pa.table(
        {"example": examples, "sequence_id": sequence_ids, "offset": offsets}
    )


def pack_examples(
    examples: DataFrame,
    key: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    expected_rows: int | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to examples with ``length`` and ``loss_tokens`` columns.

    Examples in a sequence are contiguous from offset 0. Every row is packed, including duplicates. ``key`` partitions
    rows into pools and breaks ties, so it should be nearly unique. Null ``loss_tokens`` is treated as 0. Examples with
    a null length, or a demand that is negative or over its limit, are returned with null in both new columns.
    Pass ``expected_rows`` to avoid counting the input; an estimate is sufficient.
    """
    placement_schema = StructType.fromDDL("sequence_id bigint, offset bigint")
    examples = examples.drop(*placement_schema.names)
    num_pools = (
        1
        + (examples.count() if expected_rows is None else expected_rows)
        // POOL_EXAMPLES
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_pool(
            group["pool"][0].as_py(), group["example"].combine_chunks(), key, limits
        )

    return (
        examples.select(
            F.pmod(F.xxhash64(*key), F.lit(num_pools)).alias("pool"),
            F.struct("*").alias("example"),
        )
        .groupBy("pool")
        .applyInArrow(
            pack_group,
            StructType([StructField("example", examples.schema), *placement_schema]),
        )
        .select("example.*", *placement_schema.names)
    )


def _chunk_texts(
    texts: pa.Array, encoder: BytePairEncoder, size: int, end_id: int
) -> list[pa.Array]:
    encoded = encoder.encode(texts)
    token_ids = np.insert(
        encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
    ).astype("<u4")
    doc_tokens = encoded.value_lengths().to_numpy() + 1
    chunk_counts = -(-doc_tokens // size)
    starts = lengths_to_offsets(doc_tokens)[
        lengths_to_segment_ids(chunk_counts)
    ] + size * concat_ranges(0, chunk_counts)
    chunks = pa.array(
        [chunk.tobytes() for chunk in np.split(token_ids, starts[1:])], pa.binary()
    )
    return [
        doc_tokens,
        pa.ListArray.from_arrays(lengths_to_offsets(chunk_counts), chunks),
    ]


def chunk_documents(
    docs: DataFrame,
    encoder: BytePairEncoder,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks only if it exceeds one sequence.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``loss_tokens`` (equal to
    ``length``), ``doc_tokens`` and ``ids`` (little-endian uint32). Null or empty text yields only the end token.
    """
    chunk_size = min(limits.tokens, limits.loss_tokens)
    chunk_batch = partial(_chunk_texts, encoder=encoder, size=chunk_size, end_id=end_id)
    length = (F.octet_length("ids") / 4).cast("bigint")
    return (
        map_text_batches(
            docs.select("doc_id", "text"),
            chunk_batch,
            "doc_tokens bigint, pieces array<binary>",
        )
        .select(
            "doc_id", "doc_tokens", F.posexplode_outer("pieces").alias("number", "ids")
        )
        .withColumns(
            {
                "start": F.col("number").cast("bigint") * chunk_size,
                "length": length,
                "loss_tokens": length,
            }
        )
        .select("doc_id", "start", "length", "loss_tokens", "doc_tokens", "ids")
    )


def estimate_chunk_count(
    docs: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> int:
    """Estimate the number of chunks ``chunk_documents`` produces from the documents' byte sizes."""
    num_docs, total_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    return num_docs + total_bytes // (
        _ESTIMATED_BYTES_PER_TOKEN * min(limits.tokens, limits.loss_tokens)
    )


def pack_documents(
    docs: DataFrame,
    encoder: BytePairEncoder,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 0,
) -> DataFrame:
    """Split documents with ``chunk_documents`` and pack the chunks with ``pack_examples``.

    Every token is assigned to exactly one sequence. Duplicate rows are all packed, extra columns are dropped, and empty
    input produces no rows.
    """
    chunks = chunk_documents(docs, encoder, limits, end_id)
    return pack_examples(
        chunks, ["doc_id", "start", "ids"], limits, estimate_chunk_count(docs, limits)
    )


def pack_conversations(
    turns: DataFrame,
    encoder: BytePairEncoder,
    limits: SequenceLimits = SequenceLimits(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Pack whole conversations, given one row per turn with ``conv_id``, ``role`` and ``text``.

    Each turn consumes its tokens plus one end token, and only ``trained_role`` turns contribute to the loss.
    Conversations are never split, so one that exceeds a limit gets a null ``sequence_id``. Duplicate turns are all
    counted, null text is treated as empty, and turns with a null ``conv_id`` form a single conversation. Extra columns
    are dropped, and empty input produces no rows.
    """
    turn_tokens = F.col("n_tokens") + 1
    examples = (
        count_tokens(turns.select("conv_id", "role", "text"), encoder)
        .groupBy("conv_id")
        .agg(
            F.sum(turn_tokens).alias("length"),
            F.sum(
                F.when(F.col("role") == trained_role, turn_tokens).otherwise(0)
            ).alias("loss_tokens"),
        )
    )
    return pack_examples(
        examples, ["conv_id"], limits, turns.select("conv_id").distinct().count()
    )
