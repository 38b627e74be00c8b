"""Test that sequence packing preserves all token IDs, respects every limit, and leaves little padding."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stakebook.llm import packing
from stakebook.llm.byte_pairs import BytePairEncoder
from stakebook.llm.packing import (
    SequenceLimits,
    bin_pack,
    pack_conversations,
    pack_documents,
    pack_examples,
)
from stakebook.llm.queries import (
    INSTRUCTION_LIMITS,
    PACKING_TOKENIZER,
    packed_conversations,
    packed_documents,
)
from tests.llm import texts
from tests.support.building import read_table
from tests.support.comparing import assert_rows_equal, get_executed_plan


@pytest.fixture(scope="module")
def encoder(vocabularies):
    return BytePairEncoder(vocabularies / PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def pieces_of(vocabularies):
    tokenizer = Tokenizer.from_file(str(vocabularies / PACKING_TOKENIZER))

    def split_into_chunks(text, chunk_size):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        return [
            (start, len(ids), ids[start : start + chunk_size].tobytes())
            for start in range(0, len(ids), chunk_size)
        ]

    return split_into_chunks


def assert_contiguous_sequences(rows) -> list[list]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    return list(sequences.values())


def assert_within_limits(rows, limits: SequenceLimits) -> None:
    for sequence in assert_contiguous_sequences(rows):
        assert (
            sum(row.length for row in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(row.loss_tokens or 0 for row in sequence) <= limits.loss_tokens


def test_examples_with_complementary_demands_share_a_sequence():
    demands = np.array([[5, 1, 5]] * 3 + [[5, 1, 1]] * 3)
    sequence_ids, _ = bin_pack(demands, np.array([10, 4, 6]))
    assert sorted(sequence_ids[:3]) == sorted(sequence_ids[3:]) == [0, 1, 2]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 20), st.just(1), st.integers(0, 12)), min_size=1)
)
def test_bin_pack_greedily_selects_fitting_example_with_largest_dot_product(examples):
    demands = np.array(examples)
    capacity = np.array([20, 4, 12])
    sequence_ids, offsets = bin_pack(demands, capacity)
    weighted_demands = demands / capacity * (demands / capacity).sum(axis=0)
    order = np.lexsort((offsets, sequence_ids))
    sequence_id, remaining = 0, capacity
    for step, example in enumerate(order):
        if not (demands[order[step:]] <= remaining).all(axis=1).any():
            sequence_id, remaining = sequence_id + 1, capacity
        dot_products = {
            i: weighted_demands[i] @ (remaining / capacity)
            for i in order[step:]
            if (demands[i] <= remaining).all()
        }
        assert dot_products[example] == pytest.approx(max(dot_products.values()))
        assert (sequence_ids[example], offsets[example]) == (
            sequence_id,
            capacity[0] - remaining[0],
        )
        remaining = remaining - demands[example]


def test_each_token_of_edge_case_rows_is_in_exactly_one_chunk(
    spark, encoder, pieces_of
):
    rows = texts.make_edge_case_rows()
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=50)
    packed = pack_documents(
        texts.with_conflicting_columns(texts.documents(spark, rows)), encoder, limits
    ).collect()
    assert_within_limits(packed, limits)
    expected = [
        (doc_id, *chunk) for doc_id, text in rows for chunk in pieces_of(text, 50)
    ]
    assert_rows_equal(
        [(row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in packed],
        expected,
    )
    assert pack_documents(texts.documents(spark, []), encoder).isEmpty()


def test_packing_is_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_EXAMPLES", 100)
    examples = spark.range(900).selectExpr(
        "id",
        "id * 37 % 400 + 1 AS length",
        "id * 37 % 400 DIV (id % 5 + 1) loss_tokens",
    )
    limits = SequenceLimits(tokens=512, segments=5, loss_tokens=400)
    packed = pack_examples(examples, ["id"], limits).collect()
    assert_within_limits(packed, limits)
    assert len({row.sequence_id >> 32 for row in packed}) == 10
    assert_rows_equal(
        pack_examples(examples.orderBy("length").repartition(3), ["id"], limits), packed
    )


def test_unpackable_examples_have_null_sequence_id(spark):
    rows = [
        (1, 4, None),
        (1, 4, None),
        (None, 2, 2),
        (2, 11, 0),
        (3, 6, 6),
        (4, None, 1),
        (5, -1, 0),
    ]
    examples = texts.with_conflicting_columns(
        spark.createDataFrame(rows, "id int, length int, loss_tokens int")
    )
    packed = pack_examples(
        examples, ["id"], SequenceLimits(tokens=10, segments=3, loss_tokens=5)
    )
    assert_rows_equal(
        packed.select("id", "sequence_id"),
        [(1, 0), (1, 0), (None, 0), *((key, None) for key in (2, 3, 4, 5))],
    )
    texts.assert_input_columns_preserved(packed, "sequence_id", "offset")


def test_only_assistant_turns_count_as_loss_tokens(spark, encoder):
    # Synthetic chat turns.
    turns = [
        (1, "user", "a b c"),
        (1, "assistant", "d e"),
        (2, "assistant", "a b"),
        (3, None, None),
        (4, "user", "a " * 20),
    ]
    turns = spark.createDataFrame(turns, "conv_id bigint, role string, text string")
    packed = {
        row.conv_id: row
        for row in pack_conversations(
            turns, encoder, SequenceLimits(16, 4, 5)
        ).collect()
    }
    assert [
        (packed[conv_id].length, packed[conv_id].loss_tokens) for conv_id in (1, 2, 3)
    ] == [(7, 3), (3, 3), (1, 0)]
    assert (
        packed[1].sequence_id != packed[2].sequence_id and packed[4].sequence_id is None
    )


def test_pack_conversations_handles_duplicate_turns_null_ids_column_conflicts_and_empty_input(
    spark, encoder
):
    # Synthetic chat turns.
    rows = [
        *[(1, "assistant", "a b")] * 2,
        (None, "user", "a"),
        (None, "assistant", None),
    ]
    turns = texts.with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id bigint, role string, text string")
    )
    assert_rows_equal(
        pack_conversations(turns, encoder), [(1, 6, 6, 0, 0), (None, 3, 1, 0, 6)]
    )
    assert pack_conversations(turns.limit(0), encoder).isEmpty()


def test_loss_token_limit_is_binding_constraint_for_sample_conversations(
    spark, sample, vocabularies
):
    packed = packed_conversations(spark, sample).collect()
    limits = INSTRUCTION_LIMITS
    assert_rows_equal(
        [row[:1] for row in packed],
        {(turn["conv_id"],) for turn in read_table(sample, "conversations")},
    )
    assert_within_limits(packed, limits)
    assert (
        sum(
            row.loss_tokens / limits.loss_tokens - row.length / limits.tokens
            for row in packed
        )
        > 0
    )
    min_sequences = np.ceil(sum(row.loss_tokens for row in packed) / limits.loss_tokens)
    assert len(assert_contiguous_sequences(packed)) <= min_sequences + 1


def test_sample_documents_pack_with_little_padding_in_one_shuffle(
    spark, sample, pieces_of
):
    packed = packed_documents(spark, sample)
    expected = [
        (doc["doc_id"], start, len(ids) // 4, zlib.crc32(ids), doc_tokens)
        for doc in read_table(sample, "documents")
        for start, doc_tokens, ids in pieces_of(doc["text"], 1024)
    ]
    rows = packed.collect()
    assert_rows_equal([row[:5] for row in rows], expected)
    lengths = [
        sum(row.length for row in sequence)
        for sequence in assert_contiguous_sequences(rows)
    ]
    assert max(lengths) <= 1024 and np.mean(lengths) > 0.99 * 1024
    plan = get_executed_plan(packed)
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (1, 1)
