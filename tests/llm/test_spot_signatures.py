"""Test spot signatures and the pruned similarity search against a pure-Python reference."""

import re
from itertools import combinations
from random import Random
from unicodedata import category

import pytest
from pyspark.sql import functions as F

from stakebook.llm.spot_signatures import (
    SpotSigs,
    with_next_document,
    fingerprint,
    fingerprint_similarity,
    pruned_jaccard,
    find_similar_fingerprints,
    with_fingerprints,
)
from tests.llm import texts
from tests.support.comparing import assert_rows_equal, get_executed_plan


def reference_signatures(text: str | None, spots: SpotSigs = SpotSigs()) -> frozenset:
    words = "".join(
        char if category(char)[0] in "LMN" else " " for char in (text or "").lower()
    ).split()
    has_no_anchors = set(spots.anchors).isdisjoint(words)
    next_words = []
    signatures = set()
    for word in reversed(words):
        if has_no_anchors or word in spots.anchors:
            signatures.add((word, *next_words[spots.distance - 1 :: spots.distance]))
        if word not in spots.anchors:
            next_words = [word, *next_words][: spots.distance * spots.chain_length]
    return frozenset(signatures or [text or ""])


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def test_chains_skip_anchors_and_truncate_at_end_of_text(spark):
    spots = SpotSigs(anchors=("a", "the", "to"), distance=2, chain_length=2)
    chains = [
        ("a", "went", "old"),
        ("to", "old", "early"),
        ("the", "old", "early"),
        ("a",),
    ]
    expected = F.sort_array(
        F.array(*(F.xxhash64(*map(F.lit, chain)) for chain in chains))
    )
    actual = spots.signatures(F.lit("A fox went to the big, old barn early: a hen!"))
    assert spark.range(1).select(actual == expected).first()[0]


@pytest.mark.parametrize("spots", [SpotSigs(), SpotSigs(distance=2, chain_length=3)])
def test_edge_case_fingerprints_match_only_when_signatures_match(spark, spots):
    rows = texts.make_edge_case_rows(
        "Home Shop Login. The cat is here",
        "the CAT is here!",
        "no-anchor words",
        "plain words only",
    )
    result_df = with_fingerprints(
        texts.with_conflicting_columns(texts.documents(spark, rows)), spots
    )
    cases = [
        (reference_signatures(row.text, spots), row) for row in result_df.collect()
    ]
    assert len(cases) == len(rows) and all(
        len(expected) == len(row.signatures) for expected, row in cases
    )
    for (left_expected, left_row), (right_expected, right_row) in combinations(
        cases, 2
    ):
        assert (left_expected == right_expected) == (
            left_row.fingerprint == right_row.fingerprint
        )
        assert len(left_expected & right_expected) == len(
            {*left_row.signatures} & {*right_row.signatures}
        )
    texts.assert_input_columns_preserved(result_df, "signatures", "fingerprint")
    assert not re.search("Exchange|Python", get_executed_plan(result_df))


@pytest.mark.parametrize("count", [0, 1, 2, 100])
def test_adjacent_document_fingerprint_similarity_with_null_and_duplicate_ids(
    spark, count
):
    text = texts.generate_prose(Random(1), 100)
    rows = texts.make_edge_case_rows(
        text, texts.apply_random_edits(Random(2), text, 10)
    )[::-1][:count]
    sorted_rows = sorted(
        ((doc_id is not None, doc_id, text or "") for doc_id, text in rows),
        reverse=True,
    )
    expected = [
        (
            doc_id,
            text,
            next_text,
            jaccard(reference_signatures(text), reference_signatures(next_text)),
        )
        for (_, doc_id, text), (_, _, next_text) in zip(
            sorted_rows, sorted_rows[1:] + sorted_rows[:1]
        )
    ]
    similarity = fingerprint_similarity(
        fingerprint("signatures"), fingerprint("next_signatures")
    )
    assert_rows_equal(
        with_next_document(texts.documents(spark, rows)).select(
            "doc_id", "text", "next_text", similarity
        ),
        expected,
    )


def test_pruning_keeps_pair_at_exact_threshold(spark):
    left = F.lit([1, 2, 3, 4, 5])
    similarities = [
        pruned_jaccard(left, F.lit(right), 0.8)
        for right in ([1, 2, 3, 4], [1, 2, 3], [1, 2, 3, 4, 6])
    ]
    assert_rows_equal(
        spark.range(1).select(*similarities, pruned_jaccard(left, F.lit([9]))),
        [(0.8, None, None, 0.0)],
    )


@pytest.mark.parametrize("threshold", [0.44, 0.8])
def test_similarity_search_matches_brute_force(spark, cluster_like, threshold):
    rng = Random(5)
    originals = [texts.generate_prose(rng, length) for length in (12, 30, 60, 61, 200)]
    variants = [
        texts.apply_random_edits(rng, text, rng.randint(0, 4))
        for text in originals * 16
    ]
    truncated = [text[: int(len(text) * rng.uniform(0.5, 1))] for text in variants]
    fingerprints_df = with_fingerprints(
        texts.documents(
            spark, enumerate([*variants, *truncated, *originals[:1] * 60, None])
        )
    )
    signature_sets = {
        row.fingerprint: reference_signatures(row.text)
        for row in fingerprints_df.collect()
    }
    all_pairs = [
        (a, b, jaccard(signature_sets[a], signature_sets[b]))
        for a, b in combinations(sorted(signature_sets), 2)
    ]
    expected = [pair for pair in all_pairs if pair[2] >= threshold]
    assert len(expected) > 100
    assert_rows_equal(find_similar_fingerprints(fingerprints_df, threshold), expected)


def test_empty_input_returns_no_pairs(spark):
    assert find_similar_fingerprints(
        with_fingerprints(texts.documents(spark, []))
    ).isEmpty()
