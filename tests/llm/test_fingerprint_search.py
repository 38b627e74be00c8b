"""Test fingerprint clustering against a brute-force, all-pairs reference implementation in plain Python."""

from collections import Counter
from random import Random

import pytest

from stakebook.llm.fingerprint_search import cluster_by_fingerprint
from stakebook.llm.queries import document_fingerprint_classes
from stakebook.llm.spot_signatures import SpotSigs
from tests.llm import texts
from tests.llm.test_spot_signatures import jaccard, reference_signatures
from tests.support.building import read_table
from tests.support.comparing import assert_rows_equal

SINGLE_WORD_SPOTSIGS = SpotSigs(anchors=("the",), chain_length=1)


def reference_clusters(
    rows: list[tuple], threshold: float = 0.8, spots: SpotSigs = SpotSigs()
) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    doc_signatures = [
        (doc_id, reference_signatures(text, spots)) for doc_id, text in sorted_rows
    ]
    doc_counts = Counter(sig for _, sig in doc_signatures)
    first_id = {sig: doc_id for doc_id, sig in reversed(doc_signatures)}
    neighbors = {
        sig: [other for other in doc_counts if jaccard(sig, other) >= threshold]
        for sig in doc_counts
    }
    root_of, cluster_sizes = {}, Counter()
    for root in doc_counts:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in root_of:
                root_of[node] = root
                cluster_sizes[root] += doc_counts[node]
                stack += neighbors[node]
    degrees = {
        sig: sum(doc_counts[other] for other in neighbors[sig]) - 1
        for sig in doc_counts
    }
    return [
        (
            doc_id,
            first_id[root_of[sig]],
            degrees[sig],
            cluster_sizes[root_of[sig]],
            first_id[sig],
        )
        for doc_id, sig in doc_signatures
    ]


def make_anchored_text(*words: object) -> str:
    return " ".join(f"the {word}" for word in words)


@pytest.mark.parametrize("threshold", [0.44, 0.8])
def test_clusters_near_duplicates_and_edge_cases_across_many_partitions(
    spark, cluster_like, threshold
):
    rng = Random(5)
    originals = [texts.generate_prose(rng, length) for length in (12, 30, 60, 61, 200)]
    variants = [
        texts.apply_random_edits(rng, text, rng.randint(0, 4))
        for text in originals * 24
    ]
    truncated = [text[: int(len(text) * rng.uniform(0.5, 1))] for text in variants]
    rows = texts.make_edge_case_rows(*variants, *truncated, *originals[:1] * 60)
    docs = texts.with_conflicting_columns(texts.documents(spark, rows))
    assert_rows_equal(
        cluster_by_fingerprint(docs, threshold, lane_nodes=4),
        reference_clusters(rows, threshold),
    )


def test_clusters_chains_and_near_duplicates_at_threshold_boundary(spark):
    chain = [make_anchored_text(*range(start, start + 9)) for start in range(40)]
    directly_linked = [
        make_anchored_text(*"abcdefgh", suffix) for suffix in ("a1", "a2", "a3")
    ]
    below_threshold = [make_anchored_text(*"ijkl", suffix) for suffix in ("b1", "b2")]
    transitively_linked = [
        make_anchored_text(*"mnop", *suffix) for suffix in (["c1"], ["c2"], [])
    ]
    rows = list(
        enumerate([*chain, *directly_linked, *below_threshold, *transitively_linked])
    )
    expected = reference_clusters(rows, spots=SINGLE_WORD_SPOTSIGS)
    assert {row[1:4:2] for row in expected[:40]} == {(0, 40)}
    assert [row[1:3] for row in expected[40:]] == [
        *[(40, 2)] * 3,
        (43, 0),
        (44, 0),
        (45, 1),
        (45, 1),
        (45, 2),
    ]
    assert_rows_equal(
        cluster_by_fingerprint(
            texts.documents(spark, rows), spots=SINGLE_WORD_SPOTSIGS
        ),
        expected,
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert cluster_by_fingerprint(texts.documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_fingerprint(texts.documents(spark, []), threshold=0)


def test_sample_document_clusters_match_reference(spark, sample):
    expected = reference_clusters(
        [(doc["doc_id"], doc["text"]) for doc in read_table(sample, "documents")]
    )
    assert any(
        class_id != representative for _, class_id, _, _, representative in expected
    )
    assert_rows_equal(document_fingerprint_classes(spark, sample), expected)
