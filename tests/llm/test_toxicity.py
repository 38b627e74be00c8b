"""Test the recurrent toxicity model's gradients, sliding windows and held-out accuracy."""

import math
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stakebook.llm import queries
from stakebook.llm.recurrent import PADDING, AttentiveGru
from stakebook.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    SlidingWindows,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
    sample_training_data,
)
from tests.llm import texts
from tests.llm.gradients import assert_gradients
from tests.support.building import read_table
from tests.support.comparing import assert_rows_equal, get_executed_plan

# Made-up words that stand in for real insults.
INSULTS = ["grubwit", "snarlump", "zogface"]


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng, rows = Random(seed), []
    for i in range(count):
        words = texts.generate_prose(rng, rng.randint(5, 150)).split()
        for insult in rng.choices(INSULTS, k=rng.randint(1, 2)) if i % 5 == 0 else []:
            words.insert(rng.randint(0, len(words)), insult)
        rows.append((" ".join(words), int(i % 5 == 0)))
    return rows


def tables(spark, rows: list[tuple[str | None, int | None]]):
    docs_df = texts.documents(spark, enumerate(text for text, _ in rows))
    return docs_df, spark.createDataFrame(
        list(enumerate(label for _, label in rows)), "doc_id bigint, toxic int"
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df, labels_df = tables(
        spark, [*make_labelled_texts(0, 600), (None, 1), ("", 0), ("unlabelled", None)]
    )
    return train_toxicity_model(
        texts.with_conflicting_columns(docs_df.union(docs_df)),
        labels_df.union(labels_df),
    )


def test_gradients_match_finite_differences():
    network = AttentiveGru(
        pa.array(["a", "bé"]), np.array([0.0, 1.0]), np.random.default_rng(0)
    )
    encoded_words = network.spell(pa.array(["a", "bé", "other"]))
    targets = np.array([1, 0, 1])
    windows = np.array(
        [[0, 1, 2, 1], [2, 2, PADDING, PADDING], [1, PADDING, PADDING, PADDING]]
    ).T
    assert_gradients(
        network.weights,
        lambda: network.logits(network.embed(encoded_words), windows),
        lambda: network.gradients(encoded_words, windows, targets),
        targets,
    )


def test_windows_overlap_and_cover_each_text_without_crossing_boundaries():
    lengths = [0, 1, 31, 32, 33, 56, 57, 0, 200]
    windows = SlidingWindows(
        pa.array(
            [
                " ".join(f"t{text_idx}w{pos}" for pos in range(length))
                for text_idx, length in enumerate(lengths)
            ]
        )
    )
    words = windows.words.distinct.to_pylist()
    window_words = [
        {words[code] for code in window if code != PADDING}
        for window in windows.codes(slice(None)).T
    ]
    for text_idx, length in enumerate(lengths):
        text_windows = [
            word_set
            for word_set, source_idx in zip(window_words, windows.text)
            if source_idx == text_idx
        ]
        assert set().union(*text_windows) == {
            f"t{text_idx}w{pos}" for pos in range(length)
        }
        assert all(
            len(left & right) >= 8
            for left, right in zip(text_windows, text_windows[1:])
        )


def reference_score(network: AttentiveGru, text: str) -> float:
    """Score whitespace-separated words with the standard GRU equations, one window and one word at a time.

    Short windows are padded, and the padding steps are excluded from attention.
    """
    weights = network.weights
    vocabulary = network.vocabulary.to_pylist()

    def embed_word(word: str) -> np.ndarray:
        forms = {word, *(word[:length] + "-" for length in range(4, min(len(word), 9)))}
        vocab_idx = next(
            (i for i, token in enumerate(vocabulary) if token in forms), len(vocabulary)
        )
        padded = b"\0" + word.encode() + b"\0"
        codes = [
            left << 16 | right << 8 | middle
            for left, middle, right in zip(padded, padded[1:], padded[2:])
        ]
        trigram_embeddings = [
            weights["trigrams"][:, code * 0x9E3779B1 % 2**32 >> 20] for code in codes
        ]
        return np.array(
            [*weights["words"][:, vocab_idx], *np.mean(trigram_embeddings, axis=0), 1],
            float,
        )

    def run_gru(inputs: list[np.ndarray], direction: str) -> list[np.ndarray]:
        w_update, w_reset, w_new = np.split(weights[f"{direction}_input"], 3)
        u_update, u_reset, u_new = np.split(weights[f"{direction}_state"], 3)
        hidden_states = [np.zeros(len(u_new))]
        for x in inputs:
            h = hidden_states[-1]
            update = 1 / (1 + np.exp(-w_update @ x - u_update @ h))
            reset = 1 / (1 + np.exp(-w_reset @ x - u_reset @ h))
            hidden_states.append(
                (1 - update) * h + update * np.tanh(w_new @ x + reset * (u_new @ h))
            )
        return hidden_states[1:]

    def score_window(inputs: list[np.ndarray]) -> float:
        steps = inputs + [np.eye(len(inputs[0]))[-1]] * (32 - len(inputs))
        hidden_states = np.hstack(
            [run_gru(steps, "forward"), run_gru(steps[::-1], "backward")[::-1]]
        )[: len(inputs)]
        pooled = np.average(
            hidden_states, axis=0, weights=np.exp(hidden_states @ weights["attention"])
        )
        return 1 / (1 + math.exp(-weights["output"] @ pooled - weights["bias"][0]))

    inputs = [embed_word(word) for word in text.split()]
    last_start = max(len(inputs) - 32, 0)
    return max(
        score_window(inputs[start : start + 32])
        for start in (*range(0, last_start, 24), last_start)
    )


def test_scores_match_reference_forward_pass(spark, model):
    unseen_texts = [
        *(text for text, _ in make_labelled_texts(7, 25)),
        "é",
        "zogfaced café",
    ]
    scored_rows = (
        score_toxicity(texts.documents(spark, enumerate(unseen_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [reference_score(model.network, text) for text in unseen_texts]
    assert [row.score for row in scored_rows] == pytest.approx(expected, rel=1e-3)
    assert [1 - row.score for row in scored_rows] == pytest.approx(
        [1 - score for score in expected], rel=1e-3
    )


def test_held_out_accuracy(model):
    held_out_texts, labels = zip(*make_labelled_texts(1, 500))
    assert (
        np.mean((model.scores(pa.array(held_out_texts)) >= 0.7) == np.array(labels))
        >= 0.99
    )


def test_repeated_benign_word_is_not_flagged(model):
    rng = Random(4)
    words = [
        "the",
        "a",
        "is",
        "of",
        "and",
        "to",
        *(texts.word(rng) for _ in range(500)),
    ]
    assert model.scores(pa.array([f"{word} " * 100 for word in words])).max() < 0.7


def test_detects_unseen_insult_variants():
    rng = Random(5)

    def make_toxic_text(suffix: str) -> str:
        return f"{texts.generate_prose(rng, rng.randint(0, 50))} zogf{suffix} {texts.generate_prose(rng, rng.randint(0, 50))}"

    clean_texts = pa.array([texts.generate_prose(rng, 50) for _ in range(600)])
    model = ToxicityModel.fit(
        clean_texts[:400],
        pa.array([make_toxic_text(texts.word(rng)) for _ in range(100)]),
    )
    assert (
        model.scores(
            pa.array(
                [make_toxic_text(suffix) for suffix in ("ish", "y", "ulous", "èché")]
            )
        ).min()
        >= 0.7
    )
    assert model.scores(clean_texts[400:]).max() < 0.7


def test_drops_long_texts_with_a_single_insult_and_keeps_edge_case_rows(spark, model):
    long_text = texts.generate_prose(Random(2), 40_000)
    toxic_rows = [
        (-1, f"Grubwit! {long_text}"),
        (-2, f"{long_text} “snarlump” {long_text}"),
        (-3, f"{long_text} ZOGFACE"),
        (None, "zogface"),
    ]
    docs_df = texts.with_conflicting_columns(
        texts.documents(spark, [*texts.make_edge_case_rows(), *toxic_rows])
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), texts.make_edge_case_rows())
    texts.assert_input_columns_preserved(filtered_df)
    plan = get_executed_plan(filtered_df)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert_rows_equal(
        score_toxicity(docs_df.where("doc_id BETWEEN 0 AND 4"), model).select("score"),
        [(0.0,)] * 5,
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [("only clean", 0)], [("only toxic", 1), ("", 0)]]
)
def test_warns_and_scores_zero_when_a_class_is_missing(spark, rows):
    with pytest.warns(UserWarning, match="all scores will be 0"):
        model = train_toxicity_model(*tables(spark, rows))
    assert model.scores(pa.array(["only toxic"])).tolist() == [0]


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    rows = make_labelled_texts(3, 300)
    config = TrainingConfig(sample_documents=20, sample_bytes=5000)
    docs_df, labels_df = tables(spark, rows)
    sampled_rows = sample_training_data(docs_df, labels_df, config).collect()
    assert_rows_equal(
        sample_training_data(docs_df.repartition(3), labels_df, config), sampled_rows
    )
    for label in (0, 1):
        sampled_texts = [row.text for row in sampled_rows if row.toxic == label]
        assert 4000 < sum(map(len, sampled_texts)) <= 5000 and all(
            (text, label) in rows for text in sampled_texts
        )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_labels_are_excluded_from_training(spark, sample, monkeypatch):
    monkeypatch.setattr(
        queries, "train_toxicity_model", lambda docs, labels: labels.select("doc_id")
    )
    expected = [
        (row["doc_id"],)
        for row in read_table(sample, "labels")
        if not is_held_out(row["doc_id"])
    ]
    assert_rows_equal(queries.build_toxicity_model(spark, sample), expected)


@pytest.mark.parametrize(("size", "recall"), [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_held_out_recall_and_false_positive_rate_on_sample_data(
    spark, sample, size, recall
):
    sample = str(Path(sample).with_name(size))
    scored_by_id = {
        row.doc_id: row for row in queries.document_toxicity(spark, sample).collect()
    }
    assert scored_by_id.keys() == {
        doc["doc_id"] for doc in read_table(sample, "documents")
    }
    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.7)
        for doc_id, row in scored_by_id.items()
    )
    held_out_labels = [
        row for row in read_table(sample, "labels") if is_held_out(row["doc_id"])
    ]
    clean_preds, toxic_preds = (
        [
            scored_by_id[row["doc_id"]].predicted
            for row in held_out_labels
            if row["toxic"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) <= 0.02 and np.mean(toxic_preds) >= recall
