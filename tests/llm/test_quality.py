"""Test the quality classifier against reference formulas and held-out labels."""

import math
import re
import zlib
from collections import Counter
from itertools import pairwise
from random import Random
from string import ascii_letters, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stakebook.llm.corpus import read_table
from stakebook.llm.quality import (
    Shrinkage,
    score_quality,
    train_quality_model,
    with_statistics,
)
from stakebook.llm.queries import document_quality
from stakebook.llm.text_statistics import compute_text_statistics
from tests.llm import texts
from tests.support.comparing import assert_rows_equal


def reference_statistics(text: str) -> list[float]:
    def log_odds(count: int, total: int) -> float:
        return math.log(
            (count + 0.5 + total / 100) / (total - count + 0.5 + total / 100)
        )

    def count_chars(charset: str) -> int:
        return sum(char in charset for char in text)

    words = re.findall(r"[^\W_]+", text.lower())
    lines = re.findall(r".*\n|.+", text)
    num_bytes = len(text.encode())
    num_words = len(words)
    trigrams = list(zip(words, words[1:], words[2:]))
    return [
        math.log(num_words + 1),
        math.log((len("".join(words)) + 1) / (num_words + 1)),
        math.log((num_words + 1) / (len(lines) + 1)),
        log_odds(count_chars(ascii_uppercase), count_chars(ascii_letters)),
        *(
            log_odds(count_chars(charset), num_bytes)
            for charset in (digits, ".", ",", re.sub("[.,]", "", punctuation))
        ),
        log_odds(sum(len(word) <= 3 for word in words), num_words),
        log_odds(num_words - len(set(words)), num_words),
        log_odds(max(Counter(words).values(), default=0), num_words),
        log_odds(sum(left == right for left, right in pairwise(words)), num_words),
        log_odds(len(trigrams) - len(set(trigrams)), num_words),
        log_odds(num_bytes - len("".join(set(lines)).encode()), num_bytes),
    ]


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate clean prose (label 1) and prose corrupted in one of three ways (label 0)."""
    rng = Random(seed)
    corruptions = [
        lambda text: text.replace(" ", "## "),
        str.upper,
        lambda text: f"{text[:40]}\n" * 12,
    ]
    clean_texts = [
        texts.generate_prose(rng, rng.randint(30, 300)) + "." for _ in range(count)
    ]
    return [
        (text, 1) if rng.random() < 0.7 else (rng.choice(corruptions)(text), 0)
        for text in clean_texts
    ]


def train_on_examples(spark, examples, **options):
    features_df = with_statistics(
        texts.documents(spark, enumerate(text for text, _ in examples))
    )
    labels_df = spark.createDataFrame(
        list(enumerate(label for _, label in examples)), "doc_id bigint, quality int"
    )
    return train_quality_model(features_df.repartition(3), labels_df, **options)


def scores(spark, model, input_texts: list[str | None]) -> list[float]:
    scored_df = score_quality(
        with_statistics(texts.documents(spark, enumerate(input_texts))), model
    )
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aB1é.,#_ \n", "long ", "one two three\n"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_statistics_match_reference_for_any_batch(batch):
    assert np.allclose(
        compute_text_statistics(pa.array(batch)),
        [reference_statistics(text) for text in batch],
    )


def test_scores_match_reference_formula_with_explicit_inverses(spark):
    rng = Random(1)
    examples = [
        (text, label if rng.random() < 0.6 else 1 - label)
        for text, label in make_labelled_texts(0, 300)
    ]
    class_features = [
        np.array(
            [reference_statistics(text) for text, label in examples if label == target]
        )
        for target in (0, 1)
    ]
    pooled_cov = sum(
        len(features) * np.cov(features.T, bias=True) for features in class_features
    ) / len(examples)

    def weighted_density(features: np.ndarray, text: str) -> float:
        covariance = 0.75 * np.cov(features.T, bias=True) + 0.25 * pooled_cov
        covariance = (
            0.6 * covariance
            + 0.4 * np.diag(np.diag(covariance))
            + 1e-4 * np.eye(len(pooled_cov))
        )
        centered = reference_statistics(text) - features.mean(axis=0)
        exponent = (
            centered @ np.linalg.inv(covariance) @ centered
            + np.linalg.slogdet(covariance).logabsdet
        )
        return (len(features) + 1) * math.exp(-exponent / 2)

    unseen_texts = [text for text, _ in make_labelled_texts(2, 40)]
    densities = [
        [weighted_density(features, text) for features in class_features]
        for text in unseen_texts
    ]
    expected = [positive / (negative + positive) for negative, positive in densities]
    assert sum(0.05 < score < 0.95 for score in expected) > 20
    assert scores(
        spark,
        train_on_examples(spark, examples, shrinkages=[Shrinkage(0.25, 0.4)]),
        unseen_texts,
    ) == pytest.approx(expected)


def test_cross_validation_selects_quadratic_model_when_only_covariances_differ(spark):
    rng = Random(3)
    linear = Shrinkage(1, 0.1)
    quadratic = Shrinkage(0, 0.1)
    examples = [
        (texts.generate_prose(rng, 100 if label else rng.choice([10, 1000])), label)
        for label in [0, 1] * 100
    ]
    assert (
        train_on_examples(spark, examples, shrinkages=[linear, quadratic]).shrinkage
        == quadratic
    )


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    result_df = document_quality(spark, sample)
    labels_df = read_table(spark, sample, "labels")
    rows = result_df.collect()
    assert len(rows) == read_table(spark, sample, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out_df = result_df.where("held_out").join(labels_df, "doc_id")
    recalls = dict(
        held_out_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recalls[0] >= 0.9 and recalls[1] >= 0.95

    read_table(spark, sample, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(document_quality(spark, str(tmp_path)), rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = texts.make_edge_case_rows()
    model = train_on_examples(spark, make_labelled_texts(4, 100))
    scored_df = score_quality(
        with_statistics(texts.with_conflicting_columns(texts.documents(spark, rows))),
        model,
    )
    assert_rows_equal(scored_df.select("doc_id", "text"), rows)
    score_by_text = dict(scored_df.select("text", "score").collect())
    assert all(0 <= score <= 1 for score in score_by_text.values()) and score_by_text[
        None
    ] == pytest.approx(score_by_text[""])
    texts.assert_input_columns_preserved(scored_df, "score")


def test_statistics_do_not_truncate_long_text():
    text = texts.generate_prose(Random(5), 200_000) + "\nSPAM!!" * 50_000
    assert np.allclose(
        compute_text_statistics(pa.array([text])), [reference_statistics(text)]
    )


def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(spark):
    features_df = with_statistics(
        texts.documents(spark, [(1, "one"), (2, "two"), (3, None), (None, "three")])
    )
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (2, None), (3, 0), (None, 1), (9, 1)],
        "doc_id bigint, quality int",
    )
    assert scores(
        spark, train_quality_model(features_df, labels_df), ["any", None]
    ) == pytest.approx([0.25, 0.25])
    empty_model = train_quality_model(features_df.limit(0), labels_df)
    assert (
        scores(spark, empty_model, ["any"]) == [0.5]
        and score_quality(features_df.limit(0), empty_model).isEmpty()
    )


def test_trains_with_one_example_per_class(spark):
    examples = [("Plain words, in a row.", 1), ("$$$ BUY BUY BUY $$$", 0)]
    assert scores(
        spark, train_on_examples(spark, examples), [text for text, _ in examples]
    ) == pytest.approx([1, 0])
