"""A lightweight call outcome classifier trained on LLM-generated labels."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.text import trim
from stakebook.plans.assistant.answer_formats import (
    CALL_ANSWER_SCHEMA,
    CALL_OUTCOMES,
    RECORDING,
    read_distinct_calls,
    with_parsed_answers,
)
from stakebook.session import checkpoint

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_HASHED_FEATURES = 1 << 15


def _with_features(calls: DataFrame) -> DataFrame:
    """Add binary hashed features for the unigrams and bigrams in each transcript."""
    tokenized = calls.withColumn(
        "words", F.regexp_extract_all(F.lower("input_text"), F.lit(r"\p{L}+"), 0)
    )
    bigrams_sql = "zip_with(words, slice(words, 2, size(words)), (first, second) -> concat_ws(' ', first, second))"
    terms = tokenized.withColumn("terms", F.expr(f"concat(words, {bigrams_sql})"))
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    ).transform(terms)


def classify_call_outcomes(
    spark: SparkSession,
    folder: str,
    train_before: datetime = datetime(2025, 3, 6, tzinfo=UTC),
) -> DataFrame:
    """Predict the outcome of each call on or after ``train_before``, alongside the LLM's ``label`` where available.

    Naive Bayes is trained on the earlier calls in a single pass. Its features come only from the transcript, so it can
    also classify calls whose LLM answer was invalid.
    """
    label = CALL_ANSWER_SCHEMA.get("call_outcome.outcome_label")
    calls = read_distinct_calls(
        spark, folder, ["created_at", "input_text", "content"], RECORDING
    )
    calls = checkpoint(
        with_parsed_answers(calls.where(trim("input_text") != "")).select(
            "call_id",
            "input_text",
            F.when(label.isin(*CALL_OUTCOMES), label).alias("label"),
            (F.col("created_at") < F.lit(train_before)).alias("is_training"),
        )
    )
    train_df = calls.where("is_training AND label IS NOT NULL")
    test_df = calls.where("NOT is_training")
    labels = train_df.agg(F.sort_array(F.collect_set("label"))).first()[0]
    if not labels:
        return test_df.selectExpr("call_id", "label", "string(NULL) AS predicted")
    indexed_df = train_df.withColumn(
        "class", F.array_position(F.lit(labels), F.col("label")) - 1
    )
    model = NaiveBayes(labelCol="class", smoothing=0.1, modelType="complement").fit(
        _with_features(indexed_df)
    )
    predicted = F.get(F.lit(labels), F.col("prediction").cast("int"))
    return model.transform(_with_features(test_df)).select(
        "call_id", "label", predicted.alias("predicted")
    )
