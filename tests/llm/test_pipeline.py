"""Test the corpus pipeline end to end, with each stage consuming the output of the previous one."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stakebook.llm.corpus import read_table
from stakebook.llm.queries import PACKING_TOKENIZER
from stakebook.session import scratch_table
from tests.llm import texts
from tests.llm.test_toxicity import make_labelled_texts


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write a dataset with synthetic insults and credentials, and return its path and the expected output texts."""
    folder = tmp_path_factory.mktemp("corpus")
    rng = Random(6)
    labelled_texts = make_labelled_texts(0, 400)
    duplicate_text, near_duplicate_text, long_text = (
        texts.generate_prose(rng, length) for length in (80, 200, 20_000)
    )
    injected_texts = {
        1000: f"{long_text} zogface",
        1001: long_text,
        1002: duplicate_text,
        1003: duplicate_text,
        1004: near_duplicate_text,
        1005: texts.apply_random_edits(rng, near_duplicate_text, 2),
        1006: 'here is the api_key = "made-up-0123" to use',
        1007: None,
        1008: "",
    }
    docs = texts.documents(
        spark, [*enumerate(text for text, _ in labelled_texts), *injected_texts.items()]
    )
    docs_with_metadata = docs.selectExpr(
        "*", "'en' AS lang", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )
    docs_with_metadata.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame(
        list(enumerate(label for _, label in labelled_texts)),
        "doc_id bigint, toxic int",
    )
    labels.write.parquet(f"{folder}/labels.parquet")
    clean_texts = {
        doc_id: text for doc_id, (text, label) in enumerate(labelled_texts) if not label
    }
    expected_injected = {
        doc_id: injected_texts[doc_id].replace("made-up-0123", "[SECRET]")
        for doc_id in (1001, 1003, 1004, 1006, 1008)
    }
    return str(folder), clean_texts | expected_injected


def test_sequences_contain_exactly_the_clean_deduplicated_redacted_texts(
    spark, corpus, vocabularies
):
    folder, expected = corpus
    token_ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(vocabularies / PACKING_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_stages_handle_edge_cases_and_preserve_schema(spark, corpus, vocabularies):
    docs = texts.documents(spark, texts.make_edge_case_rows("token=made-up-0123"))
    docs = texts.with_conflicting_columns(docs).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = scratch_table(stage(spark, docs, corpus[0]))
        assert docs.dtypes == input_dtypes
        row_counts.append(docs.count())
    assert (
        row_counts == [18, 15, 15, 15]
        and docs.where("NOT n_chars <=> length(text)").isEmpty()
    )
    texts.assert_input_columns_preserved(docs)
    assert corpus_pipeline.pack(spark, docs, corpus[0]).where("start = 0").count() == 15


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, corpus, vocabularies, stage):
    assert stage(
        spark,
        scratch_table(read_table(spark, corpus[0], "documents").limit(0)),
        corpus[0],
    ).isEmpty()
