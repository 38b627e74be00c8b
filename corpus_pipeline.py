"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Its result is written to shared
scratch storage and read back, so losing an executor never requires recomputing more than part of one stage.

Every stage processes the full text, accepts null and duplicate IDs, and returns empty output for empty input. All
stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.llm.byte_pairs import BytePairEncoder
from stakebook.llm.corpus import read_table
from stakebook.llm.exact_dedup import DigestIndex
from stakebook.llm.near_duplicates import NearDuplicates
from stakebook.llm.packing import pack_documents
from stakebook.llm.queries import (
    PACKING_TOKENIZER,
    build_secret_model,
    resolve_tokenizer_path,
    build_toxicity_model,
)
from stakebook.llm.secret_scans import redact_secrets
from stakebook.llm.toxicity import drop_toxic
from stakebook.session import scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID. Null and empty texts are treated as equal."""
    return DigestIndex(spark).drop_copies(docs, batch=sf_dir)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return NearDuplicates(docs).survivors()


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return redact_secrets(docs, build_secret_model(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, their checksum, and its position in a 1,024-token sequence.

    A null or empty text yields one chunk containing only the end-of-text token. Other input columns are dropped.
    """
    chunks_df = pack_documents(
        docs, BytePairEncoder(resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("secret_scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
