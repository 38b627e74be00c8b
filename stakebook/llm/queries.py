"""Queries that run each corpus operator with production settings on a full table in a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.llm.byte_pairs import BytePairEncoder
from stakebook.llm.corpus import read_table, text_or_empty
from stakebook.llm.exact_dedup import DigestIndex
from stakebook.llm.fingerprint_search import cluster_by_fingerprint
from stakebook.llm.lexical_search import search_documents
from stakebook.llm.license_templates import BASE_TEMPLATES
from stakebook.llm.licenses import LicenseIndex
from stakebook.llm.near_duplicates import NearDuplicates
from stakebook.llm.packing import (
    SequenceLimits,
    chunk_documents,
    estimate_chunk_count,
    pack_conversations,
    pack_examples,
)
from stakebook.llm.quality import (
    QUALITY_THRESHOLD,
    score_quality,
    train_quality_model,
    with_statistics,
)
from stakebook.llm.secret_candidates import RULES
from stakebook.llm.secret_findings import (
    auto_label_findings,
    generate_synthetic_findings,
)
from stakebook.llm.secret_scans import SecretModel, scan_secrets, train_secret_model
from stakebook.llm.sentence_pieces import PieceCodec, encode_pieces
from stakebook.llm.token_counts import count_tokens
from stakebook.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from stakebook.llm.url_filters import ALLOW, BLOCK, apply_url_rules
from stakebook.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    whiten,
)
from stakebook.session import scratch_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048

# Compute the loss on at most half of each instruction sequence to bound the memory used by logits.
INSTRUCTION_LIMITS = SequenceLimits(tokens=8192, segments=32, loss_tokens=4096)

# Embeddings are quantized to integers before whitening, using this scale (steps per unit) and offset.
QUANTISATION_STEPS = 64
QUANTISATION_OFFSET = 1_000_000
WHITENED_COMPONENTS = 32

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, defaulting to environment variable ``TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out(one_in: int = 3, remainder: int = 1) -> Column:
    """Return a predicate for a deterministic holdout split, whose labels must be excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % one_in).eqNullSafe(remainder)


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return train_toxicity_model(read_table(spark, folder, "documents"), labels)


def build_secret_model(docs: DataFrame) -> SecretModel:
    """Train a secret detection model on synthetic and auto-labeled findings, for a corpus with no reviewed findings."""
    return train_secret_model(
        generate_synthetic_findings(docs.sparkSession).unionByName(
            auto_label_findings(docs)
        )
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe matches of the base templates, the short
    declarations that always count. ``labels`` also includes other notices, and ``score`` is the best match score, or 0.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    docs = read_table(spark, folder, "documents")
    licenses = F.col("licenses")
    base_matches = F.filter(
        licenses, lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    return (
        LicenseIndex.build(docs)
        .scan(docs)
        .select(
            "doc_id",
            "n_words",
            F.size(base_matches).cast("bigint").alias("n_base"),
            F.array_min(base_matches["word"]).cast("bigint").alias("first_word"),
            F.array_max(base_matches["word"]).cast("bigint").alias("last_word"),
            format_labels(base_matches).alias("base_labels"),
            format_labels(licenses).alias("labels"),
            F.coalesce(F.array_max(licenses["score"]), F.lit(0.0)).alias("score"),
        )
    )


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and the CRC-32 of its token ids.

    The token ids are replaced by their checksum before packing, so only narrow rows are shuffled.
    """
    docs = read_table(spark, folder, "documents")
    chunks = chunk_documents(
        docs, BytePairEncoder(resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed_df = pack_examples(
        chunks,
        ["doc_id", "start", "ids_crc32"],
        expected_rows=estimate_chunk_count(docs),
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_conversations(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack whole conversations into instruction-tuning sequences, where only assistant turns contribute to the loss."""
    encoder = BytePairEncoder(resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return pack_conversations(
        read_table(spark, folder, "conversations"), encoder, INSTRUCTION_LIMITS
    )


def document_fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, at a Jaccard threshold of 0.8 on spot signatures."""
    return cluster_by_fingerprint(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule in ``URL_RULES``. Unmatched URLs are allowed."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("host", "path", "action")
    )
    return apply_url_rules(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 2,048-token context window."""
    docs = read_table(spark, folder, "documents").withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    )
    counts_df = count_tokens(
        docs, BytePairEncoder(resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def exact_duplicates(
    spark: SparkSession, folder: str, index_folder: str | None = None
) -> DataFrame:
    """Map each document to the row retained by exact deduplication: the one with the same text and the largest id.

    Documents are added to the index in ``index_folder``, or to a new index, using ``folder`` as the batch name.
    """
    dedup_df = DigestIndex(spark, index_folder).add(
        read_table(spark, folder, "documents"), batch=folder
    )
    return dedup_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return NearDuplicates(read_table(spark, folder, "documents")).per_document()


def document_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    codec = PieceCodec(resolve_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir))
    encoded_df = encode_pieces(read_table(spark, folder, "documents"), codec)
    return encoded_df.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "round_trip", "ids"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. ``held_out`` rows are excluded from training so they can evaluate the model."""
    scored_df = score_toxicity(
        read_table(spark, folder, "documents"), build_toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the ``certain`` matches.

    Spans from ``certain`` rules cover the full match, so the span of an assignment starts at the variable name.
    """
    certain_kinds = [rule.kind for rule in RULES if rule.certain]

    def normalize_span(span: Column) -> Column:
        start = F.when(span["kind"].isin(certain_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        rank = F.array_position(F.lit([rule.kind for rule in RULES]), span["kind"])
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    docs = read_table(spark, folder, "documents")
    scanned_df = scan_secrets(docs, build_secret_model(docs))
    return scanned_df.withColumn(
        "secrets", F.sort_array(F.transform("secrets", normalize_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*certain_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. The ``held_out`` 25% are excluded from training so they can evaluate the model."""
    is_held_out = _is_held_out(one_in=4, remainder=2)
    features_df = scratch_table(
        with_statistics(read_table(spark, folder, "documents")).select(
            "doc_id", "statistics"
        )
    )
    model = train_quality_model(
        features_df, read_table(spark, folder, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(features_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def _scaled_squared_distance(vector_col: str, model: WhiteningModel) -> Column:
    """Return the squared distance from the mean, scaled by count squared to stay integral. Null on bigint overflow."""

    def square_deviation(value: Column, total: Column) -> Column:
        difference = F.try_subtract(F.try_multiply(value, F.lit(model.count)), total)
        return F.try_multiply(difference, difference)

    sums = F.split(F.lit(",".join(map(str, model.sums))), ",").try_cast("array<bigint>")
    squares = F.zip_with(vector_col, sums, square_deviation)
    return F.aggregate(
        squares, F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x)
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten quantized embeddings on the top 32 principal components, returning one row per vector and component.

    Fit diagnostics are included: ``n`` is the vector count, ``explained`` is the component's explained variance ratio,
    and ``identity_error`` measures how far the output covariance is from the identity matrix. A vector is dropped if it
    is null, has an unexpected dimension, or contains a value that is null, non-finite or too large to quantize.
    Zero-variance components produce no rows.
    """

    def quantize(value: Column) -> Column:
        scaled = value * QUANTISATION_STEPS
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + QUANTISATION_OFFSET)

    embeddings = read_table(spark, folder, "embeddings")
    vectors = scratch_table(
        embeddings.select("vec_id", F.transform("embedding", quantize).alias("vector"))
    )
    model = fit_whitening(vectors, "vector", WHITENED_COMPONENTS)
    explained_variance_ratio = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whiten(vectors, "vector", model)
        .withColumn("deviation", _scaled_squared_distance("vector", model))
        .select(
            "vec_id",
            "deviation",
            F.posexplode_outer("whitened").alias("index", "whitened"),
        )
        .where("index IS NOT NULL")
        .select(
            "vec_id",
            (F.col("index") + 1).alias("component"),
            F.lit(model.count).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            explained_variance_ratio[F.col("index")].alias("explained"),
            F.lit(identity_error(vectors, "vector", model)).alias("identity_error"),
        )
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item, as candidates for contamination checks."""
    return search_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
