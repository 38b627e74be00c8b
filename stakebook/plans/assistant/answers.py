"""Model answer cleaning, usage metrics and analysis of web page answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.text import name_key
from stakebook.plans.assistant.answer_formats import (
    WEB_ANSWER_SCHEMA,
    WEBDATA,
    read_distinct_calls,
    read_call_log,
    with_parsed_answers,
)
from stakebook.plans.managers.profiles import get_filer_cover_pages
from stakebook.sources.dataset import open_filings

_TOKEN_COUNTS = ["prompt_tokens", "completion_tokens", "total_tokens"]


def clean_model_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the code fence and preamble from each answer, and flag whether the rest is exactly one JSON object."""
    return with_parsed_answers(read_distinct_calls(spark, folder, ["content"])).select(
        "call_id", "cleaned", "is_valid"
    )


def model_usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate calls, tokens and processing time per model, per provider and overall.

    Throughput only includes calls with both a token count and a positive processing time.
    """
    throughput_filter = (
        "FILTER (WHERE total_tokens IS NOT NULL AND processing_time > 0)"
    )
    measures = {
        "calls": F.count("call_id"),
        "counted_calls": F.count("total_tokens"),
        **{column: F.sum(column) for column in _TOKEN_COUNTS},
        "mean_seconds": F.avg("processing_time"),
        "tokens_per_second": F.expr(
            f"sum(total_tokens) {throughput_filter} / sum(processing_time) {throughput_filter}"
        ),
    }
    level = (
        F.when(F.grouping("provider") == 1, "total")
        .when(F.grouping("model") == 1, "provider")
        .otherwise("model")
    )
    # A rollup over empty input returns no rows, so add a placeholder row to guarantee the grand total.
    return (
        read_distinct_calls(
            spark, folder, ["provider", "model", *_TOKEN_COUNTS, "processing_time"]
        )
        .unionByName(
            spark.sql("SELECT bigint(NULL) AS call_id"), allowMissingColumns=True
        )
        .rollup("provider", "model")
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .where("calls > 0 OR level = 'total'")
        .select("level", "provider", "model", *measures)
        .fillna("")
    )


def analyze_web_content(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten web page answers into a table with no nulls, listing each answer's missing and extra top-level keys."""
    expected_keys = F.lit(list(WEB_ANSWER_SCHEMA.shape))
    actual_keys = WEB_ANSWER_SCHEMA.keys()
    return with_parsed_answers(
        read_distinct_calls(spark, folder, ["content"], WEBDATA)
    ).select(
        "call_id",
        "is_valid",
        *(
            WEB_ANSWER_SCHEMA.filled(path).alias(path.rpartition(".")[2])
            for path in WEB_ANSWER_SCHEMA.paths()
        ),
        F.coalesce(
            F.sort_array(F.array_except(expected_keys, actual_keys)), F.array()
        ).alias("missing_keys"),
        F.coalesce(
            F.sort_array(F.array_except(actual_keys, expected_keys)), F.array()
        ).alias("extra_keys"),
    )


def web_mentions_of_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Match the organizations extracted from web pages to filers by current or former name."""
    name_keys = F.array_distinct(
        F.transform(WEB_ANSWER_SCHEMA.get("entities.organizations"), name_key)
    )
    mentions = (
        with_parsed_answers(
            read_call_log(spark, folder, ["created_at", "content"], WEBDATA)
        )
        .select("call_id", "created_at", F.explode_outer(name_keys).alias("name_key"))
        .where("name_key IS NOT NULL")
        .distinct()
        .groupBy("name_key")
        .agg(
            F.count("*").alias("calls"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
    filers = (
        get_filer_cover_pages(open_filings(spark, folder))
        .groupBy(name_key("filingmanager_name").alias("name_key"))
        .agg(F.count_distinct("cik").alias("filers"), F.min("cik").alias("cik"))
    )
    return mentions.join(filers, "name_key", "left").selectExpr(
        *mentions.columns,
        "coalesce(filers, 0) AS matching_filers",
        "if(filers = 1, cik, NULL) AS cik",
    )
