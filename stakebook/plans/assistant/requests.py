"""Build prompts and chat messages for model requests."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.prompts import (
    build_analysis_prompt,
    build_chat_messages,
    build_plain_prompt,
    single_prompt,
)
from stakebook.functions.text import WHITE_SPACE_CLASS, is_non_empty
from stakebook.plans.assistant.answer_formats import (
    PLAIN,
    RECORDING,
    WEB_ANSWER_SCHEMA,
    WEBDATA,
    read_distinct_calls,
)
from stakebook.sources.dataset import Dataset

PROMPT_INPUT_COLUMNS = [
    "analysis_type",
    "prompt_template",
    "output_format",
    "input_text",
    "include_content",
]

WEB_SYSTEM_PROMPT = "Answer with one JSON object and nothing else."
WEB_TEMPLATE = (
    "Describe the text below in this shape, leaving empty whatever it doesn't say:\n\n"
    "{output_format}\n\nContent:\n{content}"
)

# Roles retained when flattening a chat.
MESSAGE_ROLES = ("system", "user", "assistant")


class AnalysisType(NamedTuple):
    """An analysis type, with the content ``placeholder`` used in its templates and the ``label`` line preceding it."""

    name: str
    placeholder: str
    label: str


ANALYSIS_TYPES = (
    AnalysisType(WEBDATA, "{content}", "Content:"),
    AnalysisType(RECORDING, "{transcript}", "Transcript:"),
)


def with_prompts(
    calls: DataFrame, analysis_types: Sequence[AnalysisType] = ANALYSIS_TYPES
) -> DataFrame:
    """Add ``has_content`` and the user ``prompt``, which is null if the template can't be rendered.

    Calls whose type is not in ``analysis_types`` are rendered as plain templates.
    """

    def lookup_type_field(field_name: str) -> Column:
        return F.create_map(
            *(
                F.lit(value)
                for t in analysis_types
                for value in (t.name, getattr(t, field_name))
            )
        )[type_name]

    type_name = F.col("analysis_type")
    has_content = F.coalesce("include_content", F.lit(True)) & is_non_empty(
        "input_text"
    )
    analysis_prompt = build_analysis_prompt(
        F.col("prompt_template"),
        F.col("output_format"),
        content=F.when(has_content, F.col("input_text")),
        placeholder=lookup_type_field("placeholder"),
        label=lookup_type_field("label"),
    )
    plain_prompt = build_plain_prompt(
        F.col("prompt_template"), F.coalesce("input_text", F.lit(""))
    )
    prompt = F.when(
        type_name.isin([t.name for t in analysis_types]), analysis_prompt
    ).otherwise(plain_prompt)
    return calls.withColumns({"has_content": has_content, "prompt": prompt})


def render_analysis_prompts(
    spark: SparkSession,
    folder: str,
    analysis_types: Sequence[AnalysisType] = ANALYSIS_TYPES,
) -> DataFrame:
    """Render the prompt for each call in ``analysis_types``, omitting the content section if there is no content."""
    calls = read_distinct_calls(
        spark, folder, PROMPT_INPUT_COLUMNS, *(t.name for t in analysis_types)
    )
    return with_prompts(calls, analysis_types).select(
        "call_id", "analysis_type", "has_content", "prompt"
    )


def render_document_prompts(
    spark: SparkSession, folder: str, template: str = WEB_TEMPLATE
) -> DataFrame:
    """Build a web-content request for each non-blank text in ``documents``, as input for ``run_inference``.

    The output format in the prompt is generated from the schema used to parse the answers, so the two stay in sync.
    """
    documents = (
        Dataset(spark, folder)
        .table("documents")
        .where(F.col("text").rlike(f"[^{WHITE_SPACE_CLASS}]"))
    )
    prompt = F.replace(
        F.lit(template.replace("{output_format}", WEB_ANSWER_SCHEMA.example())),
        F.lit("{content}"),
        "text",
    )
    return documents.select(
        F.col("doc_id").alias("call_id"),
        F.lit(WEB_SYSTEM_PROMPT).alias("system_prompt"),
        prompt.alias("prompt"),
    )


def assemble_request_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Render each plain call as both chat messages and a single prompt. Templates with a stray brace are flagged."""
    system_prompt = F.col("system_prompt")
    user_text = F.col("prompt")
    return with_prompts(
        read_distinct_calls(
            spark, folder, [*PROMPT_INPUT_COLUMNS, "system_prompt"], PLAIN
        )
    ).select(
        "call_id",
        F.when(user_text.isNull(), "bad_template").otherwise("ok").alias("status"),
        user_text.alias("user_text"),
        build_chat_messages(system_prompt, user_text).alias("messages"),
        single_prompt(system_prompt, user_text).alias("single_prompt"),
    )


def flatten_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each conversation into one prompt for non-chat models, dropping roles not in ``MESSAGE_ROLES``.

    Only the retained text is collected per conversation, since it has to fit in a single output value anyway.
    """
    role = F.col("role")
    line = F.when(
        role.isin(*MESSAGE_ROLES), F.concat(F.initcap(role), F.lit(": "), "text")
    )
    ordered_lines_sql = (
        r"listagg(line, '\n\n') WITHIN GROUP (ORDER BY turn NULLS LAST, line)"
    )
    return (
        Dataset(spark, folder)
        .table("conversations")
        .fillna({"role": "user", "text": ""})
        .select("conv_id", "turn", line.alias("line"))
        .groupBy("conv_id")
        .agg(
            F.expr(
                rf"concat(coalesce({ordered_lines_sql}, ''), '\n\nAssistant:') AS prompt"
            ),
            F.count("line").alias("turns_kept"),
            F.count_if(F.isnull("line")).alias("turns_dropped"),
        )
    )
