"""JSON schemas for model answers, and helpers for reading and parsing the model call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.prompts import clean_answer
from stakebook.functions.strict_json import JsonSchema, with_json_object
from stakebook.sources.dataset import Dataset

WEBDATA = "webdata"
RECORDING = "recording"
PLAIN = "plain"

# The keys, types and allowed labels required by the web page and sales call prompts.
WEB_ANSWER_SCHEMA = JsonSchema(
    "answer",
    {
        "title": str,
        "summary": str,
        "main_topics": [str],
        "key_facts": [str],
        "entities": {
            "people": [str],
            "organizations": [str],
            "locations": [str],
            "dates": [str],
        },
        "links": [str],
        "full_clean_text": str,
    },
)

OBJECTION_TYPES = (
    "platform",
    "product_fit",
    "fees",
    "performance",
    "complexity",
    "timing",
    "other",
)
CALL_OUTCOMES = (
    "meeting_booked",
    "followup_promised",
    "email_only",
    "no_next_step",
    "gatekeeper_block",
    "other",
)
_INTENTS = (
    "strong_interest",
    "mild_interest",
    "neutral",
    "polite_decline",
    "firm_decline",
    "information_only",
)
_COMMUNICATION_STYLES = (
    "concise",
    "verbose",
    "analytical",
    "emotional",
    "process_oriented",
    "relationship_oriented",
    "other",
)
_INVESTMENT_TAGS = (
    "value",
    "growth",
    "income",
    "etfs",
    "individual_equities",
    "alternatives",
    "platform_approved_only",
    "other",
)
_LEVELS = ("high", "medium", "low")
_SENTIMENT_FIELDS = {
    "overall": ("positive", "neutral", "negative", "mixed"),
    "description": str,
}
_TIME_SPAN_FIELDS = {"time_start": float, "time_end": float}
_QUOTE_FIELDS = {"quote": str, "speaker": str, **_TIME_SPAN_FIELDS}

CALL_ANSWER_SCHEMA = JsonSchema(
    "answer",
    {
        "prospect_summary": {"short_summary": str, "key_points": [str]},
        "interest": {
            "score_0_to_10": float,
            "trend_over_call": ("increasing", "decreasing", "stable", "mixed"),
            "signals": [
                {
                    "type": ("positive", "negative", "neutral"),
                    **_QUOTE_FIELDS,
                    "explanation": str,
                }
            ],
        },
        "prospect_persona": {
            "label": str,
            "description": str,
            "communication_style": _COMMUNICATION_STYLES,
            "decision_style": (
                "independent",
                "committee_based",
                "platform_restricted",
                "opportunistic",
                "unknown",
            ),
        },
        "investment_profile": {
            "investment_style": (
                "model_based",
                "stock_picker",
                "etf_focused",
                "fund_focused",
                "unknown",
            ),
            "domain_interest_tags": [_INVESTMENT_TAGS],
            "explicit_preferences": [{**_QUOTE_FIELDS, "interpretation": str}],
        },
        "objections": {
            "primary_objection": str,
            "secondary_objections": [str],
            "objection_quotes": [
                {**_QUOTE_FIELDS, "objection_type": OBJECTION_TYPES, "explanation": str}
            ],
        },
        "intent": {
            "intent_label": _INTENTS,
            "rationale": str,
            "next_step_requested_by_prospect": (
                "followup_call",
                "email_only",
                "no_followup",
                "not_specified",
            ),
            "next_step_quotes": [_QUOTE_FIELDS],
        },
        "call_outcome": {
            "outcome_label": CALL_OUTCOMES,
            "agent_commitments": [str],
            "prospect_commitments": [str],
        },
        "sentiment_emotion": {
            "prospect": _SENTIMENT_FIELDS,
            "agent": _SENTIMENT_FIELDS,
        },
        "engagement": {
            "overall_engagement_level": _LEVELS,
            "talk_ratio": {"agent_percentage": float, "prospect_percentage": float},
            "engagement_timeline": [
                {
                    **_TIME_SPAN_FIELDS,
                    "level": _LEVELS,
                    "main_speaker": str,
                    "description": str,
                }
            ],
        },
        "notes_for_crm": [str],
    },
)


def read_call_log(
    spark: SparkSession, folder: str, columns: list[str], *analysis_types: str
) -> DataFrame:
    """Read ``call_id`` and ``columns``, optionally filtered by analysis type. Rows that share an id are duplicates."""
    calls = Dataset(spark, folder).table("model_calls")
    if analysis_types:
        calls = calls.where(F.col("analysis_type").isin(*analysis_types))
    return calls.select("call_id", *columns)


def read_distinct_calls(
    spark: SparkSession, folder: str, columns: list[str], *analysis_types: str
) -> DataFrame:
    """Deduplicate ``read_call_log``. Jobs with a much narrower output should deduplicate that output instead."""
    return read_call_log(spark, folder, columns, *analysis_types).distinct()


def with_parsed_answers(calls: DataFrame) -> DataFrame:
    """Add the ``cleaned`` content, the parsed ``answer`` (null unless it is a single JSON object) and ``is_valid``."""
    parsed = with_json_object(
        calls.withColumn("cleaned", clean_answer(F.col("content"))), "cleaned", "answer"
    )
    return parsed.withColumn("is_valid", F.col("answer").isNotNull())
