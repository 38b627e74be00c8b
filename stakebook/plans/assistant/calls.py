"""Reports and data quality checks for model analyses of sales calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.filings import safe_divide
from stakebook.functions.text import normalize_whitespace, trim
from stakebook.operators.joins import skew_join
from stakebook.plans.assistant.answer_formats import (
    CALL_ANSWER_SCHEMA,
    OBJECTION_TYPES,
    RECORDING,
    read_call_log,
    with_parsed_answers,
)
from stakebook.session import checkpoint

_SCORE_PATH = "interest.score_0_to_10"
_SCORE_RANGE = (0, 10)
_QUOTE_LIST_PATHS = [
    "interest.signals",
    "investment_profile.explicit_preferences",
    "objections.objection_quotes",
    "intent.next_step_quotes",
]


def _read_call_answers(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read parsed answers, including duplicates. Callers deduplicate their output to avoid shuffling full answers."""
    return with_parsed_answers(
        read_call_log(spark, folder, ["content", *columns], RECORDING)
    )


def analyze_call_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per sales call with its interest, intent, objections, outcome and sentiment, with nulls filled."""
    get_or_default = CALL_ANSWER_SCHEMA.filled
    return (
        _read_call_answers(spark, folder)
        .select(
            "call_id",
            "is_valid",
            get_or_default("prospect_summary.short_summary").alias("short_summary"),
            get_or_default(_SCORE_PATH).alias("interest_score"),
            get_or_default("interest.trend_over_call").alias("interest_trend"),
            get_or_default("prospect_persona.decision_style").alias("decision_style"),
            get_or_default("investment_profile.investment_style").alias(
                "investment_style"
            ),
            get_or_default("investment_profile.domain_interest_tags").alias(
                "domain_interest_tags"
            ),
            get_or_default("objections.primary_objection").alias("primary_objection"),
            F.array_compact(
                get_or_default("objections.objection_quotes")["objection_type"]
            ).alias("objection_types"),
            get_or_default("intent.intent_label").alias("intent_label"),
            get_or_default("call_outcome.outcome_label").alias("outcome_label"),
            get_or_default("sentiment_emotion.prospect.overall").alias(
                "prospect_sentiment"
            ),
            get_or_default("engagement.overall_engagement_level").alias(
                "engagement_level"
            ),
            get_or_default("engagement.talk_ratio.agent_percentage").alias(
                "agent_percentage"
            ),
            get_or_default("notes_for_crm").alias("notes_for_crm"),
        )
        .distinct()
    )


def _validate_field(path: str) -> Column:
    value = CALL_ANSWER_SCHEMA.get(path)
    if path == _SCORE_PATH:
        is_allowed = value.between(*_SCORE_RANGE)
        label = F.lit(None).cast("string")
    else:
        is_allowed = value.isin("", *CALL_ANSWER_SCHEMA.shape_at(path))
        label = value
    is_missing = CALL_ANSWER_SCHEMA.is_missing(path)
    return F.struct(
        F.lit(path).alias("field"),
        is_missing.alias("absent"),
        is_allowed.alias("allowed"),
        label.alias("label"),
    )


def call_label_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels and scores in valid call analyses that are missing, of the wrong type or not allowed."""
    label_paths = [
        path
        for path in CALL_ANSWER_SCHEMA.paths()
        if isinstance(CALL_ANSWER_SCHEMA.shape_at(path), tuple)
    ]
    checks = F.when(
        F.col("is_valid"), F.array(*map(_validate_field, [_SCORE_PATH, *label_paths]))
    )
    problem_expr = "CASE WHEN absent THEN 'missing' WHEN allowed IS NULL THEN 'wrong_type' ELSE 'not_allowed' END AS problem"
    return (
        _read_call_answers(spark, folder)
        .select(
            "call_id",
            F.inline(
                F.filter(checks, lambda check: ~check["allowed"].eqNullSafe(True))
            ),
        )
        .selectExpr("call_id", "field", problem_expr, "label")
        .distinct()
    )


def call_quote_grounding(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each quote's match in the transcript as exact, loose (ignoring case and whitespace) or absent."""
    quotes_by_section = F.create_map(
        *(
            part
            for path in _QUOTE_LIST_PATHS
            for part in (F.lit(path), CALL_ANSWER_SCHEMA.get(path)["quote"])
        )
    )
    quote = F.col("quote")
    grounding = (
        F.when(F.col("input_text").contains(quote), "exact")
        .when(
            normalize_whitespace(F.lower("input_text")).contains(
                normalize_whitespace(F.lower(quote))
            ),
            "loose",
        )
        .otherwise("absent")
    )
    return (
        _read_call_answers(spark, folder, "input_text")
        .select(
            "call_id",
            "input_text",
            F.explode(quotes_by_section).alias("section", "quotes"),
        )
        .select(
            "call_id",
            "input_text",
            "section",
            F.posexplode("quotes").alias("index", "quote"),
        )
        .where(trim(quote) != "")
        .select(
            "call_id",
            "section",
            F.expr("index + 1L AS position"),
            "quote",
            grounding.alias("grounding"),
        )
        .distinct()
    )


def call_objections_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Return the call count, share of calls and mean interest score for each objection type within each outcome."""
    objections = F.expr(
        "if(size(objection_types) = 0, array(''), array_distinct(objection_types))"
    )
    # Also count each valid call under a null objection type, to compute the outcome totals in the same aggregation.
    objection_keys = F.when(
        F.col("is_valid"), F.array_append(objections, F.lit(None).cast("string"))
    )
    score = F.col("interest_score")
    counts = checkpoint(
        analyze_call_recordings(spark, folder)
        .select(
            "outcome_label", score, F.explode(objection_keys).alias("objection_type")
        )
        .groupBy("outcome_label", "objection_type")
        .agg(
            F.count("*").alias("calls"),
            F.avg(F.when(score.between(*_SCORE_RANGE), score)).alias("mean_interest"),
        )
    )
    outcome_totals = counts.where("objection_type IS NULL").selectExpr(
        "outcome_label", "calls AS outcome_calls"
    )
    return skew_join(
        counts.where("objection_type IS NOT NULL"), outcome_totals, "outcome_label"
    ).select(
        "outcome_label",
        "objection_type",
        "calls",
        safe_divide("calls", "outcome_calls").alias("share_of_outcome"),
        "mean_interest",
        F.col("objection_type").isin(*OBJECTION_TYPES).alias("is_listed"),
    )
