"""Detect and redact credentials: regex rules generate candidates, and a character-level CNN scores each one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.llm.convolution import AFTER_CHARS, BEFORE_CHARS, CharacterCnn, Finding
from stakebook.llm.corpus import unique_column_name, map_text_batches
from stakebook.llm.secret_candidates import find_candidates
from stakebook.llm.training import sigmoid
from stakebook.operators.joins import skew_join
from stakebook.session import scratch_table

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double, match_start: bigint>>"
PLACEHOLDER = "[SECRET]"

_BINS_PER_LOGIT = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the network and selecting its thresholds.

    One in ``calibration_one_in`` values is held out, with all its findings, for calibration and threshold selection.
    Training uses up to ``sample_findings`` remaining findings per class, with values of at most ``sample_chars``.
    """

    recall: float = 0.99
    calibration_one_in: int = 4
    sample_findings: int = 6000
    sample_chars: int = 512
    steps: int = 500
    seed: int = 0


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    match_start: int


@dataclass(frozen=True)
class SecretModel:
    """A trained network, the slope and intercept that calibrate its logits, and a score threshold per kind."""

    network: CharacterCnn
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def scores(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the calibrated probability that each finding is a secret."""
        return sigmoid(np.polyval(self.calibration, self.network.logits(findings)))

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text.

        Matches of ``certain`` rules are always included. Others must meet their threshold and not be contained in an
        earlier span.
        """
        candidates = find_candidates(texts)
        scores = self.scores([cand.finding for cand in candidates])
        spans = [[] for _ in range(len(texts))]
        max_ends = [0] * len(texts)
        for (row, start, end, rule, _, match_start), score in zip(
            candidates, scores.tolist(), strict=True
        ):
            if rule.certain or (
                score >= self.thresholds.get(rule.kind, 0.5) and end > max_ends[row]
            ):
                spans[row].append(Span(rule.kind, start, end, score, match_start))
                max_ends[row] = max(max_ends[row], end)
        return spans


def _fit_network(findings: DataFrame, config: TrainingConfig) -> CharacterCnn:
    """Train the network on a sample balanced by kind, so that one frequent kind cannot dominate it."""
    deduplicated = findings.where(F.length("value") <= config.sample_chars).distinct()
    group_sizes = deduplicated.groupBy("is_secret", "kind").agg(
        F.count("*").alias("size")
    )
    hash_rank = (F.xxhash64(*Finding._fields) / 2.0**64 + 0.5) * F.col("size")
    ranked = scratch_table(
        skew_join(deduplicated, group_sizes, ["is_secret", "kind"]).withColumn(
            "place", hash_rank
        )
    )
    by_class = [
        ranked.where(F.col("is_secret") == label).orderBy("place")
        for label in (False, True)
    ]
    sampled = scratch_table(
        DataFrame.union(*(df.limit(config.sample_findings) for df in by_class))
    )
    rows = sorted(sampled.select("is_secret", "place", *Finding._fields).collect())
    is_secret = np.array([row.is_secret for row in rows])
    examples = [Finding(*row[2:]) for row in rows]
    if is_secret.all() or not is_secret.any():
        raise ValueError("training needs findings of both secrets and harmless strings")
    return CharacterCnn.fit(examples, is_secret, config.steps, config.seed)


def _logit_histogram(findings: DataFrame, network: CharacterCnn) -> pd.DataFrame:
    """Count findings by kind, label and logit bin. Logits are bounded, so the result is safe to collect."""

    @F.arrow_udf("double")
    def logit(before: pa.Array, value: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array(
            network.logits(
                list(
                    map(
                        Finding,
                        before.to_pylist(),
                        value.to_pylist(),
                        after.to_pylist(),
                    )
                )
            )
        )

    logit_bin = (
        F.floor(logit(*Finding._fields) * _BINS_PER_LOGIT) / _BINS_PER_LOGIT
    ).alias("logit")
    counts = (
        findings.select("kind", "is_secret", logit_bin)
        .groupBy("kind", "is_secret", "logit")
        .count()
    )
    return (
        counts.toArrow()
        .to_pandas()
        .sort_values(["logit", "kind", "is_secret"], ascending=False)
    )


def _calibrate(histogram: pd.DataFrame) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method. Label smoothing keeps the slope finite if the classes are separable."""
    counts = histogram["count"].to_numpy()
    is_secret = histogram["is_secret"].to_numpy(bool)
    num_positives = counts[is_secret].sum()
    num_negatives = counts[~is_secret].sum()
    if not (num_positives and num_negatives):
        return 1.0, 0.0
    targets = np.where(
        is_secret, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.column_stack([histogram["logit"], np.ones(len(counts))])
    coefficients = np.zeros(2)
    for _ in range(50):
        scores = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (counts * scores * (1 - scores)) @ inputs + 1e-6 * np.eye(
            2
        )
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (counts * (scores - targets))
        )
    return float(coefficients[0]), float(coefficients[1])


def _select_threshold(
    positives: pd.DataFrame, calibration: tuple[float, float], recall: float
) -> float:
    """Return the highest score threshold that achieves ``recall``, capped at 0.5."""
    eligible_logits = positives["logit"][
        positives["count"].cumsum() >= recall * positives["count"].sum()
    ]
    return min(0.5, float(sigmoid(np.polyval(calibration, eligible_logits.max()))))


def train_secret_model(
    findings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SecretModel:
    """Train and calibrate a model on rows of ``kind``, ``before``, ``value``, ``after`` and ``is_secret``.

    A null ``before`` or ``after`` is treated as empty. Rows with a null in any of the other columns are dropped.
    """
    before = F.right(F.coalesce("before", F.lit("")), F.lit(BEFORE_CHARS)).alias(
        "before"
    )
    after = F.left(F.coalesce("after", F.lit("")), F.lit(AFTER_CHARS)).alias("after")
    findings = scratch_table(
        findings.select("kind", before, "value", after, "is_secret").dropna()
    )
    is_holdout = F.pmod(F.xxhash64("value"), F.lit(config.calibration_one_in)) == 0
    network = _fit_network(findings.where(~is_holdout), config)
    histogram = _logit_histogram(findings.where(is_holdout), network)
    calibration = _calibrate(histogram)
    positives_by_kind = histogram[histogram["is_secret"]].groupby("kind")
    thresholds = {
        kind: _select_threshold(rows, calibration, config.recall)
        for kind, rows in positives_by_kind
    }
    return SecretModel(network, calibration, thresholds)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` column of spans, sorted by start, with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are in code points and ``end`` is exclusive. ``match_start`` is the start of the full regex match: for
    ``token=...``, the key rather than the value. Each text is scanned independently and in full, including duplicate
    rows, without a shuffle. Null or empty text yields no spans, and empty input yields an empty DataFrame.
    """
    return map_text_batches(
        docs, lambda texts: [model.spans(texts)], f"secrets {SPANS_SCHEMA}"
    )


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the spans that ``scan_secrets`` detects with ``placeholder``, merging overlapping spans.

    Texts without secrets, including nulls, are left unchanged.
    """

    def redact_batch(texts: pa.Array) -> list:
        row_spans = enumerate(model.spans(texts))
        return [
            [
                _redact_spans(texts[row].as_py(), spans, placeholder) if spans else None
                for row, spans in row_spans
            ]
        ]

    redacted_col = unique_column_name(docs, "changed")
    redacted = map_text_batches(docs, redact_batch, f"{redacted_col} string")
    return redacted.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )
