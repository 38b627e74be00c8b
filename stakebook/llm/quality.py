"""Classify document quality with regularized quadratic discriminant analysis (Friedman, 1989) on text statistics.

Good and poor documents are each modeled as a multivariate Gaussian. Fitting requires only per-class moments, which are
aggregated over all labeled documents, so there is no sampling and no documents are collected to the driver. Covariance
shrinkage is selected by cross-validation in one additional pass over the materialized statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.llm.array_sums import to_list_array, to_matrix, sum_over_batches
from stakebook.llm.corpus import map_text_batches
from stakebook.llm.text_statistics import STATISTICS, compute_text_statistics
from stakebook.llm.training import sigmoid
from stakebook.operators.joins import skew_join
from stakebook.session import scratch_table

QUALITY_THRESHOLD = 0.7
NUM_FOLDS = 5

_NUM_FEATURES = len(STATISTICS)

# Added to every variance so that a constant feature does not make the covariance matrix singular.
_MIN_VARIANCE = 1e-4


class Shrinkage(NamedTuple):
    """Weights for shrinking a class covariance toward the ``pooled`` covariance, then toward its ``diagonal``."""

    pooled: float
    diagonal: float


SHRINKAGE_GRID = tuple(
    map(Shrinkage._make, product((0.01, 0.1, 0.3, 0.6, 0.9), (0.01, 0.1, 0.3, 0.6)))
)


class Gaussian(NamedTuple):
    """A multivariate Gaussian, stored as its mean and the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -(squared Mahalanobis distance + log-determinant) / 2."""
        squared_distances = np.square((points - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - squared_distances / 2


@dataclass(frozen=True)
class QualityModel:
    """The class-conditional distributions and the prior log-odds that a document is good."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float
    shrinkage: Shrinkage

    @classmethod
    def fit(cls, moments: np.ndarray, shrinkage: Shrinkage) -> QualityModel:
        """Fit from ``moments``, the per-class sums of ``z z^T``, where ``z`` is a 1 followed by the features."""
        counts = moments[:, 0, 0]
        prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
        if not counts.all():
            standard_normal = Gaussian(np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES))
            return cls(standard_normal, standard_normal, prior_log_odds, shrinkage)
        means = moments[:, 0, 1:] / counts[:, None]
        covariances = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        covariances += shrinkage.pooled * (
            np.average(covariances, axis=0, weights=counts) - covariances
        )
        covariances *= 1 - shrinkage.diagonal * (1 - np.eye(_NUM_FEATURES))
        poor, good = map(
            Gaussian.of, means, covariances + _MIN_VARIANCE * np.eye(_NUM_FEATURES)
        )
        return cls(poor, good, prior_log_odds, shrinkage)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of ``features``."""
        return sigmoid(
            self.good.log_density(features)
            - self.poor.log_density(features)
            + self.prior_log_odds
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` feature column computed from the full text, without a shuffle. Null is treated as empty."""
    return map_text_batches(
        docs,
        lambda texts: [to_list_array(compute_text_statistics(texts))],
        "statistics array<double>",
    )


def _examples_to_arrays(
    examples: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        to_matrix(examples["statistics"], _NUM_FEATURES),
        examples["good"].to_numpy(),
        examples["fold"].to_numpy(),
    )


def _moments_per_fold(examples: pa.RecordBatch) -> np.ndarray:
    features, labels, folds = _examples_to_arrays(examples)
    design_matrix = np.column_stack([np.ones(len(features)), features])
    groups = [
        [design_matrix[(folds == fold) & (labels == label)] for label in (0, 1)]
        for fold in range(NUM_FOLDS)
    ]
    return np.array(
        [[group.T @ group for group in fold_groups] for fold_groups in groups]
    )


def _select_shrinkage(
    examples: DataFrame, moments: np.ndarray, shrinkages: Sequence[Shrinkage]
) -> Shrinkage:
    """Return the shrinkage with the lowest cross-validated squared error, choosing the first on ties."""
    train_moments_by_fold = [
        np.delete(moments, fold, axis=0).sum(axis=0) for fold in range(NUM_FOLDS)
    ]
    models = [
        [QualityModel.fit(train_moments, shrinkage) for shrinkage in shrinkages]
        for train_moments in train_moments_by_fold
    ]

    def sum_squared_errors(batch: pa.RecordBatch) -> np.ndarray:
        features, labels, folds = _examples_to_arrays(batch)
        errors = np.zeros(len(shrinkages))
        for fold, fold_models in enumerate(models):
            val_features, val_labels = features[folds == fold], labels[folds == fold]
            errors += [
                np.square(model.scores(val_features) - val_labels).sum()
                for model in fold_models
            ]
        return errors

    return shrinkages[
        sum_over_batches(examples, sum_squared_errors, (len(shrinkages),))
        .round(6)
        .argmin()
    ]


def train_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    shrinkages: Sequence[Shrinkage] = SHRINKAGE_GRID,
) -> QualityModel:
    """Train on all ``with_statistics`` rows that have a match in ``labels`` (``doc_id``, ``quality`` as 0 or 1).

    Label rows with a null are ignored, and conflicting labels resolve to poor. Duplicate documents are all counted and
    assigned to the same fold. If either class has no examples, every score is the smoothed fraction of good labels,
    which is 0.5 when there are no labels.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.min((F.col("quality") != 0).cast("int")).alias("good"))
        .dropna()
    )
    labeled_df = skew_join(
        features_df.select("doc_id", "statistics"), doc_labels, "doc_id"
    )
    examples = scratch_table(
        labeled_df.selectExpr(
            "statistics", "good", f"pmod(xxhash64(statistics), {NUM_FOLDS}) AS fold"
        )
    )
    moments = sum_over_batches(
        examples,
        _moments_per_fold,
        (NUM_FOLDS, 2, _NUM_FEATURES + 1, _NUM_FEATURES + 1),
    )
    return QualityModel.fit(
        moments.sum(axis=0), _select_shrinkage(examples, moments, shrinkages)
    )


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1 to the output of ``with_statistics``. The score depends only on the text.

    Each row is scored independently, including duplicates and empty texts. Empty input produces no rows.
    """

    @F.arrow_udf("double")
    def predict_quality(features: pa.Array) -> pa.Array:
        return pa.array(model.scores(to_matrix(features, _NUM_FEATURES)))

    return features_df.withColumn("score", predict_quality("statistics"))
