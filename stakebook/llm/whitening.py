"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

Spark makes two passes over all vectors, one for the mean and one for the centred covariance. Only these aggregates are
collected, and their size depends only on the dimension. Vectors are never shuffled.

A vector is *valid* if it is non-empty and all its elements are finite. If valid vectors differ in length, only those
with the most common length are used, with ties going to the longest. Duplicate rows are all counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stakebook.llm.array_sums import to_list_array, to_matrix, sum_over_batches
from stakebook.llm.eigenvectors import compute_eigenpairs

# Variances below this fraction of the largest are floating-point noise and can't be scaled to 1.
_MIN_VARIANCE_RATIO = 1e-12


def is_valid_vector(vector: Column | str) -> Column:
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & all_finite, F.lit(False))


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors. The per-dimension ``sums`` are exact for integer input.

    ``components`` has one unit vector per column, in descending order of ``variances``. Zero-variance components are
    omitted.
    """

    count: int
    sums: tuple[int | float, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def takes(self, vector: Column | str) -> Column:
        return is_valid_vector(vector) & (F.size(vector) == len(self.sums))

    def apply(self, vectors: pa.Array) -> np.ndarray:
        return (to_matrix(vectors, len(self.sums)) - self.mean) @ (
            self.components / np.sqrt(self.variances)
        )


def _count_and_sums(valid_df: DataFrame) -> tuple[int, tuple[int | float, ...]]:
    is_integral = isinstance(
        valid_df.schema["vector"].dataType.elementType, IntegralType
    )
    element = F.col("col").cast("decimal(20,0)" if is_integral else "double")
    most_common = (
        valid_df.select(F.size("vector").alias("length"), F.posexplode("vector"))
        .groupBy("length", "pos")
        .agg(F.count("*").alias("vectors"), F.sum(element).alias("total"))
        .groupBy("vectors", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "sums"
            )
        )
        .agg(F.max(F.struct("vectors", "length", "sums")))
        .first()[0]
    )
    return (
        (
            most_common.vectors,
            tuple(map(int if is_integral else float, most_common.sums)),
        )
        if most_common
        else (0, ())
    )


def fit_whitening(
    df: DataFrame, column: str, max_components: int | None = None
) -> WhiteningModel:
    """Fit up to ``max_components`` components on all valid vectors in ``column``, using the population covariance.

    With fewer than two distinct vectors, including empty input, the model has no components.
    """
    valid_df = df.select(F.col(column).alias("vector")).where(is_valid_vector("vector"))
    count, sums = _count_and_sums(valid_df)
    mean = np.array([total / count for total in sums])
    dim = len(sums)

    def compute_partial_covariance(batch: pa.RecordBatch) -> np.ndarray:
        centred = to_matrix(batch["vector"], dim) - mean
        return np.triu(centred.T @ centred) / count

    upper_triangle = sum_over_batches(
        valid_df.where(F.size("vector") == dim), compute_partial_covariance, (dim, dim)
    )
    variances, eigenvectors = compute_eigenpairs(
        upper_triangle + np.triu(upper_triangle, 1).T
    )
    top_indices = np.flatnonzero(
        variances > _MIN_VARIANCE_RATIO * variances.max(initial=0)
    )[:max_components]
    return WhiteningModel(
        count,
        sums,
        eigenvectors[:, top_indices],
        variances[top_indices],
        float(np.trace(upper_triangle)),
    )


def whiten(df: DataFrame, column: str, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``, with one value per component. Rows with an invalid or wrong-length vector are kept with null."""

    @F.arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        is_null = vectors.is_null().to_numpy(zero_copy_only=False)
        return to_list_array(model.apply(vectors.drop_null())).take(
            pa.array(np.cumsum(~is_null) - 1, mask=is_null)
        )

    return df.withColumn(
        "whitened", whitened(F.when(model.takes(column), F.col(column)))
    )


def identity_error(df: DataFrame, column: str, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 with no vectors.

    This measures numerical error on the training vectors, and distribution drift on other data.
    """
    size = len(model.variances) + 1

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(batch)), model.apply(batch.column(0))])
        return augmented.T @ augmented

    moment_sums = sum_over_batches(
        df.where(model.takes(column)).select(column), compute_moments, (size, size)
    )
    if not moment_sums[0, 0]:
        return 0.0
    mean = moment_sums[0, 1:] / moment_sums[0, 0]
    second_moments = moment_sums[1:, 1:] / moment_sums[0, 0]
    return float(
        np.abs(second_moments - np.outer(mean, mean) - np.eye(size - 1)).max(initial=0)
    )
