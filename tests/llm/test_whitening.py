"""Test eigenvector refinement against known eigenvectors, and whitening against a NumPy reference."""

import math

import numpy as np
import pytest

from stakebook.llm.corpus import read_table
from stakebook.llm.eigenvectors import (
    compute_eigenpairs,
    refine_eigenvectors,
    approximate_eigenvectors,
)
from stakebook.llm.queries import whitened_embeddings
from stakebook.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm import texts
from tests.support.comparing import assert_rows_equal, get_executed_plan

SPECTRA = {
    "well apart": np.arange(40.0, 0, -1),
    "closer than single precision": 1 + 1e-9 * np.arange(30.0, 0, -1),
    "clusters within clusters": np.array(
        [9, 2 + 2e-7, 2 + 1e-7 + 1e-12, 2 + 1e-7, 2, 1, 1, 1, 0, 0]
    ),
    "all equal": np.ones(20),
    "over many orders": 10.0 ** -np.arange(0, 16, 0.25),
    "beyond the range of single precision": 1e200 * np.arange(5.0, 0, -1),
    "a single one": np.array([3.0]),
}


def make_matrix_with_spectrum(
    eigenvalues: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    ).Q
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


def distance(actual: np.ndarray, expected: np.ndarray) -> float:
    return np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()


def embeddings(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, embedding array<double>"
    )


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("spectrum", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(spectrum, seed):
    expected = SPECTRA[spectrum]
    matrix, _ = make_matrix_with_spectrum(expected, seed)
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    assert np.abs(eigenvalues - expected).max() < 1e-14 * expected[0]
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-14 * expected[0]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(expected))).max() < 1e-14


def test_refinement_step_reduces_single_precision_error_quadratically():
    matrix, expected = make_matrix_with_spectrum(np.arange(1.0, 41))
    approx_vectors = approximate_eigenvectors(matrix)
    assert (
        distance(approx_vectors, expected) > 1e-8
        and distance(refine_eigenvectors(matrix, approx_vectors)[0], expected) < 1e-12
    )


def test_resolves_eigenvectors_of_clustered_eigenvalues():
    matrix, expected = make_matrix_with_spectrum(
        np.array([5, 1 + 2e-9, 1 + 1e-9, 1, 0.1])
    )
    assert distance(approximate_eigenvectors(matrix)[:, ::-1], expected) > 0.01
    assert distance(compute_eigenpairs(matrix)[1], expected) < 1e-5


def test_sample_embeddings_match_numpy_reference(spark, sample):
    rows = sorted(read_table(spark, sample, "embeddings").collect())
    x = np.array(
        [
            [math.floor(64 * value) + 1_000_000 for value in row.embedding]
            for row in rows
        ]
    )
    scaled_deviations = len(x) * x - x.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (scaled_deviations / len(x) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-33:-1
    ]

    result_df = whitened_embeddings(spark, sample)
    table = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(len(x), 32) for name in table.column_names
    }
    assert (actual["vec_id"].T == [row.vec_id for row in rows]).all() and (
        actual["component"] == range(1, 33)
    ).all()
    assert (actual["n"] == len(x)).all() and (
        actual["deviation"].T == (scaled_deviations**2).sum(axis=1)
    ).all()
    assert distance(actual["whitened"], expected) < 1e-9
    assert np.allclose(
        actual["explained"],
        eigenvalues[:-33:-1] / eigenvalues.sum(),
        rtol=1e-11,
        atol=0,
    )
    assert 0 < actual["identity_error"].max() < 1e-11
    plan = get_executed_plan(result_df)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_whitens_valid_vectors_and_drops_invalid_ones(spark, tmp_path):
    valid_vectors = [[1.0, 0.0], [-1.0, 0.0], [1.0, 0.0], [-1.0, 0.001]]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1e30, 0.0],
        [1.0, 2.0, 3.0],
    ]
    df = embeddings(spark, valid_vectors + invalid_vectors).selectExpr(
        "nullif(vec_id, 3) AS vec_id", "embedding", "'theirs' AS n"
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [
        (vec_id, 1, 4, 256**2, sign, 1.0, 0.0)
        for vec_id, sign in zip([0, 1, 2, None], [1.0, -1.0] * 2)
    ]
    assert_rows_equal(whitened_embeddings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.25]], [[0.5, 0.25]] * 3])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    embeddings(spark, [[1e12], [-1e12]]).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = whitened_embeddings(spark, str(tmp_path)).select(
        "vec_id", "deviation", "whitened"
    )
    assert_rows_equal(result_df, [(0, None, 1.0), (1, None, -1.0)])


def test_whitens_equal_variances_with_large_mean_and_preserves_rows(spark):
    vectors = (1e9 + np.concatenate([np.eye(6), -np.eye(6)])).tolist()
    df = texts.with_conflicting_columns(
        embeddings(spark, [*vectors, None, [1.0]]).repartition(5)
    )
    whitening = fit_whitening(df, "embedding")
    result_df = whiten(df, "embedding", whitening)
    whitened = [row.whitened for row in result_df.orderBy("vec_id").collect()]
    assert whitened[12:] == [None, None] and np.allclose(
        np.cov(np.transpose(whitened[:12]), bias=True), np.eye(6)
    )
    assert (
        whitening.explained == pytest.approx([1 / 6] * 6)
        and identity_error(df, "embedding", whitening) < 1e-12
    )
    texts.assert_input_columns_preserved(result_df)

    scaled_df = embeddings(spark, (2 * np.array(vectors) - 1e9 + 5).tolist())
    assert identity_error(scaled_df, "embedding", whitening) == pytest.approx(3)
