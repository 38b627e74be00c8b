"""Check approximate queries against their error bounds and iterative algorithms against NumPy."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from stakebook.plans.holdings.as_filed import approx_distinct_holders
from stakebook.plans.holdings.ownership import approx_position_quantiles
from stakebook.plans.mining.exits import predict_position_exits
from stakebook.plans.mining.overlap import ownership_centrality, similar_portfolios
from stakebook.plans.mining.peer_groups import cluster_manager_styles
from tests.support.building import read_table, write_dataset
from tests.support.comparing import (
    assert_rows_equal,
    to_sorted_tuples,
    run_equivalent_sql,
)
from tests.support.plain_archives import typed


def stock_positions(folder: str) -> pd.DataFrame:
    return pd.DataFrame(
        run_equivalent_sql(folder, "stock_positions"),
        columns=["cik", "period", "cusip", "shares", "value_usd"],
    )


def test_approx_distinct_holders_are_within_tolerance(spark, folder):
    estimated = to_sorted_tuples(approx_distinct_holders(spark, folder))
    exact = run_equivalent_sql(folder, "exact_distinct_holders")
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(approx_row[3] - exact_row[3]) <= max(1, 0.05 * exact_row[3])
        for approx_row, exact_row in zip(estimated, exact)
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    values = {
        period: sorted(map(float, rows.value_usd))
        for period, rows in stock_positions(folder).groupby("period")
    }
    estimates = approx_position_quantiles(spark, folder).collect()
    assert_rows_equal(
        [row[:3] for row in estimates],
        [
            (period, p, len(values[period]))
            for period in values
            for p in (10, 50, 90, 99)
        ],
    )
    for period, percentile, count, estimate in estimates:
        ranks = (
            math.floor((percentile - 0.5) / 100 * count),
            math.ceil((percentile + 0.5) / 100 * count) + 1,
        )
        low, high = (values[period][min(max(rank, 1), count) - 1] for rank in ranks)
        assert low <= estimate <= high


def test_similar_portfolios_match_exact_sql(spark, sample):
    assert_rows_equal(
        similar_portfolios(spark, sample),
        run_equivalent_sql(sample, "all_similar_portfolios"),
    )


@pytest.mark.parametrize(
    ("dataset", "iterations"), [("sample", 20), ("awkward", 3), ("awkward", 1)]
)
def test_centrality_matches_power_iteration(spark, request, dataset, iterations):
    folder = request.getfixturevalue(dataset)
    expected = []
    for period, edges in (
        stock_positions(folder).query("value_usd > 0").groupby("period")
    ):
        (manager_indices, ciks), (security_indices, cusips) = pd.factorize(
            edges.cik
        ), pd.factorize(edges.cusip)
        nodes = [("manager", cik) for cik in ciks] + [
            ("security", cusip) for cusip in cusips
        ]
        weights = np.zeros((len(nodes), len(nodes)))
        weights[manager_indices, len(ciks) + security_indices] = edges.value_usd.astype(
            float
        )
        weights += weights.T
        scores = np.full(len(nodes), 1 / len(nodes))
        for _ in range(iterations):
            scores = 0.15 / len(nodes) + 0.85 * weights @ (scores / weights.sum(axis=0))
        expected += [
            (period, *node, int(np.count_nonzero(row)), float(score))
            for node, row, score in zip(nodes, weights, scores)
        ]
    assert_rows_equal(ownership_centrality(spark, folder, iterations), expected)


def test_clusters_converge_and_outperform_round_robin_baseline(spark, sample):
    positions = stock_positions(sample)
    positions = positions[
        positions.period == positions.groupby("cik").period.transform("max")
    ]
    vectors = pd.crosstab(positions.cik, positions.cusip).to_numpy(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def compute_centroid_distances(
        clusters: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = {
            k: np.linalg.norm(vectors - vectors[clusters == k].mean(axis=0), axis=1)
            for k in set(clusters)
        }
        return np.array([distances[k][row] for row, k in enumerate(clusters)]), np.min(
            list(distances.values()), axis=0
        )

    result = sorted(cluster_manager_styles(spark, sample).collect())
    assert [row[:3] for row in result] == [
        (*key, size)
        for key, size in positions.groupby(["cik", "period"]).size().items()
    ]
    assigned_dist, nearest_dist = compute_centroid_distances(
        np.array([row.cluster for row in result])
    )
    assert {row.cluster for row in result} <= set(range(8))
    assert [row.distance for row in result] == pytest.approx(assigned_dist, abs=1e-6)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.95
    assert np.sum(assigned_dist**2) <= 0.98 * np.sum(
        compute_centroid_distances(np.arange(len(result)) % 8)[0] ** 2
    )


@pytest.fixture(scope="module")
def predictions(spark, sample) -> list[tuple]:
    return to_sorted_tuples(predict_position_exits(spark, sample))


def test_exit_predictions_meet_auc_and_calibration_thresholds(sample, predictions):
    assert [row[:4] for row in predictions] == [
        row
        for row in run_equivalent_sql(sample, "position_exits")
        if row[1].year >= 2024
    ]
    exited = np.array([row[3] for row in predictions])
    probabilities = pd.Series([row[4] for row in predictions])
    area_under_curve = (
        probabilities.rank()[exited].mean() - (exited.sum() + 1) / 2
    ) / (~exited).sum()
    assert area_under_curve >= 0.6
    assert abs(probabilities.mean() - exited.mean()) <= 0.05


def test_exit_predictions_do_not_leak_future_data(spark, sample, predictions, tmp_path):
    tables = {
        name: read_table(sample, name)
        for name in ("submission", "coverpage", "infotable")
    }
    periods = defaultdict(
        lambda: date.min,
        {row[0]: row[2] for row in run_equivalent_sql(sample, "effective_filings")},
    )
    cutoff_period = date(2024, 3, 31)
    tables["infotable"] = [
        row
        for row in tables["infotable"]
        if periods[typed(row["accession_number"], "text")] <= cutoff_period
    ]
    cutoff_predictions_df = predict_position_exits(
        spark, write_dataset(tmp_path, **tables)
    )
    assert_rows_equal(
        cutoff_predictions_df.drop("exited"),
        [(*row[:3], row[4]) for row in predictions if row[1] == cutoff_period],
    )
