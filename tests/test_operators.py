"""Tests comparing the generic operators with brute-force implementations on skewed, multi-partition inputs."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stakebook.operators import clustering, cooccurrence, joins
from stakebook.operators.components import connected_components
from stakebook.operators.dedupe import label_insert_outcomes
from stakebook.operators.edit_distance import find_pairs_within_one_edit
from stakebook.operators.paths import shortest_hops_to_targets
from stakebook.operators.ranking import exact_median, number_rows, rank_descending
from stakebook.operators.similarity import find_similar_sets
from tests.support.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def skewed(spark, rng):
    """Return a DataFrame where most rows belong to one group and most of those share one value."""
    rows = [
        (
            rng.choice(["hot"] * 6 + [None, None, str(i % 40)]),
            rng.choice([5] * 5 + [None, i % 9, -i]),
            i,
        )
        for i in range(900)
    ]
    return spark.createDataFrame(rows, "group string, value long, id long")


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("group", [[], ["group"]])
def test_number_rows_matches_window_row_number(skewed, group):
    order_by = [F.desc("value"), "id"]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    assert_rows_equal(number_rows(skewed, group, order_by), expected_df)


def test_rank_matches_window_rank_when_ties_span_partitions(skewed):
    window = Window.partitionBy("group")
    expected_rank = F.when(
        F.col("value").isNotNull(), F.rank().over(window.orderBy(F.desc("value")))
    )
    ranked_df = rank_descending(skewed, ["group"], "value", "id", sum=F.col("value"))
    assert_rows_equal(
        ranked_df.select("id", "rank", "sum_total"),
        skewed.select("id", expected_rank, F.sum("value").over(window)),
    )


def test_medians_are_exact(skewed):
    values_by_group = defaultdict(list)
    for row in skewed.dropna(subset="value").collect():
        values_by_group[row.group].append(float(row.value))
    expected = [
        (group, statistics.median(values), len(values))
        for group, values in values_by_group.items()
    ]
    assert_rows_equal(exact_median(skewed, ["group"], "value"), expected)


def test_hot_key_duplicates_are_labelled_across_tasks(spark):
    df = spark.range(0, 3000, 1, 30).selectExpr(
        "CASE WHEN id < 2900 THEN 0 WHEN id < 2990 THEN id END AS key", "-id AS line"
    )
    labelled_df = label_insert_outcomes(
        df, ["key"], ["line"], spark.sql("SELECT 2900L AS key"), F.expr("key <=> 0")
    )
    assert_rows_equal(
        labelled_df.groupBy("outcome").count(),
        [("inserted", 90), ("ignored", 2900), ("rejected", 10)],
    )
    assert_rows_equal(
        labelled_df.where("key = 0 AND outcome = 'inserted'").select("line"), [(-2899,)]
    )
    assert largest_task_share(labelled_df) < 0.5


def test_many_to_many_join_distributes_hot_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 4)
    left_df, right_df = (
        spark.range(100).selectExpr("int(id = 0) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = joins.many_to_many_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    assert largest_task_share(joined_df) < 0.5


def test_connected_components_with_long_chain_hub_and_random_edges(spark, rng):
    edges = (
        [(node, node + 1) for node in range(400)]
        + [(1000, leaf) for leaf in range(1001, 1300)]
        + [(-5, -5)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    expected = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = expected[source] | expected[target]
        expected.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    actual_df = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(
        actual_df, {(tuple(sorted(members)),) for members in expected.values()}
    )


def test_shortest_paths_with_chains_and_cycles(spark, rng):
    edges = [(node + 1, node) for node in range(100, 400)] + [
        (100, 0),
        (150, 390),
        (20, 21),
        (21, 20),
        (22, 22),
    ]
    edges += [(rng.randrange(30, 60), rng.randrange(27, 60)) for _ in range(50)]
    goals, expected = [0, 27, 28, 99], {}
    frontier, hops = {(goal, goal) for goal in goals}, 0
    while frontier:
        hops += 1
        frontier = {
            (source, goal)
            for node, goal in frontier
            for source, target in edges
            if target == node
        } - expected.keys()
        expected |= dict.fromkeys(frontier, hops)
    actual_df = shortest_hops_to_targets(
        spark.createDataFrame(edges, "source long, target long"),
        spark.createDataFrame(zip(goals), "goal long"),
    )
    assert_rows_equal(actual_df, [(*pair, hops) for pair, hops in expected.items()])


def test_single_edit_pairs_match_brute_force_levenshtein(spark):
    words = [
        ("".join(letters),)
        for length in range(5)
        for letters in product("ab📈", repeat=length)
    ] + [(None,), ("a",)]
    left_df, right_df = (
        spark.createDataFrame(words, f"{name} string") for name in ("first", "second")
    )
    assert_rows_equal(
        find_pairs_within_one_edit(left_df, right_df),
        left_df.join(right_df, F.levenshtein("first", "second") == 1).distinct(),
    )


@pytest.mark.parametrize("tile", [6, 1000])
def test_top_cooccurring_pairs_are_exact(spark, rng, monkeypatch, tile):
    monkeypatch.setattr(cooccurrence, "BASKETS_PER_TILE", tile * 2)
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_TILE", tile)
    baskets = {
        # The frequent items never co-occur, so the top pairs consist of rare items.
        "apart": [[item] for item in range(20) for _ in range(4)]
        + [[50, 51, 52]] * 2
        + [list(range(60, 200))],
        "dense": [rng.sample(range(30), 12) for _ in range(40)] + [list(range(500))],
        "copies": [list(range(100, 160))] * 5 + [[150, 155, 7], [3, 159]],
        "tiny": [[1, 2], [3]],
    }
    rows = [
        (group, basket_id, f"{item:03d}")
        for group in baskets
        for basket_id, basket in enumerate(baskets[group])
        for item in basket
    ]
    expected = []
    for group in baskets:
        pair_counts = Counter(
            pair
            for basket in baskets[group]
            for pair in combinations(sorted(f"{item:03d}" for item in basket), 2)
        )
        top_pairs = sorted(pair_counts, key=lambda pair: (-pair_counts[pair], pair))[
            :10
        ]
        expected += [
            (group, *pair, pair_counts[pair], rank)
            for rank, pair in enumerate(top_pairs, 1)
        ]
    basket_items_df = spark.createDataFrame(
        rows, "group string, basket long, item string"
    )
    support_df = basket_items_df.groupBy("group", "item").agg(
        F.count("*").alias("baskets")
    )
    assert_rows_equal(
        cooccurrence.top_cooccurring_pairs(basket_items_df, support_df, 10), expected
    )


def test_similar_sets_with_many_duplicate_sets(spark, rng, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 8)
    sets = (
        [set(range(20))] * 30
        + [set(rng.sample(range(22), 19)) for _ in range(15)]
        + [set(range(9))] * 2
    )
    sets += [set(rng.sample(range(100), 12)) for _ in range(30)]
    rng.shuffle(sets)
    members_df = spark.createDataFrame(
        [(0, set_id, item) for set_id, items in enumerate(sets) for item in items],
        "group int, id int, item int",
    )
    expected = [
        (0, id_a, id_b, len(a), len(b), len(a & b))
        for (id_a, a), (id_b, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 10 and 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert_rows_equal(find_similar_sets(members_df, 0.8, 10), expected)


def test_clustering_converges_despite_feature_hash_collisions(spark, rng, monkeypatch):
    monkeypatch.setattr(clustering, "HASHED_FEATURES", 4)
    vectors = np.zeros((45, 30))
    for set_id, vector in enumerate(vectors):
        vector[rng.sample(range(set_id % 3 * 10, set_id % 3 * 10 + 10), 4)] = 0.5
    members_df = spark.createDataFrame(
        [(int(set_id), int(item), 0.5) for set_id, item in np.argwhere(vectors)],
        "id int, item int, weight double",
    )
    _, clusters, distances = np.array(
        sorted(clustering.cluster_sets(members_df, 3).collect())
    ).T
    centroid_distances = {
        k: np.linalg.norm(vectors - vectors[clusters == k].mean(axis=0), axis=1)
        for k in set(clusters)
    }
    assert distances == pytest.approx(
        [centroid_distances[k][set_id] for set_id, k in enumerate(clusters)]
    )
    assert distances == pytest.approx(np.min(list(centroid_distances.values()), axis=0))


@pytest.mark.parametrize("items", [[0], [0, 0, 0], [0, 0, 1]])
def test_clustering_with_fewer_distinct_sets_than_clusters(spark, items):
    members_df = spark.createDataFrame(enumerate(items), "id int, item int").withColumn(
        "weight", F.lit(1.0)
    )
    assignments = clustering.cluster_sets(members_df, 8).collect()
    assert [row.distance for row in assignments] == [0] * len(items)
    assert len({row.cluster for row in assignments}) == len(set(items))
