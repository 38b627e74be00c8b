"""k-means clustering of sets, each represented as a unit vector with equal weight on its items."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.operators.joins import skew_join
from stakebook.session import checkpoint

HASHED_FEATURES = 1 << 14

# Refinement has converged once at most this fraction of the sets would be reassigned.
_REASSIGNMENT_TOLERANCE = 0.02

# Squared distances below this are floating-point noise, which a square root would magnify.
_EPSILON = 1e-10


def _init_clusters(members: DataFrame, num_clusters: int) -> DataFrame:
    """Assign initial clusters with MLlib k-means. Feature hashing keeps the vectors and centroids at a fixed size."""
    item_buckets = members.groupBy("id").agg(
        F.collect_set(F.pmod(F.hash("item"), F.lit(8 * HASHED_FEATURES))).alias("slots")
    )
    hashed = HashingTF(
        inputCol="slots", outputCol="hashed", numFeatures=HASHED_FEATURES, binary=True
    ).transform(item_buckets)
    vectors = Normalizer(inputCol="hashed", outputCol="features").transform(hashed)
    vectors = checkpoint(vectors.select("id", "features").sortWithinPartitions("id"))
    # Unlike the default solver, the row solver handles having fewer distinct sets than clusters.
    model = KMeans(
        k=num_clusters,
        seed=1,
        predictionCol="cluster",
        maxIter=15,
        tol=0.01,
        solver="row",
    ).fit(vectors)
    return model.transform(vectors).select("id", "cluster")


def _with_distances(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each set's exact ``distance`` to its assigned centroid, and its ``nearest`` cluster.

    Centroids stay distributed, with one row per item. Only cluster sizes and squared centroid norms are collected.
    """
    cluster_sizes = dict(assignments.groupBy("cluster").count().collect())
    members = skew_join(members, assignments, "id")
    centroids = checkpoint(
        members.groupBy("item").agg(
            *(
                F.expr(f"sum(if(cluster = {k}, weight, 0)) / {size} AS mean_{k}")
                for k, size in cluster_sizes.items()
            )
        )
    )
    squared_norms = centroids.selectExpr(
        *(f"sum(mean_{k} * mean_{k})" for k in cluster_sizes)
    ).first()
    distances_sql = ", ".join(
        f"struct(1 - 2 * sum(weight * mean_{k}) + {squared_norm!r}D AS squared, {k} AS k)"
        for k, squared_norm in zip(cluster_sizes, squared_norms)
    )
    return checkpoint(
        skew_join(members, centroids, "item")
        .groupBy("id", "cluster")
        .agg(F.expr(f"array({distances_sql}) AS to_means"))
        .selectExpr(
            "id",
            "cluster",
            "array_min(to_means) AS best",
            "filter(to_means, to -> to.k = cluster)[0] AS own",
        )
        .selectExpr(
            "id",
            "cluster",
            f"if(own.squared < {_EPSILON}, 0, sqrt(own.squared)) AS distance",
            f"if(best.squared < own.squared - {_EPSILON}, best.k, cluster) AS nearest",
        )
    )


def cluster_sets(members: DataFrame, num_clusters: int) -> DataFrame:
    """Return each set's ``cluster`` and its ``distance`` to that cluster's centroid.

    ``members`` has the columns ``id``, ``item`` and ``weight`` (the item's value in the unit vector). It is scanned
    repeatedly, so it should be materialised. Clusters are initialised on hashed features, then refined on the original
    items until convergence.
    """
    if members.isEmpty():
        return members.selectExpr("id", "0 AS cluster", "0D AS distance")
    assignments = _init_clusters(members, num_clusters)
    while True:
        distances = _with_distances(members, assignments)
        if (
            distances.selectExpr("avg(int(nearest != cluster))").first()[0]
            <= _REASSIGNMENT_TOLERANCE
        ):
            return distances.drop("nearest")
        assignments = distances.selectExpr("id", "nearest AS cluster")
