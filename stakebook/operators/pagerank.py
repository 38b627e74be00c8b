"""Weighted PageRank on an undirected bipartite graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakebook.operators.joins import skew_join
from stakebook.session import checkpoint

_STEPS_PER_CHECKPOINT = 10


def bipartite_pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each node's ``id`` and ``score`` after exactly ``iterations`` iterations.

    Scores start at 1 and keep a mean of 1. Each edge has the node ids ``left`` and ``right``, plus ``left_share`` and
    ``right_share``, its fraction of each endpoint's total weight. ``edges`` should be materialized. Steps between two
    checkpoints reuse its shuffles, and shuffle hash joins avoid sorting it.

    One side's scores depend only on the other side's scores from the previous iteration. Each step therefore propagates
    two consecutive iterations in one direction, which is half the work of propagating in both directions.
    """

    def damped_sum(contribution: Column) -> Column:
        return (1 - damping) + damping * F.sum(contribution)

    def propagate(scores: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        weight = F.col(f"{src_col}_share")
        return (
            skew_join(
                edges,
                scores.withColumnRenamed("id", src_col).hint("shuffle_hash"),
                src_col,
            )
            .groupBy(F.col(dst_col).alias("id"))
            .agg(
                damped_sum(weight * F.col("score")).alias("score"),
                damped_sum(weight * F.col("previous")).alias("previous"),
            )
        )

    sides = ["right", "left"]
    scores = edges.groupBy(F.col("right").alias("id")).agg(
        damped_sum(F.col("left_share")).alias("score"), F.lit(1.0).alias("previous")
    )
    for iteration in range(2, iterations + 1):
        scores = propagate(scores, *sides)
        sides.reverse()
        if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = checkpoint(scores)
    return scores.select("id", "score").union(
        propagate(scores, *sides).select("id", "previous")
    )
