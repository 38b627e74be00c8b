"""Shortest paths in a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.operators.joins import skew_join
from stakebook.session import scratch_table

# Longer than any real shortest path. Only repeated pointer jumping around a cycle reaches this limit.
_INFINITE_HOPS = 1 << 48


def _pointer_jump(edges: DataFrame) -> DataFrame:
    """Run one round of pointer jumping on the edges that don't end at a goal.

    Each such edge inherits the goals its target reaches and is extended past that target. Branch nodes, which have
    several outgoing non-goal edges, are not skipped because that would multiply the edges.
    """
    non_goal_edges = edges.where("NOT at_goal")
    branch_nodes = non_goal_edges.groupBy("source").count().where("count > 1")
    next_hops = (
        skew_join(edges, branch_nodes, "source", "left")
        .where("at_goal OR count IS NULL")
        .selectExpr("source AS via", "target", "at_goal", "hops AS further")
        .union(branch_nodes.selectExpr("source", "source", "false", "0L"))
    )
    return (
        skew_join(
            non_goal_edges.selectExpr("source", "target AS via", "hops"),
            next_hops,
            "via",
        )
        .selectExpr(
            "source",
            "target",
            "at_goal",
            "hops + further AS hops",
            "NULL AS known_hops",
        )
        .where(f"source != target AND hops < {_INFINITE_HOPS}")
        .union(
            edges.where("at_goal").select("source", "target", "at_goal", "hops", "hops")
        )
        .groupBy("source", "target", "at_goal")
        .agg(F.min("hops").alias("hops"), F.min("known_hops").alias("known_hops"))
    )


def shortest_hops_to_targets(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every ``goal`` reachable over (``source``, ``target``) edges.

    A path ends at the first goal it reaches. Each iteration halves the length of linear chains, so even long chains
    converge quickly, and only pairs ending at a goal are added. Stops when an iteration finds no new or shorter path.
    """
    flagged = skew_join(
        edges, goals.selectExpr("goal AS target", "true AS is_goal"), "target", "left"
    )
    edges = scratch_table(
        flagged.selectExpr(
            "source", "target", "is_goal IS TRUE AS at_goal", "1L AS hops"
        ).distinct()
    )
    while True:
        edges = scratch_table(_pointer_jump(edges))
        if edges.where("at_goal AND hops IS DISTINCT FROM known_hops").isEmpty():
            return edges.where("at_goal").selectExpr("source", "target AS goal", "hops")
