"""Portfolio overlap: co-held stocks, similar portfolios and centrality in the ownership graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.operators.cooccurrence import top_cooccurring_pairs
from stakebook.operators.joins import skew_join
from stakebook.operators.pagerank import bipartite_pagerank
from stakebook.operators.similarity import find_similar_sets
from stakebook.plans.holdings.positions import stock_positions
from stakebook.session import checkpoint, scratch_table
from stakebook.sources.dataset import open_filings


def co_held_securities(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """Return each quarter's top ``count`` stock pairs by number of common holders.

    ``lift`` is the ratio of that number to the number expected if the two stocks were held independently.
    """
    positions = stock_positions(open_filings(spark, folder))
    positions = checkpoint(
        positions.selectExpr(
            "period AS group", "bigint(cik) AS basket", "cusip AS item"
        )
    )
    holder_counts = checkpoint(
        positions.groupBy("group", "item").agg(F.count("*").alias("baskets"))
    )
    pairs = top_cooccurring_pairs(positions, holder_counts, count)
    for side in "ab":
        side_counts = holder_counts.selectExpr(
            "group", f"item AS item_{side}", f"baskets AS holders_{side}"
        )
        pairs = pairs.join(side_counts, ["group", f"item_{side}"])
    return pairs.join(
        positions.groupBy("group").agg(F.count_distinct("basket").alias("managers")),
        "group",
    ).selectExpr(
        "group AS period",
        "bigint(rank) AS pair_rank",
        "item_a AS cusip_a",
        "item_b AS cusip_b",
        "common AS common_holders",
        "holders_a",
        "holders_b",
        "double(common) * managers / (double(holders_a) * holders_b) AS lift",
    )


def similar_portfolios(
    spark: SparkSession, folder: str, threshold: float = 0.8, min_size: int = 10
) -> DataFrame:
    """Find pairs of managers whose stocks in a quarter have high Jaccard similarity, e.g. copycats or duplicate reporters.

    All returned figures are exact. About one in 500 pairs right at the threshold is missed; identical pairs never are.
    """
    positions = stock_positions(open_filings(spark, folder))
    set_items = positions.selectExpr(
        "period AS group", "bigint(cik) AS id", "cusip AS item"
    )
    return find_similar_sets(set_items, threshold, min_size).selectExpr(
        "group AS period",
        *(f"lpad(string(id_{side}), 10, '0') AS cik_{side}" for side in "ab"),
        "size_a",
        "size_b",
        "common",
        "common / (size_a + size_b - common) AS jaccard",
    )


def ownership_centrality(
    spark: SparkSession, folder: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on each quarter's bipartite graph of managers and stocks, weighted by position value in USD."""
    edges = checkpoint(
        stock_positions(open_filings(spark, folder))
        .where("value_usd > 0")
        .selectExpr(
            "period",
            "cik AS manager",
            "cusip AS security",
            "double(value_usd) AS weight",
        )
    )
    nodes = checkpoint(
        edges.unpivot(
            ["period", "weight"], ["manager", "security"], "node_type", "node"
        )
        .groupBy("period", "node_type", "node")
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    for side, node_type in [("left", "manager"), ("right", "security")]:
        endpoints = nodes.where(F.col("node_type") == node_type)
        endpoints = endpoints.selectExpr(
            "period",
            f"node AS {node_type}",
            f"id AS {side}",
            f"strength AS {side}_strength",
        )
        weight_share = F.col("weight") / F.col(f"{side}_strength")
        edges = skew_join(edges, endpoints, ["period", node_type]).withColumn(
            f"{side}_share", weight_share
        )
    normalized_edges = scratch_table(
        edges.select("left", "right", "left_share", "right_share")
    )
    scores = bipartite_pagerank(normalized_edges, iterations, damping)
    nodes_with_counts = skew_join(
        nodes, nodes.groupBy("period").agg(F.count("*").alias("nodes")), "period"
    )
    return nodes_with_counts.join(scores, "id").selectExpr(
        "period", "node_type", "node", "degree", "score / nodes AS score"
    )
