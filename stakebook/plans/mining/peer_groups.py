"""Cluster managers into peer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.operators.clustering import cluster_sets
from stakebook.operators.joins import skew_join
from stakebook.plans.holdings.amendments import REPORT_KEY
from stakebook.plans.holdings.positions import stock_positions
from stakebook.session import checkpoint
from stakebook.sources.dataset import open_filings


def cluster_manager_styles(
    spark: SparkSession, folder: str, clusters: int = 8
) -> DataFrame:
    """Cluster managers by the stocks in their latest portfolio; ``distance`` measures how atypical each is of its cluster."""
    positions = checkpoint(
        stock_positions(open_filings(spark, folder)).select(*REPORT_KEY, "cusip")
    )
    latest_reports = (
        positions.groupBy(*REPORT_KEY)
        .count()
        .groupBy("cik")
        .agg(
            F.max("period").alias("period"),
            F.max_by("count", "period").alias("positions"),
        )
    )
    set_items = skew_join(positions, latest_reports, REPORT_KEY).selectExpr(
        "cik AS id", "cusip AS item", "1 / sqrt(positions) AS weight"
    )
    return latest_reports.join(
        cluster_sets(checkpoint(set_items), clusters).withColumnRenamed("id", "cik"),
        "cik",
    )
