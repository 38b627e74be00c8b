"""Graph analysis of the reporting relationships between managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.filings import quarter_end
from stakebook.operators.components import connected_components
from stakebook.operators.joins import skew_join
from stakebook.operators.paths import shortest_hops_to_targets
from stakebook.schemas import (
    HOLDINGS_REPORTS,
    NOTICES,
    OTHERMANAGER,
    OTHERMANAGER2,
    SUBMISSION,
    Table,
)
from stakebook.session import checkpoint
from stakebook.sources.dataset import Filings, open_filings


def _referenced_managers(filings: Filings, table: Table) -> DataFrame:
    return (
        filings.loaded(table)
        .where("cik IS NOT NULL")
        .selectExpr("accession_number", "cik AS target")
    )


def manager_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group managers into connected components, linking each filer to the managers that its filings reference."""
    filings = open_filings(spark, folder)
    filers = (
        filings.loaded(SUBMISSION)
        .where("cik IS NOT NULL")
        .select("accession_number", "cik")
    )
    references = _referenced_managers(filings, OTHERMANAGER).union(
        _referenced_managers(filings, OTHERMANAGER2)
    )
    edges = skew_join(references, filers, "accession_number").selectExpr(
        "bigint(cik) AS source", "bigint(target) AS target"
    )
    members = (
        connected_components(edges)
        .unionByName(
            filers.selectExpr("bigint(cik) AS node", "true AS is_filer"),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(
            F.coalesce(F.max("component"), "node").alias("component"),
            (F.count("is_filer") > 0).alias("is_filer"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, "component").selectExpr(
        "lpad(string(node), 10, '0') AS cik",
        "lpad(string(smallest), 10, '0') AS group_cik",
        "group_size",
        "is_filer",
    )


def reporting_chains(spark: SparkSession, folder: str) -> DataFrame:
    """For each manager that filed only a notice, find the managers that report its holdings and the hop count to each.

    Notices are followed transitively within a quarter. If no reporter is reachable, ``reporter_cik`` is an empty string.
    """
    filings = open_filings(spark, folder)
    submissions = (
        filings.loaded(SUBMISSION)
        .dropna(subset=["cik", "periodofreport"])
        .where(F.col("submissiontype").isin(*HOLDINGS_REPORTS, *NOTICES))
        .select(
            "accession_number",
            F.struct(quarter_end("periodofreport").alias("period"), "cik").alias(
                "source"
            ),
            F.col("submissiontype").isin(*HOLDINGS_REPORTS).alias("reports"),
        )
    )
    managers = checkpoint(
        submissions.groupBy("source").agg(F.max("reports").alias("reports"))
    )
    notice_only_managers = managers.where("NOT reports").select("source")
    notices = skew_join(submissions, notice_only_managers, "source", "left_semi")
    edges = skew_join(
        _referenced_managers(filings, OTHERMANAGER), notices, "accession_number"
    ).selectExpr("source", "struct(source.period, target AS cik) AS target")
    chains = shortest_hops_to_targets(
        edges, managers.where("reports").selectExpr("source AS goal")
    )
    return notice_only_managers.join(chains, "source", "left").selectExpr(
        "source.period", "source.cik", "coalesce(goal.cik, '') AS reporter_cik", "hops"
    )
