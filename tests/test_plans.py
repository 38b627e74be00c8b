"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from stakebook.operators import dedupe
from stakebook.operators.joins import lookup_join, skew_join
from stakebook.plans.crawl.discovery import find_file_links
from stakebook.plans.holdings.as_filed import (
    holdings_by_security,
    holdings_wide_view,
    security_total_value,
)
from stakebook.plans.holdings.changes import position_changes
from stakebook.plans.holdings.lookups import lookup_holdings
from stakebook.schemas import INFOTABLE, SUBMISSION, TABLES
from stakebook.sources.dataset import Dataset
from stakebook.sources.stored_table import StoredTable
from stakebook.sources.warehouse import Warehouse
from tests.support.building import write_dataset
from tests.support.comparing import assert_rows_equal, get_executed_plan, settings
from tests.support.scans import count_scanned_holdings, count_shuffled_holdings

pytestmark = pytest.mark.usefixtures("cluster_like")


def explained(df, mode: str) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, how):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 4 = 0, id % 1000, 0) AS key", "xxhash64(id) AS payload"
    )
    agg_df = df.groupBy("key").agg(F.max("payload").alias("largest"))
    low_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_threshold_conf):
        assert "skew=true" in get_executed_plan(skew_join(df, agg_df, "key", how))
        assert "skew=true" not in get_executed_plan(df.join(agg_df, "key", how))


def test_lookup_join_never_broadcasts_large_side(spark):
    fact_df = spark.range(1000).selectExpr("nullif(id % 10, 9) AS key")
    lookup_df = (
        spark.range(10_000)
        .join(spark.range(10_000), "id")
        .selectExpr("nullif(id + 5, 20) AS key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "BuildLeft" not in get_executed_plan(
            lookup_join(fact_df, lookup_df, "key")
        )
        assert_rows_equal(
            lookup_join(fact_df, lookup_df, "key"), fact_df.join(lookup_df, "key")
        )


def test_duplicate_keys_are_dropped_before_single_shuffle(spark, awkward):
    plan = get_executed_plan(Dataset(spark, awkward).loaded(INFOTABLE))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_wide_view_shuffles_holdings_once_unless_filing_is_skewed(
    spark, tmp_path, monkeypatch
):
    keys = [("big", str(key % 20)) for key in range(30)]
    keys += [("a", "1"), (" a ", "1"), ("a", None), (None, "1"), ("x", "1")]
    holdings = [
        {"accession_number": filing, "infotable_sk": key, "value": str(line)}
        for line, (filing, key) in enumerate(keys)
    ]
    submissions = [
        {"accession_number": filing} for filing in ("big", "a", "a", "empty", None)
    ]
    folder = write_dataset(tmp_path, infotable=holdings, submission=submissions)
    expected = [*(("big", key, key) for key in range(20)), ("a", 1, 30)]
    for skew_threshold, expected_shuffle_sizes in (
        (dedupe.CROWDED_ROWS, [33]),
        (10, [3, 20, 20]),
    ):
        monkeypatch.setattr(dedupe, "CROWDED_ROWS", skew_threshold)
        wide_df = holdings_wide_view(spark, folder)
        assert sorted(count_shuffled_holdings(wide_df)) == expected_shuffle_sizes
        assert_rows_equal(wide_df.select(*INFOTABLE.key, "value"), expected)


def test_scans_prune_unused_columns(spark, awkward):
    schemas = re.findall(
        "ReadSchema: (.*)", explained(holdings_by_security(spark, awkward), "formatted")
    )
    (scanned_columns,) = [
        re.findall(r"(\w+):", schema) for schema in schemas if "cusip" in schema
    ]
    assert scanned_columns == [
        *INFOTABLE.key,
        "nameofissuer",
        "cusip",
        "value",
        "sshprnamt",
        "zip_name",
        "line_no",
    ]


def test_position_changes_scans_holdings_once(spark, awkward):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*cusip",
                get_executed_plan(position_changes(spark, awkward)),
            )
        )
        == 1
    )


def test_link_discovery_parses_each_page_once_and_never_shuffles(spark, awkward):
    plan = get_executed_plan(
        find_file_links(Dataset(spark, awkward).table("index_pages")).where(
            "file_count > 0"
        )
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_type_casting_codegen_stays_below_jit_method_size_limit(spark, awkward, table):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explained(Dataset(spark, awkward).delivered(table), "codegen"),
    )
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    ("table", "column"),
    [(INFOTABLE, "value"), (SUBMISSION, "filing_date")],
    ids=["many", "one"],
)
def test_load_shuffles_rows_once_unless_filing_is_skewed(
    spark, awkward, monkeypatch, table, column
):
    shuffles_per_load = []

    def record_shuffles(self, rows, tag, **summary):
        shuffles_per_load.append(count_shuffled_holdings(rows, column))

    monkeypatch.setattr("stakebook.sources.holdings_table.MIN_ROWS_PER_FILE", 5)
    monkeypatch.setattr(StoredTable, "prepare", record_shuffles)
    monkeypatch.setattr(StoredTable, "commit", lambda self, _: self.read())
    for skew_threshold in (dedupe.CROWDED_ROWS, 20 if table is INFOTABLE else 2):
        monkeypatch.setattr(dedupe, "CROWDED_ROWS", skew_threshold)
        Warehouse(spark).insert({table: Dataset(spark, awkward).delivered(table)})
    assert [len(shuffles) for shuffles in shuffles_per_load] == [1, 2]


def test_lookups_prune_most_warehouse_data(spark, tmp_path, monkeypatch):
    empty_dataset = Dataset(spark, write_dataset(tmp_path))
    warehouse = Warehouse(spark)
    total_rows = 400_000
    accession_expr = "md5(string(id % 200)) AS accession_number"
    provenance_exprs = ["'q' AS zip_name", "id AS line_no"]
    synthetic_tables = {
        SUBMISSION: spark.range(200).selectExpr(
            accession_expr,
            "lpad(id % 100, 10, '0') cik",
            "date '2024-03-31' periodofreport",
            *provenance_exprs,
        ),
        INFOTABLE: spark.range(total_rows).selectExpr(
            accession_expr,
            "id DIV 200 infotable_sk",
            "'x' || id % 499 cusip",
            "1L value",
            *provenance_exprs,
        ),
    }
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        warehouse.insert(
            {
                table: empty_dataset.typed(table).unionByName(df, True)
                for table, df in synthetic_tables.items()
            }
        )
    monkeypatch.setattr(
        "stakebook.plans.holdings.as_filed.number_rows", lambda df, *_: df
    )

    assert (
        count_scanned_holdings(holdings_by_security(spark, warehouse.path))
        == total_rows
    )
    assert (
        4000
        <= count_scanned_holdings(holdings_by_security(spark, warehouse.path, cik=7))
        < total_rows / 5
    )
    assert (
        800
        <= count_scanned_holdings(
            security_total_value(spark, warehouse.path, cusip="X77")
        )
        < total_rows / 5
    )
    assert (
        count_scanned_holdings(
            lookup_holdings(spark, warehouse.path, ciks=["07", 999], cusips=["x77"])
        )
        < total_rows / 3
    )
    assert lookup_holdings(spark, warehouse.path, cusips=["unknown"]).isEmpty()
