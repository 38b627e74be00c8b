"""Tests for loads, lookups, joins and comparisons on a warehouse large enough to be split into buckets and tiles."""

import shutil
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.plans.holdings.as_filed import holdings_by_security, holdings_wide_view
from stakebook.plans.holdings.lookups import lookup_holdings
from stakebook.plans.holdings.positions import effective_positions
from stakebook.plans.ingest.comparing import compare_archives
from stakebook.plans.ingest.maintenance import upsert_latest
from stakebook.schemas import INFOTABLE, SUBMISSION, SUMMARYPAGE
from stakebook.sources import holdings_table
from stakebook.sources.holdings_table import BucketLayout
from stakebook.sources.stored_table import StoredTable
from stakebook.sources.warehouse import Warehouse
from stakebook.streaming.archive_ingest import stream_archive_ingest
from tests.support.building import archive_row, build_archive, typed_rows, write_dataset
from tests.support.comparing import assert_rows_equal, get_executed_plan, settings
from tests.support.scans import (
    count_scanned_holdings,
    count_shuffled_holdings,
    unreadable,
)

pytestmark = pytest.mark.usefixtures("cluster_like")

# Synthetic filings in 12 archives. Manager 7 has 1,500 filings, spread across all of the archives.
FILINGS = 60_000
FILINGS_PER_ARCHIVE = 5000
HOLDINGS_PER_FILING = 20
MANAGERS = 40
TOTAL_HOLDINGS = FILINGS * HOLDINGS_PER_FILING


def filings(spark, start: int, end: int, holdings: int = HOLDINGS_PER_FILING) -> dict:
    base_df = spark.range(start, end).selectExpr(
        "'f' || id AS accession_number",
        f"'z' || id DIV {FILINGS_PER_ARCHIVE} AS zip_name",
        "id AS line_no",
    )
    submission_df = base_df.selectExpr(
        "*",
        f"lpad(line_no % {MANAGERS}, 10, '0') AS cik",
        "'13F-HR' AS submissiontype",
        "date '2024-05-01' AS filing_date",
        "date '2024-03-31' AS periodofreport",
    )
    holdings_df = base_df.selectExpr(
        "*",
        f"explode(sequence(1L, {holdings})) AS infotable_sk",
        "'X' AS cusip",
        "1L AS value",
    )
    summary_df = base_df.selectExpr(
        "*", f"{holdings}L AS table_entry_total", f"{holdings}L AS table_value_total"
    )
    tables = {
        SUBMISSION: submission_df,
        SUMMARYPAGE: summary_df,
        INFOTABLE: holdings_df,
    }
    return {table: typed_rows(table, df) for table, df in tables.items()}


def make_holdings_file(*rows: tuple) -> bytes:
    lines = [
        "accession_number\tinfotable_sk\tcusip\tvalue",
        *("\t".join(map(str, row)) for row in rows),
    ]
    return "\n".join(lines).encode()


def find_files_without_matches(
    spark, warehouse: Warehouse, condition: str
) -> tuple[list[Path], int]:
    """Return the holdings files in which no row matches the condition, and their total row count."""
    df = spark.read.parquet(f"{warehouse.path}/tables/infotable")
    file_stats_df = df.groupBy("_metadata.file_path").agg(
        F.count("*").alias("rows"), F.expr(f"any({condition}) AS hit")
    )
    unmatched = file_stats_df.where("NOT hit").collect()
    return [Path(row.file_path.removeprefix("file:")) for row in unmatched], sum(
        row.rows for row in unmatched
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("large")))
    warehouse.insert(filings(spark, 0, FILINGS))
    return warehouse


@pytest.fixture
def own_store(spark, store, tmp_path) -> Warehouse:
    return Warehouse(
        spark,
        str(shutil.copytree(store.path.removeprefix("file:"), tmp_path / "warehouse")),
    )


def test_bulk_insert_reads_only_file_containing_duplicate_key(spark, own_store):
    batch = filings(spark, FILINGS, FILINGS + 5000, holdings=2)
    duplicate_df = filings(spark, 77, 78, holdings=1)[INFOTABLE].withColumn(
        "zip_name", F.lit("later")
    )
    prunable_files, prunable_row_count = find_files_without_matches(
        spark, own_store, "accession_number = 'f77'"
    )
    assert prunable_row_count > 0.97 * TOTAL_HOLDINGS
    with unreadable(prunable_files):
        result = own_store.insert(
            {**batch, INFOTABLE: batch[INFOTABLE].union(duplicate_df)}
        )
    outcome_counts_df = (
        result.outcomes.where("table_name = 'infotable'").groupBy("outcome").count()
    )
    assert_rows_equal(outcome_counts_df, [("inserted", 10_000), ("ignored", 1)])


def test_streaming_ingest_of_new_filings_does_not_scan_existing_holdings(
    spark, own_store, tmp_path
):
    holdings_tsv = make_holdings_file(*((f"new{i}", 1, "X", 1) for i in range(5000)))
    folder = write_dataset(
        tmp_path / "data", archives=[archive_row("new.zip", {"info.tsv": holdings_tsv})]
    )
    with unreadable(find_files_without_matches(spark, own_store, "false")[0]):
        stream_archive_ingest(spark, folder, str(tmp_path))
    assert own_store.loaded(INFOTABLE).count() == TOTAL_HOLDINGS + 5000


def test_manager_with_over_1000_filings_uses_dynamic_partition_pruning(spark, store):
    expected_count = TOTAL_HOLDINGS // MANAGERS
    totals_df = holdings_by_security(spark, store.path, cik=7)
    assert expected_count <= count_scanned_holdings(
        totals_df
    ) < TOTAL_HOLDINGS / 3 and "dynamicpruning" in get_executed_plan(totals_df)
    assert_rows_equal(
        totals_df, [("0000000007", None, "X", None, expected_count, expected_count)]
    )
    assert lookup_holdings(spark, store.path, ciks=[7]).count() == expected_count


def test_compare_archives_prunes_most_unrelated_holdings(spark, store, tmp_path):
    keys = range(1, HOLDINGS_PER_FILING + 1)
    rows = [
        (f"f{filing}", key, "X", 1 + (filing == 9))
        for filing in range(FILINGS_PER_ARCHIVE)
        for key in keys
    ]
    content = build_archive(
        "again.zip", {"info.tsv": make_holdings_file(*rows, ("unheard of", 1, "X", 1))}
    )
    prunable_files, prunable_row_count = find_files_without_matches(
        spark, store, "zip_name = 'z0'"
    )
    assert prunable_row_count > 0.6 * (TOTAL_HOLDINGS - len(rows))
    with unreadable(prunable_files):
        archives_df = spark.createDataFrame(
            [("again.zip", content)], ["filename", "content"]
        )
        comparison_df = compare_archives(store, archives_df, f"{tmp_path}/report")
    assert_rows_equal(
        comparison_df.groupBy().sum("rows_new", "rows_same", "rows_changed"),
        [(1, len(rows) - 20, 20)],
    )


def test_skewed_filing_joins_across_tasks_and_reflects_upserts_and_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(holdings_table, "KEYS_PER_PART", 1000)
    warehouse = Warehouse(spark, f"{tmp_path}/a 'store' 100%")
    warehouse.insert(filings(spark, 0, 1, holdings=200_000))
    warehouse.insert(filings(spark, 1, 3))
    partition_totals_df = (
        holdings_wide_view(spark, warehouse.path)
        .groupBy(F.spark_partition_id())
        .sum("value")
    )
    assert (
        count_shuffled_holdings(partition_totals_df) == []
        and max(row[1] for row in partition_totals_df.collect()) < 50_000
    )

    warehouse.upsert(
        INFOTABLE,
        filings(spark, 0, 2, holdings=1)[INFOTABLE].withColumn("value", F.expr("6L")),
    )
    warehouse.delete_filings(spark.sql("SELECT 'f2' AS accession_number"))
    for _ in ("as written", "compacted"):
        totals_df = (
            holdings_wide_view(spark, warehouse.path)
            .groupBy("accession_number")
            .sum("value")
        )
        assert_rows_equal(totals_df, [("f0", 200_005), ("f1", 25)])
        matched_df = warehouse.loaded(
            INFOTABLE, spark.sql("VALUES 'f1', 'f2', NULL AS t(accession_number)")
        )
        assert_rows_equal(
            matched_df.groupBy("accession_number").sum("value"), [("f1", 25)]
        )
        warehouse.compact()


def test_large_buckets_are_written_by_multiple_tasks_and_joined_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stakebook.session.ROWS_PER_TASK", 7000)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.insert(filings(spark, 0, 2000))
    total_df = holdings_wide_view(spark, warehouse.path).groupBy().sum("value")
    assert count_shuffled_holdings(total_df) == []
    assert_rows_equal(total_df, [(40_000,)])

    warehouse.upsert(INFOTABLE, filings(spark, 0, 2000)[INFOTABLE])
    task_id = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    task_row_counts = (
        spark.read.parquet(f"{warehouse.path}/tables/infotable")
        .groupBy("version", task_id)
        .count()
        .collect()
    )
    assert (
        len(task_row_counts) == 2 * 6
        and max(row["count"] for row in task_row_counts) < 8000
    )


def test_upsert_parallelism_scales_with_row_count(spark, monkeypatch):
    warehouse = Warehouse(spark)
    holdings_df = filings(spark, 0, 200)[INFOTABLE]
    warehouse.insert({INFOTABLE: holdings_df})
    monkeypatch.setattr(
        "stakebook.session.ROWS_PER_TASK", 4000 // spark.sparkContext.defaultParallelism
    )
    changes_df = upsert_latest(
        warehouse,
        INFOTABLE,
        holdings_df.withColumns({"zip_name": F.lit("z9"), "value": F.expr("2L")}),
    )
    assert len(changes_df.inputFiles()) >= 2 * spark.sparkContext.defaultParallelism
    assert_rows_equal(warehouse.loaded(INFOTABLE).groupBy("value").count(), [(2, 4000)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5"


def test_fully_redelivered_archives_are_skipped_by_name_and_others_by_line(
    spark, monkeypatch
):
    warehouse = Warehouse(spark)
    original_prepare = StoredTable.prepare
    shuffled_row_counts = []

    def load_archives(*archives: tuple[str | None, int, int]):
        holdings_dfs = [
            filings(spark, start, end)[INFOTABLE].withColumn(
                "zip_name", F.lit(name).cast("string")
            )
            for name, start, end in archives
        ]
        return (
            warehouse.insert({INFOTABLE: reduce(DataFrame.union, holdings_dfs)})
            .outcomes.groupBy("outcome")
            .count()
        )

    def spy_prepare(self, rows, *args, **summary):
        shuffled_row_counts.append(count_shuffled_holdings(rows, "infotable_sk"))
        return original_prepare(self, rows, *args, **summary)

    load_archives(("a", 0, 10), (None, 10, 20))
    monkeypatch.setattr("stakebook.session.ROWS_PER_TASK", 200)
    monkeypatch.setattr(StoredTable, "prepare", spy_prepare)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert_rows_equal(
            load_archives(("a", 0, 10), (None, 10, 20), ("b", 19, 22)),
            [("ignored", 420), ("inserted", 40)],
        )
        # Only the new archive's rows are shuffled, plus the stored keys of its one previously loaded filing.
        assert shuffled_row_counts == [[60 + 20]]
        assert_rows_equal(
            load_archives(("a", 0, 10), ("b", 19, 23)),
            [("ignored", 260), ("inserted", 20)],
        )
    assert_rows_equal(
        warehouse.delivered(INFOTABLE).groupBy("outcome").count(),
        [("inserted", 460), ("ignored", 20)],
    )


@pytest.mark.parametrize(
    ("rows", "archives", "expected"),
    [
        (0, 0, BucketLayout(1, 1, 1)),
        (30_000, 5, BucketLayout(1, 1, 3)),
        (2_200_000, 1, BucketLayout(8, 1, 32)),
        (110_000_000, 50, BucketLayout(32, 5, 6)),
        (10**12, 10**6, BucketLayout(65_536, 5, 6)),
    ],
)
def test_bucket_layout_scales_with_version_size(rows, archives, expected):
    assert BucketLayout.of(rows, archives) == expected
