"""Tests for the table change feed and the incremental position refresh that consumes it."""

import shutil
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from stakebook import cli
from stakebook.plans.holdings.amendments import get_holdings_filings
from stakebook.plans.holdings.changes import position_changes
from stakebook.plans.holdings.positions import (
    effective_positions,
    open_positions_table,
    positions,
    aggregate_positions,
)
from stakebook.plans.holdings.refresh import refresh_warehouse_positions
from stakebook.plans.ingest.loading import load_raw_tables
from stakebook.plans.ingest.maintenance import holding_change_feed
from stakebook.plans.ingest.staged_loading import load_staged, list_staged_files
from stakebook.schemas import COVERPAGE, INFOTABLE, SUBMISSION
from stakebook.sources import stored_table
from stakebook.sources.dataset import Dataset
from stakebook.sources.ledger import ImportLedger
from stakebook.sources.stored_table import StoredTable
from stakebook.sources.versions import MissingHistoryError
from stakebook.sources.warehouse import Warehouse
from tests import test_worked_example as example
from tests.support.building import at, parse_delimited_rows, write_dataset
from tests.support.comparing import assert_rows_equal, to_sorted_tuples

SOURCE_TABLES = [SUBMISSION, COVERPAGE, INFOTABLE]


def die(*_, **__):
    raise ConnectionError


def assert_incremental_matches_rebuild(warehouse: Warehouse) -> None:
    stored_df = open_positions_table(warehouse).read()
    assert_rows_equal(
        stored_df,
        aggregate_positions(warehouse, get_holdings_filings(warehouse)).select(
            stored_df.columns
        ),
    )


def test_applying_change_feed_to_any_snapshot_yields_latest_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "VERSIONS_PER_GENERATION", 3)
    table = StoredTable(spark, str(tmp_path), "key int, value string")
    snapshots = {0: Counter()}

    def make_df(values_sql: str):
        return spark.sql(
            f"SELECT int(key) AS key, value FROM VALUES {values_sql} AS t(key, value)"
        )

    def assert_feeds_match_snapshots() -> None:
        for version, snapshot in snapshots.items():
            feed = to_sorted_tuples(table.changes_since(version))
            inserted, deleted = (
                Counter(row[:2] for row in feed if row[2] == change)
                for change in ("insert", "delete")
            )
            assert snapshot + inserted == snapshots[table.latest_number()] + deleted

    steps = [
        lambda: table.append(make_df("(1, 'a'), (1, 'a'), (2, 'b'), (NULL, 'c')")),
        lambda: table.prepare(make_df("(9, 'never committed')")),
        lambda: table.merge(
            make_df("(1, ''), (NULL, '')").select("key"), make_df("(1, 'd')")
        ),
        lambda: table.append(make_df("(3, 'd'), (4, 'e')")),
        lambda: table.merge(make_df("(0, 'd'), (0, 'a')").select("value")),
        assert_feeds_match_snapshots,
        lambda: table.replace(make_df("(5, 'f')")),
        table.compact,
        assert_feeds_match_snapshots,
    ]
    for step in steps:
        step()
        snapshots[table.latest_number()] = Counter(to_sorted_tuples(table.read()))
    assert Counter({(2, "b"): 1, (4, "e"): 1}) in snapshots.values()
    merge_changes = [
        (1, "a", "delete"),
        (1, "a", "delete"),
        (None, "c", "delete"),
        (1, "d", "insert"),
    ]
    assert_rows_equal(table.changes_since(1, until=3), merge_changes)

    for folder in table.obsolete_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert table.changes_since(table.latest_number()).isEmpty()
    for version in (1, table.latest_number() + 1):
        with pytest.raises(MissingHistoryError):
            table.changes_since(version)


def test_refresh_includes_rows_loaded_without_import_mark(spark, tmp_path):
    def write_staged_file(part_number: int, shares: int, field_count: int) -> None:
        fields = [
            "a",
            part_number,
            "N",
            "COM",
            "X",
            "\\N",
            1,
            shares,
            "SH",
            *["\\N"] * 6,
        ][:field_count]
        (tmp_path / f"q__INFOTABLE_{part_number}_normalized.tsv").write_text(
            "\t".join(map(str, fields))
        )

    (tmp_path / "q__SUBMISSION_normalized.tsv").write_text(
        "a\t2023-05-01\t13F-HR\t1\t2023-03-31\n"
    )
    write_staged_file(1, 10, field_count=15)
    write_staged_file(3, 1, field_count=14)
    warehouse = Warehouse(spark)
    for field_count, change in [(14, ("insert", None, 10)), (15, ("update", 10, 15))]:
        write_staged_file(2, 5, field_count)
        load_staged(warehouse, list_staged_files(spark, str(tmp_path)))
        assert_rows_equal(
            refresh_warehouse_positions(warehouse).select(
                "change", "old_shares", "new_shares"
            ),
            [change],
        )
    assert_rows_equal(warehouse.ledger.marked_tables(), [("q", "submission")])
    assert_rows_equal(
        effective_positions(spark, warehouse.path).select("shares"), [(15,)]
    )


def test_positions_match_full_rebuild_after_crashes_corrections_and_missing_history(
    spark, tmp_path, monkeypatch
):
    dataset = Dataset(spark, example.write_history(tmp_path, example.FILING_HISTORY))
    warehouse = Warehouse(spark)
    load_raw_tables(warehouse, dataset, [SUBMISSION, COVERPAGE])
    assert refresh_warehouse_positions(warehouse).isEmpty()

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ImportLedger, "mark", die)
        load_raw_tables(warehouse, dataset, SOURCE_TABLES)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "commit", die)
        refresh_warehouse_positions(warehouse)
    refresh_warehouse_positions(warehouse)
    assert_rows_equal(
        open_positions_table(warehouse).read(),
        example.EXPECTED_RESULTS[effective_positions],
    )

    corrected_df = (
        dataset.typed(SUBMISSION)
        .where("accession_number = 'b2'")
        .replace(example.BOB, "0000000003")
    )
    warehouse.upsert(SUBMISSION, corrected_df)
    rebuilt_df = aggregate_positions(warehouse, get_holdings_filings(warehouse))
    assert_rows_equal(positions(warehouse).select(rebuilt_df.columns), rebuilt_df)
    changes_df = refresh_warehouse_positions(warehouse).select(
        "cik", "period", "change"
    )
    assert_rows_equal(
        changes_df,
        [(example.BOB, example.Q1, "delete"), ("0000000003", example.Q1, "insert")],
    )

    warehouse.delete_filings(spark.sql("SELECT 'a2' AS accession_number"))
    warehouse.compact()
    for folder in warehouse.obsolete_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    changes_df = refresh_warehouse_positions(warehouse).select("cusip", "change")
    assert_rows_equal(changes_df, [("X", "update"), ("Y", "insert"), ("Z", "delete")])
    assert_incremental_matches_rebuild(warehouse)


def test_queries_include_new_loads_without_rescanning_unchanged_holdings(
    spark, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    def load_archive(
        zip_name: str, submissions: list[str], holdings: list[str]
    ) -> None:
        tables = {
            "submission": parse_delimited_rows(
                "accession_number|filing_date|submissiontype|cik|periodofreport",
                *submissions,
            ),
            "infotable": parse_delimited_rows(
                "accession_number|infotable_sk|cusip|value|sshprnamt|sshprnamttype",
                *holdings,
            ),
        }
        raw_tables = {
            table: [{**row, "zip_name": zip_name} for row in rows]
            for table, rows in tables.items()
        }
        load_raw_tables(
            warehouse,
            Dataset(spark, write_dataset(tmp_path / zip_name, **raw_tables)),
            [SUBMISSION, INFOTABLE],
        )

    first_batch = [
        "a1|2023-05-01|13F-HR|1|2023-03-31",
        "b1|2023-05-01|13F-HR|2|2023-03-31",
    ]
    load_archive(
        "2023q2_x",
        first_batch,
        ["a1|1|X|100|10|SH", "a1|2|Y|50|5|SH", "b1|1|X|70|7|SH"],
    )
    refresh_warehouse_positions(warehouse)
    refreshed_version = open_positions_table(warehouse).latest_number()
    first_batch_files = warehouse.loaded(INFOTABLE).inputFiles()

    # The first manager reports a new quarter, and the second refiles its existing report.
    second_batch = [
        "a2|2023-08-01|13F-HR|1|2023-06-30",
        "b2|2023-08-01|13F-HR|2|2023-03-31",
    ]
    load_archive("2023q3_x", second_batch, ["a2|1|X|150|15|SH", "b2|1|Z|30|3|SH"])
    assert first_batch_files
    for path in first_batch_files:
        Path(urlparse(path).path).write_bytes(b"corrupted on purpose")

    expected_positions = [(1, "X", 10), (1, "Y", 5), (1, "X", 15), (2, "Z", 3)]
    assert_rows_equal(
        effective_positions(spark, warehouse.path).selectExpr(
            "int(cik)", "cusip", "shares"
        ),
        expected_positions,
    )
    changes_df = position_changes(spark, warehouse.path).select(
        "cusip", "share_change", "change"
    )
    assert_rows_equal(changes_df, [("X", 5, "increased"), ("Y", -5, "closed")])
    assert open_positions_table(warehouse).latest_number() == refreshed_version


def test_holding_change_feed_via_api_and_cli(spark, tmp_path, capsys):
    holdings = parse_delimited_rows(
        "accession_number|infotable_sk|value|zip_name",
        "a|1|10|2023q1_marked",
        "a|2|20|2023q1_marked",
        "a|2||2023q2_new",
        "b|1|30|2023q2_new",
        "|1|40|2023q2_new",
    )
    import_marks = [{"zip_name": "2023q1_marked", "imported_at": at(0)}]
    path = f"{tmp_path}/warehouse"
    feed_df = holding_change_feed(
        spark,
        write_dataset(tmp_path, infotable=holdings, import_marks=import_marks),
        0,
        path,
    )
    columns = ["change", *INFOTABLE.key, "value"]
    correction = [("delete", "a", 2, 20), ("insert", "a", 2, None)]
    assert_rows_equal(feed_df.select(columns), [("insert", "b", 1, 30), *correction])
    assert_rows_equal(
        holding_change_feed(spark, path, since_version=2).select(columns), correction
    )
    assert (
        cli.main(
            [
                "changes",
                path,
                "infotable",
                "--since",
                "2",
                "--output",
                f"{tmp_path}/feed",
            ]
        )
        == 0
    )
    assert "infotable is at version 3" in capsys.readouterr().out
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/feed").select(columns), correction
    )
