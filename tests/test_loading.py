"""Tests for warehouse loads: which rows are inserted or skipped, and that reruns are idempotent."""

import json
from collections import Counter

import pytest

from stakebook.plans.holdings.amendments import effective_filings
from stakebook.plans.holdings.changes import position_changes
from stakebook.plans.holdings.positions import POSITIONS_SCHEMA, effective_positions
from stakebook.plans.holdings.refresh import refresh_positions_incrementally
from stakebook.plans.ingest.end_to_end import (
    MISSING_ARCHIVES_REPORT,
    IngestPipeline,
    StageFailed,
    ingest_end_to_end,
)
from stakebook.plans.ingest.export import RoundTripError, export_staged_holdings
from stakebook.plans.ingest.load_reports import LOAD_ERRORS_REPORT, LOAD_REPORT
from stakebook.plans.ingest.loading import (
    incremental_archive_load,
    load_holdings,
    load_raw_tables,
    reimport,
)
from stakebook.plans.ingest.maintenance import (
    cascade_delete_filings,
    rebuild_from_scratch,
    upsert_corrected_holdings,
)
from stakebook.plans.ingest.staged_loading import (
    FILE_LOAD_REPORT,
    load_staged,
    list_staged_files,
    staged_files_from_manifest,
)
from stakebook.schemas import COVERPAGE, INFOTABLE, SUBMISSION, SUMMARYPAGE, TABLES
from stakebook.sources.dataset import Dataset
from stakebook.sources.manifests import read_totals
from stakebook.sources.stored_table import StoredTable
from stakebook.sources.warehouse import Warehouse
from tests import test_worked_example as example
from tests.support import plain_archives as plain
from tests.support import plain_pages
from tests.support.building import at, read_table, write_dataset
from tests.support.comparing import (
    SMALL_SPLITS_CONF,
    assert_matches_sql,
    assert_rows_equal,
    settings,
    run_equivalent_sql,
)


def assert_warehouse_matches_outcomes(
    warehouse: Warehouse, outcomes: list[tuple]
) -> None:
    for table in TABLES:
        inserted = [
            row
            for file, row, outcome in outcomes
            if file.table is table and outcome == "inserted"
        ]
        assert_rows_equal(warehouse.loaded(table).select(table.columns), inserted)


def holding_row(
    accession: str | None, key: int, value: int, zip_name: str | None = "2023q1_a"
) -> dict:
    return {
        "accession_number": accession,
        "infotable_sk": str(key),
        "value": str(value),
        "zip_name": zip_name,
    }


def test_end_to_end_ingest_loads_tables_from_index_pages(spark, awkward, tmp_path):
    urls = {
        url
        for page in read_table(awkward, "index_pages")
        for url in plain_pages.file_urls(page)
    }
    files = [
        file
        for file in plain.data_files(awkward)
        if file.archive in {url.rpartition("/")[2] for url in urls}
    ]
    outcomes = plain.load(files)
    read_counts = Counter((file.archive, file.table_name) for file, _, _ in outcomes)
    inserted_counts = Counter(
        (file.archive, file.table_name)
        for file, _, outcome in outcomes
        if outcome == "inserted"
    )
    expected = [
        (*key, file_count, read_counts[key], inserted_counts[key])
        for key, file_count in Counter((f.archive, f.table_name) for f in files).items()
    ]
    assert_rows_equal(ingest_end_to_end(spark, awkward, str(tmp_path)), expected)

    downloaded = {archive["filename"] for archive in read_table(awkward, "archives")}
    missing = MISSING_ARCHIVES_REPORT.read(
        spark, f"{tmp_path}/extracted/missing"
    ).collect()
    assert {row.url for row in missing} == {
        url for url in urls if url.rpartition("/")[2] not in downloaded
    }

    dataset = Dataset(spark, awkward)
    rerun_pipeline = IngestPipeline(
        dataset.table("index_pages"), dataset.table("archives"), str(tmp_path)
    )
    rerun_pipeline.run(["load"])
    assert_warehouse_matches_outcomes(rerun_pipeline.warehouse, outcomes)


def test_ingest_stops_at_first_failing_stage(spark, awkward, tmp_path):
    dataset = Dataset(spark, awkward)
    with pytest.raises(StageFailed) as exc_info:
        IngestPipeline(
            dataset.table("index_pages"), dataset.table("archives"), str(tmp_path)
        ).run(["load", "normalize"])
    assert exc_info.value.stage == "normalize"
    assert not (tmp_path / "warehouse").exists()


def test_incremental_load_preserves_existing_rows(spark, folder, tmp_path):
    imported_archives = {
        entry["zip_name"] for entry in read_table(folder, "import_marks")
    }
    existing_keys = {row[:3] for row in run_equivalent_sql(folder, "all_loaded_rows")}
    counts_before = Counter(key[0] for key in existing_keys)
    new_files = [
        file
        for file in plain.data_files(folder)
        if file.zip_name not in imported_archives
    ]
    counts = Counter(
        (file.table_name, outcome)
        for file, _, outcome in plain.load(new_files, existing_keys)
    )
    expected = []
    for name in counts_before:
        outcome_counts = [
            counts[name, outcome] for outcome in ("rejected", "ignored", "inserted")
        ]
        expected.append(
            (
                name,
                counts_before[name],
                sum(outcome_counts),
                *outcome_counts,
                counts_before[name] + outcome_counts[-1],
            )
        )
    assert_rows_equal(incremental_archive_load(spark, folder, str(tmp_path)), expected)
    assert Warehouse(spark, str(tmp_path)).unreadable_archives.read().count() > 0

    rerun_df = incremental_archive_load(spark, folder, str(tmp_path))
    assert_rows_equal(
        rerun_df, [(row[0], row[-1], 0, 0, 0, 0, row[-1]) for row in expected]
    )


def test_rebuild_keeps_only_rows_present_in_archives(spark, awkward, tmp_path):
    files = plain.data_files(awkward)
    outcomes = plain.load(files)
    counts_before = Counter(
        row[0] for row in run_equivalent_sql(awkward, "all_loaded_rows")
    )
    counts_after = Counter(
        file.table_name for file, _, outcome in outcomes if outcome == "inserted"
    )
    counts_before["ledger"] = len(
        {entry["zip_name"] for entry in read_table(awkward, "import_marks")}
    )
    counts_after["ledger"] = len({file.zip_name for file in files if file.split()[0]})
    assert_rows_equal(
        rebuild_from_scratch(spark, awkward, str(tmp_path)),
        [(name, counts_before[name], counts_after[name]) for name in counts_before],
    )
    assert_warehouse_matches_outcomes(Warehouse(spark, str(tmp_path)), outcomes)


def test_reimport_loads_imported_archives_and_updates_only_their_ledger_entries(
    spark, tmp_path
):
    ledger_entries = [
        {"zip_name": name, "imported_at": at(0)} for name in ("2023q1_a", "gone")
    ]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, infotable=[holding_row("a", 1, 10)], import_marks=ledger_entries
        ),
    )
    warehouse = Warehouse(spark)
    warehouse.ledger.mark(dataset.table("import_marks"))
    assert load_raw_tables(warehouse, dataset, [INFOTABLE]).isEmpty()
    assert_rows_equal(
        reimport(warehouse, dataset), [("infotable", "2023q1_a", True, 1, 1)]
    )
    refreshed_df = warehouse.ledger.read().selectExpr(
        "zip_name", "imported_at > timestamp '2025-03-02'"
    )
    assert_rows_equal(refreshed_df, [("2023q1_a", True), ("gone", False)])


def test_load_quarantines_dropped_holdings_and_is_idempotent(spark, tmp_path):
    rows = [
        holding_row("a", 1, 20, "2024q1_a"),
        holding_row(" a", 1, 10),
        holding_row(None, 1, 30),
    ]
    folder = write_dataset(tmp_path, infotable=rows)
    path = f"{tmp_path}/warehouse"
    for _ in range(2):
        assert_rows_equal(
            load_holdings(spark, folder, path).select("value", "copies"), [(10, 2)]
        )
        quarantine_df = Warehouse(spark, path).quarantine(INFOTABLE)
        assert_rows_equal(
            quarantine_df.select("value", "reason"),
            [(20, "key already taken"), (30, "null in the key")],
        )


def test_rows_with_null_zip_name_are_not_duplicated(spark, tmp_path):
    folder = write_dataset(tmp_path, infotable=[holding_row("a", 1, 10, None)])
    path = f"{tmp_path}/warehouse"
    for _ in range(2):
        assert_rows_equal(
            load_holdings(spark, folder, path).select("value", "copies"), [(10, 1)]
        )


def test_crash_before_ledger_update_and_forced_imports_create_no_duplicates(
    spark, tmp_path
):
    rows = [
        *[{**holding_row("a", 1, 10), "line_no": 99}] * 2,
        holding_row("a", 1, 20, "2024q1_a"),
        holding_row("b", 1, 5),
        holding_row(None, 1, 30),
    ]
    folder = write_dataset(tmp_path, infotable=rows)
    warehouse = Warehouse(spark)
    warehouse.insert({INFOTABLE: Dataset(spark, folder).delivered(INFOTABLE)})
    for _ in range(2):
        assert_rows_equal(
            load_holdings(spark, folder, warehouse.path).select("value", "copies"),
            [(10, 3), (5, 1)],
        )
        outcomes_df = load_raw_tables(
            warehouse, Dataset(spark, folder), [INFOTABLE], force=True
        )
        assert_rows_equal(
            outcomes_df.groupBy("outcome").count(), [("ignored", 4), ("rejected", 1)]
        )
    assert_rows_equal(
        warehouse.quarantine(INFOTABLE).select("value"), [(10,), (20,), (30,)]
    )


@pytest.mark.parametrize("limit", [1, 1000])
def test_existing_rows_take_precedence_before_and_after_compaction(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("stakebook.operators.dedupe.CROWDED_ROWS", limit)
    rows = [
        holding_row("a", 1, 10, "late"),
        holding_row("b", 1, 20, "late"),
        holding_row("a", 1, 30),
        holding_row("a", 2, 40),
    ]
    typed_df = Dataset(spark, write_dataset(tmp_path, infotable=rows)).typed(INFOTABLE)
    warehouse = Warehouse(spark)
    for zip_name in ("late", "2023q1_a"):
        warehouse.insert({INFOTABLE: typed_df.where(f"zip_name = '{zip_name}'")})
    warehouse.compact()
    assert (
        warehouse.insert({INFOTABLE: typed_df})
        .outcomes.where("outcome = 'inserted'")
        .isEmpty()
    )
    assert_rows_equal(
        warehouse.loaded(INFOTABLE).select("value"), [(10,), (20,), (40,)]
    )


def test_upsert_keeps_latest_record_per_key(spark, tmp_path):
    rows = [
        holding_row("a", 1, 10),
        holding_row("a", 1, 30, "late"),
        holding_row("a", 1, 20, "2024q1_a"),
        holding_row("a", 2, 5),
    ]
    folder = write_dataset(tmp_path, infotable=rows)
    path = f"{tmp_path}/warehouse"
    assert_rows_equal(
        upsert_corrected_holdings(spark, folder, path).select("old_value", "new_value"),
        [(10, 30)],
    )
    assert upsert_corrected_holdings(spark, folder, path).isEmpty()
    assert_rows_equal(
        Warehouse(spark, path).loaded(INFOTABLE).select("infotable_sk", "value"),
        [(1, 30), (2, 5)],
    )


def test_cascade_delete_removes_selected_filings(spark, tmp_path):
    submissions = [{"accession_number": accession} for accession in "ab"]
    folder = write_dataset(
        tmp_path,
        submission=submissions,
        infotable=[holding_row(a, k, 1) for a in "abc" for k in (1, 2)],
    )
    delete_keys_df = spark.sql("VALUES 'a', 'a', 'absent', NULL AS t(accession_number)")
    path = f"{tmp_path}/warehouse"
    delete_counts_df = cascade_delete_filings(
        spark, folder, path, delete_keys_df
    ).where("rows_before > 0")
    assert_rows_equal(
        delete_counts_df, [("submission", 2, 1, 1), ("infotable", 6, 2, 4)]
    )
    assert_rows_equal(
        cascade_delete_filings(spark, folder, path, delete_keys_df).select(
            "rows_deleted"
        ),
        [(0,)] * 7,
    )


def test_incremental_position_refresh_matches_full_rebuild(spark, awkward, tmp_path):
    assert not refresh_positions_incrementally(spark, awkward, str(tmp_path)).isEmpty()
    assert_matches_sql(
        StoredTable(spark, str(tmp_path), POSITIONS_SCHEMA).read(),
        awkward,
        "effective_positions",
    )
    assert refresh_positions_incrementally(spark, awkward, str(tmp_path)).isEmpty()


def test_position_queries_use_materialized_positions_unless_stale(spark, tmp_path):
    dataset = Dataset(spark, example.write_history(tmp_path, example.FILING_HISTORY))
    warehouse = Warehouse(spark)

    def scans_holdings() -> bool:
        return any(
            "infotable" in path
            for path in position_changes(spark, warehouse.path).inputFiles()
        )

    for year in ("2022", "2023"):
        batch = dataset.restricted_to(spark.sql(f"SELECT '{year}' AS zip_name"))
        load_raw_tables(warehouse, batch, [SUBMISSION, COVERPAGE, INFOTABLE])
        assert scans_holdings()
        refresh_positions_incrementally(spark, warehouse.path)
    assert not scans_holdings()
    assert_rows_equal(
        position_changes(spark, warehouse.path),
        example.EXPECTED_RESULTS[position_changes],
    )

    warehouse.delete_filings(spark.sql("SELECT 'b2' AS accession_number"))
    remaining = [
        row
        for row in example.EXPECTED_RESULTS[effective_positions]
        if row[:2] != (example.BOB, example.Q1)
    ]
    assert len(remaining) == len(example.EXPECTED_RESULTS[effective_positions]) - 1
    assert_rows_equal(effective_positions(spark, warehouse.path), remaining)
    changes_df = refresh_positions_incrementally(spark, warehouse.path).select(
        "cik", "cusip", "change"
    )
    assert_rows_equal(changes_df, [(example.BOB, "X", "delete")])


def test_export_raises_when_value_does_not_round_trip(spark, tmp_path):
    folder = write_dataset(
        tmp_path, infotable=[{**holding_row("a", 1, 10), "nameofissuer": "two\tfields"}]
    )
    with pytest.raises(RoundTripError):
        export_staged_holdings(spark, folder)


@pytest.mark.parametrize("files_per_scan", [3, 100])
def test_staged_load_rejects_entire_file_on_field_count_mismatch(
    spark, tmp_path, monkeypatch, files_per_scan
):
    monkeypatch.setattr("stakebook.sources.text_files.FILES_PER_SCAN", files_per_scan)
    staged_files = {
        "2023q2_a__SUMMARYPAGE_normalized.tsv": 'a\t1\t2\t3\tN\n\\N\t1\t2\t3\tN\na\t9\t9\t9\tY\n"b\\\t\\N\t2\t3\tN',
        "01jan2024-29feb2024_a__summary_normalized.tsv": "a\t8\t8\t8\tY\nc\t1\t1\t1\tN\n",
        "2022q1_a__SUMMARYPAGE_normalized.tsv": "a\t7\t7\t7\tY\n" * 200
        + "d\t1\t2\t3\n",
        "2022q1_a__SIGNATURE_normalized.tsv": "",
        "2022q1_a__notes_normalized.tsv": "x\n",
        "SUMMARYPAGE_normalized.tsv": "e\t1\t2\t3\tN\n",
    }
    for name, text in staged_files.items():
        (tmp_path / name).write_text(text)
    warehouse = Warehouse(spark)

    def run_load() -> list:
        with settings(spark, SMALL_SPLITS_CONF):
            report_df = load_staged(warehouse, list_staged_files(spark, str(tmp_path)))
        return (
            report_df.where("files_total > 0")
            .drop("time_seconds", "rows_per_second")
            .collect()
        )

    assert_rows_equal(
        run_load(),
        [
            ("summarypage", 3, 1, 6, 1, 2, 3),
            ("signature", 1, 0, 0, 0, 0, 0),
            ("total", 4, 1, 6, 1, 2, 3),
        ],
    )
    assert_rows_equal(
        run_load(), [("summarypage", 1, 1, 0, 0, 0, 0), ("total", 1, 1, 0, 0, 0, 0)]
    )
    loaded_df = warehouse.loaded(SUMMARYPAGE).select(
        "accession_number", "other_included_managers", "line_no"
    )
    assert_rows_equal(loaded_df, [("a", 1, 1), ('"b\\', None, 4), ("c", 1, 2)])


def test_error_report_lists_all_failed_files_including_hidden_files_spark_skips(
    spark, tmp_path
):
    names = [
        *(f"q{i}__SUMMARYPAGE_normalized.tsv" for i in range(149)),
        "_q__SUMMARYPAGE_normalized.tsv",
    ]
    for name in names:
        (tmp_path / name).write_text(
            "a\t1\t2\t3\tN\n" if name.startswith("_") else "too\tnarrow\n"
        )
    warehouse = Warehouse(spark)
    report_df = load_staged(
        warehouse, list_staged_files(spark, str(tmp_path)), table="summarypage"
    )
    assert_rows_equal(report_df.select("files_total", "files_failed"), [(150, 150)] * 2)
    errors_df = LOAD_ERRORS_REPORT.read(spark, f"{warehouse.path}/reports/staged")
    assert_rows_equal(
        errors_df.select("file"), [(f"file:{tmp_path / name}",) for name in names]
    )
    assert read_totals(spark, f"{warehouse.path}/reports/staged")["total_errors"] == 150


def test_fixed_part_of_multipart_table_loads_on_next_run(spark, tmp_path):
    (tmp_path / "q__SUMMARYPAGE_1_normalized.tsv").write_text("a\t1\t2\t3\tN\n")
    (tmp_path / "q__SUBMISSION_normalized.tsv").write_text("a\t1\t2\t3\t4\n")
    second_part = tmp_path / "q__SUMMARYPAGE_2_normalized.tsv"
    warehouse = Warehouse(spark)
    second_part.write_text("b\t1\n")
    load_staged(warehouse, list_staged_files(spark, str(tmp_path)))
    assert_rows_equal(warehouse.ledger.marked_tables(), [("q", "submission")])
    report_by_table = {
        row.table_name: row
        for row in LOAD_REPORT.read(spark, f"{warehouse.path}/reports/staged").collect()
    }
    errors_df = LOAD_ERRORS_REPORT.read(spark, f"{warehouse.path}/reports/staged")
    assert_rows_equal(
        errors_df,
        [
            (
                "summarypage",
                f"file:{second_part}",
                "1 lines have the wrong number of fields",
            )
        ],
    )
    assert len({row.time_seconds for row in report_by_table.values()}) == 8

    second_part.write_text("b\t1\t2\t3\tN\n")
    load_staged(warehouse, list_staged_files(spark, str(tmp_path)), table="summarypage")
    assert_rows_equal(
        warehouse.delivered(SUMMARYPAGE).select("accession_number", "outcome"),
        [(key, "inserted") for key in "ab"],
    )
    assert_rows_equal(
        warehouse.ledger.marked_tables(), [("q", "submission"), ("q", "summarypage")]
    )


def test_single_table_manifest_load_does_not_mark_other_tables_imported(
    spark, tmp_path
):
    for name in ("q__one.tsv", "two.tsv", "three.tsv", "q__other.tsv"):
        (tmp_path / name).write_text(f"{name}\t1\t2\t3\tN\n")
    entries = [
        {
            "normalized_path": f"{tmp_path}/{name}",
            "original_path": original_path,
            "table_type": table,
        }
        for name, original_path, table in [
            ("q__one.tsv", "/raw/r__one.tsv", "summarypage"),
            ("two.tsv", "/raw/r__two.tsv", "summarypage"),
            ("three.tsv", None, "summarypage"),
            ("lost__one.tsv", None, "summarypage"),
            ("q__other.tsv", None, "submission"),
            ("q__notes.tsv", None, "unknown"),
        ]
    ]
    (tmp_path / "manifest.json").write_text(
        json.dumps({"normalized_files": entries}, indent=2)
    )
    warehouse = Warehouse(spark)
    staged_files = staged_files_from_manifest(spark, f"{tmp_path}/manifest.json")

    load_staged(warehouse, staged_files, table="SummaryPage")
    assert_rows_equal(
        warehouse.ledger.marked_tables(),
        [(name, "summarypage") for name in ("q", "r", "unknown")],
    )
    status_counts_df = (
        FILE_LOAD_REPORT.read(spark, f"{warehouse.path}/reports/staged_files")
        .groupBy("status")
        .count()
    )
    assert_rows_equal(
        status_counts_df, [("loaded", 3), ("missing", 1), ("unknown_table", 1)]
    )
    assert warehouse.loaded(SUBMISSION).isEmpty()

    second_report_df = load_staged(warehouse, staged_files).where("rows_read > 0")
    assert_rows_equal(
        second_report_df.select("table_name", "rows_loaded"),
        [("submission", 1), ("total", 1)],
    )
