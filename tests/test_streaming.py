"""Streams give the batch answer for any arrival order, and lose or double nothing when they are stopped."""

import random
from collections import Counter, defaultdict
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from stakebook.sources.stored_table import StoredTable
from stakebook.sources.warehouse import Warehouse
from stakebook.streaming.archive_ingest import stream_archive_ingest
from stakebook.streaming.current_reports import stream_current_reports
from stakebook.streaming.daily_value import stream_daily_filed_value
from stakebook.streaming.model_usage import stream_model_usage
from stakebook.streaming.quality_counters import (
    BATCH_COUNTERS_SCHEMA,
    stream_quality_counters,
)
from stakebook.streaming.replay import BatchSize
from tests.support import plain_answers, plain_archives
from tests.support.building import (
    call_row,
    parse_delimited_rows,
    read_table,
    write_table,
)
from tests.support.comparing import assert_rows_equal, run_equivalent_sql
from tests.support.scans import unreadable

SINGLE_FILE_BATCH = BatchSize(files=1)


def hourly_usage(folder: str) -> list[tuple]:
    hours = defaultdict(list)
    for call in plain_answers.calls(folder):
        hours[
            call["created_at"].replace(minute=0, second=0, microsecond=0),
            call["provider"],
            call["model"],
        ].append(call)
    usage = []
    for hour, calls in hours.items():
        tokens = [
            call["total_tokens"] for call in calls if call["total_tokens"] is not None
        ]
        unusable = sum(
            call["analysis_type"] != "plain" and call["answer"] is None
            for call in calls
        )
        usage.append(
            (
                *hour,
                len(calls),
                sum(tokens) if tokens else None,
                max(call["processing_time"] for call in calls),
                unusable,
            )
        )
    return usage


def stored_filings(folder: str) -> list[tuple]:
    stored, archives = Counter(), defaultdict(set)
    for file, row, outcome in plain_archives.load(plain_archives.data_files(folder)):
        if outcome != "rejected":
            stored[file.table_name, row[0]] += outcome == "inserted"
            archives[file.table_name, row[0]].add(file.archive)
    return [(*filing, stored[filing], len(names)) for filing, names in archives.items()]


# Each stream, the tables that arrive, the commit that the test makes fail, and the expected result.
STREAMS = [
    (stream_quality_counters, ["infotable"], 2, None),
    (stream_current_reports, ["submission"], 2, None),
    (stream_daily_filed_value, ["infotable", "submission"], 5, None),
    (stream_daily_filed_value, ["submission", "infotable"], 6, None),
    (stream_model_usage, ["model_calls"], 2, hourly_usage),
    (stream_archive_ingest, ["archives"], 3, stored_filings),
]


@pytest.mark.parametrize(("stream", "tables", "fatal_commit", "expected"), STREAMS)
def test_stream_resumes_after_a_crash_and_takes_late_files(
    spark, awkward, tmp_path, monkeypatch, stream, tables, fatal_commit, expected
):
    folder = tmp_path / "data"
    state = f"{tmp_path}/state"
    write_table(
        folder / "coverpage.parquet", "coverpage", read_table(awkward, "coverpage")
    )
    rows = {name: read_table(awkward, name) for name in tables}
    for shuffled in rows.values():
        random.Random(fatal_commit).shuffle(shuffled)

    def deliver(part: int) -> None:
        for name in tables:
            write_table(
                folder / f"{name}.parquet/{part}.parquet", name, rows[name][part::3]
            )

    commit, commits = StoredTable.commit, count(1)

    def commit_and_die_once(*arguments, **summary):
        stored = commit(*arguments, **summary)
        if next(commits) == fatal_commit:
            raise ConnectionError
        return stored

    monkeypatch.setattr(StoredTable, "commit", commit_and_die_once)
    deliver(0)
    deliver(1)
    with pytest.raises(StreamingQueryException):
        stream(spark, str(folder), state, SINGLE_FILE_BATCH)
    deliver(2)
    wanted = (
        expected(awkward) if expected else run_equivalent_sql(awkward, stream.__name__)
    )
    assert_rows_equal(stream(spark, str(folder), state, SINGLE_FILE_BATCH), wanted)

    commits_so_far = next(commits)
    assert_rows_equal(stream(spark, str(folder), state, SINGLE_FILE_BATCH), wanted)
    assert next(commits) == commits_so_far + 1, "a run without new files writes nothing"


def test_a_batch_of_reports_needs_only_the_state_store_to_move_filings(spark, tmp_path):
    def deliver(part: int, *lines: str) -> None:
        rows = parse_delimited_rows("accession_number|cik|filing_date|zip_name", *lines)
        fixed = {"submissiontype": "13F-HR", "periodofreport": "2023-03-31"}
        write_table(
            tmp_path / f"submission.parquet/{part}.parquet",
            "submission",
            [row | fixed for row in rows],
        )

    def cover(accession: str) -> None:
        row = {"accession_number": accession, "amendmenttype": "NEW HOLDINGS"}
        write_table(
            tmp_path / f"coverpage.parquet/{accession}.parquet", "coverpage", [row]
        )

    def reports():
        current = stream_current_reports(spark, str(tmp_path), f"{tmp_path}/state")
        return current.selectExpr(
            "int(cik)", "base_accession", "additions", "superseded"
        )

    cover("b")
    deliver(
        0,
        "a|1|2023-5-1|late",
        "b|1|2023-5-2|late",
        "c|1|2023-5-3|late",
        "d|2|2023-5-4|late",
        "e|4|2023-5-4|late",
    )
    assert_rows_equal(reports(), [(1, "c", [], 2), (2, "d", [], 0), (4, "e", [], 0)])
    with unreadable([path for path in tmp_path.rglob("*.parquet") if path.is_file()]):
        cover("e")
        deliver(
            1,
            "c|3|2023-5-3|2023q2_first",
            "d|3|2023-5-4|2023q2_first",
            "a|9|2023-5-1|later",
        )
        moved = reports()
    assert_rows_equal(moved, [(1, "a", ["b"], 0), (3, "d", [], 1), (4, None, ["e"], 0)])
    for stream in ("by_filing", "by_report"):
        assert (
            "RocksDB" in (tmp_path / f"state/{stream}/checkpoint/offsets/0").read_text()
        )


def test_usage_of_calls_without_a_model_is_one_row_for_any_batch_size(spark, tmp_path):
    for part in range(3):
        calls = [call_row(part, "plain", model=None)]
        write_table(
            tmp_path / f"model_calls.parquet/{part}.parquet", "model_calls", calls
        )
    assert_rows_equal(
        stream_model_usage(spark, str(tmp_path), batch=SINGLE_FILE_BATCH).select(
            "model", "calls"
        ),
        [(None, 3)],
    )


def test_thirty_batches_leave_few_live_versions(spark, tmp_path):
    for part in range(30):
        write_table(
            tmp_path / f"infotable.parquet/{part}.parquet",
            "infotable",
            [{"accession_number": "a"}],
        )
    totals = stream_quality_counters(
        spark, str(tmp_path), f"{tmp_path}/state", BatchSize(size_bytes=1)
    )
    assert_rows_equal(totals.select("n_rows"), [(30,)])
    counters = StoredTable(spark, f"{tmp_path}/state/counters", BATCH_COUNTERS_SCHEMA)
    assert (
        counters.read().select("batch").distinct().count() == 30
        and len(counters.live_versions()) == 9
    )


def test_model_usage_keeps_its_state_in_rocksdb_and_leaves_the_session_alone(
    spark, folder, tmp_path
):
    assert_rows_equal(
        stream_model_usage(spark, folder, str(tmp_path)), hourly_usage(folder)
    )
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_archive_stream_marks_and_reports(spark, sample, tmp_path):
    assert_rows_equal(
        stream_archive_ingest(spark, sample, str(tmp_path)), stored_filings(sample)
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert_rows_equal(
        warehouse.ledger.complete_archives(),
        {(file.zip_name,) for file in plain_archives.data_files(sample)},
    )
    archives = read_table(sample, "archives")
    unreadable = [
        (row["filename"],)
        for row in archives
        if plain_archives.members(row["filename"], row["content"]) is None
    ]
    assert_rows_equal(
        warehouse.unreadable_archives.read().select("archive_filename"), unreadable
    )
