"""Tests for data quality checks on a loaded warehouse, using hand-computed expected counts."""

import pytest

from stakebook.plans.holdings.refresh import refresh_positions_incrementally
from stakebook.plans.ingest.end_to_end import ingest_end_to_end
from stakebook.plans.ingest.load_reports import LOAD_ERRORS_REPORT, LOAD_REPORT
from stakebook.plans.ingest.loading import load_archives
from stakebook.plans.managers.profiles import managers_by_location
from stakebook.plans.quality.fields import constraint_violations, unparseable_values
from stakebook.plans.quality.keys import duplicate_keys
from stakebook.plans.quality.report import audit_ingested_archives, quality_report
from stakebook.sources.dataset import Dataset
from stakebook.sources.warehouse import Warehouse
from tests.support.building import archive_row, page_row, write_dataset
from tests.support.comparing import assert_rows_equal, run_queries_concurrently

HOLDINGS_HEADER = (
    "accession_number|infotable_sk|nameofissuer|titleofclass|cusip|value|sshprnamt|sshprnamttype|investmentdiscretion"
    "|voting_auth_sole|voting_auth_shared|voting_auth_none"
)
FIRST, SECOND = "2023q1_a.zip", "2023q2_a.tgz"


def tsv(*lines: str) -> bytes:
    return "\n".join(lines).replace("|", "\t").encode()


# Synthetic archives with deliberate data quality errors.
ARCHIVES = [
    archive_row(
        FIRST,
        {
            "SUBMISSION.tsv": tsv(
                "accession_number|filing_date|submissiontype|cik|periodofreport",
                "a|1-FEB-2023|13F-HR|7|2022-12-31",
            ),
            "SUMMARYPAGE.tsv": tsv(
                "accession_number|otherincludedmanagerscount|tableentrytotal", "a|0|9"
            ),
            "SIGNATURE.tsv": b"",
            "info_1.tsv": tsv(
                HOLDINGS_HEADER,
                "a|1|N|COM|X|10|5|SH|SOLE|5|0|0",
                "a|2|N|COM|Y|1,5|5|SH|SOLE|1|0|0",
            ),
            "info_2.tsv": tsv(
                HOLDINGS_HEADER,
                "a|3|N|COM|X|10|5|SH|SOLE|5|0|0",
                "a|4|N|COM|Y|n/a|5|SH|JOINT|5|0|0",
            ),
        },
    ),
    archive_row(
        SECOND,
        {
            "info.tsv": tsv(
                HOLDINGS_HEADER,
                "a|1|N|COM|X|11|5|SH|SOLE|0|0|0",
                "b|1|N|COM|TEN_DIGITS|1|5|PRN|SOLE|0|0|0",
            )
        },
    ),
    archive_row("2023q3_a.zip", b"cut off"),
]

# (archive, table, rule, rows checked, rows failed, file and line number of the first failure)
EXPECTED_VIOLATIONS = [
    (FIRST, "infotable", "unparseable", 4, 2, "info_1.tsv", 3),
    (FIRST, "infotable", "required", 4, 2, "info_1.tsv", 3),
    (FIRST, "infotable", "voting_authority", 4, 1, "info_1.tsv", 3),
    (FIRST, "infotable", "enumeration", 4, 1, "info_2.tsv", 3),
    (FIRST, "summarypage", "summary_totals", 1, 1, "SUMMARYPAGE.tsv", 2),
    (SECOND, "infotable", "duplicate_key", 2, 1, "info.tsv", 2),
    (SECOND, "infotable", "too_long", 2, 1, "info.tsv", 3),
    (SECOND, "infotable", "orphan", 1, 1, "info.tsv", 3),
]
CHECKS = [
    audit_ingested_archives,
    quality_report,
    duplicate_keys,
    constraint_violations,
    unparseable_values,
    managers_by_location,
    refresh_positions_incrementally,
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    page = page_row(
        1,
        "".join(f'<a href="{archive["url"]}">' for archive in ARCHIVES),
        file_type="zip",
    )
    return write_dataset(
        tmp_path_factory.mktemp("faulty"),
        archives=ARCHIVES,
        index_pages=[page, page | {"page_id": 2, "file_type": "tgz"}],
    )


def assert_findings(spark, warehouse_path: str, header_lines: int) -> None:
    results = {
        query: future.result().rows
        for query, future in run_queries_concurrently(
            spark, CHECKS, warehouse_path
        ).items()
    }
    line_offset = header_lines - 1
    audit = results[audit_ingested_archives]
    report = results[quality_report]
    assert_rows_equal(
        [row[:5] + row[6:] for row in audit if not row.passed],
        [
            (*violation[:6], violation[6] + line_offset)
            for violation in EXPECTED_VIOLATIONS
        ],
    )
    assert len(audit) == 5 + 8 + 5 + 7 + 7 and len(report) == 41
    checked_counts = {
        "unparseable": 6,
        "required": 6,
        "too_long": 6,
        "duplicate_key": 6,
        "voting_authority": 4,
        "summary_totals": 1,
    }
    expected = [
        (table, rule, checked_counts.get(rule, 5), n_bad, False)
        for _, table, rule, _, n_bad, _, _ in EXPECTED_VIOLATIONS
    ]
    assert_rows_equal([row for row in report if not row.passed], expected)
    assert_rows_equal(
        results[duplicate_keys],
        [("infotable", "a", 1, 2, 2, 2, "2023q1_a", 2 + line_offset)],
    )
    assert_rows_equal(
        results[unparseable_values], [("infotable", "2023q1_a", "value", 4, 2, "1,5")]
    )
    missing_value_row = (
        "infotable",
        "2023q1_a",
        3 + line_offset,
        "value",
        "required",
        None,
        None,
    )
    assert_rows_equal(
        results[constraint_violations],
        [
            missing_value_row,
            missing_value_row,
            ("infotable", "2023q2_a", 3 + line_offset, "cusip", "too_long", 10, 9),
        ],
    )
    assert results[managers_by_location] == []
    changes = [
        (row.cusip, row.change, row.new_shares, row.new_value_usd)
        for row in results[refresh_positions_incrementally]
    ]
    assert_rows_equal(changes, [("X", "insert", 10, 20), ("Y", "insert", 10, 0)])


def test_quality_checks_after_end_to_end_ingest(spark, data, tmp_path):
    ingest_end_to_end(spark, data, str(tmp_path))
    assert_findings(spark, f"{tmp_path}/warehouse", header_lines=0)
    assert refresh_positions_incrementally(spark, f"{tmp_path}/warehouse").isEmpty()


def test_quality_checks_after_reloading_archives_with_all_filings_skewed(
    spark, data, monkeypatch
):
    monkeypatch.setattr("stakebook.operators.dedupe.CROWDED_ROWS", 2)
    warehouse = Warehouse(spark)
    for _ in range(2):
        load_archives(warehouse, Dataset(spark, data).table("archives"), force=True)
    assert_findings(spark, warehouse.path, header_lines=1)
    total_row = (
        LOAD_REPORT.read(spark, f"{warehouse.path}/reports/load")
        .where("table_name = 'total'")
        .first()
    )
    assert total_row[1:7] == (6, 0, 8, 0, 8, 0)
    assert_rows_equal(
        LOAD_ERRORS_REPORT.read(spark, f"{warehouse.path}/reports/load").select("file"),
        [("2023q3_a.zip",)],
    )


def test_quality_report_scales_aggregation_tasks_with_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stakebook.session.ROWS_PER_TASK", 10)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    expected_tasks = 5 * sc.defaultParallelism
    holdings = [
        {"accession_number": "a", "infotable_sk": str(number // 2)}
        for number in range(10 * expected_tasks)
    ]
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        report_df = quality_report(spark, write_dataset(tmp_path, infotable=holdings))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(tmp_path.name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert expected_tasks in {
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    }
    duplicates_df = report_df.where(
        "table_name = 'infotable' AND rule = 'duplicate_key'"
    )
    assert_rows_equal(
        duplicates_df.select("n_checked", "n_bad"),
        [(len(holdings), len(holdings) // 2)],
    )
