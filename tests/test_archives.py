"""Tests for archive extraction, staging and validation against a pure-Python reference implementation."""

import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from stakebook.functions.archive_names import MemberFilter
from stakebook.plans.ingest.extraction import (
    ARCHIVE_REPORT,
    EXTRACTION_MANIFEST,
    ExtractOptions,
    extract_archives,
    list_extracted_files,
)
from stakebook.plans.ingest.normalizing import (
    NORMALIZATION_MANIFEST,
    normalize,
    normalize_archive_files,
    read_archive_holdings,
    stage_files,
)
from stakebook.plans.ingest.staged_loading import (
    load_staged,
    staged_files_from_manifest,
)
from stakebook.plans.quality.archives import (
    archive_health,
    archive_layout_check,
    validate_against_metadata,
)
from stakebook.schemas import COVERPAGE, TABLE_NAMES
from stakebook.sources.archives import list_archives, list_members, unpack
from stakebook.sources.manifests import read_totals
from stakebook.sources.text_files import FileBatch
from stakebook.sources.warehouse import Warehouse
from tests.support import plain_archives as plain
from tests.support.building import archive_row, build_archive, read_table, write_dataset
from tests.support.comparing import (
    SMALL_SPLITS_CONF,
    assert_rows_equal,
    get_executed_plan,
    settings,
)


def read_file_bytes(uri: str) -> bytes:
    return Path(uri.removeprefix("file:")).read_bytes()


def list_relative_paths(folder: Path) -> set[str]:
    return {
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    }


def test_extraction_writes_selected_members_unchanged(spark, folder, tmp_path):
    members = plain.read_selected_members(folder)
    assert_rows_equal(
        extract_archives(spark, folder, str(tmp_path)),
        [
            (
                m.archive,
                m.path,
                f"{m.zip_name}__{m.base_name}",
                m.table_name,
                len(m.data),
                sha256(m.data).hexdigest(),
            )
            for m in members
        ],
    )
    entries = EXTRACTION_MANIFEST.read(spark, f"{tmp_path}/manifest").collect()
    written = {
        (entry.archive_filename, entry.original_filename): read_file_bytes(
            entry.extracted_path
        )
        for entry in entries
    }
    assert written == {(member.archive, member.path): member.data for member in members}
    assert len(list_relative_paths(tmp_path / "files")) == len(members)

    unreadable = {
        row["filename"]
        for row in read_table(folder, "archives")
        if plain.members(row["filename"], row["content"]) is None
    }
    reported_failures = (
        ARCHIVE_REPORT.read(spark, f"{tmp_path}/archives")
        .where("status != 'ok'")
        .collect()
    )
    assert {row.archive_filename for row in reported_failures} == unreadable
    totals = read_totals(spark, f"{tmp_path}/manifest")
    assert (totals["total_extracted_files"], totals["archives_unreadable"]) == (
        len(members),
        len(unreadable),
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (ExtractOptions(), {"one__INFO.tsv", "two__cover.txt"}),
        (
            ExtractOptions(folder_per_archive=True, archive_filter="ONE"),
            {"one/INFO.tsv"},
        ),
        (
            ExtractOptions(MemberFilter(" PDF, .txt", "Cover")),
            {"one__a.pdf", "one__ReadMe.txt"},
        ),
        (
            ExtractOptions(MemberFilter("", "")),
            {"one__INFO.tsv", "one__a.pdf", "one__ReadMe.txt", "two__cover.txt"},
        ),
    ],
)
def test_extraction_options_apply_to_download_folder(
    spark, tmp_path, options, expected
):
    downloads = tmp_path / "downloads"
    downloads.mkdir()
    (downloads / "one.zip").write_bytes(
        build_archive(
            "one.zip", {"d/INFO.tsv": b"x", "a.pdf": b"\0\xff", "ReadMe.txt": b""}
        )
    )
    (downloads / "two.tgz").write_bytes(
        build_archive("two.tgz", {"../../cover.txt": b"y"})
    )
    (downloads / "none.zip").write_bytes(b"")
    extract_archives(
        spark, "unused", str(tmp_path / "out"), options, download_folder=str(downloads)
    )
    assert list_relative_paths(tmp_path / "out" / "files") == expected


def test_every_downloaded_file_is_extracted_or_reported(spark, tmp_path):
    valid_names = ["a.zip", "_b.zip", ".c.zip", "_old/d.zip", "deep/er/a.zip"]
    for name in [*valid_names, "_SUCCESS", f".{'0' * 32}.partial"]:
        (tmp_path / "downloads" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "downloads" / name).write_bytes(
            build_archive("a.zip", {"info.tsv": name.encode()})
        )
    extract_archives(
        spark, "unused", f"{tmp_path}/out", download_folder=f"{tmp_path}/downloads"
    )
    entries = EXTRACTION_MANIFEST.read(spark, f"{tmp_path}/out/manifest").collect()
    assert sorted(
        read_file_bytes(entry.extracted_path).decode() for entry in entries
    ) == sorted(valid_names)
    expected_ok = [
        (name, "ok") for name in ["a.zip", "_b.zip", ".c.zip", "d.zip", "deep/er/a.zip"]
    ]
    report_df = ARCHIVE_REPORT.read(spark, f"{tmp_path}/out/archives")
    assert_rows_equal(
        report_df.drop("error"), [*expected_ok, ("_SUCCESS", "unsupported")]
    )


@pytest.mark.filterwarnings("ignore:Duplicate name")
@pytest.mark.parametrize("source", ["content", "path"])
def test_large_zip_is_split_across_tasks_and_corrupt_zip_yields_no_data(
    spark, tmp_path, monkeypatch, source
):
    monkeypatch.setattr("stakebook.sources.archives.SHARE_BYTES", 100_000)
    members = {f"info_{i}.tsv": f"cik\n{i}\n".encode() * 7000 for i in range(12)}
    valid_zip = build_archive("a.zip", [("info_11.tsv", b"replaced"), *members.items()])
    # Corrupt two widely separated members, leaving the central directory intact.
    corrupt_zip = bytearray(valid_zip)
    for name in (b"info_2.tsv", b"info_9.tsv"):
        corrupt_zip[valid_zip.index(name) + 30] ^= 0x55
    contents = {"sound.zip": valid_zip, "damaged.zip": bytes(corrupt_zip)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = [(name, content, f"{tmp_path}/{name}") for name, content in contents.items()]
    unpacked_df = unpack(
        spark.createDataFrame(rows, ["filename", "content", "path"]).select(
            "filename", source
        )
    )

    blocks = unpacked_df.where("data IS NOT NULL").orderBy("first_line").collect()
    assert {
        name: b"".join(row.data for row in blocks if row.original_filename == name)
        for name in members
    } == members
    status_df = unpacked_df.where("data IS NULL").select("archive_filename", "status")
    assert_rows_equal(status_df, [("sound.zip", "ok"), ("damaged.zip", "corrupt")])
    assert sum("table_name=infotable" in path for path in unpacked_df.inputFiles()) >= 6


def test_holdings_columns_are_mapped_by_header_name(spark, folder):
    expected = [
        (file.archive, file.path, line_no, *row)
        for file in plain.data_files(folder)
        if file.table_name == "infotable"
        for line_no, row in file.typed_rows().items()
    ]
    assert_rows_equal(read_archive_holdings(spark, folder), expected)


def test_staged_files_contain_typed_rows_in_source_order(spark, folder, tmp_path):
    files, expected = plain.data_files(folder), []
    for file in files:
        values = [value for row in file.typed_rows().values() for value in row]
        blank_count = sum(
            plain.cleaned(raw) is None
            for row in file.raw_rows().values()
            for raw in row
        )
        staged_name = (
            f"{file.zip_name}__{file.base_name.rpartition('.')[0]}_normalized.tsv"
        )
        outcome = ("ok", staged_name) if file.split()[0] else ("no_header", None)
        counts = (
            len(file.raw_rows()),
            values.count(None),
            values.count(None) - blank_count,
            len(file.staged()),
        )
        expected.append((file.archive, file.path, file.table_name, *outcome, *counts))
    with settings(
        spark, SMALL_SPLITS_CONF | {"spark.sql.files.maxPartitionBytes": "5000"}
    ):
        assert_rows_equal(
            normalize_archive_files(spark, folder, str(tmp_path)), expected
        )

    entries = (
        NORMALIZATION_MANIFEST.read(spark, f"{tmp_path}/staged/manifest")
        .where("status = 'ok'")
        .collect()
    )
    written = {
        (entry.archive_filename, entry.original_filename): read_file_bytes(
            entry.normalized_path
        )
        for entry in entries
    }
    assert written == {
        (file.archive, file.path): file.staged() for file in files if file.split()[0]
    }


def test_staging_scans_and_shuffles_once_and_records_unparsed_line_numbers(
    spark, tmp_path, cluster_like
):
    values = ["x" if row % 400 == 0 else str(row) for row in range(1, 1001)]
    text = (
        "\ufeff"
        + "\r\n" * 400
        + "amendmentno\taccession_number\n"
        + "".join(f"{value}\ta\n" for value in values)
    )
    (tmp_path / "cover.tsv").write_bytes(text.replace("\n77\t", "\n\n\n77\t").encode())
    file_metadata = {
        "file_id": 1,
        "table_name": "coverpage",
        "staged_name": "staged.tsv",
        "places": [1, -1, -1, 0],
    }
    file_metadata |= {"address": f"file:{tmp_path}/cover.tsv", "size": len(text)}
    batch = FileBatch(spark, pa.Table.from_pylist([file_metadata]))
    with settings(spark, SMALL_SPLITS_CONF):
        plan = get_executed_plan(stage_files(batch, [COVERPAGE], f"{tmp_path}/out"))
    assert (
        plan.count("FileScan"),
        plan.count("FileScan text"),
        plan.count("Exchange hashpartitioning"),
    ) == (1, 1, 1)
    staged_lines = (tmp_path / "out/staged.tsv").read_text().splitlines()
    assert [line.split("\t")[3] for line in staged_lines] == [
        value.replace("x", "\\N") for value in values
    ]
    unparsed_records = map(
        json.loads, (tmp_path / "out/unparsed/staged.tsv.json").read_text().splitlines()
    )
    assert list(unparsed_records) == [
        {"line_no": line_no, "fields": {"amendmentno": "x"}} for line_no in (400, 800)
    ]


def test_file_exceeding_single_task_sort_limit_is_extracted_and_staged_in_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stakebook.sources.text_files.SORTED_BYTES", 100_000)
    monkeypatch.setattr("stakebook.sources.text_files.SMALL_FILE_BYTES", 1000)
    values = ["x" if row % 30_000 == 0 else str(row) for row in range(1, 70_001)]
    text = "amendmentno\taccession_number\n" + "".join(
        f"{value}\ta\n" for value in values
    )
    members = {"cover.tsv": text.encode(), "cover_2.tsv": b"accession_number\nb\n"}
    folder = write_dataset(tmp_path / "data", archives=[archive_row("q.zip", members)])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        manifest_df = normalize_archive_files(spark, folder, str(tmp_path), "coverpage")
    assert_rows_equal(
        manifest_df.select("original_filename", "rows_written"),
        [("cover.tsv", 70_000), ("cover_2.tsv", 1)],
    )
    assert (tmp_path / "extracted/files/q__cover.tsv").read_text() == text
    staged_lines = (
        (tmp_path / "staged/files/q__cover_normalized.tsv").read_text().splitlines()
    )
    assert [line.split("\t")[3] for line in staged_lines] == [
        value.replace("x", "\\N") for value in values
    ]
    unparsed_lines = (
        (tmp_path / "staged/files/unparsed/q__cover_normalized.tsv.json")
        .read_text()
        .splitlines()
    )
    assert [json.loads(line)["line_no"] for line in unparsed_lines] == [30_000, 60_000]


def test_files_ignored_by_spark_are_reported_and_batches_do_not_overwrite_each_other(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stakebook.sources.text_files.FILES_PER_SCAN", 1)
    names = ["one.tsv", "two.tsv", "_three.tsv", "four._COPYING_"]
    for name in names:
        (tmp_path / name).write_text(f"accession_number\n{name}\n")
    rows = [
        (name, "cover.tsv", "coverpage", "q", f"{tmp_path}/{name}") for name in names
    ]
    columns = [
        "archive_filename",
        "original_filename",
        "table_type",
        "zip_name",
        "extracted_path",
    ]
    entries = normalize(
        spark.createDataFrame(rows, columns), f"{tmp_path}/out", "coverpage"
    ).collect()
    staged_lines = [
        read_file_bytes(entry.normalized_path).decode()
        for entry in entries
        if entry.status == "ok"
    ]
    assert sorted(line.partition("\t")[0] for line in staged_lines) == names[:2]
    assert (
        sorted(
            entry.archive_filename
            for entry in entries
            if "passes over" in str(entry.error)
        )
        == names[2:]
    )


def test_normalize_reports_files_that_cannot_be_staged(spark, tmp_path):
    (tmp_path / "q__SUBMISSION.tsv").write_text("cik\taccession_number\n7\ta\n")
    (tmp_path / "q__notes.txt").write_text("x")
    (tmp_path / "q__SIGNATURE.tsv").mkdir()
    table_types = {
        "SUBMISSION.tsv": "Submission",
        "notes.txt": "unknown",
        "SIGNATURE.tsv": "signature",
        "INFO.tsv": "infotable",
    }
    entries = [
        {
            "original_filename": name,
            "extracted_path": f"{tmp_path}/q__{name}",
            "table_type": table,
        }
        for name, table in table_types.items()
    ]
    (tmp_path / "manifest.json").write_text(
        json.dumps({"extracted_files": entries}, indent=2)
    )
    extracted_df = EXTRACTION_MANIFEST.read(spark, f"{tmp_path}/manifest.json")

    status_df = normalize(extracted_df, f"{tmp_path}/all").select(
        "original_filename", "status"
    )
    assert_rows_equal(
        status_df, zip(table_types, ["ok", "unknown_table", "failed", "missing"])
    )
    assert (
        tmp_path / "all/files/q__SUBMISSION_normalized.tsv"
    ).read_text() == "a\t\\N\t\\N\t0000000007\t\\N\n"
    assert read_totals(spark, f"{tmp_path}/all/manifest")["files_missing"] == 1
    assert_rows_equal(
        normalize(extracted_df, f"{tmp_path}/one", table="SUBMISSION").select("status"),
        [("ok",)],
    )


def test_staged_file_write_failure_does_not_affect_other_files(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for name in ("q__cover_1.tsv", "q__cover_2.tsv"):
        (tmp_path / "raw" / name).write_text("accession_number\na\n")
    (tmp_path / "out/files/q__cover_1_normalized.tsv/in the way").mkdir(parents=True)
    manifest_df = normalize(
        list_extracted_files(spark, f"{tmp_path}/raw"), f"{tmp_path}/out"
    )
    status_df = manifest_df.selectExpr(
        "original_filename",
        "status",
        "rows_written",
        "error IS NULL",
        "normalized_path IS NULL",
    )
    assert_rows_equal(
        status_df,
        [
            ("cover_1.tsv", "failed", 0, False, True),
            ("cover_2.tsv", "ok", 1, True, False),
        ],
    )

    warehouse = Warehouse(spark)
    load_staged(
        warehouse,
        staged_files_from_manifest(spark, f"{tmp_path}/out/manifest"),
        table="coverpage",
    )
    assert (
        warehouse.loaded(COVERPAGE).count() == 1
        and warehouse.ledger.marked_tables().isEmpty()
    )


def test_externally_extracted_files_are_found_in_flat_and_nested_layouts(
    spark, tmp_path
):
    for name in (
        "raw/2023q1_a__SUBMISSION.tsv",
        "raw/2023q2_a/cover.txt",
        "raw/2023q2_a/readme_info.txt",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("accession_number\na\n")
    normalize(list_extracted_files(spark, f"{tmp_path}/raw"), f"{tmp_path}/out")
    assert list_relative_paths(tmp_path / "out/files") == {
        "2023q1_a__SUBMISSION_normalized.tsv",
        "2023q2_a__cover_normalized.tsv",
    }


def test_archive_health(spark, folder):
    expected = []
    data_files = plain.data_files(folder)
    for archive in read_table(folder, "archives"):
        name = archive["filename"]
        members = plain.members(name, archive["content"])
        if members is None:
            expected.append(
                (
                    name,
                    plain.get_archive_extension(name),
                    "corrupt" if plain.get_archive_extension(name) else "unsupported",
                    *[None] * 4,
                )
            )
        else:
            files = [file for file in data_files if file.archive == name]
            missing_tables = sorted(
                set(TABLE_NAMES)
                - {file.table_name for file in files if file.split()[0]}
            )
            expected.append(
                (
                    name,
                    plain.get_archive_extension(name),
                    "ok",
                    len(members),
                    sum(map(len, members.values())),
                    len(files),
                    missing_tables,
                )
            )
    assert_rows_equal(archive_health(spark, folder), expected)


def test_corruption_is_detected_anywhere_in_archive(spark, tmp_path):
    members = {"SUBMISSION.tsv": b"cik\n" + b"1\n" * 50, "COVERPAGE.tsv": b"x"}
    bad_checksum_zip = bytearray(build_archive("a.zip", members))
    bad_checksum_zip[46] ^= 0x55
    # Deliberately corrupted archives.
    corrupt_archives = {
        "between_members.tar": build_archive("a.tar", members)[:1024],
        "in_a_header.tar": build_archive("a.tar", members)[:1100],
        "in_a_member.tar": build_archive("a.tar", members)[:550],
        "other_format.tgz": build_archive("a.zip", members),
        "wrong_checksum.zip": bytes(bad_checksum_zip),
    }
    folder = write_dataset(
        tmp_path,
        archives=[
            archive_row(name, content) for name, content in corrupt_archives.items()
        ],
    )
    assert_rows_equal(
        archive_health(spark, folder).select("filename", "status"),
        [(name, "corrupt") for name in corrupt_archives],
    )

    (tmp_path / "downloads").mkdir()
    for name, content in corrupt_archives.items():
        (tmp_path / "downloads" / name).write_bytes(content)
    unpacked_df = unpack(list_archives(spark, f"{tmp_path}/downloads"))
    assert_rows_equal(
        unpacked_df.select("archive_filename", "status"),
        [(name, "corrupt") for name in corrupt_archives],
    )


def test_unreachable_archive_fails_task_instead_of_being_reported_corrupt(
    spark, tmp_path
):
    missing_archive_df = spark.createDataFrame(
        [("lost.zip", f"{tmp_path}/lost.zip")], ["filename", "path"]
    )
    with pytest.raises(PythonException, match="StorageError"):
        list_members(missing_archive_df).collect()


def test_unpack_emits_no_data_for_excluded_members(spark):
    content = build_archive(
        "a.zip", {"info.tsv": b"\n" * 50_000 + b"cik\n1\n", "scan.pdf": b"x" * 100_000}
    )
    members_df = unpack(
        spark.createDataFrame([("a.zip", content)], ["filename", "content"])
    ).dropna(subset="size_bytes")
    sizes_df = members_df.groupBy("original_filename").agg(
        F.sum(F.length("data")), F.every(F.col("header") == "cik")
    )
    assert_rows_equal(sizes_df, [("info.tsv", 50_006, True), ("scan.pdf", None, False)])


def test_layout_check(spark, folder):
    expected = []
    for file in plain.data_files(folder):
        (header, rows), header_columns, columns = (
            file.split(),
            file.bound(),
            file.table.columns,
        )
        short_rows = sum(len(row) < len(header) for row in rows.values())
        long_rows = sum(len(row) > len(header) for row in rows.values())
        unknown = sorted(
            {
                plain.strip(name)
                for name, column in zip(header, header_columns)
                if column is None
            }
        )
        present = list(dict.fromkeys(filter(None, header_columns)))
        counts = (
            file.data.count(b"\n"),
            len(header),
            len(columns),
            len(rows),
            short_rows,
            long_rows,
        )
        layout = (
            sorted(set(columns) - set(header_columns)),
            unknown,
            present != sorted(present, key=columns.index),
        )
        expected.append(
            (
                file.archive,
                file.path,
                *counts,
                *layout,
                header_columns == columns and not short_rows and not long_rows,
            )
        )
    assert_rows_equal(archive_layout_check(spark, folder), expected)


def _expected_column_counts(
    column: dict, file: plain.ArchiveMember | None
) -> list[int | None]:
    header, rows = file.split() if file else ([], {})
    if column["name"] not in header:
        return [None] * 4
    values = [
        plain.cleaned(dict(enumerate(row)).get(header.index(column["name"])))
        for row in rows.values()
    ]
    non_null_values = list(filter(None, values))
    kind = {"date": "date", "NUMBER": "int"}.get(column["datatype"]["base"], "text")
    return [
        len(values),
        values.count(None) if column.get("required") else 0,
        sum(
            len(value) > column["datatype"].get("maxLength", len(value))
            for value in non_null_values
        ),
        sum(plain.typed(value, kind) is None for value in non_null_values),
    ]


def test_validates_each_archive_against_its_metadata(spark, folder):
    files = {(file.archive, file.base_name): file for file in plain.data_files(folder)}
    expected = []
    for archive in read_table(folder, "archives"):
        members = plain.members(archive["filename"], archive["content"]) or {}
        try:
            metadata = json.loads(
                b"".join(
                    data
                    for path, data in members.items()
                    if path.endswith("metadata.json")
                )
            )
        except ValueError:
            continue
        for table in metadata["tables"]:
            file_key = (archive["filename"], table["url"])
            primary_key = table["tableSchema"]["primaryKey"]
            for position, column in enumerate(table["tableSchema"]["columns"], 1):
                constraints = (
                    column["datatype"]["base"],
                    column["datatype"].get("maxLength"),
                    column.get("required", False),
                )
                in_primary_key = column["name"] in (
                    [primary_key] if isinstance(primary_key, str) else primary_key
                )
                expected.append(
                    (
                        *file_key,
                        position,
                        column["name"],
                        *constraints,
                        in_primary_key,
                        *_expected_column_counts(column, files.get(file_key)),
                    )
                )
    assert_rows_equal(validate_against_metadata(spark, folder), expected)
