"""Tests for versioned tables, manifests, text file I/O and scratch storage."""

import io
import shutil
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stakebook.operators.flat_map import flat_map
from stakebook.session import CHECKPOINT_SETTING, new_scratch_path, get_shared_folder
from stakebook.sources import files, stored_table, text_files
from stakebook.sources.indexed_table import IndexedTable
from stakebook.sources.manifests import Manifest, read_totals
from stakebook.sources.stored_table import StoredTable
from stakebook.sources.warehouse import Warehouse
from tests.support.building import at
from tests.support.comparing import (
    SMALL_SPLITS_CONF,
    assert_rows_equal,
    get_executed_plan,
    settings,
)

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, f"{tmp_path}/a table", SCHEMA)


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA)


def test_read_returns_snapshot_isolated_from_later_writes(spark, table):
    assert not table.exists() and table.read().isEmpty()
    table.append(rows(spark, (1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.upper("value")))
    assert_rows_equal(table.read(), [(1, "A")])
    table.truncate()
    assert table.read().isEmpty() and table.read().schema == table.schema
    assert_rows_equal(snapshot_df, [(1, "a")])


def test_failed_and_uncommitted_writes_are_not_visible(spark, table):
    table.prepare(rows(spark, (1, "never committed")))
    with pytest.raises(PySparkException):
        table.replace(
            rows(spark, (2, "b")).withColumn(
                "value", F.raise_error("value").cast("string")
            )
        )
    table.append(rows(spark, (3, "c")))
    assert_rows_equal(table.read(), [(3, "c")])


def test_tagged_write_is_idempotent(spark, table):
    for value in ("first", "replayed"):
        assert_rows_equal(
            table.append(rows(spark, (1, value)), tag="batch 1"), [(1, "first")]
        )
        table.compact()
    assert_rows_equal(table.read(), [(1, "first")])


def test_merge_writes_only_changed_rows(spark, table, tmp_path):
    table.append(rows(spark, (1, "a"), (2, "b")).coalesce(1))
    table.append(rows(spark, (3, "c")))
    updates_df = rows(spark, (1, "new"), (4, "d"))
    table.merge(updates_df.select("key"), updates_df)
    assert_rows_equal(table.read(), [(1, "new"), (2, "b"), (3, "c"), (4, "d")])
    assert_rows_equal(
        spark.read.parquet(str(max((tmp_path / "a table").iterdir()))).select("key"),
        [(1,), (4,)],
    )


def test_merge_replaces_row_with_null_key(spark, table):
    for value in "abc":
        table.merge(
            rows(spark, (None, value)).select("key"),
            rows(spark, (None, value)),
            tag=value,
        )
    table.merge(rows(spark, (None, "c")).select("key"), tag="c")
    assert_rows_equal(table.read(), [(None, "c")])


def test_compaction_limits_live_versions_and_obsolete_folders_are_safe_to_delete(
    spark, table, monkeypatch
):
    monkeypatch.setattr(stored_table, "VERSIONS_PER_GENERATION", 3)
    expected = {}
    for step in range(14):
        key = step * 3 % 7
        change_df = spark.sql(f"SELECT {step * 3 % 7} AS key, '{step}' AS value")
        table.merge(change_df.select("key"), None if step % 5 == 4 else change_df)
        expected[key] = None if step % 5 == 4 else str(step)
    assert [
        version.summary.get("generation", 0) for version in table.live_versions()
    ] == [0, 0, 1, 2]
    for folder in table.obsolete_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert_rows_equal(table.read(), [row for row in expected.items() if row[1]])


def test_index_stays_consistent_after_merge_compaction_and_truncate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "VERSIONS_PER_GENERATION", 2)
    table = IndexedTable(spark, str(tmp_path), SCHEMA, ["key"])
    lookup_keys_df = rows(spark, (1, ""), (1, ""), (2, ""), (None, ""), (9, "")).select(
        "key"
    )
    assert table.matching(lookup_keys_df).isEmpty()
    for key in (7, 8):
        table.merge(rows(spark, (key, "")).select("key"))
    table.append(
        rows(spark, (1, "a"), (2, "b"), (3, "c"), (None, "d")).withColumn(
            "shard", F.ascii("value")
        )
    )
    table.merge(rows(spark, (2, "")).select("key"))
    table.append(rows(spark, (1, "e")).withColumn("shard", F.lit(0)))
    assert_rows_equal(
        table.matching(lookup_keys_df).drop("shard"), [(1, "a"), (1, "e"), (None, "d")]
    )
    table.truncate()
    assert table.matching(lookup_keys_df).isEmpty()


def test_ledger_accepts_out_of_order_import_marks(spark):
    ledger = Warehouse(spark).ledger
    for table_name, minute in [("infotable", 9), ("submission", 1), ("infotable", 5)]:
        ledger.mark(
            spark.createDataFrame(
                [("q", table_name, at(minute))],
                ["zip_name", "table_name", "imported_at"],
            )
        )
    assert_rows_equal(ledger.read(), [("q", ["infotable", "submission"], at(9))])
    assert ledger.complete_archives().isEmpty()
    assert (ledger.clear(), ledger.clear()) == (1, 0)


def test_manifest_write_overwrites_previous_manifest_even_when_empty(spark, tmp_path):
    manifest = Manifest("entries", SCHEMA)
    entries_df = rows(spark, (1, 'line\r\n"é"'), (2, None))
    assert_rows_equal(
        manifest.write(entries_df, str(tmp_path), total=F.sum("key")), entries_df
    )
    assert read_totals(spark, str(tmp_path))["total"] == 3
    assert manifest.write(
        entries_df.distinct().where("key > 2"), str(tmp_path), total=F.sum("key")
    ).isEmpty()
    assert read_totals(spark, str(tmp_path))["total"] == 0


def test_write_files_orders_chunks_and_resolves_name_collisions(spark, tmp_path):
    chunks_df = spark.range(119, -1, -1).selectExpr(
        "string(id % 20) AS name", "id % 40 = 0 AS rival", "id", "id || ' ' AS data"
    )
    written = text_files.write_files(
        chunks_df, str(tmp_path), ["name"], ["rival"], ["id"], tally=["id"]
    ).collect()
    assert (len(written), sum(file.id for file in written)) == (21, sum(range(120)))
    contents = [(tmp_path / name).read_text() for name in ("7", "0", "duplicate-1/0")]
    assert contents == ["7 27 47 67 87 107 ", "20 60 100 ", "0 40 80 "]


def test_sectioned_sort_matches_whole_file_sort(spark, tmp_path):
    chunks_df = spark.range(599, -1, -1).selectExpr(
        "string(id % 2) AS name",
        "id % 50 = 0 AS rival",
        "nullif(id, 1) AS line",
        "id || ' ' AS data",
        "1L AS lines",
    )

    def write_and_collect(folder: str, **options) -> list:
        output_dir = f"{tmp_path}/{folder}"
        entries_df = text_files.write_files(
            chunks_df, output_dir, ["name"], ["rival"], ["line"], ["lines"], **options
        )
        return entries_df.withColumn(
            "path", F.substring_index("path", output_dir, -1)
        ).collect()

    assert_rows_equal(
        write_and_collect("cut", tasks=9, section=F.expr("line DIV 40")),
        write_and_collect("whole"),
    )
    assert (tmp_path / "cut/1").read_text().split() == [
        str(number) for number in range(1, 600, 2)
    ]


def test_task_retries_produce_complete_files_and_exact_totals(spark, tmp_path):
    def fail_on_first_attempt(path):
        yield (1,)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    chunks_df = spark.range(40).selectExpr(
        "string(id % 10) AS value", "id", "string(id) AS data"
    )
    written_df = text_files.write_files(
        chunks_df, f"{tmp_path}/files", ["value"], ["value"], ["id"]
    )
    entries_df = flat_map(written_df, fail_on_first_attempt, ["path"], "key int")
    assert (
        Manifest("files", SCHEMA)
        .write(entries_df, f"{tmp_path}/manifest", total=F.count("*"))
        .count()
        == 10
    )
    assert read_totals(spark, f"{tmp_path}/manifest")["total"] == 10
    contents = {
        path.name: path.read_text() for path in (tmp_path / "files").glob("[0-9]")
    }
    assert contents == {
        str(digit): f"{digit}1{digit}2{digit}3{digit}" for digit in range(10)
    }


def test_line_numbering_handles_splits_and_special_filenames_without_python_udfs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "FILES_PER_SCAN", 2)
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 200)]
    names = ["plain.tsv", "a b+%41é.tsv", "[a]{b,c}*?.tsv"]
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1/empty.tsv").touch()
    for name, line_ending in zip(names, ["\n", "\r\n", "\n"]):
        (tmp_path / name).write_bytes(line_ending.join(lines).encode())
    files_df = text_files.inspect_files(text_files.list_files(spark, str(tmp_path)))
    batches = list(
        text_files.iter_file_batches(
            files_df.withColumn("file_id", F.substring_index("path", "/", -1))
        )
    )
    assert [len(batch.rows) for batch in batches] == [2, 2]
    lines_df = (
        batches[0]
        .lines("file_id")
        .union(batches[1].lines("file_id"))
        .withColumn("blank", F.col("line") == "")
    )
    with settings(spark, SMALL_SPLITS_CONF), text_files.fixed_file_splits(spark):
        counts_df = text_files.count_lines_per_split(lines_df, "blank")
        numbered_df = text_files.add_line_numbers(
            lines_df.drop("blank"), counts_df
        ).select("file_id", "line_no", "line", "blank")
        assert_rows_equal(
            numbered_df,
            [
                (name, *numbered, 28)
                for name in names
                for numbered in enumerate(lines, 1)
            ],
        )
        assert counts_df.count() > 6 and "Arrow" not in get_executed_plan(numbered_df)
    with pytest.raises(PySparkException, match="split differently"):
        text_files.add_line_numbers(lines_df.drop("blank"), counts_df).collect()


def test_small_file_reads_stay_distributed_and_match_text_scan(spark, tmp_path):
    # Synthetic data with unusual line endings and invalid UTF-8.
    contents = [
        b"",
        b"\n",
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbfa\r\n\r\nb\rc\r\r\nd\r",
        b"\xff\t\xc3\xa9\x00\n\n",
    ]
    contents.append(b"".join(b"%060d\n" % number for number in range(1500)))
    for number, content in enumerate(contents):
        (tmp_path / f"{number} +%41[é].tsv").write_bytes(content)
    files_df = text_files.inspect_files(
        text_files.list_files(spark, str(tmp_path))
    ).withColumn("file_id", F.col("path"))
    (small_batch,), (scan_batch,) = text_files.iter_file_batches_by_size(
        files_df
    ), text_files.iter_file_batches(files_df)
    assert (len(small_batch.rows), len(scan_batch.rows)) == (0, len(contents))
    exprs = ["file_id", "number - min(number) OVER (PARTITION BY file_id)", "line"]
    assert_rows_equal(
        small_batch.lines("file_id").selectExpr(*exprs),
        scan_batch.lines("file_id").selectExpr(*exprs),
    )


def test_batching_preserves_order_of_small_and_large_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "FILES_PER_SCAN", 1)
    monkeypatch.setattr(text_files, "SMALL_FILE_BYTES", 5)
    texts = ["a", "b is large", "c", "d is large", "e"]
    for text in texts:
        (tmp_path / f"{text}.tsv").write_text(text)
    files_df = text_files.inspect_files(
        text_files.list_files(spark, str(tmp_path))
    ).orderBy("path")
    batches = text_files.iter_file_batches_by_size(files_df)
    assert [
        sorted(row.line for row in batch.lines().collect()) for batch in batches
    ] == [texts[:2], texts[2:]]


@given(st.text() | st.sampled_from(["", ".", "..", "../x", "é" * 300]))
def test_safe_name_returns_single_path_segment(name):
    sanitized = files.safe_name(name)
    assert (
        sanitized not in ("", ".", "..")
        and "/" not in sanitized
        and len(sanitized.encode()) <= 255
    )
    assert not files.is_hidden(sanitized)


@given(st.lists(st.sampled_from([b"\n", b"\r\n", b"a", b"b" * 20_000])).map(b"".join))
def test_line_blocks_split_on_line_boundaries_and_preserve_all_bytes(data):
    blocks = [block for _, _, block in text_files.iter_line_blocks(io.BytesIO(data))]
    assert b"".join(blocks) == data
    assert blocks and all(block.endswith(b"\n") for block in blocks[:-1])


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session)
