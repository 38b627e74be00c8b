"""Tests that warehouse jobs scale their task count with row count, even if the session has few shuffle partitions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.operators.ranking import running_sums
from stakebook.plans.holdings.lookups import lookup_holdings
from stakebook.plans.ingest.comparing import compare_archives
from stakebook.plans.ingest.loading import backfill_unmarked_holdings, load_holdings
from stakebook.plans.ingest.maintenance import holding_change_feed, upsert_latest
from stakebook.schemas import INFOTABLE, SUBMISSION
from stakebook.session import scratch_table
from stakebook.sources.stored_table import StoredTable
from stakebook.sources.warehouse import Warehouse
from tests.support.building import at, build_archive, write_dataset
from tests.support.comparing import assert_rows_equal, settings
from tests.support.scans import count_shuffled_holdings
from tests.test_large_store import HOLDINGS_PER_FILING, filings, make_holdings_file

pytestmark = pytest.mark.usefixtures("cluster_like")

# With the session's five shuffle partitions, each task would get twice as many rows as these tests allow.
FILINGS, HOLDINGS, MOST_PER_TASK = 200, 4000, 400


def max_partition_rows(df: DataFrame) -> int:
    return max(
        (row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()),
        default=0,
    )


def record_scratch_partition_sizes(monkeypatch, module: str) -> list[int]:
    """Patch the module's `scratch_table` and return a list that records each write's largest partition row count."""
    max_partition_sizes = []

    def scratch_table_spy(df: DataFrame) -> DataFrame:
        written_df = scratch_table(df)
        rows_per_file = written_df.groupBy("_metadata.file_path").count().collect()
        max_partition_sizes.append(
            max((row["count"] for row in rows_per_file), default=0)
        )
        return written_df

    monkeypatch.setattr(f"stakebook.{module}.scratch_table", scratch_table_spy)
    return max_partition_sizes


def reduce_rows_per_task(spark, monkeypatch) -> None:
    monkeypatch.setattr(
        "stakebook.session.ROWS_PER_TASK",
        min(200, 2000 // spark.sparkContext.defaultParallelism),
    )


def make_raw_holdings(count: int, zip_name: str) -> list[dict]:
    return [
        {
            "accession_number": f"f{key % FILINGS}",
            "infotable_sk": str(key),
            "value": "1",
            "zip_name": zip_name,
        }
        for key in range(count)
    ]


@pytest.fixture
def store(spark, monkeypatch) -> Warehouse:
    warehouse = Warehouse(spark)
    warehouse.insert({INFOTABLE: filings(spark, 0, FILINGS)[INFOTABLE]})
    reduce_rows_per_task(spark, monkeypatch)
    return warehouse


def test_compare_archives_limits_rows_per_task(spark, store, monkeypatch, tmp_path):
    rows = [
        (f"f{filing}", key, "X", 1)
        for filing in range(FILINGS)
        for key in range(HOLDINGS_PER_FILING)
    ]
    content = build_archive("again.zip", {"info.tsv": make_holdings_file(*rows)})
    archives_df = spark.createDataFrame(
        [("again.zip", content)], ["filename", "content"]
    )
    max_partition_sizes = record_scratch_partition_sizes(
        monkeypatch, "plans.ingest.comparing"
    )
    comparison_df = compare_archives(store, archives_df, f"{tmp_path}/report")
    assert max(max_partition_sizes) <= MOST_PER_TASK
    assert_rows_equal(
        comparison_df.groupBy("rows_new", "rows_same", "rows_absent").count(),
        [(1, 19, 1, FILINGS)],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5"


def test_insert_deduplication_limits_rows_per_task(spark, store, monkeypatch):
    max_partition_sizes = record_scratch_partition_sizes(monkeypatch, "session")
    load = store.insert({INFOTABLE: filings(spark, 0, FILINGS + 1)[INFOTABLE]})
    assert max(max_partition_sizes) <= MOST_PER_TASK
    assert_rows_equal(
        load.outcomes.groupBy("outcome").count(),
        [("ignored", HOLDINGS), ("inserted", HOLDINGS_PER_FILING)],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5"


def test_small_batch_task_count_accounts_for_existing_keys(spark, store):
    late_df = filings(spark, 0, FILINGS, holdings=1)[INFOTABLE].withColumn(
        "zip_name", F.lit("later")
    )
    load = store.insert(
        {INFOTABLE: late_df.withColumn("infotable_sk", F.expr("line_no % 2"))}
    )
    assert_rows_equal(
        load.outcomes.groupBy("outcome").count(),
        [("ignored", FILINGS // 2), ("inserted", FILINGS // 2)],
    )
    written_df = spark.read.parquet(f"{store.path}/tables/infotable").where(
        "zip_name = 'later'"
    )
    rows_per_task = (
        written_df.groupBy(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1))
        .count()
        .collect()
    )
    assert (
        max(row["count"] for row in rows_per_task) * HOLDINGS_PER_FILING
        <= MOST_PER_TASK
    )


def test_load_holdings_limits_rows_per_task_when_counting_duplicates(
    spark, monkeypatch, tmp_path
):
    reduce_rows_per_task(spark, monkeypatch)
    folder = write_dataset(
        tmp_path,
        infotable=make_raw_holdings(HOLDINGS, "a") + make_raw_holdings(30, "b"),
    )
    loaded_df = load_holdings(spark, folder).localCheckpoint()
    assert max_partition_rows(loaded_df) <= MOST_PER_TASK
    assert_rows_equal(
        loaded_df.groupBy("zip_name", "copies").count(),
        [("a", 1, HOLDINGS - 30), ("a", 2, 30)],
    )


def test_lookup_values_are_selected_without_shuffling_holdings(
    spark, store, monkeypatch
):
    store.insert({SUBMISSION: filings(spark, 0, 3)[SUBMISSION]})
    shuffle_row_counts = []

    def running_sums_spy(sizes_df: DataFrame, *args, **kwargs) -> DataFrame:
        shuffle_row_counts.extend(count_shuffled_holdings(sizes_df, "accession_number"))
        return running_sums(sizes_df, *args, **kwargs)

    monkeypatch.setattr(
        "stakebook.plans.holdings.lookups.running_sums", running_sums_spy
    )
    match_counts_df = lookup_holdings(spark, store.path).groupBy("lookup_value").count()
    assert max(shuffle_row_counts) == FILINGS
    assert_rows_equal(
        match_counts_df,
        [*((f"{cik:010}", HOLDINGS_PER_FILING) for cik in range(3)), ("X", HOLDINGS)],
    )


def test_backfill_avoids_shuffle_by_archive_when_ledger_exceeds_broadcast_threshold(
    spark, monkeypatch, tmp_path
):
    import_marks = [
        {"zip_name": f"z{number}", "imported_at": at(0)} for number in range(5000)
    ]
    holdings = make_raw_holdings(300, "z7") + make_raw_holdings(400, "new")
    folder = write_dataset(tmp_path, infotable=holdings, import_marks=import_marks)
    original_prepare = StoredTable.prepare
    shuffle_row_counts = []

    def prepare_spy(table, df, *args, **kwargs):
        shuffle_row_counts.extend(count_shuffled_holdings(df))
        return original_prepare(table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "prepare", prepare_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        inserted_df = backfill_unmarked_holdings(spark, folder)
        assert count_shuffled_holdings(inserted_df) == []
    # Each load shuffles once, by filing; the second shuffle also includes the existing keys.
    assert shuffle_row_counts == [300, 400 + 300]
    assert_rows_equal(
        inserted_df.select("zip_name", "infotable_sk"),
        [("new", key) for key in range(300, 400)],
    )


def test_change_feed_limits_rows_per_task_for_updated_holdings(
    spark, store, monkeypatch
):
    previous_state = store.state()[INFOTABLE.name]
    store.upsert(
        INFOTABLE,
        filings(spark, 0, FILINGS)[INFOTABLE].withColumn("value", F.expr("2L")),
    )
    max_partition_sizes = record_scratch_partition_sizes(
        monkeypatch, "plans.ingest.maintenance"
    )
    feed_df = holding_change_feed(spark, store.path, previous_state)
    assert max_partition_sizes and max(max_partition_sizes) <= MOST_PER_TASK
    assert_rows_equal(
        feed_df.groupBy("change", "value").count(),
        [("delete", 1, HOLDINGS), ("insert", 2, HOLDINGS)],
    )


def test_upsert_limits_rows_per_task_when_reading_corrections(spark, store, tmp_path):
    corrections_df = filings(spark, 0, FILINGS)[INFOTABLE].withColumn(
        "zip_name", F.lit("z9")
    )
    corrections_df.repartition(40).write.parquet(f"{tmp_path}/corrected")
    # Store the partition ID in `value` to identify the task that read each row and sorted it before the shuffle.
    tagged_df = spark.read.parquet(f"{tmp_path}/corrected").withColumn(
        "value", F.spark_partition_id().cast("bigint")
    )
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "5",
        },
    ):
        changes_df = upsert_latest(store, INFOTABLE, tagged_df)
    rows_per_task = [
        row["count"] for row in changes_df.groupBy("new.value").count().collect()
    ]
    assert sum(rows_per_task) == HOLDINGS and max(rows_per_task) <= MOST_PER_TASK
