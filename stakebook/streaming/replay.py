"""Helpers for reading input tables as streams and running streaming queries over all available data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stakebook.session import changed_settings
from stakebook.sources.dataset import INPUT_SCHEMAS, Dataset

# Store streaming state on executor disks, and checkpoint only the keys changed by each batch.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

type Apply = Callable[[DataFrame, str], object]

_query_start_lock = Lock()


@dataclass(frozen=True)
class BatchSize:
    """Input limit per micro-batch: at most ``files`` files if set, otherwise whole files up to ``size_bytes``."""

    files: int | None = None
    size_bytes: int = 1 << 34

    def options(self) -> dict[str, int]:
        return (
            {"maxFilesPerTrigger": self.files}
            if self.files
            else {"maxBytesPerTrigger": self.size_bytes}
        )


def read_table_stream(
    dataset: Dataset, table_name: str, batch_size: BatchSize
) -> DataFrame:
    """Read a table as a stream with its declared schema. Each file is read once, so new rows must be in new files."""
    reader = dataset.spark.readStream.schema(INPUT_SCHEMAS[table_name]).options(
        **batch_size.options()
    )
    # Spark can stream a single file only if its path is a glob pattern.
    return reader.parquet(dataset.path(f"{{{table_name}}}"))


def _start_query(
    stream: DataFrame,
    state: str,
    apply: Apply,
    mode: str,
    settings: Mapping[str, str] | None,
    **trigger_options: object,
) -> StreamingQuery:
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply(
            batch_df,
            f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}",
        )

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{state}/checkpoint"
    )
    with _query_start_lock, changed_settings(stream.sparkSession, settings or {}):
        return writer.foreachBatch(apply_batch).trigger(**trigger_options).start()


def process_available_batches(
    stream: DataFrame,
    state: str,
    apply: Apply,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``apply`` on each available micro-batch, blocking until all are processed.

    After a restart, the unfinished batch is replayed with the same rows and batch tag, which stored tables use to make
    writes idempotent. A query copies the session configuration when it starts, so ``settings`` apply only to this
    query.
    """
    _start_query(
        stream, state, apply, mode, settings, availableNow=True
    ).awaitTermination()


@contextmanager
def following(
    stream: DataFrame,
    state: str,
    apply: Apply,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> Iterator[Callable[[], None]]:
    """Like ``process_available_batches``, but run the query in the background while the caller writes its input.

    Yields a function that blocks until all available input has been processed.
    """
    query = _start_query(
        stream, state, apply, mode, settings, processingTime="250 milliseconds"
    )
    try:
        yield query.processAllAvailable
        query.processAllAvailable()
    finally:
        query.stop()
