"""Row-wise Python flat map for operations with no Spark built-in: reading archives and files, and HTTP requests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 256


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    result_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` on each row's ``input_cols`` and emit one row per yielded tuple, appended to the input columns.

    ``result_ddl`` is the DDL schema of those tuples. Results are streamed in small Arrow batches, so the output of a
    single row may exceed worker memory. Columns in ``drop`` are excluded from the result.
    """
    result_schema = StructType.fromDDL(result_ddl)
    retained_fields = [field for field in df.schema if field.name not in drop]
    retained_cols = [field.name for field in retained_fields]
    result_types = to_arrow_schema(result_schema).types

    def iter_results(batch: pa.RecordBatch) -> Iterator[tuple]:
        for index, values in enumerate(zip(*batch.select(list(input_cols)).columns)):
            for result in func(*(value.as_py() for value in values)):
                yield index, *result

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batched(iter_results(batch), _ROWS_PER_BATCH):
                indexes, *columns = zip(*chunk)
                retained_arrays = (
                    batch.select(retained_cols).take(pa.array(indexes)).columns
                    if retained_cols
                    else []
                )
                result_arrays = [
                    pa.array(column, arrow_type)
                    for column, arrow_type in zip(columns, result_types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    retained_arrays + result_arrays,
                    names=retained_cols + result_schema.names,
                )

    return df.mapInArrow(
        map_batches, StructType(retained_fields + result_schema.fields).toNullable()
    )
