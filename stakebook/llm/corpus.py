"""Corpus table schemas and helpers shared by all document operators.

Documents are rows with a bigint ``doc_id`` and a ``text``. Both may be null or duplicated: a null text is treated as
empty, and a null id is treated as a regular id. Other columns are never read. Operators that add columns preserve the
existing ones and overwrite any of the same name, like ``withColumn``. Empty input yields an empty result with the usual
schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, StructType, VariantType

from stakebook.llm.ragged import lengths_to_offsets, iter_batch_slices

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "benchmark": "item_id bigint, text string",
}

# Bytes of text a Python worker processes per batch. Intermediate arrays use roughly 20x as much memory.
BATCH_BYTES = 1 << 21

type TextFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{base_dir}/{table_name}.parquet"
    )


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column. The struct is evaluated once per row."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def release_memory() -> None:
    """Release unused Arrow pool memory. Python workers outlive their tasks and would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()


def map_text_batches(
    docs: DataFrame,
    batch_fn: TextFunction,
    output_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of whole texts and add the columns it returns, as declared in ``output_ddl``.

    Only the text column is sent to Python. A batch holds at most ``batch_bytes``, unless it is a single larger text.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(
                lengths_to_offsets(pc.binary_length(texts).to_numpy()), batch_bytes
            ):
                results = zip(batch_fn(texts[batch_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in results],
                    fields=fields,
                )
        release_memory()

    return with_struct_fields(docs, process_texts(F.make_valid_utf8(text_or_empty())))


def row_key(text_key: Column, text_key_type: str) -> Column:
    """Build a composite key of ``doc_id`` and ``text_key`` that sorts by id and disambiguates null or duplicate ids.

    The key is cast to the exact type it has when read back from storage. Otherwise a join would add an implicit cast,
    causing an extra shuffle.
    """
    return F.struct("doc_id", text_key).cast(
        f"struct<doc_id: bigint, text_key: {text_key_type}>"
    )


def select_one_per_key(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``key``, keeping only keys present in the single-column ``keys_df``.

    For each key, the row that sorts first by its atomic, non-variant columns is kept. Each task deduplicates locally
    before the shuffle, and the join reuses that shuffle.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "place")
    sort_cols = [
        F.col("`" + field.name.replace("`", "``") + "`")
        for field in docs.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return (
        docs.withColumn(key_col, key)
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(*sort_cols)),
        )
        .where(F.col(row_number_col) == 1)
        .join(keys_df.toDF(key_col), key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
