"""Strict parsing of JSON that may not conform to its schema, such as language model output.

``from_json`` accepts single quotes and trailing text, and coerces numbers to strings. This module parses documents
strictly into variants and accepts a value only if its JSON type matches the schema.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType
from pyspark.sql.variant_utils import VariantBuilder

# A schema mirrors the document structure: `str`, `float`, a list of one schema, or a dict of schemas. A tuple of
# labels denotes a string enum.
type Shape = type | tuple[str, ...] | list[Shape] | dict[str, Shape]

# No schema is nested this deeply, so deeper values can be dropped once the document is known to be valid.
_MAX_DEPTH = 100

# Maximum size of a variant value.
_MAX_VARIANT_BYTES = 1 << 27


class _LargeVariantBuilder(VariantBuilder):
    """Variant builder with 4-byte offsets, which the format and the JVM support. PySpark's is limited to 3 bytes."""

    def _get_integer_size(self, value: int) -> int:
        return max((value.bit_length() + 7) // 8, 1)


def _truncate_depth(value: object, max_depth: int = _MAX_DEPTH) -> object:
    if isinstance(value, dict):
        return (
            {key: _truncate_depth(child, max_depth - 1) for key, child in value.items()}
            if max_depth
            else {}
        )
    if isinstance(value, list):
        return (
            [_truncate_depth(item, max_depth - 1) for item in value]
            if max_depth
            else []
        )
    return value


def _parse_json_fallback(text: str) -> dict[str, bytes] | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_integer(digits: str) -> float:
        return int(digits) if len(digits) < 40 else float(digits)

    try:
        parsed = json.loads(
            text, parse_int=parse_integer, parse_constant=reject_constant
        )
    except (ValueError, RecursionError):
        return None
    sanitized_json = (
        json.dumps(_truncate_depth(parsed), ensure_ascii=False)
        .encode(errors="replace")
        .decode()
    )
    return dict(
        zip(
            ["value", "metadata"],
            _LargeVariantBuilder(_MAX_VARIANT_BYTES).build(sanitized_json),
            strict=True,
        )
    )


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``; null unless the input is exactly one RFC 8259 JSON object.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in an array with its
    own hash as a sentinel, which is the second element only if nothing follows the object. Spark also rejects some
    valid objects: those with duplicate keys, deep nesting, or a very long string, key or number. Rejected input that
    is enclosed in braces therefore falls back to a Python parser. For duplicate keys, the last value is kept.
    """

    @F.arrow_udf("variant")
    def parse_fallback(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _parse_json_fallback(text) for text in texts.to_pylist()],
            to_arrow_type(VariantType()),
        )

    sentinel_sql = f"string(xxhash64({input_col}))"
    trimmed_sql = rf"trim(BOTH ' \t\r\n' FROM {input_col})"
    in_braces = F.expr(
        f"startswith({trimmed_sql}, '{{') AND endswith({trimmed_sql}, '}}')"
    )
    is_single_value = F.expr(
        f"try_variant_get(_sealed, '$[1]', 'string') = {sentinel_sql}"
    )
    native_result = F.when(
        in_braces & is_single_value, F.expr("try_variant_get(_sealed, '$[0]')")
    )
    return (
        df.withColumn(
            "_sealed",
            F.expr(
                f"try_parse_json(concat('[', {input_col}, ',', {sentinel_sql}, ']'))"
            ),
        )
        .withColumn(
            "_second",
            parse_fallback(
                F.when(F.isnull("_sealed") & in_braces, F.make_valid_utf8(input_col))
            ),
        )
        .withColumn(output_col, native_result.otherwise(F.col("_second")))
        .drop("_sealed", "_second")
    )


def _cast_to_schema_sql(value: str, schema: Shape, depth: int = 0) -> str:
    if isinstance(schema, dict):
        fields = (
            f"'{key}', {_cast_to_schema_sql(_get_field_sql(value, key), child, depth)}"
            for key, child in schema.items()
        )
        return f"named_struct({', '.join(fields)})"
    if isinstance(schema, list):
        item = f"item{depth}"
        return f"transform(try_cast({value} AS array<variant>), {item} -> {_cast_to_schema_sql(item, schema[0], depth + 1)})"
    json_types, sql_type = {
        float: ("BIGINT|DECIMAL|DOUBLE", "double"),
        bool: ("BOOLEAN", "boolean"),
    }.get(schema, ("STRING", "string"))
    return f"if(schema_of_variant({value}) RLIKE '^({json_types})', try_cast({value} AS {sql_type}), NULL)"


def _get_field_sql(value: str, path: str) -> str:
    return f"try_variant_get({value}, '$.{path}')"


@dataclass(frozen=True)
class JsonSchema:
    """Typed access to the variant ``column`` by dotted, case-sensitive paths, using the schema in ``shape``."""

    column: str
    shape: dict[str, Shape]

    def paths(self) -> list[str]:
        """Return the paths of all leaf fields (scalars and lists) in declaration order."""

        def collect_leaf_paths(schema: Shape, path: list[str]) -> list[str]:
            if not isinstance(schema, dict):
                return [".".join(path)]
            return [
                leaf
                for key, child in schema.items()
                for leaf in collect_leaf_paths(child, [*path, key])
            ]

        return collect_leaf_paths(self.shape, [])

    def example(self) -> str:
        """Render the schema as a JSON template with placeholder values, for use in prompts."""

        def build_template(schema: Shape) -> object:
            if isinstance(schema, dict):
                return {key: build_template(child) for key, child in schema.items()}
            if isinstance(schema, list):
                return [build_template(schema[0])]
            return " | ".join(schema) if isinstance(schema, tuple) else schema()

        return json.dumps(build_template(self.shape), indent=2)

    def shape_at(self, path: str) -> Shape:
        return reduce(dict.__getitem__, path.split("."), self.shape)

    def get(self, path: str) -> Column:
        """Return the typed value at ``path``. Missing, null or wrongly typed values at any depth become null."""
        return F.expr(
            _cast_to_schema_sql(_get_field_sql(self.column, path), self.shape_at(path))
        )

    def filled(self, path: str) -> Column:
        """Return the value at ``path``, defaulting null to ``''``, 0 or ``[]`` and dropping null list elements."""
        schema = self.shape_at(path)
        value = self.get(path)
        if isinstance(schema, list):
            return F.coalesce(F.array_compact(value), F.array())
        return F.coalesce(value, F.lit(0.0 if schema is float else ""))

    def is_missing(self, path: str) -> Column:
        """Return true if the value is absent or null. A value of the wrong type does not count as missing."""
        value = _get_field_sql(self.column, path)
        return F.expr(f"{value} IS NULL OR is_variant_null({value})")

    def keys(self) -> Column:
        """Return the top-level keys present in the document, regardless of the schema."""
        return F.expr(f"map_keys(try_cast({self.column} AS map<string, variant>))")
