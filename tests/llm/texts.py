"""Synthetic texts and DataFrame helpers for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "!!! ???",
    "a",
    "it's  I'LL  they'd've\n\n  indented\nline ",
    "ΟΔΟΣ İstanbul Straße \N{KELVIN SIGN} e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "日本語のテキスト。한국어 😀👩‍👩‍👧 \U00013000 \U00011de0",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE} \x85 \x1c \x00 end",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "12345 3.14 1,000,000 " + "=" * 70 + " " * 40 + "o" * 301,
]

# Input column names that could collide with the operators' output and temporary columns.
CONFLICTING_COLUMN_NAMES = """
    record key place row digest size node bucket band pool score SCORE_ slice event words changed address winner
    signatures fingerprint licenses n_words n_tokens ids secrets kept batch start offset sequence_id rule verdict host
""".split()

edge_case_text_strategy = st.lists(
    st.sampled_from(
        [
            " ",
            "  ",
            "\n",
            "'s",
            "a",
            "aa",
            "The",
            ".",
            "é",
            "1",
            "<|endoftext|>",
            "▁",
            "\xa0",
            "Σ",
            "Я",
        ]
    )
    | st.text(max_size=3)
).map("".join)


def word(rng: Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 3))
    )


def generate_prose(rng: Random, num_words: int) -> str:
    stopwords = ["the", "a", "is", "of", "and", "to"]
    return " ".join(
        rng.choice(stopwords) if rng.random() < 0.3 else word(rng)
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = word(rng)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_edge_case_rows(*extra_texts: str) -> list[tuple[int | None, str | None]]:
    """Return rows of edge-case texts and one very long text, followed by a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *extra_texts, generate_prose(Random(0), 60_000)])
    )
    return [
        *rows,
        rows[6],
        (6, "the same id with another text"),
        (None, "a text without an id"),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    }
    return df.withColumns(
        {**extra_columns, "mapping": F.create_map(F.lit(1), F.lit(2))}
    )


def assert_input_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    preserved_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in overwritten_columns
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {
        value
        for row in result_df.select(*preserved_columns, "`with.dot`").collect()
        for value in row
    } == {"theirs"}
