"""Edge-case tests for column expressions, and property-based tests against pure Python reference implementations."""

import calendar
from datetime import date

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stakebook.functions import archive_names, filings, text, urls
from stakebook.functions.strict_json import JsonSchema, with_json_object
from stakebook.functions.values import staged_line_sql, cast_raw_fields
from stakebook.schemas import Field, Table
from stakebook.sources.delimited import split_lines
from tests.support import plain_answers, plain_archives, plain_pages
from tests.support.comparing import assert_rows_equal

FIELD_KINDS = ("text", "int", "cik", "date")
ALL_KINDS_TABLE = Table(
    "every_kind", tuple(Field(f"as_{kind}", kind) for kind in FIELD_KINDS)
)

# Each Hypothesis example runs one Spark job over a batch of generated values.
batch_test_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def batch_strategy(*tokens: str | bytes) -> st.SearchStrategy[list]:
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=6).map(tokens[0][:0].join),
        min_size=150,
        max_size=150,
    )


def evaluate_columns(spark, values: list, *columns) -> list:
    df = spark.createDataFrame(
        [(value,) for value in values], "zip_name string"
    ).selectExpr("*", "zip_name AS value")
    return [
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    ]


def cast_to_all_kinds(spark, values: list):
    return cast_raw_fields(
        spark.createDataFrame(
            [(value,) * len(FIELD_KINDS) for value in values],
            ALL_KINDS_TABLE.raw_schema,
        ),
        ALL_KINDS_TABLE,
    )


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "date",
            {
                "31-MAR-2013": date(2013, 3, 31),
                " 1-jan-2013\xa0": date(2013, 1, 1),
                "30-SEP-68": date(2068, 9, 30),
                "30-SEP-69": date(1969, 9, 30),
                "29-FEB-00": date(2000, 2, 29),
                "2013-3-1": date(2013, 3, 1),
                **dict.fromkeys(
                    [
                        "31-FEB-2013",
                        "30-JUNE-2022",
                        "1-JAN-013",
                        "2013-03",
                        "0000-1-1",
                        "2013-03-01 10:00",
                        "",
                    ]
                ),
            },
        ),
        (
            "int",
            {
                " 12 ": 12,
                "+5": 5,
                "-0003": -3,
                "9223372036854775807": 2**63 - 1,
                **dict.fromkeys(
                    [
                        "9223372036854775808",
                        "12.0",
                        "1e3",
                        "1_000",
                        "١٢",
                        "\\N",
                        "1\x01",
                        None,
                    ]
                ),
            },
        ),
        ("cik", {"823621": "0000823621", "12345678901": None, "+1": None}),
        (
            "text",
            {
                '\v "a\\b  c\N{IDEOGRAPHIC SPACE}': '"a\\b  c',
                " \\N ": None,
                "\\n": "\\n",
                "\xa0": None,
                "\x1f": "\x1f",
            },
        ),
    ],
)
def test_cast_edge_cases(spark, kind, cases):
    assert [
        row[f"as_{kind}"] for row in cast_to_all_kinds(spark, list(cases)).collect()
    ] == list(cases.values())


@batch_test_settings
@given(
    values=batch_strategy(
        "1",
        "29",
        "0",
        "2024",
        "-",
        "-FEB-",
        "-dec-",
        "-2-",
        "+",
        " ",
        "\x85",
        "\\N",
        ".",
        "é",
    )
)
def test_cast_matches_python_and_is_idempotent(spark, values):
    typed_df = cast_to_all_kinds(spark, values)
    assert [tuple(row) for row in typed_df.collect()] == [
        tuple(plain_archives.typed(v, kind) for kind in FIELD_KINDS) for v in values
    ]
    fields_df = typed_df.selectExpr(
        f"split({staged_line_sql(ALL_KINDS_TABLE)}, '\t') AS fields"
    )
    staged_df = fields_df.select(
        *(
            F.col("fields")[index].alias(name)
            for index, name in enumerate(ALL_KINDS_TABLE.columns)
        )
    )
    assert cast_raw_fields(staged_df, ALL_KINDS_TABLE).collect() == typed_df.collect()


@batch_test_settings
@given(
    values=batch_strategy(
        b"a",
        b"\xe2",
        b"\x82",
        b"\xac",
        b"\xf0",
        b"\x9f",
        b"\xed",
        b"\xa0",
        b"\xc0",
        b"\xff",
        b"\t",
    )
)
def test_invalid_utf8_replacement_matches_python(spark, values):
    # The corrupted text is synthetic.
    blocks_df = spark.createDataFrame(
        [(1, 1, value + b"\n") for value in values],
        "first_line long, line_ends long, data binary",
    )
    lines = split_lines(blocks_df).where("line IS NOT NULL").collect()
    assert [row.line for row in lines] == [
        value.decode(errors="replace") for value in values
    ]


@batch_test_settings
@given(
    hrefs=batch_strategy(
        "/", "//", ".", "..", "../", "g", "?y", "#s", ";x", "%2e", "HTTP://h/"
    )
)
def test_resolve_url_follows_rfc_3986(spark, hrefs):
    base_urls = [
        "http://a/b/c/d;p?q#f",
        "https://a",
        "https://a?q/r",
        "http://a/b/../c/./d",
        "ftp://a/",
    ]
    resolved = evaluate_columns(
        spark,
        hrefs,
        *(urls.resolve_url(F.lit(base), F.col("value")) for base in base_urls),
    )
    assert resolved == [
        tuple(plain_pages.target(base, href) for base in base_urls) for href in hrefs
    ]


def test_resolve_url_matches_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "": "http://a/b/c/d;p?q",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g?y/../x": "http://a/b/c/g?y/../x",
    }
    assert evaluate_columns(
        spark,
        list(examples),
        urls.resolve_url(F.lit("http://a/b/c/d;p?q"), F.col("value")),
    ) == list(examples.values())


def test_extracts_path_basename_and_last_url_segment(spark):
    cases = {
        "http://h/a/b.zip?v=1/2#x": ("b.zip", "2#x"),
        "http://h/a//": ("a", ""),
        "http://h": ("", "h"),
        "mailto:a": ("a", "mailto:a"),
    }
    assert evaluate_columns(
        spark, list(cases), urls.path_name("value"), text.last_piece("value")
    ) == list(cases.values())


@batch_test_settings
@given(
    suffixes=batch_strategy(
        "}",
        "}",
        '"a":',
        '"a":1',
        ",",
        "]",
        "[",
        "{",
        "1",
        "01",
        " ",
        '"',
        "null",
        "NaN",
        "/**/",
    )
)
def test_json_validation_matches_python(spark, suffixes):
    documents = ["{" + suffix for suffix in suffixes]
    parsed_df = with_json_object(
        spark.createDataFrame([(document,) for document in documents], "text string"),
        "text",
        "parsed",
    )
    is_valid = [row[0] for row in parsed_df.selectExpr("parsed IS NOT NULL").collect()]
    assert is_valid == [
        plain_answers.parse_answer(document) is not None for document in documents
    ]


def test_filing_windows(spark):
    cases = {
        "2023Q4_form13f": (date(2023, 10, 1), date(2023, 12, 31)),
        "01dec2023-29FEB2024_x": (date(2023, 12, 1), date(2024, 2, 29)),
        **dict.fromkeys(
            [
                "2023q5_x",
                "2023q1",
                "x2023q1_",
                "01dec2022-29feb2023_x",
                "01abc2023-01jan2024_x",
            ],
            (None, None),
        ),
    }
    assert evaluate_columns(spark, list(cases), *archive_names.filing_window()) == list(
        cases.values()
    )


def test_filing_window_requires_valid_calendar_dates(spark):
    years = ["0000", "0999", "1900", "2000", "2023", "2024"]
    start_dates = [
        f"{day:02d}{month}{year}"
        for day in range(33)
        for month in calendar.month_abbr[1:]
        for year in years
    ]
    names = [f"{start_date}-01jan2030_x" for start_date in start_dates]
    expected = [
        None if (start := plain_archives.window_start(name)) == date.max else start
        for name in names
    ]
    assert evaluate_columns(spark, names, archive_names.filing_window()[0]) == expected


def test_table_types(spark):
    cases = {
        "dir/COVERPAGE.tsv": "coverpage",
        "OTHERMANAGER2.tsv": "othermanager2",
        "othermanager.txt2": "othermanager2",
        "info/SUBMISSION.tsv": "submission",
        "info/notes.txt": "infotable",
        "FORM13F_readme.htm": "unknown",
    }
    assert evaluate_columns(
        spark, list(cases), archive_names.table_type("value")
    ) == list(cases.values())


def test_dollar_value_depends_on_filing_date_and_may_exceed_64_bits(spark):
    dollars = filings.dollar_value(F.lit(2**63 - 1), F.col("value").cast("date"))
    assert evaluate_columns(spark, ["2023-01-02", "2023-01-03", None], dollars) == [
        (2**63 - 1) * 1000,
        2**63 - 1,
        None,
    ]


def test_parses_valid_json_exceeding_spark_parser_limits(spark):
    members = [
        f'"text": "{"x" * 21_000_000}"',
        f'"deep": {"[" * 1100}{"]" * 1100}',
        f'"number": {"9" * 5000}',
        f'"{"k" * 60_000}": 1',
        '"title": "overwritten"',
    ]
    documents = [
        (f'{{{member}, "title": "kept"{trailing_comma}}}',)
        for member in members
        for trailing_comma in ("", ",")
    ]
    parsed_df = with_json_object(
        spark.createDataFrame(documents, "json string"), "json", "parsed"
    )
    schema = JsonSchema("parsed", {"title": str, "text": str})
    result_df = parsed_df.select(schema.get("title"), F.length(schema.get("text")))
    assert_rows_equal(
        result_df, [("kept", 21_000_000), *[("kept", None)] * 4, *[(None, None)] * 5]
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
