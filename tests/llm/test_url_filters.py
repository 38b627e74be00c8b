"""Test that sweep-based URL matching selects the same rule as a brute-force search."""

import re
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stakebook.llm.queries import URL_RULES, page_verdicts
from stakebook.llm.slices import RangePartitioner
from stakebook.llm.url_filters import RULE_SCHEMA, apply_url_rules
from tests.llm import texts
from tests.support.comparing import assert_matches_sql, assert_rows_equal

pytestmark = pytest.mark.usefixtures("cluster_like")


def judge(spark, urls, rules, **options):
    pages_df = texts.with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    return apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), **options
    )


def brute_force_match(url: str, rules: list[tuple]) -> tuple:
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (len(domain + prefix), len(domain), domain + prefix, action)
        for domain, prefix, action in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches)[2:] if matches else (None, "allow")


def test_nested_rules_across_partitions_match_brute_force(spark):
    rng = Random(2)

    def random_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_labels))
        )

    def random_path(max_segments: int) -> str:
        return "".join(
            rng.choices(
                ["/", "/a", "/ab", "/é", "/\U0010ffff", "/" + "x" * 600],
                k=rng.randint(0, max_segments),
            )
        )

    rules = [
        (random_host(3), random_path(3), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [f"http://{random_host(5)}{random_path(5)}" for _ in range(1500)] + [
        f"http://a.b/a/{i}" for i in range(700)
    ]
    expected = [(url, *brute_force_match(url, rules)) for url in urls]
    assert len({rule for _, rule, _ in expected}) > 50
    assert_rows_equal(
        judge(spark, urls, rules).select("url", "rule", "verdict"), expected
    )


def test_handles_edge_case_urls_and_rules(spark):
    deeply_nested_host = "a." * 20_000 + "net"
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (
            "x://É.Example.NET/en/a://b\n#c",
            "É.example.net",
            "/en/a://b\n",
            "example.net/en/",
            "allow",
        ),
        *[("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block")]
        * 2,
        ("http://tie.example", "tie.example", "", "tie.example", "block"),
        (f"http://{deeply_nested_host}/", deeply_nested_host, "/", "net/", "block"),
    ]
    edge_case_rules = [
        ("Tie.example", None, "allow"),
        ("tie.example", "", "block"),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    result_df = judge(
        spark,
        [case[0] for case in cases],
        [*URL_RULES, *edge_case_rules, ("internet", "/", None)],
    )
    assert_rows_equal(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    texts.assert_input_columns_preserved(result_df, "host", "rule", "verdict")


def test_bare_hosts_option_strips_userinfo_port_and_trailing_dot(spark):
    result_df = judge(
        spark,
        ["http://guest@a.net.:8080/x", "http://a.net@b.org/"],
        URL_RULES,
        bare_hosts=True,
    )
    assert_rows_equal(
        result_df.select("host", "verdict"), [("a.net", "block"), ("b.org", "allow")]
    )


def test_handles_empty_inputs_and_rejects_unknown_action(spark):
    assert judge(spark, [], URL_RULES).isEmpty()
    assert_rows_equal(
        judge(spark, ["http://a.net/"], [], default="block").select("rule", "verdict"),
        [(None, "block")],
    )
    with pytest.raises(PySparkException, match="unknown action deny"):
        judge(spark, [], [("net", "/", "deny")])


def test_range_partitions_are_ordered_and_balanced(spark):
    df = spark.range(5000).selectExpr("id * id * id AS key")
    partitioner = RangePartitioner.of(df, F.col("key"))
    partition_ids = [
        row[0] for row in df.select(partitioner.number_of(F.col("key"))).collect()
    ]
    assert partition_ids == sorted(partition_ids) and all(
        700 < partition_ids.count(i) < 1300 for i in range(5)
    )


def test_sample_page_verdicts_match_reference_sql(spark, sample):
    assert_matches_sql(page_verdicts(spark, sample), sample, "page_verdicts")
