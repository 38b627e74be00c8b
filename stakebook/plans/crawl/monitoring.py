"""Monitor crawled pages: snapshots, link changes, and click strategies that no longer match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions import html
from stakebook.functions.text import ascii_upper, is_non_empty
from stakebook.operators.dedupe import first_per_key
from stakebook.operators.ranking import number_rows
from stakebook.plans.crawl.discovery import find_file_links
from stakebook.session import new_scratch_path
from stakebook.sources.dataset import Dataset
from stakebook.sources.stored_table import StoredTable

SNAPSHOTS_SCHEMA = (
    "save_path string, page_id bigint, url string, fetched_at timestamp, html string"
)


def _strategy_type(strategy: Column) -> Column:
    return F.lower(F.coalesce(strategy["type"], F.lit("")))


def _match_count(strategy: Column) -> Column:
    strategy_type = _strategy_type(strategy)
    value = strategy["value"]
    return (
        F.when(strategy_type.isin("css", "xpath"), None)
        .when(~is_non_empty(value), 0)
        .when(
            strategy_type == "text",
            F.size(
                F.filter("texts", lambda text: text.contains(strategy["upper_value"]))
            ),
        )
        .when(
            strategy_type == "class",
            F.size(F.filter("classes", lambda names: F.array_contains(names, value))),
        )
        .when((strategy_type == "id") & F.array_contains("elements.id", value), 1)
        .otherwise(0)
        .cast("bigint")
    )


def click_strategy_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Count the elements each click strategy would match and click in its page's saved HTML.

    ``first_hit`` flags the first matching strategy, where a run that stops on success would end. CSS and XPath
    selectors require a browser, so their counts are null.
    """
    strategies = F.transform(
        "click_strategies",
        lambda strategy: strategy.withField(
            "upper_value", ascii_upper(strategy["value"])
        ),
    )
    return (
        Dataset(spark, folder)
        .table("index_pages")
        .where("html IS NOT NULL AND size(click_strategies) > 0")
        .select(
            "page_id", "click_strategies", html.body_elements("html").alias("elements")
        )
        .withColumns(
            {
                "texts": F.transform("elements.own_text", ascii_upper),
                "classes": F.transform(
                    "elements.classes", lambda names: F.split(names, r"[ \t\n\f\r]")
                ),
            }
        )
        .withColumn("counts", F.transform(strategies, _match_count))
        .select(
            "page_id",
            F.expr(
                "array_position(transform(counts, count -> count > 0), true) AS first_match"
            ),
            F.posexplode(
                F.arrays_zip(
                    F.col("click_strategies").alias("strategy"),
                    F.col("counts").alias("count"),
                )
            ),
        )
        .select(
            "page_id",
            F.expr("pos + 1L AS position"),
            _strategy_type(F.col("col.strategy")).alias("strategy_type"),
            F.expr("col.count AS match_count"),
            F.expr(
                "if(col.count > 1 AND col.strategy.click_all IS NOT TRUE, 1, col.count) AS clicks"
            ),
            F.expr("pos + 1 = first_match AS first_hit"),
        )
    )


def page_snapshots(
    spark: SparkSession, folder: str, snapshots: str | None = None
) -> DataFrame:
    """Upsert the latest fetch for each ``save_path`` into the table at ``snapshots`` and return snapshot metadata.

    Pages are stored as rows keyed by path rather than as files, so a catalogue path can't cause arbitrary file writes.
    """
    snapshot_table = StoredTable(
        spark, snapshots or new_scratch_path(spark, "snapshots"), SNAPSHOTS_SCHEMA
    )
    pages = (
        Dataset(spark, folder)
        .table("index_pages")
        .where("html IS NOT NULL AND save_path != ''")
    )
    candidates = snapshot_table.read().union(pages.select(snapshot_table.schema.names))
    latest_fetches = first_per_key(
        candidates, ["save_path"], [F.desc("fetched_at"), F.desc("page_id")]
    )
    return (
        snapshot_table.replace(latest_fetches)
        .join(
            pages.groupBy("save_path").agg(F.count("*").alias("fetches")), "save_path"
        )
        .withColumns(
            {
                "size_bytes": F.octet_length("html").cast("bigint"),
                "sha256": F.sha2("html", 256),
            }
        )
        .drop("html")
    )


def read_snapshot(spark: SparkSession, snapshots: str, save_path: str) -> str | None:
    """Return the unmodified HTML stored for ``save_path``, or None if there is no snapshot."""
    row = (
        StoredTable(spark, snapshots, SNAPSHOTS_SCHEMA)
        .read()
        .where(F.col("save_path") == save_path)
        .first()
    )
    return row["html"] if row else None


def link_changes_between_crawls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file links added to or removed from each page since the previous successful fetch of its URL.

    Fetches are ranked without their HTML. Each fetch's links are then exploded into two comparison groups, its own and
    the next fetch's, so every page is parsed once and a URL can have any number of fetches.
    """
    dataset = Dataset(spark, folder)
    fetches = (
        dataset.table("index_pages")
        .where("html IS NOT NULL")
        .select("page_id", "url", "fetched_at")
    )
    fetch_struct = F.struct("page_id", "fetched_at", "file_urls")
    comparisons = (
        number_rows(fetches, ["url"], ["fetched_at", "page_id"])
        .join(
            find_file_links(dataset.table("index_pages")).select(
                "page_id", "file_urls"
            ),
            "page_id",
        )
        .withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy("url", F.col("position") + F.col("lag"))
        .agg(
            F.any_value(F.when(F.col("lag") == 0, fetch_struct), True).alias("later"),
            F.any_value(F.when(F.col("lag") == 1, fetch_struct), True).alias("earlier"),
        )
        .where("later IS NOT NULL")
    )
    curr_urls = F.col("later.file_urls")
    prev_urls = F.coalesce("earlier.file_urls", F.array())
    changes = F.create_map(
        F.lit("added"),
        F.array_except(curr_urls, prev_urls),
        F.lit("removed"),
        F.array_except(prev_urls, curr_urls),
    )
    return comparisons.select(
        "later.page_id",
        "url",
        "later.fetched_at",
        F.col("earlier.page_id").alias("previous_page_id"),
        F.explode(changes).alias("change", "links"),
    ).select(
        "page_id",
        F.explode("links").alias("file_url"),
        "url",
        "fetched_at",
        "previous_page_id",
        "change",
    )
