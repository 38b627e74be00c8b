"""Discover downloadable files on fetched pages. Pages are processed independently, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions import html, urls
from stakebook.functions.text import contains_ignoring_case, last_piece, trim
from stakebook.operators.dedupe import first_per_key
from stakebook.operators.joins import skew_join
from stakebook.session import new_scratch_path
from stakebook.sources.dataset import CLICK_STRATEGIES_SCHEMA, Dataset
from stakebook.sources.manifests import Manifest, read_documents, write_documents

DEFAULT_FILE_TYPE = ".zip"

LINK_MANIFEST = Manifest(
    "results",
    "page_id bigint, name string, url string, status string, file_type string, file_count bigint,"
    " file_urls array<string>, error string",
)

# The flat manifest has one document per page.
FLAT_MANIFEST_SCHEMA = "page_id bigint, index_url string, zip_count bigint, zip_files array<struct<url string, filename string>>"

_CATALOGUE_SCHEMA = (
    "pages array<struct<name string, url string, file_type string,"
    f" click_strategies {CLICK_STRATEGIES_SCHEMA}, save_path string>>"
)


def with_anchors(pages: DataFrame) -> DataFrame:
    """Add ``anchors``: the page's links in source order, each with ``href``, ``own_text`` and absolute ``target``."""

    def with_target(anchor: Column) -> Column:
        return anchor.withField(
            "target", urls.resolve_url(F.col("url"), anchor["href"])
        )

    trimmed = F.transform(
        "anchors", lambda anchor: anchor.withField("href", trim(anchor["href"]))
    )
    return pages.withColumn("anchors", html.anchors("html")).withColumn(
        "anchors", F.transform(trimmed, with_target)
    )


def read_catalogue(spark: SparkSession, catalogue: str) -> DataFrame:
    """Read the ``pages`` list of a JSON catalogue, assigning each entry a 1-based ``page_id``."""
    entries = read_documents(spark, catalogue, _CATALOGUE_SCHEMA).select(
        F.posexplode("pages")
    )
    return entries.selectExpr("pos + 1L AS page_id", "col.*")


def join_latest_fetches(catalogue: str, fetches: DataFrame) -> DataFrame:
    """Left join each page in a JSON catalogue to the latest fetch of its URL."""
    entries = read_catalogue(fetches.sparkSession, catalogue)
    latest_fetches = first_per_key(
        fetches, ["url"], [F.desc("fetched_at"), F.desc("page_id")]
    )
    pages = skew_join(
        entries,
        latest_fetches.select("url", "fetched_at", "html", "fetch_error"),
        "url",
        "left",
    )
    return pages.withColumn(
        "fetch_error", F.expr("if(fetched_at IS NULL, 'never fetched', fetch_error)")
    )


def find_file_links(pages: DataFrame) -> DataFrame:
    """Extract file links, returning one link manifest row per page.

    A link matches if its target ends with the page's file extension, its href contains the extension, or its target
    contains the extension and its text contains "download". Absolute URLs with the extension anywhere in the page
    source also match.
    """
    extension = F.col("extension")

    def is_file_link(anchor: Column) -> Column:
        has_download_text = contains_ignoring_case(
            anchor["own_text"], F.lit("download")
        )
        return (
            F.lower(anchor["target"]).endswith(F.lower(extension))
            | anchor["href"].contains(extension)
            | (has_download_text & contains_ignoring_case(anchor["target"], extension))
        )

    anchor_urls = F.array_compact(F.filter("anchors", is_file_link)["target"])
    file_urls = F.sort_array(
        F.array_union(
            anchor_urls,
            urls.extract_file_urls(F.coalesce("html", F.lit("")), extension),
        )
    )
    return (
        with_anchors(
            pages.select("page_id", "name", "url", "file_type", "html", "fetch_error")
        )
        .fillna({"file_type": DEFAULT_FILE_TYPE})
        .withColumn(
            "extension",
            F.expr("if(startswith(file_type, '.'), file_type, concat('.', file_type))"),
        )
        .withColumn("file_urls", file_urls)
        .selectExpr(
            "page_id",
            "coalesce(name, concat('page_', page_id)) AS name",
            "url",
            "if(html IS NULL, 'failed', 'success') AS status",
            "file_type",
            "bigint(size(file_urls)) AS file_count",
            "file_urls",
            "if(html IS NULL, fetch_error, NULL) AS error",
        )
    )


def publish_file_links(pages: DataFrame, manifest: str) -> DataFrame:
    return LINK_MANIFEST.write(
        find_file_links(pages),
        manifest,
        total_pages=F.count("*"),
        failed_pages=F.count_if(F.col("status") == "failed"),
        total_files=F.sum("file_count"),
    )


def discover_file_links(
    spark: SparkSession,
    folder: str,
    manifest: str | None = None,
    catalogue: str | None = None,
) -> DataFrame:
    """Return each page's file links and write the link manifest. Failed fetches are reported as rows, not raised.

    If ``catalogue`` (a JSON file with a ``pages`` list) is given, only its pages are searched, using its settings.
    """
    pages = Dataset(spark, folder).table("index_pages")
    if catalogue:
        pages = join_latest_fetches(catalogue, pages)
    return publish_file_links(pages, manifest or new_scratch_path(spark, "links"))


def discover_zip_links(
    spark: SparkSession, folder: str, manifest: str | None = None
) -> DataFrame:
    """Return each page's distinct links whose href ends in ``.zip``, and write the flat manifest.

    Pages with no such links produce no rows, but appear in the manifest with ``zip_count`` 0 and count in its totals.
    """
    manifest = manifest or new_scratch_path(spark, "zip-links")
    zip_urls = F.filter(
        "anchors", lambda anchor: F.lower(anchor["href"]).endswith(".zip")
    )["target"]
    zip_files = F.transform(
        F.sort_array(F.array_distinct(F.array_compact(zip_urls))),
        lambda url: F.struct(url.alias("url"), urls.path_name(url).alias("filename")),
    )
    pages = (
        with_anchors(
            Dataset(spark, folder).table("index_pages").select("page_id", "url", "html")
        )
        .withColumn("zip_files", zip_files)
        .selectExpr(
            "page_id", "url AS index_url", "size(zip_files) AS zip_count", "zip_files"
        )
    )
    write_documents(
        pages,
        pages.columns,
        manifest,
        total_pages=F.count("*"),
        pages_without_archives=F.count_if(F.col("zip_count") == 0),
        total_files=F.sum("zip_count"),
    )
    return (
        read_documents(spark, manifest, FLAT_MANIFEST_SCHEMA)
        .select("page_id", "index_url", "zip_count", F.posexplode("zip_files"))
        .selectExpr(
            "page_id",
            "col.url",
            "index_url",
            "col.filename",
            "pos + 1L AS position",
            "zip_count",
        )
    )


def page_anchor_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per link in ``pages``, with its source position, text, absolute target and file name."""
    return (
        with_anchors(Dataset(spark, folder).table("pages"))
        .select("page_id", F.posexplode_outer("anchors").alias("index", "anchor"))
        .where("index IS NOT NULL")
        .select(
            "page_id",
            F.expr("index + 1L AS position"),
            "anchor.href",
            trim("anchor.own_text").alias("anchor_text"),
            "anchor.target",
            urls.path_name("anchor.target").alias("path_name"),
            last_piece("anchor.target").alias("last_piece"),
        )
    )
