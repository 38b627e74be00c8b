"""Fetch pages and incrementally download the files they link to."""

from __future__ import annotations

import shutil
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from email.message import Message
from functools import reduce
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import UNKNOWN
from stakebook.functions.text import contains_ignoring_case, last_piece
from stakebook.operators.flat_map import flat_map
from stakebook.operators.joins import skew_join
from stakebook.plans.crawl.discovery import (
    FLAT_MANIFEST_SCHEMA,
    LINK_MANIFEST,
    discover_file_links,
    discover_zip_links,
    publish_file_links,
    read_catalogue,
)
from stakebook.session import run_in_parallel, new_scratch_path, scratch_table
from stakebook.sources import files
from stakebook.sources.dataset import Dataset
from stakebook.sources.http import HttpClient, ReplayClient, Web
from stakebook.sources.manifests import Manifest, read_documents

FAILED_PAGES_REPORT = Manifest("failed_pages", "name string, url string, error string")
DOWNLOAD_REPORT = Manifest(
    "downloads",
    "filename string, url string, status string, tries int, size_bytes bigint, error string, path string",
)


def explode_listings(link_manifest: DataFrame) -> DataFrame:
    """Explode the manifest's successful pages into one ``url``, ``filename`` and ``source_page`` row per link."""
    links = link_manifest.where("status = 'success'").select(
        F.explode("file_urls").alias("url"), "name"
    )
    return links.select(
        "url",
        last_piece("url").alias("filename"),
        F.coalesce("name", F.lit(UNKNOWN)).alias("source_page"),
    )


def read_listings(spark: SparkSession, manifest_paths: Sequence[str]) -> DataFrame:
    """Read and union the listings from manifests in either format: per-page ``results`` or flat ``zip_files``."""

    def read_manifest(path: str) -> DataFrame:
        flat_listings = read_documents(spark, path, FLAT_MANIFEST_SCHEMA).select(
            F.inline("zip_files"), F.lit(UNKNOWN)
        )
        return explode_listings(LINK_MANIFEST.read(spark, path)).union(flat_listings)

    return reduce(DataFrame.union, map(read_manifest, manifest_paths))


def build_download_plan(
    listings: DataFrame, downloaded: DataFrame | None = None, archive_filter: str = ""
) -> DataFrame:
    """Return one row per filename containing ``archive_filter``, marked ``skip`` if downloaded, else ``fetch``."""
    min_listing = F.min(F.struct("url", "source_page"))
    deduplicated = (
        listings.where(contains_ignoring_case("filename", F.lit(archive_filter)))
        .groupBy("filename")
        .agg(
            min_listing["url"].alias("url"),
            min_listing["source_page"].alias("source_page"),
            F.count("*").alias("listings"),
        )
    )
    if downloaded is None:
        return deduplicated.withColumn("action", F.lit("fetch"))
    skipped = downloaded.select("filename", F.lit("skip").alias("action"))
    return deduplicated.join(skipped, "filename", "left").fillna({"action": "fetch"})


def report_failed_pages(links: DataFrame, path: str) -> None:
    """Write a report of the pages in a link manifest that failed to fetch."""
    FAILED_PAGES_REPORT.write(
        links.where("status != 'success'"), path, total_pages=F.count("*")
    )


def plan_downloads(
    spark: SparkSession,
    folder: str,
    archive_filter: str = "FORM13F",
    output: str | None = None,
) -> DataFrame:
    """Write both link manifests to ``output`` and plan downloads for the files missing from the ``archives`` table.

    Pages whose fetch failed are skipped and listed in ``output/failed_pages``.
    """
    output = output or new_scratch_path(spark, "download-plan")
    jobs = {
        f"{output}/links": discover_file_links,
        f"{output}/zip_links": discover_zip_links,
    }
    run_in_parallel(spark, lambda path: jobs[path](spark, folder, path), list(jobs))
    report_failed_pages(
        LINK_MANIFEST.read(spark, f"{output}/links"), f"{output}/failed_pages"
    )
    return build_download_plan(
        read_listings(spark, list(jobs)),
        Dataset(spark, folder).table("archives"),
        archive_filter,
    )


def _decode_page(response: BinaryIO) -> str:
    """Decode the body using the Content-Type charset, falling back to UTF-8 if it is missing or unknown."""
    header = Message()
    header["Content-Type"] = getattr(response, "headers", {}).get("Content-Type") or ""
    body = response.read()
    try:
        return (
            body.decode(header.get_content_charset("utf-8").strip("'"), "replace")
            .encode(errors="replace")
            .decode()
        )
    except (LookupError, ValueError):
        return body.decode(errors="replace")


def fetch_entries(entries: DataFrame, client: Web) -> DataFrame:
    """Fetch catalogue entries and return ``index_pages`` rows, including ``attempts`` and the last ``http_status``.

    URLs are deduplicated, so each is fetched once. Failures are recorded per page and don't affect other pages.
    JavaScript is not executed.
    """
    entries = entries.drop("fetched_at", "html", "fetch_error").withColumn(
        "address", F.coalesce("url", F.lit(""))
    )
    routed, request = client.route(entries.selectExpr("address AS url").distinct())

    def fetch(url: str, route: object) -> Iterator[tuple]:
        reply = request(route, url, _decode_page)
        yield url, datetime.now(
            UTC
        ), reply.result, reply.error, reply.tries, reply.http_status

    result_schema = "address string, fetched_at timestamp, html string, fetch_error string, attempts bigint, http_status int"
    fetched = scratch_table(
        flat_map(routed, fetch, ["url", "route"], result_schema, drop=["url", "route"])
    )
    return skew_join(entries, fetched, "address").drop("address")


def fetch_pages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    catalogue: str | None = None,
    client: Web | None = None,
) -> DataFrame:
    """Fetch every catalogued page, write the ``index_pages`` table in the new data folder ``output``, and return it.

    Entries come from the ``catalogue`` JSON file if given, otherwise from the input folder's ``index_pages``. Pass an
    ``HttpClient`` to make live requests; otherwise the folder's ``web_responses`` are replayed.
    """
    dataset = Dataset(spark, folder)
    entries = (
        read_catalogue(spark, catalogue) if catalogue else dataset.table("index_pages")
    )
    pages = fetch_entries(
        entries, client or ReplayClient(dataset.table("web_responses"))
    )
    path = Dataset(spark, output or new_scratch_path(spark, "fetched")).path(
        "index_pages"
    )
    pages.write.parquet(path)
    return spark.read.schema(pages.schema).parquet(path)


def fetch_files(
    plan: DataFrame, download_folder: str, report_path: str, client: Web
) -> DataFrame:
    """Execute a download plan and report each file as ``downloaded``, ``skipped`` or ``failed``.

    Files are written atomically and existing files are skipped, so a task retry or rerun fetches only the missing
    ones. ``path`` is null for files that are not in the download folder.
    """
    download_folder = files.qualify_path(plan.sparkSession, download_folder)
    routed, request = client.route(plan)

    def download(
        action: str, filename: str, url: str, route: object
    ) -> Iterator[tuple]:
        path = f"{download_folder}/{files.safe_name(filename)}"

        def save(response: BinaryIO) -> int:
            with files.create_file(path) as stream:
                shutil.copyfileobj(response, stream)
                if getattr(response, "length", None):
                    raise ConnectionError(
                        f"the response ended {response.length} bytes early"
                    )
                return stream.tell()

        if files.exists(path):
            yield "skipped", 0, None, None, path
        elif action == "skip":
            yield "skipped", 0, None, None, None
        elif (reply := request(route, url, save)).error:
            yield "failed", reply.tries, None, reply.error, None
        else:
            yield "downloaded", reply.tries, reply.result, None, path

    result_schema = (
        "status string, tries int, size_bytes bigint, error string, path string"
    )
    results = flat_map(
        routed,
        download,
        ["action", "filename", "url", "route"],
        result_schema,
        drop=["route"],
    )
    totals = {
        f"files_{status}": F.count_if(F.col("status") == status)
        for status in ("downloaded", "skipped", "failed")
    }
    return DOWNLOAD_REPORT.write(results, report_path, **totals)


def download_archives(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    client: Web | None = None,
) -> DataFrame:
    """Download every discovered file missing from the ``archives`` table to ``output/files``.

    Pass an ``HttpClient`` to make live requests; otherwise the folder's ``web_responses`` are replayed.
    """
    dataset = Dataset(spark, folder)
    output = output or new_scratch_path(spark, "downloads")
    listings = explode_listings(discover_file_links(spark, folder, f"{output}/links"))
    plan = build_download_plan(listings, dataset.table("archives"))
    client = client or ReplayClient(dataset.table("web_responses"))
    return fetch_files(plan, f"{output}/files", f"{output}/report", client).drop("path")


def crawl_entries(entries: DataFrame, folder: str, client: Web) -> DataFrame:
    """Fetch catalogue entries, append them to the folder's ``index_pages``, and download new files to ``downloads``.

    New page IDs are offset by the table's maximum ``page_id``. Also writes the ``links`` manifest and the
    ``failed_pages`` and ``download_report`` reports to the folder, and returns the download report.
    """
    dataset = Dataset(entries.sparkSession, folder)
    pages = fetch_entries(entries, client)
    if files.exists(files.qualify_path(dataset.spark, dataset.path("index_pages"))):
        (max_page_id,) = (
            dataset.table("index_pages").select(F.zeroifnull(F.max("page_id"))).first()
        )
        pages = pages.withColumn("page_id", F.col("page_id") + max_page_id)
    pages.write.mode("append").parquet(dataset.path("index_pages"))
    links = publish_file_links(pages, f"{folder}/links")
    report_failed_pages(links, f"{folder}/failed_pages")
    return fetch_files(
        build_download_plan(explode_listings(links)),
        f"{folder}/downloads",
        f"{folder}/download_report",
        client,
    )


def crawl(
    spark: SparkSession, catalogue: str, folder: str, client: HttpClient | None = None
) -> DataFrame:
    """Run ``crawl_entries`` with live HTTP requests for the pages in a JSON catalogue."""
    return crawl_entries(
        read_catalogue(spark, catalogue), folder, client or HttpClient()
    )
