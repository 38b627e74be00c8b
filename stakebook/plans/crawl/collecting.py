"""End-to-end crawl job for any catalogued site: fetch, discover, download and extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import MemberFilter
from stakebook.operators.joins import skew_join
from stakebook.plans.crawl.discovery import read_catalogue
from stakebook.plans.crawl.downloads import crawl_entries
from stakebook.plans.ingest.extraction import ARCHIVE_REPORT, ExtractOptions, extract
from stakebook.session import new_scratch_path, default_task_count
from stakebook.sources.dataset import Dataset
from stakebook.sources.http import ReplayClient, Web

EXTRACT_ALL_OPTIONS = ExtractOptions(
    MemberFilter(extensions=(), excluded=()), folder_per_archive=True
)


def unpack_downloads(
    downloads: DataFrame, output: str, options: ExtractOptions = EXTRACT_ALL_OPTIONS
) -> DataFrame:
    """Run ``extract`` on the files in a download report and return a status for every file.

    Each archive member has ``status`` ``extracted``, or ``failed`` if it couldn't be written. A file with no members
    gets one row with an empty ``original_filename`` and the first status that applies: ``skipped`` or ``failed`` from
    the download, ``unsupported`` or ``corrupt`` from extraction, or ``empty``. Files downloaded by earlier runs are
    also extracted, so a job interrupted between the two stages can simply be rerun.
    """
    spark = downloads.sparkSession
    join_key = "archive_filename"
    stored_files = (
        downloads.select("filename", "path")
        .dropna()
        .repartition(default_task_count(spark), "path")
    )
    members = extract(stored_files, output, options)
    archive_statuses = ARCHIVE_REPORT.read(spark, f"{output}/archives").selectExpr(
        join_key, "nullif(status, 'ok') AS verdict"
    )

    archives = downloads.withColumnRenamed("filename", join_key)
    extracted = skew_join(
        members, archives.select(join_key, "url"), join_key
    ).selectExpr(
        join_key,
        "original_filename",
        "url",
        "if(error IS NULL, 'extracted', 'failed') AS status",
        "extracted_name",
        "size_bytes",
        "sha256",
    )
    reason = F.expr(
        "coalesce(nullif(status, 'downloaded'), verdict, 'empty') AS status"
    )
    unextracted = archives.join(
        members.select(join_key).distinct(), join_key, "left_anti"
    ).join(archive_statuses, join_key, "left")
    return extracted.unionByName(
        unextracted.select(
            join_key, F.lit("").alias("original_filename"), "url", reason
        ),
        True,
    )


def crawl_and_unpack(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    catalogue: str | None = None,
    client: Web | None = None,
) -> DataFrame:
    """Fetch a site's pages, download the linked files, and extract each archive into its own folder.

    Returns one row per archive member and one per file with no members; see ``unpack_downloads``. ``output`` receives
    the ``crawl_entries`` outputs, plus the members and their manifest under ``extracted``. Failures are isolated per
    page and file, and a rerun downloads only the missing files.

    Entries come from the ``catalogue`` JSON file if given, otherwise from the folder's ``index_pages``. Pass an
    ``HttpClient`` to make live requests; otherwise the folder's ``web_responses`` are replayed.
    """
    dataset = Dataset(spark, folder)
    output = output or new_scratch_path(spark, "site")
    entries = (
        read_catalogue(spark, catalogue) if catalogue else dataset.table("index_pages")
    )
    downloads = crawl_entries(
        entries, output, client or ReplayClient(dataset.table("web_responses"))
    )
    return unpack_downloads(downloads, f"{output}/extracted")
