"""Unpack archives into the extraction folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import (
    NAME_SEPARATOR,
    MemberFilter,
    extracted_name,
    table_type,
    zip_name_from_paths,
)
from stakebook.functions.text import contains_ignoring_case, last_piece
from stakebook.session import new_scratch_path
from stakebook.sources.archives import list_archives, unpack
from stakebook.sources.dataset import Dataset
from stakebook.sources.manifests import Manifest, read_totals
from stakebook.sources.text_files import (
    list_files,
    section_for_line,
    plan_write_partitioning,
    write_files,
)

ARCHIVE_REPORT = Manifest(
    "archives", "archive_filename string, status string, error string"
)
EXTRACTION_MANIFEST = Manifest(
    "extracted_files",
    "archive_filename string, original_filename string, extracted_name string, table_type string, size_bytes bigint,"
    " sha256 string, zip_name string, extracted_path string, error string",
)


@dataclass(frozen=True)
class ExtractOptions:
    """Archive and member filters, and the output layout (``ZIP/NAME`` if ``folder_per_archive``, else ``ZIP__NAME``)."""

    members: MemberFilter = MemberFilter()
    archive_filter: str = ""
    folder_per_archive: bool = False


def extract(
    archives: DataFrame, output: str, options: ExtractOptions = ExtractOptions()
) -> DataFrame:
    """Write the selected members unchanged to ``output/files``, and return the entries of ``output/manifest``.

    Each archive's status is reported in ``output/archives``. An unreadable archive produces no files and does not
    affect the other archives.
    """
    spark = archives.sparkSession
    selected_archives = archives.where(
        contains_ignoring_case("filename", F.lit(options.archive_filter))
    )
    unpacked = unpack(selected_archives, options.members.accepts)
    ARCHIVE_REPORT.write(
        unpacked.where("original_filename IS NULL"),
        f"{output}/archives",
        archives_processed=F.count_if(F.col("status") == "ok"),
        archives_unreadable=F.count_if(F.col("status") != "ok"),
    )
    archive_totals = read_totals(spark, f"{output}/archives")

    flat_name = extracted_name("zip_name", "original_filename")
    path_parts = (
        ["zip_name", last_piece("original_filename")]
        if options.folder_per_archive
        else [flat_name]
    )
    file_key = ["archive_filename", "original_filename", "zip_name"]
    blocks = unpacked.where("data IS NOT NULL")
    file_size = F.col("size_bytes")
    size_stats = (
        blocks.where("first_line = 1")
        .agg(F.zeroifnull(F.sum(file_size)), F.zeroifnull(F.max(file_size)))
        .first()
    )
    partitioning = plan_write_partitioning(*size_stats, section_for_line("first_line"))
    write_results = write_files(
        blocks, f"{output}/files", path_parts, file_key, ["first_line"], **partitioning
    )
    return EXTRACTION_MANIFEST.write(
        write_results.withColumns(
            {
                "extracted_name": F.concat_ws("/", *path_parts),
                "extracted_path": F.col("path"),
                "table_type": table_type("original_filename"),
            }
        ),
        f"{output}/manifest",
        **{
            metric: F.lit(archive_totals[metric])
            for metric in ("archives_processed", "archives_unreadable")
        },
        total_extracted_files=F.count("sha256"),
        files_failed=F.count("error"),
    )


def list_extracted_files(spark: SparkSession, extraction_folder: str) -> DataFrame:
    """Build manifest entries for externally extracted files, in either layout, so they can be normalized."""
    filename = last_piece("path")
    is_flat = filename.contains(NAME_SEPARATOR)
    member_name = F.when(is_flat, F.split(filename, NAME_SEPARATOR, 2)[1]).otherwise(
        filename
    )
    zip_name = F.when(is_flat, zip_name_from_paths("path")).otherwise(
        F.split_part("path", F.lit("/"), F.lit(-2))
    )
    return (
        list_files(spark, extraction_folder)
        .where(MemberFilter().keeps(member_name))
        .select(
            F.expr("string(NULL) AS archive_filename"),
            member_name.alias("original_filename"),
            zip_name.alias("zip_name"),
            F.col("path").alias("extracted_path"),
            table_type(member_name).alias("table_type"),
        )
    )


def extract_archives(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: ExtractOptions = ExtractOptions(),
    download_folder: str | None = None,
) -> DataFrame:
    """Extract the ``archives`` table, or the files in ``download_folder``, and return one row per selected member.

    A member that could not be written has a null size and digest, and its error is recorded in the manifest.
    """
    archives = (
        list_archives(spark, download_folder)
        if download_folder
        else Dataset(spark, folder).table("archives")
    )
    entries = extract(archives, output or new_scratch_path(spark, "extracted"), options)
    return entries.drop("zip_name", "extracted_path", "error")
