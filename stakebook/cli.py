"""Command-line interface. Uses the configured cluster under ``spark-submit``; otherwise runs Spark locally."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stakebook import plans, streaming
from stakebook.functions.archive_names import MemberFilter
from stakebook.plans.crawl.collecting import unpack_downloads
from stakebook.plans.crawl.discovery import join_latest_fetches
from stakebook.plans.crawl.downloads import crawl
from stakebook.plans.ingest.bookkeeping import list_imported
from stakebook.plans.ingest.comparing import compare_archives
from stakebook.plans.ingest.end_to_end import STAGES, IngestPipeline, StageFailed
from stakebook.plans.ingest.extraction import ExtractOptions
from stakebook.plans.ingest.staged_loading import (
    load_staged,
    list_staged_files,
    staged_files_from_manifest,
)
from stakebook.schemas import TABLE_NAMES, select_tables
from stakebook.session import build_session
from stakebook.sources.archives import list_archives
from stakebook.sources.dataset import Dataset
from stakebook.sources.http import HttpClient
from stakebook.sources.warehouse import Warehouse


def _requires_only_spark_and_folder(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "folder",
    ]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs and queries whose only required parameters are ``spark`` and ``folder``, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and _requires_only_spark_and_folder(func)
    }


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        discover_queries()[options.name](spark, options.folder), options.output
    )


def _crawl(spark: SparkSession, options: argparse.Namespace) -> None:
    client = HttpClient(requests_per_second=options.rate, user_agent=options.user_agent)
    report_df = crawl(spark, options.catalogue, options.folder, client)
    if options.unpack:
        report_df = unpack_downloads(report_df, f"{options.folder}/extracted")
    report_df.groupBy("status").count().show()


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    archives_df = list_archives(spark, options.download_folder)
    _write_or_show(
        compare_archives(
            Warehouse(spark, options.warehouse), archives_df, options.report
        ),
        options.output,
    )


def _changes(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse, (table,) = Warehouse(spark, options.warehouse), select_tables(
        options.table
    )
    current_versions = warehouse.state()
    _write_or_show(
        warehouse.changes_since(
            table, {table.name: options.since}, until=current_versions
        ),
        options.output,
    )
    print(f"{table.name} is at version {current_versions[table.name]}")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    dataset = Dataset(spark, options.folder)
    pages_df = dataset.table("index_pages")
    IngestPipeline(
        (
            join_latest_fetches(options.catalogue, pages_df)
            if options.catalogue
            else pages_df
        ),
        (
            list_archives(spark, options.download_folder)
            if options.download_folder
            else dataset.table("archives")
        ),
        options.output,
        ExtractOptions(
            MemberFilter(options.extensions, options.exclude),
            options.archive_filter,
            options.subfolders,
        ),
    ).run(options.stage or STAGES)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    staged_files = (
        staged_files_from_manifest(spark, options.manifest)
        if options.manifest
        else list_staged_files(spark, options.staging)
    )
    load_staged(
        Warehouse(spark, options.warehouse), staged_files, options.table, options.force
    ).show()


def _ledger(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    if options.clear:
        print(f"cleared {warehouse.ledger.clear()} marks")
    else:
        list_imported(warehouse).orderBy("position").show(
            options.newest, truncate=False
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stakebook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the queries and say what each does")

    run_parser = subparsers.add_parser("run", help="run one query")
    run_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    run_parser.add_argument(
        "folder",
        help="a folder of input tables or, for most holdings queries, a warehouse",
    )
    run_parser.set_defaults(job=_run)

    crawl_parser = subparsers.add_parser(
        "crawl", help="fetch a catalogue's pages and download their new files"
    )
    crawl_parser.add_argument("catalogue", help="a JSON file with a list of pages")
    crawl_parser.add_argument(
        "folder", help="gets the table index_pages and the folder downloads"
    )
    crawl_parser.add_argument(
        "--user-agent",
        required=True,
        help="who is asking; publishers expect a name and an address",
    )
    crawl_parser.add_argument(
        "--rate",
        type=float,
        default=HttpClient.requests_per_second,
        help="requests a second",
    )
    crawl_parser.add_argument(
        "--unpack",
        action="store_true",
        help="also unpack each archive to a folder in extracted/files",
    )
    crawl_parser.set_defaults(job=_crawl)

    ingest_parser = subparsers.add_parser(
        "ingest", help="go from index pages and archives to a warehouse"
    )
    ingest_parser.add_argument(
        "folder", help="holds the tables index_pages and archives"
    )
    ingest_parser.add_argument(
        "output", help="gets each stage's files and manifest, and the warehouse"
    )
    ingest_parser.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    ingest_parser.add_argument(
        "--catalogue", help="a JSON file that lists the pages to search"
    )
    ingest_parser.add_argument(
        "--download-folder",
        help="take the archives from these files instead of the table",
    )
    ingest_parser.add_argument(
        "--extensions",
        default=MemberFilter.extensions,
        help="endings to unpack, comma-separated",
    )
    ingest_parser.add_argument(
        "--exclude",
        default=MemberFilter.excluded,
        help="skip members that contain one of these",
    )
    ingest_parser.add_argument(
        "--archive-filter",
        default="",
        help="unpack only archives whose name contains this",
    )
    ingest_parser.add_argument(
        "--subfolders",
        action="store_true",
        help="unpack each archive to a folder of its own",
    )
    ingest_parser.set_defaults(job=_ingest)

    load_parser = subparsers.add_parser("load", help="bulk-load staged files")
    load_parser.add_argument("warehouse")
    source_group = load_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--staging", help="a folder of files named ZIP__TABLE_normalized.tsv"
    )
    source_group.add_argument("--manifest", help="a normalisation manifest")
    load_parser.add_argument("--table", help="load only this table")
    load_parser.add_argument(
        "--force", action="store_true", help="also load what the ledger has marked"
    )
    load_parser.set_defaults(job=_load)

    compare_parser = subparsers.add_parser(
        "compare",
        help="tell which filings of some archives are new, unchanged or changed",
    )
    compare_parser.add_argument("warehouse")
    compare_parser.add_argument("download_folder")
    compare_parser.add_argument("report", help="gets the list of unreadable archives")
    compare_parser.set_defaults(job=_compare)

    changes_parser = subparsers.add_parser(
        "changes", help="list the rows that a table gained and lost after a version"
    )
    changes_parser.add_argument("warehouse")
    changes_parser.add_argument("table", choices=TABLE_NAMES)
    changes_parser.add_argument(
        "--since", type=int, default=0, help="the version that an earlier call printed"
    )
    changes_parser.set_defaults(job=_changes)

    for subparser in (run_parser, compare_parser, changes_parser):
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )

    ledger_parser = subparsers.add_parser(
        "ledger", help="show or clear the import ledger"
    )
    ledger_parser.add_argument("warehouse")
    ledger_parser.add_argument(
        "--newest", type=int, default=50, help="how many archives to show"
    )
    ledger_parser.add_argument("--clear", action="store_true")
    ledger_parser.set_defaults(job=_ledger)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        options.job(SparkSession.getActiveSession() or build_session(), options)
    except StageFailed as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
