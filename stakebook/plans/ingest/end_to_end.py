"""End-to-end ingest pipeline: discover, extract, normalize, load."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.operators.dedupe import INSERTED
from stakebook.operators.joins import skew_join
from stakebook.plans.crawl.discovery import LINK_MANIFEST, publish_file_links
from stakebook.plans.crawl.downloads import explode_listings
from stakebook.plans.ingest.extraction import (
    EXTRACTION_MANIFEST,
    ExtractOptions,
    extract,
)
from stakebook.plans.ingest.normalizing import NORMALIZATION_MANIFEST, normalize
from stakebook.plans.ingest.staged_loading import (
    load_staged,
    staged_files_from_manifest,
)
from stakebook.session import new_scratch_path, scratch_table
from stakebook.sources.dataset import Dataset
from stakebook.sources.manifests import Manifest
from stakebook.sources.warehouse import Warehouse

STAGES = ("discover", "extract", "normalize", "load")
MISSING_ARCHIVES_REPORT = Manifest("missing_archives", "url string, filename string")


class StageFailed(RuntimeError):
    """Raised when an ingest stage fails. Later stages are not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"the {stage} stage failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class IngestPipeline:
    """Runs the ingest stages, writing to ``links``, ``extracted``, ``staged`` and ``warehouse`` under ``output``.

    Each stage depends only on the previous stage's manifest in ``output``, so stages can be run independently.
    """

    pages: DataFrame
    archives: DataFrame
    output: str
    options: ExtractOptions = ExtractOptions()

    @property
    def spark(self) -> SparkSession:
        return self.pages.sparkSession

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.output}/warehouse")

    def run(self, stages: Collection[str] = STAGES) -> None:
        """Run the given stages in pipeline order, stopping at the first failure."""
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(
                f"unknown stages {sorted(unknown_stages)}; choose from {', '.join(STAGES)}"
            )
        for stage in (stage for stage in STAGES if stage in stages):
            try:
                getattr(self, stage)()
            except Exception as error:
                raise StageFailed(stage, error) from error

    def discover(self) -> None:
        publish_file_links(self.pages, f"{self.output}/links")

    def extract(self) -> None:
        """Extract the archives linked from the index pages, and report links with no matching archive."""
        listings = explode_listings(
            LINK_MANIFEST.read(self.spark, f"{self.output}/links")
        )
        links = scratch_table(listings.select("url", "filename").distinct())
        missing_archives = skew_join(
            links, self.archives.select("filename"), "filename", "left_anti"
        )
        MISSING_ARCHIVES_REPORT.write(
            missing_archives,
            f"{self.output}/extracted/missing",
            total_urls=F.count("*"),
        )
        extract(
            self.archives.join(links, "filename", "left_semi"),
            f"{self.output}/extracted",
            self.options,
        )

    def normalize(self) -> None:
        normalize(
            EXTRACTION_MANIFEST.read(self.spark, f"{self.output}/extracted/manifest"),
            f"{self.output}/staged",
        )

    def load(self) -> None:
        load_staged(
            self.warehouse,
            staged_files_from_manifest(self.spark, f"{self.output}/staged/manifest"),
        )

    def summary(self) -> DataFrame:
        """Return the number of data files, rows read and rows stored for each archive and table."""
        join_key = ["archive_filename", "table_name"]
        inserted_groups = (
            self.warehouse.outcomes()
            .where(F.col("outcome") == INSERTED)
            .groupBy(*join_key)
        )
        return (
            NORMALIZATION_MANIFEST.read(self.spark, f"{self.output}/staged/manifest")
            .where("status != 'unknown_table'")
            .groupBy("archive_filename", F.col("table_type").alias("table_name"))
            .agg(F.count("*").alias("files"), F.sum("rows_written").alias("rows_read"))
            .join(
                inserted_groups.agg(F.count("*").alias("rows_stored")), join_key, "left"
            )
            .fillna({"rows_stored": 0})
        )


def ingest_end_to_end(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the archives linked from the index pages into the seven warehouse tables, and return a summary."""
    dataset = Dataset(spark, folder)
    pipeline = IngestPipeline(
        dataset.table("index_pages"),
        dataset.table("archives"),
        output or new_scratch_path(spark, "ingest"),
    )
    pipeline.run()
    return pipeline.summary()
