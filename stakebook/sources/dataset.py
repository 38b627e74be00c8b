"""Reader for a folder of input tables, each a Parquet file or folder named ``TABLE.parquet``."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import load_order
from stakebook.functions.values import (
    has_complete_key_sql,
    cast_with_unparsed,
    cast_raw_fields,
)
from stakebook.operators.dedupe import build_skew_predicate, first_per_key
from stakebook.operators.joins import semi_join, lookup_join, materialize_matching_keys
from stakebook.schemas import INFOTABLE, TABLES, Table
from stakebook.sources import files
from stakebook.sources.warehouse import FILENAME_COLUMNS, Warehouse

CLICK_STRATEGIES_SCHEMA = (
    "array<struct<type:string, value:string, description:string, click_all:boolean>>"
)

INPUT_SCHEMAS = {
    **{
        table.name: f"{table.raw_schema}, zip_name string, line_no bigint"
        for table in TABLES
    },
    "archives": "filename string, url string, downloaded_at timestamp, content binary",
    "import_marks": "zip_name string, imported_at timestamp",
    "index_pages": (
        f"page_id bigint, name string, url string, file_type string, click_strategies {CLICK_STRATEGIES_SCHEMA},"
        " save_path string, fetched_at timestamp, html string, fetch_error string"
    ),
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string",
    "model_calls": (
        "call_id bigint, created_at timestamp, analysis_type string, prompt_template string, output_format string,"
        " system_prompt string, input_text string, include_content boolean, content string, model string,"
        " provider string, prompt_tokens int, completion_tokens int, total_tokens int, processing_time double,"
        " metadata string"
    ),
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "state_codes": "code string, description string, kind string",
    "web_responses": "response_id bigint, url string, http_status int, content_type string, body binary, error string",
    "provider_responses": "call_id bigint, http_status int, body string, seconds double",
}


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables with their declared schemas. The filing tables hold raw lines, as delivered.

    Set ``by_filing`` for jobs that join most holdings columns: it saves a shuffle at the cost of a single-column scan.
    """

    spark: SparkSession
    folder: str
    within: DataFrame | None = None
    by_filing: bool = False

    def restricted_to(self, keys: DataFrame) -> Dataset:
        """Return a copy whose typed rows are semi-joined with ``keys`` (such as zip names) on that frame's columns."""
        return replace(self, within=keys)

    def marked_names(self, table: Table | None = None) -> DataFrame:
        """Return the distinct zip names marked as imported, limited to those with rows in ``table`` if given."""
        zip_names = self.table("import_marks").select("zip_name").distinct()
        return (
            zip_names
            if table is None
            else materialize_matching_keys(zip_names, self.table(table.name))
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, optional: bool = False) -> DataFrame:
        """Read an input table. A missing ``optional`` table is returned as an empty DataFrame."""
        is_missing = optional and not files.exists(
            files.qualify_path(self.spark, self.path(name))
        )
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            *([] if is_missing else [self.path(name)])
        )

    def typed(self, table: Table) -> DataFrame:
        """Return all rows cast to the table's schema, including duplicates and rows with null keys."""
        return semi_join(cast_raw_fields(self.table(table.name), table), self.within)

    def delivered(self, table: Table) -> DataFrame:
        """Return typed rows with their ``unparsed_*`` columns, as in a warehouse. File names and ``outcome`` are null."""
        raw = self.table(table.name).selectExpr(
            "*", *(f"string(NULL) AS {name}" for name in (*FILENAME_COLUMNS, "outcome"))
        )
        return semi_join(cast_with_unparsed(raw, table), self.within)

    def loaded(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Return the rows a load would store: typed, with a complete key, and deduplicated to the first in load order.

        If ``among`` is given, only rows with its accession numbers are returned.
        """
        # Sorting is faster with the numeric key first, because accession numbers share a common prefix.
        return first_per_key(
            semi_join(self.typed(table), among), table.key[::-1], load_order("line_no")
        )

    def holdings_with(self, filings: DataFrame) -> DataFrame:
        """Join the loaded holdings with ``filings`` on accession number."""
        holdings = self.loaded(INFOTABLE).select(INFOTABLE.columns)
        if not self.by_filing:
            return lookup_join(holdings, filings, "accession_number")
        typed_holdings = self.typed(INFOTABLE)
        row_counts = typed_holdings.groupBy("accession_number").count()
        is_skewed = build_skew_predicate(row_counts, ["accession_number"])
        is_skewed = F.lit(False) if is_skewed is None else is_skewed
        # Filings too large for one task are deduplicated and joined in two shuffles, each of which can split them up.
        skewed_holdings = lookup_join(
            holdings.where(is_skewed), filings.where(is_skewed), "accession_number"
        )
        return _deduplicate_and_join_filings(
            typed_holdings.where(~is_skewed), filings
        ).unionByName(skewed_holdings)

    def holdings_in(self, cusips: Collection[str]) -> DataFrame:
        """Return the loaded holdings for the given upper-case CUSIPs."""
        return self.loaded(INFOTABLE).where(F.upper("cusip").isin(list(cusips)))

    def filings_in(self, table: Table) -> DataFrame:
        """Return the distinct accession numbers of the loaded rows. Skips deduplication, which can't affect them."""
        return (
            self.typed(table)
            .where(has_complete_key_sql(table))
            .select("accession_number")
            .distinct()
        )


def _deduplicate_and_join_filings(holdings: DataFrame, filings: DataFrame) -> DataFrame:
    """Keep the first typed holding per key and join it with its filing, using one shuffle and sort for both steps."""
    # Sorting is faster with a hash first, because accession numbers share a common prefix.
    join_keys = ["_hash", "accession_number"]
    filing_hash = F.xxhash64("accession_number")
    partitioned = holdings.withColumn("_hash", filing_hash).repartition(*join_keys)
    deduplicated = first_per_key(
        partitioned, ["_hash", *INFOTABLE.key], load_order("line_no")
    ).select("_hash", *INFOTABLE.columns)
    return deduplicated.join(
        filings.withColumn("_hash", filing_hash).hint("merge"), join_keys
    ).drop("_hash")


type Filings = Dataset | Warehouse


def open_filings(spark: SparkSession, folder: str, by_filing: bool = False) -> Filings:
    """Open a folder's filing tables. A warehouse is already loaded; raw tables are cast and deduplicated on read."""
    return (
        Warehouse(spark, folder)
        if Warehouse.is_at(spark, folder)
        else Dataset(spark, folder, by_filing=by_filing)
    )
