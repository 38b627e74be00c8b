"""Combined data-quality report, either for a whole data folder or per archive for a warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.functions.archive_names import load_order_key
from stakebook.functions.filings import coalesce_zero, total
from stakebook.functions.tables import union_tables, secondary_key_sql
from stakebook.functions.values import any_sql, unparsed_columns
from stakebook.operators.dedupe import INSERTED, build_skew_predicate
from stakebook.operators.joins import skew_join
from stakebook.plans.ingest.loading import load_archives
from stakebook.plans.quality.filings import (
    reconcile_other_managers,
    reconcile_summary_totals,
)
from stakebook.plans.quality.rules import (
    VOTING_APPLIES,
    VOTING_FAILS,
    missing_sql,
    off_list_sql,
    too_long_sql,
)
from stakebook.schemas import (
    DEPENDENT_TABLES,
    INFOTABLE,
    SUBMISSION,
    SUMMARYPAGE,
    TABLES,
    Table,
)
from stakebook.session import new_scratch_path, scale_shuffle_partitions
from stakebook.sources.dataset import Dataset, Filings, open_filings
from stakebook.sources.manifests import Manifest
from stakebook.sources.warehouse import PROVENANCE_COLUMNS, Warehouse

_RULE_RESULT_SCHEMA = (
    "table_name string, rule string, n_checked bigint, n_bad bigint, passed boolean"
)
QUALITY_REPORT = Manifest("rules", _RULE_RESULT_SCHEMA)
AUDIT_REPORT = Manifest(
    "rules",
    f"archive_filename string, {_RULE_RESULT_SCHEMA}, first_bad_file string, first_bad_line bigint",
)

_TABLES_WITH_ENUMS = [
    table for table in TABLES if any(field.allowed for field in table.fields)
]
_RULE_TABLES = {
    "unparseable": TABLES,
    "required": TABLES,
    "too_long": TABLES,
    "duplicate_key": TABLES,
    "orphan": DEPENDENT_TABLES,
    "enumeration": _TABLES_WITH_ENUMS,
    "summary_totals": [SUMMARYPAGE],
    "other_managers": [SUMMARYPAGE],
    "voting_authority": [INFOTABLE],
}

# Row-level rules. Pre-load rules apply to every delivered row, post-load rules only to loaded rows.
_PRE_LOAD_RULES = ["unparseable", "required", "too_long"]
_POST_LOAD_RULES = ["enumeration", "voting_authority"]

_ROW_KEY = ["second_key", "accession_number", "table_name"]
_HAS_KEY = "accession_number IS NOT NULL AND second_key IS NOT NULL"


def _evaluate_row_rules(filings: Filings, table: Table) -> DataFrame:
    """Project each row to its key, provenance and one failure flag per row-level rule (null if not applicable)."""
    delivered = filings.delivered(table)
    entries_sql, value_sql = {
        SUMMARYPAGE: ("table_entry_total", "table_value_total"),
        INFOTABLE: ("1", "value"),
    }.get(table, ("NULL", "NULL"))
    voting_fails_sql = (
        f"if({VOTING_APPLIES}, {VOTING_FAILS}, NULL)" if table is INFOTABLE else "NULL"
    )
    return delivered.selectExpr(
        "accession_number",
        secondary_key_sql(table),
        *PROVENANCE_COLUMNS,
        f"outcome <=> '{INSERTED}' AS is_stored",
        f"{any_sql(f'{column} IS NOT NULL' for column in unparsed_columns(table))} AS unparseable",
        f"{any_sql(map(missing_sql, table.fields))} AS required",
        f"{any_sql(map(too_long_sql, table.fields))} AS too_long",
        f"{any_sql(map(off_list_sql, table.fields))} AS enumeration",
        f"boolean({voting_fails_sql}) AS voting_authority",
        f"bigint({entries_sql}) AS entries",
        f"bigint({value_sql}) AS value",
    )


def _rule_applies() -> Column:
    table_rule_pairs = [
        f"{table.name}.{rule}"
        for rule, tables in _RULE_TABLES.items()
        for table in tables
    ]
    return F.concat_ws(".", "table_name", "rule").isin(table_rule_pairs)


def _count_per_key(row_flags: DataFrame) -> DataFrame:
    """Count rows and rule failures per key, counting exact duplicates of a line once.

    ``loaded`` holds the stored row, falling back to the first row in load order.
    """
    deduplicated = row_flags.groupBy(*row_flags.drop("is_stored").columns).agg(
        F.max("is_stored").alias("is_stored")
    )
    precedence = F.struct(~F.col("is_stored"), load_order_key(*PROVENANCE_COLUMNS[1:]))
    return deduplicated.groupBy(*_ROW_KEY).agg(
        F.count("*").alias("distinct_rows"),
        *(F.count_if(rule).alias(rule) for rule in _PRE_LOAD_RULES),
        F.when(
            F.expr(_HAS_KEY),
            F.min_by(F.struct(*_POST_LOAD_RULES, "entries", "value"), precedence),
        ).alias("loaded"),
    )


def _count_per_filing(row_flags: DataFrame) -> DataFrame:
    """Count the rows failing each rule per table and filing. Aggregating first caps each window at seven rows.

    Rows are shuffled once, by key. Only rows of skewed filings, which may have a hot key, are shuffled by line first.
    """
    is_skewed = build_skew_predicate(
        row_flags.select("accession_number", F.lit(1).alias("count")),
        ["accession_number"],
    )
    per_key = _count_per_key(
        (row_flags if is_skewed is None else row_flags.where(~is_skewed)).repartition(
            *_ROW_KEY
        )
    )
    if is_skewed is not None:
        per_key = per_key.union(_count_per_key(row_flags.where(is_skewed)))
    per_filing = per_key.groupBy("table_name", "accession_number").agg(
        *(
            F.sum(column).alias(column)
            for column in ["distinct_rows", *_PRE_LOAD_RULES]
        ),
        *(F.count_if(f"loaded.{rule}").alias(rule) for rule in _POST_LOAD_RULES),
        F.sum(F.when(F.expr(_HAS_KEY), F.col("distinct_rows") - 1)).alias(
            "duplicate_key"
        ),
        F.count("loaded").alias("loaded_rows"),
        F.count("loaded.voting_authority").alias("voting_rows"),
        F.sum("loaded.entries").alias("entries"),
        F.when(F.count("loaded.value") > 0, total("loaded.value")).alias("value"),
    )

    def get_metric(table: Table, column: str) -> Column:
        table_metric = F.when(F.col("table_name") == table.name, F.col(column))
        return coalesce_zero(
            F.max(table_metric).over(Window.partitionBy("accession_number"))
        )

    is_mismatch = (F.col("entries") != get_metric(INFOTABLE, "entries")) | (
        F.col("value") != get_metric(INFOTABLE, "value")
    )
    filing_rules = {
        "orphan": get_metric(SUBMISSION, "loaded_rows") == 0,
        "summary_totals": is_mismatch,
    }
    return per_filing.withColumns(
        {
            rule: F.when(failed, F.col("loaded_rows"))
            for rule, failed in filing_rules.items()
        }
    )


def quality_report(
    spark: SparkSession, folder: str, report: str | None = None
) -> DataFrame:
    """Count checked and failing rows per table and rule in raw tables or a warehouse, and write them to ``report``.

    Holdings are cast once for all rules, and only keys and flags are shuffled. No input value can make a rule raise an
    error, so violations of one rule never prevent another from running.
    """
    filings = open_filings(spark, folder)
    manager_mismatches = reconcile_other_managers(spark, folder).where(
        "status = 'mismatch'"
    )
    row_flags = union_tables(TABLES, lambda table: _evaluate_row_rules(filings, table))
    counts = _count_per_filing(row_flags).join(
        manager_mismatches.selectExpr("accession_number", "1L AS other_managers"),
        "accession_number",
        "left",
    )
    checked_columns = dict.fromkeys(
        [*_PRE_LOAD_RULES, "duplicate_key"], "distinct_rows"
    ) | {"voting_authority": "voting_rows"}
    stack_args = ", ".join(
        f"'{rule}', sum({checked_columns.get(rule, 'loaded_rows')}), sum({rule})"
        for rule in _RULE_TABLES
    )
    all_tables = spark.range(1).select(
        F.explode(F.lit([table.name for table in TABLES])).alias("table_name")
    )
    results = (
        counts.unionByName(all_tables, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.expr(
                f"stack({len(_RULE_TABLES)}, {stack_args}) AS (rule, n_checked, n_bad)"
            )
        )
    )
    with scale_shuffle_partitions(spark, row_flags.count()):
        return _publish_report(
            QUALITY_REPORT, results, report or new_scratch_path(spark, "quality")
        )


def _publish_report(manifest: Manifest, results: DataFrame, path: str) -> DataFrame:
    report_rows = (
        results.where(_rule_applies())
        .fillna(0, ["n_checked", "n_bad"])
        .withColumn("passed", F.col("n_bad") == 0)
    )
    return manifest.write(
        report_rows,
        path,
        total_rules=F.count("*"),
        failed_rules=F.count_if(~F.col("passed")),
    )


def _evaluate_filing_rules(warehouse: Warehouse) -> DataFrame:
    """Flag whether each filing is ``submitted`` and whether its summary page fails each of the two reconciliations."""
    findings = warehouse.filings_in(SUBMISSION).withColumn(
        "finding", F.lit("submitted")
    )
    checks = {
        "summary_totals": reconcile_summary_totals,
        "other_managers": reconcile_other_managers,
    }
    for rule, check in checks.items():
        mismatches = check(warehouse.spark, warehouse.path).where("status = 'mismatch'")
        findings = findings.union(mismatches.select("accession_number", F.lit(rule)))
    return findings.groupBy("accession_number").agg(
        *(
            F.max(F.col("finding") == finding).alias(finding)
            for finding in ["submitted", *checks]
        )
    )


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Report rule violations per source archive using only warehouse data, and publish them to ``reports/audit``.

    Returns one row per archive, table it had a file for, and rule, with the location of the first failing row. Rules
    are evaluated across all archives. For rows loaded from a staged file, the line number refers to the staged file.
    """
    file_key = ["archive_filename", "table_name"]
    location = F.struct("original_filename", "line_no")
    row_flags = union_tables(
        TABLES, lambda table: _evaluate_row_rules(warehouse, table)
    )
    is_stored = F.col("is_stored")
    failure_conditions = {
        **{rule: F.col(rule) for rule in _PRE_LOAD_RULES},
        **{rule: F.when(is_stored, F.col(rule)) for rule in _POST_LOAD_RULES},
        "duplicate_key": F.expr(_HAS_KEY) & ~is_stored,
        "if_filing_fails": F.when(is_stored, True),
    }

    def aggregate_failures(condition: Column) -> Column:
        first_failure = F.min(F.when(condition, location)).alias("first")
        return F.struct(
            F.count(condition).alias("n_checked"),
            F.count_if(condition).alias("n_bad"),
            first_failure,
        )

    def apply_filing_rule(condition: str) -> Column:
        failed = F.col("if_filing_fails")
        passed = failed.withField("n_bad", F.lit(0)).withField("first", F.lit(None))
        return F.when(F.expr(condition), failed).otherwise(passed)

    filing_rules = {
        "orphan": "submitted IS NOT TRUE",
        "summary_totals": "summary_totals",
        "other_managers": "other_managers",
    }
    first_failure = F.min("tally.first")
    results = (
        row_flags.groupBy(*file_key, "accession_number")
        .agg(
            *(
                aggregate_failures(condition).alias(rule)
                for rule, condition in failure_conditions.items()
            )
        )
        .transform(
            skew_join, _evaluate_filing_rules(warehouse), "accession_number", "left"
        )
        .withColumns(
            {
                rule: apply_filing_rule(condition)
                for rule, condition in filing_rules.items()
            }
        )
        .unionByName(
            warehouse.data_files.read().select(file_key), allowMissingColumns=True
        )
        .unpivot(file_key, list(_RULE_TABLES), "rule", "tally")
        .groupBy(*file_key, "rule")
        .agg(
            *(
                F.sum(f"tally.{column}").alias(column)
                for column in ("n_checked", "n_bad")
            ),
            first_failure["original_filename"].alias("first_bad_file"),
            first_failure["line_no"].alias("first_bad_line"),
        )
    )
    return _publish_report(AUDIT_REPORT, results, f"{warehouse.path}/reports/audit")


def audit_ingested_archives(
    spark: SparkSession, folder: str, warehouse_path: str | None = None
) -> DataFrame:
    """Load the folder's new archives and audit the warehouse. If ``folder`` is itself a warehouse, only audit it."""
    if Warehouse.is_at(spark, folder):
        return audit_warehouse(Warehouse(spark, folder))
    warehouse = Warehouse(spark, warehouse_path)
    load_archives(warehouse, Dataset(spark, folder).table("archives"))
    return audit_warehouse(warehouse)
