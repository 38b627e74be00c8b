"""Tests that each query expressible in SQL returns the same rows as its SQL equivalent."""

import pytest

from stakebook.plans.assistant import answers, requests
from stakebook.plans.crawl import monitoring
from stakebook.plans.holdings import (
    amendments,
    as_filed,
    changes,
    confidential,
    lookups,
    ownership,
    performance,
    positions,
    refresh,
)
from stakebook.plans.ingest import (
    bookkeeping,
    export,
    loading,
    maintenance,
    normalizing,
)
from stakebook.plans.managers import identity, networks, profiles
from stakebook.plans.mining import overlap
from stakebook.plans.quality import fields, keys, report
from stakebook.streaming import current_reports, daily_value, quality_counters
from tests.support.comparing import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    run_queries_concurrently,
    settings,
)

QUERIES = [
    as_filed.holdings_by_security,
    as_filed.security_total_value,
    as_filed.filings_with_cover,
    as_filed.holdings_wide_view,
    as_filed.portfolio_weights,
    as_filed.security_master,
    amendments.effective_filings,
    positions.effective_positions,
    changes.position_changes,
    changes.security_flows,
    changes.holding_spells,
    changes.restatement_differences,
    ownership.top_holders,
    ownership.manager_concentration,
    ownership.issuer_exposure,
    ownership.ownership_known_at_month_end,
    refresh.refresh_positions_incrementally,
    lookups.lookup_holdings,
    confidential.withheld_holdings,
    fields.column_null_profile,
    fields.unparseable_values,
    fields.constraint_violations,
    fields.enumeration_violations,
    keys.duplicate_keys,
    keys.orphan_rows,
    report.quality_report,
    profiles.managers_by_location,
    profiles.manager_history,
    profiles.filings_by_submitter,
    profiles.filing_timeliness,
    identity.resolve_other_managers,
    networks.manager_groups,
    networks.reporting_chains,
    overlap.co_held_securities,
    normalizing.normalize_coverpages,
    export.export_staged_holdings,
    loading.load_holdings,
    loading.backfill_unmarked_holdings,
    maintenance.upsert_corrected_holdings,
    maintenance.cascade_delete_filings,
    maintenance.holding_change_feed,
    bookkeeping.ledger_state,
    bookkeeping.ledger_audit,
    bookkeeping.archive_coverage,
    bookkeeping.delivery_inventory,
    monitoring.page_snapshots,
    requests.flatten_chats,
    answers.model_usage_rollup,
    current_reports.stream_current_reports,
    daily_value.stream_daily_filed_value,
    quality_counters.stream_quality_counters,
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def results(spark, request):
    folder = request.getfixturevalue(request.param)
    with settings(spark, CLUSTER_LIKE_CONF if request.param == "awkward" else {}):
        return folder, run_queries_concurrently(spark, QUERIES, folder)


def test_portfolio_performance_matches_sql(spark, sample, cluster_like):
    """Use only the sample dataset, as `awkward` has too few holders per security to derive any price."""
    assert_matches_sql(
        performance.portfolio_performance(spark, sample),
        sample,
        "portfolio_performance",
    )
