"""Check each built-in query that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from repotide.plans import (
    estimates,
    estimates_sql,
    issues,
    issues_sql,
    landing,
    landing_sql,
    polls,
    polls_sql,
    refresh,
    refresh_sql,
    reports,
    reports_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    trends,
    trends_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    reports.fetch_and_report_all: reports_sql.REFRESHED_CHART_POINTS,
    reports.report_saved_histories: reports_sql.SAVED_CHART_POINTS,
    reports.commit_stack_report: reports_sql.COMMIT_STACK,
    reports.commit_share_report: reports_sql.COMMIT_SHARES,
    reports.views_report: reports_sql.VIEW_LINES,
    reports.cumulative_clones_report: reports_sql.CUMULATIVE_CLONES,
    reports.top_referrers_report: reports_sql.TOP_REFERRERS,
    reports.label_treemap_report: reports_sql.LABEL_TREEMAP,
    reports.commit_share_dense: reports_sql.DENSE_COMMIT_SHARES,
    reports.refreshed_commit_shares: reports_sql.REFRESHED_COMMIT_SHARES,
    reports.repo_series_export: reports_sql.REPO_SERIES,
    refresh.derive_poll_datasets: refresh_sql.POLL_FACTS,
    refresh.refresh_commit_history: refresh_sql.REFRESHED_COMMITS,
    refresh.refresh_view_history: refresh_sql.REFRESHED_VIEWS,
    refresh.refresh_clone_history: refresh_sql.REFRESHED_CLONES,
    refresh.refresh_referrer_history: refresh_sql.REFRESHED_REFERRERS,
    refresh.refresh_general_history: refresh_sql.REFRESHED_GAUGES,
    refresh.refresh_label_history: refresh_sql.REFRESHED_LABELS,
    refresh.refresh_chosen_histories: refresh_sql.INVENTORY_AFTER_CHOSEN_REFRESH,
    refresh.referrer_history_all_sites: refresh_sql.REFERRERS_WITH_ALL_SITES,
    refresh.commit_history_whole_days: refresh_sql.COMMITS_OVER_WHOLE_DAYS,
    refresh.sync_label_history: refresh_sql.LABEL_SYNC_ACTIONS,
    refresh.view_history_change_feed: refresh_sql.VIEW_CHANGES,
    landing.ingest_landed_payloads: landing_sql.LINE_VERDICTS,
    landing.refresh_from_landed_payloads: landing_sql.INVENTORY_AFTER_LANDED_REFRESH,
    landing.scan_landed_traffic: landing_sql.LANDED_TRAFFIC_ENTRIES,
    landing.scan_repos: landing_sql.LANDED_REPOS,
    landing.scan_issues: landing_sql.LANDED_ISSUES,
    landing.scan_commits: landing_sql.LANDED_COMMITS,
    landing.scan_pulls: landing_sql.LANDED_PULLS,
    storage.history_csv_round_trip: storage_sql.FREE_TEXT_HISTORIES,
    storage.ordered_history_export: storage_sql.HISTORY_POSITIONS,
    storage.upsert_added_column: storage_sql.CLONES_WITH_UNIQUES,
    storage.upsert_touched_dates: storage_sql.REWRITTEN_DATES,
    storage.purge_untracked_repos: storage_sql.PURGED_ROWS,
    storage.resume_stopped_refresh: storage_sql.BACKFILL_LOG,
    storage.retract_bad_runs: storage_sql.RETRACTED_ROWS,
    storage.compact_appended_table: storage_sql.COMMITS_PER_POLL,
    polls.repo_scope_decisions: polls_sql.SCOPE_DECISIONS,
    polls.repo_catalog_versions: polls_sql.CATALOG_VERSIONS,
    polls.compact_commit_log: polls_sql.COMMIT_LOG,
    polls.late_and_vanished_commits: polls_sql.UNSTABLE_COMMITS,
    polls.poll_completeness: polls_sql.FEED_COMPLETENESS,
    polls.poll_quality_checks: polls_sql.FEED_QUALITY,
    polls.lost_traffic_days: polls_sql.TRAFFIC_GAPS,
    polls.reconcile_recent_activity: polls_sql.RECONCILED_GAUGES,
    polls.repo_lineage_groups: polls_sql.LINEAGE_GROUPS,
    polls.resolve_repo_renames: polls_sql.RENAMES,
    polls.renamed_repo_clone_series: polls_sql.CLONES_ACROSS_RENAMES,
    issues.current_label_counts: issues_sql.CURRENT_LABEL_COUNTS,
    issues.current_label_treemap: issues_sql.CURRENT_LABEL_TREEMAP,
    issues.issue_label_spells: issues_sql.LABEL_SPELLS,
    issues.issue_backlog_flow: issues_sql.BACKLOG_FLOW,
    issues.issue_time_to_close: issues_sql.SURVIVAL_CURVES,
    issues.issue_pull_distribution: issues_sql.ISSUE_PULL_BREAKDOWN,
    issues.label_pairs: issues_sql.LABEL_PAIRS,
    trends.repo_daily_activity: trends_sql.DAILY_ACTIVITY,
    trends.owner_monthly_rollup: trends_sql.OWNER_ROLLUP,
    trends.star_growth: trends_sql.MONTHLY_STARS,
    trends.commit_view_correlation: trends_sql.VIEWS_AGAINST_COMMITS,
    trends.commit_streaks: trends_sql.COMMIT_STREAKS,
    trends.weekly_commit_leaders: trends_sql.WEEKLY_LEADERS,
    trends.rolling_traffic: trends_sql.TRAILING_TRAFFIC,
    trends.trending_repos: trends_sql.WEEKLY_RISERS,
    trends.view_spikes: trends_sql.VIEW_SPIKES,
    trends.referrer_monthly_ranks: trends_sql.MONTHLY_TOP_SITES,
    trends.top_referrers_latest_snapshot: trends_sql.CURRENT_TOP_SITES,
    streams.stream_upsert_history: streams_sql.REFRESHED_INVENTORY,
    streams.stream_view_history: streams_sql.STAMPED_VIEWS,
    streams.stream_cumulative_clones: streams_sql.REFRESHED_CUMULATIVE_CLONES,
    streams.stream_top_referrers: streams_sql.REFRESHED_TOP_REFERRERS,
    streams.stream_daily_commits: streams_sql.DISTINCT_DAILY_COMMITS,
    streams.stream_recent_activity: streams_sql.SLIDING_COMMIT_COUNTS,
    streams.stream_label_counts: streams_sql.LABEL_COUNTS_WITH_NEW,
    streams.stream_pull_transitions: streams_sql.PULL_TRANSITIONS,
    streams.stream_repo_summary: streams_sql.CURRENT_REPO_SUMMARIES,
    streams.stream_landed_payloads: streams_sql.VERDICT_COUNTS,
    estimates.approx_heavy_referrers: estimates_sql.HEAVY_REFERRERS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently as they are latency-bound."""

    def compare(query, data_dir):
        return assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for item in selected:
        query, tables = item.callspec.params["query"], item.callspec.params["tables"]
        futures[query, tables] = pool.submit(
            compare, query, request.getfixturevalue(tables)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, query, tables):
    n_rows = comparisons[query, tables].result()
    assert (n_rows == 0) == (tables == "empty_dir")
