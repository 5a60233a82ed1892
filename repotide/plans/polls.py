"""Queries on poll scope, data quality and changes between polls."""

from pyspark.sql import DataFrame, SparkSession

from repotide import datasets, feeds
from repotide.analytics import audits, commits, lineage, repos
from repotide.operators.scope import classify_repo_scope
from repotide.plans.workspace import EXCLUDED_REPOS, build_merged_history
from repotide.runtime import new_scratch_path
from repotide.sources.tables import read_table, read_tables
from repotide.storage.tables import save_table


def repo_scope_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each repo is tracked and, if not, why."""
    return classify_repo_scope(read_table(spark, data_dir, feeds.REPOS), EXCLUDED_REPOS)


def repo_catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of each repo's catalog entry with validity intervals (SCD Type 2)."""
    return repos.build_catalog_versions(read_table(spark, data_dir, feeds.REPOS))


def compact_commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate commits across overlapping polls and save one record per commit."""
    commit_log = commits.deduplicate_commits(read_table(spark, data_dir, feeds.COMMITS))
    return save_table(commit_log, new_scratch_path(spark, "commit-log"))


def late_and_vanished_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits pushed late or removed by a history rewrite, which change daily counts."""
    return commits.find_unstable_commits(read_table(spark, data_dir, feeds.COMMITS))


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repos with data for each feed and run."""
    return audits.feed_completeness(*read_tables(spark, data_dir, *feeds.ALL))


def poll_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, conflicting and invalid rows per feed and run."""
    feed_dfs = read_tables(spark, data_dir, feeds.COMMITS, feeds.ISSUES, feeds.PULLS)
    return audits.feed_quality(*feed_dfs)


def lost_traffic_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose traffic data was lost to a long gap between a repo's polls."""
    return audits.find_traffic_gaps(read_table(spark, data_dir, feeds.TRAFFIC))


def reconcile_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored 14-day commit gauge against the daily commit history."""
    histories = read_tables(spark, data_dir, datasets.GENERAL, datasets.COMMITS)
    return audits.reconcile_gauges(*histories)


def repo_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repos that share commits: the forks, mirrors and renames of one codebase."""
    return lineage.group_repos_by_lineage(read_table(spark, data_dir, feeds.COMMITS))


def resolve_repo_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renames to each repo's next name and current name."""
    return lineage.detect_renames(
        *read_tables(spark, data_dir, feeds.REPOS, feeds.COMMITS)
    )


def renamed_repo_clone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all polls into the clone history and compute cumulative clones across renames."""
    history = build_merged_history(spark, data_dir, datasets.CLONES)
    return lineage.clones_across_renames(history, resolve_repo_renames(spark, data_dir))
