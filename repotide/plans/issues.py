"""Queries on issues, pull requests and labels."""

from pyspark.sql import DataFrame, SparkSession

from repotide import datasets, feeds
from repotide.analytics import issues
from repotide.operators.reports import label_treemap
from repotide.sources.tables import read_table, read_tables


def current_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count currently open issues per repo and label."""
    return issues.compute_label_shares(
        issues.get_current_labels(read_table(spark, data_dir, feeds.ISSUES))
    )


def current_label_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label treemap from currently open issues rather than the full history."""
    return label_treemap(
        issues.get_current_labels(read_table(spark, data_dir, feeds.ISSUES))
    )


def issue_label_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals during which each label was applied to an open issue."""
    return issues.compute_label_intervals(read_table(spark, data_dir, feeds.ISSUES))


def issue_backlog_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repo's issue backlog size, inflow and outflow per poll."""
    return issues.compute_backlog_flow(
        *read_tables(spark, data_dir, feeds.ISSUES, feeds.PULLS)
    )


def issue_time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to close for each repo's issues and PRs, treating open ones as censored."""
    return issues.estimate_time_to_close(
        *read_tables(spark, data_dir, feeds.ISSUES, feeds.PULLS)
    )


def issue_pull_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repo's non-PR issue, open PR and closed PR counts from its latest gauges."""
    return issues.issue_pull_breakdown(read_table(spark, data_dir, datasets.GENERAL))


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of labels that co-occur on issues."""
    return issues.compute_label_cooccurrence(
        read_table(spark, data_dir, datasets.LABELS)
    )
