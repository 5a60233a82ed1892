"""Approximate queries based on sketches and machine learning models."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from repotide import feeds
from repotide.analytics import estimates
from repotide.datasets import CLONES, COMMITS, LABELS, VIEWS
from repotide.models.dormancy import backtest_dormancy
from repotide.models.issue_kinds import predict_issue_kinds
from repotide.models.label_synonyms import group_label_synonyms
from repotide.models.profiles import cluster_repos_by_activity
from repotide.models.referrer_visits import estimate_daily_visits
from repotide.models.similar_repos import match_by_labels
from repotide.models.view_forecast import backtest_forecast
from repotide.runtime import new_scratch_path
from repotide.sources.tables import read_table, read_tables
from repotide.storage.tables import save_table

# Issues first seen at or after this timestamp form the test set for label suggestions.
TRAIN_CUTOFF = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)


def approx_distinct_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct commits and repos per day."""
    return estimates.estimate_daily_distinct_commits(
        read_table(spark, data_dir, feeds.COMMITS)
    )


def approx_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily sketches of active repos and estimate 14-day counts from the sketches alone."""
    sketches = estimates.build_active_repo_sketches(
        *read_tables(spark, data_dir, COMMITS, VIEWS, CLONES)
    )
    return estimates.estimate_active_repos(
        save_table(sketches, new_scratch_path(spark, "sketches"))
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily views across all repos, per month."""
    return estimates.estimate_view_quantiles(read_table(spark, data_dir, VIEWS))


def approx_heavy_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites that account for at least 1% of all referred views."""
    return estimates.find_heavy_hitter_referrers(
        read_table(spark, data_dir, feeds.TRAFFIC)
    )


def similar_repo_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each repo to another repo with a similar label set."""
    return match_by_labels(read_table(spark, data_dir, LABELS))


def suggest_issue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a basic label for each issue using a model trained on earlier issue titles."""
    return predict_issue_kinds(read_table(spark, data_dir, feeds.ISSUES), TRAIN_CUTOFF)


def forecast_repo_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of each repo's daily views on the last week of history."""
    return backtest_forecast(read_table(spark, data_dir, VIEWS))


def predict_repo_dormancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repo's risk of having no commits in the last four weeks of history."""
    return backtest_dormancy(read_table(spark, data_dir, COMMITS))


def cluster_repo_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repos into five activity profiles by commits, views and clones."""
    return cluster_repos_by_activity(
        *read_tables(spark, data_dir, COMMITS, VIEWS, CLONES)
    )


def label_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each label to its canonical name, the synonym used by the most repos."""
    return group_label_synonyms(read_table(spark, data_dir, feeds.ISSUES))


def daily_referrer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visits per site, repo and day without double counting."""
    return estimate_daily_visits(read_table(spark, data_dir, feeds.TRAFFIC))
