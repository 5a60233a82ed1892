"""Time-series queries over commits, traffic and stars."""

from pyspark.sql import DataFrame, SparkSession

from repotide import feeds
from repotide.analytics import commits, repos, traffic
from repotide.datasets import CLONES, COMMITS, GENERAL, REFERRERS, VIEWS
from repotide.runtime import new_scratch_path
from repotide.sources.tables import read_table, read_tables
from repotide.storage.tables import save_table


def repo_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a wide table of commits, views, clones and stars per repo and day."""
    activity_df = repos.daily_activity(
        *read_tables(spark, data_dir, COMMITS, VIEWS, CLONES, GENERAL)
    )
    return save_table(activity_df, new_scratch_path(spark, "daily-activity"))


def owner_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by owner and month, including all subtotals."""
    return repos.owner_rollup(*read_tables(spark, data_dir, COMMITS, VIEWS, CLONES))


def star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repo's monthly star count and growth."""
    return repos.monthly_stars(read_table(spark, data_dir, GENERAL))


def commit_view_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily views and daily commits for each repo."""
    return repos.correlate_views_with_commits(
        *read_tables(spark, data_dir, COMMITS, VIEWS)
    )


def commit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repo's longest daily commit streak, longest gap and idle time."""
    return commits.compute_commit_streaks(read_table(spark, data_dir, COMMITS))


def weekly_commit_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repos by commits per week, plus one row aggregating the rest."""
    return commits.weekly_top_repos(read_table(spark, data_dir, COMMITS))


def rolling_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the API's rolling 14-day view and clone totals for every stored day."""
    return traffic.compute_rolling_totals(*read_tables(spark, data_dir, VIEWS, CLONES))


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repos per week by week-over-week increase in views."""
    return traffic.weekly_top_gainers(read_table(spark, data_dir, VIEWS))


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a repo's views spiked, with the next recorded referrer."""
    return traffic.detect_view_spikes(*read_tables(spark, data_dir, VIEWS, REFERRERS))


def referrer_monthly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten referring sites per month, with their rank in the previous month."""
    return traffic.monthly_top_sites(read_table(spark, data_dir, REFERRERS))


def top_referrers_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten referring sites, using only each repo's latest referrer snapshot."""
    return traffic.current_top_sites(read_table(spark, data_dir, feeds.TRAFFIC))
