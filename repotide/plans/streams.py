"""Queries that replay the archived feeds through the streaming jobs and return their results.

Each feed is split into three batches, and the job is stopped and resumed between them. Jobs
that support out-of-order polls receive the middle batch last to simulate a slow poller.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from repotide import datasets, feeds
from repotide.feeds import POLL_KEY
from repotide.plans.workspace import open_saved_histories, create_working_histories
from repotide.runtime import new_scratch_path
from repotide.sources.landed import read_landed_lines
from repotide.sources.tables import read_table
from repotide.streaming.commits import DailyCommitsStream, RecentActivityStream
from repotide.streaming.issues import LabelCountsStream, PullTransitionsStream
from repotide.streaming.landed import LandedLinesStream
from repotide.streaming.refresh import RefreshStream
from repotide.streaming.replay import replay, split_archive
from repotide.streaming.summary import RepoSummaryStream
from repotide.streaming.traffic import (
    CloneReportStream,
    TopReferrersStream,
    TrafficHistoryStream,
    ViewHistoryStream,
)


def stream_upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all six histories as polls complete and return the per-repo inventory."""
    store = create_working_histories(spark, data_dir)
    job = RefreshStream(store, new_scratch_path(spark, "stream"), data_dir)
    return replay(job, _split_with_late_batch(read_table(spark, data_dir, feeds.REPOS)))


def stream_view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view history with the timestamp of the poll that wrote each row."""
    return _replay_traffic(spark, data_dir, ViewHistoryStream)


def stream_cumulative_clones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the cumulative clone report as polls correct earlier daily counts."""
    return _replay_traffic(spark, data_dir, CloneReportStream)


def stream_top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten referrers as polls overwrite earlier counts."""
    return _replay_traffic(spark, data_dir, TopReferrersStream)


def stream_daily_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per repo and day, deduplicated across polls."""
    job = DailyCommitsStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, split_archive(_read_commit_times(spark, data_dir)))


def stream_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per repo over a 14-day sliding window."""
    job = RecentActivityStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, split_archive(_read_commit_times(spark, data_dir)))


def stream_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues per repo and label, and how many are missing from the saved history."""
    saved_df = read_table(spark, data_dir, datasets.LABELS)
    job = LabelCountsStream(spark, new_scratch_path(spark, "stream"), saved_df)
    return replay(
        job, _split_with_late_batch(read_table(spark, data_dir, feeds.ISSUES))
    )


def stream_pull_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each observed pull request transition (closed or reopened)."""
    job = PullTransitionsStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, split_archive(read_table(spark, data_dir, feeds.PULLS)))


def stream_repo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repo's latest gauges. Its pulls and commits arrive before its catalog entry."""
    return replay(
        RepoSummaryStream(spark, new_scratch_path(spark, "stream")),
        split_archive(read_table(spark, data_dir, feeds.REPOS)),
        _split_with_late_batch(read_table(spark, data_dir, feeds.PULLS)),
        _split_with_late_batch(_read_commit_times(spark, data_dir)),
    )


def stream_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw API responses by entity, validation verdict and error status."""
    job = LandedLinesStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, split_archive(read_landed_lines(spark, data_dir), "line_id"))


def _replay_traffic(
    spark: SparkSession, data_dir: str, kind: type[TrafficHistoryStream]
) -> DataFrame:
    job = kind(
        spark,
        new_scratch_path(spark, "stream"),
        data_dir,
        open_saved_histories(spark, data_dir),
    )
    traffic_df = read_table(spark, data_dir, feeds.TRAFFIC).select(
        *POLL_KEY, job.dataset.name
    )
    return replay(job, _split_with_late_batch(traffic_df))


def _read_commit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the commit feed without messages, which no job uses and are expensive to rewrite."""
    commits_df = read_table(spark, data_dir, feeds.COMMITS)
    return commits_df.withColumn("commit", struct("commit.committer"))


def _split_with_late_batch(archive_df: DataFrame) -> list[DataFrame]:
    first, middle, last = split_archive(archive_df)
    return [first, last, middle]
