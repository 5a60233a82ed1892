"""Streaming commit counts for polls that arrive in chronological order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, date_sub, window

from repotide import datasets
from repotide.datasets import Dataset
from repotide.feeds import LOOKBACK_DAYS
from repotide.functions.dates import utc_day, utc_midnight
from repotide.operators.derive import filter_to_lookback
from repotide.schemas import DATE, LONG, STRING, make_schema
from repotide.storage.histories import ParquetHistories
from repotide.streaming.job import StreamJob


class _CommitCountStream(StreamJob):
    """Deduplicates commits across polls, counts them and upserts the changed counts.

    Commits outside their poll's lookback window are filtered out before the watermark is applied,
    so a future-dated commit cannot advance it and cause others to be dropped as late data. State
    is evicted once a commit is too old to appear in any later poll.
    """

    output_mode = "update"
    dataset: Dataset

    def __init__(self, spark: SparkSession, folder: str, days: int = LOOKBACK_DAYS):
        super().__init__(spark, folder)
        self.days = days
        self.lateness = f"{days + 1} days"
        self.store = ParquetHistories(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.upsert(self.dataset, batch_df)

    def result(self) -> DataFrame:
        return self.store.read(self.dataset)


class DailyCommitsStream(_CommitCountStream):
    """Counts distinct commits per repo and day."""

    dataset = datasets.COMMITS

    def transform(self, commits_df: DataFrame) -> DataFrame:
        return (
            filter_to_lookback(commits_df, self.days)
            .select("repo", "sha", utc_midnight("committed_at").alias("midnight"))
            .withWatermark("midnight", self.lateness)
            .dropDuplicates()
            .groupBy("midnight", "repo")
            .agg(count("*").alias("commits"))
            .select(utc_day("midnight").alias("date"), "repo", "commits")
        )


class RecentActivityStream(_CommitCountStream):
    """Counts distinct commits per repo in sliding windows of ``days`` full days ending on ``last_day``."""

    dataset = Dataset(
        name="recent_activity",
        table="recent_activity",
        schema=make_schema(repo=STRING, last_day=DATE, commits=LONG),
        key=("last_day", "repo"),
    )

    def transform(self, commits_df: DataFrame) -> DataFrame:
        return (
            filter_to_lookback(commits_df, self.days)
            .drop("fetched_at")
            .withWatermark("committed_at", self.lateness)
            .dropDuplicates()
            .groupBy(window("committed_at", f"{self.days} days", "1 day"), "repo")
            .agg(count("*").alias("commits"))
            .select(
                "repo", date_sub(utc_day("window.end"), 1).alias("last_day"), "commits"
            )
        )
