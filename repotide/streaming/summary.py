"""Streaming per-repo summary built from three feeds that arrive independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from repotide import feeds
from repotide.datasets import GENERAL
from repotide.feeds import LOOKBACK_DAYS, POLL_KEY
from repotide.operators.derive import build_repo_summary
from repotide.operators.scope import drop_forks, get_latest_polls
from repotide.operators.spread import prefilter_by_keys
from repotide.operators.upsert import keep_latest_per_key, union_all
from repotide.runtime import cached
from repotide.schemas import (
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP,
    extend_schema,
    make_schema,
)
from repotide.storage.tables import Table
from repotide.streaming.job import StreamJob

_PULLS_AND_COMMITS_SCHEMA = extend_schema(
    feeds.PULLS.schema,
    sha=STRING,
    commit=make_schema(committer=make_schema(date=TIMESTAMP)),
)
_SUMMARY_SCHEMA = make_schema(
    repo=STRING, fetched_at=TIMESTAMP, **dict.fromkeys(GENERAL.measures, LONG)
)


class RepoSummaryStream(StreamJob):
    """Maintains summary metrics for each repo's latest poll.

    Each batch appends its input rows and a new summary for every repo it contains. Pull requests
    and commits are buffered until their catalog entry arrives, however late. Compaction drops those
    superseded by a newer entry, which limits the state to a few polls per repo.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = LOOKBACK_DAYS):
        super().__init__(spark, folder)
        self.days = days
        self.catalog = Table(spark, f"{folder}/catalog", feeds.REPOS.schema)
        self.activity = Table(spark, f"{folder}/activity", _PULLS_AND_COMMITS_SCHEMA)
        versioned_schema = extend_schema(_SUMMARY_SCHEMA, fork=BOOLEAN, batch=LONG)
        self.summaries = Table(spark, f"{folder}/summary", versioned_schema)

    def transform(
        self, catalog_df: DataFrame, pulls_df: DataFrame, commits_df: DataFrame
    ) -> DataFrame:
        commit_times_df = commits_df.withColumn("commit", struct("commit.committer"))
        return union_all(
            [catalog_df.withColumn("is_entry", lit(True)), pulls_df, commit_times_df]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.catalog.append(batch_df.filter("is_entry"), batch_id)
        self.activity.append(batch_df.filter("is_entry IS NULL"), batch_id)
        entries_df = _get_latest_entries(
            prefilter_by_keys(self.catalog.read(), batch_df, ["repo"])
        )
        with cached(entries_df):
            activity_df = prefilter_by_keys(self.activity.read(), entries_df, POLL_KEY)
            summaries_df = build_repo_summary(
                entries_df, activity_df, activity_df, self.days
            )
            with_fork_df = summaries_df.join(
                entries_df.select(*POLL_KEY, "fork"), POLL_KEY
            )
            self.summaries.append(
                with_fork_df.withColumn("batch", lit(batch_id).cast(LONG)), batch_id
            )

    def compact(self) -> None:
        def drop_superseded(activity_df: DataFrame) -> DataFrame:
            latest_polls_df = get_latest_polls(
                prefilter_by_keys(self.catalog.read(), activity_df, ["repo"])
            )
            joined_df = activity_df.distinct().join(
                latest_polls_df.toDF("repo", "newest"), "repo", "left"
            )
            return joined_df.filter("newest IS NULL OR fetched_at >= newest")

        self.catalog.compact(_get_latest_entries)
        self.activity.compact(drop_superseded)
        self.summaries.compact(_get_latest_summaries)

    def result(self) -> DataFrame:
        return drop_forks(_get_latest_summaries(self.summaries.read())).select(
            *_SUMMARY_SCHEMA.names
        )


def _get_latest_entries(catalog_df: DataFrame) -> DataFrame:
    return keep_latest_per_key(catalog_df, ["repo"], ["fetched_at"])


def _get_latest_summaries(summaries_df: DataFrame) -> DataFrame:
    return keep_latest_per_key(summaries_df, ["repo"], ["batch"])
