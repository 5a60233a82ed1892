"""Backfill the traffic histories from a backlog of runs, in checkpointed, resumable steps."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from repotide import datasets, feeds
from repotide.datasets import Dataset
from repotide.feeds import POLL_KEY
from repotide.operators.changes import (
    INSERT,
    UNCHANGED,
    UPDATE,
    classify_changes,
    extract_traffic_readings,
)
from repotide.operators.derive import PollRules
from repotide.operators.scope import (
    filter_runs_between,
    filter_to_polls,
    get_run_time_range,
)
from repotide.operators.upsert import union_all
from repotide.runtime import cached, run_in_parallel
from repotide.schemas import INT, LONG, STRING, TIMESTAMP, make_schema, single_row_df
from repotide.sources.tables import Polls
from repotide.storage.histories import HistoryStore
from repotide.storage.tables import Table

TRAFFIC_DATASETS = (datasets.VIEWS.stamped(), datasets.CLONES.stamped())

_LOG_SCHEMA = make_schema(
    dataset=STRING,
    fetched_at=TIMESTAMP,
    inserted=LONG,
    changed=LONG,
    unchanged=LONG,
    history_rows=LONG,
)
_CLAIMS_SCHEMA = make_schema(repo=STRING, fetched_at=TIMESTAMP, step=INT)


class TrafficBackfill:
    """Applies runs in chronological order and logs each run's changes exactly once.

    Each step claims its polls, logs their changes against the pre-upsert histories, upserts them,
    and then checkpoints its progress. Claims ahead of the checkpoint therefore indicate an
    interrupted step, which is safe to retry. All state is stored in ``folder``.

    A poll is ready once both its traffic record and its catalog entry have landed. A late-arriving
    poll gets an extra log entry under its run and never overwrites data from a newer poll.
    """

    def __init__(
        self,
        polls: Polls,
        store: HistoryStore,
        folder: str,
        rules: PollRules = PollRules(),
    ):
        self.polls = polls
        self.store = store
        self.rules = rules
        self.claims = Table(store.spark, f"{folder}/claims", _CLAIMS_SCHEMA)
        self.log = Table(store.spark, f"{folder}/log", _LOG_SCHEMA)
        self.progress = Table(store.spark, f"{folder}/progress", make_schema(step=INT))

    def pending_runs(self) -> int:
        """Count the runs that still have unapplied polls."""
        return _distinct_runs(self._pending(self._steps_done())).count()

    def run(self, runs_per_step: int | None = None) -> None:
        """Apply all pending runs, by default in one step."""
        while self.step(runs_per_step):
            pass

    def step(self, max_runs: int | None = None) -> bool:
        """Resume an interrupted step or apply the next runs. Return False if nothing is pending."""
        step = self._steps_done() + 1
        if not self.claims.has_batch(step):
            pending_df = self._pending(step - 1)
            end_time = _get_batch_end_time(_distinct_runs(pending_df), max_runs)
            if end_time is None:
                return False
            ready_df = filter_runs_between(pending_df, None, end_time)
            self.claims.append(ready_df.withColumn("step", lit(step)), step)

        claimed_df = self.claims.read(step)
        time_range = get_run_time_range(claimed_df)
        polls = {
            feed: filter_runs_between(df, *time_range)
            for feed, df in self.polls.items()
        }
        polls[feeds.REPOS] = filter_to_polls(polls[feeds.REPOS], claimed_df)
        batches = {
            d: extract_traffic_readings(polls, d, self.rules) for d in TRAFFIC_DATASETS
        }
        with cached(*batches.values()):
            self.log.append(self._log_entries(batches), step)
            run_in_parallel(
                self.store.spark, lambda d: self.store.upsert(d, batches[d]), batches
            )
        self.progress.replace(single_row_df(self.store.spark, step=lit(step)))
        return True

    def _steps_done(self) -> int:
        return self.progress.read().first().step if self.progress.exists() else 0

    def _pending(self, completed_steps: int) -> DataFrame:
        landed_df = self.polls[feeds.TRAFFIC].select(*POLL_KEY).distinct()
        applied_df = self.claims.read().filter(col("step") <= completed_steps)
        return filter_to_polls(landed_df, self.polls[feeds.REPOS]).join(
            applied_df, POLL_KEY, "left_anti"
        )

    def _log_entries(self, batches: dict[Dataset, DataFrame]) -> DataFrame:
        entries_df = union_all(
            _count_changes_per_run(self.store.read(dataset), batch_df, dataset)
            for dataset, batch_df in batches.items()
        )
        running_total = F.sum("inserted").over(
            Window.partitionBy("dataset").orderBy("fetched_at")
        )
        return entries_df.withColumn("history_rows", running_total).dropna(
            subset="fetched_at"
        )


def _count_changes_per_run(
    history_df: DataFrame, batch_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Count inserted, changed and unchanged rows per run.

    An extra baseline row with a null ``fetched_at`` counts the existing history rows as inserted.
    """
    changes_df = classify_changes(history_df, batch_df, dataset)
    run_counts_df = changes_df.groupBy("fetched_at").agg(
        count_if(col("change") == INSERT).alias("inserted"),
        count_if(col("change") == UPDATE).alias("changed"),
        count_if(col("change") == UNCHANGED).alias("unchanged"),
    )
    baseline_df = history_df.agg(count("*").alias("inserted"))
    return union_all([run_counts_df, baseline_df]).withColumn(
        "dataset", lit(dataset.name)
    )


def _distinct_runs(polls_df: DataFrame) -> DataFrame:
    return polls_df.select("fetched_at").distinct()


def _get_batch_end_time(runs_df: DataFrame, max_runs: int | None) -> datetime | None:
    return get_run_time_range(
        runs_df if max_runs is None else runs_df.orderBy("fetched_at").limit(max_runs)
    )[1]
