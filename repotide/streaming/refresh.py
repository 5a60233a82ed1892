"""Streaming version of the refresh job, which updates all histories as polls complete."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from repotide import datasets, feeds
from repotide.datasets import Dataset
from repotide.jobs.maintenance import history_inventory
from repotide.jobs.refresh import refresh_histories
from repotide.operators.derive import PollRules
from repotide.operators.scope import build_run_filter
from repotide.operators.spread import prefilter_by_keys
from repotide.sources.tables import read_polls
from repotide.storage.histories import HistoryStore
from repotide.streaming.job import StreamJob


class RefreshStream(StreamJob):
    """Merges a poll into the selected histories as soon as its catalog entry arrives.

    The poller must write that entry last, so the poll's other responses are already in
    ``poll_folder``. Polls may arrive out of order because each row stores its source poll's
    ``fetched_at``. Each batch scans only its own runs and filters out responses from other polls
    before any shuffle.
    """

    def __init__(
        self,
        store: HistoryStore,
        folder: str,
        poll_folder: str,
        chosen: Iterable[str | Dataset] = datasets.ALL,
        rules: PollRules = PollRules(),
    ):
        super().__init__(store.spark, folder)
        self.store = store
        self.poll_folder = poll_folder
        self.chosen = [
            dataset.stamped() for dataset in datasets.resolve_datasets(chosen)
        ]
        self.rules = rules

    def transform(self, catalog_df: DataFrame) -> DataFrame:
        return catalog_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_filter = build_run_filter(batch_df)
        polls = {
            feed: prefilter_by_keys(
                feed_df.filter(run_filter), batch_df, feeds.POLL_KEY
            )
            for feed, feed_df in read_polls(
                self.spark, self.poll_folder, self.chosen
            ).items()
        }
        refresh_histories(
            {**polls, feeds.REPOS: batch_df}, self.store, self.chosen, self.rules
        )

    def result(self) -> DataFrame:
        return history_inventory(self.store, self.chosen)
