"""Upsert polls into the stored histories."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from repotide import datasets, feeds
from repotide.datasets import Dataset
from repotide.operators.derive import PollRules, compute_commit_counts, derive_dataset
from repotide.operators.scope import collect_runs_per_repo, filter_tracked_polls
from repotide.runtime import cached, run_in_parallel
from repotide.sources.tables import Polls
from repotide.storage.histories import HistoryStore


def refresh_histories(
    polls: Polls,
    store: HistoryStore,
    chosen: Iterable[str | Dataset] = datasets.ALL,
    rules: PollRules = PollRules(),
) -> None:
    """Upsert any number of runs into each chosen history, using that dataset's key.

    Each history is replaced atomically and independently of the others. The job is idempotent,
    so a failed refresh can simply be retried.
    """

    def refresh_history(dataset: Dataset) -> None:
        store.upsert(dataset, derive_dataset(polls, dataset, rules))

    chosen = datasets.resolve_datasets(chosen)
    with cached(*_shared_intermediates(polls, chosen, rules)):
        run_in_parallel(store.spark, refresh_history, chosen)


def _shared_intermediates(
    polls: Polls, chosen: list[Dataset], rules: PollRules
) -> Iterator[DataFrame]:
    """Yield the DataFrames worth caching: small results of large scans used by several datasets."""
    if len(chosen) > 1:
        yield collect_runs_per_repo(
            filter_tracked_polls(polls[feeds.REPOS], rules.excluded)
        )
    if sum(feeds.COMMITS in dataset.sources for dataset in chosen) > 1:
        yield compute_commit_counts(polls[feeds.COMMITS], rules.look_back_days)
