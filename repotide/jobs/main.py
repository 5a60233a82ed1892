"""The scheduled job: optionally upsert new polls, then rebuild the reports."""

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import SparkSession

from repotide import datasets
from repotide.datasets import Dataset
from repotide.jobs.refresh import refresh_histories
from repotide.jobs.report import build_reports, select_reports
from repotide.operators.derive import PollRules
from repotide.sources.tables import read_polls
from repotide.storage.histories import HistoryStore
from repotide.storage.versions import list_current_paths

log = logging.getLogger(__name__)


def run(
    store: HistoryStore,
    report_folder: str,
    chosen: Iterable[str | Dataset] = datasets.ALL,
    *,
    fetch: bool = False,
    poll_folder: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    rules: PollRules = PollRules(),
    commit_mode: str = "bar",
    gzip_reports: bool = False,
) -> list[str]:
    """Build reports for the chosen datasets and return the names of the reports written.

    With ``fetch``, the polls in ``poll_folder``, optionally filtered by ``since`` and ``until``,
    are first upserted into the histories according to ``rules``. In that case an unreadable
    history fails the job and is left unmodified. The current path of each output is logged and
    is also available from ``list_current_paths``.
    """
    chosen = datasets.resolve_datasets(chosen)
    if fetch:
        if poll_folder is None:
            raise ValueError("fetching needs a folder of polls")
        polls = read_polls(store.spark, poll_folder, chosen, since, until)
        refresh_histories(polls, store, chosen, rules)
        _log_output_locations(
            store.spark, store.folder, [dataset.table for dataset in chosen]
        )
    written = build_reports(
        store, report_folder, select_reports(chosen, commit_mode), gzip_reports
    )
    _log_output_locations(store.spark, report_folder, written)
    return written


def _log_output_locations(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> None:
    for name in names:
        for path in list_current_paths(spark, folder, name):
            log.info("%s is in %s", name, path)
