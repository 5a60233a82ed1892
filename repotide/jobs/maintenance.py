"""Maintenance jobs that copy, sync, purge and inspect stored histories."""

import logging
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace, when

from repotide import datasets, feeds
from repotide.datasets import Dataset
from repotide.functions.numbers import total
from repotide.operators.changes import DELETED, compute_label_actions
from repotide.operators.scope import TRACKED, classify_repo_scope, filter_tracked_polls
from repotide.operators.upsert import union_all
from repotide.runtime import run_in_parallel, materialize
from repotide.schemas import DATE, LONG, STRING, make_schema, single_row_df
from repotide.sources.tables import Polls
from repotide.storage.histories import HistoryStore, ParquetHistories, UnreadableHistory

log = logging.getLogger(__name__)

_HEALTH_SCHEMA = make_schema(status=STRING, n_rows=LONG, total=LONG)


def copy_histories(
    source: HistoryStore,
    target: HistoryStore,
    chosen: Iterable[str | Dataset] = datasets.ALL,
) -> None:
    """Copy histories to another store, for example to convert between CSV and Parquet."""

    def copy_history(dataset: Dataset) -> None:
        target.replace(dataset.keyed_by(*source.key_of(dataset)), source.read(dataset))

    run_in_parallel(target.spark, copy_history, datasets.resolve_datasets(chosen))


def sync_labels(
    polls: Polls, store: HistoryStore, excluded: Collection[str] = ()
) -> DataFrame:
    """Sync the label history with each repo's latest poll and return each row's ``action``.

    Unlike a refresh, this deletes the rows for closed issues and removed labels.
    """
    tracked_df = filter_tracked_polls(polls[feeds.REPOS], excluded)
    actions_df = compute_label_actions(
        store.read(datasets.LABELS), polls[feeds.ISSUES], tracked_df
    )
    actions_df = materialize(actions_df, "label-actions")
    store.replace(
        datasets.LABELS, actions_df.filter(col("action") != DELETED).drop("action")
    )
    return actions_df


def purge_untracked(
    catalog_df: DataFrame,
    store: HistoryStore,
    excluded: Collection[str] = (),
    chosen: Iterable[str | Dataset] = datasets.ALL,
) -> DataFrame:
    """Delete the rows of forks and of excluded or unlisted repos.

    Returns the number of rows removed and the reason, per dataset and repo.
    """
    scope_df = materialize(
        classify_repo_scope(catalog_df, excluded).select("repo", "decision"), "scope"
    )
    tracked_df = scope_df.filter(col("decision") == TRACKED)

    def purge_history(dataset: Dataset) -> DataFrame:
        history_df = store.read(dataset)
        store.replace(
            dataset,
            history_df.join(tracked_df, "repo", "left_semi").to(history_df.schema),
        )
        row_counts_df = history_df.groupBy("repo").agg(count("*").alias("removed"))
        return row_counts_df.withColumn("dataset", lit(dataset.name))

    return (
        union_all(
            run_in_parallel(
                store.spark, purge_history, datasets.resolve_datasets(chosen)
            )
        )
        .join(scope_df, "repo", "left")
        .withColumn("reason", coalesce("decision", lit("unlisted")))
        .filter(col("reason") != TRACKED)
        .select("dataset", "repo", "reason", "removed")
    )


def history_inventory(
    store: HistoryStore, chosen: Iterable[str | Dataset] = datasets.ALL
) -> DataFrame:
    """Return the row count, sum of measures and latest date per dataset and repo."""

    def summarize_history(dataset: Dataset) -> DataFrame:
        last_date = F.max(dataset.date_column) if dataset.date_column else lit(None)
        grouped = store.read(dataset).groupBy(
            lit(dataset.name).alias("dataset"), "repo"
        )
        return grouped.agg(
            count("*").alias("n_rows"),
            _sum_measures(dataset).alias("total"),
            last_date.cast(DATE).alias("last_date"),
        )

    return union_all(
        run_in_parallel(
            store.spark, summarize_history, datasets.resolve_datasets(chosen)
        )
    )


def check_history_health(store: HistoryStore, dataset: Dataset) -> DataFrame:
    """Return one row with the status (``ok``, ``empty`` or ``unreadable``), row count and total."""
    try:
        history_df = store.read(dataset)
    except UnreadableHistory as error:
        log.error("%s", error)
        return single_row_df(store.spark, status=lit("unreadable")).to(_HEALTH_SCHEMA)
    status = when(count("*") == 0, "empty").otherwise("ok")
    return history_df.agg(status, count("*"), _sum_measures(dataset)).toDF(
        *_HEALTH_SCHEMA.names
    )


def read_with_row_positions(
    store: ParquetHistories, chosen: Iterable[str | Dataset]
) -> DataFrame:
    """Read histories, adding each row's ``dataset`` and 1-based ``position`` across its files."""
    df = union_all(
        store.read(dataset).select(
            lit(dataset.name).alias("dataset"),
            "*",
            "_metadata.file_path",
            "_metadata.row_index",
        )
        for dataset in datasets.resolve_datasets(chosen)
    )
    # Strip the version prefix from the file path so that partitions sort by date.
    relative_path = regexp_replace("file_path", r".*/version=\d+/", "")
    row_offset = F.sum("count").over(
        Window.partitionBy("dataset").orderBy(relative_path)
    ) - col("count")
    offsets_df = (
        df.groupBy("dataset", "file_path").count().withColumn("offset", row_offset)
    )
    return (
        df.join(offsets_df, ["dataset", "file_path"])
        .withColumn("position", col("offset") + col("row_index") + 1)
        .drop("file_path", "row_index", "count", "offset")
    )


def _sum_measures(dataset: Dataset) -> Column:
    return (sum(map(total, dataset.measures)) if dataset.measures else lit(None)).cast(
        LONG
    )
