"""Queries that derive datasets from polls and upsert them into the history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from repotide import datasets, feeds
from repotide.datasets import Dataset
from repotide.feeds import POLL_KEY
from repotide.jobs.maintenance import history_inventory, sync_labels
from repotide.jobs.refresh import refresh_histories
from repotide.operators.changes import build_change_feed, extract_traffic_readings
from repotide.operators.derive import PollRules, compute_commit_counts, derive_datasets
from repotide.operators.upsert import union_all
from repotide.plans.workspace import (
    EXCLUDED_REPOS,
    to_item_value_columns,
    build_merged_history,
    create_working_histories,
)
from repotide.runtime import cached, materialize
from repotide.schemas import DATE, LONG, STRING, TIMESTAMP, make_schema
from repotide.sources.tables import read_polls, read_table

_POLL_FACTS_SCHEMA = make_schema(
    dataset=STRING,
    repo=STRING,
    fetched_at=TIMESTAMP,
    date=DATE,
    item=STRING,
    value=LONG,
)


def derive_poll_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows derived from each poll for all six datasets, in long format."""
    fact_dfs = []
    for dataset, df in derive_datasets(
        read_polls(spark, data_dir, datasets.ALL)
    ).items():
        if dataset is datasets.GENERAL:
            df = df.unpivot([*POLL_KEY, "date"], dataset.measures, "item", "value")
        else:
            df = to_item_value_columns(df.drop("position"), dataset).distinct()
        fact_dfs.append(df.withColumn("dataset", lit(dataset.name)))
    return union_all(fact_dfs).to(_POLL_FACTS_SCHEMA)


def refresh_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the commit history, keeping the latest polled count per repo and day."""
    return _refresh_and_read(spark, data_dir, datasets.COMMITS)


def refresh_view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the view history, keeping the latest reported count per repo and day."""
    return _refresh_and_read(spark, data_dir, datasets.VIEWS)


def refresh_clone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the clone history, keeping the latest reported count per repo and day."""
    return _refresh_and_read(spark, data_dir, datasets.CLONES)


def refresh_referrer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the referrer history, keeping the last-listed site per repo and poll date."""
    return _refresh_and_read(spark, data_dir, datasets.REFERRERS)


def refresh_general_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the gauge history, keeping the latest snapshot per repo and poll date."""
    return _refresh_and_read(spark, data_dir, datasets.GENERAL)


def refresh_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the label history, keeping every label ever seen on an open issue."""
    return _refresh_and_read(spark, data_dir, datasets.LABELS)


def referrer_history_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the referrer history with ``site`` in the key, keeping every site per poll date."""
    return _refresh_and_read(spark, data_dir, datasets.REFERRERS_BY_SITE)


def commit_history_whole_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commit counts for midnight-aligned lookback windows alongside the default counts."""
    dataset = datasets.COMMITS
    with cached(compute_commit_counts(read_table(spark, data_dir, feeds.COMMITS))):
        aligned_df = _refresh_and_read(
            spark, data_dir, dataset, PollRules(whole_days=True)
        )
        default_df = materialize(
            build_merged_history(spark, data_dir, dataset), "default-commits"
        )
    return aligned_df.join(
        default_df.toDF(*dataset.key, "default_commits"), list(dataset.key), "left"
    )


def refresh_chosen_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all histories except commits, skipping excluded repos; return the full inventory."""
    selected = datasets.resolve_datasets(
        ["views", "clones", "referrers", "general", "labels"]
    )
    store = create_working_histories(spark, data_dir)
    refresh_histories(
        read_polls(spark, data_dir, selected),
        store,
        selected,
        PollRules(EXCLUDED_REPOS),
    )
    return history_inventory(store)


def sync_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the label history with each repo's latest poll and return the action per row."""
    polls = read_polls(spark, data_dir, [datasets.LABELS])
    return sync_labels(polls, create_working_histories(spark, data_dir))


def view_history_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every insert and update that the polls apply to the view history."""
    dataset = datasets.VIEWS
    readings_df = extract_traffic_readings(
        read_polls(spark, data_dir, [dataset]), dataset
    )
    return build_change_feed(read_table(spark, data_dir, dataset), readings_df, dataset)


def _refresh_and_read(
    spark: SparkSession, data_dir: str, dataset: Dataset, rules: PollRules = PollRules()
) -> DataFrame:
    store = create_working_histories(spark, data_dir)
    refresh_histories(read_polls(spark, data_dir, [dataset]), store, [dataset], rules)
    return store.read(dataset)
