"""Row-level change data capture (CDC) for merges into a history table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lag, when

from repotide import feeds
from repotide.datasets import LABELS, Dataset
from repotide.feeds import POLL_KEY
from repotide.operators.derive import PollRules, derive_dataset, explode_issue_labels
from repotide.operators.scope import get_latest_polls, filter_to_polls
from repotide.operators.spread import salted_join
from repotide.operators.upsert import append_batch, deduplicate_batch
from repotide.sources.tables import Polls

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
DELETED = "deleted"


def extract_traffic_readings(
    polls: Polls, dataset: Dataset, rules: PollRules = PollRules()
) -> DataFrame:
    """Return one views or clones reading per day, repo and run, keeping the last one listed.

    Deduplicating the responses partitions them by poll key, and later steps reuse that partitioning.
    """
    deduplicated_polls = {
        **polls,
        feeds.TRAFFIC: polls[feeds.TRAFFIC].dropDuplicates(POLL_KEY),
    }
    return deduplicate_batch(
        derive_dataset(deduplicated_polls, dataset, rules), [*dataset.key, "fetched_at"]
    )


def classify_changes(
    history: DataFrame, readings: DataFrame, dataset: Dataset
) -> DataFrame:
    """Classify each reading as an insert, update or unchanged, as if runs were applied in order.

    Returns the key, ``fetched_at``, ``change`` and the ``old`` and ``new`` values for a dataset
    with one measure. All runs are processed at once; a key must have at most one reading per run.
    A reading older than the existing row's ``fetched_at`` is classified as unchanged.
    """
    (measure,) = dataset.measures
    existing = history.select(
        *[c for c in dataset.stamped().schema.names if c in history.columns]
    )
    key_window = Window.partitionBy(*dataset.key)
    ordered_window = key_window.orderBy("fetched_at", "is_new")
    existing_fetched_at = F.max(when(~col("is_new"), col("fetched_at"))).over(
        key_window
    )
    old_value = lag(measure).over(ordered_window)
    change_type = (
        when(col("fetched_at") < existing_fetched_at, UNCHANGED)
        .when(lag("is_new").over(ordered_window).isNull(), INSERT)
        .when(old_value.eqNullSafe(col(measure)), UNCHANGED)
        .otherwise(UPDATE)
    )
    return (
        append_batch(existing, readings)
        .withColumns({"change": change_type, "old": old_value, "new": col(measure)})
        .filter("is_new")
        .select(*dataset.key, "fetched_at", "change", "old", "new")
    )


def build_change_feed(
    history: DataFrame, readings: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return all inserts and updates, which can be replayed to rebuild any past history state."""
    (measure,) = dataset.measures
    changes = classify_changes(history, readings, dataset).filter(
        col("change") != UNCHANGED
    )
    return changes.withColumnsRenamed(
        {"old": f"old_{measure}", "new": f"new_{measure}"}
    )


def compute_label_actions(
    history: DataFrame, issues: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Compute the actions needed to sync the label history with each repo's latest tracked poll.

    A row's ``action`` is ``inserted``, ``kept`` or ``deleted``, or ``untouched`` if its repo
    has no such poll.
    """
    latest_polls = get_latest_polls(
        filter_to_polls(issues.select(*POLL_KEY).distinct(), tracked)
    )
    latest_labels = explode_issue_labels(filter_to_polls(issues, latest_polls))
    presence_flags = (
        append_batch(history, latest_labels)
        .groupBy(*LABELS.key)
        .agg(bool_or("is_new").alias("given"), bool_or(~col("is_new")).alias("saved"))
    )
    action = (
        when(~col("saved"), "inserted")
        .when(col("given"), "kept")
        .when(col("fetched_at").isNotNull(), DELETED)
        .otherwise("untouched")
    )
    joined = salted_join(
        presence_flags, latest_polls, ["repo"], ["label", "issue_nr"], "left"
    )
    return joined.select(*LABELS.key, action.alias("action"))
