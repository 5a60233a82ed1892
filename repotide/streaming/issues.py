"""Streaming jobs for issue label counts and pull request state transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, count, count_if, lag, lead, lit, when

from repotide.datasets import LABELS
from repotide.functions.fields import CLOSED, OPEN
from repotide.operators.derive import filter_by_state, explode_issue_labels
from repotide.operators.spread import prefilter_by_keys
from repotide.operators.upsert import append_batch, keep_latest_per_key, find_new_keys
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

_OBSERVATION_SCHEMA = make_schema(repo=STRING, number=LONG, fetched_at=TIMESTAMP)
_PULL_KEY = ["repo", "number"]


class LabelCountsStream(StreamJob):
    """Appends each new (open issue, label) pair to the history and counts issues per label.

    Keys never expire, so the history table doubles as the deduplication state.
    """

    def __init__(
        self, spark: SparkSession, folder: str, saved: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self.history = Table(
            spark, f"{folder}/labels", extend_schema(LABELS.schema, is_new=BOOLEAN)
        )
        if saved is not None:
            saved_labels_df = (
                saved.select(*LABELS.key).dropna(subset="label").distinct()
            )
            self.history.append(
                saved_labels_df.withColumn("is_new", lit(False)), "saved"
            )

    def transform(self, issues_df: DataFrame) -> DataFrame:
        return explode_issue_labels(issues_df).select(*LABELS.key)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_labels_df = find_new_keys(
            self.history.read(), batch_df.distinct(), LABELS.key
        )
        self.history.append(new_labels_df.withColumn("is_new", lit(True)), batch_id)

    def compact(self) -> None:
        self.history.compact()

    def result(self) -> DataFrame:
        by_label = self.history.read().groupBy("repo", "label")
        return by_label.agg(
            count("*").alias("n_issues"), count_if("is_new").alias("n_new")
        )


class PullTransitionsStream(StreamJob):
    """Records a ``closed`` or ``reopened`` event when a pull request's observed state changes.

    Runs must arrive complete and in order. A pull request listed in both states in one run is
    treated as closed. Each batch looks up and appends the latest observations only for the pull
    requests it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.last_seen = Table(
            spark,
            f"{folder}/last_seen",
            extend_schema(_OBSERVATION_SCHEMA, closed=BOOLEAN),
        )
        self.events = Table(
            spark,
            f"{folder}/events",
            extend_schema(_OBSERVATION_SCHEMA, event=STRING, previous_at=TIMESTAMP),
        )

    def transform(self, pulls_df: DataFrame) -> DataFrame:
        return filter_by_state(pulls_df, OPEN, CLOSED)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_closed = bool_or(col("state") == CLOSED)
        observations_df = batch_df.groupBy(*_OBSERVATION_SCHEMA.names).agg(
            is_closed.alias("closed")
        )
        pull_window = Window.partitionBy(*_PULL_KEY).orderBy("fetched_at", "is_new")
        window_cols = {
            "previous_at": lag("fetched_at").over(pull_window),
            "was_closed": lag("closed").over(pull_window),
            "is_last": lead("fetched_at").over(pull_window).isNull(),
        }
        previous_df = prefilter_by_keys(self.last_seen.read(), batch_df, _PULL_KEY)
        timeline_df = (
            append_batch(previous_df, observations_df)
            .withColumns(window_cols)
            .filter("is_new")
        )
        event_type = when(col("closed"), "closed").otherwise("reopened")
        with cached(timeline_df):
            # Write events first: a retry cannot recompute them once last_seen has been updated.
            transitions_df = timeline_df.filter(col("closed") != col("was_closed"))
            self.events.append(transitions_df.withColumn("event", event_type), batch_id)
            self.last_seen.append(timeline_df.filter("is_last"), batch_id)

    def compact(self) -> None:
        self.events.compact()
        self.last_seen.compact(
            lambda df: keep_latest_per_key(df, _PULL_KEY, ["fetched_at"])
        )

    def result(self) -> DataFrame:
        return self.events.read()
