"""Roll back faulty runs from the stored histories."""

from collections.abc import Collection, Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit, struct, unix_date

from repotide import datasets
from repotide.datasets import Dataset
from repotide.operators.derive import PollRules, derive_dataset
from repotide.operators.spread import prefilter_by_keys
from repotide.operators.upsert import union_all, upsert_history
from repotide.runtime import run_in_parallel, materialize
from repotide.sources.tables import Polls
from repotide.storage.histories import HistoryStore


def retract_runs(
    runs: Collection[datetime],
    polls: Polls,
    base: HistoryStore,
    store: HistoryStore,
    chosen: Iterable[str | Dataset] = datasets.ALL,
    rules: PollRules = PollRules(),
) -> dict[str, DataFrame]:
    """Roll back ``runs`` from ``store``, which holds ``base`` with ``polls`` upserted into it.

    Each key produced by those runs reverts to its latest remaining poll, falls back to its row in
    ``base``, or is deleted if neither exists. The polls are not modified, so ``runs`` must also
    include previously retracted runs. Each history is replaced atomically, and only if a row
    changes.

    Returns the changes by dataset name, with the struct columns ``key``, ``old`` and ``new``.
    ``new`` is null for a deleted row.
    """
    is_faulty = col("fetched_at").isin(list(runs))

    def derive_where(dataset: Dataset, condition: Column) -> DataFrame:
        filtered_polls = {feed: df.filter(condition) for feed, df in polls.items()}
        return derive_dataset(filtered_polls, dataset, rules)

    def retract_dataset(dataset: Dataset) -> DataFrame:
        history_df, key = store.read(dataset), dataset.key
        affected_keys_df = materialize(
            derive_where(dataset, is_faulty).select(*key).distinct(), "suspects"
        )
        base_df = union_all([history_df.limit(0), base.read(dataset)])
        date_filter = _build_date_filter(affected_keys_df, dataset)
        stored_df, base_df, valid_df = (
            prefilter_by_keys(df.filter(date_filter), affected_keys_df, key)
            for df in (history_df, base_df, derive_where(dataset, ~is_faulty))
        )
        changes_df = _find_changed_rows(
            affected_keys_df, stored_df, upsert_history(base_df, valid_df, key), key
        )
        changes_df = materialize(changes_df, "retracted")
        if not changes_df.isEmpty():
            is_changed = struct(*key) == changes_df["key"]
            unchanged_df = history_df.filter(date_filter).join(
                changes_df.hint("merge"), is_changed, "left_anti"
            )
            restored_df = changes_df.filter("new IS NOT NULL").select("new.*")
            repaired_df = union_all(
                [history_df.filter(~date_filter), unchanged_df, restored_df]
            )
            store.amend(dataset, repaired_df, changes_df.select("key.*"))
        return changes_df

    chosen = [
        dataset.keyed_by(*store.key_of(dataset))
        for dataset in datasets.resolve_datasets(chosen)
    ]
    results = run_in_parallel(store.spark, retract_dataset, chosen)
    return {dataset.name: changes_df for dataset, changes_df in zip(chosen, results)}


def _build_date_filter(keys_df: DataFrame, dataset: Dataset) -> Column:
    """Build a predicate that matches the dates in ``keys_df`` and never evaluates to null.

    There are few enough distinct dates to collect them to the driver. Spark pushes the predicate
    below the poll aggregation, so most polls are never shuffled.
    """
    if not dataset.date_column:
        return lit(True)
    date = col(dataset.date_column)
    days = {day for (day,) in keys_df.select(unix_date(date)).distinct().collect()}
    matches_date = date.isin(
        [date_from_unix_date(lit(day)) for day in sorted(days - {None})]
    )
    return (
        date.isNull() | matches_date
        if None in days
        else date.isNotNull() & matches_date
    )


def _find_changed_rows(
    affected_keys_df: DataFrame,
    stored_df: DataFrame,
    expected_df: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Return the affected keys whose stored and expected rows differ, using null-safe equality."""
    key_struct = struct(*key).alias("key")
    row_struct = struct(*[f"`{c}`" for c in stored_df.columns])
    return (
        stored_df.select(key_struct, row_struct.alias("old"))
        .join(affected_keys_df.select(key_struct).hint("merge"), "key", "left_semi")
        .join(
            expected_df.select(key_struct, row_struct.alias("new")).hint("merge"),
            "key",
            "left",
        )
        .filter(~col("old").eqNullSafe(col("new")))
    )
