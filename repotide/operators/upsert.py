"""Upsert overlapping batches into a history table with last-write-wins semantics."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    isnull,
    lit,
    row_number,
    struct,
)

from repotide.operators.spread import prefilter_by_keys

# Row order within a batch: by fetch time, then by position in the source array.
ARRIVAL_ORDER = ("fetched_at", "position")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str] = (),
    break_ties: bool = True,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_cols`` values.

    Key and order columns missing from ``df`` are ignored. The remaining columns break ties, so
    the result never depends on partitioning. If ``order_cols`` has no ties, disabling
    ``break_ties`` lets Spark prune unused columns. Each task keeps only its local latest row per
    key before the shuffle, so hot keys do not cause skew.
    """
    key_cols = [name for name in key_cols if name in df.columns]
    value_cols = [name for name in df.columns if name not in key_cols]
    if not value_cols:
        return df.distinct()
    if len(value_cols) == 1:
        return (
            df.groupBy(*key_cols)
            .agg(F.max(value_cols[0]).alias(value_cols[0]))
            .select(*df.columns)
        )
    order_cols = [name for name in order_cols if name in value_cols]
    if break_ties:
        order_cols += [name for name in value_cols if name not in order_cols]
    window = Window.partitionBy(*key_cols).orderBy(
        *[desc(f"`{name}`") for name in order_cols]
    )
    return (
        df.withColumn("_age", row_number().over(window)).filter("_age = 1").drop("_age")
    )


def deduplicate_batch(batch: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the latest row per key in a batch, by arrival order."""
    return keep_latest_per_key(batch, key_cols, ARRIVAL_ORDER).drop("position")


def append_batch(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Union the history and the batch, flagging batch rows with ``is_new``."""
    sources = ((history, False), (batch, True))
    return union_all(df.withColumn("is_new", lit(is_new)) for df, is_new in sources)


def upsert_history(
    history: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert a batch into the history. Matching rows are replaced, never summed or deleted.

    If the history has a ``fetched_at`` column, existing rows newer than the batch's are kept.
    A batch row with no timestamp always replaces the existing row.
    """
    return _resolve_upsert_conflicts(
        append_batch(history, batch), key_cols, history.columns
    )


def upsert_sorted(
    history: DataFrame, deduped_batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert like ``upsert_history`` and return the result sorted by key.

    The batch must already be deduplicated with ``deduplicate_batch``. A single range shuffle
    serves both the merge and the sort.
    """
    combined_df = append_batch(history, deduped_batch).repartitionByRange(
        *key_sort_order(key_cols)
    )
    return _resolve_upsert_conflicts(
        combined_df, key_cols, history.columns
    ).sortWithinPartitions(*key_sort_order(key_cols))


def find_new_keys(
    history: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return batch keys missing from the history, which is prefiltered to limit the shuffle."""
    existing_keys = prefilter_by_keys(history, batch, key_cols).select(
        struct(*key_cols).alias("key")
    )
    batch_keys = batch.select(struct(*key_cols).alias("key"))
    return (
        batch_keys.join(existing_keys.hint("merge"), "key", "left_anti")
        .distinct()
        .select("key.*")
    )


def key_sort_order(key_cols: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the key columns."""
    return [asc_nulls_last(name) for name in key_cols]


def sort_history(history: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sort the history globally by key, matching its storage order."""
    return history.orderBy(
        *key_sort_order([name for name in key_cols if name in history.columns])
    )


def _resolve_upsert_conflicts(
    combined_df: DataFrame, key_cols: Sequence[str], history_cols: Sequence[str]
) -> DataFrame:
    order_cols = ["is_untimed", "fetched_at", "is_new", "position"]
    if "fetched_at" in history_cols:
        combined_df = combined_df.withColumn(
            "is_untimed", col("is_new") & isnull("fetched_at")
        )
    return keep_latest_per_key(combined_df, key_cols, order_cols).drop(
        *[name for name in order_cols if name not in history_cols]
    )
