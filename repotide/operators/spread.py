"""Skew-handling utilities for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from repotide.functions.numbers import zero_if_null
from repotide.runtime import materialize

ROWS_PER_TASK = 250_000
# Maximum number of keys to salt. Any key beyond this limit holds under 0.1% of the rows.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 2_000
NUM_HASH_SLOTS = 1 << 20


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    *,
    count_in: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting the hot keys.

    Adaptive query execution cannot split a skewed join whose lookup side was just aggregated by
    the join key. Instead, rows with a hot key are salted by a hash of ``salt_cols``, and only
    that key's lookup rows are replicated per salt. ``how`` must be an inner or left-style join.
    If ``df`` is expensive to compute, pass its source table as ``count_in`` to detect hot keys
    there.
    """
    hot_keys = broadcast(
        (df if count_in is None else count_in)
        .groupBy(*on)
        .agg(ceil(count("*") / rows_per_task).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *on)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = least(coalesce("_salts", lit(1)), lit(MAX_SALTS))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys, list(on), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(df, pmod(xxhash64(*salt_cols), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep rows whose key may be in ``batch``, without shuffling ``df``.

    Works like a Bloom filter: every match is kept, along with some false positives. Only one bit
    per hash slot is broadcast, packed into 64-bit words, so ``NUM_HASH_SLOTS`` bounds the
    broadcast size regardless of batch size. Null keys are treated like any other key.
    """

    def hash_slot() -> Column:
        return pmod(xxhash64(*key_cols), lit(NUM_HASH_SLOTS))

    def word_index() -> Column:
        return shiftright(hash_slot(), 6)

    def bit_mask() -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), (hash_slot() % 64).cast("int")
        )

    bitmap = batch.groupBy(word_index().alias("_word")).agg(
        bit_or(bit_mask()).alias("_bits")
    )
    is_bit_set = (word_index() == col("_word")) & (
        bit_mask().bitwiseAND(col("_bits")) != 0
    )
    return df.join(broadcast(bitmap), is_bit_set, "left_semi")


def assign_range_buckets(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add the partition ID as ``range``.

    Range boundaries come from sampling, so the result is materialized to give all downstream
    steps the same buckets.
    """
    bucketed_df = df.repartitionByRange(*order_cols).withColumn(
        "range", spark_partition_id()
    )
    return materialize(bucketed_df, "ranges")


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the running total of ``value_col`` within groups of any size.

    Requires a ``range`` column from ``assign_range_buckets`` on the same ``order_cols``. Each
    bucket is summed independently, and only one subtotal per bucket is accumulated across the
    group.
    """
    bucket_cols = [*group_cols, "range"]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*bucket_cols)
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            *bucket_cols,
            zero_if_null(F.sum("_subtotal").over(offset_window)).alias("_offset"),
        )
    )
    bucket_window = (
        Window.partitionBy(*bucket_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_offset") + zero_if_null(F.sum(value_col).over(bucket_window))
    return df.join(offsets, bucket_cols).select(
        *df.columns, running_total.alias(output_col)
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in ``place``.

    Each task keeps only its local top ``k`` per group before the shuffle.
    """
    row_num = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("place", row_num).filter(col("place") <= k)
