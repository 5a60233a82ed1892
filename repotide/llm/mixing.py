"""Mix data sources according to target weights, using only built-in Spark functions.

Each source's documents are ordered by hash and sampled in that order, over multiple epochs if
needed, until the source's word budget is reached. The running total is partitioned by hash range,
so no single task holds an entire source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from repotide.functions.numbers import zero_if_null
from repotide.llm.expressions import WORD_PATTERN, count_matches, text_or_empty
from repotide.operators.spread import assign_range_buckets, with_running_total
from repotide.runtime import materialize

_RANGES_PER_TASK = 8
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_MIX_COLUMNS = ("size", "source_size", "target", "taken")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    The total budget is ``share`` times the corpus word count, split across sources according to
    ``weights`` ``(source, weight)``. Each source is capped at ``max_epochs`` times its size, and
    the excess is redistributed by weight. The added columns are ``size``, the document's word
    count; ``source_size`` and ``target``, its source's word count and budget; and ``taken``, the
    words sampled including repeats, which sums to exactly the source's rounded target.

    A null text has zero words, and a null source is treated like any other. Sources without a
    positive weight contribute nothing. Duplicate rows are counted separately. The mix is
    deterministic for a given ``seed``, regardless of partitioning.
    """
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        struct("*").alias("row"),
        _null_safe_source_key(),
        count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
    ).withColumn(
        "range", shiftright("key", 64 - (_RANGES_PER_TASK * n_tasks).bit_length())
    )

    partition_cols = ["source_key", "range"]
    subtotals = materialize(
        rows.groupBy(*partition_cols).agg(F.sum("size").alias("subtotal")), "mixing"
    )
    source_window = Window.partitionBy("source_key").orderBy("range")
    source_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = subtotals.join(
        _compute_source_targets(subtotals, weights, share, max_epochs), "source_key"
    )
    ranges = ranges.withColumn(
        "range_start", zero_if_null(F.sum("subtotal").over(source_window))
    )

    range_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    word_offset = col("range_start") + zero_if_null(F.sum("size").over(range_window))
    size = col("size")
    epoch_size = greatest("source_size", lit(1))
    budget = F.round("target").cast("long")
    last_epoch_words = least(size, greatest(budget % epoch_size - word_offset, lit(0)))
    sampled_words = call_function("div", budget, epoch_size) * size + last_epoch_words

    input_cols = [col("row")[name].alias(name) for name in _non_mix_columns(docs)]
    return (
        rows.join(ranges, partition_cols)
        .withColumn("taken", sampled_words)
        .select(*input_cols, *_MIX_COLUMNS)
    )


def apply_mix(mix_plan: DataFrame) -> DataFrame:
    """Return one row per document copy sampled by ``plan_mix``, without the plan columns.

    In each source, the copy that exhausts the budget is truncated after its last sampled word.
    """
    size = col("size")
    sampled_words = col("taken")
    sampled_docs = mix_plan.filter(sampled_words > 0)
    copies = sampled_docs.withColumn(
        "taken", explode(sequence(sampled_words, lit(1), -size))
    )
    truncated_text = array_join(
        F.slice(split("text", _WORD_END_PATTERN), 1, sampled_words.cast("int")), ""
    )
    text = when(sampled_words < size, truncated_text).otherwise(col("text"))
    return copies.withColumn("text", text).drop(*_MIX_COLUMNS)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` to the sources round-robin, returning ``(source, weight)``.

    Sources are sorted by code point, with null last.
    """
    sort_cols = ["is_null", "source"]
    sources = docs.select(isnull("source").alias("is_null"), "source").distinct()
    bucketed = assign_range_buckets(sources.withColumn("one", lit(1)), sort_cols)
    ranked = with_running_total(bucketed, "place", "one", ["one"], sort_cols)
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", lit([float(x) for x in weight_cycle])[weight_index].alias("weight")
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in an array to get a null-safe join key."""
    return array("source").alias("source_key")


def _non_mix_columns(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name.lower() not in _MIX_COLUMNS]


def _compute_source_targets(
    subtotals: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's word budget by water-filling.

    Words per unit of weight are increased until the uncapped sources absorb the remaining budget.
    """
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = subtotals.groupBy("source_key").agg(F.sum("subtotal").alias("source_size"))
    sources = materialize(sizes.join(source_weights, "source_key", "left"), "mixing")

    weight = greatest("weight", lit(0.0))
    limit = col("source_size") * max_epochs
    target, n_capped = lit(0.0), -1
    while True:
        is_capped = target >= limit
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                share * F.sum("source_size")
                - zero_if_null(F.sum(when(is_capped, limit)))
            ).alias("rest"),
            F.sum(when(~is_capped, weight)).alias("free_weight"),
        ).first()
        if stats.n_full <= n_capped or not stats.free_weight:
            break
        target = weight * stats.rest / stats.free_weight
        n_capped = stats.n_full
    capped_target = least(target, limit.cast("double"))
    return sources.select("source_key", "source_size", capped_target.alias("target"))
