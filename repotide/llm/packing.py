"""Bin-pack document chunks into as few fixed-size training sequences as possible.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999; Fleszar and Hindi, 2002). Chunks of equal
length are interchangeable, so the plan for the whole corpus is built from a histogram of chunk
lengths, which has at most ``capacity`` rows. Spark then numbers the chunks within each length and
joins them to their slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from repotide.functions.numbers import zero_if_null
from repotide.llm.scratch import ScratchDir

# A slot assigns the chunks of one length numbered in ``[first, end)`` round-robin to ``n_bins``
# sequences starting at ``sequence``. Within each sequence they are contiguous from ``offset``.
_SLOT_FIELDS = ("length", "first", "end", "n_bins", "sequence", "offset")


def pack_pieces(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Duplicate rows are placed
    separately. Ties are broken by row hash, so the result does not depend on partitioning.
    Raises ``ValueError`` if any length is null or out of range.
    """
    spark = chunks.sparkSession
    # Split each length into hash ranges across all tasks, so that frequent lengths cause no skew.
    range_bits = int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()
    keyed = chunks.select(
        struct("*").alias("row"), col("length").cast("long"), xxhash64("*").alias("key")
    ).withColumn("range", shiftright("key", 64 - range_bits))
    materialized = ScratchDir(spark, "packing").write(keyed)

    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"every length must be from 1 to {capacity}")
    slot_schema = pa.schema([(name, pa.int64()) for name in _SLOT_FIELDS])
    slots = pa.Table.from_pylist(
        list(_generate_slots(length_counts, capacity)), slot_schema
    )

    chunk_number = col("number")
    n_bins = col("n_bins")
    index_in_slot = chunk_number - col("first")
    index_in_bin = call_function("div", index_in_slot, n_bins)
    packed_row = (
        col("row")
        .withField("sequence_id", col("sequence") + index_in_slot % n_bins)
        .withField("offset", col("offset") + index_in_bin * col("length"))
    )
    return (
        _number_within_length(materialized)
        .join(broadcast(spark.createDataFrame(slots)), "length")
        .filter((chunk_number >= col("first")) & (chunk_number < col("end")))
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
        aggregate(chunks["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns, each with the number of bins that use it.

    A pattern takes the longest remaining chunk plus the combination of others that leaves the
    least slack. It is repeated until too few chunks of one of its lengths remain, so the number of
    patterns is bounded by a small multiple of ``capacity``, regardless of the number of chunks.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = _best_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        n_bins = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= n_bins * copies
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_bins


def _best_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the combination of lengths with the largest sum that fits in ``capacity``.

    Lengths are tried from longest to shortest, which saves short chunks for later gaps. Bit ``s``
    of ``reachable`` is set if some subset of the chunks seen so far sums to ``s``.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        for _ in range(min(count, capacity // length)):
            steps.append((length, reachable))
            reachable |= reachable << length & mask
        if reachable >> capacity:
            break
    combination = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, reachable_before in reversed(steps):
        if not reachable_before >> remaining_sum & 1:
            combination[length] += 1
            remaining_sum -= length
    return combination


def _generate_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    assigned, sequence_id = Counter(), 0
    for pattern, n_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first = assigned[length]
            assigned[length] += n_bins * copies
            yield dict(
                zip(
                    _SLOT_FIELDS,
                    (length, first, assigned[length], n_bins, sequence_id, offset),
                )
            )
            offset += length * copies
        sequence_id += n_bins


def _number_within_length(chunks: DataFrame) -> DataFrame:
    """Add ``number``, a zero-based row number within each length, ordered by ``key``."""
    length_window = Window.partitionBy("length").orderBy("range")
    length_window = length_window.rowsBetween(Window.unboundedPreceding, -1)
    range_offsets = (
        chunks.groupBy("length", "range")
        .count()
        .select(
            "length",
            "range",
            zero_if_null(F.sum("count").over(length_window)).alias("before"),
        )
    )
    rank_in_range = row_number().over(
        Window.partitionBy("length", "range").orderBy("key")
    )
    chunk_number = col("before") + rank_in_range - 1
    return chunks.join(range_offsets, ["length", "range"]).withColumn(
        "number", chunk_number
    )
