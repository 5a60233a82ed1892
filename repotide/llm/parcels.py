"""Shuffle large numbers of small records in batches to avoid Spark's per-row overhead.

A message is a single row that holds all fixed-width records from one sender to one receiver.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from repotide.llm.arrays import to_binary_array, flatten, run_bounds, radix_argsort

MESSAGE_SCHEMA = "sender long, receiver long, records binary"
MAX_BLOCK_COUNT = 255


def estimate_block_count(docs: DataFrame, block_bytes: int) -> int:
    """Estimate the number of hash blocks needed for about ``block_bytes`` of text per block."""
    n_bytes = docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0]
    return math.ceil((n_bytes or 1) / block_bytes)


def to_record_array(**columns: np.ndarray) -> np.ndarray:
    """Combine the columns into a NumPy structured array."""
    length = len(next(iter(columns.values())))
    records = np.empty(
        length, [(name, column.dtype) for name, column in columns.items()]
    )
    for name, column in columns.items():
        records[name] = column
    return records


def encode_messages(
    sender: int, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Serialize the records into one message per receiver."""
    order = radix_argsort(receivers)
    bounds = run_bounds(receivers[order])
    return pa.table(
        {
            "sender": np.full(len(bounds) - 1, sender, np.int64),
            "receiver": receivers[order[bounds[:-1]]].astype(np.int64),
            "records": to_binary_array(records.take(order), bounds),
        }
    )


def decode_messages(messages: pa.Table, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into ``(senders, records)``, in the same order on every task attempt."""
    messages = messages.sort_by("sender")
    records, bounds = flatten(messages["records"], dtype)
    return np.repeat(messages["sender"].to_numpy(), np.diff(bounds)), records


@dataclass(frozen=True)
class DistributedKeyCounter:
    """Counts 64-bit keys across all blocks and tells each block which of its keys are duplicated.

    Each block pre-aggregates and sends each distinct key once, so hot keys do not cause skew. Keys
    are truncated to ``key_type`` within their bucket; with a narrow type, a few keys collide and
    are counted together.
    """

    n_buckets: int
    key_type: type = np.uint64

    def count(
        self, blocks: GroupedData, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> GroupedData:
        """Return the count messages for ``look_up``, grouped for cogrouping with ``blocks``."""

        def count_block_keys(block_key: tuple, rows: pa.Table) -> pa.Table:
            keys = np.sort(self._shorten(extract_keys(rows)))
            bounds = run_bounds(keys)
            local_keys, buckets = np.divmod(keys[bounds[:-1]], self.n_buckets)
            counts = np.minimum(np.diff(bounds), MAX_BLOCK_COUNT).astype(np.uint8)
            partial_counts = to_record_array(
                key=local_keys.astype(self.key_type), count=counts
            )
            return encode_messages(block_key[0].as_py(), buckets, partial_counts)

        def merge_counts(bucket_key: tuple, messages: pa.Table) -> pa.Table:
            senders, partial_counts = decode_messages(
                messages, [("key", self.key_type), ("count", np.uint8)]
            )
            order = radix_argsort(partial_counts["key"])
            keys = partial_counts["key"][order]
            bounds = run_bounds(keys)
            sums = np.add.reduceat(
                partial_counts["count"][order], bounds[:-1], dtype=np.int64
            )
            totals = np.repeat(
                np.minimum(sums, 2**32 - 1).astype(np.uint32), np.diff(bounds)
            )
            is_first = np.zeros(len(keys), bool)
            is_first[bounds[:-1]] = True
            duplicates = np.flatnonzero(totals > 1)
            global_counts = to_record_array(
                key=keys[duplicates],
                total=totals[duplicates],
                first=is_first[duplicates],
            )
            return encode_messages(
                bucket_key[0].as_py(), senders[order[duplicates]], global_counts
            )

        partial_counts = blocks.applyInArrow(count_block_keys, MESSAGE_SCHEMA)
        return (
            partial_counts.groupBy("receiver")
            .applyInArrow(merge_counts, MESSAGE_SCHEMA)
            .groupBy("receiver")
        )

    def look_up(
        self, messages: pa.Table, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's global count and whether this is the first block that contains it.

        All blocks see the same count for a key. Each block adds at most ``MAX_BLOCK_COUNT`` to it.
        """
        dtype = [("key", self.key_type), ("total", np.uint32), ("first", bool)]
        buckets, global_counts = decode_messages(messages, dtype)
        duplicate_keys = global_counts["key"].astype(
            np.uint64
        ) * self.n_buckets + buckets.astype(np.uint64)
        indices = (
            pc.index_in(self._shorten(keys), pa.array(duplicate_keys))
            .fill_null(-1)
            .to_numpy()
        )
        return (
            np.append(global_counts["total"], 1)[indices],
            np.append(global_counts["first"], True)[indices],
        )

    def _shorten(self, keys: np.ndarray) -> np.ndarray:
        n_values = self.n_buckets * (int(np.iinfo(self.key_type).max) + 1)
        return keys % n_values if n_values < 2**64 else keys
