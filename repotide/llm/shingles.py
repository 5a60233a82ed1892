"""Word shingling and prefix filtering for document similarity joins."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from repotide.llm import arrays
from repotide.llm.parcels import DistributedKeyCounter, estimate_block_count

_WORD_BYTES = ~arrays.make_byte_mask(b" \t\n\v\f\r")
_SHINGLE_SET_SCHEMA = (
    "n_shingles long, n_unique long, node binary, prefix array<long>, shared binary"
)


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles`` and the similarity join inputs.

    With shingles ordered by ascending corpus frequency, two similar sets must share a shingle in
    their ``prefix`` (Chaudhuri, Ganti and Kaushik, 2006). The ``n_unique`` shingles that occur
    only once are excluded from ``prefix`` and from ``shared``, which stores the rest of the set.
    ``node`` is a hash of the full set. All three are null if the prefix is empty, in which case
    the document cannot be similar to any other.
    """
    n_blocks = estimate_block_count(docs, block_bytes)
    block = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).alias("block")
    blocks = docs.select("doc_id", "text", block).groupBy("block")
    # Key collisions can only overestimate shingle frequencies, so no similar pair is missed.
    key_counter = DistributedKeyCounter(n_blocks, np.uint32)

    def summarize_block(rows: pa.Table, counts: pa.Table) -> pa.Table:
        shingles, bounds = distinct_shingles(rows["text"], width)
        frequencies, _ = key_counter.look_up(counts, shingles)
        nodes, prefixes, shared = zip(
            *(
                _summarize_shingle_set(shingles[a:b], frequencies[a:b], threshold)
                for a, b in pairwise(bounds)
            )
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_shingles": np.diff(bounds),
                "n_unique": np.diff(arrays.lengths_to_bounds(frequencies == 1)[bounds]),
                "node": pa.array(nodes, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "shared": pa.array(shared, pa.binary()),
            }
        )

    counts = key_counter.count(
        blocks, lambda rows: distinct_shingles(rows["text"], width)[0]
    )
    schema = StructType(
        [docs.schema["doc_id"], *StructType.fromDDL(_SHINGLE_SET_SCHEMA)]
    )
    return blocks.cogroup(counts).applyInArrow(summarize_block, schema)


def distinct_shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and per-text bounds."""
    words = arrays.split_words(*arrays.flatten(pc.ascii_lower(texts)), _WORD_BYTES)
    # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        shingles = arrays.mix64(shingles + padded[shift : shift + len(shingles)])

    n_words = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(n_words))
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    for start, count in zip(starts.tolist(), counts.tolist()):
        shingles[start : start + count].sort()
    shingles = shingles[arrays.concat_ranges(starts, counts)]
    bounds = arrays.lengths_to_bounds(counts)
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[bounds] = True
    return (
        shingles[is_first_occurrence[:-1]],
        np.cumsum(is_first_occurrence)[bounds] - 1,
    )


def _summarize_shingle_set(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> tuple:
    is_shared = frequencies > 1
    shared = shingles[is_shared]
    prefix_length = len(shared) - math.ceil(threshold * len(shingles)) + 1
    if prefix_length <= 0 or not len(shared):
        return None, None, None
    prefix = shared[np.argsort(frequencies[is_shared], kind="stable")[:prefix_length]]
    return (
        xxhash.xxh3_128_digest(shingles.tobytes()),
        prefix.view(np.int64),
        shared.tobytes(),
    )
