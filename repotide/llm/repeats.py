"""Substring deduplication that finds repeats as adjacent entries in a suffix array.

A *window* is ``min_bytes`` consecutive bytes of one text. Sorting a suffix shuffles many times
its size, so a counting pass first reduces the input without missing any repeats:

- Equal windows have the same *anchor* (minimizer), the minimum hash of their fixed-length
  substrings (Schleimer, Wilkerson and Aiken, 2003). Consecutive windows with the same anchor
  form a *segment*.
- Identical segments are deduplicated and counted, so a large group of duplicates costs no more
  than a single document.
- A segment that shares its anchor with no different segment can only match its own duplicates.

The windows of all remaining segments go through the distributed suffix sort.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    unhex,
    xxhash64,
)

from repotide.llm import arrays
from repotide.llm.expressions import text_or_empty
from repotide.llm.parcels import (
    MAX_BLOCK_COUNT,
    DistributedKeyCounter,
    estimate_block_count,
    decode_messages,
)
from repotide.llm.scratch import ScratchDir
from repotide.llm.spans import merge_spans, replace_spans
from repotide.llm.suffix_sort import (
    RANGE_SIZE,
    STRINGS_SCHEMA,
    STRINGS_PER_FILE,
    String,
    SuffixSort,
)

_WINDOWS_PER_PIECE = 1 << 16
_CACHE_BYTES = 1 << 15
_BLOCKS_PER_BUCKET = 3
# Metadata mapping a block's bytes back to their source rows. Masks have one bit per block byte.
_BLOCK_COLUMN_TYPES = {
    "row_keys": "array<binary>",
    "offsets": "array<int>",
    "bounds": "array<long>",
    "is_copy": "binary",
    "is_sorted": "binary",
}


class _Segments(NamedTuple):
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    block_bytes: int = arrays.BLOCK_BYTES,
    range_size: int = RANGE_SIZE,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Adds ``removed``, the merged removed spans as ``(start, end)`` offsets into the UTF-8 text,
    and ``kept``, the remaining bytes. ``kept`` is binary because a span may split a character.
    All occurrences are removed, including those within one document and in duplicate rows. Null
    text is treated as empty, and ``doc_id`` may be null or non-unique. Substrings are compared
    by 64-bit fingerprint. ``block_bytes`` and ``range_size`` control task size and do not affect
    the result.
    """
    if min_bytes < 12:
        raise ValueError("min_bytes must be 12 or more")
    scratch = ScratchDir(docs.sparkSession, "repeats")
    n_blocks = estimate_block_count(docs, block_bytes)
    blocks = _split_into_chunks(docs, min_bytes, n_blocks).groupBy("block")
    key_counter = DistributedKeyCounter(n_blocks // _BLOCKS_PER_BUCKET + 1)

    def extract_keys(chunks: pa.Table) -> np.ndarray:
        segments = _build_segments(chunks, min_bytes)
        return np.r_[segments.anchors, segments.digests]

    schema = ", ".join([STRINGS_SCHEMA, *map(" ".join, _BLOCK_COLUMN_TYPES.items())])
    blocks_with_counts = blocks.cogroup(key_counter.count(blocks, extract_keys))
    strings_df = blocks_with_counts.applyInArrow(
        _make_block_compactor(key_counter, min_bytes), schema
    )
    strings_df = scratch.write(strings_df, STRINGS_PER_FILE)

    repeats_df = SuffixSort(strings_df, min_bytes, scratch, range_size).repeated()
    spans_df = (
        strings_df.select("string", *_BLOCK_COLUMN_TYPES)
        .groupBy("string")
        .cogroup(repeats_df.groupBy("receiver"))
        .applyInArrow(
            _make_repeat_locator(min_bytes), "row_key binary, start long, end long"
        )
        .groupBy("row_key")
        .agg(merge_spans(collect_list(struct("start", "end"))).alias("removed"))
    )
    materialized_spans_df = ScratchDir(docs.sparkSession, "cuts").write(spans_df)
    scratch.release_all()
    return (
        docs.select(struct("*").alias("doc"), _row_key())
        .join(materialized_spans_df, "row_key", "left")
        .select(
            col("doc").withField("removed", coalesce("removed", array())).alias("doc")
        )
        .select("doc.*")
        .withColumn(
            "kept", replace_spans(text_or_empty(), col("removed"), "").cast("binary")
        )
    )


def _row_key() -> Column:
    composite_key = concat_ws(":", "doc_id", xxhash64("text"))
    return unhex(md5(composite_key)).alias("row_key")


def _split_into_chunks(docs: DataFrame, width: int, n_blocks: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, with each window in exactly one."""
    chunk_bytes = _WINDOWS_PER_PIECE + width - 1
    last_window_start = octet_length("text") - width
    offsets = sequence(
        lit(0), greatest(last_window_start, lit(0)), lit(_WINDOWS_PER_PIECE)
    )
    return (
        docs.filter(last_window_start >= 0)
        .select(
            _row_key(),
            col("text").cast("binary").alias("data"),
            offsets.alias("offsets"),
        )
        .select("row_key", "data", explode("offsets").alias("offset"))
        .withColumn("data", substring("data", col("offset") + 1, chunk_bytes))
        .withColumn("block", pmod(xxhash64("row_key", "offset"), lit(n_blocks)))
    )


def _build_segments(chunks: pa.Table, width: int) -> _Segments:
    """Return a block's segments, with ``starts`` relative to the block's first byte."""
    segment_batches, byte_offset = [], 0
    for batch in arrays.slice_by_bytes(chunks, "data", _CACHE_BYTES):
        data, bounds = arrays.flatten(batch["data"])
        segments = _split_at_minimizers(data, bounds, width)
        segment_batches.append(segments._replace(starts=segments.starts + byte_offset))
        byte_offset += len(data)
    return _Segments(*map(np.concatenate, zip(*segment_batches)))


def _split_at_minimizers(data: np.ndarray, bounds: np.ndarray, width: int) -> _Segments:
    """Split wherever the rightmost minimizer moves, so equal windows never share a segment.

    This keeps each segment short enough for its first and last hashed substrings to cover it.
    """
    hashes_per_window = width // 4
    anchors = hashes = arrays.window_hashes(data, width - hashes_per_window + 1)
    n_covered = 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered += step

    window_ends = bounds[1:] - width + 1
    is_boundary = np.append(anchors == hashes[hashes_per_window - 1 :], True)
    is_boundary[1:-1] |= anchors[1:] != anchors[:-1]
    is_boundary[bounds[:-1]] = is_boundary[window_ends] = True
    split_points = np.flatnonzero(is_boundary)
    is_within_chunk = (
        split_points[:-1]
        < window_ends[np.searchsorted(bounds, split_points[:-1], "right") - 1]
    )
    starts = split_points[:-1][is_within_chunk]
    n_windows = np.diff(split_points)[is_within_chunk]
    prefix_hashes = arrays.mix64(hashes[starts] + n_windows.astype(np.uint64))
    digests = prefix_hashes + hashes[starts + n_windows + hashes_per_window - 2]
    return _Segments(starts, n_windows, anchors[starts], digests)


def _make_block_compactor(key_counter: DistributedKeyCounter, width: int) -> Callable:
    """Return an Arrow UDF that compacts a block into a string of the windows that need sorting."""

    def compact_block(block_key: tuple, chunks: pa.Table, counts: pa.Table) -> pa.Table:
        data, bounds = arrays.flatten(chunks["data"])
        starts, n_windows, anchors, digests = _build_segments(chunks, width)
        totals, in_first_block = key_counter.look_up(counts, np.r_[digests, anchors])
        digest_counts, anchor_counts = np.split(totals, 2)
        may_share_anchor = (anchor_counts > digest_counts) | (
            digest_counts >= MAX_BLOCK_COUNT
        )
        owned_indices = np.flatnonzero(
            may_share_anchor & in_first_block[: len(digests)]
        )
        indices_to_sort = owned_indices[
            np.unique(digests[owned_indices], return_index=True)[1]
        ]

        def build_coverage_mask(
            selection: np.ndarray, trailing_bytes: int = 0
        ) -> np.ndarray:
            deltas = np.zeros(len(data) + 1, np.int32)
            deltas[starts[selection]] += 1
            deltas[starts[selection] + n_windows[selection] + trailing_bytes] -= 1
            return np.cumsum(deltas[:-1], dtype=np.int32) > 0

        sort_mask = build_coverage_mask(indices_to_sort, width - 1)
        row = String.of_bytes(
            data[sort_mask], build_coverage_mask(indices_to_sort)[sort_mask]
        ).to_row(block_key[0].as_py())
        block_metadata = [
            chunks["row_key"].to_pylist(),
            chunks["offset"].to_numpy(),
            bounds,
            np.packbits(build_coverage_mask(digest_counts > 1)).tobytes(),
            np.packbits(sort_mask).tobytes(),
        ]
        for name, value in zip(_BLOCK_COLUMN_TYPES, block_metadata):
            row = row.append_column(name, pa.array([value]))
        return row

    return compact_block


def _make_repeat_locator(width: int) -> Callable:
    """Return an Arrow UDF that maps a block's repeated windows to byte spans in its documents."""

    def locate_repeats(block_metadata: pa.Table, repeats: pa.Table) -> pa.Table:
        is_repeat, sort_mask = (
            np.unpackbits(arrays.flatten(block_metadata[name])[0]).view(bool)
            for name in ("is_copy", "is_sorted")
        )
        is_repeat[np.flatnonzero(sort_mask)[decode_messages(repeats, np.uint32)[1]]] = (
            True
        )
        edges = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
        bounds = block_metadata["bounds"][0].values.to_numpy()
        chunk_indices = np.searchsorted(bounds, edges[::2], "right") - 1
        shift = (
            block_metadata["offsets"][0].values.to_numpy()[chunk_indices]
            - bounds[chunk_indices]
        )
        return pa.table(
            {
                "row_key": block_metadata["row_keys"][0].values.take(chunk_indices),
                "start": edges[::2] + shift,
                "end": edges[1::2] + shift + width - 1,
            }
        )

    return locate_repeats
