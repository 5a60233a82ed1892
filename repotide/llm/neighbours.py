"""Approximate maximum inner product search using an LSH forest.

The LSH forest (Bawa, Condie and Ganesan, 2005) hashes vectors by the signs of random projections.
It uses the adaptive stopping rule of Aumüller, Christiani, Pagh and Vesterli (2019), so the recall
guarantee holds for any data size or distribution: easy queries stop at long hash prefixes, and
hard ones continue to shorter prefixes.

Vectors are hash-partitioned into shards of bounded size, each with its own forest. Every query
block is run against every shard, and the results are merged. No table is broadcast or collected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from repotide.llm import arrays
from repotide.operators.spread import top_k_per_group

_HASH_BITS = 32
_MIN_SHARDS = 3
_MIN_QUERY_BLOCKS = 2
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

_ScoredCandidates = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. ``recall`` is the minimum probability of finding each true neighbour.
    ``block_rows`` is the number of vectors, and of queries, per task."""

    n_trees: int = 96
    recall: float = 0.92
    block_rows: int = 50_000
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the exact inner product in
    double precision, and ties go to the smaller id. A query never matches its own id or a vector
    of a different dimension. Rows with a null id are ignored, as are vectors that are null, all
    zero, or contain a null or non-finite value. Rows with the same id and dimension are
    deduplicated, keeping the lexicographically smallest vector.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_shards = max(_MIN_SHARDS, math.ceil(vectors.count() / settings.block_rows))
    n_blocks = max(_MIN_QUERY_BLOCKS, math.ceil(queries.count() / settings.block_rows))
    n_sure = _per_shard_k(k, n_shards)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return _HITS_SCHEMA.empty_table()
        forest = LshForest(
            *_limit_duplicate_vectors(*_to_deduplicated_matrix(shard), k + 1), settings
        )
        query_ids, query_matrix = _to_deduplicated_matrix(query_block)
        hits = [
            forest.search(query, query_id, k, n_sure)
            for query_id, query in zip(query_ids, query_matrix)
        ]
        ids, scores = map(np.concatenate, zip(*hits))
        hit_query_ids = np.repeat(query_ids, [len(hit_ids) for hit_ids, _ in hits])
        return pa.table([hit_query_ids, ids, scores], _HITS_SCHEMA)

    group_cols = ["n_dimensions", "shard", "block"]
    query_blocks = queries.withColumn("shard", _explode_buckets(n_shards)).withColumn(
        "block", _hash_bucket(n_blocks)
    )
    vector_shards = vectors.withColumn("shard", _hash_bucket(n_shards)).withColumn(
        "block", _explode_buckets(n_blocks)
    )
    hits = (
        query_blocks.groupBy(*group_cols)
        .cogroup(vector_shards.groupBy(*group_cols))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    top_hits = top_k_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


class LshForest:
    """LSH index that stores each tree as a sorted array of hashes, so a prefix maps to a range.

    Candidates are first scored in single precision, with the query and the longest vector scaled
    to unit norm. Those within rounding error of the top ``k`` are then rescored exactly.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> None:
        self._ids = ids
        self._points = vectors
        self._settings = settings
        self._scaled = _scaled(vectors)
        shape = (settings.n_trees * _HASH_BITS, vectors.shape[1])
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        self._tree_prefixes = np.arange(settings.n_trees, dtype=np.int64) << _HASH_BITS
        self._keys = np.empty(settings.n_trees * len(ids), np.int64)
        self._members = np.empty(len(self._keys), np.int32)
        for tree, planes in enumerate(np.split(self._planes, settings.n_trees)):
            hashes = _pack_sign_bits(self._scaled @ planes.T)
            tree_slice = slice(tree * len(ids), (tree + 1) * len(ids))
            self._members[tree_slice] = order = arrays.radix_argsort(hashes)
            self._keys[tree_slice] = self._tree_prefixes[tree] | hashes[order]

    def search(
        self, query: np.ndarray, own_id: int, k: int, n_sure: int
    ) -> _ScoredCandidates:
        """Return the top ``k`` ids and scores. Recall is guaranteed for the first ``n_sure``."""
        indices, approx_scores = self.candidates(query, own_id, k, n_sure)
        if len(indices) > k:
            tolerance = 2 * (len(query) + 2) * np.finfo(np.float32).eps
            indices = indices[
                approx_scores >= np.partition(approx_scores, -k)[-k] - tolerance
            ]
        ids = self._ids[indices]
        scores = np.einsum("ij,j->i", self._points[indices], query)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def candidates(
        self, query: np.ndarray, own_id: int, k: int, n_sure: int
    ) -> _ScoredCandidates:
        """Return candidate indices and their approximate scores.

        Ascends all trees in lockstep from the longest prefix match, scoring each vector only once.
        """
        unit_query = _scaled(query)
        keys = self._tree_prefixes | _pack_sign_bits(self._planes @ unit_query)
        low = high = np.searchsorted(self._keys, keys)
        is_seen = self._ids == own_id
        indices = np.empty(0, np.int64)
        scores = np.empty(0, np.float32)
        for depth in range(self._longest_match(keys, low), -1, -1):
            width = 1 << _HASH_BITS - depth
            min_keys = keys & -width
            new_low, new_high = map(
                self._keys.searchsorted, (min_keys, min_keys + width)
            )
            if depth and (new_high - new_low).sum() < k + len(keys):
                continue
            starts = np.concatenate([new_low, high])
            ends = np.concatenate([low, new_high])
            low = new_low
            high = new_high
            was_seen = is_seen.copy()
            is_seen[self._members.take(arrays.concat_ranges(starts, ends - starts))] = (
                True
            )
            new_indices = np.flatnonzero(is_seen != was_seen)
            indices = np.concatenate([indices, new_indices])
            scores = np.concatenate(
                [scores, self._scaled.take(new_indices, 0) @ unit_query]
            )
            if len(scores) >= k and self._has_met(
                np.partition(scores, -n_sure)[-n_sure], depth
            ):
                break
        return indices, scores

    def _longest_match(self, keys: np.ndarray, positions: np.ndarray) -> int:
        adjacent_keys = self._keys.take([positions - 1, positions], mode="clip")
        return max(0, _HASH_BITS - int((adjacent_keys ^ keys).min()).bit_length())

    def _has_met(self, score: float, depth: int) -> bool:
        """Return whether the recall target is met for a vector with this scaled score.

        The vector must share a ``depth``-bit prefix with the query in some tree with probability
        at least ``recall``. A positive scaled score is a lower bound on the cosine similarity. A
        negative one gives no upper bound on the angle.
        """
        bit_collision_prob = (
            1 - math.acos(min(score, 1.0)) / math.pi if score > 0 else 0.0
        )
        return (
            1 - (1 - bit_collision_prob**depth) ** self._settings.n_trees
            >= self._settings.recall
        )


def _scaled(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max()
    return (vectors / np.linalg.norm(vectors, axis=-1).max()).astype(np.float32)


def _pack_sign_bits(projections: np.ndarray) -> np.ndarray:
    return np.packbits(projections > 0).view(">u4").astype(np.int64)


def _per_shard_k(k: int, n_shards: int) -> int:
    """Return the 99th percentile of the ``k``-th true neighbour's rank within its shard."""
    shard_prob = 1 / n_shards
    pmf = (1 - 1 / n_shards) ** (k - 1)
    cdf = 0.0
    for rank in range(1, k):
        cdf += pmf
        if cdf >= 0.99:
            return rank
        pmf *= (k - rank) / rank * shard_prob / (1 - shard_prob)
    return k


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    ).select(col("vec_id").cast("long"), vector, size(vector).alias("n_dimensions"))


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _to_deduplicated_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each.

    The result does not depend on the input row order.
    """
    all_ids = rows["vec_id"].to_numpy()
    vectors = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    ids, selected_rows, counts = np.unique(
        all_ids, return_index=True, return_counts=True
    )
    duplicate_rows = np.flatnonzero(np.isin(all_ids, ids[counts > 1]))
    duplicate_rows = duplicate_rows[np.lexsort(vectors[duplicate_rows].T[::-1])]
    selected_rows[counts > 1] = duplicate_rows[
        np.unique(all_ids[duplicate_rows], return_index=True)[1]
    ]
    return ids, vectors[selected_rows].astype(np.float64)


def _limit_duplicate_vectors(ids: np.ndarray, vectors: np.ndarray, max_copies: int):
    """Keep at most ``max_copies`` of each vector.

    Identical vectors tie on score, so only those with the smallest ids can ever be returned.
    """
    as_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}")[:, 0]
    order = np.argsort(as_bytes, kind="stable")
    duplicate_ranks = arrays.concat_ranges(
        0, np.diff(arrays.run_bounds(as_bytes[order]))
    )
    selected_rows = order[duplicate_ranks < max_copies]
    return ids[selected_rows], vectors[selected_rows]
