"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each prefix shingle maps to a blocking key, its *hub*: the minimum hash of the nodes that
   contain it. Similar nodes share a prefix shingle and therefore a hub, and a node is shuffled
   once per hub rather than once per shingle. A positional filter prunes the node if the shingle
   comes too late in its ordering to reach the threshold, as with pages that share a template.
3. The nodes of each hub are partitioned into *tiles* of bounded size, and a task joins two tiles
   by traversing their signature trees together.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from repotide.llm import arrays
from repotide.llm.scratch import ScratchDir
from repotide.llm.shingles import build_shingle_sets
from repotide.llm.signature_tree import Links, Signatures
from repotide.operators.graphs import connected_components
from repotide.runtime import materialize


@dataclass(frozen=True)
class TaskSizes:
    """Average amount of data a task holds at a time. These settings do not affect results."""

    block_bytes: int = arrays.BLOCK_BYTES
    tile_nodes: int = 256
    tile_shingles: int = 250_000


class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have similarity at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width``
    words forms a single shingle. A null or blank text has no shingles and is never linked. All
    rows are included, even those with a null or duplicate ``doc_id``, which may be of any
    orderable type. Other columns are ignored. Shingles are compared by their 64-bit hashes.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        sizes: TaskSizes = TaskSizes(),
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._sizes = sizes
        self._scratch = ScratchDir(docs.sparkSession, "jaccard")
        shingle_sets = build_shingle_sets(
            docs, width, self._threshold, sizes.block_bytes
        )
        self._sets = self._scratch.write(shingle_sets)
        self._members = self._scratch.write(self._hub_members())

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the minimum id in the row's connected component.

        Two passes avoid comparing all pairs in a large cluster of near-duplicates. The first joins
        adjacent tiles, which connects most of the cluster. The second joins only the nodes outside
        a hub's largest component with all of its tiles, so no link between components is missed.
        """
        members = self._with_tiles(self._members.withColumn("is_open", lit(True)))
        tile, n_tiles = col("tile"), col("n_tiles")
        adjacent_tiles = sequence(
            greatest(tile - 1, lit(0)), least(tile + 1, n_tiles - 1)
        )
        edges = self._spanning_edges(members, adjacent_tiles)
        labels = self._scratch.write(connected_components(edges))

        retiled_members = self._with_tiles(
            self._mark_strays(members.filter(n_tiles > 2), labels)
        )
        extra_edges = self._spanning_edges(retiled_members, _partner_tiles())
        if not extra_edges.isEmpty():
            labels = self._scratch.write(connected_components(edges.union(extra_edges)))

        docs = self._docs().filter("node IS NOT NULL").join(labels, "node", "left")
        grouped = docs.withColumn("node", coalesce("component", "node")).drop(
            "component"
        )
        return self._with_least_id(self._scratch.write(grouped), "component_id")

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` for each row.

        ``class_id`` is the minimum id among documents with the same shingle set.
        """
        return self._with_least_id(self._docs().filter("node IS NOT NULL"), "class_id")

    def pairs(self) -> DataFrame:
        """Return each linked pair of ``classes`` once, as ``(class_a, class_b, similarity)``."""
        members = self._with_tiles(self._members.withColumn("is_open", lit(True)))
        schema = "a binary, b binary, similarity double"
        links = self._join_tiles(members, _partner_tiles(), _to_edge_table, schema)
        min_ids = self._least_ids(self._docs())
        return (
            links.join(min_ids.toDF("a", "id_a"), "a")
            .join(min_ids.toDF("b", "id_b"), "b")
            .select(
                least("id_a", "id_b").alias("class_a"),
                greatest("id_a", "id_b").alias("class_b"),
                "similarity",
            )
            .distinct()
        )

    def link_counts(self) -> DataFrame:
        """Return ``classes`` plus ``n_links``, the number of other rows linked to each row."""
        classes = self._scratch.write(self.classes())
        sizes = self._scratch.write(
            classes.filter("n_shingles > 0").groupBy("class_id").count()
        )
        symmetrize_expr = (
            "stack(2, class_a, class_b, class_b, class_a) AS (class_id, other)"
        )
        neighbours = (
            self.pairs()
            .selectExpr(symmetrize_expr)
            .join(sizes.toDF("other", "count"), "other")
        )
        sizes_by_class = sizes.unionByName(neighbours.drop("other")).groupBy("class_id")
        counts = self._scratch.write(
            sizes_by_class.agg((F.sum("count") - 1).alias("n_links"))
        )
        return classes.join(counts, "class_id", "left").fillna(0, "n_links")

    def release(self) -> None:
        """Release the intermediate tables. Unmaterialized results cannot be read afterwards."""
        self._scratch.release_all()

    def _docs(self) -> DataFrame:
        return self._sets.select("doc_id", "n_shingles", "node")

    def _least_ids(self, docs: DataFrame) -> DataFrame:
        return self._scratch.write(
            docs.groupBy("node").agg(F.min("doc_id").alias("least"))
        )

    def _with_least_id(self, grouped: DataFrame, output_col: str) -> DataFrame:
        singletons = (
            self._docs().filter("node IS NULL").withColumn("least", col("doc_id"))
        )
        with_min_id = grouped.join(self._least_ids(grouped), "node")
        rows = with_min_id.unionByName(singletons)
        return rows.select("doc_id", "n_shingles", col("least").alias(output_col))

    def _hub_members(self) -> DataFrame:
        """Return each hub's nodes after positional filtering (Xiao, Wang, Lin and Yu, 2008).

        Two sets only need to be compared at their first common shingle, before which they share
        nothing. The overlap is therefore at most a set's remaining shingles, and the union is at
        least its own size plus the number of preceding shingles in the other set.
        """
        postings = self._sets.select(
            "node",
            "n_shingles",
            "n_unique",
            posexplode("prefix").alias("index", "shingle"),
        )
        node_hash = xxhash64("node")
        position = col("n_unique") + col("index")
        hubs = self._scratch.write(
            postings.groupBy("shingle")
            .agg(
                F.min(node_hash).alias("hub"),
                F.max(node_hash).alias("other"),
                F.min(position).alias("least_passed"),
            )
            .filter("hub != other")
            .drop("other")
        )
        max_overlap = col("n_shingles") - position
        min_union = col("n_shingles") + col("least_passed")
        is_candidate = (
            max_overlap * self._threshold.denominator
            >= min_union * self._threshold.numerator
        )
        members = postings.join(hubs, "shingle").filter(is_candidate)
        return members.select("hub", "node", "n_shingles").distinct()

    def _with_tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition each hub's members into ``n_tiles`` tiles.

        Members with ``is_open`` set go to the first ``n_open`` tiles.
        """
        load = greatest(
            col("n_shingles") / self._sizes.tile_shingles,
            lit(1 / self._sizes.tile_nodes),
        )

        def count_tiles(condition: Column) -> Column:
            return ceil(F.sum(when(condition, least(load, lit(1.0))).otherwise(0.0)))

        is_open = col("is_open")
        n_open = col("n_open")
        members = members.select("hub", "node", "n_shingles", "is_open")
        hubs = members.groupBy("hub").agg(
            count_tiles(is_open).alias("n_open"),
            (count_tiles(is_open) + count_tiles(~is_open)).alias("n_tiles"),
        )
        member_hash = xxhash64("hub", "node")
        closed_tile = n_open + pmod(member_hash, col("n_tiles") - n_open)
        tile = when(is_open, pmod(member_hash, n_open)).otherwise(closed_tile)
        hubs = self._scratch.write(hubs.filter(n_open > 0))
        return members.join(hubs, "hub").withColumn("tile", tile)

    def _mark_strays(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Set ``is_open`` only for members outside their hub's largest component."""
        labelled = self._scratch.write(
            members.join(labels, "node", "left").select(
                "hub",
                "node",
                "n_shingles",
                coalesce("component", "node").alias("component"),
            )
        )
        sizes = labelled.groupBy("hub", "component").count()
        largest = F.max(struct("count", "component"))["component"].alias("largest")
        largest_by_hub = self._scratch.write(sizes.groupBy("hub").agg(largest))
        return labelled.join(largest_by_hub, "hub").withColumn(
            "is_open", expr("component != largest")
        )

    def _spanning_edges(self, members: DataFrame, partners: Column) -> DataFrame:
        edges = self._join_tiles(
            members, partners, _to_spanning_edge_table, "a binary, b binary"
        )
        return self._scratch.write(edges)

    def _join_tiles(
        self,
        members: DataFrame,
        partners: Column,
        to_table: Callable[[pa.ChunkedArray, Links], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join each tile with its ``partners`` and convert each pair's links with ``to_table``."""
        threshold = self._threshold

        def join_tile_pair(key: tuple, rows: pa.Table) -> pa.Table:
            return to_table(
                rows["node"],
                _find_links(rows, key[1].as_py(), key[2].as_py(), threshold),
            )

        shingle_sets = self._sets.filter("node IS NOT NULL").select("node", "shared")
        return (
            members.join(shingle_sets.dropDuplicates(["node"]), "node")
            .select(
                "hub",
                "tile",
                "node",
                "n_shingles",
                "shared",
                explode(partners).alias("to"),
            )
            .withColumns({"low": least("tile", "to"), "high": greatest("tile", "to")})
            .groupBy("hub", "low", "high")
            .applyInArrow(join_tile_pair, schema)
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each ``JaccardJoin`` component.

    Documents are dropped only because of their text, never because of a null or duplicate id. Null
    ids sort last, and ties are broken by a hash of the text. Rows with the same id and text are
    treated as one document and deduplicated to a single row.
    """
    doc_key = struct(
        isnull("doc_id").alias("lacks_id"), "doc_id", xxhash64("text").alias("digest")
    ).alias("doc_id")
    jaccard_join = JaccardJoin(docs.select(doc_key, "text"), width, threshold)
    representatives = jaccard_join.components().filter("doc_id = component_id")
    retained_ids = materialize(representatives.select("doc_id"), "keepers")
    jaccard_join.release()
    # Duplicates are merged before the shuffle, and the join reuses its partitioning and sort order.
    # That requires identical key types, hence the cast: materialized fields are all nullable.
    join_key = doc_key.cast(retained_ids.schema["doc_id"].dataType).alias("doc_id")
    canonical_row = min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    deduplicated = (
        docs.select(join_key, struct("*").alias("row"))
        .groupBy("doc_id")
        .agg(canonical_row)
    )
    return deduplicated.join(retained_ids.hint("merge"), "doc_id", "left_semi").select(
        "row.*"
    )


def _partner_tiles() -> Column:
    """Return the tiles to join with: all tiles in the hub if ``is_open``, else the open ones."""
    n_partners = when(col("is_open"), col("n_tiles")).otherwise(col("n_open"))
    return sequence(lit(0), n_partners - 1)


def _find_links(
    rows: pa.Table, low_tile: int, high_tile: int, threshold: Fraction
) -> Links:
    tiles = rows["tile"].to_numpy()
    sides = [np.flatnonzero(tiles == tile) for tile in {low_tile, high_tile}]
    batches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if all(map(len, sides)):
        tokens, bounds = arrays.flatten(rows["shared"], np.uint64)
        signatures = Signatures(tokens, bounds, rows["n_shingles"].to_numpy())
        trees = [signatures.tree(side) for side in sides]
        batches += signatures.links(trees[0], trees[-1], threshold)
    return tuple(map(np.concatenate, zip(*batches)))


def _to_edge_table(nodes: pa.ChunkedArray, links: Links) -> pa.Table:
    a, b, similarity = links
    return pa.table({"a": nodes.take(a), "b": nodes.take(b), "similarity": similarity})


def _to_spanning_edge_table(nodes: pa.ChunkedArray, links: Links) -> pa.Table:
    """Return one edge per non-root node, joining it to the root of its task-local component."""
    a, b, _ = links
    roots = np.arange(len(nodes))
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes.take(roots[non_roots]), "b": nodes.take(non_roots)})
