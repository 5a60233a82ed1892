"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage. This truncates lineage, tolerates executor
loss, and leaves plain scans on both sides of each join so that adaptive query execution can split
the skewed partitions caused by high-degree nodes.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from repotide.functions.numbers import zero_if_null
from repotide.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edges ``(a, b)`` a ``component``, identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into its
    neighbour with the smallest hash, which shrinks any graph by a constant factor per iteration.
    """
    mappings = []
    for seed in count():
        mapping = materialize(_find_min_neighbours(edges, seed), "merges")
        mappings.append(mapping)
        edges = materialize(_contract_edges(edges, mapping), "edges")
        if edges.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_components = components.toDF("component", "final")
        components = mapping.join(final_components, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow acyclic ``(node, next)`` links to find each node's root (``end``) and depth (``hops``).

    Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    first_hop = links.select("node", col("next").alias("end"), lit(1).alias("hops"))
    paths = materialize(first_hop, "chains")
    while True:
        next_paths = paths.toDF("end", "further", "more_hops")
        if paths.join(next_paths, "end", "left_semi").isEmpty():
            return paths
        extended_paths = paths.join(next_paths, "end", "left").select(
            "node",
            coalesce("further", "end").alias("end"),
            (col("hops") + zero_if_null("more_hops")).alias("hops"),
        )
        paths = materialize(extended_paths, "chains")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def with_hash_rank(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    return (
        edges.withColumn("least", least(with_hash_rank("a"), with_hash_rank("b")))
        .select(explode(array("a", "b")).alias("node"), "least")
        .groupBy("node")
        .agg(F.min("least")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
