"""Match each repo to another with a similar label set, using MinHash locality-sensitive hashing.

Repos with the same band of MinHash values share a bucket (Broder, 1997). Only one match is needed,
so each bucket picks one representative (the hub) and its members are compared only with that hub.
Each repo therefore generates at most one candidate pair per band, regardless of bucket size.

All joins are sort-merge joins. The intermediate tables grow with the number of repos, but compress
so well that Spark would underestimate their size and build them in memory for a broadcast join.
"""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    expr,
    inline,
    least,
    min_by,
    struct,
    xxhash64,
)

from repotide.operators.upsert import keep_latest_per_key
from repotide.runtime import materialize

N_HASHES = 64
# Narrow bands improve recall for isolated matches. Wide bands keep buckets small for common labels.
BAND_WIDTHS = (2,) * 8 + (3,) * 32 + (4,) * 40 + (5,) * 16
_EPSILON = 1e-9
_MEMBER_COLUMNS = ("repo", "n_labels", "parities")


def match_by_labels(
    history: DataFrame, threshold: float = 0.5, min_labels: int = 5
) -> DataFrame:
    """Find a ``match_repo`` per repo with exact Jaccard ``similarity`` >= ``threshold``, or null.

    Only repos with at least ``min_labels`` distinct labels are considered. The bands are tuned for
    thresholds of 0.5 and above; at 0.5, a few percent of repos with a true match are missed. Shared
    labels are counted with a join, so label sets are never collected into a single row.
    """
    repo_labels = materialize(
        history.select("repo", "label").dropna().distinct(), "labels-used"
    )
    signatures = materialize(
        compute_minhash_signatures(repo_labels).filter(col("n_labels") >= min_labels),
        "signatures",
    )
    similarity = col("count") / (col("both_sizes") - col("count"))
    symmetric_pairs = array(
        struct("repo", col("hub").alias("match_repo")),
        struct(col("hub").alias("repo"), col("repo").alias("match_repo")),
    )
    matches = (
        candidates(signatures, threshold)
        .join(repo_labels.hint("merge"), "repo")
        .join(
            repo_labels.toDF("hub", "label").hint("merge"),
            ["hub", "label"],
            "left_semi",
        )
        .groupBy("repo", "hub", "both_sizes")
        .count()
        .filter(similarity >= threshold)
        .select(inline(symmetric_pairs), similarity.alias("similarity"))
    )
    best_matches = keep_latest_per_key(matches, ["repo"], ["similarity"])
    return signatures.select("repo", "n_labels").join(
        best_matches.hint("merge"), "repo", "left"
    )


def compute_minhash_signatures(repo_labels: DataFrame) -> DataFrame:
    """Compute each repo's label count, MinHash signature and parity bitmap over 64 hash buckets."""
    minhash_sql = ", ".join(f"min(xxhash64({seed}, code))" for seed in range(N_HASHES))
    by_repo = repo_labels.select("repo", xxhash64("label").alias("code")).groupBy(
        "repo"
    )
    return by_repo.agg(
        count("*").alias("n_labels"),
        expr(f"array({minhash_sql})").alias("hashes"),
        expr("bit_xor(shiftleft(1L, int(code & 63)))").alias("parities"),
    )


def candidates(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return the ``(repo, hub)`` pairs that pass the size and parity filters, with ``both_sizes``."""
    rng = random.Random(0)
    bands = [sorted(rng.sample(range(N_HASHES), width)) for width in BAND_WIDTHS]
    buckets_sql = ", ".join(
        f"xxhash64({', '.join(f'hashes[{i}]' for i in band)})" for band in bands
    )
    members = signatures.select(
        *_MEMBER_COLUMNS, expr(f"explode(array({buckets_sql}))").alias("bucket")
    )
    hub = min_by(struct(*_MEMBER_COLUMNS), xxhash64("bucket", "repo")).alias("hub")
    bucket_hubs = (
        members.groupBy("bucket").agg(hub, count("*").alias("n")).filter("n > 1")
    )

    size_sum = col("n_labels") + col("hub.n_labels")
    min_symmetric_diff = bit_count(col("parities").bitwiseXOR(col("hub.parities")))
    max_overlap = least("n_labels", "hub.n_labels", (size_sum - min_symmetric_diff) / 2)
    return (
        # Materialize the hubs so that adaptive query execution can split skewed buckets.
        members.join(materialize(bucket_hubs, "hubs").hint("merge"), "bucket")
        .filter(col("repo") != col("hub.repo"))
        .filter(max_overlap >= size_sum * threshold / (1 + threshold) - _EPSILON)
        .select("repo", col("hub.repo").alias("hub"), size_sum.alias("both_sizes"))
        .distinct()
    )
