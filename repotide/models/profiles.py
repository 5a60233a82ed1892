"""Cluster repos into activity profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, greatest, lit, log1p

from repotide.analytics.repos import ACTIVITY_METRICS
from repotide.operators.upsert import union_all
from repotide.runtime import materialize


def cluster_repos_by_activity(
    commits: DataFrame, views: DataFrame, clones: DataFrame, k: int = 5, seed: int = 1
) -> DataFrame:
    """Return each repo's activity totals and its ``cluster``, using k-means on log-scaled totals.

    Clusters are numbered from least to most active. Negative counts are treated as 0.
    """
    sum_exprs = [
        F.sum(greatest(metric, lit(0))).alias(metric) for metric in ACTIVITY_METRICS
    ]
    totals = materialize(
        union_all([commits, views, clones]).groupBy("repo").agg(*sum_exprs), "profiles"
    )
    if totals.select(*ACTIVITY_METRICS).distinct().limit(2).count() < 2:
        return totals.withColumn("cluster", lit(0))
    features_df = totals.withColumn(
        "features", array_to_vector(array(*map(log1p, ACTIVITY_METRICS)))
    )
    model = KMeans(k=k, seed=seed, maxIter=40, tol=0.01).fit(features_df)

    cluster_activity = [
        (center.sum(), index) for index, center in enumerate(model.clusterCenters())
    ]
    ranks = lit(
        [sorted(cluster_activity).index(cluster) for cluster in cluster_activity]
    )
    cluster = get(ranks, "prediction").alias("cluster")
    return model.transform(features_df).select(*totals.columns, cluster)
