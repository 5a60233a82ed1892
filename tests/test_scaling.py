"""Scalability tests for data skew, long graph chains and physical plan shapes."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    format_string,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from repotide import datasets, feeds
from repotide.analytics.lineage import group_repos_by_lineage, detect_renames
from repotide.operators.derive import derive_dataset
from repotide.operators.graphs import connected_components, resolve_chains
from repotide.operators.scope import filter_to_polls
from repotide.operators.spread import (
    assign_range_buckets,
    prefilter_by_keys,
    salted_join,
    with_running_total,
)
from repotide.operators.upsert import deduplicate_batch, find_new_keys, upsert_sorted
from repotide.plans import estimates, issues, landing, polls, refresh, reports, trends
from repotide.runtime import new_scratch_path, session_settings
from repotide.schemas import LONG, make_schema
from repotide.sources.tables import read_polls, read_table
from tests.support import at, make_df, count_shuffled_and_written_rows, collect_rows

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_physical_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 101)
    return spark.range(20_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(90).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        plain_df = skewed.join(lookup_df, "key", how)
        salted_df = salted_join(
            skewed, lookup_df, ["key"], ["id"], how, rows_per_task=200
        )
        assert collect_rows(salted_df) == collect_rows(plain_df)
        assert (
            largest_partition_fraction(salted_df)
            < 0.3
            < 0.5
            < largest_partition_fraction(plain_df)
        )


def test_range_bucketed_running_total_matches_window_sum(spark, skewed):
    df = skewed.withColumn("value", col("id") % 7 - 2)
    expected_df = df.withColumn(
        "sum", F.sum("value").over(Window.partitionBy("key").orderBy("id"))
    )
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        bucketed_df = with_running_total(
            assign_range_buckets(df, ["id"]), "sum", "value", ["key"], ["id"]
        )
        assert bucketed_df.filter("key = 0").select("range").distinct().count() == 8
        assert collect_rows(bucketed_df.drop("range")) == collect_rows(expected_df)


def test_filter_to_polls_supports_aqe_skew_join(spark, skewed):
    activity_df = skewed.select(
        "id", col("key").alias("repo"), col("key").alias("fetched_at")
    )
    catalog_df = activity_df.select(
        "repo", "fetched_at", (col("repo") < 0).alias("fork")
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with session_settings(spark, CLUSTER_LIKE_SETTINGS | low_skew_thresholds):
        filtered_df = filter_to_polls(activity_df, catalog_df)
        assert len(filtered_df.collect()) == 20_000
        assert "skew=true" in get_physical_plan(filtered_df)


def test_prefilter_by_large_batch_shuffles_small_bitmap_without_false_negatives(spark):
    key = nullif("id", lit(0)).alias("key")
    batch_df, df = (
        spark.range(n, numPartitions=1).select(key) for n in (200_000, 400_000)
    )
    filtered_df = prefilter_by_keys(df, batch_df, ["key"])
    shuffled_count, _ = count_shuffled_and_written_rows(spark, filtered_df.count)
    assert shuffled_count < 20_000
    assert filtered_df.filter("key IS NULL OR key < 200000").count() == 200_000
    assert filtered_df.count() < 240_000


@pytest.mark.parametrize("dataset", datasets.ALL, ids=datasets.NAMES)
def test_polls_are_not_broadcast_even_when_files_are_small(spark, awkward_dir, dataset):
    batch_df = derive_dataset(read_polls(spark, awkward_dir, [dataset]), dataset)
    assert "Broadcast" not in get_physical_plan(batch_df)


def test_find_new_keys_does_not_broadcast_history(spark):
    existing_row = ("a", None, 1)
    new_row = ("a", None, 2)
    history_df = make_df(spark, datasets.LABELS, existing_row)
    batch_df = make_df(spark, datasets.LABELS, existing_row, new_row, new_row)
    new_keys_df = find_new_keys(history_df, batch_df, datasets.LABELS.key)
    assert collect_rows(new_keys_df) == [new_row]
    assert "LeftAnti, BuildRight" not in get_physical_plan(new_keys_df)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1400)]
    edges += [(rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(200)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        make_df(spark, make_schema(a=LONG, b=LONG), *edges)
    )
    groups = (
        components_df.groupBy("component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    )
    assert sorted(sorted(g.nodes) for g in groups) == sorted(
        map(sorted, set(component_by_node.values()))
    )


def test_resolve_chains_reaches_terminal_node(spark):
    links_df = spark.range(100).selectExpr("id AS node", "id + 1 AS next")
    assert collect_rows(resolve_chains(links_df)) == [
        (n, 100, 100 - n) for n in range(100)
    ]


def test_commit_shared_by_many_repos_avoids_pairwise_join(spark):
    """A pairwise self-join of these repos would produce 3.6 billion rows."""
    commits_df = spark.range(60_000).select(
        format_string("org/%05d", "id").alias("repo"),
        when(col("id") < 30_000, at(1)).otherwise(at(2)).alias("fetched_at"),
        lit("root").alias("sha"),
    )
    groups_df = (
        group_repos_by_lineage(commits_df).groupBy("group_repo", "group_size").count()
    )
    assert collect_rows(groups_df) == [("org/00000", 60_000, 60_000)]
    successors_df = detect_renames(commits_df, commits_df).groupBy("successor").count()
    assert collect_rows(successors_df) == [("org/30000", 30_000), (None, 30_000)]


def test_commit_and_view_scans_prune_unused_columns(spark, sample_dir):
    tables = read_polls(spark, sample_dir, datasets.ALL)
    commits_plan = get_physical_plan(derive_dataset(tables, datasets.COMMITS))
    assert "commit:struct<committer:struct<date:timestamp>>>" in commits_plan
    views_plan = get_physical_plan(derive_dataset(tables, datasets.VIEWS))
    assert (
        "views:array" in views_plan
        and "clones" not in views_plan
        and "referrers" not in views_plan
    )


def test_upsert_deduplicates_batch_map_side_and_shuffles_history_once(
    spark, sample_dir
):
    views = datasets.VIEWS
    batch_df = derive_dataset(read_polls(spark, sample_dir, [views]), views)
    assert "row_number(), 1, Partial" in get_physical_plan(
        deduplicate_batch(batch_df, views.key)
    )
    history_df = read_table(spark, sample_dir, views)
    assert (
        get_physical_plan(upsert_sorted(history_df, history_df, views.key)).count(
            "Exchange"
        )
        == 1
    )


def test_referrers_are_not_reshuffled_after_explode(spark, awkward_dir):
    dataset = datasets.REFERRERS
    batch_df = derive_dataset(read_polls(spark, awkward_dir, [dataset]), dataset)
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        assert (
            get_physical_plan(deduplicate_batch(batch_df, dataset.key)).count(
                "Exchange"
            )
            == 2
        )


def test_landed_payload_is_parsed_once_with_feed_schema(spark, sample_dir):
    plan = get_physical_plan(landing.scan_pulls(spark, sample_dir))
    assert plan.count("StructField(number,LongType") == 1
    assert "Exchange" not in plan
    assert f"EqualTo(entity,{feeds.PULLS.name})" in plan


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_heavy_referrers,
        estimates.daily_referrer_visits,
        issues.current_label_counts,
        issues.issue_backlog_flow,
        issues.label_pairs,
        polls.late_and_vanished_commits,
        polls.poll_completeness,
        polls.reconcile_recent_activity,
        refresh.derive_poll_datasets,
        reports.commit_share_dense,
        trends.commit_streaks,
        trends.referrer_monthly_ranks,
        trends.view_spikes,
        trends.weekly_commit_leaders,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_or_python_udf(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "Python")
    )


def test_scratch_path_requires_shared_storage_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=mock_context
    )
    assert new_scratch_path(mock_session, "x").startswith("/shared/repotide-x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=mock_context), "x")
