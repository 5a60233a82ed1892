"""Tests that sketch-based estimates stay within their error bounds."""

import pytest
from pyspark.sql.functions import col, lit, struct

from repotide.analytics.estimates import QUANTILES, estimate_daily_distinct_commits
from repotide.plans import estimates, estimates_sql
from tests.support import at, sort_rows, collect_rows, run_sql


def assert_within_five_percent(df, sql, data_dir):
    estimated = collect_rows(df)
    exact = sort_rows(run_sql(sql, data_dir))
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[1:] == pytest.approx(exact_row[1:], rel=0.05)


def test_distinct_commits_per_day(spark, any_dir):
    result = estimates.approx_distinct_commits(spark, any_dir)
    assert_within_five_percent(result, estimates_sql.EXACT_COMMITS_PER_DAY, any_dir)


def test_active_repos_from_stored_sketches(spark, any_dir):
    result = estimates.approx_active_repos(spark, any_dir)
    assert_within_five_percent(result, estimates_sql.EXACT_ACTIVE_REPOS, any_dir)


def test_sketch_stays_accurate_at_high_cardinality(spark):
    commits = spark.range(1_000_000).select(
        (col("id") % 400_000).cast("string").alias("sha"),
        lit("").alias("repo"),
        struct(struct(lit(at(1)).alias("date")).alias("committer")).alias("commit"),
    )
    (result,) = collect_rows(
        estimate_daily_distinct_commits(commits), "n_rows", "commits", "repos"
    )
    assert result == (1_000_000, pytest.approx(400_000, rel=0.03), 1)


def test_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    sql = """SELECT date_trunc('month', date)::DATE, list(views)
             FROM hist_views WHERE views IS NOT NULL GROUP BY ALL"""
    values_by_month = dict(run_sql(sql, any_dir))
    for month, n_rows, *estimated in collect_rows(
        estimates.approx_view_quantiles(spark, any_dir)
    ):
        values = values_by_month.pop(month)
        assert n_rows == len(values)
        for q, estimate in zip(QUANTILES.values(), estimated, strict=True):
            assert estimate in values
            assert sum(v < estimate for v in values) <= (q + 0.005) * n_rows + 1
            assert sum(v <= estimate for v in values) >= (q - 0.005) * n_rows - 1
    assert not values_by_month
