"""Sketch-based estimates across all repos, where exact aggregates would shuffle every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    size,
    when,
    xxhash64,
)

from repotide.analytics.repos import ACTIVITY_METRICS
from repotide.feeds import LOOKBACK_DAYS, POLL_KEY
from repotide.functions.dates import month_start, utc_day
from repotide.functions.fields import committed_at
from repotide.operators.derive import extract_referrer_snapshot
from repotide.operators.upsert import union_all

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_daily_distinct_commits(commits: DataFrame) -> DataFrame:
    """Estimate distinct commits and repos per day, ignoring duplicates across polls and forks."""
    return (
        commits.filter(committed_at().isNotNull())
        .groupBy(utc_day(committed_at()).alias("date"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_estimate(_hll_sketch("sha")).alias("commits"),
            hll_sketch_estimate(_hll_sketch("repo")).alias("repos"),
        )
    )


def build_active_repo_sketches(
    commits: DataFrame, views: DataFrame, clones: DataFrame
) -> DataFrame:
    """Build one mergeable HLL ``sketch`` per day of the repos with any commit, view or clone."""
    active = union_all([commits, views, clones]).filter(greatest(*ACTIVITY_METRICS) > 0)
    return active.groupBy("date").agg(_hll_sketch("repo").alias("sketch"))


def estimate_active_repos(sketches: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Estimate active repos per day and over a trailing window of ``days`` days."""
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(
            F.max(daily_estimate).alias("active_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"active_{days}d"),
        )
        .dropna(subset="active_1d")
    )


def estimate_view_quantiles(views: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily view counts across all repos, per month."""
    estimates = percentile_approx("views", list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_cols = [
        col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return (
        views.dropna(subset="views")
        .groupBy(month_start("date").alias("month"))
        .agg(count("*").alias("n_rows"), estimates.alias("estimates"))
        .select("month", "n_rows", *quantile_cols)
    )


def find_heavy_hitter_referrers(traffic: DataFrame, one_in: int = 100) -> DataFrame:
    """Find the sites that account for at least ``1 / one_in`` of all referred views.

    The counts are exact: once polls are deduplicated, a pre-aggregated sum per site costs
    no more than a sketch would.
    """
    responses = traffic.select(*POLL_KEY, "referrers").filter(size("referrers") > 0)
    site_views = (
        extract_referrer_snapshot(responses.distinct())
        .filter(col("site").isNotNull() & (col("views") > 0))
        .groupBy("site")
        .agg(F.sum("views").alias("views"))
    )
    with_total = site_views.withColumn(
        "total_views", site_views.agg(F.sum("views")).scalar()
    )
    return with_total.filter(col("views") >= col("total_views") / one_in)


def _hll_sketch(col_name: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return hll_sketch_agg(xxhash64(col_name), HLL_LG_CONFIG_K)
