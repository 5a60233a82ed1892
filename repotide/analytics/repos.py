"""Repo- and owner-level analytics across multiple history tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    grouping,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from repotide.feeds import POLL_KEY
from repotide.functions.dates import month_start
from repotide.functions.fields import extract_owner
from repotide.functions.numbers import percent, total
from repotide.operators.upsert import union_all

ACTIVITY_METRICS = ("commits", "views", "clones")
_EPSILON = 1e-9


def build_catalog_versions(catalog: DataFrame) -> DataFrame:
    """Compact catalog snapshots into SCD Type 2 versions with validity intervals."""
    snapshots = catalog.select(
        *POLL_KEY,
        "fork",
        col("stargazers_count").alias("stars"),
        col("open_issues_count").alias("open_issues"),
    ).distinct()
    tracked_values = struct("fork", "stars", "open_issues")
    by_time = Window.partitionBy("repo").orderBy("fetched_at")
    valid_to = lead("valid_from").over(Window.partitionBy("repo").orderBy("valid_from"))
    return (
        snapshots.withColumn(
            "differs", ~tracked_values.eqNullSafe(lag(tracked_values).over(by_time))
        )
        .withColumn("version", count_if("differs").over(by_time))
        .groupBy("repo", "version", "fork", "stars", "open_issues")
        .agg(F.min("fetched_at").alias("valid_from"), count("*").alias("n_polls"))
        .withColumn("valid_to", valid_to)
        .select(
            "repo", "valid_from", "valid_to", "fork", "stars", "open_issues", "n_polls"
        )
    )


def daily_activity(
    commits: DataFrame, views: DataFrame, clones: DataFrame, general: DataFrame
) -> DataFrame:
    """Combine daily commits, views and clones per repo, with forward-filled star counts."""
    activity = union_all([commits, views, clones]).withColumn("is_activity", lit(True))
    stars = general.dropna(subset="stars").select("date", "repo", "stars")
    running_window = (
        Window.partitionBy("repo")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([activity, stars])
        .repartition("repo")
        .groupBy("repo", "date")
        .agg(
            *_activity_totals(),
            F.max("stars").alias("stars"),
            F.max("is_activity").alias("is_activity"),
        )
        .withColumns(
            {
                "stars": last("stars", ignorenulls=True).over(running_window),
                "stars_date": F.max(when(isnotnull("stars"), col("date"))).over(
                    running_window
                ),
            }
        )
        .filter("is_activity")
        .select("date", "repo", *ACTIVITY_METRICS, "stars", "stars_date")
    )


def owner_rollup(commits: DataFrame, views: DataFrame, clones: DataFrame) -> DataFrame:
    """Aggregate activity by owner and month, with all subtotals.

    Levels that span months count a repo only in its first month, which avoids a distinct count.
    """
    first_month = F.min("month").over(Window.partitionBy("repo"))
    monthly = (
        union_all([commits, views, clones])
        .groupBy("repo", month_start("date").alias("month"))
        .agg(*_activity_totals())
        .withColumns(
            {"owner": extract_owner("repo"), "is_first": col("month") == first_month}
        )
    )
    by_owner = grouping("owner") == 0
    by_month = grouping("month") == 0
    level = (
        when(by_owner & by_month, "owner_month")
        .when(by_owner, "owner")
        .when(by_month, "month")
        .otherwise("all")
    )
    repo_count = when(by_month, count("*")).otherwise(count_if("is_first"))
    return (
        monthly.cube("owner", "month")
        .agg(level.alias("level"), *_activity_totals(), repo_count.alias("repos"))
        .select("level", "owner", "month", *ACTIVITY_METRICS, "repos")
    )


def monthly_stars(general: DataFrame) -> DataFrame:
    """Return each repo's month-end star count and its growth since the previous recorded month."""
    by_month = Window.partitionBy("repo").orderBy("month")
    previous_stars = lag("stars").over(by_month)
    return (
        general.dropna(subset="stars")
        .groupBy("repo", month_start("date").alias("month"))
        .agg(max_by("stars", "date").alias("stars"))
        .select(
            "*",
            lag("month").over(by_month).alias("previous_month"),
            (col("stars") - previous_stars).alias("gain"),
            percent(col("stars") - previous_stars, previous_stars).alias("growth_pct"),
        )
    )


def correlate_views_with_commits(commits: DataFrame, views: DataFrame) -> DataFrame:
    """Compute each repo's correlation and least-squares slope of daily views on daily commits.

    Missing days count as zeros but are never materialized as rows: the moments of the stored
    days are pooled with those of an all-zero sample.
    """
    tagged_dfs = [commits.withColumn("side", lit(0)), views.withColumn("side", lit(1))]
    daily = (
        union_all(tagged_dfs)
        .repartition("repo")
        .groupBy("repo", "date")
        .agg(
            total("commits").alias("x"),
            total("views").alias("y"),
            F.min("side").alias("low_side"),
            F.max("side").alias("high_side"),
        )
    )
    n_days = datediff(F.max("date"), F.min("date")) + 1
    n_stored = count("*")

    def co_moment(a: str, b: str) -> Column:
        return n_stored * (
            covar_pop(a, b) + avg(a) * avg(b) * (n_days - n_stored) / n_days
        )

    moments = daily.groupBy("repo").agg(
        n_days.alias("n_days"),
        *[co_moment(a, b).alias(a + b) for a, b in ("xx", "yy", "xy")],
        (F.min("low_side") < F.max("high_side")).alias("in_both"),
    )
    correlation = try_divide("xy", sqrt(col("xx") * col("yy")))
    return moments.filter("in_both").select(
        "repo",
        "n_days",
        _zero_if_negligible(correlation).alias("correlation"),
        _zero_if_negligible(try_divide("xy", "xx")).alias("views_per_commit"),
    )


def _activity_totals() -> list[Column]:
    return [total(name).alias(name) for name in ACTIVITY_METRICS]


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
