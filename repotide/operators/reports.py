"""Aggregations over the history tables that feed the report charts.

A history table has one row per repo and day, so a window partitioned by repo is bounded by the
number of days. A single date can contain every repo, so no operation here processes all rows
for a date in one task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    posexplode,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from repotide.functions.numbers import percent, total
from repotide.operators.spread import assign_range_buckets, with_running_total

TOP_SITES = 10
ROOT_NODE = "Repositories"
MIXED_CATEGORY = "(?)"

# Chart colors for the most common labels.
LABEL_COLORS = {
    "bug": "#d62728",
    "documentation": "#1f77b4",
    "enhancement": "#b3f0ff",
    "help wanted": "#068B0D",
    "good first issue": "#863DC2",
    "question": "#e377c2",
    "wontfix": "#ffffff",
    "duplicate": "#7f7f7f",
    "unlabeled": "#000000",
}


def commit_distribution(history: DataFrame) -> DataFrame:
    """Sum commits per date and repo, treating null as 0. Drop rows with a null date or repo."""
    valid_df = history.dropna(subset=["date", "repo"])
    return valid_df.groupBy("date", "repo").agg(total("commits").alias("commits"))


def commit_stack(history: DataFrame) -> DataFrame:
    """Compute each repo's lower and upper bounds in the daily stacked bar chart.

    The stacking order is the same for every date: by each repo's first date, then by name.
    """
    order_cols = ["since", "repo"]
    repos = assign_range_buckets(
        history.groupBy("repo").agg(F.min("date").alias("since")), order_cols
    )
    daily_commits = commit_distribution(history.repartition("repo")).join(repos, "repo")
    stacked = with_running_total(
        daily_commits, "stack_high", "commits", ["date"], order_cols
    )
    stack_low = col("stack_high") - col("commits")
    return stacked.select(
        "date", "repo", "commits", stack_low.alias("stack_low"), "stack_high"
    )


def commit_share(history: DataFrame) -> DataFrame:
    """Compute each repo's percentage of total commits per date."""
    return _with_daily_share(
        commit_distribution(history), _sum_commits_by_date(history)
    )


def compute_dense_commit_share(history: DataFrame) -> DataFrame:
    """Compute ``commit_share`` for a stacked area chart, zero-filling missing repo/date pairs.

    Only dates present for at least one repo are filled. Gaps are filled within each repo's
    partition, so the large result is never shuffled.
    """
    daily_totals = _sum_commits_by_date(history)
    all_dates = daily_totals.agg(collect_list("date")).scalar()
    missing_points = transform(
        array_except("calendar", "points.date"),
        lambda date: struct(date.alias("date"), lit(0).cast("long").alias("commits")),
    )
    dense_df = (
        commit_distribution(history.repartition("repo"))
        .groupBy("repo")
        .agg(collect_list(struct("date", "commits")).alias("points"))
        .withColumn("calendar", all_dates)
        .select("repo", inline(concat("points", missing_points)))
    )
    return _with_daily_share(dense_df, daily_totals)


def sort_series(points: DataFrame) -> DataFrame:
    """Repartition by repo and sort each repo's points by date for plotting."""
    return points.repartition("repo").sortWithinPartitions("repo", "date")


def view_lines(history: DataFrame) -> DataFrame:
    """Return the stored view counts, numbered in date order within each repo."""
    point_no = (
        row_number().over(Window.partitionBy("repo").orderBy("date")).cast("long")
    )
    return sort_series(history).select(
        "date", "repo", "views", point_no.alias("point_no")
    )


def cumulative_clone_count(series_col: str = "repo") -> Column:
    """Return the running clone total per series. A null count yields null and adds nothing."""
    window = (
        Window.partitionBy(series_col)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return when(col("clones").isNotNull(), F.sum("clones").over(window))


def cumulative_clones(history: DataFrame) -> DataFrame:
    """Compute the running total of clones per repo."""
    points = sort_series(history.select("date", "repo", "clones"))
    return points.withColumn("cum_clones", cumulative_clone_count())


def sum_views_by_site(history: DataFrame, latest_only: bool = False) -> DataFrame:
    """Sum views per site across all repos.

    Each snapshot holds 14-day totals, so summing overlapping snapshots counts a visit several
    times. Set ``latest_only`` to use only each repo's latest snapshot.
    """
    if latest_only:
        recency_rank = rank().over(Window.partitionBy("repo").orderBy(desc("date")))
        history = history.withColumn("age", recency_rank).filter("age = 1")
    return (
        history.dropna(subset="site").groupBy("site").agg(total("views").alias("views"))
    )


def get_top_sites(site_totals: DataFrame, k: int = TOP_SITES) -> DataFrame:
    """Return the top ``k`` sites by views, with each site's percentage of the top-``k`` total."""
    sort_struct = struct(
        -col("views"), "site", struct(*site_totals.columns).alias("row")
    )
    ranking = sort_array(collect_list(sort_struct))
    return (
        site_totals.orderBy(desc("views"), "site")
        .limit(k)
        .agg(ranking.alias("ranking"), F.sum("views").alias("all_views"))
        .select(posexplode("ranking.row").alias("index", "row"), "all_views")
        .select(
            (col("index") + 1).alias("place"),
            "row.*",
            percent(col("row.views"), col("all_views")).alias("share_pct"),
        )
    )


def top_referrers(
    history: DataFrame, k: int = TOP_SITES, latest_only: bool = False
) -> DataFrame:
    """Return the top ``k`` traffic sources in a referrer history table."""
    return get_top_sites(sum_views_by_site(history, latest_only), k)


def count_issues_by_label(history: DataFrame) -> DataFrame:
    """Count issues per repo and label. An issue with multiple labels counts once under each."""
    valid_df = history.dropna(subset=["repo", "label"])
    return valid_df.groupBy("repo", "label").agg(count("*").alias("n_issues"))


def build_label_hierarchy(history: DataFrame) -> DataFrame:
    """Build treemap nodes for the root > repo > label hierarchy.

    A node's ``value`` is the sum of its children's values. Its ``category`` is the label if its
    subtree has only one distinct label, and ``MIXED_CATEGORY`` otherwise.
    """
    category = when(F.min("leaf") == F.max("leaf"), F.min("leaf")).otherwise(
        MIXED_CATEGORY
    )
    nodes = (
        count_issues_by_label(history)
        .withColumn("leaf", col("label"))
        .rollup("repo", "label")
        .agg(F.sum("n_issues").alias("value"), category.alias("category"))
    )
    root = lit(ROOT_NODE)
    parent = (
        when(col("repo").isNull(), "")
        .when(col("label").isNull(), root)
        .otherwise(concat_ws("/", root, "repo"))
    )
    return nodes.select(
        concat_ws("/", root, "repo", "label").alias("id"),
        parent.alias("parent"),
        coalesce("label", "repo", root).alias("name"),
        "value",
        "category",
    )


def add_label_colors(
    nodes: DataFrame,
    colors: Mapping[str, str] = LABEL_COLORS,
    default: str | None = None,
) -> DataFrame:
    """Add a ``color`` column based on each node's category."""
    color_cases = [
        when(col("category") == label, color) for label, color in colors.items()
    ]
    return nodes.withColumn(
        "color", coalesce(*color_cases, lit(default).cast("string"))
    )


def label_treemap(history: DataFrame) -> DataFrame:
    """Build the label hierarchy with a color for each node."""
    return add_label_colors(build_label_hierarchy(history))


def build_repo_series(points: DataFrame, value_col: str) -> DataFrame:
    """Return one row per repo, with its dates and values as parallel arrays sorted by date."""
    sorted_points = sort_array(collect_list(struct("date", value_col)))
    return (
        points.groupBy("repo")
        .agg(sorted_points.alias("line"))
        .select(
            "repo",
            size("line").alias("n_points"),
            col("line.date").alias("dates"),
            col("line")[value_col].alias("counts"),
        )
    )


def _sum_commits_by_date(history: DataFrame) -> DataFrame:
    valid_df = history.dropna(subset=["date", "repo"])
    return valid_df.groupBy("date").agg(total("commits").alias("day_total"))


def _with_daily_share(daily_commits: DataFrame, daily_totals: DataFrame) -> DataFrame:
    # Safe to broadcast: the totals have one row per date regardless of the number of repos.
    joined = daily_commits.join(broadcast(daily_totals), "date")
    share = percent(col("commits"), col("day_total"))
    return joined.select("date", "repo", "commits", share.alias("share_pct"))
