"""Trends in views, clones and referrers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    datediff,
    desc,
    first,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from repotide.feeds import LOOKBACK_DAYS, POLL_KEY
from repotide.functions.dates import (
    month_start,
    repo_day_window,
    week_start,
    with_day_number,
)
from repotide.functions.numbers import zero_if_null, total
from repotide.operators.derive import extract_referrer_snapshot
from repotide.operators.reports import TOP_SITES, get_top_sites
from repotide.operators.spread import top_k_per_group
from repotide.operators.upsert import keep_latest_per_key, union_all
from repotide.runtime import materialize


def compute_rolling_totals(
    views: DataFrame, clones: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Sum views and clones over the trailing ``days`` calendar days for each stored date."""
    rolling_sums = {
        f"{name}_{days}d": zero_if_null(F.sum(name).over(repo_day_window(1 - days, 0)))
        for name in ("views", "clones")
    }
    return (
        union_all([views, clones])
        .repartition("repo")
        .groupBy("date", "repo")
        .agg(F.sum("views").alias("views"), F.sum("clones").alias("clones"))
        .transform(with_day_number)
        .withColumns(rolling_sums)
        .withColumn("clones_per_view", try_divide(f"clones_{days}d", f"views_{days}d"))
        .select("date", "repo", *rolling_sums, "clones_per_view")
    )


def weekly_top_gainers(views: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` repos by increase in views over the previous calendar week."""
    gainers = (
        views.groupBy(week_start("date").alias("week"), "repo")
        .agg(total("views").alias("views"))
        .transform(with_day_number, "week")
        .withColumn(
            "previous_views", zero_if_null(F.sum("views").over(repo_day_window(-7, -7)))
        )
        .withColumn("gain", col("views") - col("previous_views"))
        .filter(col("gain") > 0)
    )
    top_gainers = top_k_per_group(gainers, ["week"], [desc("gain"), "repo"], k)
    return top_gainers.select(
        "week", "place", "repo", "views", "previous_views", "gain"
    )


def detect_view_spikes(
    views: DataFrame,
    referrers: DataFrame,
    days: int = LOOKBACK_DAYS,
    min_views: int = 10,
    factor: float = 5,
) -> DataFrame:
    """Find days whose views exceed ``factor`` times the median of the preceding ``days`` days.

    ``site`` is the first referrer recorded while that day was still in the API's lookback window.
    """
    input_dfs = [
        views.withColumn("viewed_on", col("date")),
        referrers.select("date", "repo", struct("date", "site").alias("referral")),
    ]
    window_cols = {
        "since": F.min("viewed_on").over(repo_day_window(Window.unboundedPreceding, 0)),
        "before": collect_list("views").over(repo_day_window(-days, -1)),
        "site": first("referral", ignorenulls=True).over(repo_day_window(0, days - 1))[
            "site"
        ],
    }
    zero_padding = array_repeat(lit(0).cast("long"), days - size("before"))
    median_low, median_high = (
        get("before", i).cast("double") for i in ((days - 1) // 2, days // 2)
    )
    return (
        with_day_number(union_all(input_dfs))
        .withColumns(window_cols)
        .filter((col("views") >= min_views) & (datediff("date", "since") >= days))
        .withColumn("before", sort_array(concat("before", zero_padding)))
        .withColumn("baseline", (median_low + median_high) / 2)
        .filter(col("views") > factor * col("baseline"))
        .select("date", "repo", "views", "baseline", "site")
    )


def current_top_sites(traffic: DataFrame, k: int = TOP_SITES) -> DataFrame:
    """Return the top sites from each repo's latest referrer list, to avoid double-counting visits."""
    responses = traffic.select(*POLL_KEY, "referrers").dropna(subset="referrers")
    latest_referrers = extract_referrer_snapshot(
        keep_latest_per_key(responses, ["repo"], ["fetched_at"])
    )
    return get_top_sites(_aggregate_by_site(latest_referrers), k)


def monthly_top_sites(referrers: DataFrame, k: int = TOP_SITES) -> DataFrame:
    """Return each month's top ``k`` sites with their previous-month rank, even if outside the top.

    The previous rank is computed by counting higher-ranked sites, so no month is fully sorted.
    """
    monthly = materialize(
        _aggregate_by_site(referrers, month_start("date").alias("month")), "site-months"
    )
    top_sites = top_k_per_group(monthly, ["month"], [desc("views"), "site"], k)
    previous_month = monthly.select(
        add_months("month", 1).alias("month"), "site", "views"
    )
    comparison_sites = previous_month.toDF("month", "rival", "rival_views")
    ranks_higher = (col("rival_views") > col("views")) | (
        (col("rival_views") == col("views")) & (col("rival") < col("site"))
    )
    # Each broadcast side holds at most k rows per month.
    top_site_previous_views = previous_month.join(
        broadcast(top_sites), ["month", "site"], "left_semi"
    )
    previous_ranks = (
        comparison_sites.join(broadcast(top_site_previous_views), "month")
        .groupBy("month", "site")
        .agg((count_if(ranks_higher) + 1).cast("int").alias("previous_place"))
    )
    return top_sites.join(broadcast(previous_ranks), ["month", "site"], "left")


def _aggregate_by_site(referrers: DataFrame, *group_cols: Column) -> DataFrame:
    return (
        referrers.dropna(subset="site")
        .groupBy(*group_cols, "site")
        .agg(total("views").alias("views"), count_distinct("repo").alias("repos"))
    )
