"""Estimate daily visits per referrer site from overlapping 14-day totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    max_by,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from repotide.feeds import LOOKBACK_DAYS, POLL_KEY
from repotide.functions.dates import utc_day
from repotide.operators.upsert import keep_latest_per_key

# The API returns at most this many referrers, so a shorter list is complete.
MAX_LISTED_REFERRERS = 10
# Weight floor: a day with no views is allocated visits only if the totals allow no other day.
_MIN_WEIGHT = 1e-12


def estimate_daily_visits(
    traffic: DataFrame, days: int = LOOKBACK_DAYS, n_sweeps: int = 40
) -> DataFrame:
    """Estimate ``visits`` per day, repo and site. The estimates are additive over any date range.

    Daily visits are initialized from the site's average share of the repo's views. Iterative
    proportional fitting then scales each snapshot's days to its total, for ``n_sweeps`` passes.
    A site missing from a complete list had no visits in that window; one missing from a truncated
    list had at most the smallest listed count. ``n_snapshots`` counts the snapshots covering the day.
    """
    latest = keep_latest_per_key(
        _build_snapshots(traffic, days), ["repo", "poll_day"], ["fetched_at"]
    )
    # With one snapshot per repo and day, every array below is bounded by the number of days. The fit
    # is compute-heavy for its data size, so its partitions must not be coalesced.
    snapshots = latest.repartition(_get_num_partitions(traffic), "repo")
    windows = sort_array(collect_list(struct("poll_day", "most_unlisted")))
    sites = (
        _aggregate_by_site(snapshots)
        .join(
            snapshots.groupBy("repo").agg(windows.alias("windows")).hint("merge"),
            "repo",
        )
        .join(_build_segments(snapshots).hint("merge"), "repo")
        .withColumn("stretches", _initialize_visits())
        # Most segments that reach zero do so in the first sweep, so prune them before the rest.
        .withColumn("stretches", _run_proportional_fitting(min(n_sweeps, 1)))
    )
    visits = col("day.weight") / col("weight") * col("visits")
    return (
        sites.select("repo", "site", inline(_run_proportional_fitting(n_sweeps - 1)))
        .withColumn("day", explode("days"))
        .select(
            "day.date",
            "repo",
            "site",
            F.round(visits, 6).alias("visits"),
            "day.n_snapshots",
        )
        .filter("visits > 0")
    )


def _get_num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _initialize_visits() -> Column:
    """Initialize ``visits`` for each segment in ``stretches`` from the site's average view share."""

    def get_window_views(poll_day: Column) -> Column:
        return F.filter(
            "stretches", lambda segment: _poll_covers_segment(poll_day, segment)
        )["weight"]

    listed_views = flatten(transform(map_keys("totals"), get_window_views))
    share = _array_sum(map_values("totals")) / _array_sum(listed_views)
    return zip_with(
        "stretches",
        array_repeat(share, size("stretches")),
        lambda segment, avg_share: segment.withField(
            "visits", segment["weight"] * avg_share
        ),
    )


def _run_proportional_fitting(n_sweeps: int) -> Column:
    """Run ``n_sweeps`` fitting passes over ``windows`` and return the segments with visits."""

    def build_step(window: Column) -> Column:
        poll_day = window["poll_day"]
        indices = transform(
            "stretches",
            lambda segment, i: when(_poll_covers_segment(poll_day, segment), i),
        )
        return struct(
            array_compact(indices).alias("places"),
            transform(
                "stretches", lambda segment: _poll_covers_segment(poll_day, segment)
            ).alias("covers"),
            col("totals")[poll_day].alias("total"),
            window["most_unlisted"].alias("most_unlisted"),
        )

    steps = F.filter(
        transform("windows", build_step), lambda step: size(step["places"]) > 0
    )
    fitted_visits = aggregate(
        flatten(array_repeat(steps, n_sweeps)), "stretches.visits", _scaled
    )
    fitted_segments = zip_with(
        "stretches", fitted_visits, lambda segment, n: segment.withField("visits", n)
    )
    return F.filter(fitted_segments, lambda segment: segment["visits"] > 0)


def _scaled(visits: Column, step: Column) -> Column:
    """Scale the ``visits`` in one window to match its total, or cap them at its upper bound."""

    def apply_factor(factor: Column) -> Column:
        return zip_with(
            visits,
            step["covers"],
            lambda n, covered: when(covered, n * factor).otherwise(n),
        )

    def rescale(window_sum: Column) -> Column:
        target = coalesce(step["total"], least(window_sum, step["most_unlisted"]))
        # Wrap the factor in a single-element array so it is evaluated once, not per segment.
        return when(
            window_sum > 0, transform(array(target / window_sum), apply_factor)[0]
        ).otherwise(visits)

    return aggregate(step["places"], lit(0.0), lambda acc, i: acc + visits[i], rescale)


def _poll_covers_segment(poll_day: Column, segment: Column) -> Column:
    return poll_day.between(segment["first_poll"], segment["last_poll"])


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _aggregate_by_site(snapshots: DataFrame) -> DataFrame:
    return (
        snapshots.select("repo", "poll_day", inline("referrers"))
        .filter("referrer IS NOT NULL AND count >= 0")
        .groupBy("repo", col("referrer").alias("site"), "poll_day")
        .agg(F.sum(col("count").cast("double")).alias("total"))
        .groupBy("repo", "site")
        .agg(
            map_from_entries(collect_list(struct("poll_day", "total"))).alias("totals")
        )
    )


def _build_segments(snapshots: DataFrame) -> DataFrame:
    """Group the days covered by each repo's snapshots into segments, weighted by latest views.

    Days covered by the same snapshots always scale by the same factor, so they are fitted together.
    """
    latest_views = max_by("views", when(col("views").isNotNull(), col("poll_day")))
    weight = _array_sum(col("days.weight")).alias("weight")
    segment = struct("first_poll", "last_poll", weight, "days")
    return (
        snapshots.select(
            "repo", "poll_day", posexplode("day_views").alias("age", "views")
        )
        .groupBy("repo", date_sub("poll_day", "age").alias("date"))
        .agg(
            greatest(coalesce(latest_views, lit(1)), lit(_MIN_WEIGHT)).alias("weight"),
            count("*").alias("n_snapshots"),
            F.min("poll_day").alias("first_poll"),
            F.max("poll_day").alias("last_poll"),
        )
        .groupBy("repo", "first_poll", "last_poll")
        .agg(
            sort_array(collect_list(struct("date", "weight", "n_snapshots"))).alias(
                "days"
            )
        )
        .groupBy("repo")
        .agg(sort_array(collect_list(segment)).alias("stretches"))
    )


def _build_snapshots(traffic: DataFrame, days: int) -> DataFrame:
    """Return each poll's referrer list with daily views for its lookback window, where known."""

    def is_invalid(entry: Column) -> Column:
        return (
            entry["referrer"].isNull() | entry["count"].isNull() | (entry["count"] < 0)
        )

    ages = transform("views.timestamp", lambda ts: datediff("poll_day", utc_day(ts)))
    # The arrays are reversed so that array_position finds the last entry for each day.
    entry_indices = [array_position("ages", age).cast("int") - 1 for age in range(days)]
    day_views = [
        when(col("views").isNotNull(), greatest(get("counts", index), lit(0)))
        for index in entry_indices
    ]
    unlisted_upper_bound = (
        when(exists("referrers", is_invalid), lit(float("inf")))
        .when(size("referrers") >= MAX_LISTED_REFERRERS, array_min("referrers.count"))
        .otherwise(0.0)
    )
    return (
        traffic.dropna(subset="referrers")
        .withColumn("poll_day", utc_day("fetched_at"))
        .withColumns({"ages": reverse(ages), "counts": reverse("views.count")})
        .withColumns(
            {"day_views": array(*day_views), "most_unlisted": unlisted_upper_bound}
        )
        .select(*POLL_KEY, "poll_day", "referrers", "day_views", "most_unlisted")
    )
