"""Data quality checks for polled feeds and stored metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lag,
    lit,
    octet_length,
    sha2,
    when,
)

from repotide.feeds import LOOKBACK_DAYS, POLL_KEY
from repotide.functions.dates import (
    in_lookback_window,
    repo_day_window,
    utc_day,
    with_day_number,
)
from repotide.functions.fields import CLOSED, OPEN, committed_at, is_fork
from repotide.functions.numbers import zero_if_null, total
from repotide.operators.upsert import union_all

_TRAFFIC_ARRAY_COLUMNS = ("views", "clones", "referrers")
_DIGEST_LENGTH = 64


def feed_completeness(
    catalog: DataFrame,
    commits: DataFrame,
    issues: DataFrame,
    pulls: DataFrame,
    traffic: DataFrame,
) -> DataFrame:
    """Count the repos that returned data, per run and feed.

    ``expected`` counts the non-fork repos in the run's catalog, split into ``delivered`` (has
    data) and ``silent`` (no data). ``orphans`` have data but are missing from the run's catalog.
    """
    present = lit(True)
    row_feeds = {"issues": issues, "commits": commits, "pulls": pulls}
    feed_names = [*row_feeds, *_TRAFFIC_ARRAY_COLUMNS]
    presence_dfs = [
        catalog.select(
            *POLL_KEY, present.alias("listed"), (~is_fork()).alias("expected")
        ),
        traffic.select(
            *POLL_KEY, *[isnotnull(name).alias(name) for name in _TRAFFIC_ARRAY_COLUMNS]
        ),
        *[df.select(*POLL_KEY, present.alias(name)) for name, df in row_feeds.items()],
    ]
    flags = [
        (count_if(name) > 0).alias(name) for name in ("listed", "expected", *feed_names)
    ]
    is_expected = col("expected")
    has_data = col("delivers")
    return (
        union_all(presence_dfs)
        .groupBy(*POLL_KEY)
        .agg(*flags)
        .unpivot(["fetched_at", "listed", "expected"], feed_names, "feed", "delivers")
        .groupBy("fetched_at", "feed")
        .agg(
            count_if(is_expected).alias("expected"),
            count_if(is_expected & has_data).alias("delivered"),
            count_if(is_expected & ~has_data).alias("silent"),
            count_if(has_data & ~col("listed")).alias("orphans"),
        )
    )


def feed_quality(commits: DataFrame, issues: DataFrame, pulls: DataFrame) -> DataFrame:
    """Count duplicate rows, conflicting records and invalid rows per feed and run."""
    hashed_commit = col("commit").withField(
        "message", _hash_long_text(col("commit.message"))
    )
    is_recent = in_lookback_window(committed_at(), col("fetched_at"))
    has_valid_state = col("state").isin(OPEN, CLOSED)
    return union_all(
        [
            _compute_quality_metrics(
                "commits", commits.withColumn("commit", hashed_commit), "sha", is_recent
            ),
            _compute_quality_metrics("issues", issues, "number", has_valid_state),
            _compute_quality_metrics("pulls", pulls, "number", has_valid_state),
        ]
    )


def find_traffic_gaps(traffic: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Find unrecoverable date ranges of views or clones that no successful request covered."""
    successful_feeds = array(
        *[when(isnotnull(name), name) for name in ("views", "clones")]
    )
    previous_poll_day = lag("day").over(
        Window.partitionBy("repo", "feed").orderBy("day")
    )
    return (
        traffic.withColumn("feed", explode(successful_feeds))
        .select("repo", "feed", utc_day("fetched_at").alias("day"))
        .dropna(subset="feed")
        .distinct()
        .select(
            "repo",
            "feed",
            date_add(previous_poll_day, 1).alias("first_lost"),
            date_sub("day", days).alias("last_lost"),
        )
        .withColumn("n_days", datediff("last_lost", "first_lost") + 1)
        .filter(col("n_days") > 0)
    )


def reconcile_gauges(
    general: DataFrame, commits: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Reconcile each stored ``recent_activity`` value against the daily commit history.

    The gauge only partially covers the first and last day of its window, so it should lie
    between the sum excluding those two days and the sum including them.
    """
    gauges = general.select(
        "date", "repo", "recent_activity", lit(True).alias("is_gauge")
    )
    bounds = {
        "inner_commits": zero_if_null(
            F.sum("commits").over(repo_day_window(1 - days, -1))
        ),
        "outer_commits": zero_if_null(F.sum("commits").over(repo_day_window(-days, 0))),
    }
    gauge = col("recent_activity")
    status = (
        when(gauge.isNull(), "unknown")
        .when(gauge > col("outer_commits"), "history_short")
        .when(gauge < col("inner_commits"), "history_over")
        .otherwise("ok")
    )
    return (
        with_day_number(union_all([gauges, commits]))
        .withColumns(bounds)
        .filter("is_gauge")
        .select("date", "repo", "recent_activity", *bounds, status.alias("status"))
    )


def _compute_quality_metrics(
    feed: str, df: DataFrame, id_col: str, is_valid: Column
) -> DataFrame:
    invalid_count = when(~is_valid.eqNullSafe(True), col("copies"))
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*POLL_KEY, id_col)
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("variants"),
            total(invalid_count).alias("unusable"),
        )
        .groupBy(lit(feed).alias("feed"), "fetched_at")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_records"),
            F.sum(col("n_rows") - col("variants")).alias("repeated"),
            count_if(col("variants") > 1).alias("conflicting"),
            F.sum("unusable").alias("unusable"),
        )
    )


def _hash_long_text(text: Column) -> Column:
    """Replace long text with its SHA-256 digest to compare it without shuffling the full value."""
    return when(octet_length(text) >= _DIGEST_LENGTH, sha2(text, 256)).otherwise(text)
