"""Filters that select in-scope polls, dropping forks and excluded repos."""

from collections.abc import Collection
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from repotide.feeds import POLL_KEY
from repotide.functions.dates import utc_day
from repotide.functions.fields import is_fork

TRACKED = "tracked"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def is_excluded(excluded: Collection[str]) -> Column:
    """Return whether ``repo`` exactly matches a name in ``excluded``."""
    return col("repo").isin([name for name in excluded if name is not None])


def drop_forks(catalog: DataFrame) -> DataFrame:
    """Return the catalog entries that are not forks."""
    return catalog.filter(~is_fork())


def exclude_repos(df: DataFrame, excluded: Collection[str]) -> DataFrame:
    """Drop rows whose repo is in ``excluded``."""
    return df.filter(~is_excluded(excluded)) if excluded else df


def filter_tracked_polls(
    catalog: DataFrame, excluded: Collection[str] = ()
) -> DataFrame:
    """Return the catalog entries that are neither forks nor excluded."""
    return exclude_repos(drop_forks(catalog), excluded)


def get_poll_keys(polls: DataFrame) -> DataFrame:
    """Return the repo and fetch time of each poll.

    Deduplicates on the full row rather than the key columns. This keeps a shuffle directly
    below a join on those keys, which adaptive query execution (AQE) needs to split a skewed poll.
    """
    return polls.distinct().select(*POLL_KEY)


def filter_to_polls(activity: DataFrame, polls: DataFrame) -> DataFrame:
    """Keep the activity rows whose poll key is in ``polls``.

    ``polls`` grows with the number of repos, so it is not broadcast even if its files are small.
    """
    poll_keys = get_poll_keys(polls).hint("shuffle_hash")
    return activity.join(poll_keys, POLL_KEY, "left_semi").select(*activity.columns)


def collect_runs_per_repo(polls: DataFrame) -> DataFrame:
    """Collect each repo's distinct poll timestamps into a ``_runs`` array."""
    by_repo = polls.select(*POLL_KEY).repartition("repo").groupBy("repo")
    return by_repo.agg(collect_set("fetched_at").alias("_runs"))


def filter_to_polls_by_repo(activity: DataFrame, polls: DataFrame) -> DataFrame:
    """Filter like ``filter_to_polls``, for activity with few rows per poll.

    The result is partitioned by repo, so downstream operations per repo and date need no
    further shuffle.
    """
    runs = (
        collect_runs_per_repo(polls)
        .withColumnRenamed("repo", "_repo")
        .hint("shuffle_hash")
    )
    join_condition = (col("repo") == col("_repo")) & array_contains(
        "_runs", col("fetched_at")
    )
    return activity.join(runs, join_condition, "left_semi")


def filter_runs_between(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep rows fetched between ``start`` and ``end``, inclusive. ``None`` means unbounded."""
    if start is not None:
        df = df.filter(col("fetched_at") >= start)
    return df if end is None else df.filter(col("fetched_at") <= end)


def get_run_time_range(df: DataFrame) -> tuple[datetime | None, datetime | None]:
    """Return the min and max ``fetched_at`` in UTC, or ``(None, None)`` if ``df`` is empty."""
    bounds = df.agg(
        *[unix_micros(agg_fn("fetched_at")) for agg_fn in (F.min, F.max)]
    ).first()
    return tuple(
        None if micros is None else _EPOCH + timedelta(microseconds=micros)
        for micros in bounds
    )


def build_run_filter(polls: DataFrame) -> Column:
    """Build a Parquet pushdown predicate for the runs in ``polls``: one range per polled day."""
    bound_exprs = [unix_micros(agg_fn("fetched_at")) for agg_fn in (F.min, F.max)]
    predicates = [
        col("fetched_at").between(*[timestamp_micros(lit(micros)) for micros in bounds])
        for _, *bounds in polls.groupBy(utc_day("fetched_at"))
        .agg(*bound_exprs)
        .collect()
    ]
    # Combine the predicates pairwise to keep the expression tree shallow.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0] if predicates else lit(False)


def get_latest_polls(df: DataFrame) -> DataFrame:
    """Return the latest ``fetched_at`` for each repo."""
    return df.groupBy("repo").agg(F.max("fetched_at").alias("fetched_at"))


def classify_repo_scope(
    catalog: DataFrame, excluded: Collection[str] = ()
) -> DataFrame:
    """Classify each repo as ``fork``, ``excluded`` or ``tracked`` based on its latest entry."""
    latest_df = catalog.groupBy("repo").agg(
        F.max("fetched_at").alias("fetched_at"),
        max_by(is_fork(), "fetched_at").alias("fork"),
    )
    decision = (
        when(is_fork(), "fork")
        .when(is_excluded(excluded), "excluded")
        .otherwise(TRACKED)
    )
    return latest_df.select(
        *POLL_KEY,
        decision.alias("decision"),
        (~is_fork()).alias("tracked_without_list")
    )
