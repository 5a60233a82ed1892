"""Commit-level analytics and commit activity patterns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    collect_set,
    count,
    date_sub,
    datediff,
    desc,
    exists,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
)

from repotide.feeds import LOOKBACK_DAYS
from repotide.functions.dates import in_lookback_window, week_start
from repotide.functions.fields import committed_at
from repotide.functions.numbers import zero_if_null, percent, total
from repotide.operators.spread import salted_join, top_k_per_group


def deduplicate_commits(commits: DataFrame) -> DataFrame:
    """Return one full record per repo and commit, from the latest poll that listed it.

    Map-side aggregation collapses duplicate messages before the only shuffle.
    """
    details = struct(
        committed_at().alias("committed_at"),
        col("commit.author.date").alias("authored_at"),
        col("commit.message").alias("message"),
    )
    return (
        commits.groupBy("sha", "repo")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            size(collect_set("fetched_at")).cast("long").alias("n_polls"),
            max_by(details, "fetched_at").alias("last"),
        )
        .select("repo", "sha", "fetched_at", "n_polls", "last.*")
    )


def find_unstable_commits(commits: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Find commits missing from a poll of their repo whose lookback window covered them.

    A commit is ``late`` if that poll ran before it was first seen, and ``vanished`` if the poll
    ran after it was last seen.
    """
    polls = commits.groupBy("repo").agg(collect_set("fetched_at").alias("polls"))
    seen_ranges = commits.groupBy("repo", "sha").agg(
        F.min(committed_at()).alias("committed_at"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    dated_commits = seen_ranges.dropna(subset="committed_at")

    def is_expected_in(poll: Column) -> Column:
        return in_lookback_window(col("committed_at"), poll, days)

    missing_flags = {
        "late": exists(
            "polls", lambda poll: (poll < col("first_seen")) & is_expected_in(poll)
        ),
        "vanished": exists(
            "polls", lambda poll: (poll > col("last_seen")) & is_expected_in(poll)
        ),
    }
    return (
        salted_join(dated_commits, polls, ["repo"], ["sha"], count_in=commits)
        .withColumns(missing_flags)
        .filter(col("late") | col("vanished"))
        .drop("polls")
    )


def compute_commit_streaks(history: DataFrame) -> DataFrame:
    """Compute each repo's longest daily commit streak, longest gap and days since last commit."""
    by_date = Window.partitionBy("repo").orderBy("date")
    streaks = (
        history.filter(col("commits") > 0)
        .withColumn("run", date_sub("date", row_number().over(by_date)))
        .withColumn("pause", datediff("date", lag("date").over(by_date)) - 1)
        .groupBy("repo", "run")
        .agg(
            count("*").alias("length"),
            F.min("date").alias("start"),
            F.max("date").alias("end"),
            F.max("pause").alias("pause"),
        )
    )
    per_repo = streaks.groupBy("repo").agg(
        F.sum("length").alias("active_days"),
        F.max("length").alias("longest_streak"),
        min_by("start", struct(-col("length"), "start")).alias("streak_start"),
        zero_if_null(F.max("pause")).alias("longest_pause"),
        F.max("end").alias("last_active"),
    )
    as_of_date = history.agg(F.max("date")).scalar()
    return per_repo.withColumn("idle_days", datediff(as_of_date, "last_active")).drop(
        "last_active"
    )


def weekly_top_repos(history: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` repos by commits, plus a null-repo row totaling the rest."""
    weekly = history.groupBy(week_start("date").alias("week"), "repo").agg(
        total("commits").alias("commits")
    )
    week_totals = weekly.groupBy("week").agg(
        count("*").alias("week_repos"), F.sum("commits").alias("week_commits")
    )
    top_entry = struct("place", "repo", lit(1).cast("long").alias("n_repos"), "commits")
    top_repos = (
        top_k_per_group(weekly, ["week"], [desc("commits"), "repo"], k)
        .groupBy("week")
        .agg(collect_list(top_entry).alias("leaders"), F.sum("commits").alias("led"))
    )
    others_entry = struct(
        lit(k + 1).alias("place"),
        lit(None).cast("string").alias("repo"),
        (col("week_repos") - k).alias("n_repos"),
        (col("week_commits") - col("led")).alias("commits"),
    )
    return (
        top_repos.join(week_totals, "week")
        .select("week", inline(array_append("leaders", others_entry)), "week_commits")
        .filter(col("n_repos") > 0)
        .withColumn("share_pct", percent(col("commits"), col("week_commits")))
        .drop("week_commits")
    )
