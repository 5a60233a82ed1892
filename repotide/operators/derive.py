"""Derive each poll's rows for the six datasets from the raw feeds.

Every result includes ``fetched_at``, and exploded list entries also include ``position``. The
upsert uses these columns to select the latest row.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    lit,
    lower,
    posexplode,
    shiftright,
    struct,
    transform,
    unhex,
    when,
)

from repotide import datasets, feeds
from repotide.datasets import Dataset
from repotide.feeds import LOOKBACK_DAYS, POLL_KEY
from repotide.functions.dates import in_lookback_window, utc_day
from repotide.functions.fields import (
    CLOSED,
    OPEN,
    UNLABELED,
    committed_at,
    normalize_label,
)
from repotide.operators.scope import (
    filter_to_polls_by_repo,
    filter_to_polls,
    filter_tracked_polls,
)
from repotide.sources.tables import Polls

# Partition pull requests in blocks of 1,024 numbers, which splits large repos but not small ones.
_PULL_BLOCK_BITS = 10


@dataclass(frozen=True)
class PollRules:
    """Options that control which poll records are included.

    The lookback window starts at an exact timestamp, so its oldest day is partial and that count
    overwrites the full count saved earlier. ``whole_days`` starts the window at midnight instead.
    """

    excluded: Collection[str] = ()
    look_back_days: int = LOOKBACK_DAYS
    whole_days: bool = False


def filter_by_state(df: DataFrame, *states: str) -> DataFrame:
    """Keep the issues or pull requests whose state exactly matches one of ``states``."""
    return df.filter(col("state").isin(*states))


def filter_to_lookback(
    commits: DataFrame, days: int = LOOKBACK_DAYS, whole_days: bool = False
) -> DataFrame:
    """Keep the commits made within their poll's lookback window."""
    recent = commits.filter(
        in_lookback_window(committed_at(), col("fetched_at"), days, whole_days)
    )
    return recent.select(*POLL_KEY, "sha", committed_at().alias("committed_at"))


def compute_commit_counts(commits: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Count distinct commits per poll and day, both in the lookback window and for the whole day.

    All commit metrics derive from these counts, so they can share one cached result. To avoid skew
    from busy repos, commits are partitioned by poll and day; only the counts are shuffled by repo.
    """
    is_recent = in_lookback_window(col("committed_at"), col("fetched_at"), days)
    # Encode SHA-1 hashes as 20 bytes to reduce shuffle size; any other ID stays a string.
    is_hash = col("sha").rlike(r"\A[0-9a-f]{40}\z")
    id_cols = when(is_hash, unhex("sha")).alias("hash"), when(
        ~is_hash, col("sha")
    ).alias("sha")
    return (
        filter_to_lookback(commits, days, whole_days=True)
        .select(
            utc_day("committed_at").alias("date"),
            *POLL_KEY,
            is_recent.alias("recent"),
            *id_cols,
        )
        .repartition("date", *POLL_KEY)
        .distinct()
        .groupBy("date", *POLL_KEY)
        .agg(count_if("recent").alias("in_look_back"), count("*").alias("in_whole_day"))
        .repartition("repo")
    )


def count_daily_commits(
    commits: DataFrame, days: int = LOOKBACK_DAYS, whole_days: bool = False
) -> DataFrame:
    """Count distinct commits per poll and day, omitting days with no commits."""
    commit_count = col("in_whole_day" if whole_days else "in_look_back")
    active_days = compute_commit_counts(commits, days).filter(commit_count > 0)
    return active_days.select(
        "date", "repo", commit_count.alias("commits"), "fetched_at"
    )


def count_recent_commits(commits: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Count distinct commits in each poll's lookback window."""
    by_poll = compute_commit_counts(commits, days).groupBy(*POLL_KEY)
    return by_poll.agg(F.sum("in_look_back").alias("recent_activity"))


def count_pulls(pulls: DataFrame) -> DataFrame:
    """Count distinct open and closed pull requests per poll. One with both states counts in both."""
    filtered = filter_by_state(pulls, OPEN, CLOSED).select(*POLL_KEY, "number", "state")
    with_block = filtered.withColumn("block", shiftright("number", _PULL_BLOCK_BITS))
    deduplicated = with_block.repartition(*POLL_KEY, "block").distinct()
    return deduplicated.groupBy(*POLL_KEY).agg(
        count_if(col("state") == OPEN).alias("open_prs"),
        count_if(col("state") == CLOSED).alias("closed_prs"),
    )


def build_repo_summary(
    catalog: DataFrame, pulls: DataFrame, commits: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build summary metrics per poll in ``catalog``. Missing PR and commit counts default to 0."""
    repo_stats = catalog.groupBy(*POLL_KEY).agg(
        F.max("open_issues_count").alias("open_issues"),
        F.max("stargazers_count").alias("stars"),
    )
    # All three inputs have one row per poll, so none is small enough to broadcast.
    return (
        repo_stats.join(count_pulls(pulls).hint("merge"), POLL_KEY, "left")
        .join(count_recent_commits(commits, days).hint("merge"), POLL_KEY, "left")
        .fillna(0, ["open_prs", "closed_prs", "recent_activity"])
        .withColumn("date", utc_day("fetched_at"))
        .select(*datasets.GENERAL.schema.names, "fetched_at")
    )


def list_entries(traffic: DataFrame, name: str) -> DataFrame:
    """Explode a traffic array into one row per non-null ``entry``, with a 0-based ``position``."""
    entries = traffic.select("*", posexplode(name).alias("position", "entry"))
    return entries.filter(col("entry").isNotNull())


def extract_daily_traffic(
    traffic: DataFrame, measure: str, with_uniques: bool = False
) -> DataFrame:
    """Extract the ``views`` or ``clones`` entries that have a timestamp, without deduplicating."""
    uniques_cols = ["entry.uniques"] if with_uniques else []
    return (
        list_entries(traffic, measure)
        .filter(col("entry.timestamp").isNotNull())
        .select(
            utc_day("entry.timestamp").alias("date"),
            "repo",
            col("entry.count").alias(measure),
            *uniques_cols,
            "fetched_at",
            "position",
        )
    )


def extract_referrer_snapshot(traffic: DataFrame) -> DataFrame:
    """Extract each poll's referrers and their 14-day view totals, using the poll date as ``date``."""
    return list_entries(traffic, "referrers").select(
        utc_day("fetched_at").alias("date"),
        "repo",
        col("entry.referrer").alias("site"),
        col("entry.count").alias("views"),
        "fetched_at",
        "position",
    )


def flatten_traffic(traffic: DataFrame) -> DataFrame:
    """Flatten the views, clones and referrers arrays into rows with a common schema in one scan."""

    def convert_daily_entry(entry: Column) -> Column:
        return _traffic_entry_struct(
            entry, utc_day(entry["timestamp"]), lit(None).cast("string")
        )

    def convert_referrer_entry(entry: Column) -> Column:
        return _traffic_entry_struct(entry, utc_day("fetched_at"), entry["referrer"])

    converters = {
        "views": convert_daily_entry,
        "clones": convert_daily_entry,
        "referrers": convert_referrer_entry,
    }
    id_cols = [name for name in traffic.columns if name not in converters]
    return (
        traffic.withColumns(
            {name: transform(name, convert) for name, convert in converters.items()}
        )
        .unpivot(id_cols, list(converters), "feed", "entries")
        .transform(list_entries, "entries")
        .select(*id_cols, "feed", (col("position") + 1).alias("position"), "entry.*")
    )


def explode_issue_labels(issues: DataFrame) -> DataFrame:
    """Return one row per open issue and label, using ``unlabeled`` for issues with no labels."""
    return (
        filter_by_state(issues, OPEN)
        .select(*POLL_KEY, "number", explode_outer("labels.name").alias("name"))
        .select(
            "repo",
            normalize_label("name").alias("label"),
            col("number").alias("issue_nr"),
            "fetched_at",
        )
    )


def attach_labels(issues: DataFrame, labels: DataFrame) -> DataFrame:
    """Join open issues to their distinct labels from a separate table with a ``name`` column."""
    issue_key = [*POLL_KEY, "number"]
    open_issues = filter_by_state(issues, OPEN).select(*issue_key).distinct()
    label_names = labels.groupBy(*issue_key).agg(
        collect_set(lower("name")).alias("names")
    )
    return (
        open_issues.join(label_names, issue_key, "left")
        .select(*issue_key, explode_outer("names").alias("label"))
        .fillna(UNLABELED, "label")
        .withColumnRenamed("number", "issue_nr")
    )


def derive_dataset(
    polls: Polls, dataset: Dataset, rules: PollRules = PollRules()
) -> DataFrame:
    """Derive one dataset from the polls of tracked repos, with the columns of its history table."""
    tracked = filter_tracked_polls(polls[feeds.REPOS], rules.excluded)
    days = rules.look_back_days
    match dataset.name:
        case "commits":
            # Aggregate before the join so that even a busy repo has at most one row per poll and day.
            counts = count_daily_commits(polls[feeds.COMMITS], days, rules.whole_days)
            return filter_to_polls_by_repo(counts, tracked)
        case "views" | "clones":
            return extract_daily_traffic(
                filter_to_polls(polls[feeds.TRAFFIC], tracked), dataset.name
            )
        case "referrers":
            return extract_referrer_snapshot(
                filter_to_polls_by_repo(polls[feeds.TRAFFIC], tracked)
            )
        case "general":
            return build_repo_summary(
                tracked, polls[feeds.PULLS], polls[feeds.COMMITS], days
            )
        case "labels":
            return explode_issue_labels(filter_to_polls(polls[feeds.ISSUES], tracked))
    raise ValueError(f"dataset {dataset.name!r} is not derived from polls")


def derive_datasets(
    polls: Polls,
    selected: Iterable[str | Dataset] = datasets.ALL,
    rules: PollRules = PollRules(),
) -> dict[Dataset, DataFrame]:
    """Run ``derive_dataset`` for each selected dataset (all six by default)."""
    return {
        dataset: derive_dataset(polls, dataset, rules)
        for dataset in datasets.resolve_datasets(selected)
    }


def _traffic_entry_struct(entry: Column, date: Column, site: Column) -> Column:
    fields = {
        "date": date,
        "site": site,
        "hits": entry["count"],
        "uniques": entry["uniques"],
    }
    return when(
        entry.isNotNull(), struct(*[c.alias(name) for name, c in fields.items()])
    )
