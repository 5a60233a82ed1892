"""Analytics for issues, pull requests and their labels over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    explode_outer,
    get,
    isnull,
    lag,
    lead,
    lit,
    lower,
    max_by,
    posexplode,
    product,
    row_number,
    size,
    sort_array,
    when,
)

from repotide.feeds import POLL_KEY
from repotide.functions.dates import utc_day
from repotide.functions.fields import CLOSED, OPEN, UNLABELED
from repotide.functions.numbers import percent, total
from repotide.operators.derive import filter_by_state, explode_issue_labels
from repotide.operators.scope import get_latest_polls, filter_to_polls
from repotide.operators.spread import salted_join
from repotide.operators.upsert import keep_latest_per_key, union_all
from repotide.runtime import materialize


def get_current_labels(issues: DataFrame) -> DataFrame:
    """Return the distinct labels of each issue that is open in its repo's latest poll."""
    return (
        explode_issue_labels(filter_to_polls(issues, get_latest_polls(issues)))
        .drop("fetched_at")
        .distinct()
    )


def compute_label_shares(labels: DataFrame) -> DataFrame:
    """Count issues per repo and label, and compute their percentage of the repo's issues."""
    per_label = labels.groupBy("repo", "label").agg(count("*").alias("n_issues"))
    per_repo = labels.groupBy("repo").agg(
        count_distinct("issue_nr").alias("repo_issues")
    )
    share = percent(col("n_issues"), col("repo_issues"))
    joined = salted_join(per_label, per_repo, ["repo"], ["label"])
    return joined.select("repo", "label", "n_issues", share.alias("share_pct"))


def compute_label_intervals(issues: DataFrame) -> DataFrame:
    """Return intervals of consecutive observations in which an issue was open with a given label."""
    by_time = Window.partitionBy("repo", "issue_nr").orderBy("fetched_at")
    open_label_names = when(col("state") == OPEN, col("labels.name"))
    label_observations = (
        issues.select(
            *POLL_KEY, "number", explode_outer(open_label_names).alias("name")
        )
        .groupBy(*POLL_KEY, col("number").alias("issue_nr"))
        .agg(collect_set(lower("name")).alias("labels"))
        .withColumn("sighting", row_number().over(by_time))
        .withColumn("next_at", lead("fetched_at").over(by_time))
        .withColumn("label", explode("labels"))
    )
    label_row_number = row_number().over(
        Window.partitionBy("repo", "issue_nr", "label").orderBy("fetched_at")
    )
    return (
        label_observations.withColumn("spell", col("sighting") - label_row_number)
        .groupBy("repo", "issue_nr", "label", "spell")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            max_by("next_at", "fetched_at").alias("ended_at"),
            count("*").alias("n_polls"),
        )
        .drop("spell")
    )


def compute_backlog_flow(issues: DataFrame, pulls: DataFrame) -> DataFrame:
    """Count each poll's open non-PR issues, and the inflow and outflow since the previous poll."""
    previous_poll = lag("fetched_at").over(
        Window.partitionBy("repo").orderBy("fetched_at")
    )
    polls = (
        issues.select(*POLL_KEY).distinct().withColumn("previous_poll", previous_poll)
    )

    # Track state per issue and pre-aggregate the counts before partitioning by repo.
    cohorts = (
        filter_by_state(issues, OPEN)
        .groupBy("repo", "number")
        .agg(sort_array(collect_set("fetched_at")).alias("open_at"))
        .join(
            pulls.select("repo", "number").distinct(), ["repo", "number"], "left_anti"
        )
        .select("repo", "open_at", posexplode("open_at").alias("index", "fetched_at"))
        .groupBy(*POLL_KEY, get("open_at", col("index") - 1).alias("last_open"))
        .agg(count("*").alias("issues"))
    )
    carried_over = when(col("last_open") == col("previous_poll"), col("issues"))
    previous_backlog = lag("backlog").over(
        Window.partitionBy("repo").orderBy("fetched_at")
    )
    return (
        polls.join(cohorts, POLL_KEY, "left")
        .groupBy(*POLL_KEY)
        .agg(total("issues").alias("backlog"), total(carried_over).alias("stayed"))
        .select(
            *POLL_KEY,
            "backlog",
            when(previous_backlog.isNotNull(), col("backlog") - col("stayed")).alias(
                "entered"
            ),
            (previous_backlog - col("stayed")).alias("departed"),
        )
    )


def estimate_time_to_close(issues: DataFrame, pulls: DataFrame) -> DataFrame:
    """Estimate per-repo Kaplan-Meier curves for the share of issues and PRs open after ``days``.

    Duration runs from when an item is first seen open to when it is next seen closed. Items
    never seen closed are right-censored at their last observation. Durations are computed per
    item and then aggregated, so each window partition holds only one row per duration.
    """

    def fetched_at_if(state: str) -> Column:
        return when(col("state") == state, col("fetched_at"))

    observations = issues.filter(col("state").isin(OPEN, CLOSED)).select(
        *POLL_KEY, "number", "state"
    )
    items = (
        union_all(
            [observations, pulls.select("repo", "number", lit(True).alias("is_pull"))]
        )
        .groupBy("repo", "number")
        .agg(
            when(bool_or("is_pull"), "pull").otherwise("issue").alias("kind"),
            F.min(fetched_at_if(OPEN)).alias("opened"),
            collect_set(fetched_at_if(CLOSED)).alias("closings"),
            F.max("fetched_at").alias("last_seen"),
        )
        .filter(col("opened").isNotNull())
        .withColumn(
            "closed", array_min(F.filter("closings", lambda ts: ts >= col("opened")))
        )
    )
    duration_days = datediff(
        utc_day(coalesce("closed", "last_seen")), utc_day("opened")
    )
    event_counts = items.groupBy("repo", "kind", duration_days.alias("days")).agg(
        count("closed").alias("n_closed"),
        count_if(isnull("closed")).alias("n_censored"),
    )
    curve_window = Window.partitionBy("repo", "kind")
    at_risk = F.sum(col("n_closed") + col("n_censored")).over(
        curve_window.orderBy(desc("days"))
    )
    open_share = product(1 - col("n_closed") / col("at_risk")).over(
        curve_window.orderBy("days")
    )
    return event_counts.select(
        "repo", "kind", "days", at_risk.alias("at_risk"), "n_closed", "n_censored"
    ).withColumn("open_share", open_share)


def compute_label_cooccurrence(history: DataFrame) -> DataFrame:
    """Return label pairs that co-occur on issues, with their ``lift`` relative to independence.

    Issues are first grouped by label set, so pairs are generated once per repo and distinct
    set, and every generated pair appears in the result.
    """
    label_sets = materialize(
        history.filter(col("label") != UNLABELED)
        .groupBy("repo", "issue_nr")
        .agg(sort_array(collect_set("label")).alias("labels"))
        .groupBy("repo", "labels")
        .agg(count("*").alias("issues")),
        "label-sets",
    )
    exploded_labels = label_sets.select(
        "*", posexplode("labels").alias("index", "label_a")
    )
    remaining_labels = F.slice("labels", col("index") + 2, size("labels"))
    pairs = (
        exploded_labels.select(
            "repo", "issues", "label_a", explode(remaining_labels).alias("label_b")
        )
        .groupBy("label_a", "label_b")
        .agg(F.sum("issues").alias("n_issues"), count_distinct("repo").alias("n_repos"))
    )
    label_counts = exploded_labels.groupBy("label_a").agg(F.sum("issues"))
    pairs = salted_join(
        pairs, label_counts.toDF("label_a", "issues_a"), ["label_a"], ["label_b"]
    )
    pairs = salted_join(
        pairs, label_counts.toDF("label_b", "issues_b"), ["label_b"], ["label_a"]
    )
    total_issues = label_sets.agg(F.sum("issues")).scalar()
    lift_numerator = col("n_issues").cast("double") * total_issues
    lift = lift_numerator / (col("issues_a").cast("double") * col("issues_b"))
    return pairs.select("label_a", "label_b", "n_issues", "n_repos", lift.alias("lift"))


def issue_pull_breakdown(general: DataFrame) -> DataFrame:
    """Return each repo's latest issue and PR counts, subtracting open PRs from open issues."""
    non_pr_issues = col("open_issues") - col("open_prs")
    return keep_latest_per_key(general, ["repo"], ["date"]).select(
        "repo",
        "date",
        when(non_pr_issues < 0, 0).otherwise(non_pr_issues).alias("plain_issues"),
        "open_prs",
        "closed_prs",
        percent(col("closed_prs"), col("open_prs") + col("closed_prs")).alias(
            "closed_pct"
        ),
    )
