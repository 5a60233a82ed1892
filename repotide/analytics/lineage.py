"""Identify repos that share a codebase through forks, mirrors and renames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    struct,
)

from repotide.functions.fields import extract_owner
from repotide.functions.numbers import zero_if_null
from repotide.operators.graphs import connected_components, resolve_chains
from repotide.operators.reports import cumulative_clone_count
from repotide.operators.spread import salted_join
from repotide.runtime import materialize


def group_repos_by_lineage(commits: DataFrame) -> DataFrame:
    """Group repos that share commits, directly or transitively.

    Each commit links its repos to a single representative, so the edge count is linear in the
    number of forks rather than quadratic. A group is named after its alphabetically first repo.
    """
    shared_commits = (
        commits.groupBy("sha")
        .agg(F.min("repo").alias("a"), F.max("repo").alias("last_holder"))
        .filter(col("a") != col("last_holder"))
        .select("sha", "a")
    )
    edges = (
        commits.join(materialize(shared_commits, "shared-commits"), "sha")
        .filter(col("a") != col("repo"))
        .select("a", col("repo").alias("b"))
        .distinct()
    )
    members = materialize(connected_components(materialize(edges, "links")), "members")
    groups = members.groupBy("component").agg(
        F.min("node").alias("first_name"), count("*").alias("size")
    )
    grouped = salted_join(members, groups, ["component"], ["node"])
    return (
        commits.select("repo")
        .distinct()
        .join(grouped.withColumnRenamed("node", "repo"), "repo", "left")
        .select(
            "repo",
            coalesce("first_name", "repo").alias("group_repo"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def detect_renames(catalog: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each repo's ``successor``, and its ``current_repo`` after ``hops`` renames.

    A successor has the same owner, shares a commit, and is first polled after the repo's last
    poll. If several qualify, the earliest polled is chosen, with ties broken by name.
    """
    lifetimes = materialize(
        catalog.groupBy("repo").agg(
            F.min("fetched_at").alias("first_poll"),
            F.max("fetched_at").alias("last_poll"),
        ),
        "lifetimes",
    )
    successors = materialize(_find_successors(lifetimes, commits), "successors")
    resolved_names = resolve_chains(successors.toDF("node", "next")).withColumnRenamed(
        "node", "repo"
    )
    return (
        lifetimes.join(successors, "repo", "left")
        .join(resolved_names, "repo", "left")
        .select(
            "repo",
            "successor",
            coalesce("end", "repo").alias("current_repo"),
            zero_if_null("hops").alias("hops"),
        )
    )


def clones_across_renames(history: DataFrame, renames: DataFrame) -> DataFrame:
    """Compute cumulative clones per current repo name.

    Names that overlap in time report the same clones, so the daily maximum is used.
    """
    name_mapping = renames.filter(col("hops") > 0).select("repo", "current_repo")
    return (
        history.join(name_mapping, "repo", "left")
        .groupBy(coalesce("current_repo", "repo").alias("current_repo"), "date")
        .agg(F.max("clones").alias("clones"), count("*").alias("n_names"))
        .withColumn("cum_clones", cumulative_clone_count("current_repo"))
    )


def _find_successors(lifetimes: DataFrame, commits: DataFrame) -> DataFrame:
    """Match repos that disappeared to repos that appeared later, avoiding a pairwise self-join.

    Only the best candidate per owner, commit and polling run is kept, so each candidate list
    is bounded by the number of runs.
    """
    appeared = col("first_poll") > lifetimes.agg(F.min("last_poll")).scalar()
    disappeared = col("last_poll") < lifetimes.agg(F.max("first_poll")).scalar()
    changed_repos = lifetimes.withColumns(
        {"began": appeared, "ended": disappeared}
    ).filter("began OR ended")
    repo_commits = materialize(
        commits.select("repo", "sha").join(changed_repos, "repo"), "holdings"
    )
    repo_commits = repo_commits.withColumn("owner", extract_owner("repo"))
    candidates = (
        repo_commits.filter("began")
        .groupBy("owner", "sha", "first_poll")
        .agg(F.min("repo").alias("repo"))
        .groupBy("owner", "sha")
        .agg(collect_list(struct("first_poll", "repo")).alias("newcomers"))
    )
    later_candidates = F.filter(
        "newcomers", lambda candidate: candidate["first_poll"] > col("last_poll")
    )
    return (
        salted_join(
            repo_commits.filter("ended").distinct(),
            candidates,
            ["owner", "sha"],
            ["repo"],
        )
        .groupBy("repo")
        .agg(F.min(array_min(later_candidates))["repo"].alias("successor"))
        .dropna(subset="successor")
    )
