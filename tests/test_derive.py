"""Tests for repo scope filtering and for deriving dataset rows from polls."""

import pytest

from repotide import datasets, feeds
from repotide.operators import derive
from repotide.operators.derive import PollRules
from repotide.operators.scope import (
    classify_repo_scope,
    filter_to_polls,
    filter_tracked_polls,
)
from repotide.operators.upsert import upsert_history
from repotide.schemas import LONG, STRING, TIMESTAMP, make_schema
from tests.support import at, commit, day, make_df, make_labels, collect_rows


def test_forks_and_excluded_repos_are_not_tracked(spark):
    fork_flags = {"alpha": False, "beta": True, "gamma": None, "Gamma": False}
    catalog = make_df(
        spark, feeds.REPOS, *[(repo, at(1), fork) for repo, fork in fork_flags.items()]
    )
    assert collect_rows(filter_tracked_polls(catalog, ["gamma", None]), "repo") == [
        ("Gamma",),
        ("alpha",),
    ]
    assert collect_rows(filter_tracked_polls(catalog), "repo") == [
        ("Gamma",),
        ("alpha",),
        ("gamma",),
    ]


def test_repo_scope_uses_latest_catalog_entry(spark):
    entries = [
        ("a", at(1), True),
        ("a", at(2), None),
        ("b", at(2), True),
        ("c", at(1), False),
    ]
    decisions = classify_repo_scope(make_df(spark, feeds.REPOS, *entries), ["b", "c"])
    assert collect_rows(decisions, "repo", "decision", "tracked_without_list") == [
        ("a", "tracked", True),
        ("b", "fork", False),
        ("c", "excluded", True),
    ]


def test_activity_requires_catalog_entry_from_same_poll(spark):
    catalog = make_df(spark, feeds.REPOS, ("a", at(1)), ("a", at(1)))
    pulls = make_df(
        spark, feeds.PULLS, ("a", at(1), 1), ("a", at(2), 2), ("b", at(1), 3)
    )
    assert collect_rows(filter_to_polls(pulls, catalog), "number") == [(1,)]


def test_lookback_window_is_336_hours_inclusive_across_dst_change(spark):
    timestamps = [at(61, 11.5), at(61, 12), at(75, 0), at(75, 12), at(75, 12.001), None]
    commit_rows = [("a", at(75), str(i), commit(ts)) for i, ts in enumerate(timestamps)]
    counts = derive.count_daily_commits(
        make_df(spark, feeds.COMMITS, *commit_rows, *commit_rows)
    )
    assert collect_rows(counts, "date", "commits") == [(day(61), 1), (day(75), 2)]


def test_hash_and_non_hash_commit_ids_are_compared_as_strings(spark):
    # These commit IDs are synthetic.
    ids = [
        "ab" * 20,
        "AB" * 20,
        "ab" * 20 + "\n",
        "0" + "a" * 39,
        "a" * 39,
        "r17",
        "",
        None,
    ]
    commit_rows = [("a", at(2), sha, commit(at(1))) for sha in ids * 2]
    assert collect_rows(
        derive.count_daily_commits(make_df(spark, feeds.COMMITS, *commit_rows)),
        "commits",
    ) == [(8,)]


@pytest.mark.parametrize("whole_days, expected", [(False, 1), (True, 2)])
def test_partial_day_overwrites_full_count_unless_whole_days_is_set(
    spark, whole_days, expected
):
    poll_times = [at(2), at(15)]
    commit_rows = [
        ("a", ts, str(hour), commit(at(1, hour)))
        for ts in poll_times
        for hour in (8, 18)
    ]
    polls = {
        feeds.REPOS: make_df(spark, feeds.REPOS, *[("a", ts) for ts in poll_times]),
        feeds.COMMITS: make_df(spark, feeds.COMMITS, *commit_rows),
    }
    batch = derive.derive_dataset(
        polls, datasets.COMMITS, PollRules(whole_days=whole_days)
    )
    history = upsert_history(
        make_df(spark, datasets.COMMITS), batch, datasets.COMMITS.key
    )
    assert collect_rows(history) == [(day(1), "a", expected)]


def test_open_issue_labels_are_lowercased_and_default_to_unlabeled(spark):
    issues = make_df(
        spark,
        feeds.ISSUES,
        ("a", at(1), 1, "open", None, make_labels("Bug", " ΟΔΟΣ")),
        ("a", at(1), 2, "closed", None, make_labels("bug")),
        ("a", at(1), 3, "Open", None, make_labels("bug")),
        ("a", at(1), 4, "open", None, []),
        ("a", at(1), 5, "open", None, None),
        ("a", at(1), 6, "open", None, [None]),
    )
    assert collect_rows(derive.explode_issue_labels(issues), "issue_nr", "label") == [
        (1, " οδος"),
        (1, "bug"),
        *[(number, "unlabeled") for number in (4, 5, 6)],
    ]


def test_attach_labels_keeps_issues_without_labels(spark):
    issues = make_df(spark, feeds.ISSUES, *[("a", at(1), n, "open") for n in (1, 1, 2)])
    label_rows = [
        ("a", at(1), 1, "Bug"),
        ("a", at(1), 1, "BUG"),
        ("a", at(2), 2, "later"),
    ]
    schema = make_schema(repo=STRING, fetched_at=TIMESTAMP, number=LONG, name=STRING)
    labeled_issues = derive.attach_labels(issues, make_df(spark, schema, *label_rows))
    assert collect_rows(labeled_issues, "issue_nr", "label") == [
        (1, "bug"),
        (2, "unlabeled"),
    ]


def test_summary_counts_distinct_pulls_and_commits_and_zero_fills_inactive_repos(spark):
    catalog = make_df(
        spark, feeds.REPOS, ("busy", at(20), False, 7, 4), ("idle", at(20))
    )
    states = [(1, "open"), (1, "open"), (2, "open"), (2, "closed"), (3, None)]
    pulls = make_df(spark, feeds.PULLS, *[("busy", at(20), *state) for state in states])
    commit_rows = [("busy", at(20), str(n), commit(at(n))) for n in (1, 10, 10, 11, 19)]
    summary = derive.build_repo_summary(
        catalog, pulls, make_df(spark, feeds.COMMITS, *commit_rows)
    )
    assert collect_rows(summary.drop("fetched_at")) == [
        ("busy", 4, 7, 2, 1, 3, day(20)),
        ("idle", None, None, 0, 0, 0, day(20)),
    ]


def test_empty_datasets_match_history_schemas(spark):
    polls = {feed: make_df(spark, feed) for feed in feeds.ALL}
    for dataset, df in derive.derive_datasets(polls).items():
        assert (
            df.drop("fetched_at", "position").dtypes == make_df(spark, dataset).dtypes
        )
    assert list(derive.derive_datasets(polls, ["views"])) == [datasets.VIEWS]
