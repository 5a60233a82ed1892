"""Tests for the report operators, using small inputs with hand-computed results."""

import pytest

from repotide.datasets import CLONES, COMMITS, LABELS, REFERRERS
from repotide.operators import reports
from tests.support import day, make_df, collect_rows


@pytest.fixture
def commits(spark):
    rows = [
        (day(1), "zeta", 2),
        (day(2), "zeta", 3),
        (day(2), "beta", 1),
        (day(4), "beta", None),
    ]
    return make_df(spark, COMMITS, *rows)


def test_commit_stack_orders_repos_by_first_date_then_name(commits):
    assert collect_rows(reports.commit_stack(commits)) == [
        (day(1), "zeta", 2, 0, 2),
        (day(2), "beta", 1, 3, 4),
        (day(2), "zeta", 3, 0, 3),
        (day(4), "beta", 0, 0, 0),
    ]


def test_commit_share_is_null_on_days_without_commits(commits):
    shares = collect_rows(reports.commit_share(commits))
    assert [share for *_, share in shares] == [100, 25, 75, None]


def test_dense_commit_share_fills_missing_repos_but_not_dates(commits):
    assert collect_rows(reports.compute_dense_commit_share(commits)) == [
        (day(1), "beta", 0, 0),
        (day(1), "zeta", 2, 100),
        (day(2), "beta", 1, 25),
        (day(2), "zeta", 3, 75),
        (day(4), "beta", 0, None),
        (day(4), "zeta", 0, None),
    ]


def test_commit_share_sums_duplicate_keys_and_drops_null_keys(spark):
    rows = [(day(1), "a", 2), (day(1), "a", 3), (None, "a", 1), (day(1), None, 1)]
    assert collect_rows(reports.commit_share(make_df(spark, COMMITS, *rows))) == [
        (day(1), "a", 5, 100)
    ]


def test_cumulative_clones_are_null_for_missing_count_then_resume(spark):
    clones_df = make_df(
        spark, CLONES, (day(3), "a", 5), (day(1), "a", 2), (day(2), "a", None)
    )
    series_df = reports.build_repo_series(
        reports.cumulative_clones(clones_df), "cum_clones"
    )
    assert collect_rows(series_df) == [("a", 3, [day(1), day(2), day(3)], [2, None, 7])]


def test_top_referrers_breaks_ties_by_name_and_computes_shares_within_top_ten(spark):
    rows = [(day(n), "a", f"s{n:02}", 1) for n in range(1, 13)] + [
        (day(20), "a", None, 99)
    ]
    top_rows = collect_rows(reports.top_referrers(make_df(spark, REFERRERS, *rows)))
    assert top_rows == [(n, f"s{n:02}", 1, 10) for n in range(1, 11)]


def test_site_views_are_summed_across_snapshots_unless_latest_only(spark):
    rows = [
        (day(n), "a", site, views)
        for n in (1, 2)
        for site, views in (("x", 9), ("y", 2))
    ]
    history_df = make_df(spark, REFERRERS, *rows)
    assert collect_rows(reports.sum_views_by_site(history_df)) == [("x", 18), ("y", 4)]
    assert collect_rows(reports.sum_views_by_site(history_df, latest_only=True)) == [
        ("x", 9),
        ("y", 2),
    ]


def test_treemap_nodes_sum_children_and_inherit_single_label_color(spark):
    rows = [("a", "bug", 1), ("a", "docs", 1), ("a", "bug", 2), ("b", "unlabeled", 1)]
    assert collect_rows(
        reports.label_treemap(make_df(spark, LABELS, *rows, ("c", None, 1)))
    ) == [
        ("Repositories", "", "Repositories", 4, "(?)", None),
        ("Repositories/a", "Repositories", "a", 3, "(?)", None),
        ("Repositories/a/bug", "Repositories/a", "bug", 2, "bug", "#d62728"),
        ("Repositories/a/docs", "Repositories/a", "docs", 1, "docs", None),
        ("Repositories/b", "Repositories", "b", 1, "unlabeled", "#000000"),
        (
            "Repositories/b/unlabeled",
            "Repositories/b",
            "unlabeled",
            1,
            "unlabeled",
            "#000000",
        ),
    ]


def test_label_colors_are_configurable(spark):
    nodes_df = reports.build_label_hierarchy(
        make_df(spark, LABELS, ("a", "x", 1), ("a", "y", 1))
    )
    colored_df = reports.add_label_colors(nodes_df, {"x": "red"}, default="grey")
    assert set(collect_rows(colored_df, "category", "color")) == {
        ("x", "red"),
        ("y", "grey"),
        ("(?)", "grey"),
    }
