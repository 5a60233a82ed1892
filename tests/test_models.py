"""Model tests: holdout accuracy, data leakage checks and comparisons with brute-force results."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    datediff,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from repotide import datasets, feeds
from repotide.models.dormancy import backtest_dormancy
from repotide.models.issue_kinds import predict_issue_kinds
from repotide.models.label_synonyms import group_label_synonyms
from repotide.models.profiles import cluster_repos_by_activity
from repotide.models.referrer_visits import estimate_daily_visits
from repotide.models.similar_repos import (
    BAND_WIDTHS,
    candidates,
    match_by_labels,
    compute_minhash_signatures,
)
from repotide.models.view_forecast import backtest_forecast
from repotide.plans import estimates, estimates_sql
from repotide.sources.tables import read_table
from tests.awkward import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    day,
    make_df,
    make_labels,
    collect_rows,
    run_sql,
)
from tests.test_scaling import largest_partition_fraction, get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        estimates.cluster_repo_profiles,
        estimates.daily_referrer_visits,
        estimates.forecast_repo_views,
        estimates.label_synonym_groups,
        estimates.predict_repo_dormancy,
        estimates.similar_repo_by_labels,
        estimates.suggest_issue_labels,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.fixture(params=["sf0.01", "sf0.1"])
def each_sample(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def zero_recent_counts(days, history, metric):
    is_recent = datediff(lit(history.agg(F.max("date")).first()[0]), "date") < days
    return history.withColumn(metric, when(~is_recent, col(metric)).otherwise(0))


class TestIssueKinds:
    def test_beats_majority_class_baseline_on_holdout(self, spark, sample_dir):
        issues = estimates.suggest_issue_labels(spark, sample_dir).toPandas()
        holdout = issues[issues.role == "test"]
        majority_class = issues[issues.role == "train"].kind.mode()[0]
        assert issues.predicted.notna().all()
        baseline_accuracy = (holdout.kind == majority_class).mean()
        assert (holdout.kind == holdout.predicted).mean() >= baseline_accuracy + 0.15

    def test_kinds_and_train_test_split_match_sql(self, spark, awkward_dir):
        result = estimates.suggest_issue_labels(spark, awkward_dir).dropna(
            subset="predicted"
        )
        sql = estimates_sql.ISSUE_KINDS_AND_ROLES
        assert_matches_sql(result.drop("predicted"), sql, awkward_dir)

    def test_fits_only_on_training_issues(self, spark):
        early_issue = ("a", at(1), 1, "open", None, make_labels("question"))
        late_issue = ("a", at(9), 2, "open", "Crash", make_labels("bug"))
        issues = make_df(spark, feeds.ISSUES, early_issue, late_issue)
        assert (
            collect_rows(predict_issue_kinds(issues, at(5)), "predicted")
            == [("question",)] * 2
        )
        assert (
            collect_rows(predict_issue_kinds(issues, at(1)), "predicted")
            == [(None,)] * 2
        )


class TestViewForecast:
    def test_beats_seasonal_naive_baseline_without_leakage(self, spark, sample_dir):
        result = estimates.forecast_repo_views(spark, sample_dir)
        log_views = np.log1p(result.toPandas()[["actual", "baseline", "forecast"]])
        squared_errors = (
            log_views.sub(log_views.actual, axis="index").pow(2).sum(skipna=False)
        )
        assert squared_errors.forecast <= 0.9 * squared_errors.baseline

        views = read_table(spark, sample_dir, datasets.VIEWS)
        masked_result = backtest_forecast(zero_recent_counts(7, views, "views"))
        assert collect_rows(masked_result.drop("actual")) == collect_rows(
            result.drop("actual")
        )

    def test_forecasts_seven_days_for_each_repo_seen_before_cutoff(
        self, spark, awkward_dir
    ):
        history_rows = run_sql(
            "SELECT repo, date, greatest(views, 0) FROM hist_views", awkward_dir
        )
        views = {(repo, date): count for repo, date, count in history_rows}
        expected = [
            (
                repo,
                day(n),
                views.get((repo, day(n)), 0),
                views.get((repo, day(n - 7)), 0),
            )
            for repo in {repo for repo, date in views if date < day(44)}
            for n in range(44, 51)
        ]
        result = collect_rows(estimates.forecast_repo_views(spark, awkward_dir))
        assert [row[:4] for row in result] == sorted(expected)
        assert all(0 <= forecast < math.inf for *_, forecast in result)

    def test_training_includes_earliest_weeks(self, spark):
        def forecast(*early_counts):
            early_rows = [
                (day(n), "gone", count) for n, count in enumerate(early_counts)
            ]
            recent_rows = [(day(n), "live", 5 + n % 3) for n in range(380, 400)]
            result = backtest_forecast(
                make_df(spark, datasets.VIEWS, *early_rows, *recent_rows)
            )
            assert result.count() == 14
            return collect_rows(result.where("repo = 'live'"), "forecast")

        assert forecast(*[9] * 28) != forecast(*([9] * 7 + [0] * 7) * 2)

    @pytest.mark.parametrize("first_day", [1, 20])
    def test_forecasts_zero_with_minimal_training_data(self, spark, first_day):
        views = make_df(
            spark, datasets.VIEWS, (day(first_day), "old", None), (day(30), "new", 5)
        )
        assert (
            collect_rows(backtest_forecast(views), "repo", "forecast")
            == [("old", 0)] * 7
        )


class TestDormancy:
    def test_ranks_dormant_repos_higher_without_leakage(self, spark, sample_dir):
        result = estimates.predict_repo_dormancy(spark, sample_dir)
        repos = result.toPandas()
        dormant = repos.risk[repos.dormant].values
        active = repos.risk[~repos.dormant].values
        assert repos.risk.between(0, 1).all()
        assert np.greater.outer(dormant, active).mean() >= 0.8

        commits = read_table(spark, sample_dir, datasets.COMMITS)
        masked_result = backtest_dormancy(zero_recent_counts(28, commits, "commits"))
        assert collect_rows(masked_result.drop("dormant")) == collect_rows(
            result.drop("dormant")
        )

    def test_more_training_cutoffs_include_earlier_outcomes(self, spark):
        rows = [(day(n), "a", 1) for n in range(1, 60, 5)] + [(day(200), "b", 1)]
        commits = make_df(spark, datasets.COMMITS, *rows)
        few_cutoffs_df, many_cutoffs_df = (
            backtest_dormancy(commits, max_training_cuts=n) for n in (3, 12)
        )
        assert (
            collect_rows(few_cutoffs_df, "risk")
            == [(0.8,)]
            != collect_rows(many_cutoffs_df, "risk")
        )

    def test_risk_defaults_to_half_with_insufficient_history(self, spark):
        rows = [
            (day(1), "a", 1),
            (day(2), "b", 1),
            (day(3), "b", 1),
            (day(30), "a", None),
        ]
        result = backtest_dormancy(
            make_df(spark, datasets.COMMITS, *rows, (day(1), "c", 0))
        )
        assert collect_rows(result) == [("a", 1, True, 0.5), ("b", 0, False, 0.5)]


class TestProfiles:
    def test_clusters_are_compact_and_ordered_by_activity(self, spark, sample_dir):
        repos = estimates.cluster_repo_profiles(spark, sample_dir).toPandas()
        points = np.log1p(repos[["commits", "views", "clones"]].values)
        centroids = np.array(
            [points[repos.cluster == cluster].mean(axis=0) for cluster in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == repos.cluster).mean() >= 0.95
        assert ((points - centroids[repos.cluster]) ** 2).mean() <= 0.4 * points.var(
            axis=0
        ).mean()
        assert (np.diff(centroids.sum(axis=1)) > 0).all()

    def test_identical_points_share_a_cluster(self, spark):
        commits = make_df(
            spark, datasets.COMMITS, (day(1), "a", -3), (day(1), "b", None)
        )
        empty_dfs = make_df(spark, datasets.VIEWS), make_df(spark, datasets.CLONES)
        assert collect_rows(cluster_repos_by_activity(commits, *empty_dfs)) == [
            ("a", 0, 0, 0, 0),
            ("b", 0, 0, 0, 0),
        ]


class TestSimilarRepos:
    def check(self, spark, data_dir):
        exact_pairs = set(run_sql(estimates_sql.ALL_SIMILAR_REPOS, data_dir))
        repos_with_match = {repo for repo, _, other, _ in exact_pairs if other != repo}
        rows = collect_rows(
            match_by_labels(read_table(spark, data_dir, datasets.LABELS))
        )
        assert [row[:2] for row in rows] == sorted({pair[:2] for pair in exact_pairs})
        assert all(
            row in exact_pairs and row[0] != row[2] or row[2:] == (None, None)
            for row in rows
        )
        assert 0 < len(repos_with_match) < len(rows)
        assert sum(row[2] is not None for row in rows) >= 0.95 * len(repos_with_match)

    def test_high_recall_on_sample_data(self, spark, each_sample):
        self.check(spark, each_sample)

    def test_bucket_entries_and_candidate_pairs_scale_linearly_with_sparse_matches(
        self, spark
    ):
        def count_intermediate_rows(n_repos):
            label = pmod(xxhash64("id"), lit(500)).cast("string").alias("label")
            repo_labels = spark.range(8 * n_repos).select(
                (col("id") % n_repos).alias("repo"), label
            )
            n_entries = n_repos * len(BAND_WIDTHS)
            n_pairs = candidates(
                compute_minhash_signatures(repo_labels.distinct()), threshold=0.0
            ).count()
            assert n_pairs < n_entries / 10
            return n_entries + n_pairs

        assert count_intermediate_rows(20_000) <= 4.5 * count_intermediate_rows(5_000)

    def test_avoids_broadcast_joins_even_for_small_inputs(self, spark):
        rows = [(repo, label, 1) for repo in "ab" for label in "vwxyz"]
        matches = match_by_labels(make_df(spark, datasets.LABELS, *rows))
        assert collect_rows(matches) == [("a", 5, "b", 1.0), ("b", 5, "a", 1.0)]
        assert "Broadcast" not in get_physical_plan(matches)

    def test_high_recall_with_many_near_duplicates_among_random_sets(
        self, spark, tmp_path
    ):
        rng = random.Random(1)
        label_sets = [[*"abcde", f"own-{n}", None] for n in range(150)]
        label_sets += [
            rng.sample("abcdefghijklmnopqrstuvwxyzABCD", 4 + n % 9) for n in range(250)
        ]
        rows = [
            {"repo": f"r{n}", "label": label, "issue_nr": number}
            for n, names in enumerate(label_sets)
            for label in names
            for number in (1, 2)
        ]
        self.check(spark, write_tables(tmp_path, {"hist_labels": rows}))


class TestSynonyms:
    def test_groups_labels_with_similar_issue_titles_across_repos(self, spark):
        rng = random.Random(1)
        phrases = [
            ["crash in", "broken", "timeout in"],
            ["add a", "support for", "allow any"],
        ]
        schemes = [("Bug", "enhancement")] * 3 + [
            ("kind/defect", "wish"),
            ("bug ", "wish"),
        ]
        rows = []
        for number in range(1500):
            repo, kind = rng.randrange(50), rng.randrange(2)
            title_kind = kind if rng.random() < 0.85 else 1 - kind
            title = f"{rng.choice(phrases[title_kind])} part{rng.randrange(40)}"
            names = [schemes[repo % 5][kind], f"team-{repo}"]
            names += ["crash"] if title.startswith("crash") else []
            rows.append((f"r{repo}", at(1), number, "open", title, make_labels(*names)))

        groups = group_label_synonyms(make_df(spark, feeds.ISSUES, *rows, *rows[:100]))
        assert collect_rows(
            groups.where("label != canonical_label"), "label", "canonical_label"
        ) == [
            ("bug ", "bug"),
            ("kind/defect", "bug"),
            ("wish", "enhancement"),
        ]

    def test_finds_sample_synonyms_without_false_positives(self, spark, each_sample):
        ground_truth = {
            "bug": ["kind/defect", "type: bug"],
            "enhancement": ["kind/feature", "type: feature"],
            "documentation": ["kind/docs", "type: docs"],
            "question": ["kind/support", "type: question"],
        }
        expected = {
            (label, kind)
            for kind, synonyms in ground_truth.items()
            for label in synonyms
        }
        groups = estimates.label_synonym_groups(spark, each_sample).dropna(
            subset="affinity"
        )
        actual = set(collect_rows(groups, "label", "canonical_label"))
        assert actual <= expected and len(actual) >= 7

    def test_groups_are_unchanged_by_replicating_issues_with_new_ids(
        self, spark, sample_dir
    ):
        issues = read_table(spark, sample_dir, feeds.ISSUES)
        copies = issues.withColumn("copy", explode(lit(list(range(10))))).withColumns(
            {
                "repo": concat_ws("-", "repo", "copy"),
                "number": expr("number * 10 + copy"),
            }
        )
        original_groups, replicated_groups = (
            group_label_synonyms(df).drop("n_issues") for df in (issues, copies)
        )
        assert collect_rows(replicated_groups) == collect_rows(original_groups)

    def test_each_label_appears_once_and_canonical_labels_map_to_themselves(
        self, spark, awkward_dir
    ):
        sql = """SELECT lower(l.name) AS label, count(DISTINCT (repo, number))
                 FROM (SELECT *, unnest(labels) AS l FROM issue_polls)
                 WHERE label IS NOT NULL GROUP BY ALL"""
        rows = collect_rows(estimates.label_synonym_groups(spark, awkward_dir))
        assert_same_rows(
            [(label, n) for label, _, n, _ in rows], run_sql(sql, awkward_dir)
        )
        canonical = {label: name for label, name, *_ in rows}
        assert all(canonical[name] == name for name in canonical.values())


class TestReferrerVisits:
    def test_recovers_true_visits_from_overlapping_polls(self, spark):
        rng = random.Random(1)
        views = {n: 20 * rng.choice([0, 1, 2, 30]) for n in range(1, 61)}
        polls = []
        for poll_day in (14, 15, 15, 19, 26, 33, 46, 60):
            daily_views = [
                (at(n, 0), views[n], 1)
                for n in range(poll_day - 13, poll_day + 1)
                if views[n]
            ]
            total = sum(count for _, count, _ in daily_views)
            polls.append(
                (
                    "a",
                    at(poll_day),
                    daily_views,
                    None,
                    [("x", total // 2, 1), ("y", total // 10, 1)],
                )
            )

        result = estimate_daily_visits(make_df(spark, feeds.TRAFFIC, *polls))
        shares = {"x": 0.5, "y": 0.1}
        expected = [
            (day(n), site, v * shares[site])
            for n, v in views.items()
            if v
            for site in shares
        ]
        assert_same_rows(collect_rows(result, "date", "site", "visits"), expected)

    def test_site_dropped_from_untruncated_list_has_all_visits_on_oldest_day(
        self, spark
    ):
        def make_poll(repo, poll_day, *sites):
            views = [(at(n, 0), 150, 1) for n in range(poll_day - 13, poll_day + 1)]
            return repo, at(poll_day), views, None, list(sites)

        top_ten_sites = [(f"site-{n}", 200, 1) for n in range(10)]
        polls = [make_poll(repo, 14, ("x", 140, 1)) for repo in "ab"]
        polls += [make_poll("a", 15), make_poll("b", 15, *top_ten_sites)]
        result = estimate_daily_visits(make_df(spark, feeds.TRAFFIC, *polls)).where(
            "site = 'x'"
        )
        expected_when_truncated = [("b", day(n), 10) for n in range(1, 16)]
        assert collect_rows(result, "repo", "date", "visits") == [
            ("a", day(1), 140),
            *expected_when_truncated,
        ]

    def test_reproduces_window_totals_when_spikes_are_independent_of_views(self, spark):
        rng = random.Random(2)
        visits = {
            (site, n): rng.choice([0] * 5 + [3] * 10 + [300])
            for site in "uvwxyz"
            for n in range(1, 61)
        }
        poll_days = (14, 15, 18, 21, 25, 26, 30, 33, 37, 40, 44, 60)
        totals = {
            (site, poll_day): sum(
                visits[site, n] for n in range(poll_day - 13, poll_day + 1)
            )
            for site in "uvwxyz"
            for poll_day in poll_days
        }
        polls = [
            (
                "a",
                at(poll_day),
                None,
                None,
                [(site, totals[site, poll_day], 1) for site in "uvwxyz"],
            )
            for poll_day in poll_days
        ]
        result = estimate_daily_visits(make_df(spark, feeds.TRAFFIC, *polls))
        estimated = Counter(
            {row[:2]: row[2] for row in collect_rows(result, "site", "date", "visits")}
        )
        for (site, poll_day), total in totals.items():
            window = [
                estimated[site, day(n)] for n in range(poll_day - 13, poll_day + 1)
            ]
            assert sum(window) == pytest.approx(total, rel=0.05)

    @pytest.mark.parametrize("n_sweeps", [0, 1, 40])
    def test_inconsistent_totals_match_per_day_proportional_fitting(
        self, spark, n_sweeps
    ):
        views = {n: 1 + n * n % 7 for n in range(1, 41)}
        totals = {14: 90, 15: 20, 19: 70, 26: 5, 33: 0, 40: 30}
        windows = {poll_day: range(poll_day - 13, poll_day + 1) for poll_day in totals}
        share = sum(totals.values()) / sum(
            views[n] for window in windows.values() for n in window
        )
        visits = {n: count * share for n, count in views.items()}
        for poll_day in list(totals) * n_sweeps:
            if window_sum := sum(visits[n] for n in windows[poll_day]):
                visits |= {
                    n: visits[n] / window_sum * totals[poll_day]
                    for n in windows[poll_day]
                }

        polls = [
            (
                "a",
                at(poll_day),
                [(at(n), views[n], 1) for n in windows[poll_day]],
                None,
                [("x", total, 1)],
            )
            for poll_day, total in totals.items()
        ]
        result = estimate_daily_visits(
            make_df(spark, feeds.TRAFFIC, *polls), n_sweeps=n_sweeps
        )
        expected = [
            (day(n), round(count, 6)) for n, count in visits.items() if round(count, 6)
        ]
        assert_same_rows(collect_rows(result, "date", "visits"), expected)

    def test_fit_is_distributed_across_partitions_even_for_small_inputs(self, spark):
        polls = [(f"r{n}", at(14), None, None, [("x", 14, 1)]) for n in range(200)]
        assert (
            largest_partition_fraction(
                estimate_daily_visits(make_df(spark, feeds.TRAFFIC, *polls))
            )
            < 0.3
        )

    def test_edge_case_responses_yield_one_row_per_repo_day_and_site(
        self, spark, awkward_dir
    ):
        rows = collect_rows(estimates.daily_referrer_visits(spark, awkward_dir))
        assert 0 < len({row[:3] for row in rows}) == len(rows)
        assert all(
            site is not None and 0 < visits < math.inf for _, _, site, visits, _ in rows
        )
