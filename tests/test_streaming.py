"""Streaming jobs under replays, crashes and awkward arrival orders."""

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sha1, struct, transform

from repotide import datasets, feeds
from repotide.plans import streams
from repotide.runtime import run_in_parallel, session_settings
from repotide.sources.tables import read_table
from repotide.storage.histories import ParquetHistories
from repotide.streaming.commits import DailyCommitsStream
from repotide.streaming.issues import LabelCountsStream, PullTransitionsStream
from repotide.streaming.job import StreamJob
from repotide.streaming.refresh import RefreshStream
from repotide.streaming.replay import get_input_path, replay, split_archive
from repotide.streaming.summary import RepoSummaryStream
from repotide.streaming.traffic import CloneReportStream, TopReferrersStream
from tests.awkward import write_tables
from tests.support import (
    assert_matches_sql,
    at,
    commit,
    day,
    make_df,
    count_shuffled_and_written_rows,
    collect_rows,
)
from tests.test_queries import SQL_BY_QUERY


def create_catalog_folder(folder, *runs) -> str:
    """A folder whose catalogue lists the repo ``a`` in these runs."""
    return write_tables(
        folder, {"repo_polls": [{"repo": "a", "fetched_at": run} for run in runs]}
    )


def test_a_crash_before_a_batch_is_checkpointed_doubles_nothing(
    spark, awkward_dir, monkeypatch
):
    catch_up = StreamJob.catch_up
    batches_of = defaultdict(list)

    def catch_up_with_one_crash(job, *inputs):
        def apply_then_crash(batch, batch_id):
            type(job).apply(job, batch, batch_id)
            batches_of[job].append(batch_id)
            if batches_of[job] == [0, 1]:
                raise OSError("planned crash")

        job.apply = apply_then_crash
        try:
            catch_up(job, *inputs)
        except StreamingQueryException:
            catch_up(job, *inputs)

    def check(query):
        assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)

    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_one_crash)
    monkeypatch.setattr("repotide.streaming.job.COMPACT_FROM", 1)
    queries = [query for query in SQL_BY_QUERY if query.__module__ == streams.__name__]
    run_in_parallel(spark, check, queries)
    assert list(batches_of.values()) == [[0, 1, 1, 2]] * len(queries)


def test_slices_hold_every_row_once_and_keep_runs_together(spark, awkward_dir):
    pulls = read_table(spark, awkward_dir, feeds.PULLS)
    parts = [collect_rows(part, "fetched_at") for part in split_archive(pulls)]
    assert sum(parts, []) == collect_rows(pulls, "fetched_at")
    assert parts[0][-1] < parts[1][0] and parts[1][-1] < parts[2][0]


def test_correcting_an_old_day_moves_all_later_totals_and_a_late_poll_does_not(
    spark, tmp_path
):
    def poll(run, *entries):
        return make_df(
            spark, feeds.TRAFFIC, ("a", run, None, [(at(n), c, 1) for n, c in entries])
        )

    saved = ParquetHistories(spark, str(tmp_path / "saved"))
    saved.replace(datasets.CLONES, make_df(spark, datasets.CLONES, (day(1), "a", 100)))
    first = poll(at(90), (40, 10), (80, 1))
    correction = poll(at(91), (40, 20))
    job = CloneReportStream(
        spark,
        str(tmp_path / "job"),
        create_catalog_folder(tmp_path, at(90), at(91)),
        saved,
    )
    report = replay(job, [first, correction, first])
    assert collect_rows(report, "date", "cum_clones") == [
        (day(1), 100),
        (day(40), 120),
        (day(80), 121),
    ]


def test_a_newly_catalogued_poll_takes_a_site_out_of_the_top_ten(spark, tmp_path):
    morning = make_df(
        spark, feeds.TRAFFIC, ("a", at(1, 6), None, None, [("x.example", 5, 1)])
    )
    evening = make_df(
        spark, feeds.TRAFFIC, ("a", at(1, 18), None, None, [(None, 2, 1)])
    )
    job = TopReferrersStream(
        spark, str(tmp_path / "job"), create_catalog_folder(tmp_path, at(1, 6))
    )
    assert collect_rows(replay(job, [morning])) == [(1, "x.example", 5, 100)]
    create_catalog_folder(tmp_path, at(1, 6), at(1, 18))
    assert collect_rows(replay(job, [evening])) == []


def test_commits_are_forgotten_only_when_no_poll_can_list_them(spark, tmp_path):
    def poll(run, **made):
        return make_df(
            spark, feeds.COMMITS, *[("a", run, s, commit(t)) for s, t in made.items()]
        )

    job = DailyCommitsStream(spark, str(tmp_path))
    first = poll(at(15, 0), oldest=at(1, 0), newest=at(15, 0), future=at(300))
    again = poll(at(15, 0), oldest=at(1, 0), pushed_late=at(1, 0))
    replay(job, [first, poll(at(15, 0)), again, poll(at(60), spring=at(59))])
    poll(at(61), spring=at(59)).write.mode("append").parquet(get_input_path(job))
    query = job.start(
        spark.readStream.schema(feeds.COMMITS.schema).parquet(get_input_path(job))
    )
    query.awaitTermination()

    assert collect_rows(job.result(), "date", "commits") == [
        (day(1), 2),
        (day(15), 1),
        (day(59), 1),
    ]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]


def test_a_crash_between_events_and_states_loses_and_doubles_no_event(
    spark, tmp_path, monkeypatch
):
    def poll(n, state):
        return make_df(spark, feeds.PULLS, ("a", at(n), 7, state))

    def die(*_):
        raise OSError("planned crash")

    job = PullTransitionsStream(spark, str(tmp_path))
    replay(job, [poll(1, "open")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.last_seen, "append", die)
        replay(job, [poll(2, "closed")])
    events = replay(job, [poll(300, "open")])
    assert collect_rows(events) == [
        ("a", 7, at(2), "closed", at(1)),
        ("a", 7, at(300), "reopened", at(2)),
    ]


def test_pulls_wait_for_their_catalogue_entry_and_older_polls_are_let_go(
    spark, tmp_path
):
    job = RepoSummaryStream(spark, str(tmp_path))

    def deliver(entry, *pulls):
        parts = make_df(spark, feeds.REPOS, entry), make_df(spark, feeds.PULLS, *pulls)
        summary = replay(
            job, *[[part] for part in (*parts, make_df(spark, feeds.COMMITS))]
        )
        return collect_rows(summary, "fetched_at", "open_prs", "closed_prs")

    old = ("a", at(1), 7, "open")
    new = ("a", at(2), 7, "closed")
    assert deliver(("a", at(1)), old, new) == [(at(1), 1, 0)]
    assert deliver(("a", at(2)), new) == [(at(2), 0, 1)]
    job.compact()
    assert job.activity.read().count() == 1
    assert deliver(("a", at(3), True)) == []


class TestCostOfOneRow:
    """A one-row batch after a large one must shuffle and write a small part of what that did."""

    @pytest.fixture
    def polls(self, spark, tmp_path):
        """A poll of 400 repos with 30 pulls and issues each, and clones in each of 30 months."""
        repo = sha1((col("id") % 400).cast("string")).alias("repo")
        keys = spark.range(12_000, numPartitions=1).select(
            repo, lit(at(900)).alias("fetched_at")
        )
        items = keys.selectExpr(
            "*", "monotonically_increasing_id() AS number", "'open' AS state"
        )
        days = [struct(lit(at(30 * n)).alias("timestamp")) for n in range(1, 31)]
        clones = transform(array(*days), lambda entry: entry.withField("count", lit(1)))
        catalog = keys.distinct().to(feeds.REPOS.schema)
        tables = {
            feeds.REPOS: catalog,
            feeds.PULLS: items,
            feeds.ISSUES: items,
            feeds.TRAFFIC: catalog.withColumn("clones", clones),
        }
        for feed, rows in tables.items():
            rows.to(feed.schema).write.parquet(f"{tmp_path}/{feed.table}.parquet")
        return {feed: read_table(spark, str(tmp_path), feed) for feed in tables}

    def check(self, spark, job, large, small):
        def cost(batch_id, inputs):
            with session_settings(
                spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
            ):
                return count_shuffled_and_written_rows(
                    spark, lambda: job.apply(job.transform(*inputs), batch_id)
                )

        first, second = cost(0, large), cost(1, small)
        assert all(0 < later < earlier / 10 for earlier, later in zip(first, second))

    def test_label_counts(self, spark, polls, tmp_path):
        one = make_df(spark, feeds.ISSUES, ("a", at(901), 1, "open"))
        self.check(
            spark,
            LabelCountsStream(spark, f"{tmp_path}/job"),
            [polls[feeds.ISSUES]],
            [one],
        )

    def test_pull_transitions(self, spark, polls, tmp_path):
        repo, _, number, _ = polls[feeds.PULLS].first()
        job = PullTransitionsStream(spark, f"{tmp_path}/job")
        one = make_df(spark, feeds.PULLS, (repo, at(901), number, "closed"))
        self.check(spark, job, [polls[feeds.PULLS]], [one])
        assert collect_rows(job.result(), "event") == [("closed",)]

    def test_repo_summary(self, spark, polls, tmp_path):
        job = RepoSummaryStream(spark, f"{tmp_path}/job")
        no_commits = make_df(spark, feeds.COMMITS)
        one = make_df(
            spark, feeds.PULLS, (polls[feeds.REPOS].first().repo, at(900), 1, "closed")
        )
        large = [polls[feeds.REPOS], polls[feeds.PULLS], no_commits]
        self.check(spark, job, large, [make_df(spark, feeds.REPOS), one, no_commits])
        assert collect_rows(job.result(), "open_prs", "closed_prs") == [
            (30, 0)
        ] * 399 + [(30, 1)]

    def test_cumulative_clones(self, spark, polls, tmp_path):
        job = CloneReportStream(spark, f"{tmp_path}/job", str(tmp_path))
        repo = polls[feeds.REPOS].first().repo
        one = make_df(spark, feeds.TRAFFIC, (repo, at(900), None, [(at(899), 5, 1)]))
        self.check(spark, job, [polls[feeds.TRAFFIC]], [one])
        assert job.result().agg(F.max("cum_clones")).first()[0] == 35

    def test_refresh(self, spark, polls, tmp_path):
        store = ParquetHistories(spark, f"{tmp_path}/job")
        job = RefreshStream(store, store.folder, str(tmp_path), ["labels"])
        is_late = col("repo") == polls[feeds.REPOS].first().repo
        self.check(
            spark,
            job,
            *[[polls[feeds.REPOS].filter(part)] for part in (~is_late, is_late)],
        )
        assert store.read(datasets.LABELS).count() == 12_000
