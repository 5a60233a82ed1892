"""End-to-end tests for batch jobs: outputs, idempotency and failure recovery."""

import json
from itertools import count

import pytest

from repotide import cli, datasets, feeds
from repotide.jobs import main, report
from repotide.jobs.backfill import TRAFFIC_DATASETS, TrafficBackfill
from repotide.jobs.maintenance import check_history_health, purge_untracked, sync_labels
from repotide.plans import refresh_sql, storage_sql
from repotide.sources.tables import read_polls, read_table
from repotide.storage import files
from repotide.storage.histories import CsvHistories, ParquetHistories, UnreadableHistory
from repotide.storage.versions import list_current_paths
from tests.support import (
    assert_matches_sql,
    at,
    day,
    read_all_files,
    make_df,
    collect_rows,
)

VIEWS_CSV = "date,repo,views\n2024-01-01,a,3\n"
# Intentionally corrupt: the date cannot be parsed.
CORRUPT_CSV = "date,repo,views\nsoon,a,3\n"


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    return ParquetHistories(
        spark, str(tmp_path), seed=ParquetHistories(spark, awkward_dir)
    )


def test_run_writes_only_selected_datasets_and_is_idempotent(
    spark, store, awkward_dir, tmp_path
):
    def run_job():
        selected = ["referrers", "general"]
        written = main.run(
            store, str(tmp_path), selected, fetch=True, poll_folder=awkward_dir
        )
        exported = report.REFERRERS.table(spark, str(tmp_path)).read()
        return (
            written,
            collect_rows(exported),
            [collect_rows(store.read(d)) for d in datasets.resolve_datasets(selected)],
        )

    first_result = run_job()
    assert first_result[0] == ["referrers"]
    assert run_job() == first_result
    assert {path.name for path in tmp_path.iterdir()} == {
        "hist_refs",
        "hist_general",
        "referrers",
    }


def test_since_skips_earlier_runs(store, awkward_dir, tmp_path):
    main.run(
        store,
        str(tmp_path),
        ["general"],
        fetch=True,
        poll_folder=awkward_dir,
        since=at(86),
    )
    dates = {row.date for row in store.read(datasets.GENERAL).collect()}
    assert {date for date in dates if date > day(50)} == {day(86), day(99)}


def test_empty_selection_or_unknown_dataset_writes_nothing(
    store, awkward_dir, tmp_path
):
    assert main.run(store, str(tmp_path), [], fetch=True, poll_folder=awkward_dir) == []
    with pytest.raises(ValueError, match="unknown dataset 'stars'"):
        main.run(
            store,
            str(tmp_path),
            ["views", "stars"],
            fetch=True,
            poll_folder=awkward_dir,
        )
    assert not read_all_files(tmp_path)


def test_fetch_fails_on_corrupt_history(spark, awkward_dir, tmp_path):
    (tmp_path / "hist_views.csv").write_text(CORRUPT_CSV)
    csv_store = CsvHistories(spark, str(tmp_path))
    with pytest.raises(UnreadableHistory):
        main.run(
            csv_store, str(tmp_path), ["views"], fetch=True, poll_folder=awkward_dir
        )
    assert list(read_all_files(tmp_path).values()) == [CORRUPT_CSV.encode()]
    assert collect_rows(check_history_health(csv_store, datasets.VIEWS)) == [
        ("unreadable", None, None)
    ]


@pytest.mark.parametrize(
    "content", [None, "date,repo,views\n", "date,repo\n2024-01-01,a\n", CORRUPT_CSV]
)
def test_skipped_report_preserves_previous_export(spark, tmp_path, content):
    def export(dir_name, history_csv):
        (tmp_path / dir_name).mkdir()
        if history_csv is not None:
            (tmp_path / dir_name / "hist_views.csv").write_text(history_csv)
        return main.run(
            CsvHistories(spark, str(tmp_path / dir_name)), str(tmp_path / "reports")
        )

    assert export("sound", VIEWS_CSV) == ["views"]
    before = read_all_files(tmp_path / "reports")
    assert export("unusable", content) == []
    assert read_all_files(tmp_path / "reports") == before


def test_corrupt_older_partition_skips_only_affected_report(spark, tmp_path):
    store = ParquetHistories(spark, str(tmp_path))
    for dataset in (datasets.VIEWS, datasets.CLONES):
        store.replace(
            dataset, make_df(spark, dataset, (day(1), "a", 1), (day(40), "a", 2))
        )
    (january_file,) = tmp_path.glob("hist_views/*/month=2024-01-01/*.parquet")
    january_file.write_bytes(b"corrupted on purpose")

    assert main.run(ParquetHistories(spark, str(tmp_path)), str(tmp_path)) == ["clones"]
    with pytest.raises(UnreadableHistory):
        store.upsert(datasets.VIEWS, make_df(spark, datasets.VIEWS, (day(2), "a", 1)))


def test_late_arriving_poll_between_backfills_is_applied_exactly_once(spark, tmp_path):
    def make_backfill(n_cataloged, *responses):
        catalog = make_df(
            spark, feeds.REPOS, *[response[:2] for response in responses[:n_cataloged]]
        )
        polls = {
            feeds.REPOS: catalog,
            feeds.TRAFFIC: make_df(spark, feeds.TRAFFIC, *responses),
        }
        return TrafficBackfill(polls, store, str(tmp_path))

    store = ParquetHistories(spark, str(tmp_path))
    newer_poll = ("a", at(9), [(at(2), 50, 1)])
    late_poll = ("a", at(3), [(at(1), 7, 1), (at(2), 3, 1)])
    make_backfill(1, newer_poll).run()
    assert make_backfill(1, newer_poll, late_poll).pending_runs() == 0
    second_backfill = make_backfill(2, newer_poll, late_poll)
    assert second_backfill.pending_runs() == 1
    second_backfill.run()
    assert not make_backfill(2, newer_poll, late_poll).step()

    assert collect_rows(store.read(datasets.VIEWS), "date", "views") == [
        (day(1), 7),
        (day(2), 50),
    ]
    expected_log = [("views", at(3), 1, 0, 1, 2), ("views", at(9), 1, 0, 0, 1)]
    assert collect_rows(second_backfill.log.read()) == expected_log


# Each step commits five writes: the claims, the log, two histories and the progress checkpoint.
@pytest.mark.parametrize("writes_before_stop", [5, 6, 7, 8, 9])
def test_backfill_resumes_to_same_result_after_failure_at_any_write(
    spark, store, awkward_dir, tmp_path, monkeypatch, writes_before_stop
):
    polls = read_polls(spark, awkward_dir, TRAFFIC_DATASETS)
    create_marker = files.create_marker
    write_counter = count()

    def failing_create_marker(session, path):
        if "_COMPLETE" in path and next(write_counter) >= writes_before_stop:
            raise OSError("planned stop")
        create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "create_marker", failing_create_marker)
        TrafficBackfill(polls, store, str(tmp_path)).run(runs_per_step=3)
    resumed = TrafficBackfill(polls, store, str(tmp_path))
    assert resumed.pending_runs() == 5
    resumed.run()

    assert_matches_sql(resumed.log.read(), storage_sql.BACKFILL_LOG, awkward_dir)
    views, clones = (
        store.read(dataset).drop("fetched_at") for dataset in TRAFFIC_DATASETS
    )
    assert_matches_sql(views, refresh_sql.REFRESHED_VIEWS, awkward_dir)
    assert_matches_sql(clones, refresh_sql.REFRESHED_CLONES, awkward_dir)


def test_label_sync_is_idempotent(spark, store, awkward_dir):
    polls = read_polls(spark, awkward_dir, [datasets.LABELS])
    remaining = [
        row[:3]
        for row in collect_rows(sync_labels(polls, store))
        if row[3] != "deleted"
    ]
    assert collect_rows(store.read(datasets.LABELS)) == remaining
    assert set(collect_rows(sync_labels(polls, store), "action")) == {
        ("kept",),
        ("untouched",),
    }


def test_purge_preserves_other_rows_and_is_idempotent(spark, store, awkward_dir):
    catalog = read_table(spark, awkward_dir, feeds.REPOS)
    before = collect_rows(store.read(datasets.VIEWS))
    purged = {
        row.repo for row in purge_untracked(catalog, store, chosen=["views"]).collect()
    }
    assert purged
    assert collect_rows(store.read(datasets.VIEWS)) == [
        row for row in before if row[1] not in purged
    ]
    assert purge_untracked(catalog, store, chosen=["views"]).isEmpty()


class TestCommandLine:
    @pytest.fixture(autouse=True)
    def use_test_session(self, spark, monkeypatch):
        monkeypatch.setattr(cli, "build_session", lambda: spark)

    @pytest.mark.parametrize(
        "file_format, replaced",
        [("csv", "version=00000001"), ("parquet", "version=00000001/month=2024-01-01")],
    )
    def test_report_includes_raw_responses_and_plain_csv_history(
        self, tmp_path, capsys, file_format, replaced
    ):
        poll = {"repo": "a", "fetched_at": "2024-01-03T00:00:00Z"}
        views = [{"timestamp": "2024-01-02T00:00:00Z", "count": 5}]
        for entity, line in {
            "repos": poll,
            "traffic": {**poll, "views": views},
        }.items():
            (tmp_path / "landing" / entity).mkdir(parents=True)
            (tmp_path / "landing" / entity / "1.jsonl").write_text(json.dumps(line))
        (tmp_path / "hist_views.csv").write_text(VIEWS_CSV)
        history_args = [
            f"--histories={tmp_path}",
            f"--format={file_format}",
            "--datasets",
            "views",
        ]
        path_args = [f"--landing={tmp_path}/landing", f"--parsed={tmp_path}/parsed"]

        for _ in range(2):
            cli.main(["ingest", *path_args, "--delivery=first", *history_args])
        cli.main(["run", f"--reports={tmp_path}/reports", *history_args])
        cli.main(["superseded", str(tmp_path)])

        (part_file,) = tmp_path.glob("reports/views/*/part-*.json")
        assert [json.loads(line) for line in part_file.read_text().splitlines()] == [
            {"date": str(day(1)), "repo": "a", "views": 3, "point_no": 1},
            {"date": str(day(2)), "repo": "a", "views": 5, "point_no": 2},
        ]
        assert capsys.readouterr().out.splitlines() == [
            f"file:{tmp_path}/reports/views/version=00000001",
            f"file:{tmp_path}/hist_views/{replaced}",
        ]

    def test_printed_paths_contain_each_current_row_once(self, spark, tmp_path, capsys):
        (tmp_path / "hist_views.csv").write_text(VIEWS_CSV)
        for _ in range(2):
            cli.main(
                ["run", f"--histories={tmp_path}", f"--reports={tmp_path}/reports"]
            )
        uncommitted_dir = tmp_path / "reports/views/version=00000003"
        uncommitted_dir.mkdir()
        (uncommitted_dir / "part-0.json").write_text("{}")
        cli.main(["current", f"{tmp_path}/reports"])
        cli.main(["current", f"{tmp_path}/reports", "views"])
        _, report_path, *current_paths = capsys.readouterr().out.splitlines()
        assert current_paths == [report_path] * 2
        assert collect_rows(spark.read.json(report_path), "views") == [(3,)]

    def test_timestamped_ingest_is_independent_of_delivery_order(self, spark, tmp_path):
        for delivery, view_count in [("2024-01-03", 3), ("2024-01-09", 50)]:
            poll = {"repo": "a", "fetched_at": f"{delivery}T00:00:00Z"}
            views = [{"timestamp": "2024-01-02T00:00:00Z", "count": view_count}]
            for entity, line in {
                "repos": poll,
                "traffic": {**poll, "views": views},
            }.items():
                (tmp_path / delivery / entity).mkdir(parents=True)
                (tmp_path / delivery / entity / "1.jsonl").write_text(json.dumps(line))

        for order in (["2024-01-03", "2024-01-09"], ["2024-01-09", "2024-01-03"]):
            history_dir = f"{tmp_path}/from-{order[0]}"
            options = [
                f"--histories={history_dir}",
                f"--parsed={tmp_path}",
                "--datasets",
                "views",
            ]
            for name in order:
                delivery_args = [f"--landing={tmp_path}/{name}", f"--delivery={name}"]
                cli.main(["ingest", "--stamp", "--compact", *delivery_args, *options])
            history = CsvHistories(spark, history_dir).read(datasets.VIEWS)
            assert collect_rows(history) == [(day(2), "a", 50, at(9, 0))]

    def test_corrupt_history_exits_with_error_message(self, awkward_dir, tmp_path):
        (tmp_path / "hist_views.csv").write_text(CORRUPT_CSV)
        path_args = [
            f"--fetch={awkward_dir}",
            f"--histories={tmp_path}",
            f"--reports={tmp_path}",
        ]
        with pytest.raises(SystemExit, match="hist_views.csv has 1 damaged row"):
            cli.main(["run", *path_args, "--datasets", "views"])

    def test_builtin_query_is_listed_and_writes_output(
        self, spark, awkward_dir, tmp_path, capsys
    ):
        name = "view_history_change_feed"
        output = str(tmp_path / "changes")
        cli.main(["queries"])
        assert name in capsys.readouterr().out
        cli.main(["query", name, "--tables", awkward_dir, "--output", output])
        assert_matches_sql(
            spark.read.parquet(output), refresh_sql.VIEW_CHANGES, awkward_dir
        )


def test_gzip_outputs_are_readable_directly_and_by_later_jobs(spark, tmp_path):
    store = CsvHistories(spark, str(tmp_path), gzip=True)
    reports_dir = str(tmp_path / "reports")
    rows = [(day(1), "a", 3), (day(2), "two\nlines", None)]
    store.replace(datasets.VIEWS, make_df(spark, datasets.VIEWS, *rows))
    assert main.run(store, reports_dir, ["views"], gzip_reports=True) == ["views"]

    assert {"".join(part.suffixes) for part in tmp_path.rglob("part-*")} == {
        ".csv.gz",
        ".json.gz",
    }
    assert collect_rows(CsvHistories(spark, str(tmp_path)).read(datasets.VIEWS)) == rows
    report_df = spark.read.json(
        list_current_paths(spark, reports_dir, "views"), report.VIEWS.schema
    )
    assert collect_rows(report_df.drop("point_no")) == rows
