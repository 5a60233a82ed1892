"""Tests for history and table storage: round trips, corruption, failed and incremental writes."""

import shutil
from functools import partial

import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from repotide.datasets import CLONES, LABELS, REFERRERS, REFERRERS_BY_SITE
from repotide.jobs.maintenance import copy_histories
from repotide.runtime import session_settings
from repotide.storage.files import UnusablePath
from repotide.storage.histories import (
    CsvHistories,
    NarrowerKey,
    ParquetHistories,
    UnreadableHistory,
)
from repotide.storage.tables import Table
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    at,
    day,
    with_failing_column,
    read_all_files,
    make_df,
    sort_rows,
    collect_rows,
)

STORAGE_FACTORIES = {
    "csv": CsvHistories,
    "parquet": partial(ParquetHistories, period=None),
    "parquet by month": ParquetHistories,
    "parquet by day": partial(ParquetHistories, period="day"),
}
SAMPLE_ROWS = [(day(1), "a", 1), (day(40), "a", 2), (day(40), "b", 3)]


@pytest.fixture(params=STORAGE_FACTORIES)
def open_store(request, spark, tmp_path):
    """Return a factory that reopens the same store on each call, simulating successive jobs."""
    return partial(STORAGE_FACTORIES[request.param], spark, str(tmp_path))


def test_successive_upserts_merge_into_stored_history(spark, open_store):
    assert open_store().read(CLONES).dtypes == make_df(spark, CLONES).dtypes
    open_store().upsert(CLONES, make_df(spark, CLONES, *SAMPLE_ROWS))
    extra_column_df = make_df(spark, CLONES, (day(40), "a", None)).withColumn(
        "note", lit("new")
    )
    open_store().upsert(CLONES, extra_column_df)
    open_store().upsert(CLONES, make_df(spark, CLONES, (day(80), "c", 4)))
    assert collect_rows(open_store().read(CLONES)) == [
        (day(1), "a", 1, None),
        (day(40), "a", None, "new"),
        (day(40), "b", 3, None),
        (day(80), "c", 4, None),
    ]


def test_empty_batch_writes_nothing(spark, open_store, tmp_path):
    open_store().replace(CLONES, make_df(spark, CLONES, *SAMPLE_ROWS))
    files_before = read_all_files(tmp_path)
    open_store().upsert(CLONES, make_df(spark, CLONES))
    assert read_all_files(tmp_path) == files_before


def test_write_failing_before_commit_marker_is_not_visible(
    spark, open_store, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("planned failure")

    open_store().replace(CLONES, make_df(spark, CLONES, *SAMPLE_ROWS))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("repotide.storage.files.create_marker", raise_os_error)
        open_store().upsert(CLONES, make_df(spark, CLONES, (day(1), "a", 99)))
    assert collect_rows(open_store().read(CLONES)) == SAMPLE_ROWS

    open_store().upsert(CLONES, make_df(spark, CLONES, (day(80), "c", 4)))
    assert collect_rows(open_store().read(CLONES)) == [*SAMPLE_ROWS, (day(80), "c", 4)]


def test_replace_with_fewer_rows_leaves_no_stale_rows(spark, open_store):
    for rows in (SAMPLE_ROWS, SAMPLE_ROWS[:1], []):
        open_store().replace(CLONES, make_df(spark, CLONES, *rows))
        assert collect_rows(open_store().read(CLONES)) == rows


def test_upsert_ignores_polls_older_than_stored_timestamp(spark, open_store):
    stamped = CLONES.stamped()
    newer_row = (day(1), "a", 2, at(9, 1e-6))
    older_row = (day(1), "a", 1, at(9, 0))
    open_store().upsert(stamped, make_df(spark, stamped, newer_row))
    open_store().upsert(stamped, make_df(spark, stamped, older_row))
    open_store().upsert(CLONES, make_df(spark, stamped, older_row))
    assert collect_rows(open_store().read(stamped)) == [newer_row]


def test_batch_without_poll_timestamps_overwrites_timestamped_rows(spark, open_store):
    stamped = CLONES.stamped()
    open_store().upsert(stamped, make_df(spark, stamped, (day(1), "a", 5, at(9))))
    open_store().upsert(CLONES, make_df(spark, CLONES, (day(1), "a", 99)))
    assert collect_rows(open_store().read(CLONES), "clones") == [(99,)]


def test_upsert_rejects_narrower_key_even_after_replace_or_copy(
    spark, open_store, tmp_path
):
    site_rows = [(day(1), "a", site, 1) for site in "xyz"]
    open_store().upsert(REFERRERS_BY_SITE, make_df(spark, REFERRERS, *site_rows))
    open_store().replace(REFERRERS, open_store().read(REFERRERS))
    copied_store = CsvHistories(spark, str(tmp_path / "copy"))
    copy_histories(open_store(), copied_store, [REFERRERS])
    for store in (
        open_store(),
        copied_store,
        CsvHistories(spark, str(tmp_path / "new"), seed=copied_store),
    ):
        with pytest.raises(NarrowerKey, match="site"):
            store.upsert(REFERRERS, make_df(spark, REFERRERS, (day(2), "b", "x", 1)))
    assert collect_rows(open_store().read(REFERRERS)) == site_rows


def test_rejects_path_with_glob_characters(spark, tmp_path):
    folder = tmp_path / "h[prod]"
    folder.mkdir()
    (folder / "hist_clones.csv").write_text("date,repo,clones\n2024-01-01,a,1\n")
    with pytest.raises(UnusablePath):
        CsvHistories(spark, str(folder)).read(CLONES)
    with pytest.raises(UnusablePath):
        Table(spark, str(folder), CLONES.schema).replace(
            make_df(spark, CLONES, *SAMPLE_ROWS)
        )
    assert len(read_all_files(tmp_path)) == 1


def test_csv_history_is_materialized_on_read(spark, tmp_path):
    (tmp_path / "hist_clones.csv").write_text("date,repo,clones\n2024-01-01,a,1\n")
    history_df = CsvHistories(spark, str(tmp_path)).read(CLONES)
    (tmp_path / "hist_clones.csv").write_text(
        "damaged on purpose, so that any read would fail"
    )
    assert collect_rows(history_df) == SAMPLE_ROWS[:1]


def test_label_history_appends_only_new_rows_and_is_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("repotide.storage.histories.COMPACT_FROM", 3)
    store = ParquetHistories(spark, str(tmp_path))
    rows = [("a", None, n) for n in range(5)]
    for n in range(1, 6):
        store.upsert(LABELS, make_df(spark, LABELS, *rows[:n]))
        versions = store.versions(LABELS).current()
        assert collect_rows(spark.read.parquet(versions[-1])) == [rows[n - 1]]
        assert len(versions) <= 3
    assert collect_rows(ParquetHistories(spark, str(tmp_path)).read(LABELS)) == rows


def test_single_partition_versions_are_compacted_as_they_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("repotide.storage.histories.COMPACT_FROM", 3)
    store = ParquetHistories(spark, str(tmp_path))
    expected = {}
    for count, n in enumerate([1, 40, 1, 80, 40, 120, 1]):
        expected[n] = (day(n), "a", count)
        store.upsert(CLONES, make_df(spark, CLONES, expected[n]))
    assert len(store.versions(CLONES).current()) <= 4
    assert collect_rows(ParquetHistories(spark, str(tmp_path)).read(CLONES)) == sorted(
        expected.values()
    )


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    store = ParquetHistories(spark, str(tmp_path), period="day")
    store.replace(CLONES, make_df(spark, CLONES, *SAMPLE_ROWS))
    partition_dirs = store.period_folders(CLONES)
    (unaffected_file,) = tmp_path.glob("*/*/day=2024-01-01/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(b"damaged on purpose, so that any read would fail")

    store.upsert(CLONES, make_df(spark, CLONES, (day(40), "a", 7)))
    unaffected_file.write_bytes(original_bytes)
    assert store.period_folders(CLONES)["2024-01-01"] == partition_dirs["2024-01-01"]
    assert store.versions(CLONES).superseded() == [partition_dirs["2024-02-09"]]
    assert collect_rows(store.read(CLONES)) == [
        SAMPLE_ROWS[0],
        (day(40), "a", 7),
        SAMPLE_ROWS[2],
    ]


def test_history_is_complete_without_superseded_directories(
    spark, open_store, tmp_path
):
    open_store().replace(CLONES, make_df(spark, CLONES, (day(200), "replaced", 0)))
    open_store().replace(CLONES, make_df(spark, CLONES, SAMPLE_ROWS[1]))
    for row in (SAMPLE_ROWS[1], SAMPLE_ROWS[0], SAMPLE_ROWS[2]):
        open_store().upsert(CLONES, make_df(spark, CLONES, row))
    superseded = open_store().versions(CLONES).superseded()

    def ignore_superseded(folder, names):
        return [name for name in names if f"file:{folder}/{name}" in superseded]

    shutil.copytree(
        tmp_path / CLONES.table,
        tmp_path / "kept" / CLONES.table,
        ignore=ignore_superseded,
    )
    assert (
        collect_rows(type(open_store())(spark, str(tmp_path / "kept")).read(CLONES))
        == SAMPLE_ROWS
    )
    assert not (tmp_path / "kept" / CLONES.table / "version=00000003").exists()


def test_store_supports_changing_partition_granularity(spark, tmp_path):
    for period, row in zip(("day", None, "month"), SAMPLE_ROWS):
        store = ParquetHistories(spark, str(tmp_path), period=period)
        store.upsert(CLONES, make_df(spark, CLONES, row))
    assert (
        collect_rows(ParquetHistories(spark, str(tmp_path), period="day").read(CLONES))
        == SAMPLE_ROWS
    )


def test_csv_part_files_are_globally_sorted_by_key(spark, tmp_path):
    rows = [
        (repo, label, n)
        for n in (10, 9)
        for label in (None, "x", "Y")
        for repo in "bCaD"
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        CsvHistories(spark, str(tmp_path)).upsert(LABELS, make_df(spark, LABELS, *rows))
    part_files = sorted(tmp_path.glob("hist_labels/*/part-*.csv"))
    lines = [
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert len(part_files) > 1
    assert lines == [f"{repo},{label or ''},{n}" for repo, label, n in sort_rows(rows)]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text() | st.text(' ,"\\\r\n#\0\ufeff'), min_size=30, max_size=80
    )
)
@example([*EDGE_CASE_TEXTS, None, "\r", '"', '""', '"\0', "x" * 100_000])
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    folder = str(tmp_path_factory.mktemp("csv"))
    rows = [(text, text, number) for number, text in enumerate(texts)]
    CsvHistories(spark, folder).replace(LABELS, make_df(spark, LABELS, *rows))
    assert collect_rows(CsvHistories(spark, folder).read(LABELS)) == sort_rows(rows)


def test_csv_round_trips_with_pandas(spark, tmp_path):
    data = {
        "site": ['a,"b"', "c\nd"],
        "views": [3, None],
        "repo": "r",
        "date": [day(1), day(2)],
    }
    pd.DataFrame(data).to_csv(
        tmp_path / "hist_refs.csv", index=False, lineterminator="\r\n"
    )
    store = CsvHistories(spark, str(tmp_path))
    store.upsert(REFERRERS, make_df(spark, REFERRERS, (day(3), "r", "e\\f", 5)))
    (part_file,) = tmp_path.glob("hist_refs/*/part-*.csv")
    assert pd.read_csv(part_file).fillna(-1).values.tolist() == [
        ["2024-01-01", "r", 'a,"b"', 3],
        ["2024-01-02", "r", "c\nd", -1],
        ["2024-01-03", "r", "e\\f", 5],
    ]


@pytest.mark.parametrize("content", ["", "date,repo,clones\n"])
def test_csv_without_rows_reads_as_empty_history_with_schema(spark, tmp_path, content):
    (tmp_path / "hist_clones.csv").write_text(content)
    history_df = CsvHistories(spark, str(tmp_path)).read(CLONES)
    assert history_df.isEmpty()
    assert history_df.dtypes == make_df(spark, CLONES).dtypes


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [
        "date,repo,clones\n2024-01-01,a,many\n",
        "date,repo,clones\n2024-01-01,a,1.5\n",
        "date,repo,clones\nsoon,a,1\n",
        "date,repo,clones\n2024,a,1\n",
        "date,repo,clones\n2024-02-30,a,1\n",
        "date,repo,clones\n2024-01-01,a\n",
        "date,repo,clones\n2024-01-01,a,1,2\n",
        "repo,clones\na,1\na,2\n",
        "<html>Try again later</html>\n",
    ],
)
def test_upsert_fails_on_corrupt_csv_without_modifying_files(spark, tmp_path, content):
    (tmp_path / "hist_clones.csv").write_text(content)
    files_before = read_all_files(tmp_path)
    with pytest.raises(UnreadableHistory):
        CsvHistories(spark, str(tmp_path)).upsert(
            CLONES, make_df(spark, CLONES, *SAMPLE_ROWS)
        )
    assert read_all_files(tmp_path) == files_before


@pytest.mark.parametrize(
    "writer, reader", [("csv", "parquet"), ("parquet by month", "csv")]
)
def test_read_raises_on_storage_format_mismatch(spark, tmp_path, writer, reader):
    STORAGE_FACTORIES[writer](spark, str(tmp_path)).replace(
        CLONES, make_df(spark, CLONES, *SAMPLE_ROWS)
    )
    with pytest.raises(UnreadableHistory):
        STORAGE_FACTORIES[reader](spark, str(tmp_path)).read(CLONES)


def test_table_append_is_idempotent_even_after_failed_attempt(spark, tmp_path):
    table = Table(spark, str(tmp_path), CLONES.schema)
    first_df = make_df(spark, CLONES, SAMPLE_ROWS[0])
    second_df = make_df(spark, CLONES, *SAMPLE_ROWS[1:])
    table.append(first_df, "2024/01")
    with pytest.raises(Exception, match="planned failure"):
        table.append(with_failing_column(second_df, "clones"), "2024/02")
    assert collect_rows(table.read()) == SAMPLE_ROWS[:1]
    for df, batch_id in [
        (second_df, "2024/02"),
        (second_df, "2024/02"),
        (first_df, "2024/01"),
    ]:
        table.append(df, batch_id)
    assert collect_rows(table.read()) == SAMPLE_ROWS
    assert collect_rows(table.read("2024/02")) == SAMPLE_ROWS[1:]


def test_compaction_preserves_rows_and_batch_ids(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), CLONES.schema)
    for batch_id, row in enumerate([*SAMPLE_ROWS, SAMPLE_ROWS[0]]):
        table.append(make_df(spark, CLONES, row), batch_id)
    rows_before = collect_rows(table.read())
    with pytest.raises(Exception, match="planned failure"):
        table.compact(lambda df: with_failing_column(df, "clones"))
    assert collect_rows(table.read()) == rows_before
    table.compact()
    assert len(table.read().inputFiles()) == 1

    superseded = [path.rpartition("/")[2] for path in table.versions.superseded()]
    assert superseded[:4] == [f"version=0000000{n}" for n in range(1, 5)]
    shutil.copytree(tmp_path / "table", tmp_path / "kept", ignore=lambda *_: superseded)
    copied_table = Table(spark, str(tmp_path / "kept"), CLONES.schema)
    copied_table.append(make_df(spark, CLONES, SAMPLE_ROWS[1]), 1)
    assert collect_rows(copied_table.read()) == rows_before


def test_compaction_skips_large_version_until_others_reach_similar_size(
    spark, tmp_path
):
    large_df = spark.range(50_000).select(xxhash64("id").alias("id"))
    table = Table(spark, str(tmp_path), large_df.schema)
    table.replace(large_df)
    (large_version,) = table.versions.current()
    for batch_id in range(2):
        table.append(spark.range(1), batch_id)
    table.compact()
    assert table.versions.current()[:-1] == [large_version]
    table.append(large_df, "as large")
    table.compact()
    assert len(table.versions.current()) == 1
    assert table.read().count() == 100_002


@pytest.fixture
def appended(spark, tmp_path):
    """Return a table with the first two sample rows, each appended as a separate batch."""
    table = Table(spark, str(tmp_path), CLONES.schema)
    for batch_id in range(2):
        table.append(make_df(spark, CLONES, SAMPLE_ROWS[batch_id]), batch_id)
    return table


def test_append_during_compaction_preserves_rows(spark, appended):
    def append_during_compaction(df):
        appended.append(make_df(spark, CLONES, SAMPLE_ROWS[2]), "late")
        return df

    staged = appended.stage_compaction(append_during_compaction)
    assert collect_rows(appended.read()) == SAMPLE_ROWS
    assert appended.versions.superseded() == []
    appended.versions.commit(staged)
    assert collect_rows(appended.read()) == SAMPLE_ROWS
    assert len(appended.versions.current()) == len(appended.versions.superseded()) == 2
    appended.compact()
    assert collect_rows(appended.read()) == SAMPLE_ROWS


def test_compaction_during_append_preserves_rows(spark, appended):
    def write_and_compact(path):
        make_df(spark, CLONES, SAMPLE_ROWS[2]).write.parquet(path)
        appended.compact()

    appended.versions.publish(write_and_compact, "batch-slow")
    assert collect_rows(appended.read()) == SAMPLE_ROWS


def test_compaction_does_not_revert_concurrent_replace(spark, appended):
    staged = appended.stage_compaction()
    appended.replace(make_df(spark, CLONES, SAMPLE_ROWS[2]))
    appended.versions.commit(staged)
    assert collect_rows(appended.read()) == SAMPLE_ROWS[2:]
