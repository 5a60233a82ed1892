"""Tests for retracting runs from stored histories."""

import pytest

from repotide import feeds
from repotide.datasets import CLONES, REFERRERS, REFERRERS_BY_SITE, VIEWS
from repotide.jobs.refresh import refresh_histories
from repotide.jobs.retract import retract_runs
from repotide.storage.histories import CsvHistories, ParquetHistories
from tests.support import (
    at,
    day,
    read_all_files,
    make_df,
    count_shuffled_and_written_rows,
    collect_rows,
)

SOUND, FAULTY = at(5), at(5, 18)


@pytest.fixture
def polls(spark):
    valid_entries = [(at(2, 0), 20, 1)]
    faulty_entries = [(at(n, 0), 999, 1) for n in (1, 2, 3)]
    return {
        feeds.REPOS: make_df(spark, feeds.REPOS, ("a", SOUND), ("a", FAULTY)),
        feeds.TRAFFIC: make_df(
            spark,
            feeds.TRAFFIC,
            ("a", SOUND, valid_entries, valid_entries, [("x", 2, 1), ("y", 1, 1)]),
            (
                "a",
                FAULTY,
                faulty_entries,
                valid_entries,
                [("x", 999, 1), ("z", 999, 1)],
            ),
        ),
    }


@pytest.fixture
def base(spark, tmp_path):
    base_store = ParquetHistories(spark, str(tmp_path / "base"))
    base_store.replace(VIEWS, make_df(spark, VIEWS, (day(1), "a", None)))
    return base_store


@pytest.mark.parametrize(
    "layout, views", [(CsvHistories, VIEWS), (ParquetHistories, VIEWS.stamped())]
)
def test_retract_reverts_only_rows_from_faulty_run(
    spark, tmp_path, polls, base, layout, views
):
    store = layout(spark, str(tmp_path / "store"), base)
    datasets = [views, CLONES]
    refresh_histories(polls, store, datasets)
    store.upsert(VIEWS, make_df(spark, VIEWS, (day(3), "added by hand", 7)))
    clone_files_before = read_all_files(tmp_path / "store" / CLONES.table)

    retract_runs([FAULTY], polls, base, store, datasets)
    expected = [(day(1), "a", None), (day(2), "a", 20), (day(3), "added by hand", 7)]
    assert collect_rows(store.read(VIEWS), *VIEWS.schema.names) == expected
    assert read_all_files(tmp_path / "store" / CLONES.table) == clone_files_before

    files_after_retract = read_all_files(tmp_path)
    assert retract_runs([FAULTY], polls, base, store, datasets)["views"].isEmpty()
    assert read_all_files(tmp_path) == files_after_retract


def test_retract_uses_stored_history_key(spark, tmp_path, polls, base):
    store = ParquetHistories(spark, str(tmp_path / "store"), base)
    refresh_histories(polls, store, [REFERRERS_BY_SITE])
    retract_runs([FAULTY], polls, base, store, [REFERRERS])
    assert collect_rows(store.read(REFERRERS), "site", "views") == [("x", 2), ("y", 1)]


def test_retract_does_not_shuffle_or_rewrite_unaffected_partitions(
    spark, tmp_path, polls, base
):
    earlier_rows = [
        (day(-n), f"r{repo}", n) for n in range(1, 101) for repo in range(30)
    ]
    base.replace(VIEWS, make_df(spark, VIEWS, *earlier_rows, (None, "undated", 1)))
    store = ParquetHistories(spark, str(tmp_path / "store"), base)
    refresh_histories(polls, store, [VIEWS])

    row_counts = count_shuffled_and_written_rows(
        spark, lambda: retract_runs([FAULTY], polls, base, store, [VIEWS])
    )
    assert max(row_counts) < len(earlier_rows) / 10
    assert collect_rows(store.read(VIEWS)) == [
        *sorted(earlier_rows),
        (day(2), "a", 20),
        (None, "undated", 1),
    ]


def test_retract_drops_partition_populated_only_by_faulty_run(
    spark, tmp_path, polls, base
):
    base.upsert(VIEWS, make_df(spark, VIEWS, (None, "a", 1)))
    store = ParquetHistories(spark, str(tmp_path / "store"), base, period="day")
    refresh_histories(polls, store, [VIEWS])
    retract_runs([FAULTY], polls, base, store, [VIEWS])
    assert collect_rows(store.read(VIEWS)) == [
        (day(1), "a", None),
        (day(2), "a", 20),
        (None, "a", 1),
    ]
