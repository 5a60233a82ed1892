"""Tests for last-write-wins upserts and deduplication."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from repotide.datasets import LABELS, VIEWS
from repotide.operators.changes import build_change_feed
from repotide.operators.upsert import (
    keep_latest_per_key,
    deduplicate_batch,
    upsert_history,
    upsert_sorted,
)
from repotide.schemas import INT, extend_schema
from tests.support import at, day, make_df, sort_rows, collect_rows

BATCH_SCHEMA = extend_schema(VIEWS.stamped().schema, position=INT)

key_strategy = st.tuples(st.integers(1, 3).map(day), st.sampled_from("aAb"))
counts = st.none() | st.integers(-1, 3)
records_strategy = st.lists(
    st.tuples(key_strategy, counts, st.integers(1, 3).map(at)), max_size=12
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    existing=st.dictionaries(key_strategy, counts),
    incoming=records_strategy,
    num_partitions=st.integers(1, 5),
)
def test_upsert_and_change_feed_match_dict_update(
    spark, existing, incoming, num_partitions
):
    history_df = make_df(
        spark, VIEWS, *[(*key, count) for key, count in existing.items()]
    )
    batch_rows = [
        (*key, count, fetched_at, position)
        for position, (key, count, fetched_at) in enumerate(incoming)
    ]
    batch_df = make_df(spark, BATCH_SCHEMA, *batch_rows).repartition(num_partitions)
    expected = existing | {
        key: count for key, count, _ in sorted(incoming, key=lambda r: r[2])
    }
    expected_rows = sort_rows((*key, count) for key, count in expected.items())

    merged_df = upsert_history(history_df, batch_df, VIEWS.key)
    sorted_df = upsert_sorted(
        history_df, deduplicate_batch(batch_df, VIEWS.key), VIEWS.key
    )
    assert (
        collect_rows(merged_df)
        == [tuple(row) for row in sorted_df.collect()]
        == expected_rows
    )
    assert collect_rows(upsert_history(merged_df, batch_df, VIEWS.key)) == expected_rows

    deduplicated_df = deduplicate_batch(batch_df, [*VIEWS.key, "fetched_at"])
    changes = collect_rows(
        build_change_feed(history_df, deduplicated_df, VIEWS),
        "fetched_at",
        *VIEWS.key,
        "new_views"
    )
    assert (
        existing | {(date, repo): count for _, date, repo, count in changes} == expected
    )


def test_older_batch_does_not_overwrite_timestamped_history(spark):
    timestamped_views = VIEWS.stamped()
    history_df = make_df(
        spark, timestamped_views, (day(1), "a", 5, at(9)), (day(2), "a", 5, None)
    )
    batch_df = make_df(
        spark, timestamped_views, (day(1), "a", 1, at(3)), (day(2), "a", 1, at(3))
    )
    assert collect_rows(
        upsert_history(history_df, batch_df, timestamped_views.key)
    ) == [
        (day(1), "a", 5, at(9)),
        (day(2), "a", 1, at(3)),
    ]


def test_upsert_aligns_columns_by_name_and_fills_missing_columns_with_null(spark):
    history_df = make_df(spark, VIEWS, (day(1), "a", 2), (day(2), "a", 5))
    batch_df = make_df(spark, VIEWS, (day(2), "a", None))
    batch_df = batch_df.select(lit(9).alias("uniques"), "views", "repo", "date")
    merged_df = upsert_history(history_df, batch_df, VIEWS.key)
    assert collect_rows(merged_df) == [(day(1), "a", 2, None), (day(2), "a", None, 9)]


def test_null_keys_are_equal_and_sort_last(spark):
    history_df = make_df(spark, LABELS, ("a", None, 1), ("a", "bug", 1))
    merged_df = upsert_sorted(history_df, history_df, LABELS.key)
    assert [tuple(row) for row in merged_df.collect()] == [
        ("a", "bug", 1),
        ("a", None, 1),
    ]


def test_keep_latest_per_key_ignores_missing_columns_and_breaks_ties_by_value(spark):
    df = make_df(spark, LABELS, ("a", "x", 1), ("a", "y", 1), ("a", "y", 2))
    assert collect_rows(keep_latest_per_key(df, ["date", "repo"], ["fetched_at"])) == [
        ("a", "y", 2)
    ]
