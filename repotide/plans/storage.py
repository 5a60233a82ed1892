"""Queries for table layout, conversion, schema evolution, purge, backfill, repair, compaction."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    octet_length,
    unix_date,
    unix_micros,
    when,
)

from repotide import datasets, feeds
from repotide.functions.dates import utc_day, week_start
from repotide.functions.numbers import zero_if_null, total
from repotide.jobs.backfill import TRAFFIC_DATASETS, TrafficBackfill
from repotide.jobs.maintenance import (
    copy_histories,
    purge_untracked,
    read_with_row_positions,
)
from repotide.jobs.refresh import refresh_histories
from repotide.jobs.retract import retract_runs
from repotide.operators.changes import DELETED
from repotide.operators.derive import extract_daily_traffic
from repotide.operators.upsert import union_all
from repotide.plans.workspace import (
    EXCLUDED_REPOS,
    to_item_value_columns,
    create_csv_histories,
    open_saved_histories,
    create_working_histories,
)
from repotide.runtime import new_scratch_path
from repotide.schemas import LONG, extend_schema
from repotide.sources.tables import read_polls, read_table
from repotide.storage.tables import Table

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# Representative measure column for each dataset that has one.
_PRIMARY_MEASURE = {
    "commits": "commits",
    "views": "views",
    "clones": "clones",
    "referrers": "views",
    "general": "stars",
}


def history_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two free-text histories as CSV, rewrite them from that copy and read them back."""
    selected = [datasets.REFERRERS, datasets.LABELS]
    store = create_csv_histories(spark, data_dir, selected)
    copy_histories(store, store, selected)
    return union_all(
        to_item_value_columns(store.read(dataset), dataset).select(
            lit(dataset.name).alias("dataset"), "*"
        )
        for dataset in selected
    )


def ordered_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the view and label histories in key order and return each row's stored position."""
    selected = [datasets.VIEWS, datasets.LABELS]
    store = create_working_histories(spark, data_dir, period=None)
    copy_histories(open_saved_histories(spark, data_dir), store, selected)
    positions_df = read_with_row_positions(store, selected)
    value = coalesce("views", "issue_nr").alias("value")
    return positions_df.select("dataset", "position", "date", "repo", "label", value)


def upsert_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clone history after upserting a batch that adds the ``uniques`` column."""
    batch_df = extract_daily_traffic(
        read_table(spark, data_dir, feeds.TRAFFIC), "clones", with_uniques=True
    )
    store = create_working_histories(spark, data_dir)
    store.upsert(datasets.CLONES, batch_df)
    return store.read(datasets.CLONES).to(
        extend_schema(datasets.CLONES.schema, uniques=LONG)
    )


def upsert_touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a date-partitioned view history and return upsert statistics per partition."""
    dataset = datasets.VIEWS
    store = create_working_histories(spark, data_dir, period="day")
    saved_df = read_table(spark, data_dir, dataset)
    store.replace(dataset, saved_df)
    old_paths = store.period_folders(dataset)
    refresh_histories(read_polls(spark, data_dir, [dataset]), store, [dataset])
    rewritten_days = [
        day
        for day, path in store.period_folders(dataset).items()
        if path != old_paths.get(day)
    ]

    per_date = store.read(dataset).groupBy("date")
    return (
        per_date.agg(count("*").alias("n_rows"), total("views").alias("views"))
        .join(saved_df.groupBy("date").count(), "date", "left")
        .select(
            "date",
            col("date").cast("string").isin(rewritten_days).alias("rewritten"),
            "n_rows",
            (col("n_rows") - zero_if_null("count")).alias("inserted"),
            "views",
        )
    )


def purge_untracked_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge forked, excluded and unlisted repos from all histories; return removed row counts."""
    catalog_df = read_table(spark, data_dir, feeds.REPOS)
    return purge_untracked(
        catalog_df, create_working_histories(spark, data_dir), EXCLUDED_REPOS
    )


def resume_stopped_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the traffic histories with a restart halfway and return the per-run change log."""
    polls = read_polls(spark, data_dir, TRAFFIC_DATASETS)
    store = create_working_histories(spark, data_dir)
    folder = new_scratch_path(spark, "backfill")

    initial_backfill = TrafficBackfill(polls, store, folder)
    initial_backfill.step(max_runs=initial_backfill.pending_runs() // 2)
    resumed_backfill = TrafficBackfill(polls, store, folder)
    resumed_backfill.run()
    return resumed_backfill.log.read()


def retract_bad_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract the latest and third-latest runs from all histories and return the changed rows."""
    polls = read_polls(spark, data_dir, datasets.ALL)
    store = create_working_histories(spark, data_dir)
    refresh_histories(polls, store)
    runs_df = (
        polls[feeds.REPOS].select(unix_micros("fetched_at").alias("micros")).distinct()
    )
    latest_runs = runs_df.orderBy(desc("micros")).take(3)
    bad_run_times = [
        _EPOCH + timedelta(microseconds=run.micros) for run in latest_runs[::2]
    ]
    changes = retract_runs(
        bad_run_times, polls, open_saved_histories(spark, data_dir), store
    )

    def get_measure(name: str, struct_col: str) -> Column:
        value = (
            col(struct_col)[_PRIMARY_MEASURE[name]]
            if name in _PRIMARY_MEASURE
            else lit(None)
        )
        return value.cast(LONG).alias(f"{struct_col}_value")

    action = when(isnull("new"), DELETED).otherwise("restored").alias("action")
    return union_all(
        changes_df.select(
            lit(name).alias("dataset"),
            "key.*",
            action,
            get_measure(name, "old"),
            get_measure(name, "new"),
        )
        for name, changes_df in changes.items()
    ).select(
        "dataset",
        "date",
        "repo",
        "label",
        "issue_nr",
        "action",
        "old_value",
        "new_value",
    )


def compact_appended_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append commits in weekly batches, the last during compaction; return per-poll statistics."""
    commits_df = read_table(spark, data_dir, feeds.COMMITS)
    table = Table(spark, new_scratch_path(spark, "commits"), feeds.COMMITS.schema)

    def append_weeks(week_starts: list[int]) -> None:
        for epoch_day in week_starts:
            start = _EPOCH + timedelta(epoch_day)
            end = _EPOCH + timedelta(epoch_day + 7)
            in_week = (col("fetched_at") >= start) & (col("fetched_at") < end)
            table.append(commits_df.filter(in_week), start.date().isoformat())

    weeks_df = commits_df.select(
        unix_date(week_start(utc_day("fetched_at")))
    ).distinct()
    week_starts = sorted(epoch_day for (epoch_day,) in weeks_df.collect())
    append_weeks(week_starts[:-1])
    staged_compaction = table.stage_compaction()
    append_weeks(week_starts[-1:])
    if staged_compaction:
        table.versions.commit(staged_compaction)
    per_poll = table.read().groupBy("repo", "fetched_at")
    return per_poll.agg(
        count("*").alias("n_rows"),
        count_distinct("sha").alias("n_commits"),
        F.max("commit.committer.date").alias("last_committed_at"),
        total(octet_length("commit.message")).alias("message_bytes"),
    )
