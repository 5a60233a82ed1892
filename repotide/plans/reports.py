"""Queries that export the reports and read back the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from repotide import datasets
from repotide.datasets import Dataset
from repotide.jobs import main, report
from repotide.jobs.report import build_reports, select_reports
from repotide.operators import reports
from repotide.operators.upsert import union_all
from repotide.plans.workspace import (
    create_csv_histories,
    build_merged_history,
    open_saved_histories,
)
from repotide.runtime import new_scratch_path
from repotide.sources.tables import read_table
from repotide.storage.histories import CsvHistories

# SQL expressions for a chart point's (series, item, value), keyed by report name.
_CHART_POINT_EXPRS = {
    "commit_distribution": ("repo", "string(date)", "commits"),
    "views": ("repo", "string(date)", "views"),
    "clones": ("repo", "string(date)", "cum_clones"),
    "referrers": ("''", "site", "views"),
    "labels_treemap": ("parent", "name", "value"),
}


def fetch_and_report_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all polls into six CSV histories, rebuild the five reports and return chart points."""
    seed_store = open_saved_histories(spark, data_dir)
    store = CsvHistories(spark, new_scratch_path(spark, "histories"), seed=seed_store)
    folder = new_scratch_path(spark, "reports")
    main.run(store, folder, fetch=True, poll_folder=data_dir)
    return _read_chart_points(spark, folder)


def report_saved_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five reports from CSV histories without fetching and return their chart points."""
    selected = [spec.dataset for spec in select_reports(datasets.ALL)]
    folder = new_scratch_path(spark, "reports")
    main.run(create_csv_histories(spark, data_dir, selected), folder, selected)
    return _read_chart_points(spark, folder)


def commit_stack_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily commit counts, stacked by repo."""
    return _export_report(spark, data_dir, datasets.COMMITS)


def commit_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each repo's percentage of daily commits."""
    return _export_report(spark, data_dir, datasets.COMMITS, commit_mode="area")


def views_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a time series of daily views for each repo."""
    return _export_report(spark, data_dir, datasets.VIEWS)


def cumulative_clones_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each repo's running total of clones."""
    return _export_report(spark, data_dir, datasets.CLONES)


def top_referrers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top ten referrers by views, with their percentage shares."""
    return _export_report(spark, data_dir, datasets.REFERRERS)


def label_treemap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the repo and label treemap nodes with their sizes, categories and colors."""
    return _export_report(spark, data_dir, datasets.LABELS)


def commit_share_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commit shares, zero-filling missing (date, repo) combinations."""
    return reports.compute_dense_commit_share(
        read_table(spark, data_dir, datasets.COMMITS)
    )


def refreshed_commit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repo's percentage of daily commits after merging all polls, without writing."""
    return reports.commit_share(build_merged_history(spark, data_dir, datasets.COMMITS))


def repo_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three time-series reports as one record per repo with parallel arrays."""
    folder = new_scratch_path(spark, "series")
    build_reports(open_saved_histories(spark, data_dir), folder, report.SERIES_REPORTS)
    return union_all(
        spec.table(spark, folder).read().select(lit(spec.name).alias("report"), "*")
        for spec in report.SERIES_REPORTS
    )


def _export_report(
    spark: SparkSession, data_dir: str, dataset: Dataset, commit_mode: str = "bar"
) -> DataFrame:
    folder = new_scratch_path(spark, "reports")
    main.run(
        open_saved_histories(spark, data_dir),
        folder,
        [dataset],
        commit_mode=commit_mode,
    )
    (spec,) = select_reports([dataset], commit_mode)
    return spec.table(spark, folder).read()


def _read_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    return union_all(
        spec.table(spark, folder)
        .read()
        .select(lit(spec.name), *map(expr, _CHART_POINT_EXPRS[spec.name]))
        .toDF("report", "series", "item", "value")
        for spec in select_reports(datasets.ALL)
    )
