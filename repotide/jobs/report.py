"""Build reports from the stored histories and export them as JSON Lines."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from repotide import datasets
from repotide.datasets import Dataset
from repotide.operators import reports
from repotide.runtime import run_in_parallel
from repotide.schemas import DATE, DOUBLE, INT, LONG, STRING, extend_schema, make_schema
from repotide.storage.histories import HistoryStore, UnreadableHistory, reading
from repotide.storage.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A named export built from one history. ``needs`` lists the required input columns."""

    name: str
    dataset: Dataset
    needs: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    schema: StructType

    def table(self, spark: SparkSession, folder: str, gzip: bool = False) -> Table:
        """Return the report's output table in ``folder``."""
        return Table(spark, f"{folder}/{self.name}", self.schema, "json", gzip)


COMMIT_STACK = Report(
    name="commit_distribution",
    dataset=datasets.COMMITS,
    needs=("date", "repo", "commits"),
    build=reports.commit_stack,
    schema=extend_schema(datasets.COMMITS.schema, stack_low=LONG, stack_high=LONG),
)

COMMIT_SHARE = replace(
    COMMIT_STACK,
    build=reports.commit_share,
    schema=extend_schema(datasets.COMMITS.schema, share_pct=DOUBLE),
)

VIEWS = Report(
    name="views",
    dataset=datasets.VIEWS,
    needs=("date", "repo", "views"),
    build=reports.view_lines,
    schema=extend_schema(datasets.VIEWS.schema, point_no=LONG),
)

CLONES = Report(
    name="clones",
    dataset=datasets.CLONES,
    needs=("date", "repo", "clones"),
    build=reports.cumulative_clones,
    schema=extend_schema(datasets.CLONES.schema, cum_clones=LONG),
)

REFERRERS = Report(
    name="referrers",
    dataset=datasets.REFERRERS,
    needs=("site", "views"),
    build=reports.top_referrers,
    schema=make_schema(place=INT, site=STRING, views=LONG, share_pct=DOUBLE),
)

LABELS = Report(
    name="labels_treemap",
    dataset=datasets.LABELS,
    needs=("repo", "label"),
    build=reports.label_treemap,
    schema=make_schema(
        id=STRING, parent=STRING, name=STRING, value=LONG, category=STRING, color=STRING
    ),
)


def _to_series_report(
    report: Report, build_points: Callable[[DataFrame], DataFrame], value_col: str
) -> Report:
    return replace(
        report,
        build=lambda df: reports.build_repo_series(
            build_points(df.repartition("repo")), value_col
        ),
        schema=make_schema(
            repo=STRING, n_points=INT, dates=ArrayType(DATE), counts=ArrayType(LONG)
        ),
    )


# The three time-series reports in the format chart libraries expect: one record per series.
SERIES_REPORTS = (
    _to_series_report(COMMIT_STACK, reports.commit_distribution, "commits"),
    _to_series_report(VIEWS, reports.view_lines, "views"),
    _to_series_report(CLONES, reports.cumulative_clones, "cum_clones"),
)


def select_reports(
    chosen: Iterable[str | Dataset], commit_mode: str = "bar"
) -> list[Report]:
    """Return the reports for the chosen datasets.

    A ``commit_mode`` of ``bar`` selects stacked commit counts; any other selects percentage shares.
    """
    names = {dataset.name for dataset in datasets.resolve_datasets(chosen)}
    commit_report = COMMIT_STACK if commit_mode == "bar" else COMMIT_SHARE
    return [
        r
        for r in (commit_report, VIEWS, CLONES, REFERRERS, LABELS)
        if r.dataset.name in names
    ]


def build_reports(
    store: HistoryStore,
    folder: str,
    selected_reports: Iterable[Report],
    gzip: bool = False,
) -> list[str]:
    """Export the reports and return the names of those written.

    A report is skipped, leaving its previous export in place, if its history is missing, empty or
    unreadable, or lacks a required column.
    """

    def export_report(report: Report) -> str | None:
        try:
            with reading(report.dataset):
                history_df = store.read(report.dataset)
                if _is_usable(history_df, report):
                    report.table(store.spark, folder, gzip).replace(
                        report.build(history_df)
                    )
                    return report.name
        except UnreadableHistory as error:
            log.warning("skipping report %s: %s", report.name, error)
        return None

    return [
        name
        for name in run_in_parallel(store.spark, export_report, selected_reports)
        if name
    ]


def _is_usable(history_df: DataFrame, report: Report) -> bool:
    if missing_columns := [
        name for name in report.needs if name not in history_df.columns
    ]:
        log.warning(
            "skipping report %s: its history lacks %s",
            report.name,
            ", ".join(missing_columns),
        )
        return False
    if history_df.isEmpty():
        log.info("skipping report %s: its history is empty", report.name)
        return False
    return True
