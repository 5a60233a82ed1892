"""Streaming jobs that update traffic histories and their reports from traffic API responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lead, lit, to_date

from repotide import datasets, feeds
from repotide.datasets import Dataset
from repotide.feeds import POLL_KEY
from repotide.functions.dates import month_start
from repotide.functions.numbers import total
from repotide.jobs import report
from repotide.operators.derive import PollRules, derive_dataset
from repotide.operators.reports import cumulative_clones, top_referrers
from repotide.operators.scope import filter_runs_between, get_run_time_range
from repotide.operators.upsert import union_all
from repotide.schemas import DATE, LONG, STRING, make_schema
from repotide.sources.tables import read_table
from repotide.storage.histories import HistoryStore, ParquetHistories
from repotide.streaming.job import StreamJob

_CLONE_REPORT = Dataset(
    "clone_report", "clone_report", report.CLONES.schema, ("date", "repo")
)
_MONTH_END_TOTALS = Dataset(
    "month_ends", "month_ends", datasets.CLONES.schema, ("date", "repo")
)
_MONTHLY_SITE_VIEWS = Dataset(
    "site_months",
    "site_months",
    make_schema(date=DATE, site=STRING, views=LONG),
    ("date", "site"),
)


class TrafficHistoryStream(StreamJob):
    """Upserts incoming polls into the history of ``dataset``: views, clones or referrers.

    Each row stores its source poll's ``fetched_at``, so a late or replayed poll never overwrites
    a newer one. The history is the only state, so corrections can apply to any past date.

    The catalog in ``poll_folder`` is reloaded for each batch and filtered to the batch's time
    range. A poll's catalog entry must exist before its traffic data arrives.
    """

    dataset: Dataset

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        poll_folder: str,
        seed: HistoryStore | None = None,
        rules: PollRules = PollRules(),
    ):
        super().__init__(spark, folder)
        self.poll_folder = poll_folder
        self.rules = rules
        self.store = ParquetHistories(spark, folder, seed)

    def transform(self, traffic_df: DataFrame) -> DataFrame:
        return traffic_df.select(*POLL_KEY, self.dataset.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        catalog_df = read_table(self.spark, self.poll_folder, feeds.REPOS)
        polls = {
            feeds.REPOS: filter_runs_between(catalog_df, *get_run_time_range(batch_df)),
            feeds.TRAFFIC: batch_df,
        }
        updates_df = derive_dataset(polls, self.dataset, self.rules)
        if changed_months := self.store.upsert_periods(self.dataset, updates_df):
            self.update_report(changed_months)

    def update_report(self, changed_months: list[str]) -> None:
        """Update downstream reports after the history has changed in ``changed_months``."""

    def result(self) -> DataFrame:
        return self.history()

    def history(self) -> DataFrame:
        """Return the stored history. Rows never updated by a poll have a null ``fetched_at``."""
        return self.store.read(self.dataset).to(self.dataset.schema)


class ViewHistoryStream(TrafficHistoryStream):
    """Maintains the view history."""

    dataset = datasets.VIEWS.stamped()


class CloneReportStream(TrafficHistoryStream):
    """Maintains cumulative clone counts, recomputing them from the earliest changed month onward.

    Month-end totals are stored per repo to avoid rescanning earlier months.
    """

    dataset = datasets.CLONES.stamped()

    def update_report(self, changed_months: list[str]) -> None:
        aggregated_months = self.store.period_folders(_MONTH_END_TOTALS)
        baseline_month = max(
            (month for month in aggregated_months if month < changed_months[0]),
            default="",
        )
        affected_months = sorted(
            m for m in self.store.period_folders(self.dataset) if m > baseline_month
        )
        baseline_df = self.store.read_periods(_MONTH_END_TOTALS, [baseline_month])
        clones_df = union_all(
            [baseline_df, self.store.read_periods(self.dataset, affected_months)]
        )
        is_affected = col("date") >= to_date(lit(affected_months[0]))
        self.store.replace_periods(
            _CLONE_REPORT, cumulative_clones(clones_df).filter(is_affected)
        )
        self.store.replace_periods(
            _MONTH_END_TOTALS, _compute_month_end_totals(clones_df, affected_months)
        )

    def result(self) -> DataFrame:
        if self.store.has_written(_CLONE_REPORT):
            return self.store.read(_CLONE_REPORT)
        return cumulative_clones(self.history())


class TopReferrersStream(TrafficHistoryStream):
    """Maintains the top referrers report.

    Views are stored per site and month. Changed months are fully reaggregated, which retracts
    any counts superseded by later polls.
    """

    dataset = datasets.REFERRERS.stamped()

    def update_report(self, changed_months: list[str]) -> None:
        if self.store.has_written(_MONTHLY_SITE_VIEWS):
            changed_df = self.store.read_periods(self.dataset, changed_months)
            self.store.replace_periods(
                _MONTHLY_SITE_VIEWS, _sum_monthly_site_views(changed_df)
            )
        else:
            self.store.replace(
                _MONTHLY_SITE_VIEWS, _sum_monthly_site_views(self.history())
            )
        report_table = report.REFERRERS.table(self.spark, self.folder)
        report_table.replace(top_referrers(self.store.read(_MONTHLY_SITE_VIEWS)))

    def result(self) -> DataFrame:
        report_table = report.REFERRERS.table(self.spark, self.folder)
        return (
            report_table.read()
            if report_table.exists()
            else top_referrers(self.history())
        )


def _compute_month_end_totals(clones_df: DataFrame, months: list[str]) -> DataFrame:
    """Return each repo's running total at the end of each month, forward-filling months without clones."""
    repo_window = Window.partitionBy("repo").orderBy("month")
    months_to_fill = F.filter(
        lit(months).cast("array<date>"),
        lambda month: (month >= col("month"))
        & (isnull("next") | (month < col("next"))),
    )
    window_cols = {
        "clones": F.sum("clones").over(repo_window),
        "next": lead("month").over(repo_window),
    }
    return (
        clones_df.groupBy("repo", month_start("date").alias("month"))
        .agg(total("clones").alias("clones"))
        .withColumns(window_cols)
        .select(explode(months_to_fill).alias("date"), "repo", "clones")
    )


def _sum_monthly_site_views(history_df: DataFrame) -> DataFrame:
    """Sum views per month and site, keeping null sites so a month with no others is still overwritten."""
    by_month = history_df.groupBy(month_start("date").alias("date"), "site")
    return by_month.agg(total("views").alias("views"))
