"""Queries on raw, unparsed API responses in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, lit

from repotide import feeds
from repotide.feeds import POLL_KEY
from repotide.functions.fields import committed_at
from repotide.jobs.ingest import ParsedFeeds
from repotide.jobs.maintenance import history_inventory
from repotide.jobs.refresh import refresh_histories
from repotide.operators.derive import flatten_traffic
from repotide.operators.upsert import union_all
from repotide.plans.workspace import create_working_histories
from repotide.runtime import new_scratch_path
from repotide.sources.landed import ACCEPTED, read_landed_lines, scan_feed


def ingest_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw lines to typed tables or quarantine and return each line's validation result."""
    parsed_feeds = _ingest_feeds(spark, data_dir)
    accepted_dfs = [
        table.read().withColumns({"entity": lit(feed.name), "verdict": lit(ACCEPTED)})
        for feed, table in parsed_feeds.records.items()
    ]
    ingested_df = union_all([parsed_feeds.quarantine.read(), *accepted_dfs])
    return ingested_df.select("line_id", "entity", "verdict", *POLL_KEY)


def refresh_from_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all history tables from the accepted lines and return their inventory."""
    store = create_working_histories(spark, data_dir)
    refresh_histories(_ingest_feeds(spark, data_dir).polls(), store)
    return history_inventory(store)


def scan_landed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted lines into view, clone and referrer entries with their array positions."""
    entries = flatten_traffic(
        scan_feed(read_landed_lines(spark, data_dir), feeds.TRAFFIC)
    )
    return entries.select(
        "line_id", "feed", "position", *POLL_KEY, "date", "site", "hits", "uniques"
    )


def scan_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted catalog entries as typed rows."""
    return scan_feed(read_landed_lines(spark, data_dir), feeds.REPOS)


def scan_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted pull requests as typed rows."""
    return scan_feed(read_landed_lines(spark, data_dir), feeds.PULLS)


def scan_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted commits with their commit timestamps."""
    commits = scan_feed(read_landed_lines(spark, data_dir), feeds.COMMITS)
    return commits.select(
        *POLL_KEY, "sha", committed_at().alias("committed_at"), "line_id"
    )


def scan_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode accepted issues to one row per raw label name, with a null label if unlabeled."""
    issues = scan_feed(read_landed_lines(spark, data_dir), feeds.ISSUES)
    return issues.withColumn("label", explode_outer("labels.name")).drop("labels")


def _ingest_feeds(spark: SparkSession, data_dir: str) -> ParsedFeeds:
    parsed_feeds = ParsedFeeds(spark, new_scratch_path(spark, "parsed"))
    parsed_feeds.ingest(read_landed_lines(spark, data_dir), delivery="landed_lines")
    return parsed_feeds
