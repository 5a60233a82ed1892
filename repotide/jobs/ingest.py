"""Route raw landed lines to one typed table per feed, quarantining invalid lines."""

from pyspark.sql import DataFrame, SparkSession

from repotide import feeds
from repotide.operators.upsert import keep_latest_per_key
from repotide.runtime import cached, run_in_parallel
from repotide.schemas import LONG, extend_schema
from repotide.sources.landed import (
    REJECTS_SCHEMA,
    get_accepted_records,
    validate_lines,
    get_rejected_lines,
)
from repotide.sources.tables import Polls
from repotide.storage.tables import Table


class ParsedFeeds:
    """The ``<folder>/<feed>`` and ``<folder>/quarantine`` tables. Each line goes to exactly one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.quarantine = Table(spark, f"{folder}/quarantine", REJECTS_SCHEMA)
        self.records = {
            feed: Table(
                spark, f"{folder}/{feed.name}", extend_schema(feed.schema, line_id=LONG)
            )
            for feed in feeds.ALL
        }

    def ingest(self, lines_df: DataFrame, delivery: str | int) -> None:
        """Parse and store a named delivery. Idempotent: a retry writes only what is missing."""
        validated_df = validate_lines(lines_df)
        with cached(validated_df):
            self.append(validated_df, delivery)

    def append(self, validated_df: DataFrame, delivery: str | int) -> None:
        """Append already validated lines to the feed and quarantine tables."""
        routes = {
            table: get_accepted_records(validated_df, feed)
            for feed, table in self.records.items()
        }
        routes[self.quarantine] = get_rejected_lines(validated_df)
        run_in_parallel(
            self.spark, lambda table: table.append(routes[table], delivery), routes
        )

    def compact(self) -> None:
        """Compact the small files of recent deliveries."""
        run_in_parallel(
            self.spark, Table.compact, [*self.records.values(), self.quarantine]
        )

    def polls(self, delivery: str | int | None = None) -> Polls:
        """Return the accepted records by feed, for one delivery or for all.

        Feeds that expect one record per key are deduplicated, keeping the highest ``line_id``.
        """
        polls = {}
        for feed, table in self.records.items():
            df = table.read(delivery)
            if feed.repeats_agree:
                df = keep_latest_per_key(df, feed.key, ["line_id"], break_ties=False)
            polls[feed] = df.drop("line_id")
        return polls
