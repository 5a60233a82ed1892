"""Streaming validation of raw API responses in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from repotide.jobs.ingest import ParsedFeeds
from repotide.runtime import cached
from repotide.schemas import LONG, STRING, make_schema
from repotide.sources.landed import validate_lines
from repotide.storage.tables import Table
from repotide.streaming.job import StreamJob

_OUTCOME_COLUMNS = ("entity", "verdict", "status")
_COUNTS_SCHEMA = make_schema(
    entity=STRING, verdict=STRING, status=LONG, n_lines=LONG, first_line_id=LONG
)


class LandedLinesStream(StreamJob):
    """Routes each line to its feed's table or to quarantine, and counts validation outcomes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.parsed = ParsedFeeds(spark, folder)
        self.counts = Table(spark, f"{folder}/counts", _COUNTS_SCHEMA)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return validate_lines(lines_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*_OUTCOME_COLUMNS).agg(
            count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
        )
        with cached(batch_df):
            self.parsed.append(batch_df, batch_id)
            self.counts.append(counts_df, batch_id)

    def compact(self) -> None:
        self.parsed.compact()
        self.counts.compact()

    def result(self) -> DataFrame:
        by_outcome = self.counts.read().groupBy(*_OUTCOME_COLUMNS)
        return by_outcome.agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_line_id").alias("first_line_id"),
        )
