"""Readers for typed tables stored as a ``<table>.parquet`` file or directory."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from repotide.datasets import Dataset
from repotide.feeds import Feed
from repotide.operators.scope import filter_runs_between

Polls = dict[Feed, DataFrame]


def read_table(spark: SparkSession, data_dir: str, table: Feed | Dataset) -> DataFrame:
    """Read a feed or a saved history with its declared schema."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.table}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Feed | Dataset
) -> list[DataFrame]:
    """Read several tables from the same directory."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_polls(
    spark: SparkSession,
    data_dir: str,
    datasets: Iterable[Dataset],
    since: datetime | None = None,
    until: datetime | None = None,
) -> Polls:
    """Read the source feeds of the given datasets; other feeds need not exist.

    ``since`` and ``until`` are pushed down to the Parquet scan to skip row groups of other runs.
    """
    source_feeds = {feed for dataset in datasets for feed in dataset.sources}
    return {
        feed: filter_runs_between(read_table(spark, data_dir, feed), since, until)
        for feed in source_feeds
    }
