"""Input and output helpers shared by the predefined queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from repotide.datasets import Dataset
from repotide.jobs.maintenance import copy_histories
from repotide.operators.derive import derive_dataset
from repotide.operators.upsert import upsert_history
from repotide.runtime import new_scratch_path
from repotide.schemas import LONG, STRING
from repotide.sources.tables import read_polls, read_table
from repotide.storage.histories import CsvHistories, ParquetHistories

# Repos filtered out by the queries that use an exclusion list.
EXCLUDED_REPOS = ("demo-org/sandbox", "demo-org/mirror")


def open_saved_histories(spark: SparkSession, data_dir: str) -> ParquetHistories:
    """Open the histories in the input directory for reading."""
    return ParquetHistories(spark, data_dir)


def create_working_histories(
    spark: SparkSession, data_dir: str, period: str | None = "month"
) -> ParquetHistories:
    """Create a writable scratch store seeded with the saved histories."""
    scratch_dir = new_scratch_path(spark, "histories")
    return ParquetHistories(
        spark, scratch_dir, open_saved_histories(spark, data_dir), period
    )


def create_csv_histories(
    spark: SparkSession, data_dir: str, datasets: Iterable[Dataset], gzip: bool = False
) -> CsvHistories:
    """Copy the given saved histories to CSV and reopen the store, as a later job would."""
    scratch_dir = new_scratch_path(spark, "histories")
    copy_histories(
        open_saved_histories(spark, data_dir),
        CsvHistories(spark, scratch_dir, gzip=gzip),
        datasets,
    )
    return CsvHistories(spark, scratch_dir, gzip=gzip)


def build_merged_history(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Return a saved history with all polls upserted, without writing the result."""
    batch_df = derive_dataset(read_polls(spark, data_dir, [dataset]), dataset)
    return upsert_history(read_table(spark, data_dir, dataset), batch_df, dataset.key)


def to_item_value_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Rename dataset-specific columns to ``item`` and ``value`` so datasets can be unioned."""
    names_by_type = {STRING: "item", LONG: "value"}
    specific_fields = [
        field for field in dataset.schema if field.name not in ("date", "repo")
    ]
    return df.withColumnsRenamed(
        {field.name: names_by_type[field.dataType] for field in specific_fields}
    )
