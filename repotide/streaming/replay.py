"""Replay archived tables through a streaming job to backfill its state before it goes live."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from repotide.runtime import run_in_parallel
from repotide.streaming.job import StreamJob


def split_archive(
    archive_df: DataFrame, column: str = "fetched_at", num_batches: int = 3
) -> list[DataFrame]:
    """Split an archive into similarly sized ascending ranges of ``column``. Ties share a batch."""
    quantiles = percentile_approx(
        column, [i / num_batches for i in range(1, num_batches)]
    )
    bounds = archive_df.agg(quantiles.cast("array<long>")).first()[0] or [0] * (
        num_batches - 1
    )
    data_type = archive_df.schema[column].dataType
    bound_filters = [col(column) <= lit(bound).cast(data_type) for bound in bounds]
    filter_pairs = pairwise([lit(False), *bound_filters, lit(True)])
    return [
        archive_df.filter(~up_to_lower & up_to_upper)
        for up_to_lower, up_to_upper in filter_pairs
    ]


def get_input_path(job: StreamJob, index: int = 0) -> str:
    """Return the Parquet source directory for one of a job's input streams."""
    return f"{job.folder}/inbox-{index}"


def replay(job: StreamJob, *inputs: Sequence[DataFrame]) -> DataFrame:
    """Feed each input's batches to the job in order and return the job's result.

    After each round of batches is written, the job resumes from its checkpoint, processes the new
    data and stops, just as it does when a scheduler triggers it after each poll.
    """
    for batches in zip(*inputs, strict=True):
        batches_by_path = {
            get_input_path(job, index): batch_df
            for index, batch_df in enumerate(batches)
        }
        job.catch_up(
            *run_in_parallel(job.spark, _write_input_batch, batches_by_path.items())
        )
    return job.result()


def _write_input_batch(path_and_batch: tuple[str, DataFrame]) -> DataFrame:
    path, batch_df = path_and_batch
    batch_df.write.mode("append").parquet(path)
    return batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(path)
