"""Versioned tables that support full overwrites and idempotent appends."""

import math
from collections.abc import Callable
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repotide.runtime import GZIP_OPTIONS
from repotide.schemas import empty_df
from repotide.storage import files
from repotide.storage.versions import Version, VersionedFolder

TARGET_FILE_BYTES = 128 << 20
# Directory with one marker file for each batch whose version has been compacted.
_COMPACTED = "_compacted"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST"},
}


class Table:
    """A Parquet or JSON Lines table with an explicit schema. Reads as empty until first written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        gzip: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self.gzip = gzip
        self.versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.current())

    def read(self, batch_id: str | int | None = None) -> DataFrame:
        """Read a snapshot of the table or of one batch. Later writes do not affect the result."""
        paths = (
            self.versions.current()
            if batch_id is None
            else self.versions.tagged(_batch_tag(batch_id))
        )
        return self._load(paths)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.versions.publish(partial(self._write, df))

    def append(self, df: DataFrame, batch_id: str | int) -> None:
        """Append ``df``, unless a batch with this ID has already been appended."""
        if not self.has_batch(batch_id):
            self.versions.publish(partial(self._write, df), _batch_tag(batch_id))

    def has_batch(self, batch_id: str | int) -> bool:
        """Return whether this batch has been appended, even if it has since been compacted."""
        tag = _batch_tag(batch_id)
        return any(
            v.tag == tag for v in self.versions.in_force()
        ) or self._was_compacted(tag)

    def compact(
        self,
        reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        target_file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Compact recent appends into one version with files of about ``target_file_bytes``.

        ``reduce_fn`` may drop rows that are superseded by other rows being compacted. The table's
        writer can run concurrently, and its writes are preserved.
        """
        if staged := self.stage_compaction(reduce_fn, target_file_bytes):
            self.versions.commit(staged)

    def stage_compaction(
        self,
        reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        target_file_bytes: int = TARGET_FILE_BYTES,
    ) -> Version | None:
        """Stage a compaction if one is needed. Call ``versions.commit`` to make it visible."""

        def write_compacted(source_versions: list[Version], path: str) -> None:
            source_paths = [version.path for version in source_versions]
            total_bytes = sum(
                files.size(self.spark, source_path) for source_path in source_paths
            )
            num_files = max(1, math.ceil(total_bytes / target_file_bytes))
            self._write(
                reduce_fn(self._load(source_paths)).repartition(num_files), path
            )
            for version in source_versions:
                if version.is_addition and not self._was_compacted(version.tag):
                    marker_path = f"{self.versions.path}/{_COMPACTED}/{version.tag}"
                    files.create_marker(self.spark, marker_path)

        return self.versions.stage_merge(write_compacted, min_versions=2)

    def _was_compacted(self, tag: str) -> bool:
        return bool(files.glob(self.spark, f"{self.versions.path}/{_COMPACTED}", tag))

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_df(self.spark, self.schema)
        options = _FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(paths, self.file_format, self.schema, **options)

    def _write(self, df: DataFrame, path: str) -> None:
        writer = df.select(*self.schema.names).write.options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        writer.options(**(GZIP_OPTIONS if self.gzip else {})).save(
            path, self.file_format
        )


def save_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, df.schema, file_format)
    table.replace(df)
    return table.read()


def _batch_tag(batch_id: str | int) -> str:
    return f"batch-{quote(str(batch_id), safe='')}"
