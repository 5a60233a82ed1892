"""History stores: sorted CSV for data exchange, or Parquet partitioned by period."""

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructField, StructType

from repotide.datasets import Dataset
from repotide.functions.dates import month_start
from repotide.operators.upsert import (
    ARRIVAL_ORDER,
    deduplicate_batch,
    sort_history,
    key_sort_order,
    union_all,
    find_new_keys,
    upsert_sorted,
)
from repotide.runtime import cached
from repotide.schemas import STRING, empty_df, make_schema
from repotide.sources import csv
from repotide.storage import files
from repotide.storage.versions import (
    COMPACT_FROM,
    FULL_SNAPSHOT_TAG,
    Version,
    VersionedFolder,
)

_PARTITION_OVERWRITE_TAG = "periods"
_APPEND_TAG = "rows"
_KEY_MARKER = "_KEY."


class UnreadableHistory(Exception):
    """Raised when a history exists but is corrupt. It must not be treated as empty."""


class NarrowerKey(ValueError):
    """Raised when an upsert would merge rows that are distinct under the history's stored key."""


@contextmanager
def reading(dataset: Dataset) -> Iterator[None]:
    """Raise ``UnreadableHistory`` if a task fails on a corrupt file of this history."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        error_pattern = rf"\[(?:FAILED|CANNOT)_READ_FILE[^\n]*?(\S+/{re.escape(dataset.table)}[/.]\S*\w)"
        if match := re.search(error_pattern, str(error)):
            raise UnreadableHistory(f"{match[1]} is damaged") from error
        raise


class HistoryStore(ABC):
    """Stores one history per dataset in the versioned directory ``<folder>/<table>``.

    Until a history is first written, reads fall back to the unversioned file or directory
    ``<folder>/<table>.<extension>``, then to the ``seed`` store, then to an empty DataFrame.
    The fallback sources are never modified. Columns not in the dataset's schema are preserved.
    """

    extension: str

    def __init__(
        self, spark: SparkSession, folder: str, seed: "HistoryStore | None" = None
    ):
        self.spark = spark
        self.folder = folder
        self.seed = seed
        self._last_written: dict[str, tuple[str, StructType]] = {}

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the current history; raise ``UnreadableHistory`` if it is corrupt."""
        if self.has_written(dataset):
            paths = self._stored_paths(dataset)
        else:
            paths = files.glob(
                self.spark, self.folder, f"{dataset.table}.{self.extension}"
            )
            if self.seed and not paths:
                return self.seed.read(dataset)
        return self._open(dataset, paths, max(paths, default=None))

    def replace(self, dataset: Dataset, df: DataFrame) -> None:
        """Overwrite the history with ``df``, sorted by key across files in filename order."""
        self._publish(dataset, sort_history(df, dataset.key))

    def amend(
        self, dataset: Dataset, df: DataFrame, changed_keys_df: DataFrame
    ) -> None:
        """Like ``replace``, when ``df`` differs from the history only at ``changed_keys_df``."""
        self.replace(dataset, df)

    def upsert(self, dataset: Dataset, batch_df: DataFrame) -> None:
        """Upsert a batch into the history (last write wins). An empty batch writes nothing.

        Raises ``NarrowerKey`` if the history was written with additional key columns.
        """
        self._check_key(dataset)
        history_df = self.read(dataset)
        deduped_df = deduplicate_batch(batch_df, dataset.key)
        with cached(deduped_df):
            if not deduped_df.isEmpty():
                self._publish(dataset, _merge_batch(dataset, history_df, deduped_df))

    def key_of(self, dataset: Dataset) -> tuple[str, ...]:
        """Return the dataset's key plus any extra key columns its history was written with."""
        if version_paths := self.versions(dataset).current():
            markers = files.glob(self.spark, version_paths[-1], f"{_KEY_MARKER}*")
            stored_key = (
                markers[0].rpartition(_KEY_MARKER)[2].split(".") if markers else []
            )
            return tuple(dict.fromkeys([*dataset.key, *stored_key]))
        return self.seed.key_of(dataset) if self.seed else dataset.key

    def has_written(self, dataset: Dataset) -> bool:
        """Return whether the history has a committed version in this store's directory."""
        return bool(self.versions(dataset).current())

    def versions(self, dataset: Dataset) -> VersionedFolder:
        """Return the dataset's versioned directory."""
        return VersionedFolder(self.spark, f"{self.folder}/{dataset.table}")

    def _publish(
        self, dataset: Dataset, sorted_df: DataFrame, tag: str = FULL_SNAPSHOT_TAG
    ) -> None:
        version_path = self.versions(dataset).publish(
            lambda path: self._fill(dataset, sorted_df, path), tag
        )
        self._last_written[dataset.table] = (
            version_path,
            _resolve_schema(dataset, sorted_df.schema),
        )

    def _fill(self, dataset: Dataset, sorted_df: DataFrame, version_path: str) -> None:
        with reading(dataset):
            self._write(dataset, sorted_df, version_path)
        files.create_marker(
            self.spark, f"{version_path}/{_KEY_MARKER}{'.'.join(self.key_of(dataset))}"
        )

    def _check_key(self, dataset: Dataset) -> None:
        if extra_key_columns := self.key_of(dataset)[len(dataset.key) :]:
            raise NarrowerKey(
                f"{dataset.table} is also keyed by {', '.join(extra_key_columns)}"
            )

    def _stored_paths(self, dataset: Dataset) -> list[str]:
        return self.versions(dataset).current()

    def _open(
        self, dataset: Dataset, paths: list[str], latest_path: str | None
    ) -> DataFrame:
        """Read ``paths`` using the schema of ``latest_path``, with declared columns first."""
        last_version, last_schema = self._last_written.get(dataset.table, (None, None))
        is_own_write = bool(
            latest_path and last_version and latest_path.startswith(last_version)
        )
        try:
            stored_schema = (
                last_schema
                if is_own_write
                else latest_path and self._inspect(dataset, latest_path)
            )
            return self._select(dataset, stored_schema, paths, is_own_write)
        except (PySparkException, Py4JJavaError) as error:
            raise UnreadableHistory(
                f"{latest_path} cannot be read as {self.extension}"
            ) from error

    def _select(
        self,
        dataset: Dataset,
        stored_schema: StructType | None,
        paths: list[str],
        is_own_write: bool,
    ) -> DataFrame:
        if not stored_schema or not paths:
            return empty_df(self.spark, stored_schema or dataset.schema)
        declared_fields = [
            field for field in dataset.schema if field.name in stored_schema.names
        ]
        if not declared_fields:
            raise UnreadableHistory(
                f"{paths[-1]} has none of the columns of {dataset.table}"
            )
        extra_fields = [
            field for field in stored_schema if field.name not in dataset.schema.names
        ]
        df = self._scan(stored_schema, paths, is_own_write)
        return df.select(
            *[f"`{field.name}`" for field in declared_fields + extra_fields]
        )

    @abstractmethod
    def _inspect(self, dataset: Dataset, path: str) -> StructType:
        """Infer the schema of files that are not from this store's last write."""

    @abstractmethod
    def _scan(
        self, schema: StructType, paths: list[str], is_own_write: bool
    ) -> DataFrame:
        """Read files with the given schema. This store's last write needs no validation."""

    @abstractmethod
    def _write(self, dataset: Dataset, sorted_df: DataFrame, path: str) -> None:
        """Write a DataFrame that is already sorted by key to a new directory."""


class CsvHistories(HistoryStore):
    """Stores histories as CSV. Columns are matched by name, and every change is a full rewrite.

    With ``gzip``, new files are compressed. Both compressed and uncompressed files can be read.
    """

    extension = "csv"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seed: HistoryStore | None = None,
        gzip: bool = False,
    ):
        super().__init__(spark, folder, seed)
        self.gzip = gzip

    def _inspect(self, dataset: Dataset, path: str) -> StructType:
        header = csv.read_header(self.spark, path)
        return _resolve_schema(dataset, [StructField(name, STRING) for name in header])

    def _scan(
        self, schema: StructType, paths: list[str], is_own_write: bool
    ) -> DataFrame:
        (path,) = paths
        if is_own_write:
            return csv.read_csv(self.spark, path, schema)
        df, corrupt_count = csv.load_csv(self.spark, path, schema)
        if corrupt_count:
            raise UnreadableHistory(f"{path} has {corrupt_count} damaged row(s)")
        return df

    def _write(self, dataset: Dataset, sorted_df: DataFrame, path: str) -> None:
        csv.write_csv(sorted_df, path, self.gzip)


class ParquetHistories(HistoryStore):
    """Stores histories as Parquet, partitioned by ``period``: ``"day"``, ``"month"`` or ``None``.

    An upsert reads and rewrites only the partitions affected by its batch, so its cost scales
    with the size of the poll, not of the history. The partition value is the period's first day.
    The label history is unpartitioned; an upsert appends a version containing only the new rows.
    Incremental versions are compacted as they accumulate, so that few remain active.
    """

    extension = "parquet"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seed: HistoryStore | None = None,
        period: str | None = "month",
    ):
        if period not in ("day", "month", None):
            raise ValueError(f"period must be 'day', 'month' or None, not {period!r}")
        super().__init__(spark, folder, seed)
        self.period = period

    def upsert(self, dataset: Dataset, batch_df: DataFrame) -> None:
        if self.period_folders(dataset):
            self.upsert_periods(dataset, batch_df)
        elif self._only_grows(dataset, batch_df):
            self._add_unseen(dataset, batch_df)
        else:
            super().upsert(dataset, batch_df)

    def amend(
        self, dataset: Dataset, df: DataFrame, changed_keys_df: DataFrame
    ) -> None:
        if self.period_folders(dataset):
            affected_periods = self._periods_of(dataset, changed_keys_df)
            affected_df = df.filter(self._period(dataset).isin(affected_periods))
            with cached(affected_df):
                # Only a full snapshot can drop a partition that has become empty.
                if self._periods_of(dataset, affected_df) == affected_periods:
                    self.replace_periods(dataset, affected_df)
                    return
        self.replace(dataset, df)

    def upsert_periods(self, dataset: Dataset, batch_df: DataFrame) -> list[str]:
        """Upsert into a history that has a date column and return the affected periods."""
        self._check_key(dataset)
        deduped_df = deduplicate_batch(batch_df, dataset.key)
        with cached(deduped_df):
            affected_periods = self._periods_of(dataset, deduped_df)
            if affected_periods and self.period_folders(dataset):
                merged_df = _merge_batch(
                    dataset, self.read_periods(dataset, affected_periods), deduped_df
                )
                self._publish(dataset, merged_df, _PARTITION_OVERWRITE_TAG)
            elif affected_periods:
                self._publish(
                    dataset, _merge_batch(dataset, self.read(dataset), deduped_df)
                )
        return affected_periods

    def read_periods(self, dataset: Dataset, periods: Collection[str]) -> DataFrame:
        """Read the given periods without listing the files of other partitions."""
        if partition_paths := self.period_folders(dataset):
            selected_paths = [
                path for period, path in partition_paths.items() if period in periods
            ]
            return self._open(dataset, selected_paths, max(partition_paths.values()))
        return self.read(dataset).filter(self._period(dataset).isin(list(periods)))

    def replace_periods(self, dataset: Dataset, df: DataFrame) -> None:
        """Overwrite only the periods that are present in ``df``."""
        if self.period_folders(dataset):
            self._publish(
                dataset, sort_history(df, dataset.key), _PARTITION_OVERWRITE_TAG
            )
        else:
            is_replaced = self._period(dataset).isin(self._periods_of(dataset, df))
            self.replace(
                dataset, union_all([self.read(dataset).filter(~is_replaced), df])
            )

    def period_folders(self, dataset: Dataset) -> dict[str, str]:
        """Map each period to its partition path; empty if not yet partitioned by this period."""
        prefix = f"{self.period}="
        partitions = self.versions(dataset).partitions().items()
        return {
            name[len(prefix) :]: path
            for name, path in partitions
            if name.startswith(prefix)
        }

    def _publish(
        self, dataset: Dataset, sorted_df: DataFrame, tag: str = FULL_SNAPSHOT_TAG
    ) -> None:
        def compact(versions: list[Version], output_path: str) -> None:
            version_paths = tuple(version.path for version in versions)
            stored_paths = self._stored_paths(dataset)
            input_paths = [
                path for path in stored_paths if path.startswith(version_paths)
            ]
            df = self._open(dataset, input_paths, max(stored_paths, default=None))
            self._fill(dataset, sort_history(df, dataset.key), output_path)

        if tag != FULL_SNAPSHOT_TAG and (
            staged := self.versions(dataset).stage_merge(compact, COMPACT_FROM)
        ):
            self.versions(dataset).commit(staged)
        super()._publish(dataset, sorted_df, tag)

    def _only_grows(self, dataset: Dataset, batch_df: DataFrame) -> bool:
        if dataset.date_column or not self.has_written(dataset):
            return False
        key_columns = set(dataset.key)
        return (
            set(self.read(dataset).columns)
            == key_columns
            == set(batch_df.columns) - set(ARRIVAL_ORDER)
        )

    def _add_unseen(self, dataset: Dataset, batch_df: DataFrame) -> None:
        batch_keys_df = batch_df.select(*dataset.key).distinct()
        new_keys_df = find_new_keys(self.read(dataset), batch_keys_df, dataset.key)
        with cached(batch_keys_df, new_keys_df), reading(dataset):
            if not new_keys_df.isEmpty():
                self._publish(
                    dataset, sort_history(new_keys_df, dataset.key), _APPEND_TAG
                )

    def _period(self, dataset: Dataset) -> Column:
        date = col(dataset.date_column)
        period_start = month_start(date) if self.period == "month" else date
        return coalesce(period_start.cast("string"), lit("undated"))

    def _periods_of(self, dataset: Dataset, df: DataFrame) -> list[str]:
        """Collect the distinct periods in ``df``, sorted. The date range bounds the result size."""
        return sorted(
            row[0] for row in df.select(self._period(dataset)).distinct().collect()
        )

    def _stored_paths(self, dataset: Dataset) -> list[str]:
        return self.versions(dataset).locations()

    def _inspect(self, dataset: Dataset, path: str) -> StructType:
        return _resolve_schema(dataset, self.spark.read.parquet(path).schema)

    def _scan(
        self, schema: StructType, paths: list[str], is_own_write: bool
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, dataset: Dataset, sorted_df: DataFrame, path: str) -> None:
        if self.period and dataset.date_column:
            if self.period in sorted_df.columns:
                raise ValueError(
                    f"a history split by {self.period} cannot have such a column"
                )
            with_period_df = sorted_df.withColumn(self.period, self._period(dataset))
            output_df = with_period_df.sortWithinPartitions(
                self.period, *key_sort_order(dataset.key)
            )
            output_df.write.partitionBy(self.period).parquet(path)
        else:
            sorted_df.write.parquet(path)


def _resolve_schema(
    dataset: Dataset, stored_fields: Iterable[StructField]
) -> StructType:
    """Build a schema from the stored fields, using the declared type where there is one."""
    declared_types = {field.name: field.dataType for field in dataset.stamped().schema}
    return make_schema(
        **{
            field.name: declared_types.get(field.name, field.dataType)
            for field in stored_fields
        }
    )


def _merge_batch(
    dataset: Dataset, history_df: DataFrame, deduped_df: DataFrame
) -> DataFrame:
    missing_columns = [
        name for name in dataset.schema.names if name not in history_df.columns
    ]
    if set(missing_columns) & set(dataset.key):
        # Stored rows that differ only in the missing key column would be merged into one.
        raise UnreadableHistory(
            f"{dataset.table} lacks the columns {', '.join(missing_columns)}"
        )
    if missing_columns:
        history_df = union_all(
            [empty_df(history_df.sparkSession, dataset.schema), history_df]
        )
    return upsert_sorted(history_df, deduped_df, dataset.key)
