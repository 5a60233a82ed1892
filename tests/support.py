"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, rand, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repotide.datasets import Dataset
from repotide.feeds import Feed

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DATE[]": "array<date>",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
}


def day(n: int) -> datetime.date:
    """Return the n-th day of 2024."""
    return datetime.date(2023, 12, 31) + datetime.timedelta(days=n)


def at(n: int, hour: float = 12) -> datetime.datetime:
    """Return the UTC timestamp at the given hour on the n-th day of 2024."""
    midnight = datetime.datetime.combine(day(n), datetime.time(), datetime.timezone.utc)
    return midnight + datetime.timedelta(hours=hour)


def make_df(
    spark: SparkSession, table: Feed | Dataset | StructType, *rows: tuple
) -> DataFrame:
    """Build a DataFrame for a schema, feed or dataset. Omitted trailing fields are null."""
    schema = getattr(table, "schema", table)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def commit(committed_at: datetime.datetime | None, message: str = "") -> tuple:
    """Build a ``commit`` struct with an author date long before its committer date."""
    return (at(-300),), (committed_at,), message


def make_labels(*names: str | None) -> list[tuple]:
    """Build the ``labels`` field of an issue."""
    return [(name,) for name in names]


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame that raises an error inside a task when ``column`` is evaluated."""
    return df.repartition(2).withColumn(
        column, when(rand() >= 0, raise_error("planned failure")).otherwise(col(column))
    )


def sort_rows(rows) -> list[tuple]:
    def normalize(value):
        return round(value, 6) + 0.0 if isinstance(value, float) else value

    return sorted(
        map(tuple, rows), key=lambda row: [(v is None, normalize(v)) for v in row]
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.execute(sql).fetchall()


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, want in zip(actual, expected):
        assert got == want or all(map(_is_close, got, want)), f"{got} is not {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query; return the row count."""
    sql_schema = run_sql(f"DESCRIBE {sql}", data_dir)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in sql_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    expected = run_sql(sql, data_dir)
    assert_same_rows(collect_rows(df), expected)
    return len(expected)


def read_all_files(root_dir) -> dict[Path, bytes]:
    """Recursively read every file under ``root_dir`` and return the contents keyed by path."""
    return {
        path: path.read_bytes() for path in Path(root_dir).rglob("*") if path.is_file()
    }


def count_shuffled_and_written_rows(spark: SparkSession, action) -> tuple[int, int]:
    """Run ``action`` and return the total shuffle write and output record counts of its stages."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.outputRecords() for s in stages
    )


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, (int, float)):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
