"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "*?[]{}\\"


class UnusablePath(ValueError):
    """Raised for a path that Spark would write to literally but read as a glob pattern."""


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the fully qualified paths under ``folder`` that match ``pattern``, sorted by name."""
    return sorted(glob_reversed(spark, folder, pattern))


def glob_reversed(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Iterate over the matching paths in reverse order, fetching each lazily from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, folder, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return (statuses[i].getPath().toString() for i in reversed(range(len(statuses))))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the same format as ``glob``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def _get_fs_and_path(spark: SparkSession, path: str, *segments: str):
    if set(path) & set(_GLOB_CHARACTERS):
        raise UnusablePath(
            f"{path} must hold none of the characters {_GLOB_CHARACTERS}"
        )
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        "/".join([path, *segments])
    )
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
