"""Temporary storage for jobs whose intermediate data is too large to retain all at once."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from repotide.runtime import new_scratch_path, session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchDir:
    """A new folder below ``spark.checkpoint.dir``. Its tables survive the loss of executors."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def write(self, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Write ``df`` to Parquet, clean up its shuffle files, and read it back.

        Set ``rows_per_file`` to keep read batches small when individual rows are megabytes in size.
        """
        path = f"{self._folder}/{next(self._numbers)}"
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                path, compression="zstd"
            )
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by this instance's ``write``. They must no longer be in use."""
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(table))
            path.getFileSystem(hadoop_conf).delete(path, True)

    def release_all(self) -> None:
        """Delete all remaining tables."""
        self.release(*self._paths)
