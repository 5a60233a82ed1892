"""Read and write history CSV files: UTF-8, a header row, ISO dates and quotes escaped by doubling.

Null is an empty field and the empty string is ``""``. There is no null marker, so labels such as
``null`` or ``n/a`` are preserved.
"""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_replace, when
from pyspark.sql.types import DataType, StructType

from repotide.runtime import GZIP_OPTIONS, materialize
from repotide.schemas import DATE, LONG, STRING, make_schema

# Fields may contain line breaks, so files are not splittable; this limit keeps each one small.
MAX_ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CORRUPT_RECORD_COLUMN = "_ragged_row"
_ISO_DATE_PATTERN = r"\A[+-]?\d{4,}-\d\d-\d\d(\z|[ T]\d\d:)"


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write ``df`` to a new directory of CSV files."""
    writer = df.write.options(**_CSV_OPTIONS, **(GZIP_OPTIONS if gzip else {}))
    writer.options(lineSep="\n", maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory, or an empty list if it is empty."""
    return _csv_reader(spark).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files whose header matches ``schema``. The rows must be known to be valid."""
    raw_df = _read_as_strings(spark, path, schema)
    return raw_df.select(*_cast_columns(raw_df, schema))


def load_csv(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[DataFrame, int]:
    """Parse the files once into shared scratch space; return the rows and the corrupt row count.

    A row is corrupt if it has the wrong number of fields or a value that cannot be cast.
    """
    raw_df = _read_as_strings(spark, path, schema)
    typed_columns = _cast_columns(raw_df, schema)
    is_corrupt = col(_CORRUPT_RECORD_COLUMN).isNotNull()
    for i, column in enumerate(typed_columns):
        is_corrupt |= raw_df[i].isNotNull() & column.isNull()
    parsed_df = materialize(
        raw_df.select(*typed_columns, is_corrupt.alias(_CORRUPT_RECORD_COLUMN)), "csv"
    )
    return (
        parsed_df.drop(_CORRUPT_RECORD_COLUMN),
        parsed_df.filter(_CORRUPT_RECORD_COLUMN).count(),
    )


def _cast_columns(raw_df: DataFrame, schema: StructType) -> list[Column]:
    return [
        _cast_value(raw_df[i], field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # With the default null marker, a quoted empty field would be read as null too.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )


def _read_as_strings(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    string_schema = make_schema(
        **dict.fromkeys([*schema.names, _CORRUPT_RECORD_COLUMN], STRING)
    )
    reader = _csv_reader(spark).options(
        enforceSchema=False, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    return reader.schema(string_schema).csv(path)


def _cast_value(column: Column, data_type: DataType) -> Column:
    if data_type == DATE:
        return when(column.rlike(_ISO_DATE_PATTERN), column.try_cast(DATE))
    if data_type == LONG:
        # DataFrame libraries write 3 as 3.0 when an integer column contains nulls.
        return coalesce(
            column.try_cast(LONG), regexp_replace(column, r"\.0+$", "").try_cast(LONG)
        )
    return column.try_cast(data_type)
