"""Helpers for declaring table schemas without an active SparkSession."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given fields appended."""
    return StructType([*schema, *make_schema(**fields)])


def single_row_df(spark: SparkSession, /, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from named column expressions."""
    return spark.range(1, numPartitions=1).select(
        *[c.alias(name) for name, c in columns.items()]
    )


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = {field.name: lit(None).cast(field.dataType) for field in schema}
    return single_row_df(spark, **null_columns).filter(lit(False))
