"""Strict parsing and validation of raw API responses landed as JSON lines.

Each line is validated independently. Its ``verdict`` is the first of these that applies:

``unknown_entity``  its landing directory matches none of the five feeds
``malformed``       it is not exactly one JSON object
``api_error``       the API response contains an ``error``
``bad_type``        a known field has the wrong type; string fields accept any value
``missing_key``     a key field of the feed is null or missing
``accepted``        otherwise
"""

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from repotide import feeds
from repotide.feeds import Feed
from repotide.schemas import (
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP,
    extend_schema,
    make_schema,
)

ACCEPTED = "accepted"
API_ERROR = "api_error"

LINES_SCHEMA = make_schema(line_id=LONG, entity=STRING, line=STRING)
REJECTS_SCHEMA = extend_schema(LINES_SCHEMA, verdict=STRING, status=LONG)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# ISO 8601 extended and basic formats, with a period or comma before fractional seconds.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)
# Randomized so that an input line cannot spoof the JSON envelope wrapped around it.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines from the ``landed_lines`` table."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/landed_lines.parquet")


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the text files at ``<landing_dir>/<entity>/<file>`` as landed lines."""
    return spark.read.text(landing_dir, recursiveFileLookup=True).select(
        monotonically_increasing_id().alias("line_id"),
        element_at(split("_metadata.file_path", "/"), -2).alias("entity"),
        col("value").alias("line"),
    )


def validate_lines(
    lines_df: DataFrame, known_feeds: Iterable[Feed] = feeds.ALL
) -> DataFrame:
    """Add ``verdict``, the API error ``status`` and one parsed column per feed to each line.

    Runs in a single pass without a shuffle and parses each valid line once. Only rejected lines
    keep their raw text.
    """
    feed_filters = {feed: col("entity") == feed.name for feed in known_feeds}
    parsed_columns = [
        when(matches_feed, _parse_with_sentinel(_response_schema(feed))).alias(
            feed.name
        )
        for feed, matches_feed in feed_filters.items()
    ]
    verdicts = [
        when(matches_feed, _classify_line(feed))
        for feed, matches_feed in feed_filters.items()
    ]
    status = _get_payload(
        _parse_with_sentinel(make_schema(error=make_schema(status=LONG)))
    )["error"]["status"]
    return (
        # The generator blocks predicate pushdown, so filters cannot re-evaluate the JSON parsing.
        lines_df.select(*LINES_SCHEMA.names, inline(array(struct(*parsed_columns))))
        .withColumn("verdict", coalesce(*verdicts, lit("unknown_entity")))
        .withColumn("status", when(col("verdict") == API_ERROR, status))
        .withColumn("line", when(col("verdict") != ACCEPTED, col("line")))
        .select(
            *REJECTS_SCHEMA.names,
            *[_get_payload(col(f.name)).alias(f.name) for f in feed_filters],
        )
    )


def get_accepted_records(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's accepted lines as typed records, with ``line_id`` as the last column."""
    payload = col(feed.name)
    fields = [
        _cast_timestamps(payload[f.name], f.dataType).alias(f.name) for f in feed.schema
    ]
    is_accepted = (col("entity") == feed.name) & (col("verdict") == ACCEPTED)
    return validated_df.filter(is_accepted).select(*fields, "line_id")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection reason."""
    return validated_df.filter(col("verdict") != ACCEPTED).select(*REJECTS_SCHEMA.names)


def scan_feed(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one feed's accepted records without parsing the lines of other feeds."""
    return get_accepted_records(
        validate_lines(lines_df.filter(col("entity") == feed.name), [feed]), feed
    )


def _classify_line(feed: Feed) -> Column:
    envelope = col(feed.name)
    payload = _get_payload(envelope)
    has_key = reduce(and_, [payload[name].isNotNull() for name in feed.key])
    typed_verdict = (
        when(payload["error"].isNotNull(), API_ERROR)
        .when(_has_invalid_timestamp(payload, feed.schema), "bad_type")
        .when(has_key, ACCEPTED)
        .otherwise("missing_key")
    )
    # Any JSON object matches this schema, which distinguishes syntax errors from type mismatches.
    untyped_envelope = _parse_with_sentinel(make_schema(error=STRING))
    return (
        when(_is_single_object(envelope), typed_verdict)
        .when(~_is_single_object(untyped_envelope), "malformed")
        .when(_get_payload(untyped_envelope)["error"].isNotNull(), API_ERROR)
        .otherwise("bad_type")
    )


def _parse_with_sentinel(schema: StructType) -> Column:
    """Parse the line and a sentinel as an array, since ``from_json`` ignores trailing text."""
    array_type = ArrayType(extend_schema(schema, **{_SENTINEL_KEY: BOOLEAN}))
    envelope_schema = make_schema(**{_SENTINEL_KEY: array_type}, unparsed=STRING)
    envelope_json = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), "line", lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    return from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)


def _get_payload(envelope: Column) -> Column:
    return get(envelope[_SENTINEL_KEY], 0)


def _is_single_object(envelope: Column) -> Column:
    return (
        _get_payload(envelope).isNotNull()
        & get(envelope[_SENTINEL_KEY], 1)[_SENTINEL_KEY].isNotNull()
        & envelope["unparsed"].isNull()
    )


def _response_schema(feed: Feed) -> StructType:
    return extend_schema(_timestamps_as_strings(feed.schema), error=STRING)


def _timestamps_as_strings(data_type: DataType) -> DataType:
    """Replace timestamp types with strings, as Spark would also accept numbers and naive times."""
    if isinstance(data_type, StructType):
        return make_schema(
            **{f.name: _timestamps_as_strings(f.dataType) for f in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_timestamps_as_strings(data_type.elementType))
    return STRING if data_type == TIMESTAMP else data_type


def _has_timestamps(data_type: DataType) -> bool:
    return _timestamps_as_strings(data_type) != data_type


def _parse_timestamp(column: Column) -> Column:
    extended_format = regexp_replace(
        column, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    with_seconds = replace(extended_format, lit(":."), lit(":00."))
    return coalesce(column.try_cast(TIMESTAMP), with_seconds.try_cast(TIMESTAMP))


def _has_invalid_timestamp(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        timestamp_fields = [f for f in data_type if _has_timestamps(f.dataType)]
        return reduce(
            or_,
            [
                _has_invalid_timestamp(column[f.name], f.dataType)
                for f in timestamp_fields
            ],
        )
    if isinstance(data_type, ArrayType):
        return exists(
            column,
            lambda element: _has_invalid_timestamp(element, data_type.elementType),
        )
    return column.isNotNull() & (
        ~column.rlike(_ISO_TIMESTAMP_PATTERN) | _parse_timestamp(column).isNull()
    )


def _cast_timestamps(column: Column, data_type: DataType) -> Column:
    if not _has_timestamps(data_type):
        return column
    if isinstance(data_type, StructType):
        fields = [
            _cast_timestamps(column[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(column.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            column, lambda element: _cast_timestamps(element, data_type.elementType)
        )
    return _parse_timestamp(column)
