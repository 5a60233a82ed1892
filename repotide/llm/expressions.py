"""Column expression helpers for text matching and large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Without this binding, an expression used inside a higher-order function is re-evaluated for
    every array element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of a regex."""
    return regexp_count(text, lit(pattern)).cast("long")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / greatest(denominator, lit(1))


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array.

    Each append copies the array, so the input is scanned in small blocks, each starting from the
    total of the preceding blocks.
    """

    def scan(array: Column, initial: Column) -> Column:
        return aggregate(
            array,
            F.array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(0), size(array), lit(_SCAN_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(array, start + 1, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        offsets = scan(
            transform(blocks, lambda block: array_sum(block)), lit(0).cast("long")
        )
        return zip_with(
            blocks,
            F.slice(offsets, 1, size(blocks)),
            lambda block, offset: F.slice(scan(block, offset), 2, _SCAN_BLOCK_SIZE),
        )

    return flatten(let(let(values, split_into_blocks), scan_blocks))
