"""Find, merge and replace text spans using only built-in functions.

Offsets are derived from the lengths of the matches and the gaps between them, so a text is
scanned only a few times regardless of how many matches it contains.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from repotide.llm.expressions import let, find_matches, prefix_sums

_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Detector:
    """A regex ``pattern`` for candidate spans of one ``kind``, scored by ``score(match, context)``.

    The context is the text on both sides of the match, never extending into neighbouring matches.
    A null score rejects the match.
    """

    kind: str
    pattern: str
    score: Callable[[Column, Column], Column]


def find_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the accepted spans of a text, sorted by start offset and then by detector order.

    Each span has ``kind``, ``score``, ``start`` and ``end`` in code points, and the corresponding
    byte offsets in ``bytes``. End offsets are exclusive. Spans of different kinds may overlap.
    Invalid UTF-8 bytes are treated as replacement characters.
    """

    def run_detectors(valid_text: Column) -> Column:
        return concat(
            *[
                _run_detector(valid_text, detector, i)
                for i, detector in enumerate(detectors)
            ]
        )

    return sort_array(let(make_valid_utf8(text), run_detectors))["span"]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint ``(start, end)`` intervals."""

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, _make_span)

    def sort_endpoints(intervals: Column) -> Column:
        starts = sort_array(intervals["start"])
        ends = sort_array(intervals["end"])
        return struct(starts.alias("starts"), ends.alias("ends"))

    return let(let(spans, sort_endpoints), merge)


def replace_spans(text: Column, byte_spans: Column, placeholder: str) -> Column:
    """Replace each of the sorted, disjoint ``byte_spans`` in the text with a placeholder."""

    def extract_gaps(text_with_spans: Column) -> Column:
        data = text_with_spans["data"]
        spans = text_with_spans["cuts"]
        starts = concat(array(lit(0)), spans["end"]).cast("array<int>")
        ends = concat(spans["start"], array(length(data))).cast("array<int>")
        return zip_with(
            starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
        )

    text_with_spans = struct(
        text.cast("binary").alias("data"), byte_spans.alias("cuts")
    )
    return array_join(let(text_with_spans, extract_gaps), placeholder)


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Merge the spans returned by ``find_spans`` and replace each with a placeholder."""
    redacted = replace_spans(
        make_valid_utf8(text), merge_spans(spans["bytes"]), placeholder
    )
    return when(text.isNotNull(), redacted)


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _run_detector(text: Column, detector: Detector, detector_index: int) -> Column:
    def compute_end_offsets(
        matches: Column, gaps: Column, length_fn: Callable[[Column], Column]
    ) -> Column:
        return prefix_sums(
            transform(matches, lambda match, i: length_fn(gaps[i]) + length_fn(match))
        )

    def score_match(match: Column, before: Column, after: Column) -> Column:
        context_chars = lit(_CONTEXT_CHARS)
        context = concat_ws(
            " ", right(before, context_chars), left(after, context_chars)
        )
        return detector.score(match, context).cast("double")

    def build_candidates(matches: Column, gaps: Column) -> Column:
        return arrays_zip(
            matches.alias("match"),
            transform(
                matches, lambda match, i: score_match(match, gaps[i], gaps[i + 1])
            ).alias("score"),
            compute_end_offsets(matches, gaps, length).alias("end"),
            compute_end_offsets(matches, gaps, octet_length).alias("byte_end"),
        ).cast("array<struct<match:string,score:double,end:long,byte_end:long>>")

    def to_sortable_span(candidate: Column) -> Column:
        start = (candidate["end"] - length(candidate["match"])).alias("start")
        span = struct(
            lit(detector.kind).alias("kind"),
            start,
            candidate["end"].alias("end"),
            candidate["score"].alias("score"),
            _make_span(
                candidate["byte_end"] - octet_length(candidate["match"]),
                candidate["byte_end"],
            ).alias("bytes"),
        )
        return struct(start, lit(detector_index).alias("place"), span.alias("span"))

    def build_accepted_spans(matches: Column) -> Column:
        candidates = let(
            split(text, detector.pattern), lambda gaps: build_candidates(matches, gaps)
        )
        spans = transform(
            F.filter(candidates, lambda candidate: candidate["score"].isNotNull()),
            to_sortable_span,
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(find_matches(text, detector.pattern), build_accepted_spans)
