"""Text quality filtering with learned, interpretable rules, using only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from repotide.llm.decision_list import Rule, first_matching_rule, learn_rules
from repotide.llm.expressions import (
    WORD_PATTERN,
    count_matches,
    let,
    find_matches,
    safe_ratio,
    array_sum,
    text_or_empty,
)
from repotide.runtime import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add a ``counts`` struct computed over each document's full text, without a shuffle.

    Null text is treated as empty. The struct contains:

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in words)
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_digits`` and ``n_stops`` (``.!?``)
    - ``n_lines`` (lines containing a word) and ``n_dup_lines`` (duplicates of an earlier line)
    - ``n_repeat_words`` (words covered by 5-grams that occur more than once)
    """

    def build_counts(parsed: Column) -> Column:
        text = parsed["text"]
        words = parsed["words"]
        lines = parsed["lines"]
        count_exprs = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_digits": count_matches(text, "[0-9]"),
            "n_stops": count_matches(text, "[.!?]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_word_ngrams(words), _count_words_in_repeated_ngrams),
        }
        return struct(
            *[expr.cast("long").alias(name) for name, expr in count_exprs.items()]
        )

    parsed = struct(
        text_or_empty().alias("text"),
        find_matches(text_or_empty(), WORD_PATTERN).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    return docs.withColumn("counts", let(parsed, build_counts))


def learn_quality_rules(counts_df: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules that reject documents with quality 0 in ``labels`` ``(doc_id, quality)``.

    Trains on all labelled rows, excluding null labels and documents that fail the base checks.
    """
    valid_labels = labels.filter("quality IS NOT NULL").select("doc_id", "quality")
    training_df = (
        counts_df.select("doc_id", "counts")
        .filter(~_fails_base_checks())
        .join(valid_labels, "doc_id")
        .select(
            _quality_statistics().alias("statistics"),
            (col("quality") == 0).alias("is_bad"),
        )
    )
    return learn_rules(materialize(training_df, "quality"))


def apply_quality_rules(counts_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rule`` (the first rule that rejects the text) and ``kept``.

    A text fails the base checks if it is too short (including null or empty) or too repetitive.
    ``kept`` is true if it passes the base checks and no rule rejects it.
    """
    check_columns = {
        "base_failed": _fails_base_checks(),
        "rule": first_matching_rule(rules, _quality_statistics()),
    }
    is_kept = ~col("base_failed") & col("rule").isNull()
    return counts_df.withColumns(check_columns).withColumn("kept", is_kept)


def _fails_base_checks() -> Column:
    n_words = col("counts.n_words")
    n_repeated = col("counts.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _quality_statistics() -> Column:
    """Build the features available to the rules: word count and length-normalized ratios."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "stops_per_word": ("n_stops", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "words_per_line": ("n_words", "n_lines"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
    }
    counts = col("counts")
    return struct(
        counts["n_words"].alias("n_words"),
        *[
            safe_ratio(counts[num], counts[denom]).alias(name)
            for name, (num, denom) in ratios.items()
        ],
    )


def _word_ngrams(words: Column) -> Column:
    def build_ngram(first_word: Column, i: Column) -> Column:
        return concat_ws(
            " ", first_word, *[words[i + offset] for offset in range(1, REPEAT_WINDOW)]
        )

    n_ngrams = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    return transform(F.slice(words, 1, n_ngrams), build_ngram)


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *[get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))

        return array_sum(transform(starts, non_overlapping_length))

    indexed_ngrams = transform(
        windows, lambda x, i: struct(x.alias("words"), i.alias("start"))
    )
    n_covered = let(
        let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)
