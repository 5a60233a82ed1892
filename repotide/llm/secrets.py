"""Secret detection using only built-in functions.

Three patterns match well-known credential formats. Any other long token is flagged if one of its
windows has near-maximum entropy for its character class and it matches no allow-list pattern.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from repotide.llm.expressions import let, text_or_empty
from repotide.llm.spans import Detector, find_spans, redact

ENTROPY_WINDOW = 20


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold, in bits per character, for flagging a window."""

    alphabet: str
    min_entropy: float


# Ordered from narrowest to widest. About 90% of random windows reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 3.1),
    CharacterClass(string.ascii_uppercase + string.digits, 3.6),
    CharacterClass(string.ascii_lowercase + string.digits, 3.6),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 3.85),
)

# Known false positives: high-entropy tokens that are not secrets.
ALLOW_LIST = (
    # Documentation placeholders, and alphabet or keyboard sequences.
    r"(?i)example|sample|placeholder|changeme|dummy|abcdefgh|01234567|qwerty",
    # Plain numbers and UUIDs.
    r"^[0-9/_+-]++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Identifiers and paths made of words, with digits only before a separator or at the end.
    r"^(?:[A-Za-z][a-z]{2,}+|(?:[A-Z]++|[A-Z]?[a-z]++)?[0-9]{0,4}+(?:[/_+-]|$))++$",
    # Integrity hashes of published files.
    r"^sha(?:1|256|384|512)-",
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
PATTERN_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match, _: when(
            length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 12, 1.0
        ),
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}", lambda match, _: lit(1.0)),
    Detector("hex", "[0-9a-f]{16,}", lambda match, _: lit(1.0)),
)


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add ``secrets``, the known-format and ``entropy`` spans as returned by ``find_spans``.

    Known formats score 1 and are always reported. High-entropy tokens score their entropy as a
    fraction of the maximum, and are skipped if they contain a match for an ``allow_list`` pattern.
    Rows are processed independently, without a shuffle. Null or empty text yields no spans.
    """
    return docs.withColumn(
        "secrets", find_spans(text_or_empty(), _build_detectors(allow_list))
    )


def mask_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Redact secrets in ``text``, preserving nulls.

    Overlapping or adjacent spans are replaced by a single placeholder.
    """
    text = col("text")
    spans = find_spans(text, _build_detectors(allow_list))
    return docs.withColumn("text", redact(text, spans, placeholder))


def max_window_entropy(
    token: Column, alphabet: str, window: int = ENTROPY_WINDOW
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a token's sliding windows.

    The token must contain only ``alphabet`` characters and be at least ``window`` long. Given
    character counts ``c``, the entropy is ``log2(window) - sum(c * log2(c)) / window``, so each
    step only updates the terms for the characters entering and leaving the window.
    """
    entropy_terms = lit(
        [0.0] + [count * math.log2(count) for count in range(1, window + 1)]
    )

    def make_state(counts: Column, term_sum: Column, min_term_sum: Column) -> Column:
        return struct(
            counts.alias("counts"),
            term_sum.alias("weight"),
            min_term_sum.alias("least"),
        )

    def update_count(state: Column, char_index: Column, delta: int) -> Column:
        count = state["counts"][char_index]
        counts = transform(
            state["counts"], lambda n, i: when(i == char_index, n + delta).otherwise(n)
        )
        return make_state(
            counts,
            state["weight"] - entropy_terms[count] + entropy_terms[count + delta],
            state["least"],
        )

    def find_min_term_sum(char_indices: Column) -> Column:
        def update_min_and_evict(state: Column, i: Column) -> Column:
            next_state = update_count(state, char_indices[i - window + 1], -1)
            return next_state.withField("least", least(state["least"], state["weight"]))

        def slide_window(acc: Column, i: Column) -> Column:
            return let(
                update_count(acc, char_indices[i], 1),
                lambda state: when(i < window - 1, state).otherwise(
                    update_min_and_evict(state, i)
                ),
            )

        initial_state = make_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(math.inf)
        )
        return aggregate(
            sequence(lit(0), size(char_indices) - 1), initial_state, slide_window
        )["least"]

    char_indices = transform(
        split(token, ""), lambda char: instr(lit(alphabet), char) - 1
    )
    return math.log2(window) - let(char_indices, find_min_term_sum) / window


def _build_detectors(allow_list: Sequence[str]) -> list[Detector]:
    def score_entropy(token: Column, char_class: CharacterClass) -> Column:
        entropy = max_window_entropy(token, char_class.alphabet)
        return let(
            entropy,
            lambda bits: when(
                bits >= char_class.min_entropy, bits / math.log2(ENTROPY_WINDOW)
            ),
        )

    def score_token(token: Column, _: Column) -> Column:
        score = when(
            token.rlike("|".join(f"(?:{p})" for p in allow_list) or "(?!)"), None
        )
        for char_class in CHARACTER_CLASSES:
            matches_class = token.rlike(f"^[{re.escape(char_class.alphabet)}]++$")
            score = score.when(matches_class, score_entropy(token, char_class))
        return score

    return [
        *PATTERN_DETECTORS,
        Detector("entropy", f"[A-Za-z0-9+/_-]{{{ENTROPY_WINDOW},}}", score_token),
    ]
