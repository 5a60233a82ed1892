"""Finding and masking personal data with built-in functions only.

A pattern proposes a span, a validator confirms it, and nearby words adjust its score. Kinds
whose shape is evidence enough stay above the default threshold in any context. The others,
which could be any number, need a supporting word.

The patterns are possessive and start only where a run starts, so long runs of letters or digits
cause neither backtracking nor deep recursion.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    forall,
    least,
    lit,
    reverse,
    split,
    substr,
    substring,
    transform,
    when,
)

from repotide.llm.expressions import (
    count_matches,
    let,
    find_matches,
    array_sum,
    text_or_empty,
)
from repotide.llm.spans import Detector, find_spans, redact

# Words that suggest a number which identifies a thing, not a person.
_NEGATIVE_CONTEXT_WORDS = (
    "build|example|invoice|isbn|order|sample|serial|sku|test|tracking|version"
)
_CONTEXT_BOOST = 0.3
_CONTEXT_PENALTY = 0.2
# Countries whose account numbers end with a full group of four, by their length (ISO 13616).
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. ``confidence`` is the score of a valid match without context."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    confidence: float
    supporting_words: str

    def detector(self, threshold: float) -> Detector:
        def score(match: Column, context: Column) -> Column:
            def near(words: str) -> Column:
                return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

            shift = _CONTEXT_BOOST * near(
                self.supporting_words
            ) - _CONTEXT_PENALTY * near(_NEGATIVE_CONTEXT_WORDS)
            adjusted = F.round(least(self.confidence + shift, lit(1.0)), 2)
            return when(
                self.is_valid(match), let(adjusted, lambda x: when(x >= threshold, x))
            )

        return Detector(self.kind, self.pattern, score)


def passes_luhn(number: Column) -> Column:
    """Whether the digits of a text pass the check of ISO/IEC 7812."""

    def weighted(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (place % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    return (
        array_sum(transform(reverse(find_matches(number, "[0-9]")), weighted)) % 10 == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Whether an international bank account number passes the check of ISO 13616."""

    def append(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        as_digit = remainder * 10 + code - 48
        as_letter = remainder * 100 + code - 55
        return when(character <= "9", as_digit).otherwise(as_letter) % 97

    rotated = concat(substr(account, lit(5)), substring(account, 1, 4))
    return aggregate(find_matches(rotated, "[0-9A-Z]"), lit(0), append) == 1


def _count_digits(match: Column) -> Column:
    return count_matches(match, "[0-9]")


def _is_valid_ipv4(match: Column) -> Column:
    at_most_255 = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})$"
    return forall(split(match, r"\."), lambda part: part.rlike(at_most_255))


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|^....00|0000$")


def _build_iban_pattern() -> str:
    """A short last group ends a number. After a full one, only its country's length can."""
    group = r"(?:\x20?[A-Z0-9]{4})"
    bodies = [
        f"(?<=(?:{countries})..){group}{{{length // 4 - 1}}}"
        for length, countries in _FULL_GROUP_IBANS.items()
    ]
    body = "|".join([*bodies, group + r"{2,7}(?:\x20?[A-Z0-9]{1,3})?"])
    return rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{body})\b"


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        "contact|e-?mail|mailto|write",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_valid_ipv4,
        0.7,
        "address|client|host|ip|login|server",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda match: _count_digits(match).between(12, 19) & passes_luhn(match),
        0.7,
        "amex|card|credit|debit|mastercard|payment|visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: _count_digits(match).between(9, 15),
        0.7,
        "call|fax|mobile|phone|tel|telephone",
    ),
    Recognizer(
        "iban",
        _build_iban_pattern(),
        lambda match: (F.length(match) >= 15) & passes_mod_97(match),
        0.7,
        "account|bank|iban|transfer",
    ),
    # An expiry date or security code right after a card number spoils the check of the whole run.
    Recognizer(
        "leading_card",
        r"[2-6](?<![\w-].)[0-9]{3}(?:[\x20-]?[0-9]{4}){3}(?=[\x20-][0-9])",
        passes_luhn,
        0.35,
        "card|credit|debit|mastercard|payment|visa",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![\w-])",
        _is_valid_ssn,
        0.35,
        "social security|ssn|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"[(+0-9](?<!\w.)[\x20().0-9-]+[0-9]",
        lambda match: ~match.startswith("+") & _count_digits(match).between(7, 11),
        0.25,
        "call|fax|mobile|phone|tel|telephone",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``personal_data``: the spans that score at least ``threshold``, as in ``find_spans``.

    Each row is judged on its own, without a shuffle. A null or empty text has no spans.
    """
    detectors = [recognizer.detector(threshold) for recognizer in recognizers]
    return docs.withColumn("personal_data", find_spans(text_or_empty(), detectors))


def mask_personal_data(
    docs: DataFrame,
    placeholder: str = "[PII]",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace personal data in ``text``. Spans that touch share a placeholder; null stays null."""
    detectors = [recognizer.detector(threshold) for recognizer in recognizers]
    text = col("text")
    return docs.withColumn(
        "text", redact(text, find_spans(text, detectors), placeholder)
    )
