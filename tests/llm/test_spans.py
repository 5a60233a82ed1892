"""Tests for PII and secret detection and masking. All addresses, numbers and keys are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from repotide.llm import queries
from repotide.llm.expressions import prefix_sums
from repotide.llm.pii import find_personal_data, mask_personal_data
from repotide.llm.secrets import find_secrets, mask_secrets, max_window_entropy
from tests.llm import corpus


def extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def is_card(match: re.Match) -> bool:
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_FRAGMENTS = [*"0145.. -+@_(é😀\n", "a", "a@b.c", "255.", "256", "007.", "+1 "]
PII_FRAGMENTS += ["4242 4242", "test "]
SECRET_FRAGMENTS = [*" =:\"'é😀\n\u212a\u017f", "Token", "api_key", "ecret", "AKIA"]
SECRET_FRAGMENTS += ["Q7Q7Q7Q", "0a1b2c3d"]


def find_reference_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_matches(spark, detector, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = corpus.collect_sorted(detector(corpus.make_documents(spark, texts)))
    corpus.assert_preserves_conflicting_columns(rows)
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row[-1]]
        for row in rows
    ]


@pytest.mark.parametrize(
    ("query", "kinds", "parts"),
    [
        (queries.personal_data_spans, PII_RULES, PII_FRAGMENTS),
        (queries.secret_spans, SECRET_RULES, SECRET_FRAGMENTS),
    ],
)
def test_base_spans_match_reference_regex_search(
    spark, sample_dir, tmp_path, query, kinds, parts
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(3000)]
    texts += [
        doc["text"] for doc in corpus.read_sample_rows(sample_dir, "documents")
    ] + corpus.EDGE_CASE_TEXTS
    corpus.make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result, total_counts = query(spark, str(tmp_path)), Counter()
    for row, text in zip(corpus.collect_sorted(result), texts, strict=True):
        spans = find_reference_spans(text, kinds)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [
            x for x in row.spans.split(",") if x.split(":")[0] in kinds
        ] == serialized_spans, repr(text)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        counts = Counter(kind for kind, *_ in spans)
        assert all(row[f"n_{kind}"] == counts[kind] for kind in kinds)
        total_counts += counts
    assert all(total_counts[kind] > 10 for kind in kinds)
    corpus.assert_native_plan(result)
    assert "Exchange" not in corpus.get_physical_plan(result)


def test_pii_matches_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "my SSN is 078-05-1120": [("ssn", "078-05-1120")],
        "part 078-05-1120": [],
        "my SSN is 000-05-1120": [],
        "call (212) 555-0142": [("local_phone", "(212) 555-0142")],
        "call about order 212 555 0142": [],
        "call +1 (212) 555-0142": [("phone", "+1 (212) 555-0142")],
        "test order 4242-4242-4242-4242": [("card", "4242-4242-4242-4242")],
        "card 4242-4242-4242-4243": [],
        "a@b.c_d@e.f": [("email", "a@b.c"), ("email", "_d@e.f")],
    }
    assert collect_matches(spark, find_personal_data, list(cases)) == list(
        cases.values()
    )


def test_detects_iban_and_card_numbers_with_trailing_text(spark):
    cases = {
        "AT61 1904 3002 3457 3201 BIC ABCDATWW": [("iban", "AT61 1904 3002 3457 3201")],
        "BE68539007547034 2501 EUR": [("iban", "BE68539007547034")],
        "BE69539007547034 2500 EUR": [],
        "card 4242 4242 4242 4242 12/29": [("leading_card", "4242 4242 4242 4242")],
        "card 4242 4242 4242 4243 12/29": [],
        "rows 4242 4242 4242 4242 12": [],
    }
    assert collect_matches(spark, find_personal_data, list(cases)) == list(
        cases.values()
    )


def test_handles_long_character_runs_and_many_matches(spark):
    runs = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + " " * 300_000,
        "1." * 50_000,
    ]
    texts = [*runs, "a@" + "b." * 150_000 + "c", "é 10.0.0.1; " * 30_000]
    pii_matches = collect_matches(spark, find_personal_data, texts)
    assert list(map(len, pii_matches)) == [0] * 4 + [12_500, 1, 30_000]
    assert list(map(len, collect_matches(spark, find_secrets, texts))) == [
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_masking_replaces_only_detected_spans(spark):
    texts = [
        "😀 a@b.example é 10.0.0.1",
        "+1 212 555 0142@10.0.0.1 token=a1b2c3d4e5f6a7b8 é",
    ]
    docs = corpus.make_documents(spark, [*texts, *corpus.EDGE_CASE_TEXTS])
    rows = corpus.collect_sorted(mask_secrets(mask_personal_data(docs)))
    masked = ["😀 [PII] é [PII]", "[PII] [SECRET] é"]
    assert [row.text for row in rows] == [*masked, *corpus.EDGE_CASE_TEXTS]
    assert mask_secrets(find_personal_data(docs.limit(0))).collect() == []


def test_sliding_window_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    rng = random.Random(1)
    alphabet = string.ascii_letters
    tokens = [
        "".join(rng.choices(alphabet[:n], k=rng.randint(20, 90))) for n in range(1, 53)
    ]
    max_entropy_df = corpus.make_documents(spark, tokens).select(
        "doc_id", max_window_entropy(col("text"), alphabet)
    )
    expected = [max(entropy(x[i : i + 20]) for i in range(len(x) - 19)) for x in tokens]
    assert [row[1] for row in corpus.collect_sorted(max_entropy_df)] == pytest.approx(
        expected, abs=1e-9
    )


def test_detects_high_entropy_tokens_and_ignores_benign_tokens(spark):
    rng = random.Random(2)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.printable[:62],
    ]
    keys = ["".join(rng.choices(alphabet, k=40)) for alphabet in alphabets * 50]
    keys.append("z" * 500 + keys[2] + "z" * 500)
    benign_tokens = [
        "123e4567-e89b-42d3-a456-426614174000",
        "AbstractQuickJumpingFoxWidgetFactory2",
        "src/main/java/org/widgets/v2/QuickBrownFox",
        "MAX_BUFFERED_JOBS_PER_WORKING_QUEUE",
        "Xy7Qm2Lp9Rt4Vb8Nc3KdEXAMPLEKEY",
        "A1A1A1A1A1A1A1A1A1A1A1A1",
    ]
    matches = collect_matches(
        spark, find_secrets, [f"see {token} here" for token in keys + benign_tokens]
    )
    assert sum(
        ("entropy", key) in spans for key, spans in zip(keys, matches)
    ) >= 0.95 * len(keys)
    assert matches[len(keys) - 1] and not any(matches[len(keys) :])
    matches_with_allowlist = collect_matches(
        spark, lambda docs: find_secrets(docs, [keys[2][:9]]), keys[2:3] + benign_tokens
    )
    assert not matches_with_allowlist[0] and matches_with_allowlist[-2]


def test_prefix_sums_across_block_boundaries(spark):
    arrays = [list(range(n)) for n in (0, 1, 127, 128, 129, 1000)]
    df = corpus.table(spark, "doc_id long, values array<int>", list(enumerate(arrays)))
    sums = corpus.collect_sorted(df.select("doc_id", prefix_sums(col("values"))))
    assert [row[1] for row in sums] == [list(accumulate(values)) for values in arrays]
