import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from repotide.llm import queries
from repotide.llm.repeats import remove_repeated_substrings
from repotide.llm.scratch import ScratchDir
from repotide.llm.suffix_sort import String, SuffixSort, read_strings
from repotide.runtime import session_settings
from tests.llm import corpus


def brute_force_remove_repeats(texts: list, width: int) -> list[tuple[list, bytes]]:
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(x[i : i + width]) for x in encoded for i in range(len(x) - width + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if counts[hash(data[i : i + width])] > 1:
                removal_mask[i : i + width] = b"\x01" * width
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def test_suffixes_are_ordered_across_strings_and_ranges(spark):
    rng = random.Random(0)
    texts = [
        bytes(rng.choices(b"\x00ab\xff", [1, 20, 5, 1], k=n))
        for n in (0, 1, 2, 3, 700, 800)
    ]
    texts += [b"a" * 900, b"abc" * 200, texts[-1][100:]]
    suffix_masks = [
        np.array([rng.random() < 0.7 for _ in text], bool) for text in texts
    ]
    rows = [
        String.of_bytes(np.frombuffer(text, np.uint8), mask).to_row(string_id)
        for string_id, (text, mask) in enumerate(zip(texts, suffix_masks))
    ]
    strings = spark.createDataFrame(pa.concat_tables(rows))
    ranked = SuffixSort(strings, 27, ScratchDir(spark, "test"), range_size=100).ranks()
    ranked_prefixes = sorted(
        (int(string.ranks[i]), texts[string_id][i : i + 27])
        for string_id, string in read_strings(ranked.toArrow())
        for i in np.flatnonzero(string.wanted)
    )
    ranks, prefixes = zip(*ranked_prefixes)
    assert len(set(ranks)) == sum(map(sum, suffix_masks))
    assert list(prefixes) == sorted(prefixes)


def test_short_repeats_over_binary_alphabet_match_brute_force(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(120)]
    docs = corpus.make_documents(spark, texts)
    # Without whole-stage codegen, Spark may evaluate an expression before the filter that guards it.
    with session_settings(spark, {"spark.sql.codegen.wholeStage": "false"}):
        rows = corpus.collect_sorted(
            remove_repeated_substrings(docs, 18, block_bytes=2000, range_size=150)
        )
    assert [
        (list(map(tuple, row.removed)), row.kept) for row in rows
    ] == brute_force_remove_repeats(texts, 18)
    assert sum(len(row.removed) for row in rows) > 50
    corpus.assert_preserves_conflicting_columns(rows)


def test_edge_case_and_long_documents_match_brute_force(spark):
    rng = random.Random(2)
    passage = corpus.random_prose(rng, 40)
    base = corpus.random_prose(rng, 200)
    long_text = corpus.random_prose(rng, 30_000)
    exact_width, too_short, split_text = (
        "".join(rng.choices("klmnop", k=n)) for n in (50, 49, 60)
    )
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        exact_width,
        f"<{exact_width}>",
        too_short,
        too_short,
        "z" * 50,
        "y" * 51,
    ]
    texts += [
        split_text,
        split_text[:30],
        split_text[30:],
        f"é{exact_width}é",
        f"©{exact_width}è",
        "ab" * 70_000,
    ]
    texts += [
        long_text,
        long_text.encode()[65_500:65_600].decode(errors="ignore"),
        *[base] * 30,
    ]
    texts += [corpus.apply_random_edits(rng, base, 4) for _ in range(30)]
    texts += [
        f"{corpus.random_prose(rng, 9)} {passage} {corpus.random_prose(rng, 9)}"
        for _ in range(60)
    ]
    rows = [(i, i, text) for i, text in enumerate(texts)]
    duplicate_text = corpus.random_prose(rng, 30)
    unique_text = corpus.random_prose(rng, 30)
    for doc_id, text in [
        (7, duplicate_text),
        (7, duplicate_text),
        (7, unique_text),
        (None, passage),
    ]:
        rows.append((len(rows), doc_id, text))
    docs = corpus.table(spark, "place long, doc_id long, text string", rows)
    result = remove_repeated_substrings(docs, 50, block_bytes=50_000, range_size=2000)
    actual = [
        (list(map(tuple, row.removed)), row.kept)
        for row in corpus.collect_sorted(result, "place")
    ]
    assert actual == brute_force_remove_repeats([text for *_, text in rows], 50)


def test_accepts_empty_input_and_rejects_too_small_width(spark):
    empty_df = corpus.make_documents(spark, [])
    assert remove_repeated_substrings(empty_df, 12).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_substrings(empty_df, 4)


def test_sample_data_matches_brute_force(spark, sample_dir):
    docs = sorted(
        corpus.read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = []
    for doc, (spans, remaining_bytes) in zip(
        docs, brute_force_remove_repeats([doc["text"] for doc in docs], 200)
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(remaining_bytes) + n_removed,
                n_removed,
                len(spans),
                digest,
            )
        )
    assert (
        corpus.collect_sorted(queries.repeated_passages(spark, sample_dir)) == expected
    )
