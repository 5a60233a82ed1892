import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repotide.llm import queries
from repotide.llm.packing import assemble_sequences, pack_pieces, plan_bins
from repotide.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder, tokenize_into_pieces
from tests.llm import corpus

FRAGMENTS = [
    *" \n\t\r'.,<1aé漢\u00a0\u2003\u0085\x1c",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
    "😀",
]


def load(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def count_sequences(rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    rng, tokenizer = random.Random(0), load(name)
    encoder = CachingEncoder(tokenizer.to_str())
    for _ in range(3):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)
        ]
        ids, bounds = encoder.encode(pa.array(texts + corpus.EDGE_CASE_TEXTS))
        for i, text in enumerate(texts + corpus.EDGE_CASE_TEXTS):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == encode_text(
                tokenizer, text
            ), repr(text)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=10))
def test_each_bin_is_optimally_filled_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for pattern, n_bins in plan_bins(Counter(lengths), 30):
        for _ in range(n_bins):
            *others, longest = sorted(remaining.elements())
            subsets = [
                c for n in range(len(others) + 1) for c in combinations(others, n)
            ]
            sums = {longest + sum(subset) for subset in subsets}
            assert sum(pattern.elements()) == max(s for s in sums if s <= 30)
            assert pattern <= remaining
            remaining -= pattern
    assert not remaining


def test_bin_plan_beats_first_fit_and_stays_compact_at_scale():
    assert sum(n for _, n in plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == 2
    rng = random.Random(1)
    counts = {
        length: rng.randrange(10**11) // (length + 50) for length in range(1, 2049)
    }
    plan = list(plan_bins(counts, 2048))
    n_tokens = sum(length * count for length, count in counts.items())
    assert len(plan) < 3 * 2048
    assert sum(n for _, n in plan) < 1.001 * n_tokens / 2048


def test_documents_round_trip_through_packed_sequences(spark):
    rng, tokenizer = random.Random(2), load()
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a" + " a" * 30,
        "a" + " a" * 31,
        corpus.random_prose(rng, 20_000),
    ]
    texts += [corpus.random_prose(rng, rng.randrange(40)) for _ in range(100)]
    packed = pack_pieces(
        tokenize_into_pieces(corpus.make_documents(spark, texts), 32), 32
    )
    rows = packed.collect()
    count_sequences(rows, 32)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        assert row.start == len(tokens_by_doc[row.doc_id])
        assert row.length == 32 or row.piece == 0
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        tokens_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert tokens_by_doc == {
        i: [*encode_text(tokenizer, text), 0] for i, text in enumerate(texts)
    }


def test_duplicate_rows_get_distinct_positions_regardless_of_partitioning(spark):
    rows = [(None, 3)] * 50 + [(i, i % 10 + 1) for i in range(100)]
    pieces = corpus.with_conflicting_columns(
        corpus.table(spark, "doc_id long, length int", rows)
    )
    packed = pack_pieces(pieces.withColumn("offset", pieces.row), 10).collect()
    corpus.assert_preserves_conflicting_columns(packed)
    assert len(packed) == 150
    assert count_sequences(packed, 10) <= 72
    repacked = pack_pieces(
        pieces.withColumn("offset", pieces.row).repartition(7), 10
    ).collect()
    assert Counter(repacked) == Counter(packed)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(tokenize_into_pieces(corpus.make_documents(spark, []))).count() == 0
    )
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="length"):
            pack_pieces(corpus.table(spark, "length int", [(length,), (5,)]), 10)


def test_sample_data_packs_into_near_minimal_sequence_count(spark, sample_dir):
    tokenizer = load()
    docs = corpus.read_sample_rows(sample_dir, "documents")
    ids = {
        doc["doc_id"]: np.array([*encode_text(tokenizer, doc["text"]), 0], "<u4")
        for doc in docs
    }
    rows = queries.pack_documents(spark, sample_dir).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    n_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in rows) == n_tokens
    assert count_sequences(rows, 2048) <= n_tokens / 2048 + 2
