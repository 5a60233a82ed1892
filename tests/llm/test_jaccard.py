import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from repotide.llm import queries
from repotide.llm.arrays import lengths_to_bounds
from repotide.llm.jaccard import JaccardJoin, TaskSizes, drop_near_duplicates
from repotide.llm.signature_tree import LEAF_SIZE, Signatures
from tests.llm import corpus
from tests.support import count_shuffled_and_written_rows

TINY_TASKS = TaskSizes(block_bytes=20_000, tile_nodes=8)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(hash(tuple(words[i : i + width])) for i in starts)


def links(sets: list, threshold: Fraction) -> dict[tuple[int, int], float]:
    similarities = {}
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and min(len(a), len(b)) * 2 >= max(len(a), len(b))
            and (overlap := len(a & b))
        ):
            if Fraction(overlap, len(a) + len(b) - overlap) >= threshold:
                similarities[i, j] = overlap / (len(a) + len(b) - overlap)
    return similarities


def components(sets: list, threshold: Fraction) -> list[tuple[int, int, int]]:
    labels = list(range(len(sets)))
    for pair in links(sets, threshold):
        low, high = sorted(labels[i] for i in pair)
        labels = [low if label == high else label for label in labels]
    return [(i, len(sets[i]), label) for i, label in enumerate(labels)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    base = corpus.random_prose(rng, 120)
    footer = corpus.random_prose(rng, 60)
    long_text = corpus.random_prose(rng, 30_000)
    numbered_words = [f"w{i}" for i in range(400)]
    return [
        *corpus.EDGE_CASE_TEXTS * 2,
        *[
            "Two Words",
            "two\nwords",
            "two words too",
            "É",
            "é",
            "a a a a a a",
            "a a a a",
            "a a a",
        ],
        *[" ".join(numbered_words[:n]) for n in (19, 20, 23, 28)],
        *[" ".join(numbered_words[start : start + 100]) for start in range(50, 300, 6)],
        *[base] * 20,
        *[
            corpus.apply_random_edits(rng, base, rng.choice([1, 1, 2, 3, 6]))
            for _ in range(150)
        ],
        *[
            f"{corpus.random_prose(rng, rng.randrange(2, 30))} {footer}"
            for _ in range(80)
        ],
        *[
            long_text,
            corpus.apply_random_edits(rng, long_text, 100),
            long_text[: len(long_text) // 2] + corpus.random_prose(rng, 9000),
        ],
    ]


@pytest.fixture(scope="module")
def join(spark, texts):
    return JaccardJoin(corpus.make_documents(spark, texts), 4, 0.85, TINY_TASKS)


def test_components_match_brute_force(join, texts):
    sets = [shingles(text, 4) for text in texts]
    assert corpus.collect_sorted(join.components()) == components(
        sets, Fraction(85, 100)
    )


def test_pairs_and_classes_match_brute_force(join, texts):
    sets = [shingles(text, 4) for text in texts]
    class_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    assert [row.class_id for row in corpus.collect_sorted(join.classes())] == class_ids
    expected = {
        (*sorted([class_ids[i], class_ids[j]]), similarity)
        for (i, j), similarity in links(sets, Fraction(85, 100)).items()
        if similarity < 1
    }
    assert sorted(join.pairs().collect()) == sorted(expected)
    assert any(similarity == 0.85 for *_, similarity in expected)


def test_link_counts_include_exact_duplicates(join, texts):
    degrees = Counter(
        sum(links([shingles(text, 4) for text in texts], Fraction(85, 100)), ())
    )
    assert [row.n_links for row in corpus.collect_sorted(join.link_counts())] == [
        degrees[i] for i in range(len(texts))
    ]


def test_tree_traversal_finds_all_pairs_and_prunes_most_leaves():
    rng = random.Random(1)
    base_sets = [rng.sample(range(10**6), rng.randrange(20, 200)) for _ in range(40)]
    sets = [
        {x for x in rng.choice(base_sets) if rng.random() < 0.93} for _ in range(640)
    ]
    sizes = np.array(list(map(len, sets)))
    tokens = np.array([token for token_set in sets for token in token_set], np.uint64)
    signatures = Signatures(tokens, lengths_to_bounds(sizes), sizes)
    tree = signatures.tree(np.arange(len(sets)))
    batches = list(signatures.links(tree, tree, Fraction(4, 5)))
    actual = [
        tuple(sorted(pair))
        for a, b, _ in batches
        for pair in zip(a.tolist(), b.tolist())
    ]
    assert sorted(actual) == sorted(links(sets, Fraction(4, 5)))
    assert len(batches) < (len(sets) / LEAF_SIZE) ** 2 / 4


def make_templated_page(page_id: int, n_unique_words: int) -> str:
    unique_words = [f"page{page_id}word{i}" for i in range(n_unique_words)]
    return " ".join(unique_words + [f"template{i}" for i in range(84)])


def test_shuffle_scales_linearly_for_dissimilar_templated_pages(spark):
    def count_shuffled_rows(n_pages: int) -> int:
        pages = [make_templated_page(page_id, 15) for page_id in range(n_pages)]
        docs = corpus.make_documents(spark, [*pages, pages[0]])
        rows = []
        join = JaccardJoin(docs, sizes=TaskSizes(tile_nodes=8))
        n_shuffled, _ = count_shuffled_and_written_rows(
            spark, lambda: rows.extend(corpus.collect_sorted(join.components()))
        )
        assert [row.component_id for row in rows] == [*range(n_pages), 0]
        return n_shuffled

    assert count_shuffled_rows(800) <= 5 * count_shuffled_rows(200)


def test_templated_pages_are_paired_at_or_above_threshold(spark):
    pages = [make_templated_page(page_id, page_id) for page_id in range(3, 23)]
    expected = links([shingles(page, 5) for page in pages], Fraction(4, 5))
    actual = (
        JaccardJoin(corpus.make_documents(spark, pages), sizes=TINY_TASKS)
        .pairs()
        .collect()
    )
    assert {(a, b): similarity for a, b, similarity in actual} == expected
    assert expected[0, 14] == 0.8


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    rng = random.Random(2)
    base = corpus.random_prose(rng, 200)
    other = corpus.random_prose(rng, 200)
    rows = [
        (5, base),
        (3, corpus.apply_random_edits(rng, base, 1)),
        (None, base),
        (8, other),
        (8, other),
    ]
    rows += [(10, None), (11, None), (12, "")]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, "doc_id long, text string", rows)
    )
    result = drop_near_duplicates(docs)
    deduplicated_rows = corpus.collect_sorted(result)
    assert result.columns == docs.columns
    assert [row.doc_id for row in deduplicated_rows] == [3, 8, 10, 11, 12]
    corpus.assert_preserves_conflicting_columns(deduplicated_rows)


def test_distinct_texts_with_null_or_duplicate_ids_are_preserved(spark):
    rng = random.Random(3)
    texts = [corpus.random_prose(rng, 100) for _ in range(5)]
    unique_rows = [
        (doc_id, text, "a") for doc_id, text in zip([1, 1, None, None, 2], texts)
    ]
    duplicate_rows = [
        (2, texts[0], "a"),
        (None, texts[4], "a"),
        (1, texts[1], "b"),
        (None, texts[2], "b"),
    ]
    docs = corpus.table(
        spark, "doc_id long, text string, source string", duplicate_rows + unique_rows
    )
    result = drop_near_duplicates(docs)
    assert (
        corpus.get_physical_plan(result).count("Exchange hashpartitioning") == 2
    ), "rows and ids, once each"
    assert Counter(map(tuple, result.collect())) == Counter(unique_rows)


def test_empty_input(spark):
    assert JaccardJoin(corpus.make_documents(spark, [])).components().count() == 0


def test_sample_data_matches_brute_force(spark, sample_dir):
    docs = sorted(
        corpus.read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    reference = components(
        [shingles(doc["text"], 4) for doc in docs], Fraction(85, 100)
    )
    expected = [
        (docs[i]["doc_id"], n, docs[label]["doc_id"]) for i, n, label in reference
    ]
    assert (
        corpus.collect_sorted(queries.near_duplicate_groups(spark, sample_dir))
        == expected
    )
