import math
import random
from collections import Counter

import pytest

from repotide.llm import queries
from repotide.llm.mixing import assign_cyclic_weights, plan_mix, apply_mix
from repotide.runtime import session_settings
from tests.llm import corpus

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(source_sizes: dict, weight_cycle=(5, 2, 1)) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source in uncapped_weights
            if shares[source] > 3 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | shares
        for source in over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(rows: list) -> None:
    source_sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += bool(row.size and row.taken % row.size)
    expected = compute_expected_targets(source_sizes)
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
    assert all(
        abs(sampled_words[source] - expected[source]) <= 0.5 for source in source_sizes
    )
    assert max(truncated_docs.values()) <= 1


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 200 + ["B"] * 30 + ["a"] * 9 + [None] * 20 + ["", "\uffff", "😀"] * 12
    )
    rows = [
        (i, corpus.random_prose(rng, rng.randrange(60)), source)
        for i, source in enumerate(sources)
    ]
    rows += [(None, text, "odd") for text in corpus.EDGE_CASE_TEXTS] + [
        (7, "a b c", "a")
    ] * 3
    rows += [(900, None, "blank"), (901, corpus.random_prose(rng, 5000), "hot")]
    return corpus.with_conflicting_columns(corpus.table(spark, DOCS_SCHEMA, rows))


def test_plan_mix_meets_source_targets_deterministically(spark, docs):
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    mix_plan = plan_mix(docs.withColumn("size", docs.row), weights)
    rows = mix_plan.collect()
    assert [row.size for row in rows] == [
        len(corpus.split_words(row.text)) for row in rows
    ]
    assert len(rows) == docs.count()
    assert_meets_targets(rows)
    corpus.assert_preserves_conflicting_columns(rows)
    corpus.assert_native_plan(mix_plan)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert Counter(plan_mix(docs.repartition(5), weights).collect()) == Counter(
            rows
        )
    assert Counter(plan_mix(docs, weights, seed=1).collect()) != Counter(rows)


def test_apply_mix_repeats_and_truncates_documents_as_planned(docs):
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    expected = Counter()
    for row in mix_plan.collect():
        for remaining in range(row.taken, 0, -max(row.size, 1)):
            expected[row.doc_id, tuple(corpus.split_words(row.text)[:remaining])] += 1
    mixed_df = apply_mix(mix_plan)
    assert mixed_df.columns == docs.columns
    assert (
        Counter(
            (r.doc_id, tuple(corpus.split_words(r.text))) for r in mixed_df.collect()
        )
        == expected
    )


def test_unweighted_sources_are_skipped_and_oversized_budget_is_capped(spark):
    docs = corpus.table(
        spark, DOCS_SCHEMA, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z")]
    )
    weights = corpus.table(
        spark, WEIGHTS_SCHEMA, [("x", 1.0), ("x", 1.0), ("y", None), ("gone", 9.0)]
    )
    assert [
        row.taken for row in corpus.collect_sorted(plan_mix(docs, weights, share=10))
    ] == [6, 0, 0]


def test_empty_input(spark):
    docs = corpus.table(spark, DOCS_SCHEMA, [])
    assert apply_mix(plan_mix(docs, assign_cyclic_weights(docs, (1,)))).count() == 0


def test_sample_data_meets_source_targets(spark, sample_dir):
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect())
