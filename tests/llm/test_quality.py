import random
from collections import Counter

from pyspark.sql.functions import col

from repotide.llm import quality, queries
from repotide.llm.decision_list import first_matching_rule, learn_rules
from tests.llm import corpus

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(text: str | None) -> list[int]:
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    ]


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "\n", "\r\n", "#|", "😀", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        corpus.random_prose(rng, 100_000),
        "again " * 100_000,
    ]
    counts_df = quality.add_text_counts(corpus.make_documents(spark, texts))
    rows = corpus.collect_sorted(counts_df)
    assert [[row.counts[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(brute_force, texts)
    )
    corpus.assert_preserves_conflicting_columns(rows)
    corpus.assert_native_plan(counts_df)


def test_learns_conjunction_and_threshold_from_noisy_labels(spark):
    rng = random.Random(1)
    points = [
        (rng.random(), rng.random(), rng.random(), rng.random()) for _ in range(6000)
    ]
    true_labels = [(a > 0.5 and b <= 0.3) or c > 0.9 for a, b, c, _ in points]
    rows = [
        (point, is_bad != (rng.random() < 0.03), is_bad)
        for point, is_bad in zip(points, true_labels)
    ]
    schema = "statistics struct<a:double,b:double,c:double,d:double>, is_bad boolean, truth boolean"
    rules = learn_rules(corpus.table(spark, schema, rows[:4000]))
    held_out = corpus.table(spark, schema, rows[4000:])
    prediction = first_matching_rule(rules, col("statistics")).isNotNull()
    assert held_out.filter(prediction == col("truth")).count() > 0.97 * 2000
    assert len(rules) <= 4
    sql_predicate = " OR ".join(f"({rule})" for rule in rules)
    assert (
        held_out.select("statistics.*").filter(sql_predicate).count()
        == held_out.filter(prediction).count()
    )


def test_only_base_checks_apply_without_both_label_classes(spark):
    texts = [None, "too short", "same " * 50, " ".join(map(str, range(10)))]
    counts_df = quality.add_text_counts(corpus.make_documents(spark, texts))
    for labels in ([], [(3, 1), (3, 1), (None, 0), (2, None)], [(3, 0)] * 9):
        assert (
            quality.learn_quality_rules(
                counts_df, corpus.table(spark, LABELS_SCHEMA, labels)
            )
            == []
        )
    rows = corpus.collect_sorted(
        quality.apply_quality_rules(counts_df.union(counts_df), [])
    )
    assert [row.base_failed for row in rows] == [True] * 6 + [False] * 2
    assert all(row.kept != row.base_failed for row in rows)
    assert quality.apply_quality_rules(counts_df.limit(0), []).count() == 0


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = queries.read(spark, sample_dir, "labels")
    counts_df = quality.add_text_counts(queries.read(spark, sample_dir, "documents"))
    rules = quality.learn_quality_rules(counts_df, labels.filter("doc_id % 3 > 0"))
    predictions_df = quality.apply_quality_rules(counts_df, rules).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    rows = [row for row in predictions_df.collect() if not row.base_failed]
    assert any(row.quality == 0 for row in rows)
    assert sum(row.kept == (row.quality == 1) for row in rows) >= 0.97 * len(rows)


def test_query_reports_counts_and_verdicts(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in corpus.read_sample_rows(sample_dir, "documents")
    }
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [row[name] for name in COUNT_COLUMNS] == brute_force(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.rule is None)
