import os
import random
import zlib

import pytest
from pyspark.sql.functions import col, crc32, when

from repotide.llm import queries
from repotide.llm.toxicity import (
    TrainingConfig,
    train_from_labels,
    train_toxicity_model,
)
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, toxic int"


def inject_insults(rng: random.Random, text: str) -> str:
    """Append three synthetic insults, each built from a shared stem and a random suffix."""
    insults = [
        rng.choice(["Grumbl", "zzark"]) + corpus.random_prose(rng, 1) for _ in range(3)
    ]
    return " ".join([text, *insults])


def test_positive_unlabelled_training_detects_unseen_toxic_documents(spark):
    rng = random.Random(0)
    texts = [corpus.random_prose(rng, rng.randrange(5, 600)) for _ in range(1300)]
    texts[::4] = [inject_insults(rng, text) for text in texts[::4]]
    positive_ids = corpus.table(
        spark, "doc_id long", [(i,) for i in [*range(0, 400, 4), 0, None, -1]]
    )
    config = TrainingConfig(max_confirmed=90, max_unlabelled=900)
    model = train_toxicity_model(
        corpus.make_documents(spark, texts[:1000]), positive_ids, 0.25, config
    )

    long_text = corpus.random_prose(rng, 50_000)
    held_out_texts = [
        *texts[1000:],
        *corpus.EDGE_CASE_TEXTS,
        long_text,
        long_text + inject_insults(rng, "") * 30,
    ]
    rows = corpus.collect_sorted(
        model.score(corpus.make_documents(spark, held_out_texts))
    )
    predictions = [row.toxicity >= 0.5 for row in rows]
    assert (
        sum(
            prediction == (i % 4 == 0) for i, prediction in enumerate(predictions[:300])
        )
        >= 297
    )
    assert predictions[300:] == [False] * (len(corpus.EDGE_CASE_TEXTS) + 1) + [True]
    assert all(0 <= row.toxicity <= 1 for row in rows)
    corpus.assert_preserves_conflicting_columns(rows)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None)], [(0, 1), (0, 1), (1, 0)]])
def test_predicts_non_toxic_without_usable_training_data(spark, labels):
    docs = corpus.make_documents(spark, corpus.EDGE_CASE_TEXTS if labels else [])
    model = train_from_labels(docs, corpus.table(spark, LABELS_SCHEMA, labels))
    assert [row.toxicity < 0.5 for row in model.score(docs).collect()] == [
        True
    ] * docs.count()


def test_held_out_f1_on_larger_sample(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in corpus.read_sample_rows(data_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels = queries.read(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        queries.read(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        queries.toxicity_scores(spark, str(path)) for path in (sample_dir, tmp_path)
    )
    assert corpus.collect_sorted(before) == corpus.collect_sorted(after)
