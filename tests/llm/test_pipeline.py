from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from repotide.llm import queries
from tests.llm import corpus
from tests.llm.test_packing import count_sequences, encode_text, load
from tests.llm.test_spans import PII_RULES, find_reference_spans

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tmp_path):
    docs = queries.read(spark, sample_dir, "documents")
    input_dtypes = docs.dtypes
    results = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, sample_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.collect())
    raw, non_toxic, deduplicated, masked, mixed, packed = results

    non_toxic_ids = {row.doc_id for row in non_toxic}
    labels = corpus.read_sample_rows(sample_dir, "labels")
    outcomes = Counter(
        (label["toxic"], label["doc_id"] in non_toxic_ids) for label in labels
    )
    assert (
        outcomes[1, False] > outcomes[1, True]
        and outcomes[0, False] < outcomes[0, True] / 50
    )
    assert set(raw) > set(non_toxic) > set(deduplicated)
    assert (
        0.8 * len(non_toxic)
        < len(deduplicated)
        == len({row.text for row in deduplicated})
    )

    assert not any(find_reference_spans(row.text, PII_RULES) for row in masked)
    assert len(masked) == len(deduplicated)
    assert set(deduplicated) - set(masked) == {
        r for r in deduplicated if find_reference_spans(r.text, PII_RULES)
    }
    assert all(row.n_chars == len(row.text) for row in masked + mixed)

    n_words_before, n_words_after = (
        sum(len(corpus.split_words(row.text)) for row in rows)
        for rows in (masked, mixed)
    )
    assert n_words_after == pytest.approx(n_words_before, abs=20)
    assert 1 < max(Counter(row.doc_id for row in mixed).values()) <= 3

    tokenizer = load()
    n_tokens = sum(len(encode_text(tokenizer, row.text)) + 1 for row in mixed)
    assert sum(len(row.ids) for row in packed) == 4 * n_tokens
    assert count_sequences(packed, 2048) <= n_tokens / 2048 + 2


def test_stages_handle_conflicting_columns_and_invalid_utf8(
    spark, sample_dir, tmp_path
):
    # The text is synthetic and intentionally invalid UTF-8.
    overrides = {"text": lit(b"\xff\xc3 to a@b.example \xe2\x82").cast("string")}
    overrides |= dict.fromkeys(
        ["toxicity", "size", "taken", "component_id"], lit("mine")
    )
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, DOCS_SCHEMA, [(1,)])
    ).withColumns(overrides)
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sample_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_dtypes
    assert docs.first().text == "\ufffd\ufffd to [PII] \ufffd"


@pytest.mark.parametrize(
    "texts", [[], [*corpus.EDGE_CASE_TEXTS * 2, "long " * 50_000]], ids=len
)
def test_pipeline_handles_empty_input_and_edge_case_documents(spark, tmp_path, texts):
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)]
    docs = corpus.with_conflicting_columns(corpus.table(spark, DOCS_SCHEMA, rows * 2))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    corpus.table(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    first_occurrence_ids = {
        texts.index(text) for text in texts if corpus.split_words(text)
    }
    assert [row.doc_id for row in corpus.collect_sorted(packed)] == sorted(
        first_occurrence_ids
    )
