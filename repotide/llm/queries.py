"""Predefined queries, each applying one operator to a full table in a dataset folder.

Results contain the operator's output, with hashes in place of texts and token ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from repotide.llm import mixing, quality
from repotide.llm.expressions import let, text_or_empty
from repotide.llm.jaccard import JaccardJoin
from repotide.llm.neighbours import nearest_neighbours
from repotide.llm.packing import pack_pieces
from repotide.llm.pii import find_personal_data
from repotide.llm.repeats import remove_repeated_substrings
from repotide.llm.secrets import find_secrets
from repotide.llm.tokens import tokenize_into_pieces
from repotide.llm.toxicity import train_from_labels
from repotide.llm.urls import UrlRule, filter_urls
from repotide.runtime import materialize

SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.5
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_into_pieces(read(spark, folder, "documents"), SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours of every vector whose id is divisible by 20."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_substrings(
        read(spark, folder, "documents").select("doc_id", "text"), 200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by at least 85% Jaccard similarity of four-word shingles."""
    return JaccardJoin(
        read(spark, folder, "documents"), width=4, threshold=0.85
    ).components()


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, ``kept`` flag and the learned rule rejecting it, if any."""
    counts_df = quality.add_text_counts(read(spark, folder, "documents")).select(
        "doc_id", "counts"
    )
    materialized_df = materialize(counts_df, "quality")
    rules = quality.learn_quality_rules(materialized_df, read(spark, folder, "labels"))
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.apply_quality_rules(materialized_df, rules).select(
        "doc_id",
        *[f"counts.{name}" for name in count_fields],
        "base_failed",
        "kept",
        "rule",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words taken from each document for a weighted mix of sources."""
    docs = read(spark, folder, "documents")
    mix_plan_df = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return mix_plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on the rules."""
    classified_df = filter_urls(
        read(spark, folder, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the PII spans detected in each document."""
    spans_df = find_personal_data(read(spark, folder, "documents"))
    return _summarize_spans(spans_df, "personal_data", ["email", "ip", "card", "phone"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents from all training."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_from_labels(docs.filter(~is_held_out), labels.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the credential spans detected in each document."""
    spans_df = find_secrets(read(spark, folder, "documents"))
    return _summarize_spans(spans_df, "secrets", ["assign", "access", "hex"])


def _summarize_spans(
    spans_df: DataFrame, column: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Return a count per base kind, a hash of those spans, and all spans as ``kind:start:end``."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(entries, ",")

    def filter_by_kind(spans: Column, *kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def build_summary(spans: Column) -> Column:
        return struct(
            *[
                size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
                for kind in base_kinds
            ],
            sha2(serialize_spans(filter_by_kind(spans, *base_kinds)), 256).alias(
                "base_sha256"
            ),
            serialize_spans(spans).alias("spans"),
        )

    return spans_df.select("doc_id", inline(array(let(col(column), build_summary))))
