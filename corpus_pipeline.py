"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the document schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from repotide.llm import jaccard, mixing, packing, pii, tokens, toxicity
from repotide.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read,
)
from repotide.llm.scratch import ScratchDir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null text is kept."""
    model = toxicity.train_from_labels(docs, read(spark, sf_dir, "labels"))
    scored = model.score(docs.select("text", _pack_row().alias("row")))
    return scored.filter(col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Documents without words are not clustered."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder. No rows are dropped, and null text stays null."""
    return _with_char_count(pii.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample to match the source weights. Documents without words are dropped."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    packed_docs = docs.select(
        "doc_id", "source", "text", _pack_row().withField("text", lit("")).alias("row")
    )
    resampled = mixing.apply_mix(mixing.plan_mix(packed_docs, weights))
    restored = resampled.select(col("row").withField("text", col("text")).alias("row"))
    return _with_char_count(restored.select("row.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token IDs and its position in a training sequence."""
    chunks = tokens.tokenize_into_pieces(docs, SEQUENCE_TOKENS)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to the shared scratch directory."""
    scratch = ScratchDir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = scratch.write(stage(spark, docs, sf_dir))
        if stage_index:
            scratch.release(previous_docs)
    return docs


def _pack_row() -> Column:
    """Pack all columns into a struct so that columns added by an operator cannot overwrite them."""
    return struct("*")


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
