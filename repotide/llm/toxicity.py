"""Score toxicity with a positive-unlabelled (PU) classifier, which needs no negative examples.

The model is trained on confirmed toxic documents and on unlabelled ones, some of which are also
toxic, using the non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017). Its
features are words and their stems, so it handles inflections and any language with word
separators.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    sqrt,
    xxhash64,
)

from repotide.llm import arrays
from repotide.llm.scratch import ScratchDir

# A stem is a prefix of the word plus a trailing space, so the longest is usually the whole word.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 32)
_WORD_BYTES = arrays.make_byte_mask(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
)
# Non-ASCII punctuation and whitespace, also treated as word separators.
_UNICODE_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_WEIGHT_DECAY = 1e-4
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the hash-sampled training set, the vocabulary size and the optimiser steps."""

    max_confirmed: int = 5_000
    max_unlabelled: int = 20_000
    max_stems: int = 1_024
    n_steps: int = 300


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in COO format. The last column is the text length feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with one weight per stem and a final weight for text length."""

    stems: list[str]
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` score in [0, 1] using only the full ``text``. Null scores as empty."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = [
                _extract_features(rows["text"], self.stems).times(self.weights)
                + self.bias
                for rows in arrays.slice_by_bytes(
                    pa.record_batch({"text": texts}), "text"
                )
            ]
            return pa.array(_sigmoid(np.concatenate([[], *logits])))

        return docs.withColumn("toxicity", toxicity(make_valid_utf8("text")))


def train_toxicity_model(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the confirmed toxic ``doc_id`` values in ``positives``, with ``docs`` as unlabelled.

    ``prior`` is the fraction of all documents that are toxic. Ids are deduplicated, and null or
    unknown ids are ignored. If no predictive stems are found, the model scores every text near 0.
    """
    scratch = ScratchDir(docs.sparkSession, "toxicity")
    sampled_ids = _sample_rows(positives, config.max_confirmed, True).union(
        _sample_rows(docs, config.max_unlabelled, False)
    )
    sample = scratch.write(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "is_confirmed")
        .agg(make_valid_utf8(F.max("text")).alias("text"))
    )
    stems = _select_predictive_stems(sample, prior, config.max_stems)
    model = ToxicityModel([], np.zeros(1), -10.0)
    if stems:
        features, is_confirmed = _collect_features(sample, stems)
        params = _minimise_risk(
            features, is_confirmed, len(stems), prior, config.n_steps
        )
        model = ToxicityModel(stems, *params)
    scratch.release(sample)
    return model


def train_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train with the positives and class prior from a random sample of ``(doc_id, toxic)`` labels.

    Labels of 0 are used only to estimate the prior. Null labels are ignored.
    """
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return train_toxicity_model(docs, labels.filter("toxic = 1"), prior)


def _sample_rows(df: DataFrame, n: int, is_confirmed: bool) -> DataFrame:
    ids = df.filter("doc_id IS NOT NULL").select("doc_id").distinct()
    sampled_ids = ids.orderBy(xxhash64("doc_id"), "doc_id").limit(n)
    return sampled_ids.withColumn("is_confirmed", lit(is_confirmed))


def _tokenize(texts: pa.Array) -> arrays.EncodedWords:
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNICODE_SEPARATORS, " ")
    )
    return arrays.split_words(*arrays.flatten(normalised), _WORD_BYTES)


def _extract_stems(words: arrays.EncodedWords) -> Iterator[pa.Array]:
    """Yield the vocabulary's stems for each length, with null where one repeats a shorter stem."""
    terminated = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    lengths = pc.utf8_length(terminated)
    for prev_length, length in zip((0, *_STEM_LENGTHS), _STEM_LENGTHS):
        stems = pc.utf8_slice_codeunits(terminated, 0, length)
        yield pc.if_else(pc.greater(lengths, prev_length), stems, None)


def _count_occurrences(words: arrays.EncodedWords, word_to_column: pa.Array):
    """Return term counts per text and feature column as ``(rows, columns, counts)`` arrays."""
    columns = word_to_column.fill_null(-1).to_numpy()[words.codes]
    positions = np.flatnonzero(columns >= 0)
    rows = np.searchsorted(words.bounds, positions, "right") - 1
    pairs = np.sort(rows << 32 | columns[positions])
    bounds = arrays.run_bounds(pairs)
    return *np.divmod(pairs[bounds[:-1]], 1 << 32), np.diff(bounds)


def _extract_features(texts: pa.Array, stems: list[str]) -> _SparseFeatures:
    words = _tokenize(texts)
    model_stems = pa.array(stems, pa.string())
    n = len(texts)
    parts = [
        _count_occurrences(words, pc.index_in(word_stems, model_stems))
        for word_stems in _extract_stems(words)
    ]
    parts.append((np.arange(n), np.full(n, len(stems)), np.diff(words.bounds) / 1000))
    rows, columns, counts = map(np.concatenate, zip(*parts))
    return _SparseFeatures(rows, columns, np.log1p(counts), n)


def _select_predictive_stems(
    sample: DataFrame, prior: float, max_stems: int
) -> list[str]:
    """Select stems whose documents have a toxicity rate significantly above the prior.

    By Bayes' rule, that rate is the prior times the stem's lift: its frequency in confirmed
    documents relative to unlabelled ones. Duplicate texts add no evidence, so a stem's count is
    capped at its number of distinct contexts in confirmed documents.
    """
    class_counts = dict(sample.groupBy("is_confirmed").count().collect())
    if len(class_counts) < 2:
        return []
    # Linear counting: each context sets one of 64 bits, and the unset fraction estimates the count.
    n_contexts = -64 * log(1 - bit_count(bit_or("contexts")) / 64)
    stem_counts = (
        sample.mapInArrow(
            _count_stems, "stem string, toxic long, any long, contexts long"
        )
        .groupBy("stem")
        .agg(
            least(F.sum("toxic"), n_contexts).alias("toxic"), F.sum("any").alias("any")
        )
    )
    two_sigma_lower_bound = F.pow(greatest(sqrt("toxic") - 1, lit(0.0)), 2)
    lift = (
        two_sigma_lower_bound
        / class_counts[True]
        / ((col("any") + 1) / class_counts[False])
    )
    predictive = stem_counts.filter(prior * lift >= prior + (1 - prior) / 8)
    return [
        row.stem for row in predictive.orderBy(desc("toxic"), "stem").take(max_stems)
    ]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        chunk for batch in batches for chunk in arrays.slice_by_bytes(batch, "text")
    ):
        words = _tokenize(rows["text"])
        is_confirmed = np.asarray(rows["is_confirmed"])
        in_confirmed = np.repeat(is_confirmed, np.diff(words.bounds))
        confirmed_words = words.codes[in_confirmed]
        bits = _context_bits(words)[in_confirmed]
        for stems in map(pc.dictionary_encode, _extract_stems(words)):
            doc_idx, columns, _ = _count_occurrences(words, stems.indices)
            n_stems = len(stems.dictionary)
            context_bitmaps = np.zeros(n_stems + 1, np.int64)
            word_to_stem = stems.indices.fill_null(-1).to_numpy()
            np.bitwise_or.at(context_bitmaps, word_to_stem[confirmed_words], bits)
            yield pa.record_batch(
                {
                    "stem": stems.dictionary,
                    "toxic": np.bincount(
                        columns[is_confirmed[doc_idx]], minlength=n_stems
                    ),
                    "any": np.bincount(
                        columns[~is_confirmed[doc_idx]], minlength=n_stems
                    ),
                    "contexts": context_bitmaps[:-1],
                }
            )


def _context_bits(words: arrays.EncodedWords) -> np.ndarray:
    """Hash each word's context (the previous and next word in its text) to one of 64 bits."""
    padded = np.insert(words.hashes(), words.bounds, 0)
    starts = words.bounds[:-1] + np.arange(1, len(words.bounds))
    positions = arrays.concat_ranges(starts, np.diff(words.bounds))
    return 1 << (
        (arrays.mix64(padded[positions - 1]) + padded[positions + 1]) % 64
    ).astype(np.int64)


def _collect_features(
    sample: DataFrame, stems: list[str]
) -> tuple[_SparseFeatures, np.ndarray]:
    entry_dtype = np.dtype([("column", np.int32), ("value", np.float32)])

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.slice_by_bytes(batch, "text"):
                matrix = _extract_features(rows["text"], stems)
                order = arrays.radix_argsort(matrix.rows)
                entries = np.rec.fromarrays(
                    [matrix.columns[order], matrix.values[order]], entry_dtype
                )
                column = arrays.to_binary_array(
                    entries, arrays.run_bounds(matrix.rows[order])
                )
                yield rows.drop_columns("text").append_column("entries", column)

    schema = sample.drop("text").withColumn("entries", lit(b"")).schema.toNullable()
    table = sample.mapInArrow(featurize, schema).toArrow()
    table = table.sort_by([("is_confirmed", "ascending"), ("doc_id", "ascending")])
    entries, bounds = arrays.flatten(table["entries"], entry_dtype)
    rows = np.repeat(np.arange(len(table)), np.diff(bounds))
    features = _SparseFeatures(rows, entries["column"], entries["value"], len(table))
    return features, table["is_confirmed"].to_numpy()


def _minimise_risk(
    features: _SparseFeatures,
    is_confirmed: np.ndarray,
    n_stems: int,
    prior: float,
    n_steps: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam, minimising the non-negative PU risk with sigmoid loss.

    The negative-class risk is estimated as the risk on unlabelled data minus the contribution of
    the positives. The true risk cannot be negative, so the estimate is clamped at zero.
    """
    pos_weights = prior * is_confirmed / is_confirmed.sum()
    neg_weights = ~is_confirmed / (~is_confirmed).sum() - pos_weights
    params, first_moment, second_moment = np.zeros((3, n_stems + 2))
    for step in range(1, n_steps + 1):
        scores = _sigmoid(features.times(params) + params[-1])
        score_grads = (
            neg_weights - pos_weights
            if (neg_weights * scores).sum() >= 0
            else -pos_weights
        )
        logit_grads = score_grads * scores * (1 - scores)
        gradient = np.bincount(
            features.columns, features.values * logit_grads[features.rows]
        )
        gradient = np.append(gradient + _WEIGHT_DECAY * params[:-1], logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params -= _LEARNING_RATE * (1 - step / (n_steps + 1)) * update
        # Keep stem weights non-negative so that no stem can lower the toxicity score.
        params[:n_stems] = np.maximum(params[:n_stems], 0)
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
