"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from repotide.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 << 20
_BYTES_PER_CALL = 4 << 10
_ALPHANUMERIC = arrays.make_byte_mask((string.ascii_letters + string.digits).encode())
_WORD_ENDINGS = b"\n.,;:!?"
# UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_LEAD_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def tokenize_into_pieces(
    docs: DataFrame,
    max_length: int = 2048,
    eos_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return one ``(doc_id, piece, start, length, ids)`` row per piece of up to ``max_length`` ids.

    ``eos_id`` is appended to every document, so null or empty text yields just that id. Only
    documents longer than ``max_length`` are split, and only their first piece may be shorter.
    ``start`` is the piece's token offset, and ``ids`` holds little-endian 32-bit integers. Rows
    with a null or duplicate ``doc_id`` are kept. ``tokenizer_file`` is a ``tokenizers`` JSON file,
    loaded from ``TOKENIZER_DIR`` by default. It is broadcast, so executors need no local copy.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(path).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_json.value)
            for rows in arrays.slice_by_bytes(batch, "text"):
                ids, bounds = encoder.encode(rows["text"])
                ids = np.insert(ids, bounds[1:], eos_id)
                yield _split_into_pieces(
                    rows["doc_id"], ids, np.diff(bounds) + 1, max_length
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        tokenize_batches, schema
    )


class CachingEncoder:
    """Wraps a tokenizer with a per-word cache, producing the same ids as the tokenizer itself.

    A byte-level tokenizer never merges across the space before a word or the punctuation after
    it, so texts are split into chunks at those boundaries. For any other tokenizer, each text is
    a single chunk.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _splits_at_word_boundaries(self._tokenizer)
        self._starts_word = arrays.make_byte_mask(_VISIBLE_LEAD_BYTES)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            self._starts_word[token.content.encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, bounds = arrays.flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces] = self._starts_word[data[spaces + 1]]
            word_ends = (
                np.flatnonzero(arrays.make_byte_mask(_WORD_ENDINGS)[data[1:]]) + 1
            )
            is_boundary[word_ends] = _ALPHANUMERIC[data[word_ends - 1]]
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = arrays.to_binary_array(data, chunk_bounds).dictionary_encode()
        encoded = self._look_up(chunks.dictionary).take(chunks.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(chunk_bounds, bounds)],
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        indices = pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy().copy()
        misses = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(misses))
        parts = [self._ids]
        for batch in arrays.slice_by_bytes(
            pa.record_batch({"chunk": misses}), "chunk", _BYTES_PER_CALL
        ):
            texts = [
                chunk.decode(errors="replace") for chunk in np.asarray(batch["chunk"])
            ]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, misses]
        ), pa.concat_arrays(parts)
        return self._ids.take(indices)

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or set(token.content.encode()) & set(b" " + _WORD_ENDINGS)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = arrays.concat_ranges(0, n_pieces)
    ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_length
    lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": arrays.to_binary_array(ids, arrays.lengths_to_bounds(lengths)),
        }
    )
