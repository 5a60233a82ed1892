"""Distributed suffix sorting using a difference cover modulo 3.

The algorithm is DC3 (Kärkkäinen, Sanders and Burkhardt, 2006):

1. Sort the symbol triples at the *sample* positions (those not divisible by 3) and assign each
   triple its rank as a lexicographic name.
2. Recurse on the reduced strings of names to rank the sample suffixes.
3. Merge in the non-sample suffixes. Any two suffixes both reach sample positions at a common
   offset of at most two, so two symbols and a rank are enough to compare them.

Each sort and merge is a distributed sample sort (Kulla and Sanders, 2007): records are shuffled
into range partitions of bounded size and ranked there, then the ranks are shuffled back to their
source strings. The recursion stops once a name covers the requested depth; the order of suffixes
that are equal up to that depth is unspecified.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, substring

from repotide.llm.arrays import flatten, radix_argsort, window_hashes
from repotide.llm.parcels import (
    MESSAGE_SCHEMA,
    decode_messages,
    to_record_array,
    encode_messages,
)
from repotide.llm.scratch import ScratchDir

STRINGS_SCHEMA = "string long, symbols binary, wanted binary, ranks binary"
STRINGS_PER_FILE = 8
RANGE_SIZE = 1 << 19
# Caps the sample collected to the driver and the splitters sent to every task. If the records do
# not fit in this many ranges, the range size is increased instead.
MAX_RANGES = 1 << 17
_SAMPLES_PER_RANGE = 32


class String(NamedTuple):
    """1-based ``symbols``, a ``wanted`` mask of suffixes to sort, and sample suffix ``ranks``."""

    symbols: np.ndarray
    wanted: np.ndarray
    ranks: np.ndarray = np.empty(0, np.uint8)

    @classmethod
    def of_bytes(cls, data: np.ndarray, wanted: np.ndarray) -> "String":
        return cls(data.astype(np.uint16) + 1, wanted)

    def to_row(self, string_id: int) -> pa.Table:
        """Serialize to a ``STRINGS_SCHEMA`` row, appending the dtype character to each array."""
        arrays = self._asdict().items()
        blobs = {
            name: [array.tobytes() + array.dtype.char.encode()]
            for name, array in arrays
        }
        return pa.table({"string": [string_id], **blobs})


def read_strings(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, String]]:
    """Deserialize ``STRINGS_SCHEMA`` rows into ``(string_id, string)`` pairs."""
    for i in range(len(rows)):
        blobs = [rows[name][i].as_py() for name in String._fields]
        arrays = [np.frombuffer(memoryview(blob)[:-1], chr(blob[-1])) for blob in blobs]
        yield rows["string"][i].as_py(), String(*arrays)


class _SortOrder(Protocol):
    """Defines how a sample sort builds, partitions and ranks its records."""

    def positions(self, string: String) -> np.ndarray:
        """Return the positions in the string that produce a record."""

    def sample(
        self, string: String, rate: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the positions whose records are splitter candidates."""

    def records(self, string: String, positions: np.ndarray) -> np.ndarray:
        """Build the records for the given positions."""

    def splitter_key(self, records: np.ndarray) -> list[np.ndarray]:
        """Return the sort key columns for splitters."""

    def route(
        self, string_id: int, records: np.ndarray, splitters: np.ndarray
    ) -> tuple:
        """Return the destination range ids and the records to send for one string."""

    def places(
        self, range_id: int, records: np.ndarray, splitters: np.ndarray
    ) -> tuple:
        """Return the range ids and local ranks of the records shuffled to ``range_id``."""


class SuffixSort:
    """Globally sorts the ``wanted`` suffixes of byte strings by their first ``depth`` bytes."""

    def __init__(
        self,
        strings: DataFrame,
        depth: int,
        scratch: ScratchDir,
        range_size: int = RANGE_SIZE,
    ) -> None:
        self._strings = strings.select("string", *String._fields)
        self._depth = depth
        self._scratch = scratch
        self._n_symbols = strings.agg(F.sum(length("wanted"))).first()[0] or 0
        self._range_size = max(range_size, self._n_symbols // MAX_RANGES)

    def ranks(self) -> DataFrame:
        """Return the strings with global ``ranks`` for all ``wanted`` suffixes. Ranks have gaps."""
        ranked = self._rank_sampled_suffixes()
        return self._store(
            self._strings,
            *self._rank(ranked, _SuffixOrder()),
            lambda string, ranks: string._replace(ranks=ranks),
        )

    def repeated(self) -> DataFrame:
        """Return messages to each string with the ``uint32`` positions of duplicate prefixes.

        A prefix is a duplicate if its fingerprint matches that of an adjacent suffix in sort
        order. Every ``wanted`` suffix must be at least ``depth`` bytes long.
        """
        order = _PrefixOrder(self._depth)
        ranked = self._rank_sampled_suffixes()
        return _shuffle_by_range(
            ranked, order, self._splitters(ranked, order), order.equal_neighbours
        )

    def _rank_sampled_suffixes(self) -> DataFrame:
        """Rank the sample suffixes, naming byte triples by bit-packing to avoid a shuffle."""

        def pack_triples(string_id: int, string: String) -> pa.Table:
            padded = np.pad(string.symbols, (0, 3)).astype(np.uint32)
            names = padded[:-2] << 18 | padded[1:-1] << 9 | padded[2:]
            return _build_reduced_string(string, names).to_row(string_id)

        reduced = _flat_map_strings(self._strings, pack_triples, STRINGS_SCHEMA)
        reduced = self._scratch.write(reduced, STRINGS_PER_FILE)
        return self._recurse(self._strings, reduced, math.ceil(self._depth / 3))

    def _recurse(self, strings: DataFrame, reduced: DataFrame, depth: int) -> DataFrame:
        """Rank the sample suffixes of ``strings`` by sorting ``reduced`` to ``depth`` symbols."""
        if depth <= 3:
            names = self._rank(reduced, _TripleOrder(break_ties=True))
            ranked = self._store(
                reduced, *names, lambda string, x: string._replace(ranks=x)
            )
        else:
            next_level = self._store(
                reduced, *self._rank(reduced, _TripleOrder()), _build_reduced_string
            )
            ranked = self._recurse(reduced, next_level, math.ceil(depth / 3))
        self._scratch.release(reduced)
        result = self._store(
            strings, *self._rank(ranked, _SuffixOrder()), _with_sample_ranks
        )
        self._scratch.release(ranked)
        return result

    def _rank(
        self, strings: DataFrame, order: _SortOrder
    ) -> tuple[DataFrame, np.dtype]:
        """Return ``(position, rank)`` messages addressed to each string, and the rank dtype."""
        splitters = self._splitters(strings, order)
        stride = 16 * max(self._range_size, RANGE_SIZE)
        rank_dtype = np.min_scalar_type((len(splitters) + 1) * stride)

        def rank_range(range_id: int, records: np.ndarray) -> tuple[slice, np.ndarray]:
            range_ids, local_ranks = order.places(range_id, records, splitters)
            if local_ranks.max() >= stride:
                raise RuntimeError(
                    "a range of suffixes is far larger than its sample showed"
                )
            ranks = (range_ids * stride + local_ranks + 1).astype(rank_dtype)
            return slice(None), to_record_array(
                position=records["position"], rank=ranks
            )

        return _shuffle_by_range(strings, order, splitters, rank_range), rank_dtype

    def _splitters(self, strings: DataFrame, order: _SortOrder) -> np.ndarray:
        """Return sorted, distinct splitters that partition records into roughly equal ranges."""
        rate = min(1.0, _SAMPLES_PER_RANGE / self._range_size)

        def sample_records(string_id: int, string: String) -> pa.Table:
            positions = order.sample(string, rate, np.random.default_rng(string_id))
            return pa.table({"records": [order.records(string, positions).tobytes()]})

        dtype = order.records(_empty_like(strings), np.empty(0, np.int64)).dtype
        sampled = _flat_map_strings(strings, sample_records, "records binary").filter(
            "length(records) > 0"
        )
        records, _ = flatten(sampled.toArrow()["records"], dtype)
        step = round(rate * self._range_size)
        splitters = records[radix_argsort(*order.splitter_key(records))][step::step]
        return splitters[_differs_from_previous(order.splitter_key(splitters))]

    def _store(
        self,
        strings: DataFrame,
        rank_messages: DataFrame,
        rank_dtype: np.dtype,
        combine: Callable[[String, np.ndarray], String],
    ) -> DataFrame:
        """Write ``combine(string, ranks)`` to scratch, with ranks by position and 0 if missing."""

        def apply_ranks(rows: pa.Table, messages: pa.Table) -> pa.Table:
            [(string_id, string)] = read_strings(rows)
            _, records = decode_messages(
                messages, [("position", np.uint32), ("rank", rank_dtype)]
            )
            ranks = np.zeros(len(string.symbols) + 3, rank_dtype)
            ranks[records["position"]] = records["rank"]
            return combine(string, ranks).to_row(string_id)

        cogrouped = strings.groupBy("string").cogroup(rank_messages.groupBy("receiver"))
        return self._scratch.write(
            cogrouped.applyInArrow(apply_ranks, STRINGS_SCHEMA), STRINGS_PER_FILE
        )


@dataclass(frozen=True)
class _TripleOrder:
    """Sort order for the triples at sample positions. Equal sort keys get equal ranks."""

    break_ties: bool = False

    def positions(self, string: String) -> np.ndarray:
        return _sample_positions(string)

    def sample(
        self, string: String, rate: float, rng: np.random.Generator
    ) -> np.ndarray:
        return _random_sample(self.positions(string), rate, rng)

    def records(self, string: String, positions: np.ndarray) -> np.ndarray:
        padded = np.pad(string.symbols, (0, 3))
        return to_record_array(
            position=positions.astype(np.uint32),
            first=padded[positions],
            second=padded[positions + 1],
            third=padded[positions + 2],
        )

    def splitter_key(self, triples: np.ndarray) -> list[np.ndarray]:
        names = ["first", "second", "third"] + ["position"] * self.break_ties
        return [triples[name] for name in names]

    def route(self, string_id: int, triples: np.ndarray, splitters: np.ndarray):
        """Assign triples to ranges. Hot keys become splitters and are spread by string id."""
        range_ids = _search_splitters(
            self.splitter_key(splitters), self.splitter_key(triples)
        )
        ties = np.flatnonzero(range_ids)
        for splitter_col, triple_col in zip(
            self.splitter_key(splitters), self.splitter_key(triples)
        ):
            ties = ties[splitter_col[range_ids[ties] - 1] == triple_col[ties]]
        range_ids[ties] = len(splitters) + 1 + string_id
        return range_ids, triples

    def places(self, range_id: int, triples: np.ndarray, splitters: np.ndarray):
        """Return each triple's range id and local rank. The splitter itself has local rank 0."""
        key = self.splitter_key(triples)
        local_ranks = np.zeros(len(triples), np.int64)
        if range_id > len(splitters):
            return _search_splitters(self.splitter_key(splitters), key), local_ranks
        order = radix_argsort(*key)
        local_ranks[order] = np.cumsum(
            _differs_from_previous(self.splitter_key(triples.take(order)))
        )
        return range_id, local_ranks


class _SuffixOrder:
    """Sort order for all suffixes, given the ranks of the sample suffixes.

    A record holds two symbols and the ranks at the two sample positions (``near`` and ``far``)
    among the suffix's first three positions. Splitters are drawn from positions 1 mod 3.
    """

    def positions(self, string: String) -> np.ndarray:
        return np.flatnonzero(string.wanted)

    def sample(
        self, string: String, rate: float, rng: np.random.Generator
    ) -> np.ndarray:
        return _random_sample(
            3 * np.flatnonzero(string.wanted[1::3]) + 1, min(1.0, 3 * rate), rng
        )

    def records(self, string: String, positions: np.ndarray) -> np.ndarray:
        return to_record_array(**self._columns(string, positions))

    def splitter_key(self, suffixes: np.ndarray) -> list[np.ndarray]:
        return self._key(suffixes, without=0)

    def route(self, string_id: int, suffixes: np.ndarray, splitters: np.ndarray):
        range_ids = np.searchsorted(splitters["near"], suffixes["near"], "right")
        non_sample = np.flatnonzero(suffixes["position"] % 3 == 0)
        range_ids[non_sample] = _search_splitters(
            self._key(splitters, without=2),
            self._key(suffixes.take(non_sample), without=2),
        )
        return range_ids, suffixes

    def places(self, range_id: int, suffixes: np.ndarray, splitters: np.ndarray):
        return range_id, self._merge(suffixes)

    def _merge(self, suffixes: np.ndarray) -> np.ndarray:
        """Compute each suffix's local rank by merging the residue classes pairwise."""
        residues = suffixes["position"] % 3
        local_ranks = np.zeros(len(suffixes), np.int64)
        for without in range(3):
            indices = np.flatnonzero(residues != without)
            merged = indices[radix_argsort(*self._key(suffixes.take(indices), without))]
            counts_both = residues[merged] == (without + 1) % 3
            local_ranks[merged] += np.where(
                counts_both, np.arange(len(merged)), counts_both.cumsum()
            )
        return local_ranks

    def _columns(self, string: String, positions: np.ndarray) -> dict[str, np.ndarray]:
        residues = positions % 3
        return {
            "position": positions.astype(np.uint32),
            "first": string.symbols[positions],
            "second": np.pad(string.symbols, (0, 1))[positions + 1],
            "near": string.ranks[positions + (residues == 0)],
            "far": string.ranks[positions + 2 - (residues == 1)],
        }

    def _key(self, suffixes: np.ndarray, without: int) -> list[np.ndarray]:
        """Return the sort key for suffixes in the two residue classes other than ``without``."""
        if without == 0:
            return [suffixes["near"]]
        if without == 1:
            return [suffixes["first"], suffixes["second"], suffixes["far"]]
        next_rank = np.where(
            suffixes["position"] % 3 == 0, suffixes["near"], suffixes["far"]
        )
        return [suffixes["first"], next_rank]


@dataclass(frozen=True)
class _PrefixOrder(_SuffixOrder):
    """Suffix sort order whose records include a fingerprint of the first ``width`` bytes."""

    width: int

    def route(self, string_id: int, suffixes: np.ndarray, splitters: np.ndarray):
        """Replicate each splitter to both adjacent ranges so every adjacent pair is compared."""
        range_ids, _ = super().route(string_id, suffixes, splitters)
        is_splitter = np.isin(suffixes["near"], splitters["near"]) & (
            suffixes["position"] % 3 > 0
        )
        return (
            np.r_[range_ids, range_ids[is_splitter] - 1],
            np.r_[suffixes, suffixes[is_splitter]],
        )

    def equal_neighbours(
        self, range_id: int, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = radix_argsort(self._merge(suffixes))
        is_run_start = _differs_from_previous([suffixes["prefix"][order]])
        duplicates = np.sort(order[~(is_run_start & np.append(is_run_start[1:], True))])
        return duplicates, suffixes["position"][duplicates]

    def _columns(self, string: String, positions: np.ndarray) -> dict[str, np.ndarray]:
        prefix_hashes = window_hashes((string.symbols - 1).astype(np.uint8), self.width)
        return {
            **super()._columns(string, positions),
            "prefix": prefix_hashes[positions],
        }


def _shuffle_by_range(
    strings: DataFrame, order: _SortOrder, splitters: np.ndarray, range_func: Callable
) -> DataFrame:
    """Range-partition the records and address the output of ``range_func`` to the source strings.

    ``range_func`` returns an index selecting some of a range's records, and a result for each.
    """

    def route_records(string_id: int, string: String) -> pa.Table:
        records = order.records(string, order.positions(string))
        return encode_messages(string_id, *order.route(string_id, records, splitters))

    def process_range(key: tuple, messages: pa.Table) -> pa.Table:
        senders, records = decode_messages(messages, splitters.dtype)
        selected, results = range_func(key[0].as_py(), records)
        return encode_messages(key[0].as_py(), senders[selected], results)

    return (
        _flat_map_strings(strings, route_records, MESSAGE_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(process_range, MESSAGE_SCHEMA)
    )


def _flat_map_strings(
    strings: DataFrame, func: Callable[[int, String], pa.Table], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for string_id, string in read_strings(batch):
                yield from func(string_id, string).to_batches()

    return strings.mapInArrow(map_batches, schema)


def _empty_like(strings: DataFrame) -> String:
    """Return an empty ``String`` with the same array dtypes as ``strings``."""
    dtype_cols = [substring(name, -1, 1).alias(name) for name in String._fields]
    for _, string in read_strings(
        strings.select("string", *dtype_cols).limit(1).toArrow()
    ):
        return string
    return String.of_bytes(np.empty(0, np.uint8), np.empty(0, bool))


def _sample_positions(string: String) -> np.ndarray:
    """Return positions 1 mod 3, then 2 mod 3. The last triple of each run extends past the end."""
    end = len(string.symbols) + 1
    return np.r_[1:end:3, 2:end:3]


def _build_reduced_string(string: String, names: np.ndarray) -> String:
    """Build the string of names at sample positions, flagging those whose rank a merge needs."""
    padded = np.pad(string.wanted, (2, 1))
    needs_rank = padded[:-2] | padded[1:-1] | padded[2:]
    positions = _sample_positions(string)
    return String(names[positions], needs_rank[positions])


def _with_sample_ranks(string: String, reduced_ranks: np.ndarray) -> String:
    positions = _sample_positions(string)
    ranks = np.zeros_like(reduced_ranks)
    ranks[positions] = reduced_ranks[: len(positions)]
    return string._replace(ranks=ranks)


def _random_sample(
    positions: np.ndarray, rate: float, rng: np.random.Generator
) -> np.ndarray:
    return rng.choice(positions, rng.binomial(len(positions), rate), replace=False)


def _search_splitters(
    splitter_key: list[np.ndarray], key: list[np.ndarray]
) -> np.ndarray:
    """Count the splitters less than or equal to each row of ``key``."""
    n_splitters = len(splitter_key[0])
    order = radix_argsort(*map(np.concatenate, zip(splitter_key, key)))
    counts = np.empty(len(order), np.int64)
    counts[order] = np.cumsum(order < n_splitters)
    return counts[n_splitters:]


def _differs_from_previous(key: list[np.ndarray]) -> np.ndarray:
    differs = np.ones(len(key[0]), bool)
    differs[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in key])
    return differs
