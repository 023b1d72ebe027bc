"""Vectorised access to the text of an Arrow batch: bytes, words, lines and their hashes.

A word is a maximal run of bytes other than space and the control characters 0x09-0x0D.
Hashes are 64-bit polynomial hashes of randomised byte values; equal spans always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rill.session import ship_package

CHUNK_BYTES = 1 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = {base: np.ones(1, dtype=np.uint64) for base in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64, kept between calls."""
    table = _powers.get(base, np.ones(1, dtype=np.uint64))
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _powers[base] = table
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Texts:
    """Some documents as one byte array; document i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        """The document that holds each (ascending) position."""
        counts = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(np.arange(len(self)), counts)

    def prefix_hashes(self) -> np.ndarray:
        out = np.empty(len(self.data) + 1, dtype=np.uint64)
        out[0] = 0
        np.cumsum(_BYTE_VALUES[self.data] * powers(_BASE, len(self.data)), out=out[1:])
        return out

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray, prefix: np.ndarray | None = None) -> np.ndarray:
        """One 64-bit hash for each span of bytes."""
        prefix = self.prefix_hashes() if prefix is None else prefix
        return mix((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(self.data) + 1)[starts])

    def words(self, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words; no word crosses a document's end.

        ``between`` marks the byte values that separate words.
        """
        inside = ~between[self.data]
        before = np.empty(len(inside) + 1, dtype=bool)
        before[0] = False
        before[1:] = inside
        edges = self.offsets[1:-1]
        opens = inside & ~before[:-1]
        closes = np.empty(len(inside), dtype=bool)
        if len(inside):
            closes[:-1] = inside[:-1] & ~inside[1:]
            closes[-1] = inside[-1]
        within = edges[edges < len(inside)]
        opens[within] = inside[within]
        ends_at = edges[edges > 0] - 1
        closes[ends_at] = inside[ends_at]
        return np.flatnonzero(opens), np.flatnonzero(closes) + 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Marked bytes of each document."""
        total = np.zeros(len(mask) + 1, dtype=np.int64)
        np.cumsum(mask, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Split a text column into (first row, last row + 1, texts) of about ``size`` bytes each.

    Null texts count as empty.  A document is never split, so one longer than ``size`` comes alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    wide = column.cast(pa.large_binary())
    wide = wide.fill_null(b"") if wide.null_count else wide
    _, offset_buffer, data_buffer = wide.buffers()
    n = len(wide)
    if n == 0:
        return
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[wide.offset:wide.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last, Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def repeated(keys: np.ndarray) -> np.ndarray:
    """Mark every key that occurs at least twice."""
    out = np.zeros(len(keys), dtype=bool)
    if len(keys) < 2:
        return out
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return out
    low = np.zeros(1 << 16, dtype=bool)
    low[(twice & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(low[(keys & np.uint64(0xFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(twice, keys[maybe]), len(twice) - 1)
    out[maybe[twice[place] == keys[maybe]]] = True
    return out


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup a sorted stream of batches so that rows with equal keys are never parted."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if not len(table):
            continue
        same = np.ones(len(table), dtype=bool)
        for key in keys:
            column = table[key]
            same &= pc.equal(column, column[len(table) - 1]).to_numpy()
        cut = len(table) - int(same[::-1].argmin()) if not same.all() else 0
        held = table.slice(cut)
        if cut:
            yield table.slice(0, cut).combine_chunks()
    if held is not None:
        yield held.combine_chunks()


class HashTable:
    """Rows of numbers under 64-bit keys, in a table of fixed size that forgets older keys."""

    def __init__(self, width: int, slots: int = 1 << 19):
        self.bits = np.uint64(65 - slots.bit_length())
        self.keys = np.zeros(slots, dtype=np.uint64)
        self.values = np.zeros((slots, width))

    def lookup(self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The row of each key; ``compute`` gets one position of every key that is not in the table."""
        slot = (keys >> self.bits).astype(np.int64)
        out = self.values[slot]
        missing = np.flatnonzero(self.keys[slot] != keys)
        if len(missing):
            found, first, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            fresh = compute(missing[first])
            out[missing] = fresh[inverse]
            at = slot[missing[first]]
            self.keys[at], self.values[at] = found, fresh
        return out


_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The worker's lookup tables for ``key``, kept between tasks.

    Workers outlive a job, so the tables of the job before go before new ones are made.
    """
    if key not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = make()
    return _kept[key]


class KeySet:
    """Positions of 64-bit keys in a fixed sorted list; a bitmap turns most strangers away."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.sort(keys)
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[(keys >> np.uint64(42)).astype(np.int64)] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key in the sorted list, or the list's length if it is not there."""
        out = np.full(len(keys), len(self.keys))
        maybe = np.flatnonzero(self.seen[(keys >> np.uint64(42)).astype(np.int64)])
        if len(maybe):
            place = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
            hit = self.keys[place] == keys[maybe]
            out[maybe[hit]] = place[hit]
        return out


def sample_where(key: str, share: str) -> Column:
    """True for about ``share`` (an expression) of all keys; the same keys in every run."""
    return F.expr(f"pmod(xxhash64({key}, 17), 1000000) < 1000000 * ({share})")


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Apply a generator over Arrow batches; ships this package to the executors first.

    Documents differ widely in length, so batches are bounded in bytes unless the session says otherwise.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_LIMIT, None) in (None, str(2**31 - 1), f"{2**31 - 1}b"):
        spark.conf.set(BATCH_LIMIT, str(1 << 23))

    def run(batches):
        for batch in batches:
            yield from function(batch)

    return df.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, wanted: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all columns, whose ``text`` is marked by ``wanted``; needs no join and no shuffle."""
    at = docs.columns.index("text")

    def run(batch: pa.RecordBatch):
        for first, last, texts in chunks(batch.column(at)):
            yield batch.slice(first, last - first).filter(pa.array(wanted(texts)))

    return map_batches(docs, run, docs.schema)
