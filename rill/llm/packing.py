"""Packing tokenized documents into as few fixed-length sequences as possible.

Only the histogram of lengths, which has at most one entry per possible length, reaches the driver.
There the linear grouping scheme plans the sequences: large lengths are split into groups of equal
cardinality and rounded up to the longest of their group, configurations of these few sizes are
filled one after another, actual lengths take the places of the rounded ones, and short documents
go where they leave the least room.  Spark then ranks the documents of each length and gives every
rank its place in the plan.

Defined cases: a null or empty text is one end token; equal rows are packed separately; an empty table
gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.bpe import encoder, read_ranks
from rill.llm.textbatch import map_batches
from rill.session import materialize
from rill.sources.tables import read_table

GROUPS = 256
RANKED_TOGETHER = 10_000


@dataclass
class Run:
    """``count`` sequences with the same contents: (length, copies) pairs in order."""

    count: int
    contents: list[tuple[int, int]]
    free: int


def _fill(room: int, sizes: list[int], left: list[int]) -> dict[int, int]:
    """Copies of each size (index -> copies) that fill the room best, larger sizes first."""
    reach, steps = 1, []
    mask = (1 << room + 1) - 1
    for i, size in enumerate(sizes):
        for _ in range(min(left[i], room // size)):
            wider = (reach | reach << size) & mask
            if wider == reach:
                break
            steps.append((i, reach))
            reach = wider
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for i, before in reversed(steps):
        if not before >> total & 1:
            chosen[i] = chosen.get(i, 0) + 1
            total -= sizes[i]
    return chosen


def _grouped(lengths: list[tuple[int, int]], groups: int) -> list[list[tuple[int, int]]]:
    """Split a descending (length, count) list into groups of equal cardinality."""
    each = max(1, -(-sum(c for _, c in lengths) // groups))
    out, room = [], 0
    for length, count in lengths:
        while count:
            if not room:
                out.append([])
                room = each
            take = min(count, room)
            out[-1].append((length, take))
            count -= take
            room -= take
    return out


def plan(histogram: dict[int, int], capacity: int, groups: int = GROUPS, small_share: float = 1 / 8) -> list[Run]:
    """Plan sequences for the given number of documents of each length."""
    large = sorted(((n, c) for n, c in histogram.items() if n > capacity * small_share), reverse=True)
    members = _grouped(large, groups)
    sizes = [g[0][0] for g in members]
    left = [sum(c for _, c in g) for g in members]
    runs: list[Run] = []
    first = 0
    while True:
        while first < len(sizes) and not left[first]:
            first += 1
        if first == len(sizes):
            break
        left[first] -= 1
        chosen = _fill(capacity - sizes[first], sizes[first:], left[first:])
        left[first] += 1
        use = {first + i: n for i, n in chosen.items()}
        use[first] = use.get(first, 0) + 1
        bins = min(left[i] // n for i, n in use.items())
        columns = []
        for i, n in use.items():
            left[i] -= n * bins
            columns += [_take(members[i], bins) for _ in range(n)]
        runs += _aligned(columns, capacity)
    _fit_small(runs, sorted(((n, c) for n, c in histogram.items() if n <= capacity * small_share), reverse=True), capacity)
    return runs


def _take(members: list[tuple[int, int]], count: int) -> list[tuple[int, int]]:
    """Remove the first ``count`` documents of a group."""
    out = []
    while count:
        length, there = members[0]
        take = min(there, count)
        out.append((length, take))
        count -= take
        if take == there:
            members.pop(0)
        else:
            members[0] = (length, there - take)
    return out


def _aligned(columns: list[list[tuple[int, int]]], capacity: int) -> list[Run]:
    """Cut parallel columns of (length, count) into runs with constant contents."""
    edges = sorted({int(e) for c in columns for e in np.cumsum([n for _, n in c])})
    heads, out, done = [0] * len(columns), [], 0
    ends = [np.cumsum([n for _, n in c]).tolist() for c in columns]
    for edge in edges:
        contents: dict[int, int] = {}
        for k, column in enumerate(columns):
            while ends[k][heads[k]] <= done:
                heads[k] += 1
            length = column[heads[k]][0]
            contents[length] = contents.get(length, 0) + 1
        out.append(Run(edge - done, list(contents.items()), capacity - sum(n * c for n, c in contents.items())))
        done = edge
    return out


def _fit_small(runs: list[Run], lengths: list[tuple[int, int]], capacity: int) -> None:
    """Best fit: put each short document where it leaves the least room."""
    by_free: dict[int, list[Run]] = {}
    for run in runs:
        by_free.setdefault(run.free, []).append(run)
    for length, count in lengths:
        free = length
        while count:
            while free <= capacity and not by_free.get(free):
                free += 1
            if free > capacity:
                run = Run(-(-count // (capacity // length)), [], capacity)
                runs.append(run)
                free = capacity
                by_free.setdefault(free, []).append(run)
            run = by_free[free].pop()
            copies = min(free // length, max(1, count // run.count))
            bins = min(run.count, count // copies)
            if bins < run.count:
                rest = Run(run.count - bins, list(run.contents), free)
                runs.append(rest)
                by_free[free].append(rest)
                run.count = bins
            run.contents.append((length, copies))
            run.free -= length * copies
            by_free.setdefault(run.free, []).append(run)
            count -= bins * copies
            free = length


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenize texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Every piece but a document's first is full.  ``start`` counts the document's ids before the piece
    and ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batch: pa.RecordBatch):
        work = encoder(vocabulary, shared.value)
        for first, last, ids, offsets in work.encode(batch.column(1)):
            full = np.full(len(ids) + last - first, end_id, dtype="<u4")
            full[np.arange(len(ids)) + np.repeat(np.arange(last - first), np.diff(offsets))] = ids
            begins = offsets[:-1] + np.arange(last - first)
            sizes = np.diff(offsets) + 1
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(last - first), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = (sizes - 1) % capacity + 1
            start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
            length = np.where(piece == 0, head[doc], capacity)
            at = begins[doc] + start
            raw = memoryview(full).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first + doc)), *(pa.array(x, pa.int64()) for x in (piece, start, length, sums))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), run,
                       "doc_id long, piece long, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence and an offset; pieces need ``doc_id``, ``piece`` and ``length``.

    The pieces are read more than once, so pass a stored table.
    """
    spark = pieces.sparkSession
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence, taken = [], 0, dict.fromkeys(histogram, 0)
    for run in plan(histogram, capacity):
        offset = 0
        for length, copies in run.contents:
            end = taken[length] + run.count * copies
            slots.append((length, taken[length], end, sequence, copies, offset))
            taken[length] = end
            offset += length * copies
        sequence += run.count
    places = spark.createDataFrame(slots, "length long, first long, last long, sequence long, copies long, at long")

    salts = max(1, max(histogram.values(), default=1) // RANKED_TOGETHER)
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = (salted.groupBy("length", "_salt").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_salt")) - F.col("count"))
              .drop("count"))
    ranked = (salted.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")))
              .join(before, ["length", "_salt"])
              .withColumn("_rank", F.col("_rank") + F.col("_before") - 1))
    # At most a few rows for each possible length, whatever the number of documents.
    placed = ranked.join(F.broadcast(places), (ranked.length == places.length)
                         & F.col("_rank").between(F.col("first"), F.col("last") - 1))
    within = F.col("_rank") - F.col("first")
    return placed.select(*(ranked[c] for c in pieces.columns),
                         (F.col("sequence") + F.floor(within / F.col("copies"))).alias("sequence_id"),
                         (F.col("at") + within % F.col("copies") * ranked.length).alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize and pack documents; one row per piece with its sequence and offset."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(materialize(token_pieces(docs, vocabulary, capacity)), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole documents table into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
