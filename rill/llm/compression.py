"""Compression of vectors into short codes: one small codebook per part of the vector.

Vectors become integers, are cut into equal parts, and every part is replaced by the index of the nearest entry in its
part's codebook.  Codebooks start from the vectors with the smallest ids and are refined by a fixed number of
rounds of assigning parts and averaging them.

The nearest entry is found with a tree over the entries (a geometric near-neighbour access tree).  Each node has a
few split points; every other entry belongs to its nearest split point, and for each split point and group the node stores the range
of distances between them.  A part's distance to a split point rules out a whole group if no entry at a distance in that
range can be as near as the best so far.  Ranges are rounded outwards and groups that could tie are kept; the integer
distances decide.

Only codebooks and their sums (entries x components) reach the driver.  Every round is one pass over the stored vectors.

Defined cases: vectors that are null, or hold a null or non-finite component, are left out; shorter vectors count as padded with
zeros to the longest one, rounded up to whole parts; components beyond +-2**24 after scaling are set to that limit; equal distances
go to the lower index; with fewer vectors than entries, codebooks are smaller; rows that share an id are coded separately; an empty
table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.textbatch import map_batches
from rill.session import materialize
from rill.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SPLITS = 4
LIMIT = 1 << 24
MARGIN = 1e-9


def scaled_vectors(table: DataFrame, scale: int = 4096, parts: int = PARTS) -> DataFrame:
    """All columns of usable rows, and ``vector``: each component x as floor(scale * x), padded to whole parts."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = table.where(F.col("embedding").isNotNull() & usable)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // parts) * parts
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int"))
    return kept.withColumn("vector", F.concat(whole, F.array_repeat(F.lit(0), F.lit(width) - F.size("embedding"))))


@dataclass
class Node:
    """Split points of a set of entries, and below each the entries nearest to it."""

    splits: np.ndarray
    children: list[Node | None] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


def build(entries: np.ndarray, members: np.ndarray, splits: int = SPLITS) -> Node:
    """The tree over some rows of a codebook; split points are chosen far from each other."""
    if len(members) <= splits:
        return Node(members, [None] * len(members))
    chosen = [0]
    away = squared(entries[members], entries[members[:1]])[:, 0]
    while len(chosen) < splits:
        away[chosen] = -1
        chosen.append(int(away.argmax()))
        away = np.minimum(away, squared(entries[members], entries[members[chosen[-1:]]])[:, 0])
    rest = np.delete(np.arange(len(members)), chosen)
    to_split = squared(entries[members[chosen]], entries[members[rest]])
    nearest = to_split.argmin(axis=0)
    node = Node(members[chosen], low=np.full((splits, splits), np.inf), high=np.full((splits, splits), -np.inf))
    for child in range(splits):
        own = nearest == child
        if own.any():
            reach = np.sqrt(to_split[:, own])
            node.low[:, child] = reach.min(axis=1) * (1 - MARGIN)
            node.high[:, child] = reach.max(axis=1) * (1 + MARGIN)
        node.children.append(build(entries, members[rest[own]], splits) if own.any() else None)
    return node


def search(node: Node, entries: np.ndarray, points: np.ndarray, rows: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
    """Improve ``best`` (squared distance) and ``index`` of the given rows of ``points`` by the node's entries."""
    found = squared(points[rows], entries[node.splits])
    for at, entry in enumerate(node.splits.tolist()):
        nearer = (found[:, at] < best[rows]) | (found[:, at] == best[rows]) & (entry < index[rows])
        best[rows[nearer]], index[rows[nearer]] = found[nearer, at], entry
    away = np.sqrt(found)
    for at, child in enumerate(node.children):
        if child is not None:
            # The best may have shrunk through an earlier group.
            radius = np.sqrt(best[rows])[:, None] * (1 + MARGIN)
            slack = away * MARGIN
            near = (away - radius - slack <= node.high[:, at]) & (away + radius + slack >= node.low[:, at])
            left = rows[near.all(axis=1)]
            if len(left):
                search(child, entries, points, left, best, index)


def nearest(points: np.ndarray, entries: np.ndarray, tree: Node) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each point's nearest entry, the lower index if several are."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    index = np.zeros(len(points), dtype=np.int64)
    search(tree, entries, points, np.arange(len(points)), best, index)
    return index, best


def coder(books: np.ndarray):
    """A function that gives every vector of an Arrow column its indexes and distances, part by part."""
    trees = [build(book, np.arange(len(book))) for book in books]

    def encode(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), len(books), books.shape[2])
        found = [nearest(points[:, part], book, tree) for part, (book, tree) in enumerate(zip(books, trees))]
        return points, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    return encode


def refine(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: assign all parts, then average them per entry; entries without parts stay."""
    parts, entries, width = books.shape

    def run(batch: pa.RecordBatch):
        points, index, _ = coder(books)(batch.column(0))
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for part in range(parts):
            np.add.at(sums[part, :, :width], index[:, part], points[:, part])
            sums[part, :, width] = np.bincount(index[:, part], minlength=entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["slot", "total"])

    totals = np.zeros(books.size // width * (width + 1), dtype=object)
    for row in map_batches(vectors.select("vector"), run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect():
        totals[row.slot] = row.total
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), books).astype(np.int64)


def codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Train codebooks (part, entry, component) on stored integer vectors; there must be at least one."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = np.array([r.vector for r in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = refine(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (an index per part) and ``error`` (the squared distances, summed)."""
    def run(batch: pa.RecordBatch):
        _, index, error = coder(books)(batch.column(2))
        code = pa.ListArray.from_arrays(np.arange(len(index) + 1, dtype=np.int32) * len(books), pa.array(index.ravel(), pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), code, pa.array(error.sum(axis=1))], names=["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return map_batches(vectors.select("vec_id", "label", "vector"), run,
                       f"vec_id {kinds['vec_id']}, label {kinds['label']}, code array<int>, error long")


def decode(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``vector``, the integer vector that a ``code`` stands for."""
    book = F.array(*[F.array(*[F.array(*map(F.lit, entry)) for entry in part]) for part in books.tolist()])
    return codes.withColumn("vector", F.flatten(F.transform("code", lambda x, part: book[part][x])))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest of the codebooks."""
    vectors = materialize(scaled_vectors(read_table(spark, folder, "embeddings")).select("vec_id", "label", "vector"))
    empty = vectors.isEmpty()
    books = np.zeros((PARTS, 1, 1), dtype=np.int64) if empty else codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = materialize(encode(vectors, books))
    labels = codes.groupBy(F.col("label").alias("held")).agg(F.sum("error").alias("label_error"))
    return (codes.join(labels, codes["label"].eqNullSafe(labels["held"]))
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "").alias("code"),
                    "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
