"""Exact top-k search by integer inner product with MaxScore.

Vectors are stored in blocks, one posting row per component (a query term).  Every term has an upper
bound for what it can add within a block.  Terms whose bounds together cannot reach the k-th best score are
non-essential: the others are traversed for all vectors, and the non-essential ones are probed only for
vectors that can still get in.  The best of all blocks are merged.  Block pairs are independent tasks.

Defined cases: vectors that are null, or hold a null or non-finite component, take no part; shorter vectors
count as padded with zeros; repeated vectors tie and the smaller id comes first; an empty table or no query
gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.textbatch import map_batches
from rill.session import materialize
from rill.sources.tables import read_table

BLOCK_ROWS = 4096
QUERY_ROWS = 256
SAMPLE_ROWS = 256


def integer_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component x turned into floor(scale * x)."""
    values = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    finite = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("values"))
            .where(F.col("values").isNotNull() & finite)
            .select("vec_id", F.transform("values", lambda x: F.floor(x * scale)).alias("vector")))


def blocks(vectors: DataFrame, name: str, rows: int) -> DataFrame:
    """Store vectors in blocks: ids and the components, component by component."""
    def run(batch: pa.RecordBatch):
        for first in range(0, batch.num_rows, rows):
            part = batch.slice(first, rows)
            lists = part.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            width = int(sizes.max(initial=0))
            matrix = np.zeros((len(sizes), width), dtype=np.int64)
            matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.tobytes()]), pa.array([np.ascontiguousarray(matrix.T).tobytes()])], names=[f"{name}_ids", f"{name}_values"])

    return map_batches(vectors.select("vec_id", "vector"), run, f"{name}_ids binary, {name}_values binary")


def search_block(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of a block's vectors that can be among the query's k best."""
    others = ids != own
    known = (query @ postings[:, :SAMPLE_ROWS])[others[:SAMPLE_ROWS]]
    floor = int(np.partition(known, -k)[-k]) if len(known) >= k else None
    bound = np.maximum(query * low, query * high)
    order = np.argsort(-(bound - np.minimum(query * low, query * high)), kind="stable")
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)
    # The terms from here on add up to less than the k-th best score: alone they bring no vector in.
    essential = len(order) if floor is None else int(np.argmax(rest < max(floor, 1))) if floor > 0 else len(order)
    total = np.zeros(len(ids), dtype=np.int64)
    for term in order[:essential].tolist():
        total += query[term] * postings[term]
    at = np.flatnonzero(others if floor is None else others & (total + rest[essential] >= floor))
    total = total[at]
    for done, term in enumerate(order[essential:].tolist(), essential + 1):
        total += query[term] * postings[term][at]
        if done % 4 == 0:
            keep = total + rest[done] >= floor
            at, total = at[keep], total[keep]
    best = np.lexsort((ids[at], -total))[:k]
    return at[best], total[best]


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each query: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    def run(batch: pa.RecordBatch):
        for ids, values, query_ids, query_values in zip(*(batch.column(i) for i in range(4))):
            ids, query_ids = (np.frombuffer(x.as_py(), dtype=np.int64) for x in (ids, query_ids))
            postings = np.frombuffer(values.as_py(), dtype=np.int64).reshape(-1, len(ids))
            wanted = np.frombuffer(query_values.as_py(), dtype=np.int64).reshape(-1, len(query_ids))
            width = min(len(postings), len(wanted))
            postings, wanted = postings[:width], wanted[:width].T
            low, high = postings.min(axis=1), postings.max(axis=1)
            found = [search_block(q, own, ids, postings, low, high, k) for q, own in zip(wanted, query_ids.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(query_ids, [len(at) for at, _ in found])),
                pa.array(np.concatenate([ids[at] for at, _ in found])),
                pa.array(np.concatenate([score for _, score in found]))], names=["query_id", "vec_id", "score"])

    # Each row is a whole block, so this pairs blocks of queries with blocks of candidates, not vectors.
    pairs = materialize(blocks(candidates, "block", BLOCK_ROWS)).crossJoin(materialize(blocks(queries, "query", QUERY_ROWS)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (map_batches(pairs, run, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5, is_query: Column | None = None) -> DataFrame:
    """The k best other vectors for every vector whose id is divisible by 50."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0 if is_query is None else is_query), k)
