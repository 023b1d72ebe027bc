"""Top-k search against a full comparison."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from rill.llm import topk


def test_matches_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 37)
    monkeypatch.setattr(topk, "SAMPLE_ROWS", 9)
    rng = random.Random(7)
    centres = [[rng.gauss(0, .3) for _ in range(12)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, .05) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(20)]
    odd = [(900, None), (950, [None] * 12), (901, [math.nan] * 12), (902, [math.inf] + [0.0] * 11), (903, [-math.inf] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = topk.integer_vectors(table)
    got = {}
    for r in topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    assert set(got) == {i for i in whole if i % 50 == 0}
    for q, found in got.items():
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(found) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [-1.0, 0.5])], "vec_id long, embedding array<double>")
    vectors = topk.integer_vectors(table)
    assert [tuple(r) for r in topk.top_k(vectors, vectors.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, 0)]
    assert topk.top_k(vectors.where("false"), vectors, 5).count() == 0
