"""Vector codes against a plain search of every codebook entry."""

from __future__ import annotations

import math
import random

import numpy as np

from rill.llm import compression


def plain_codes(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for v in cut.values():
                held[best(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(h) for c in zip(*h)] if h else entry for h, entry in zip(held, book)]
    found = {i: [best(part, book) for part, book in zip(v, books)] for i, v in cut.items()}
    return books, {i: ([at for _, at in f], sum(d for d, _ in f)) for i, f in found.items()}


def test_matches_plain_search(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-.5, 0.0, .25]) + rng.gauss(0, .02) for _ in range(16)], i % 3) for i in range(300)]
    rows += [(300 + i, rows[i][1], None) for i in range(30)]
    odd = [(900, None, 1), (901, [None] * 16, 1), (902, [math.nan] * 16, 1), (903, [math.inf] + [0.0] * 15, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 vector_id")
    vectors = compression.scaled_vectors(table)
    books = compression.codebooks(vectors, entries=20, rounds=3)
    whole = {i: [math.floor(4096 * float(np.float32(x))) for x in v] for i, v, _ in rows}
    expected, codes = plain_codes(whole, 8, 20, 3)
    assert books.tolist() == expected
    coded = compression.encode(vectors, books)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == codes
    for r in compression.decode(coded, books).collect():
        assert sum((x - y) ** 2 for x, y in zip(r.vector, whole[r.vec_id])) == r.error


def test_tree_search_breaks_ties_by_index():
    rng = np.random.default_rng(3)
    for size in (1, 3, 5, 40):
        entries = rng.integers(-3, 4, (size, 3))
        points = rng.integers(-4, 5, (500, 3))
        index, error = compression.nearest(points, entries, compression.build(entries, np.arange(size)))
        all_errors = compression.squared(points, entries)
        assert (index == all_errors.argmin(axis=1)).all() and (error == all_errors.min(axis=1)).all()


def test_tree_search_skips_groups(monkeypatch):
    centres = np.array([[0, 0], [10**6, 0], [0, 10**6], [10**6, 10**6]])
    entries = np.concatenate([centres + i for i in range(4)])
    tree = compression.build(entries, np.arange(16))
    seen = []
    whole = compression.squared
    monkeypatch.setattr(compression, "squared", lambda a, b: seen.append(len(a) * len(b)) or whole(a, b))
    compression.nearest(centres + 1, entries, tree)
    assert sum(seen) < 4 * 16 / 1.5


def test_short_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1e30], 0), (3, [], 1)], "vec_id long, embedding array<double>, label int")
    vectors = compression.scaled_vectors(table)
    books = compression.codebooks(vectors)
    assert books.shape == (8, 3, 1)
    assert [(r.vec_id, r.error) for r in compression.encode(vectors, books).orderBy("vec_id").collect()] == [(1, 0), (2, 0), (3, 0)]
    assert compression.scaled_vectors(table.where("false")).count() == 0
