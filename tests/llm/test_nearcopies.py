"""Near-duplicate classes on planted copies, and the alignment against a full one."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from rill.llm import nearcopies
from rill.llm.components import components
from rill.llm.nearcopies import distance, labelled_kmers, linked, near_duplicates, sketches, word_codes
from rill.session import stored_tables


def full(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_distance():
    rng = random.Random(1)
    for _ in range(400):
        a = [rng.randint(0, 6) for _ in range(rng.randint(0, 60))]
        b = [rng.randint(0, 6) for _ in range(rng.randint(0, 60))] if rng.random() < 0.3 else list(a)
        for _ in range(rng.randint(0, 12)):
            at = rng.randint(0, len(b))
            b[at:at + rng.randint(0, 2)] = [rng.randint(0, 6)] * rng.randint(0, 2)
        most = rng.randint(0, 40)
        assert distance(np.array(a, np.int32), np.array(b, np.int32), most) == min(full(a, b), most + 1)


@pytest.mark.parametrize("share", [0.05, 0.1, 0.15, 0.2])
def test_similar_documents_share_a_sketch(share):
    """Recall over pairs of 200 words with some words changed at random, up to the stated similarity."""
    rng = np.random.default_rng(3)
    words = rng.integers(1, 2**63, (400, 200), dtype=np.uint64)
    copies = words.copy()
    for copy in copies:
        copy[rng.choice(200, int(200 * share), replace=False)] = rng.integers(1, 2**63, int(200 * share), dtype=np.uint64)
    both = np.stack([words, copies], axis=1).ravel()
    found = sketches(*labelled_kmers(both, np.arange(801) * 200))
    assert (found[::2] == found[1::2]).any(axis=1).mean() >= 0.9


def test_distance_of_very_long_texts():
    """The memory for two texts of 100,000 words follows their edits."""
    rng = np.random.default_rng(4)
    a = rng.integers(0, 1 << 16, 100_000).astype(np.int32)
    b = np.delete(a, rng.choice(100_000, 500, replace=False))
    tracemalloc.start()
    assert distance(a, b, 20_000) == 500
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in links:
        if a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    got = {r.member: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: root(x) for x in parent}


def test_planted_copies(documents, odd_texts):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(3000)]
    texts, group = [], []
    shared = [rng.choice(words) for _ in range(40)]
    for g in range(60):
        base = [rng.choice(words) for _ in range(rng.randint(80, 400))]
        base[20:20] = shared
        for _ in range(rng.choice([1, 2, 5])):
            copy = list(base)
            for _ in range(len(base) // 50):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts += [" ".join(copy)] * rng.choice([1, 1, 3])
            group += [g] * (len(texts) - len(group))
    texts += odd_texts + ["two words", "two words"]
    group += [100 + i for i in range(len(odd_texts))] + [200, 200]
    got = {r.doc_id: r.class_id for r in near_duplicates(documents(texts)).collect()}
    assert len(got) == len(texts)
    first = {}
    for i, g in enumerate(group):
        first.setdefault(g, i)
    assert got == {i: first[g] for i, g in enumerate(group)}


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_documents_unlike_the_first_of_their_bucket_still_meet(spark):
    """Documents 2 and 3 are alike and share their only key with document 1, which differs."""
    texts = [(1, "a b c d e f g h i j"), (2, "k l m n o p q r s t"), (3, "k l m n o p q r s u")]
    table = word_codes(spark.createDataFrame(texts, "doc_id long, text string"))
    links = linked(table.selectExpr("doc_id", "7L key"), table.select("doc_id", "codes"))
    assert [tuple(r) for r in links.collect()] == [(3, 2)]


def test_a_document_is_one_row_however_many_keys_it_shares(spark):
    """Six unlike documents with 20 common keys: no stored table has a row for each key."""
    texts = [(i, " ".join(f"w{i}x{j}" for j in range(20))) for i in range(6)]
    table = word_codes(spark.createDataFrame(texts, "doc_id long, text string"))
    with stored_tables() as tables:
        links = linked(table.selectExpr("doc_id", "explode(sequence(1L, 20L)) key"), table.select("doc_id", "codes"))
        assert links.count() == 0
    assert max(t.count() for t in tables) == 6


def same_key_classes(spark, texts):
    table = word_codes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    classes = components(linked(table.selectExpr("doc_id", "7L key"), table.select("doc_id", "codes")))
    return {r.member: r.component for r in classes.collect()}


def test_copies_after_many_unlike_documents_meet(spark):
    """Documents 5 and 6 are alike; five others with the same key come before them."""
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(6)]
    assert same_key_classes(spark, [*texts, texts[5] + " end"]) == {5: 5, 6: 5}


def test_step_by_step_edits_form_one_class(spark):
    """Each document is like the one before it, and only the second is like the first."""
    for size in (10, 11, 13, 40):
        words, texts = [f"w{i}" for i in range(size)], []
        for step in range(4):
            texts.append(" ".join(words))
            for i in range(size // 5):
                words[(step + i * 5) % size] = f"new{step}x{i}"
        assert same_key_classes(spark, texts) == dict.fromkeys(range(4), 0)


def test_copies_meet_in_runs_that_many_unlike_documents_hold(spark):
    """Documents 40 and 41 are alike; every two words that they share stand in all the earlier ones too, between other words."""
    words = [f"w{i}" for i in range(12)]
    texts = [" ".join(f"{a} {b} f{i}x{a} g{i}x{a} h{i}x{a}" for a, b in zip(words, words[1:])) for i in range(40)]
    assert same_key_classes(spark, [*texts, " ".join(words), " ".join([*words, "end"])]) == {40: 40, 41: 40}


def test_every_pair_of_a_run_meets_in_blocks(spark):
    """Dealt into eight blocks, all pairs across classes still meet."""
    rows = [(i, i, 10, 5, b"\0" * 64, 8) for i in range(30)]
    held = spark.createDataFrame(rows, "doc_id long, class_id long, size long, run long, mark binary, blocks int")
    got = [tuple(r) for r in nearcopies.meeting(held).collect()]
    assert sorted(got) == [(a, b) for a in range(30) for b in range(a)]


def test_marks_keep_similar_texts():
    rng = random.Random(21)
    for _ in range(300):
        a = [rng.randrange(60) for _ in range(rng.randint(1, 200))]
        b, edits = list(a), rng.randint(0, 40)
        for _ in range(edits):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randint(0, 1)] = [rng.randrange(60)] if rng.random() < 0.7 else []
        mark = nearcopies.marks([np.array(x, dtype=np.uint16) for x in (a, b)]).view(np.uint64)
        assert len(nearcopies.maybe_alike(mark, np.array([0]), np.array([1]), np.array([edits])))


def test_texts_with_a_long_common_filler_are_not_all_paired(spark):
    rng = random.Random(22)
    n = 60
    bodies = [rng.sample(range(9, 60000), 110) for _ in range(n)]
    codes = [np.array(body + body[::-1] + [1, 2] * 300, dtype="<u2").tobytes() for body in bodies]
    docs = spark.createDataFrame([(i, i, bytearray(c)) for i, c in enumerate(codes)], "doc_id long, class_id long, codes binary")
    held = nearcopies.rare_runs(docs).selectExpr("doc_id", "class_id", "size", "mark", "inline(runs)")
    assert nearcopies.meeting(held).count() < n
