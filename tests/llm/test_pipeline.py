"""The corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from rill.session import stored_tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_ranges string, _row string, _named string"


def prose(seed: int, n: int = 120) -> str:
    """Words drawn at random; two seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(3, 9))) for _ in range(n))


def documents(spark):
    shared = prose(99, 60)
    rows = [
        (1, prose(1)), (2, prose(2)), (3, prose(2)), (4, prose(2) + " end"),
        (5, f"{prose(5)} {shared} é"), (6, f"{prose(6)} {shared} ü"),
        (7, "again and again " * 50), (8, None), (9, ""), (10, "12 34 !"), (1, prose(1)), (None, prose(11)),
        (5, prose(12)), (None, f"{prose(13)} {shared} ö"),
    ]
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x", "y", "z") for i, t in rows], SCHEMA)


def test_stages(spark):
    docs = documents(spark)
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").toArrow())
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        ids.append(sorted((r.doc_id for r in docs.collect()), key=lambda i: i or 0))
    assert ids == [[None, None, 1, 1, 2, 3, 4, 5, 5, 6, 7], [None, None, 1, 1, 2, 3, 4, 5, 5, 6],
                   [None, None, 1, 2, 5, 5, 6], [None, None, 1, 2, 5, 5, 6]]
    # The last letters share their first byte, so that byte is part of the passage and the rest of the letter goes too.
    # Every unique text stays, also where its id is missing or belongs to another text as well.
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted(
        [(0, prose(11)), (0, prose(13)), (1, prose(1)), (2, prose(2)), (5, prose(5)), (5, prose(12)), (6, prose(6))])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert sorted(r.doc_id or 0 for r in packed.collect()) == [0, 0, 1, 2, 5, 5, 6]


def test_empty_table(spark):
    docs = documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_only_the_last_stored_stage_remains(spark, tmp_path):
    """The documents that packing reads, and what packing stores itself, are all that is left."""
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    with stored_tables() as tables:
        result = corpus_pipeline.run(spark, str(tmp_path))
        rows = result.count()
    left = [t.columns for t in tables if os.path.exists(t.staged_at)]
    assert rows and [c for c in left if "lang" in c] == [[c.split()[0] for c in SCHEMA.split(", ")]]
    assert not any({"sketches", "component", "anchor"} & set(c) for c in left)
