"""Held-out accuracy of the classifiers on made-up vocabularies, and odd texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rill.llm import language, toxicity

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ein", "ü"], "cc": ["ка", "то", "ми", "ре"]}


def text(rng, lang, n=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_language(spark, odd_texts):
    import os
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.randint(1, 80)), lang) for i, lang in enumerate(rng.choice(sorted(SYLLABLES)) for _ in range(300))]
    rows += [(1000 + i, t, None) for i, t in enumerate([*odd_texts, "123 !?", "x" * 10_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    model = language.learn(docs.where("doc_id % 4 != 2"), path)
    got = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    held = [(got[i].lang_pred, lang) for i, _, lang in rows if i % 4 == 2 and lang]
    assert sum(a == b for a, b in held) >= 0.98 * len(held)
    for i, t, _ in rows:
        assert (got[i].lang_pred == "und") == (not any(map(str.isalpha, t or "")))
    unlearned = language.predict(docs, language.learn(docs.where("false"), path))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


@pytest.fixture(scope="module")
def marked(spark, odd_texts):
    # Made-up insults: "grub" and "snark" with endings.
    rng = random.Random(2)
    rows = []
    for i in range(500):
        words, toxic = text(rng, "aa").split(), i % 5 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grubby", "Grubling", "snarker!", "snarkish"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows + [(1000 + i, t, None) for i, t in enumerate(odd_texts)]


def test_toxicity(spark, marked):
    docs = spark.createDataFrame([r[:2] for r in marked], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in marked], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels.where("doc_id % 3 != 0"))
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert len(got) == len(marked)
    for i, _, toxic in marked:
        if i % 3 == 0 or toxic is None:
            assert (got[i].score >= 0.5) == bool(toxic)
            assert not toxic or got[i].evidence
    none = toxicity.score(docs, toxicity.learn(docs, labels.where(F.lit(False))))
    assert {r.score for r in none.collect()} == {0.0}


def test_search_is_exact():
    import numpy as np
    rng = np.random.default_rng(3)
    dense = np.where(rng.random((700, 30)) < 0.15, rng.random((700, 30)), 0)
    dense[5] = dense[6]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    rows, columns = np.nonzero(dense)
    index = toxicity.Index(rows, columns, dense[rows, columns], 30, 700)
    for q in dense[:60]:
        columns = np.flatnonzero(q)
        found, near = index.search(columns, q[columns], 10)
        every = dense @ q
        best = np.lexsort((np.arange(700), -np.round(every, 12)))[:10]
        best = best[every[best] > 0]
        assert found.tolist() == best.tolist() and np.allclose(near, every[best])
