"""Benchmark windows in documents against a plain search for every window."""

from __future__ import annotations

import re

from rill.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(texts, items):
    windows = {}
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    out = []
    for doc, text in texts:
        words, hit, found = WORD.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        out.append((doc, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=repr)


def search(spark, texts, items):
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in texts], "doc_id long, text string, place long, words string")
    table = spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, n long")
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"] or []) for r in contamination.contamination(docs, table).collect()), key=repr)


PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def test_matches_plain_search(spark, odd_texts):
    items = [(1, PASSAGE), (2, PASSAGE.upper() + " ÉTÉ thirteen"), (11, "four five six seven eight nine ten eleven twelve one two"),
             (3, "short item"), (4, "solo"), (5, None), (6, "..."), (7, "a b a b a b a b a b a b a b"), (None, "kept but unnamed words here"), (1, "second text of item one")]
    texts = list(enumerate(odd_texts)) + [
        (100, PASSAGE), (101, "x " + PASSAGE.replace(" ", ", ") + " y"), (102, PASSAGE[:-7]), (103, PASSAGE[8:]), (104, "ten " + PASSAGE + " été thirteen " + PASSAGE),
        (105, "a short item and a SOLO one"), (106, "short"), (107, "a b " * 30), (108, "kept but unnamed words here"), (109, "second text of item one, été"),
        (100, PASSAGE), (100, "solo"), (None, PASSAGE), (None, PASSAGE), (None, None), (110, "filler " * 4000 + PASSAGE)]
    assert search(spark, texts, items) == plain_search(texts, items)


def test_long_items_only(spark):
    items = [(1, PASSAGE), (2, PASSAGE)]
    texts = [(1, PASSAGE), (2, "one two three"), (3, None)]
    assert search(spark, texts, items) == plain_search(texts, items)


def test_empty_tables(spark):
    assert search(spark, [], [(1, PASSAGE)]) == []
    assert search(spark, [(1, "a b"), (2, None)], []) == [(1, 2, 0, []), (2, 0, 0, [])]
