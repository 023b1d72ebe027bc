"""Repetition counts against a plain Python count."""

from __future__ import annotations

import random
import re
from collections import Counter

from rill.llm.repetition import repetition_report


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(grams)
    inside = {i + j for i, g in enumerate(grams) if seen[g] > 1 for j in range(8)}
    lines, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in lines
            lines.add(line)
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside), failed)


def test_counts_match(documents, odd_texts):
    rng = random.Random(5)
    pool = ["da", "ré", "mi#", "fa", "so", "la", "ti", "日本"]
    texts = odd_texts + ["".join(rng.choice(pool) + rng.choice([" ", " ", "\n", "\t"]) for _ in range(rng.randint(1, 300)))
                         for _ in range(60)]
    texts += texts[-3:]
    got = {r.doc_id: r for r in repetition_report(documents(texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == by_hand(text), repr(text)
        assert not (r.base_failed and r.kept)


def test_clean_kept_and_loops_rejected(documents):
    rng = random.Random(1)
    clean = " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400))
    got = {r.doc_id: r.kept for r in repetition_report(documents([clean, clean[:600] * 5, None])).collect()}
    assert got == {0: True, 1: False, 2: False}


def test_empty_table(documents):
    assert repetition_report(documents([])).count() == 0
