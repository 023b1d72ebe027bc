"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random
from collections import Counter

from rill.llm.repeats import blind_order, remove_repeats


def by_hand(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + 200] for r in raw for i in range(len(r) - 199))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - 199):
            if seen[r[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = sum(g and not p for g, p in zip(gone, b"\0" + gone))
        out.append((len(r), sum(gone), spans, bytes(b for b, g in zip(r, gone) if not g)))
    return out


def test_blind_order():
    rng = random.Random(1)
    for _ in range(300):
        strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(1, 30))]
        assert [strings[i] for i in blind_order(strings)] == sorted(strings)


def test_matches_plain_search(documents, odd_texts):
    rng = random.Random(2)
    make = lambda n: "".join(rng.choice(["ab", "c ", "dé", "e", "\n"]) for _ in range(n))
    shared = [make(rng.randint(90, 400)) for _ in range(12)]
    texts = list(odd_texts)
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 5)):
            p = rng.choice(shared)
            a = rng.randint(0, 40)
            parts += [make(rng.randint(0, 120)), p[a:len(p) - rng.randint(0, 40)]]
        texts.append("".join(parts))
    texts += [texts[-1]] * 3 + ["ab" * 400 + "x" + "ab" * 150, "z" * 199, "z" * 200, "y" * 201, "q" * 200]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(documents(texts)).collect()}
    for i, wanted in enumerate(by_hand(texts)):
        assert got[i] == wanted, i


def test_empty_table(documents):
    assert remove_repeats(documents([])).count() == 0
