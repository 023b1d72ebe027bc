"""Packing: every token once, no gaps, and close to the smallest possible number of sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from rill.llm.packing import pack_documents, plan


def test_plan_uses_every_document_and_little_room():
    rng = random.Random(2)
    for pick in (lambda: rng.randint(1, 2048), lambda: min(2048, int(rng.lognormvariate(6, 1)) + 1), lambda: rng.choice([1, 700, 1025]),
                 lambda: 2, lambda: rng.randint(900, 1100)):
        lengths = [pick() for _ in range(20_000)]
        runs = plan(Counter(lengths), 2048)
        used = Counter()
        for run in runs:
            assert run.count > 0 and sum(n * c for n, c in run.contents) + run.free == 2048 and run.free >= 0
            for n, c in run.contents:
                used[n] += c * run.count
        assert used == Counter(lengths)
        big = sum(n > 1024 for n in lengths)
        least = max(-(-sum(lengths) // 2048), big)
        assert sum(r.count for r in runs) <= 1.02 * least + 1 or min(lengths) >= 700


def test_sequences(documents, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(8)
    texts = odd_texts + [" ".join(rng.choice(["stone", "river", "Ünder", "42", "!"]) for _ in range(rng.randint(0, 900))) for _ in range(80)]
    texts += [texts[-1]] * 5
    rows = pack_documents(documents(texts), path, 256).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for k, (piece, start, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, start) == (k, at) and (k == 0 or length == 256)
            assert crc == zlib.crc32(np.array(ids[at:at + length], "<u4").tobytes())
            at += length
        assert at == len(ids)


def test_empty_table(documents):
    assert pack_documents(documents([])).count() == 0
