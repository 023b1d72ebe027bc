"""Encoding against the public tokenizer library, and exact round trips."""

from __future__ import annotations

import os
import random
import tracemalloc
import weakref

import numpy as np
import pytest
import tiktoken

from rill.llm import bpe, textbatch
from rill.llm.bpe import decode, encode, merge, read_ranks, round_trip
from rill.session import materialize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"])
def test_ids_and_round_trip(documents, odd_texts, name):
    ranks = read_ranks(path(name))
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    signs = ["'", "'s", "'ll", "'re", " ", "  ", "\n", "\t", " ", "a", "the", "ing", "É", "ß", "12", "٣", "!?", "漢字", "🙂", "é", "<|endoftext|>"]
    texts = odd_texts + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for _ in range(500)]
    docs = documents(texts)
    rows = round_trip(docs, path(name)).collect()
    assert sorted(rows) == sorted(decode(materialize(encode(docs, path(name))), path(name)).collect())
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == other.encode_ordinary(text), repr(text)
        assert bytes(r.decoded) == text.encode()


def test_long_pre_token():
    ranks = read_ranks(path("byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    for text in ("ab" * 30_000, "".join(rng.choice("etaoin") for _ in range(40_000)), "a" * 9_999):
        assert merge(text.encode(), ranks) == other.encode_ordinary(text)


def test_empty_table(documents):
    assert encode(documents([]), path("byte_bpe_50k.tiktoken")).count() == 0


def test_memory_for_many_new_pre_tokens():
    """200,000 different words, none a token, are merged within 100 MB, and each as if it came alone."""
    ranks = {bytes([b]): b for b in range(256)} | {b"12": 256, b"34": 257, b"1234": 258}
    merger, pieces = bpe.Merger(ranks), [b"%06d" % i for i in range(200_000)]
    tracemalloc.start()
    ids, sizes = merger(pieces)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000
    ends = sizes.cumsum()
    for i in range(0, len(pieces), 997):
        assert ids[ends[i] - sizes[i]:ends[i]].tolist() == bpe.merge(pieces[i], ranks)


def test_a_worker_keeps_the_tables_of_one_job():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256}
    first = weakref.ref(bpe.encoder("first", ranks))
    assert bpe.encoder("first", ranks) is first()
    textbatch.kept("another job", list)
    assert first() is None
