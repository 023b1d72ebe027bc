"""Byte-level BPE encoding and decoding with a given public vocabulary.

Texts are split into pre-tokens by character class with numpy.  Distinct pre-tokens are merged by a
rank queue: a two-level bitmap of merge ranks, whose buckets hold positions of a linked list.
Find-first-set picks the next rank and stale entries are skipped, so a pre-token of n bytes takes
about n queue steps, however long it is.  Short pre-tokens of a batch share one queue, whose steps are
numpy operations.  A table of fixed size keeps the ids of frequent pre-tokens.

Token ids travel as packed little-endian unsigned 32-bit integers.

Defined cases: a null or empty text has no ids and decodes to zero bytes; equal rows get equal results;
an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import base64
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.textbatch import Texts, chunks, kept, map_batches
from rill.sources.tables import read_table

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHE_SLOTS = 1 << 20
POOL_IDS = 1 << 23
BATCH_BYTES = 1 << 25
MERGED_TOGETHER = 1 << 15
LONG = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file or of a byte-level ``tokenizers`` JSON file."""
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()}


@lru_cache(1)
def _classes() -> np.ndarray:
    """Character class of every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], dtype=np.uint8)
    table[_WHITE_SPACE] = _SPACE
    return table


def pre_tokens(texts: Texts) -> np.ndarray:
    """Byte positions at which pre-tokens start.

    The rules: a run of letters, numbers or other signs takes one plain space before it; the endings
    's 't 're 've 'm 'll 'd stand alone; white space before a word leaves its last character out.
    """
    data = texts.data
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    code = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    kind = _classes()[code]
    n = len(kind)
    new_text = np.zeros(n + 1, dtype=bool)
    new_text[np.searchsorted(at, texts.offsets)] = True
    new_text[n] = True
    opens = new_text.copy()
    opens[1:n] |= kind[1:] != kind[:-1]

    space = kind == _SPACE
    last_space = np.zeros(n, dtype=bool)
    last_space[:-1] = space[:-1] & ~space[1:] & ~new_text[1:n]
    starts = opens[:n] | last_space
    joined = np.zeros(n, dtype=bool)
    joined[1:] = last_space[:-1] & (code[:-1] == 0x20)
    starts &= ~joined

    mark = np.flatnonzero(starts & (code == 0x27))
    mark = mark[mark + 1 < n]
    mark = mark[(kind[mark + 1] == _LETTER) & ~new_text[mark + 1]]
    if len(mark):
        one = code[mark + 1]
        two = np.where((mark + 2 < n) & ~new_text[np.minimum(mark + 2, n)], code[np.minimum(mark + 2, n - 1)], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
        for found, length in ((mark[short], 2), (mark[long], 3)):
            starts[found + 1] = False
            after = found + length
            starts[after[after < n]] = True
    return at[starts]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: always merge the pair of lowest rank, the leftmost of equal ones."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    following = list(range(1, n + 2))
    previous = list(range(-1, n))
    rank_at = [-1] * n
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    top = 0
    get = ranks.get
    for i in range(n - 1):
        r = get(piece[i:i + 2])
        if r is not None:
            rank_at[i] = r
            if r in buckets:
                buckets[r].append(i)
            else:
                buckets[r] = [i]
                words[r >> 8] = words.get(r >> 8, 0) | 1 << (r & 255)
                top |= 1 << (r >> 8)
    while top:
        high = (top & -top).bit_length() - 1
        word = words[high]
        rank = high << 8 | (word & -word).bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            del buckets[rank]
            words[high] = word = word & (word - 1)
            if not word:
                top &= top - 1
        if rank_at[i] != rank:
            continue
        middle = following[i]
        end = following[middle]
        following[i] = end
        rank_at[middle] = -1
        if end < n:
            previous[end] = i
        for left, right in ((i, following[end] if end < n else 0), (previous[i], end)):
            if left < 0:
                continue
            r = get(piece[left:right]) if right else None
            if r is None:
                rank_at[left] = -1
                continue
            rank_at[left] = r
            if r in buckets:
                heappush(buckets[r], left)
            else:
                buckets[r] = [left]
                words[r >> 8] = words.get(r >> 8, 0) | 1 << (r & 255)
                top |= 1 << (r >> 8)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:following[i]]])
        i = following[i]
    return ids


class Merger:
    """Merges many short pre-tokens at once with one shared rank queue."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 20 | right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens, -1 where they do not merge."""
        wanted = left << 20 | right
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[place] == wanted, self.pair_ranks[place], -1)

    def merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens in order, and the number of ids of each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        owner = np.repeat(np.arange(len(pieces)), sizes)
        ends = np.repeat(np.cumsum(sizes), sizes)
        token = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        n = len(token)
        following, previous = np.arange(1, n + 1), np.arange(-1, n - 1)
        previous[np.cumsum(sizes) - sizes] = -1
        rank_at = np.full(n, -1)
        pair = np.flatnonzero(following < ends)
        rank_at[pair] = self.rank_of(token[pair], token[pair + 1])
        buckets: dict[int, list[np.ndarray]] = {}
        words: dict[int, int] = {}
        top = 0

        def push(positions: np.ndarray, ranks: np.ndarray) -> None:
            nonlocal top
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for r, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if r in buckets:
                    buckets[r].append(positions[a:b])
                else:
                    buckets[r] = [positions[a:b]]
                    words[r >> 8] = words.get(r >> 8, 0) | 1 << (r & 255)
                    top |= 1 << (r >> 8)

        start = np.flatnonzero(rank_at >= 0)
        if len(start):
            push(start, rank_at[start])
        while top:
            high = (top & -top).bit_length() - 1
            word = words[high]
            rank = high << 8 | (word & -word).bit_length() - 1
            found = buckets.pop(rank)
            words[high] = word & (word - 1)
            if not words[high]:
                top &= top - 1
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[rank_at[at] == rank]
            if not len(at):
                continue
            if len(at) > 1:
                own = owner[at]
                later = np.flatnonzero(own[1:] == own[:-1]) + 1
                if len(later):  # one merge for each pre-token at a time, the leftmost
                    push(at[later], np.full(len(later), rank))
                    at = np.delete(at, later)
            middle = following[at]
            end = following[middle]
            token[at], token[middle] = rank, -1
            following[at] = end
            rank_at[at] = rank_at[middle] = -1
            more = end < ends[at]
            left, right = at[more], end[more]
            previous[right] = left
            before = previous[at]
            has = before >= 0
            left, right = np.concatenate([left, before[has]]), np.concatenate([right, at[has]])
            if len(left):
                ranks = self.rank_of(token[left], token[right])
                rank_at[left] = ranks
                valid = ranks >= 0
                if valid.any():
                    push(left[valid], ranks[valid])
        alive = token >= 0
        return token[alive], np.bincount(owner[alive], minlength=len(pieces))

    def __call__(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``merge_all``; whole tokens and very long pre-tokens go their own way."""
        known = [[self.ranks[p]] if p in self.ranks else merge(p, self.ranks) if len(p) > LONG else None for p in pieces]
        rest = [p for p, k in zip(pieces, known) if k is None]
        # The queue takes about a kilobyte for each pre-token, so it gets a bounded number at once.
        parts = [self.merge_all(rest[i:i + MERGED_TOGETHER]) for i in range(0, max(len(rest), 1), MERGED_TOGETHER)]
        ids, sizes = map(np.concatenate, zip(*parts))
        if len(sizes) == len(pieces):
            return ids, sizes
        short = np.array([k is None for k in known])
        counts = np.zeros(len(pieces), dtype=np.int64)
        counts[short] = sizes
        counts[~short] = [len(k) for k in known if k is not None]
        out = np.empty(counts.sum(), dtype=np.int64)
        from_short = np.repeat(short, counts)
        out[from_short] = ids
        out[~from_short] = [i for k in known if k is not None for i in k]
        return out, counts


class Encoder:
    """Encodes text columns; keeps the ids of recent pre-tokens in a table of fixed size."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger = Merger(ranks)
        self.keys = np.zeros(CACHE_SLOTS, dtype=np.uint64)
        self.begin = np.zeros(CACHE_SLOTS, dtype=np.int64)
        self.length = np.zeros(CACHE_SLOTS, dtype=np.int64)
        self.pool = np.zeros(POOL_IDS, dtype=np.uint32)
        self.used = 0

    def slots(self, key: np.ndarray) -> np.ndarray:
        return (key >> np.uint64(65 - CACHE_SLOTS.bit_length())).astype(np.int64)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (first row, last row + 1, ids, position of each text's first id) for parts of the column."""
        waiting, size = [], 0
        for part in chunks(column):
            waiting.append(part)
            size += len(part[2].data)
            if size >= BATCH_BYTES:
                yield from self._encode(waiting)
                waiting, size = [], 0
        if waiting:
            yield from self._encode(waiting)

    def _encode(self, parts: list[tuple[int, int, Texts]]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        split, new_keys, new_pieces = [], [], []
        for _, _, texts in parts:
            starts = pre_tokens(texts)
            ends = np.append(starts[1:], len(texts.data))[:len(starts)]
            key = texts.hash_spans(starts, ends)
            split.append((starts, key))
            missing = np.flatnonzero(self.keys[self.slots(key)] != key)
            found, first = np.unique(key[missing], return_index=True)
            sample, raw = missing[first], texts.data.tobytes()
            new_keys.append(found)
            new_pieces += [raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())]
        fresh, first = np.unique(np.concatenate(new_keys), return_index=True)
        ids, sizes = self.merger([new_pieces[i] for i in first.tolist()])
        if self.used + len(ids) > len(self.pool):
            # Ids in use by this batch move to the front; the rest of the table is forgotten.
            keep = [self.slots(key) for _, key in split]
            slot = np.unique(np.concatenate([s[self.keys[s] == key] for s, (_, key) in zip(keep, split)]))
            begin, length = self.begin[slot], self.length[slot]
            at = np.cumsum(length) - length
            kept = self.pool[np.arange(length.sum()) + np.repeat(begin - at, length)]
            keys = self.keys[slot]
            self.keys[:] = 0
            self.keys[slot], self.begin[slot] = keys, at
            self.pool = np.zeros(max(POOL_IDS, len(kept) + len(ids)), dtype=np.uint32)
            self.pool[:len(kept)] = kept
            self.used = len(kept)
        new_begin = self.used + np.cumsum(sizes) - sizes
        self.pool[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        for (first_row, last_row, texts), (starts, key) in zip(parts, split):
            slot = self.slots(key)
            begin, length = self.begin[slot], self.length[slot]
            missing = np.flatnonzero(self.keys[slot] != key)
            place = np.searchsorted(fresh, key[missing])
            begin[missing], length[missing] = new_begin[place], sizes[place]
            before = np.zeros(len(starts) + 1, dtype=np.int64)
            np.cumsum(length, out=before[1:])
            out = self.pool[np.arange(before[-1]) + np.repeat(begin - before[:-1], length)]
            yield first_row, last_row, out, before[np.searchsorted(starts, texts.offsets)]
        slot = self.slots(fresh)
        self.keys[slot], self.begin[slot], self.length[slot] = fresh, new_begin, sizes


def encoder(key: str, ranks: dict[bytes, int]) -> Encoder:
    """The worker's encoder for a vocabulary, kept between tasks."""
    return kept(("encoder", key), lambda: Encoder(ranks))


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows are slices of one array."""
    width = values.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets * width, dtype=np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _encoding(spark: SparkSession, vocabulary: str):
    """A function that turns a batch of ``doc_id`` and text into batches of ``doc_id`` and ids."""
    shared = spark.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batch: pa.RecordBatch):
        work = encoder(vocabulary, shared.value)
        for first, last, ids, offsets in work.encode(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), packed(ids.astype("<u4"), offsets)], names=["doc_id", "ids"])
    return run


def _decoding(spark: SparkSession, vocabulary: str):
    """A function that adds the decoded bytes to a batch of ``doc_id`` and ids."""
    ranks = read_ranks(vocabulary)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = spark.sparkContext.broadcast((np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum([len(t) for t in tokens])))

    def run(batch: pa.RecordBatch):
        table, ends = shared.value
        begins = np.concatenate([[0], ends[:-1]])
        for first, last, packed_ids in chunks(batch.column(1)):
            ids = np.frombuffer(packed_ids.data.tobytes(), dtype="<u4")
            sizes = (ends - begins)[ids]
            before = np.zeros(len(ids) + 1, dtype=np.int64)
            np.cumsum(sizes, out=before[1:])
            text = table[np.arange(before[-1]) + np.repeat(begins[ids] - before[:-1], sizes)]
            rows = slice(first, last)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows], batch.column(1)[rows], packed(text, before[packed_ids.offsets // 4])],
                names=["doc_id", "ids", "decoded"])
    return run


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit)."""
    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), _encoding(docs.sparkSession, vocabulary),
                       "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for.

    Store the ids first if they come straight from ``encode``; ``round_trip`` does both in one pass.
    """
    return map_batches(encoded.select("doc_id", "ids"), _decoding(encoded.sparkSession, vocabulary), "doc_id long, ids binary, decoded binary")


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text and decode its ids: ``doc_id``, ``ids`` and ``decoded``."""
    to_ids, to_bytes = _encoding(docs.sparkSession, vocabulary), _decoding(docs.sparkSession, vocabulary)

    def run(batch: pa.RecordBatch):
        for ids in to_ids(batch):
            yield from to_bytes(ids)

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), run, "doc_id long, ids binary, decoded binary")


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode the whole documents table; digests of ids and of decoded bytes per document."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
