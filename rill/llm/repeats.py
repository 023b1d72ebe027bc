"""Removal of long repeated passages with a sparse suffix array, sorted the deep-shallow way.

A passage of ``LENGTH`` bytes that starts at two places must go.  Of every window of that length, the 32-byte
string with the smallest hash is an anchor; equal windows have equal anchors at equal places.  So only
suffixes at anchors that occur twice are sorted, each with the text of its windows on both sides:

1. multikey quicksort orders the suffixes by 8-byte characters down to a shallow depth;
2. blind tries order the groups that still share a prefix, with one full comparison per suffix;
3. common prefixes of neighbours, taken from long to short, together with common text before the anchor,
   tell which windows occur elsewhere.

Equal stretches of text are joined into one row with a count before any text is moved.

Defined cases: a null text counts as empty, and texts under ``LENGTH`` bytes stay whole; every copy of a repeated text
loses the passage; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.textbatch import Texts, chunks, map_batches, mix, whole_groups
from rill.session import discard, materialize
from rill.sources.tables import read_table

LENGTH = 200
ANCHOR = 32
SHALLOW_WORDS = 8
SEGMENT = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)


def anchors(texts: Texts) -> tuple[np.ndarray, ...]:
    """Anchors of all windows: hash, hash of the whole stretch, document, position, and the first and
    last window's distance before the anchor."""
    parts = []
    for base in range(0, max(1, len(texts.data) - LENGTH + 1), SEGMENT):
        data = texts.data[base:base + SEGMENT + LENGTH - 1]
        n = len(data) - LENGTH + 1
        if n <= 0:
            continue
        piece = Texts(data, np.array([0, len(data)]))
        prefix = piece.prefix_hashes()
        at = np.arange(len(data) - ANCHOR + 1)
        value = piece.hash_spans(at, at + ANCHOR, prefix)
        least = value & ~_PLACE | at.astype(np.uint64)
        span, wanted = 1, LENGTH - ANCHOR + 1
        while 2 * span <= wanted:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < wanted:
            least = np.minimum(least[:n], least[wanted - span:wanted - span + n])
        window = np.arange(base, base + n)
        doc = np.searchsorted(texts.offsets, window, side="right") - 1
        valid = np.flatnonzero(window + LENGTH <= texts.offsets[doc + 1])
        if not len(valid):
            continue
        anchor = (least[valid] & _PLACE).astype(np.int64)
        doc = doc[valid]
        new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])))
        first, last = valid[new], valid[np.append(new[1:], len(valid)) - 1]
        anchor, doc = anchor[new], doc[new]
        whole = piece.hash_spans(first, last + LENGTH, prefix) ^ mix((anchor - first).astype(np.uint64))
        parts.append((value[anchor], mix(whole ^ value[anchor]), doc, anchor + base - texts.offsets[doc], anchor - first, anchor - last))
    return tuple(map(np.concatenate, zip(*parts))) if parts else tuple(np.zeros(0, np.int64) for _ in range(6))


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def blind_order(strings: list[bytes]) -> list[int]:
    """Positions of the strings in sorted order.

    The trie's nodes keep only a depth and the next byte of each branch.  A string goes down blindly to any leaf,
    is compared with that leaf's string once, and the length they share says where it branches off.
    """
    byte = lambda s, depth: s[depth] if depth < len(s) else -1
    root: list | tuple = (len(strings[0]) + 1, [0])
    for i, s in enumerate(strings[1:], 1):
        node = root
        while isinstance(node, list):
            node = node[1].get(byte(s, node[0])) or next(iter(node[1].values()))
        other = strings[node[1][0]]
        shared = _common(s, other)
        if shared == len(s) == len(other):
            node[1].append(i)
            continue
        parent, node = None, root
        while isinstance(node, list) and node[0] < shared:
            parent, node = node, node[1][byte(s, node[0])]
        if isinstance(node, list) and node[0] == shared:
            node[1][byte(s, shared)] = (0, [i])
            continue
        split = [shared, {byte(other, shared): node, byte(s, shared): (0, [i])}]
        if parent is None:
            root = split
        else:
            parent[1][byte(s, parent[0])] = split
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            out += node[1]
    return out


def deep_shallow_order(keys: np.ndarray, suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes within each key, and give the prefix length each shares with the one before it."""
    n = len(suffixes)
    width = SHALLOW_WORDS * 8 + LENGTH
    text = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in suffixes), dtype=np.uint8).reshape(n, width)
    words = np.ascontiguousarray(text[:, :SHALLOW_WORDS * 8]).view(">u8")
    order = np.argsort(keys, kind="stable")
    fresh = np.append(True, keys[order][1:] != keys[order][:-1])
    for depth in range(SHALLOW_WORDS):
        group = np.cumsum(fresh)
        tied = np.flatnonzero(np.bincount(group)[group] > 1)
        if not len(tied):
            break
        word = words[order[tied], depth].astype(np.uint64)
        ranked = np.lexsort((word, group[tied]))
        order[tied] = order[tied[ranked]]
        word = word[ranked]
        fresh[tied[1:]] |= word[1:] != word[:-1]
    begins = np.append(np.flatnonzero(fresh), n)
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if b - a > 1:
            own = order[a:b].copy()
            order[a:b] = own[blind_order([suffixes[i] for i in own.tolist()])]
    size = np.fromiter(map(len, suffixes), np.int64, n)[order]
    shared = np.zeros(n, dtype=np.int64)
    for a in range(1, n, 1 << 14):
        b = min(n, a + (1 << 14))
        differ = text[order[a:b]] != text[order[a - 1:b - 1]]
        shared[a:b] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    shared[1:] = np.minimum(shared[1:], np.minimum(size[1:], size[:-1]))
    return order, shared


def repeated_windows(before: list[bytes], shared: list[int]) -> list[list[tuple[int, int]]]:
    """For the sorted suffixes of one anchor, the windows that some other suffix has too.

    ``before`` holds the reversed text before each anchor.  A window is named by its distance before the anchor.
    Suffixes join from the longest shared prefix to the shortest; each newcomer is compared with its
    neighbours by the text before, which share most with it.
    """
    n = len(before)
    found: list[list[tuple[int, int]]] = [[] for _ in range(n)]
    rank = sorted(range(n), key=before.__getitem__)
    place = [0] * n
    for r, i in enumerate(rank):
        place[i] = r
    group = [[place[i]] for i in range(n)]
    owner = list(range(n))

    def root(x: int) -> int:
        while owner[x] != x:
            owner[x] = owner[owner[x]]
            x = owner[x]
        return x

    for i in sorted(range(1, n), key=lambda i: -shared[i]):
        a, b = root(i - 1), root(i)
        if len(group[a]) < len(group[b]):
            a, b = b, a
        least, large = LENGTH - shared[i], group[a]
        for p in group[b]:
            x, at = rank[p], bisect_left(large, p)
            for q in large[max(0, at - 1):at + 1]:
                y = rank[q]
                most = _common(before[x], before[y])
                if most >= least:
                    found[x].append((least, most))
                    found[y].append((least, most))
        group[a] = sorted(large + group[b])
        owner[b] = a
    return found


def _union(spans: list[tuple[int, int]], low: int, high: int) -> list[tuple[int, int]]:
    """Join overlapping or touching integer ranges and clip them."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        a, b = max(a, low), min(b, high)
        if a > b:
            continue
        if out and a <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def _sorted_stretches(stretches: DataFrame) -> DataFrame:
    """Repeated windows of each stretch; rows arrive with equal anchors together."""
    def run(batches):
        for table in whole_groups(batches, ["anchor"]):
            keys = table["anchor"].to_numpy()
            whole, copies, low, high = (table[c].to_pylist() for c in ("whole", "copies", "low", "high"))
            before = [b[::-1] for b in table["before"].to_pylist()]
            order, shared = deep_shallow_order(keys, table["after"].to_pylist())
            edges = np.append(np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])), len(keys)).tolist()
            rows, shared = order.tolist(), shared.tolist()
            out = []
            for a, b in zip(edges, edges[1:]):
                spans = repeated_windows([before[i] for i in rows[a:b]], shared[a:b])
                for i, own in zip(rows[a:b], spans):
                    if copies[i] > 1:  # the suffix itself stands at several places
                        own = [(low[i], high[i])]
                    out += [(whole[i], x, y) for x, y in _union(own, low[i], high[i])]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["whole", "low", "high"])

    return stretches.mapInArrow(run, "whole long, low long, high long")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id`` and byte ranges (``start``, ``end``) covered by passages that also start elsewhere."""
    def find(batch: pa.RecordBatch):
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, last, texts in chunks(batch.column(1)):
            anchor, whole, doc, place, high, low = anchors(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(ids[first:last][doc].astype(np.int64)),
                 pa.array(place << 16 | high << 8 | low)], names=["anchor", "whole", "doc_id", "place"])

    def fetch(batch: pa.RecordBatch):
        for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
            raw, rows = text.as_py().encode(), []
            for w in wanted:
                at, high, low = w["place"] >> 16, w["place"] >> 8 & 255, w["place"] & 255
                rows.append((w["anchor"], w["whole"], w["copies"], low, high, raw[at - high:at], raw[at:at - low + LENGTH]))
            kinds = [pa.int64()] * 5 + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["anchor", "whole", "copies", "low", "high", "before", "after"])

    every = materialize(map_batches(docs, find, "anchor long, whole long, doc_id long, place long"))
    twice = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    some = materialize(every.join(twice, "anchor"))
    discard(every)
    single = some.groupBy("whole").agg(F.min_by(F.struct("anchor", "doc_id", "place"), F.struct("doc_id", "place")).alias("one"),
                                       F.count("*").alias("copies"))
    wanted = (single.select("whole", "copies", "one.*").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "whole", "copies", "place")).alias("wanted")))
    stretches = map_batches(docs.join(wanted, "doc_id").select("text", "wanted"), fetch,
                            "anchor long, whole long, copies long, low long, high long, before binary, after binary")
    windows = _sorted_stretches(stretches.repartition("anchor").sortWithinPartitions("anchor"))
    at = F.shiftright("place", 16)
    return some.join(windows, "whole").select("doc_id", (at - F.col("high")).alias("start"), (at - F.col("low") + LENGTH).alias("end"))


def _with_ranges(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, then the list of ranges to cut out of each text."""
    ranges = repeated_ranges(docs.selectExpr("cast(doc_id as long) doc_id", "text"))
    name = max(docs.columns, key=len) + "_ranges"  # longer than every other name, so it clashes with none
    lists = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias(name))
    return docs.join(lists, "doc_id", "left").select(*docs.columns, name)


def _cut(text: str | None, ranges: list[dict]) -> tuple[bytes, int, int]:
    """What remains of a text in bytes, its length before, and the number of parts cut out."""
    raw = (text or "").encode()
    spans = _union([(r["start"], r["end"] - 1) for r in ranges], 0, len(raw))
    edges = [0, *(e for a, b in spans for e in (a, b + 1)), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])), len(raw), len(spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain."""
    def cut(batch: pa.RecordBatch):
        out = []
        for doc_id, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            kept, size, parts = _cut(text.as_py(), ranges or [])
            out.append((doc_id, size, size - len(kept), parts, kept))
        if out:
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(_with_ranges(docs.selectExpr("cast(doc_id as long) doc_id", "text")), cut,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents with all columns, and repeated passages cut out of ``text``; characters cut in half go too.

    Texts without repeated passages, null ones included, stay as they are.
    """
    at = docs.columns.index("text")

    def cut(batch: pa.RecordBatch):
        texts = [text.as_py() if ranges is None else _cut(text.as_py(), ranges)[0].decode("utf-8", "ignore")
                 for text, ranges in zip(batch.column(at), batch.column(batch.num_columns - 1).to_pylist())]
        columns = batch.columns[:-1]
        columns[at] = pa.array(texts, batch.column(at).type)
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return map_batches(_with_ranges(docs), cut, docs.schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without repeated passages, as counts and a digest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
