"""Near-duplicate documents by order MinHash, verified by banded alignment.

A document is a sequence of words, its k-mers are runs of five words, labelled by occurrence.  Each of several
sketches takes the few labelled k-mers with the smallest hashes and keeps them in text order, so two
documents agree on a sketch more often the smaller their edit distance.  Documents that agree on a sketch are
compared with the smallest id among them; a banded alignment of words decides.  Documents that agree on a sketch and
are still in different classes are then compared by the rare two-word runs that they share, each pair across classes
that can be similar.  Connected links form a class.

Exact copies are joined before anything else, so a group of any size costs one comparison.

Defined cases: a text without words is a class of its own; equal texts share a class; an empty table gives
an empty result; extra columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.components import components
from rill.llm.repetition import ngram_hashes
from rill.llm.textbatch import chunks, map_batches, mix, repeated, whole_groups
from rill.session import materialize, ship_package
from rill.sources.tables import read_table

WORDS = 5
SKETCHES = 72
PICKED = 2
SIMILARITY = 0.8
NEIGHBOURS = 16
MARK_BITS = 1024
LEVELS = 6
BLOCK = 4096


def labelled_kmers(keys: np.ndarray, first_word: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-mers with their occurrence number, and each document's first k-mer.

    A document with fewer than ``words`` words has one k-mer, all its words.
    """
    counts = np.diff(first_word)
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(sizes)])
    doc = np.repeat(np.arange(len(counts)), sizes)
    start = first_word[doc] + np.arange(len(doc)) - first[doc]
    grams = ngram_hashes(np.concatenate([keys, np.zeros(words, np.uint64)]), words)[start]
    for d in np.flatnonzero((counts > 0) & (counts < words)).tolist():
        grams[first[d]] = ngram_hashes(keys[first_word[d]:first_word[d + 1]], int(counts[d]))[0]
    own = grams ^ mix(doc.astype(np.uint64) + np.uint64(1))
    again = np.flatnonzero(repeated(own))
    if len(again):
        order = again[np.argsort(own[again], kind="stable")]
        begins = np.flatnonzero(np.append(True, own[order][1:] != own[order][:-1]))
        number = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
        grams[order] += number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(grams), first


def sketches(kmers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of sketch hashes for each document with k-mers."""
    sizes = np.diff(first)
    rows = np.flatnonzero(sizes)
    sizes = sizes[rows]
    doc = np.repeat(np.arange(len(rows)), sizes)
    # Few enough k-mers lie below this bound to sort them, and nearly always at least as many as are picked.
    share = np.minimum((PICKED + 20) / np.maximum(sizes, 1), 1.0)
    bound = np.where(share >= 1, np.uint64(2**64 - 1), (share * 2.0**63).astype(np.uint64) * np.uint64(2))[doc]
    picked = np.minimum(sizes, PICKED)
    begins = np.cumsum(picked) - picked
    place = np.arange(picked.sum()) - np.repeat(begins, picked)
    weight = np.array([pow(0xD1342543DE82EF95, i, 2**64) for i in range(1, PICKED + 1)], dtype=np.uint64)[place]
    out = np.empty((len(rows), SKETCHES), dtype=np.uint64)
    for s in range(SKETCHES):
        value = kmers * np.uint64(2 * s * 0x5851F42D4C957F2D + 0x14057B7EF767814F & 2**64 - 1)
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        low = np.flatnonzero(value <= bound)
        if (np.bincount(doc[low], minlength=len(rows)) < picked).any():
            low = np.arange(len(value))
        order = low[np.lexsort((value[low], doc[low]))]
        starts = np.searchsorted(doc[order], np.arange(len(rows)))
        chosen = np.sort(order[np.repeat(starts, picked) + place])
        out[:, s] = np.add.reduceat(kmers[chosen] * weight, begins) if len(rows) else 0
    return mix(out + np.arange(SKETCHES, dtype=np.uint64))


def word_codes(docs: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the text, its words as 16-bit codes, and its sketches."""
    def run(batch: pa.RecordBatch):
        for first, last, texts in chunks(batch.column(1)):
            starts, ends = texts.words()
            keys = texts.hash_spans(starts, ends)
            first_word = np.searchsorted(starts, texts.offsets)
            kmers, at = labelled_kmers(keys, first_word)
            found = sketches(kmers, at).view(np.int64)
            has = np.diff(at) > 0
            raw = memoryview(np.ascontiguousarray(texts.data))
            digest = [hashlib.md5(raw[a:b]).digest() for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
            codes = (keys >> np.uint64(48)).astype("<u2")
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first), pa.array(digest, pa.binary()),
                pa.array([codes[a:b].tobytes() for a, b in zip(first_word[:-1].tolist(), first_word[1:].tolist())], pa.binary()),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(has)]).astype(np.int32) * SKETCHES, pa.array(found.ravel())),
            ], names=["doc_id", "digest", "codes", "sketches"])

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), run,
                       "doc_id long, digest binary, codes binary, sketches array<long>")


def distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Edit distance of two sequences, or ``most + 1`` if it is larger; the band widens while it has to."""
    n = min(len(a), len(b))
    same = a[:n] == b[:n]
    head = n if same.all() else int(same.argmin())
    a, b = a[head:], b[head:]
    n = min(len(a), len(b))
    same = a[len(a) - n:][::-1] == b[len(b) - n:][::-1]
    tail = n if same.all() else int(same.argmin())
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if len(a) > len(b):
        a, b = b, a
    longest = len(b)
    if not len(a):
        return min(longest, most + 1)
    values = np.unique(np.concatenate([a, b]))
    common = np.minimum(np.bincount(np.searchsorted(values, a), minlength=len(values)),
                        np.bincount(np.searchsorted(values, b), minlength=len(values))).sum()
    if longest - common > most:
        return most + 1
    band = max(64, len(b) - len(a))
    while True:
        band = min(band, most)
        found = _banded(a, b, band)
        if found <= band or band == most:
            return min(found, most + 1)
        band *= 2


def _banded(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Edit distance over paths that stay within ``band`` of the diagonal, or ``band + 1`` if it is larger.

    A column of the alignment table is kept as two integers, whose bits say where the distance rises and falls from
    row to row (Myers 1999, Hyyrö 2003).  Bit 0 is row ``column - band``, so memory follows the band, not the texts.
    """
    n, m = len(a), len(b)
    if abs(n - m) > band:
        return band + 1
    full = (1 << 2 * band + 1) - 1
    rises, falls = full >> band + 1 << band + 1, 0
    end, edits = n - m + band, max(n - m, 0)
    rows, places = a.tolist(), {}
    for row, word in enumerate(rows[:band], 1):
        places[word] = (-band, places.get(word, (0, 0))[1] | 1 << row + band)
    for column, word in enumerate(b.tolist(), 1):
        low = column - band
        if column + band <= n:
            new = rows[column + band - 1]
            since, bits = places.get(new, (low, 0))
            places[new] = (low, bits >> low - since | 1 << 2 * band)
        since, bits = places.get(word, (low, 0))
        equal = bits >> low - since
        rises, falls = rises >> 1 | 1 << 2 * band, falls >> 1
        level = ((equal & rises) + rises ^ rises | equal | falls) & full
        if not level >> end & 1:
            edits += 1
            if edits > band:
                return edits
        right = (falls | full & ~(level | rises)) << 1 | 1
        rises, falls = ((level & rises) << 1 | ~(level | right)) & full, right & level
    return edits


def verified(pairs: DataFrame) -> DataFrame:
    """Keep pairs (``a``, ``b``, ``codes_a``, ``codes_b``) whose word alignment reaches the similarity."""
    def run(batch: pa.RecordBatch):
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_py(), dtype="<u2").astype(np.int32) for v in (x, y))
            most = int((1 - SIMILARITY) * max(len(x), len(y)) + 1e-9)
            keep.append(distance(x, y, most) <= most)
        mask = pa.array(keep, pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(mask), batch.column(1).filter(mask)], names=["a", "b"])

    return map_batches(pairs.select("a", "b", "codes_a", "codes_b"), run, "a long, b long")


def marks(codes: list[np.ndarray]) -> np.ndarray:
    """Bits for each document that say which hashed words it has at least once, twice and so on, up to ``LEVELS`` times.

    An edit takes away one word at most and adds one at most, so it clears one bit at most and sets one at most.
    """
    word = mix(np.concatenate(codes).astype(np.uint64)).astype(np.int64) & MARK_BITS - 1
    doc = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    held = np.bincount(doc * MARK_BITS + word, minlength=len(codes) * MARK_BITS).reshape(-1, MARK_BITS)
    return np.packbits(np.hstack([held >= level for level in range(1, LEVELS + 1)]), axis=1)


def maybe_alike(mark: np.ndarray, a: np.ndarray, b: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """Numbers of the pairs (rows ``a`` and ``b`` of the marks, as 64-bit numbers) that ``edits`` may turn into one another."""
    left = np.arange(len(a))
    for part in (mark[:, :MARK_BITS // 64], mark):  # most pairs differ enough in the first level
        x, y = part[a[left]], part[b[left]]
        gone, new = (np.bitwise_count(bits).sum(axis=1, dtype=np.int64) for bits in (x & ~y, y & ~x))
        left = left[np.maximum(gone, new) <= edits[left]]
    return left


def rare_runs(docs: DataFrame) -> DataFrame:
    """For each document, the runs of two words (``runs``) by which similar documents of different classes must meet.

    ``docs`` has ``doc_id``, ``class_id`` and ``codes``.  An edit changes at most two of a document's runs, so two similar
    documents of ``size`` words or more have ``0.6 * size - 1`` runs in common.  Of each document's runs, sorted in any common
    order, all but that many less one are therefore enough.  Runs found in the fewest documents come first, so those of common
    passages are not needed.
    """
    def run(batch: pa.RecordBatch):
        codes = [np.frombuffer(v.as_py(), dtype="<u2") for v in batch.column(2)]
        size = np.array([len(c) for c in codes], dtype=np.int64)
        common = np.ceil((2 * SIMILARITY - 1) * size - 1 - 1e-6).astype(np.int64)
        if len(codes):
            runs, first = labelled_kmers(mix(np.concatenate(codes).astype(np.uint64)), np.concatenate([[0], np.cumsum(size)]), 2)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(size), pa.array(1 - common),
                pa.ListArray.from_arrays(first.astype(np.int32), pa.array(runs.view(np.int64))),
            ], names=["doc_id", "class_id", "size", "spare", "runs"])

    def marked(batch: pa.RecordBatch):
        if len(batch):
            bits = marks([np.frombuffer(v.as_py(), dtype="<u2") for v in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([b.tobytes() for b in bits], pa.binary())], names=["doc_id", "mark"])

    table = map_batches(docs.select("doc_id", "class_id", "codes"), run,
                        "doc_id long, class_id long, size long, spare long, runs array<long>")
    same, own = Window.partitionBy("run"), Window.partitionBy("doc_id")
    # Runs of a single class come before all others; they need no row to be counted.
    return (table.withColumn("run", F.explode("runs")).drop("runs")
            .withColumns({"spread": F.count("*").over(same), "low": F.min("class_id").over(same), "high": F.max("class_id").over(same)})
            .where("low < high").drop("low", "high")
            .withColumn("after", F.count("*").over(own) - F.row_number().over(own.orderBy("spread", "run")))
            .where("after + spare >= 0")
            .groupBy("doc_id", "class_id", "size").agg(F.collect_list(F.struct("run", F.expr(f"cast(ceil(spread / {BLOCK}) as int) blocks"))).alias("runs"))
            .join(map_batches(docs.select("doc_id", "codes"), marked, "doc_id long, mark binary"), "doc_id"))


def similar(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose documents are alike, stored."""
    # Stored pairs have a known size, so the words are not shuffled for a few of them.
    pairs = materialize(pairs)
    return materialize(verified(pairs.join(words.toDF("a", "codes_a"), "a").join(words.toDF("b", "codes_b"), "b")))


def meeting(held: DataFrame, most: int | None = None) -> DataFrame:
    """Pairs (``a``, ``b``) of documents of different classes that have a run in common and may be alike.

    Lengths and marks rule out most pairs, and those are never rows of a table.  With ``most``, a document meets only that many
    neighbours in each run.  Documents with a very common run are dealt into blocks, and each pair of blocks is a task's work of
    its own, so no task holds more than two blocks at once.
    """
    def run(batches):
        for group in whole_groups(batches, ["run", "low", "high"]):
            doc, kind, size, block, at, low, high = (group[c].to_numpy() for c in ("doc_id", "class_id", "size", "block", "run", "low", "high"))
            mark = np.frombuffer(b"".join(group["mark"].to_pylist()), dtype=np.uint64).reshape(len(doc), -1)
            new = np.append(True, (np.diff(at) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0))
            place = np.arange(len(doc)) - np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))
            rows, found, n = np.arange(len(doc)), [], 0
            for step in range(1, min(int(place.max()), most or len(doc)) + 1):
                rows = rows[place[rows] >= step]
                a, b = rows, rows - step
                longest = np.maximum(size[a], size[b])
                edits = ((1 - SIMILARITY) * longest + 1e-9).astype(np.int64)
                maybe = (kind[a] != kind[b]) & (longest - np.minimum(size[a], size[b]) <= edits) & ((low[a] == high[a]) | (block[a] != block[b]))
                a, b, edits = a[maybe], b[maybe], edits[maybe]
                near = maybe_alike(mark, a, b, edits)
                found.append(np.stack([np.maximum(doc[a], doc[b])[near], np.minimum(doc[a], doc[b])[near]]))
                n += found[-1].shape[1]
                if n > 1 << 20:
                    yield _pairs(found)
                    found, n = [], 0
            if n:
                yield _pairs(found)

    ship_package(held.sparkSession)
    dealt = held.withColumn("block", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)"))
    other = F.col("block") if most else F.explode(F.expr("sequence(0, blocks - 1)"))
    dealt = (dealt.withColumn("other", other)
             .selectExpr("run", "least(block, other) low", "greatest(block, other) high", "block", "doc_id", "class_id", "size", "mark"))
    return (dealt.repartition("run", "low", "high").sortWithinPartitions("run", "low", "high", "doc_id")
            .mapInArrow(run, "a long, b long").distinct())


def _pairs(found: list[np.ndarray]) -> pa.RecordBatch:
    a, b = np.unique(np.concatenate(found, axis=1), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def across(docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all similar documents of different classes.

    Neighbours in a run are compared first.  That joins most classes of a large group of near copies, so that few pairs are left
    for the second step, which compares every pair across the remaining classes.
    """
    def each_run(held: DataFrame) -> DataFrame:
        return held.select("doc_id", "class_id", "size", "mark", F.inline("runs"))

    held, words = materialize(rare_runs(docs)), docs.select("doc_id", "codes")
    links = docs.selectExpr("doc_id a", "class_id b").union(similar(meeting(each_run(held), NEIGHBOURS), words))
    classes = materialize(components(links))
    held = (held.drop("class_id").join(classes.toDF("doc_id", "class_id"), "doc_id", "left")
            .withColumn("class_id", F.coalesce("class_id", "doc_id")))
    return links.union(similar(meeting(each_run(held)), words))


def linked(keyed: DataFrame, words: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect similar documents with a common ``key``.

    A bucket's documents are first compared with its smallest id.  Where the others are still in several classes, they
    are then compared by the rare runs of words that they share.
    """
    same = Window.partitionBy("key")
    shared = (keyed.select("key", "doc_id", F.min("doc_id").over(same).alias("first"), F.max("doc_id").over(same).alias("last"))
              .where("first < last"))
    # One row for each document, so classes are joined once for it and not once for each of its keys.
    met = materialize(shared.groupBy("doc_id").agg(F.collect_list("key").alias("keys"), F.collect_set("first").alias("firsts")))
    # Most documents share no key; the words of the others are set apart once, so later joins move only those.
    words = materialize(words.join(met.select("doc_id"), "doc_id", "left_semi"))
    pairs = met.select(F.col("doc_id").alias("a"), F.explode("firsts").alias("b")).where("a > b")
    classes = materialize(components(similar(pairs, words)))
    # The smallest id has met its whole bucket, so only pairs of the others are left.
    parted = (met.select("doc_id", "keys").join(classes.toDF("doc_id", "class_id"), "doc_id", "left")
              .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.explode("keys").alias("key"))
              .withColumn("first", F.min("doc_id").over(same)).where("doc_id > first")
              .withColumns({"low": F.min("class_id").over(same), "high": F.max("class_id").over(same)})
              .where("low < high").select("doc_id", "class_id").distinct())
    open_docs = materialize(materialize(parted).join(words, "doc_id"))
    return classes.toDF("a", "b").union(across(open_docs)).where("a <> b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of the document's class."""
    table = materialize(word_codes(docs))
    copies = table.where("length(codes) > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    member = materialize(table.select("doc_id", "digest", F.length("codes").alias("size")).join(copies, "digest", "left")
                         .selectExpr("doc_id", "if(size > 0, first, doc_id) first"))
    alone = table.join(member.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    classes = components(linked(alone.select("doc_id", F.explode("sketches").alias("key")), table.select("doc_id", "codes")))
    return (member.join(classes, member["first"] == classes["member"], "left")
            .select("doc_id", F.coalesce("component", "first").alias("class_id")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
