"""Benchmark text in documents, found by a prefix-filtered join of word shingles.

Every run of ten words of a benchmark item is a window; an item with fewer words is one window.  A window can only
stand in a document that holds all its shingles (runs of three words), so one necessary shingle is enough to find it: the
prefix under full containment.  Shingles are ordered by how often they occur in the documents, and each window is looked up by
its rarest one.  Where a document holds that shingle, the window's place follows from it; places that leave the
document are dropped, and the words there are compared with the window.

Documents meet the benchmark's shingles through bitmaps of fixed size, so only places that can match are joined.
All steps are built-in DataFrame functions.

Words are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.

Defined cases: null and empty texts have no words and no hits; an item without words has no window; items that share an id
count once, and those without an id mark words but are neither counted nor listed; documents that
share an id keep a row each; empty tables give no rows or no hits; a very long text stays one row, whose words fit in
memory as an array; extra columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.session import materialize
from rill.sources.tables import read_table

WINDOW = 10
SHINGLE = 3
SLOT_BITS = 16
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN), ""), F.array().cast("array<string>"))


def shingle_at(place: str, size: int) -> Column:
    """Hash of ``size`` words from a place (from 0) on."""
    return F.xxhash64(*[F.get("words", F.col(place) + i) for i in range(size)], F.lit(size))


def bitmap_of(keys: DataFrame) -> Column:
    """A bitmap of fixed size over the 64-bit ``key`` of each row, as a scalar subquery."""
    bits = keys.select(F.shiftrightunsigned("key", 64 - SLOT_BITS).alias("slot"),
                       F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bits"))
    none = keys.sparkSession.range(1 << SLOT_BITS).select(F.col("id").alias("slot"), F.lit(0).cast("long").alias("bits"))
    slots = bits.union(none).groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    return slots.agg(F.array_sort(F.collect_list(F.struct("slot", "bits"))).alias("all")).select("all.bits").scalar()


def in_bitmap(key: Column, bitmap: Column) -> Column:
    """False only for keys that are not in the bitmap's table."""
    word = F.get(bitmap, F.shiftrightunsigned(key, 64 - SLOT_BITS).cast("int"))
    return F.getbit(word, key.bitwiseAND(F.lit(63)).cast("int")) == 1


def shingles(texts: DataFrame, sizes: list[int], first: int = 0) -> DataFrame:
    """A row for each place and shingle size, with ``place`` and ``key``; places count from ``first``."""
    placed = texts.withColumn("place", F.explode(F.sequence(F.lit(first), F.greatest(F.size("words") - min(sizes), F.lit(first)))))
    if len(sizes) == 1:
        return placed.withColumns({"size": F.lit(sizes[0]), "key": shingle_at("place", sizes[0])})
    key = F.coalesce(*[F.when(F.col("size") == size, shingle_at("place", size)) for size in sizes])
    return placed.withColumn("size", F.explode(F.array(*map(F.lit, sizes)))).withColumn("key", key)


def item_windows(items: DataFrame, counts: DataFrame, sizes: list[int]) -> DataFrame:
    """Distinct windows of the items: ``window``, its rarest shingle ``anchor`` and the ``offset`` of that shingle.

    ``items`` has ``words``; ``counts`` has ``key`` and ``n``, the shingle's occurrences in the documents.
    """
    placed = (shingles(items, sizes).where(f"size = least(size(words), {SHINGLE}) and place + size <= size(words)")
              .join(counts, "key", "left"))
    ahead = Window.partitionBy("words").orderBy("place").rowsBetween(0, WINDOW - SHINGLE)
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "place")).over(ahead)
    return (placed.withColumn("rarest", rarest).where(f"place + least(size(words), {WINDOW}) <= size(words)")
            .select("words", F.expr(f"slice(words, place + 1, {WINDOW})").alias("window"),
                    F.col("rarest.key").alias("anchor"), (F.col("rarest.place") - F.col("place")).alias("offset")))


def occurrences(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Rows of ``docs`` (with ``words``) for each place of a window: ``start`` and ``key``, the window's hash.

    Each document also has one row of its own, without a ``start``.
    """
    sizes = sorted({min(SHINGLE, n) for n in lengths})
    anchors, keys = bitmap_of(windows.selectExpr("anchor key")), bitmap_of(windows.select("key"))
    found = shingles(docs, sizes, first=-1).where((F.col("place") < 0) & (F.col("size") == sizes[0]) | (F.col("place") >= 0) & in_bitmap(F.col("key"), anchors))
    ways = F.array(*[F.struct(F.lit(min(SHINGLE, n)).alias("size"), F.lit(offset).alias("offset"), F.lit(n).alias("length"))
                     for n in lengths for offset in range(n - min(SHINGLE, n) + 1)])
    own = F.array(F.struct(F.lit(0).alias("size"), F.lit(0).alias("offset"), F.lit(0).alias("length")))
    tried = (found.withColumn("way", F.explode(F.when(F.col("place") < 0, own).otherwise(ways)))
             .where("place < 0 or way.size = size and place >= way.offset and place - way.offset + way.length <= size(words)")
             .withColumn("start", F.expr("if(place < 0, null, place - way.offset)"))
             .withColumn("window", F.expr("if(place < 0, null, slice(words, start + 1, way.length))"))
             .withColumn("key", F.xxhash64(F.coalesce("window", F.array(F.col("text_hash").cast("string"), F.col("doc_id").cast("string"))))))
    return tried.where(F.col("start").isNull() | in_bitmap(F.col("key"), keys))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document: ``doc_id``, ``n_words``, ``n_hit`` (words in a window's occurrence), ``items`` (sorted ids, null if none)."""
    items = materialize(benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
                        .where("size(words) > 0"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    # At most WINDOW different lengths.
    lengths = sorted(r.length for r in items.selectExpr(f"least(size(words), {WINDOW}) length").distinct().collect())
    if not lengths:
        return texts.select("doc_id", F.size("words").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                            F.lit(None).cast("array<string>").alias("items"))
    sizes = sorted({min(SHINGLE, n) for n in lengths})
    distinct = items.select("words").distinct()
    known = bitmap_of(shingles(distinct, sizes).select("key"))
    counts = shingles(texts.select("words"), sizes).where(in_bitmap(F.col("key"), known)).groupBy("key").agg(F.count("*").alias("n"))
    placed = materialize(item_windows(distinct, counts, sizes))
    windows = materialize(placed.select("window", "anchor", F.xxhash64("window").alias("key")).distinct())

    found = occurrences(texts.withColumn("n_words", F.size("words").cast("long")), windows, lengths)
    exact = windows.selectExpr("key", "window held", "key hit")
    joined = found.select("doc_id", "text_hash", "n_words", "start", "key", "window").join(
        exact, (found["key"] == exact["key"]) & (F.col("window") == F.col("held")), "left")
    span = F.when(F.col("hit").isNotNull(), F.struct("start", (F.col("start") + F.size("window")).alias("end")))
    per_doc = materialize(joined.groupBy("doc_id", "text_hash", "n_words").agg(
        F.count_if(F.col("start").isNull()).alias("rows"), F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_sort(F.collect_set("hit")).alias("hits")))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
                          lambda done, x: F.struct(F.greatest(done["end"], x["end"]).alias("end"),
                                                   (done["n"] + F.greatest(x["end"] - F.greatest(done["end"], x["start"]), F.lit(0))).alias("n")),
                          lambda done: done["n"])

    # Many documents hold the same windows, so items are looked up once for each set of windows.  The result is stored, which
    # lets Spark split the documents that have the same set (most have none) over several tasks.
    named = (placed.select("words", F.xxhash64("window").alias("hit")).distinct().join(items, "words").select("hit", "item_id").distinct())
    lists = materialize(per_doc.where("size(hits) > 0").select("hits").distinct().withColumn("hit", F.explode("hits")).join(named, "hit")
                        .groupBy("hits").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (per_doc.join(lists, "hits", "left").withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "n_words", covered.alias("n_hit"), "items"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and a digest of the items it comes from."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "n_words", "n_hit",
                        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
