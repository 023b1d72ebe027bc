"""How the tokens of two tokenizers line up over the same text.

Tokenizer A is byte-level BPE and gets the text after a space; tokenizer B is a piece model that adds this space itself.  Where
a token of A and a token of B end at the same byte, a group ends.  Tokens that share bytes are linked.

Every distinct text is tokenized once: documents are shuffled by their full text, and what a text adds to the pair
counts is weighted by its copies.  Distinct texts are stored in blocks.  A block lists each linked pair of ids once, so
counting the pairs and bringing the counts back moves one row per block and pair, not one per text and pair.  At the end
the measures are joined to the documents by a digest of the text.

Defined cases: texts that are null, empty, or that a tokenizer does not give back byte by byte have no tokens, and all their
measures are zero; copies share their measures; documents that share an id keep a row each; ids whose best count is shared by
several partners have several best links; a very long text is a block of its own; an empty table gives an empty
result; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rill.llm.bpe import encoder, read_ranks
from rill.llm.textbatch import map_batches
from rill.session import materialize
from rill.sources.tables import read_table

SHIFT = 32
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
AFTER = [",", "|", ";", ""]


class Spelling:
    """The bytes of every id, so that a sequence of ids can be spelled out at once."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bytes, and where each id begins and the last one ends."""
        at = np.zeros(len(ids) + 1, dtype=np.int64)
        np.cumsum(self.sizes[ids], out=at[1:])
        return self.data[np.arange(at[-1]) + np.repeat(self.begins[ids] - at[:-1], self.sizes[ids])].tobytes(), at


class Pieces:
    """The piece model B with the bytes of its ids."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.vocab_size())]
        self.spelling = Spelling([bytes([int(name[3:5], 16)]) if raw else name.replace("▁", " ").encode() for name, raw in names])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the position of each text's first id."""
        found = self.model.encode(texts, num_threads=1)
        first = np.cumsum([0, *map(len, found)])
        return np.fromiter(chain.from_iterable(found), dtype=np.int64, count=int(first[-1])), first


@dataclass
class Aligned:
    """Some texts' measures, their groups written out, and their distinct linked pairs (text, a << SHIFT | b, times)."""

    measures: np.ndarray
    groups: list[bytes]
    text: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def align(texts: list[str], a: np.ndarray, first_a: np.ndarray, b: np.ndarray, first_b: np.ndarray, spell_a: Spelling, spell_b: Spelling,
          numbers: Spelling) -> Aligned:
    """Align the ids ``a`` and ``b`` of the same texts."""
    bytes_a, at_a = spell_a.spell(a)
    bytes_b, at_b = spell_b.spell(b)
    edges_a, edges_b = at_a[first_a].tolist(), at_b[first_b].tolist()
    whole = np.array([bool(t) and bytes_a[i:j] == bytes_b[k:m] == b" " + t.encode() for t, i, j, k, m in
                      zip(texts, edges_a[:-1], edges_a[1:], edges_b[:-1], edges_b[1:])], dtype=bool)
    n_a, n_b = np.diff(first_a) * whole, np.diff(first_b) * whole
    a, b = a[np.repeat(whole, np.diff(first_a))], b[np.repeat(whole, np.diff(first_b))]
    ends_a, ends_b = np.cumsum(spell_a.sizes[a]), np.cumsum(spell_b.sizes[b])
    text_end = np.cumsum(np.diff(edges_a) * whole)

    # Each stretch between two neighbouring token ends lies in one token of A and one of B: that is a link.
    marks = np.zeros(int(text_end[-1]) + 1 if len(text_end) else 1, dtype=np.uint8)
    marks[ends_a] |= 1
    marks[ends_b] |= 2
    ends = np.flatnonzero(marks)
    kind = marks[ends]
    of_a, of_b = kind & 1, kind >> 1
    both = kind == 3
    link_a, link_b = np.cumsum(of_a, dtype=np.int64) - of_a, np.cumsum(of_b, dtype=np.int64) - of_b
    links = np.diff(np.searchsorted(ends, text_end, side="right"), prepend=0)
    text = np.repeat(np.arange(len(texts)), links)
    groups = np.bincount(text[both], minlength=len(texts))

    # Within a group A's ids come first, so an id moves back by the other side's ids in the groups before it.
    group = np.cumsum(both) - both
    group_a, group_b = group[of_a == 1], group[of_b == 1]
    n = int(both.sum())
    a_upto, b_upto = np.cumsum(np.bincount(group_a, minlength=n)), np.cumsum(np.bincount(group_b, minlength=n))
    order = np.empty(len(a) + len(b), dtype=np.int64)
    last = np.isin(ends_b, text_end)
    order[np.arange(len(a)) + np.append(0, b_upto)[group_a]] = a * len(AFTER) + both[of_a == 1]
    order[np.arange(len(b)) + a_upto[group_b] if n else slice(0, 0)] = b * len(AFTER) + np.where(last, 3, 2 * both[of_b == 1])
    written, at = numbers.spell(order)
    edges = at[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
    pairs, place = np.unique(a[link_a] << SHIFT | b[link_b] if len(ends) else np.zeros(0, np.int64), return_inverse=True)
    held, times = np.unique(text * max(len(pairs), 1) + place, return_counts=True)
    text, place = np.divmod(held, max(len(pairs), 1))
    return Aligned(np.stack([n_a, n_b, groups, links], axis=1), [written[i:j] for i, j in zip(edges[:-1], edges[1:])],
                   text, pairs[place], times)


_workers: dict[tuple[str, str], tuple] = {}


def aligner(spark: SparkSession, vocabulary: str, pieces: str):
    """A function that aligns a column of texts, part by part."""
    with open(pieces, "rb") as file:
        shared = spark.sparkContext.broadcast((read_ranks(vocabulary), file.read()))

    def run(column: pa.Array):
        ranks, model = shared.value
        if (vocabulary, pieces) not in _workers:
            tokens = [b""] * (max(ranks.values()) + 1)
            for token, rank in ranks.items():
                tokens[rank] = token
            b = Pieces(model)
            numbers = Spelling([f"{i}{after}".encode() for i in range(max(len(tokens), len(b.spelling.sizes))) for after in AFTER])
            _workers[vocabulary, pieces] = Spelling(tokens), b, numbers
        spell_a, b, numbers = _workers[vocabulary, pieces]
        texts = column.fill_null("").to_pylist()
        for first, last, ids, first_a in encoder(vocabulary, ranks).encode(pa.array([" " + t for t in texts], pa.large_string())):
            part = texts[first:last]
            yield align(part, ids.astype(np.int64), first_a, *b.encode(part), spell_a, b.spelling, numbers)

    return run


def token_groups(docs: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """``doc_id`` and ``groups`` of every document, written as ``a1,a2|b1;a3|b2,b3``."""
    work = aligner(docs.sparkSession, vocabulary, pieces)

    def run(batch: pa.RecordBatch):
        groups = [g.decode() for part in work(batch.column(1)) for g in part.groups]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(groups, pa.string())], names=["doc_id", "groups"])

    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {dict(docs.dtypes)['doc_id']}, groups string")


def blocks(texts: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """Align distinct texts (``digest``, ``copies``, ``text``); one row for each block of texts.

    ``pairs`` are the block's linked pairs and ``documents`` how many documents hold each.  ``links`` has, text after
    text, the place of each of its pairs in ``pairs`` and how often it is linked there; ``n_pairs`` says how many there are.
    """
    work = aligner(texts.sparkSession, vocabulary, pieces)

    def run(batch: pa.RecordBatch):
        parts, groups = [], []
        for part in work(batch.column(2)):
            groups.append([hashlib.sha256(g).hexdigest() if g else "" for g in part.groups])
            part.groups = []
            parts.append(part)
        pairs, place = np.unique(np.concatenate([p.pair for p in parts]), return_inverse=True)
        before = np.cumsum([0, *map(len, groups)])
        text = np.concatenate([p.text + first for p, first in zip(parts, before.tolist())])
        times = np.concatenate([p.times for p in parts])
        copies = batch.column(1).to_numpy()
        documents = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(documents, place, copies[text])
        rows = {
            "block": batch.column(0)[0].as_py(), "digests": batch.column(0).to_pylist(), "groups": list(chain.from_iterable(groups)),
            "measures": np.concatenate([p.measures for p in parts]).ravel(), "n_pairs": np.bincount(text, minlength=batch.num_rows),
            "links": np.stack([place, times]).astype("<i4").tobytes(), "pairs": pairs, "documents": documents}
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in rows.values()], names=list(rows))

    return map_batches(texts.select("digest", "copies", "text"), run, "block string, digests array<string>, groups array<string>, "
                       "measures array<long>, n_pairs array<long>, links binary, pairs array<long>, documents array<long>")


def pair_counts(stored: DataFrame) -> DataFrame:
    """``pair``, ``a_id``, ``b_id``, ``documents`` that hold them linked, and whether that is the most for this ``a_id`` (``best``)."""
    counts = (stored.select(F.inline(F.arrays_zip("pairs", "documents"))).groupBy(F.col("pairs").alias("pair"))
              .agg(F.sum("documents").alias("documents")).withColumn("a_id", F.shiftright("pair", SHIFT).cast("int")))
    # An id of A has at most as many partners as B has ids.
    most = F.max("documents").over(Window.partitionBy("a_id"))
    return counts.select("pair", "a_id", F.expr(f"cast(pair - (cast(a_id as long) << {SHIFT}) as int)").alias("b_id"),
                         "documents", (F.col("documents") == most).alias("best"))


def text_measures(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """``digest`` and all measures of each distinct text."""
    weights = (stored.select("block", F.posexplode("pairs").alias("place", "pair")).join(counts.select("pair", "documents", "best"), "pair")
               .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "documents", "best"))).alias("held"))
               .select("block", "held.documents", "held.best"))
    joined = stored.drop("pairs", "documents").join(weights, "block", "left")

    def run(batch: pa.RecordBatch):
        for row in range(batch.num_rows):
            digests, groups, measures, n_pairs = (batch.column(i)[row].values for i in range(4))
            n_pairs = n_pairs.to_numpy()
            sums = np.zeros((len(n_pairs), 2), dtype=np.int64)
            if n_pairs.any():
                place, times = np.frombuffer(batch.column(4)[row].as_py(), dtype="<i4").reshape(2, -1).astype(np.int64)
                documents, best = (batch.column(i)[row].values.to_numpy(zero_copy_only=False) for i in (5, 6))
                text = np.repeat(np.arange(len(n_pairs)), n_pairs)
                np.add.at(sums[:, 0], text, times * best[place])
                np.add.at(sums[:, 1], text, times * documents[place])
            columns = np.concatenate([measures.to_numpy().reshape(-1, len(MEASURES)), sums], axis=1).T
            yield pa.RecordBatch.from_arrays([digests, *(pa.array(np.ascontiguousarray(c)) for c in columns), groups],
                                             names=["digest", *MEASURES, "n_best", "count_sum", "groups_sha256"])

    return map_batches(joined.select("digests", "groups", "measures", "n_pairs", "links", "documents", "best"), run,
                       "digest string, " + ", ".join(f"{m} long" for m in MEASURES) + ", n_best long, count_sum long, groups_sha256 string")


def aligned_documents(docs: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """``doc_id`` and the alignment measures of every document."""
    keyed = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    stored = materialize(blocks(keyed.select(F.sha2("text", 256).alias("digest"), "copies", "text"), vocabulary, pieces))
    measures = text_measures(stored, materialize(pair_counts(stored)))
    joined = docs.select("doc_id", F.sha2("text", 256).alias("digest")).join(measures, "digest", "left")
    return joined.select("doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in [*MEASURES, "n_best", "count_sum"]),
                         F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_alignment(spark: SparkSession, folder: str, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align the tokens of two public tokenizers over the whole documents table."""
    home = os.environ.get("TOKENIZER_DIR", "")
    return (aligned_documents(read_table(spark, folder, "documents"), vocabulary or os.path.join(home, "byte_bpe_50k.json"),
                              pieces or os.path.join(home, "piece_bpe_32k.model"))
            .withColumn("doc_id", F.col("doc_id").cast("long")))
