"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

Terms are words and word beginnings that a bounded sample of labelled documents ties to one class.  The
examples' vectors lie in an inverted index whose blocks carry their largest weight, so a search skips
blocks that cannot reach the best examples found so far and still gives exact results.  The nearest
examples vote by similarity; votes are weighted so that the score follows the share of each class in
all labelled documents, not in the sample.

Defined cases: a null or empty text, and one without any term, gets the share of toxic documents among
examples without terms, and no evidence; equal texts get equal results; without labels all scores are 0;
an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.textbatch import KeySet, Texts, chunks, map_batches, sample_where
from rill.sources.tables import read_table

BLOCK = 64
BEGINNINGS = (4, 5)
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every word and word beginning of lower-case texts."""
    starts, ends = texts.words(_BETWEEN)
    doc, prefix = texts.document_of(starts), texts.prefix_hashes()
    docs, keys = [doc], [texts.hash_spans(starts, ends, prefix)]
    for n in BEGINNINGS:
        longer = ends - starts > n
        docs.append(doc[longer])
        keys.append(texts.hash_spans(starts[longer], starts[longer] + n, prefix) ^ np.uint64(n))
    return np.concatenate(docs), np.concatenate(keys)


class Index:
    """Inverted index of unit vectors with the largest weight of every block of a term's postings."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, n_terms: int, size: int):
        order = np.lexsort((rows, columns))
        self.rows, self.weights, self.size = rows[order], weights[order], size
        self.begin = np.searchsorted(columns[order], np.arange(n_terms + 1))
        # Blocks cover fixed ranges of examples, so their bounds of several terms can be added up.
        self.blocks = -(-size // BLOCK)
        self.most = np.zeros((n_terms, self.blocks))
        np.maximum.at(self.most, (columns, rows // BLOCK), weights)

    def search(self, columns: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine over 0, and these cosines; ties go to the smaller number."""
        bound = weights @ self.most[columns]
        order = np.argsort(-bound, kind="stable")
        best_rows, best = np.zeros(0, np.int64), np.zeros(0)
        done, step = 0, 4
        while done < len(order):
            floor = best[-1] if len(best) == k else 0.0
            block = order[done:done + step]
            block = block[(bound[block] > 0) & (bound[block] >= floor - 1e-12)]
            if not len(block):
                break
            wanted = np.zeros(self.blocks, dtype=bool)
            wanted[block] = True
            total = np.zeros(self.size)
            for c, w in zip(columns.tolist(), weights.tolist()):
                a, b = self.begin[c], self.begin[c + 1]
                rows = self.rows[a:b]
                take = wanted[rows // BLOCK]
                total[rows[take]] += w * self.weights[a:b][take]
            rows = np.flatnonzero(total)
            rows, score = np.concatenate([best_rows, rows]), np.concatenate([best, total[rows]])
            keep = np.lexsort((rows, -np.round(score, 12)))[:k]
            best_rows, best = rows[keep], score[keep]
            done += step
            step *= 4
        return best_rows, best


@dataclass
class Model:
    """Terms with their inverse document frequencies, and the labelled examples."""

    keys: np.ndarray
    idf: np.ndarray
    index: Index
    example_ids: np.ndarray
    toxic: np.ndarray
    vote: np.ndarray
    otherwise: float


def vectors(docs: np.ndarray, columns: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit TF-IDF vectors from term occurrences: document, term and weight of each entry."""
    pair, count = np.unique(docs * len(idf) + columns, return_counts=True)
    doc, column = np.divmod(pair, len(idf))
    weight = (1 + np.log(count)) * idf[column]
    norm = np.sqrt(np.bincount(doc, weights=weight ** 2))
    return doc, column, weight / norm[doc]


def _lower(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column)


def learn(docs: DataFrame, labels: DataFrame, examples_per_class: int = 2000, max_terms: int = 1000,
          least_evidence: float = 40.0) -> Model | None:
    """Choose terms and examples from about ``examples_per_class`` documents of each class.

    A term needs a chi-square statistic of at least ``least_evidence``.  Document frequencies are
    counted over all of ``docs``.  Only rows of ``labels`` teach anything.
    """
    marks = labels.where("toxic in (0, 1)").selectExpr("cast(doc_id as long) doc_id", "cast(toxic as int) toxic")
    counts = {r.toxic: r["count"] for r in marks.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    wanted = F.lit(False)
    for toxic, count in counts.items():
        wanted |= (F.col("toxic") == toxic) & sample_where("doc_id", f"{examples_per_class} / {count}D")
    # The sample has a few thousand short rows, whatever the number of documents.
    sample = docs.selectExpr("cast(doc_id as long) doc_id", "text").join(F.broadcast(marks.where(wanted)), "doc_id").toArrow()
    if not len(sample):
        return None
    toxic = sample["toxic"].to_numpy()
    doc, key = [], []
    for first, _, texts in chunks(_lower(sample["text"])):
        d, k = terms(texts)
        doc.append(d + first)
        key.append(k)
    doc, key = np.concatenate(doc), np.concatenate(key)
    order = np.lexsort((doc, key))
    doc, key = doc[order], key[order]
    once = np.ones(len(key), dtype=bool)
    once[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    found, place = np.unique(key[once], return_inverse=True)
    with_toxic = np.bincount(place, weights=toxic[doc[once]], minlength=len(found))
    with_any = np.bincount(place, minlength=len(found))
    n, positive = len(toxic), toxic.sum()
    expected = with_any * positive / n
    spread = expected * (1 - positive / n) * (1 - with_any / n)
    evidence = np.where(spread > 0, (with_toxic - expected) ** 2 / np.maximum(spread, 1e-9), 0)
    chosen = np.argsort(-evidence, kind="stable")[:max_terms]
    keys = np.sort(found[chosen[evidence[chosen] >= least_evidence]])
    if not len(keys):
        return None
    total, frequency = document_frequencies(docs, keys)
    idf = np.log((1 + total) / (1 + frequency)) + 1
    column = KeySet(keys).find(key)
    inside = column < len(keys)
    rows, columns, weights = vectors(doc[inside], column[inside], idf)
    vote = np.where(toxic == 1, counts[1] / max(positive, 1), counts[0] / max(n - positive, 1))
    bare = np.ones(n, dtype=bool)
    bare[rows] = False
    otherwise = float((vote * toxic)[bare].sum() / max(vote[bare].sum(), 1e-9))
    return Model(keys, idf, Index(rows, columns, weights, len(keys), n), sample["doc_id"].to_numpy(), toxic, vote, otherwise)


def document_frequencies(docs: DataFrame, keys: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of documents, and how many of them hold each term."""
    def count(batch: pa.RecordBatch):
        known, seen = KeySet(keys), np.zeros(len(keys) + 1, dtype=np.int64)
        for _, _, texts in chunks(_lower(batch.column(0))):
            doc, key = terms(texts)
            column = known.find(key)
            inside = column < len(keys)
            pair = np.unique(doc[inside] * len(keys) + column[inside])
            seen[:-1] += np.bincount(pair % len(keys), minlength=len(keys))
        seen[-1] = batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], names=["term", "n"])

    out = np.zeros(len(keys) + 1, dtype=np.int64)
    for r in map_batches(docs.select("text"), count, "term long, n long").groupBy("term").sum("n").collect():
        out[r.term] = r[1]
    return int(out[-1]), out[:-1]


def score(docs: DataFrame, model: Model | None, neighbours: int = 15, doubt: float = 0.05) -> DataFrame:
    """``doc_id``, ``score`` and the ids of the nearest examples (``evidence``).

    ``doubt`` is the similarity that a vote of the score without evidence counts for.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch):
        model = shared.value
        known = KeySet(model.keys) if model else None
        for first, last, texts in chunks(_lower(batch.column(1))):
            result = np.full(len(texts), model.otherwise if model else 0.0)
            evidence = [[] for _ in range(len(texts))]
            if model:
                doc, key = terms(texts)
                column = known.find(key)
                inside = column < len(model.keys)
                doc, column, weight = vectors(doc[inside], column[inside], model.idf)
                cuts = np.searchsorted(doc, np.arange(len(texts) + 1))
                for i in np.unique(doc).tolist():
                    own = slice(cuts[i], cuts[i + 1])
                    rows, near = model.index.search(column[own], weight[own], neighbours)
                    votes = near * model.vote[rows]
                    base = doubt * model.vote.mean()
                    result[i] = ((votes * model.toxic[rows]).sum() + base * model.otherwise) / (votes.sum() + base)
                    evidence[i] = model.example_ids[rows].tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(np.clip(result, 0, 1)), pa.array(evidence, pa.list_(pa.int64()))],
                names=["doc_id", "score", "evidence"])

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), run,
                       "doc_id long, score double, evidence array<long>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the labels is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = "pmod(crc32(cast(doc_id as string)), 5) = 0"
    model = learn(docs, labels.where(f"not ({held_out})"))
    return score(docs, model).selectExpr("doc_id", f"{held_out} held_out", "score", "cast(score >= 0.5 as int) predicted", "evidence")
