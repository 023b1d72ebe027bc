"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  The probability of a
word is the sum over all ways to cut it into pieces, which a forward algorithm gives; a text's
probability is the product over its words.  Piece probabilities come from a bounded sample of labelled
texts by expectation-maximisation with the same algorithm.

Defined cases: a null text, or one without a letter, gets ``und`` and score 0, as do all texts if nothing was
learned; equal texts get equal results; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.bpe import read_ranks
from rill.llm.textbatch import HashTable, KeySet, Texts, chunks, keep_texts, kept, map_batches, sample_where
from rill.sources.tables import read_table

UNKNOWN = "und"
PIECE_BYTES = 8
BLOCK_BYTES = 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def _texts(pieces: list[bytes]) -> Texts:
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    return Texts(data, np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64))


class Pieces:
    """The vocabulary's pieces of at most ``PIECE_BYTES`` bytes, found by hash."""

    def __init__(self, tokens: list[bytes]):
        texts = _texts(sorted({t for t in tokens if len(t) <= PIECE_BYTES} | {bytes([b]) for b in range(256)}))
        self.index = KeySet(texts.hash_spans(texts.offsets[:-1], texts.offsets[1:]))

    def __len__(self) -> int:
        return len(self.index.keys)

    def spans(self, texts: Texts, starts: np.ndarray, length: int) -> dict[tuple[int, int], np.ndarray]:
        """Piece index of every span (from, to) of equally long words; the number of pieces where there is none."""
        prefix = texts.prefix_hashes()
        return {(a, b): self.index.find(texts.hash_spans(starts + a, starts + b, prefix))
                for b in range(1, length + 1) for a in range(max(0, b - PIECE_BYTES), b)}


def _blocks(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words longer than ``BLOCK_BYTES`` into blocks: word number, start and end of each."""
    counts = -(-(ends - starts) // BLOCK_BYTES)
    word = np.repeat(np.arange(len(starts)), counts)
    begin = starts[word] + BLOCK_BYTES * (np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts))
    return word, begin, np.minimum(begin + BLOCK_BYTES, ends[word])


def _forward(spans: dict[tuple[int, int], np.ndarray], length: int, chance: np.ndarray) -> list[np.ndarray]:
    """Probability of each word's first 0, 1, ... bytes in every language, over all segmentations."""
    n = len(spans[0, 1])
    alpha = [np.ones((n, chance.shape[1]))]
    for b in range(1, length + 1):
        alpha.append(sum(alpha[a] * chance[spans[a, b]] for a in range(max(0, b - PIECE_BYTES), b)))
    return alpha


def log_chances(texts: Texts, starts: np.ndarray, ends: np.ndarray, pieces: Pieces, chance: np.ndarray) -> np.ndarray:
    """Log probability of each word in every language."""
    word, begin, end = _blocks(starts, ends)
    out = np.zeros((len(starts), chance.shape[1]))
    for length in np.unique(end - begin).tolist():
        at = np.flatnonzero(end - begin == length)
        value = np.log(_forward(pieces.spans(texts, begin[at], length), length, chance)[-1])
        np.add.at(out, word[at], value)
    return out


@dataclass
class Model:
    """Piece probabilities of every language; the last row, for no piece, is zero."""

    languages: list[str]
    tokens: list[bytes]
    chance: np.ndarray


def fit(sample: dict[str, pa.ChunkedArray], tokens: list[bytes], rounds: int = 2) -> Model:
    """Estimate piece probabilities of each language from its sample texts."""
    pieces = Pieces(tokens)
    languages = sorted(sample)
    chance = np.zeros((len(pieces) + 1, len(languages)))
    for column, language in enumerate(languages):
        counts: dict[bytes, int] = {}
        for text in sample[language].to_pylist():
            for word in (text or "").encode().split():
                counts[word] = counts.get(word, 0) + 1
        texts = _texts(list(counts))
        weight = np.array(list(counts.values()), dtype=np.float64)
        word, begin, end = _blocks(texts.offsets[:-1], texts.offsets[1:])
        groups = []
        for length in np.unique(end - begin).tolist():
            at = np.flatnonzero(end - begin == length)
            groups.append((length, weight[word[at]], pieces.spans(texts, begin[at], length)))
        own = np.ones((len(pieces) + 1, 1))
        own[-1] = 0
        own /= own.sum()
        for _ in range(rounds):
            expected = np.zeros(len(pieces) + 1)
            for length, weights, spans in groups:
                alpha = _forward(spans, length, own)
                beta = [np.ones((len(weights), 1))]
                for a in range(length - 1, -1, -1):
                    beta.insert(0, sum(own[spans[a, b]] * beta[b - a - 1] for b in range(a + 1, min(length, a + PIECE_BYTES) + 1)))
                for (a, b), piece in spans.items():
                    share = alpha[a] * own[piece] * beta[b] / alpha[-1]
                    expected += np.bincount(piece, weights=share[:, 0] * weights, minlength=len(expected))
            own[:-1, 0] = expected[:-1] + 0.05
            own /= own.sum()
        chance[:, column] = own[:, 0]
    return Model(languages, tokens, chance)


def learn(docs: DataFrame, vocabulary: str, texts_per_language: int = 400) -> Model:
    """Fit on about ``texts_per_language`` whole texts of each value of ``lang``."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    tokens = sorted(read_ranks(vocabulary))
    if not counts:
        return Model([], tokens, np.zeros((1, 0)))
    wanted = F.lit(False)
    for language, count in counts.items():
        wanted |= (F.col("lang") == language) & sample_where("doc_id", f"{texts_per_language} / {count}D")
    table = known.where(wanted).select("lang", "text").toArrow()
    sample = {}
    for language in counts:
        texts = table.filter(pa.compute.equal(table["lang"], language))["text"]
        if sum(map(len, texts.to_pylist())):
            sample[language] = texts
    return fit(sample, tokens)


def best_languages(texts: Texts, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Most likely language of each text, and its share of the total probability."""
    pieces, known = kept(("language", hash(model.chance.tobytes())), lambda: (Pieces(model.tokens), HashTable(len(model.languages))))
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    letters = texts.count(_LETTER[texts.data]) > 0
    for i in np.flatnonzero(~letters & (texts.count(texts.data >= 0x80) > 0)).tolist():
        raw = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes()
        letters[i] = any(map(str.isalpha, raw.decode("utf-8", "replace")))
    best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
    if model.languages and len(texts.data):
        starts, ends = texts.words()
        value = known.lookup(texts.hash_spans(starts, ends),
                             lambda at: log_chances(texts, starts[at], ends[at], pieces, model.chance))
        total = np.zeros((len(starts) + 1, len(model.languages)))
        np.cumsum(value, axis=0, out=total[1:])
        at = np.searchsorted(starts, texts.offsets)
        likely = total[at[1:]] - total[at[:-1]]
        share = np.exp(likely - likely.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best[letters] = share.argmax(axis=1)[letters]
        score[letters] = share.max(axis=1)[letters]
    return names[best], score


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the share of the best language in the total probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch):
        for first, last, texts in chunks(batch.column(1)):
            best, score = best_languages(texts, shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(best, pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"])

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), run, "doc_id long, lang_pred string, score double")


def recognised(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text has a known language, in one pass and with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda texts: best_languages(texts, shared.value)[0] != UNKNOWN)


def document_languages(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Predict the language of every document; a quarter of the labels is held out from learning."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, "documents")
    held_out = "pmod(crc32(cast(doc_id as string)), 4) = 2"
    model = learn(docs.where(f"not ({held_out})"), vocabulary)
    return predict(docs, model).selectExpr("doc_id", f"{held_out} held_out", "lang_pred", "score")
