"""Quality rules on repetition: how much of a text lies inside repeated lines and word n-grams.

Rolling hashes of several n-gram lengths mark every repeated n-gram of a document; the marked
characters are measured against all characters in words.  A few base counts come along.

Defined cases: a null or empty text has zero counts and fails the word minimum; rows with equal ids
or equal texts are judged one by one; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rill.llm.textbatch import Texts, chunks, keep_texts, map_batches, mix, repeated
from rill.sources.tables import read_table

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STEP = np.uint64(0xD1342543DE82EF95)

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "dup_line_chars long, dup_ngram_chars array<long>, base_failed boolean, kept boolean")


@dataclass(frozen=True)
class Rules:
    """Limits of the quality rules.

    ``ngram_share`` maps an n-gram length in words to the largest share of word characters that may
    lie inside n-grams of that length found twice or more.  Shorter n-grams repeat more in clean text.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_line_share: float = 0.30
    ngram_share: dict[int, float] = field(default_factory=lambda: {5: 0.36, 8: 0.32, 12: 0.30})


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive word hashes."""
    total = np.zeros(max(0, len(words) - n + 1), dtype=np.uint64)
    for i in range(n):
        total *= _STEP
        total += words[i:i + len(total)]
    return mix(total)


def measure(texts: Texts, rules: Rules) -> dict[str, np.ndarray]:
    """Counts of each document of a chunk."""
    data, offsets = texts.data, texts.offsets
    starts, ends = texts.words()
    prefix = texts.prefix_hashes()
    heads = (data & 0xC0) != 0x80
    chars_before = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(heads, out=chars_before[1:])
    chars = chars_before[ends] - chars_before[starts]
    first_word = np.searchsorted(starts, offsets)
    n_words = np.diff(first_word)
    doc = np.repeat(np.arange(len(texts)), n_words)

    def per_doc(values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(values) + 1, dtype=np.int64)
        np.cumsum(values, out=total[1:])
        return total[first_word[1:]] - total[first_word[:-1]]

    out = {"n_words": n_words, "word_chars": per_doc(chars), "n_symbols": texts.count((data < 0x80) & _SYMBOL[data])}
    keys = texts.hash_spans(starts, ends, prefix)
    salt = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    for n in sorted({rules.window, *rules.ngram_share}):
        grams = ngram_hashes(keys, n)
        whole = doc[:len(grams)] == doc[n - 1:]
        at = np.flatnonzero(whole)
        marked = np.zeros(len(grams), dtype=bool)
        marked[at] = repeated(grams[at] ^ salt[doc[at]])
        edge = np.zeros(len(keys) + 1, dtype=np.int64)
        begin = np.flatnonzero(marked)
        edge[begin] += 1
        edge[begin + n] -= 1
        inside = np.cumsum(edge[:-1]) > 0
        if n == rules.window:
            out["n_repeat_words"] = per_doc(inside)
        out[f"ngram_{n}"] = per_doc(np.where(inside, chars, 0))

    newline = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([offsets[:-1], newline + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))[:len(line_start)]
    line_end = line_end - (data[line_end - 1] == 10)
    words_in = np.searchsorted(starts, line_end) - np.searchsorted(starts, line_start)
    keep = words_in > 0
    line_start, line_end = line_start[keep], line_end[keep]
    line_doc = np.searchsorted(offsets, line_start, side="right") - 1
    line_key = texts.hash_spans(line_start, line_end, prefix) ^ salt[line_doc]
    again = np.flatnonzero(repeated(line_key))
    _, first = np.unique(line_key[again], return_index=True)
    later = np.ones(len(again), dtype=bool)
    later[first] = False
    later = again[later]
    out["n_dup_lines"] = np.bincount(line_doc[later], minlength=len(texts))
    word_chars_before = np.concatenate([[0], np.cumsum(chars)])
    in_line = (word_chars_before[np.searchsorted(starts, line_end[later])]
               - word_chars_before[np.searchsorted(starts, line_start[later])])
    out["dup_line_chars"] = np.bincount(line_doc[later], weights=in_line, minlength=len(texts)).astype(np.int64)
    return out


def verdicts(m: dict[str, np.ndarray], rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """From the counts of ``measure``: texts that fail the base rules, and texts with too much in repeated lines or n-grams."""
    base = (m["n_words"] < rules.min_words) | (100 * m["n_repeat_words"] > rules.max_repeat_percent * m["n_words"])
    total = np.maximum(m["word_chars"], 1)
    bad = m["dup_line_chars"] > rules.max_line_share * total
    for n, share in rules.ngram_share.items():
        bad |= m[f"ngram_{n}"] > share * total
    return base, bad


def repetition_report(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Repetition counts and verdict of every document (columns ``doc_id`` and ``text``).

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of the words in
    repeated windows.  ``kept`` also asks that the characters in repeated lines and n-grams stay
    within their shares.
    """
    lengths = sorted(rules.ngram_share)

    def judge(batch: pa.RecordBatch):
        for first, last, texts in chunks(batch.column(1)):
            m = measure(texts, rules)
            base, bad = verdicts(m, rules)
            shares = np.stack([m[f"ngram_{n}"] for n in lengths], axis=1).ravel() if lengths else np.zeros(0, np.int64)
            spans = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(lengths), pa.array(shares))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first),
                *(pa.array(m[c].astype(np.int64)) for c in
                  ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars")),
                spans, pa.array(base), pa.array(~base & ~bad)], names=[c.split()[0] for c in SCHEMA.split(", ")])

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), judge, SCHEMA)


def without_repetitive(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that the report would keep, in one pass and with all their columns."""
    return keep_texts(docs, lambda texts: ~np.logical_or(*verdicts(measure(texts, rules), rules)))


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition report over the whole documents table."""
    return repetition_report(read_table(spark, folder, "documents"))
