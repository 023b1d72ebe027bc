"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept.  All but the last return the columns of the documents.
When a stage starts, it removes what earlier ones stored on the way, unless its documents still read it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm import language, nearcopies, packing, repeats, repetition
from rill.session import discard, materialize, stored_tables
from rill.sources.tables import read_table


_left: dict[str, list] = {}


def clear(docs: DataFrame, folder: str) -> list:
    """Remove tables that earlier stages stored and ``docs`` does not read; return the others."""
    tables = _left.pop(folder, [])
    read = {os.path.basename(os.path.dirname(file)) for file in docs.inputFiles()} if tables else set()
    kept = [table for table in tables if os.path.basename(table.staged_at) in read]
    for table in tables:
        if os.path.basename(table.staged_at) not in read:
            discard(table)
    return kept


def tidy(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Remove what the stage before this one stored on the way, and remember what this one stores."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        kept = clear(docs, folder)
        with stored_tables() as tables:
            result = stage(spark, docs, folder)
        _left[folder] = kept + tables
        return result

    return run


def unused_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    return max(docs.columns, key=len) + "_row"


@tidy
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.recognised(docs, language.learn(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


@tidy
def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop very short and repetitive documents."""
    return repetition.without_repetitive(docs)


@tidy
def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate class, that with the smallest id.

    Only texts decide: rows that share an id or have none stay if no other row is like them.
    """
    # The table is stored first, so a row has the same key whenever it is read.
    key = unused_name(docs)
    rows = materialize(docs.withColumn(key, F.monotonically_increasing_id()))
    with stored_tables() as steps:
        classes = nearcopies.near_duplicates(rows.select(F.col(key).alias("doc_id"), "text")).toDF(key, "class_id")
        first = materialize(rows.select(key, "doc_id").join(classes, key).groupBy("class_id")
                            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).alias("first"))
                            .select(f"first.{key}"))
    for table in steps[:-1]:
        discard(table)
    return rows.join(first, key, "left_semi").select(docs.columns)


@tidy
def no_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out long passages that stand more than once, also where documents share an id or have none."""
    named = unused_name(docs)
    rows = materialize(docs.withColumns({named: F.col("doc_id"), "doc_id": F.monotonically_increasing_id()}))
    return (repeats.cut_repeats(rows).withColumn("doc_id", F.col(named))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences."""
    clear(docs, folder)
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("repeats", no_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    before = None
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        if before:
            discard(before)
        before = docs
    return STAGES[-1][1](spark, docs, folder)
