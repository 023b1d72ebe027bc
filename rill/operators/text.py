"""Word counting: tokens, final counts, running counts and windowed counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.functions.text import comma_tokens, space_tokens
from rill.operators.scan import ordered_scan, running_count, running_sum


def tokenize(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per space-separated token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return df.select(*keep, F.posexplode(space_tokens(text)).alias("pos", "word"))


def word_counts(df: DataFrame, text: str) -> DataFrame:
    """Occurrences per word.  The same plan serves bounded and streaming input."""
    words = df.select(F.explode(space_tokens(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_counts(df: DataFrame, text: str, seq: str, slice_rows: int | None = None) -> DataFrame:
    """Per token occurrence, the count of its word so far in (line, position) order.

    A common word is cut into slices by the ordered scan, so it is never
    counted in one task.
    """
    tokens = tokenize(df, text, [seq])
    out = ordered_scan(tokens, ["word"], [seq, "pos"], {"cnt": running_count()}, slice_rows=slice_rows)
    return out.select(seq, F.col("pos").cast("int").alias("pos"), "word", F.col("cnt").cast("bigint").alias("cnt"))


def windowed_word_counts(df: DataFrame, text: str, time: Column, size: str,
                         slide: str | None = None) -> DataFrame:
    """Word counts per epoch-aligned tumbling (or sliding) window."""
    w = F.window(time, size, slide) if slide else F.window(time, size)
    words = df.select(w.alias("w"), F.explode(space_tokens(text)).alias("word"))
    return (words.groupBy("word", "w").agg(F.count(F.lit(1)).alias("cnt"))
            .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))


def token_history(df: DataFrame, key: str, text: str, seq: str, slice_rows: int | None = None) -> DataFrame:
    """Per key, the ever-growing list of comma-separated tokens, one row per entry.

    ``pos`` is the entry's index in the key's list: the number of tokens of the
    key's earlier lines (a sliced running sum) plus the index within the line.
    """
    sized = df.select(key, seq, comma_tokens(text).alias("_tokens")).withColumn("_n", F.size("_tokens"))
    offsets = ordered_scan(sized, [key], [seq], {"_before": running_sum("_n")}, inclusive=False,
                           slice_rows=slice_rows)
    return (offsets.select(key, seq, F.coalesce(F.col("_before"), F.lit(0)).alias("_before"),
                           F.posexplode("_tokens").alias("_i", "token"))
            .select(key, (F.col("_before") + F.col("_i")).cast("bigint").alias("pos"), seq, "token"))
