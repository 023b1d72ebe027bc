"""Counting operators over click and marketing logs.

Final forms are plain aggregates, so Spark combines partial counts on the map
side before any shuffle and a hot item or user never concentrates raw rows in
one task.  Rolling forms use ``ordered_scan``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.operators.scan import ordered_scan, running_count
from rill.session import parallelism

ROWS_A_TASK = 1_000_000


def _col(expr: str | Column) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def is_page_view(behavior: str | Column = "behavior") -> Column:
    """A page view is a row whose behaviour is exactly ``pv``."""
    return _col(behavior) == F.lit("pv")


def page_views(df: DataFrame, predicate: Column) -> DataFrame:
    """Total number of rows matching ``predicate``: one row, column ``pv``."""
    return df.where(predicate).agg(F.count(F.lit(1)).alias("pv"))


def page_view_progress(df: DataFrame, predicate: Column, seq: str = "seq",
                       slice_rows: int | None = None) -> DataFrame:
    """The running page-view counter after every row, view or not."""
    scanned = ordered_scan(df.select(seq, predicate.alias("_is_pv")), [], [seq],
                           {"pv": running_count(F.col("_is_pv"))}, slice_rows=slice_rows)
    return scanned.select(seq, F.col("pv").cast("bigint").alias("pv"))


def unique_visitors(df: DataFrame, user: str, predicate: Column) -> DataFrame:
    """Exact number of distinct users among matching rows: one row, ``uv``."""
    return df.where(predicate).agg(F.count_distinct(user).alias("uv"))


def unique_visitor_progress(df: DataFrame, user: str, predicate: Column, seq: str = "seq",
                            slice_rows: int | None = None) -> DataFrame:
    """One row per user at their first matching row, with the running UV count."""
    firsts = df.where(predicate).groupBy(user).agg(F.min(seq).alias(seq))
    scanned = ordered_scan(firsts, [], [seq], {"uv": running_count()}, slice_rows=slice_rows)
    return scanned.select(seq, user, F.col("uv").cast("bigint").alias("uv"))


def windowed_unique_visitors(df: DataFrame, user: str, time: Column, size: str) -> DataFrame:
    """Distinct users per epoch-aligned tumbling window of ``time``."""
    return (df.groupBy(F.window(time, size).alias("w"))
            .agg(F.count_distinct(user).alias("uv"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv"))


def approx_windowed_unique_visitors(df: DataFrame, user: str, time: Column, size: str,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per tumbling window."""
    return (df.groupBy(F.window(time, size).alias("w"))
            .agg(F.approx_count_distinct(user, rsd).cast("double").alias("uv"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv"))


def windowed_top_n(df: DataFrame, item: str, time: Column, size: str, slide: str, n: int) -> DataFrame:
    """The ``n`` most frequent items per sliding window, ties to the smaller item.

    Rows are first counted per item and pane, the longest time span of which all windows are
    made, with times as plain numbers.  A task so holds one small entry per item and pane, not
    one per row and overlapping window.  Windows then add up the panes' counts in as many tasks
    as the rows need.  Ranking only sees one row per window and item, and Spark applies the rank
    limit inside each window partition before the final sort.
    """
    pane = math.gcd(*(pd.Timedelta(span).value // 1000 for span in (size, slide)))
    micros = F.unix_micros(time)
    panes = (df.where(time.isNotNull()).groupBy((micros - F.pmod(micros, F.lit(pane))).alias("pane"), F.col(item))
             .agg(F.count(F.lit(1)).alias("pv")))
    counts = (panes.select(F.window(F.timestamp_micros("pane"), size, slide).alias("w"), item, "pv")
              .select(F.unix_micros("w.start").alias("start"), F.unix_micros("w.end").alias("end"), item, "pv")
              .repartition(max(parallelism(df.sparkSession), math.ceil(df.count() / ROWS_A_TASK)), "start", "end", item)
              .groupBy("start", "end", item).agg(F.sum("pv").alias("pv")))
    rank_w = Window.partitionBy("start", "end").orderBy(F.col("pv").desc(), F.col(item).asc())
    return (counts.withColumn("rank", F.row_number().over(rank_w))
            .where(F.col("rank") <= n)
            .select(F.timestamp_micros("start").alias("window_start"), F.timestamp_micros("end").alias("window_end"),
                    F.col("rank").cast("int").alias("rank"), item, "pv"))


def behavior_counts(df: DataFrame, behavior: str = "behavior") -> DataFrame:
    """Count of events per behaviour value."""
    return df.groupBy(behavior).agg(F.count(F.lit(1)).alias("cnt"))


def behavior_channel_counts(df: DataFrame, behavior: str = "behavior", channel: str = "channel") -> DataFrame:
    """Count of events per (behaviour, channel), labelled ``behaviour_channel``."""
    return (df.groupBy(behavior, channel).agg(F.count(F.lit(1)).alias("cnt"))
            .select(behavior, channel, F.concat(F.col(behavior), F.lit("_"), F.col(channel)).alias("label"), "cnt"))


def approx_unique(df: DataFrame, user: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values of ``user``: one row, ``uv``."""
    return df.agg(F.approx_count_distinct(user, rsd).cast("double").alias("uv"))


def heavy_hitters(df: DataFrame, item: str, share: float, slack: float = 0.9) -> DataFrame:
    """Items holding at least ``share`` of all rows, with their counts.

    Pass one runs Spark's frequent-items sketch (Misra-Gries counters, one pass,
    memory bounded by ``1 / support``), which returns a superset of all items
    above the support.  Pass two counts only those candidates, so the candidate
    list that is broadcast holds at most ``1 / (share * slack)`` items per
    partition merge, never a function of data size.
    """
    support = share * slack
    candidates = df.stat.freqItems([item], support=support).first()[0]
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{item} bigint, pv double")
    total = df.agg(F.count(F.lit(1))).scalar()
    return (df.where(F.col(item).isin(list(candidates)))
            .groupBy(item).agg(F.count(F.lit(1)).alias("pv"))
            .where(F.col("pv") >= F.lit(share) * total)
            .select(item, F.col("pv").cast("double").alias("pv")))


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per key: count of non-null values and approximate quantiles (values from the data).

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per key and
    merges partial summaries, so a hot key is summarised on every executor.
    """
    q = F.percentile_approx(value, quantiles, accuracy)
    agg = (df.where(F.col(value).isNotNull())
           .groupBy(key).agg(F.count(value).alias("n"), q.alias("_q")))
    return agg.select(key, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
