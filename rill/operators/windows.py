"""Time windows: tumbling, sliding, session and event-time window lists.

Tumbling and sliding windows use Spark's ``window`` (epoch-aligned, empty
windows emit nothing) and aggregate with partial aggregation.  Session windows
are computed as gaps-and-islands on ``ordered_scan`` so that a hot key is cut
into slices instead of sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.operators.lateness import classify_rows
from rill.operators.scan import assign_slices, before, ordered_scan, running_max


def _col(expr: str | Column) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def _bounds(w: str = "w") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def window_counts(df: DataFrame, keys: Sequence[str], time: Column, size: str,
                  slide: str | None = None, name: str = "cnt") -> DataFrame:
    """Rows per key and epoch-aligned tumbling (or sliding) window."""
    w = F.window(time, size, slide) if slide else F.window(time, size)
    return (df.groupBy(*keys, w.alias("w")).agg(F.count(F.lit(1)).alias(name))
            .select(*keys, *_bounds(), name))


def window_lists(df: DataFrame, time: Column, size: str, order: str) -> DataFrame:
    """Every row of each tumbling window over all keys: count and ascending ``order`` values."""
    return (df.groupBy(F.window(time, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.sort_array(F.collect_list(order)).alias(f"{order}s"))
            .select(*_bounds(), "cnt", f"{order}s"))


def window_stats(df: DataFrame, key: str, time: Column, size: str, value: str, seq: str) -> DataFrame:
    """Per key and window: count, sum, max and min of ``value``, and the ``seq`` of
    a row holding the max and the min (smallest ``seq`` among ties)."""
    v = F.col(value)
    has = v.isNotNull()
    return (df.groupBy(key, F.window(time, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.sum(v).cast("bigint").alias(f"sum_{value}"),
                 F.max(v).alias(f"max_{value}"),
                 F.min(v).alias(f"min_{value}"),
                 F.min_by(seq, F.when(has, F.struct((-v.cast("bigint")).alias("v"), F.col(seq).alias("s")))).alias("max_seq"),
                 F.min_by(seq, F.when(has, F.struct(v.alias("v"), F.col(seq).alias("s")))).alias("min_seq"))
            .select(key, *_bounds(), "cnt", f"sum_{value}", f"max_{value}", f"min_{value}", "max_seq", "min_seq"))


def window_average(df: DataFrame, key: str, time: Column, size: str, value: str, name: str) -> DataFrame:
    """Mean of non-null ``value`` per key and tumbling window (null if all are null)."""
    return (df.groupBy(key, F.window(time, size).alias("w"))
            .agg(F.avg(value).alias(name))
            .select(key, *_bounds(), name))


def sessions(df: DataFrame, keys: Sequence[str], time_us: Column, gap_us: Column, tie: str,
             slice_rows: int | None = None) -> DataFrame:
    """Per-key sessions with a per-row gap (microseconds).

    Rows are taken in time order; a row joins the open session when its time is
    at most the session's end, the largest ``time + gap`` among its rows.
    Returns keys, ``_start``/``_end`` (microseconds) and ``cnt`` per session.

    When no key is larger than a slice, Spark's own ``session_window`` does it
    in one shuffle.  Otherwise sessions are gaps-and-islands over two sliced
    ordered scans, so a hot key is never sorted in one task.
    """
    base = df.select(*keys, time_us.alias("_t"), (time_us + gap_us).alias("_e"), gap_us.alias("_g"),
                     F.col(tie).alias("_tie"))
    if not assign_slices(base, keys, "_t", slice_rows).sliced:
        gap = F.make_interval(secs=(F.col("_g") / F.lit(1_000_000)).cast("decimal(18,6)"))
        w = F.session_window(F.timestamp_micros("_t"), gap).alias("w")
        return (base.groupBy(*keys, w).agg(F.count(F.lit(1)).alias("cnt"))
                .select(*keys, F.unix_micros("w.start").alias("_start"), F.unix_micros("w.end").alias("_end"), "cnt"))
    ends = ordered_scan(base, keys, ["_t", "_tie"], {"_prev_end": before(running_max("_e"))},
                        slice_rows=slice_rows, stage=True)
    starts = ends.withColumn(
        "_s", F.when(F.col("_prev_end").isNull() | (F.col("_t") > F.col("_prev_end")), F.col("_t")))
    tagged = ordered_scan(starts, keys, ["_t", "_tie"], {"_start": running_max("_s")},
                          slice_rows=slice_rows)
    return (tagged.groupBy(*keys, "_start")
            .agg(F.max("_e").alias("_end"), F.count(F.lit(1)).alias("cnt")))


def event_time_window_lists(df: DataFrame, key: str, time_ms: str, seq: str, size_ms: int,
                            delay_ms: int, fields: Sequence[str], slice_rows: int | None = None) -> DataFrame:
    """Per key and event-time window, the on-time rows once the window fires.

    A row is on time when ``seen`` (largest earlier event time, all keys) is
    below its window's end plus the delay; later rows are dropped.
    """
    rows = classify_rows(df, time_ms, size_ms, delay_ms, delay_ms, seq, slice_rows)
    packed = F.struct(F.col(seq).alias("_o"), *[F.col(f).alias(f) for f in fields])
    return (rows.where(F.col("route") == "on_time")
            .groupBy(key, "w_start")
            .agg(F.count(F.lit(1)).alias("cnt"), F.array_sort(F.collect_list(packed)).alias("_rows"))
            .select(key, F.timestamp_millis("w_start").alias("window_start"),
                    F.timestamp_millis(F.col("w_start") + F.lit(size_ms)).alias("window_end"),
                    "cnt", *[F.col("_rows")[f].alias(f"{f}s") for f in fields]))


def allowed_lateness_firings(df: DataFrame, key: str, time_ms: str, seq: str, size_ms: int,
                             delay_ms: int, lateness_ms: int, slice_rows: int | None = None) -> DataFrame:
    """Window firings with allowed lateness.

    Firing 0 holds the on-time rows (when there are any); the k-th tolerated row
    gives firing k with the on-time rows plus the first k tolerated ones.  Late
    rows are dropped.
    """
    rows = classify_rows(df, time_ms, size_ms, delay_ms, lateness_ms, seq, slice_rows)
    per = (rows.where(F.col("route") != "late")
           .groupBy(key, "w_start")
           .agg(F.array_sort(F.collect_list(F.when(F.col("route") == "on_time", F.col(seq)))).alias("_on"),
                F.array_sort(F.collect_list(F.when(F.col("route") == "tolerated", F.col(seq)))).alias("_tol")))
    first = F.when(F.size("_on") > 0, F.lit(0)).otherwise(F.lit(1))
    fired = per.withColumn("firing", F.explode(F.sequence(first, F.size("_tol"))))
    seqs = F.when(F.col("firing") == 0, F.col("_on")).otherwise(
        F.array_sort(F.concat(F.col("_on"), F.slice(F.col("_tol"), 1, F.col("firing")))))
    return fired.select(key, F.timestamp_millis("w_start").alias("window_start"),
                        F.timestamp_millis(F.col("w_start") + F.lit(size_ms)).alias("window_end"),
                        F.col("firing").cast("int").alias("firing"),
                        F.size(seqs).cast("bigint").alias("cnt"), seqs.alias(f"{seq}s"))
