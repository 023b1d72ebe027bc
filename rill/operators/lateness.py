"""Event-time progress, watermarks and late data in batch form.

The batch forms advance the watermark after every record, in arrival order,
so results are deterministic: ``seen`` is the largest event time among
earlier records (all keys together), computed by a sliced ordered scan.

A record's window closes once ``seen`` reaches ``window end + delay``; with
allowed lateness it still updates the window until ``seen`` reaches
``window end + delay + lateness``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.operators.scan import before, ordered_scan, running_max, with_seen

ON_TIME, TOLERATED, LATE = "on_time", "tolerated", "late"


def lateness_class(seen: Column, window_end: Column, delay: int, lateness: int = 0) -> Column:
    """'on_time', 'tolerated' or 'late' for a record given ``seen`` and its window end
    (all in the same epoch unit)."""
    return (F.when(seen.isNull() | (seen < window_end + F.lit(delay)), F.lit(ON_TIME))
            .when(seen < window_end + F.lit(delay + lateness), F.lit(TOLERATED))
            .otherwise(F.lit(LATE)))


def classify_rows(df: DataFrame, time_ms: str, size_ms: int, delay_ms: int, lateness_ms: int,
                  seq: str = "seq", slice_rows: int | None = None) -> DataFrame:
    """Add ``seen``, the record's tumbling window (``w_start``/``w_end`` in ms) and ``route``."""
    t = F.col(time_ms)
    scanned = with_seen(df, order=seq, time=time_ms, slice_rows=slice_rows)
    start = t - F.pmod(t, F.lit(size_ms))
    return (scanned.withColumn("w_start", start)
            .withColumn("w_end", start + F.lit(size_ms))
            .withColumn("route", lateness_class(F.col("seen"), F.col("w_end"), delay_ms, lateness_ms)))


def row_watermarks(df: DataFrame, time_ms: str, delay_ms: int, seq: str = "seq",
                   slice_rows: int | None = None) -> DataFrame:
    """Each record's watermark after it (``max time so far - delay - 1``) and
    ``behind_ms``: the watermark before it minus its own time."""
    scanned = ordered_scan(df, [], [seq],
                           {"_max": running_max(time_ms), "_prev": before(running_max(time_ms))},
                           slice_rows=slice_rows)
    wm = F.col("_max") - F.lit(delay_ms + 1)
    prev_wm = F.col("_prev") - F.lit(delay_ms + 1)
    return scanned.withColumn("watermark_ms", wm).withColumn("behind_ms", prev_wm - F.col(time_ms)) \
        .drop("_max", "_prev")


def source_progress(df: DataFrame, source: str, time_ms: str, ingest: str, delay_ms: int,
                    idle_ms: int, step_seconds: int = 60) -> DataFrame:
    """Per ingest-time step and source: the largest event time so far, whether the
    source was idle for ``idle_ms`` before the step's end, and the combined
    watermark (the smallest ``max_ts - delay - 1`` over active sources).

    The raw rows are reduced to one row per (step, source) by a partial
    aggregate; the cumulative maximum over steps runs on that small table.
    """
    step_us = step_seconds * 1_000_000
    ingest_us = F.unix_micros(F.col(ingest))
    step_start = ingest_us - F.pmod(ingest_us, F.lit(step_us))
    per = (df.groupBy(step_start.alias("_m"), F.col(source))
           .agg(F.max(time_ms).alias("_mx"), F.max(ingest_us).alias("_last_us")))
    bounds = per.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi")).first()
    if bounds["lo"] is None:
        return df.sparkSession.createDataFrame(
            [], "minute timestamp, source int, max_ts bigint, idle boolean, combined_ms bigint")
    # One row per source and step: the steps come from a generated sequence.
    grid = (per.select(source).distinct()
            .withColumn("_m", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]),
                                                  F.lit(step_us)))))
    joined = grid.join(per, ["_m", source], "left")
    w = Window.partitionBy(source).orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    prog = (joined.withColumn("max_ts", F.max("_mx").over(w))
            .withColumn("_last", F.max("_last_us").over(w)))
    end_us = F.col("_m") + F.lit(step_us)
    prog = prog.withColumn(
        "idle", F.coalesce(F.col("_last") < end_us - F.lit(idle_ms * 1000), F.lit(True)))
    active = F.when(~F.col("idle") & F.col("max_ts").isNotNull(), F.col("max_ts") - F.lit(delay_ms + 1))
    return (prog.withColumn("combined_ms", F.min(active).over(Window.partitionBy("_m")))
            .select(F.timestamp_micros("_m").alias("minute"), source, "max_ts", "idle", "combined_ms"))
