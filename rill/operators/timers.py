"""Event-time and processing-time timers in batch form.

Records are handled in arrival order across all keys.  ``seen`` is the largest
event time among records handled so far; after each record, a pending timer
``T`` fires once ``T + delay + 1 <= seen``; at the end of input every pending
timer fires.  A key's timers with the same ``T`` are one timer.

Because ``seen`` only grows, the record after which timer ``T`` becomes due is
``due(T) = min(seq of records with time >= T + delay + 1)``.  That turns timer
semantics into joins and grouped aggregates:

* a timer set at ``s > due(T)`` fires right after its own record;
* timers set at ``s <= due(T)`` merge into one firing at ``due(T)``, unless a
  cancellation at ``d <= due(T)`` is the last event before it.

``due`` is a suffix minimum in event-time order, computed with ``ordered_scan``
over the union of records and timer times, so nothing is sorted in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.operators.scan import ordered_scan, running_count, running_last, running_min
from rill.session import ship_package

# Runs of one key handled by one pandas call: whole runs are independent, so
# any grouping works; this bounds both call overhead and group size.
RUNS_PER_GROUP = 4096


def due_positions(records: DataFrame, timers: DataFrame, time: str, seq: str, fire_at: str,
                  delay: int, slice_rows: int | None = None) -> DataFrame:
    """For each distinct ``fire_at`` in ``timers``: ``_due``, the seq of the first
    record with ``time >= fire_at + delay + 1`` (null when there is none)."""
    rows = records.select((-F.col(time)).alias("_k"), F.lit(0).alias("_kind"), F.col(seq).alias("_s"),
                          F.lit(None).cast("bigint").alias(fire_at))
    asks = (timers.select(fire_at).distinct()
            .select((-(F.col(fire_at) + F.lit(delay + 1))).alias("_k"), F.lit(1).alias("_kind"),
                    F.lit(None).cast("bigint").alias("_s"), fire_at))
    both = rows.unionByName(asks)
    scanned = ordered_scan(both, [], ["_k", "_kind"], {"_due": running_min("_s")}, slice_rows=slice_rows)
    return scanned.where(F.col("_kind") == 1).select(fire_at, "_due")


def _firings(events: DataFrame, key: str, fire_at: str) -> DataFrame:
    """Firings per (key, T) from set and cancel events carrying ``_due``.

    ``events`` has key, fire_at, ``_pos`` (seq), ``_set`` (true for a set, false for
    an effective cancellation) and ``_due``.
    """
    due = F.col("_due")
    before_due = due.isNull() | (F.col("_pos") <= due)
    per = (events.groupBy(key, fire_at)
           .agg(F.count(F.when(F.col("_set") & ~before_due, F.lit(1))).alias("_late_sets"),
                F.max_by(F.col("_set"), F.when(before_due, F.col("_pos"))).alias("_last_is_set")))
    times = F.col("_late_sets") + F.when(F.coalesce(F.col("_last_is_set"), F.lit(False)), 1).otherwise(0)
    return (per.where(times > 0)
            .select(key, fire_at, F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias("_n"))
            .drop("_n"))


def event_timer_firings(df: DataFrame, key: str, time: str, seq: str, after: int, delay: int,
                        arm: Column | None = None, cancel: Column | None = None,
                        fire_at: str = "fire_ts", slice_rows: int | None = None) -> DataFrame:
    """Firings of event-time timers set at ``time + after`` by rows matching ``arm``
    (every row when None).  A row matching ``cancel`` deletes its key's most
    recently set timer if that timer is still pending.  One row per firing."""
    arm = F.lit(True) if arm is None else F.coalesce(arm, F.lit(False))
    base = df.select(key, time, seq, arm.alias("_arm"),
                     (F.coalesce(cancel, F.lit(False)) if cancel is not None else F.lit(False)).alias("_cancel"))
    sets = base.where("_arm").select(key, (F.col(time) + F.lit(after)).alias(fire_at),
                                     F.col(seq).alias("_pos"), F.lit(True).alias("_set"))
    events = sets
    if cancel is not None:
        # The target of a cancellation is the key's most recently set timer.
        marks = base.where(F.col("_arm") | F.col("_cancel")).withColumn(
            "_armed_t", F.when(F.col("_arm"), F.col(time) + F.lit(after)))
        targets = ordered_scan(marks, [key], [seq], {"_target": running_last("_armed_t")},
                               slice_rows=slice_rows, stage=True)
        cancels = targets.where(F.col("_cancel") & F.col("_target").isNotNull()).select(
            key, F.col("_target").alias(fire_at), F.col(seq).alias("_pos"), F.lit(False).alias("_set"))
        events = sets.unionByName(cancels)
    due = due_positions(df, events, time, seq, fire_at, delay, slice_rows)
    with_due = events.join(due, fire_at, "left")
    if cancel is not None:
        # A cancellation only counts while its target is pending: not yet due.
        with_due = with_due.where(F.col("_set") | F.col("_due").isNull() | (F.col("_pos") <= F.col("_due")))
    return _firings(with_due, key, fire_at)


def processing_time_alerts(df: DataFrame, key: str, ingest: str, predicate: Column, after: str,
                           name: str = "fire_at") -> DataFrame:
    """Processing-time timers at ``ingest + after`` (to the millisecond) for rows
    matching ``predicate``; one row per distinct (key, time)."""
    fire = F.date_trunc("millisecond", F.col(ingest) + F.expr(f"interval {after}"))
    return df.where(predicate).select(key, fire.alias(name)).distinct()


def rising_alerts(df: DataFrame, key: str, value: str, time: str, seq: str, after: int, delay: int,
                  fire_at: str = "fire_ts", slice_rows: int | None = None) -> DataFrame:
    """Alert when a key's value keeps rising for ``after`` of event time.

    A fresh key sets a timer at ``time + after``; a value that is not strictly
    above the previous one replaces the timer with its own; a firing emits an
    alert and makes the key fresh again.

    Every non-rising row restarts the timer, so the rows between two non-rising
    rows (a "run") are independent of each other.  Runs are found with ordered
    scans; inside a run the short fresh/fire chain is followed with
    ``applyInPandas`` over groups of whole runs, each step a binary search.
    """
    vals = df.where(F.col(value).isNotNull()).select(key, value, time, seq)
    prev = ordered_scan(vals, [key], [seq], {"_prev": running_last(F.col(value))},
                        inclusive=False, slice_rows=slice_rows, stage=True)
    starts = prev.withColumn("_drop", F.col("_prev").isNull() | (F.col(value) <= F.col("_prev")))
    runs = ordered_scan(starts, [key], [seq], {"_run": running_count(F.col("_drop"))},
                        slice_rows=slice_rows, stage=True)

    timers = runs.withColumn(fire_at, F.col(time) + F.lit(after))
    due = due_positions(df, timers, time, seq, fire_at, delay, slice_rows)
    bucket = F.floor(F.col("_run") / F.lit(RUNS_PER_GROUP)).cast("long")
    prepared = timers.join(due, fire_at, "left").select(
        key, "_run", F.col(seq).alias("_pos"), fire_at, "_due", bucket.alias("_bucket"))
    # A run ends where the next one starts.  Inside a group of runs that is
    # local; the last run of a group ends at the first row of the next group.
    group_starts = prepared.groupBy(key, "_bucket").agg(F.min("_pos").alias("_next_group"))
    following = group_starts.select(key, (F.col("_bucket") - 1).alias("_bucket"), "_next_group")
    prepared = prepared.join(following, [key, "_bucket"], "left")

    def follow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_run", "_pos"])
        runs = pdf["_run"].to_numpy()
        pos = pdf["_pos"].to_numpy()
        due = pdf["_due"].to_numpy(dtype="float64")
        fire = pdf[fire_at].to_numpy()
        bounds = np.flatnonzero(np.diff(runs)) + 1
        starts = np.concatenate(([0], bounds))
        stops = np.concatenate((bounds, [len(runs)]))
        next_group = pdf["_next_group"].astype("float64").iloc[0]
        ends = np.concatenate((pos[bounds].astype("float64"), [next_group]))
        out = []
        for lo, hi, run_end in zip(starts, stops, ends):
            run_pos = pos[lo:hi]
            i = 0
            while i < hi - lo:
                due_i = due[lo + i]
                fire_pos = None if np.isnan(due_i) else max(run_pos[i], due_i)
                if np.isnan(run_end):
                    out.append(fire[lo + i])
                    if fire_pos is None:
                        break
                elif fire_pos is not None and fire_pos < run_end:
                    out.append(fire[lo + i])
                else:
                    break
                i = int(np.searchsorted(run_pos, fire_pos, side="right"))
        return pd.DataFrame({key: pd.Series([pdf[key].iloc[0]] * len(out), dtype=object),
                             fire_at: pd.Series(out, dtype="int64")})

    schema = f"{key} string, {fire_at} bigint"
    ship_package(df.sparkSession)
    return prepared.groupBy(key, "_bucket").applyInPandas(follow, schema=schema)
