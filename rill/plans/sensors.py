"""Water-level sensor jobs: transforms, rolling aggregates, windows, late data and alerts.

Each job takes a SparkSession and the folder holding the event tables and
returns a DataFrame.  A reading is a ``water_readings`` row: ``seq`` is its
arrival order, ``ts`` its event time (epoch ms), ``vc`` its level and
``ingest_ts`` its processing time.  Order-sensitive jobs follow ``seq``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.records import reading_text
from rill.operators import lateness, rolling, timers, transforms, windows
from rill.operators.aggregates import approx_quantiles
from rill.operators.joins import branch_of, control_in_force
from rill.operators.scan import before, ordered_scan, running_last, running_sum
from rill.session import use_utc
from rill.sources.tables import control_updates, readings

HIGH_LEVEL = 10        # consecutive-high alerts: both levels above this
ALERT_LEVEL = 20       # timer alerts: a level above this arms an alert
CANCEL_LEVEL = 10      # a level of exactly this cancels the latest armed alert
TIMER_AFTER_MS = 5_000
WATERMARK_DELAY_MS = 3_000
LATENESS_MS = 3_000
EVENT_WINDOW_MS = 5_000


def _routes(id_col: str = "id") -> Column:
    return transforms.route([(F.col(id_col) == "sensor_1", "s1"), (F.col(id_col) == "sensor_2", "s2")], "other")


# ---------------------------------------------------------------- transforms

def square_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading mapped to the square of its level, without overflow."""
    r = readings(spark, base_dir)
    return transforms.map_rows(r, [F.col("seq"), (F.col("vc").cast("bigint") * F.col("vc")).alias("vc_sq")])


class _SquareTable:
    """A per-task resource: counts the batches it served (stands in for a connection)."""

    def __init__(self) -> None:
        self.batches = 0
        self.closed = False

    def square(self, batch: pd.DataFrame) -> pd.DataFrame:
        self.batches += 1
        vc = batch["vc"].astype("Int64")
        return pd.DataFrame({"seq": batch["seq"].astype("int64"), "vc_sq": vc * vc})

    def close(self) -> None:
        self.closed = True


def map_with_resource(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squares of levels through a function whose resource lives once per task."""
    r = readings(spark, base_dir).select("seq", "vc")
    return transforms.map_with_resource(r, _SquareTable, lambda res, b: res.square(b),
                                        lambda res: res.close(), "seq bigint, vc_sq bigint")


def filter_even_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose level is even (0 included)."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return transforms.filter_rows(r, F.col("vc").isNotNull() & (F.col("vc") % 2 == 0))


def flat_map_even(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero or one value per reading: its level when even."""
    r = readings(spark, base_dir)
    evens = F.filter(F.array(F.col("vc")), lambda v: v % 2 == 0)
    return transforms.flat_map_rows(r, ["seq"], evens, "value")


def key_by_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings keyed by the parity of their level, equal keys in one partition."""
    r = readings(spark, base_dir).select("seq", "vc")
    parity = F.when(F.col("vc").isNull(), F.lit(None)).when(F.col("vc") % 2 == 0, "even").otherwise("odd")
    return transforms.key_by(r, parity, "parity").select("seq", "vc", "parity")


def shuffle_rows(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """All readings, unchanged, spread round-robin over ``partitions`` (default: the session's shuffle partitions)."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc", "ingest_ts", "source")
    return transforms.shuffle_rows(r, partitions)


def split_side_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with its route: s1 (sensor_1), s2 (sensor_2) or other."""
    return readings(spark, base_dir).select("seq", "id", _routes().alias("route"))


def tagged_line_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading as a tagged text line ``<tag>> WaterSensor(...)``."""
    r = readings(spark, base_dir)
    tag = _routes()
    return r.select("seq", tag.alias("tag"), F.concat(tag, F.lit("> "), reading_text()).alias("line"))


# ---------------------------------------------------------------- rolling aggregates

def rolling_sum_first_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling level sum per sensor; ``ts`` stays the sensor's first reading's."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return rolling.rolling_with_first(r, "id", "vc", "seq", "sum").select("seq", "id", "ts", "vc")


def rolling_max_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling maximum level per sensor; ``ts`` stays the first reading's."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return rolling.rolling_with_first(r, "id", "vc", "seq", "max").select("seq", "id", "ts", "vc")


def rolling_min_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling minimum level per sensor; ``ts`` stays the first reading's."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return rolling.rolling_with_first(r, "id", "vc", "seq", "min").select("seq", "id", "ts", "vc")


def rolling_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise reduction per sensor keeping the first ``ts`` and the larger level.

    The reducer is associative (first-of and max-of), so it is evaluated as
    built-in running aggregates rather than a sequential fold.
    """
    return rolling_max_level(spark, base_dir)


def rolling_max_by_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole reading with the highest level so far; the latest wins ties."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    out = rolling.rolling_extreme_row(r, "id", "vc", "seq", ["seq", "ts", "vc"], largest=True, latest_tie=True)
    return out.select("seq", "id", F.col("best_seq"), F.col("best_ts").alias("ts"), F.col("best_vc").alias("vc"))


def rolling_min_by_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole reading with the lowest level so far; the earliest wins ties."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    out = rolling.rolling_extreme_row(r, "id", "vc", "seq", ["seq", "ts", "vc"], largest=False, latest_tie=False)
    return out.select("seq", "id", F.col("best_seq"), F.col("best_ts").alias("ts"), F.col("best_vc").alias("vc"))


def global_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """One running level total over all sensors in arrival order."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    out = ordered_scan(r, [], ["seq"], {"vc_total": running_sum("vc")})
    return out.select("seq", "id", "ts", F.col("vc_total").cast("bigint").alias("vc_total"))


def keyed_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running level sum per sensor with the current reading's own ``ts``."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return rolling.keyed_running_sum(r, "id", "vc", "seq", "_sum").select(
        "seq", "id", "ts", F.col("_sum").alias("vc"))


def running_level_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the total level so far after each reading."""
    r = readings(spark, base_dir).select("seq", "id", "vc")
    return rolling.keyed_running_sum(r, "id", "vc", "seq", "total").select("seq", "id", "total")


def running_level_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the mean level so far after each reading."""
    r = readings(spark, base_dir).select("seq", "id", "vc")
    return rolling.running_average(r, "id", "vc", "seq", "avg_vc").select("seq", "id", "avg_vc")


def consecutive_high_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose level and previous level (same sensor) both exceed 10."""
    r = readings(spark, base_dir).select("seq", "id", "vc")
    return rolling.consecutive_above(r, "id", "vc", "seq", HIGH_LEVEL).select("seq", "id", "prev_vc", "vc")


def running_distinct_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the ascending distinct levels so far after each reading."""
    r = readings(spark, base_dir).select("seq", "id", "vc")
    return rolling.running_distinct_values(r, "id", "vc", "seq", "levels").select("seq", "id", "levels")


def running_top3_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the three highest levels so far, largest first."""
    r = readings(spark, base_dir).select("seq", "id", "vc")
    return rolling.running_top_k3(r, "id", "vc", "seq", "top3").select("seq", "id", "top3")


# ---------------------------------------------------------------- count and time windows

def count_window_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, consecutive full groups of three readings."""
    r = readings(spark, base_dir).select("seq", "id", "vc")
    return rolling.count_windows_tumbling(r, "id", "seq", 3, ["seq", "vc"], "win_no")


def count_window_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, on every second reading, the last up to three readings."""
    r = readings(spark, base_dir).select("seq", "id", "vc")
    return rolling.count_windows_sliding(r, "id", "seq", 3, 2, ["seq", "vc"])


def triggered_panes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the buffer emitted and cleared on every third reading."""
    r = readings(spark, base_dir).select("seq", "id", "vc")
    return rolling.count_windows_tumbling(r, "id", "seq", 3, ["seq", "vc"], "pane_no")


def window_all_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """All readings of every 5 s processing-time window, over all sensors."""
    use_utc(spark)
    r = readings(spark, base_dir).select("seq", "ingest_ts")
    return windows.window_lists(r, F.col("ingest_ts"), "5 seconds", "seq")


def window_reduce_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 5 s processing-time window: count, sum, max, min and who held them."""
    use_utc(spark)
    r = readings(spark, base_dir).select("seq", "id", "vc", "ingest_ts")
    return windows.window_stats(r, "id", F.col("ingest_ts"), "5 seconds", "vc", "seq")


def window_average_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean level per sensor per 10 s processing-time window."""
    use_utc(spark)
    r = readings(spark, base_dir).select("id", "vc", "ingest_ts")
    return windows.window_average(r, "id", F.col("ingest_ts"), "10 seconds", "vc", "avg_vc")


def dynamic_session_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor processing-time sessions; the gap is 1 s after a level above 20, else 3 s."""
    use_utc(spark)
    r = readings(spark, base_dir).select("seq", "id", "vc", "ingest_ts")
    gap_us = F.when(F.col("vc") > ALERT_LEVEL, F.lit(1_000_000)).otherwise(F.lit(3_000_000))
    s = windows.sessions(r, ["id"], F.unix_micros("ingest_ts"), gap_us, "seq")
    return s.select("id", F.timestamp_micros("_start").alias("window_start"),
                    F.timestamp_micros("_end").alias("window_end"), "cnt")


# ---------------------------------------------------------------- event time and late data

def event_time_window_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the on-time readings of each 5 s event-time window (3 s delay)."""
    use_utc(spark)
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return windows.event_time_window_lists(r, "id", "ts", "seq", EVENT_WINDOW_MS, WATERMARK_DELAY_MS,
                                           ["seq", "vc"])


def allowed_lateness_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s event-time windows firing on time, then once per tolerated late reading."""
    use_utc(spark)
    r = readings(spark, base_dir).select("seq", "id", "ts")
    return windows.allowed_lateness_firings(r, "id", "ts", "seq", EVENT_WINDOW_MS, WATERMARK_DELAY_MS,
                                            LATENESS_MS)


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return lateness.classify_rows(r, "ts", EVENT_WINDOW_MS, WATERMARK_DELAY_MS, LATENESS_MS, "seq")


def late_rows_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings arriving after their 5 s window closed (3 s delay, no lateness)."""
    use_utc(spark)
    rows = _classified(spark, base_dir)
    return rows.where(F.col("route") != lateness.ON_TIME).select(
        "seq", "id", "ts", "vc", F.timestamp_millis("w_start").alias("window_start"))


def late_data_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading classified on_time, tolerated or late for 5 s windows."""
    use_utc(spark)
    rows = _classified(spark, base_dir)
    return rows.select("seq", "id", F.timestamp_millis("w_start").alias("window_start"), "route")


def row_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's watermark after it (3 s bounded disorder) and how far behind it is."""
    r = readings(spark, base_dir).select("seq", "id", "ts")
    return lateness.row_watermarks(r, "ts", WATERMARK_DELAY_MS).select(
        "seq", "id", "ts", "watermark_ms", "behind_ms")


def source_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ingest minute and source: progress, idleness (10 s) and the combined watermark."""
    use_utc(spark)
    r = readings(spark, base_dir).select("source", "ts", "ingest_ts")
    return lateness.source_progress(r, "source", "ts", "ingest_ts", WATERMARK_DELAY_MS, 10_000)


# ---------------------------------------------------------------- timers and alerts

def delayed_level_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts 5 s of processing time after a level above 20."""
    use_utc(spark)
    r = readings(spark, base_dir).select("id", "vc", "ingest_ts")
    return timers.processing_time_alerts(r, "id", "ingest_ts", F.col("vc") > ALERT_LEVEL, "5 seconds")


def event_timer_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading sets an event-time timer 5 s after its time; one row per firing."""
    r = readings(spark, base_dir).select("seq", "id", "ts")
    return timers.event_timer_firings(r, "id", "ts", "seq", TIMER_AFTER_MS, WATERMARK_DELAY_MS)


def cancellable_level_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A level above 20 arms a 5 s alert; a level of exactly 10 cancels the latest one."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return timers.event_timer_firings(r, "id", "ts", "seq", TIMER_AFTER_MS, WATERMARK_DELAY_MS,
                                      arm=F.col("vc") > ALERT_LEVEL, cancel=F.col("vc") == CANCEL_LEVEL)


def rising_level_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert when a sensor's level keeps rising for 5 s of event time."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return timers.rising_alerts(r, "id", "vc", "ts", "seq", TIMER_AFTER_MS, WATERMARK_DELAY_MS)


# ---------------------------------------------------------------- control values and quantiles

def control_switched_branches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading routed by the latest control value: branch 1, branch 2 or default."""
    r = readings(spark, base_dir).select("seq", "id")
    ctl = control_updates(spark, base_dir)
    out = control_in_force(r, ctl, "seq", "value", ["id"])
    return out.select("seq", "id", "control", branch_of(F.col("control"), ["1", "2"], "default").alias("branch"))


def approx_level_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of level per sensor."""
    r = readings(spark, base_dir).select("id", "vc")
    return approx_quantiles(r, "id", "vc", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def high_water_episodes(spark: SparkSession, base_dir: str, above: int = 20, upto: int = 10) -> DataFrame:
    """Per sensor, the times from a level above 20 until the next level of 10 or less, with the highest level between.

    Readings count by their own time, however late they arrived.
    """
    return episodes(readings(spark, base_dir), above, upto)


def episodes(rows: DataFrame, above: int, upto: int, slice_rows: int | None = None) -> DataFrame:
    """Episodes of high levels: ``id``, ``start_seq``, ``start_ts``, ``end_ts`` (null if still open) and ``peak``."""
    level = F.col("vc")
    marked = (rows.where(level.isNotNull()).select("id", "seq", "ts", "vc")
              .withColumn("_high", F.when(level > above, True).when(level <= upto, False)))
    known = ordered_scan(marked, ["id"], ["ts", "seq"], {"_was": before(running_last("_high"))}, slice_rows=slice_rows, stage=True)
    was_high = F.coalesce("_was", F.lit(False))
    opened = known.withColumn("_start", F.when(F.col("_high") & ~was_high, F.struct("ts", "seq")))
    held = ordered_scan(opened, ["id"], ["ts", "seq"], {"_episode": running_last("_start")}, slice_rows=slice_rows)
    # An episode's rows: the one that opens it, and those while the last mark before them was high.
    return (held.where(was_high | F.col("_start").isNotNull()).groupBy("id", "_episode")
            .agg(F.min(F.when(~F.col("_high"), F.col("ts"))).alias("end_ts"), F.max("vc").alias("peak"))
            .select("id", F.col("_episode.seq").alias("start_seq"), F.col("_episode.ts").alias("start_ts"), "end_ts", "peak"))
