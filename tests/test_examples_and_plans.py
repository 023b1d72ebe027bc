"""Small worked examples with known answers, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rill.operators import rolling, windows
from rill.operators.joins import branch_of, control_in_force
from rill.plans import behavior, payments, sensors, words

# Six readings of two sensors in arrival order: (seq, id, ts, vc).
SIX = [(1, "north", 7, 12), (2, "north", 9, 8), (3, "south", 3, 40),
       (4, "north", 8, 25), (5, "south", 5, 40), (6, "north", 12, 25)]


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(SIX, "seq long, id string, ts long, vc int")


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


@pytest.mark.parametrize("slice_rows", [None, 1])
def test_rolling_examples(six, slice_rows):
    s = rolling.rolling_with_first(six, "id", "vc", "seq", "sum", slice_rows=slice_rows)
    assert by_seq(s, "ts", "vc") == [(7, 12), (7, 20), (3, 40), (7, 45), (3, 80), (7, 70)]
    m = rolling.rolling_with_first(six, "id", "vc", "seq", "max", slice_rows=slice_rows)
    assert by_seq(m, "ts", "vc") == [(7, 12), (7, 12), (3, 40), (7, 25), (3, 40), (7, 25)]
    latest = rolling.rolling_extreme_row(six, "id", "vc", "seq", ["ts", "vc"], True, True, slice_rows=slice_rows)
    assert by_seq(latest, "best_ts", "best_vc") == [(7, 12), (7, 12), (3, 40), (8, 25), (5, 40), (12, 25)]
    earliest = rolling.rolling_extreme_row(six, "id", "vc", "seq", ["ts", "vc"], False, False, slice_rows=slice_rows)
    assert by_seq(earliest, "best_ts") == [(7,), (9,), (3,), (9,), (3,), (9,)]
    top = rolling.running_top_k3(six, "id", "vc", "seq", "top3", slice_rows=slice_rows)
    assert by_seq(top, "top3") == [([12],), ([12, 8],), ([40],), ([25, 12, 8],), ([40, 40],), ([25, 25, 12],)]
    avg = rolling.running_average(six, "id", "vc", "seq", "a", slice_rows=slice_rows)
    assert by_seq(avg, "a") == [(12.0,), (10.0,), (40.0,), (15.0,), (40.0,), (17.5,)]
    high = rolling.consecutive_above(six, "id", "vc", "seq", 10, slice_rows=slice_rows)
    assert [r.seq for r in high.orderBy("seq").collect()] == [5, 6]


def test_window_boundaries(spark):
    ts = spark.createDataFrame([(1, "k", 10_000), (2, "k", 11_000)], "seq long, id string, t long")
    sliding = windows.window_counts(ts, ["seq"], F.timestamp_millis("t"), "5 seconds", "2 seconds")
    assert sorted((r.seq, r.cnt) for r in sliding.groupBy("seq").count().withColumnRenamed("count", "cnt")
                  .collect()) == [(1, 3), (2, 2)]
    rows = spark.createDataFrame([(1, "k", 0), (2, "k", 3_000_000), (3, "k", 6_001_000)], "seq long, id string, t long")
    s = windows.sessions(rows, ["id"], F.col("t"), F.lit(3_000_000), "seq")
    assert sorted((r._start, r._end, r.cnt) for r in s.collect()) == [(0, 6_000_000, 2), (6_001_000, 9_001_000, 1)]


def test_count_windows(spark):
    rows = spark.createDataFrame([(i, "k", i) for i in range(1, 8)], "seq long, id string, vc int")
    tumbling = rolling.count_windows_tumbling(rows, "id", "seq", 3, ["seq"])
    assert sorted(r.seqs for r in tumbling.collect()) == [[1, 2, 3], [4, 5, 6]]
    sliding = rolling.count_windows_sliding(rows, "id", "seq", 3, 2, ["seq"])
    assert sorted(r.seqs for r in sliding.collect()) == [[1, 2], [2, 3, 4], [4, 5, 6]]


def test_event_time_windows_and_lateness(spark):
    rows = spark.createDataFrame([(i + 1, "k", t) for i, t in enumerate([1000, 4000, 8000, 2000, 11000, 3000])],
                                 "seq long, id string, ts long")
    lists = windows.event_time_window_lists(rows, "id", "ts", "seq", 5000, 3000, ["ts"])
    assert sorted(r.tss for r in lists.collect()) == [[1000, 4000], [8000], [11000]]
    firings = windows.allowed_lateness_firings(rows, "id", "ts", "seq", 5000, 3000, 3000)
    first = sorted((r.firing, r.seqs) for r in firings.collect() if r.window_start.timestamp() == 0)
    assert first == [(0, [1, 2]), (1, [1, 2, 4])]


def test_control_branches(spark):
    data = spark.createDataFrame([(1, "a"), (3, "b"), (5, "c")], "seq long, id string")
    control = spark.createDataFrame([(2, "1"), (4, "9")], "seq long, value string")
    out = control_in_force(data, control, "seq", "value", ["id"])
    got = [r.b for r in out.select("seq", branch_of(F.col("control"), ["1", "2"], "default").alias("b"))
           .orderBy("seq").collect()]
    assert got == ["default", "1", "default"]


PURE_JOBS = [behavior.sliding_page_views, behavior.hot_items_top_n, payments.payment_reconciliation,
             sensors.rolling_sum_first_fields, sensors.running_top3_levels, sensors.control_switched_branches,
             sensors.event_timer_firings, sensors.cancellable_level_alerts, words.running_word_count]


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_builtin_jobs_run_no_python(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = behavior.total_page_views(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<behavior:string>" in plan


@pytest.mark.parametrize("slice_rows", [None, 50])
def test_user_reducer_matches_builtin_form(spark, data_root, slice_rows):
    def _keep_first_ts_max_vc(acc, row):
        return {"ts": acc["ts"], "vc": max(acc["vc"], row["vc"])}

    base = f"{data_root}/sf0.001"
    r = spark.read.parquet(f"{base}/water_readings.parquet").where("vc IS NOT NULL").select("seq", "id", "ts", "vc")
    got = rolling.rolling_reduce_with(r, "id", "seq", ["ts", "vc"], _keep_first_ts_max_vc,
                                      "id string, seq long, ts long, vc int", slice_rows=slice_rows)
    expected = rolling.rolling_with_first(r, "id", "vc", "seq", "max").select("id", "seq", "ts", "vc")
    assert sorted(tuple(x) for x in got.collect()) == sorted(tuple(x) for x in expected.collect())


def test_quarantine_and_strict_parsing(spark):
    from rill.plans.queue import good_readings, parse_lines, quarantined_lines, strict_readings
    # Made-up collector lines: two good, three bad (space, fraction, 64-bit level).
    lines = spark.createDataFrame([(1, "s_1,100,5"), (2, "s_2, 200,6"), (3, "s_3,300,7.5"),
                                   (4, "s_4,400,99999999999"), (5, "S_5,500,-3,extra")], "line_id long, line string")
    assert sorted(r.line_id for r in quarantined_lines(lines).collect()) == [2, 3, 4]
    assert sorted((r.id, r.ts, r.vc) for r in good_readings(lines).collect()) == [("S_5", 500, -3), ("s_1", 100, 5)]
    with pytest.raises(Exception, match="bad input line"):
        strict_readings(parse_lines(lines)).collect()


def test_view_after_its_window_closed_is_dropped(spark):
    """A row that is no view closes the first two windows; the view after it counts only in the open one."""
    rows = [(1, 100, "pv"), (2, 3603, "cart"), (3, 200, "pv"), (4, 1900, "pv")]
    counts = behavior.sliding_page_view_counts(spark.createDataFrame(rows, "seq long, ts long, behavior string"))
    assert sorted((r.window_start[11:16], r.pv) for r in counts.collect()) == [("00:00", 1), ("00:30", 1), ("23:30", 1)]


def test_flagship_shuffles_no_raw_rows(spark, data_root):
    plan = behavior.sliding_page_views(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(seq" not in plan and "BroadcastHashJoin" in plan
