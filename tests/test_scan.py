"""Sliced ordered scans give the same answers however finely a key is cut."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rill.operators import rolling, text
from rill.operators.aggregates import windowed_top_n
from rill.operators.joins import control_in_force
from rill.operators.scan import ordered_scan, running_distinct, running_sum, with_seen
from rill.plans import sensors_sql, words
from tests.conftest import duck_for, rows_of

SLICES = [1, 37, 500]


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def readings(spark, base):
    return spark.read.parquet(f"{base}/water_readings.parquet").select("seq", "id", "ts", "vc")


@pytest.mark.parametrize("slice_rows", SLICES)
def test_rolling_sum_first_fields(spark, base, slice_rows):
    got = rolling.rolling_with_first(readings(spark, base), "id", "vc", "seq", "sum", slice_rows=slice_rows)
    expected = duck_for(base).execute(sensors_sql.ROLLING_SUM_FIRST_FIELDS_SQL).fetchall()
    assert rows_of(got.select("seq", "id", "ts", "vc").collect()) == rows_of(expected)


@pytest.mark.parametrize("slice_rows", SLICES)
def test_top3_distinct_previous(spark, base, slice_rows):
    r = readings(spark, base)
    duck = duck_for(base)
    top = rolling.running_top_k3(r, "id", "vc", "seq", "top3", slice_rows=slice_rows).select("seq", "id", "top3")
    assert rows_of(top.collect()) == rows_of(duck.execute(sensors_sql.RUNNING_TOP3_LEVELS_SQL).fetchall())
    levels = rolling.running_distinct_values(r, "id", "vc", "seq", "levels", slice_rows=slice_rows)
    assert rows_of(levels.select("seq", "id", "levels").collect()) == rows_of(
        duck.execute(sensors_sql.RUNNING_DISTINCT_LEVELS_SQL).fetchall())
    high = rolling.consecutive_above(r, "id", "vc", "seq", 10, slice_rows=slice_rows)
    assert rows_of(high.select("seq", "id", "prev_vc", "vc").collect()) == rows_of(
        duck.execute(sensors_sql.CONSECUTIVE_HIGH_ALERTS_SQL).fetchall())


@pytest.mark.parametrize("slice_rows", SLICES)
def test_global_scans(spark, base, slice_rows):
    r = readings(spark, base)
    duck = duck_for(base)
    total = ordered_scan(r, [], ["seq"], {"vc_total": running_sum("vc")}, slice_rows=slice_rows)
    assert rows_of(total.select("seq", "id", "ts", F.col("vc_total").cast("bigint")).collect()) == rows_of(
        duck.execute(sensors_sql.GLOBAL_RUNNING_SUM_SQL).fetchall())
    seen = with_seen(r, slice_rows=slice_rows).select("seq", "seen")
    expected = duck.execute("SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
                            " FROM water_readings").fetchall()
    assert rows_of(seen.collect()) == rows_of(expected)
    ctl = spark.read.parquet(f"{base}/control_updates.parquet")
    branches = control_in_force(r.select("seq", "id"), ctl, "seq", "value", ["id"], slice_rows=slice_rows)
    expected = duck.execute("SELECT r.seq, r.id, c.value FROM water_readings r "
                            "ASOF LEFT JOIN control_updates c ON r.seq > c.seq").fetchall()
    assert rows_of(branches.select("seq", "id", "control").collect()) == rows_of(expected)


@pytest.mark.parametrize("slice_rows", [50, 5000])
def test_running_word_count(spark, base, slice_rows):
    lines = spark.read.parquet(f"{base}/text_lines.parquet")
    got = text.running_word_counts(lines, "line", "line_no", slice_rows=slice_rows)
    assert rows_of(got.collect()) == rows_of(duck_for(base).execute(words.RUNNING_WORD_COUNT_SQL).fetchall())


def test_results_do_not_depend_on_partitioning(spark, base):
    r = readings(spark, base)
    one = rolling.keyed_running_sum(r.repartition(1), "id", "vc", "seq", "t", slice_rows=37)
    many = rolling.keyed_running_sum(r.repartition(13, "ts"), "id", "vc", "seq", "t", slice_rows=37)
    assert rows_of(one.collect()) == rows_of(many.collect())


def test_a_key_with_a_third_of_the_rows_is_cut(spark):
    from pyspark.sql import Window

    from rill.operators.scan import SLICE, assign_slices
    # 3,000 rows: key "hot" holds 1,000 of them, the rest spread over 200 keys.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 200}", i % 17) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, id string, vc int")
    slicing = assign_slices(df, ["id"], "seq", slice_rows=100)
    per_key = {r.id: r.n for r in slicing.df.groupBy("id").agg(F.countDistinct(SLICE).alias("n")).collect()}
    assert per_key["hot"] >= 8 and max(n for k, n in per_key.items() if k != "hot") == 1
    largest = slicing.df.groupBy("id", SLICE).count().agg(F.max("count")).first()[0]
    assert largest <= 200
    got = rolling.keyed_running_sum(df, "id", "vc", "seq", "total", slice_rows=100)
    w = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.withColumn("total", F.sum("vc").over(w))
    cols = ["seq", "id", "vc", "total"]
    assert rows_of(got.select(cols).collect()) == rows_of(expected.select(cols).collect())


def test_clustered_order_values_still_give_even_slices(spark):
    from rill.operators.scan import SLICE, assign_slices
    # Made-up skew: 1,800 rows of one key packed into a narrow seq range, 200 spread far apart.
    rows = [(i, "hot", 1) for i in range(1800)] + [(10_000_000 + i * 50_000, "hot", 1) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, id string, vc int")
    sizes = [r["count"] for r in assign_slices(df, ["id"], "seq", slice_rows=100).df.groupBy(SLICE).count().collect()]
    assert len(sizes) >= 15 and max(sizes) <= 250
    got = rolling.keyed_running_sum(df, "id", "vc", "seq", "total", slice_rows=100)
    assert sorted(r.total for r in got.collect()) == list(range(1, 2001))


@pytest.mark.parametrize("slice_rows", [None, 37])
def test_sessions_native_and_sliced(spark, base, slice_rows):
    from rill.operators.windows import sessions
    r = spark.read.parquet(f"{base}/water_readings.parquet")
    gap = F.when(F.col("vc") > 20, F.lit(1_000_000)).otherwise(F.lit(3_000_000))
    s = sessions(r, ["id"], F.unix_micros("ingest_ts"), gap, "seq", slice_rows=slice_rows)
    got = s.select("id", F.timestamp_micros("_start"), F.timestamp_micros("_end"), "cnt")
    assert rows_of(got.collect()) == rows_of(duck_for(base).execute(sensors_sql.DYNAMIC_SESSION_COUNTS_SQL).fetchall())


def test_carried_sets_join_after_the_windows(spark):
    """A carried set stands in no row that a window sorts."""
    df = spark.range(400).selectExpr("id seq", "'a' key", "cast(id % 7 as int) value")
    out = ordered_scan(df, ["key"], ["seq"], {"levels": running_distinct("value")}, slice_rows=100)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    carry, rows = plan.index("Join LeftOuter"), plan.index("collect_set(value")
    assert carry < rows and "Window" not in plan[:carry]
    assert [r.levels for r in out.orderBy("seq").collect()] == [list(range(min(i + 1, 7))) for i in range(400)]


def test_top_items_of_overlapping_windows(spark):
    """Windows of 50 minutes every 20 minutes, counted from panes of 10 minutes."""
    rows = [(i * 97 % 7200, i * i % 5) for i in range(300)] + [(None, 1), (-5, None)]
    df = spark.createDataFrame(rows, "ts long, item long")
    out = windowed_top_n(df, "item", F.timestamp_seconds("ts"), "50 minutes", "20 minutes", 2)
    want = {}
    for start in range(-3600, 7200, 1200):
        counts = Counter(item for ts, item in rows if ts is not None and start <= ts < start + 3000)
        best = sorted(counts.items(), key=lambda c: (-c[1], c[0] is not None, c[0]))[:2]
        want |= {(start, i): (item, n) for i, (item, n) in enumerate(best, 1)}
    got = out.selectExpr("unix_seconds(window_start) s", "unix_seconds(window_end) e", "rank", "item", "pv").collect()
    assert {(r.s, r["rank"]): (r.item, r.pv) for r in got} == want and all(r.e - r.s == 3000 for r in got)
    # Rows are counted before they are copied to each window that holds them.
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2
