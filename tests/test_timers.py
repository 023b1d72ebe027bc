"""Timer jobs against a direct simulation of the timer rules, record by record."""

from __future__ import annotations

import collections

import duckdb
import pytest

from rill.plans import sensors


def simulate(rows, kind):
    pending = collections.defaultdict(set)
    recent, fresh, last = {}, collections.defaultdict(lambda: True), {}
    seen, out = None, []
    for _seq, id_, ts, vc in rows:
        if kind == "all":
            pending[id_].add(ts + 5000)
        elif kind == "cancel":
            if vc is not None and vc > 20:
                recent[id_] = ts + 5000
                pending[id_].add(ts + 5000)
            elif vc == 10 and id_ in recent and recent[id_] in pending[id_]:
                pending[id_].discard(recent[id_])
        elif vc is not None:
            if fresh[id_] or not vc > last[id_]:
                pending[id_] = {ts + 5000}
                fresh[id_] = False
            last[id_] = vc
        seen = ts if seen is None else max(seen, ts)
        for k in list(pending):
            for t in [t for t in pending[k] if t + 3001 <= seen]:
                out.append((k, t))
                pending[k].discard(t)
                fresh[k] = True
    out.extend((k, t) for k, ts_ in pending.items() for t in ts_)
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("kind,job", [("all", sensors.event_timer_firings),
                                      ("cancel", sensors.cancellable_level_alerts),
                                      ("rising", sensors.rising_level_alerts)])
def test_timer_jobs_follow_the_rules(spark, data_root, folder, kind, job):
    base = f"{data_root}/{folder}"
    rows = duckdb.connect().execute(
        f"SELECT seq, id, ts, vc FROM '{base}/water_readings.parquet' ORDER BY seq").fetchall()
    assert sorted(tuple(r) for r in job(spark, base).collect()) == simulate(rows, kind)


def _readings(spark, rows):
    return spark.createDataFrame([(i + 1, "s", ts, vc) for i, (ts, vc) in enumerate(rows)],
                                 "seq long, id string, ts long, vc int")


def test_cancel_deletes_only_the_latest_timer(spark):
    from rill.operators.timers import event_timer_firings
    from pyspark.sql import functions as F
    df = _readings(spark, [(1000, 30), (2000, 30), (3000, 10), (20000, 15)])
    out = event_timer_firings(df, "id", "ts", "seq", 5000, 3000, arm=F.col("vc") > 20, cancel=F.col("vc") == 10)
    assert sorted(r.fire_ts for r in out.collect()) == [6000]


def test_rising_alert_restarts_after_a_drop(spark):
    from rill.operators.timers import rising_alerts
    alert = rising_alerts(_readings(spark, [(1000, 10), (2000, 20), (9001, 40)]), "id", "vc", "ts", "seq", 5000, 3000)
    assert [r.fire_ts for r in alert.collect()] == [6000]
    dropped = rising_alerts(_readings(spark, [(1000, 10), (2000, 20), (9001, 5)]), "id", "vc", "ts", "seq", 5000, 3000)
    assert [r.fire_ts for r in dropped.collect()] == [14001]


def test_repeated_timer_times_fire_once(spark):
    from rill.operators.timers import event_timer_firings
    out = event_timer_firings(_readings(spark, [(1000, 1), (1000, 1), (2000, 1)]), "id", "ts", "seq", 5000, 3000)
    assert sorted(r.fire_ts for r in out.collect()) == [6000, 7000]
