"""Stream jobs against plain record-by-record references, under different batch limits."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rill.plans import behavior, marketing, payments, queue, sensors, words
from rill.session import scratch_path
from rill.sinks.entries import EntryTables
from rill.streaming import turns
from rill.streaming.turns import  ranges

EPOCH = dt.datetime(1970, 1, 1)


def save(spark, tmp_path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def sensor_folder(spark, tmp_path):
    rng = random.Random(3)
    rows = [(s, rng.choice(["a", "b", "c"]), rng.randrange(100), rng.choice([None, 1, 2, 2, 3])) for s in range(1, 60)]
    rows += [(100, "only null", 5, None), (101, "once", 6, 7)]
    rng.shuffle(rows)
    control = [(s + .5, v) for s, v in [(4, "1"), (5, " 1"), (20, "2"), (21, "x"), (40, ""), (55, "1"), (300, "2")]]
    # Doubled, so that control values stand between the readings.
    data = [(2 * s, i, t, v) for s, i, t, v in rows]
    return save(spark, tmp_path, water_readings=(data, "seq long, id string, ts long, vc int"),
                control_updates=([(int(2 * s), v) for s, v in control], "seq long, value string")), data, [(int(2 * s), v) for s, v in control]


def plain_windows(rows):
    """Views per window and item; the largest earlier time decides what is late."""
    counts, seen = {}, None
    for _, item, kind, ts in sorted(rows):
        if kind == "pv":
            for end in (ts - ts % 1800 + 1800, ts - ts % 1800 + 3600):
                if seen is None or seen < end + 3:
                    counts[end, item] = counts.get((end, item), 0) + 1
        seen = ts if seen is None else max(seen, ts)
    return counts


def test_a_rejected_document_fails_the_batch(spark):
    tables = EntryTables(spark, scratch_path(spark, "entries"))
    entries = spark.createDataFrame([("index", "", 0, 1, "{}")], "target string, key string, pos long, seq long, value string")
    with pytest.raises(Exception, match="rejects"):
        tables.deliver(entries, 0)
    tables.deliver(entries.withColumn("target", F.lit("string")), 1)
    assert tables.held().count() == 1


def test_collector_files_as_batch_and_stream(spark, tmp_path):
    # Deliberately odd lines, made up for this test.
    (tmp_path / "in" / "host=007").mkdir(parents=True)
    (tmp_path / "in" / "host=b").mkdir()
    (tmp_path / "in" / "host=007" / "a.txt").write_bytes(b"s1,5,7\r\n\ns\r1,+6,-2,more\ns1,7, 8\ns1,8,9\r\r\n,1,2\n")
    (tmp_path / "in" / "host=b" / "b.txt").write_bytes(b"x\n")
    state, target = str(tmp_path / "state"), str(tmp_path / "stream")
    batch = queue.ingest_files(spark, str(tmp_path / "in"), str(tmp_path / "batch"))
    stream = queue.ingest_files(spark, str(tmp_path / "in"), target, state)
    assert rows_of(batch) == rows_of(stream)
    assert rows_of(queue.ingest_report(stream)) == [("007", 6, 3, 3, 7), ("b", 1, 0, 1, None)]
    assert {r.line for r in stream.where("route = 'quarantine'").collect()} == {"", "s1,7, 8", "s1,8,9\r", "x"}
    (tmp_path / "in" / "host=b" / "later.txt").write_bytes(b"s2,1,4\n")
    assert rows_of(queue.ingest_report(queue.ingest_files(spark, str(tmp_path / "in"), target, state)))[1] == ("b", 2, 1, 1, 4)
    (tmp_path / "none").mkdir()
    assert queue.ingest_files(spark, str(tmp_path / "none"), str(tmp_path / "empty")).count() == 0
    assert queue.ingest_files(spark, str(tmp_path / "none"), str(tmp_path / "empty-stream"), str(tmp_path / "empty-state")).count() == 0


def test_payment_timeouts_and_conversion(spark, tmp_path):
    orders = [(1, "create", 0), (1, "pay", 900), (2, "create", 0), (2, "pay", 901), (3, "create", 0), (4, "create", 100), (4, "create", 100), (5, "pay", 3),
              (6, "create", 50), (6, "pay", 40), (7, "create", 101), (8, "create", 1001)]
    clicks = [(1, 10, "pv", 5), (1, 10, "buy", 5), (2, 10, "pv", 9), (2, 10, "buy", 8), (3, 10, "buy", 9), (2, 11, "cart", 1), (4, 12, "pv", 1), (4, 12, "pv", 1)]
    folder = save(spark, tmp_path, order_events=([(o, e, "", t) for o, e, t in orders], "order_id long, event_type string, tx_id string, event_time long"),
                  user_behavior=(clicks, "user_id long, item_id long, behavior string, ts long"))
    assert rows_of(payments.order_payment_timeouts(spark, folder)) == [(2, 0, 901), (3, 0, None), (4, 100, None)]
    assert rows_of(behavior.item_conversion(spark, folder)) == [(10, 2, 1, .5), (12, 1, 0, 0.0)]


def test_episodes_retention_and_blocked_clicks(spark, tmp_path):
    levels = [25, 15, 30, 11, 10, 5, 21, None, 9, 22, 20]
    water = spark.createDataFrame([(100 - i, "a", i, v) for i, v in enumerate(levels)] + [(200, "b", 1, 20)], "seq long, id string, ts long, vc int")
    expected = [("a", 100, 0, 4, 30), ("a", 91, 9, None, 22), ("a", 94, 6, 8, 21)]
    assert rows_of(sensors.episodes(water, 20, 10)) == expected
    assert rows_of(sensors.episodes(water, 20, 10, slice_rows=2)) == expected
    events = [(1, "install", "x", 1), (1, "install", "x", 1), (1, "uninstall", "y", 5), (1, "install", None, 5), (1, "install", "x", 9),
              (2, "install", "x", 3), (2, "install", "x", 4), (2, "uninstall", "x", 4), (3, "update", "z", 1)]
    clicks = [(s, 1, 7, "pv", 86_399 + (s > 15)) for s in range(1, 20)] + [(50, 1, 7, "pv", 5), (51, 1, 7, "buy", 5), (52, 2, 7, "pv", 5)]
    folder = save(spark, tmp_path, marketing_events=(events, "user_id long, behavior string, channel string, ts long"),
                  user_behavior=(clicks, "seq long, user_id long, item_id long, behavior string, ts long"))
    assert rows_of(marketing.channel_install_retention(spark, folder)) == [("x", 4, 2, .5), (None, 1, 0, 1.0)]
    clean = str(tmp_path / "clean")
    assert rows_of(behavior.click_fraud_blocks(spark, folder, clean)) == [(1, 7, dt.date(1970, 1, 1), 16, 6, 11)]
    assert sorted(r.seq for r in spark.read.parquet(clean).collect()) == [*range(1, 11), 16, 17, 18, 19, 52]


def test_a_turn_holds_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(turns, "TURN_ROWS", 100)
    parts = [part.count() for part in ranges(spark.range(1000), "id", 3)]
    assert sum(parts) == 1000 and len(parts) == 10 and max(parts) <= 110
    assert len(ranges(spark.range(90), "id", 3)) == 3
