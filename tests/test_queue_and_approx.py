"""Queue decoding against Python's own UTF-8 and JSON handling, and the
approximate jobs against exact answers."""

from __future__ import annotations

import json
import re

import duckdb
import pytest

from rill.plans import behavior, queue, sensors, words


def messages(base):
    return duckdb.connect().execute(
        f"SELECT topic, partition, \"offset\", key, value FROM '{base}/queue_messages.parquet'").fetchall()


def split_space(line):
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queue_strings_and_union(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    msgs = messages(base)
    expected = sorted((t, p, o, None if v is None else bytes(v).decode("utf-8", "replace")) for t, p, o, k, v in msgs)
    got = sorted(tuple(r) for r in queue.queue_string_ingest(spark, base).collect())
    assert got == expected
    text = [bytes(v).decode("utf-8", "replace") for t, p, o, k, v in msgs if t == "text" and v is not None]
    lines = [r[0] for r in duckdb.connect().execute(f"SELECT line FROM '{base}/text_lines.parquet'").fetchall()]
    union = sorted(tuple(r) for r in words.union_streams(spark, base).collect())
    assert union == sorted([("text_lines", x + "<>") for x in lines] + [("queue", x + "<>") for x in text])
    counts = {}
    for line in text:
        for w in split_space(line):
            counts[w] = counts.get(w, 0) + 1
    got = {r.word: (r.cnt, r.message) for r in words.exactly_once_word_count(spark, base).collect()}
    assert got == {w: (c, f"{w}_{c}") for w, c in counts.items()}


def _int_field(obj, name, bits):
    v = obj.get(name)
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queue_json_and_csv(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected_json, expected_csv = [], []
    pattern = re.compile(r"\A[+-]?[0-9]+\Z")
    for t, p, o, k, v in messages(base):
        if t == "sensor_json":
            obj = None
            if v is not None:
                try:
                    obj = json.loads(bytes(v).decode("utf-8"))
                except ValueError:
                    obj = None
            ok = isinstance(obj, dict)
            key_obj = None
            if k is not None:
                try:
                    key_obj = json.loads(bytes(k).decode("utf-8"))
                except ValueError:
                    key_obj = None
            key_id = key_obj.get("id") if isinstance(key_obj, dict) and isinstance(key_obj.get("id"), str) else None
            id_ = obj.get("id") if ok and isinstance(obj.get("id"), str) else None
            expected_json.append((t, p, o, ok, key_id, id_, _int_field(obj, "ts", 64) if ok else None,
                                  _int_field(obj, "vc", 32) if ok else None))
        elif t == "sensor_csv":
            fields = bytes(v).decode("utf-8", "replace").split(",") if v is not None else []
            good = (len(fields) >= 3 and pattern.match(fields[1]) and pattern.match(fields[2])
                    and -2 ** 63 <= int(fields[1]) < 2 ** 63 and -2 ** 31 <= int(fields[2]) < 2 ** 31)
            expected_csv.append((t, p, o, bool(good), fields[0] if good else None,
                                 int(fields[1]) if good else None, int(fields[2]) if good else None))
    got_json = sorted(tuple(r) for r in queue.queue_json_ingest(spark, base).collect())
    assert got_json == sorted(expected_json)
    got_csv = sorted(tuple(r) for r in queue.queue_csv_readings(spark, base).collect())
    assert got_csv == sorted(expected_csv)


def test_approximate_jobs_stay_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    con = duckdb.connect()
    exact = con.execute(f"SELECT count(DISTINCT user_id) FROM '{base}/user_behavior.parquet' "
                        "WHERE behavior = 'pv'").fetchone()[0]
    uv = behavior.approx_unique_visitors(spark, base).collect()[0].uv
    assert abs(uv - exact) <= 0.05 * exact
    counts = dict(con.execute(f"SELECT item_id, count(*) FROM '{base}/user_behavior.parquet' "
                              "WHERE behavior = 'pv' GROUP BY item_id").fetchall())
    n = sum(counts.values())
    hot = {r.item_id: r.pv for r in behavior.approx_hot_items(spark, base).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(hot)
    assert all(counts[i] >= 0.009 * n and abs(pv - counts[i]) <= 0.05 * counts[i] for i, pv in hot.items())
    hourly = {r.window_start: r.uv for r in behavior.approx_hourly_unique_visitors(spark, base).collect()}
    exact_hourly = {r.window_start: r.uv for r in behavior.hourly_unique_visitors(spark, base).collect()}
    assert hourly.keys() == exact_hourly.keys()
    assert all(abs(hourly[w] - exact_hourly[w]) <= max(1.0, 0.05 * exact_hourly[w]) for w in hourly)
    levels = {}
    for id_, vc in con.execute(f"SELECT id, vc FROM '{base}/water_readings.parquet' WHERE vc IS NOT NULL").fetchall():
        levels.setdefault(id_, []).append(vc)
    for r in sensors.approx_level_quantiles(spark, base).collect():
        vals = levels[r.id]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * len(vals)


def _queue_tokens(base):
    rows = duckdb.connect().execute(
        f"SELECT partition, \"offset\", epoch_us(\"timestamp\"), value FROM '{base}/queue_messages.parquet' "
        "WHERE topic = 'text' AND value IS NOT NULL").fetchall()
    out = []
    for part, off, us, v in rows:
        for pos, w in enumerate(split_space(bytes(v).decode("utf-8", "replace"))):
            out.append((w, us, part, off, pos))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queue_windowed_word_counts(spark, data_root, folder):
    import datetime as dt
    from collections import Counter

    base = f"{data_root}/{folder}"
    tokens = _queue_tokens(base)

    def ts(us):
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)

    def got_rows(df):
        return sorted((r.word, r.window_start.replace(tzinfo=None) if r.window_start.tzinfo else r.window_start,
                       r.cnt) for r in df.collect())

    tumbling = Counter((w, us - us % 5_000_000) for w, us, *_ in tokens)
    assert got_rows(words.tumbling_word_counts(spark, base)) == sorted(
        (w, ts(s), c) for (w, s), c in tumbling.items())
    sliding = Counter()
    for w, us, *_ in tokens:
        s = us - us % 2_000_000
        while s + 5_000_000 > us:
            sliding[(w, s)] += 1
            s -= 2_000_000
    assert got_rows(words.sliding_word_counts(spark, base)) == sorted((w, ts(s), c) for (w, s), c in sliding.items())
    by_word = {}
    for w, us, part, off, pos in sorted(tokens, key=lambda t: (t[0], t[1], t[2], t[3], t[4])):
        by_word.setdefault(w, []).append(us)
    sessions = []
    for w, times in by_word.items():
        start = last = times[0]
        n = 0
        for t in times:
            if t > last + 3_000_000:
                sessions.append((w, ts(start), n))
                start, n = t, 0
            last, n = t, n + 1
        sessions.append((w, ts(start), n))
    assert got_rows(words.session_word_counts(spark, base)) == sorted(sessions)


def test_json_value_must_stand_alone(spark):
    # Made-up messages: one good object, then text after it, two objects, and an open one.
    from rill.sources.queue import json_readings
    good = '{"id":"a","ts":1,"vc":2}'
    texts = [good, good + " x", good + good, good + "," + good, good[:-1]]
    rows = [(None, t.encode(), "t", 0, i) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    assert [r.ok for r in json_readings(messages, "t").orderBy("offset").collect()] == [True, False, False, False, False]


def test_window_stats_take_the_smallest_level(spark):
    from pyspark.sql import functions as F
    from rill.operators.windows import window_stats
    df = spark.createDataFrame([(1, "a", -2**31), (2, "a", 5)], "seq long, id string, vc int")
    row = window_stats(df, "id", F.timestamp_seconds(F.lit(0)), "5 seconds", "vc", "seq").first()
    assert (row.max_vc, row.max_seq, row.min_vc, row.min_seq) == (5, 2, -2**31, 1)
