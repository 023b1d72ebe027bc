"""DuckDB statements stating what the sensor jobs return.

They run over views named after the tables and serve as independent checks of
the Spark jobs in ``rill.plans.sensors``.  Timestamps are built from epoch
microseconds so that they do not depend on a time zone.
"""

_RUN = "PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_JSON = ("CASE WHEN vc IS NULL THEN json_object('id', id, 'ts', ts)::VARCHAR "
         "ELSE json_object('id', id, 'ts', ts, 'vc', vc)::VARCHAR END")

SQUARE_LEVELS_SQL = "SELECT seq, CAST(vc AS BIGINT) * vc AS vc_sq FROM water_readings"

FILTER_EVEN_LEVELS_SQL = "SELECT seq, id, ts, vc FROM water_readings WHERE vc % 2 = 0"

FLAT_MAP_EVEN_SQL = "SELECT seq, vc AS value FROM water_readings WHERE vc % 2 = 0"

KEY_BY_PARITY_SQL = """
SELECT seq, vc, CASE WHEN vc IS NULL THEN NULL WHEN vc % 2 = 0 THEN 'even' ELSE 'odd' END AS parity
FROM water_readings
"""

SHUFFLE_ROWS_SQL = """
SELECT seq, id, ts, vc, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, source FROM water_readings
"""

_ROUTE = "CASE WHEN id = 'sensor_1' THEN 's1' WHEN id = 'sensor_2' THEN 's2' ELSE 'other' END"

SPLIT_SIDE_OUTPUTS_SQL = f"SELECT seq, id, {_ROUTE} AS route FROM water_readings"

TAGGED_LINE_OUTPUT_SQL = f"""
SELECT seq, {_ROUTE} AS tag,
       {_ROUTE} || '> WaterSensor(id=' || id || ', ts=' || ts || ', vc=' || coalesce(vc::VARCHAR, 'null') || ')' AS line
FROM water_readings
"""

ROLLING_SUM_FIRST_FIELDS_SQL = f"""
SELECT seq, id, first_value(ts) OVER ({_RUN}) AS ts, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS vc
FROM water_readings
"""

ROLLING_MAX_LEVEL_SQL = f"""
SELECT seq, id, first_value(ts) OVER ({_RUN}) AS ts, max(vc) OVER ({_RUN}) AS vc FROM water_readings
"""

ROLLING_MIN_LEVEL_SQL = f"""
SELECT seq, id, first_value(ts) OVER ({_RUN}) AS ts, min(vc) OVER ({_RUN}) AS vc FROM water_readings
"""

ROLLING_MAX_BY_ROW_SQL = f"""
SELECT seq, id, b.s AS best_seq, b.t AS ts, b.v AS vc FROM (
  SELECT seq, id, max(CASE WHEN vc IS NOT NULL THEN {{'v': vc, 's': seq, 't': ts}} END) OVER ({_RUN}) AS b
  FROM water_readings)
"""

ROLLING_MIN_BY_ROW_SQL = f"""
SELECT seq, id, b.s AS best_seq, b.t AS ts, b.v AS vc FROM (
  SELECT seq, id, min(CASE WHEN vc IS NOT NULL THEN {{'v': vc, 's': seq, 't': ts}} END) OVER ({_RUN}) AS b
  FROM water_readings)
"""

GLOBAL_RUNNING_SUM_SQL = """
SELECT seq, id, ts, CAST(sum(vc) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS vc_total
FROM water_readings
"""

KEYED_RUNNING_SUM_SQL = f"SELECT seq, id, ts, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS vc FROM water_readings"

RUNNING_LEVEL_TOTAL_SQL = f"SELECT seq, id, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS total FROM water_readings"

RUNNING_LEVEL_AVERAGE_SQL = f"SELECT seq, id, avg(vc) OVER ({_RUN}) AS avg_vc FROM water_readings"

CONSECUTIVE_HIGH_ALERTS_SQL = """
SELECT seq, id, prev_vc, vc FROM (
  SELECT seq, id, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM water_readings)
WHERE prev_vc > 10 AND vc > 10
"""

RUNNING_DISTINCT_LEVELS_SQL = f"""
SELECT seq, id, list_sort(list_distinct(list(vc) OVER ({_RUN}))) AS levels FROM water_readings
"""

RUNNING_TOP3_LEVELS_SQL = f"""
SELECT seq, id, list_slice(list_reverse_sort(list_filter(list(vc) OVER ({_RUN}), lambda x: x IS NOT NULL)), 1, 3)
       AS top3
FROM water_readings
"""

COUNT_WINDOW_TUMBLING_SQL = """
SELECT id, (rn - 1) // 3 + 1 AS win_no, list(seq ORDER BY seq) AS seqs, list(vc ORDER BY seq) AS vcs
FROM (SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM water_readings)
GROUP BY id, (rn - 1) // 3 HAVING count(*) = 3
"""

TRIGGERED_PANES_SQL = COUNT_WINDOW_TUMBLING_SQL.replace("AS win_no", "AS pane_no")

COUNT_WINDOW_SLIDING_SQL = """
SELECT id, seq AS fire_seq, seqs, vcs FROM (
  SELECT id, seq, row_number() OVER w AS rn,
         list(seq) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS seqs,
         list(vc) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS vcs
  FROM water_readings WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE rn % 2 = 0
"""

_US = "epoch_us(ingest_ts)"

WINDOW_ALL_LISTS_SQL = f"""
SELECT make_timestamp(b) AS window_start, make_timestamp(b + 5000000) AS window_end,
       count(*) AS cnt, list(seq ORDER BY seq) AS seqs
FROM (SELECT seq, {_US} - {_US} % 5000000 AS b FROM water_readings) GROUP BY b
"""

WINDOW_REDUCE_STATS_SQL = f"""
SELECT id, make_timestamp(b) AS window_start, make_timestamp(b + 5000000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc, max(vc) AS max_vc, min(vc) AS min_vc,
       arg_min(seq, CASE WHEN vc IS NOT NULL THEN {{'v': -vc, 's': seq}} END) AS max_seq,
       arg_min(seq, CASE WHEN vc IS NOT NULL THEN {{'v': vc, 's': seq}} END) AS min_seq
FROM (SELECT *, {_US} - {_US} % 5000000 AS b FROM water_readings) GROUP BY id, b
"""

WINDOW_AVERAGE_LEVEL_SQL = f"""
SELECT id, make_timestamp(b) AS window_start, make_timestamp(b + 10000000) AS window_end, avg(vc) AS avg_vc
FROM (SELECT *, {_US} - {_US} % 10000000 AS b FROM water_readings) GROUP BY id, b
"""

DYNAMIC_SESSION_COUNTS_SQL = f"""
WITH r AS (
  SELECT id, seq, {_US} AS t, {_US} + CASE WHEN vc > 20 THEN 1000000 ELSE 3000000 END AS e
  FROM water_readings),
p AS (
  SELECT *, max(e) OVER (PARTITION BY id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS prev_end FROM r),
s AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR t > prev_end THEN 1 ELSE 0 END)
         OVER (PARTITION BY id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT id, make_timestamp(min(t)) AS window_start, make_timestamp(max(e)) AS window_end, count(*) AS cnt
FROM s GROUP BY id, sid
"""

_CLASSIFIED = """
WITH c AS (
  SELECT seq, id, ts, vc, ts - ts % 5000 AS ws,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM water_readings),
k AS (
  SELECT *, CASE WHEN seen IS NULL OR seen < ws + 5000 + 3000 THEN 'on_time'
                 WHEN seen < ws + 5000 + 6000 THEN 'tolerated' ELSE 'late' END AS route
  FROM c)
"""

EVENT_TIME_WINDOW_LISTS_SQL = _CLASSIFIED + """
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*) AS cnt, list(seq ORDER BY seq) AS seqs, list(vc ORDER BY seq) AS vcs
FROM k WHERE route = 'on_time' GROUP BY id, ws
"""

ALLOWED_LATENESS_WINDOWS_SQL = _CLASSIFIED + """,
g AS (
  SELECT id, ws, list(seq ORDER BY seq) FILTER (WHERE route = 'on_time') AS onl,
         list(seq ORDER BY seq) FILTER (WHERE route = 'tolerated') AS tol
  FROM k WHERE route <> 'late' GROUP BY id, ws),
f AS (
  SELECT id, ws, coalesce(onl, []) AS onl, coalesce(tol, []) AS tol,
         unnest(range(CASE WHEN len(coalesce(onl, [])) > 0 THEN 0 ELSE 1 END,
                      len(coalesce(tol, [])) + 1)) AS firing
  FROM g)
SELECT id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       CAST(firing AS INTEGER) AS firing,
       len(list_sort(onl || tol[1:firing])) AS cnt, list_sort(onl || tol[1:firing]) AS seqs
FROM f
"""

LATE_ROWS_SIDE_OUTPUT_SQL = _CLASSIFIED + """
SELECT seq, id, ts, vc, make_timestamp(ws * 1000) AS window_start FROM k WHERE route <> 'on_time'
"""

LATE_DATA_ROUTING_SQL = _CLASSIFIED + """
SELECT seq, id, make_timestamp(ws * 1000) AS window_start, route FROM k
"""

ROW_WATERMARKS_SQL = """
SELECT seq, id, ts, m - 3001 AS watermark_ms, lag(m) OVER (ORDER BY seq) - 3001 - ts AS behind_ms FROM (
  SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM water_readings)
"""

SOURCE_WATERMARKS_SQL = f"""
WITH r AS (SELECT source, ts, {_US} AS us, {_US} - {_US} % 60000000 AS m FROM water_readings),
minutes AS (SELECT unnest(range(min(m), max(m) + 1, 60000000)) AS m FROM r),
grid AS (SELECT m, source FROM minutes, (SELECT DISTINCT source FROM r)),
p AS (
  SELECT g.m, g.source,
         (SELECT max(ts) FROM r WHERE r.source = g.source AND r.us < g.m + 60000000) AS max_ts,
         NOT EXISTS (SELECT 1 FROM r WHERE r.source = g.source AND r.us < g.m + 60000000
                     AND r.us >= g.m + 50000000) AS idle
  FROM grid g)
SELECT make_timestamp(m) AS minute, source, max_ts, idle,
       min(CASE WHEN NOT idle AND max_ts IS NOT NULL THEN max_ts - 3001 END) OVER (PARTITION BY m) AS combined_ms
FROM p
"""

DELAYED_LEVEL_ALERTS_SQL = f"""
SELECT DISTINCT id, make_timestamp(({_US} + 5000000) - ({_US} + 5000000) % 1000) AS fire_at
FROM water_readings WHERE vc > 20
"""

CONTROL_SWITCHED_BRANCHES_SQL = """
SELECT r.seq, r.id, c.value AS control,
       CASE WHEN c.value = '1' THEN '1' WHEN c.value = '2' THEN '2' ELSE 'default' END AS branch
FROM water_readings r ASOF LEFT JOIN control_updates c ON r.seq > c.seq
"""

# The rolling sum with the first reading's ts, as the key-value and index sinks see it.
_ROLLING = f"""
WITH s AS (
  SELECT seq, id, first_value(ts) OVER ({_RUN}) AS ts, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS vc,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS pos,
         row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS back
  FROM water_readings)
"""

SENSOR_SUM_KV_LATEST_SQL = _ROLLING + f"SELECT id AS key, {_JSON} AS value FROM s WHERE back = 1"

SENSOR_SUM_KV_LIST_SQL = _ROLLING + f"SELECT id AS key, pos, {_JSON} AS value FROM s"

SENSOR_SUM_KV_SET_SQL = _ROLLING + f"SELECT DISTINCT id AS key, {_JSON} AS value FROM s"

SENSOR_SUM_KV_HASH_SQL = _ROLLING + f"SELECT 'abc' AS hash, id AS field, {_JSON} AS value FROM s WHERE back = 1"

SENSOR_SUM_SEARCH_INDEX_SQL = _ROLLING + f"SELECT 'sensor' AS index, id AS doc_id, {_JSON} AS doc FROM s WHERE back = 1"

READINGS_QUEUE_JSON_SQL = f"SELECT seq, {_JSON} AS value FROM water_readings"

READINGS_QUEUE_RECORDS_SQL = """
SELECT seq, 's1' AS topic,
       encode('WaterSensor(id=' || id || ', ts=' || ts || ', vc=' || coalesce(vc::VARCHAR, 'null') || ')') AS value
FROM water_readings
"""

READINGS_TABLE_UPSERT_SQL = "SELECT seq, id, ts, vc FROM water_readings"

MAP_WITH_RESOURCE_SQL = SQUARE_LEVELS_SQL

ROLLING_REDUCE_SQL = ROLLING_MAX_LEVEL_SQL

CUSTOM_WRITER_DELIVERY_SQL = SENSOR_SUM_KV_LIST_SQL

HIGH_WATER_EPISODES_SQL = """
WITH m AS (
  SELECT id, seq, ts, vc, CASE WHEN vc > 20 THEN 1 WHEN vc <= 10 THEN 0 END AS high
  FROM water_readings WHERE vc IS NOT NULL),
w AS (SELECT *, coalesce(last_value(high IGNORE NULLS) OVER (PARTITION BY id ORDER BY ts, seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS was FROM m),
e AS (SELECT *, sum(CASE WHEN high = 1 AND was = 0 THEN 1 ELSE 0 END)
             OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM w)
SELECT id, min_by(seq, (ts, seq)) AS start_seq, min(ts) AS start_ts, min(ts) FILTER (high = 0) AS end_ts, max(vc) AS peak
FROM e WHERE was = 1 OR high = 1 GROUP BY id, n
"""
