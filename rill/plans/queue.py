"""Ingestion jobs: queue messages, raw collector lines and per-host token history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.records import parse_reading_text
from rill.operators.text import token_history
from rill.session import file_system
from rill.sinks.outputs import write_routes
from rill.sources import queue
from rill.sources.files import host_lines
from rill.sources.tables import queue_messages, sensor_lines
from rill.streaming.jobs import run_available

CSV_TOPIC = "sensor_csv"
JSON_TOPIC = "sensor_json"


def queue_string_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message decoded as a UTF-8 string, with its position."""
    return queue.strings(queue_messages(spark, base_dir))


def queue_json_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON key and value of each message on the sensor JSON topic."""
    return queue.json_readings(queue_messages(spark, base_dir), JSON_TOPIC)


def queue_csv_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings parsed from the comma-separated sensor topic; bad messages flagged."""
    return queue.csv_readings(queue_messages(spark, base_dir), CSV_TOPIC)


def dedup_queue_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages without producer retries: the first copy of each repeated payload."""
    return queue.drop_retries(queue_messages(spark, base_dir))


def parse_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Typed readings from raw lines, with ``ok`` false (and nulls) for bad lines."""
    parsed = parse_reading_text(F.col(text)).alias("_r")
    return lines.withColumn("_r", parsed).select(
        *[c for c in lines.columns if c != text], F.col("_r.ok").alias("ok"),
        F.col("_r.id").alias("id"), F.col("_r.ts").alias("ts"), F.col("_r.vc").alias("vc"))


def parse_sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collector lines parsed into typed readings; bad lines flagged for quarantine."""
    lines = sensor_lines(spark, base_dir).select("line_id", "host", "line")
    return parse_lines(lines).select("line_id", "host", "ok", "id", "ts", "vc")


def quarantined_lines(lines: DataFrame, line_id: str = "line_id", text: str = "line") -> DataFrame:
    """Lines that fail to parse, with their id and original text, for a quarantine output."""
    parsed = parse_reading_text(F.col(text))
    return lines.where(~parsed["ok"]).select(line_id, text)


def good_readings(lines: DataFrame, text: str = "line") -> DataFrame:
    """Typed readings of the lines that parse; the rest belong in quarantine."""
    return parse_lines(lines, text).where("ok").drop("ok")


INGESTED = "host string, id string, ts long, vc int, line string, route string"


def ingest_files(spark: SparkSession, source: str, target: str, checkpoint: str | None = None) -> DataFrame:
    """Write the lines in the collectors' files to ``target``: typed readings to route=readings, bad lines to route=quarantine.

    With a ``checkpoint`` the folder is read as a stream, which takes only files it has not seen.  Returns all that ``target`` holds.
    """
    place, files = file_system(spark, target)
    files.mkdirs(place)
    lines = host_lines(spark, source, streaming=checkpoint is not None)
    good = F.col("ok")
    rows = parse_lines(lines.withColumn("raw", F.col("line"))).select(
        "host", "id", "ts", "vc", F.when(~good, F.col("raw")).alias("line"), F.when(good, "readings").otherwise("quarantine").alias("route"))
    if checkpoint is None:
        write_routes(rows, "route", target)
    else:
        run_available(write_routes(rows, "route", target, checkpoint))
    return spark.read.schema(INGESTED).parquet(target)


def ingest_report(ingested: DataFrame) -> DataFrame:
    """Per host: lines read, good readings, rejected lines and the sum of the levels."""
    good = F.col("route") == "readings"
    return ingested.groupBy("host").agg(F.count(F.lit(1)).alias("lines"), F.count_if(good).alias("readings"),
                                        F.count_if(~good).alias("rejected"), F.sum("vc").alias("total"))


def strict_readings(parsed: DataFrame, line_id: str = "line_id") -> DataFrame:
    """Good readings only; the job fails at the first bad line."""
    return parsed.withColumn(
        "ok", F.when(F.col("ok"), F.col("ok")).otherwise(
            F.raise_error(F.concat(F.lit("bad input line "), F.col(line_id).cast("string")))))


def token_history_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collector host, every comma-separated token of its lines in order."""
    lines = sensor_lines(spark, base_dir).select("line_id", "host", "line")
    return token_history(lines, "host", "line", "line_id").select("host", "pos", "line_id", "token")



DEDUP_QUEUE_MESSAGES_SQL = """
SELECT topic, partition, min("offset") AS "offset", key, value
FROM queue_messages WHERE value IS NOT NULL GROUP BY topic, partition, key, value
UNION ALL
SELECT topic, partition, "offset", key, value FROM queue_messages WHERE value IS NULL
"""

_FIELDS = """
WITH f AS (
  SELECT line_id, host, string_split(line, ',') AS p FROM sensor_lines),
g AS (
  SELECT line_id, host, p[1] AS f1,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS vc
  FROM f)
"""

PARSE_SENSOR_LINES_SQL = _FIELDS + """
SELECT line_id, host, ts IS NOT NULL AND vc IS NOT NULL AS ok,
       CASE WHEN ts IS NOT NULL AND vc IS NOT NULL THEN f1 END AS id,
       CASE WHEN ts IS NOT NULL AND vc IS NOT NULL THEN ts END AS ts,
       CASE WHEN ts IS NOT NULL AND vc IS NOT NULL THEN vc END AS vc
FROM g
"""

TOKEN_HISTORY_RESTART_SQL = """
WITH t AS (
  SELECT host, line_id,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks
  FROM sensor_lines),
o AS (
  SELECT *, coalesce(sum(len(toks)) OVER (PARTITION BY host ORDER BY line_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM t)
SELECT host, CAST(before + generate_subscripts(toks, 1) - 1 AS BIGINT) AS pos, line_id, unnest(toks) AS token
FROM o
"""
