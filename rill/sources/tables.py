"""Readers for the event tables the jobs consume.

Each table is one Parquet data set under a base folder.  Readers only select
and name columns; Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "user_behavior", "water_readings", "sensor_lines", "marketing_events",
    "order_events", "receipts", "text_lines", "queue_messages", "control_updates",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one event table; the schema comes from the Parquet footer."""
    return spark.read.parquet(table_path(base_dir, name))


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed water-level readings: seq, id, ts (ms), vc, ingest_ts, source."""
    return read_table(spark, base_dir, "water_readings")


def behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop click log: seq, user_id, item_id, category_id, behavior, ts (s)."""
    return read_table(spark, base_dir, "user_behavior")


def marketing(spark: SparkSession, base_dir: str) -> DataFrame:
    """App marketing events: user_id, behavior, channel, ts (ms)."""
    return read_table(spark, base_dir, "marketing_events")


def order_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events: order_id, event_type, tx_id, event_time (s)."""
    return read_table(spark, base_dir, "order_events")


def receipt_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment provider receipts: tx_id, pay_channel, event_time (s)."""
    return read_table(spark, base_dir, "receipts")


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free text: line_no, feed, line."""
    return read_table(spark, base_dir, "text_lines")


def sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw collector lines: line_id, host, line, ingest_ts."""
    return read_table(spark, base_dir, "sensor_lines")


def queue_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages as read from a queue, in the columns of Spark's Kafka source."""
    return read_table(spark, base_dir, "queue_messages")


def control_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broadcast control values: seq, value, updated_at."""
    return read_table(spark, base_dir, "control_updates")
