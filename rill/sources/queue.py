"""Queue (Kafka-style) sources.

A queue DataFrame has the columns of Spark's Kafka source: key, value (binary),
topic, partition, offset, timestamp, timestampType.  Live reads use
``read_kafka``; tables and replayed files with the same columns go through the
same decoding functions, batch or streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.functions.records import is_json_object, json_integer, json_string, parse_reading_text
from rill.functions.text import is_utf8, utf8_text

POSITION = ["topic", "partition", "offset"]


def read_kafka(spark: SparkSession, servers: str, topics: str, starting: str = "latest",
               streaming: bool = True) -> DataFrame:
    """Committed messages of ``topics`` from a Kafka cluster (needs the Kafka connector)."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting)
            .option("kafka.isolation.level", "read_committed")
            .load())


def strings(messages: DataFrame) -> DataFrame:
    """Position and value decoded as UTF-8 text (``line``; null for a null value)."""
    return messages.select(*POSITION, utf8_text("value").alias("line"))


def topic_lines(messages: DataFrame, topic: str) -> DataFrame:
    """Decoded non-null values of one topic, with position and broker time."""
    return (messages.where((F.col("topic") == topic) & F.col("value").isNotNull())
            .select(*POSITION, "timestamp", utf8_text("value").alias("line")))


def csv_readings(messages: DataFrame, topic: str) -> DataFrame:
    """Readings parsed from ``id,ts,vc`` values; bad and null values get ``ok`` false."""
    parsed = parse_reading_text(utf8_text("value"))
    return (messages.where(F.col("topic") == topic)
            .select(*POSITION, parsed.alias("_r"))
            .select(*POSITION, F.coalesce(F.col("_r.ok"), F.lit(False)).alias("ok"),
                    F.col("_r.id").alias("id"), F.col("_r.ts").alias("ts"), F.col("_r.vc").alias("vc")))


def json_readings(messages: DataFrame, topic: str) -> DataFrame:
    """JSON key and value of each message: ``ok`` when the value is valid UTF-8
    holding one JSON object; ``key_id``, ``id``, ``ts`` and ``vc`` when their JSON
    types fit (a quoted number is not an integer)."""
    value = _one_json_value("value")
    key = _one_json_value("key")
    ok = F.coalesce(is_utf8("value"), F.lit(False)) & is_json_object(value)
    key_ok = F.coalesce(is_utf8("key"), F.lit(False)) & is_json_object(key)
    return (messages.where(F.col("topic") == topic)
            .select(*POSITION, ok.alias("ok"), value.alias("_v"), key_ok.alias("_kok"), key.alias("_k"))
            .select(*POSITION, "ok",
                    F.when(F.col("_kok"), json_string(F.col("_k"), "$.id")).alias("key_id"),
                    F.when(F.col("ok"), json_string(F.col("_v"), "$.id")).alias("id"),
                    F.when(F.col("ok"), json_integer(F.col("_v"), "$.ts", "bigint")).alias("ts"),
                    F.when(F.col("ok"), json_integer(F.col("_v"), "$.vc", "int")).alias("vc")))


def _one_json_value(column: str) -> Column:
    """The column's JSON value, or null if other text stands around or after it."""
    text = F.col(column).cast("string")
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_list.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))


def drop_retries(messages: DataFrame) -> DataFrame:
    """Keep the first (smallest offset) of each set of copies within a partition.

    Copies share topic, partition, key and value bytes (null keys are equal);
    null values are never copies.  A grouped minimum, so a hot payload is
    reduced on the map side.
    """
    cols = ["topic", "partition", "offset", "key", "value"]
    firsts = (messages.where(F.col("value").isNotNull())
              .groupBy("topic", "partition", "key", "value").agg(F.min("offset").alias("offset"))
              .select(*cols))
    return firsts.unionByName(messages.where(F.col("value").isNull()).select(*cols))
