"""File sources: text lines and headerless comma-separated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.session import file_system

# Record layouts of the comma-separated logs, in file column order.
ORDER_LOG_SCHEMA = "order_id bigint, event_type string, tx_id string, event_time bigint"
RECEIPT_LOG_SCHEMA = "tx_id string, pay_channel string, event_time bigint"
READING_SCHEMA = "id string, ts bigint, vc int"
BEHAVIOR_SCHEMA = "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint"


def read_lines(spark: SparkSession, path: str, streaming: bool = False,
               files_per_trigger: int | None = None) -> DataFrame:
    """One row per line (column ``value``) of text files; as a stream it
    replays a folder, a few files per micro-batch."""
    if not streaming:
        return spark.read.text(path)
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(path)


def host_lines(spark: SparkSession, path: str, streaming: bool = False, files_per_trigger: int = 1000) -> DataFrame:
    """``host`` and ``line`` of the text files that collectors drop into ``path``/host=<name>.

    Only a line feed ends a line; a carriage return right before it is not part of the line.
    """
    place, files = file_system(spark, f"{path}/host=*")
    if not streaming and not files.globStatus(place):
        return spark.createDataFrame([], "host string, line string")
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger) if streaming else spark.read
    lines = reader.schema("value string, host string").option("lineSep", "\n").text(path)
    return lines.select(F.coalesce("host", F.lit("")).alias("host"), F.regexp_replace("value", "\\r\\z", "").alias("line"))


def read_records(spark: SparkSession, path: str, schema: str, streaming: bool = False) -> DataFrame:
    """Headerless comma-separated records with a fixed schema.

    Lines are split at every comma, so an empty field stays an empty string
    (CSV readers turn it into null); a field that does not convert becomes null.
    """
    fields = spark.createDataFrame([], schema).schema.fields
    lines = read_lines(spark, path, streaming)
    parts = F.split(F.col("value"), ",", -1)
    return lines.select(*[F.get(parts, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(fields)])
