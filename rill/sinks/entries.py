"""Keyed entries on shared storage, for consumers that read tables instead of asking a store.

A micro-batch goes to all targets in one write, under its own number, so a batch that is delivered again replaces
itself.  What a target holds follows from its kind:

- ``string``, ``hash`` and ``index`` keep the last value of each key;
- ``list`` keeps every value at its position;
- ``set`` keeps the distinct values.

The index takes documents only: a value that is no JSON object, or a key that is empty or longer than 512 bytes, is rejected, and the
batch fails with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "key string, seq long, pos long, value string, target string"
LAST = ("string", "hash", "index")
LONGEST_KEY = 512


class EntryTables:
    """The five kinds of target under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def deliver(self, entries: DataFrame, batch_id: int) -> None:
        """Write a batch of ``target``, ``key``, ``pos``, ``value`` and ``seq``."""
        document = F.try_parse_json("value")
        accepted = (F.schema_of_variant(document).startswith("OBJECT") & (F.octet_length("key").between(1, LONGEST_KEY)))
        checked = F.when((F.col("target") != "index") | accepted, F.col("value")).otherwise(
            F.raise_error(F.concat(F.lit("the index rejects the document of key "), F.coalesce("key", F.lit("null")))))
        (entries.select("key", "seq", "pos", checked.alias("value"), "target")
         .write.mode("overwrite").partitionBy("target").parquet(f"{self.folder}/batch={batch_id}"))

    def held(self) -> DataFrame:
        """One row per entry: ``target``, ``key``, ``pos`` (from 1 in a list, else 0) and ``value``."""
        rows = self.spark.read.schema(SCHEMA).parquet(self.folder)
        nowhere = F.lit(0).cast("long").alias("pos")
        last = rows.where(F.col("target").isin(*LAST)).groupBy("target", "key").agg(F.max_by("value", "seq").alias("value"))
        return (last.select("target", "key", nowhere, "value")
                .union(rows.where("target = 'list'").select("target", "key", "pos", "value"))
                .union(rows.where("target = 'set'").select("target", "key", nowhere, "value").distinct()))
