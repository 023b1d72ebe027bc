"""Key-value store and search index sinks.

Payload shaping is a DataFrame transform (checkable like any query); the write
is a ``PartitionWriter`` that turns records into store commands and sends them
in pipelined batches through a client.  Clients only need ``execute(commands)``
(key-value) or ``bulk(body)`` (search), so any store driver can be plugged in.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.sinks.writer import deliver


def latest_per_key(df: DataFrame, key: str, value: Column, seq: str) -> DataFrame:
    """(key, value) with the value of each key's last row by ``seq``: what a
    last-write-wins SET leaves behind."""
    return df.groupBy(key).agg(F.max_by(value, F.col(seq)).alias("value")).select(
        F.col(key).alias("key"), "value")


def set_commands(df: DataFrame) -> DataFrame:
    """SET key value."""
    return df.select(F.lit("SET").alias("op"), "key", F.lit(None).cast("string").alias("field"), "value",
                     F.lit(None).cast("bigint").alias("pos"))


def hash_commands(df: DataFrame) -> DataFrame:
    """HSET hash field value."""
    return df.select(F.lit("HSET").alias("op"), F.col("hash").alias("key"), "field", "value",
                     F.lit(None).cast("bigint").alias("pos"))


def add_commands(df: DataFrame) -> DataFrame:
    """SADD key value."""
    return df.select(F.lit("SADD").alias("op"), "key", F.lit(None).cast("string").alias("field"), "value",
                     F.lit(None).cast("bigint").alias("pos"))


def append_commands(df: DataFrame) -> DataFrame:
    """RPUSH key value at 1-based ``pos``, grouped by key and ordered by position.

    Each key's entries go to one task in position order; the writer skips
    entries whose position the list already holds, so a retried task adds no
    duplicates.
    """
    return (df.select(F.lit("RPUSH").alias("op"), "key", F.lit(None).cast("string").alias("field"),
                      "value", "pos")
            .repartition("key").sortWithinPartitions("key", "pos"))


class KeyValueWriter:
    """Sends command batches to a key-value client in one pipeline per batch."""

    def __init__(self, client_factory: Callable[[], object]) -> None:
        self.client_factory = client_factory
        self.client = None

    def open(self, partition_id: int, attempt: int) -> None:
        self.client = self.client_factory()

    def send(self, records: list[dict]) -> None:
        commands = []
        lengths: dict[str, int] = {}
        for r in records:
            if r["op"] == "RPUSH":
                if r["key"] not in lengths:
                    lengths[r["key"]] = self.client.length(r["key"])
                if int(r["pos"]) <= lengths[r["key"]]:
                    continue
                lengths[r["key"]] = int(r["pos"])
            commands.append((r["op"], r["key"], r.get("field"), r["value"]))
        self.client.execute(commands)

    def close(self, error: BaseException | None) -> None:
        if self.client is not None:
            self.client.close()


def write_key_value(commands: DataFrame, client_factory: Callable[[], object], max_rows: int = 500) -> list:
    """Run the commands against the store; returns the per-task report rows."""
    return deliver(commands, lambda: KeyValueWriter(client_factory), max_rows=max_rows).collect()


def index_documents(df: DataFrame, index: str, doc_id: str, doc: Column, seq: str) -> DataFrame:
    """(index, doc_id, doc): the document each id ends with when later writes replace earlier."""
    return (df.groupBy(doc_id).agg(F.max_by(doc, F.col(seq)).alias("doc"))
            .select(F.lit(index).alias("index"), F.col(doc_id).alias("doc_id"), "doc"))


class BulkIndexWriter:
    """Sends documents as bulk request bodies (action line + document line).

    A reply that lists rejected documents fails the task, so none is lost unnoticed.
    """

    def __init__(self, client_factory: Callable[[], object]) -> None:
        self.client_factory = client_factory
        self.client = None

    def open(self, partition_id: int, attempt: int) -> None:
        self.client = self.client_factory()

    def send(self, records: list[dict]) -> None:
        lines = []
        for r in records:
            lines.append(json.dumps({"index": {"_index": r["index"], "_id": r["doc_id"]}}))
            lines.append(r["doc"])
        reply = self.client.bulk("\n".join(lines) + "\n") or {}
        errors = [result["error"] for item in reply.get("items", []) for result in item.values() if "error" in result]
        if errors:
            raise RuntimeError(f"{len(errors)} of {len(records)} documents were rejected; the first: {errors[0]}")

    def close(self, error: BaseException | None) -> None:
        if self.client is not None:
            self.client.close()


def write_search_index(docs: DataFrame, client_factory: Callable[[], object], max_actions: int = 1,
                       max_bytes: int = 10 * 1024 * 1024, max_seconds: float = 1.0) -> list:
    """Index documents in bulk requests flushed every ``max_seconds``, ``max_actions``
    actions or ``max_bytes`` bytes, whichever comes first."""
    return deliver(docs, lambda: BulkIndexWriter(client_factory), max_rows=max_actions,
                   max_bytes=max_bytes, max_seconds=max_seconds).collect()

