"""Delivery to external systems through a per-partition writer.

``deliver`` runs on the executors: every task opens one writer, sends its rows
in bounded batches (by row count, bytes and elapsed time, like a bulk
processor's flush settings) and closes the writer, also on failure.  The call
returns a small report with one row per task, so nothing but counts reaches
the driver.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rill.session import ship_package

REPORT_SCHEMA = "partition int, attempt int, rows bigint, batches bigint"


class PartitionWriter(Protocol):
    """What a sink implements; one instance per task."""

    def open(self, partition_id: int, attempt: int) -> None: ...

    def send(self, records: list[dict]) -> None: ...

    def close(self, error: BaseException | None) -> None: ...


def deliver(df: DataFrame, writer_factory: Callable[[], PartitionWriter], max_rows: int = 1000,
            max_bytes: int = 10 * 1024 * 1024, max_seconds: float = 1.0) -> DataFrame:
    """Send every row of ``df`` through writers made by ``writer_factory``.

    Returns a lazy report DataFrame (partition, attempt, rows, batches); run it
    (``collect`` or ``count``) to perform the delivery.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        writer = writer_factory()
        writer.open(partition, attempt)
        error = None
        rows = sent = 0
        pending: list[dict] = []
        size = 0
        started = time.monotonic()
        try:
            for batch in batches:
                if batch.empty:
                    continue
                # Bytes per row estimated once per Arrow batch, not per record.
                row_bytes = max(1, int(batch.memory_usage(deep=True, index=False).sum() // len(batch)))
                for record in batch.to_dict(orient="records"):
                    pending.append(record)
                    size += row_bytes
                    if (len(pending) >= max_rows or size >= max_bytes
                            or time.monotonic() - started >= max_seconds):
                        writer.send(pending)
                        rows += len(pending)
                        sent += 1
                        pending, size, started = [], 0, time.monotonic()
            if pending:
                writer.send(pending)
                rows += len(pending)
                sent += 1
        except BaseException as exc:
            error = exc
            raise
        finally:
            writer.close(error)
        yield pd.DataFrame({"partition": [partition], "attempt": [attempt], "rows": [rows], "batches": [sent]})

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema=REPORT_SCHEMA)


class JsonLinesWriter:
    """Writes a task's records as JSON lines into ``part-<partition>.jsonl``.

    ``folder`` is a path or the address of any file system that Arrow can open, such as ``hdfs:`` or ``s3:``; all executors must
    reach it.  Records go to a temporary file first, moved to the final name only when the task succeeds, so retried or lost
    tasks never leave duplicates.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.handle = None
        self.tmp = self.final = None

    def open(self, partition_id: int, attempt: int) -> None:
        self.files, root = FileSystem.from_uri(self.folder)
        self.files.create_dir(root, recursive=True)
        self.final = f"{root}/part-{partition_id:05d}.jsonl"
        self.tmp = f"{root}/.part-{partition_id:05d}-{attempt}.tmp"
        self.handle = self.files.open_output_stream(self.tmp)

    def send(self, records: list[dict]) -> None:
        self.handle.write("".join(json.dumps(record, default=str, ensure_ascii=False) + "\n" for record in records).encode())

    def close(self, error: BaseException | None) -> None:
        if self.handle is None:
            return
        self.handle.close()
        if error is None:
            self.files.move(self.tmp, self.final)
        else:
            self.files.delete_file(self.tmp)
