"""Stored tables as streams, and stream jobs that carry a table from batch to batch.

``backfill`` sends stored tables through a stream job in arrival order, in several turns.  Each turn appends one range of the
table to the folder that the stream reads, starts the job from its checkpoint, and ends once everything there is processed.

``CarriedTable`` is for jobs whose rules look at all rows so far, not at one key's rows.  Each micro-batch meets the
rows that the batch before it left open, and writes what it publishes and what stays open under its own batch number.
A batch that is repeated after a failure finds the same open rows and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.session import DEFAULT_CONF, file_system, parallelism, scratch_path

TURN_ROWS = 4_000_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def ranges(table: DataFrame, order: str, turns: int) -> list[DataFrame]:
    """The table in ``turns`` consecutive ranges of about equal size, or in more if they would hold over ``TURN_ROWS`` rows each.

    A keyed job sorts one key's rows of a turn in one task, so its memory follows the turn and not the table.
    """
    turns = max(turns, -(-table.count() // TURN_ROWS))
    cuts = sorted(set(table.approxQuantile(order, [i / turns for i in range(1, turns)], min(0.01, 0.1 / turns)))) if turns > 1 else []
    bounds = [None, *cuts, None]
    return [table.where((F.lit(True) if low is None else F.col(order) > F.lit(low)) & (F.lit(True) if high is None else F.col(order) <= F.lit(high)))
            for low, high in zip(bounds, bounds[1:])]


def backfill(sources: Sequence[Sequence[DataFrame]], job: Callable[..., None]) -> None:
    """Run ``job`` once for each turn over streams of the sources; each source is a list of DataFrames, one per turn.

    ``job`` gets one streaming DataFrame per source and returns when it has processed what is there.
    """
    spark = sources[0][0].sparkSession
    folders = [scratch_path(spark, "arrivals") for _ in sources]
    for turn in range(max(map(len, sources))):
        for folder, parts in zip(folders, sources):
            if turn < len(parts):
                parts[turn].write.mode("append").parquet(folder)
        job(*(spark.readStream.schema(parts[0].schema).parquet(folder) for folder, parts in zip(folders, sources)))


@contextmanager
def stateful(spark: SparkSession) -> Iterator[None]:
    """Settings with which a stateful stream starts: the state store that keyed processors need, and one state partition per core.

    A stream keeps both for its whole life, so they don't follow the session's settings for batch jobs.  A batch saves the
    changes of its state, not all of it.
    """
    wanted = {STATE_STORE: DEFAULT_CONF[STATE_STORE], "spark.sql.shuffle.partitions": str(parallelism(spark)),
              "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_available(stream: DataFrame, folder: str) -> dict:
    """Append the stream's rows to the table ``folder``/rows until all that arrived is processed; returns the last progress report.

    Started again with the same folder, it goes on from the saved state, and no row is written twice.
    """
    with stateful(stream.sparkSession):
        query = (stream.writeStream.format("parquet").outputMode("append").option("path", f"{folder}/rows")
                 .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return query.lastProgress


def send_available(stream: DataFrame, send: Callable[[DataFrame, int], None], folder: str) -> None:
    """Pass each micro-batch and its number to ``send`` until all that arrived is processed.

    A batch is passed again, with the same number, if the job fails before it is noted as done.
    """
    with stateful(stream.sparkSession):
        query = (stream.writeStream.foreachBatch(send).option("checkpointLocation", f"{folder}/checkpoint")
                 .trigger(availableNow=True).start())
    query.awaitTermination()


class CarriedTable:
    """Results of a stream job, batch by batch, under ``folder``.

    ``step`` gets a micro-batch and the rows that are still open, and returns rows of ``schema`` plus a boolean ``open``.  Open rows
    go to the next batch, the others are published.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, step: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        self.spark, self.folder, self.step = spark, folder, step
        self.schema = f"{schema}, open boolean"
        self.left_open: list[str] = []

    def _batches(self) -> list[int]:
        place, files = file_system(self.spark, f"{self.folder}/results")
        return sorted(int(f.getPath().getName().removeprefix("batch=")) for f in files.listStatus(place)) if files.exists(place) else []

    def _open_after(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return self.spark.createDataFrame([], self.schema).drop("open")
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/results/batch={batch_id}").where("open").drop("open")

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        result = self.step(batch, self._open_after(batch_id - 1))
        path = f"{self.folder}/results/batch={batch_id}"
        result.write.mode("overwrite").partitionBy("open").parquet(path)
        # A repeated batch needs what the one before it left open, and nothing older.
        while len(self.left_open) > 1:
            place, files = file_system(self.spark, self.left_open.pop(0))
            files.delete(place, True)
        self.left_open.append(f"{path}/open=true")

    def run(self, stream: DataFrame) -> None:
        """Process everything that has arrived."""
        send_available(stream, self._advance, self.folder)

    def published(self) -> DataFrame:
        """All rows published so far."""
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/results").where("not open").drop("open", "batch")

    def still_open(self) -> DataFrame:
        """The rows that the last batch left open."""
        return self._open_after(max(self._batches(), default=-1))
