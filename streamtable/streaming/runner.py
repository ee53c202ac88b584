"""Run a streaming query over everything available, with exactly-once output.

Two sinks cover the output modes:

* :func:`run_file_sink` appends to a file sink (parquet, JSON, Avro).  Spark's
  sink log commits each micro-batch once, so a restarted query never leaves a
  row twice.
* :func:`run_batches` hands every micro-batch to ``foreachBatch`` and writes
  it to its own ``epoch-N`` folder with overwrite.  A retried batch rewrites
  the same folder, so retries are harmless; update and complete modes use it.

Both use ``trigger(availableNow=True)``: the query processes what the sources
hold (respecting their rate limits, so in several micro-batches) and stops.

A query's state is split into parts, whose number is fixed when its
checkpoint is created (Spark keeps the count across restarts).  It is
the setting ``spark.sql.shuffle.partitions``, whatever the cluster's size at the
start, because a cluster may grow.  On a single machine it is one part per core:
every part is committed on every micro-batch.  ``state_partitions`` asks for more
than that where much state is expected.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamtable.config import session_conf

EPOCH = "_epoch"


@dataclass
class BatchRun:
    """Where a :func:`run_batches` query wrote, and which epochs it saw."""

    output: str
    checkpoint: str
    schema: T.StructType
    epochs: list[int] = field(default_factory=list)


def _start(writer, stop_after_first: bool, spark: SparkSession, state_partitions: int,
           until_idle: bool = False):
    sc = spark.sparkContext
    n = max(state_partitions, sc.defaultParallelism if sc.master.startswith("local")
            else int(spark.conf.get("spark.sql.shuffle.partitions")))
    with session_conf(spark, "spark.sql.shuffle.partitions", str(n)):
        query = (writer if until_idle else writer.trigger(availableNow=True)).start()
    if stop_after_first:
        # Progress is reported only after a micro-batch has been committed.
        while query.isActive and not query.recentProgress:
            time.sleep(0.05)
        query.stop()
    elif until_idle:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()
    return query


def start_file_sink(df: DataFrame, fmt: str, output: str, checkpoint: str) -> StreamingQuery:
    """Starts what :func:`run_file_sink` runs and returns at once, so that queries can run side by side."""
    return (df.writeStream.format(fmt).outputMode("append").option("path", output)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_file_sink(df: DataFrame, fmt: str, output: str, checkpoint: str,
                  stop_after_first: bool = False, state_partitions: int = 0,
                  until_idle: bool = False) -> None:
    """Appends the stream to files in ``output`` until the input is drained.

    ``until_idle`` is for sources that cut their input into micro-batches only as
    they go, such as stored topics read by offset.

    ``stop_after_first`` stops the query once its first micro-batch has been
    committed; running again with the same checkpoint resumes after it.
    """
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    _start(writer, stop_after_first, df.sparkSession, state_partitions, until_idle)


def run_updates(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update",
                stop_after_first: bool = False, state_partitions: int = 0) -> None:
    """Hands every micro-batch and its number to ``write``, which must bear being called twice with one."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    _start(writer, stop_after_first, df.sparkSession, state_partitions)


def run_batches(df: DataFrame, output: str, checkpoint: str, mode: str = "append",
                stop_after_first: bool = False, run: BatchRun | None = None,
                state_partitions: int = 0, until_idle: bool = False) -> BatchRun:
    """Writes each micro-batch of the query to ``output/epoch-N``.

    ``mode`` is the output mode (``append``, ``update`` or ``complete``).
    Each written row carries its batch id in ``_epoch``.  Pass the ``run`` of
    an earlier call to resume it from its checkpoint.  ``until_idle`` is as in
    :func:`run_file_sink`.
    """
    run = run or BatchRun(output, checkpoint, df.schema)

    def write(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn(EPOCH, F.lit(epoch).cast("long"))
         .write.mode("overwrite").parquet(f"{output}/epoch-{epoch:012d}"))
        run.epochs.append(epoch)

    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    _start(writer, stop_after_first, df.sparkSession, state_partitions, until_idle)
    return run


def _schema_with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])


def emitted(spark: SparkSession, run: BatchRun) -> DataFrame:
    """Every row the query emitted, with its ``_epoch``."""
    schema = _schema_with_epoch(run.schema)
    if not run.epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{run.output}/epoch-*")


def last_result(spark: SparkSession, run: BatchRun) -> DataFrame:
    """The last complete result of a complete-mode query."""
    if not run.epochs:
        return spark.createDataFrame([], run.schema)
    return spark.read.schema(run.schema).parquet(f"{run.output}/epoch-{max(run.epochs):012d}")
