"""Topics stored as the Kafka envelope.

A topic dump is a parquet folder (or file) of records with the columns Spark's
Kafka source produces: ``key BINARY, value BINARY, topic STRING,
partition INT, offset BIGINT, timestamp TIMESTAMP``.  The same code reads a
live broker: swap :func:`read_topic` for ``spark.read.format("kafka")``.

``(topic, partition, offset)`` names a record.  Dumps written at-least-once
can hold a record twice; :func:`distinct_records` keeps one copy.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

RECORD_ID = ["topic", "partition", "offset"]


def stream_path(path: str) -> str:
    """Path for Spark's file stream source.

    The file source watches folders and globs.  A single dump file is watched
    through a glob that matches only that file (its last character in brackets).
    """
    if path.endswith(".parquet") and not path.endswith("/"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Everything a topic dump holds, as a batch."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic dump read continuously from its oldest record.

    Every file already in the folder is new to a fresh checkpoint, which is
    the earliest-offset start; a restart resumes from the checkpoint.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Copies in an at-least-once dump are identical in every column, so a batch
    drops them with ``distinct()``: a hash aggregate on the row with a partial
    step before the shuffle (``dropDuplicates`` on the id would keep ``first``
    of each binary column, which Spark runs as two sort aggregates).  On a
    stream the seen ids are kept as state.  A live broker never repeats an
    offset, so jobs that read one can skip this step.
    """
    if df.isStreaming:
        return df.dropDuplicates(RECORD_ID)
    return df.distinct()


def utf8(col: str | Column) -> Column:
    """Bytes read as UTF-8 text; null stays null."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def with_text(df: DataFrame) -> DataFrame:
    """Adds ``key_text`` and ``value_text``, the key and value as UTF-8."""
    return df.withColumn("key_text", utf8("key")).withColumn("value_text", utf8("value"))


def from_offsets(df: DataFrame, start: str | int | Mapping[int, int]) -> DataFrame:
    """Records at or after a starting position in each partition.

    ``start`` is ``"earliest"`` (everything), ``"latest"`` (nothing already
    stored), one offset for every partition, or a mapping from partition to
    offset; partitions missing from the mapping start at their oldest record.
    The condition is a plain filter on ``offset``, so it reaches the scan.
    """
    if start == "earliest":
        return df
    if start == "latest":
        return df.where(F.lit(False))
    if isinstance(start, int):
        return df.where(F.col("offset") >= F.lit(start))
    cond = F.lit(False)
    for part, off in start.items():
        cond = cond | ((F.col("partition") == F.lit(part)) & (F.col("offset") >= F.lit(off)))
    listed = F.col("partition").isin(list(start.keys()))
    return df.where(cond | ~listed)


def read_kafka(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """A live topic read as a batch through Spark's Kafka source.

    The source yields the same envelope as a dump (plus ``timestampType``),
    so every job accepts it.  Offsets are never repeated, so
    :func:`distinct_records` is not needed.  Needs the ``spark-sql-kafka``
    package on the classpath.
    """
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", start))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in ENVELOPE.fields])


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """A live topic read continuously; ``start`` applies to a fresh checkpoint
    only, a restart resumes from the checkpoint."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", start))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in ENVELOPE.fields])


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files read continuously as one ``value`` column per line."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)
