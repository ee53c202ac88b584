"""Writers: topic records, Avro, JSON files, search-index bulk files.

Every writer takes its output folder as an argument and writes with one task
per partition of the frame; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtable.config import temporary_table
from streamtable.functions.json import json_object
from streamtable.operators.numbering import number_rows
from streamtable.operators.slices import HOT_ROWS
from streamtable.sources.topics import ENVELOPE, read_topic

#: Avro file source class; works whether or not the short name ``avro`` is registered.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).format(AVRO).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro files read with the schema stored in the files themselves."""
    return spark.read.format(AVRO).load(path)


def topic_records(df: DataFrame, topic: str, key: Column | None, value: Column,
                  timestamp: Column | None = None, partitions: int = 8, keep: list[str] | None = None) -> DataFrame:
    """Rows shaped as topic records: the envelope without ``offset``, which :func:`write_topic` gives.

    A keyed record's partition follows its key, so one key's records share a
    partition; keyless records spread by value.  ``keep`` lists extra columns
    (such as provenance) carried next to the envelope.
    """
    k = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    v = value.cast("binary")
    ts = timestamp if timestamp is not None else F.current_timestamp()
    spread = F.when(k.isNotNull(), F.xxhash64(k)).otherwise(F.xxhash64(v))
    return df.select(k.alias("key"), v.alias("value"), F.lit(topic).alias("topic"),
                     F.pmod(spread, F.lit(partitions)).cast("int").alias("partition"),
                     ts.cast("timestamp").alias("timestamp"), *(keep or []))


def write_topic(records: DataFrame, path: str, append: bool = False, hot_rows: int = HOT_ROWS) -> None:
    """Writes :func:`topic_records` as a topic folder (parquet).

    Offsets rise with time within each topic partition, from 0 and without gaps,
    so :func:`~streamtable.sources.offsets.read_offsets_stream` can read the topic.  With ``append``
    they go on after the topic's last ones; let one job append at a time.  The
    records are computed once.  A partition of ``hot_rows`` records or more is
    numbered by many tasks.
    """
    spark = records.sparkSession
    with temporary_table(spark, records.withColumn("_tie", F.monotonically_increasing_id()), "unnumbered") as rows:
        numbered = number_rows(rows, "partition", "timestamp", "_tie", "offset", hot_rows)
        if append:
            ends = read_topic(spark, path).groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
            numbered = numbered.join(ends, "partition", "left") \
                .withColumn("offset", F.col("offset") + F.coalesce("_end", F.lit(0)))
        keep = [c for c in records.columns if c not in ENVELOPE.names]
        numbered.select(*ENVELOPE.names, *keep).write.mode("append" if append else "errorifexists").parquet(path)


def publish_json(df: DataFrame, path: str, topic: str, key: Column | None = None,
                 timestamp: Column | None = None, partitions: int = 8, columns: list[str] | None = None) -> None:
    """Persists a result as a topic whose values are JSON objects of its rows.

    ``columns`` names those that go into the values (default: all).
    """
    value = json_object(*[F.col(c) for c in columns or df.columns])
    write_topic(topic_records(df, topic, key, value, timestamp, partitions), path)


def read_published_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of a topic written by :func:`publish_json`, by a declared schema."""
    rec = spark.read.schema(ENVELOPE).parquet(path)
    body = F.from_json(rec["value"].cast("string"), schema, {"mode": "FAILFAST"})
    return rec.select(body.alias("_row")).select("_row.*")


def bulk_index_lines(df: DataFrame, index: str, id_col: str, doc_col: str) -> DataFrame:
    """Search-index bulk lines: an action line then the document, per row.

    The action names the index and document id.  Line breaks between the
    document's tokens become blanks, because a document takes one line.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col(id_col).alias("_id")).alias("index")))
    return df.select(F.concat_ws("\n", action, F.regexp_replace(F.col(doc_col), r"[\r\n]+", " ")).alias("value"))


def write_bulk_file(df: DataFrame, path: str, index: str, id_col: str, doc_col: str) -> None:
    """Writes :func:`bulk_index_lines` as text files, one bulk request per file."""
    bulk_index_lines(df, index, id_col, doc_col).write.text(path)


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Writes ``key``/``value`` rows to a live topic (batch).  Needs the
    ``spark-sql-kafka`` package."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def console_sink(df: DataFrame, mode: str = "append", rows: int = 20):
    """Starts printing a stream's results to standard output; returns the
    running query.  ``mode`` is ``append``, ``update`` or ``complete``."""
    return (df.writeStream.format("console").outputMode(mode)
            .option("numRows", str(rows)).option("truncate", "false").start())
