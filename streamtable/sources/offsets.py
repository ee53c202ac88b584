"""Stored topics as streams that read by offset, as a broker would serve them.

A file stream takes a topic in the order of its files.  This source takes it in
the order of its offsets, however the records lie in files: a query can start at
any offset of each partition, every micro-batch takes a bounded range of
offsets from each, and the partitions move on together.  All copies of a record
have its offset, so they meet in one range and are dropped there without state.

A query sees what the topic holds when it is defined.  Defined again with the
same checkpoint, it goes on with what has come since.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from streamtable.config import work_folder
from streamtable.sources.topics import ENVELOPE

# The source runs in Python workers; ship its code so that they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Offsets that a micro-batch takes unless told otherwise.
OFFSETS_PER_TRIGGER = 1_000_000
#: Offsets that one task reads at most.
TASK_OFFSETS = 100_000


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location as Spark names it."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri if ":/" in uri else f"file://{uri}"))


@dataclass
class OffsetRange(InputPartition):
    """Offsets ``first`` to ``end`` (exclusive) of one partition, and the files that may hold them."""

    topic: str
    partition: int
    first: int
    end: int
    files: list[str]


class TopicReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str], schema: pa.Schema):
        self.schema = schema
        self.limit = int(options["limit"])
        system, path = opened(options["index"])
        self.index = ds.dataset(path, filesystem=system, format="parquet").to_table().to_pylist()
        self.parts = {f"{r['topic']}/{r['partition']}": (r["topic"], r["partition"]) for r in self.index}
        self.starts = {k: min(r["start"] for r in self.index if (r["topic"], r["partition"]) == p) for k, p in self.parts.items()}
        self.ends = {k: max(r["last"] for r in self.index if (r["topic"], r["partition"]) == p) + 1 for k, p in self.parts.items()}
        self.reached: dict[str, int] | None = None

    def initialOffset(self) -> dict:
        return self.starts

    def latestOffset(self) -> dict:
        """The end of the next micro-batch: every partition moves by its share of the limit."""
        now = self.starts | (self.reached or {})
        left = {k: max(0, end - now[k]) for k, end in self.ends.items()}
        share = min(1.0, self.limit / max(1, sum(left.values())))
        return now | {k: now[k] + min(n, -int(-n * share // 1)) for k, n in left.items()}

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        # A restarted query names the end of its last micro-batch here before it asks for the next.
        self.reached = end
        ranges = []
        for key, stop in end.items():
            if key not in self.parts:
                continue
            topic, partition = self.parts[key]
            for first in range(start.get(key, self.starts[key]), stop, TASK_OFFSETS):
                last = min(first + TASK_OFFSETS, stop)
                files = [r["file"] for r in self.index if (r["topic"], r["partition"]) == (topic, partition)
                         and r["first"] < last and r["last"] >= first]
                if files:
                    ranges.append(OffsetRange(topic, partition, first, last, files))
        return ranges

    def read(self, part: OffsetRange) -> Iterator[pa.RecordBatch]:
        system, _ = opened(part.files[0])
        wanted = ((pc.field("topic") == part.topic) & (pc.field("partition") == part.partition)
                  & (pc.field("offset") >= part.first) & (pc.field("offset") < part.end))
        files = ds.dataset([opened(f)[1] for f in part.files], filesystem=system, format="parquet")
        found = [self.schema.empty_table()]
        # A dataset decodes whole row groups, however few of their records are wanted; a file gives them bit by bit.
        for fragment in files.get_fragments(filter=wanted):
            groups = [group.id for group in fragment.subset(filter=wanted).row_groups]
            with pq.ParquetFile(fragment.path, filesystem=system, buffer_size=1 << 20) as file:
                for batch in file.iter_batches(10_000, groups, self.schema.names, use_threads=False):
                    some = pa.Table.from_batches([batch]).filter(wanted)
                    if some.num_rows:
                        found.append(some.select(self.schema.names).cast(self.schema))
        rows = pa.concat_tables(found).sort_by("offset")
        offsets = rows.column("offset").combine_chunks()
        if rows.num_rows > 1:
            new = pc.not_equal(offsets.slice(1), offsets.slice(0, len(offsets) - 1))
            rows = rows.filter(pa.concat_arrays([pa.array([True]), new]))
        yield from rows.to_batches(max_chunksize=10_000)


class TopicSource(DataSource):
    """``index``: a table of files with their offsets.  ``limit``: offsets in a micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "stored_topic"

    def schema(self):
        return ENVELOPE

    def streamReader(self, schema) -> TopicReader:
        return TopicReader(self.options, to_arrow_schema(schema))


def offset_index(spark: SparkSession, path: str) -> DataFrame:
    """First and last offset of every topic partition in each file of a stored topic."""
    return spark.read.schema(ENVELOPE).parquet(path).groupBy(F.col("_metadata.file_path").alias("file"), "topic", "partition") \
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))


def read_offsets_stream(spark: SparkSession, path: str, start: int | DataFrame = 0,
                        limit: int = OFFSETS_PER_TRIGGER) -> DataFrame:
    """The records of a stored topic as a stream in the order of their offsets, each once.

    ``start`` is the first offset to read in every partition, or a table of
    ``partition, start``; partitions missing from it start at their oldest record.
    It counts for a new checkpoint only.  A micro-batch takes about ``limit``
    offsets.  Run the stream with ``until_idle``, which
    the runners in :mod:`streamtable.streaming.runner` take.
    """
    index = offset_index(spark, path)
    if isinstance(start, DataFrame):
        index = index.join(start.select("partition", "start"), "partition", "left")
    else:
        index = index.withColumn("start", F.lit(start).cast("long"))
    folder = work_folder(spark, "offset_index")
    index.withColumn("start", F.greatest(F.min("first").over(Window.partitionBy("topic", "partition")), "start")).write.parquet(folder)
    spark.dataSource.register(TopicSource)
    return spark.readStream.format("stored_topic").option("index", folder).option("limit", str(limit)).load()
