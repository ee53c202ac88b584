"""Shared steps: adding columns computed in Arrow batches, keeping
intermediate tables, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextvars import ContextVar
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtable.config import remove_work_folder, session_conf, work_folder

#: Bytes of text that one call of a batch function gets at most, unless a
#: single text is longer.  Some functions need a hundred times as much memory.
PIECE_BYTES = 1_000_000

#: Parts in which large tables are shuffled, one after the other.
PARTS = 4

#: Folders of the tables stored so far by the running :func:`only_result_stays` function.
STORED: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows holding about ``PIECE_BYTES`` of ``column``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(bounds, bounds[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def add_columns(df: DataFrame, column: str, fields: list[T.StructField],
                compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with ``fields`` appended, computed from ``column`` in Arrow batches.

    ``compute`` gets the column's values of some rows and returns one array per
    field.  An input column of the same name as a new field is replaced, and
    ``column`` itself may be.  One output row per input row; no shuffle.
    """
    new_names = {f.name.lower() for f in fields}
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in new_names]
    schema = T.StructType([*(df.schema.fields[i] for i in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, column):
                new = compute(piece.column(column))
                yield pa.RecordBatch.from_arrays([*(piece.column(i) for i in kept), *new], names=schema.names)

    return df.mapInArrow(run, schema)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back.

    Later steps then neither recompute it nor depend on the executors that did.
    What was shuffled to compute it leaves the executors' disks at once.
    """
    return stored_parts(spark, [df], name)


def stored_parts(spark: SparkSession, parts: Sequence[DataFrame], name: str) -> DataFrame:
    """Like :func:`stored` for the union of ``parts``, computed one after the other.

    The disks then hold the shuffled rows of one part at a time.
    """
    path = work_folder(spark, name)
    if (folders := STORED.get()) is not None:
        folders.append(path)
    with session_conf(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        for part in parts:
            part.write.mode("append").parquet(path)
    return spark.read.schema(parts[0].schema).parquet(path)


def only_result_stays(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Stores the result of ``function(spark, ...)`` and removes the tables that it stored on the way."""
    @wraps(function)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        outer, folders = STORED.get(), []
        STORED.set(folders)
        try:
            result = function(spark, *args, **kwargs)
            STORED.set(outer)
            return stored(spark, result, function.__name__)
        finally:
            STORED.set(outer)
            for folder in folders:
                remove_work_folder(spark, folder)

    return run


def split(df: DataFrame, column: str) -> list[DataFrame]:
    """:data:`PARTS` parts of ``df`` by a hash of ``column``, for :func:`stored_parts`.

    Equal values lie in the same part, so each part can be grouped or joined by itself.
    """
    return [df.where(F.pmod(F.xxhash64(column), F.lit(PARTS)) == part) for part in range(PARTS)]


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``, longs).

    The component is the smallest node that links reach.  Each round hangs the
    larger neighbours of every node on its smallest neighbour, then does the
    same for the smaller ones, so paths shrink to stars in a logarithmic number
    of rounds.  Only minima are aggregated, so a node with very many links
    needs no more memory than others.
    """
    def halves(links: DataFrame) -> DataFrame:
        return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
            .where("a <> b").distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(spark, halves(edges), "links")
    before = state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = halves(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = stored(spark, halves(smaller.union(least)), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
