"""Turns of conversations in order: numbering them, and hashing what they say.

A conversation may be far larger than others, so its turns are numbered over
many tasks; only SHA-256, which has to see its input in order, reads one
conversation in one task, a row at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtable.llm.tables import stored

#: Rows of a result that a task holds before it hands them on.
ROWS_OUT = 10_000


def numbered(spark: SparkSession, turns: DataFrame, order: Sequence[str], measure: str | None = None) -> DataFrame:
    """``turns`` with ``place`` (1, 2, ...) in the order of ``order`` within each ``conv_id``.

    Nulls come first.  ``upto`` is the running total of column ``measure`` (of
    rows, if there is none).  The rows are cut into slices by their order, each
    slice counts for itself, and a conversation that goes on from earlier slices
    adds what those counted.  Columns called ``place`` or ``upto`` are replaced.
    """
    turns = turns.drop("place", "upto", "_slice")
    counts = [T.StructField(c, T.LongType()) for c in ("place", "upto", "_slice")]
    schema = T.StructType([*turns.schema.fields, *counts])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, place, upto = counts, 0, 0
        for batch in batches:
            places, uptos = [], []
            sizes = batch.column(measure).to_pylist() if measure else [1] * batch.num_rows
            for conv, size in zip(batch.column("conv_id").to_pylist(), sizes):
                if conv != last:
                    last, place, upto = conv, 0, 0
                place, upto = place + 1, upto + (size or 0)
                places.append(place)
                uptos.append(upto)
            new = [pa.array(x, pa.int64()) for x in (places, uptos, [part] * batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=schema.names)

    slices = stored(spark, turns.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
                    .mapInArrow(count, schema), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.groupBy("conv_id", "_slice").agg(F.max("place").alias("n"), F.max("upto").alias("sum")) \
        .select(F.col("conv_id").alias("_conv"), F.col("_slice").alias("_part"), F.sum("n").over(earlier).alias("_n"),
                F.sum("sum").over(earlier).alias("_sum")).where("_n > 0")
    # Only the first conversation of a slice can go on from the one before: one row a slice at most.
    goes_on = (F.col("_slice") == F.col("_part")) & F.col("conv_id").eqNullSafe(F.col("_conv"))
    return slices.join(F.broadcast(carried), goes_on, "left") \
        .select(*turns.columns, (F.col("place") + F.coalesce("_n", F.lit(0))).alias("place"),
                (F.col("upto") + F.coalesce("_sum", F.lit(0))).alias("upto"))


def joined_sha256(rows: DataFrame, key: str, order: Sequence[str], value: str, separator: str) -> DataFrame:
    """``key, sha256``: the digest of each key's values joined in the order of ``order``.

    Lower-case hex of the UTF-8 text.  A task holds one value at a time.
    """
    schema = T.StructType([rows.schema[key], T.StructField("sha256", T.StringType())])
    between = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*done))), arrow_types)

        done, last, digest = [], None, None
        arrow_types = None
        for batch in batches:
            arrow_types = pa.schema([(key, batch.schema.field(key).type), ("sha256", pa.string())])
            for one, text in zip(batch.column(key).to_pylist(), batch.column(value).to_pylist()):
                if digest is None or one != last:
                    if digest is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = one, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update((text or "").encode())
            if len(done) >= ROWS_OUT:
                yield batch_of(done)
                done = []
        if digest is not None:
            yield batch_of([*done, (last, digest.hexdigest())])

    return rows.repartition(key).sortWithinPartitions(key, *order).select(key, value).mapInArrow(digests, schema)
