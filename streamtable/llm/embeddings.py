"""Near-duplicate embeddings by cosine.

Every vector is hashed by the signs of its products with random hyperplanes, in
several tables, so near vectors share a bucket in at least one.  Inside a bucket
all cosines are computed exactly, as block products; a pair counts in the first
table that brings it together.  Large buckets are cut into blocks, and every two
blocks meet in a task of their own.  A block returns link counts and a spanning
star per group, never its pairs, and connected components join the stars.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtable.llm.tables import connected_components, stored

#: Vectors of one bucket that are compared in one go.
BLOCK = 1024


def hash_tables(rows: int, threshold: float, bucket: int = 500, miss: float = 1e-6) -> tuple[int, int]:
    """Signs per table and number of tables.

    Buckets hold about ``bucket`` of evenly spread vectors, and a pair exactly at
    the threshold is missed with probability ``miss``.
    """
    bits = min(62, max(4, math.ceil(math.log2(max(1, rows / bucket)))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log1p(-agree))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def signatures(vectors: DataFrame, bits: int, tables: int, seed: int = 0) -> DataFrame:
    """``vectors`` with ``signs``: one hash per table for each vector."""
    schema = T.StructType([*vectors.schema.fields, T.StructField("signs", T.ArrayType(T.LongType()))])

    def run(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                if size not in planes:
                    planes[size] = np.random.default_rng(seed).normal(size=(size, tables * bits))
                high = matrix(part.column("vector")) @ planes[size] > 0
                signs = high.reshape(-1, tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
                lists = pa.ListArray.from_arrays(np.arange(0, signs.size + 1, tables, dtype=np.int32),
                                                 pa.array(signs.ravel(), pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=schema.names)

    return vectors.mapInArrow(run, schema)


def compare_blocks(threshold: float):
    """Compares the vectors of one block, or those of two blocks with each other."""
    def compare(rows: pa.Table) -> pa.Table:
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        table, own, other = (rows[c][0].as_py() for c in ("table", "block_a", "block_b"))
        x, at = matrix(rows["vector"]), rows["block"].to_numpy()
        signs = rows["signs"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :table]
        first = np.flatnonzero(at == own)
        second = first if own == other else np.flatnonzero(at == other)
        linked = x[first] @ x[second].T >= threshold
        a, b = np.nonzero(linked)
        a, b = first[a], second[b]
        # Drop self-pairs, and pairs that an earlier table has brought together.
        new = a != b
        for t in range(table):
            new &= signs[a, t] != signs[b, t]
        a, b = a[new], b[new]
        counts = np.bincount(a, copies[b], len(ids))
        if own != other:
            counts += np.bincount(b, copies[a], len(ids))
        root = ids.copy()
        while True:  # smallest id reachable within the block
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            if (root == before).all():
                break
        some = counts > 0
        return pa.table({"id": ids[some], "n": counts[some].astype(np.int64), "root": root[some]})

    return compare


def link_vectors(spark: SparkSession, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 group: str = "label", threshold: float = 0.98) -> DataFrame:
    """One row per row of ``vectors``: ``key``, ``n_links``, ``component_id``, ``kept``.

    Two vectors link when they have the same group and length and a cosine of at
    least ``threshold``.  ``component_id`` is the smallest key that links reach,
    and ``kept`` marks the row that has it.  Vectors that are null, empty, zero
    or hold null or non-finite numbers link with nothing, and neither do rows
    with a null key or group.  Exact copies are compared once.  Rows repeated
    with the same key count once.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(group).alias("kind"),
                          F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    usable = rows.where("id is not null and kind is not null").where(sound)
    # -0.0 and 0.0 are equal keys, so copies stay together.
    unique = stored(spark, usable.groupBy("kind", "vector").agg(
        F.min("id").alias("id"), F.count_distinct("id").alias("copies")).withColumn("size", F.size("vector")), "vectors")
    bits, tables = hash_tables(unique.count(), threshold)
    hashed = signatures(unique, bits, tables).select(
        "id", "copies", "kind", "size", "vector", "signs", F.posexplode("signs").alias("table", "sign"))
    bucket = ["kind", "size", "table", "sign"]
    blocks = hashed.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    cut = hashed.join(blocks, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    meet = cut.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("block_a", F.least("block", "with")).withColumn("block_b", F.greatest("block", "with"))
    found = stored(spark, meet.drop("with", "blocks").groupBy(*bucket, "block_a", "block_b").applyInArrow(
        compare_blocks(threshold), "id long, n long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    by_class = unique.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "kind", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")).where("n_links > 0")
    component = F.coalesce("component_id", "id")
    return rows.join(by_class, ["kind", "vector"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings, within labels."""
    return link_vectors(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"))
