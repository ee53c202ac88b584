"""A stored table that takes changes by key.

Rows are dealt over parts by a hash of their key.  A batch of changes becomes small
files in the parts it touches and rewrites nothing; reading keeps the latest version
of each key.  A part that has gathered many such files is merged into one.

Every batch has a number and leaves a list of the folders that make up the table
after it.  A batch done again writes the same folders and the same list from the
list before, so a retry changes nothing.  Folders that a merge has replaced stay,
since an earlier state of the table still reads them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtable.operators.tables import latest_by_key


@dataclass(frozen=True)
class StoredTable:
    """A table in ``path``, keyed by ``keys``, whose greatest row by ``order`` counts.

    ``schema`` holds all columns.  ``deleted`` names the boolean column that marks
    deletes; they are kept, so that an older version that comes late stays deleted.
    ``parts`` must stay the same for a table.
    """

    path: str
    schema: T.StructType
    keys: Sequence[str]
    order: Sequence[str]
    deleted: str | None = None
    parts: int = 64
    #: Folders of changes after which a part is merged.
    merge_after: int = 8

    def latest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in self.schema.names if c not in self.keys]
        return latest_by_key(rows, self.keys, self.order, others).select(*self.schema.names)

    def folders(self, spark: SparkSession, batch: int | None = None) -> dict[int, list[str]]:
        """Folders of each part after a batch (default: the last)."""
        lists = spark.read.schema("part int, folder string, batch long").parquet(f"{self.path}/lists")
        at = batch if batch is not None else lists.agg(F.max("batch")).first()[0]
        found = defaultdict(list)
        for row in sorted(lists.where(F.col("batch") == at).collect()):
            found[row.part].append(row.folder)
        return found

    def rows(self, spark: SparkSession, folders: dict[int, list[str]]) -> DataFrame:
        paths = [f"{self.path}/{folder}/_part={part}" for part, some in folders.items() for folder in some]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, folder: str) -> list[int]:
        """Writes rows to a folder by part, and tells which parts got any."""
        dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int"))
        dealt.write.mode("overwrite").partitionBy("_part").parquet(f"{self.path}/{folder}")
        written = rows.sparkSession.read.schema(f"{self.schema.toDDL()}, _part int").parquet(f"{self.path}/{folder}")
        return [r[0] for r in written.select("_part").distinct().collect()]

    def changed(self, spark: SparkSession, batch: int) -> tuple[DataFrame, DataFrame]:
        """The rows that a batch wrote, and what stood under their keys before it."""
        folder = f"changes-{batch:012d}"
        written = spark.read.schema(f"{self.schema.toDDL()}, _part int").parquet(f"{self.path}/{folder}")
        touched = {r[0] for r in written.select("_part").distinct().collect()}
        before = self.folders(spark, batch - 1) if batch else {}
        old = self.latest(self.rows(spark, {part: some for part, some in before.items() if part in touched}))
        keys = written.select(*(F.col(k).alias(f"_new_{k}") for k in self.keys))
        same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in self.keys))
        return written.drop("_part"), old.join(keys, same, "left_semi")

    def upsert(self, changes: DataFrame, batch: int) -> None:
        """Applies a batch of changes.  Batches are numbered from 0 without gaps."""
        spark = changes.sparkSession
        folders = self.folders(spark, batch - 1) if batch else defaultdict(list)
        folder = f"changes-{batch:012d}"
        for part in self.write(self.latest(changes), folder):
            folders[part].append(folder)
        full = {part: some for part, some in folders.items() if len(some) > self.merge_after}
        if full:
            merged = f"merged-{batch:012d}"
            self.write(self.latest(self.rows(spark, full)), merged)
            folders |= {part: [merged] for part in full}
        listed = [(part, one) for part, some in folders.items() for one in some]
        spark.createDataFrame(listed, "part int, folder string").coalesce(1).write.mode("overwrite") \
            .parquet(f"{self.path}/lists/batch={batch}")

    def read(self, spark: SparkSession, batch: int | None = None) -> DataFrame:
        """The table after a batch (default: the last), deletes applied."""
        table = self.latest(self.rows(spark, self.folders(spark, batch)))
        return table.where(~F.col(self.deleted)) if self.deleted else table
