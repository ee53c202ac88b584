"""Streams of revisions: results that change, published so that others can build on them.

An update-mode query emits a new value for a key without saying what the old one
was, so a sum over its output counts both.  Here every new value (``sign`` 1) comes
with the withdrawal of the value it replaces (``sign`` -1): adding up
``sign * value`` over all revisions always gives the total of the current values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtable.sources.tables import StoredTable


class Revisions:
    """Publishes the updates of a query under ``folder/revisions``, one folder per micro-batch.

    ``publish`` is the query's ``foreachBatch`` function.  The values that stand are
    kept as a stored table, of which a micro-batch reads only the parts it touches.
    A micro-batch that is done again publishes the same revisions.
    """

    def __init__(self, updates: DataFrame, keys: Sequence[str], folder: str, parts: int = 64):
        fields = [*updates.schema.fields, T.StructField("_batch", T.LongType())]
        self.table = StoredTable(f"{folder}/values", T.StructType(fields), keys, ["_batch"], parts=parts)
        self.folder = f"{folder}/revisions"
        self.schema = T.StructType([*updates.schema.fields, T.StructField("sign", T.IntegerType())])

    def publish(self, updates: DataFrame, epoch: int) -> None:
        self.table.upsert(updates.withColumn("_batch", F.lit(epoch).cast("long")), epoch)
        new, old = self.table.changed(updates.sparkSession, epoch)
        both = new.withColumn("sign", F.lit(1)).union(old.withColumn("sign", F.lit(-1)))
        both.drop("_batch").write.mode("overwrite").parquet(f"{self.folder}/epoch={epoch}")
