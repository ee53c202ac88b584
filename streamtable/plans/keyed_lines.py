"""``key:a,b`` text lines on topics ``t1`` and ``t2``.

Each line carries its key in the value, before the first colon.  Ingest splits
it off; the table job keeps, per topic and key, the latest pair of 32-bit
integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtable.operators import decode
from streamtable.operators.tables import latest_by_key
from streamtable.plans.common import topic_text

#: The pair after the key, by position.
PAIR_FIELDS = [("a", "int"), ("b", "int")]


def keyed(records: DataFrame) -> DataFrame:
    key, rest = decode.split_key(F.col("value_text"), ":")
    return (records.select("topic", "partition", "offset", "timestamp",
                           key.alias("key"), rest.alias("value"))
            .where(F.col("key").isNotNull()))


def keyed_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines split at the first ``:`` into a trimmed key and the exact rest."""
    return keyed(topic_text(spark, data_dir, "keyed_lines")).drop("timestamp")


def keyed_lines_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and key, the latest ``a,b`` pair of 32-bit integers."""
    rows = keyed(topic_text(spark, data_dir, "keyed_lines", distinct=False))
    d = decode.delimited(F.col("value"), PAIR_FIELDS)
    pairs = rows.select("topic", "key", "timestamp", "partition", "offset",
                        d.fields["a"].alias("a"), d.fields["b"].alias("b"),
                        d.fits.alias("_fits")).where("_fits")
    return latest_by_key(pairs, ["topic", "key"], ["timestamp", "partition", "offset"], ["a", "b"])
