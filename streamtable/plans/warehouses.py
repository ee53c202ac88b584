"""Warehouse locations and sizes: two keyed changelogs joined as tables.

Each topic is keyed by warehouse id.  A table keeps, per id, the version with
the highest offset (one partition per key, so offsets order a key's
records); a null value deletes.  The join pairs each id's current location
with its current size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtable.functions import json as J
from streamtable.operators import decode
from streamtable.operators.joins import latest_join
from streamtable.operators.tables import latest_by_key
from streamtable.plans.common import topic_text

#: Location values: field path and kind.
LOCATION_FIELDS = {"warehouse_id": "int32", "city": "string", "country": "string"}
#: Size values: field path and kind.
SIZE_FIELDS = {"warehouse_id": "int32", "square_footage": "number"}


def versions(records: DataFrame, fields: dict[str, str], keep: list[str]) -> DataFrame:
    """Versions keyed by the record key read as an integer id.

    A null value is a delete; a value that does not fit ``fields`` is skipped.
    """
    d = decode.json_fields(F.col("value_text"), fields, F.col("_json"))
    records = J.with_parsed(records, F.col("value_text"))
    wid = F.trim(F.col("key_text"))
    wid = F.when(wid.rlike(decode.INTEGER_TEXT), wid.try_cast("int"))
    deleted = F.col("value").isNull()
    return (records.select(wid.alias("warehouse_id"), "partition", "offset", "timestamp",
                           *[F.when(~deleted, d.fields[c]).alias(c) for c in keep],
                           deleted.alias("deleted"), d.fits.alias("_fits"))
            .where(F.col("warehouse_id").isNotNull() & (F.col("deleted") | F.col("_fits")))
            .drop("_fits"))


def location_versions(records: DataFrame) -> DataFrame:
    return versions(records, LOCATION_FIELDS, ["city", "country"])


def size_versions(records: DataFrame) -> DataFrame:
    return versions(records, SIZE_FIELDS, ["square_footage"])


def current(v: DataFrame, columns: list[str]) -> DataFrame:
    return latest_by_key(v, ["warehouse_id"], ["offset"], columns, deleted="deleted")


def warehouse_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse's current location with its current size."""
    loc = current(location_versions(topic_text(spark, data_dir, "warehouse_locations", distinct=False)),
                  ["city", "country"])
    size = current(size_versions(topic_text(spark, data_dir, "warehouse_sizes", distinct=False)),
                   ["square_footage"])
    return latest_join(loc, size, "warehouse_id").select(
        "warehouse_id", "city", "country", "square_footage")
