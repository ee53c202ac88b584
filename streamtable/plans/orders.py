"""Orders, shipments and the two channel order feeds.

New orders and shipments are JSON values on topics keyed by order id.  An
order pairs with each shipment of the same order whose record time lies
within an hour of the order's, either way (an interval join).  The local and
third-party feeds are already decoded and are merged into one tagged stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtable.config import work_folder
from streamtable.functions import json as J
from streamtable.operators import decode
from streamtable.operators.joins import interval_join
from streamtable.operators.records import tag_by
from streamtable.plans.common import table_path, topic_text
from streamtable.sources.sinks import read_avro, write_avro
from streamtable.sources.topics import distinct_records, from_offsets

#: New-order values: field path and kind.
ORDER_FIELDS = {"order_id": "integer", "total_amount": "number", "customer_name": "string"}
#: Shipment values: field path and kind.
SHIPMENT_FIELDS = {"order_id": "integer", "shipment_id": "integer", "warehouse": "string"}
#: Feed labels by topic.
CHANNEL_LABELS = {"orders_local": "LOCAL", "orders_3rdparty": "3RD PARTY"}
ORDER_COLUMNS = ["ordertime", "orderid", "itemid", "orderunits", "address"]


def decoded(records: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Records whose value fits ``fields``, with the fields as typed columns."""
    d = decode.json_fields(F.col("value_text"), fields, F.col("_json"))
    parsed = J.with_parsed(records, F.col("value_text"))
    return (parsed.select("partition", "offset", "timestamp",
                           *[c.alias(n) for n, c in d.fields.items()], d.fits.alias("_fits"))
            .where("_fits").drop("_fits"))


def orders(records: DataFrame) -> DataFrame:
    return decoded(records, ORDER_FIELDS)


def shipments(records: DataFrame) -> DataFrame:
    return decoded(records, SHIPMENT_FIELDS)


def pair_orders_shipments(o: DataFrame, s: DataFrame, within: str = "1 hour") -> DataFrame:
    """Every order-shipment pair on one order id at most ``within`` apart."""
    pairs = interval_join(o, s, "order_id", "order_id", "timestamp", "timestamp", within, within)
    return pairs.select(
        F.col("_l.partition").alias("order_partition"), F.col("_l.offset").alias("order_offset"),
        F.col("_r.partition").alias("shipment_partition"), F.col("_r.offset").alias("shipment_offset"),
        F.col("_l.order_id").alias("order_id"), F.col("_l.total_amount").alias("total_amount"),
        F.col("_l.customer_name").alias("customer_name"),
        F.col("_r.shipment_id").alias("shipment_id"), F.col("_r.warehouse").alias("warehouse"))


# ----------------------------------------------------------------- jobs


def decode_json_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders decoded by the declared schema; misfits dropped."""
    return orders(topic_text(spark, data_dir, "new_orders")).select(
        "partition", "offset", "order_id", "total_amount", "customer_name")


def order_shipment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders paired with shipments of the same order within one hour."""
    o = orders(topic_text(spark, data_dir, "new_orders"))
    s = shipments(topic_text(spark, data_dir, "shipments"))
    return pair_orders_shipments(o, s)


def orders_from_offsets(spark: SparkSession, data_dir: str, start: int = 10) -> DataFrame:
    """The order topic read from offset ``start`` in every partition."""
    rec = from_offsets(topic_text(spark, data_dir, "new_orders"), start)
    return rec.select("partition", "offset", "timestamp",
                      F.col("key_text").alias("key"), F.col("value_text").alias("value"))


def all_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both order feeds as one stream tagged ``LOCAL`` or ``3RD PARTY``.

    One query writes the merged rows to the ``all_orders`` folder, so a single
    writer owns it; the rows are read back from there.
    """
    feeds = distinct_records(spark.read.parquet(table_path(data_dir, "channel_orders")))
    merged = tag_by(feeds, "topic", CHANNEL_LABELS).select("src", "partition", "offset", *ORDER_COLUMNS)
    folder = work_folder(spark, "all_orders")
    merged.write.parquet(folder)
    return spark.read.parquet(folder)


def channel_order_units_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered per item, feed and hour of record time.

    Copies of a record count once; groups with no known number of units stay,
    with null units.
    """
    feeds = spark.read.parquet(table_path(data_dir, "channel_orders")).select(
        "topic", "partition", "offset", "timestamp", "itemid", "orderunits").distinct()
    hour = F.window("timestamp", "1 hour")
    units = tag_by(feeds, "topic", CHANNEL_LABELS).groupBy(hour.alias("hour"), "src", "itemid").agg(
        F.sum("orderunits").alias("units"))
    return units.select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"),
                        "src", "itemid", "units")


def order_fulfilment(spark: SparkSession, data_dir: str, within: str = "1 hour") -> DataFrame:
    """Whether and when every order shipped, and whether any shipment lay ``within`` reach of it.

    An order sent again is the same order: its earliest record counts.
    """
    ordered = orders(topic_text(spark, data_dir, "new_orders", distinct=False)).where("order_id is not null")
    first = ordered.groupBy("order_id").agg(F.min(
        F.struct("timestamp", "partition", "offset", "total_amount", "customer_name")).alias("first"))
    first = first.select("order_id", F.col("first.timestamp").alias("ordered_at"), "first.total_amount", "first.customer_name")
    sent = shipments(topic_text(spark, data_dir, "shipments", distinct=False)).select(
        "partition", "offset", F.col("timestamp").alias("shipped_at"), "order_id").distinct()
    reach = F.expr(f"INTERVAL {within}")
    near = F.col("shipped_at").between(F.col("ordered_at") - reach, F.col("ordered_at") + reach)
    # An inner join, so that the shipments of one hot order can be split over tasks.
    shipped = sent.join(first.select("order_id", "ordered_at"), "order_id").groupBy("order_id").agg(
        F.count("*").alias("shipments"), F.min("shipped_at").alias("first_shipped_at"), F.max(near).alias("in_time"))
    return first.join(shipped, "order_id", "left").select(
        "order_id", "ordered_at", "total_amount", "customer_name", F.coalesce("shipments", F.lit(0)).alias("shipments"),
        "first_shipped_at", F.coalesce("in_time", F.lit(False)).alias("in_time"))


def avro_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feeds written as Avro and read back by the files' own schema."""
    folder = work_folder(spark, "channel_orders_avro")
    write_avro(spark.read.parquet(table_path(data_dir, "channel_orders")), folder)
    return read_avro(spark, folder)
