"""Streaming jobs over topics split into several files: one file per topic
per micro-batch, in arrival order, with restarts.  Each must end equal to its
batch form."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import spark_rows
from streamtable.plans.common import topic_text
from streamtable.plans import orders, pageviews, streams, text, warehouses
from streamtable.plans.streams import topic_stream
from streamtable.streaming.runner import run_file_sink

TOPICS = ["pageviews", "user_profiles", "new_orders", "shipments", "warehouse_locations",
          "warehouse_sizes", "message_log", "text_lines", "author_updates"]
SEGMENTS = 4


@pytest.fixture(scope="module")
def segmented(sf0001, tmp_path_factory):
    """Each topic of the smallest scale split into files by arrival time.

    A record arrives no earlier than every record before it in its partition,
    so its arrival time is the running maximum of record times in offset
    order.  All topics share the segment boundaries, and late records land in
    the segment of their arrival.
    """
    out = str(tmp_path_factory.mktemp("segmented"))
    for name in TOPICS:
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        df = table.to_pandas().sort_values(["topic", "partition", "offset"], kind="stable")
        arrival = df.groupby(["topic", "partition"])["timestamp"].cummax()
        start = pd.Timestamp("2026-11-02", tz="UTC")
        seg = ((arrival - start) / pd.Timedelta(hours=24 / SEGMENTS)).astype(int).clip(0, SEGMENTS - 1)
        path = os.path.join(out, f"{name}.parquet")
        os.makedirs(path)
        for i in range(SEGMENTS):
            part = df[seg == i]
            file = os.path.join(path, f"part-{i:05d}.parquet")
            pq.write_table(pa.Table.from_pandas(part, schema=table.schema, preserve_index=False), file)
            os.utime(file, (1_000_000 + i, 1_000_000 + i))
    return out


def same(a, b):
    assert spark_rows(a) == spark_rows(b)
    assert a.count() > 0


def test_users_changelog_and_upsert(spark, segmented):
    batch = pageviews.users_latest(spark, segmented)
    same(streams.users_changelog_stream(spark, segmented, files_per_trigger=1), batch)
    same(streams.users_table_upsert(spark, segmented, files_per_trigger=1), batch)


def test_enrichment_stream_equals_batch(spark, segmented):
    same(streams.pageview_enrichment_stream(spark, segmented, files_per_trigger=1),
         pageviews.pageview_enrichment(spark, segmented))


def test_region_counts_resume_equals_batch(spark, segmented):
    same(streams.region_counts_resume(spark, segmented, files_per_trigger=1),
         pageviews.pageview_region_counts(spark, segmented))


def test_late_views_revise_windows(spark, segmented):
    batch = pageviews.page_window_counts(spark, segmented).groupBy("window_start", "window_end").sum("views")
    same(streams.late_view_revision(spark, segmented, files_per_trigger=1),
         batch.withColumnRenamed("sum(views)", "views"))


def test_interval_join_stream(spark, segmented):
    same(streams.order_shipment_join_stream(spark, segmented, files_per_trigger=1),
         orders.order_shipment_join(spark, segmented))


def test_table_join_changelog(spark, segmented):
    same(streams.warehouse_join_changelog(spark, segmented, files_per_trigger=1),
         warehouses.warehouse_join(spark, segmented))


def test_word_counts_complete_and_update(spark, segmented):
    batch = text.word_counts(topic_text(spark, segmented, "text_lines"))
    same(text.word_frequency(spark, segmented, offsets_per_trigger=60), batch)
    same(text.word_frequency_updates(spark, segmented, offsets_per_trigger=60), batch)


def test_json_export_has_each_row_once(spark, segmented):
    same(streams.json_file_export(spark, segmented, files_per_trigger=1),
         pageviews.pageview_enrichment(spark, segmented))


def test_named_relations_answer_sql_as_streams(spark, sf0001):
    listed = {r.name: (r.kind, r.columns) for r in streams.named_relations(spark, sf0001).collect()}
    assert listed == {"pageviews_original": ("stream", "viewtime BIGINT, userid STRING, pageid STRING"),
                      "users_original": ("table", "registertime BIGINT, gender STRING, regionid STRING, userid STRING")}
    assert spark.sql("SELECT pageid, count(*) FROM pageviews_original GROUP BY pageid").isStreaming
    assert "users_scratch" not in {t.name for t in spark.catalog.listTables()}


def test_file_sink_resumes_without_repeats(spark, segmented, scratch):
    lines = topic_stream(spark, segmented, "text_lines", 1).select("topic", "partition", "offset", "value_text")
    run_file_sink(lines, "parquet", scratch + "/out", scratch + "/ck", stop_after_first=True)
    first = spark.read.parquet(scratch + "/out").count()
    run_file_sink(topic_stream(spark, segmented, "text_lines", 1).select("topic", "partition", "offset", "value_text"),
                  "parquet", scratch + "/out", scratch + "/ck")
    every = spark.read.parquet(scratch + "/out")
    assert 0 < first < every.count()
    assert every.count() == every.dropDuplicates(["topic", "partition", "offset"]).count()


def test_bounded_region_counts_equal_batch(spark, segmented):
    same(streams.region_counts_append(spark, segmented, files_per_trigger=1),
         pageviews.pageview_region_counts(spark, segmented))


def test_bounded_interval_join_equals_batch(spark, segmented):
    same(streams.order_shipment_join_bounded(spark, segmented, offsets_per_trigger=60),
         orders.order_shipment_join(spark, segmented))


def test_enrichment_waits_for_a_lagging_profile_topic(spark, scratch):
    import json as _json
    from helpers import record, write_topic_table
    h = 3_600_000

    def profile(user, region):
        return _json.dumps({"registertime": 1, "gender": "MALE", "regionid": region, "userid": user})

    # The profile topic lags: its last file holds User_1's version from 06:00,
    # read only after views up to 22:00 have been read.
    write_topic_table(scratch, "user_profiles", [
        record("users", 0, 0, 0, profile("User_1", "A"), "User_1"),
        record("users", 0, 1, 1 * h, profile("User_2", "X"), "User_2"),
        record("users", 0, 2, 2 * h, profile("User_3", "X"), "User_3"),
        record("users", 0, 3, 6 * h, profile("User_1", "B"), "User_1")], segments=4)
    write_topic_table(scratch, "pageviews", [
        record("pageviews", 0, i, t * h, f"{i},User_1,Page_{i}") for i, t in enumerate([10, 15, 20, 22])],
        segments=4)
    got = sorted((r.offset, r.regionid) for r in
                 streams.pageview_enrichment_stream(spark, scratch, files_per_trigger=1).collect())
    assert got == [(0, "B"), (1, "B"), (2, "B"), (3, "B")]


def test_table_join_changelog_emits_delete_when_match_ends(spark, scratch):
    import json as _json
    from helpers import record, write_topic_table
    from streamtable.config import work_folder
    from streamtable.plans import warehouses as W
    from streamtable.streaming.runner import emitted, run_batches
    from streamtable.streaming.table_join import table_join_stream

    loc = _json.dumps({"warehouse_id": 1, "city": "Leeds", "country": "UK"})
    write_topic_table(scratch, "warehouse_locations", [record("warehouse_location", 0, 0, 0, loc, "1"),
                                                       record("warehouse_location", 0, 1, 1, None, "1")],
                      segments=2)
    write_topic_table(scratch, "warehouse_sizes", [
        record("warehouse_size", 0, 0, 0, _json.dumps({"warehouse_id": 1, "square_footage": 16000}), "1"),
        record("warehouse_size", 0, 1, 1, _json.dumps({"warehouse_id": 2, "square_footage": 5}), "2")],
        segments=2)
    changes = table_join_stream(
        W.location_versions(topic_stream(spark, scratch, "warehouse_locations", 1, distinct=False)),
        W.size_versions(topic_stream(spark, scratch, "warehouse_sizes", 1, distinct=False)),
        "warehouse_id", "offset", "deleted", ["city", "country"], ["square_footage"])
    folder = work_folder(spark, "changelog_test")
    run = run_batches(changes, folder + "/out", folder + "/ck", mode="update")
    rows = sorted((tuple(r) for r in emitted(spark, run).collect()), key=lambda r: r[-1])
    assert rows == [(1, "Leeds", "UK", 16000.0, False, 0), (1, None, None, None, True, 1)]


def test_many_files_out_of_time_order_lose_no_rows(spark, sf0001, scratch):
    """Topics of 300 files, ordered by partition and offset, at default settings."""
    for name in ("new_orders", "shipments"):
        df = pq.read_table(os.path.join(sf0001, f"{name}.parquet")).to_pandas() \
            .sort_values(["partition", "offset"], kind="stable")
        schema = pq.read_schema(os.path.join(sf0001, f"{name}.parquet"))
        os.makedirs(f"{scratch}/{name}.parquet")
        step = -(-len(df) // 300)
        for i in range(0, len(df), step):
            pq.write_table(pa.Table.from_pandas(df[i:i + step], schema=schema, preserve_index=False),
                           f"{scratch}/{name}.parquet/part-{i:06d}.parquet")
    for limit in (100, 1_000_000):
        same(streams.order_shipment_join_bounded(spark, scratch, limit), orders.order_shipment_join(spark, scratch))


def test_stored_topics_are_read_by_offset(spark, scratch):
    from helpers import record, write_topic_table
    from streamtable.sources.offsets import read_offsets_stream
    from streamtable.streaming.runner import emitted, run_batches
    # Copies lie in other files than the first of their kind, and offset 13 is missing.
    records = [record("t", p, i, i, f"{p}-{i}") for i in range(30) for p in (0, 1) if i != 13]
    path = write_topic_table(scratch, "t", records[::-1] + records[::5], segments=4)
    start = spark.createDataFrame([(1, 20)], "partition int, start long")

    def query():
        return read_offsets_stream(spark, path, start, limit=10).select("partition", "offset", F.col("value").cast("string"))

    run = run_batches(query(), scratch + "/out", scratch + "/ck", stop_after_first=True)
    assert 0 < emitted(spark, run).count() <= 12
    # Records that come while the query is down are read by the next run.
    more = pa.Table.from_pylist([record("t", 1, 30, 30, "1-30")], schema=pq.read_schema(f"{path}/part-00000.parquet"))
    pq.write_table(more, f"{path}/part-00009.parquet")
    run = run_batches(query(), scratch + "/out", scratch + "/ck", run=run, until_idle=True)
    rows = emitted(spark, run).collect()
    assert sorted((r.partition, r.offset) for r in rows) == \
        [(0, i) for i in range(30) if i != 13] + [(1, i) for i in range(20, 31)]
    assert all(r.value == f"{r.partition}-{r.offset}" for r in rows)
    by_batch = sorted((r._epoch, r.partition, r.offset) for r in rows)
    assert [o for _, p, o in by_batch if p == 0] == sorted(o for _, p, o in by_batch if p == 0)
    assert len({e for e, *_ in by_batch}) >= 4


@pytest.mark.parametrize("limit", [40, 1_000_000])
def test_user_table_handed_from_a_load_to_a_stream(spark, segmented, limit):
    table = streams.users_table_handover(spark, segmented, offsets_per_trigger=limit)
    same(table.drop("live"), pageviews.users_latest(spark, segmented))
    assert {r.live for r in table.collect()} == {True, False}


def test_late_copy_of_a_profile_does_not_bring_a_deleted_user_back(spark, scratch):
    import json as _json
    from helpers import record, write_topic_table

    def profile(offset, user):
        value = _json.dumps({"registertime": 1, "gender": "MALE", "regionid": "A", "userid": user})
        return record("users", 0, offset, offset, value, user)

    write_topic_table(scratch, "user_profiles", [
        profile(0, "User_1"), record("users", 0, 1, 1, None, "User_1"), profile(0, "User_1"), profile(2, "User_2")],
        segments=4)
    assert [r.userid for r in streams.users_table_upsert(spark, scratch, files_per_trigger=1).collect()] == ["User_2"]


def test_hours_follow_revised_minutes(spark, segmented):
    minutes = pageviews.page_window_counts(spark, segmented)
    hour = F.date_trunc("hour", "window_start")
    peak = F.max(F.struct("views", -F.unix_seconds("window_start")))
    hours = minutes.groupBy(hour.alias("window_start"), "pageid").agg(
        F.sum("views").alias("views"), F.count("*").alias("active_minutes"), peak.alias("p"))
    want = hours.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "pageid", "views",
                        "active_minutes", F.col("p.views").alias("peak_views"), F.timestamp_seconds(-F.col("p.col2")).alias("peak_start"))
    same(streams.page_traffic_rollup(spark, segmented, files_per_trigger=1), want)
