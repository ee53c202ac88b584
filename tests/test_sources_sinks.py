"""Readers and writers that need no live broker."""

import json
import os
import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import record, write_topic_table
from streamtable.config import temporary_table
from streamtable.functions.udf import apply_python
from streamtable.plans import pageviews
from streamtable.sources.offsets import read_offsets_stream
from streamtable.sources.sinks import (bulk_index_lines, publish_json, read_published_json,
                                       topic_records, write_topic)
from streamtable.sources.topics import from_offsets, read_lines_stream, read_topic
from streamtable.streaming.runner import run_file_sink


def test_from_offsets_forms(spark, scratch):
    write_topic_table(scratch, "t", [record("t", p, o, o, "v") for p in (0, 1) for o in range(5)])
    df = read_topic(spark, scratch + "/t.parquet")
    assert from_offsets(df, "earliest").count() == 10
    assert from_offsets(df, "latest").count() == 0
    assert from_offsets(df, 3).count() == 4
    assert sorted((r.partition, r.offset) for r in from_offsets(df, {0: 4}).collect()) == \
        [(0, 4)] + [(1, o) for o in range(5)]


def test_offset_filter_reaches_the_scan(spark, scratch):
    write_topic_table(scratch, "t", [record("t", 0, o, o, "v") for o in range(5)])
    plan = from_offsets(read_topic(spark, scratch + "/t.parquet"), 3)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(offset), GreaterThanOrEqual(offset,3)]" in plan


@pytest.mark.parametrize("hot_rows", [1_000_000, 20])
def test_topic_keys_share_partitions_and_offsets_rise_without_gaps(spark, scratch, hot_rows):
    # Half of the records fall on one time, some have none, and some are equal.
    rows = [(f"k{i % 7}", f"v{i % 150}", None if i % 40 == 3 else 500 if i % 2 else i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v string, t long")
    write_topic(topic_records(df, "out", F.col("k"), F.col("v"), F.timestamp_millis("t"), partitions=4),
                scratch + "/t", hot_rows=hot_rows)
    got = read_topic(spark, scratch + "/t").select("*", F.unix_millis("timestamp").alias("t")).collect()
    assert Counter((r.key.decode(), r.value.decode(), r.t) for r in got) == Counter(rows)
    parts, by_part = {}, {}
    for r in sorted(got, key=lambda r: r.offset):
        parts.setdefault(bytes(r.key), set()).add(r.partition)
        by_part.setdefault(r.partition, []).append(r)
    assert all(len(p) == 1 for p in parts.values())
    for records in by_part.values():
        assert [r.offset for r in records] == list(range(len(records)))
        times = [-1 if r.t is None else r.t for r in records]
        assert times == sorted(times)


def test_appended_records_follow_the_last_offsets(spark, scratch):
    def records(first, n):
        df = spark.range(first, first + n).select(F.col("id").cast("string").alias("v"), F.timestamp_millis("id").alias("t"))
        return topic_records(df, "out", None, F.col("v"), F.col("t"), partitions=3)

    write_topic(records(100, 50), scratch + "/t")
    write_topic(records(0, 30), scratch + "/t", append=True)
    write_topic(records(0, 0), scratch + "/t", append=True)
    by_part = {}
    for r in sorted(read_topic(spark, scratch + "/t").collect(), key=lambda r: r.offset):
        by_part.setdefault(r.partition, []).append((r.offset, int(r.value)))
    assert sum(map(len, by_part.values())) == 80
    for got in by_part.values():
        assert [offset for offset, _ in got] == list(range(len(got)))
        values = [v for _, v in got]
        assert values == sorted(v for v in values if v >= 100) + sorted(v for v in values if v < 100)


def test_written_topics_are_read_by_offset(spark, scratch):
    df = spark.range(500).select(F.col("id").cast("string").alias("v"), F.timestamp_millis("id").alias("t"))
    write_topic(topic_records(df, "out", None, F.col("v"), F.col("t"), partitions=2), scratch + "/t", hot_rows=50)
    stream = read_offsets_stream(spark, scratch + "/t", start=10, limit=100)
    run_file_sink(stream, "parquet", scratch + "/out", scratch + "/ck", until_idle=True)
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(scratch + "/out").collect())
    assert got == sorted((r.partition, r.offset) for r in read_topic(spark, scratch + "/t").where("offset >= 10").collect())
    assert len(got) == 480


def test_temporary_tables_are_removed(spark):
    with pytest.raises(ValueError), temporary_table(spark, spark.range(3), "short") as rows:
        assert rows.count() == 3
        path = rows.inputFiles()[0].removeprefix("file://")
        assert os.path.exists(path)
        raise ValueError
    assert not os.path.exists(os.path.dirname(path))


def test_published_json_round_trip(spark, scratch):
    # Text made up for the test, with quotes, newlines and non-ASCII characters.
    df = spark.createDataFrame([(1, 'a "q"\nb ✓', None)], "id int, s string, n long")
    publish_json(df, scratch + "/topic", "t")
    back = read_published_json(spark, scratch + "/topic", "id int, s string, n long").collect()
    assert [tuple(r) for r in back] == [(1, 'a "q"\nb ✓', None)]


def test_bulk_lines_pair_action_and_document(spark):
    df = spark.createDataFrame([("messages+0+1", '{"x": 1}')], "id string, doc string")
    action, doc = bulk_index_lines(df, "messages-out", "id", "doc").first()[0].split("\n")
    assert json.loads(action) == {"index": {"_index": "messages-out", "_id": "messages+0+1"}}
    assert doc == '{"x": 1}'


def test_line_stream_reads_text_files(spark, scratch):
    os.makedirs(scratch + "/in")
    with open(scratch + "/in/a.txt", "w") as f:
        f.write("one two\n\nthree\n")
    run_file_sink(read_lines_stream(spark, scratch + "/in"), "parquet", scratch + "/out", scratch + "/ck")
    assert sorted(r.value for r in spark.read.parquet(scratch + "/out").collect()) == ["", "one two", "three"]


def test_python_function_on_a_column(spark):
    df = spark.createDataFrame([("abc",), (None,)], "s string")
    got = [r[0] for r in df.select(apply_python(F.col("s"), lambda v: v.upper())).collect()]
    assert got == ["ABC", None]


def test_write_topic_folder(spark, scratch):
    df = spark.createDataFrame([("k", "v", 5)], "k string, v string, t long")
    write_topic(topic_records(df, "x", F.col("k"), F.col("v"), F.timestamp_millis("t")), scratch + "/x")
    r = read_topic(spark, scratch + "/x").first()
    assert (bytes(r.key), bytes(r.value), r.topic) == (b"k", b"v", "x")


def test_stored_views_keep_their_time(spark, sf0001, scratch):
    path = scratch + "/enriched"
    pageviews.publish_views(pageviews.enriched_views(spark, sf0001), path, "enriched")
    stored = read_topic(spark, path).select(
        "timestamp", F.from_json(F.col("value").cast("string"), pageviews.ENRICHED_SCHEMA).alias("v")).select("timestamp", "v.*")
    want = pageviews.pageview_region_counts(spark, sf0001)
    assert want.count() > 0
    assert sorted(map(str, pageviews.region_counts(stored).select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_few_records_of_a_large_file_take_little_memory(scratch):
    rows, path = 200_000, scratch + "/topic.parquet"
    pq.write_table(pa.table({
        "key": pa.nulls(rows, pa.binary()), "value": pa.array([b"%0200d" % i for i in range(rows)]),
        "topic": pa.array(["t"] * rows), "partition": pa.array([0] * rows, pa.int32()), "offset": pa.array(range(rows)),
        "timestamp": pa.array([0] * rows, pa.timestamp("us", "UTC"))}), path)
    index = pa.table({"topic": ["t"], "partition": [0], "file": [path], "first": [0], "last": [rows - 1], "start": [0]})
    pq.write_table(index, scratch + "/index.parquet")
    # A process of its own, so that only this read counts.
    code = f"""if True:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema
        from streamtable.sources import offsets
        reader = offsets.TopicReader({{"limit": "10", "index": {scratch + "/index.parquet"!r}}}, to_arrow_schema(offsets.ENVELOPE))
        found = pa.Table.from_batches(reader.read(offsets.OffsetRange("t", 0, 150_000, 150_010, [{path!r}])))
        assert found["offset"].to_pylist() == list(range(150_000, 150_010))
        print(pa.default_memory_pool().max_memory())"""
    assert int(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout) < 15_000_000
