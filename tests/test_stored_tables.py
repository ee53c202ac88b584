"""A stored table under batches of changes, retries and merges."""

import os
import random

from pyspark.sql import types as T

from streamtable.sources.tables import StoredTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("o", T.LongType()), T.StructField("v", T.IntegerType()),
                       T.StructField("gone", T.BooleanType())])


def files(path):
    return {os.path.join(root, f): os.path.getmtime(os.path.join(root, f)) for root, _, some in os.walk(path)
            for f in some if f.endswith(".parquet") and "lists" not in root}


def test_changes_touch_only_their_part(spark, scratch):
    table = StoredTable(f"{scratch}/t", SCHEMA, ["k"], ["o"], "gone", parts=4)
    table.upsert(spark.createDataFrame([(f"k{i}", i, i, False) for i in range(50)], SCHEMA), 0)
    before = files(f"{scratch}/t")
    one = spark.createDataFrame([("k7", 100, -1, False)], SCHEMA)
    table.upsert(one, 1)
    after = files(f"{scratch}/t")
    assert before.items() <= after.items() and len(after) == len(before) + 1
    table.upsert(one, 1)
    assert {r.k: r.v for r in table.read(spark).collect()} == {f"k{i}": i for i in range(50)} | {"k7": -1}
    assert table.read(spark, 0).where("k = 'k7'").first().v == 7


def test_many_batches_equal_a_dictionary(spark, scratch):
    rng = random.Random(5)
    table = StoredTable(f"{scratch}/t", SCHEMA, ["k"], ["o"], "gone", parts=3, merge_after=2)
    # Versions come a little out of order.
    offsets = sorted(range(60), key=lambda i: i + rng.randrange(8))
    want = {}
    for batch in range(7):
        rows = [(rng.choice("abcdef"), offsets.pop(0), 1, rng.random() < 0.3) for _ in range(rng.choice([0, 1, 8]))]
        for k, o, _, gone in rows:
            want[k] = max(want.get(k, (-1, True)), (o, gone))
        for _ in range(rng.choice([1, 2])):
            table.upsert(spark.createDataFrame(rows, SCHEMA), batch)
    got = {r.k: r.o for r in table.read(spark).collect()}
    assert got == {k: o for k, (o, gone) in want.items() if not gone}
    assert any("merged" in f for f in files(f"{scratch}/t"))
