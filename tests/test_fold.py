"""Folds of ordered rows per key against Python models."""

import json
import random

from helpers import record, write_topic_table
from pyspark.sql import functions as F

from streamtable.operators import fold
from streamtable.plans import pageviews


def test_folds_keep_the_order_of_rows(spark, monkeypatch):
    monkeypatch.setattr(fold, "FIRST_BITS", 2)
    monkeypatch.setattr(fold, "SECOND_BITS", 4)
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", "hot", "a", None]), i, chr(97 + i % 26)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i int, word string").repartition(7)
    got = fold.reduce_by_key(df, ["k"], ["i"], ["word"], lambda a, b: F.struct(F.concat(a["word"], b["word"]).alias("word")))
    assert {r.k: r.word for r in got.collect()} == {k: "".join(w for x, _, w in rows if x == k) for k in ("hot", "a", None)}


def test_a_key_with_a_million_rows(spark):
    df = spark.range(1_000_000).select(F.lit(1).alias("k"), "id", (F.col("id") % 10).alias("v"))
    got = fold.reduce_by_key(df, ["k"], ["id"], ["v"], lambda a, b: F.struct((a["v"] + b["v"]).alias("v")))
    assert [tuple(r) for r in got.collect()] == [(1, 4_500_000)]


def test_profiles_are_merged_field_by_field(spark, scratch):
    """All profiles are made up for this test."""
    rng = random.Random(2)
    records = []
    for i in range(200):
        profile = {"userid": "x", "registertime": i, "gender": rng.choice(["MALE", None]), "regionid": rng.choice(["Region_1", None]),
                   "interests": rng.choice([None, [], ["News", "Art"], [1.5, 2], "News"]), "score": rng.choice([1, 2.50]),
                   "contactinfo": rng.choice([None, 5, {"zipcode": "12", "city": 7}, {"city": "Rome"}])}
        profile = {k: v for k, v in profile.items() if v is not None or rng.random() < 0.5}
        value = rng.choice([json.dumps(profile)] * 8 + [None, '{"broken'])
        records += [record("users", 0, i, i, value, f"User_{i % 5}")] * rng.choice([1, 1, 2])
    write_topic_table(scratch, "user_profiles", records)
    want = {}
    for r in {r["offset"]: r for r in records}.values():
        user, value = r["key"].decode(), r["value"]
        if value is None:
            want.pop(user, None)
        elif value != b'{"broken':
            new, old = json.loads(value), want.setdefault(user, {"versions": 0})
            contact = new.get("contactinfo") if isinstance(new.get("contactinfo"), dict) else {}
            if not (isinstance(new.get("interests"), list) and all(isinstance(x, str) for x in new["interests"])):
                new["interests"] = None
            new |= {k: contact.get(k) if isinstance(contact.get(k), str) else None for k in ("zipcode", "city")}
            old |= {k: new[k] for k in pageviews.MERGED_FIELDS if new.get(k) is not None} | {"versions": old["versions"] + 1}
    got = {r.userid: {k: v for k, v in r.asDict().items() if v is not None and k not in ("userid", "updated_at")}
           for r in pageviews.users_merged(spark, scratch).collect()}
    assert got == want


def test_merged_users_are_the_latest_users(spark, sf0001):
    def users(df):
        return {(r.userid, r.updated_at) for r in df.collect()}

    assert users(pageviews.users_merged(spark, sf0001)) == users(pageviews.users_latest(spark, sf0001))
