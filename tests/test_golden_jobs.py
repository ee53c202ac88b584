"""Jobs run on small tables built by the tests, with results worked out by hand."""

import json

import pyarrow as pa
import pytest

from helpers import record, write_topic_table
from streamtable.plans import keyed_lines, orders, pageviews, warehouses

# Key:value lines of the two keyed sample topics; t1 holds two lines with a
# second colon, t2 has trailing blanks after a pair.
T1 = ["1:11,111", "2:22,222", "3:33,333", "1:1:1", "2:2:2", "1:1,1", "2:2,2", "3:3,3", "3:2,1",
      "2:3,1", "1:3,2"]
T2 = ["1:22,333  ", "2:33,111", "3:11,222", "1:2,3", "2:3,1", "3:1,2"]


@pytest.fixture()
def keyed_dir(scratch):
    recs = [record("t1", 0, i, 1000 * i, v) for i, v in enumerate(T1)]
    recs += [record("t2", 0, i, 1000 * i, v) for i, v in enumerate(T2)]
    recs.append(recs[0])  # a copy of a record counts once
    write_topic_table(scratch, "keyed_lines", recs)
    return scratch


def test_keyed_line_ingest_splits_at_first_colon(spark, keyed_dir):
    rows = keyed_lines.keyed_line_ingest(spark, keyed_dir).where("topic = 't1'").orderBy("offset").collect()
    assert [(r.key, r.value) for r in rows][3:5] == [("1", "1:1"), ("2", "2:2")]
    assert len(rows) == 11


def test_keyed_lines_latest_pairs(spark, keyed_dir):
    got = {(r.topic, r.key): (r.a, r.b) for r in keyed_lines.keyed_lines_latest(spark, keyed_dir).collect()}
    assert got == {("t1", "1"): (3, 2), ("t1", "2"): (3, 1), ("t1", "3"): (2, 1),
                   ("t2", "1"): (2, 3), ("t2", "2"): (3, 1), ("t2", "3"): (1, 2)}


def _order_tables(folder, orders_rows, shipment_rows):
    write_topic_table(folder, "new_orders", [record("new_orders", 0, i, ms, json.dumps(v), str(v.get("order_id")))
                                             for i, (ms, v) in enumerate(orders_rows)])
    write_topic_table(folder, "shipments", [record("shipments", 0, i, ms, json.dumps(v), str(v.get("order_id")))
                                            for i, (ms, v) in enumerate(shipment_rows)])


def test_interval_join_sample(spark, scratch):
    _order_tables(scratch,
                  [(0, {"order_id": 1, "total_amount": 10.50, "customer_name": "Bob Smith"}),
                   (1000, {"order_id": 2, "total_amount": 3.32, "customer_name": "Sarah Black"}),
                   (2000, {"order_id": 3, "total_amount": 21.00, "customer_name": "Emma Turner"})],
                  [(60000, {"order_id": 1, "shipment_id": 42, "warehouse": "Nashville"}),
                   (70000, {"order_id": 3, "shipment_id": 43, "warehouse": "Palo Alto"})])
    got = sorted((r.order_id, r.shipment_id) for r in orders.order_shipment_join(spark, scratch).collect())
    assert got == [(1, 42), (3, 43)]


def test_interval_join_bounds_are_inclusive(spark, scratch):
    h = 3_600_000
    order = {"order_id": 7, "total_amount": 1, "customer_name": "x"}
    ships = [(2 * h - h - 1000, 1), (2 * h - h, 2), (2 * h + h, 3), (2 * h + h + 1000, 4)]
    _order_tables(scratch, [(2 * h, order)],
                  [(ms, {"order_id": 7, "shipment_id": sid, "warehouse": "w"}) for ms, sid in ships])
    got = sorted(r.shipment_id for r in orders.order_shipment_join(spark, scratch).collect())
    assert got == [2, 3]


def test_decode_json_orders_types(spark, scratch):
    # Orders made up for the test, three with deliberately wrong fields.
    rows = [{"order_id": 1, "total_amount": 5, "customer_name": " padded "},
            {"order_id": "2", "total_amount": 1.0, "customer_name": "a"},
            {"ORDER_ID": 3, "total_amount": 2.5},
            {"order_id": 4, "total_amount": "9.99", "customer_name": "b"}]
    _order_tables(scratch, [(i, r) for i, r in enumerate(rows)], [])
    got = {r.offset: tuple(r)[2:] for r in orders.decode_json_orders(spark, scratch).collect()}
    assert got == {0: (1, 5.0, " padded "), 2: (None, 2.5, None)}


def test_warehouse_table_join_sample(spark, scratch):
    loc = [{"warehouse_id": 1, "city": "Leeds", "country": "UK"},
           {"warehouse_id": 2, "city": "Sheffield", "country": "UK"},
           {"warehouse_id": 3, "city": "Berlin", "country": "Germany"}]
    size = [{"warehouse_id": 1, "square_footage": 16000}, {"warehouse_id": 2, "square_footage": 42000},
            {"warehouse_id": 3, "square_footage": 94000}]
    recs = [record("warehouse_location", 0, i, i, json.dumps(v), str(v["warehouse_id"])) for i, v in enumerate(loc)]
    # A delete for id 4 before any value, then a value and its delete.
    recs += [record("warehouse_location", 0, 3, 3, None, "4"),
             record("warehouse_location", 0, 4, 4, '{"warehouse_id": 4, "city": "Oslo", "country": "NO"}', "4"),
             record("warehouse_location", 0, 5, 5, None, "4")]
    write_topic_table(scratch, "warehouse_locations", recs)
    write_topic_table(scratch, "warehouse_sizes",
                      [record("warehouse_size", 0, i, i, json.dumps(v), str(v["warehouse_id"]))
                       for i, v in enumerate(size + [{"warehouse_id": 4, "square_footage": 1}])])
    got = sorted(tuple(r) for r in warehouses.warehouse_join(spark, scratch).collect())
    assert got == [(1, "Leeds", "UK", 16000.0), (2, "Sheffield", "UK", 42000.0), (3, "Berlin", "Germany", 94000.0)]


def _profile(region, gender="FEMALE"):
    return json.dumps({"registertime": 1, "gender": gender, "regionid": region, "userid": "User_1"})


def test_as_of_enrichment_with_delete(spark, scratch):
    # One made-up user: two profile versions, then a delete.
    s = 1000
    write_topic_table(scratch, "user_profiles", [
        record("users", 0, 0, 10 * s, _profile("A"), "User_1"),
        record("users", 0, 1, 20 * s, _profile("B"), "User_1"),
        record("users", 0, 2, 30 * s, None, "User_1")])
    write_topic_table(scratch, "pageviews", [
        record("pageviews", 0, i, t * s, f"{t},User_1,Page_{i}") for i, t in enumerate([5, 10, 25, 35])])
    got = sorted((r.offset, r.regionid) for r in pageviews.pageview_enrichment(spark, scratch).collect())
    assert got == [(0, None), (1, "A"), (2, "B"), (3, None)]


def test_pageview_quarantine_reasons(spark, scratch):
    # Page-view values made up for the test, most of them deliberately broken.
    values = [None, "", "1,User_1", " 12 , User_1 , Page_1 ", "12.5e3,User_1,Page_1", ",User_1,Page_1",
              "1:User_1:Page_1", "5,,"]
    write_topic_table(scratch, "pageviews", [record("pageviews", 0, i, i, v) for i, v in enumerate(values)])
    got = sorted((r.offset, r.reason) for r in pageviews.pageview_quarantine(spark, scratch).collect())
    assert got == [(0, "null_value"), (1, "field_count"), (2, "field_count"), (4, "viewtime"),
                   (5, "viewtime"), (6, "field_count")]
    ok = pageviews.decode_delimited_pageviews(spark, scratch).orderBy("offset").collect()
    assert [(r.viewtime, r.userid, r.pageid) for r in ok] == [(12, "User_1", "Page_1"), (5, None, None)]


ARCHIVE = pa.schema([("file", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def _tweet(id_, t, user_id, text="hello", name="N"):
    d = {"createdAt": t, "id": id_, "text": text, "user": {"id": user_id, "name": name, "screenName": "s",
                                                           "followersCount": 3}}
    return json.dumps(d, ensure_ascii=False)
