"""English event times and JSON field access."""

from pyspark.sql import functions as F

from streamtable.functions import json as J
from streamtable.functions.time import parse_event_time


def test_english_twelve_hour_times(spark):
    df = spark.createDataFrame(
        [("Oct 27, 2014 9:59:59 PM",), ("Nov 2, 2026 12:00:00 AM",), ("Nov 2, 2026 12:00:00 PM",),
         ("Nov 12, 2026 01:05:09 AM",), ("2026-11-02T21:05:01Z",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    assert got == [1414447199000, 1793577600000, 1793620800000, 1794445509000, None, None]


def test_time_parsing_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("Oct 27, 2014 9:59:59 PM",)], "t string")
        assert df.select(parse_event_time(F.col("t"))).first()[0] == 1414447199000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_field_text_keeps_digits_and_rejects_broken_json(spark):
    rows = ['{"id": 1500000000000000062, "user": {"id": 12345678901234567890}, "t": "a\\"b"}',
            '{"id": 1, "t": "cut', '[{"id": 1}]', '  {"id": null}']
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    p = J.parse(F.col("v"))
    got = df.select(J.is_object(F.col("v"), p), J.field_text(p, "id"), J.field_text(p, "user.id"),
                    J.field_text(p, "t")).collect()
    assert [tuple(r) for r in got] == [
        (True, "1500000000000000062", "12345678901234567890", 'a"b'),
        (False, None, None, None),
        (False, None, None, None),
        (True, None, None, None),
    ]


def test_kinds(spark):
    rows = ['{"a": 1, "b": 1.5, "c": "x", "d": null}', '{"a": "1", "b": "x", "c": 2}']
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    p = J.parse(F.col("v"))
    got = df.select(J.kind_fits(p, "a", "integer"), J.kind_fits(p, "b", "number"),
                    J.kind_fits(p, "c", "string"), J.kind_fits(p, "d", "integer"),
                    J.kind_fits(p, "missing", "string")).collect()
    assert [tuple(r) for r in got] == [(True, True, True, True, True), (False, False, False, True, True)]


def test_numbers_keep_the_digits_they_were_written_with(spark):
    long = "1234567890" * 4 + "1234"
    rows = [f'{{"n": {n}, "in": {{"a": [{n}, "x 1.5, 2"]}}, "s": "say \\"1.50\\", 7"}}' for n in ("1.50", "1e5", long, "-0.0", "12", "-3E-7")]
    df = J.with_parsed(spark.createDataFrame([(r,) for r in rows], "v string"), F.col("v"))
    p = F.col("_json")
    got = df.select(J.field_text(p, "n"), J.field_text(p, "in"), J.json_subtree(p, "in.a"), J.field_text(p, "s"), J.typed_field(p, "n", "number")).collect()
    for r, n in zip(got, ("1.50", "1e5", long, "-0.0", "12", "-3E-7")):
        assert tuple(r) == (n, f'{{"a":[{n},"x 1.5, 2"]}}', f'[{n},"x 1.5, 2"]', 'say "1.50", 7', float(n))


def test_only_one_whole_value_is_json(spark):
    rows = {'{"id": "3"} junk': None, '{"id": "1"}{"id": "2"}': None, '{"id": "1"},{"id": "2"}': None, '{"id": "1"}],[{}': None,
            '{"id":"1","id":"2"}': "2", ' {"id": "4"} \n': "4", '{"id": 01}': None, '{"id": 1.}': None, '{"id": 1.5x}': None, "": None,
            '{"t": 1.5, "id": "' + "long \\n text " * 20_000 + '"}': "long \n text " * 20_000}
    df = J.with_parsed(spark.createDataFrame([(r,) for r in rows], "v string"), F.col("v"))
    p = F.col("_json")
    got = df.select("v", J.is_object(F.col("v"), p), J.field_text(p, "id")).collect()
    assert {r[0]: r[2] for r in got} == rows and all(r[1] == (rows[r[0]] is not None) for r in got)
