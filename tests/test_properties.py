"""Latest-value tables and as-of joins against small Python models."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from streamtable.operators.tables import latest_by_key

KEYS = st.sampled_from(["a", "b", "c", None])
VERSION = st.tuples(KEYS, st.integers(0, 20), st.integers(0, 5), st.booleans())
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(VERSION, max_size=25))
def test_latest_by_key_matches_model(spark, versions):
    # (key, time, value, deleted); offsets are list positions, ties on time included.
    rows = [(k, t, i, v, d) for i, (k, t, v, d) in enumerate(versions)]
    df = spark.createDataFrame(rows, "k string, t int, off int, v int, deleted boolean")
    got = {(r.k, r.v) for r in latest_by_key(df, ["k"], ["t", "off"], ["v"], deleted="deleted").collect()}
    model = {}
    for k, t, off, v, d in rows:
        if k not in model or (t, off) > model[k][0]:
            model[k] = ((t, off), v, d)
    want = {(k, v) for k, (_, v, d) in model.items() if not d}
    assert got == want
