"""Looking for frequent users does not shuffle whole page-view records."""

from helpers import record, write_topic_table
from streamtable.plans import pageviews


def test_frequent_users_are_looked_for_without_dropping_copies(spark, scratch, monkeypatch):
    write_topic_table(scratch, "pageviews", [record("pageviews", 0, i // 2, i // 2, f"{i // 2},u,p") for i in range(8)])
    write_topic_table(scratch, "user_profiles", [record("user_profiles", 0, 0, 0, '{"gender": "FEMALE"}', "u")])
    looked = []
    look = pageviews.as_of_join.__globals__["hot_cuts"]
    monkeypatch.setitem(pageviews.as_of_join.__globals__, "hot_cuts", lambda rows, *rest: looked.append(rows.count()) or look(rows, *rest))
    rows = pageviews.enriched_views(spark, scratch).select("offset", "gender").collect()
    assert sorted(tuple(r) for r in rows) == [(i, "FEMALE") for i in range(4)]
    assert looked == [8 + 1]
