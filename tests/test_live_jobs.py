"""Chained streams against their batch forms, and SQL by registered names."""

import os

import pytest

import oracle
from helpers import record, write_topic_table
from streamtable.plans import orders, pageviews, pageviews_sql, streams


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_sql_by_name_answers_over_stream_and_table(spark, folder):
    oracle.assert_same(streams.sql_page_audience(spark, folder), oracle.duck(folder), pageviews_sql.PAGE_AUDIENCE_SQL)
    assert streams.answer(spark, "SELECT count(*) FROM users_original").first()[0] == pageviews.users_latest(spark, folder).count()
    assert streams.named_relations(spark, folder).count() == 2


def test_live_enrichment_keeps_all_digits_of_offsets(spark, scratch):
    offset = 2**53 + 1
    write_topic_table(scratch, "pageviews", [record("pageviews", 0, offset, 5, "1,u,p"), record("pageviews", 0, 1, 6, "1,x,p")])
    write_topic_table(scratch, "user_profiles", [record("user_profiles", 0, 3, 0, '{"gender": "FEMALE"}', "u")])
    got = streams.pageview_enrichment_stream(spark, scratch).select("offset", "gender").collect()
    assert sorted(tuple(r) for r in got) == [(1, None), (offset, "FEMALE")]
