"""Physical-plan properties the jobs rely on at scale."""

import pytest

from streamtable.plans import pageviews


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_dropped_by_hash_aggregate(spark, sf0001):
    plan = plan_of(pageviews.decode_delimited_pageviews(spark, sf0001))
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan


def test_latest_wins_folds_skip_the_copy_shuffle(spark, sf0001):
    plan = plan_of(pageviews.users_latest(spark, sf0001))
    # One exchange: the fold's own shuffle by user key.
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job", [pageviews.pageview_region_counts,
                                 pageviews.page_window_counts])
def test_single_partition_only_after_partial_aggregation(spark, sf0001, job):
    lines = plan_of(job(spark, sf0001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "partial_" in lines[i + 1], lines[i + 1]
