"""Influence in networks small enough to solve exactly."""

import json

import numpy as np
import pyarrow as pa
import pytest

from helpers import record, write_topic_table
from streamtable.plans import pageviews


def exact(nodes, links):
    """Solves the linear system of a reader who jumps with probability 0.15."""
    at, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    move = np.zeros((n, n))
    for a, b in links:
        move[at[b], at[a]] = 1
    out = move.sum(0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


def test_visits_end_after_more_than_half_an_hour(spark, scratch):
    half = 1_800_000
    times = [0, half, 2 * half + 1, 2 * half + 1, 3 * half + 1]
    write_topic_table(scratch, "pageviews", [record("pageviews", 0, i, t, f"{i},u,p{i}") for i, t in enumerate(times)]
                      + [record("pageviews", 0, 9, 0, "1,,p")])
    got = sorted((r.views, r.entry_page, r.exit_page) for r in pageviews.visit_sessions(spark, scratch).collect())
    assert got == [(2, "p0", "p1"), (3, "p2", "p4")]
