"""Conversation repair and prefix tries against plain models.  All turns are made up for these tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from streamtable.llm import repair, tries
from streamtable.llm.turns import joined_sha256, numbered

BLANK = " \t\n\v\f\r"


def in_order(rows):
    """Turns per conversation, nulls first."""
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn, role or " " if role != "" else "", " " if text is None else text))
    return {c: sorted(t, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for c, t in talks.items()}


def cheapest_edits(talk):
    """Cost, first edits in the alphabet and resulting turns, by trying edits in the order of their cost."""
    seen, rows = set(), []
    for _, role, text in talk:
        said = text.strip(BLANK)
        rows.append((role, text, not said or (role, text) in seen, bool(said) and said[-1] not in ".!?"))
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, roles, result = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, result
        if (i, roles[:1] == "s", roles[-1:]) in done:
            continue
        done.add((i, roles[:1] == "s", roles[-1:]))
        options = [(5, "I", i, new[0], (new, "")) for new in ("user", "assistant")]
        if i < len(rows):
            role, text, must_go, cut_off = rows[i]
            options.append((2, "D", i + 1, "", None))
            if not must_go:
                extra = 5 * cut_off
                options.append((extra, "K", i + 1, role[:1] or "?", (role, text)))
                options += [(1 + extra, "R", i + 1, new[0], (new, text)) for new in ("user", "assistant")]
        for more, edit, at, initial, turn in options:
            if re.fullmatch("s?(ua)*u?", roles + initial):
                heapq.heappush(heap, (cost + more, edits + edit, at, roles + initial, result + ((turn,) if turn else ())))


def some_talks(seed, count=150):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "well", "Why? ", "", " \t", None, "It rains.", "so it", "A long day.", "Fine. "]
    roles = ["user", "assistant"] * 6 + ["system", "tool", None, ""]
    return [(c if c else None, rng.choice([None, *range(-1, 9)]), rng.choice(roles), rng.choice(texts))
            for c in range(count) for _ in range(rng.randrange(1, 12))]


@pytest.mark.parametrize("part", [16_384, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, part):
    monkeypatch.setattr(repair, "PART_TURNS", part)
    rows = some_talks(part)
    result = repair.repair_conversations(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    report = {r.conv_id: r for r in result.report.collect()}
    left = defaultdict(list)
    for r in result.turns.orderBy("conv_id", "part", "step").collect():
        left[r.conv_id].append((r.role, r.text))
    talks = in_order(rows)
    assert report.keys() == talks.keys()
    for conv, talk in talks.items():
        cost, edits, kept = cheapest_edits(talk)
        assert (report[conv].cost, report[conv].audit, left[conv]) == (cost, edits, list(kept)), talk
        said = [t.strip(BLANK) for *_, t in talk]
        again = [bool(s) and any(x[1:] == t[1:] for x in talk[:i]) for i, (s, t) in enumerate(zip(said, talk))]
        known = [t[0] for t in talk if t[0] is not None]
        assert report[conv].blank == sum(not s for s in said)
        assert report[conv].duplicate == sum(again)
        assert report[conv].truncated == sum(bool(s) and not a and s[-1] not in ".!?" for s, a in zip(said, again))
        assert report[conv].illegal == sum((a[1] or "?")[0] + (b[1] or "?")[0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert report[conv].gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)


def test_one_very_long_conversation(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", f"Line {i}.") for i in range(40_000)] + [(1, 7, "user", "Again.")] * 3000
    result = repair.repair_conversations(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    report = result.report.first()
    assert (report.duplicate, len(report.audit), report.gaps) == (2999, 43_000, 0)
    roles = [r.role[0] for r in result.turns.orderBy("part", "step").collect()]
    assert roles == ["u", "a"] * (len(roles) // 2)
    assert report.cost == 2 * report.audit.count("D") + report.audit.count("R") + 5 * report.audit.count("I")


def test_no_conversations(spark):
    result = repair.repair_conversations(spark, spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert result.report.count() == 0 and result.turns.count() == 0


def test_numbers_and_digests_over_several_slices(spark):
    rows = [(c, i, i % 7) for c in (None, 1, 2) for i in range(3000 if c == 1 else 5)]
    got = numbered(spark, spark.createDataFrame(rows, "conv_id long, turn long, size long").repartition(5), ["turn"], "size")
    for r in got.collect():
        assert (r.place, r.upto) == (r.turn + 1, sum(i % 7 for i in range(r.turn + 1)))
    words = spark.createDataFrame([(1, 2, "b"), (1, 1, "é"), (None, 1, None)], "k long, o long, w string")
    assert {r.k: r.sha256 for r in joined_sha256(words, "k", ["o"], "w", ",").collect()} == {
        1: hashlib.sha256("é,b".encode()).hexdigest(), None: hashlib.sha256(b"").hexdigest()}


def trie_of(talks):
    """Nodes by brute force: every prefix of every conversation."""
    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    nodes = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(talks[c]) == len(prefix)))
        nodes[min(convs), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(convs), sum(len(p) == len(prefix) + 1 for p in below),
            len(childless), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest())
    return nodes


@pytest.mark.parametrize("limit", [20_000, 30, 0])
def test_tries_hold_every_prefix(spark, monkeypatch, limit):
    monkeypatch.setattr(tries, "CONTAINER_TURNS", limit)
    rng = random.Random(3)
    talks = {}
    for conv in range(150):
        base = talks[rng.randrange(conv)] if conv and rng.random() < 0.8 else []
        talks[conv] = base[:rng.randrange(len(base) + 1)] + [(rng.choice("ua"), rng.choice(["", "é", "no", "yes!"])) for _ in range(rng.randrange(4))]
    rows = [(c, i, role or None, text or None) for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    rows.append((None, 1, "u", "of no conversation"))
    schema = "conv_id long, turn long, role string, text string"
    got = tries.prefix_trie(spark, spark.createDataFrame(rows, schema), spark.range(150).withColumnRenamed("id", "conv_id")).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == trie_of(talks)
    assert len(got) == len(trie_of(talks))


def test_tries_of_nothing_and_of_silence(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert tries.prefix_trie(spark, none).count() == 0
    (root,) = tries.prefix_trie(spark, none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert tuple(root)[:7] == (3, 0, None, 2, 0, 1, 0) and root.ends_sha256 == hashlib.sha256(b"3,4").hexdigest()
