"""Repairs the structure of conversations with the fewest, cheapest edits.

A sound conversation may open with a system turn and then alternates between
user and assistant, the assistant speaking last.  Blank and repeated turns have
to go.  Every other turn is kept, given another role or deleted, and empty turns
may be put in; turns cut off in mid-sentence cost extra to keep.

What a turn does to a conversation depends on its role and fault alone.  Equal
neighbours form a run, and a run's effect is put together from cached powers
(1, 2, 4, ... turns) of one turn's effect: for every state before and after, the
least cost and, among equals, the first edits in the alphabet.  Long
conversations are cut into parts whose effects are found in parallel; a pass
over the parts' costs then picks the edits of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamtable.llm.tables import stored
from streamtable.llm.turns import numbered

#: Turns of a conversation that one task looks at together.
PART_TURNS = 16_384
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
ASCII_BLANK = r"\x20\x09-\x0D"

START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL = {"su", "ua", "au"}
#: What it takes to end a conversation in a state.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

#: For a state before and one after some turns: the cost and the edits' initials.
Effect = dict[tuple[int, int], tuple[int, str]]


class Repaired(NamedTuple):
    """``turns``: ``conv_id, part, step, role, text`` in the order of ``part, step``.
    ``report``: one row per conversation."""

    turns: DataFrame
    report: DataFrame


def next_speaker(state: int) -> int:
    """Whose turn it is, of user and assistant."""
    return ASSISTANT if state == USER else USER


def effect_of(symbol: str) -> Effect:
    """One turn's effect.  ``symbol``: its role's initial, then ``.`` (sound) or ``t`` (cut off); or ``x`` (has to go).

    New turns are put right before one that stays; more than one never pays.
    """
    effect = {(s, s): (DELETE, "D") for s in range(4)}
    if symbol == "x":
        return effect
    speaker, extra = SPEAKERS.get(symbol[0]), CUT_OFF if symbol[1] == "t" else 0
    for before in range(4):
        for at, cost, edits in (before, extra, ""), (next_speaker(before), extra + INSERT, "I"):
            options = [(next_speaker(at), cost + REROLE, edits + "R")]
            if speaker == next_speaker(at) or (speaker, at) == (SYSTEM, START):
                options.append((speaker, cost, edits + "K"))
            for after, *option in options:
                effect[before, after] = min(tuple(option), effect.get((before, after), (1 << 62, "")))
    return effect


def then(first: Effect, second: Effect) -> Effect:
    """The effect of some turns followed by others."""
    both: Effect = {}
    for (before, between), (cost, edits) in first.items():
        for after in range(4):
            if (between, after) in second:
                more, later = second[between, after]
                option = (cost + more, edits + later)
                if (before, after) not in both or option < both[before, after]:
                    both[before, after] = option
    return both


def in_turn(effects: list[Effect]) -> Effect:
    while len(effects) > 1:
        effects = [then(*pair) if len(pair) == 2 else pair[0] for pair in batched(effects, 2)]
    return effects[0]


@lru_cache(1024)
def power(symbol: str, exponent: int) -> Effect:
    """The effect of ``2 ** exponent`` equal turns."""
    return then(power(symbol, exponent - 1), power(symbol, exponent - 1)) if exponent else effect_of(symbol)


def run_effect(symbol: str, length: int) -> Effect:
    return in_turn([power(symbol, k) for k in range(length.bit_length()) if length >> k & 1])


def rows_of(script: str) -> list[tuple[str, str, int]]:
    """Initial, fault and number of copies of each row of a part."""
    return [(row[0], row[1], int(row[2:] or 1)) for row in script.split(" ")]


def part_effect(script: str) -> dict:
    """A part's moves from state to state, sorted by state and edits, and its illegal neighbours."""
    rows = rows_of(script)
    symbols = []
    for initial, fault, copies in rows:
        symbols += [("x", copies)] if fault == "x" else [(initial + fault, 1), ("x", copies - 1)]
    runs = [(symbol, sum(n for _, n in run)) for symbol, run in groupby(symbols, key=lambda s: s[0])]
    effect = in_turn([run_effect(symbol, n) for symbol, n in runs if n])
    moves = sorted((before, edits, after, cost) for (before, after), (cost, edits) in effect.items())
    return {"moves": [{"before": b, "after": a, "cost": c, "edits": e} for b, e, a, c in moves],
            "illegal": sum(n - 1 for *_, n in rows) + sum(a[0] + b[0] not in LEGAL for a, b in zip(rows, rows[1:])),
            "first": rows[0][0], "last": rows[-1][0]}


def choose(parts: list[dict]) -> tuple[int, list[int]]:
    """The least cost of a conversation and which move each of its parts makes.

    Among equal costs the first edits in the alphabet win.  Edits that lead to
    different states are never the beginning of one another, so their rank in a
    part's moves is all that has to be compared.
    """
    best, ways = {START: (0, 0)}, []
    for part in parts:
        options: dict[int, tuple[int, int, int]] = {}
        for i, move in enumerate(part["moves"]):
            if move["before"] in best:
                cost, rank = best[move["before"]]
                option = (cost + move["cost"], rank, i)
                options[move["after"]] = min(option, options.get(move["after"], option))
        ranked = sorted(options, key=lambda state: options[state][1:])
        best = {state: (options[state][0], ranked.index(state)) for state in options}
        ways.append({state: options[state][2] for state in options})
    end = min(best, key=lambda state: (best[state][0] + INSERT * len(ENDINGS[state]), best[state][1]))
    cost, chosen = best[end][0] + INSERT * len(ENDINGS[end]), []
    for part, way in zip(reversed(parts), reversed(ways)):
        chosen.append(way[end])
        end = part["moves"][way[end]]["before"]
    return cost, chosen[::-1]


def replay(script: str, state: int, edits: str) -> list[dict]:
    """The turns that a part's edits leave: the row each came from and its new role, if any."""
    rows, row, copies, turns = rows_of(script), 0, 0, []
    for step, edit in enumerate(edits):
        if edit in "IR":
            state = next_speaker(state)
            turns.append({"step": step, "row": min(row, len(rows) - 1), "edit": edit,
                          "role": "user" if state == USER else "assistant"})
        elif edit == "K":
            state = SPEAKERS[rows[row][0]]
            turns.append({"step": step, "row": row, "edit": edit, "role": None})
        if edit != "I":
            copies += 1
            if copies == rows[row][2]:
                row, copies = row + 1, 0
    return turns


def mapped(df: DataFrame, schema: str, compute: Callable[[dict], dict]) -> DataFrame:
    """One new row, computed from a dictionary, for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = [compute(row) for row in batch.slice(start, 500).to_pylist()]
                yield pa.RecordBatch.from_pylist(rows, arrow)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(run, schema)


def is_blank(text: Column) -> Column:
    return ~text.rlike(f"[^{ASCII_BLANK}]")


def is_cut_off(text: Column) -> Column:
    return ~text.rlike(rf"[.!?][{ASCII_BLANK}]*\z")


def repair_conversations(spark: SparkSession, turns: DataFrame) -> Repaired:
    """Repairs the conversations of ``turns`` (``conv_id, turn, role, text``).

    Turns are taken by ``turn`` (nulls first), then role and text.  A null role or
    text counts as one space, a role is known by its initial (``s``, ``u``, ``a``),
    and rows with a null ``conv_id`` form one conversation.  Other columns are left
    out.  An empty table gives two empty ones.

    The report holds, per conversation: ``gaps`` (turn numbers missing between the
    first and the last), ``blank``, ``duplicate`` (role and text seen before),
    ``truncated`` and ``illegal`` (neighbours whose roles don't follow each other)
    counts, the repair's ``cost`` and its ``audit``, the edits' initials in order:
    Delete, Insert, Keep, Rerole.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))) \
        .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")) \
        .withColumn("said", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    again = rows.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")) \
        .where("n > 1").select(F.col("conv_id").alias("_conv"), F.col("said").alias("_said"), "first")
    rows = rows.join(again, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said")), "left")
    fresh = F.col("first").isNull() | F.col("first.turn").eqNullSafe(F.col("turn"))
    initial = F.substring("role", 1, 1)
    rows = rows.select(
        "conv_id", "turn", "role", "text", "copies",
        F.when(is_blank(F.col("text")), "blank").when(~fresh, "duplicate").when(is_cut_off(F.col("text")), "truncated")
        .otherwise("sound").alias("fault"),
        F.when(initial.isin(*SPEAKERS), initial).otherwise("o").alias("initial"))
    placed = stored(spark, numbered(spark, rows, ["turn", "role", "text"]), "placed")

    part = F.floor((F.col("place") - 1) / PART_TURNS).alias("part")
    sign = F.when(F.col("fault") == "sound", ".").when(F.col("fault") == "truncated", "t").otherwise("x")
    entry = F.concat("initial", sign, F.when(F.col("copies") > 1, F.col("copies").cast("string")).otherwise(""))
    scripts = placed.groupBy("conv_id", part).agg(F.array_sort(F.collect_list(F.struct("place", entry.alias("entry")))).alias("rows")) \
        .select("conv_id", "part", F.array_join("rows.entry", " ").alias("script"))
    moves = "array<struct<before: int, after: int, cost: long, edits: string>>"
    effects = stored(spark, mapped(
        scripts, f"conv_id long, part long, script string, moves {moves}, illegal long, first string, last string",
        lambda row: row | part_effect(row["script"])), "effects")

    light = F.transform("moves", lambda m: F.struct(m["before"].alias("before"), m["after"].alias("after"), m["cost"].alias("cost")))
    whole = effects.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "part", light.alias("moves"), "illegal", "first", "last"))).alias("parts"))

    def pick(row: dict) -> dict:
        parts = row["parts"]
        cost, chosen = choose(parts)
        joints = sum(a["last"] + b["first"] not in LEGAL for a, b in zip(parts, parts[1:]))
        return {"conv_id": row["conv_id"], "cost": cost, "chosen": chosen,
                "illegal": joints + sum(p["illegal"] for p in parts)}

    picked = stored(spark, mapped(whole, "conv_id long, cost long, chosen array<int>, illegal long", pick), "picked")

    def carry_out(row: dict) -> dict:
        move = row["moves"][row["move"]]
        edits = move["edits"] + (ENDINGS[move["after"]] if row["last_part"] else "")
        return {"conv_id": row["conv_id"], "part": row["part"], "edits": edits,
                "turns": replay(row["script"], move["before"], edits)}

    choices = picked.select(F.col("conv_id").alias("_conv"), (F.size("chosen") - 1).alias("end"), F.posexplode("chosen").alias("_part", "move"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))
    edited = stored(spark, mapped(
        effects.join(choices, same).select("conv_id", "part", "script", "moves", "move", (F.col("part") == F.col("end")).alias("last_part")),
        "conv_id long, part long, edits string, turns array<struct<step: int, row: int, edit: string, role: string>>",
        carry_out), "edited")

    kept = edited.select(F.col("conv_id").alias("_conv"), "part", F.explode("turns").alias("t")) \
        .select("_conv", "part", "t.step", "t.edit", F.col("t.role").alias("new_role"),
                (F.col("part") * PART_TURNS + F.col("t.row") + 1).alias("_place"))
    origin = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place"))
    repaired = placed.join(kept, origin).select(
        "conv_id", "part", "step", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))

    def count(fault: str, copies: Column) -> Column:
        return F.sum(F.when(F.col("fault") == fault, copies).otherwise(0)).alias(fault)

    stays = F.col("fault").isin("sound", "truncated")
    counts = placed.groupBy("conv_id").agg(
        F.coalesce(F.expr("try_cast(max(turn)::decimal(20) - min(turn) + 1 - count(DISTINCT turn) AS bigint)"), F.lit(0)).alias("gaps"),
        count("blank", F.col("copies")),
        F.sum(F.when(F.col("fault") == "duplicate", F.col("copies")).when(stays, F.col("copies") - 1).otherwise(0)).alias("duplicate"),
        count("truncated", F.lit(1)))
    audits = edited.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "edits"))).alias("parts")) \
        .select(F.col("conv_id").alias("_audited"), F.array_join("parts.edits", "").alias("audit"))
    report = counts.join(picked.select(F.col("conv_id").alias("_conv"), "illegal", "cost"), F.col("conv_id").eqNullSafe(F.col("_conv"))) \
        .join(audits, F.col("conv_id").eqNullSafe(F.col("_audited"))) \
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return Repaired(repaired, report)
