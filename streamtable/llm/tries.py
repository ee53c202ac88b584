"""Prefix tries of conversations: what they share from their first turn on.

A trie over more conversations than one task can hold is built from the top.
Every head (a node under which all is still unsorted) has a container with what
follows it in its conversations.  A container with too many turns bursts: each
distinct next turn becomes a head with a container of its own.  Containers small
enough are sorted in one task each and swept into nodes, and a container with a
single sequence is a path, whose nodes follow from its turns one by one.

A node is named by its depth and the smallest conversation that passes through
it.  Equal conversations are counted first and then go as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtable.llm.tables import stored
from streamtable.llm.turns import joined_sha256, numbered

#: Turns above which a container bursts.
CONTAINER_TURNS = 20_000

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_with long"


def sweep(head: dict, sequences: list[dict]) -> list[tuple]:
    """Nodes of one container, its head included, from its sequences in sorted order.

    ``head``: ``depth, parent, chars``.  Each sequence: ``conv_id, n`` (how many equal
    ones) and ``turns`` after the head, a list of (turn, characters).
    """
    nodes: list[list] = []
    # Open nodes, the head first: [conv, n, children, leaves, saved, ends_with, turn, chars]
    path: list[list] = [[None, 0, [], 0, 0, None, None, head["chars"]]]

    def close() -> None:
        conv, n, children, leaves, saved, ends_with, _, chars = path.pop()
        for child in children:
            nodes[child][2] = conv
        leaves, saved = leaves or 1, saved + (n - 1) * chars
        nodes.append([conv, head["depth"] + len(path), head["parent"], n, len(children), leaves, saved, ends_with])
        if path:
            above = path[-1]
            above[2].append(len(nodes) - 1)
            above[3] += leaves
            above[4] += saved

    for sequence in sorted(sequences, key=lambda s: s["turns"]):
        turns, shared = sequence["turns"], 0
        while shared < len(turns) and shared + 1 < len(path) and path[shared + 1][6] == turns[shared][0]:
            shared += 1
        while len(path) > shared + 1:
            close()
        path += [[None, 0, [], 0, 0, None, turn, chars] for turn, chars in turns[shared:]]
        for node in path:
            node[0] = sequence["conv_id"] if node[0] is None else min(node[0], sequence["conv_id"])
            node[1] += sequence["n"]
        path[-1][5] = sequence["conv_id"]
    while path:
        close()
    return [tuple(node) for node in nodes]


def swept(members: DataFrame, turns: DataFrame) -> DataFrame:
    """Nodes of all containers with several sequences, one task call for each."""
    rows = members.join(turns, (F.col("conv_id") == F.col("t_conv")) & (F.col("t_depth") > F.col("depth")), "left") \
        .select("head", "depth", "parent", "chars", "conv_id", "n", "t_depth", "t_turn", "t_chars")
    arrow = pa.schema([(f.split(" ")[0], pa.int64()) for f in NODE.split(", ")])

    def nodes(table: pa.Table) -> pa.Table:
        sequences: dict[int, dict] = {}
        for row in table.sort_by("t_depth").to_pylist():
            sequence = sequences.setdefault(row["conv_id"], {"conv_id": row["conv_id"], "n": row["n"], "turns": []})
            if row["t_turn"] is not None:
                sequence["turns"].append((row["t_turn"], row["t_chars"]))
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*sweep(row, list(sequences.values())))], schema=arrow)

    return rows.groupBy("head", "depth").applyInArrow(nodes, NODE)


def paths(members: DataFrame, turns: DataFrame) -> DataFrame:
    """Nodes of the containers with one sequence: its turns from the head on."""
    follows = F.col("t_depth") > F.col("depth")
    return members.join(turns, (F.col("conv_id") == F.col("t_conv")) & (F.col("t_depth") >= F.col("depth"))).select(
        "conv_id", F.col("t_depth").alias("depth"), F.when(follows, F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(F.col("t_depth") < F.col("length"), 1).otherwise(0).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n") - 1) * (F.col("total") - F.col("t_upto") + F.col("t_chars"))).alias("saved_tokens"),
        F.when(F.col("t_depth") == F.col("length"), F.col("conv_id")).alias("ends_with"))


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (``conv_id, turn, role, text``), one row per node.

    Turns are taken by ``turn`` (nulls first), then role and text; a null role or
    text counts as empty, and rows without a ``conv_id`` are left out.  Other
    columns are ignored.  ``conversations`` may name more ``conv_id`` values:
    conversations without turns, which end at the root.

    ``conv_id`` (the smallest member) and ``depth`` name a node, ``parent_conv_id``
    with the depth before names its parent (null for the root).  ``n_convs`` counts
    the conversations that begin with the node's turns, ``n_children`` the nodes
    right below and ``n_leaves`` the childless ones in its subtree.
    ``saved_tokens`` is what storing the subtree once saves: for each of its nodes
    the characters of its last turn, times its conversations but one.
    ``ends_sha256`` is the digest of the conversations that end here: their ids
    in order, joined by commas.  No conversations give no nodes.
    """
    known = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    said = known.select("conv_id", "turn", F.length("text").cast("long").alias("chars"),
                        F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("said"), "role", "text")
    placed = numbered(spark, said, ["turn", "role", "text"], "chars").select("conv_id", "place", "said", "chars", "upto")
    placed = stored(spark, placed, "placed")

    # Equal conversations have as many turns and the same two hashes over all of them.
    whole = placed.groupBy("conv_id").agg(
        F.count("*").alias("length"), F.max("upto").alias("total"), F.bit_xor(F.xxhash64("place", "said")).alias("one"),
        F.bit_xor(F.xxhash64("said", "place", F.lit("again"))).alias("two"))
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(whole, "conv_id", "left_anti")
        whole = whole.union(silent.select("conv_id", *(F.lit(0).cast("long") for _ in range(4))))
    whole = stored(spark, whole, "whole")
    same = ["length", "total", "one", "two"]
    first = whole.groupBy(*same).agg(F.min("conv_id").alias("first"), F.count("*").alias("n"))
    ends = joined_sha256(whole.join(first, same).select("first", "conv_id", F.col("conv_id").cast("string").alias("id")),
                         "first", ["conv_id"], "id", ",")
    sequences = stored(spark, first.select(F.col("first").alias("conv_id"), "n", "length", "total"), "sequences")
    leading = placed.join(sequences.select("conv_id"), "conv_id", "left_semi").select(
        F.col("conv_id").alias("t_conv"), F.col("place").alias("t_depth"), F.col("said").alias("t_said"),
        F.col("chars").alias("t_chars"), F.col("upto").alias("t_upto"))
    leading = stored(spark, leading, "leading")

    root = sequences.agg(F.min("conv_id"), F.sum("n")).first()
    bursting = sequences.select("*", *(F.lit(value).cast("long").alias(name) for name, value in (
        ("head", root[0]), ("n_head", root[1]), ("depth", 0), ("chars", 0)))).withColumn("path", F.array("head"))
    depth, burst, settled = 0, [], []
    while depth == 0 or not bursting.isEmpty():
        # The next turn of every sequence in a bursting container picks its new one.
        following = bursting.where(F.col("length") > depth).join(
            leading.where(F.col("t_depth") == depth + 1), F.col("conv_id") == F.col("t_conv")) \
            .select("conv_id", "n", "length", "total", "path", F.col("head").alias("above"), "t_said", "t_chars")
        heads = following.groupBy("above", "t_said").agg(
            F.min("conv_id").alias("head"), F.sum("n").alias("n_head"), F.count("*").alias("sequences"),
            F.sum(F.col("length") - depth).alias("turns"))
        members = stored(spark, following.join(heads, ["above", "t_said"]).select(
            "conv_id", "n", "length", "total", "head", "n_head", F.lit(depth + 1).cast("long").alias("depth"),
            F.concat("path", F.array("head")).alias("path"), F.col("t_chars").alias("chars"),
            F.col("above").alias("parent"), "sequences", "turns"), "members")
        ending = bursting.where(F.col("length") == depth).select("head", F.col("conv_id").alias("ends_with"))
        children = members.select("parent", "head").distinct().groupBy(F.col("parent").alias("head")).agg(F.count("*").alias("n_children"))
        burst.append(bursting.select("head", "depth", "path", "n_head", "chars").distinct()
                     .join(children, "head", "left").join(ending, "head", "left"))
        too_big = (F.col("sequences") > 1) & (F.col("turns") > CONTAINER_TURNS)
        settled.append(members.where(~too_big))
        bursting = members.where(too_big)
        depth += 1

    members = reduce(DataFrame.union, settled)
    nodes = stored(spark, paths(members.where("sequences = 1"), leading).union(
        swept(members.where("sequences > 1"), leading.withColumnRenamed("t_said", "t_turn"))), "nodes")

    # Nodes that burst add up what the heads of settled containers below them hold.
    burst_nodes = stored(spark, reduce(DataFrame.union, burst).withColumn("own", (F.col("n_head") - 1) * F.col("chars")), "burst")
    tops = members.select("head", "depth", "path").distinct().join(
        nodes.select(F.col("conv_id").alias("head"), "depth", "n_leaves", "saved_tokens"), ["head", "depth"])
    below = tops.select("path", "n_leaves", "saved_tokens").union(
        burst_nodes.select("path", F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"), "own"))
    sums = below.select(F.posexplode("path").alias("depth", "head"), "n_leaves", "saved_tokens") \
        .groupBy("head", F.col("depth").cast("long").alias("depth")).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    upper = burst_nodes.join(sums, ["head", "depth"]).select(
        F.col("head").alias("conv_id"), "depth", F.try_element_at("path", F.lit(-2)).alias("parent_conv_id"), F.col("n_head").alias("n_convs"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens", "ends_with")
    return nodes.union(upper).join(ends.withColumnRenamed("first", "ends_with"), "ends_with", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
