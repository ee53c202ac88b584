"""Table-table join of two changelog streams, with keyed state.

Spark refuses to join two streaming aggregates, so the join keeps both sides'
latest rows per key as state (``applyInPandasWithState`` in update mode).
On each change of either side's current row the key's joined row is emitted;
when a match ends because one side is deleted, a delete is emitted.  Folding
the emitted rows (last per key wins, deletes remove) gives the join of the
two current tables.  State is one row per key and side.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The state functions run on executors; ship this module's code with them so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _side(df: DataFrame, side: str, key: str, order: str, deleted: str,
          cols: Sequence[str], all_cols: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    present = set(cols)
    return df.select(F.col(key).alias("_key"), F.lit(side).alias("_side"),
                     F.col(order).cast("long").alias("_order"), F.col(deleted).alias("_deleted"),
                     *[(F.col(n) if n in present else F.lit(None)).cast(t).alias(n)
                       for n, t in all_cols])


def table_join_stream(left: DataFrame, right: DataFrame, key: str, order: str, deleted: str,
                      left_cols: Sequence[str], right_cols: Sequence[str]) -> DataFrame:
    """Changelog of the inner join of two keyed changelog streams.

    Each side's rows carry ``key``, an ``order`` column (the latest by it
    wins), a boolean ``deleted`` and its value columns.  Output rows: ``key``,
    both sides' columns and ``_deleted`` (true for a delete of the key).
    """
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    rtypes = {f.name: f.dataType for f in right.schema.fields}
    all_cols = [(c, ltypes[c]) for c in left_cols] + [(c, rtypes[c]) for c in right_cols]
    key_type = ltypes[key]
    union = (_side(left, "l", key, order, deleted, left_cols, all_cols)
             .unionByName(_side(right, "r", key, order, deleted, right_cols, all_cols)))
    out_schema = T.StructType([T.StructField(key, key_type)]
                              + [T.StructField(n, t) for n, t in all_cols]
                              + [T.StructField("_deleted", T.BooleanType())])
    state_schema = T.StructType([T.StructField("sides", T.StringType())])
    lcols, rcols = list(left_cols), list(right_cols)

    def step(k, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sides = json.loads(state.get[0]) if state.exists else {"l": None, "r": None}
        before = _joined(sides)
        for pdf in pdfs:
            for rec in pdf.to_dict("records"):
                s = rec["_side"]
                vals = [_plain(rec[c]) for c in (lcols if s == "l" else rcols)]
                cur = sides[s]
                if cur is None or rec["_order"] >= cur[0]:
                    sides[s] = [int(rec["_order"]), bool(rec["_deleted"]), vals]
        after = _joined(sides)
        state.update((json.dumps(sides),))
        if after != before:
            if after is None:
                row = [k[0]] + [None] * (len(lcols) + len(rcols)) + [True]
            else:
                row = [k[0]] + after + [False]
            yield pd.DataFrame([row], columns=[key] + [n for n, _ in all_cols] + ["_deleted"])

    return union.groupBy("_key").applyInPandasWithState(
        step, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout)


def _joined(sides):
    l, r = sides["l"], sides["r"]
    if l is None or r is None or l[1] or r[1]:
        return None
    return l[2] + r[2]


def _plain(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return v.item() if hasattr(v, "item") else v
