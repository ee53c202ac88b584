"""Folds each key's rows, in order, with any associative function."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Neighbouring rows that are folded together first, and then neighbouring results,
#: as powers of two.
FIRST_BITS, SECOND_BITS = 10, 22


def reduce_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                  combine: Callable[[Column, Column], Column]) -> DataFrame:
    """One row per key: ``columns`` of all its rows combined in the order of ``order``.

    ``combine(earlier, later)`` takes two structs of ``columns`` and returns one of
    the same type.  It must be associative, because stretches of neighbouring
    rows are folded in parallel and their results after them; so a key may have any
    number of rows.  ``order`` must tell a key's rows apart.  A null key is a key.
    """
    cut = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    rows = cut.select(*keys, F.monotonically_increasing_id().alias("_at"), F.struct(*columns).alias("_value"))
    for bits in (FIRST_BITS, SECOND_BITS, None):
        stretch = [F.shiftright("_at", bits).alias("_stretch")] if bits else []
        together = rows.groupBy(*keys, *stretch).agg(F.array_sort(F.collect_list(F.struct("_at", "_value"))).alias("_all"))
        rest = F.slice("_all", 2, F.greatest(F.size("_all") - 1, F.lit(0)))
        rows = together.select(*keys, F.col("_all")[0]["_at"].alias("_at"), F.aggregate(
            rest, F.col("_all")[0]["_value"], lambda sofar, row: combine(sofar, row["_value"])).alias("_value"))
    return rows.select(*keys, "_value.*")
