"""Reshaping records: tagging, re-keying, first rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tag_by(df: DataFrame, col: str, labels: Mapping[str, str], name: str = "src") -> DataFrame:
    """Prepends a label chosen by the value of ``col`` (NULL when unlisted)."""
    expr: Column | None = None
    for value, label in labels.items():
        expr = (F.when(F.col(col) == value, F.lit(label)) if expr is None
                else expr.when(F.col(col) == value, F.lit(label)))
    return df.select(expr.alias(name), "*")


def rekey(df: DataFrame, key: Column) -> DataFrame:
    """Replaces the ``key`` column, keeping everything else; no shuffle."""
    return df.withColumn("key", key)


def first_n(df: DataFrame, n: int, order: Sequence[str], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based position.

    Spark plans this as a top-k: each task keeps its ``n`` best rows and one
    final task merges them, so no full sort or shuffle of the input happens.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank, F.row_number().over(w).cast("int"))
