"""Changelogs folded into tables: the last version per key wins.

A table is read from its changelog by keeping, per key, the version that is
greatest by an explicit order (an offset, or record time then offset).
``max_by`` is an ordinary aggregate, so Spark combines partial winners before
the shuffle: a hot key costs one row per map task, not one row per version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str], deleted: str | None = None) -> DataFrame:
    """One row per key: the ``columns`` of the version greatest by ``order``.

    ``deleted`` names a boolean column marking deletes; a key whose latest
    version is a delete is left out.  Deletes are applied after the winner is
    picked, so an older live version never resurfaces.  Works on streams too
    (update or complete output mode).
    """
    carried = list(columns) + ([deleted] if deleted else [])
    winner = F.max_by(F.struct(*carried), F.struct(*order)).alias("_latest")
    folded = df.groupBy(*keys).agg(winner)
    out = folded.select(*keys, *[F.col("_latest." + c).alias(c) for c in carried])
    if deleted:
        out = out.where(~F.col(deleted)).drop(deleted)
    return out


def changelog_fold(updates: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str], deleted: str) -> DataFrame:
    """The table a stream of emitted updates describes.

    ``updates`` holds one row per emitted update, ordered by ``order`` (for
    example micro-batch id); the last update per key wins and deletes remove.
    """
    return latest_by_key(updates, keys, order, columns, deleted)
