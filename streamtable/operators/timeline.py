"""Event timelines of an archive: delays from the first event, replay times.

The first event is first in archive order, not the earliest in time, so
events before it get negative delays.  The anchor is a scalar subquery: Spark
computes it once, with a partial aggregate per task, and inlines the value;
no single-partition window or pairing of rows is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_in_order(events: DataFrame, value: str, order: Sequence[str]):
    """Scalar subquery: ``value`` of the first event by ``order``."""
    return events.select(F.min_by(F.col(value), F.struct(*order))).scalar()


def event_offsets(events: DataFrame, time_col: str, order: Sequence[str],
                  delay: str = "delay") -> DataFrame:
    """Adds ``delay``: the event's time minus the first event's time."""
    anchor = first_in_order(events, time_col, order)
    return events.withColumn(delay, F.col(time_col) - anchor)


def rescale(delay_col: str, factor: int):
    """A delay replayed ``factor`` times faster, truncated toward zero."""
    return F.expr(f"`{delay_col}` div {int(factor)}")


def archive_summary(events: DataFrame, time_col: str, order: Sequence[str],
                    factor: int) -> DataFrame:
    """One row: event count, span from first to last event in ms, and the
    span replayed ``factor`` times faster in whole seconds; zeros when empty."""
    agg = events.agg(F.count(F.lit(1)).alias("events"),
                     F.min_by(F.col(time_col), F.struct(*order)).alias("_first"),
                     F.max_by(F.col(time_col), F.struct(*order)).alias("_last"))
    span = F.coalesce(F.col("_last") - F.col("_first"), F.lit(0)).cast("long")
    return agg.select(F.col("events").cast("long").alias("events"), span.alias("span_ms"),
                      F.expr(f"(coalesce(_last - _first, 0) div {int(factor)}) div 1000")
                      .cast("long").alias("scaled_seconds"))
