"""Event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: English twelve-hour creation times such as ``Nov 2, 2026 9:05:01 PM``;
#: day and hour take one or two digits.
ENGLISH_12H = "MMM d, yyyy h:mm:ss a"


def parse_event_time(text: Column, fmt: str = ENGLISH_12H) -> Column:
    """Epoch milliseconds of ``text`` read as UTC, or NULL if it does not fit.

    The zone is fixed in the pattern, so the result does not depend on the
    session time zone.
    """
    ts = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.unix_millis(ts)


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)
