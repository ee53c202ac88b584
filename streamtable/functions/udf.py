"""User functions applied to a column.

Built-in expressions are preferred everywhere in this package.  When a user
brings a Python function of one value, :func:`apply_python` runs it as a
pandas UDF: rows reach Python in Arrow batches, not one at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_python(col: Column, fn: Callable, return_type: str = "string") -> Column:
    """``fn`` applied to every non-null value of ``col``; NULL stays NULL.

    The result type defaults to text, as a plain Python UDF's does.
    """
    def run(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    return F.pandas_udf(run, return_type)(col)
