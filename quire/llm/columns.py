"""Columns that are worked out before other expressions use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each worked out once per row.

    The optimizer may move an expression into the place that uses it.  When that place is the function of a
    ``transform`` or ``filter``, a whole text would be split again for every one of its words.  A generator over one
    row stands in the way.
    """
    kept = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
