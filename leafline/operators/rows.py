"""Keeping rows whose condition depends on a costly projection.

``df.select(costly).where(cond)`` lets the optimizer push ``cond`` below the
projection, and it does so by copying the costly expressions (JSON parsing,
splitting, model inputs) into the filter, where they run again for every row.
:func:`keep_rows` instead turns each row into an array of zero or one row and
flattens it: a generator, which no filter crosses, so the projection is
computed once and read by both the test and the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column | str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds (null counts as false)."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    one = F.array(F.struct(*[F.col(c) for c in columns]))
    return df.select(F.inline(F.when(F.coalesce(cond, F.lit(False)), one)))
