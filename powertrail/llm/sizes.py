"""Broadcasting behind a check of the size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few small columns that may be sent to every executor.
BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df`, marked for broadcast if it was counted to be small; otherwise a join on it shuffles both sides."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
