"""Joins against a side whose size is checked before it is broadcast.

A broadcast join ships one side to every executor and so avoids shuffling the
other, large side.  It is only safe when that side is known to be small; here
its rows and bytes are measured first, by sums that each task makes of its own
rows, and beyond either limit the join falls back to a shuffle join that adaptive execution can
still split when keys are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows and bytes of values that a broadcast side may hold.
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20
FIXED_WIDTH = {"boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp"}


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``MAX_BROADCAST_BYTES`` of values."""
    width = F.lit(0)
    for name, kind in df.dtypes:
        column = F.col(f"`{name}`")
        fixed = kind in FIXED_WIDTH or kind.startswith("decimal")
        width = width + (F.lit(16) if fixed else F.coalesce(F.octet_length(column.cast("string")), F.lit(0)))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width.cast("long")), F.lit(0))).collect()[0]
    return rows <= max_rows and size <= MAX_BROADCAST_BYTES


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when it is proven small."""
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
