"""Keyed tables with last-version-wins upserts.

A message's version is its envelope position (arrival, offset, partition): the
highest version of a key wins.  This stands for arrival order, not for the
rating's own time, and it makes the result independent of batch boundaries
and replays: a replay carries the same version as its original, and taking a
maximum is order-free.

``latest_by_key`` is a ``max_by`` aggregate, which Spark computes with a
map-side partial aggregate; a hot key (one movie holding a third of all
ratings) is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast

VERSION = ["arrival", "offset", "partition"]


def latest_by_key(rows: DataFrame, keys: list[str], values: list[str],
                  version: list[str] = VERSION) -> DataFrame:
    """One row per key: the values of the row with the highest version."""
    best = F.max_by(F.struct(*values), F.struct(*version)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v)
                                                          for v in values])


def version_counts(rows: DataFrame, keys: list[str], value: str,
                   version: list[str] = VERSION) -> DataFrame:
    """Per key: number of versions and the value of the lowest and highest one."""
    vs = F.struct(*version)
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.col(value), vs).alias("first_value"),
        F.max_by(F.col(value), vs).alias("last_value"))


def upsert(stored: DataFrame, updates: DataFrame, keys: list[str],
           version: list[str] = VERSION, base_may_win: bool = False,
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Apply versioned updates on top of a stored keyed table.

    Keys with updates take the values of their highest version; all other
    stored rows stay unchanged.  The stored table is never aggregated: it is
    only joined with the updated keys, which are broadcast when proven small,
    so a large table with a small increment is not shuffled.

    ``base_may_win``: stored rows have versions too, and stay where no update
    is newer.  Without it, any update replaces the stored row.
    """
    values = [c for c in stored.columns if c not in keys]
    touched = updates.select(*keys).distinct()
    # The update rows bound the number of touched keys; counting them is a
    # plain scan, without the aggregation.
    if fits_broadcast(updates, max_broadcast_rows):
        touched = F.broadcast(touched)
    if base_may_win:
        updates = updates.unionByName(stored.join(touched, keys, "left_semi").select(*updates.columns))
    latest = latest_by_key(updates, keys, values, version)
    return stored.join(touched, keys, "left_anti").unionByName(latest.select(*stored.columns))


def replaced_rows(stored: DataFrame, updates: DataFrame, keys: list[str],
                  version: list[str] = VERSION) -> DataFrame:
    """Stored rows that updates replace, with the winning values.

    Columns: the keys, then ``stored_<v>`` and ``new_<v>`` for each value.
    """
    values = [c for c in stored.columns if c not in keys]
    latest = latest_by_key(updates, keys, values, version)
    return stored.join(latest, keys, "inner").select(
        *keys,
        *[stored[v].alias(f"stored_{v}") for v in values],
        *[latest[v].alias(f"new_{v}") for v in values])
