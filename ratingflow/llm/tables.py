"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratingflow.session import fresh_path, remove_own

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Paths of the tables stored since each unfinished call of ``settled`` began.
_stored_in: list[list[str]] = []


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query in this block when it ends.

    Otherwise they fill the executors' disks until the driver's garbage
    collector comes upon them, which in a job of many steps can be its end.
    """
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps then start from files that outlive any executor, and see the
    same rows each time they read them.
    """
    path = fresh_path(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    if _stored_in:
        _stored_in[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, and remove the tables that were stored on the way to it."""
    _stored_in.append([])
    try:
        made = make()
        with brief_shuffles(made.sparkSession):
            path = fresh_path(made.sparkSession, name)
            made.write.parquet(path)
    finally:
        steps = _stored_in.pop()
    for step in steps:
        remove_own(made.sparkSession, step)
    if _stored_in:
        _stored_in[-1].append(path)
    return made.sparkSession.read.schema(made.schema).parquet(path)
