"""Readers of the feed's tables stored as Parquet.

Each reader selects and casts the declared columns, so scans read only what
the job needs (column pruning reaches the Parquet reader) and a file written
with a wider or slightly different schema still binds by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingflow import schemas


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has task slots.

    A small table stored as one Parquet row group is read by one task, which
    would then do all the per-row parsing alone.  Such an input is spread
    round-robin over the task slots; a large input already has many more
    splits than slots and is left as it is, so no shuffle is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_typed(spark: SparkSession, path: str, schema: T.StructType,
               parse_heavy: bool = False) -> DataFrame:
    """Read Parquet and bind the declared columns by name and type.

    ``parse_heavy`` marks text tables whose rows are parsed one by one (JSON
    messages, CSV lines); a small such input is spread over the task slots.
    """
    df = spark.read.parquet(path)
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spread(typed) if parse_heavy else typed


def rating_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratings: userId, movieId, rating, timestamps."""
    return read_typed(spark, table_path(folder, "rating_table"), schemas.RATINGS)


def movie_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stored movies: movieId, title, genres."""
    return read_typed(spark, table_path(folder, "movie_table"), schemas.MOVIES)


def offset_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Saved read positions: topic, partition, offset (last processed)."""
    return read_typed(spark, table_path(folder, "offset_ledger"), schemas.LEDGER)


def message_log(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered messages of all topics: topic, value, partition, offset, timestamp."""
    return read_typed(spark, table_path(folder, "message_log"), schemas.ENVELOPE,
                      parse_heavy=True)


_RATING_TEXT = T.StructType([T.StructField(c, T.StringType())
                             for c in ["userId", "movieId", "rating", "timestamps"]])
_MOVIE_TEXT = T.StructType([T.StructField(c, T.StringType())
                            for c in ["movieId", "title", "genres"]])


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the ratings CSV export, all fields as text."""
    return read_typed(spark, table_path(folder, "rating_csv"), _RATING_TEXT, parse_heavy=True)


def movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the movies CSV export, all fields as text."""
    return read_typed(spark, table_path(folder, "movie_csv"), _MOVIE_TEXT)
