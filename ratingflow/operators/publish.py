"""Publishing CSV lines as JSON messages, and appending them to a message log.

Publishing is one distributed read-project-write job with no shuffle.  A
message broker assigns partition, offset and append time itself; a log kept
as files has no broker, so ``deal_out`` and ``assign_positions`` do that job
with Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratingflow.functions.parsing import decimal_from_text
from ratingflow.operators.joins import join_checked
from ratingflow.schemas import MOVIE_TOPIC, RATING_TOPIC


def _text(c: str):
    return F.coalesce(F.col(c), F.lit(""))


def rating_messages(lines: DataFrame) -> DataFrame:
    """One JSON message per rating line whose score is a number.

    Ids and time stay text (null becomes ''); the score becomes a JSON
    number.  Lines whose score is not a finite number are not published.
    Columns topic, value.
    """
    rating = decimal_from_text("rating")
    value = F.to_json(F.struct(_text("userId").alias("userId"),
                               _text("movieId").alias("movieId"),
                               rating.alias("rating"),
                               _text("timestamps").alias("timestamps")))
    return (lines.where(rating.isNotNull())
            .select(F.lit(RATING_TOPIC).alias("topic"), value.alias("value")))


def movie_messages(lines: DataFrame) -> DataFrame:
    """One JSON message per movie line, every field as text (null becomes '')."""
    value = F.to_json(F.struct(_text("movieId").alias("movieId"),
                               _text("title").alias("title"),
                               _text("genres").alias("genres")))
    return lines.select(F.lit(MOVIE_TOPIC).alias("topic"), value.alias("value"))


def appended_in_order(messages: DataFrame) -> DataFrame:
    """Messages as one log partition holds them after they were appended in their present order.

    The rows are sorted over all tasks, so a task's number and the place
    within the task give growing offsets; there are gaps between tasks.
    """
    return messages.select("topic", "value", F.lit(0).alias("partition"),
                           F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))


def deal_out(messages: DataFrame, partitions: int) -> DataFrame:
    """Give each message a log partition, and a place among those of its task.

    Task n deals all its messages to log partition ``n % partitions``.  Each
    topic's messages are numbered in one run per task (``place``).  The result
    must be stored before ``assign_positions`` reads it, since a task that runs
    again may see its rows in another order.
    """
    return messages.sortWithinPartitions("topic").select(
        "topic", "value", F.spark_partition_id().alias("task"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("place"))


def assign_positions(dealt: DataFrame, next_offsets: DataFrame | None = None) -> DataFrame:
    """Offsets without gaps, and an append time, for stored messages of ``deal_out``.

    The messages of each task are counted first, which gives every task the
    offset that it starts from; so no message is shuffled or sorted for its
    offset.  Offsets begin at ``next_offsets`` (topic, partition, next_offset)
    where the log already holds messages, else at 0.
    """
    log_partition = ["topic", "partition"]
    runs = dealt.groupBy(*log_partition, "task").agg(
        F.min("place").alias("first_place"), F.count("*").alias("messages"))
    earlier = (Window.partitionBy(*log_partition).orderBy("task")
               .rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("start", F.coalesce(F.sum("messages").over(earlier), F.lit(0)))
    if next_offsets is not None:
        runs = (runs.join(next_offsets, log_partition, "left")
                .withColumn("start", F.col("start") + F.coalesce("next_offset", F.lit(0))))
    runs = runs.select(*log_partition, "task", (F.col("start") - F.col("first_place")).alias("shift"))
    return join_checked(dealt, runs, [*log_partition, "task"]).select(
        "topic", "value", "partition", (F.col("place") + F.col("shift")).alias("offset"),
        F.current_timestamp().alias("timestamp"))


def next_offsets(log: DataFrame) -> DataFrame:
    """Per (topic, partition) of an existing log: one past its greatest offset."""
    return (log.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next_offset")))
