"""Audits of the delivered log: sizes, replays, gaps and lag.

All are aggregates per (topic, partition) with map-side partial aggregation;
replays are exact copies of a delivered position and count once where a
count of positions is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.joins import join_checked
from ratingflow.schemas import ROUTED_TOPICS

_PART = ["topic", "partition"]


def partition_summary(log: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct positions, offset and time range."""
    positions = log.groupBy(*_PART, "offset").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    return positions.groupBy(*_PART).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("positions"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("_first").alias("first_arrival"), F.max("_last").alias("last_arrival"))


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Per topic partition: offsets delivered more than once, and extra copies."""
    positions = log.groupBy(*_PART, "offset").agg(F.count(F.lit(1)).alias("_copies"))
    return positions.groupBy(*_PART).agg(
        F.count_if(F.col("_copies") > 1).alias("replayed_offsets"),
        F.sum(F.col("_copies") - 1).alias("extra_copies"))


def offset_gaps(log: DataFrame, bucket_size: int = 1_000_000) -> DataFrame:
    """Maximal runs of offsets never delivered, between a partition's bounds.

    One topic partition can hold billions of offsets, so it is never sorted
    as one group.  Offsets are cut into buckets of ``bucket_size``; gaps
    inside a bucket come from a ``lead`` window over that bucket alone, and
    gaps that cross buckets from a second ``lead`` over the buckets' own
    minimum and maximum (one row per bucket).
    """
    offsets = (log.select(*_PART, "offset").distinct()
               .withColumn("_bucket", F.floor(F.col("offset") / F.lit(bucket_size))))
    inner_w = Window.partitionBy(*_PART, "_bucket").orderBy("offset")
    inner = (offsets.withColumn("_next", F.lead("offset").over(inner_w))
             .select(*_PART, "offset", "_next"))
    bounds = offsets.groupBy(*_PART, "_bucket").agg(F.min("offset").alias("_lo"),
                                                    F.max("offset").alias("_hi"))
    outer_w = Window.partitionBy(*_PART).orderBy("_bucket")
    across = (bounds.withColumn("_next", F.lead("_lo").over(outer_w))
              .select(*_PART, F.col("_hi").alias("offset"), "_next"))
    steps = inner.unionByName(across)
    return (steps.where(F.col("_next") > F.col("offset") + 1)
            .select(*_PART,
                    (F.col("offset") + 1).alias("gap_start"),
                    (F.col("_next") - 1).alias("gap_end"),
                    (F.col("_next") - F.col("offset") - 1).alias("missing")))


def consumer_lag(log: DataFrame, ledger: DataFrame,
                 topics: list[str] = ROUTED_TOPICS) -> DataFrame:
    """How far the ledger trails the log per delivered topic partition.

    pending counts distinct delivered offsets after the saved one (all of
    them when nothing is saved).  The ledger is one row per partition and is
    broadcast once that is checked.
    """
    saved = ledger.select(*_PART, F.col("offset").alias("saved_offset"))
    distinct = log.where(F.col("topic").isin(*topics)).select(*_PART, "offset").distinct()
    positions = join_checked(distinct, saved, _PART, "left")
    return positions.groupBy(*_PART).agg(
        F.first("saved_offset", ignorenulls=True).alias("saved_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(F.col("saved_offset").isNull()
                   | (F.col("offset") > F.col("saved_offset"))).alias("pending"))


def unrouted_topic_counts(log: DataFrame, topics: list[str] = ROUTED_TOPICS) -> DataFrame:
    """Distinct positions per topic that no route accepts."""
    return (log.where(F.col("topic").isNull() | ~F.col("topic").isin(*topics))
            .select("topic", "partition", "offset").distinct()
            .groupBy("topic").agg(F.count(F.lit(1)).alias("messages")))


def reject_counts(rejected: DataFrame) -> DataFrame:
    """Quarantined messages per topic and reason."""
    return rejected.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))
