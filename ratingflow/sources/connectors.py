"""Broker and database forms of the feed's sources and sinks.

These need the Kafka and Cassandra connector packages on the cluster's class
path (``spark-sql-kafka-0-10`` and ``spark-cassandra-connector``).  They are
not installed in the test environment, so these functions are untested here;
the file forms in ``sources.files`` and ``sources.store`` have the same column
layouts and are what the tests run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topics_stream(spark: SparkSession, servers: str, topics: list[str],
                       starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to topics as one stream, in the envelope layout of the log.

    ``starting_offsets`` is ``earliest`` or the JSON text built by
    ``operators.ledger.starting_offsets_json``; it applies only when the
    query has no checkpoint yet.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("topic"), F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"), F.col("timestamp"))


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a ``value`` column to a topic with null keys (one batch write)."""
    (messages.select(F.lit(None).cast("binary").alias("key"),
                     F.col("value").cast("string").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())


def read_table(spark: SparkSession, keyspace: str, table: str) -> DataFrame:
    """A Cassandra table as a DataFrame; filters and projections are pushed down."""
    return (spark.read.format("org.apache.spark.sql.cassandra")
            .options(keyspace=keyspace, table=table).load())


def write_table(df: DataFrame, keyspace: str, table: str) -> None:
    """Append rows to a Cassandra table; rows with an existing key replace it."""
    (df.write.format("org.apache.spark.sql.cassandra")
     .options(keyspace=keyspace, table=table).mode("append").save())
