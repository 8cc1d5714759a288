"""Routing and decoding of delivered messages.

A message is routed by its exact topic, decoded from JSON by field name and
validated.  Accepted rows carry their delivery position (partition, offset)
and arrival time; rejected rows keep the raw value and a reason, so that an
ingest can quarantine them instead of failing.

Everything is a built-in expression over Spark's VARIANT type: one JSON parse
per message, no Python in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions import jsonfields as J
from ratingflow.functions.parsing import epoch_seconds_in_range
from ratingflow.schemas import MOVIE_TOPIC, RATING_TOPIC, ROUTED_TOPICS

RATING_FIELDS = ["userId", "movieId", "rating", "timestamps"]
MOVIE_FIELDS = ["movieId", "title", "genres"]
POSITION = ["topic", "partition", "offset"]


def route(log: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic, matched exactly (case matters)."""
    return log.where(F.col("topic") == F.lit(topic))


def _missing(fields: list[str]) -> Column:
    return F.concat_ws(",", *[F.when(~J.is_present(f), F.lit(f)) for f in fields])


def _parsed(log: DataFrame, fields: list[str]) -> DataFrame:
    """Parse each value once; keep only each field's JSON type and text.

    Both the parse and the per-field extraction run inside a generator over a
    one-element array.  Filters on the decoded columns cannot be pushed below
    a generator, and no expression is merged into one, so the optimizer never
    copies the parse to where its result is used.
    """
    parsed = log.select(*log.columns, F.explode(F.array(J.parse(F.col("value")))).alias("_v"))
    extracted = F.struct((~J.is_one_object(F.col("_v"))).alias("_broken"),
                         *[p for f in fields for p in J.field_parts(F.col("_v"), f)])
    return parsed.select(*log.columns, F.inline(F.array(extracted)))


def _checked_ratings(log: DataFrame) -> DataFrame:
    """Rating messages with typed fields and a reject reason (null = accepted)."""
    parsed = _parsed(log, RATING_FIELDS)
    typed = parsed.select(
        *log.columns, "_broken",
        J.as_long("userId").alias("userId"),
        J.as_long("movieId").alias("movieId"),
        J.as_double("rating").alias("rating"),
        J.as_long("timestamps").alias("_seconds"),
        _missing(RATING_FIELDS).alias("_missing"))
    reason = (F.when(F.col("value").isNull(), "null value")
              .when(F.col("_broken"), "malformed json")
              .when(F.col("_missing") != "", F.concat(F.lit("missing field: "), F.col("_missing")))
              .when(F.col("userId").isNull(), "bad userId")
              .when(F.col("movieId").isNull(), "bad movieId")
              .when(F.col("rating").isNull(), "bad rating")
              .when(F.col("_seconds").isNull(), "bad timestamps")
              .when(~epoch_seconds_in_range(F.col("_seconds")), "timestamps out of range"))
    return typed.withColumn("reason", reason)


def _checked_movies(log: DataFrame) -> DataFrame:
    """Movie messages with typed fields and a reject reason (null = accepted)."""
    parsed = _parsed(log, MOVIE_FIELDS)
    typed = parsed.select(
        *log.columns, "_broken",
        J.as_long("movieId").alias("movieId"),
        J.as_string("title").alias("title"),
        J.as_string("genres").alias("genres"),
        _missing(MOVIE_FIELDS).alias("_missing"))
    reason = (F.when(F.col("value").isNull(), "null value")
              .when(F.col("_broken"), "malformed json")
              .when(F.col("_missing") != "", F.concat(F.lit("missing field: "), F.col("_missing")))
              .when(F.col("movieId").isNull(), "bad movieId")
              .when(F.col("title").isNull(), "bad title")
              .when(F.col("genres").isNull(), "bad genres"))
    return typed.withColumn("reason", reason)


@dataclass
class Decoded:
    """One decoding pass over a log: checked rating and movie rows plus the rest.

    ``ratings`` and ``movies`` hold every message of their topic with typed
    fields and a reason (null when accepted); ``unrouted`` holds messages of
    other topics.  Stored, one pass feeds the accepted tables and the rejects.
    """

    ratings: DataFrame
    movies: DataFrame
    unrouted: DataFrame

    def delivered(self) -> DataFrame:
        """Position of every message, accepted or not."""
        parts = [df.select(*POSITION) for df in (self.ratings, self.movies, self.unrouted)]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def rating_versions(self) -> DataFrame:
        return (self.ratings.where(F.col("reason").isNull())
                .select("userId", "movieId", "rating",
                        F.timestamp_seconds(F.col("_seconds")).alias("timestamps"),
                        "partition", "offset", F.col("timestamp").alias("arrival")))

    def movie_versions(self) -> DataFrame:
        return (self.movies.where(F.col("reason").isNull())
                .select("movieId", "title", "genres", "partition", "offset",
                        F.col("timestamp").alias("arrival")))

    def rejects(self) -> DataFrame:
        """Every rejected position, once."""
        return self.rejected().dropDuplicates(POSITION)

    def rejected(self) -> DataFrame:
        """Every rejected delivery, replays included."""
        bad = [df.where(F.col("reason").isNotNull()).select(*POSITION, "value", "reason")
               for df in (self.ratings, self.movies)]
        unrouted = self.unrouted.select(*POSITION, "value",
                                        F.lit("unrouted topic").alias("reason"))
        return bad[0].unionByName(bad[1]).unionByName(unrouted)


def reject_kind(reason: str) -> Column:
    """The kind of failure that a reject reason belongs to, without its details."""
    text = F.col(reason)
    return (F.when(text == "unrouted topic", "unknown topic").when(text == "malformed json", "not a JSON object")
            .when(text.startswith("missing field"), "missing field").when(text.startswith("bad "), "invalid field")
            .otherwise(text))


def decode(log: DataFrame) -> Decoded:
    """Route every message and check it against its topic's rules."""
    return Decoded(
        _checked_ratings(route(log, RATING_TOPIC)),
        _checked_movies(route(log, MOVIE_TOPIC)),
        log.where(F.col("topic").isNull() | ~F.col("topic").isin(*ROUTED_TOPICS)))


def rating_versions(log: DataFrame) -> DataFrame:
    """Accepted rating messages, typed, replays not removed.

    Columns: userId, movieId, rating, timestamps, partition, offset, arrival.
    A replay carries the same version as its original, so upserts need no
    de-duplicating shuffle.
    """
    return decode(log).rating_versions()


def movie_versions(log: DataFrame) -> DataFrame:
    """Accepted movie messages, typed, replays not removed.

    Columns: movieId, title, genres, partition, offset, arrival.
    """
    return decode(log).movie_versions()


def decode_ratings(log: DataFrame) -> DataFrame:
    """Accepted rating messages, one row per delivered (partition, offset)."""
    return rating_versions(log).dropDuplicates(["partition", "offset"])


def decode_movies(log: DataFrame) -> DataFrame:
    """Accepted movie messages, one row per delivered (partition, offset)."""
    return movie_versions(log).dropDuplicates(["partition", "offset"])


def rejects(log: DataFrame) -> DataFrame:
    """Every delivered position that cannot be routed or decoded, once.

    Columns: topic, partition, offset, value (unchanged), reason.
    """
    return decode(log).rejects()


def first_reject(rejected: DataFrame):
    """One row of a rejects frame, or None."""
    rows = rejected.limit(1).collect()
    return rows[0] if rows else None


def require_no_rejects(rejected: DataFrame) -> None:
    """Raise when a rejects frame holds any message (the strict mode)."""
    row = first_reject(rejected)
    if row is not None:
        raise ValueError(
            f"undecodable message at {row['topic']}/{row['partition']}/{row['offset']}: "
            f"{row['reason']}")
