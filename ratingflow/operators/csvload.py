"""Typing and bulk-loading of the CSV exports.

Lines arrive as text, exactly as read from a CSV file with a header.  Each
line is typed with built-in expressions; a line that cannot be typed goes to
a rejects output with a reason instead of failing the job, and valid and
invalid lines together are always all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.parsing import (decimal_from_text, digits_to_long,
                                          epoch_seconds_in_range, id_from_text,
                                          trim_blanks)

RATING_TEXT = ["userId", "movieId", "rating", "timestamps"]
MOVIE_TEXT = ["movieId", "title", "genres"]


def _checked_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating lines with typed fields and a reject reason (null = valid).

    The typed fields are computed inside a generator (``inline`` of a
    one-element array): the accept/reject filter above it cannot be pushed
    below it, so the parsing runs once per line, after any repartitioning of
    the input, instead of being copied into the filter at the scan.
    """
    typed_fields = F.struct(
        id_from_text("userId").alias("userId"),
        id_from_text("movieId").alias("movieId"),
        decimal_from_text("rating").alias("rating"),
        digits_to_long(trim_blanks("timestamps")).alias("_seconds"))
    typed = lines.select(*[F.col(c).alias(f"_raw_{c}") for c in RATING_TEXT],
                         F.inline(F.array(typed_fields)))
    reason = (F.when(F.col("userId").isNull(), "bad userId")
              .when(F.col("movieId").isNull(), "bad movieId")
              .when(F.col("rating").isNull(), "bad rating")
              .when(F.col("_seconds").isNull(), "bad timestamps")
              .when(~epoch_seconds_in_range("_seconds"), "timestamps out of range"))
    return typed.withColumn("reason", reason)


def ratings_typed(lines: DataFrame) -> DataFrame:
    """Valid rating lines as records, repeats kept.

    Valid: after trimming blanks, ids are ASCII digits fitting 64 bits, the
    score is a finite decimal number (no range check) and the time is ASCII
    digits of epoch seconds.  Columns userId, movieId, rating, timestamps.
    """
    return (_checked_rating_lines(lines).where(F.col("reason").isNull())
            .select("userId", "movieId", "rating",
                    F.timestamp_seconds("_seconds").alias("timestamps")))


def rating_rejects(lines: DataFrame) -> DataFrame:
    """Rating lines that cannot be typed, fields unchanged, with a reason."""
    return (_checked_rating_lines(lines).where(F.col("reason").isNotNull())
            .select(*[F.col(f"_raw_{c}").alias(c) for c in RATING_TEXT], "reason"))


def ratings_latest(lines: DataFrame) -> DataFrame:
    """Bulk load into a keyed table: per (userId, movieId) the latest time wins,
    then the higher score (exact repeats count once)."""
    typed = ratings_typed(lines)
    best = F.max_by(F.struct("rating", "timestamps"), F.struct("timestamps", "rating"))
    return (typed.groupBy("userId", "movieId").agg(best.alias("_b"))
            .select("userId", "movieId", "_b.rating", "_b.timestamps"))


def _checked_movie_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        *[F.col(c).alias(f"_raw_{c}") for c in MOVIE_TEXT],
        id_from_text("movieId").alias("movieId"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("genres"), F.lit("")).alias("genres"))


def movies_valid(lines: DataFrame) -> DataFrame:
    """Movie lines with a typable id; null title or genres read as ''."""
    return (_checked_movie_lines(lines).where(F.col("movieId").isNotNull())
            .select("movieId", "title", "genres"))


def movie_rejects(lines: DataFrame) -> DataFrame:
    """Movie lines whose id cannot be typed, fields unchanged."""
    return (_checked_movie_lines(lines).where(F.col("movieId").isNull())
            .select(*[F.col(f"_raw_{c}").alias(c) for c in MOVIE_TEXT]))


def movies_latest(lines: DataFrame) -> DataFrame:
    """Bulk load into a keyed table: per id, the greatest title, then genres
    (compared by code point), wins."""
    best = F.max(F.struct("title", "genres"))
    return (movies_valid(lines).groupBy("movieId").agg(best.alias("_b"))
            .select("movieId", "_b.title", "_b.genres"))


def movie_id_conflicts(lines: DataFrame) -> DataFrame:
    """Ids listed with more than one distinct (title, genres); variants counts them."""
    distinct = movies_valid(lines).select("movieId", "title", "genres").distinct()
    return (distinct.groupBy("movieId").agg(F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1))


def repeated_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Lines occurring more than once exactly (null equal to null), with copies."""
    return (lines.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
