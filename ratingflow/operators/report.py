"""The star report: number of 1- to 5-star ratings per genre per day.

Rules: ratings join movies on movieId (ratings of unknown movies drop); genres
split on a literal '|' with every token kept as is (empty and repeated tokens
too, a repeat counting twice; null genres give none); ratings without a time
drop; the day is the calendar date of the rating time (UTC unless a zone is
given); whole stars are floor(rating).  A group with ratings but none of 1 to
5 stars still gives a row, all zeros.

Plan.  The movies side is exploded into (movieId, genre) tokens.  When the
token table is proven small it is broadcast, so the ratings are never
shuffled: the join, the explode and a partial aggregation run in one
pipelined stage, and only per-task partial counts per (genre, date) cross the
network.  When it is large, ratings are first aggregated per (movieId, date)
with map-side partial aggregation (which absorbs hot movies), and only those
aggregates are shuffled into the join.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.timekeys import (day_of_month, local_date, star_floor,
                                           utc_date, year_month_key)
from ratingflow.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, join_checked
from ratingflow.schemas import STAR_COLUMNS

GENRE_DELIMITER = "|"
REPORT_COLUMNS = ["genre", *STAR_COLUMNS, "day", "year_month"]


def genre_split(genres: Column | str, delimiter: str = GENRE_DELIMITER) -> Column:
    """Split on a literal delimiter, keeping empty and trailing tokens."""
    genres = F.col(genres) if isinstance(genres, str) else genres
    return F.split(genres, re.escape(delimiter), -1)


def genre_tokens(movies: DataFrame, delimiter: str = GENRE_DELIMITER) -> DataFrame:
    """One row per (movieId, genre token); null genres give none."""
    return movies.select("movieId", F.explode(genre_split("genres", delimiter)).alias("genre"))


def rating_genre_pairs(ratings: DataFrame, movies: DataFrame,
                       delimiter: str = GENRE_DELIMITER) -> DataFrame:
    """One row per rating and genre token of its movie (inner join on movieId)."""
    pairs = join_checked(ratings, movies.select("movieId", "genres"), "movieId")
    return pairs.select(*[c for c in ratings.columns],
                        F.explode(genre_split("genres", delimiter)).alias("genre"))


def star_counts(star: Column) -> list[Column]:
    """The five star columns: how many rows have star k, k = 1..5."""
    return [F.count_if(star == F.lit(k)).alias(name)
            for k, name in enumerate(STAR_COLUMNS, start=1)]


def _dated(ratings: DataFrame, zone: str | None) -> DataFrame:
    date = utc_date("timestamps") if zone is None else local_date("timestamps", zone)
    return (ratings.where(F.col("timestamps").isNotNull())
            .select("movieId", date.alias("date"), star_floor("rating").alias("star")))


def _pair_counts(rows: DataFrame, movies: DataFrame, keys: list[str], with_pairs: bool,
                 delimiter: str, max_broadcast_rows: int) -> DataFrame:
    """Star counts of (rating, genre token) pairs grouped by genre and ``keys``.

    ``rows`` holds movieId, the grouping keys and star.
    """
    tokens = genre_tokens(movies, delimiter)
    total = [F.count(F.lit(1)).alias("pairs")] if with_pairs else []
    if fits_broadcast(tokens, max_broadcast_rows):
        pairs = rows.join(F.broadcast(tokens), "movieId")
        return pairs.groupBy("genre", *keys).agg(*star_counts(F.col("star")), *total)
    per_movie = rows.groupBy("movieId", *keys).agg(*star_counts(F.col("star")), *total)
    pairs = per_movie.join(tokens, "movieId")
    sums = STAR_COLUMNS + (["pairs"] if with_pairs else [])
    return pairs.groupBy("genre", *keys).agg(*[F.sum(c).alias(c) for c in sums])


def genre_day_counts(ratings: DataFrame, movies: DataFrame, *, zone: str | None = None,
                     with_pairs: bool = False, delimiter: str = GENRE_DELIMITER,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Star counts per (genre, date): columns genre, date, the five counts,
    and ``pairs`` (all pairs, any star) when asked for."""
    return _pair_counts(_dated(ratings, zone), movies, ["date"], with_pairs,
                        delimiter, max_broadcast_rows)


def signed_counts(rows: DataFrame) -> DataFrame:
    """What rating rows add to (``sign`` 1) or take from (-1) the counts of each month, date and genre.

    ``rows`` holds rating, timestamps, genres and sign.  Rows without genres
    count under a null genre, rows without a time not at all.
    """
    star = star_floor("rating")
    counts = [F.sum(F.when(star == k, F.col("sign")).otherwise(0)).alias(name) for k, name in enumerate(STAR_COLUMNS, start=1)]
    dated = rows.where(F.col("timestamps").isNotNull()).select(
        "rating", "sign", utc_date("timestamps").alias("date"), F.explode_outer(genre_split("genres")).alias("genre"))
    return (dated.groupBy("genre", "date").agg(*counts, F.sum("sign").alias("pairs"))
            .withColumn("year_month", year_month_key("date")))


def genre_totals(ratings: DataFrame, movies: DataFrame,
                 delimiter: str = GENRE_DELIMITER,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """All-time star counts per genre token, with all pairs whatever the star."""
    rows = ratings.select("movieId", star_floor("rating").alias("star"))
    counts = _pair_counts(rows, movies, [], True, delimiter, max_broadcast_rows)
    return counts.select("genre", *STAR_COLUMNS, "pairs")


def zero_rows(ratings: DataFrame, movies: DataFrame,
              delimiter: str = GENRE_DELIMITER) -> DataFrame:
    """Report groups whose pairs all have a star outside 1 to 5 (or null)."""
    counts = genre_day_counts(ratings, movies, with_pairs=True, delimiter=delimiter)
    counted = sum((F.col(c) for c in STAR_COLUMNS[1:]), F.col(STAR_COLUMNS[0]))
    return (counts.where(counted == 0)
            .select("genre", day_of_month("date").alias("day"),
                    year_month_key("date").alias("year_month"), "pairs"))


def shape_report(counts: DataFrame, more: list[str] | None = None) -> DataFrame:
    """Add day and month key and fix the column order of the stored report, ``more`` columns last."""
    return counts.select("genre", *STAR_COLUMNS,
                         day_of_month("date").alias("day"),
                         year_month_key("date").alias("year_month"), *(more or []))


def genre_stars_by_day(ratings: DataFrame, movies: DataFrame, *, zone: str | None = None,
                       sort: bool = False, delimiter: str = GENRE_DELIMITER,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The star report.  ``sort`` orders rows by date, then genre, for display."""
    counts = genre_day_counts(ratings, movies, zone=zone, delimiter=delimiter,
                              max_broadcast_rows=max_broadcast_rows)
    if sort:
        counts = counts.orderBy("date", "genre")
    return shape_report(counts)


def genre_stars_by_month(ratings: DataFrame, movies: DataFrame,
                         delimiter: str = GENRE_DELIMITER) -> DataFrame:
    """Star counts per genre per calendar month (UTC)."""
    rows = _dated(ratings, None).select("movieId", year_month_key("date").alias("year_month"),
                                        "star")
    counts = _pair_counts(rows, movies, ["year_month"], False, delimiter,
                          DEFAULT_BROADCAST_ROWS)
    return counts.select("genre", *STAR_COLUMNS, "year_month")


def count_by_genre_day_star(ratings: DataFrame, movies: DataFrame,
                            delimiter: str = GENRE_DELIMITER,
                            max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Long form: pairs per (genre, date, star), every star value kept."""
    dated = _dated(ratings, None)
    tokens = genre_tokens(movies, delimiter)
    keys = ["genre", "date", "star"]
    if fits_broadcast(tokens, max_broadcast_rows):
        return dated.join(F.broadcast(tokens), "movieId").groupBy(*keys).agg(F.count(F.lit(1)).alias("ratings"))
    per_movie = dated.groupBy("movieId", "date", "star").agg(F.count(F.lit(1)).alias("ratings"))
    return per_movie.join(tokens, "movieId").groupBy(*keys).agg(F.sum("ratings").alias("ratings"))


def star_histogram(long_counts: DataFrame) -> DataFrame:
    """Pivot long-form counts into the five star columns (zero-filled)."""
    return (long_counts.groupBy("genre", "date")
            .agg(*[F.sum(F.when(F.col("star") == k, F.col("ratings")).otherwise(0)).alias(name)
                   for k, name in enumerate(STAR_COLUMNS, start=1)]))


def genre_mean_by_month(ratings: DataFrame, movies: DataFrame,
                        delimiter: str = GENRE_DELIMITER,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mean score and number of scored pairs per genre token and UTC month.

    Same pairs as the star report (null times drop); null scores and NaN are
    left out of the mean.  Sums and counts are partial aggregates, so hot
    genres and movies are reduced inside each task.
    """
    scored = (ratings.where(F.col("timestamps").isNotNull()
                            & F.col("rating").isNotNull() & ~F.isnan("rating"))
              .select("movieId", year_month_key(utc_date("timestamps")).alias("year_month"),
                      "rating"))
    tokens = genre_tokens(movies, delimiter)
    if fits_broadcast(tokens, max_broadcast_rows):
        pairs = scored.join(F.broadcast(tokens), "movieId")
        sums = pairs.groupBy("genre", "year_month").agg(F.sum("rating").alias("_sum"),
                                                        F.count(F.lit(1)).alias("scored"))
    else:
        per_movie = scored.groupBy("movieId", "year_month").agg(
            F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("scored"))
        sums = (per_movie.join(tokens, "movieId").groupBy("genre", "year_month")
                .agg(F.sum("_sum").alias("_sum"), F.sum("scored").alias("scored")))
    return sums.select("genre", "year_month", (F.col("_sum") / F.col("scored")).alias("mean_rating"),
                       "scored")
