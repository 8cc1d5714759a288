"""Checks between ratings and the movie catalog, and per-movie summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.timekeys import (day_of_month, star_floor, utc_date,
                                           year_month_key)
from ratingflow.operators.joins import join_checked
from ratingflow.operators.report import genre_tokens, star_counts
from ratingflow.schemas import STAR_COLUMNS


def ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """Number of rating rows per movieId (partial aggregation absorbs hot movies)."""
    return ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movieId absent from the catalog: how many ratings name it."""
    per_movie = ratings_per_movie(ratings)
    return join_checked(per_movie, movies.select("movieId"), "movieId", "left_anti")


def movies_without_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog movies that no rating refers to, with their title."""
    rated = ratings.select("movieId").distinct()
    return movies.join(rated, "movieId", "left_anti").select("movieId", "title")


def top_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated catalog movies; ties go to the smaller movieId.

    Counts are aggregated per movie first; ``orderBy().limit(k)`` then runs
    as a per-task top-k with one small final merge, never a full sort.
    """
    known = join_checked(ratings_per_movie(ratings), movies.select("movieId", "title"),
                         "movieId", "inner")
    top = known.orderBy(F.col("ratings").desc(), F.col("movieId").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("ratings").desc(), F.col("movieId").asc()))
    return top.select(rank.cast("int").alias("rank"), "movieId", "title", "ratings")


def genre_token_audit(movies: DataFrame) -> DataFrame:
    """Every raw genre token with the number of distinct movies carrying it."""
    return (genre_tokens(movies).distinct()
            .groupBy("genre").agg(F.count(F.lit(1)).alias("movies")))


def movie_stars_by_day(ratings: DataFrame) -> DataFrame:
    """Star counts per movie per UTC day; unknown movies count too."""
    dated = (ratings.where(F.col("timestamps").isNotNull())
             .select("movieId", utc_date("timestamps").alias("date"),
                     star_floor("rating").alias("star")))
    counts = dated.groupBy("movieId", "date").agg(*star_counts(F.col("star")))
    return counts.select("movieId", *STAR_COLUMNS, day_of_month("date").alias("day"),
                         year_month_key("date").alias("year_month"))


def rating_time_keys(ratings: DataFrame) -> DataFrame:
    """The keys the report groups on, per rating row."""
    date = utc_date("timestamps")
    return ratings.select(
        "userId", "movieId",
        F.unix_millis("timestamps").alias("epoch_millis"),
        date.alias("date"), day_of_month(date).alias("day"),
        year_month_key(date).alias("year_month"),
        star_floor("rating").alias("star"))


def catalog_store_diff(catalog: DataFrame, store: DataFrame) -> DataFrame:
    """Movies only in the catalog, only in the store, or in both but different."""
    c = catalog.select("movieId", F.col("title").alias("c_title"),
                       F.col("genres").alias("catalog_genres"))
    s = store.select("movieId", F.coalesce("title", F.lit("")).alias("s_title"),
                     F.coalesce("genres", F.lit("")).alias("store_genres"))
    joined = c.join(s, "movieId", "full_outer")
    change = (F.when(F.col("s_title").isNull(), "catalog_only")
              .when(F.col("c_title").isNull(), "store_only")
              .when((F.col("c_title") != F.col("s_title"))
                    | (F.col("catalog_genres") != F.col("store_genres")), "changed"))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select("movieId", "change", "catalog_genres", "store_genres"))
