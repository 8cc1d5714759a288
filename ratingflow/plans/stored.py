"""Jobs over the stored ratings and movies tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.timekeys import day_of_month, utc_date, year_month_key
from ratingflow.operators import catalog, report, similar
from ratingflow.operators.joins import join_checked
from ratingflow.schemas import REPORT
from ratingflow.session import fresh_path
from ratingflow.sources import tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.rating_table(spark, folder), tables.movie_table(spark, folder)


def genre_stars_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report: 1- to 5-star counts per genre per UTC day."""
    return report.genre_stars_by_day(*_inputs(spark, folder))


def report_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The report in display order: by calendar date, then genre."""
    return report.genre_stars_by_day(*_inputs(spark, folder), sort=True)


def genre_stars_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Star counts per genre per UTC calendar month."""
    return report.genre_stars_by_month(*_inputs(spark, folder))


def genre_stars_by_day_in_zone(spark: SparkSession, folder: str,
                               zone: str = "America/New_York") -> DataFrame:
    """The report with days cut in a named time zone (daylight saving included)."""
    return report.genre_stars_by_day(*_inputs(spark, folder), zone=zone)


def genre_stars_total(spark: SparkSession, folder: str) -> DataFrame:
    """All-time star counts per genre token, plus all pairs whatever the star."""
    return report.genre_totals(*_inputs(spark, folder))


def report_zero_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report groups that count no 1- to 5-star rating (such as only 0.5 scores)."""
    return report.zero_rows(*_inputs(spark, folder))


def month_bounds(month_key: int) -> tuple[dt.datetime, dt.datetime]:
    """The UTC instants [start, end) of the month with key month*10000 + year."""
    month, year = divmod(month_key, 10000)
    start = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, end


def after_year_9999() -> Column:
    """Times whose years have five digits: their month keys equal those of other months."""
    return F.col("timestamps") >= F.timestamp_seconds(F.lit(253402300800))


def report_for_month(spark: SparkSession, folder: str, month_key: int = 62015) -> DataFrame:
    """Report rows of one month key.

    The key is turned into a time range on the ratings before the join, so
    the filter reaches the Parquet scan (row groups outside the month are
    skipped); the key equality is then applied to the result as well.
    """
    ratings, movies = _inputs(spark, folder)
    month = F.col("year_month") == F.lit(month_key)
    if 1 <= month_key // 10000 <= 12 and 1 <= month_key % 10000 <= 9999:
        start, end = month_bounds(month_key)
        ratings = ratings.where(((F.col("timestamps") >= F.lit(start))
                                 & (F.col("timestamps") < F.lit(end))) | after_year_9999())
    return report.genre_stars_by_day(ratings, movies).where(month)


def report_rows_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct days of each month partition of the report."""
    rep = report.genre_stars_by_day(*_inputs(spark, folder))
    # A month has at most 31 days, so the set of days per month is bounded and
    # one aggregation suffices (a distinct count would add a second shuffle).
    return rep.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"),
                                         F.size(F.collect_set("day")).cast("long")
                                         .alias("days"))


def count_by_genre_day_star(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of the report: pairs per genre, UTC date and whole star."""
    return report.count_by_genre_day_star(*_inputs(spark, folder))


def rating_genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored rating and genre token of its movie."""
    ratings, movies = _inputs(spark, folder)
    pairs = report.rating_genre_pairs(ratings, movies)
    return pairs.select("userId", "movieId", "genre", "rating", "timestamps")


def ratings_join_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratings enriched with their movie's title and genres."""
    ratings, movies = _inputs(spark, folder)
    return join_checked(ratings, movies, "movieId", "inner").select(
        "userId", "movieId", "rating", "timestamps", "title", "genres")


def rating_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch millis, date, day, month key and whole stars of every rating."""
    return catalog.rating_time_keys(tables.rating_table(spark, folder))


def movie_stars_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Star counts per movie id per UTC day, unknown movies included."""
    return catalog.movie_stars_by_day(tables.rating_table(spark, folder))


def approx_distinct_raters_by_genre_day(spark: SparkSession, folder: str,
                                        log_buckets: int = 14) -> DataFrame:
    """Estimated distinct users per genre per UTC day (HyperLogLog sketches).

    A sketch keeps small sets as they are, so groups of a few users are exact.

    Sketches merge map-side, so a hot genre never gathers its user ids in
    one task.
    """
    ratings, movies = _inputs(spark, folder)
    dated = (ratings.where(F.col("timestamps").isNotNull())
             .select("movieId", "userId",
                     utc_date("timestamps").alias("date")))
    pairs = join_checked(dated, report.genre_tokens(movies), "movieId")
    est = pairs.groupBy("genre", "date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", log_buckets)).cast("double").alias("raters"))
    return est.select("genre", day_of_month("date").alias("day"),
                      year_month_key("date").alias("year_month"), "raters")


def genre_mean_rating_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and scored pairs per genre token and UTC month."""
    return report.genre_mean_by_month(*_inputs(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie id missing from the catalog: how many stored ratings name it."""
    return catalog.orphan_ratings(*_inputs(spark, folder))


def movies_without_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movies that no stored rating refers to."""
    return catalog.movies_without_ratings(*_inputs(spark, folder))


def top_movies_by_ratings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most-rated known movies, ties by smaller id."""
    return catalog.top_movies(*_inputs(spark, folder), k=k)


def similar_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each movie the k movies whose raters overlap most with its own."""
    return similar.similar_movies(*_inputs(spark, folder), k=k)


def genre_token_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw genre token of the stored movies with how many movies carry it."""
    return catalog.genre_token_audit(tables.movie_table(spark, folder))


def write_report(df: DataFrame, path: str, months: list[int] | None = None) -> None:
    """Store a report partitioned by month key.

    Without ``months``, the earlier contents are replaced whole.  With them,
    ``df`` holds the new rows of those months only, and no other month's
    files are touched.  A month is replaced by being written to, so each of
    them also gets one row without a day: it empties a month that has lost
    all its rows, and ``read_report`` leaves it out.

    Neither way is atomic: a reader during the write may see a partial table.
    Rows are first clustered by month key, so each month is written by one
    task as one file; the report holds one row per genre and day, so a month
    stays small at any scale.  All task slots take part: opening the files
    takes longer than filling them.
    """
    if months is not None:
        marks = df.sparkSession.createDataFrame([(m,) for m in months], "year_month long")
        df = df.unionByName(marks, allowMissingColumns=True)
    mode = "static" if months is None else "dynamic"
    slots = df.sparkSession.sparkContext.defaultParallelism
    (df.repartition(slots, "year_month").write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("year_month").parquet(path))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored report back with its declared types."""
    return spark.read.schema(REPORT).parquet(path).where(F.col("day").isNotNull()).select(*REPORT.names)


def report_write_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the report, store it partitioned by month key, and read it back."""
    path = fresh_path(spark, "report")
    write_report(genre_stars_by_day(spark, folder), path)
    return read_report(spark, path)


# Rating-genre pairs in DuckDB: every '|' token as is; null genres give none.
PAIRS_SQL = """
WITH pairs AS (
  SELECT r.userId, r.movieId, r.rating, r.timestamps, g.genre,
         CAST(timezone('UTC', r.timestamps) AS DATE) AS d,
         floor(r.rating) AS star
  FROM rating_table r JOIN movie_table m ON r.movieId = m.movieId,
       unnest(string_split(m.genres, '|')) AS g(genre)
)
"""

_STARS_SQL = """
  CAST(count(*) FILTER (WHERE star = 1) AS BIGINT) AS one_star_count,
  CAST(count(*) FILTER (WHERE star = 2) AS BIGINT) AS two_star_count,
  CAST(count(*) FILTER (WHERE star = 3) AS BIGINT) AS three_star_count,
  CAST(count(*) FILTER (WHERE star = 4) AS BIGINT) AS four_star_count,
  CAST(count(*) FILTER (WHERE star = 5) AS BIGINT) AS five_star_count
"""

GENRE_STARS_BY_DAY_SQL = PAIRS_SQL + f"""
SELECT genre, {_STARS_SQL},
       CAST(day(d) AS INTEGER) AS day,
       CAST(month(d) * 10000 + year(d) AS BIGINT) AS year_month
FROM pairs WHERE timestamps IS NOT NULL
GROUP BY genre, d
"""

GENRE_STARS_BY_MONTH_SQL = PAIRS_SQL + f"""
SELECT genre, {_STARS_SQL},
       CAST(month(d) * 10000 + year(d) AS BIGINT) AS year_month
FROM pairs WHERE timestamps IS NOT NULL
GROUP BY genre, month(d), year(d)
"""

GENRE_STARS_TOTAL_SQL = PAIRS_SQL + f"""
SELECT genre, {_STARS_SQL}, CAST(count(*) AS BIGINT) AS pairs
FROM pairs GROUP BY genre
"""

GENRE_MEAN_RATING_BY_MONTH_SQL = PAIRS_SQL + """
SELECT genre, CAST(month(d) * 10000 + year(d) AS BIGINT) AS year_month,
       avg(rating) AS mean_rating, CAST(count(*) AS BIGINT) AS scored
FROM pairs WHERE timestamps IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY genre, month(d), year(d)
"""

REPORT_FOR_MONTH_SQL = f"SELECT * FROM ({GENRE_STARS_BY_DAY_SQL}) WHERE year_month = 62015"

REPORT_ZERO_ROWS_SQL = PAIRS_SQL + """
SELECT genre, CAST(day(d) AS INTEGER) AS day,
       CAST(month(d) * 10000 + year(d) AS BIGINT) AS year_month,
       CAST(count(*) AS BIGINT) AS pairs
FROM pairs WHERE timestamps IS NOT NULL
GROUP BY genre, d
HAVING count(*) FILTER (WHERE star BETWEEN 1 AND 5) = 0
"""

REPORT_ROWS_PER_MONTH_SQL = f"""
SELECT year_month, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT day) AS BIGINT) AS days
FROM ({GENRE_STARS_BY_DAY_SQL}) GROUP BY year_month
"""

COUNT_BY_GENRE_DAY_STAR_SQL = PAIRS_SQL + """
SELECT genre, d AS date, CAST(star AS BIGINT) AS star, CAST(count(*) AS BIGINT) AS ratings
FROM pairs WHERE timestamps IS NOT NULL
GROUP BY genre, d, star
"""

RATING_GENRE_PAIRS_SQL = PAIRS_SQL + """
SELECT userId, movieId, genre, rating, timestamps FROM pairs
"""

RATINGS_JOIN_MOVIES_SQL = """
SELECT r.userId, r.movieId, r.rating, r.timestamps, m.title, m.genres
FROM rating_table r JOIN movie_table m ON r.movieId = m.movieId
"""

RATING_TIME_KEYS_SQL = """
SELECT userId, movieId, epoch_ms(timestamps) AS epoch_millis,
       CAST(timezone('UTC', timestamps) AS DATE) AS date,
       CAST(day(timezone('UTC', timestamps)) AS INTEGER) AS day,
       CAST(month(timezone('UTC', timestamps)) * 10000 + year(timezone('UTC', timestamps)) AS BIGINT)
         AS year_month,
       CAST(floor(rating) AS BIGINT) AS star
FROM rating_table
"""

MOVIE_STARS_BY_DAY_SQL = """
WITH r AS (SELECT movieId, CAST(timezone('UTC', timestamps) AS DATE) AS d, floor(rating) AS star
           FROM rating_table WHERE timestamps IS NOT NULL)
SELECT movieId,
""" + _STARS_SQL + """,
       CAST(day(d) AS INTEGER) AS day,
       CAST(month(d) * 10000 + year(d) AS BIGINT) AS year_month
FROM r GROUP BY movieId, d
"""

GENRE_STARS_BY_DAY_IN_ZONE_SQL = """
WITH pairs AS (
  SELECT g.genre, CAST(timezone('America/New_York', r.timestamps) AS DATE) AS d,
         floor(r.rating) AS star
  FROM rating_table r JOIN movie_table m ON r.movieId = m.movieId,
       unnest(string_split(m.genres, '|')) AS g(genre)
  WHERE r.timestamps IS NOT NULL
)
SELECT genre, """ + _STARS_SQL + """,
       CAST(day(d) AS INTEGER) AS day,
       CAST(month(d) * 10000 + year(d) AS BIGINT) AS year_month
FROM pairs GROUP BY genre, d
"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, CAST(count(*) AS BIGINT) AS ratings FROM rating_table
WHERE movieId NOT IN (SELECT movieId FROM movie_table)
GROUP BY movieId
"""

MOVIES_WITHOUT_RATINGS_SQL = """
SELECT movieId, title FROM movie_table
WHERE movieId NOT IN (SELECT movieId FROM rating_table)
"""

TOP_MOVIES_BY_RATINGS_SQL = """
WITH c AS (SELECT r.movieId, m.title, count(*) AS n
           FROM rating_table r JOIN movie_table m ON r.movieId = m.movieId
           GROUP BY r.movieId, m.title)
SELECT CAST(row_number() OVER (ORDER BY n DESC, movieId) AS INTEGER) AS rank,
       movieId, title, CAST(n AS BIGINT) AS ratings
FROM c QUALIFY rank <= 10
"""

GENRE_TOKEN_AUDIT_SQL = """
SELECT genre, CAST(count(DISTINCT movieId) AS BIGINT) AS movies
FROM (SELECT movieId, unnest(string_split(genres, '|')) AS genre
      FROM movie_table WHERE genres IS NOT NULL)
GROUP BY genre
"""


def report_over_sql(ratings_sql: str, movies_sql: str) -> str:
    """The star report in DuckDB over two table expressions."""
    return f"""
WITH rt AS ({ratings_sql}), mt AS ({movies_sql}),
pairs AS (
  SELECT g.genre, CAST(timezone('UTC', r.timestamps) AS DATE) AS d, floor(r.rating) AS star
  FROM rt r JOIN mt m ON r.movieId = m.movieId, unnest(string_split(m.genres, '|')) AS g(genre)
  WHERE r.timestamps IS NOT NULL
)
SELECT genre,
  CAST(count(*) FILTER (WHERE star = 1) AS BIGINT) AS one_star_count,
  CAST(count(*) FILTER (WHERE star = 2) AS BIGINT) AS two_star_count,
  CAST(count(*) FILTER (WHERE star = 3) AS BIGINT) AS three_star_count,
  CAST(count(*) FILTER (WHERE star = 4) AS BIGINT) AS four_star_count,
  CAST(count(*) FILTER (WHERE star = 5) AS BIGINT) AS five_star_count,
  CAST(day(d) AS INTEGER) AS day, CAST(month(d) * 10000 + year(d) AS BIGINT) AS year_month
FROM pairs GROUP BY genre, d
"""

SIMILAR_MOVIES_SQL = """
WITH r AS (SELECT userId, movieId FROM rating_table WHERE movieId IN (SELECT movieId FROM movie_table)),
n AS (SELECT movieId, count(*) AS raters FROM r GROUP BY movieId),
p AS (SELECT a.movieId, b.movieId AS other, count(*) AS common
      FROM r a JOIN r b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY ALL),
s AS (SELECT p.*, common / (x.raters + y.raters - common) AS similarity
      FROM p JOIN n x ON x.movieId = p.movieId JOIN n y ON y.movieId = p.other),
k AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, common DESC, other) AS place FROM s)
SELECT k.movieId, CAST(place AS INTEGER) AS rank, other AS similar_movie_id, m.title AS similar_title,
       common AS common_raters, similarity
FROM k JOIN movie_table m ON m.movieId = k.other WHERE place <= 10
"""
