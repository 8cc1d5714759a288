"""Jobs over the CSV exports: typing, bulk loads, quarantine and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import catalog, csvload, publish, report
from ratingflow.schemas import DEFAULT_PARTITIONS, ENVELOPE
from ratingflow.session import fresh_path
from ratingflow.sources import tables
from ratingflow.sources.files import read_csv, write_csv


def ratings_from_csv_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid ratings CSV line as a typed rating record, repeats kept."""
    return csvload.ratings_typed(tables.rating_lines(spark, folder))


def csv_rating_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings CSV lines that cannot be typed, unchanged, with a reason."""
    return csvload.rating_rejects(tables.rating_lines(spark, folder))


def ratings_from_csv_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings CSV bulk-loaded into a keyed table, latest time then higher score winning."""
    return csvload.ratings_latest(tables.rating_lines(spark, folder))


def movies_from_csv_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Movies CSV bulk-loaded into a keyed table, greatest title then genres winning."""
    return csvload.movies_latest(tables.movie_lines(spark, folder))


def csv_movie_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Movies CSV lines whose id cannot be typed, unchanged."""
    return csvload.movie_rejects(tables.movie_lines(spark, folder))


def movie_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids listed in the catalog file with different titles or genres."""
    return csvload.movie_id_conflicts(tables.movie_lines(spark, folder))


def csv_repeated_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings CSV lines occurring more than once, exactly, with their copies."""
    return csvload.repeated_lines(tables.rating_lines(spark, folder),
                                  csvload.RATING_TEXT)


def catalog_store_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the movies catalog file and the stored movies table."""
    cat = csvload.movies_latest(tables.movie_lines(spark, folder))
    return catalog.catalog_store_diff(cat, tables.movie_table(spark, folder))


def genre_stars_by_day_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The star report over the CSV history: every valid line counts, no upserts."""
    ratings = csvload.ratings_typed(tables.rating_lines(spark, folder))
    movies = csvload.movies_latest(tables.movie_lines(spark, folder))
    return report.genre_stars_by_day(ratings, movies)


def publish_rating_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every ratings CSV line with a numeric score as a JSON message of topic 'rating'."""
    return publish.rating_messages(tables.rating_lines(spark, folder))


def publish_movie_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every movies CSV line as a JSON message of topic 'movies'."""
    return publish.movie_messages(tables.movie_lines(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The movies export as a CSV file gives it: every field as text, bound by the header's names."""
    path = fresh_path(spark, "movies-csv")
    write_csv(tables.movie_lines(spark, folder).select("genres", "title", "movieId"), path)
    return read_csv(spark, path, csvload.MOVIE_TEXT)


def append_to_log(spark: SparkSession, messages: DataFrame, log_path: str,
                  partitions: int = DEFAULT_PARTITIONS, existing: bool = False) -> None:
    """Append messages to a message-log folder, assigning partition, offset and time.

    When the folder already holds a log, new offsets continue after the
    greatest offset of each topic partition.
    """
    start = None
    if existing:
        start = publish.next_offsets(spark.read.schema(ENVELOPE).parquet(log_path))
    dealt_path = fresh_path(spark, "dealt-messages")
    publish.deal_out(messages, partitions).write.parquet(dealt_path)
    rows = publish.assign_positions(spark.read.parquet(dealt_path), start)
    rows.write.mode("append").parquet(log_path)


def publish_to_partitioned_log(spark: SparkSession, folder: str,
                               partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Publish both CSV exports into a new partitioned message log and read it back.

    Movies go first, then ratings, as two appends to one log folder.
    """
    log_path = fresh_path(spark, "message-log")
    append_to_log(spark, publish.movie_messages(tables.movie_lines(spark, folder)),
                  log_path, partitions)
    append_to_log(spark, publish.rating_messages(tables.rating_lines(spark, folder)),
                  log_path, partitions, existing=True)
    return spark.read.schema(ENVELOPE).parquet(log_path)


CSV_SCAN_SQL = """
SELECT coalesce(movieId, '') AS movieId, coalesce(title, '') AS title, coalesce(genres, '') AS genres FROM movie_csv
"""

# Shared validity rules of CSV rating lines in DuckDB.
_RATING_LINES_SQL = r"""
WITH t AS (
  SELECT userId AS raw_u, movieId AS raw_m, rating AS raw_r, timestamps AS raw_t,
         trim(userId, ' ' || chr(9)) AS u, trim(movieId, ' ' || chr(9)) AS m,
         trim(rating, ' ' || chr(9)) AS r, trim(timestamps, ' ' || chr(9)) AS s
  FROM rating_csv
), c AS (
  SELECT *,
    CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS uid,
    CASE WHEN regexp_full_match(m, '[0-9]+') THEN TRY_CAST(m AS BIGINT) END AS mid,
    CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(r AS DOUBLE) END AS score,
    CASE WHEN regexp_full_match(s, '[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS secs
  FROM t
), v AS (
  SELECT *, (uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL
             AND isfinite(score) AND secs IS NOT NULL AND secs <= 9223372036854) AS ok
  FROM c
)
"""

RATINGS_FROM_CSV_TYPED_SQL = _RATING_LINES_SQL + """
SELECT uid AS userId, mid AS movieId, score AS rating, to_timestamp(secs) AS timestamps
FROM v WHERE ok
"""

# The rejected lines without their reason, whose wording is free.
CSV_RATING_REJECT_LINES_SQL = _RATING_LINES_SQL + """
SELECT raw_u AS userId, raw_m AS movieId, raw_r AS rating, raw_t AS timestamps
FROM v WHERE NOT ok
"""

RATINGS_FROM_CSV_LATEST_SQL = _RATING_LINES_SQL + """
SELECT uid AS userId, mid AS movieId,
       arg_max(score, (secs, score)) AS rating,
       to_timestamp(max(secs)) AS timestamps
FROM v WHERE ok GROUP BY uid, mid
"""

_MOVIE_LINES_SQL = r"""
WITH v AS (
  SELECT movieId AS raw_id, title AS raw_title, genres AS raw_genres,
         CASE WHEN regexp_full_match(trim(movieId, ' ' || chr(9)), '[0-9]+')
              THEN TRY_CAST(trim(movieId, ' ' || chr(9)) AS BIGINT) END AS mid,
         coalesce(title, '') AS title, coalesce(genres, '') AS genres
  FROM movie_csv
), catalog AS (
  SELECT mid AS movieId, max({'title': title, 'genres': genres}).title AS title,
         max({'title': title, 'genres': genres}).genres AS genres
  FROM v WHERE mid IS NOT NULL GROUP BY mid
)
"""

MOVIES_FROM_CSV_LATEST_SQL = _MOVIE_LINES_SQL + "SELECT movieId, title, genres FROM catalog"

CSV_MOVIE_REJECTS_SQL = _MOVIE_LINES_SQL + """
SELECT raw_id AS movieId, raw_title AS title, raw_genres AS genres FROM v WHERE mid IS NULL
"""

MOVIE_ID_CONFLICTS_SQL = _MOVIE_LINES_SQL + """
SELECT mid AS movieId, CAST(count(DISTINCT (title, genres)) AS BIGINT) AS variants
FROM v WHERE mid IS NOT NULL GROUP BY mid HAVING count(DISTINCT (title, genres)) > 1
"""

CSV_REPEATED_RATING_LINES_SQL = """
SELECT userId, movieId, rating, timestamps, CAST(count(*) AS BIGINT) AS copies
FROM rating_csv GROUP BY ALL HAVING count(*) > 1
"""

CATALOG_STORE_DIFF_SQL = _MOVIE_LINES_SQL + """
, store AS (SELECT movieId, coalesce(title, '') AS title, coalesce(genres, '') AS genres
            FROM movie_table)
SELECT coalesce(c.movieId, s.movieId) AS movieId,
       CASE WHEN s.movieId IS NULL THEN 'catalog_only'
            WHEN c.movieId IS NULL THEN 'store_only' ELSE 'changed' END AS change,
       c.genres AS catalog_genres, s.genres AS store_genres
FROM catalog c FULL OUTER JOIN store s ON c.movieId = s.movieId
WHERE c.movieId IS NULL OR s.movieId IS NULL OR c.title <> s.title OR c.genres <> s.genres
"""

GENRE_STARS_BY_DAY_FROM_FILES_SQL = _RATING_LINES_SQL + r"""
, movies AS (
  SELECT mid AS movieId, max({'t': coalesce(title, ''), 'g': coalesce(genres, '')}).g AS genres
  FROM (SELECT CASE WHEN regexp_full_match(trim(movieId, ' ' || chr(9)), '[0-9]+')
                    THEN TRY_CAST(trim(movieId, ' ' || chr(9)) AS BIGINT) END AS mid,
               title, genres FROM movie_csv)
  WHERE mid IS NOT NULL GROUP BY mid
), pairs AS (
  SELECT g.genre, CAST(to_timestamp(v.secs) AT TIME ZONE 'UTC' AS DATE) AS d,
         floor(v.score) AS star
  FROM v JOIN movies m ON v.mid = m.movieId, unnest(string_split(m.genres, '|')) AS g(genre)
  WHERE v.ok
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
