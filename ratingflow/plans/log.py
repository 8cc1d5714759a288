"""Jobs over the delivered message log: decoding, quarantine, audits, cold starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.timekeys import floor_div
from ratingflow.operators import audit, report
from ratingflow.operators import messages as M
from ratingflow.operators.joins import join_checked
from ratingflow.operators.upsert import latest_by_key, version_counts
from ratingflow.schemas import MOVIE_KEY, RATING_KEY
from ratingflow.sources import tables


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.message_log(spark, folder)


def decode_rating_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rating messages as typed rows, one per delivered position."""
    return M.decode_ratings(_log(spark, folder))


def decode_movie_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted movie messages as typed rows, one per delivered position."""
    return M.decode_movies(_log(spark, folder))


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered position that cannot be routed or decoded, with a reason."""
    return M.rejects(_log(spark, folder))


def reject_counts_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages per topic and reason, to watch feed quality."""
    return audit.reject_counts(M.rejects(_log(spark, folder)))


def unrouted_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct positions per topic that has no route."""
    return audit.unrouted_topic_counts(_log(spark, folder))


def log_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positions, offset range and arrival range per topic partition."""
    return audit.partition_summary(_log(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Replayed offsets and extra copies per topic partition."""
    return audit.duplicate_deliveries(_log(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of offsets never delivered, per topic partition."""
    return audit.offset_gaps(_log(spark, folder))


def late_rating_messages(spark: SparkSession, folder: str,
                         max_lag_seconds: int = 86_400) -> DataFrame:
    """Accepted ratings arriving more than a day after they were made."""
    ratings = M.decode_ratings(_log(spark, folder))
    lag = floor_div(F.unix_micros("arrival") - F.unix_micros("timestamps"),
                    1_000_000).alias("lag_seconds")
    return (ratings.select("partition", "offset", "userId", "movieId", "timestamps",
                           "arrival", lag)
            .where(F.col("lag_seconds") > max_lag_seconds))


def rerated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(user, movie) pairs rated more than once in the log, first and last score."""
    ratings = M.decode_ratings(_log(spark, folder))
    counts = version_counts(ratings, RATING_KEY, "rating")
    return (counts.where(F.col("versions") >= 2)
            .select(*RATING_KEY, "versions", F.col("first_value").alias("first_rating"),
                    F.col("last_value").alias("last_rating")))


def ratings_latest_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Cold start: the ratings table from the log alone, latest version per key."""
    return latest_by_key(M.rating_versions(_log(spark, folder)), RATING_KEY,
                         ["rating", "timestamps"])


def movies_latest_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Cold start: the movies table from the log alone, latest version per movie."""
    return latest_by_key(M.movie_versions(_log(spark, folder)), MOVIE_KEY,
                         ["title", "genres"])


def genre_stars_by_day_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Cold-start report: the star report over the log's latest tables."""
    return report.genre_stars_by_day(ratings_latest_from_log(spark, folder),
                                     movies_latest_from_log(spark, folder))


def genre_stars_by_day_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Star report counting every accepted rating message, re-ratings included."""
    return report.genre_stars_by_day(M.decode_ratings(_log(spark, folder)),
                                     movies_latest_from_log(spark, folder))


def ratings_before_movie(spark: SparkSession, folder: str) -> DataFrame:
    """New movies (absent from the stored table) whose ratings arrived first."""
    log = _log(spark, folder)
    stored = tables.movie_table(spark, folder).select("movieId")
    first_movie = (M.movie_versions(log).groupBy("movieId")
                   .agg(F.min("arrival").alias("movie_arrival"))
                   .join(stored, "movieId", "left_anti"))
    ratings = M.decode_ratings(log).select("movieId", "arrival")
    early = (join_checked(ratings, first_movie, "movieId")
             .where(F.col("arrival") < F.col("movie_arrival")))
    return early.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("early_ratings"),
        F.min("arrival").alias("first_rating_arrival"),
        F.first("movie_arrival").alias("movie_arrival"))


# Decoding rules in DuckDB: exact topic, one JSON object, integer-or-digits
# ids, number-or-numeric-string score; replays of a position once.
DECODED_RATINGS_SQL = r"""
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") *
  FROM message_log WHERE topic = 'rating'
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS v FROM m
), f AS (
  SELECT *,
    json_type(v, '$.userId') AS tu, json_extract_string(v, '$.userId') AS su,
    json_type(v, '$.movieId') AS tm, json_extract_string(v, '$.movieId') AS sm,
    json_type(v, '$.timestamps') AS tt, json_extract_string(v, '$.timestamps') AS st,
    json_type(v, '$.rating') AS tr, json_extract_string(v, '$.rating') AS sr
  FROM j WHERE json_type(v) = 'OBJECT'
), typed AS (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN tu IN ('BIGINT', 'UBIGINT') OR (tu = 'VARCHAR' AND regexp_full_match(su, '[0-9]+'))
         THEN TRY_CAST(su AS BIGINT) END AS userId,
    CASE WHEN tm IN ('BIGINT', 'UBIGINT') OR (tm = 'VARCHAR' AND regexp_full_match(sm, '[0-9]+'))
         THEN TRY_CAST(sm AS BIGINT) END AS movieId,
    CASE WHEN tt IN ('BIGINT', 'UBIGINT') OR (tt = 'VARCHAR' AND regexp_full_match(st, '[0-9]+'))
         THEN TRY_CAST(st AS BIGINT) END AS secs,
    CASE WHEN tr IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR (tr = 'VARCHAR' AND regexp_full_match(sr, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
         THEN TRY_CAST(sr AS DOUBLE) END AS rating
  FROM f
), decoded AS (
  SELECT userId, movieId, rating, to_timestamp(secs) AS timestamps,
         "partition", "offset", "timestamp" AS arrival
  FROM typed
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND secs IS NOT NULL
    AND secs <= 9223372036854 AND rating IS NOT NULL AND isfinite(rating)
)
"""

DECODED_MOVIES_SQL = r"""
WITH mm AS (
  SELECT DISTINCT ON ("partition", "offset") *
  FROM message_log WHERE topic = 'movies'
), jm AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS v FROM mm
), fm AS (
  SELECT *, json_type(v, '$.movieId') AS tm, json_extract_string(v, '$.movieId') AS sm
  FROM jm WHERE json_type(v) = 'OBJECT'
), movies_decoded AS (
  SELECT CASE WHEN tm IN ('BIGINT', 'UBIGINT') OR (tm = 'VARCHAR' AND regexp_full_match(sm, '[0-9]+'))
              THEN TRY_CAST(sm AS BIGINT) END AS movieId,
         json_extract_string(v, '$.title') AS title,
         json_extract_string(v, '$.genres') AS genres,
         "partition", "offset", "timestamp" AS arrival,
         json_type(v, '$.title') AS tt, json_type(v, '$.genres') AS tg
  FROM fm
), mdecoded AS (
  SELECT movieId, title, genres, "partition", "offset", arrival FROM movies_decoded
  WHERE movieId IS NOT NULL AND tt = 'VARCHAR' AND tg = 'VARCHAR'
)
"""

DECODE_RATING_MESSAGES_SQL = DECODED_RATINGS_SQL + "SELECT * FROM decoded"

DECODE_MOVIE_MESSAGES_SQL = DECODED_MOVIES_SQL + "SELECT * FROM mdecoded"

UNROUTED_TOPIC_COUNTS_SQL = """
SELECT topic, CAST(count(DISTINCT ("partition", "offset")) AS BIGINT) AS messages
FROM message_log WHERE topic IS NULL OR topic NOT IN ('rating', 'movies') GROUP BY topic
"""

LOG_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT "offset") AS BIGINT) AS positions,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM message_log GROUP BY topic, "partition"
"""

DUPLICATE_DELIVERIES_SQL = """
WITH p AS (SELECT topic, "partition", "offset", count(*) AS c FROM message_log GROUP BY ALL)
SELECT topic, "partition", CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS replayed_offsets,
       CAST(sum(c - 1) AS BIGINT) AS extra_copies
FROM p GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nx FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nx - 1 AS gap_end, nx - "offset" - 1 AS missing
FROM n WHERE nx > "offset" + 1
"""

LATE_RATING_MESSAGES_SQL = DECODED_RATINGS_SQL + """
SELECT "partition", "offset", userId, movieId, timestamps, arrival,
       CAST(floor(epoch_us(arrival) / 1000000) - epoch(timestamps) AS BIGINT) AS lag_seconds
FROM decoded
WHERE floor(epoch_us(arrival) / 1000000) - epoch(timestamps) > 86400
"""

RERATED_KEYS_SQL = DECODED_RATINGS_SQL + """
SELECT userId, movieId, CAST(count(*) AS BIGINT) AS versions,
       arg_min(rating, (arrival, "offset", "partition")) AS first_rating,
       arg_max(rating, (arrival, "offset", "partition")) AS last_rating
FROM decoded GROUP BY userId, movieId HAVING count(*) >= 2
"""

RATINGS_LATEST_FROM_LOG_SQL = DECODED_RATINGS_SQL + """
SELECT userId, movieId, arg_max(rating, (arrival, "offset", "partition")) AS rating,
       arg_max(timestamps, (arrival, "offset", "partition")) AS timestamps
FROM decoded GROUP BY userId, movieId
"""

MOVIES_LATEST_FROM_LOG_SQL = DECODED_MOVIES_SQL + """
SELECT movieId, arg_max(title, (arrival, "offset", "partition")) AS title,
       arg_max(genres, (arrival, "offset", "partition")) AS genres
FROM mdecoded GROUP BY movieId
"""


def _report_sql(ratings_cte: str, movies_cte: str) -> str:
    """The star report in DuckDB over two CTE names."""
    return f"""
, pairs AS (
  SELECT g.genre, CAST(timezone('UTC', r.timestamps) AS DATE) AS d, floor(r.rating) AS star
  FROM {ratings_cte} r JOIN {movies_cte} m ON r.movieId = m.movieId,
       unnest(string_split(m.genres, '|')) AS g(genre)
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


# Both decoders in one WITH list (their CTE names differ).
_BOTH_DECODED_SQL = DECODED_RATINGS_SQL.rstrip() + ",\n" + DECODED_MOVIES_SQL.strip()[len("WITH "):]

_LATEST_BOTH_SQL = _BOTH_DECODED_SQL + """
, latest AS (
  SELECT userId, movieId, arg_max(rating, (arrival, "offset", "partition")) AS rating,
         arg_max(timestamps, (arrival, "offset", "partition")) AS timestamps
  FROM decoded GROUP BY userId, movieId
), mlatest AS (
  SELECT movieId, arg_max(title, (arrival, "offset", "partition")) AS title,
         arg_max(genres, (arrival, "offset", "partition")) AS genres
  FROM mdecoded GROUP BY movieId
)
"""

GENRE_STARS_BY_DAY_FROM_LOG_SQL = _LATEST_BOTH_SQL + _report_sql("latest", "mlatest")

GENRE_STARS_BY_DAY_ALL_VERSIONS_SQL = _LATEST_BOTH_SQL + _report_sql("decoded", "mlatest")

RATINGS_BEFORE_MOVIE_SQL = _BOTH_DECODED_SQL + """
, first_movie AS (
  SELECT movieId, min(arrival) AS movie_arrival FROM mdecoded
  WHERE movieId NOT IN (SELECT movieId FROM movie_table) GROUP BY movieId
)
SELECT d.movieId, CAST(count(*) AS BIGINT) AS early_ratings,
       min(d.arrival) AS first_rating_arrival, any_value(f.movie_arrival) AS movie_arrival
FROM decoded d JOIN first_movie f ON d.movieId = f.movieId
WHERE d.arrival < f.movie_arrival
GROUP BY d.movieId
"""
