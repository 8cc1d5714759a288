"""Ingest jobs: the log applied to the stored tables, and the offset ledger.

The ingest jobs run the real ingest (write the tables, then the ledger, with
bad messages quarantined) into a fresh store under the shared folder and
return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import audit, report
from ratingflow.operators import ledger as L
from ratingflow.operators import messages as M
from ratingflow.operators.upsert import replaced_rows, upsert
from ratingflow.plans.log import DECODED_MOVIES_SQL, DECODED_RATINGS_SQL
from ratingflow.plans.stored import report_over_sql
from ratingflow.schemas import RATING_KEY, ROUTED_TOPICS, STAR_COLUMNS
from ratingflow.session import fresh_path
from ratingflow.sources import tables
from ratingflow.sources.files import write_and_read
from ratingflow.sources.store import FeedStore
from ratingflow.streaming.ingest import QUARANTINE, ingest_log


def feed_store(spark: SparkSession, folder: str, name: str = "feed") -> FeedStore:
    """A new store under the shared folder, on top of the stored tables of ``folder``."""
    return FeedStore(spark, fresh_path(spark, name), tables.rating_table(spark, folder),
                     tables.movie_table(spark, folder), tables.offset_ledger(spark, folder))


def _ingested(spark: SparkSession, folder: str) -> FeedStore:
    store = feed_store(spark, folder)
    return ingest_log(store, tables.message_log(spark, folder), on_reject=QUARANTINE)


def ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings table after ingesting the whole log on top of the stored one."""
    return _ingested(spark, folder).ratings()


def ingest_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The movies table after ingesting the whole log on top of the stored one."""
    return _ingested(spark, folder).movies()


def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The offset ledger after ingesting the whole log."""
    return _ingested(spark, folder).ledger()


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Both keyed tables after the whole log, read back from a new base snapshot."""
    store = _ingested(spark, folder)
    store.compact()
    return (store.ratings().withColumn("table_name", F.lit("ratings"))
            .unionByName(store.movies().withColumn("table_name", F.lit("movies")), allowMissingColumns=True)
            .select("table_name", "userId", "movieId", "rating", "timestamps", "title", "genres"))


def ingest_rejects_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages with their kind of failure, from the table that an ingest with quarantine writes."""
    return _ingested(spark, folder).rejects().select(*M.POSITION, "value", M.reject_kind("reason").alias("reason"))


def ledger_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries the ingest of the whole log moves (empty: no report rewrite)."""
    before = tables.offset_ledger(spark, folder)
    after = L.advance(before, tables.message_log(spark, folder))
    return L.changes(before, after)


def saved_positions_for_topics(spark: SparkSession, folder: str,
                               topics: list[str] = ROUTED_TOPICS) -> DataFrame:
    """Saved ledger rows of the subscribed topics."""
    return L.saved_positions(tables.offset_ledger(spark, folder), topics)


def resume_positions(spark: SparkSession, folder: str, topics: list[str] = ROUTED_TOPICS,
                     partitions: int = 3) -> DataFrame:
    """Start offset of every topic partition for a restarted reader (-2: earliest)."""
    return L.resume_positions(spark, tables.offset_ledger(spark, folder), topics, partitions)


def resume_positions_json(spark: SparkSession, folder: str,
                          topics: list[str] = ROUTED_TOPICS,
                          partitions: int = 3) -> DataFrame:
    """The starting-offsets text a restarted stream reader takes."""
    return L.starting_offsets_json(spark, tables.offset_ledger(spark, folder),
                                   topics, partitions)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far the saved ledger trails the delivered log, per topic partition."""
    return audit.consumer_lag(tables.message_log(spark, folder),
                              tables.offset_ledger(spark, folder))


def resume_ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Restart: apply only rating messages after the saved positions."""
    saved = tables.offset_ledger(spark, folder)
    log = L.unprocessed(tables.message_log(spark, folder), saved)
    store = FeedStore(spark, fresh_path(spark, "resume"), tables.rating_table(spark, folder),
                      tables.movie_table(spark, folder), saved)
    return ingest_log(store, log, on_reject=QUARANTINE).ratings()


def rating_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratings the log replaces, with the stored and the new values."""
    rows = replaced_rows(tables.rating_table(spark, folder),
                         M.rating_versions(tables.message_log(spark, folder)), RATING_KEY)
    return rows.select("userId", "movieId", "stored_rating", "new_rating",
                       F.col("stored_timestamps").alias("stored_time"),
                       F.col("new_timestamps").alias("new_time"))


def movie_genre_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored movies whose genres the log changes (exact comparison)."""
    rows = replaced_rows(tables.movie_table(spark, folder),
                         M.movie_versions(tables.message_log(spark, folder)), ["movieId"])
    return (rows.where(~F.col("stored_genres").eqNullSafe(F.col("new_genres")))
            .select("movieId", F.col("stored_genres").alias("old_genres"),
                    F.col("new_genres").alias("new_genres")))


def report_changes_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows the log adds, removes or changes.

    The accepted messages are stored once decoded, as the upserts and the
    report read them several times.  The result reads these files too.
    """
    ratings, movies = tables.rating_table(spark, folder), tables.movie_table(spark, folder)
    log = tables.message_log(spark, folder)
    before = report.genre_stars_by_day(ratings, movies)
    new_ratings = write_and_read(M.rating_versions(log), fresh_path(spark, "rating-versions"))
    new_movies = write_and_read(M.movie_versions(log), fresh_path(spark, "movie-versions"))
    after = report.genre_stars_by_day(upsert(ratings, new_ratings, RATING_KEY), upsert(movies, new_movies, ["movieId"]))
    return report_diff(before, after)


def report_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added, removed or changed between two reports, with their star totals."""
    key = ["genre", "year_month", "day"]

    def totals(df: DataFrame, name: str) -> DataFrame:
        stars = sum((F.col(c) for c in STAR_COLUMNS[1:]), F.col(STAR_COLUMNS[0]))
        return df.select(*key, F.struct(*STAR_COLUMNS).alias(f"_{name}"),
                         stars.alias(f"stars_{name}"))

    joined = totals(before, "before").join(totals(after, "after"), key, "full_outer")
    change = (F.when(F.col("_before").isNull(), "added")
              .when(F.col("_after").isNull(), "removed")
              .when(F.col("_before") != F.col("_after"), "changed"))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select("genre", "day", "year_month", "change", "stars_before", "stars_after"))


# Reference results in DuckDB, over views named after the tables.

_LATEST_RATINGS = """
, latest AS (
  SELECT userId, movieId, arg_max(rating, (arrival, "offset", "partition")) AS rating,
         arg_max(timestamps, (arrival, "offset", "partition")) AS timestamps
  FROM decoded GROUP BY userId, movieId
)
"""

INGEST_RATINGS_SQL = DECODED_RATINGS_SQL + _LATEST_RATINGS + """
SELECT userId, movieId, rating, timestamps FROM latest
UNION ALL
SELECT r.userId, r.movieId, r.rating, r.timestamps FROM rating_table r
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.userId = r.userId AND l.movieId = r.movieId)
"""

_LATEST_MOVIES = """
, mlatest AS (
  SELECT movieId, arg_max(title, (arrival, "offset", "partition")) AS title,
         arg_max(genres, (arrival, "offset", "partition")) AS genres
  FROM mdecoded GROUP BY movieId
)
"""

INGEST_MOVIES_SQL = DECODED_MOVIES_SQL + _LATEST_MOVIES + """
SELECT movieId, title, genres FROM mlatest
UNION ALL
SELECT m.movieId, m.title, m.genres FROM movie_table m
WHERE m.movieId NOT IN (SELECT movieId FROM mlatest)
"""

INGEST_LEDGER_SQL = """
WITH d AS (SELECT topic, "partition", max("offset") AS o FROM message_log
           WHERE topic IN ('rating', 'movies') GROUP BY ALL)
SELECT coalesce(l.topic, d.topic) AS topic, coalesce(l."partition", d."partition") AS "partition",
       greatest(l."offset", d.o) AS "offset"
FROM offset_ledger l FULL OUTER JOIN d ON l.topic = d.topic AND l."partition" = d."partition"
"""

LEDGER_CHANGES_SQL = f"""
WITH after AS ({INGEST_LEDGER_SQL})
SELECT coalesce(b.topic, a.topic) AS topic, coalesce(b."partition", a."partition") AS "partition",
       b."offset" AS old_offset, a."offset" AS new_offset
FROM offset_ledger b FULL OUTER JOIN after a ON b.topic = a.topic AND b."partition" = a."partition"
WHERE b."offset" IS DISTINCT FROM a."offset"
"""

SAVED_POSITIONS_FOR_TOPICS_SQL = """
SELECT topic, "partition", "offset" FROM offset_ledger WHERE topic IN ('rating', 'movies')
"""

COMPACT_STORE_SQL = f"""
SELECT 'ratings' AS table_name, userId, movieId, rating, timestamps, NULL::VARCHAR AS title, NULL::VARCHAR AS genres
FROM ({INGEST_RATINGS_SQL})
UNION ALL
SELECT 'movies', NULL, movieId, NULL, NULL, title, genres FROM ({INGEST_MOVIES_SQL})
"""

RESUME_POSITIONS_SQL = """
WITH g AS (SELECT t.topic, CAST(p AS INTEGER) AS "partition"
           FROM (VALUES ('rating'), ('movies')) t(topic), range(3) r(p))
SELECT g.topic, g."partition", CAST(coalesce(l."offset" + 1, -2) AS BIGINT) AS start_offset
FROM g LEFT JOIN offset_ledger l ON g.topic = l.topic AND g."partition" = l."partition"
"""

CONSUMER_LAG_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log
           WHERE topic IN ('rating', 'movies'))
SELECT o.topic, o."partition", any_value(l."offset") AS saved_offset, max(o."offset") AS last_offset,
       CAST(count(*) FILTER (WHERE l."offset" IS NULL OR o."offset" > l."offset") AS BIGINT) AS pending
FROM o LEFT JOIN offset_ledger l ON o.topic = l.topic AND o."partition" = l."partition"
GROUP BY o.topic, o."partition"
"""

RESUME_INGEST_RATINGS_SQL = DECODED_RATINGS_SQL.replace(
    "FROM message_log WHERE topic = 'rating'",
    """FROM message_log ml WHERE topic = 'rating' AND NOT EXISTS (
       SELECT 1 FROM offset_ledger l WHERE l.topic = 'rating'
         AND l."partition" = ml."partition" AND ml."offset" <= l."offset")""") \
    + _LATEST_RATINGS + """
SELECT userId, movieId, rating, timestamps FROM latest
UNION ALL
SELECT r.userId, r.movieId, r.rating, r.timestamps FROM rating_table r
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.userId = r.userId AND l.movieId = r.movieId)
"""

RATING_OVERWRITES_SQL = DECODED_RATINGS_SQL + _LATEST_RATINGS + """
SELECT r.userId, r.movieId, r.rating AS stored_rating, l.rating AS new_rating,
       r.timestamps AS stored_time, l.timestamps AS new_time
FROM rating_table r JOIN latest l ON r.userId = l.userId AND r.movieId = l.movieId
"""

MOVIE_GENRE_CHANGES_SQL = DECODED_MOVIES_SQL + _LATEST_MOVIES + """
SELECT m.movieId, m.genres AS old_genres, l.genres AS new_genres
FROM movie_table m JOIN mlatest l ON m.movieId = l.movieId
WHERE m.genres IS DISTINCT FROM l.genres
"""


REPORT_CHANGES_AFTER_INGEST_SQL = f"""
WITH b AS ({report_over_sql("SELECT * FROM rating_table", "SELECT * FROM movie_table")}),
a AS ({report_over_sql(INGEST_RATINGS_SQL.strip(), INGEST_MOVIES_SQL.strip())}),
j AS (
  SELECT coalesce(b.genre, a.genre) AS genre, coalesce(b.day, a.day) AS day,
         coalesce(b.year_month, a.year_month) AS year_month,
         CASE WHEN b.genre IS NULL THEN 'added' WHEN a.genre IS NULL THEN 'removed'
              WHEN (b.one_star_count, b.two_star_count, b.three_star_count, b.four_star_count,
                    b.five_star_count) <> (a.one_star_count, a.two_star_count, a.three_star_count,
                    a.four_star_count, a.five_star_count) THEN 'changed' END AS change,
         b.one_star_count + b.two_star_count + b.three_star_count + b.four_star_count
           + b.five_star_count AS stars_before,
         a.one_star_count + a.two_star_count + a.three_star_count + a.four_star_count
           + a.five_star_count AS stars_after
  FROM b FULL OUTER JOIN a
    ON b.genre = a.genre AND b.year_month = a.year_month AND b.day = a.day
)
SELECT genre, day, year_month, change, stars_before, stars_after FROM j WHERE change IS NOT NULL
"""
