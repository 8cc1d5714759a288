"""Record and table layouts of the rating feed."""

from pyspark.sql import types as T

# A rating as published: ids and time are text, the score is a number.
PUBLISHED_RATING = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("movieId", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamps", T.StringType()),
])

# A movie as published: all text, genres joined by '|'.
PUBLISHED_MOVIE = T.StructType([
    T.StructField("movieId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

# One delivered message of the log (the Kafka column layout, value as text).
ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Keyed table of ratings, key (userId, movieId).
RATINGS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamps", T.TimestampType()),
])
RATING_KEY = ["userId", "movieId"]

# Keyed table of movies, key movieId.
MOVIES = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])
MOVIE_KEY = ["movieId"]

# Offset ledger: last processed offset per (topic, partition).
LEDGER = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
LEDGER_KEY = ["topic", "partition"]

STAR_COLUMNS = ["one_star_count", "two_star_count", "three_star_count",
                "four_star_count", "five_star_count"]

# The stored star report, one row per (genre, day of a month key).
REPORT = T.StructType(
    [T.StructField("genre", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in STAR_COLUMNS]
    + [T.StructField("day", T.IntegerType()),
       T.StructField("year_month", T.LongType())])

# Topics the ingest routes, and the partition count it assumes per topic.
RATING_TOPIC = "rating"
MOVIE_TOPIC = "movies"
ROUTED_TOPICS = [RATING_TOPIC, MOVIE_TOPIC]
DEFAULT_PARTITIONS = 3
