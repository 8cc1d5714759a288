"""The star report on hand-written rows with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ratingflow.operators import report
from ratingflow.operators.upsert import latest_by_key
from ratingflow.schemas import REPORT
from ratingflow.sources import tables

MOVIES = [
    (1, "Paper Harbor (1995)", "Adventure|Comedy"),
    (2, "Baker's Dozen, The (2001)", "Comedy"),
    (3, 'Say "Hello", Moon (2010)', "(no genres listed)"),
    (4, "Été Bleu (1998)", "Children's|Drama"),
    (5, "Never Rated (2020)", "Horror"),
]

# (userId, movieId, rating, epoch seconds), in arrival order.
RATINGS = [
    (1, 1, 2.0, 1572566400),
    (1, 1, 4.0, 1579089600),
    (2, 1, 4.5, 1579132799),
    (3, 1, 5.0, 1579132800),
    (1, 2, 1.5, 1579089600),
    (2, 2, 3.0, 1579089600),
    (1, 3, 0.5, 1579089600),
    (2, 4, 2.5, 1577836799),
    (3, 99, 5.0, 1579089600),
    (3, 2, 3.5, 1582934400),
]

EXPECTED_SORTED = [
    ("Children's", 0, 1, 0, 0, 0, 31, 122019),
    ("Drama", 0, 1, 0, 0, 0, 31, 122019),
    ("(no genres listed)", 0, 0, 0, 0, 0, 15, 12020),
    ("Adventure", 0, 0, 0, 2, 0, 15, 12020),
    ("Comedy", 1, 0, 1, 2, 0, 15, 12020),
    ("Adventure", 0, 0, 0, 0, 1, 16, 12020),
    ("Comedy", 0, 0, 0, 0, 1, 16, 12020),
    ("Comedy", 0, 0, 1, 0, 0, 29, 22020),
]


def _movies(spark):
    return spark.createDataFrame(MOVIES, "movieId long, title string, genres string")


def _versions(spark):
    rows = [(u, m, r, dt.datetime.fromtimestamp(s, dt.timezone.utc), i)
            for i, (u, m, r, s) in enumerate(RATINGS)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, "
                                     "timestamps timestamp, offset long")
    return df.withColumn("arrival", F.lit(None).cast("timestamp")).withColumn(
        "partition", F.lit(0))


def _latest(spark):
    return latest_by_key(_versions(spark), ["userId", "movieId"], ["rating", "timestamps"])


def test_golden_report_in_display_order(spark):
    got = report.genre_stars_by_day(_latest(spark), _movies(spark), sort=True)
    assert [(f.name, f.dataType) for f in got.schema] == \
        [(f.name, f.dataType) for f in REPORT]
    assert [tuple(r) for r in got.collect()] == EXPECTED_SORTED


def test_broadcast_and_shuffle_plans_agree(spark):
    fast = report.genre_stars_by_day(_latest(spark), _movies(spark))
    slow = report.genre_stars_by_day(_latest(spark), _movies(spark), max_broadcast_rows=0)
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))


def test_two_stage_and_fused_forms_agree(spark):
    ratings, movies = _latest(spark), _movies(spark)
    long_form = report.count_by_genre_day_star(ratings, movies)
    two_stage = report.shape_report(report.star_histogram(long_form))
    fused = report.genre_stars_by_day(ratings, movies)
    assert sorted(map(tuple, two_stage.collect())) == sorted(map(tuple, fused.collect()))


def test_tokens_kept_as_is(spark):
    movies = spark.createDataFrame(
        [(1, "a", "Drama|"), (2, "b", ""), (3, "c", "Drama|Drama"), (4, "d", None),
         (5, "e", " drama|Drama")],
        "movieId long, title string, genres string")
    tokens = sorted((r.movieId, r.genre) for r in report.genre_tokens(movies).collect())
    assert tokens == [(1, ""), (1, "Drama"), (2, ""), (3, "Drama"), (3, "Drama"),
                      (5, " drama"), (5, "Drama")]


def test_null_times_drop_and_odd_scores_count_nowhere(spark):
    t = dt.datetime(2020, 1, 15, 12, tzinfo=dt.timezone.utc)
    ratings = spark.createDataFrame(
        [(1, 1, 0.5, t), (2, 1, None, t), (3, 1, 6.0, t), (4, 1, 5.0, None),
         (5, 1, float("nan"), t)],
        "userId long, movieId long, rating double, timestamps timestamp")
    movies = spark.createDataFrame([(1, "x", "Drama")], "movieId long, title string, genres string")
    rows = [tuple(r) for r in report.genre_stars_by_day(ratings, movies).collect()]
    assert rows == [("Drama", 0, 0, 0, 0, 0, 15, 12020)]
    zero = [tuple(r) for r in report.zero_rows(ratings, movies).collect()]
    assert zero == [("Drama", 15, 12020, 4)]


def test_days_in_a_zone_follow_daylight_saving(spark):
    # 03:30 UTC is still the previous day in New York in both winter and summer.
    winter = dt.datetime(2020, 1, 15, 3, 30, tzinfo=dt.timezone.utc)
    summer = dt.datetime(2020, 7, 15, 3, 30, tzinfo=dt.timezone.utc)
    ratings = spark.createDataFrame([(1, 1, 4.0, winter), (2, 1, 4.0, summer)],
                                    "userId long, movieId long, rating double, timestamps timestamp")
    movies = spark.createDataFrame([(1, "x", "Drama")], "movieId long, title string, genres string")
    got = sorted((r.day, r.year_month) for r in
                 report.genre_stars_by_day(ratings, movies, zone="America/New_York").collect())
    assert got == [(14, 12020), (14, 72020)]


def test_long_counts_are_the_same_without_a_broadcast(spark, sf0001):
    ratings, movies = tables.rating_table(spark, sf0001), tables.movie_table(spark, sf0001)
    found = [sorted(map(tuple, report.count_by_genre_day_star(ratings, movies, max_broadcast_rows=most).collect()), key=str)
             for most in (1_000_000, 0)]
    assert found[0] == found[1]
