"""Decoding and validation of delivered messages, and publishing round trips."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from ratingflow.operators import messages as M
from ratingflow.operators import publish

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _log(spark, rows):
    data = [(topic, value, 0, i, T0) for i, (topic, value) in enumerate(rows)]
    return spark.createDataFrame(
        data, "topic string, value string, partition int, offset long, timestamp timestamp")


CASES = [
    ("rating", '{"userId":"1","movieId":"1","rating":4.0,"timestamps":"1579089600"}', True),
    ("rating", '{"userId":1,"movieId":1,"rating":4,"timestamps":1579089600}', True),
    ("rating", '{"userId":"1","movieId":"1","rating":"4.5","timestamps":"1579089600"}', True),
    ("movies", '{"genres":"Comedy","title":"Baker\'s","movieId":"2","extra":1}', True),
    ("rating", '{"userId":"x","movieId":"1","rating":4.0,"timestamps":"1579089600"}', False),
    ("rating", '{"userId":" 1","movieId":"1","rating":4.0,"timestamps":"1579089600"}', False),
    ("rating", '{"userId":"1","movieId":"1","rating":4.0}', False),
    ("rating", '{"userId":"1","movieId":"1","rating":null,"timestamps":"1"}', False),
    ("rating", '{"userId":1.5,"movieId":"1","rating":4.0,"timestamps":"1"}', False),
    ("rating", '{"userId":"1","movieId":"1","rating":"four","timestamps":"1"}', False),
    ("rating", '{"userId":"99999999999999999999","movieId":"1","rating":1,"timestamps":"1"}',
     False),
    ("rating", '{"userId":"1","movieId":"1","rating":4.0,"timest', False),
    ("rating", '{"userId":"1","movieId":"1","rating":4.0,"timestamps":"1"} more', False),
    ("rating", '{"userId":"1","movieId":"1","rating":4.0,"timestamps":"1"}{"userId":"1"}', False),
    ("rating", '{"userId":"1","movieId":"1","rating":4.0,"timestamps":"1"},"end"', False),
    ("rating", '{"userId":"1\\n","movieId":"1","rating":4.0,"timestamps":"1"}', False),
    ("rating", '{"userId":"1","movieId":"1","rating":"+4","timestamps":"1"}', False),
    ("rating", '{"userId":"1","movieId":"1","rating":".5","timestamps":"1"}', False),
    ("rating", "{bad", False),
    ("rating", "[]", False),
    ("rating", "null", False),
    ("rating", "", False),
    ("rating", None, False),
    ("movies", '{"movieId":"7","title":["a"],"genres":"Drama"}', False),
    ("movies", '{"movieId":"m7","title":"a","genres":"Drama"}', False),
    ("other", "{}", False),
    ("Rating", '{"userId":"1","movieId":"1","rating":4.0,"timestamps":"1579089600"}', False),
]


def test_each_case_is_accepted_or_rejected(spark):
    log = _log(spark, [(t, v) for t, v, _ in CASES])
    accepted = {r.offset for r in M.decode_ratings(log).collect()} | \
               {r.offset for r in M.decode_movies(log).collect()}
    rejected = {r.offset for r in M.rejects(log).collect()}
    for i, (topic, value, ok) in enumerate(CASES):
        assert (i in accepted) == ok, (topic, value)
        assert (i in rejected) == (not ok), (topic, value)


def test_times_after_year_9999_are_accepted(spark):
    """Epoch milliseconds in place of seconds still make a timestamp."""
    value = '{"userId":"1","movieId":"1","rating":4.0,"timestamps":"1579089600000"}'
    seconds = M.decode_ratings(_log(spark, [("rating", value)])).selectExpr("unix_seconds(timestamps) AS s")
    assert [r.s for r in seconds.collect()] == [1579089600000]


def test_decoded_values_and_types(spark):
    log = _log(spark, [(t, v) for t, v, _ in CASES[:4]])
    rows = sorted(M.decode_ratings(log).collect(), key=lambda r: r.offset)
    assert [(r.userId, r.movieId, r.rating) for r in rows] == [(1, 1, 4.0), (1, 1, 4.0),
                                                               (1, 1, 4.5)]
    assert rows[0].timestamps == dt.datetime(2020, 1, 15, 12, 0)
    movie = M.decode_movies(log).collect()[0]
    assert (movie.movieId, movie.title, movie.genres) == (2, "Baker's", "Comedy")


def test_replays_count_once(spark):
    value = CASES[0][1]
    data = [("rating", value, 0, 5, T0), ("rating", value, 0, 5, T0)]
    log = spark.createDataFrame(
        data, "topic string, value string, partition int, offset long, timestamp timestamp")
    assert M.decode_ratings(log).count() == 1


# Made-up movie text for the test: quotes, commas, apostrophes and non-Latin letters.
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), texts, texts), min_size=1, max_size=8))
def test_movie_publish_then_decode_is_identity(spark, rows):
    lines = spark.createDataFrame([(str(i), t, g) for i, t, g in rows],
                                  "movieId string, title string, genres string")
    messages = publish.movie_messages(lines)
    log = messages.selectExpr("topic", "value", "0 AS partition",
                              "monotonically_increasing_id() AS offset",
                              "timestamp'2024-01-01 00:00:00' AS timestamp")
    got = sorted((r.movieId, r.title, r.genres) for r in M.decode_movies(log).collect())
    assert got == sorted(rows)


def test_rating_publish_keeps_text_and_drops_bad_scores(spark):
    lines = spark.createDataFrame(
        [("1", "2", "4", "1579089600"), ("1", "2", "four", "1"), (None, "3", "-1", "x"),
         ("1", "2", "NaN", "1")],
        "userId string, movieId string, rating string, timestamps string")
    values = [json.loads(r.value) for r in publish.rating_messages(lines).collect()]
    assert sorted(values, key=str) == sorted([
        {"userId": "1", "movieId": "2", "rating": 4.0, "timestamps": "1579089600"},
        {"userId": "", "movieId": "3", "rating": -1.0, "timestamps": "x"}], key=str)
