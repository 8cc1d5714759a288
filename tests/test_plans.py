"""Physical plans: shuffles, broadcasts, pushed filters and no Python in tasks."""

from __future__ import annotations

import datetime as dt
import json
import os

from conftest import data_root
from ratingflow import schemas
from ratingflow.plans import files, ingest, log, stored


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_root(), "sf0.01")


def test_flagship_has_one_shuffle_and_a_broadcast(spark):
    plan = _plan(stored.genre_stars_by_day(spark, _folder()))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_flagship_reads_only_needed_columns(spark):
    plan = _plan(stored.genre_stars_by_day(spark, _folder()))
    assert "ReadSchema: struct<movieId:bigint,rating:double,timestamps:timestamp>" in plan
    assert "userId" not in plan.split("ReadSchema: struct<movieId:bigint,rating")[1][:60]


def test_month_filter_reaches_the_scan(spark):
    plan = _plan(stored.report_for_month(spark, _folder(), 62015))
    assert "GreaterThanOrEqual(timestamps" in plan and "LessThan(timestamps" in plan


def test_no_python_evaluation_anywhere(spark):
    folder = _folder()
    for df in (log.decode_rating_messages(spark, folder),
               files.ratings_from_csv_typed(spark, folder),
               log.genre_stars_by_day_from_log(spark, folder)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_decoding_parses_each_message_once(spark):
    plan = _plan(log.decode_rating_messages(spark, _folder()))
    assert plan.count("parseJson") == 1


def test_report_changes_decode_each_message_once(spark, tmp_path):
    day = lambda n: dt.datetime(2020, 1, n, tzinfo=dt.timezone.utc)
    seconds = lambda n: int(day(n).timestamp())
    rating = lambda user, movie, score, n: ("rating", json.dumps({"userId": user, "movieId": movie, "rating": score, "timestamps": seconds(n)}))
    # Made up for this test: a re-rating that comes twice, broken and empty messages, and a movie without a stored row.
    sent = [rating(1, 1, 5.0, 2), rating(1, 1, 5.0, 2), rating(4, 3, 2.0, 4), ("rating", "{bad"), ("rating", None), ("tags", "{}"),
            ("movies", json.dumps({"movieId": 3, "title": "New", "genres": "Drama"}))]
    positions = [0, 0, 1, 2, 3, 4, 5]
    for name, rows, schema in (
            ("rating_table", [(1, 1, 4.0, day(1)), (2, 1, 3.0, day(3)), (3, 2, None, None)], schemas.RATINGS),
            ("movie_table", [(1, "One", "Horror|"), (2, None, None)], schemas.MOVIES),
            ("message_log", [(topic, value, 0, at, day(5)) for (topic, value), at in zip(sent, positions)], schemas.ENVELOPE)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    changes = ingest.report_changes_after_ingest(spark, str(tmp_path))
    assert "parseJson" not in _plan(changes)
    assert sorted(tuple(r) for r in changes.collect()) == [
        ("", 1, 12020, "removed", 1, None), ("", 2, 12020, "added", None, 1), ("Drama", 4, 12020, "added", None, 1),
        ("Horror", 1, 12020, "removed", 1, None), ("Horror", 2, 12020, "added", None, 1)]
