"""CSV typing and quarantine, publishing to a log, estimates and audits."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from conftest import data_root
from ratingflow.operators import audit, csvload
from ratingflow.operators import messages as M
from ratingflow.plans import files, log, stored
from ratingflow.session import fresh_path
from ratingflow.sources import tables

RATING_LINES = "userId string, movieId string, rating string, timestamps string"


def test_rating_lines_typed_or_rejected(spark):
    lines = spark.createDataFrame([
        ("1", "2", "4", "1579089600"),        # no decimals
        (" 3", "4 ", "6.0", "1"),             # blanks around ids, score out of range
        ("5", "6", "-1", "0"),
        ("x", "1", "4.0", "1"),
        ("1", "tt0", "4.0", "1"),
        ("1", "1", "NaN", "1"),
        ("1", "1", "four", "1"),
        ("1", "1", "4,5", "1"),
        ("1", "1", "", "1"),
        ("1", "1", "4.0", "1.5e9"),
        ("1", "1", "4.0", "2020-01-15"),
        (None, "1", "4.0", "1"),
        ("99999999999999999999", "1", "4.0", "1"),
    ], RATING_LINES)
    typed = sorted(tuple(r)[:3] for r in csvload.ratings_typed(lines).collect())
    assert typed == [(1, 2, 4.0), (3, 4, 6.0), (5, 6, -1.0)]
    rejects = csvload.rating_rejects(lines).collect()
    assert len(rejects) == 10 and all(r.reason for r in rejects)
    assert any(r.userId is None for r in rejects)


def test_valid_and_invalid_lines_are_all_lines(spark):
    folder = os.path.join(data_root(), "odd")
    lines = tables.rating_lines(spark, folder)
    assert (files.ratings_from_csv_typed(spark, folder).count()
            + files.csv_rating_rejects(spark, folder).count()) == lines.count()


def test_accepted_and_rejected_messages_cover_every_position(spark):
    folder = os.path.join(data_root(), "odd")
    log_df = tables.message_log(spark, folder)
    positions = log_df.select("topic", "partition", "offset").distinct().count()
    accepted = (M.decode_ratings(log_df).count() + M.decode_movies(log_df).count())
    rejected = log.message_rejects(spark, folder)
    assert accepted + rejected.count() == positions
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_published_log_has_unique_positions_and_decodes_back(spark):
    folder = os.path.join(data_root(), "sf0.001")
    published = files.publish_to_partitioned_log(spark, folder)
    assert published.count() == published.select("topic", "partition", "offset").distinct().count()
    assert published.where(~F.col("partition").between(0, 2)).count() == 0
    movie_lines = tables.movie_lines(spark, folder).count()
    assert M.decode_movies(published).count() + M.rejects(published).where(
        F.col("topic") == "movies").count() == movie_lines


def test_appended_offsets_have_no_gaps(spark):
    path = fresh_path(spark, "test-log")
    both = spark.range(0, 1000, 1, 7).select(
        F.when(F.col("id") % 3 == 0, "movies").otherwise("rating").alias("topic"),
        F.col("id").cast("string").alias("value"))
    files.append_to_log(spark, both, path)
    files.append_to_log(spark, both, path, existing=True)
    log_df = spark.read.parquet(path)
    assert log_df.count() == log_df.select("topic", "partition", "offset").distinct().count() == 2000
    assert audit.offset_gaps(log_df).isEmpty()
    assert {r[0] for r in log_df.groupBy("topic", "partition").agg(F.min("offset")).select("min(offset)").collect()} == {0}


def test_rating_messages_parse_back_to_their_lines(spark):
    folder = os.path.join(data_root(), "odd")
    lines = tables.rating_lines(spark, folder)
    messages = files.publish_rating_messages(spark, folder)
    parsed = messages.select(F.from_json("value", "userId string, movieId string, "
                                                  "rating double, timestamps string").alias("p"))
    keys = parsed.select("p.userId", "p.movieId", "p.timestamps")
    expected = (lines.where(csvload.decimal_from_text("rating").isNotNull())
                .select(*[F.coalesce(F.col(c), F.lit("")).alias(c)
                          for c in ["userId", "movieId", "timestamps"]]))
    assert keys.exceptAll(expected).isEmpty() and expected.exceptAll(keys).isEmpty()


def test_distinct_rater_estimates_within_ten_percent(spark):
    folder = os.path.join(data_root(), "sf0.01")
    est = stored.approx_distinct_raters_by_genre_day(spark, folder)
    ratings, movies = tables.rating_table(spark, folder), tables.movie_table(spark, folder)
    from ratingflow.operators.report import genre_tokens
    from ratingflow.functions.timekeys import day_of_month, utc_date, year_month_key
    exact = (ratings.where(F.col("timestamps").isNotNull())
             .join(genre_tokens(movies), "movieId")
             .groupBy("genre", utc_date("timestamps").alias("d"))
             .agg(F.countDistinct("userId").alias("exact"))
             .select("genre", day_of_month("d").alias("day"),
                     year_month_key("d").alias("year_month"), "exact"))
    joined = est.join(exact, ["genre", "day", "year_month"], "full_outer")
    assert joined.where(F.col("raters").isNull() | F.col("exact").isNull()).count() == 0
    assert joined.where(F.abs(F.col("raters") - F.col("exact")) > 0.1 * F.col("exact")).count() == 0


def test_month_report_equals_filtered_report(spark):
    folder = os.path.join(data_root(), "odd")
    full = stored.genre_stars_by_day(spark, folder)
    key = full.groupBy("year_month").count().orderBy(F.desc("count")).first().year_month
    month = stored.report_for_month(spark, folder, key)
    want = full.where(F.col("year_month") == key)
    assert month.exceptAll(want).isEmpty() and want.exceptAll(month).isEmpty()


def test_report_sorted_is_in_date_then_genre_order(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = stored.report_sorted(spark, folder).collect()
    keys = [((r.year_month % 10000, r.year_month // 10000, r.day), r.genre.encode()) for r in rows]
    assert keys == sorted(keys)


def test_json_resume_text_parses(spark):
    folder = os.path.join(data_root(), "sf0.01")
    from ratingflow.plans import ingest
    text = ingest.resume_positions_json(spark, folder).collect()[0].starting_offsets
    positions = {(r.topic, r.partition): r.start_offset
                 for r in ingest.resume_positions(spark, folder).collect()}
    parsed = json.loads(text)
    assert {(t, int(p)): v for t, ps in parsed.items() for p, v in ps.items()} == positions


def test_report_write_replaces_every_month(spark):
    import uuid
    from ratingflow.schemas import REPORT
    from ratingflow.session import shared_folder
    path = f"{shared_folder(spark)}/test-report-{uuid.uuid4().hex[:8]}"
    both = spark.createDataFrame([("Drama", 1, 0, 0, 0, 0, 15, 12020),
                                  ("Drama", 0, 1, 0, 0, 0, 31, 122019)], REPORT)
    local = path.removeprefix("file:")

    def months():
        return sorted(n for n in os.listdir(local) if n.startswith("year_month="))

    stored.write_report(both, path)
    assert months() == ["year_month=12020", "year_month=122019"]
    one = spark.createDataFrame([("Comedy", 0, 0, 1, 0, 0, 16, 12020)], REPORT)
    stored.write_report(one, path)
    assert [tuple(r) for r in stored.read_report(spark, path).collect()] == \
        [("Comedy", 0, 0, 1, 0, 0, 16, 12020)]
    assert months() == ["year_month=12020"]


def test_reject_counts_add_up_to_the_rejects(spark):
    folder = os.path.join(data_root(), "odd")
    rejected = log.message_rejects(spark, folder)
    counts = log.reject_counts_by_reason(spark, folder)
    per_topic = {r.topic: r.n for r in counts.groupBy("topic").agg(F.sum("messages").alias("n"))
                 .collect()}
    brute = {r.topic: r["count"] for r in rejected.groupBy("topic").count().collect()}
    assert per_topic == brute
    assert counts.where(F.col("reason").isNull()).count() == 0
