"""Movies with the same raters: for each movie, those whose raters overlap most with its own.

Every pair of movies that one user rated counts once for that user.  The pairs
are counted inside the tasks, a stretch of users at a time, so what is shuffled
are counts per pair of movies and not pairs per user.  The movies of a very
active user are cut into pieces first, and each two pieces are counted
wherever there is room, so no task has to pair them all.  The number of tasks
follows the number of pairs, so that what a task sorts does not grow with the
ratings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.operators.joins import fits_broadcast, join_checked

#: Movies to a piece of one user's list, about.
PIECE = 1000
#: Pairs that a task counts together.
PAIRS = 4_000_000
#: Pairs that a task gets to sort or add up, about.
TASK_PAIRS = 1_000_000


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pairs between the two lists of each row; within one list if the second is null."""
    low: list[np.ndarray] = []
    high: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        movies, place = np.unique(np.concatenate([*low, *high]), return_inverse=True)
        first, second = place.reshape(2, -1)
        pairs, common = np.unique(first * len(movies) + second, return_counts=True)
        return pa.RecordBatch.from_pydict({"movieId": movies[pairs // max(1, len(movies))],
                                           "other": movies[pairs % max(1, len(movies))], "common": common})

    size = 0
    for batch in batches:
        for one, two in zip(batch.column("one"), batch.column("two")):
            a = one.values.to_numpy()
            if two.is_valid:
                b = two.values.to_numpy()
                first, second = np.repeat(a, len(b)), np.tile(b, len(a))
            else:
                first, second = (a[k] for k in np.triu_indices(len(a), 1))
            low.append(np.minimum(first, second))
            high.append(np.maximum(first, second))
            size += len(first)
            if size >= PAIRS:
                yield counted()
                low, high, size = [], [], 0
    if size:
        yield counted()


def tasks_for(raters: DataFrame) -> int:
    """Tasks among which the pairs of movies are dealt out: as many as the session has, or more where there are many pairs."""
    rated = raters.groupBy("userId").agg(F.count("*").cast("double").alias("n"))
    pairs = rated.agg(F.sum(F.col("n") * (F.col("n") + 1) / 2)).first()[0] or 0
    return max(int(raters.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / TASK_PAIRS))


def common_raters(raters: DataFrame, tasks: int | None = None) -> DataFrame:
    """Users in common for every two movies that share one: columns movieId, other (the greater id), common.

    ``raters`` holds each (userId, movieId) once.
    """
    tasks = tasks or tasks_for(raters)
    raters = raters.repartition(tasks, "userId")
    pieces = F.ceil(F.count("*").over(Window.partitionBy("userId")) / PIECE)
    lists = (raters.select("userId", "movieId", F.pmod(F.xxhash64("movieId"), pieces).alias("piece"))
             .groupBy("userId", "piece").agg(F.collect_list("movieId").alias("movies")))
    within = lists.select(F.col("movies").alias("one"), F.lit(None).cast("array<long>").alias("two"))
    left, right = (lists.select("userId", F.col("piece").alias(f"{n}_piece"), F.col("movies").alias(n)) for n in ("one", "two"))
    between = left.join(right, "userId").where("one_piece < two_piece").select("one", "two")
    # Pairs of pieces are much work in few rows, so they are dealt out evenly.
    slots = raters.sparkSession.sparkContext.defaultParallelism
    counts = within.unionByName(between.repartition(max(4 * slots, tasks))).mapInArrow(_count_pairs, "movieId long, other long, common long")
    return counts.repartition(tasks, "movieId", "other").groupBy("movieId", "other").agg(F.sum("common").alias("common"))


def similar_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For each known movie the ``k`` others of greatest similarity, if they share a rater.

    Similarity is the number of users who rated both, divided by the number
    of users who rated at least one of them; ties go to more users in common,
    then to the smaller id.
    """
    raters = join_checked(ratings.select("userId", "movieId"), movies.select("movieId"), "movieId", "left_semi")
    tasks = tasks_for(raters)
    rated = common_raters(raters, tasks)
    own = raters.groupBy("movieId").agg(F.count("*").alias("raters"))
    few = fits_broadcast(own)
    for movie, number in (("movieId", "raters"), ("other", "other_raters")):
        numbers = own.toDF(movie, number)
        rated = rated.join(F.broadcast(numbers), movie) if few else rated.repartition(tasks, movie).join(numbers, movie)
    similarity = F.col("common") / (F.col("raters") + F.col("other_raters") - F.col("common"))
    best = Window.partitionBy("movieId").orderBy(F.desc("similarity"), F.desc("common"), "other")
    way = lambda one, two: F.struct(F.col(one).alias("movieId"), F.col(two).alias("other"), "common", similarity.alias("similarity"))
    both = rated.select(F.inline(F.array(way("movieId", "other"), way("other", "movieId"))))
    ranked = (both.repartition(2 * tasks, "movieId")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    titles = movies.select(F.col("movieId").alias("other"), F.col("title").alias("similar_title"))
    return join_checked(ranked, titles, "other").select(
        "movieId", "rank", F.col("other").alias("similar_movie_id"), "similar_title",
        F.col("common").alias("common_raters"), "similarity")
