"""Similar movies, where a very active user's list is cut into pieces."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from ratingflow.operators import similar


def test_pieces_and_stretches_count_every_pair_once(spark, monkeypatch):
    r = random.Random(5)
    rows = [(user, movie) for user in range(30) for movie in r.sample(range(10**12, 10**12 + 90), r.choice([1, 5, 90 if user < 2 else 20]))]
    want = Counter(pair for user in range(30) for pair in combinations(sorted(m for u, m in rows if u == user), 2))
    raters = spark.createDataFrame(rows, "userId long, movieId long").repartition(3)
    monkeypatch.setattr(similar, "PIECE", 7)
    assert {(a, b): n for a, b, n in similar.common_raters(raters).collect()} == dict(want)


def test_pairs_are_counted_in_stretches(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(similar, "PAIRS", 4)
    batch = pa.RecordBatch.from_pydict({"one": [[3, 1, 2], [5], [1, 2], [1, 3]], "two": pa.array([None, None, [4], None], pa.list_(pa.int64()))})
    found: Counter = Counter()
    parts = list(similar._count_pairs(iter([batch])))
    for part in parts:
        for row in part.to_pylist():
            found[row["movieId"], row["other"]] += row["common"]
    assert len(parts) == 2
    assert found == {(1, 3): 2, (2, 3): 1, (1, 2): 1, (1, 4): 1, (2, 4): 1}


def test_more_pairs_are_dealt_out_to_more_tasks(spark, monkeypatch):
    raters = spark.createDataFrame([(user, movie) for user in range(20) for movie in range(user, user + 10)], "userId long, movieId long")
    monkeypatch.setattr(similar, "TASK_PAIRS", 50)
    counts = similar.common_raters(raters)
    assert counts.rdd.getNumPartitions() == 20 * 55 // 50
    assert counts.agg({"common": "sum"}).first()[0] == 20 * 45
