"""Sharding, components and near-duplicate vectors, against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingflow.llm import near_vectors as vectors
from ratingflow.llm import sharding
from ratingflow.llm.components import components


def test_components_of_a_chain_a_star_and_repeats(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (100, 101), (None, 3), (500, 500)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}}


@pytest.mark.parametrize("chunk", [50, 1_000_000])
def test_shards_are_even_and_gapless(spark, monkeypatch, chunk):
    monkeypatch.setattr(sharding, "CHUNK", chunk)
    rows = spark.range(1003).select((F.col("id") % 50).alias("key"), F.lit(None).cast("string").alias("slot"),
                                    F.col("id").alias("number")).repartition(4)
    got = sharding.shuffled_shards(rows, 7).collect()
    assert sorted(r.number for r in got) == list(range(1003))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [143] * 5 + [144] * 2
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.shuffled_shards(rows.limit(0), 7).count() == 0


def test_draws_follow_the_hypergeometric_distribution(spark):
    drawn = spark.range(20_000).select(sharding.hypergeometric(
        F.lit(1000), F.lit(300), F.lit(100), sharding._uniform(F.col("id"))).alias("n")).toArrow().column("n").to_numpy()
    real = np.random.default_rng(1).hypergeometric(300, 700, 100, 200_000)
    assert max(abs((drawn <= k).mean() - (real <= k).mean()) for k in range(15, 46)) < 0.02


@pytest.mark.parametrize("per_list, block", [(4096, 2048), (20, 16)])
def test_near_vectors_match_all_pairs(spark, monkeypatch, per_list, block):
    """Also with small lists and tiles, so that links cross their borders."""
    monkeypatch.setattr(vectors, "PER_LIST", per_list)
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    near = np.concatenate([base[k % 40] + rng.standard_normal(16) * 0.13 for k in range(300)]).reshape(-1, 16)
    rows = [(k, [float(x) for x in v], k % 3) for k, v in enumerate(near)]
    rows += [(1000, rows[0][1], 0), (1001, rows[0][1], 1), (1002, None, 0), (1003, [0.0] * 16, 0), (1004, rows[0][1], None),
             (1005, [float("nan")] * 16, 0), (1006, [1.0, 2.0], 0), (None, rows[3][1], 0), (1007, [None] * 16, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = [len(r[1] or []) == 16 and None not in r[1] and 0 < np.abs(r[1]).sum() < np.inf and r[2] is not None for r in rows]
    x = np.array([np.array(r[1]) / np.linalg.norm(r[1]) if ok else np.zeros(16) for r, ok in zip(rows, usable)])
    label = np.array([-1 if r[2] is None else r[2] for r in rows])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    low = vectors._lowest_linked(len(rows), *np.nonzero(linked))
    want = Counter()
    for k, r in enumerate(rows):
        ids = [rows[j][0] for j in np.flatnonzero(low == low[k]) if rows[j][0] is not None]
        component = min(ids, default=None)
        want[r[0], int(linked[k].sum()), component, r[0] == component] += 1
    assert Counter(map(tuple, vectors.near_vectors(table).collect())) == want
    assert vectors.near_vectors(table.limit(0)).count() == 0
