"""The stages of the corpus pipeline.  All texts here are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from corpus_pipeline import cut_repeated_passages, drop_benchmark_leaks, drop_near_duplicates, drop_toxic

SCHEMA = "doc_id int, text string, lang string, source string, n_chars int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, " ".join(words(rng, 50)))], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(k, 1, int(k % 8 == 0)) for k in range(100, 700)]
    spark.createDataFrame(labels, "doc_id int, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "en", "x", len(t or "")) for k, t in texts], SCHEMA).repartition(3)


def kept(df) -> list:
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_near_duplicates_leave_one_document(spark, folder):
    rng = random.Random(1)
    base = words(rng, 100)
    near = " ".join([*base[:50], "changed", *base[51:]])
    texts = [(1, " ".join(base)), (2, near), (3, " ".join(base)), (3, " ".join(base)), (4, None), (5, ""), (6, " ".join(words(rng, 80)))]
    assert kept(drop_near_duplicates(spark, frame(spark, texts), folder)) == sorted([texts[0], *texts[4:]], key=str)
    assert kept(drop_near_duplicates(spark, frame(spark, []), folder)) == []


def test_repeated_passages_stay_in_one_document(spark, folder):
    rng = random.Random(2)
    passage, own = words(rng, 60), [words(rng, 40) for _ in range(3)]
    texts = [(k, " ".join([*o, *passage, f"end{k}"])) for k, o in enumerate(own)] + [(7, None), (8, "short")]
    found = dict(kept(cut_repeated_passages(spark, frame(spark, texts), folder)))
    assert {k: t and t.split() for k, t in found.items()} == {
        0: texts[0][1].split(), 1: [*own[1], "end1"], 2: [*own[2], "end2"], 7: None, 8: ["short"]}


def test_benchmark_leaks_go(spark, folder):
    rng = random.Random(3)
    item = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).first().text
    texts = [(1, " ".join([*words(rng, 30), item, *words(rng, 30)])), (2, " ".join(words(rng, 90))), (3, None), (4, "")]
    assert kept(drop_benchmark_leaks(spark, frame(spark, texts), folder)) == sorted(texts[1:], key=str)


def test_toxic_documents_go(spark, folder):
    rng = random.Random(4)
    texts = [(k, " ".join([*rng.choices(["vilex", "grobu", "nastor"], k=3 * (k % 8 == 0)), *words(rng, rng.randint(20, 200))]))
             for k in range(100, 1000)]
    left = {k for k, _ in kept(drop_toxic(spark, frame(spark, [*texts, (1, None)]), folder))}
    later = range(700, 1000)
    assert 1 in left and sum((k in left) == (k % 8 != 0) for k in later) >= 290
