"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed hashes some of the words in a span and ignores the others, by fixed
masks.  A passage with replaced words still shares seeds with its original
wherever the replaced ones fall on ignored places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.tables import stored

#: Places of a span that count.
MASKS = ("11011101", "10110111")
#: Words of a span.  Any run of so many words that a text shares with an item gives a seed.
SPAN = len(MASKS[0])
#: Words of a quotation that may be replaced.
REPLACED = 2
#: Seeds of benchmark items that are sent to every executor at once, some 30 MB.
MOST_SEEDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(words: Column) -> Column:
    """Seeds of each span of ``words``: where it begins, from 0, and the hash by each mask."""
    def at(k: Column) -> Column:
        return F.struct(k.alias("place"), *(
            F.xxhash64(F.lit(n), *(F.get(words, k + o) for o, used in enumerate(mask) if used == "1"))
            .alias(f"seed_{n}") for n, mask in enumerate(MASKS)))

    n = F.size(words) - SPAN
    return F.when(n >= 0, F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(0))), at))


def _seeded(rows: DataFrame, *keys: str) -> DataFrame:
    spans = rows.select(*keys, F.inline(seeds(F.col("words"))))
    return spans.select(*keys, "place", F.explode(F.array(*(f"seed_{n}" for n in range(len(MASKS))))).alias("seed"))


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text",
                 least_share: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item or quote from it, one row per pair.

    Columns: the document's and the item's id, ``text_hash``, ``first_word``
    (where the item would begin in the document, from 0), ``n_equal`` (words
    of the item that stand in their places, over all alignments that share a
    seed) and ``n_words`` of the item.  A pair counts if ``SPAN`` words stand in
    their places with at most ``REPLACED`` others between them, however long
    the item is, so the rest of an item whose other parts were cut out of the
    document is found too.  It also counts from ``least_share`` of the item's
    words, which finds whole items with many replaced ones.

    Words are runs without ASCII blanks, in lower case.  Null and empty texts
    and items of fewer than ``SPAN`` words match nothing.  Items that repeat
    id and text are one, and so are equal documents until the last step, where
    each row gets its own result.  Seeds of the benchmark are sent to every
    executor in blocks of ``MOST_SEEDS``, so documents are never shuffled to
    find a seed.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(text_column).alias("text_hash"))
    items = stored(
        benchmark.select(F.col(item_column).alias("item"), word_hashes(F.col(item_text_column)).alias("words"))
        .where(F.size("words") >= SPAN).dropDuplicates()
        .withColumn("entry", F.xxhash64("item", "words")), "benchmark")
    wanted = stored(_seeded(items, "entry").withColumnRenamed("place", "item_place"), "benchmark-seeds")
    blocks = 1 + wanted.count() // MOST_SEEDS
    spans = _seeded(texts.select("text_hash", word_hashes(F.col("text")).alias("words")), "text_hash")
    hits = reduce(DataFrame.union, (
        spans.join(F.broadcast(wanted.where(F.pmod("seed", F.lit(blocks)) == k)), "seed")
        .select("text_hash", "entry", (F.col("place") - F.col("item_place")).alias("shift"))
        for k in range(blocks)))
    hits = stored(hits.distinct(), "seed-hits")

    found = (texts.join(hits.select("text_hash").distinct(), "text_hash")
             .select("id", "text_hash", word_hashes(F.col("text")).alias("words")))
    aligned = hits.join(items.withColumnRenamed("words", "item_words"), "entry")
    equal = F.col("equal")
    quoted = F.exists(equal, lambda k: F.size(F.filter(
        equal, lambda other: (other >= k) & (other < k + SPAN + REPLACED))) >= SPAN)
    pairs = (aligned.join(stored(found, "seeded-documents"), "text_hash")
             .select("id", "text_hash", "entry", "item", F.size("item_words").alias("n_words"), "shift",
                     F.filter(F.sequence(F.lit(0), F.size("item_words") - 1),
                              lambda k: (k + F.col("shift") >= 0)
                              & F.get("words", F.greatest(k + F.col("shift"), F.lit(0)))
                              .eqNullSafe(F.get("item_words", k))).alias("equal"))
             .groupBy("id", "text_hash", "entry", "item", "n_words")
             .agg(F.max(F.struct(F.size("equal"), -F.col("shift"))).alias("best"),
                  F.size(F.array_distinct(F.flatten(F.collect_set("equal")))).alias("n_equal"),
                  F.max(quoted).alias("quoted")))
    return pairs.where(F.col("quoted") | (F.col("n_equal") >= least_share * F.col("n_words"))).select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), "text_hash",
        F.greatest(-F.col("best.col2"), F.lit(0)).alias("first_word"), "n_equal", "n_words")
