"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles.  Each set gets MinHash minima;
bands of them give candidate pairs, the low bits that are kept of each give an
estimate of the similarity, and pairs that pass it are compared on their full
sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.components import components
from ratingflow.llm.tables import stored
from ratingflow.llm.words import mix, words_of

#: 32 bands of 5 minima miss a pair of similarity 0.8 once in 300,000.
BANDS, ROWS = 32, 5
MINIMA = BANDS * ROWS
#: Low bits kept of each minimum, 16 minima to a 64-bit word.
BITS = 4
#: An estimate may fall short of the wanted similarity by so many standard deviations.
DEVIATIONS = 5

#: Minima of the longer signatures that crowded buckets are compared by.
FINE = 1024

_FACTORS = np.random.default_rng(7).integers(0, 1 << 32, FINE, np.uint32) | np.uint32(1)
_SPREAD = np.random.default_rng(8).integers(0, 1 << 63, MINIMA, np.uint64) | np.uint64(1)


def minima(shingles: np.ndarray, n: int = MINIMA) -> np.ndarray:
    """The first n MinHash minima of one set of 64-bit hashes."""
    low = np.full(n, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(values), 1024):
        np.minimum(low, (_FACTORS[:n, None] * values[None, k:k + 1024]).min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One key per band and row of minima; keys of different bands differ."""
    parts = (low.astype(np.uint64) + np.uint64(1)) * _SPREAD
    return mix(parts.reshape(len(low), BANDS, ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64)


def packed_bits(low: np.ndarray) -> np.ndarray:
    """The low bits of each row of minima, packed into 64-bit words."""
    per = 64 // BITS
    parts = (low & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(low), -1, per)
    return (parts << (np.arange(per, dtype=np.uint64) * np.uint64(BITS))).sum(
        axis=2, dtype=np.uint64).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]),
        pa.array(values.ravel()))


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, words in words_of(batch.column("text")):
            shingles, first = words.shingles(width)
            n = end - row
            size, key = np.zeros(n, np.int64), np.zeros(n, np.uint64)
            low = np.zeros((n, MINIMA), np.uint32)
            for k in range(n):
                if first[k] < first[k + 1]:
                    own = np.sort(shingles[first[k]:first[k + 1]])
                    own = own[np.concatenate([[True], own[1:] != own[:-1]])]
                    size[k], key[k], low[k] = len(own), mix(own + np.uint64(1)).sum(), minima(own)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(row, n) for c in ("id", "text_hash")),
                 pa.array(size), pa.array(mix(key + size.astype(np.uint64)).view(np.int64)),
                 _lists(band_keys(low)), _lists(packed_bits(low))],
                names=["id", "text_hash", "n_shingles", "node", "bands", "bits"])


def _fine_bits(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The low bits of FINE minima of each text."""
    for batch in batches:
        for row, end, words in words_of(batch.column("text")):
            shingles, first = words.shingles(width)
            low = np.stack([minima(shingles[first[k]:first[k + 1]], FINE) for k in range(end - row)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(row, end - row), _lists(packed_bits(low))], names=["node", "fine"])


def _same_enough(batches: Iterator[pa.RecordBatch], width: int,
                 percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar enough."""
    for batch in batches:
        sets = []
        for side in ("text_a", "text_b"):
            sets.append([np.unique(shingles[first[k]:first[k + 1]])
                         for _, _, words in words_of(batch.column(side))
                         for shingles, first in [words.shingles(width)]
                         for k in range(len(first) - 1)])
        keep = []
        for one, other in zip(*sets, strict=True):
            both = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(100 * both >= percent * (len(one) + len(other) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def estimate(bits_a: Column, bits_b: Column, n: int = MINIMA) -> Column:
    """Similarity of two sets from their packed low bits.

    Minima of different sets agree in their low bits by chance once in
    2**BITS cases, which the estimate takes off again.
    """
    ones = sum(1 << k for k in range(0, 64, BITS))
    ones = ones - (1 << 64) if ones >= 1 << 63 else ones

    def differing(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        for step in (1, 2):
            d = d.bitwiseOR(F.shiftrightunsigned(d, step))
        return F.bit_count(d.bitwiseAND(F.lit(ones)))

    unequal = F.aggregate(F.zip_with(bits_a, bits_b, differing), F.lit(0), lambda s, x: s + x)
    chance = 1 / (1 << BITS)
    return (1 - unequal / F.lit(float(n)) - chance) / (1 - chance)


def least_estimate(similarity: float, n: int = MINIMA) -> float:
    """The lowest estimate that a pair of this similarity can be expected to get."""
    chance = 1 / (1 << BITS)
    equal = chance + (1 - chance) * similarity
    return similarity - DEVIATIONS * (equal * (1 - equal) / n) ** 0.5 / (1 - chance)


def _texts(nodes: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """A text for each of the ``nodes``, from the document that leads its set."""
    wanted = nodes.distinct().join(sets, "node").select("node", F.col("lead.id").alias("lead_id"), "lead.text_hash")
    return (docs.join(wanted, "text_hash").where(F.col("id").eqNullSafe(F.col("lead_id")))
            .select("node", "text"))


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The candidate pairs (a, b) of sets that hold on the full texts."""
    texts = stored(_texts(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), sets, docs), "texts")
    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(partial(_same_enough, width=width, percent=percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: its id, ``n_shingles`` (size of the
    set of ``width``-word shingles), ``text_hash``, ``component_id`` (lowest id
    that a chain of such pairs reaches) and ``kept``, true for that lowest id.
    A text of fewer words is one shingle; an empty or null text has none and
    stands alone.  Rows without an id take part, but name a component only
    where nothing else does: it is then null and the row is kept.  Repeated
    rows share their component.  Words are runs without ASCII blanks, A-Z
    taken as a-z.

    Documents with equal sets are one node from the start (told apart by a
    64-bit hash).  In each bucket of a band all nodes are first compared with
    the one of the lowest id.  Where a bucket still holds several components
    after that, its remaining pairs are compared too: by longer signatures,
    each in the first bucket it shares, inside a join that lets only pairs with
    a good estimate through.  So no link is lost, and a group of many near
    copies does not yield all its pairs.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("text_hash"))
    kind = docs.schema["id"].dataType.simpleString()
    rows = stored(docs.mapInArrow(
        partial(_sketch, width=width),
        f"id {kind}, text_hash long, n_shingles long, node long, bands array<long>, bits array<long>"),
        "sketches")
    sets = stored(
        rows.where("n_shingles > 0").groupBy("node").agg(
            F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("lead"),
            F.first("bands").alias("bands"), F.first("bits").alias("bits")), "sets")
    least = least_estimate(percent / 100)

    banded = sets.select(F.explode("bands").alias("band"), "node", "lead")
    heads = (banded.groupBy("band").agg(F.min(F.struct("lead", "node")).alias("head"),
                                        F.count("*").alias("n")).where("n > 1"))
    shared = stored(banded.join(heads, "band").select("band", "node", F.col("head.node").alias("head")),
                    "buckets")
    bits = sets.select("node", "bits")
    near = stored(
        shared.where("node != head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
        .join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
        .where(estimate(F.col("bits_a"), F.col("bits_b")) >= least).select("a", "b"), "pairs")
    links = stored(_confirmed(near, sets, docs, width, percent), "links")
    found = components(links)

    member = (shared.join(found, "node", "left")
              .select("band", "node", F.coalesce("component", "node").alias("component")))
    split = (member.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band"))
    crowded = stored(member.join(split, "band").select("band", "node", "component"), "open-buckets")
    fine = stored(_texts(crowded.select("node"), sets, docs)
                  .mapInArrow(partial(_fine_bits, width=width), "node long, fine array<long>"), "signatures")
    open_ = crowded.join(fine, "node").join(sets.select("node", "bands"), "node").select(
        "band", "node", "component", "bands", "fine")
    other = open_.toDF("band", "node_b", "component_b", "bands_b", "fine_b")
    first_shared = F.get(F.array_intersect("bands", "bands_b"), 0)
    rest = stored(
        open_.join(other, (open_.band == other.band) & (F.col("component") < F.col("component_b"))
                   & (first_shared == open_.band)
                   & (estimate(F.col("fine"), F.col("fine_b"), FINE) >= least_estimate(percent / 100, FINE)))
        .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()
        .join(near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
              ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        links = links.union(_confirmed(rest, sets, docs, width, percent))
        found = components(links)

    named = sets.join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.col("lead.id").alias("lead_id"))
    lowest = named.groupBy("component").agg(F.min("lead_id").alias("component_id"))
    grouped = named.join(lowest, "component").select("node", "component_id")
    alone = F.col("n_shingles") == 0
    component = F.when(alone, F.col("id")).otherwise(F.col("component_id"))
    return (rows.select("id", "text_hash", "n_shingles", F.when(~alone, F.col("node")).alias("node"))
            .join(grouped, "node", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept"), "text_hash"))
