"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Labels name some toxic documents; most toxic ones are never looked at.  The
classifier therefore takes unlabelled text as what it is, a mixture with a
known share of toxic documents, and minimises the non-negative
positive-unlabelled risk instead of treating the unlabelled as clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.words import NOT_ALPHANUMERIC, words_of

#: Features: words, hashed to so many places.
PLACES = 1 << 18
#: Standard errors by which a word's share of toxic and of other documents must differ to count.
LEAST_ERRORS = 5
STEPS, RATE, DECAY = 400, 0.5, 1e-5


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of the different words of each text, and where each text's begin."""
    places, sizes = [], []
    for _, _, words in words_of(column, NOT_ALPHANUMERIC):
        row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        own = np.unique(row * PLACES + (words.hash % np.uint64(PLACES)).astype(np.int64))
        places.append(own % PLACES)
        sizes.append(np.bincount(own // PLACES, minlength=len(words.first) - 1))
    joined = np.concatenate([*places, np.zeros(0, np.int64)])
    return joined, np.concatenate([[0], np.cumsum(np.concatenate([*sizes, np.zeros(0, np.int64)]))]).astype(np.int64)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def telling(places: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The places whose words are clearly more or less frequent in confirmed toxic texts."""
    inside, outside = (np.bincount(places[own[row]], minlength=PLACES) for own in (toxic, ~toxic))
    n, m = toxic.sum(), (~toxic).sum()
    share = (inside + outside) / (n + m)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n + 1 / m))
    return (np.abs(inside / n - outside / m) >= LEAST_ERRORS * error) & (inside + outside > 2)


def train(places: np.ndarray, first: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Word weights and bias that minimise the non-negative PU risk.

    ``toxic`` marks the confirmed documents; the others are unlabelled, with a
    share ``prior`` of toxic ones among them.  The risk is
    ``prior * E+[loss(g)] + max(0, Eu[loss(-g)] - prior * E+[loss(-g)])`` with
    the logistic loss.  Where the second part falls below zero the model has
    begun to fit noise, and the step goes the other way.
    """
    row = np.repeat(np.arange(len(toxic)), np.diff(first))
    used = telling(places, row, toxic)
    kept = used[places]
    row, places = row[kept], places[kept]
    weights, bias = np.zeros(PLACES), float(np.log(prior / (1 - prior)))
    squares, bias_squares = np.full(PLACES, 1e-8), 1e-8
    n_toxic, n_rest = toxic.sum(), (~toxic).sum()
    for _ in range(STEPS):
        g = bias + np.bincount(row, weights[places], len(toxic))
        chance = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
        clean_loss = np.logaddexp(0, g)
        rest = clean_loss[~toxic].mean() - prior * clean_loss[toxic].mean()
        as_toxic = np.where(toxic, -prior * (1 - chance) / n_toxic, 0)
        as_clean = np.where(toxic, -prior * chance / n_toxic, chance / n_rest)
        slope = as_toxic + as_clean if rest >= 0 else -as_clean
        step = np.bincount(places, slope[row], PLACES) + DECAY * weights
        squares += step * step
        weights -= RATE * step / np.sqrt(squares)
        bias_squares += slope.sum() ** 2
        bias -= RATE * slope.sum() / bias_squares ** 0.5
    return weights, bias


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", label_column: str = "toxic",
                    most_toxic: int = 4_000, most_unlabelled: int = 16_000) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, in place of a column of that name.

    Learns from at most ``most_toxic`` documents that ``labels`` marks with 1
    and ``most_unlabelled`` others of ``docs``, both chosen by a hash of their
    id and read whole.  The share of toxic documents is that of the labels.
    Ids that are null or not in ``docs`` teach nothing; an id that is marked
    both ways is toxic.  Only the text is scored: null and empty ones get the
    score of no words at all.  Without any toxic or any other label every
    score is that share, or 0 where nothing is labelled.
    """
    marked = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(F.col(label_column)).alias("toxic")))
    n, n_toxic = marked.agg(F.count("*"), F.coalesce(F.sum((F.col("toxic") == 1).cast("long")), F.lit(0))).collect()[0]
    prior = n_toxic / n if n else 0.0
    weights, bias = np.zeros(PLACES), float(np.log(max(prior, 1e-9) / max(1 - prior, 1e-9)))
    if 0 < n_toxic < n:
        order = F.xxhash64(F.lit("sample"), "id")
        known = F.broadcast(marked.where("toxic = 1").orderBy(order, "id").limit(most_toxic).select("id", "toxic"))
        texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        share = min(1.0, most_unlabelled / max(texts.count(), 1))
        sample = (texts.join(known, "id", "left")
                  .where(F.col("toxic").isNotNull() | (F.pmod(order, F.lit(1_000_003)) < share * 1_000_003))
                  .select("text", F.col("toxic").isNotNull().alias("toxic")))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places, first = features(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)),
                                                                     pa.array(places.astype(np.int32)))],
                    names=["toxic", "places"])

        table = sample.mapInArrow(read, "toxic boolean, places array<int>").toArrow().combine_chunks()
        toxic = table.column("toxic").to_numpy().astype(bool)
        if toxic.any() and not toxic.all():
            words = table.column("places").combine_chunks()
            first = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())]).astype(np.int64)
            weights, bias = train(words.flatten().to_numpy().astype(np.int64), first, toxic, prior)
    weights = weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The text is taken from its row: a second column of it would double what a task holds.
            places, first = features(pc.struct_field(batch.column("row"), [names.index(text_column)]))
            g = np.clip(bias + _sums(weights[places].astype(np.float64), first), -30, 30)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(1 / (1 + np.exp(-g)) if n else np.zeros(len(g)))], names=["row", "score"])

    names = [c for c in docs.columns if c != "score"]
    row = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    kind = docs.select(row).schema["row"].dataType.simpleString()
    return (docs.select(row).mapInArrow(score, f"row {kind}, score double")
            .select(*(F.col(f"row.`{c}`") for c in names), "score"))
