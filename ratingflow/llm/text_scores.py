"""Probability of whole texts under word counts and under an attention model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.attention import (PLACES, RATE, SHARED, SINGLE, STEPS, WINDOW, Model, Slopes, classes, frequent,
                                      neighbours, windows)
from ratingflow.llm.pretokens import pretokenizer
from ratingflow.llm.tables import stored
from ratingflow.llm.words import Words, buffers, chunks

#: Words that go to every executor with their counts, at most: the frequent ones.
MOST_SENT = 1_000_000
#: Different words that a task counts before it passes their counts on.
COUNTED = 1_000_000
#: The end of a text among the word hashes.
END = np.uint64(1)


def _word_ids(data: np.ndarray, bounds: np.ndarray, words: Words, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of each word with a blank before it, joined, and how many each gives."""
    begin = words.start + np.repeat(bounds[:-1], np.diff(words.first))
    end = begin + words.end - words.start
    own = pretokenizer(tokenizer)
    return own.ids_at(own.look_up(
        words.hash, lambda k: " " + data[begin[k]:end[k]].tobytes().lower().decode("utf-8", "replace"), True))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, back = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(back, np.concatenate(counts), len(key)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Counts of words (and ends) by hash, and of subword ids."""
    keys: list[np.ndarray] = []
    counts: list[np.ndarray] = []
    ids = np.zeros(0, np.int64)

    def rows(kind: bool, key: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(key), kind)), pa.array(key.view(np.int64)), pa.array(count)],
            names=["is_word", "key", "count"])

    for batch in batches:
        data, bounds = buffers(batch.column("text"))
        for row, end in chunks(bounds):
            words = Words(data, bounds[row:end + 1])
            key, first, count = np.unique(words.hash, return_index=True, return_counts=True)
            found, sizes = _word_ids(data, bounds[row:end + 1], words, tokenizer)
            ids = np.bincount(found, minlength=len(ids)) + np.pad(
                ids, (0, max(0, (int(found.max()) + 1 if len(found) else 0) - len(ids))))
            keys += [key, np.array([END])]
            counts += [count, np.array([end - row])]
            if sum(map(len, keys)) > 4 * COUNTED:
                key, count = _summed(keys, counts)
                keys, counts = [key], [count]
                if len(key) > COUNTED:
                    yield rows(True, key, count)
                    keys, counts = [], []
    if keys:
        yield rows(True, *_summed(keys, counts))
    seen = np.flatnonzero(ids)
    yield rows(False, seen, ids[seen])


def _texts(words: Words, ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given and wanted ids of each text, joined: the text after an end, and up to its end."""
    before = np.concatenate([[0], np.cumsum(sizes)])[words.first]
    given = np.insert(ids, before[:-1], end_id)
    wanted = np.insert(ids, before[1:], end_id)
    return given, wanted, np.diff(before) + 1


def _tokenized(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """The given ids of each text as bytes, four to an id, beside its ``pick``."""
    for batch in batches:
        data, bounds = buffers(batch.column("text"))
        for row, end in chunks(bounds):
            words = Words(data, bounds[row:end + 1])
            given, _, lengths = _texts(words, *_word_ids(data, bounds[row:end + 1], words, tokenizer), end_id)
            ends = np.concatenate([[0], np.cumsum(4 * lengths)]).astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(ends), pa.py_buffer(given.astype(np.uint32))])
            yield pa.RecordBatch.from_arrays([batch.column("pick").slice(row, end - row), ids], names=["pick", "ids"])


def _read(batches: Iterator[pa.RecordBatch], end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Given and wanted ids of some tokenized texts at a time, and how many each text has."""
    for batch in batches:
        data, bounds = buffers(batch.column("ids"))
        for row, end in chunks(bounds):
            given = data[bounds[row]:bounds[end]].view(np.uint32).astype(np.int64)
            # Each text begins with an end, which is also what the text before it ends with.
            yield given, np.append(given[1:], end_id), np.diff(bounds[row:end + 1]) // 4


def _tally(texts: DataFrame, places: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int,
           end_id: int) -> np.ndarray:
    """How often each of ``size`` places comes up over all neighbouring tokens of the tokenized ``texts``.

    Each task sums its own texts, and Spark sums the tasks.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(size, np.uint32)
        for given, wanted, _ in _read(batches, end_id):
            np.add.at(own, places(given, wanted), np.uint32(1))
        seen = np.flatnonzero(own)
        for k in range(0, len(seen), 1 << 16):
            some = seen[k:k + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(own[some].astype(np.int64))], names=["key", "count"])

    sums = stored(texts.select("ids").mapInArrow(counted, "key long, count long")
                  .groupBy("key").agg(F.sum("count").alias("count")), "token-pairs").toArrow()
    out = np.zeros(size)
    out[sums.column("key").to_numpy()] = sums.column("count").to_numpy()
    return out


def _trained(model: Model, texts: DataFrame, end_id: int) -> None:
    """Train a model further on every token of ``texts``: each task on its own, then the mean of their weights."""
    shapes = {name: w.shape for name, w in model.weights.items()}

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slopes, size = Slopes.of(model.weights), 0
        for given, wanted, lengths in _read(batches, end_id):
            at, exists, _ = windows(lengths, WINDOW)
            model.train(given[at], wanted[at], exists, most=RATE / 5, slopes=slopes)
            size += len(at)
        if size:
            flat = np.concatenate([model.weights[name].ravel() for name in shapes]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat * size), pa.array(np.full(len(flat), size))],
                names=["place", "weight", "windows"])

    means = stored(texts.select("ids").mapInArrow(fit, "place long, weight double, windows long")
                   .groupBy("place").agg((F.sum("weight") / F.sum("windows")).alias("weight")), "weights").toArrow()
    if means.num_rows:
        flat = means.column("weight").to_numpy()[np.argsort(means.column("place").to_numpy())].astype(np.float32)
        ends = np.cumsum([np.prod(shape) for shape in shapes.values()])
        model.weights = {name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), np.split(flat, ends[:-1]))}


def text_scores(docs: DataFrame, learn_from: Column, tokenizer: str, end_id: int, id_column: str = "doc_id",
                text_column: str = "text", sample: int = 4_000) -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows that ``learn_from`` marks.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (those that
    the marked rows hold), ``train_tokens``, ``base_score`` (words on their
    own, by counts with 0.1 added) and ``score``.  Words are runs without
    ASCII blanks, A-Z taken as a-z; null and empty texts are an end alone.

    ``score`` is that of a causal self-attention model on the subword ids of
    the words.  All it learns comes from all marked texts: counts of words, of
    subwords and of what follows what, the classes of subwords, and the
    weights, which every executor trains on its texts.  A fit to ``sample``
    texts is only where that training starts.  Frequent words go to every executor
    with their counts: no more than ``MOST_SENT`` words can each make up so
    large a part of the corpus.  All other words are joined to theirs.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(text_column).alias("text_hash"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    counts = stored(
        texts.where("learn").select("text")
        .mapInArrow(lambda batches: _counts(batches, tokenizer), "is_word boolean, key long, count long")
        .groupBy("is_word", "key").agg(F.sum("count").alias("count")), "counts")
    n_train, n_different = counts.where("is_word").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).collect()[0]
    least = max(1, n_train // MOST_SENT)
    sent = counts.where((F.col("count") > least) & F.col("is_word")).select("key", "count").toArrow()
    key, count = sent.column("key").to_numpy().view(np.uint64), sent.column("count").to_numpy()
    order = np.argsort(key)
    known = spark.sparkContext.broadcast((key[order], count[order]))
    floor = np.log10(n_train + 0.1 * (n_different + 1))

    id_counts = np.zeros(pretokenizer(tokenizer).tokenizer.get_vocab_size())
    ids = counts.where("not is_word").select("key", "count").toArrow()
    id_counts[ids.column("key").to_numpy()] = ids.column("count").to_numpy()
    id_counts[end_id] += docs.where(learn_from).count()
    pick = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_003))
    share = min(1.0, sample / max(id_counts[end_id], 1))

    tokens = stored(texts.where("learn").select(pick.alias("pick"), "text").mapInArrow(
        lambda batches: _tokenized(batches, tokenizer, end_id), "pick long, ids binary"), "token-ids")

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Some windows of each sampled text: ids given, ids wanted and whether they count."""
        for given, wanted, lengths in _read(batches, end_id):
            at, exists, _ = windows(lengths)
            few = np.random.default_rng(len(given)).permutation(len(at))[:8 * len(lengths)]
            at, exists = at[few], exists[few]
            whole = np.stack([given[at], wanted[at], exists], 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in whole], pa.binary())], names=["window"])

    own = frequent(id_counts)
    around = _tally(tokens, lambda given, wanted: neighbours(own, given, wanted), len(id_counts) * PLACES, end_id)
    group, n = classes(own, around.reshape(-1, PLACES)), SINGLE + SHARED
    pairs = _tally(tokens, lambda given, wanted: group[given] * n + group[wanted], n * n, end_id)
    model = Model.start(id_counts, group, pairs.reshape(n, n))
    first = tokens.where(F.col("pick") < share * 1_000_003).select("ids")
    fitted = first.mapInArrow(sampled, "window binary").toArrow().column("window").to_pylist()
    if fitted:
        whole = np.frombuffer(b"".join(fitted), np.int32).reshape(-1, 3, WINDOW).astype(np.int64)
        model.train(whole[:, 0], whole[:, 1], whole[:, 2].astype(bool), STEPS)
    _trained(model, tokens, end_id)
    learned = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, common_counts = known.value
        for batch in batches:
            data, bounds = buffers(batch.column("text"))
            for row, end in chunks(bounds):
                words = Words(data, bounds[row:end + 1])
                text = np.repeat(np.arange(end - row), np.diff(words.first))
                both = np.concatenate([words.hash, np.full(end - row, END)])
                text = np.concatenate([text, np.arange(end - row)])
                different, back = np.unique(both, return_inverse=True)
                at = np.minimum(np.searchsorted(common, different), max(len(common) - 1, 0))
                found = common[at] == different if len(common) else np.zeros(len(different), bool)
                logs = np.where(found, np.log10((common_counts[at] if len(common) else 0) + 0.1), 0)
                rare = ~found[back]
                pair, times = np.unique(text[rare] * len(different) + back[rare], return_counts=True)
                per_text = np.bincount(pair // len(different), minlength=end - row)
                lists = pa.array(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32))
                given, wanted, lengths = _texts(words, *_word_ids(data, bounds[row:end + 1], words, tokenizer), end_id)
                chances = np.concatenate([[0], np.cumsum(learned.value.score(given, wanted, lengths))]) / np.log(10)
                last = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, end - row) for c in ("id", "text_hash")),
                     pa.array(np.diff(words.first) + 1),
                     pa.array(np.bincount(text[~rare], minlength=end - row)),
                     pa.array(np.bincount(text, logs[back], end - row)),
                     pa.array(chances[last] - chances[last - lengths]),
                     pa.ListArray.from_arrays(lists, pa.array(different[pair % len(different)].view(np.int64))),
                     pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32)))],
                    names=["id", "text_hash", "n_tokens", "n_common", "common", "score", "rare", "times"])

    kind = docs.schema[id_column].dataType.simpleString()
    scored = stored(texts.select("id", "text_hash", "text").mapInArrow(
        score, f"id {kind}, text_hash long, n_tokens long, n_common long, common double, score double, "
               "rare array<long>, times array<int>"), "text-scores")
    rare = (scored.select("text_hash", F.explode(F.arrays_zip("rare", "times")).alias("word"))
            .select("text_hash", F.col("word.rare").alias("key"), F.col("word.times").alias("times"))
            .join(counts.where("is_word").select("key", "count"), "key", "left")
            .groupBy("text_hash").agg(
                F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("n_rare"),
                F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.1)).alias("rare_sum")))
    copies = scored.groupBy("text_hash").agg(F.count("*").alias("copies"))
    sums = copies.join(rare, "text_hash")
    share_of = lambda c: F.coalesce(F.col(c) / F.col("copies"), F.lit(0.0))
    return scored.drop("rare", "times").join(sums, "text_hash", "left").select(
        F.col("id").alias(id_column), "n_tokens",
        (F.col("n_common") + F.round(share_of("n_rare")).cast("long")).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("common") + share_of("rare_sum") - F.col("n_tokens") * float(floor)).alias("base_score"), "score")
