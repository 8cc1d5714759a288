"""Passages that several documents share, found by MinHash banding of paragraphs.

Copied passages seldom begin and end where lines do, so paragraphs are cut by
what documents have in common.  Short anchors, chosen by the words themselves,
tell which words of a text stand in other documents too.  A paragraph is a
stretch of such words that equally many documents share; stretches on both
sides of a few altered words also count as one.  Similar paragraphs are then
joined by their MinHash bands and compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.near_duplicates import near_duplicates
from ratingflow.llm.tables import settled, stored
from ratingflow.llm.words import Words, mix, words_of

#: Words of an anchor, and positions of which one at least begins an anchor: any
#: LENGTH + SPACING - 1 words that two documents share hold the same anchor in both,
#: and as anchors are no shorter than their spacing, they leave no shared word between them.
LENGTH, SPACING = 12, 12
#: Words between two anchors that one altered word can leave without anchors.
GAP = 2 * SPACING - 1
#: Words of the shortest passage.
LEAST = 24
#: Words on either side of a paragraph that are compared to find where the passage ends.
AROUND = LENGTH + SPACING

_ODD = np.random.default_rng(11).integers(0, 1 << 63, 64, np.uint64) | np.uint64(1)


def _sliding(values: np.ndarray, n: int, op: Callable, beyond: int) -> np.ndarray:
    """``op`` over each run of ``n`` values, ``beyond`` standing for those after the end."""
    out, span = values, 1

    def ahead(a: np.ndarray, by: int) -> np.ndarray:
        return np.concatenate([a[by:], np.full(min(by, len(a)), beyond, a.dtype)])

    while 2 * span <= n:
        out, span = op(out, ahead(out, span)), 2 * span
    return op(out, ahead(out, n - span)) if span < n else out


def anchor_starts(words: Words) -> np.ndarray:
    """Word positions at which anchors begin, over all texts of ``words``."""
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.int64)
    after = np.concatenate([words.hash[1:], np.zeros(1, np.uint64)])
    order = mix(words.hash * _ODD[0] + after) | np.uint64(1)
    end = np.repeat(words.first[1:], np.diff(words.first))
    lowest = _sliding(order, SPACING, np.minimum, (1 << 64) - 1)
    lowest = np.where(np.arange(n) + SPACING - 1 + LENGTH <= end, lowest, np.uint64(0))
    return np.flatnonzero(_sliding(lowest[::-1], SPACING, np.maximum, 0)[::-1] == order)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor with its place; ``fresh`` is 1 for the first of equal ones in a text."""
    for batch in batches:
        for row, _, words in words_of(batch.column("text")):
            starts = anchor_starts(words)
            at = np.searchsorted(words.first, starts, "right") - 1
            key = mix((words.hash[starts[:, None] + np.arange(LENGTH)] * _ODD[:LENGTH]).sum(axis=1, dtype=np.uint64))
            fresh = np.zeros(len(key), np.int32)
            fresh[np.unique(key + mix(at.astype(np.uint64)), return_index=True)[1]] = 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch.column("text_hash").take(pa.array(at + row)),
                 pa.array((starts - words.first[at]).astype(np.int32)), pa.array(fresh)],
                names=["key", "text_hash", "word", "fresh"])


def stretches(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Paragraphs (first word, words) from the shared anchors of one text, given as (word, level) in order.

    Anchors of one level without words between them are a paragraph.  Where
    the same level resumes after at most ``GAP`` words, the whole is a further
    paragraph.
    """
    runs: list[list[int]] = []
    for word, level in anchors:
        if runs and runs[-1][2] == level and word <= runs[-1][1]:
            runs[-1][1] = word + LENGTH
        else:
            runs.append([word, word + LENGTH, level])
    found = {(first, end) for first, end, _ in runs}
    joined: list[list[int]] = []
    for first, end, level in runs:
        for back in (1, 2):
            if len(joined) >= back and joined[-back][2] == level and first <= joined[-back][1] + GAP:
                del joined[len(joined) - back + 1:]
                joined[-1][1] = end
                break
        else:
            joined.append([first, end, level])
    found |= {(first, end) for first, end, _ in joined}
    return [(first, end - first) for first, end in sorted(found)]


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paragraphs of each text with their words, and hashes of the words around them.

    ``before`` and ``after`` hold one hash per number of words, from the
    paragraph outwards, so two places agree on as many words as hashes.
    """
    for batch in batches:
        texts = batch.column("text")
        for row, end, words in words_of(texts):
            out = []
            for k in range(row, end):
                low, high = words.first[k - row], words.first[k - row + 1]
                data = texts[k].as_py().encode()
                for first, n in stretches([(a["word"], a["level"]) for a in batch.column("anchors")[k].as_py()]):
                    start = low + first
                    stop = start + n
                    own = words.hash[start:stop]
                    name = mix(np.atleast_1d((mix(own + np.arange(n, dtype=np.uint64))).sum(dtype=np.uint64)))
                    sides = [words.hash[max(low, start - AROUND):start][::-1], words.hash[stop:min(high, stop + AROUND)]]
                    sides = [(mix(np.cumsum(side * _ODD[:len(side)], dtype=np.uint64)) >> np.uint64(33)).astype(np.int32) for side in sides]
                    out.append((batch.column("text_hash")[k].as_py(), first, n, int(name.view(np.int64)[0]),
                                data[words.start[start]:words.end[stop - 1]].decode(), *sides))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*out) if out else [()] * 7, kinds)],
                                             names=["text_hash", "first_word", "n_words", "paragraph", "words", "before", "after"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words (first, number) that are listed for it."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for row, end, words in words_of(batch.column("text")):
            for k in range(row, end):
                cuts = batch.column("cut")[k].as_py()
                if not cuts:
                    continue
                low, data, at, kept = words.first[k - row], texts[k].encode(), 0, []
                for first, n in sorted((c["first_word"], c["n_words"]) for c in cuts):
                    if words.start[low + first] > at:
                        kept.append(data[at:words.start[low + first]])
                    at = max(at, words.end[low + first + n - 1])
                texts[k] = b"".join([*kept, data[at:]]).decode()
        names = [c for c in batch.schema.names if c != "cut"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names], names=names)


def _level(documents: Column) -> Column:
    """Sharing by about equally many documents: exact for a few, in steps of a fifth beyond."""
    return F.when(documents <= 8, documents).otherwise(8 + F.floor(4 * F.log2(documents / 8))).cast("int")


def shared_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 80) -> DataFrame:
    """Passages of ``LEAST`` words or more that two or more documents hold, one row per document and place.

    Columns: the id, ``text_hash``, ``first_word`` and ``n_words`` of the place
    (words from 0), ``paragraph`` (a hash of its words), ``passage`` (lowest
    paragraph of the cluster), ``holder`` (the lowest id with the passage) and
    ``removed``, false in the holder.  Paragraphs belong together if their sets
    of 5-word shingles have a Jaccard similarity of ``percent`` or more,
    directly or in a chain.  A removed place reaches as far on either side as
    the document agrees with the holder.  Places may overlap, as a passage can
    be part of a longer one that fewer documents share.

    Null, empty and shorter texts have no passages.  Rows that repeat both id
    and text are one document; rows without an id are told apart by text.
    Only anchors that several documents hold are kept, and equal paragraphs
    are one before they are compared, so large groups of copies yield no pairs.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("text_hash"))
    anchors = docs.select("text", "text_hash").mapInArrow(_anchors, "key long, text_hash long, word int, fresh int")
    # Stored, so that the join shuffles both sides and can split an anchor that very many documents hold.
    levels = stored(anchors.groupBy("key").agg(F.sum("fresh").alias("documents")).where("documents > 1")
                    .select("key", _level(F.col("documents")).alias("level")), "anchor-levels")
    places = stored(anchors.drop("fresh").join(levels, "key").select("text_hash", "word", "level").distinct(),
                    "shared-anchors")
    texts = places.groupBy("text_hash").agg(F.sort_array(F.collect_list(F.struct("word", "level"))).alias("anchors"))
    found = stored(
        docs.select("text_hash", "text").join(texts, "text_hash").dropDuplicates(["text_hash"]).mapInArrow(
            _paragraphs, "text_hash long, first_word int, n_words int, paragraph long, words string, "
                         "before array<int>, after array<int>"), "paragraphs")
    different = found.groupBy("paragraph").agg(F.first("words").alias("words"))
    clusters = settled(lambda: near_duplicates(stored(different, "different-paragraphs"), "paragraph", "words", percent=percent)
                       .select("paragraph", F.col("component_id").alias("passage")), "clusters")

    document = F.struct("id", "text_hash")
    placed = stored(docs.select("id", "text_hash").distinct().join(found.drop("words").join(clusters, "paragraph"), "text_hash"),
                    "places")
    around = F.struct(document.alias("document"), "first_word", "before", "after")
    held = (placed.groupBy("passage").agg(F.min(around).alias("lowest"), F.max(around).alias("highest"))
            .where("lowest.document < highest.document"))
    rows = placed.join(held, "passage").withColumn("removed", document != F.col("lowest.document"))
    other = F.when(F.col("removed"), F.col("lowest")).otherwise(F.col("highest"))
    more = [F.size(F.array_intersect(side, other[side])) for side in ("before", "after")]
    return rows.select(
        F.col("id").alias(id_column), "text_hash", (F.col("first_word") - more[0]).alias("first_word"),
        (F.col("n_words") + more[0] + more[1]).alias("n_words"), "paragraph", "passage",
        F.col("lowest.document.id").alias("holder"), "removed").where(F.col("n_words") >= LEAST)


def without_repeats(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``docs`` with every removed place of ``passages`` cut from its text.

    Other columns and texts stay as they are.
    """
    cut = (passages.where("removed").groupBy(F.col(id_column).alias("cut_id"), "text_hash")
           .agg(F.collect_set(F.struct("first_word", "n_words")).alias("cut")))
    names = docs.columns
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"),
                        F.xxhash64(text_column).alias("text_hash"))
    joined = keyed.join(cut, (keyed.text_hash == cut.text_hash)
                        & F.col(f"row.`{id_column}`").eqNullSafe(F.col("cut_id")), "left")
    kind = docs.schema
    row = joined.select("row", F.col(f"row.`{text_column}`").alias("text"), "cut").mapInArrow(
        _without, f"row {kind.simpleString()}, text string")
    return row.select(*((F.col("text") if c == text_column else F.col(f"row.`{c}`")).alias(c) for c in names))
