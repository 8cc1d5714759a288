"""Best-fit packing of tokenized documents into training sequences."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.pretokens import pretokenizer
from ratingflow.llm.tables import stored

#: Pieces of one length that are ranked together in one task.
RANKED = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 id_column: str = "doc_id", text_column: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Token ids of each document and ``end_id``, in pieces of at most ``capacity``.

    Returns the id, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers) and, on request, the ``ids`` themselves.  Only documents longer
    than ``capacity`` are cut; then the first piece takes what full ones leave.
    Null and empty texts are the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for k, own in enumerate(pretokenizer(tokenizer).encoded(batch.column("text").to_pylist())):
                own = np.append(own, np.uint32(end_id)).astype("<u4")
                at, n = 0, len(own) % capacity or capacity
                while at < len(own):
                    part = own[at:at + n]
                    row.append(k)
                    piece.append(0 if not at else piece[-1] + 1)
                    start.append(at)
                    length.append(len(part))
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(part)
                    at, n = at + n, capacity
            columns = [batch.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            if with_ids:
                bounds = np.cumsum([0, *length]).astype(np.int32)
                joined = np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(joined)))
            yield pa.RecordBatch.from_arrays(
                columns, names=["id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long"
                             + ", ids array<int>" * with_ids)
            .withColumnRenamed("id", id_column))


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rounds of best fit over runs of equal lengths and of equal gaps.

    Lengths go from long to short.  In each round the pieces of one length are
    swept along the sorted gaps: the smallest gap that holds them is filled
    first, by rank, and what is left of it becomes a new gap.  Pieces that find
    none open new sequences.  Equal pieces are interchangeable, and so are
    equal gaps, so a run of either is one entry however many it stands for.

    Returns rows (length, first rank, rank after the last, first sequence,
    pieces of it to a sequence, offset of the first).
    """
    gaps: list[int] = []
    ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)
    flows, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not ranges[gap]:
                insort(gaps, gap)
            ranges[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(gaps, length)
            if k < len(gaps):
                gap = gaps[k]
                first, n = ranges[gap].pop()
                if not ranges[gap]:
                    gaps.pop(k)
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = gap // length
            full = min(n, left // each)
            rest = left - full * each if full < n else 0
            placed = full * each + rest
            flows.append((length, rank, rank + placed, first, each, capacity - gap))
            leave(gap - each * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            used = full + (rest > 0)
            leave(gap, first + used, n - used)
            rank, left = rank + placed, left - placed
    return flows


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` needs a ``length`` from 1 to ``capacity`` and is read several
    times, so it should be a stored table.  Only the number of pieces of each
    length goes to the driver, at most ``capacity`` numbers; the rows that come
    back say which ranks of a length go where, and each piece is joined to its
    own by its rank.  Ranks are counted in groups of bounded size.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    flows = spark.createDataFrame(
        best_fit(counts, capacity),
        "length long, low long, high long, first long, each long, filled long")
    # At most capacity rows, one for each length.
    groups = F.broadcast(spark.createDataFrame(
        [(n, 1 + c // RANKED) for n, c in counts.items()], "length long, n_groups long"))
    names = pieces.columns
    order = F.xxhash64(*(F.col(f"`{c}`") for c in names))
    keyed = (pieces.join(groups, "length").withColumn("order", order)
             .withColumn("group", F.pmod("order", "n_groups")))
    before = (keyed.groupBy("length", "group").count()
              .withColumn("before", F.sum("count").over(
                  Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)))
              .select("length", "group", F.coalesce("before", F.lit(0)).alias("before")))
    ranked = (keyed.withColumn("own", F.row_number().over(
                  Window.partitionBy("length", "group").orderBy("order")) - 1)
              .join(before, ["length", "group"]).withColumn("rank", F.col("before") + F.col("own")))
    # Runs of lengths and gaps number a few times capacity, whatever the input.
    place = F.col("rank") - F.col("low")
    return (ranked.join(F.broadcast(flows), "length")
            .where("rank >= low and rank < high")
            .select(*(F.col(f"`{c}`") for c in names),
                    (F.col("first") + F.floor(place / F.col("each"))).alias("sequence_id"),
                    (F.col("filled") + place % F.col("each") * F.col("length")).alias("offset")))


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024,
                     id_column: str = "doc_id", text_column: str = "text",
                     with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best fit gives.

    One row per piece, as in :func:`token_pieces`, with its sequence and
    offset.  Pieces of a sequence follow each other without gaps from 0.
    """
    return pack(stored(token_pieces(docs, tokenizer, end_id, capacity, id_column, text_column, with_ids),
                       "pieces"), capacity)
