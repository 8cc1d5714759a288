"""Uniform shuffle of rows into shards of exact sizes.

The number of rows that each source chunk sends to each shard is drawn first,
from the distribution that a uniform permutation of all rows would give.  Each
chunk is then permuted on its own and dealt out by those counts, and each part
of a shard is permuted again.  No step sorts or gathers all rows.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.tables import stored

#: Rows of one chunk of the source, and of one part of a shard, at most.
CHUNK = 1_000_000


def _uniform(*key: Column) -> Column:
    """A number in (0, 1) that depends on the key alone."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") + 0.5) / float(1 << 53)


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` rows out of ``total`` are among the ``marked`` ones.

    The inverse of the distribution function at ``uniform``.  Probabilities
    follow from each other by their ratios, over 12 standard deviations on
    either side of the mean.
    """
    total, marked, drawn = (c.cast("double") for c in (total, marked, drawn))
    share = marked / F.greatest(total, F.lit(1.0))
    mean = drawn * share
    margin = 12 + 12 * F.sqrt(mean * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1.0)))
    low = F.greatest(F.lit(0.0), drawn + marked - total, F.floor(mean - margin).cast("double"))
    high = F.greatest(low, F.least(drawn, marked, F.ceil(mean + margin).cast("double")))
    span = F.sequence(low.cast("long"), high.cast("long"))

    def after(weight: Column, k: Column) -> Column:
        return weight * (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))

    zero = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"))
    whole = F.aggregate(span, zero, lambda s, k: F.struct(
        after(s["weight"], k).alias("weight"), (s["sum"] + s["weight"]).alias("sum"), s["below"].alias("below")))
    return low.cast("long") + F.aggregate(
        span, F.struct(F.lit(1.0).alias("weight"), (-uniform * whole["sum"]).alias("sum"),
                       F.lit(0).cast("long").alias("below")),
        lambda s, k: F.struct(
            after(s["weight"], k).alias("weight"), (s["sum"] + s["weight"]).alias("sum"),
            (s["below"] + F.when((s["sum"] + s["weight"] < 0) & (k < high), 1).otherwise(0)).alias("below")))["below"]


def _first_half(demand: Column, rows: Column, total: Column, key: list[Column]) -> Column:
    """Rows of the first half of some chunks that go to each place."""
    start = F.struct(rows.alias("rows"), total.alias("total"), F.array().cast("array<long>").alias("taken"))

    def draw(state: Column, place: Column) -> Column:
        wanted = F.element_at(demand, place)
        taken = hypergeometric(state["total"], wanted, state["rows"], _uniform(*key, place))
        # The draw is an array of one, so that each use below does not repeat it.
        return F.element_at(F.transform(F.array(taken), lambda t: F.struct(
            (state["rows"] - t).alias("rows"), (state["total"] - wanted).alias("total"),
            F.array_append(state["taken"], t).alias("taken"))), 1)

    return F.aggregate(F.sequence(F.lit(1), F.size(demand)), start, draw)["taken"]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda s, x: s + x)


def communication_matrix(chunks: DataFrame, n_chunks: int, demand: Column, seed: int) -> DataFrame:
    """Rows that each chunk sends to each place: ``chunk`` and the array ``sends``.

    ``chunks`` has ``chunk`` (from 0) and its ``rows``.  All chunks together are
    halved again and again, and each time the places' demands are divided
    between the halves by hypergeometric draws.
    """
    nodes = (chunks.agg(F.sort_array(F.collect_list(F.struct("chunk", "rows"))).alias("chunks"))
             .select(F.lit(0).cast("long").alias("chunk"), F.col("chunks.rows").alias("sizes"),
                     demand.alias("sends")))
    depth = (n_chunks - 1).bit_length() if n_chunks else 0
    for level in range(depth):
        half = F.ceil(F.size("sizes") / 2).cast("int")
        left, right = F.slice("sizes", F.lit(1), half), F.slice("sizes", half + 1, F.size("sizes"))
        nodes = nodes.select("chunk", half.alias("half"), left.alias("left"), right.alias("right"), "sends")
        taken = _first_half(F.col("sends"), _sum(F.col("left")), _sum(F.col("left")) + _sum(F.col("right")),
                            [F.lit(seed), F.lit(level), F.col("chunk")])
        nodes = nodes.withColumn("taken", F.when(F.size("right") == 0, F.col("sends")).otherwise(taken))
        rest = F.zip_with("sends", "taken", lambda a, b: a - b)
        both = F.array(F.struct("chunk", F.col("left").alias("sizes"), F.col("taken").alias("sends")),
                       F.struct((F.col("chunk") + F.col("half")).alias("chunk"), F.col("right").alias("sizes"),
                                rest.alias("sends")))
        nodes = nodes.select(F.inline(both)).where(F.size("sizes") > 0)
        if level == depth // 2:
            nodes = nodes.repartition("chunk")
    return nodes.select("chunk", "sends")


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` in uniformly random order, dealt into shards of equal size.

    Adds ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0),
    in place of columns of those names.  Shard sizes differ by one at most.
    Values of the rows play no part, so nulls, repeated rows and skewed columns
    change nothing; an empty table stays empty.  The rows are written to the
    shared folder first: chunks and their order are then the same whenever a
    task is run again.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    number = F.monotonically_increasing_id()
    within = number.bitwiseAND(F.lit((1 << 33) - 1))
    source = stored(rows.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"),
                                F.shiftright(number, 33).alias("task"), number.alias("number"),
                                F.floor(within / CHUNK).alias("part")), "rows")
    chunks = stored(
        source.groupBy("task", "part").agg(F.count("*").alias("rows"))
        .withColumn("chunk", F.row_number().over(Window.orderBy("task", "part")).cast("long") - 1), "chunks")
    total, n_chunks = chunks.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count("*")).collect()[0]
    parts = max(1, ceil(total / shards / CHUNK))

    shard_size = lambda s: F.lit(total // shards) + F.when(s < total % shards, 1).otherwise(0)
    part_start = lambda s, p: (p * F.floor(shard_size(s) / parts)
                               + F.least(p, F.pmod(shard_size(s), F.lit(parts))))
    places = F.sequence(F.lit(0).cast("long"), F.lit(shards * parts - 1).cast("long"))

    def demand(place: Column) -> Column:
        s, p = F.floor(place / parts), F.pmod(place, F.lit(parts))
        return part_start(s, p + 1) - part_start(s, p)

    matrix = communication_matrix(chunks.select("chunk", "rows"), n_chunks, F.transform(places, demand), seed)
    ends = F.aggregate("sends", F.array(F.lit(0).cast("long")),
                       lambda s, x: F.array_append(s, F.element_at(s, -1) + x))
    matrix = stored(matrix.select("chunk", F.slice(ends, 2, shards * parts).alias("ends")), "matrix")

    def passed(numbers: Column) -> Column:
        return F.size(F.filter(numbers, lambda e: e <= F.col("rank")))

    local = Window.partitionBy("chunk").orderBy(F.xxhash64(F.lit(seed), F.lit("chunk"), "number"), "number")
    final = Window.partitionBy("shard", "part").orderBy(F.xxhash64(F.lit(seed), F.lit("shard"), "number"), "number")
    shard_ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda s: F.element_at("ends", s * parts))
    return (source.join(chunks.select("task", "part", "chunk"), ["task", "part"])
            .select("row", "number", "chunk", (F.row_number().over(local) - 1).alias("rank"))
            .join(matrix.withColumn("shard_ends", shard_ends), "chunk")
            .withColumn("shard", passed(F.col("shard_ends")))
            .withColumn("part", passed(F.slice("ends", F.col("shard") * parts + 1, F.lit(parts))).cast("long"))
            .select("row", "shard", (part_start(F.col("shard"), F.col("part"))
                                     + F.row_number().over(final) - 1).alias("slot"))
            .select(*(F.col(f"row.`{c}`") for c in names), "shard", "slot"))
