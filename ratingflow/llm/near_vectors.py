"""Near-duplicate embeddings by product quantisation.

Unit vectors are filed in inverted lists under their nearest coarse centroid,
each with short codes of what the centroid leaves over.  Table lookups on the
codes rule most pairs of a list out, and the rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.clusters import means, squared
from ratingflow.llm.components import components
from ratingflow.llm.tables import stored

#: Vectors that the quantisers are fitted on, at most.
SAMPLE = 20_000
#: Vectors to a list, as long as the sample can carry so many centroids.
PER_LIST, MOST_LISTS = 4096, 2048
SUBSPACES, CODES = 8, 64
#: Vectors on either side of one comparison.
BLOCK = 2048


@dataclass
class Quantiser:
    """Coarse centroids, and the codewords of each subspace of the residuals."""

    centres: np.ndarray
    words: list[np.ndarray]
    cuts: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, lists: int) -> Quantiser:
        centres = means(x, lists)
        residual = x - centres[squared(x, centres).argmin(1)]
        cuts = np.linspace(0, x.shape[1], min(SUBSPACES, x.shape[1]) + 1).astype(int)
        return cls(centres, [means(residual[:, a:b], CODES) for a, b in zip(cuts, cuts[1:])], cuts)

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return [x[:, a:b] for a, b in zip(self.cuts, self.cuts[1:])]

    def file(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """List of each vector, the lists it must visit, its codes and what they leave over."""
        far = squared(x, self.centres)
        cell = far.argmin(1)
        visits = self.margin(far, cell) <= reach / 2
        visits[np.arange(len(x)), cell] = False
        residual = self.parts(x - self.centres[cell])
        codes = np.stack([squared(r, w).argmin(1) for r, w in zip(residual, self.words)], 1).astype(np.uint8)
        error = np.sqrt(sum(((r - w[codes[:, k]]) ** 2).sum(1)
                            for k, (r, w) in enumerate(zip(residual, self.words))))
        return cell, visits, codes, error

    def margin(self, far: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """Distance of vectors to the border between their own list and every other."""
        apart = np.sqrt(squared(self.centres, self.centres))
        np.fill_diagonal(apart, np.inf)
        own = far[np.arange(len(cell)), cell][:, None]
        return (far - own) / np.maximum(2 * apart[cell], 1e-12)

    def distances(self, x: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """From each vector to what the codes of a list's members stand for."""
        parts = self.parts(x - self.centres[cell])
        return np.sqrt(sum(squared(p, w)[:, codes[:, k]] for k, (p, w) in enumerate(zip(parts, self.words))))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _unit(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    x = _matrix(column, width).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest of n points that the links (a, b) reach from each."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        if (least == low[a]).all() and (least == low[b]).all():
            return low
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is ``least_cosine`` or more.

    Returns one row per input row: its id, ``n_links`` (other rows linked to
    it), ``component_id`` (lowest id that links reach, its own included) and
    ``kept``, true for that lowest id.  Rows without a label or a vector, and
    vectors that are zero or hold null or non-finite numbers, link with
    nothing; so do those of another length than most.  Rows with a null id
    count as links and have a null component only if no other id is linked.

    The quantisers are fitted on ``SAMPLE`` vectors at most and all vectors
    are filed.  Two vectors at distance r in different lists have the border
    between the lists between them, so one of them is within r/2 of it and
    visits the other's list: no link is lost.  A code is dropped only if its
    known error cannot bring the pair within reach.  Equal vectors are one
    entry with a count, and lists are compared in tiles of bounded size, which
    give counts and the lowest linked vector, not pairs.
    """
    spark = vectors.sparkSession
    reach = float(np.sqrt(2 - 2 * least_cosine)) + 1e-9
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = stored(rows.select("id", "label", F.when(usable, F.col("vector")).alias("vector")), "vectors")
    sizes = (rows.where("vector is not null").groupBy(F.size("vector").alias("width")).count()
             .orderBy(F.desc("count"), "width").limit(1).collect())
    if not sizes:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    width, total = sizes[0]
    entry = F.struct("label", "vector")
    rows = rows.withColumn("node", F.when(F.size("vector") == width, F.xxhash64(entry)))
    entries = stored(
        rows.where("node is not null").groupBy("node").agg(
            F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies")),
        "vector-entries")

    share = min(1.0, SAMPLE / max(total, 1))
    sample = entries.where(F.pmod("node", F.lit(1_000_003)) < share * 1_000_003).select("vector").limit(2 * SAMPLE)
    x = _unit(sample.toArrow().column("vector"), width)
    if not len(x):
        x = _unit(entries.select("vector").limit(1).toArrow().column("vector"), width)
    lists = int(min(max(total // PER_LIST, 1), MOST_LISTS, max(len(x) // 8, 1)))
    index = Quantiser.fit(x, lists)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, visits, codes, error = index.file(_unit(batch.column("vector"), width), reach)
            at, to = np.nonzero(visits)
            at, to = np.concatenate([np.arange(len(cell)), at]), np.concatenate([cell, to])
            filed = batch.take(pa.array(at))
            for name, values in (("cell", to), ("home", cell[at]), ("error", error[at])):
                filed = filed.append_column(name, pa.array(values))
            yield filed.append_column("codes", pa.array([c.tobytes() for c in codes[at]], pa.binary()))

    label = vectors.schema[label_column].dataType.simpleString()
    filed = stored(entries.mapInArrow(
        file, f"node long, label {label}, vector array<double>, copies long, cell long, home long, "
              "error double, codes binary"), "inverted-lists")
    blocks = filed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
    tiles = (filed.join(blocks, ["label", "cell"])
             .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(table: pa.Table) -> pa.Table:
        """Links of one tile: between its two blocks, or within its only one."""
        get = lambda name: table.column(name).to_numpy()
        x, node, home, copies = _unit(table.column("vector"), width), get("node"), get("home"), get("copies")
        cell, block, low, high = get("cell")[0], get("block"), get("low")[0], get("high")[0]
        codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint8).reshape(len(x), -1)
        pairs = []
        for mine, theirs in ((low, high), (high, low))[:1 + (low != high)]:
            members = np.flatnonzero((block == theirs) & (home == cell))
            asking = np.flatnonzero(block == mine)
            near = index.distances(x[asking], cell, codes[members]) <= reach + get("error")[members] + 1e-9
            some, any_ = near.any(axis=1), near.any(axis=0)
            asking, members, near = asking[some], members[any_], near[some][:, any_]
            a, b = np.nonzero(near & (x[asking] @ x[members].T >= least_cosine))
            a, b = asking[a], members[b]
            # Two members meet in both directions here, and two visitors of each other in both lists.
            twice = home[a] == cell
            keep = np.where(twice, a < b, True)
            away = np.flatnonzero(~twice)
            if len(away):
                back = index.margin(squared(x[b[away]], index.centres), np.full(len(away), cell))
                keep[away] = (back[np.arange(len(away)), home[a[away]]] > reach / 2) | (cell < home[a[away]])
            pairs.append((a[keep], b[keep]))
        a, b = (np.concatenate(side) for side in zip(*pairs))
        links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "links": links[linked].astype(np.int64),
                         "reached": node[_lowest_linked(len(x), a, b)][linked]})

    found = stored(tiles.groupBy("label", "cell", "low", "high").applyInArrow(
        compare, "node long, links long, reached long"), "vector-links")
    grouped = components(found.select("node", "reached"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = (rows.select("id", "node").join(entries.select("node", "copies"), "node", "left")
              .join(links, "node", "left").join(grouped, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    lowest = joined.where("node is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return joined.join(lowest, "component", "left").select(
        F.col("id").alias(id_column),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
