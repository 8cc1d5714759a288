"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.tables import brief_shuffles, stored


def _with_lowest(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the lowest ``other`` of its node."""
    return links.join(links.groupBy("node").agg(F.min("other").alias("lowest")), "node")


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one root and no root hangs on another node."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("other", F.lit(0), F.lit(1)))
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    with brief_shuffles(links.sparkSession):
        return seen.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component``, its lowest node.

    ``links`` holds two columns of one ordered type, in either direction;
    repeats, nulls and links of a node to itself add nothing.  Nodes are hung
    alternately on the lowest node among all their neighbours and among their
    lower ones, which settles in a number of rounds that grows with the
    logarithm of the node count.  Each round is written to the shared folder,
    and only aggregates by node are shuffled against the links, so a node with
    very many links is split over tasks by adaptive execution.
    """
    a, b = links.columns
    links = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(),
        "links")
    while not _settled(links):
        both = links.union(links.select("other", "node"))
        higher = (_with_lowest(both).where("other > node")
                  .select(F.col("other").alias("node"), F.least("node", "lowest").alias("other"))
                  .distinct())
        lower = _with_lowest(higher)
        links = stored(
            lower.where("other != lowest").select(F.col("other").alias("node"), "lowest")
            .union(lower.select("node", "lowest"))
            .distinct().withColumnRenamed("lowest", "other"), "links")
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.withColumnRenamed("other", "component").union(roots)
