"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.session import checkpoint_root


def _beside_least(links: DataFrame, many: int) -> DataFrame:
    """``links`` with ``_least``, the smallest ``low`` of each ``node``.

    Nodes with more than ``many`` links get theirs by broadcast, so no task ever
    holds all links of such a node.
    """
    least = links.groupBy("node").agg(F.min("low").alias("_least"), F.count(F.lit(1)).alias("_links"))
    busy = F.broadcast(least.where(F.col("_links") > many).drop("_links"))
    others = least.where(F.col("_links") <= many).drop("_links")
    return links.join(busy, "node").union(links.join(busy, "node", "left_anti").join(others, "node"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: ``node, component``.

    ``links`` has two columns of node ids; direction, repeats, self-links and
    NULLs do not matter.  Nodes that are the smallest of their component are
    left out, as are nodes without links.  In turns, each node ties its larger
    and then its smaller neighbours to the smallest node around it, until every
    component is a star.  All steps are joins and pre-aggregated minimums on the
    cluster; the driver compares one checksum per turn.  At most 1,000 nodes have
    over a 500th of all links; only their minimums are broadcast.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("low").alias("component"))
        before = state
        many = state[0] // 500
        around = edges.union(edges.select("low", "node"))
        larger = (
            _beside_least(around, many)
            .where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.least("node", "_least").alias("low"))
            .distinct()
            .checkpoint()
        )
        least = larger.groupBy("node").agg(F.min("low").alias("_least"))
        smaller = _beside_least(larger, many).where(F.col("low") > F.col("_least"))
        edges = (
            smaller.select(F.col("low").alias("node"), F.col("_least").alias("low"))
            .union(least.select("node", "_least"))
            .distinct()
            .checkpoint()
        )
