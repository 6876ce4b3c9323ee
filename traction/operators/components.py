"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traction.operators.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node that ``links`` name.

    ``links`` has columns ``a`` and ``b`` of one ordered type; direction, repeats
    and loops do not matter, and a link with a null end is no link. Alternates two
    steps until nothing changes: every node hands its greater neighbours, then its
    smaller ones, to the smallest node it knows. The number of rounds grows with
    the logarithm of the longest path, and links never multiply. Each round is
    stored in the checkpoint folder, so a lost executor costs one round at most.
    """
    named = links.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = named.select(F.col("a").alias("node")).union(named.select("b")).distinct()
    links = cut_lineage(_upward(named))
    state = _state(links)
    while True:
        links = cut_lineage(_to_smallest(_to_smallest(links, greater=True), greater=False))
        before, state = state, _state(links)
        if state == before:
            break
    found = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _upward(links: DataFrame) -> DataFrame:
    """Each link once, as smaller node ``a`` and greater node ``b``."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame, greater: bool) -> DataFrame:
    """Link the greater (or else the smaller) neighbours of every node to the smallest node it knows."""
    down = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    pairs = down.union(links.select("a", "b")) if greater else down
    smallest = pairs.groupBy("node").agg(F.min(F.least("node", "other")).alias("least"))
    moved = pairs.join(smallest, "node")
    if greater:
        return _upward(moved.where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b")))
    kept = moved.select(F.col("least").alias("a"), F.col("other").alias("b"))
    return _upward(kept.union(smallest.select("least", "node")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
