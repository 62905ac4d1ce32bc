"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.session import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or itself if that is smaller."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _nearest(down)
    moved = down.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a``, ``b``); the component is its smallest node.

    Each step links the neighbours of a node to the smallest among them, so a
    component of any shape shrinks to a star in a logarithmic number of rounds.
    Only one row per link moves, and no node's neighbours are gathered in a list.
    An empty table gives an empty result; self-links and repeated links are allowed.
    """
    links = links.select("a", "b").where("a != b")
    before = None
    while True:
        links = stored(_small_star(_large_star(links).distinct()).where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
