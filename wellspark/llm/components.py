"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.sources.storage import checkpointed


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(node, root)``, except roots themselves.

    The root is the smallest node of the component. Each round hangs the
    neighbours of a node under its smallest neighbour, first the larger ones,
    then the smaller ones, until nothing changes. A round is made of grouped
    minima and joins, so a node with very many links is never gathered in one
    task, and no link reaches the driver. Links of a node to itself are ignored;
    an empty table gives an empty result.
    """
    links = checkpointed(
        links.where("node <> root")
        .select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
        .distinct()
    )
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        above = (
            both.join(lowest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        above = checkpointed(above)
        lowest = above.groupBy("node").agg(F.min("root").alias("low"))
        below = above.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), "low")
        links = checkpointed(below.union(lowest).toDF("node", "root").distinct())
        before, now = now, _state(links)
    return links
