"""Connected components of a link table by alternating large-star and small-star.

Each step is joins and aggregates on the links alone, so no component is ever
gathered in one task or on the driver. A large star moves every larger
neighbour of a node to the node's least neighbour; a small star does the same
for the smaller ones. After a few rounds, every node hangs directly on the
least id of its component and the links no longer change. The least neighbours
are written before they are joined: Spark can then split a node with very many
links over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.session import cut_lineage


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links, to see when they settle."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = cut_lineage(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root")), "least")
    return (both.where(F.col("dst") > F.col("src")).join(least, "src")
            .select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = cut_lineage(down.groupBy("src").agg(F.min("dst").alias("root")), "least")
    moved = down.join(least, "src").where(F.col("dst") != F.col("root")).select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    return moved.unionByName(least.select("src", F.col("root").alias("dst"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for every node of ``links`` (src, dst), where
    ``component`` is the least node id reachable.

    Self links and links with a null end are ignored; repeated links count
    once. Empty links give an empty table.
    """
    links = cut_lineage(links.select("src", "dst").where("src != dst").distinct(), "links")
    before = _state(links)
    while before[0]:
        links = cut_lineage(_small_star(_large_star(links)), "stars")
        after = _state(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return stars.unionByName(links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
