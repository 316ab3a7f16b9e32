"""Connected components of an edge table by alternating star contraction.

Every step re-hangs neighbours onto the smallest node they can see, so a chain
of n nodes collapses in about log(n) steps, not n, and there is no limit on the
number of steps. Only minima per node are aggregated (combined map-side) and
the joins carry one row per edge, so a node with a huge share of all edges is
split by adaptive execution like any other skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.sources.sinks import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): each node of ``edges`` (src, dst) with the smallest node it can reach.

    Edges have no direction. Null ends and edges from a node to itself link
    nothing and are left out; an empty edge table gives an empty result.
    """
    checkpoint_dir(edges.sparkSession)
    # Each edge is held once, from its larger to its smaller end.
    links = (
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(links)
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        after = _fingerprint(links)
        if after == state:
            break
        state = after
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node onto the smallest node it sees (itself included)."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return (
        both.where("dst > src")
        .join(lowest, "src")
        .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours onto the smallest of them."""
    lowest = links.groupBy("src").agg(F.min("dst").alias("low"))
    moved = links.join(lowest, "src").where("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Count and hash sum of the links: equal for equal link tables."""
    hashed = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashed)).first())
