"""Duplicate-registration groups: connected components of creators sharing accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import PLATFORMS
from streamgauge.operators.components import connected_components

_LAST = "\U0010ffff"


def account_edges(creator_info: DataFrame) -> DataFrame:
    """(creatorId, node) for every non-null, non-empty account; the node names platform and account."""
    frames = [
        creator_info.select(
            "creatorId", F.concat(F.lit(f"{spec.name}:"), F.col(spec.account_column)).alias("node")
        ).where(F.col(spec.account_column).isNotNull() & (F.col(spec.account_column) != F.lit("")))
        for spec in PLATFORMS.values()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def connected_creators(edges: DataFrame) -> DataFrame:
    """(creatorId, group_id): the smallest creatorId reachable through shared accounts."""
    # The prefix sorts accounts after all creators, so a component's smallest node is a creator.
    links = edges.select(F.col("creatorId").alias("src"), F.concat(F.lit(_LAST), "node").alias("dst"))
    return (
        connected_components(links)
        .where(~F.startswith("node", F.lit(_LAST)))
        .select(F.col("node").alias("creatorId"), F.col("component").alias("group_id"))
    )


def shared_account_groups(creator_info: DataFrame) -> DataFrame:
    """Creators in a group of two or more, with the group's smallest creatorId and size."""
    groups = connected_creators(account_edges(creator_info))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return groups.join(sizes, "group_id", "inner").select("creatorId", "group_id", "group_size")
