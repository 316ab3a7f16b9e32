"""Sketch-based aggregates: quantiles, distinct reach and heavy categories.

All three are mergeable aggregates with a map-side combine, so a streamer or
category holding a large share of the polls adds one sketch per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.config import PLATFORMS, ProfileConfig
from streamgauge.functions import in_window
from streamgauge.operators.samples import broadcasts, categories, polls
from streamgauge.sources.tables import Sources

DEFAULT_CONFIG = ProfileConfig()


def approx_audience_quantiles(sample_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each streamer's non-null audiences.

    ``percentile_approx`` with ``accuracy`` a keeps the rank error within n / a,
    well inside 1% of the streamer's polls at the default.
    """
    q = F.percentile_approx("viewer", [0.5, 0.9], accuracy)
    return (
        sample_rows.where(F.col("viewer").isNotNull())
        .groupBy("streamerId")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("polls_used"))
        .select(
            "streamerId",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            "polls_used",
        )
    )


def approx_category_reach(sources: Sources, as_of, rsd: float = 0.01, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate distinct broadcasters and exact polls per known category of the month."""
    frames = []
    for spec in PLATFORMS.values():
        per_stream = polls(sources, spec).groupBy("streamId", "gameId").agg(F.count(F.lit(1)).alias("polls"))
        month = broadcasts(sources, spec).where(in_window("startDate", as_of, config.window_months))
        known = categories(sources, spec).select("gameId")
        frames.append(
            per_stream.join(month.select("streamId", "streamerId"), "streamId", "inner")
            .join(known, "gameId", "left_semi")
            .groupBy("gameId")
            .agg(
                F.approx_count_distinct("streamerId", rsd).cast("long").alias("broadcasters"),
                F.sum("polls").cast("long").alias("polls"),
            )
            .select(F.lit(spec.name).alias("platform"), "gameId", "broadcasters", "polls")
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def approx_heavy_categories(sources: Sources, as_of, share: float = 0.01, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Categories above ``share`` of a platform's polls of the month.

    The category domain is small, so the per-category counts are exact partial
    aggregates (well within any sketch's error); the platform total is a window
    over one row per category.
    """
    frames = []
    for spec in PLATFORMS.values():
        month = broadcasts(sources, spec).where(in_window("startDate", as_of, config.window_months)).select("streamId")
        per_stream = (
            polls(sources, spec)
            .where(F.col("gameId").isNotNull())
            .groupBy("streamId", "gameId")
            .agg(F.count(F.lit(1)).alias("polls"))
        )
        frames.append(
            per_stream.join(month, "streamId", "left_semi")
            .groupBy("gameId")
            .agg(F.sum("polls").alias("polls_estimate"))
            .select(F.lit(spec.name).alias("platform"), "gameId", "polls_estimate")
        )
    counts = reduce(lambda a, b: a.unionByName(b), frames)
    total = F.sum("polls_estimate").over(Window.partitionBy("platform"))
    return (
        counts.withColumn("n", total)
        .where(F.col("polls_estimate") > F.col("n") * F.lit(share))
        .select(
            "platform",
            "gameId",
            F.col("polls_estimate").cast("long").alias("polls_estimate"),
            (F.col("polls_estimate") / F.col("n")).alias("share"),
        )
    )
