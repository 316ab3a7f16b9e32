"""Assembling the wide profile row, the estimates and the completeness filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import ProfileConfig
from streamgauge.functions import r0
from streamgauge.operators.exposure import with_exposure
from streamgauge.sources.schemas import PROFILE_COLUMNS

DEFAULT_CONFIG = ProfileConfig()

ASSEMBLED_COLUMNS = ("streamerId",) + PROFILE_COLUMNS


def impression_estimate(config: ProfileConfig = DEFAULT_CONFIG) -> F.Column:
    """((airtime * viewer) * ticks-per-hour) * rip in doubles, whole number."""
    return r0(
        (F.col("airtime").cast("double") * F.col("viewer").cast("double")) * F.lit(float(config.ticks_per_hour))
        * F.col("rip")
    )


def cost_estimate(price: float | int | F.Column, config: ProfileConfig = DEFAULT_CONFIG) -> F.Column:
    """((viewer * ticks-per-hour) * price) * rip in doubles, whole number."""
    p = price if isinstance(price, F.Column) else F.lit(float(price))
    return r0((F.col("viewer").cast("double") * F.lit(float(config.ticks_per_hour))) * p.cast("double") * F.col("rip"))


def assemble_profile(
    clicked: DataFrame,
    audience: DataFrame,
    content_graph: DataFrame,
    main_content: DataFrame,
    time_graph: DataFrame,
    top_dayparts: DataFrame,
    followers: DataFrame,
    config: ProfileConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One wide row per exposed creator; a missing feature is null.

    Every feature table holds one row per streamerId and comes out of an
    aggregation keyed by streamerId, so the joins line up on one partitioning.
    """
    wide = (
        clicked.join(audience, "streamerId", "left")
        .join(content_graph, "streamerId", "left")
        .join(main_content, "streamerId", "left")
        .join(time_graph, "streamerId", "left")
        .join(top_dayparts, "streamerId", "left")
        .join(followers.select("streamerId", F.col("follower").alias("followers")), "streamerId", "left")
    )
    return wide.select(
        "streamerId",
        "followers",
        "ctr",
        "airtime",
        "viewer",
        impression_estimate(config).alias("impression"),
        cost_estimate(config.price, config).alias("cost"),
        "content",
        "openHour",
        "timeGraphData",
        "contentsGraphData",
        "peakview",
        "rip",
        "creatorId",
    )


def assemble_from_features(
    impressions: DataFrame,
    features: DataFrame,
    ctr: DataFrame,
    followers: DataFrame,
    config: ProfileConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The wide profile row per exposed creator from the fused per-streamer features.

    Exposure is computed on the joined row (ad hours over the streamer's
    broadcast hours, kept above the minimum, then capped), then the creator's
    ctr and the account's followers are attached; missing matches stay null.
    """
    exposed = with_exposure(impressions.join(features, "streamerId", "inner"), config)
    wide = exposed.join(ctr, "creatorId", "left").join(
        followers.select("streamerId", F.col("follower").alias("followers")), "streamerId", "left"
    )
    return wide.select(
        "streamerId",
        "followers",
        "ctr",
        "airtime",
        "viewer",
        impression_estimate(config).alias("impression"),
        cost_estimate(config.price, config).alias("cost"),
        "content",
        "openHour",
        "timeGraphData",
        "contentsGraphData",
        "peakview",
        "rip",
        "creatorId",
    )


def estimated_impressions(assembled: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Impressions per broadcast for rows with airtime, viewer and rip."""
    return assembled.where(
        F.col("airtime").isNotNull() & F.col("viewer").isNotNull() & F.col("rip").isNotNull()
    ).select("creatorId", "airtime", "viewer", "rip", impression_estimate(config).alias("impression"))


def estimated_cost(assembled: DataFrame, price: float | int = 2, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hourly cost at ``price`` per impression for rows with viewer and rip."""
    return assembled.where(F.col("viewer").isNotNull() & F.col("rip").isNotNull()).select(
        "creatorId", "viewer", "rip", cost_estimate(price, config).alias("cost")
    )


def complete_profiles(assembled: DataFrame) -> DataFrame:
    """The rows that get written: every profile column present."""
    return assembled.select(*PROFILE_COLUMNS).dropna(how="any")
