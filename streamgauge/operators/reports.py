"""Planning reports over the month's broadcasts, ticks and published profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.config import PLATFORMS, ProfileConfig
from streamgauge.functions import in_window, r2
from streamgauge.operators.profile import cost_estimate
from streamgauge.operators.samples import broadcasts, categories, polls, polls_of
from streamgauge.sources.tables import Sources

DEFAULT_CONFIG = ProfileConfig()


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _month_broadcasts(sources: Sources, spec, as_of, config: ProfileConfig) -> DataFrame:
    return broadcasts(sources, spec).where(in_window("startDate", as_of, config.window_months))


def _month_polls(sources: Sources, spec, as_of, config: ProfileConfig) -> DataFrame:
    """Polls of the month's broadcasts, perhaps with others (see ``polls_of``)."""
    return polls_of(_month_broadcasts(sources, spec, as_of, config), polls(sources, spec))


def category_audience_ranking(sources: Sources, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Categories ranked per platform by polls of the month's broadcasts (creators or not).

    Polls are reduced per (broadcast, category) before meeting the broadcasts,
    and distinct broadcasters are counted from a (category, streamer) grouping.
    """
    frames = []
    for spec in PLATFORMS.values():
        per_stream = _month_polls(sources, spec, as_of, config).groupBy("streamId", "gameId").agg(
            F.count(F.lit(1)).alias("polls"), F.sum("viewer").alias("vsum"), F.count("viewer").alias("vn")
        )
        cats = categories(sources, spec).select("gameId", F.col("gameName").alias("name"))
        per_streamer = (
            per_stream.join(_month_broadcasts(sources, spec, as_of, config).select("streamId", "streamerId"), "streamId")
            .join(cats, "gameId", "inner")
            .groupBy("gameId", "name", "streamerId")
            .agg(F.sum("polls").alias("polls"), F.sum("vsum").alias("vsum"), F.sum("vn").alias("vn"))
        )
        per_game = per_streamer.groupBy("gameId", "name").agg(
            F.sum("polls").alias("polls"),
            F.count(F.lit(1)).alias("broadcasters"),
            F.try_divide(F.sum("vsum").cast("double"), F.sum("vn")).alias("mean_viewer"),
        )
        frames.append(per_game.select(F.lit(spec.name).alias("platform"), "*"))
    rank = F.row_number().over(Window.partitionBy("platform").orderBy(F.desc("polls"), F.asc("gameId")))
    return _union(frames).select(
        "platform",
        "gameId",
        "name",
        F.col("polls").cast("long").alias("polls"),
        r2(F.col("polls") / F.lit(float(config.polls_per_hour))).alias("hours"),
        F.col("broadcasters").cast("long").alias("broadcasters"),
        "mean_viewer",
        rank.cast("int").alias("rank"),
    )


def hourly_audience_heatmap(sources: Sources, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Polls, broadcasts and mean audience per platform, ISO weekday and hour of the poll."""
    frames = []
    for spec in PLATFORMS.values():
        per_stream = (
            _month_polls(sources, spec, as_of, config)
            .groupBy(
                "streamId",
                (F.weekday("time") + F.lit(1)).alias("weekday"),
                F.hour("time").alias("hour"),
            )
            .agg(F.count(F.lit(1)).alias("polls"), F.sum("viewer").alias("vsum"), F.count("viewer").alias("vn"))
        )
        month = _month_broadcasts(sources, spec, as_of, config).select("streamId")
        frames.append(
            per_stream.join(month, "streamId", "left_semi")
            .groupBy("weekday", "hour")
            .agg(
                F.sum("polls").cast("long").alias("polls"),
                F.count(F.lit(1)).alias("broadcasts"),
                F.try_divide(F.sum("vsum").cast("double"), F.sum("vn")).alias("mean_viewer"),
            )
            .select(
                F.lit(spec.name).alias("platform"),
                F.col("weekday").cast("int").alias("weekday"),
                F.col("hour").cast("int").alias("hour"),
                "polls",
                "broadcasts",
                "mean_viewer",
            )
        )
    return _union(frames)


def streamer_activity_calendar(sources: Sources, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Broadcasts started, their polls and hours per platform, streamer and start day."""
    frames = []
    for spec in PLATFORMS.values():
        per_stream = _month_polls(sources, spec, as_of, config).groupBy("streamId").agg(F.count(F.lit(1)).alias("n"))
        month = _month_broadcasts(sources, spec, as_of, config)
        frames.append(
            month.join(per_stream, "streamId", "left")
            .groupBy("streamerId", F.to_date("startDate").alias("day"))
            .agg(F.count(F.lit(1)).alias("broadcasts"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("polls"))
            .select(
                F.lit(spec.name).alias("platform"),
                "streamerId",
                "day",
                "broadcasts",
                "polls",
                r2(F.col("polls") / F.lit(float(config.polls_per_hour))).alias("hours"),
            )
        )
    return _union(frames)


def creator_daily_exposure(cpm: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """CPM ticks and banner hours per creator and day (no tick threshold)."""
    return (
        cpm.groupBy("creatorId", F.to_date("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("ticks"))
        .withColumn("ad_hours", r2(F.col("ticks") / F.lit(float(config.ticks_per_hour))))
    )


def campaign_delivery(window_ticks: DataFrame) -> DataFrame:
    """Ticks, distinct creators and first/last tick per campaign and stored type."""
    return window_ticks.groupBy("campaignId", "type").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.countDistinct("creatorId").alias("creators"),
        F.min("date").alias("first_tick"),
        F.max("date").alias("last_tick"),
    )


def audience_trend_weekly(stream_stats: DataFrame, streams: DataFrame) -> DataFrame:
    """Weekly typical audience per streamer and its change from the previous week with broadcasts."""
    weekly = (
        stream_stats.join(streams.select("streamId", "startDate"), "streamId", "inner")
        .groupBy(
            "streamerId",
            F.date_sub(F.to_date("startDate"), F.weekday("startDate")).alias("week_start"),
        )
        .agg(F.count(F.lit(1)).alias("broadcasts"), F.avg("viewer").alias("viewer"))
    )
    prev = F.lag("viewer").over(Window.partitionBy("streamerId").orderBy("week_start"))
    return weekly.withColumn("prev_viewer", prev).withColumn(
        "growth",
        F.when(
            F.col("viewer").isNotNull() & F.col("prev_viewer").isNotNull() & (F.col("prev_viewer") != 0),
            F.col("viewer") / F.col("prev_viewer") - F.lit(1.0),
        ),
    )


def profile_leaderboard(refreshed: DataFrame, top: int = 100) -> DataFrame:
    """Top profiles per platform by impressions (ties by creatorId).

    ``row_number() <= top`` is planned with a per-partition group limit ahead
    of the shuffle, so each task sends at most ``top`` rows per platform.
    """
    rank = F.row_number().over(Window.partitionBy("platform").orderBy(F.desc("impression"), F.asc("creatorId")))
    return (
        refreshed.select("platform", rank.alias("rank"), "creatorId", "impression", "cost", "viewer", "rip")
        .where(F.col("rank") <= top)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def cross_platform_profiles(twitch: DataFrame, afreeca: DataFrame) -> DataFrame:
    """Creators profiled on both platforms, side by side."""
    t = twitch.select(
        "creatorId",
        F.col("viewer").alias("twitch_viewer"),
        F.col("impression").alias("twitch_impression"),
        F.col("content").alias("twitch_content"),
    )
    a = afreeca.select(
        "creatorId",
        F.col("viewer").alias("afreeca_viewer"),
        F.col("impression").alias("afreeca_impression"),
        F.col("content").alias("afreeca_content"),
    )
    return t.join(a, "creatorId", "inner").select(
        "creatorId",
        "twitch_viewer",
        "afreeca_viewer",
        "twitch_impression",
        "afreeca_impression",
        (F.col("twitch_impression") + F.col("afreeca_impression")).alias("total_impression"),
        "twitch_content",
        "afreeca_content",
    )


def cost_price_sweep(refreshed: DataFrame, prices=(1, 2, 3, 4, 5), config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hourly cost of each profile at each price (the price list is a literal array, not a join)."""
    return (
        refreshed.select("platform", "creatorId", "viewer", "rip", F.explode(F.array(*[F.lit(int(p)) for p in prices])).alias("price"))
        .select("platform", "creatorId", F.col("price").cast("int").alias("price"), cost_estimate(F.col("price"), config).alias("cost"))
    )


def content_market_summary(refreshed: DataFrame) -> DataFrame:
    """Profiles, audience, impressions and mean exposure per platform and main content."""
    return refreshed.groupBy("platform", "content").agg(
        F.count(F.lit(1)).alias("creators"),
        F.sum("viewer").alias("viewers"),
        F.sum("impression").alias("impressions"),
        F.avg("rip").alias("mean_rip"),
    )


def streamer_hourly_viewers(rollup: DataFrame) -> DataFrame:
    """Audience per streamer and hour of day from the samples, for daypart pricing.

    ``polls`` counts every sample row; ``mean_viewer`` is the poll-weighted mean
    of the non-null audiences (null if none); ``peakview`` the largest.
    """
    return rollup.groupBy("streamerId", "hour").agg(
        F.sum("polls").alias("polls"),
        F.try_divide(F.sum("audience_sum").cast("double"), F.sum("audience_polls")).alias("mean_viewer"),
        F.max("audience_max").alias("peakview"),
    )


def campaign_creator_exposure(cpm: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """CPM ticks and banner hours per campaign and creator in the window, for billing."""
    return cpm.groupBy("campaignId", "creatorId").agg(
        F.count(F.lit(1)).alias("ticks"),
        r2(F.count(F.lit(1)) / F.lit(float(config.ticks_per_hour))).alias("ad_hours"),
        F.min("date").alias("first_tick"),
        F.max("date").alias("last_tick"),
    )
