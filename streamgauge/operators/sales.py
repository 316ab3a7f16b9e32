"""What sales can still offer: banner-free audience, and streamers who could be recruited."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import PLATFORMS, PlatformSpec, ProfileConfig
from streamgauge.functions import daypart, in_window
from streamgauge.operators.audits import loose_account
from streamgauge.operators.delivery import shown_banners
from streamgauge.operators.features import streamer_features
from streamgauge.operators.samples import broadcasts, categories, poll_rollup, polls, polls_of
from streamgauge.sources.sinks import materialize
from streamgauge.sources.tables import Sources

DEFAULT_CONFIG = ProfileConfig()


def unsold_audience(sources: Sources, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Polls with and without a banner per platform, creator and daypart, and the impressions still free.

    Counted are polls of the broadcasts that started in the window. A poll has a
    banner if the creator has an ad tick of any type less than ten minutes before
    it. Creators that share an account are judged by their own ticks.
    """
    shown = materialize(shown_banners(sources.table("campaign_log")))
    return reduce(DataFrame.unionByName, [_platform_unsold(sources, spec, shown, as_of, config) for spec in PLATFORMS.values()])


def _platform_unsold(sources: Sources, spec: PlatformSpec, shown: DataFrame, as_of, config: ProfileConfig) -> DataFrame:
    accounts = sources.table("creator_info").select("creatorId", F.col(spec.account_column).alias("streamerId")).where("streamerId is not null")
    month = broadcasts(sources, spec).where(in_window("startDate", as_of, config.window_months))
    streams = materialize(month.join(accounts, "streamerId", "left_semi").select("streamId", "streamerId"))
    # Equal moments of an account are judged once, however many polls they have.
    moments = (
        polls_of(streams, polls(sources, spec).select("streamId", "time", "viewer"))
        .join(streams, "streamId")
        .groupBy("streamerId", "time")
        .agg(F.count("*").alias("polls"), F.coalesce(F.sum("viewer"), F.lit(0)).alias("viewers"))
        .join(accounts, "streamerId")
        .withColumn("slot", F.window("time", "10 minutes")["start"])
    )
    up = F.exists("shown", lambda tick: (tick["date"] <= F.col("time")) & (tick["date"] > F.col("time") - F.expr("INTERVAL 10 MINUTES")))
    covered = F.coalesce(up, F.lit(False))
    polls_per_tick = config.polls_per_hour / config.ticks_per_hour
    return (
        moments.join(shown, ["creatorId", "slot"], "left")
        .withColumn("covered", covered)
        .groupBy("creatorId", daypart(F.hour("time")).alias("daypart"))
        .agg(
            F.sum("polls").alias("polls"),
            F.sum(F.when(F.col("covered"), F.col("polls")).otherwise(0)).alias("covered_polls"),
            (F.sum(F.when(F.col("covered"), 0).otherwise(F.col("viewers"))) / polls_per_tick).alias("unsold_impressions"),
        )
        .select(F.lit(spec.name).alias("platform"), "*")
    )


def recruitment_prospects(sources: Sources, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Regular streamers without a registered creator, with the figures of a profile.

    Accounts are typed by hand, so white space around them and upper case are
    ignored when they are looked up. ``impression`` is the profile's estimate for a
    banner that is always up; it is null for streamers without a known audience.
    """
    return reduce(DataFrame.unionByName, [_platform_prospects(sources, spec, as_of, config) for spec in PLATFORMS.values()])


def _platform_prospects(sources: Sources, spec: PlatformSpec, as_of, config: ProfileConfig) -> DataFrame:
    taken = sources.table("creator_info").select(loose_account(F.col(spec.account_column)).alias("form")).where("form is not null").distinct()
    month = broadcasts(sources, spec).where(in_window("startDate", as_of, config.window_months))
    free = month.withColumn("form", loose_account(F.col("streamerId"))).join(taken, "form", "left_anti")
    rollup = poll_rollup(materialize(free.select("streamId", "streamerId")), polls(sources, spec), categories(sources, spec), spec)
    return (
        streamer_features(rollup, config)
        # Both are missing together with the figures they come from; the audience alone may be unknown.
        .where("airtime is not null and contentsGraphData is not null")
        .select(
            F.lit(spec.name).alias("platform"), "streamerId", "viewer", "peakview", "airtime", "content", "openHour",
            (F.col("airtime") * F.col("viewer") * config.ticks_per_hour).alias("impression"),
        )
    )
