"""What banners really delivered: the audience present while they were up, and the clicks they drew.

An ad tick stands for ten minutes of banner from its time on. Ticks, polls and
clicks are matched through ten-minute slots: what belongs to a tick lies in the
tick's own slot or in the next one. Joins on (creator, slot) spread a creator with
a huge share of the rows over time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.config import PLATFORMS, PlatformSpec, ProfileConfig
from streamgauge.functions import as_of_literal, in_window, window_cutoff
from streamgauge.operators.samples import broadcasts, polls, polls_of
from streamgauge.sources.sinks import materialize
from streamgauge.sources.tables import Sources

DEFAULT_CONFIG = ProfileConfig()


def _tick_length() -> Column:
    return F.expr("INTERVAL 10 MINUTES")


def _slot(time: str) -> Column:
    return F.window(time, "10 minutes")["start"]


def _own_and_next_slot(ticks: DataFrame) -> DataFrame:
    """Each row of ``ticks`` under the slot of its ``date`` and under the one after it."""
    placed = ticks.withColumn("slot", _slot("date"))
    return placed.withColumn("slot", F.explode(F.array("slot", F.col("slot") + _tick_length())))


def shown_banners(campaign_log: DataFrame) -> DataFrame:
    """(creatorId, slot, shown): the ticks that can cover a moment of the slot, latest first, as (date, campaignId).

    Of the ticks at one time the smallest campaignId stands for all.
    """
    ticks = campaign_log.groupBy("creatorId", "date").agg(F.min("campaignId").alias("campaignId"))
    shown = F.sort_array(F.collect_list(F.struct("date", "campaignId")), asc=False)
    return _own_and_next_slot(ticks).groupBy("creatorId", "slot").agg(shown.alias("shown"))


def attributed(clicks: DataFrame, campaign_log: DataFrame) -> DataFrame:
    """Each click with the campaign of the creator's latest tick less than ten minutes before it.

    Ticks of any type count. Clicks without a banner stay, with a null campaignId
    and tick_time. Every click meets one row of ``shown_banners``, so repeated ticks
    repeat no click and no regrouping by click is needed; a creator with very many
    clicks in one slot is split by adaptive execution.
    """
    up = F.filter("shown", lambda tick: (tick["date"] <= F.col("clickedTime")) & (tick["date"] > F.col("clickedTime") - _tick_length()))
    return (
        clicks.withColumn("slot", _slot("clickedTime"))
        .join(shown_banners(campaign_log), ["creatorId", "slot"], "left")
        .withColumn("tick", F.get(up, F.lit(0)))
        .select("clickId", "creatorId", "clickedTime", "tick.campaignId", F.col("tick.date").alias("tick_time"))
    )


def click_attribution(
    tracking: DataFrame, campaign_log: DataFrame, as_of, config: ProfileConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``attributed`` for the clicks in the window; a tick from just before it may serve."""
    clicks = tracking.where(in_window("clickedTime", as_of, config.window_months))
    return attributed(clicks, campaign_log.where(F.col("date") > window_cutoff(as_of, config.window_months) - _tick_length()))


def _platform_impressions(sources: Sources, spec: PlatformSpec, ticks: DataFrame, as_of, config: ProfileConfig) -> DataFrame:
    accounts = sources.table("creator_info").select("creatorId", F.col(spec.account_column).alias("streamerId"))
    booked = ticks.join(accounts.where("streamerId is not null"), "creatorId")
    moments = materialize(booked.select("streamerId", "date").distinct())

    streams = broadcasts(sources, spec).join(moments.select("streamerId").distinct(), "streamerId", "left_semi")
    streams = materialize(streams.select("streamId", "streamerId"))
    # A tick's polls come after it, so none from before the window count.
    rows = polls(sources, spec).where(in_window("time", as_of, config.window_months) & F.col("viewer").isNotNull())
    seen = (
        polls_of(streams, rows.select("streamId", "viewer", "time"))
        .join(streams, "streamId")
        .groupBy("streamerId", "time")
        .agg(F.sum("viewer").alias("viewers"), F.count("viewer").alias("polls"))
        .withColumn("slot", _slot("time"))
    )
    during = (F.col("time") >= F.col("date")) & (F.col("time") < F.col("date") + _tick_length())
    audience = (
        _own_and_next_slot(moments)
        .join(seen, ["streamerId", "slot"])
        .where(during)
        .groupBy("streamerId", "date")
        .agg((F.sum("viewers") / F.sum("polls")).alias("audience"))
    )
    return (
        booked.join(audience, ["streamerId", "date"], "left")
        .groupBy("campaignId", "type", "creatorId")
        .agg(
            F.sum("ticks").alias("ticks"),
            F.sum(F.when(F.col("audience").isNotNull(), F.col("ticks")).otherwise(0)).alias("live_ticks"),
            F.coalesce(F.sum(F.col("ticks") * F.col("audience")), F.lit(0.0)).alias("impressions"),
        )
        .select(F.lit(spec.name).alias("platform"), "*")
    )


def measured_impressions(sources: Sources, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Audience reached per platform, campaign, pricing type and creator in the window.

    A tick's audience is the mean of the audiences polled during its ten minutes
    over all broadcasts of the creator's account; ``live_ticks`` are the ticks that
    have one and ``impressions`` adds them up. Repeated ticks and polls count each
    time. Creators that share an account each have rows.
    """
    window = sources.table("campaign_log").where(in_window("date", as_of, config.window_months))
    ticks = materialize(window.groupBy("campaignId", "type", "creatorId", "date").agg(F.count("*").alias("ticks")))
    return reduce(DataFrame.unionByName, [_platform_impressions(sources, spec, ticks, as_of, config) for spec in PLATFORMS.values()])


def campaign_performance(
    ticks: DataFrame, impressions: DataFrame, clicks: DataFrame, price: int = DEFAULT_CONFIG.price
) -> DataFrame:
    """Creators, impressions, clicks and cost of every campaign with a tick or a click.

    ``ticks`` are the window's ad ticks, ``impressions`` comes from
    ``measured_impressions`` and ``clicks`` from ``click_attribution``. Only
    impressions of type CPM cost anything. The click rate of a campaign without
    impressions is null.
    """
    cpm = F.when(F.col("type") == "CPM", F.col("impressions")).otherwise(0.0)
    none, nothing = F.lit(0).cast("long"), F.lit(0.0)
    parts = [
        ticks.groupBy("campaignId", "creatorId").agg(F.lit(1)).groupBy("campaignId").agg(F.count("*").alias("creators"))
        .select("campaignId", "creators", nothing.alias("impressions"), none.alias("clicks"), nothing.alias("cpm")),
        impressions.select("campaignId", none.alias("creators"), "impressions", none.alias("clicks"), cpm.alias("cpm")),
        clicks.where("campaignId is not null").groupBy("campaignId").agg(F.count("*").alias("clicks"))
        .select("campaignId", none.alias("creators"), nothing.alias("impressions"), "clicks", nothing.alias("cpm")),
    ]
    total = reduce(DataFrame.unionByName, parts).groupBy("campaignId").agg(
        *(F.sum(name).alias(name) for name in ("creators", "impressions", "clicks", "cpm"))
    )
    rate = F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions"))
    return total.select("campaignId", "creators", "impressions", "clicks", rate.alias("click_rate"), (price * F.col("cpm")).alias("cost"))


def click_forecast(
    campaign_log: DataFrame, tracking: DataFrame, as_of, days: int = 7, prior_ticks: float = 40.0
) -> DataFrame:
    """Clicks expected for the banner time booked in the last ``days`` before ``as_of``, beside those that came.

    A creator's rate of clicks per tick is learned from the time before and drawn
    toward the overall rate, as if every creator had ``prior_ticks`` more ticks at
    that rate; so those seldom booked before get nearly the overall rate.
    """
    end = as_of_literal(as_of)
    split = end - F.expr(f"INTERVAL {days} DAYS")
    known_ticks, known_clicks = campaign_log.where(F.col("date") <= split), tracking.where(F.col("clickedTime") <= split)
    drawn = attributed(known_clicks, known_ticks).where("campaignId is not null").groupBy("creatorId").agg(F.count("*").alias("c"))
    past = known_ticks.groupBy("creatorId").agg(F.count("*").alias("t")).join(drawn, "creatorId", "left").fillna(0, ["c"])
    past = materialize(past)
    overall = past.agg(F.coalesce(F.sum("c") / F.sum("t"), F.lit(0.0)).alias("rate")).first()["rate"]

    booked = campaign_log.where((F.col("date") > split) & (F.col("date") <= end)).groupBy("creatorId").agg(F.count("*").alias("ticks"))
    week = tracking.where((F.col("clickedTime") > split) & (F.col("clickedTime") <= end))
    came = attributed(week, campaign_log.where(F.col("date") > split - _tick_length())).where("campaignId is not null")
    came = came.groupBy("creatorId").agg(F.count("*").alias("clicks"))
    rate = (F.coalesce("c", F.lit(0)) + prior_ticks * overall) / (F.coalesce("t", F.lit(0)) + prior_ticks)
    return (
        booked.join(came, "creatorId", "left")
        .join(past, "creatorId", "left")
        .select("creatorId", "ticks", F.coalesce("clicks", F.lit(0)).alias("clicks"), (F.col("ticks") * rate).alias("predicted_clicks"))
    )
