"""Creators whose clicks or audience look machine-made.

Every creator gets a few signs, each larger the more it looks like a machine. A
sign's score is its distance from the median of all creators, in units of their
typical distance; both stay put when some of the creators are bots. All signs come
from counts and sums, so a creator with a huge share of the clicks is combined
before rows are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.config import PLATFORMS, PlatformSpec, ProfileConfig
from streamgauge.functions import in_window
from streamgauge.operators.delivery import click_attribution
from streamgauge.operators.samples import broadcasts, polls, polls_of
from streamgauge.sources.sinks import materialize
from streamgauge.sources.tables import Sources

DEFAULT_CONFIG = ProfileConfig()
SIGNS = ("unseen_clicks", "click_burst", "steady_audience")
#: The usual limit for scores built on medians.
SUSPICIOUS = 3.5
#: Broadcasts with fewer polls say nothing about how steady their audience is: half an hour on air.
LEAST_POLLS = 9


def click_signs(clicks: DataFrame) -> DataFrame:
    """(creatorId, clicks, unseen_clicks, busiest_minute) for clicks with their campaigns, as ``click_attribution`` gives them.

    Unseen clicks came while the creator showed no banner, which no viewer can do.
    """
    minutes = clicks.groupBy("creatorId", F.date_trunc("minute", "clickedTime").alias("minute")).agg(
        F.count("*").alias("clicks"), F.count_if(F.col("tick_time").isNull()).alias("unseen_clicks")
    )
    return minutes.groupBy("creatorId").agg(
        F.sum("clicks").alias("clicks"), F.sum("unseen_clicks").alias("unseen_clicks"), F.max("clicks").alias("busiest_minute")
    )


def _audience_moves(sources: Sources, spec: PlatformSpec, as_of, config: ProfileConfig) -> DataFrame:
    """(creatorId, polls, moved): polls of the creator's broadcasts, and the same times the audience's relative spread in them."""
    accounts = sources.table("creator_info").select("creatorId", F.col(spec.account_column).alias("streamerId")).where("streamerId is not null")
    streams = broadcasts(sources, spec).where(in_window("startDate", as_of, config.window_months))
    streams = materialize(streams.join(accounts.select("streamerId").distinct(), "streamerId", "left_semi").select("streamId", "streamerId"))
    seen = polls_of(streams, polls(sources, spec).where("viewer is not null").select("streamId", "viewer"))
    spread = seen.groupBy("streamId").agg(
        F.count("*").alias("polls"), F.avg("viewer").alias("mean"), F.stddev_pop("viewer").alias("spread")
    )
    by_account = (
        spread.where((F.col("polls") >= LEAST_POLLS) & (F.col("mean") > 0))
        .join(streams, "streamId")
        .groupBy("streamerId")
        .agg(F.sum("polls").alias("polls"), F.sum(F.col("polls") * F.col("spread") / F.col("mean")).alias("moved"))
    )
    return by_account.join(accounts, "streamerId").select("creatorId", "polls", "moved")


def _typical(name: str) -> Column:
    return F.percentile_approx(name, 0.5, 10000)


def outlier_scores(signs: DataFrame) -> DataFrame:
    """(creatorId, sign, value, score) for rows of (creatorId, sign, value, chance); null values are left out.

    The typical distance is the median distance from the median, scaled to a
    normal distribution's deviation. Where more than half of the creators have one
    value it is 0, and the mean distance takes its place. It is never below
    ``chance``, the deviation that chance alone gives the sign. If all values are
    equal, the scores are 0.
    """
    known = signs.where("value is not null")
    centres = known.groupBy("sign").agg(_typical("value").alias("centre"))
    away = known.join(F.broadcast(centres), "sign").withColumn("away", F.abs(F.col("value") - F.col("centre")))
    widths = away.groupBy("sign").agg(_typical("away").alias("median"), F.avg("away").alias("mean"), F.max("chance").alias("chance"))
    width = F.when(F.col("median") > 0, 1.4826 * F.col("median")).when(F.col("mean") > 0, 1.2533 * F.col("mean"))
    width = F.greatest(width, F.when(F.col("chance") > 0, F.col("chance")))
    score = F.coalesce((F.col("value") - F.col("centre")) / F.col("width"), F.lit(0.0))
    return away.join(F.broadcast(widths.select("sign", width.alias("width"))), "sign").select("creatorId", "sign", "value", score.alias("score"))


def suspicious_creators(sources: Sources, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Signs of machine-made traffic for every creator with clicks or broadcasts in the window.

    ``unseen_clicks`` came while no banner was up, ``click_burst`` looks at the
    clicks of the busiest minute, and ``steady_audience`` at broadcasts whose
    audience hardly moves. ``reasons`` lists the signs that score over
    ``SUSPICIOUS``, ``score`` is the largest of all, and ``audience_spread`` is null
    without a broadcast of half an hour.
    """
    clicks = click_signs(click_attribution(sources.table("tracking"), sources.table("campaign_log"), as_of, config))
    moves = reduce(DataFrame.unionByName, [_audience_moves(sources, spec, as_of, config) for spec in PLATFORMS.values()])
    moves = moves.groupBy("creatorId").agg((F.sum("moved") / F.sum("polls")).alias("audience_spread"))
    facts = materialize(clicks.join(moves, "creatorId", "full").fillna(0, ["clicks", "unseen_clicks", "busiest_minute"]))

    # The square root of a count varies by about one half by chance, whether the count is small or large.
    values = ((F.sqrt("unseen_clicks"), 0.5), (F.sqrt("busiest_minute"), 0.5), (-F.log(F.col("audience_spread") + 0.01), 0.0))
    signs = F.array(
        *(
            F.struct(F.lit(name).alias("sign"), value.alias("value"), F.lit(chance).alias("chance"))
            for name, (value, chance) in zip(SIGNS, values, strict=True)
        )
    )
    scores = outlier_scores(facts.select("creatorId", F.inline(signs)))
    found = scores.groupBy("creatorId").agg(
        F.max("score").alias("score"),
        F.sort_array(F.collect_list(F.when(F.col("score") > SUSPICIOUS, F.col("sign")))).alias("reasons"),
    )
    return facts.join(found, "creatorId").select(
        "creatorId", "clicks", "unseen_clicks", "busiest_minute", "audience_spread", "score", "reasons", (F.size("reasons") > 0).alias("suspicious")
    )
