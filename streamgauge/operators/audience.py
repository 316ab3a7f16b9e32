"""Audience size and airtime per broadcast and per streamer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import ProfileConfig
from streamgauge.functions import r0, r2

DEFAULT_CONFIG = ProfileConfig()


def stream_stats(rollup: DataFrame) -> DataFrame:
    """Mean and peak audience and poll count per broadcast.

    A null audience is skipped by the mean and the maximum, but its poll is
    counted. The mean is an exact long sum over a count, so it does not depend
    on the order rows arrive in.
    """
    return rollup.groupBy("streamerId", "streamId").agg(
        F.try_divide(F.sum("audience_sum").cast("double"), F.sum("audience_polls")).alias("viewer"),
        F.max("audience_max").alias("peakview"),
        F.sum("polls").alias("polls"),
    )


def audience_stats(stats: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typical audience, peak audience and airtime per streamer.

    ``viewer`` is the unweighted mean of the broadcast means; ``airtime`` the
    mean polls per broadcast in hours. Streamers whose broadcasts average fewer
    polls than an hour's worth drop out (short broadcasts are not removed one
    by one). The mean of means is rounded to 9 places before the whole-number
    round, so floating-point addition order cannot flip a value at .5.
    """
    per_hour = float(config.polls_per_hour)
    return (
        stats.groupBy("streamerId")
        .agg(
            F.avg("viewer").alias("mean_viewer"),
            F.max("peakview").alias("peakview"),
            F.avg("polls").alias("mean_polls"),
        )
        .where(F.col("mean_polls") >= F.lit(per_hour))
        .select(
            "streamerId",
            r0(F.round(F.col("mean_viewer"), 9)).alias("viewer"),
            F.col("peakview").cast("long").alias("peakview"),
            r0(F.col("mean_polls") / F.lit(per_hour)).alias("airtime"),
        )
    )


def broadcast_hours(rollup: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hours on air per streamer: sample rows / polls-per-hour, two places."""
    return (
        rollup.groupBy("streamerId")
        .agg(F.sum("polls").alias("n"))
        .select("streamerId", r2(F.col("n") / F.lit(float(config.polls_per_hour))).alias("broad_time"))
    )
