"""Banner clicks per day and per active day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import ProfileConfig
from streamgauge.functions import in_window

DEFAULT_CONFIG = ProfileConfig()


def daily_clicks(tracking: DataFrame, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clicks per creator and calendar day in the window (the first day is partial).

    Partial counts per task keep a bot-hammered creator from piling raw rows
    onto one reducer.
    """
    return (
        tracking.where(in_window("clickedTime", as_of, config.window_months))
        .groupBy("creatorId", F.to_date("clickedTime").alias("day"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def avg_daily_clicks(daily: DataFrame) -> DataFrame:
    """``ctr``: the mean clicks over days with clicks, rounded up (a count)."""
    return daily.groupBy("creatorId").agg(F.ceil(F.avg("clicks")).cast("long").alias("ctr"))


def attach_clicks(exposure: DataFrame, ctr: DataFrame) -> DataFrame:
    """Exposure rows with the creator's ctr, null when it had no click."""
    return exposure.join(ctr, "creatorId", "left").select("creatorId", "streamerId", "rip", "ctr")
