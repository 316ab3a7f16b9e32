"""Who gets profiled: windowed CPM ticks, tick counts, target creators, ad hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import PlatformSpec, ProfileConfig
from streamgauge.functions import in_window, r2

DEFAULT_CONFIG = ProfileConfig()


def trailing_month(df: DataFrame, ts: str, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose ``ts`` lies strictly after ``as_of`` minus the window; no upper bound."""
    return df.where(in_window(ts, as_of, config.window_months))


def cpm_ticks(campaign_log: DataFrame, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """In-window ad ticks whose type is exactly ``CPM`` (impression-priced banners)."""
    return trailing_month(campaign_log, "date", as_of, config).where(F.col("type") == F.lit("CPM"))


def ad_tick_counts(cpm: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """CPM ticks per creator, keeping creators with more than the minimum.

    Counted before any join, so the map-side partial count shrinks the data
    before the shuffle, and a creator with a huge share of ticks costs one row
    per task.
    """
    return (
        cpm.groupBy("creatorId")
        .agg(F.count(F.lit(1)).alias("ticks"))
        .where(F.col("ticks") > F.lit(config.min_ticks_exclusive))
    )


def target_creators(tick_counts: DataFrame, creator_info: DataFrame, spec: PlatformSpec) -> DataFrame:
    """Creators with enough ticks and an account on the platform.

    ``streamerId`` is the account text as stored; creators sharing an account
    keep one row each.
    """
    accounts = creator_info.select("creatorId", F.col(spec.account_column).alias("streamerId")).where(
        F.col("streamerId").isNotNull()
    )
    return tick_counts.join(accounts, "creatorId", "inner").select("creatorId", "streamerId", "ticks")


def impression_hours(targets: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Banner hours per target creator: ticks / ticks-per-hour, rounded to two places."""
    return targets.select(
        "streamerId",
        r2(F.col("ticks") / F.lit(float(config.ticks_per_hour))).alias("impression_time"),
        "creatorId",
    )
