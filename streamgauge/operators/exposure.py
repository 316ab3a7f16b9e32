"""Ad exposure: the share of a creator's airtime with a banner up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import ProfileConfig
from streamgauge.functions import r2

DEFAULT_CONFIG = ProfileConfig()


def with_exposure(df: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``rip`` to rows holding ``impression_time`` and ``broad_time``; drop rows at or under the minimum.

    ``rip`` = r2(ad hours / broadcast hours) from the already rounded inputs,
    kept when it exceeds the minimum, then capped at the maximum (filter
    first: a missing ratio must not be capped into a value).
    """
    raw = r2(F.col("impression_time") / F.col("broad_time"))
    return (
        df.withColumn("rip_raw", raw)
        .where(F.col("rip_raw") > F.lit(config.min_exposure_exclusive))
        .withColumn("rip", F.least(F.col("rip_raw"), F.lit(config.max_exposure)))
        .drop("rip_raw")
    )


def exposure_ratio(impressions: DataFrame, hours: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """The share of each target creator's airtime with a banner up.

    Creators without samples drop out; creators sharing an account each keep
    their row.
    """
    return with_exposure(impressions.join(hours, "streamerId", "inner"), config).select("creatorId", "streamerId", "rip")
