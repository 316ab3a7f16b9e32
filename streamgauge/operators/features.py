"""Every per-streamer metric of the profile in two aggregations.

Level one is a single grouping-sets aggregation of the poll rollup at three
grains at once: (streamer, broadcast), (streamer, category) and
(streamer, hour). Level two groups by streamer: the audience and airtime are
means and maxima over the broadcast rows; the category and hour rows are
collected into arrays bounded by the category dictionary and by 24, from
which the content chart, the time chart and the dayparts are computed with
array functions. Both levels are combinable aggregates, so a streamer with a
huge share of the polls is still combined map-side, and the plan has one
shuffle per level instead of one or two per metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import ProfileConfig
from streamgauge.functions import r0, r2
from streamgauge.operators.content import category_entry, chart_entries, chart_json, walk
from streamgauge.operators.schedule import dayparts_of_hours, hour_entry, hours_json, open_hour

DEFAULT_CONFIG = ProfileConfig()

FEATURE_COLUMNS = (
    "streamerId",
    "broad_time",
    "viewer",
    "peakview",
    "airtime",
    "contentsGraphData",
    "content",
    "timeGraphData",
    "openHour",
)


def streamer_features(rollup: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per streamer in the samples with every sample-derived profile metric.

    ``viewer``, ``peakview`` and ``airtime`` are null when the streamer's
    broadcasts average less than an hour of polls; ``contentsGraphData`` and
    ``content`` are null when no category has an hour of polls.
    """
    per_hour = float(config.polls_per_hour)
    level1 = rollup.groupingSets(
        [["streamerId", "streamId"], ["streamerId", "gameId"], ["streamerId", "hour"]],
        "streamerId",
        "streamId",
        "gameId",
        "hour",
    ).agg(
        F.grouping("streamId").alias("g_stream"),
        F.grouping("gameId").alias("g_game"),
        F.grouping("hour").alias("g_hour"),
        F.sum("polls").alias("polls"),
        F.sum("audience_sum").alias("vsum"),
        F.sum("audience_polls").alias("vn"),
        F.max("audience_max").alias("vmax"),
        F.max("gameName").alias("gameName"),
        F.max("gameNameKr").alias("gameNameKr"),
    )
    is_stream = F.col("g_stream") == F.lit(0)
    is_game = F.col("g_game") == F.lit(0)
    is_hour = F.col("g_hour") == F.lit(0)
    level2 = level1.groupBy("streamerId").agg(
        F.avg(F.when(is_stream, F.try_divide(F.col("vsum").cast("double"), F.col("vn")))).alias("mean_viewer"),
        F.max(F.when(is_stream, F.col("vmax"))).alias("peak"),
        F.avg(F.when(is_stream, F.col("polls"))).alias("mean_polls"),
        F.sum(F.when(is_stream, F.col("polls"))).alias("n"),
        F.collect_list(F.when(is_hour, hour_entry())).alias("hours"),
        F.collect_list(F.when(is_game & (F.col("polls") >= F.lit(config.polls_per_hour)), category_entry())).alias(
            "categories"
        ),
    )
    long_enough = F.col("mean_polls") >= F.lit(per_hour)
    has_category = F.size("categories") > F.lit(0)
    with_leading = level2.select("*", walk("categories", config).alias("leading"))
    with_entries = with_leading.select("*", chart_entries("leading", config).alias("entries"))
    return with_entries.select(
        "streamerId",
        r2(F.col("n") / F.lit(per_hour)).alias("broad_time"),
        F.when(long_enough, r0(F.round(F.col("mean_viewer"), 9))).alias("viewer"),
        F.when(long_enough, F.col("peak").cast("long")).alias("peakview"),
        F.when(long_enough, r0(F.col("mean_polls") / F.lit(per_hour))).alias("airtime"),
        F.when(has_category, chart_json(F.col("entries"))).alias("contentsGraphData"),
        F.when(has_category, F.element_at("entries", 1)["gameName"]).alias("content"),
        hours_json("hours").alias("timeGraphData"),
        open_hour(dayparts_of_hours("hours"), config).alias("openHour"),
    )
