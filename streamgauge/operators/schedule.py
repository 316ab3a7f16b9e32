"""Active hours and dayparts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.config import ProfileConfig
from streamgauge.functions import DAYPART_LABELS, daypart, daypart_order, r2

DEFAULT_CONFIG = ProfileConfig()


def hour_counts(rollup: DataFrame) -> DataFrame:
    """Polls per streamer and hour of day."""
    return rollup.groupBy("streamerId", "hour").agg(F.sum("polls").alias("polls"))


def hour_intensity(hours: DataFrame) -> DataFrame:
    """``sumtime`` = polls / polls of the streamer's busiest hour, two places.

    The window holds at most 24 rows per streamer.
    """
    busiest = F.max("polls").over(Window.partitionBy("streamerId"))
    return hours.select("streamerId", "hour", r2(F.col("polls") / busiest).alias("sumtime"))


def hour_entry() -> F.Column:
    """An hour with polls as an array element; sorting puts 6 first and 5 last."""
    return F.struct(
        F.pmod(F.col("hour") - F.lit(6), F.lit(24)).alias("slot"), F.col("hour"), F.col("polls")
    )


def hours_json(hours: str) -> F.Column:
    """``{"data":[{"hours":h,"sumtime":x},...]}`` from the array column ``hours`` (at most 24 entries).

    ``sumtime`` = r2(polls / polls of the busiest hour); hours without polls
    are absent.
    """
    busiest = f"array_max(transform({hours}, y -> y.polls))"
    data = (
        f"transform(array_sort({hours}), e -> named_struct('hours', e.hour, "
        f"'sumtime', rint(e.polls / {busiest} * 100.0D) / 100.0D))"
    )
    return F.expr(f"to_json(named_struct('data', {data}), map('ignoreNullFields', 'false'))")


def time_graph(hours: DataFrame) -> DataFrame:
    """``timeGraphData`` per streamer from its hour counts."""
    grouped = hours.groupBy("streamerId").agg(F.collect_list(hour_entry()).alias("hours"))
    return grouped.select("streamerId", hours_json("hours").alias("timeGraphData"))


def daypart_entry(polls: F.Column, block: F.Column, label: F.Column) -> F.Column:
    """A daypart as an array element; sorting puts the busiest first, ties to the earlier one."""
    return F.struct((-polls).alias("neg_polls"), block.alias("block"), label.alias("daypart"))


def dayparts_of_hours(hours: str) -> str:
    """SQL for the non-empty dayparts of the array column ``hours``, as daypart entries."""
    parts = []
    for block, label in enumerate(DAYPART_LABELS):
        lo, hi = 6 * block, 6 * block + 6
        total = f"aggregate(filter({hours}, e -> e.hour >= {lo} AND e.hour < {hi}), 0L, (a, e) -> a + e.polls)"
        parts.append(f"named_struct('neg_polls', -{total}, 'block', {block}, 'daypart', '{label}')")
    return f"filter(array({', '.join(parts)}), p -> p.neg_polls < 0)"


def open_hour(parts: str, config: ProfileConfig = DEFAULT_CONFIG) -> F.Column:
    """The busiest dayparts of the array (column name or SQL) ``parts``, busiest first, joined by ", "."""
    top = f"slice(array_sort({parts}), 1, {int(config.top_dayparts)})"
    return F.expr(f"array_join(transform({top}, p -> p.daypart), ', ')")


def daypart_table(rollup: DataFrame) -> DataFrame:
    """Each distinct hour of day in the samples with its daypart label."""
    return rollup.select("hour").distinct().select("hour", daypart("hour").alias("daypart"))


def daypart_counts(rollup: DataFrame) -> DataFrame:
    """Polls per streamer and daypart."""
    return (
        rollup.groupBy("streamerId", daypart("hour").alias("daypart"))
        .agg(F.sum("polls").alias("polls"))
    )


def top_dayparts(counts: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """``openHour`` per streamer from its daypart counts (at most four entries each)."""
    entry = daypart_entry(F.col("polls"), daypart_order("daypart"), F.col("daypart"))
    grouped = counts.groupBy("streamerId").agg(F.collect_list(entry).alias("parts"))
    return grouped.select("streamerId", open_hour("parts", config).alias("openHour"))
