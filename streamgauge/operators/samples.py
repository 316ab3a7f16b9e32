"""Broadcasts, polls and the per-platform working samples.

The poll tables dominate the data. Row-level samples are available for
snapshots and replays, but the profile itself runs on ``poll_rollup``: polls
reduced to one row per (broadcast, category, hour) with counts, sums and
maxima *before* the shuffle, from which every audience, airtime, content and
schedule metric rolls up exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import PLATFORMS, PlatformSpec, ProfileConfig
from streamgauge.functions import in_window
from streamgauge.sources.tables import Sources

DEFAULT_CONFIG = ProfileConfig()

#: Broadcast ids that every task may hold, at about 100 bytes each.
MAX_SENT_STREAMS = 500_000

#: Polls that a task writes. It sorts them in memory if the table is stored by a column.
POLLS_IN_TASK = 1_000_000

ROLLUP_COLUMNS = (
    "streamerId",
    "streamId",
    "gameId",
    "hour",
    "gameName",
    "gameNameKr",
    "polls",
    "audience_polls",
    "audience_sum",
    "audience_max",
)


def broadcasts(sources: Sources, spec: PlatformSpec) -> DataFrame:
    """The platform's broadcasts as (streamId, streamerId, startDate)."""
    return sources.table(spec.broadcasts_table).select(
        *[F.col(src).alias(shared) for shared, src in spec.broadcast_columns]
    )


def polls(sources: Sources, spec: PlatformSpec) -> DataFrame:
    """The platform's audience polls as (streamId, viewer, gameId, time)."""
    return sources.table(spec.polls_table).select(*[F.col(src).alias(shared) for shared, src in spec.poll_columns])


def spread_polls(sources: Sources, rows: DataFrame) -> DataFrame:
    """``rows``, one or so for each poll of both platforms, in tasks of about ``POLLS_IN_TASK`` rows.

    The polls of one busy broadcast go to many tasks.
    """
    landed = sum(polls(sources, spec).count() for spec in PLATFORMS.values())
    return rows.repartition(landed // POLLS_IN_TASK + 1, "platform", "streamId", "viewer", "gameId", "time")


def categories(sources: Sources, spec: PlatformSpec) -> DataFrame:
    """The platform's category dictionary as (gameId, gameName, gameNameKr)."""
    return sources.table(spec.categories_table).select(
        F.col(spec.category_id_column).alias("gameId"),
        F.col(spec.category_name_column).alias("gameName"),
        F.col(spec.category_name_kr_column).alias("gameNameKr"),
    )


def target_streams(
    broadcast_rows: DataFrame, targets: DataFrame, as_of, config: ProfileConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Broadcasts of target accounts that started in the window.

    A semi join: a broadcast appears once even when several creators share its
    account. The start-time predicate is pushed into the broadcast scan.
    """
    return (
        broadcast_rows.where(in_window("startDate", as_of, config.window_months))
        .join(targets.select("streamerId"), "streamerId", "left_semi")
        .select("streamId", "streamerId", "startDate")
    )


def stream_polls(streams: DataFrame, poll_rows: DataFrame) -> DataFrame:
    """Every poll of the given broadcasts, with the poll's hour of day.

    A broadcast without polls keeps one row with null viewer, gameId and hour.
    Poll times are not filtered. Written as an inner join (adaptive execution
    can split a broadcast with a huge share of the polls on either side) plus
    the poll-less broadcasts from an anti join against the distinct poll ids,
    rather than a left join that would hold one broadcast's polls in one task.
    """
    matched = streams.join(poll_rows, "streamId", "inner").select(
        "streamerId", "streamId", "viewer", "gameId", "startDate", F.hour("time").alias("hour")
    )
    silent = streams.join(poll_rows.select("streamId").distinct(), "streamId", "left_anti").select(
        "streamerId",
        "streamId",
        F.lit(None).cast("bigint").alias("viewer"),
        F.lit(None).cast("string").alias("gameId"),
        "startDate",
        F.lit(None).cast("int").alias("hour"),
    )
    return matched.unionByName(silent)


def polls_of(streams: DataFrame, poll_rows: DataFrame) -> DataFrame:
    """The polls that matter for ``streams``, cut down before anything is shuffled.

    Up to ``MAX_SENT_STREAMS`` broadcast ids are sent to the tasks that read the
    polls. With more of them all polls are returned: combining those first moves
    less data than a join of the single polls would. Callers still join the result.
    """
    ids = streams.select("streamId")
    if ids.count() > MAX_SENT_STREAMS:
        return poll_rows
    return poll_rows.join(F.broadcast(ids), "streamId", "left_semi")


def _with_category_names(df: DataFrame, cats: DataFrame, spec: PlatformSpec) -> DataFrame:
    if spec.keep_unknown_categories:
        return df.where(F.col("gameId").isNotNull()).join(cats, "gameId", "left")
    return df.join(cats, "gameId", "inner")


def samples(streams: DataFrame, poll_rows: DataFrame, cats: DataFrame, spec: PlatformSpec) -> DataFrame:
    """Row-level working samples: target polls with their category names.

    Twitch drops polls whose category is null or unknown; Afreeca drops only
    null categories and keeps unknown ones with null names. Broadcasts without
    polls do not appear. Repeated poll rows stay.
    """
    joined = streams.join(poll_rows, "streamId", "inner").select(
        "streamerId", "streamId", "viewer", "gameId", "startDate", F.hour("time").alias("hour")
    )
    return _with_category_names(joined, cats, spec).select(
        "gameNameKr", "gameName", "streamerId", "streamId", "viewer", "gameId", "startDate", "hour"
    )


def _rollup_aggregates():
    return [
        F.count(F.lit(1)).alias("polls"),
        F.count("viewer").alias("audience_polls"),
        F.sum("viewer").alias("audience_sum"),
        F.max("viewer").alias("audience_max"),
    ]


def poll_cells(poll_rows: DataFrame) -> DataFrame:
    """Polls reduced to one row per (streamId, gameId, hour), for every broadcast.

    Poll times are never windowed, so the cells do not depend on the run
    date; runs for several dates can share one copy.
    """
    return (
        poll_rows.select("streamId", "viewer", "gameId", F.hour("time").alias("hour"))
        .groupBy("streamId", "gameId", "hour")
        .agg(*_rollup_aggregates())
    )


def rollup_from_cells(cells: DataFrame, streams: DataFrame, cats: DataFrame, spec: PlatformSpec) -> DataFrame:
    """The rollup of the target broadcasts, from poll cells."""
    joined = cells.join(streams.select("streamId", "streamerId"), "streamId", "inner")
    return _with_category_names(joined, cats, spec).select(*ROLLUP_COLUMNS)


def poll_rollup(streams: DataFrame, poll_rows: DataFrame, cats: DataFrame, spec: PlatformSpec) -> DataFrame:
    """Samples reduced to one row per (streamerId, streamId, gameId, hour).

    The polls of these broadcasts are aggregated by (streamId, gameId, hour)
    first, so only partial aggregates cross the network; the join to the target broadcasts
    and the category lookup then run on the reduced rows. A broadcast or a
    category holding a large share of all polls still costs one row per hour
    after the map-side combine.
    """
    return rollup_from_cells(poll_cells(polls_of(streams, poll_rows)), streams, cats, spec)


def rollup_samples(sample_rows: DataFrame) -> DataFrame:
    """The same rollup built from row-level samples (for snapshot replays)."""
    return (
        sample_rows.groupBy("streamerId", "streamId", "gameId", "hour")
        .agg(
            *_rollup_aggregates(),
            F.max("gameName").alias("gameName"),
            F.max("gameNameKr").alias("gameNameKr"),
        )
        .select(*ROLLUP_COLUMNS)
    )
