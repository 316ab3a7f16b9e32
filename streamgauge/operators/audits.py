"""Data-quality audits over the raw sources.

Poll-table audits aggregate the polls by broadcast (or category) before any
join, so only partial aggregates shuffle, whatever the size of one broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from streamgauge.config import PLATFORMS, PlatformSpec
from streamgauge.functions import as_of_literal, window_cutoff
from streamgauge.operators.samples import broadcasts, categories, polls
from streamgauge.operators.sequence import neighbour_in_order
from streamgauge.sources.schemas import SOURCE_SCHEMAS, SOURCE_TIME_COLUMNS
from streamgauge.sources.tables import Sources


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def platform_polls(sources: Sources, spec: PlatformSpec) -> DataFrame:
    """One platform's polls in the shared shape, tagged with the platform."""
    return polls(sources, spec).select(F.lit(spec.name).alias("platform"), "*")


def orphan_polls(sources: Sources) -> DataFrame:
    """Polls whose broadcast id matches no broadcast row, per platform and id."""
    frames = []
    for spec in PLATFORMS.values():
        per_stream = polls(sources, spec).groupBy("streamId").agg(
            F.count(F.lit(1)).alias("polls"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
        )
        known = broadcasts(sources, spec).select("streamId")
        frames.append(
            per_stream.join(known, "streamId", "left_anti").select(
                F.lit(spec.name).alias("platform"), "streamId", "polls", "first_time", "last_time"
            )
        )
    return _union(frames)


def repeated_polls(sources: Sources) -> DataFrame:
    """Poll rows occurring more than once exactly (nulls equal), with their copies."""
    frames = [
        platform_polls(sources, spec)
        .groupBy("platform", "streamId", "viewer", "gameId", "time")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        for spec in PLATFORMS.values()
    ]
    return _union(frames)


def unknown_categories(sources: Sources) -> DataFrame:
    """Non-null poll category ids missing from the platform's category table."""
    frames = []
    for spec in PLATFORMS.values():
        per_stream = (
            polls(sources, spec)
            .where(F.col("gameId").isNotNull())
            .groupBy("gameId", "streamId")
            .agg(F.count(F.lit(1)).alias("polls"))
        )
        known = categories(sources, spec).select("gameId")
        frames.append(
            per_stream.join(known, "gameId", "left_anti")
            .groupBy("gameId")
            .agg(F.sum("polls").alias("polls"), F.count(F.lit(1)).alias("broadcasts"))
            .select(F.lit(spec.name).alias("platform"), "gameId", "polls", "broadcasts")
        )
    return _union(frames)


def creator_accounts(creator_info: DataFrame) -> DataFrame:
    """(platform, creatorId, account) for every non-null platform account."""
    frames = [
        creator_info.select(
            F.lit(spec.name).alias("platform"), "creatorId", F.col(spec.account_column).alias("account")
        ).where(F.col("account").isNotNull())
        for spec in PLATFORMS.values()
    ]
    return _union(frames)


def shared_platform_accounts(creator_info: DataFrame) -> DataFrame:
    """Accounts held by two or more creators, with the creators sorted."""
    return (
        creator_accounts(creator_info)
        .groupBy("platform", "account")
        .agg(F.count(F.lit(1)).alias("creators"), F.array_sort(F.collect_list("creatorId")).alias("creatorIds"))
        .where(F.col("creators") >= 2)
    )


def _table_quality(name: str, df: DataFrame) -> DataFrame:
    """Rows, repeats, null cells and empty texts of one table, in one aggregation.

    Grouping by every column gives each distinct row with its copies; the
    null and empty counts of a distinct row are multiplied by its copies.
    """
    cols = df.columns
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in cols])
    empties = (
        reduce(lambda a, b: a + b, [F.coalesce((F.col(c) == F.lit("")).cast("long"), F.lit(0)) for c in strings])
        if strings
        else F.lit(0).cast("long")
    )
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct_rows.agg(
        F.sum("_copies").alias("row_count"),
        F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        F.sum(F.col("_copies") * nulls).alias("null_cells"),
        F.sum(F.col("_copies") * empties).alias("empty_texts"),
    ).select(
        F.lit(name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "repeated_rows", "null_cells", "empty_texts")],
    )


def source_quality_report(sources: Sources) -> DataFrame:
    """Row, repeat, null-cell and empty-text counts for each source table."""
    return _union([_table_quality(name, sources.table(name)) for name in SOURCE_SCHEMAS])


def tick_type_audit(campaign_log: DataFrame) -> DataFrame:
    """Every stored tick type (null included) with its rows and whether it counts as CPM."""
    return campaign_log.groupBy("type").agg(F.count(F.lit(1)).alias("rows")).select(
        "type", "rows", F.coalesce(F.col("type") == F.lit("CPM"), F.lit(False)).alias("counted")
    )


def loose_account(c: F.Column) -> F.Column:
    """An account as typed by hand: without white space around it, in lower case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def account_match_audit(sources: Sources) -> DataFrame:
    """Accounts matching no broadcaster exactly but one after trimming and lower-casing."""
    frames = []
    accounts = creator_accounts(sources.table("creator_info"))
    for spec in PLATFORMS.values():
        casters = broadcasts(sources, spec).select(F.col("streamerId").alias("broadcaster")).distinct()
        mine = accounts.where(F.col("platform") == F.lit(spec.name))
        unmatched = mine.join(casters, mine["account"] == casters["broadcaster"], "left_anti")
        loose_casters = casters.select("broadcaster", loose_account(F.col("broadcaster")).alias("form"))
        frames.append(
            unmatched.select("platform", "creatorId", "account", loose_account(F.col("account")).alias("form"))
            .where(F.col("form") != F.lit(""))
            .join(loose_casters, "form", "inner")
            .select("platform", "creatorId", "account", "broadcaster")
        )
    return _union(frames)


# Event-time column of each table covered by the late-rows report.
_LATE_TABLES = (
    "campaign_log",
    "tracking",
    "twitch_stream",
    "twitch_stream_detail",
    "afreeca_broad",
    "afreeca_broad_detail",
    "follower_responses",
)


def late_rows_report(sources: Sources, as_of, months: int = 1) -> DataFrame:
    """Rows per source by where the event time falls: before, in, after the window, or null."""
    cutoff = window_cutoff(as_of, months)
    end = as_of_literal(as_of)
    frames = []
    for name in _LATE_TABLES:
        t = F.col(SOURCE_TIME_COLUMNS[name])

        def n(cond):
            # count() of a conditional is 0 on an empty table, where sum() would be null.
            return F.count(F.when(cond, F.lit(1)))

        frames.append(
            sources.table(name).agg(
                n(t <= cutoff).alias("before_window"),
                n((t > cutoff) & (t <= end)).alias("in_window"),
                n(t > end).alias("after_as_of"),
                n(t.isNull()).alias("null_times"),
            ).select(F.lit(name).alias("table_name"), "before_window", "in_window", "after_as_of", "null_times")
        )
    return _union(frames)


def unknown_creator_activity(sources: Sources) -> DataFrame:
    """Ticks and clicks of creator ids missing from creator_info."""
    known = sources.table("creator_info").select("creatorId")
    frames = []
    for name, ts in (("campaign_log", "date"), ("tracking", "clickedTime")):
        per_creator = sources.table(name).groupBy("creatorId").agg(
            F.count(F.lit(1)).alias("rows"), F.min(ts).alias("first_time"), F.max(ts).alias("last_time")
        )
        frames.append(
            per_creator.join(known, "creatorId", "left_anti").select(
                F.lit(name).alias("source"), "creatorId", "rows", "first_time", "last_time"
            )
        )
    return _union(frames)


def poll_quality(sources: Sources) -> DataFrame:
    """Every poll of both platforms with the first reason it cannot feed a profile, or null.

    Reasons: ``orphan`` (no broadcast row), ``null_category``,
    ``unknown_category`` (not in the category table), ``null_audience``.
    The category lookup is a broadcast of the fixed dictionary; the broadcast
    lookup is a left join on the poll side, which adaptive execution can split
    when one broadcast holds a large share of the polls. It hashes the broadcast
    ids, so that no task sorts its polls.
    """
    frames = []
    for spec in PLATFORMS.values():
        known_streams = broadcasts(sources, spec).select("streamId").distinct().withColumn("_has_stream", F.lit(True))
        known_games = categories(sources, spec).select("gameId").distinct().withColumn("_has_game", F.lit(True))
        p = (
            platform_polls(sources, spec)
            .join(known_streams.hint("shuffle_hash"), "streamId", "left")
            .join(known_games, "gameId", "left")
        )
        reason = (
            F.when(F.col("_has_stream").isNull(), F.lit("orphan"))
            .when(F.col("gameId").isNull(), F.lit("null_category"))
            .when(F.col("_has_game").isNull(), F.lit("unknown_category"))
            .when(F.col("viewer").isNull(), F.lit("null_audience"))
        )
        frames.append(p.select("platform", "streamId", "viewer", "gameId", "time", reason.alias("reason")))
    return _union(frames)


def poll_quarantine(sources: Sources) -> tuple[DataFrame, DataFrame]:
    """(quarantined polls with their reason, clean polls unchanged)."""
    q = poll_quality(sources)
    return q.where(F.col("reason").isNotNull()), q.where(F.col("reason").isNull()).drop("reason")


def poll_gap_sessions(sources: Sources, gap_seconds: int = 600) -> DataFrame:
    """Per broadcast: polls, segments split at gaps over ``gap_seconds``, longest gap.

    Distinct poll times are taken per broadcast first (repeats collapse in a
    partial aggregate); each distinct time's predecessor comes from
    ``neighbour_in_order``, so one very long broadcast is spread over many
    tasks instead of one window partition.
    """
    frames = []
    for spec in PLATFORMS.values():
        times = polls(sources, spec).groupBy("streamId", "time").agg(F.count(F.lit(1)).alias("n"))
        paired = neighbour_in_order(times, ["streamId"], ["time"], ["time"], "previous")
        gaps = paired.select(
            "streamId", "n", F.timestamp_diff("MICROSECOND", F.col("prev_time"), F.col("time")).alias("gap_us")
        )
        frames.append(
            gaps.groupBy("streamId")
            .agg(
                F.sum("n").alias("polls"),
                (F.lit(1) + F.sum(F.when(F.col("gap_us") > F.lit(gap_seconds * 1_000_000), 1).otherwise(0))).cast("long").alias("segments"),
                F.floor(F.max("gap_us") / F.lit(1_000_000)).cast("long").alias("longest_gap"),
            )
            .select(F.lit(spec.name).alias("platform"), "streamId", "polls", "segments", "longest_gap")
        )
    return _union(frames)
