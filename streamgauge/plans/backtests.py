"""Looking back at profiles: how good their estimates were, and why creators have none."""

from __future__ import annotations

from calendar import monthrange
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import PLATFORMS, PlatformSpec, ProfileConfig
from streamgauge.functions import as_of_literal
from streamgauge.operators.delivery import measured_impressions
from streamgauge.operators.samples import broadcasts, polls, polls_of
from streamgauge.plans.profiles import PlatformRun
from streamgauge.plans.refresh import refresh_rows
from streamgauge.sources.schemas import SOURCE_TIME_COLUMNS
from streamgauge.sources.sinks import materialize
from streamgauge.sources.tables import Sources

DEFAULT_CONFIG = ProfileConfig()


def month_before(as_of: datetime) -> datetime:
    """One calendar month earlier; the day is cut to the month's last."""
    year, month = divmod(as_of.year * 12 + as_of.month - 2, 12)
    return as_of.replace(year=year, month=month + 1, day=min(as_of.day, monthrange(year, month + 1)[1]))


def sources_until(sources: Sources, moment: datetime) -> Sources:
    """The source tables as they stood: no event stamped later. Creators and categories are kept whole."""
    for name, time in SOURCE_TIME_COLUMNS.items():
        if name != "creator_info":
            sources = sources.with_table(name, sources.table(name).where(F.col(time) <= as_of_literal(moment)))
    return sources


def _broadcast_counts(sources: Sources, spec: PlatformSpec, after: datetime) -> DataFrame:
    """(platform, creatorId, broadcasts): broadcasts with polls of each creator's account that started later."""
    streams = materialize(broadcasts(sources, spec).where(F.col("startDate") > as_of_literal(after)).select("streamId", "streamerId"))
    polled = polls_of(streams, polls(sources, spec)).select("streamId").distinct()
    counts = streams.join(polled, "streamId", "left_semi").groupBy("streamerId").agg(F.count("*").alias("broadcasts"))
    accounts = sources.table("creator_info").select("creatorId", F.col(spec.account_column).alias("streamerId"))
    return accounts.join(counts, "streamerId").select(F.lit(spec.name).alias("platform"), "creatorId", "broadcasts")


def impression_backtest(sources: Sources, as_of: datetime, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Impressions per broadcast as the profiles of a month ago estimated them, beside those measured since.

    The past profiles are computed from the tables as they stood then, so later
    rows change neither the estimates nor which creators appear.
    """
    past = month_before(as_of)
    key = ["platform", "creatorId"]
    estimates = refresh_rows(sources_until(sources, past), past, config).select(*key, F.col("impression").alias("estimated"))
    cpm = measured_impressions(sources, as_of, config).where("type = 'CPM'").groupBy(*key).agg(F.sum("impressions").alias("impressions"))
    counts = reduce(DataFrame.unionByName, [_broadcast_counts(sources, spec, past) for spec in PLATFORMS.values()])
    measured = F.try_divide(F.coalesce("impressions", F.lit(0.0)), "broadcasts")
    return (
        estimates.join(cpm, key, "left")
        .join(counts, key, "left")
        .withColumn("broadcasts", F.coalesce("broadcasts", F.lit(0).cast("long")))
        .withColumn("measured", measured)
        .select(*key, "estimated", "broadcasts", "measured", (F.try_divide("estimated", "measured") - 1).alias("error"))
    )


def _platform_exclusions(sources: Sources, spec: PlatformSpec, as_of: datetime, config: ProfileConfig) -> DataFrame:
    first = PlatformRun(sources, spec, as_of, config)
    run = PlatformRun(sources, spec, as_of, config, given_rollup=materialize(first.rollup), given_impressions=first.impressions)
    rows = sources.table("creator_info").select("creatorId", F.col(spec.account_column).alias("streamerId"))
    for flag, key, stage in (
        ("booked", "creatorId", first.tick_counts),
        ("sampled", "streamerId", run.broadcast_hours),
        ("exposed", "creatorId", run.exposure),
        ("clicked", "creatorId", run.ctr),
        ("long", "streamerId", run.audience),
        ("seen", "streamerId", run.audience.where("viewer is not null")),
        ("sorted", "streamerId", run.category_counts),
        ("named", "streamerId", run.main_content.where("content is not null")),
    ):
        rows = rows.join(stage.select(key).distinct().withColumn(flag, F.lit(True)), key, "left")
    outcome = F.when(F.col("streamerId").isNull(), "no_account")
    for flag, reason in (
        ("booked", "few_ticks"),
        ("sampled", "no_samples"),
        ("exposed", "low_exposure"),
        ("clicked", "no_clicks"),
        ("long", "short_broadcasts"),
        ("seen", "no_audience"),
        ("sorted", "no_category"),
        ("named", "unnamed_category"),
    ):
        outcome = outcome.when(F.col(flag).isNull(), reason)
    return rows.select(F.lit(spec.name).alias("platform"), "creatorId", outcome.otherwise("profiled").alias("outcome"))


def profile_exclusions(sources: Sources, as_of: datetime, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """For every registered creator and platform ``profiled``, or the first rule of the profile job that removes it."""
    return reduce(DataFrame.unionByName, [_platform_exclusions(sources, spec, as_of, config) for spec in PLATFORMS.values()])
