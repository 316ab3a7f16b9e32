"""The monthly creator-profile job, one lazy plan per platform.

::

    campaign_log -> cpm_ticks -> ad_tick_counts -> target_creators -> impression_hours
    broadcasts, targets -> target_streams -> polls -> poll_rollup
    rollup -> broadcast_hours -> exposure_ratio -> attach_clicks (tracking)
    rollup -> stream_stats -> audience_stats
    rollup -> category_counts -> category_share -> content entries
    rollup -> hour_counts -> hour_intensity -> time_graph
    rollup -> daypart_counts -> top_dayparts
    follower_responses -> follower_counts
    all of the above -> assemble_profile -> complete_profiles
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import DEFAULT_AS_OF, PlatformSpec, ProfileConfig, platform_spec
from streamgauge.operators import (
    audience,
    clicks,
    content,
    exposure,
    features,
    followers,
    profile,
    samples,
    schedule,
    targets,
)
from streamgauge.sources.sinks import materialize
from streamgauge.sources.tables import Sources


@dataclass
class PlatformRun:
    """Every stage of one platform's profile run, as lazy DataFrames.

    Stages are built on first access and shared by the stages after them, so
    a query plan reuses the shuffle of a shared stage. ``rollup`` and
    ``impressions`` may be supplied instead of derived (snapshot replays and
    restartable runs do this).
    """

    sources: Sources
    platform: PlatformSpec | str
    as_of: object = DEFAULT_AS_OF
    config: ProfileConfig = field(default_factory=ProfileConfig)
    given_rollup: DataFrame | None = None
    given_impressions: DataFrame | None = None
    given_samples: DataFrame | None = None
    given_poll_cells: DataFrame | None = None

    def __post_init__(self):
        self.platform = platform_spec(self.platform)

    @property
    def spec(self) -> PlatformSpec:
        return self.platform

    # --- who gets profiled -------------------------------------------------
    @cached_property
    def window_ticks(self) -> DataFrame:
        return targets.trailing_month(self.sources.table("campaign_log"), "date", self.as_of, self.config)

    @cached_property
    def cpm_ticks(self) -> DataFrame:
        return targets.cpm_ticks(self.sources.table("campaign_log"), self.as_of, self.config)

    @cached_property
    def tick_counts(self) -> DataFrame:
        return targets.ad_tick_counts(self.cpm_ticks, self.config)

    @cached_property
    def targets(self) -> DataFrame:
        # Read by the impressions, the broadcast semi join and the follower
        # lookup: written once per run instead of rescanning the tick log.
        return materialize(targets.target_creators(self.tick_counts, self.sources.table("creator_info"), self.spec))

    @cached_property
    def impressions(self) -> DataFrame:
        if self.given_impressions is not None:
            return self.given_impressions
        return targets.impression_hours(self.targets, self.config)

    # --- broadcasts and samples -------------------------------------------
    @cached_property
    def broadcasts(self) -> DataFrame:
        return samples.broadcasts(self.sources, self.spec)

    @cached_property
    def polls(self) -> DataFrame:
        return samples.polls(self.sources, self.spec)

    @cached_property
    def categories(self) -> DataFrame:
        return samples.categories(self.sources, self.spec)

    @cached_property
    def streams(self) -> DataFrame:
        return samples.target_streams(self.broadcasts, self.targets, self.as_of, self.config)

    @cached_property
    def stream_polls(self) -> DataFrame:
        return samples.stream_polls(self.streams, self.polls)

    @cached_property
    def samples(self) -> DataFrame:
        if self.given_samples is not None:
            return self.given_samples
        return samples.samples(self.streams, self.polls, self.categories, self.spec)

    @cached_property
    def rollup(self) -> DataFrame:
        if self.given_rollup is not None:
            return self.given_rollup
        if self.given_samples is not None:
            return samples.rollup_samples(self.given_samples)
        if self.given_poll_cells is not None:
            return samples.rollup_from_cells(self.given_poll_cells, self.streams, self.categories, self.spec)
        # Counted, sent to the poll scan and joined: found once.
        return samples.poll_rollup(materialize(self.streams), self.polls, self.categories, self.spec)

    # --- metrics -----------------------------------------------------------
    @cached_property
    def broadcast_hours(self) -> DataFrame:
        return audience.broadcast_hours(self.rollup, self.config)

    @cached_property
    def exposure(self) -> DataFrame:
        return exposure.exposure_ratio(self.impressions, self.broadcast_hours, self.config)

    @cached_property
    def daily_clicks(self) -> DataFrame:
        return clicks.daily_clicks(self.sources.table("tracking"), self.as_of, self.config)

    @cached_property
    def ctr(self) -> DataFrame:
        return clicks.avg_daily_clicks(self.daily_clicks)

    @cached_property
    def clicked(self) -> DataFrame:
        return clicks.attach_clicks(self.exposure, self.ctr)

    @cached_property
    def stream_stats(self) -> DataFrame:
        return audience.stream_stats(self.rollup)

    @cached_property
    def audience(self) -> DataFrame:
        return audience.audience_stats(self.stream_stats, self.config)

    @cached_property
    def category_counts(self) -> DataFrame:
        return content.category_counts(self.rollup, self.config)

    @cached_property
    def category_share(self) -> DataFrame:
        return content.category_share(self.category_counts)

    @cached_property
    def leading_categories(self) -> DataFrame:
        return content.leading_categories(self.category_counts, self.config)

    @cached_property
    def content_entries(self) -> DataFrame:
        return content.content_entries(self.category_counts, self.config)

    @cached_property
    def content_graph(self) -> DataFrame:
        return content.content_graph(self.content_entries)

    @cached_property
    def main_content(self) -> DataFrame:
        return content.main_content(self.content_entries)

    @cached_property
    def hour_counts(self) -> DataFrame:
        return schedule.hour_counts(self.rollup)

    @cached_property
    def hour_intensity(self) -> DataFrame:
        return schedule.hour_intensity(self.hour_counts)

    @cached_property
    def time_graph(self) -> DataFrame:
        return schedule.time_graph(self.hour_counts)

    @cached_property
    def daypart_table(self) -> DataFrame:
        return schedule.daypart_table(self.rollup)

    @cached_property
    def daypart_counts(self) -> DataFrame:
        return schedule.daypart_counts(self.rollup)

    @cached_property
    def top_dayparts(self) -> DataFrame:
        return schedule.top_dayparts(self.daypart_counts, self.config)

    @cached_property
    def followers(self) -> DataFrame:
        # Target accounts are read from the impressions stage, which carries one
        # row per target creator, so a replay from snapshots needs no tick table.
        return followers.follower_counts(
            self.impressions, self.sources.table("follower_responses"), self.spec, self.as_of
        )

    @cached_property
    def follower_fetch_list(self) -> DataFrame:
        return followers.follower_fetch_list(
            self.exposure, self.sources.table("follower_responses"), self.spec, self.as_of
        )

    # --- the profile -----------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        """Every sample-derived metric per streamer, in two aggregations (see ``features``)."""
        return features.streamer_features(self.rollup, self.config)

    @cached_property
    def assembled(self) -> DataFrame:
        """The wide row per exposed creator, built on the fused per-streamer features.

        Equal to joining attach_clicks with audience_stats, content_graph,
        main_content, time_graph, top_dayparts and follower_counts; the
        features are read once, so the rollup feeds a single plan branch.
        """
        return profile.assemble_from_features(
            self.impressions, self.features, self.ctr, self.followers, self.config
        )

    @cached_property
    def assembled_by_parts(self) -> DataFrame:
        """The same wide rows joined from the separate per-metric stages."""
        return profile.assemble_profile(
            self.clicked,
            self.audience,
            self.content_graph,
            self.main_content,
            self.time_graph,
            self.top_dayparts,
            self.followers,
            self.config,
        )

    @cached_property
    def profiles(self) -> DataFrame:
        return profile.complete_profiles(self.assembled)


def creator_profiles(sources: Sources, platform, as_of=DEFAULT_AS_OF, config: ProfileConfig | None = None) -> DataFrame:
    """The complete profile rows of one platform (not written)."""
    return PlatformRun(sources, platform, as_of, config or ProfileConfig()).profiles


def with_platform(df: DataFrame, platform: str) -> DataFrame:
    return df.select(F.lit(platform).alias("platform"), "*")
