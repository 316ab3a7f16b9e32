"""Runnable jobs: each takes a Spark session and the folder holding the source
tables (one parquet file or folder per table) and returns its result DataFrame.

Jobs that publish tables write under ``spark.streamgauge.tableDir`` (default:
the session's warehouse folder); restart points and checkpoints go to the
session's checkpoint folder. Jobs with a platform parameter run for Twitch,
and all jobs use the default run date, 2026-01-01 00:00:00.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.config import AFREECA, DEFAULT_AS_OF, TWITCH, ProfileConfig
from streamgauge.operators import (
    affinity,
    approx,
    audits,
    delivery,
    followers,
    forecast,
    graph,
    outages,
    profile,
    reports,
    sales,
    similarity,
    traffic,
)
from streamgauge.operators import samples as samples_ops
from streamgauge.plans import backtests, maintenance
from streamgauge.plans.profiles import PlatformRun
from streamgauge.plans.refresh import publish_profiles, read_profile_table, refresh_profiles, refresh_rows
from streamgauge.sources import snapshots
from streamgauge.sources.sinks import read_table, replace_table, restart_root, stream_path, table_path
from streamgauge.sources.tables import Sources, source_scan
from streamgauge.streaming import jobs as stream_jobs
from streamgauge.version import code_fingerprint

PROFILE_TABLE = "creator_profiles"


def _sources(spark: SparkSession, sf_dir: str) -> Sources:
    return Sources.from_parquet(spark, sf_dir)


def _run(spark: SparkSession, sf_dir: str, platform=TWITCH, as_of=DEFAULT_AS_OF) -> PlatformRun:
    return PlatformRun(_sources(spark, sf_dir), platform, as_of, ProfileConfig())


# --- the profile pipeline, stage by stage ---------------------------------

def trailing_month_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).window_ticks


def cpm_ticks_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).cpm_ticks


def ad_tick_counts_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).tick_counts


def target_creators_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).targets


def impression_hours_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).impressions


def target_streams_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).streams


def stream_polls_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).stream_polls


def twitch_samples_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir, TWITCH).samples


def afreeca_samples_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir, AFREECA).samples


def broadcast_hours_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).broadcast_hours


def exposure_ratio_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).exposure


def daily_clicks_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).daily_clicks


def avg_daily_clicks_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).ctr


def attach_clicks_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).clicked


def stream_stats_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).stream_stats


def audience_stats_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).audience


def category_counts_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).category_counts


def category_share_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).category_share.select("streamerId", "gameId", "polls", "share", "percent")


def leading_categories_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).leading_categories


def content_graph_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).content_graph


def main_content_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).main_content


def hour_counts_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).hour_counts


def hour_intensity_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).hour_intensity


def time_graph_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).time_graph


def daypart_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).daypart_table


def daypart_counts_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).daypart_counts


def top_dayparts_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).top_dayparts


def follower_counts_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).followers


def follower_fetch_list_job(spark, sf_dir) -> DataFrame:
    """Write the list of accounts that the crawler fetches next; return it."""
    path = table_path(spark, "follower_fetch_list")
    replace_table(_run(spark, sf_dir).follower_fetch_list, path)
    return read_table(spark, path, "streamerId string, last_fetched timestamp_ntz")


def assemble_profile_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).assembled


def estimated_impressions_job(spark, sf_dir) -> DataFrame:
    return profile.estimated_impressions(_run(spark, sf_dir).assembled)


def estimated_cost_job(spark, sf_dir) -> DataFrame:
    return profile.estimated_cost(_run(spark, sf_dir).assembled, price=2)


def complete_profiles_job(spark, sf_dir) -> DataFrame:
    return _run(spark, sf_dir).profiles


def source_scan_job(spark, sf_dir) -> DataFrame:
    """Ad ticks of the trailing month, read with the declared schema (the cutoff is a pushed filter)."""
    return source_scan(_sources(spark, sf_dir), "campaign_log", as_of=DEFAULT_AS_OF)


# --- published profiles ---------------------------------------------------

def creator_profiles_twitch_job(spark, sf_dir) -> DataFrame:
    """Compute the Twitch profiles and replace the Twitch partition of the profile table."""
    return publish_profiles(_run(spark, sf_dir, TWITCH).profiles, table_path(spark, PROFILE_TABLE), "twitch")


def creator_profiles_afreeca_job(spark, sf_dir) -> DataFrame:
    """Compute the Afreeca profiles and replace the Afreeca partition of the profile table."""
    return publish_profiles(_run(spark, sf_dir, AFREECA).profiles, table_path(spark, PROFILE_TABLE), "afreeca")


def creator_profile_refresh_job(spark, sf_dir) -> DataFrame:
    """The scheduled run: Twitch then Afreeca, each replacing its own partition."""
    return refresh_profiles(_sources(spark, sf_dir), table_path(spark, PROFILE_TABLE), DEFAULT_AS_OF)


# --- audits ---------------------------------------------------------------

def orphan_polls_job(spark, sf_dir) -> DataFrame:
    return audits.orphan_polls(_sources(spark, sf_dir))


def repeated_polls_job(spark, sf_dir) -> DataFrame:
    return audits.repeated_polls(_sources(spark, sf_dir))


def unknown_categories_job(spark, sf_dir) -> DataFrame:
    return audits.unknown_categories(_sources(spark, sf_dir))


def shared_platform_accounts_job(spark, sf_dir) -> DataFrame:
    return audits.shared_platform_accounts(_sources(spark, sf_dir).table("creator_info"))


def source_quality_report_job(spark, sf_dir) -> DataFrame:
    return audits.source_quality_report(_sources(spark, sf_dir))


def tick_type_audit_job(spark, sf_dir) -> DataFrame:
    return audits.tick_type_audit(_sources(spark, sf_dir).table("campaign_log"))


def account_match_audit_job(spark, sf_dir) -> DataFrame:
    return audits.account_match_audit(_sources(spark, sf_dir))


def late_rows_report_job(spark, sf_dir) -> DataFrame:
    return audits.late_rows_report(_sources(spark, sf_dir), DEFAULT_AS_OF)


def unknown_creator_activity_job(spark, sf_dir) -> DataFrame:
    return audits.unknown_creator_activity(_sources(spark, sf_dir))


def poll_quarantine_job(spark, sf_dir) -> DataFrame:
    """Write all polls in one pass, the quarantined apart from the clean ones; return the quarantined rows."""
    path = table_path(spark, "checked_polls")
    src = _sources(spark, sf_dir)
    checked = samples_ops.spread_polls(src, audits.poll_quality(src)).withColumn("quarantined", F.col("reason").isNotNull())
    columns = ("platform", "streamId", "viewer", "gameId", "time", "reason")
    replace_table(checked.select(*columns, "quarantined"), path, ("quarantined",))
    schema = "platform string, streamId string, viewer bigint, gameId string, time timestamp_ntz, reason string"
    return read_table(spark, path, f"{schema}, quarantined boolean").where("quarantined").select(*columns)


def poll_gap_sessions_job(spark, sf_dir) -> DataFrame:
    return audits.poll_gap_sessions(_sources(spark, sf_dir))


def follower_response_quarantine_job(spark, sf_dir) -> DataFrame:
    """Write unreadable responses to one table and the readable ones, unchanged, to another; return the former."""
    responses = _sources(spark, sf_dir).table("follower_responses")
    path = table_path(spark, "follower_response_quarantine")
    quarantined = followers.follower_response_quarantine(responses)
    replace_table(quarantined, path)
    found = read_table(spark, path, quarantined.schema)
    replace_table(responses.join(found.select("responseId"), "responseId", "left_anti"), table_path(spark, "readable_responses"))
    return found


def follower_growth_job(spark, sf_dir) -> DataFrame:
    return followers.follower_growth(_sources(spark, sf_dir).table("follower_responses"), DEFAULT_AS_OF)


# --- reports --------------------------------------------------------------

def category_audience_ranking_job(spark, sf_dir) -> DataFrame:
    return reports.category_audience_ranking(_sources(spark, sf_dir), DEFAULT_AS_OF)


def hourly_audience_heatmap_job(spark, sf_dir) -> DataFrame:
    return reports.hourly_audience_heatmap(_sources(spark, sf_dir), DEFAULT_AS_OF)


def streamer_activity_calendar_job(spark, sf_dir) -> DataFrame:
    return reports.streamer_activity_calendar(_sources(spark, sf_dir), DEFAULT_AS_OF)


def creator_daily_exposure_job(spark, sf_dir) -> DataFrame:
    return reports.creator_daily_exposure(_run(spark, sf_dir).cpm_ticks)


def campaign_delivery_job(spark, sf_dir) -> DataFrame:
    return reports.campaign_delivery(_run(spark, sf_dir).window_ticks)


def audience_trend_weekly_job(spark, sf_dir) -> DataFrame:
    run = _run(spark, sf_dir)
    return reports.audience_trend_weekly(run.stream_stats, run.streams)


def profile_leaderboard_job(spark, sf_dir) -> DataFrame:
    return reports.profile_leaderboard(refresh_rows(_sources(spark, sf_dir), DEFAULT_AS_OF))


def cross_platform_profiles_job(spark, sf_dir) -> DataFrame:
    src = _sources(spark, sf_dir)
    return reports.cross_platform_profiles(
        PlatformRun(src, TWITCH, DEFAULT_AS_OF).profiles, PlatformRun(src, AFREECA, DEFAULT_AS_OF).profiles
    )


def cost_price_sweep_job(spark, sf_dir) -> DataFrame:
    return reports.cost_price_sweep(refresh_rows(_sources(spark, sf_dir), DEFAULT_AS_OF))


def content_market_summary_job(spark, sf_dir) -> DataFrame:
    return reports.content_market_summary(refresh_rows(_sources(spark, sf_dir), DEFAULT_AS_OF))


def approx_audience_quantiles_job(spark, sf_dir) -> DataFrame:
    return approx.approx_audience_quantiles(_run(spark, sf_dir).samples)


def approx_category_reach_job(spark, sf_dir) -> DataFrame:
    return approx.approx_category_reach(_sources(spark, sf_dir), DEFAULT_AS_OF)


def approx_heavy_categories_job(spark, sf_dir) -> DataFrame:
    return approx.approx_heavy_categories(_sources(spark, sf_dir), DEFAULT_AS_OF)


def follower_history_job(spark, sf_dir) -> DataFrame:
    """Bring the table of follower-count intervals up to date with all landed responses; return it.

    Responses can land late and change closed intervals, so these are derived anew.
    """
    path = table_path(spark, "follower_history")
    history = followers.follower_history(_sources(spark, sf_dir).table("follower_responses"))
    replace_table(history, path)
    return read_table(spark, path, history.schema)


# --- snapshots, sinks and history -----------------------------------------

def _snapshot_root(spark) -> str:
    return table_path(spark, "snapshots")


def samples_snapshot_write_job(spark, sf_dir) -> DataFrame:
    """Write the Twitch samples and impressions snapshots; return the samples read back."""
    run = _run(spark, sf_dir, TWITCH)
    root = _snapshot_root(spark)
    snapshots.write_samples_snapshot(run.samples, f"{root}/samples", "twitch")
    return snapshots.read_samples_snapshot(spark, f"{root}/samples", "twitch")


def impressions_snapshot_write_job(spark, sf_dir) -> DataFrame:
    """Write the Twitch impressions snapshot; return it read back."""
    run = _run(spark, sf_dir, TWITCH)
    root = _snapshot_root(spark)
    snapshots.write_impressions_snapshot(run.impressions, f"{root}/impressions", "twitch")
    return snapshots.read_impressions_snapshot(spark, f"{root}/impressions", "twitch")


def snapshot_replay_profiles_job(spark, sf_dir) -> DataFrame:
    """Snapshot the Twitch working tables, then rebuild the profiles from the snapshots."""
    run = _run(spark, sf_dir, TWITCH)
    root = _snapshot_root(spark)
    maintenance.write_snapshots(run, root)
    return maintenance.replay_profiles(spark, run.sources, root, TWITCH, DEFAULT_AS_OF, out=f"{root}/replayed_profiles")


def profile_replace_sink_job(spark, sf_dir) -> DataFrame:
    """Publish last week's Twitch profile, then replace it with this run's; return the table."""
    src = _sources(spark, sf_dir)
    path = table_path(spark, PROFILE_TABLE)
    maintenance.replace_profile_table(src, path, TWITCH, maintenance.days_before(DEFAULT_AS_OF, 7), keep_if_empty=False)
    maintenance.replace_profile_table(src, path, TWITCH, DEFAULT_AS_OF)
    return read_profile_table(spark, path, "twitch")


def profile_merge_upsert_job(spark, sf_dir) -> DataFrame:
    """Build a standing store from last week's run, upsert this run into it; return the store."""
    src = _sources(spark, sf_dir)
    path = table_path(spark, "profile_store")
    standing = refresh_rows(src, maintenance.days_before(DEFAULT_AS_OF, 7)).withColumn("updated", F.lit(False))
    maintenance.replace_profile_store(standing, path)
    return maintenance.upsert_profile_store(spark, path, refresh_rows(src, DEFAULT_AS_OF))


def profile_change_log_job(spark, sf_dir) -> DataFrame:
    src = _sources(spark, sf_dir)
    return maintenance.profile_change_log(
        refresh_rows(src, maintenance.days_before(DEFAULT_AS_OF, 7)), refresh_rows(src, DEFAULT_AS_OF)
    )


def unified_polls_job(spark, sf_dir) -> DataFrame:
    """Land both platforms' polls partitioned by platform and day; return the days that this run landed."""
    path = table_path(spark, "unified_polls")
    polls = maintenance.unified_polls(_sources(spark, sf_dir))
    maintenance.land_unified_polls(polls, path)
    table, days = maintenance.read_unified_polls(spark, path), polls.select("platform", "day").distinct()
    same = (table["platform"] == days["platform"]) & table["day"].eqNullSafe(days["day"])
    return table.join(days, same, "left_semi")


def profile_backfill_job(spark, sf_dir) -> DataFrame:
    """Recompute the profile history for the default run dates; return the history table."""
    path = table_path(spark, "profile_history")
    maintenance.profile_backfill(_sources(spark, sf_dir), path)
    return maintenance.read_profile_history(spark, path, maintenance.DEFAULT_BACKFILL_DATES)


def checkpointed_profile_refresh_job(spark, sf_dir) -> DataFrame:
    """The restartable two-platform run; restart points are keyed by input folder and run date."""
    ident = f"{sf_dir.rstrip('/')}|{table_path(spark, PROFILE_TABLE)}|{code_fingerprint()}"
    key = hashlib.sha1(ident.encode()).hexdigest()[:16]
    run_dir = f"{restart_root(spark)}/profile_refresh/{key}/{DEFAULT_AS_OF:%Y%m%dT%H%M%S}"
    return maintenance.checkpointed_refresh(_sources(spark, sf_dir), run_dir, table_path(spark, PROFILE_TABLE))


# --- streaming ------------------------------------------------------------

def _stream_dirs(spark, sf_dir: str, name: str) -> tuple[str, str]:
    """(table, checkpoint folder) of a streaming job over one input folder and run date.

    They lie side by side, so that neither can be lost or cleared without the other.
    """
    key = hashlib.sha1(f"{sf_dir.rstrip('/')}|{DEFAULT_AS_OF}".encode()).hexdigest()[:16]
    folder = table_path(spark, f"streaming/{name}/{key}")
    return f"{folder}/parts", f"{folder}/progress"


def _stream_of(spark, sf_dir: str, table: str):
    return stream_jobs.read_stream(spark, stream_path(spark, f"{sf_dir.rstrip('/')}/{table}.parquet"), table)


def streaming_ad_tick_counts_job(spark, sf_dir) -> DataFrame:
    """Count newly landed ticks, then publish the full current counts."""
    parts, progress = _stream_dirs(spark, sf_dir, "ad_tick_counts")
    stream_jobs.ad_tick_counts_stream(_stream_of(spark, sf_dir, "campaign_log"), parts, progress, DEFAULT_AS_OF)
    path = table_path(spark, "current_ad_tick_counts")
    replace_table(stream_jobs.read_ad_tick_counts(spark, parts), path)
    return read_table(spark, path, "creatorId string, ticks bigint")


def streaming_daily_clicks_job(spark, sf_dir) -> DataFrame:
    """Count newly landed clicks, then publish the current counts of every day."""
    parts, progress = _stream_dirs(spark, sf_dir, "daily_clicks")
    stream_jobs.daily_clicks_stream(_stream_of(spark, sf_dir, "tracking"), parts, progress, DEFAULT_AS_OF)
    path = table_path(spark, "current_daily_clicks")
    replace_table(stream_jobs.read_daily_clicks(spark, parts), path)
    return read_table(spark, path, "creatorId string, day date, clicks bigint")


def streaming_stream_stats_job(spark, sf_dir) -> DataFrame:
    parts, progress = _stream_dirs(spark, sf_dir, "stream_stats")
    stream_jobs.stream_stats_stream(_stream_of(spark, sf_dir, "twitch_stream_detail"), parts, progress)
    return stream_jobs.read_stream_stats(spark, parts, samples_ops.broadcasts(_sources(spark, sf_dir), TWITCH))


def streaming_concurrent_audience_job(spark, sf_dir) -> DataFrame:
    parts, progress = _stream_dirs(spark, sf_dir, "concurrent_audience")
    polls = stream_jobs.shared_poll_stream(
        {
            "twitch": _stream_of(spark, sf_dir, "twitch_stream_detail"),
            "afreeca": _stream_of(spark, sf_dir, "afreeca_broad_detail"),
        }
    )
    stream_jobs.concurrent_audience_stream(polls, parts, progress)
    return stream_jobs.read_concurrent_audience(spark, parts)


def streaming_latest_followers_job(spark, sf_dir) -> DataFrame:
    """Take in newly landed responses, then publish the latest count of every account."""
    parts, progress = _stream_dirs(spark, sf_dir, "latest_followers")
    stream_jobs.latest_followers_stream(_stream_of(spark, sf_dir, "follower_responses"), parts, progress)
    path = table_path(spark, "latest_followers")
    replace_table(stream_jobs.read_latest_followers(spark, parts), path)
    return read_table(spark, path, "platform string, streamerId string, follower bigint, fetchedAt timestamp_ntz")


def incremental_samples_append_job(spark, sf_dir) -> DataFrame:
    """Append newly landed polls; return the samples of this run's target broadcasts."""
    parts, progress = _stream_dirs(spark, sf_dir, "landed_polls")
    stream_jobs.landed_polls_stream(_stream_of(spark, sf_dir, "twitch_stream_detail"), parts, progress, TWITCH)
    run = _run(spark, sf_dir, TWITCH)
    return samples_ops.samples(run.streams, stream_jobs.read_landed_polls(spark, parts), run.categories, run.spec)


def shared_account_groups_job(spark, sf_dir) -> DataFrame:
    return graph.shared_account_groups(_sources(spark, sf_dir).table("creator_info"))


# --- forecasts and segments -----------------------------------------------

def audience_forecast_job(spark, sf_dir) -> DataFrame:
    return forecast.audience_forecast(_sources(spark, sf_dir), DEFAULT_AS_OF)


def creator_segments_job(spark, sf_dir) -> DataFrame:
    return forecast.creator_segments(refresh_rows(_sources(spark, sf_dir), DEFAULT_AS_OF))


def streamer_hourly_viewers_job(spark, sf_dir) -> DataFrame:
    return reports.streamer_hourly_viewers(_run(spark, sf_dir).rollup)


def campaign_creator_exposure_job(spark, sf_dir) -> DataFrame:
    return reports.campaign_creator_exposure(_run(spark, sf_dir).cpm_ticks)


def creator_profile_trend_job(spark, sf_dir) -> DataFrame:
    """Backfill the profile history for the default run dates, then compare consecutive runs."""
    path = table_path(spark, "profile_history")
    maintenance.profile_backfill(_sources(spark, sf_dir), path)
    return maintenance.profile_trend(maintenance.read_profile_history(spark, path, maintenance.DEFAULT_BACKFILL_DATES))


def csv_snapshot_write_job(spark, sf_dir) -> DataFrame:
    """Write the Twitch samples, impressions and profile as CSV snapshots; return the profile read back."""
    run = _run(spark, sf_dir, TWITCH)
    root = table_path(spark, "csv_snapshots")
    maintenance.write_snapshots(run, root)
    snapshots.write_profile_csv(run.profiles, f"{root}/profiles", "twitch")
    return snapshots.read_profile_csv(spark, f"{root}/profiles", "twitch")


def csv_snapshot_read_job(spark, sf_dir) -> DataFrame:
    """Snapshot the Twitch working tables, then read the samples snapshot back with its schema."""
    run = _run(spark, sf_dir, TWITCH)
    root = table_path(spark, "csv_snapshots")
    maintenance.write_snapshots(run, root)
    return snapshots.read_samples_snapshot(spark, f"{root}/samples", "twitch")


# --- delivery, clicks and relations of categories ---------------------------

def measured_impressions_job(spark, sf_dir) -> DataFrame:
    return delivery.measured_impressions(_sources(spark, sf_dir), DEFAULT_AS_OF)


def click_attribution_job(spark, sf_dir) -> DataFrame:
    src = _sources(spark, sf_dir)
    return delivery.click_attribution(src.table("tracking"), src.table("campaign_log"), DEFAULT_AS_OF)


def campaign_performance_report_job(spark, sf_dir) -> DataFrame:
    return delivery.campaign_performance(
        _run(spark, sf_dir).window_ticks, measured_impressions_job(spark, sf_dir), click_attribution_job(spark, sf_dir)
    )


def creator_click_forecast_job(spark, sf_dir) -> DataFrame:
    src = _sources(spark, sf_dir)
    return delivery.click_forecast(src.table("campaign_log"), src.table("tracking"), DEFAULT_AS_OF)


def invalid_traffic_detection_job(spark, sf_dir) -> DataFrame:
    return traffic.suspicious_creators(_sources(spark, sf_dir), DEFAULT_AS_OF)


def category_affinity_job(spark, sf_dir) -> DataFrame:
    return affinity.category_affinity(_sources(spark, sf_dir), DEFAULT_AS_OF)


def title_word_lift_job(spark, sf_dir) -> DataFrame:
    return affinity.title_word_lift(_sources(spark, sf_dir), DEFAULT_AS_OF)


def category_switch_effect_job(spark, sf_dir) -> DataFrame:
    return affinity.category_switch_effect(_sources(spark, sf_dir), DEFAULT_AS_OF)


def impression_estimate_backtest_job(spark, sf_dir) -> DataFrame:
    return backtests.impression_backtest(_sources(spark, sf_dir), DEFAULT_AS_OF)


def profile_exclusion_audit_job(spark, sf_dir) -> DataFrame:
    return backtests.profile_exclusions(_sources(spark, sf_dir), DEFAULT_AS_OF)


# --- what sales can offer, and repaired polls --------------------------------

def similar_creators_job(spark, sf_dir) -> DataFrame:
    run = _run(spark, sf_dir)
    return similarity.similar_creators(run.targets, run.category_share)


def unsold_audience_job(spark, sf_dir) -> DataFrame:
    return sales.unsold_audience(_sources(spark, sf_dir), DEFAULT_AS_OF)


def recruitment_prospects_job(spark, sf_dir) -> DataFrame:
    return sales.recruitment_prospects(_sources(spark, sf_dir), DEFAULT_AS_OF)


def outage_repaired_polls_job(spark, sf_dir) -> DataFrame:
    """Write the poll table with the polls that outages lost; return the added ones."""
    src, path = _sources(spark, sf_dir), table_path(spark, "repaired_polls")
    replace_table(samples_ops.spread_polls(src, outages.repaired_polls(src, outages.lost_polls(src))), path, ("added",))
    columns = "platform string, streamId string, time timestamp_ntz, viewer double, gameId string"
    return read_table(spark, path, f"{columns}, added boolean").where("added").drop("added")
