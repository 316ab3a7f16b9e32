"""Every query against its DuckDB restatement over the same parquet tables."""

from __future__ import annotations

import pytest

from streamgauge import jobs
from streamgauge.operators import audits_sql, reports_sql
from streamgauge.plans import profile_sql
from tests.oracle import diff, duckdb_rows, spark_rows

CASES = [
    (jobs.trailing_month_job, profile_sql.TRAILING_MONTH_SQL),
    (jobs.cpm_ticks_job, profile_sql.CPM_TICKS_SQL),
    (jobs.ad_tick_counts_job, profile_sql.AD_TICK_COUNTS_SQL),
    (jobs.target_creators_job, profile_sql.TARGET_CREATORS_SQL),
    (jobs.impression_hours_job, profile_sql.IMPRESSION_HOURS_SQL),
    (jobs.target_streams_job, profile_sql.TARGET_STREAMS_SQL),
    (jobs.stream_polls_job, profile_sql.STREAM_POLLS_SQL),
    (jobs.twitch_samples_job, profile_sql.TWITCH_SAMPLES_SQL),
    (jobs.afreeca_samples_job, profile_sql.AFREECA_SAMPLES_SQL),
    (jobs.broadcast_hours_job, profile_sql.BROADCAST_HOURS_SQL),
    (jobs.exposure_ratio_job, profile_sql.EXPOSURE_RATIO_SQL),
    (jobs.daily_clicks_job, profile_sql.DAILY_CLICKS_SQL),
    (jobs.avg_daily_clicks_job, profile_sql.AVG_DAILY_CLICKS_SQL),
    (jobs.attach_clicks_job, profile_sql.ATTACH_CLICKS_SQL),
    (jobs.stream_stats_job, profile_sql.STREAM_STATS_SQL),
    (jobs.audience_stats_job, profile_sql.AUDIENCE_STATS_SQL),
    (jobs.category_counts_job, profile_sql.CATEGORY_COUNTS_SQL),
    (jobs.category_share_job, profile_sql.CATEGORY_SHARE_SQL),
    (jobs.leading_categories_job, profile_sql.LEADING_CATEGORIES_SQL),
    (jobs.content_graph_job, profile_sql.CONTENT_GRAPH_SQL),
    (jobs.main_content_job, profile_sql.MAIN_CONTENT_SQL),
    (jobs.hour_counts_job, profile_sql.HOUR_COUNTS_SQL),
    (jobs.hour_intensity_job, profile_sql.HOUR_INTENSITY_SQL),
    (jobs.time_graph_job, profile_sql.TIME_GRAPH_SQL),
    (jobs.daypart_job, profile_sql.DAYPART_SQL),
    (jobs.daypart_counts_job, profile_sql.DAYPART_COUNTS_SQL),
    (jobs.top_dayparts_job, profile_sql.TOP_DAYPARTS_SQL),
    (jobs.follower_counts_job, profile_sql.FOLLOWER_COUNTS_SQL),
    (jobs.follower_fetch_list_job, profile_sql.FOLLOWER_FETCH_LIST_SQL),
    (jobs.assemble_profile_job, profile_sql.ASSEMBLE_PROFILE_SQL),
    (jobs.estimated_impressions_job, profile_sql.ESTIMATED_IMPRESSIONS_SQL),
    (jobs.estimated_cost_job, profile_sql.ESTIMATED_COST_SQL),
    (jobs.complete_profiles_job, profile_sql.COMPLETE_PROFILES_SQL),
    (jobs.creator_profiles_twitch_job, profile_sql.TWITCH_PROFILES_SQL),
    (jobs.creator_profiles_afreeca_job, profile_sql.AFREECA_PROFILES_SQL),
    (jobs.creator_profile_refresh_job, profile_sql.PROFILE_REFRESH_SQL),
    (jobs.orphan_polls_job, audits_sql.ORPHAN_POLLS_SQL),
    (jobs.repeated_polls_job, audits_sql.REPEATED_POLLS_SQL),
    (jobs.unknown_categories_job, audits_sql.UNKNOWN_CATEGORIES_SQL),
    (jobs.shared_platform_accounts_job, audits_sql.SHARED_PLATFORM_ACCOUNTS_SQL),
    (jobs.source_quality_report_job, audits_sql.SOURCE_QUALITY_REPORT_SQL),
    (jobs.tick_type_audit_job, audits_sql.TICK_TYPE_AUDIT_SQL),
    (jobs.account_match_audit_job, audits_sql.ACCOUNT_MATCH_AUDIT_SQL),
    (jobs.late_rows_report_job, audits_sql.LATE_ROWS_REPORT_SQL),
    (jobs.unknown_creator_activity_job, audits_sql.UNKNOWN_CREATOR_ACTIVITY_SQL),
    (jobs.poll_quarantine_job, audits_sql.POLL_QUARANTINE_SQL),
    (jobs.poll_gap_sessions_job, audits_sql.POLL_GAP_SESSIONS_SQL),
    (jobs.follower_response_quarantine_job, audits_sql.FOLLOWER_RESPONSE_QUARANTINE_SQL),
    (jobs.follower_growth_job, audits_sql.FOLLOWER_GROWTH_SQL),
    (jobs.follower_history_job, audits_sql.FOLLOWER_HISTORY_SQL),
    (jobs.category_audience_ranking_job, reports_sql.CATEGORY_AUDIENCE_RANKING_SQL),
    (jobs.hourly_audience_heatmap_job, reports_sql.HOURLY_AUDIENCE_HEATMAP_SQL),
    (jobs.streamer_activity_calendar_job, reports_sql.STREAMER_ACTIVITY_CALENDAR_SQL),
    (jobs.creator_daily_exposure_job, reports_sql.CREATOR_DAILY_EXPOSURE_SQL),
    (jobs.campaign_delivery_job, reports_sql.CAMPAIGN_DELIVERY_SQL),
    (jobs.audience_trend_weekly_job, reports_sql.AUDIENCE_TREND_WEEKLY_SQL),
    (jobs.profile_leaderboard_job, reports_sql.PROFILE_LEADERBOARD_SQL),
    (jobs.cross_platform_profiles_job, reports_sql.CROSS_PLATFORM_PROFILES_SQL),
    (jobs.cost_price_sweep_job, reports_sql.COST_PRICE_SWEEP_SQL),
    (jobs.content_market_summary_job, reports_sql.CONTENT_MARKET_SUMMARY_SQL),
    (jobs.samples_snapshot_write_job, profile_sql.TWITCH_SAMPLES_SQL),
    (jobs.impressions_snapshot_write_job, profile_sql.IMPRESSION_HOURS_SQL),
    (jobs.snapshot_replay_profiles_job, profile_sql.TWITCH_PROFILES_SQL),
    (jobs.profile_replace_sink_job, profile_sql.TWITCH_PROFILES_SQL),
    (jobs.profile_merge_upsert_job, profile_sql.PROFILE_MERGE_UPSERT_SQL),
    (jobs.profile_change_log_job, profile_sql.PROFILE_CHANGE_LOG_SQL),
    (jobs.unified_polls_job, audits_sql.UNIFIED_POLLS_SQL),
    (jobs.profile_backfill_job, profile_sql.PROFILE_BACKFILL_SQL),
    (jobs.checkpointed_profile_refresh_job, profile_sql.PROFILE_REFRESH_SQL),
    (jobs.streaming_ad_tick_counts_job, profile_sql.AD_TICK_COUNTS_SQL),
    (jobs.streaming_daily_clicks_job, profile_sql.DAILY_CLICKS_SQL),
    (jobs.streaming_stream_stats_job, audits_sql.STREAMING_STREAM_STATS_SQL),
    (jobs.streaming_concurrent_audience_job, audits_sql.STREAMING_CONCURRENT_AUDIENCE_SQL),
    (jobs.streaming_latest_followers_job, audits_sql.STREAMING_LATEST_FOLLOWERS_SQL),
    (jobs.incremental_samples_append_job, profile_sql.TWITCH_SAMPLES_SQL),
    (jobs.shared_account_groups_job, audits_sql.SHARED_ACCOUNT_GROUPS_SQL),
    (jobs.audience_forecast_job, reports_sql.AUDIENCE_FORECAST_SQL),
    (jobs.streamer_hourly_viewers_job, reports_sql.STREAMER_HOURLY_VIEWERS_SQL),
    (jobs.campaign_creator_exposure_job, reports_sql.CAMPAIGN_CREATOR_EXPOSURE_SQL),
    (jobs.creator_profile_trend_job, profile_sql.CREATOR_PROFILE_TREND_SQL),
    (jobs.csv_snapshot_write_job, profile_sql.TWITCH_PROFILES_SQL),
    (jobs.csv_snapshot_read_job, profile_sql.TWITCH_SAMPLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf001, job, sql):
    problem = diff(spark_rows(job(spark, sf001)), duckdb_rows(sf001, sql))
    assert problem is None, problem


def test_profiles_are_not_empty(spark, sf001):
    assert jobs.complete_profiles_job(spark, sf001).count() > 0
    assert jobs.creator_profiles_afreeca_job(spark, sf001).count() > 0
