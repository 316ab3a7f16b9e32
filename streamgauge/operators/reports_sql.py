"""The planning reports restated in DuckDB SQL (a test oracle)."""

from __future__ import annotations

from streamgauge.operators.audits_sql import _POLLS
from streamgauge.plans.profile_sql import AFREECA_STAGES_SQL, ORACLE_CUTOFF, PROFILE_REFRESH_SQL, TWITCH_STAGES_SQL

_MONTH = f"""WITH {_POLLS},
month AS (SELECT * FROM streams WHERE startDate > {ORACLE_CUTOFF}),
month_polls AS (
  SELECT p.*, m.streamerId FROM polls p JOIN month m ON m.platform = p.platform AND m.streamId = p.streamId
)
"""

CATEGORY_AUDIENCE_RANKING_SQL = _MONTH + """,
per_game AS (
  SELECT p.platform, p.gameId, g.name, count(*)::BIGINT AS polls, count(DISTINCT p.streamerId)::BIGINT AS broadcasters,
         avg(p.viewer) AS mean_viewer
  FROM month_polls p JOIN games g ON g.platform = p.platform AND g.gameId = p.gameId
  GROUP BY p.platform, p.gameId, g.name
)
SELECT platform, gameId, name, polls, round_even(polls / 18.0::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS hours,
       broadcasters, mean_viewer,
       CAST(row_number() OVER (PARTITION BY platform ORDER BY polls DESC, gameId ASC) AS INTEGER) AS rank
FROM per_game
"""

HOURLY_AUDIENCE_HEATMAP_SQL = _MONTH + """
SELECT platform, CAST(isodow(time) AS INTEGER) AS weekday, CAST(hour(time) AS INTEGER) AS hour,
       count(*)::BIGINT AS polls, count(DISTINCT streamId)::BIGINT AS broadcasts, avg(viewer) AS mean_viewer
FROM month_polls GROUP BY ALL
"""

STREAMER_ACTIVITY_CALENDAR_SQL = _MONTH + """,
per_stream AS (SELECT platform, streamId, count(*) AS n FROM polls GROUP BY platform, streamId)
SELECT m.platform, m.streamerId, CAST(m.startDate AS DATE) AS day, count(*)::BIGINT AS broadcasts,
       coalesce(sum(ps.n), 0)::BIGINT AS polls,
       round_even(coalesce(sum(ps.n), 0) / 18.0::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS hours
FROM month m LEFT JOIN per_stream ps ON ps.platform = m.platform AND ps.streamId = m.streamId
GROUP BY m.platform, m.streamerId, CAST(m.startDate AS DATE)
"""

CREATOR_DAILY_EXPOSURE_SQL = TWITCH_STAGES_SQL + """
SELECT creatorId, CAST(date AS DATE) AS day, count(*)::BIGINT AS ticks,
       round_even(count(*) / 6.0::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS ad_hours
FROM cpm_ticks GROUP BY creatorId, CAST(date AS DATE)
"""

CAMPAIGN_DELIVERY_SQL = TWITCH_STAGES_SQL + """
SELECT campaignId, type, count(*)::BIGINT AS ticks, count(DISTINCT creatorId)::BIGINT AS creators,
       min(date) AS first_tick, max(date) AS last_tick
FROM window_ticks GROUP BY campaignId, type
"""

AUDIENCE_TREND_WEEKLY_SQL = TWITCH_STAGES_SQL + """,
weekly AS (
  SELECT s.streamerId, CAST(t.startDate AS DATE) - CAST(isodow(t.startDate) - 1 AS INTEGER) AS week_start,
         count(*)::BIGINT AS broadcasts, avg(s.viewer) AS viewer
  FROM stream_stats s JOIN target_streams t ON t.streamId = s.streamId
  GROUP BY ALL
),
lagged AS (
  SELECT *, lag(viewer) OVER (PARTITION BY streamerId ORDER BY week_start) AS prev_viewer FROM weekly
)
SELECT streamerId, week_start, broadcasts, viewer, prev_viewer,
       CASE WHEN viewer IS NOT NULL AND prev_viewer IS NOT NULL AND prev_viewer <> 0
            THEN viewer / prev_viewer - 1.0::DOUBLE END AS growth
FROM lagged
"""

_REFRESHED = "WITH refreshed AS (" + PROFILE_REFRESH_SQL + ")\n"

PROFILE_LEADERBOARD_SQL = _REFRESHED + """,
ranked AS (
  SELECT platform, CAST(row_number() OVER (PARTITION BY platform ORDER BY impression DESC, creatorId ASC) AS INTEGER) AS rank,
         creatorId, impression, cost, viewer, rip
  FROM refreshed
)
SELECT * FROM ranked WHERE rank <= 100
"""

CROSS_PLATFORM_PROFILES_SQL = _REFRESHED + """
SELECT t.creatorId, t.viewer AS twitch_viewer, a.viewer AS afreeca_viewer, t.impression AS twitch_impression,
       a.impression AS afreeca_impression, t.impression + a.impression AS total_impression,
       t.content AS twitch_content, a.content AS afreeca_content
FROM refreshed t JOIN refreshed a ON a.creatorId = t.creatorId AND a.platform = 'afreeca'
WHERE t.platform = 'twitch'
"""

COST_PRICE_SWEEP_SQL = _REFRESHED + """
SELECT r.platform, r.creatorId, CAST(p.price AS INTEGER) AS price,
       CAST(round_even(r.viewer::DOUBLE * 6.0::DOUBLE * p.price::DOUBLE * r.rip, 0) AS BIGINT) AS cost
FROM refreshed r, (SELECT unnest([1, 2, 3, 4, 5]) AS price) p
"""

CONTENT_MARKET_SUMMARY_SQL = _REFRESHED + """
SELECT platform, content, count(*)::BIGINT AS creators, sum(viewer)::BIGINT AS viewers,
       sum(impression)::BIGINT AS impressions, avg(rip) AS mean_rip
FROM refreshed GROUP BY platform, content
"""

_FORECAST_CTES = """
profiled AS (SELECT * FROM exposure_ratio WHERE streamerId IN (SELECT streamerId FROM audience_stats)),
weekly AS (
  SELECT b.streamerId, CAST(b.startDate AS DATE) - CAST(isodow(b.startDate) - 1 AS INTEGER) AS week_start,
         avg(p.vsum / p.vn) AS viewer
  FROM broadcasts b
  JOIN (SELECT streamId, sum(viewer) AS vsum, count(viewer) AS vn FROM polls GROUP BY streamId) p ON p.streamId = b.streamId
  WHERE b.startDate <= TIMESTAMP '2026-01-01 00:00:00' AND p.vn > 0
    AND b.streamerId IN (SELECT streamerId FROM profiled)
  GROUP BY ALL
),
aged AS (
  SELECT *, date_diff('day', DATE '2025-12-29', week_start) / 7.0::DOUBLE AS x FROM weekly
),
sums AS (
  SELECT streamerId, count(*)::BIGINT AS weeks, sum(x) AS sx, sum(viewer) AS sy, sum(x * viewer) AS sxy,
         sum(x * x) AS sxx, sum(pow(0.7::DOUBLE, -x) * viewer) AS swy, sum(pow(0.7::DOUBLE, -x)) AS sw,
         arg_max(viewer, week_start) AS last_week_viewer
  FROM aged GROUP BY streamerId
),
forecast AS (
  SELECT streamerId, weeks, last_week_viewer,
         CASE WHEN weeks * sxx - sx * sx > 0 THEN (weeks * sxy - sx * sy) / (weeks * sxx - sx * sx)
              ELSE 0.0::DOUBLE END AS slope_per_week,
         CAST(round_even(swy / sw, 0) AS BIGINT) AS forecast_viewer
  FROM sums
)
SELECT '{platform}' AS platform, p.creatorId, p.streamerId, f.weeks, f.last_week_viewer, f.slope_per_week,
       f.forecast_viewer
FROM profiled p JOIN forecast f ON f.streamerId = p.streamerId
"""

# Forecasts for both platforms (the week of the default run date starts on 2025-12-29).
AUDIENCE_FORECAST_SQL = (
    "SELECT * FROM (" + TWITCH_STAGES_SQL.rstrip() + ",\n" + _FORECAST_CTES.format(platform="twitch") + ")\n"
    "UNION ALL\nSELECT * FROM (" + AFREECA_STAGES_SQL.rstrip() + ",\n" + _FORECAST_CTES.format(platform="afreeca") + ")"
)

STREAMER_HOURLY_VIEWERS_SQL = TWITCH_STAGES_SQL + """
SELECT streamerId, hour, count(*)::BIGINT AS polls, avg(viewer) AS mean_viewer, max(viewer) AS peakview
FROM samples GROUP BY streamerId, hour
"""

CAMPAIGN_CREATOR_EXPOSURE_SQL = TWITCH_STAGES_SQL + """
SELECT campaignId, creatorId, count(*)::BIGINT AS ticks,
       round_even(count(*) / 6.0::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS ad_hours,
       min(date) AS first_tick, max(date) AS last_tick
FROM cpm_ticks GROUP BY campaignId, creatorId
"""
