"""The profile job restated in DuckDB SQL, stage by stage, as a test oracle.

Each constant is a complete query over views named after the source tables
(campaign_log, creator_info, ...), for the default run date. Stage names match
the operators; ``r2`` is ``round_even(x * 100, 0) / 100`` on doubles.
"""

from __future__ import annotations

# The run date the oracle queries are written for, and its one-month cutoff.
ORACLE_AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"
ORACLE_CUTOFF = "(TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 1 MONTH)"

_TARGETS = """
window_ticks AS (
  SELECT * FROM campaign_log WHERE date > {cutoff}
),
cpm_ticks AS (
  SELECT * FROM window_ticks WHERE type = 'CPM'
),
ad_tick_counts AS (
  SELECT creatorId, count(*)::BIGINT AS ticks FROM cpm_ticks GROUP BY creatorId HAVING count(*) > 6
),
target_creators AS (
  SELECT t.creatorId, c.{account} AS streamerId, t.ticks
  FROM ad_tick_counts t JOIN creator_info c ON c.creatorId = t.creatorId
  WHERE c.{account} IS NOT NULL
),
impression_hours AS (
  SELECT streamerId, round_even(ticks / 6.0::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS impression_time, creatorId
  FROM target_creators
),
broadcasts AS (
  SELECT {b_id} AS streamId, {b_streamer} AS streamerId, {b_start} AS startDate FROM {broadcasts}
),
polls AS (
  SELECT {p_id} AS streamId, {p_viewer} AS viewer, {p_game} AS gameId, {p_time} AS time FROM {polls}
),
target_streams AS (
  SELECT streamId, streamerId, startDate FROM broadcasts
  WHERE startDate > {cutoff} AND streamerId IN (SELECT streamerId FROM target_creators)
),
stream_polls AS (
  SELECT s.streamerId, s.streamId, p.viewer, p.gameId, s.startDate, CAST(hour(p.time) AS INTEGER) AS hour
  FROM target_streams s LEFT JOIN polls p ON p.streamId = s.streamId
),
"""

_TWITCH_SAMPLES = """
samples AS (
  SELECT g.gameNameKr, g.gameName, sp.streamerId, sp.streamId, sp.viewer, sp.gameId, sp.startDate, sp.hour
  FROM stream_polls sp JOIN twitch_game g ON g.gameId = sp.gameId
),
"""

_AFREECA_SAMPLES = """
samples AS (
  SELECT c.categoryNameKr AS gameNameKr, c.categoryNameKr AS gameName, sp.streamerId, sp.streamId, sp.viewer,
         sp.gameId, sp.startDate, sp.hour
  FROM stream_polls sp LEFT JOIN afreeca_category c ON c.categoryId = sp.gameId
  WHERE sp.gameId IS NOT NULL
),
"""

_METRICS = """
broadcast_hours AS (
  SELECT streamerId, round_even(count(*) / 18.0::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS broad_time
  FROM samples GROUP BY streamerId
),
exposure_raw AS (
  SELECT i.creatorId, i.streamerId,
         round_even(i.impression_time / h.broad_time * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS rip_raw
  FROM impression_hours i JOIN broadcast_hours h ON h.streamerId = i.streamerId
),
exposure_ratio AS (
  SELECT creatorId, streamerId, least(rip_raw, 1.0::DOUBLE) AS rip FROM exposure_raw WHERE rip_raw > 0.3::DOUBLE
),
daily_clicks AS (
  SELECT creatorId, CAST(clickedTime AS DATE) AS day, count(*)::BIGINT AS clicks
  FROM tracking WHERE clickedTime > {cutoff} GROUP BY creatorId, CAST(clickedTime AS DATE)
),
avg_daily_clicks AS (
  SELECT creatorId, CAST(ceil(avg(clicks)) AS BIGINT) AS ctr FROM daily_clicks GROUP BY creatorId
),
attach_clicks AS (
  SELECT e.creatorId, e.streamerId, e.rip, a.ctr FROM exposure_ratio e LEFT JOIN avg_daily_clicks a ON a.creatorId = e.creatorId
),
stream_stats AS (
  SELECT streamerId, streamId, avg(viewer) AS viewer, max(viewer) AS peakview, count(*)::BIGINT AS polls
  FROM samples GROUP BY streamerId, streamId
),
audience_stats AS (
  SELECT streamerId,
         CAST(round_even(round(avg(viewer), 9), 0) AS BIGINT) AS viewer,
         max(peakview)::BIGINT AS peakview,
         CAST(round_even(avg(polls) / 18.0::DOUBLE, 0) AS BIGINT) AS airtime
  FROM stream_stats GROUP BY streamerId HAVING avg(polls) >= 18
),
category_counts AS (
  SELECT streamerId, gameId, count(*)::BIGINT AS polls, max(gameName) AS gameName, max(gameNameKr) AS gameNameKr
  FROM samples GROUP BY streamerId, gameId HAVING count(*) >= 18
),
category_share AS (
  SELECT streamerId, gameId, polls, gameName, gameNameKr,
         polls / sum(polls) OVER (PARTITION BY streamerId)::DOUBLE AS share,
         round_even(polls / sum(polls) OVER (PARTITION BY streamerId)::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS percent
  FROM category_counts
),
ranked_categories AS (
  SELECT *,
         row_number() OVER w AS rank,
         CASE WHEN gameNameKr IS NULL OR gameNameKr = '' THEN gameName ELSE gameNameKr END AS label,
         coalesce(sum(percent) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0::DOUBLE) AS prior
  FROM category_share
  WINDOW w AS (PARTITION BY streamerId ORDER BY polls DESC, gameId ASC)
),
leading_categories AS (
  SELECT streamerId, CAST(rank AS INTEGER) AS rank, gameId, label, percent
  FROM ranked_categories WHERE percent >= 0.1::DOUBLE AND prior <= 0.8::DOUBLE
),
content_lists AS (
  SELECT s.streamerId,
         coalesce(list({{'gameName': l.label, 'percent': l.percent}} ORDER BY l.rank) FILTER (WHERE l.rank IS NOT NULL), []) AS kept
  FROM (SELECT DISTINCT streamerId FROM category_counts) s
  LEFT JOIN leading_categories l ON l.streamerId = s.streamerId
  GROUP BY s.streamerId
),
content_entries AS (
  SELECT streamerId,
         list_append(kept, {{'gameName': '기타',
           'percent': round_even((100.0::DOUBLE - list_reduce(list_prepend(0.0::DOUBLE, [x.percent FOR x IN kept]), lambda a, b: a + b) * 100.0::DOUBLE) / 100.0::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE}}) AS entries
  FROM content_lists
),
content_graph AS (
  SELECT streamerId, to_json({{'data': entries}}) AS contentsGraphData FROM content_entries
),
main_content AS (
  SELECT streamerId, entries[1].gameName AS content FROM content_entries
),
hour_counts AS (
  SELECT streamerId, hour, count(*)::BIGINT AS polls FROM samples GROUP BY streamerId, hour
),
hour_intensity AS (
  SELECT streamerId, hour,
         round_even(polls / max(polls) OVER (PARTITION BY streamerId)::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS sumtime
  FROM hour_counts
),
time_graph AS (
  SELECT streamerId, to_json({{'data': list({{'hours': hour, 'sumtime': sumtime}} ORDER BY (hour + 18) % 24)}}) AS timeGraphData
  FROM hour_intensity GROUP BY streamerId
),
daypart_of_samples AS (
  SELECT *, CASE WHEN hour >= 0 AND hour < 6 THEN '새벽' WHEN hour >= 6 AND hour < 12 THEN '오전'
                 WHEN hour >= 12 AND hour < 18 THEN '오후' WHEN hour >= 18 AND hour < 24 THEN '저녁' END AS daypart
  FROM samples
),
daypart_table AS (
  SELECT DISTINCT hour, daypart FROM daypart_of_samples
),
daypart_counts AS (
  SELECT streamerId, daypart, count(*)::BIGINT AS polls FROM daypart_of_samples GROUP BY streamerId, daypart
),
top_dayparts AS (
  SELECT streamerId,
         array_to_string(list(daypart ORDER BY polls DESC,
           CASE daypart WHEN '새벽' THEN 0 WHEN '오전' THEN 1 WHEN '오후' THEN 2 ELSE 3 END)[1:2], ', ') AS openHour
  FROM daypart_counts GROUP BY streamerId
),
latest_response AS (
  SELECT streamerId, body FROM follower_responses
  WHERE platform = '{platform}' AND fetchedAt <= {as_of}
  QUALIFY row_number() OVER (PARTITION BY streamerId ORDER BY fetchedAt DESC, responseId DESC) = 1
),
response_count AS (
  SELECT streamerId,
         CASE WHEN regexp_full_match(raw, '[0-9]+') THEN TRY_CAST(raw AS BIGINT) END AS follower
  FROM (SELECT streamerId, CASE WHEN json_valid(body) THEN json_extract_string(body, '{json_path}') END AS raw
        FROM latest_response)
),
follower_counts AS (
  SELECT t.streamerId, coalesce(r.follower, 0)::BIGINT AS follower
  FROM (SELECT DISTINCT streamerId FROM target_creators) t LEFT JOIN response_count r ON r.streamerId = t.streamerId
),
assemble_profile AS (
  SELECT a.streamerId, f.follower AS followers, a.ctr, s.airtime, s.viewer,
         CAST(round_even(s.airtime::DOUBLE * s.viewer::DOUBLE * 6.0::DOUBLE * a.rip, 0) AS BIGINT) AS impression,
         CAST(round_even(s.viewer::DOUBLE * 6.0::DOUBLE * 2.0::DOUBLE * a.rip, 0) AS BIGINT) AS cost,
         m.content, d.openHour, t.timeGraphData, g.contentsGraphData, s.peakview, a.rip, a.creatorId
  FROM attach_clicks a
  LEFT JOIN audience_stats s ON s.streamerId = a.streamerId
  LEFT JOIN content_graph g ON g.streamerId = a.streamerId
  LEFT JOIN main_content m ON m.streamerId = a.streamerId
  LEFT JOIN time_graph t ON t.streamerId = a.streamerId
  LEFT JOIN top_dayparts d ON d.streamerId = a.streamerId
  LEFT JOIN follower_counts f ON f.streamerId = a.streamerId
),
complete_profiles AS (
  SELECT followers, ctr, airtime, viewer, impression, cost, content, openHour, timeGraphData, contentsGraphData,
         peakview, rip, creatorId
  FROM assemble_profile
  WHERE followers IS NOT NULL AND ctr IS NOT NULL AND airtime IS NOT NULL AND viewer IS NOT NULL
    AND impression IS NOT NULL AND cost IS NOT NULL AND content IS NOT NULL AND openHour IS NOT NULL
    AND timeGraphData IS NOT NULL AND contentsGraphData IS NOT NULL AND peakview IS NOT NULL
    AND rip IS NOT NULL AND creatorId IS NOT NULL
),
"""

_PLATFORM_NAMES = {
    "twitch": dict(
        platform="twitch", account="creatorTwitchOriginalId", broadcasts="twitch_stream", b_id="streamId",
        b_streamer="streamerId", b_start="startedAt", polls="twitch_stream_detail", p_id="streamId",
        p_viewer="viewer", p_game="gameId", p_time="time", json_path="$.total",
    ),
    "afreeca": dict(
        platform="afreeca", account="afreecaId", broadcasts="afreeca_broad", b_id="broadId", b_streamer="userId",
        b_start="createdAt", polls="afreeca_broad_detail", p_id="broadId", p_viewer="viewCount",
        p_game="broadCategory", p_time="createdAt", json_path="$.station.upd.fan_cnt",
    ),
}


def _chain(platform: str, as_of: str = "2026-01-01 00:00:00") -> str:
    as_of_sql = f"TIMESTAMP '{as_of}'"
    names = dict(_PLATFORM_NAMES[platform], cutoff=f"({as_of_sql} - INTERVAL 1 MONTH)", as_of=as_of_sql)
    body = _TARGETS.format(**names)
    body += _TWITCH_SAMPLES if platform == "twitch" else _AFREECA_SAMPLES
    body += _METRICS.format(**names)
    body += "_end AS (SELECT 1)\n"
    return "WITH " + body


# The whole stage chain of each platform; append a SELECT over any stage.
TWITCH_STAGES_SQL = _chain("twitch")
AFREECA_STAGES_SQL = _chain("afreeca")

# Stage outputs in their declared column order, for the default platform (Twitch).
TRAILING_MONTH_SQL = TWITCH_STAGES_SQL + "SELECT creatorId, campaignId, date, type FROM window_ticks"
CPM_TICKS_SQL = TWITCH_STAGES_SQL + "SELECT creatorId, campaignId, date, type FROM cpm_ticks"
AD_TICK_COUNTS_SQL = TWITCH_STAGES_SQL + "SELECT creatorId, ticks FROM ad_tick_counts"
TARGET_CREATORS_SQL = TWITCH_STAGES_SQL + "SELECT creatorId, streamerId, ticks FROM target_creators"
IMPRESSION_HOURS_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, impression_time, creatorId FROM impression_hours"
TARGET_STREAMS_SQL = TWITCH_STAGES_SQL + "SELECT streamId, streamerId, startDate FROM target_streams"
STREAM_POLLS_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, streamId, viewer, gameId, startDate, hour FROM stream_polls"
SAMPLES_COLUMNS = "gameNameKr, gameName, streamerId, streamId, viewer, gameId, startDate, hour"
TWITCH_SAMPLES_SQL = TWITCH_STAGES_SQL + f"SELECT {SAMPLES_COLUMNS} FROM samples"
AFREECA_SAMPLES_SQL = AFREECA_STAGES_SQL + f"SELECT {SAMPLES_COLUMNS} FROM samples"
BROADCAST_HOURS_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, broad_time FROM broadcast_hours"
EXPOSURE_RATIO_SQL = TWITCH_STAGES_SQL + "SELECT creatorId, streamerId, rip FROM exposure_ratio"
DAILY_CLICKS_SQL = TWITCH_STAGES_SQL + "SELECT creatorId, day, clicks FROM daily_clicks"
AVG_DAILY_CLICKS_SQL = TWITCH_STAGES_SQL + "SELECT creatorId, ctr FROM avg_daily_clicks"
ATTACH_CLICKS_SQL = TWITCH_STAGES_SQL + "SELECT creatorId, streamerId, rip, ctr FROM attach_clicks"
STREAM_STATS_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, streamId, viewer, peakview, polls FROM stream_stats"
AUDIENCE_STATS_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, viewer, peakview, airtime FROM audience_stats"
CATEGORY_COUNTS_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, gameId, polls, gameName, gameNameKr FROM category_counts"
CATEGORY_SHARE_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, gameId, polls, share, percent FROM category_share"
LEADING_CATEGORIES_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, rank, gameId, label, percent FROM leading_categories"
CONTENT_GRAPH_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, contentsGraphData FROM content_graph"
MAIN_CONTENT_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, content FROM main_content"
HOUR_COUNTS_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, hour, polls FROM hour_counts"
HOUR_INTENSITY_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, hour, sumtime FROM hour_intensity"
TIME_GRAPH_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, timeGraphData FROM time_graph"
DAYPART_SQL = TWITCH_STAGES_SQL + "SELECT hour, daypart FROM daypart_table"
DAYPART_COUNTS_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, daypart, polls FROM daypart_counts"
TOP_DAYPARTS_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, openHour FROM top_dayparts"
FOLLOWER_COUNTS_SQL = TWITCH_STAGES_SQL + "SELECT streamerId, follower FROM follower_counts"
ASSEMBLE_PROFILE_SQL = TWITCH_STAGES_SQL + (
    "SELECT streamerId, followers, ctr, airtime, viewer, impression, cost, content, openHour, timeGraphData, "
    "contentsGraphData, peakview, rip, creatorId FROM assemble_profile"
)
ESTIMATED_IMPRESSIONS_SQL = TWITCH_STAGES_SQL + (
    "SELECT creatorId, airtime, viewer, rip, impression FROM assemble_profile "
    "WHERE airtime IS NOT NULL AND viewer IS NOT NULL AND rip IS NOT NULL"
)
ESTIMATED_COST_SQL = TWITCH_STAGES_SQL + (
    "SELECT creatorId, viewer, rip, cost FROM assemble_profile WHERE viewer IS NOT NULL AND rip IS NOT NULL"
)
PROFILE_COLUMNS_SQL = (
    "followers, ctr, airtime, viewer, impression, cost, content, openHour, timeGraphData, contentsGraphData, "
    "peakview, rip, creatorId"
)
COMPLETE_PROFILES_SQL = TWITCH_STAGES_SQL + f"SELECT {PROFILE_COLUMNS_SQL} FROM complete_profiles"
TWITCH_PROFILES_SQL = COMPLETE_PROFILES_SQL
AFREECA_PROFILES_SQL = AFREECA_STAGES_SQL + f"SELECT {PROFILE_COLUMNS_SQL} FROM complete_profiles"
FOLLOWER_FETCH_LIST_SQL = TWITCH_STAGES_SQL + (
    "SELECT e.streamerId, (SELECT max(fetchedAt) FROM follower_responses r WHERE r.platform = 'twitch' "
    "AND r.streamerId = e.streamerId AND r.fetchedAt <= " + ORACLE_AS_OF + ") AS last_fetched "
    "FROM (SELECT DISTINCT streamerId FROM exposure_ratio) e"
)
# Both platforms' profiles with a platform column, as the scheduled refresh publishes them.
PROFILE_REFRESH_SQL = (
    "SELECT 'twitch' AS platform, * FROM (" + TWITCH_PROFILES_SQL + ") "
    "UNION ALL SELECT 'afreeca' AS platform, * FROM (" + AFREECA_PROFILES_SQL + ")"
)


def profile_refresh_sql(as_of: str) -> str:
    """Both platforms' profiles for one run date ('YYYY-MM-DD HH:MM:SS')."""
    return (
        f"SELECT 'twitch' AS platform, * FROM ({_chain('twitch', as_of)} SELECT {PROFILE_COLUMNS_SQL} FROM complete_profiles) "
        f"UNION ALL SELECT 'afreeca' AS platform, * FROM ({_chain('afreeca', as_of)} SELECT {PROFILE_COLUMNS_SQL} "
        "FROM complete_profiles)"
    )


# Profiles of the run one week before the default run date.
PREVIOUS_WEEK_REFRESH_SQL = profile_refresh_sql("2025-12-25 00:00:00")

PROFILE_MERGE_UPSERT_SQL = f"""
WITH cur AS ({PROFILE_REFRESH_SQL}), prev AS ({PREVIOUS_WEEK_REFRESH_SQL})
SELECT platform, true AS updated, {PROFILE_COLUMNS_SQL} FROM cur
UNION ALL
SELECT platform, false AS updated, {PROFILE_COLUMNS_SQL} FROM prev p
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.platform = p.platform AND c.creatorId = p.creatorId)
"""

_COMPARED = sorted(c.strip() for c in PROFILE_COLUMNS_SQL.split(",") if c.strip() != "creatorId")

PROFILE_CHANGE_LOG_SQL = f"""
WITH cur AS ({PROFILE_REFRESH_SQL}), prev AS ({PREVIOUS_WEEK_REFRESH_SQL}),
both_runs AS (
  SELECT coalesce(c.platform, p.platform) AS platform, coalesce(c.creatorId, p.creatorId) AS creatorId,
         p.creatorId IS NOT NULL AS in_prev, c.creatorId IS NOT NULL AS in_cur,
         list_filter([{", ".join(f"CASE WHEN p.{x} IS DISTINCT FROM c.{x} THEN '{x}' END" for x in _COMPARED)}], lambda v: v IS NOT NULL) AS diffs
  FROM prev p FULL OUTER JOIN cur c ON c.platform = p.platform AND c.creatorId = p.creatorId
)
SELECT platform, creatorId,
       CASE WHEN NOT in_prev THEN 'added' WHEN NOT in_cur THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_prev AND in_cur THEN list_sort(diffs) ELSE []::VARCHAR[] END AS changed_columns
FROM both_runs
WHERE NOT in_prev OR NOT in_cur OR len(diffs) > 0
"""

# Run dates of the default profile history.
BACKFILL_DATES_SQL = (
    "2025-12-08 00:00:00",
    "2025-12-15 00:00:00",
    "2025-12-22 00:00:00",
    "2025-12-29 00:00:00",
    "2026-01-01 00:00:00",
)

PROFILE_BACKFILL_SQL = "\nUNION ALL\n".join(
    f"SELECT TIMESTAMP '{d}' AS as_of, * FROM ({profile_refresh_sql(d)})" for d in BACKFILL_DATES_SQL
)

CREATOR_PROFILE_TREND_SQL = f"""
WITH hist AS ({PROFILE_BACKFILL_SQL}),
lagged AS (
  SELECT platform, creatorId, as_of,
         lag(as_of) OVER w AS prev_as_of, viewer, lag(viewer) OVER w AS prev_viewer,
         rip, lag(rip) OVER w AS prev_rip, impression, lag(impression) OVER w AS prev_impression
  FROM hist WINDOW w AS (PARTITION BY platform, creatorId ORDER BY as_of)
)
SELECT *, viewer - prev_viewer AS viewer_change, impression - prev_impression AS impression_change
FROM lagged WHERE prev_as_of IS NOT NULL
"""
