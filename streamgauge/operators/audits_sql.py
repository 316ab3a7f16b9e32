"""The audits restated in DuckDB SQL over views named after the source tables (a test oracle)."""

from __future__ import annotations

from streamgauge.plans.profile_sql import ORACLE_AS_OF, ORACLE_CUTOFF

_POLLS = """
polls AS (
  SELECT 'twitch' AS platform, streamId, viewer, gameId, time FROM twitch_stream_detail
  UNION ALL
  SELECT 'afreeca', broadId, viewCount, broadCategory, createdAt FROM afreeca_broad_detail
),
streams AS (
  SELECT 'twitch' AS platform, streamId, streamerId, startedAt AS startDate FROM twitch_stream
  UNION ALL
  SELECT 'afreeca', broadId, userId, createdAt FROM afreeca_broad
),
games AS (
  SELECT 'twitch' AS platform, gameId, gameName AS name FROM twitch_game
  UNION ALL
  SELECT 'afreeca', categoryId, categoryNameKr FROM afreeca_category
),
accounts AS (
  SELECT 'twitch' AS platform, creatorId, creatorTwitchOriginalId AS account FROM creator_info
  WHERE creatorTwitchOriginalId IS NOT NULL
  UNION ALL
  SELECT 'afreeca', creatorId, afreecaId FROM creator_info WHERE afreecaId IS NOT NULL
)
"""

ORPHAN_POLLS_SQL = f"""WITH {_POLLS}
SELECT platform, streamId, count(*)::BIGINT AS polls, min(time) AS first_time, max(time) AS last_time
FROM polls p
WHERE NOT EXISTS (SELECT 1 FROM streams s WHERE s.platform = p.platform AND s.streamId = p.streamId)
GROUP BY platform, streamId
"""

REPEATED_POLLS_SQL = f"""WITH {_POLLS}
SELECT platform, streamId, viewer, gameId, time, count(*)::BIGINT AS copies
FROM polls GROUP BY platform, streamId, viewer, gameId, time HAVING count(*) >= 2
"""

UNKNOWN_CATEGORIES_SQL = f"""WITH {_POLLS}
SELECT platform, gameId, count(*)::BIGINT AS polls, count(DISTINCT streamId)::BIGINT AS broadcasts
FROM polls p
WHERE gameId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM games g WHERE g.platform = p.platform AND g.gameId = p.gameId)
GROUP BY platform, gameId
"""

SHARED_PLATFORM_ACCOUNTS_SQL = f"""WITH {_POLLS}
SELECT platform, account, count(*)::BIGINT AS creators, list_sort(list(creatorId)) AS creatorIds
FROM accounts GROUP BY platform, account HAVING count(*) >= 2
"""


def _quality(table: str, columns: list[str], strings: list[str]) -> str:
    nulls = " + ".join(f"({c} IS NULL)::BIGINT" for c in columns)
    empties = " + ".join(f"coalesce(({c} = '')::BIGINT, 0)" for c in strings) or "0"
    col_list = ", ".join(columns)
    return (
        f"SELECT '{table}' AS table_name, count(*)::BIGINT AS row_count, "
        f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {col_list} FROM {table})))::BIGINT AS repeated_rows, "
        f"coalesce(sum({nulls}), 0)::BIGINT AS null_cells, coalesce(sum({empties}), 0)::BIGINT AS empty_texts FROM {table}"
    )


SOURCE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _quality("creator_info", ["creatorId", "creatorTwitchOriginalId", "afreecaId", "createdAt"], ["creatorId", "creatorTwitchOriginalId", "afreecaId"]),
        _quality("campaign_log", ["creatorId", "campaignId", "date", "type"], ["creatorId", "campaignId", "type"]),
        _quality("tracking", ["clickId", "creatorId", "clickedTime"], ["creatorId"]),
        _quality("twitch_stream", ["streamId", "streamerId", "startedAt", "title"], ["streamId", "streamerId", "title"]),
        _quality("twitch_stream_detail", ["streamId", "viewer", "gameId", "time"], ["streamId", "gameId"]),
        _quality("twitch_game", ["gameId", "gameName", "gameNameKr"], ["gameId", "gameName", "gameNameKr"]),
        _quality("afreeca_broad", ["broadId", "userId", "createdAt", "broadTitle"], ["broadId", "userId", "broadTitle"]),
        _quality("afreeca_broad_detail", ["broadId", "viewCount", "broadCategory", "createdAt"], ["broadId", "broadCategory"]),
        _quality("afreeca_category", ["categoryId", "categoryNameKr"], ["categoryId", "categoryNameKr"]),
        _quality(
            "follower_responses",
            ["responseId", "platform", "streamerId", "fetchedAt", "status", "body"],
            ["platform", "streamerId", "body"],
        ),
    ]
)

TICK_TYPE_AUDIT_SQL = """
SELECT type, count(*)::BIGINT AS rows, coalesce(type = 'CPM', false) AS counted FROM campaign_log GROUP BY type
"""

ACCOUNT_MATCH_AUDIT_SQL = f"""WITH {_POLLS},
casters AS (SELECT DISTINCT platform, streamerId AS broadcaster FROM streams),
unmatched AS (
  SELECT a.* FROM accounts a
  WHERE NOT EXISTS (SELECT 1 FROM casters c WHERE c.platform = a.platform AND c.broadcaster = a.account)
)
SELECT u.platform, u.creatorId, u.account, c.broadcaster
FROM unmatched u JOIN casters c
  ON c.platform = u.platform
 AND lower(regexp_replace(c.broadcaster, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(u.account, '^\\s+|\\s+$', '', 'g'))
WHERE lower(regexp_replace(u.account, '^\\s+|\\s+$', '', 'g')) <> ''
"""


def _late(table: str, ts: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, "
        f"count(*) FILTER (WHERE {ts} <= {ORACLE_CUTOFF})::BIGINT AS before_window, "
        f"count(*) FILTER (WHERE {ts} > {ORACLE_CUTOFF} AND {ts} <= {ORACLE_AS_OF})::BIGINT AS in_window, "
        f"count(*) FILTER (WHERE {ts} > {ORACLE_AS_OF})::BIGINT AS after_as_of, "
        f"count(*) FILTER (WHERE {ts} IS NULL)::BIGINT AS null_times FROM {table}"
    )


LATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _late("campaign_log", "date"),
        _late("tracking", "clickedTime"),
        _late("twitch_stream", "startedAt"),
        _late("twitch_stream_detail", "time"),
        _late("afreeca_broad", "createdAt"),
        _late("afreeca_broad_detail", "createdAt"),
        _late("follower_responses", "fetchedAt"),
    ]
)

UNKNOWN_CREATOR_ACTIVITY_SQL = """
SELECT 'campaign_log' AS source, creatorId, count(*)::BIGINT AS rows, min(date) AS first_time, max(date) AS last_time
FROM campaign_log l WHERE NOT EXISTS (SELECT 1 FROM creator_info c WHERE c.creatorId = l.creatorId)
GROUP BY creatorId
UNION ALL
SELECT 'tracking', creatorId, count(*)::BIGINT, min(clickedTime), max(clickedTime)
FROM tracking t WHERE NOT EXISTS (SELECT 1 FROM creator_info c WHERE c.creatorId = t.creatorId)
GROUP BY creatorId
"""

POLL_QUARANTINE_SQL = f"""WITH {_POLLS},
flagged AS (
  SELECT p.*,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM streams s WHERE s.platform = p.platform AND s.streamId = p.streamId) THEN 'orphan'
      WHEN p.gameId IS NULL THEN 'null_category'
      WHEN NOT EXISTS (SELECT 1 FROM games g WHERE g.platform = p.platform AND g.gameId = p.gameId) THEN 'unknown_category'
      WHEN p.viewer IS NULL THEN 'null_audience'
    END AS reason
  FROM polls p
)
SELECT platform, streamId, viewer, gameId, time, reason FROM flagged WHERE reason IS NOT NULL
"""

POLL_GAP_SESSIONS_SQL = f"""WITH {_POLLS},
times AS (SELECT platform, streamId, time, count(*) AS n FROM polls GROUP BY platform, streamId, time),
gaps AS (
  SELECT *, date_diff('microsecond', lag(time) OVER (PARTITION BY platform, streamId ORDER BY time), time) AS gap_us
  FROM times
)
SELECT platform, streamId, sum(n)::BIGINT AS polls,
       (1 + count(*) FILTER (WHERE gap_us > 600000000))::BIGINT AS segments,
       CAST(floor(max(gap_us) / 1000000) AS BIGINT) AS longest_gap
FROM gaps GROUP BY platform, streamId
"""

FOLLOWER_READABLE_CTE = """
responses AS (
  SELECT DISTINCT ON (responseId) * FROM follower_responses ORDER BY responseId
),
members AS (
  SELECT *, CASE WHEN json_valid(body) THEN
           json_extract_string(body, CASE platform WHEN 'twitch' THEN '$.total' ELSE '$.station.upd.fan_cnt' END) END AS raw
  FROM responses
),
classified AS (
  SELECT *,
    CASE
      WHEN body IS NULL THEN 'null_body'
      WHEN NOT json_valid(body) THEN 'invalid_json'
      WHEN raw IS NULL THEN 'missing_count'
      WHEN NOT regexp_full_match(raw, '[0-9]+') OR TRY_CAST(raw AS BIGINT) IS NULL THEN 'bad_count'
    END AS reason
  FROM members
),
readable AS (
  SELECT platform, streamerId, fetchedAt, responseId, TRY_CAST(raw AS BIGINT) AS follower FROM classified WHERE reason IS NULL
)
"""

FOLLOWER_RESPONSE_QUARANTINE_SQL = f"""WITH {FOLLOWER_READABLE_CTE}
SELECT responseId, platform, streamerId, fetchedAt, status, reason FROM classified WHERE reason IS NOT NULL
"""

FOLLOWER_GROWTH_SQL = f"""WITH {FOLLOWER_READABLE_CTE},
used AS (SELECT * FROM readable WHERE fetchedAt > {ORACLE_CUTOFF} AND fetchedAt <= {ORACLE_AS_OF})
SELECT platform, streamerId,
       arg_min(follower, (fetchedAt, responseId)) AS first_follower,
       arg_max(follower, (fetchedAt, responseId)) AS last_follower,
       arg_max(follower, (fetchedAt, responseId)) - arg_min(follower, (fetchedAt, responseId)) AS change,
       count(*)::BIGINT AS responses
FROM used GROUP BY platform, streamerId
"""

FOLLOWER_HISTORY_SQL = f"""WITH {FOLLOWER_READABLE_CTE},
ordered AS (
  SELECT *, lag(follower) OVER (PARTITION BY platform, streamerId ORDER BY fetchedAt, responseId) AS prev FROM readable
),
changes AS (SELECT * FROM ordered WHERE prev IS NULL OR prev <> follower)
SELECT platform, streamerId, follower, fetchedAt AS valid_from,
       lead(fetchedAt) OVER (PARTITION BY platform, streamerId ORDER BY fetchedAt, responseId) AS valid_to
FROM changes
"""

UNIFIED_POLLS_SQL = f"""WITH {_POLLS}
SELECT platform, streamId, viewer, gameId, time, CAST(time AS DATE) AS day FROM polls
"""

STREAMING_STREAM_STATS_SQL = """
SELECT s.streamerId, p.streamId, avg(p.viewer) AS viewer, max(p.viewer) AS peakview, count(*)::BIGINT AS polls,
       max(p.time) AS last_time
FROM twitch_stream_detail p JOIN twitch_stream s ON s.streamId = p.streamId
GROUP BY s.streamerId, p.streamId
"""

STREAMING_CONCURRENT_AUDIENCE_SQL = f"""WITH {_POLLS},
cells AS (
  SELECT platform, date_trunc('hour', time) + to_minutes(CAST(minute(time) // 10 * 10 AS BIGINT)) AS window_start,
         streamId, count(*) AS polls, avg(viewer) AS mean_viewer
  FROM polls GROUP BY ALL
)
SELECT platform, window_start, count(*)::BIGINT AS broadcasts, sum(mean_viewer) AS audience, sum(polls)::BIGINT AS polls
FROM cells GROUP BY platform, window_start
"""

STREAMING_LATEST_FOLLOWERS_SQL = f"""WITH {FOLLOWER_READABLE_CTE},
latest AS (
  SELECT * FROM classified
  QUALIFY row_number() OVER (PARTITION BY platform, streamerId ORDER BY fetchedAt DESC, responseId DESC) = 1
)
SELECT platform, streamerId, CASE WHEN reason IS NULL THEN TRY_CAST(raw AS BIGINT) ELSE 0 END AS follower, fetchedAt
FROM latest
"""

# Connected components by a recursive closure over creator-to-creator links.
SHARED_ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT creatorId, 'twitch:' || creatorTwitchOriginalId AS node FROM creator_info
  WHERE creatorTwitchOriginalId IS NOT NULL AND creatorTwitchOriginalId <> ''
  UNION
  SELECT DISTINCT creatorId, 'afreeca:' || afreecaId FROM creator_info WHERE afreecaId IS NOT NULL AND afreecaId <> ''
),
links AS (SELECT DISTINCT a.creatorId AS src, b.creatorId AS dst FROM edges a JOIN edges b ON a.node = b.node),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
),
groups AS (SELECT src AS creatorId, min(dst) AS group_id FROM reach GROUP BY src)
SELECT creatorId, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size
FROM groups QUALIFY count(*) OVER (PARTITION BY group_id) >= 2
"""
