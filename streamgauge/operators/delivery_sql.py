"""Banner delivery, clicks and category relations restated in DuckDB SQL (a test oracle)."""

from __future__ import annotations

from streamgauge.operators.audits_sql import _POLLS
from streamgauge.operators.reports_sql import _MONTH
from streamgauge.plans.profile_sql import AFREECA_STAGES_SQL, ORACLE_AS_OF, ORACLE_CUTOFF, TWITCH_STAGES_SQL, profile_refresh_sql

_ATTRIBUTED = """
shown AS (SELECT creatorId, date, min(campaignId) AS campaignId FROM campaign_log GROUP BY creatorId, date),
attributed AS (
  SELECT t.clickId, t.creatorId, t.clickedTime,
         CASE WHEN s.date > t.clickedTime - INTERVAL 10 MINUTES THEN s.campaignId END AS campaignId,
         CASE WHEN s.date > t.clickedTime - INTERVAL 10 MINUTES THEN s.date END AS tick_time
  FROM tracking t ASOF LEFT JOIN shown s ON s.creatorId = t.creatorId AND t.clickedTime >= s.date
)
"""

CLICK_ATTRIBUTION_SQL = f"WITH {_ATTRIBUTED} SELECT * FROM attributed WHERE clickedTime > {ORACLE_CUTOFF}"

_MEASURED = f"""
ticks AS (
  SELECT a.platform, a.account, l.campaignId, l.type, l.creatorId, l.date, count(*) AS n
  FROM campaign_log l JOIN accounts a ON a.creatorId = l.creatorId
  WHERE l.date > {ORACLE_CUTOFF} GROUP BY ALL
),
seen AS (
  SELECT s.platform, s.streamerId, p.time, p.viewer FROM polls p
  JOIN streams s ON s.platform = p.platform AND s.streamId = p.streamId WHERE p.viewer IS NOT NULL
),
audiences AS (
  SELECT t.platform, t.account, t.date, avg(s.viewer) AS audience
  FROM (SELECT DISTINCT platform, account, date FROM ticks) t
  JOIN seen s ON s.platform = t.platform AND s.streamerId = t.account
   AND s.time >= t.date AND s.time < t.date + INTERVAL 10 MINUTES
  GROUP BY ALL
),
measured AS (
  SELECT t.platform, t.campaignId, t.type, t.creatorId, sum(t.n)::BIGINT AS ticks,
         coalesce(sum(t.n) FILTER (a.audience IS NOT NULL), 0)::BIGINT AS live_ticks,
         coalesce(sum(t.n * a.audience), 0)::DOUBLE AS impressions
  FROM ticks t LEFT JOIN audiences a ON a.platform = t.platform AND a.account = t.account AND a.date = t.date
  GROUP BY t.platform, t.campaignId, t.type, t.creatorId
)
"""

MEASURED_IMPRESSIONS_SQL = f"WITH {_POLLS}, {_MEASURED} SELECT * FROM measured"

CAMPAIGN_PERFORMANCE_SQL = f"""WITH {_POLLS}, {_MEASURED}, {_ATTRIBUTED},
booked AS (SELECT campaignId, count(DISTINCT creatorId) AS creators FROM campaign_log WHERE date > {ORACLE_CUTOFF} GROUP BY campaignId),
clicked AS (
  SELECT campaignId, count(*) AS clicks FROM attributed
  WHERE clickedTime > {ORACLE_CUTOFF} AND campaignId IS NOT NULL GROUP BY campaignId
),
reached AS (
  SELECT campaignId, sum(impressions) AS impressions, coalesce(sum(impressions) FILTER (type = 'CPM'), 0) AS cpm FROM measured GROUP BY campaignId
)
SELECT campaignId, coalesce(b.creators, 0)::BIGINT AS creators, coalesce(r.impressions, 0)::DOUBLE AS impressions,
       coalesce(c.clicks, 0)::BIGINT AS clicks,
       CASE WHEN r.impressions <> 0 THEN coalesce(c.clicks, 0) / r.impressions END AS click_rate, coalesce(2 * r.cpm, 0)::DOUBLE AS cost
FROM booked b FULL JOIN clicked c USING (campaignId) LEFT JOIN reached r USING (campaignId)
"""

#: Without the forecast itself: what was booked in the last week and the clicks that came.
BOOKED_WEEK_SQL = f"""WITH {_ATTRIBUTED},
clicked AS (
  SELECT creatorId, count(*) AS clicks FROM attributed
  WHERE clickedTime > {ORACLE_AS_OF} - INTERVAL 7 DAYS AND clickedTime <= {ORACLE_AS_OF} AND campaignId IS NOT NULL GROUP BY creatorId
)
SELECT creatorId, count(*)::BIGINT AS ticks, coalesce(any_value(c.clicks), 0)::BIGINT AS clicks
FROM campaign_log LEFT JOIN clicked c USING (creatorId)
WHERE date > {ORACLE_AS_OF} - INTERVAL 7 DAYS AND date <= {ORACLE_AS_OF} GROUP BY creatorId
"""

_KNOWN = _MONTH + """,
known AS (SELECT m.* FROM month_polls m JOIN games g ON g.platform = m.platform AND g.gameId = m.gameId)
"""

CATEGORY_AFFINITY_SQL = _KNOWN + """,
covered AS (SELECT platform, streamerId, gameId FROM known GROUP BY ALL HAVING count(*) >= 18),
each AS (SELECT platform, gameId, count(*) AS n FROM covered GROUP BY ALL),
total AS (SELECT platform, count(DISTINCT streamerId) AS n FROM covered GROUP BY platform),
pairs AS (
  SELECT a.platform, a.gameId AS category_a, b.gameId AS category_b, count(*) AS shared
  FROM covered a JOIN covered b ON a.platform = b.platform AND a.streamerId = b.streamerId AND a.gameId < b.gameId GROUP BY ALL
)
SELECT p.platform, category_a, category_b, shared::BIGINT AS "both", shared * t.n::DOUBLE / (a.n * b.n) AS lift
FROM pairs p JOIN total t USING (platform)
JOIN each a ON a.platform = p.platform AND a.gameId = category_a JOIN each b ON b.platform = p.platform AND b.gameId = category_b
"""

TITLE_WORD_LIFT_SQL = _MONTH + r""",
titles AS (
  SELECT 'twitch' AS platform, streamId, title FROM twitch_stream UNION ALL SELECT 'afreeca', broadId, broadTitle FROM afreeca_broad
),
seen AS (SELECT platform, streamerId, streamId, avg(viewer) AS audience FROM month_polls GROUP BY ALL HAVING count(viewer) > 0),
usual AS (SELECT platform, streamerId, avg(audience) AS usual FROM seen GROUP BY ALL HAVING avg(audience) <> 0),
words AS (
  SELECT platform, streamId, unnest(list_distinct(regexp_split_to_array(lower(title), '[ \t\r\n]+'))) AS word FROM titles
)
SELECT platform, word, count(*)::BIGINT AS broadcasts, count(DISTINCT streamerId)::BIGINT AS streamers, avg(audience / usual) AS lift
FROM words JOIN seen USING (platform, streamId) JOIN usual USING (platform, streamerId) WHERE word <> '' GROUP BY platform, word
"""

CATEGORY_SWITCH_EFFECT_SQL = _KNOWN + """,
marked AS (
  SELECT *, CASE WHEN lag(gameId) OVER w = gameId THEN 0 ELSE 1 END AS begins FROM known
  WINDOW w AS (PARTITION BY platform, streamId ORDER BY time, gameId)
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY platform, streamId ORDER BY time, gameId ROWS UNBOUNDED PRECEDING) AS run FROM marked
),
runs AS (SELECT platform, streamId, run, gameId, avg(viewer) AS audience FROM numbered GROUP BY ALL),
switches AS (
  SELECT *, lead(gameId) OVER w AS next_game, lead(audience) OVER w AS next_audience FROM runs
  WINDOW w AS (PARTITION BY platform, streamId ORDER BY run)
)
SELECT platform, gameId AS from_category, next_game AS to_category, count(*)::BIGINT AS switches,
       avg(CASE WHEN audience <> 0 THEN next_audience / audience - 1 END) AS mean_change
FROM switches WHERE next_game IS NOT NULL GROUP BY ALL
"""

_TIMES = {
    "campaign_log": "date",
    "tracking": "clickedTime",
    "twitch_stream": "startedAt",
    "twitch_stream_detail": "time",
    "afreeca_broad": "createdAt",
    "afreeca_broad_detail": "createdAt",
    "follower_responses": "fetchedAt",
}
_AS_THEY_STOOD = ",\n".join(f"{table} AS (SELECT * FROM main.{table} WHERE {time} <= {ORACLE_CUTOFF})" for table, time in _TIMES.items())

IMPRESSION_BACKTEST_SQL = f"""
WITH past AS (WITH {_AS_THEY_STOOD} SELECT platform, creatorId, impression FROM ({profile_refresh_sql("2025-12-01 00:00:00")})),
cpm AS (SELECT platform, creatorId, sum(impressions) AS impressions FROM ({MEASURED_IMPRESSIONS_SQL}) WHERE type = 'CPM' GROUP BY ALL),
counts AS (
  WITH {_POLLS}
  SELECT a.platform, a.creatorId, count(*) AS broadcasts FROM accounts a
  JOIN streams s ON s.platform = a.platform AND s.streamerId = a.account
  WHERE s.startDate > {ORACLE_CUTOFF}
    AND EXISTS (SELECT 1 FROM polls p WHERE p.platform = s.platform AND p.streamId = s.streamId) GROUP BY ALL
),
both_sides AS (
  SELECT platform, creatorId, impression AS estimated, coalesce(broadcasts, 0)::BIGINT AS broadcasts,
         CASE WHEN broadcasts > 0 THEN coalesce(impressions, 0) / broadcasts END AS measured
  FROM past LEFT JOIN cpm USING (platform, creatorId) LEFT JOIN counts USING (platform, creatorId)
)
SELECT *, CASE WHEN measured <> 0 THEN estimated / measured - 1 END AS error FROM both_sides
"""


def _exclusions(stages: str, platform: str, account: str) -> str:
    return stages + f"""
SELECT '{platform}' AS platform, c.creatorId, CASE
  WHEN c.{account} IS NULL THEN 'no_account'
  WHEN c.creatorId NOT IN (SELECT creatorId FROM ad_tick_counts) THEN 'few_ticks'
  WHEN c.{account} NOT IN (SELECT streamerId FROM broadcast_hours) THEN 'no_samples'
  WHEN c.creatorId NOT IN (SELECT creatorId FROM exposure_ratio) THEN 'low_exposure'
  WHEN c.creatorId NOT IN (SELECT creatorId FROM avg_daily_clicks) THEN 'no_clicks'
  WHEN c.{account} NOT IN (SELECT streamerId FROM audience_stats) THEN 'short_broadcasts'
  WHEN c.{account} NOT IN (SELECT streamerId FROM audience_stats WHERE viewer IS NOT NULL) THEN 'no_audience'
  WHEN c.{account} NOT IN (SELECT streamerId FROM category_counts) THEN 'no_category'
  WHEN c.{account} NOT IN (SELECT streamerId FROM main_content WHERE content IS NOT NULL) THEN 'unnamed_category'
  ELSE 'profiled' END AS outcome
FROM creator_info c"""


PROFILE_EXCLUSIONS_SQL = (
    f"SELECT * FROM ({_exclusions(TWITCH_STAGES_SQL, 'twitch', 'creatorTwitchOriginalId')}) "
    f"UNION ALL SELECT * FROM ({_exclusions(AFREECA_STAGES_SQL, 'afreeca', 'afreecaId')})"
)
