"""Similar creators, free audience, prospects and lost polls restated in DuckDB SQL (a test oracle)."""

from __future__ import annotations

from streamgauge.operators.audits_sql import _POLLS
from streamgauge.operators.reports_sql import _MONTH
from streamgauge.plans.profile_sql import AFREECA_STAGES_SQL, TWITCH_STAGES_SQL

SIMILAR_CREATORS_SQL = TWITCH_STAGES_SQL + """,
mix AS (SELECT t.creatorId, s.gameId, s.share FROM target_creators t JOIN category_share s ON s.streamerId = t.streamerId),
length AS (SELECT creatorId, sqrt(sum(share * share)) AS length FROM mix GROUP BY creatorId),
pairs AS (
  SELECT a.creatorId, b.creatorId AS other_creatorId,
         least(round(sum(a.share * b.share) / any_value(n.length) / any_value(m.length), 12), 1.0::DOUBLE) AS similarity
  FROM mix a JOIN mix b ON a.gameId = b.gameId AND a.creatorId <> b.creatorId
  JOIN length n ON n.creatorId = a.creatorId JOIN length m ON m.creatorId = b.creatorId
  GROUP BY a.creatorId, b.creatorId
)
SELECT creatorId, CAST(row_number() OVER w AS INTEGER) AS rank, other_creatorId, similarity FROM pairs
WINDOW w AS (PARTITION BY creatorId ORDER BY similarity DESC, other_creatorId) QUALIFY row_number() OVER w <= 5
"""

UNSOLD_AUDIENCE_SQL = _MONTH + """,
seen AS (
  SELECT p.platform, a.creatorId, p.time, p.viewer,
         EXISTS (SELECT 1 FROM campaign_log l WHERE l.creatorId = a.creatorId AND l.date <= p.time AND l.date > p.time - INTERVAL 10 MINUTES) AS covered
  FROM month_polls p JOIN accounts a ON a.platform = p.platform AND a.account = p.streamerId
)
SELECT platform, creatorId, CASE WHEN hour(time) < 6 THEN '새벽' WHEN hour(time) < 12 THEN '오전' WHEN hour(time) < 18 THEN '오후' ELSE '저녁' END AS daypart,
       count(*)::BIGINT AS polls, count(*) FILTER (covered)::BIGINT AS covered_polls,
       coalesce(sum(viewer) FILTER (NOT covered), 0) / 3.0::DOUBLE AS unsold_impressions
FROM seen GROUP BY ALL
"""


def _prospects(stages: str, platform: str, account: str) -> str:
    free = f"""lower(trim(streamerId, E' \\t\\r\\n\\f\\v')) NOT IN
      (SELECT lower(trim({account}, E' \\t\\r\\n\\f\\v')) FROM creator_info WHERE {account} IS NOT NULL)"""
    return f"""{stages.replace("streamerId IN (SELECT streamerId FROM target_creators)", free)}
SELECT '{platform}' AS platform, a.streamerId, a.viewer, a.peakview, a.airtime, m.content, d.openHour, a.airtime * a.viewer * 6 AS impression
FROM audience_stats a JOIN main_content m ON m.streamerId = a.streamerId JOIN top_dayparts d ON d.streamerId = a.streamerId"""


RECRUITMENT_PROSPECTS_SQL = f"""SELECT * FROM ({_prospects(TWITCH_STAGES_SQL, 'twitch', 'creatorTwitchOriginalId')})
UNION ALL SELECT * FROM ({_prospects(AFREECA_STAGES_SQL, 'afreeca', 'afreecaId')})"""

LOST_POLLS_SQL = f"""WITH {_POLLS},
moments AS (SELECT platform, streamId, time, avg(DISTINCT viewer) AS viewer, min(gameId) AS gameId FROM polls GROUP BY ALL),
paired AS (
  SELECT *, lead(viewer) OVER w AS next_viewer, epoch(lead(time) OVER w) - epoch(time) AS gap
  FROM moments WINDOW w AS (PARTITION BY platform, streamId ORDER BY time)
),
added AS (
  SELECT p.*, unnest(range(200, (gap - 100)::BIGINT + 1, 200)) AS after FROM paired p SEMI JOIN streams s ON s.platform = p.platform AND s.streamId = p.streamId
  WHERE gap > 600 AND gap < 86400
)
SELECT platform, streamId, time + to_seconds(after) AS time, viewer + (next_viewer - viewer) * after / gap AS viewer, gameId FROM added
"""
