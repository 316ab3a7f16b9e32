"""Small source tables built in tests (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta

from streamgauge.sources.schemas import SOURCE_SCHEMAS
from streamgauge.sources.tables import Sources

AS_OF = datetime(2026, 1, 1)


def sources(spark, **rows) -> Sources:
    """A Sources object whose tables hold the given rows (missing tables are empty)."""
    tables = {}
    for name, ddl in SOURCE_SCHEMAS.items():
        tables[name] = spark.createDataFrame(rows.get(name, []), ddl)
    return Sources.of(spark, **tables)


def polls(stream_id: str, start: datetime, n: int, viewer, game: str | None, step_seconds: int = 200):
    """n polls of one broadcast, ``step_seconds`` apart, with a fixed audience and category."""
    return [(stream_id, viewer, game, start + timedelta(seconds=step_seconds * i)) for i in range(n)]


def ticks(creator: str, start: datetime, n: int, kind: str = "CPM"):
    return [(creator, "camp1", start + timedelta(minutes=10 * i), kind) for i in range(n)]


def creator(creator_id: str, twitch: str | None = None, afreeca: str | None = None):
    return (creator_id, twitch, afreeca, datetime(2025, 1, 1))
