"""Edges of the window-position audit and of the tick-type audit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from streamgauge.operators import audits, samples
from tests.builders import AS_OF, polls, sources


def test_late_rows_edges(spark):
    # made-up ticks at the cutoff, just after it, at as_of, after as_of, and without a time
    log = [
        ("c", "k", datetime(2025, 12, 1), "CPM"),
        ("c", "k", datetime(2025, 12, 1, 0, 0, 1), "CPM"),
        ("c", "k", AS_OF, "CPM"),
        ("c", "k", datetime(2026, 1, 3), "CPM"),
        ("c", "k", None, "CPM"),
    ]
    rows = {r["table_name"]: r for r in audits.late_rows_report(sources(spark, campaign_log=log), AS_OF).collect()}
    r = rows["campaign_log"]
    assert (r["before_window"], r["in_window"], r["after_as_of"], r["null_times"]) == (1, 2, 1, 1)
    assert rows["tracking"]["before_window"] == 0


def test_tick_types_as_stored(spark):
    log = [("c", "k", AS_OF, t) for t in ("CPM", "CPM", "cpm", "CPM ", None)]
    got = {r["type"]: (r["rows"], r["counted"]) for r in audits.tick_type_audit(sources(spark, campaign_log=log).table("campaign_log")).collect()}
    assert got == {"CPM": (2, True), "cpm": (1, False), "CPM ": (1, False), None: (1, False)}


def test_checked_polls_of_one_broadcast_go_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(samples, "POLLS_IN_TASK", 100)
    start = datetime(2025, 12, 10)
    src = sources(spark, twitch_stream=[("s", "t", start, None)], twitch_stream_detail=polls("s", start, 1000, 5, None))
    checked = samples.spread_polls(src, audits.poll_quality(src))
    sizes = [row["count"] for row in checked.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000
    assert max(sizes) < 200
