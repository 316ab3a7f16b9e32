"""Plan checks: native operators only, pruned and filtered scans, no cartesian products."""

from __future__ import annotations

import json

from streamgauge import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_profile_plan_has_no_python_or_cartesian(spark, sf0001):
    plan = _plan(jobs.complete_profiles_job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_time_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.cpm_ticks_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(type), GreaterThan(date,2025-12-01T00:00), EqualTo(type,CPM)" in plan
    plan = _plan(jobs.target_streams_job(spark, sf0001))
    assert "GreaterThan(startedAt,2025-12-01T00:00)" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.daily_clicks_job(spark, sf0001))
    assert "ReadSchema: struct<creatorId:string,clickedTime:timestamp_ntz>" in plan


def _window_partition_specs(df) -> list:
    nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
    return [n.get("partitionSpec") for n in nodes if n.get("class", "").endswith("logical.Window")]


def test_windows_are_partitioned(spark, sf0001):
    for job in (jobs.category_share_job, jobs.hour_intensity_job, jobs.poll_gap_sessions_job, jobs.profile_leaderboard_job, jobs.audience_trend_weekly_job):
        specs = _window_partition_specs(job(spark, sf0001))
        assert specs and all(spec for spec in specs), job.__name__


def test_leaderboard_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.profile_leaderboard_job(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_category_tables_are_broadcast(spark, sf0001):
    plan = _plan(jobs.twitch_samples_job(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_polls_are_cut_to_the_wanted_broadcasts_before_they_are_combined(spark, sf0001, monkeypatch):
    from streamgauge.config import TWITCH
    from streamgauge.operators import samples
    from streamgauge.sources.tables import Sources

    src = Sources.from_parquet(spark, sf0001)
    streams = samples.broadcasts(src, TWITCH).limit(5)
    cut = samples.polls_of(streams, samples.polls(src, TWITCH))
    lines = _plan(samples.poll_cells(cut)).splitlines()
    depth = {name: min(i for i, line in enumerate(lines) if name in line) for name in ("Exchange hashpartitioning", "LeftSemi")}
    assert depth["Exchange hashpartitioning"] < depth["LeftSemi"]
    assert 0 < cut.count() < samples.polls(src, TWITCH).count()
    monkeypatch.setattr(samples, "MAX_SENT_STREAMS", 4)
    assert samples.polls_of(streams, samples.polls(src, TWITCH)).count() == samples.polls(src, TWITCH).count()


def test_sliced_relational_read():
    from streamgauge.sources.tables import Slices, jdbc_options

    whole = jdbc_options("jdbc:x:y", "ticks", {"user": "u"})
    assert whole == {"url": "jdbc:x:y", "dbtable": "ticks", "user": "u"}
    sliced = jdbc_options("jdbc:x:y", "ticks", {"user": "u"}, Slices("date", "2025-01-01", "2026-01-01", 64))
    assert sliced == whole | {
        "partitionColumn": "date", "lowerBound": "2025-01-01", "upperBound": "2026-01-01", "numPartitions": "64"
    }
