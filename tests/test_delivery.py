"""Delivery, clicks and category relations: against SQL, and on rows made up for the tests."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from streamgauge import jobs
from streamgauge.config import DEFAULT_AS_OF
from streamgauge.operators import affinity, delivery, delivery_sql
from streamgauge.plans import backtests, maintenance
from tests.builders import AS_OF, creator, polls, sources, ticks
from tests.oracle import duckdb_rows
from tests.test_sinks import profiled

START = datetime(2025, 12, 10, 20)

CASES = [
    (jobs.measured_impressions_job, delivery_sql.MEASURED_IMPRESSIONS_SQL, 4),
    (jobs.click_attribution_job, delivery_sql.CLICK_ATTRIBUTION_SQL, 1),
    (jobs.campaign_performance_report_job, delivery_sql.CAMPAIGN_PERFORMANCE_SQL, 1),
    (jobs.category_affinity_job, delivery_sql.CATEGORY_AFFINITY_SQL, 3),
    (jobs.title_word_lift_job, delivery_sql.TITLE_WORD_LIFT_SQL, 2),
    (jobs.category_switch_effect_job, delivery_sql.CATEGORY_SWITCH_EFFECT_SQL, 3),
    (jobs.impression_estimate_backtest_job, delivery_sql.IMPRESSION_BACKTEST_SQL, 2),
    (jobs.profile_exclusion_audit_job, delivery_sql.PROFILE_EXCLUSIONS_SQL, 2),
]


def equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql, keys):
    found = job(spark, sf001)
    columns, expected = duckdb_rows(sf001, sql)
    rows = {tuple(row)[:keys]: tuple(row) for row in found.collect()}
    wanted = {row[:keys]: row for row in expected}
    assert found.columns == columns and len(expected) == len(wanted) > 0
    assert rows.keys() == wanted.keys()
    assert [(rows[k], row) for k, row in wanted.items() if not all(map(equal, rows[k], row))] == []


def test_audience_of_a_tick_ends_before_ten_minutes(spark):
    minutes = timedelta(minutes=1)
    src = sources(
        spark,
        creator_info=[creator("c", twitch="t"), creator("twin", twitch="t", afreeca="a")],
        campaign_log=[("c", "k", START, "CPM"), ("c", "k", START, "CPM"), ("c", "k", START + 60 * minutes, None), ("twin", "k", START, "CPC")],
        twitch_stream=[("s", "t", datetime(2025, 10, 1), None)],
        twitch_stream_detail=[
            ("s", 10, None, START),
            ("s", 20, "A", START + 9 * minutes),
            ("s", 900, "A", START + 10 * minutes),
            ("s", 900, "A", START - minutes),
            ("s", None, "A", START + minutes),
        ],
    )
    rows = {tuple(row)[:4]: tuple(row)[4:] for row in delivery.measured_impressions(src, AS_OF).collect()}
    assert rows == {
        ("twitch", "k", "CPM", "c"): (2, 2, 30.0),
        ("twitch", "k", None, "c"): (1, 0, 0.0),
        ("twitch", "k", "CPC", "twin"): (1, 1, 15.0),
        ("afreeca", "k", "CPC", "twin"): (1, 0, 0.0),
    }


def test_click_goes_to_the_latest_banner(spark):
    seconds = timedelta(seconds=1)
    log = [("c", "old", START, "CPM"), ("c", "b", START + 60 * seconds, None), ("c", "a", START + 60 * seconds, "CPC")] * 2
    clicks = {1: START, 2: START + 59 * seconds, 3: START + 60 * seconds, 4: START + 659 * seconds, 5: START + 660 * seconds, 6: START - seconds}
    edge = datetime(2025, 12, 1)
    log.append(("c", "before", edge - 300 * seconds, "CPM"))
    clicks |= {7: edge, 8: edge + seconds}
    src = sources(spark, campaign_log=log, tracking=[(i, "c", at) for i, at in clicks.items()] + [(9, "unknown", START)])
    rows = delivery.click_attribution(src.table("tracking"), src.table("campaign_log"), AS_OF).collect()
    found = {row.clickId: row.campaignId for row in rows}
    assert len(rows) == 8
    assert found == {1: "old", 2: "old", 3: "a", 4: "a", 5: None, 6: None, 8: "before", 9: None}


@pytest.mark.parametrize("chunks", [1, 12])
def test_a_run_over_several_chunks_is_one(spark, chunks):
    def times(n, viewer, game, first):
        return polls("s", START + timedelta(seconds=200 * first), n, viewer, game)

    detail = times(5, 10, "A", 0) + times(60, 30, "B", 5) + times(1, None, "A", 65) + times(3, 5, "unknown", 66) + times(2, 0, "B", 69) + times(1, 7, "A", 71)
    src = sources(spark, twitch_stream=[("s", "t", START, None)], twitch_stream_detail=detail, twitch_game=[("A", "A", None), ("B", "B", None)])
    rows = {(r.from_category, r.to_category): (r.switches, r.mean_change) for r in affinity.category_switch_effect(src, AS_OF, chunks=chunks).collect()}
    assert rows == {("A", "B"): (2, 2.0), ("B", "A"): (2, None)}


def test_categories_count_from_an_hour_of_polls(spark):
    detail = [row for s, n in (("s1", 18), ("s2", 17)) for game in "AB" for row in polls(s, START, n, 5, game)]
    streams = [("s1", "t1", START, None), ("s2", "t2", START, None)]
    games = [("A", "A", None), ("B", "B", None)]
    src = sources(spark, twitch_stream=streams, twitch_stream_detail=detail, twitch_game=games)
    assert [tuple(row) for row in affinity.category_affinity(src, AS_OF).collect()] == [("twitch", "A", "B", 1, 1.0)]
    repeated = sources(spark, twitch_stream=streams, twitch_stream_detail=detail + detail[-1:], twitch_game=games)
    # The repeated poll takes the second streamer over the limit in one category.
    assert [tuple(row) for row in affinity.category_affinity(repeated, AS_OF).collect()] == [("twitch", "A", "B", 1, 1.0)]


def test_a_word_counts_once_per_title(spark):
    src = sources(
        spark,
        twitch_stream=[("s1", "t", START, "Go GO\tgo!"), ("s2", "t", START, None)],
        twitch_stream_detail=polls("s1", START, 2, 30, None) + polls("s2", START, 1, 10, None),
    )
    assert sorted(map(tuple, affinity.title_word_lift(src, AS_OF).collect())) == [("twitch", "go", 1, 1, 1.5), ("twitch", "go!", 1, 1, 1.5)]


def test_click_forecast_beats_one_rate_for_all_and_ignores_later_clicks(spark, sf001):
    src = jobs._sources(spark, sf001)
    log, tracking = src.table("campaign_log"), src.table("tracking")
    rows = delivery.click_forecast(log, tracking, DEFAULT_AS_OF).collect()
    columns, booked = duckdb_rows(sf001, delivery_sql.BOOKED_WEEK_SQL)
    assert {(row.creatorId, row.ticks, row.clicks) for row in rows} == set(booked)
    split = datetime(2025, 12, 25)
    known = delivery.attributed(tracking.where(tracking.clickedTime <= split), log.where(log.date <= split)).where("campaignId is not null")
    rate = known.count() / log.where(log.date <= split).count()
    assert sum(abs(r.predicted_clicks - r.clicks) for r in rows) < sum(abs(r.ticks * rate - r.clicks) for r in rows)
    fewer = delivery.click_forecast(log, tracking.where(tracking.clickedTime <= split), DEFAULT_AS_OF).collect()
    assert {r.creatorId: r.predicted_clicks for r in fewer} == pytest.approx({r.creatorId: r.predicted_clicks for r in rows})


def test_later_rows_change_no_past_estimate(spark):
    past = profiled(spark, viewer=10)
    month = datetime(2026, 1, 11)
    before = backtests.impression_backtest(past, month).collect()
    assert [(r.creatorId, r.broadcasts, r.measured) for r in before] == [("c1", 0, None)]
    late = spark.createDataFrame(polls("s1", datetime(2025, 12, 12), 500, 9999, "A"), past.table("twitch_stream_detail").schema)
    more = spark.createDataFrame(ticks("c1", datetime(2025, 12, 12), 50), past.table("campaign_log").schema)
    changed = past.with_table("twitch_stream_detail", past.table("twitch_stream_detail").union(late))
    changed = changed.with_table("campaign_log", past.table("campaign_log").union(more))
    assert [r.estimated for r in backtests.impression_backtest(changed, month).collect()] == [r.estimated for r in before]


def test_backfill_replaces_only_the_dates_it_names(spark, scratch_dir):
    first, second = datetime(2025, 12, 28), AS_OF
    maintenance.profile_backfill(profiled(spark, viewer=10), scratch_dir, (first, second))
    maintenance.profile_backfill(profiled(spark, viewer=20), scratch_dir, (second,))
    rows = maintenance.read_profile_history(spark, scratch_dir).collect()
    assert {(row.as_of, row.viewer) for row in rows} == {(first, 10), (second, 20)}
    assert [row.viewer for row in maintenance.read_profile_history(spark, scratch_dir, (first,)).collect()] == [10]


def test_source_scan_keeps_ticks_after_the_cutoff(spark):
    from streamgauge.sources.schemas import SOURCE_SCHEMAS, struct_of
    from streamgauge.sources.tables import source_scan

    cutoff = datetime(2025, 12, 1)
    log = [("c", "k", at, "CPM") for at in (cutoff - timedelta(seconds=1), cutoff, cutoff + timedelta(seconds=1), AS_OF + timedelta(days=9))]
    rows = source_scan(sources(spark, campaign_log=log), "campaign_log", AS_OF)
    assert rows.schema == struct_of(SOURCE_SCHEMAS["campaign_log"])
    assert sorted(map(tuple, rows.collect()), key=lambda row: row[2]) == log[2:]
