"""Machine-made traffic: creators, clicks and audiences are made up for the tests."""

from __future__ import annotations

import statistics
from datetime import datetime, timedelta

import pytest

from streamgauge import jobs
from streamgauge.operators.traffic import outlier_scores, suspicious_creators
from tests.builders import AS_OF, creator, sources

START = datetime(2025, 12, 10, 20)
MINUTE = timedelta(minutes=1)


def test_bots_are_flagged_and_others_left_alone(spark):
    names = [f"c{i:02}" for i in range(30)]
    ticks = [(name, "k", START + 10 * n * MINUTE, "CPM") for i, name in enumerate(names) for n in range(20 + i)]
    clicks = [(name, START + (7 * n + i) * MINUTE) for i, name in enumerate(names) for n in range(4 + i % 5)]
    clicks += [("c03", START + n * timedelta(seconds=1)) for n in range(2000)]  # a script
    clicks += [("c05", START - (60 + 97 * n) * MINUTE) for n in range(40)]  # around the clock, banner or not
    clicks += [("c06", START - 60 * MINUTE)]  # one stray click proves nothing
    streams = [(f"s{name}", name, START, None) for name in names]
    # Bought viewers of c07 never leave; everyone else's audience comes and goes.
    polls = [(f"s{name}", 100 if i == 7 else 100 + (n * (13 + i)) % 60, "A", START + 3 * n * MINUTE) for i, name in enumerate(names) for n in range(20)]
    src = sources(
        spark,
        creator_info=[creator(name, twitch=name) for name in names],
        campaign_log=ticks,
        tracking=[(n, name, time) for n, (name, time) in enumerate(clicks)],
        twitch_stream=streams,
        twitch_stream_detail=polls,
    )
    found = {row.creatorId: row for row in suspicious_creators(src, AS_OF).collect()}
    assert sorted(found) == names
    assert {name: row.reasons for name, row in found.items() if row.suspicious} == {
        "c03": ["click_burst"],
        "c05": ["unseen_clicks"],
        "c07": ["steady_audience"],
    }
    assert [found[name].unseen_clicks for name in ("c03", "c05", "c06")] == [0, 40, 1]
    assert (found["c03"].clicks, found["c03"].busiest_minute, found["c07"].audience_spread) == (2007, 61, 0.0)


@pytest.mark.parametrize("chance", [0.0, 5.0])
@pytest.mark.parametrize("values", [[1.0, 2.0, 4.0, 8.0, 90.0], [1.0, 1.0, 1.0, 1.0, 6.0], [3.0, 3.0, 3.0]])
def test_scores_against_plain_medians(spark, values, chance):
    rows = [(str(i), "a", value, chance) for i, value in enumerate(values)] + [("x", "a", None, chance)]
    found = {r.creatorId: r.score for r in outlier_scores(spark.createDataFrame(rows, "creatorId string, sign string, value double, chance double")).collect()}
    centre = statistics.median(values)
    away = [abs(value - centre) for value in values]
    width = 1.4826 * statistics.median(away) or 1.2533 * statistics.mean(away)
    width = max(width, chance) or 1
    assert found == pytest.approx({str(i): (value - centre) / width for i, value in enumerate(values)})


def test_no_rows(spark):
    assert suspicious_creators(sources(spark), AS_OF).count() == 0


def test_clicks_around_the_clock_stand_out(spark, sf001):
    rows = jobs.invalid_traffic_detection_job(spark, sf001).collect()
    assert len({row.creatorId for row in rows}) == len(rows) > 40
    hammered = max(rows, key=lambda row: row.unseen_clicks)
    assert [row for row in rows if row.suspicious] == [hammered]
    assert hammered.reasons == ["unseen_clicks"]
