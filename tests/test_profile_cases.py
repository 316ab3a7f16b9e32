"""A profile worked by hand, and both sides of every threshold."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from streamgauge.config import AFREECA, TWITCH
from streamgauge.functions import daypart, r2
from streamgauge.operators import content, targets
from streamgauge.plans.profiles import PlatformRun
from tests.builders import AS_OF, creator, polls, sources, ticks

D1 = datetime(2025, 12, 10, 20, 0)
D2 = datetime(2025, 12, 12, 21, 0)


def hand_sources(spark, **overrides):
    rows = dict(
        creator_info=[creator("c1", twitch="t1")],
        campaign_log=ticks("c1", datetime(2025, 12, 10, 20, 0), 30),
        twitch_stream=[("s1", "t1", D1, "a title"), ("s2", "t1", D2, None)],
        twitch_stream_detail=polls("s1", D1, 90, 100, "A") + polls("s2", D2, 36, 201, "B"),
        twitch_game=[("A", "A", None), ("B", "B", "")],
        tracking=[
            (1, "c1", datetime(2025, 12, 10, 21, 0)),
            (2, "c1", datetime(2025, 12, 11, 21, 0)),
            (3, "c1", datetime(2025, 12, 11, 22, 0)),
        ],
        follower_responses=[(1, "twitch", "t1", datetime(2025, 12, 20), 200, '{"total": 12}')],
    )
    rows.update(overrides)
    return sources(spark, **rows)


def test_profile_worked_by_hand(spark):
    row = PlatformRun(hand_sources(spark), TWITCH, AS_OF).profiles.collect()
    assert len(row) == 1
    p = row[0].asDict()
    assert p["rip"] == 0.71
    assert p["ctr"] == 2
    assert p["viewer"] == 150
    assert p["peakview"] == 201
    assert p["airtime"] == 4
    assert p["impression"] == 2556
    assert p["cost"] == 1278
    assert p["followers"] == 12
    assert p["content"] == "A"
    assert p["contentsGraphData"] == (
        '{"data":[{"gameName":"A","percent":0.71},{"gameName":"B","percent":0.29},{"gameName":"기타","percent":0.0}]}'
    )
    assert p["timeGraphData"] == (
        '{"data":[{"hours":20,"sumtime":0.5},{"hours":21,"sumtime":1.0},{"hours":22,"sumtime":1.0},'
        '{"hours":23,"sumtime":0.5},{"hours":0,"sumtime":0.5}]}'
    )
    assert p["openHour"] == "저녁, 새벽"


def test_no_click_drops_the_profile(spark):
    run = PlatformRun(hand_sources(spark, tracking=[]), TWITCH, AS_OF)
    assert run.profiles.count() == 0
    assert run.assembled.collect()[0]["ctr"] is None


@pytest.mark.parametrize(
    "body", [None, '{"total": 12', '{"data": []}', '<html>upstream error</html>', '{"total": -4}', '{"total": "x"}']
)
def test_unreadable_follower_response_gives_zero(spark, body):
    # made-up response bodies, including deliberately broken ones
    src = hand_sources(spark, follower_responses=[(1, "twitch", "t1", datetime(2025, 12, 20), 500, body)])
    assert PlatformRun(src, TWITCH, AS_OF).profiles.collect()[0]["followers"] == 0


def test_follower_count_as_text_and_latest_response(spark):
    src = hand_sources(
        spark,
        follower_responses=[
            (1, "twitch", "t1", datetime(2025, 12, 20), 200, '{"total": 5}'),
            (2, "twitch", "t1", datetime(2025, 12, 21), 200, '{"total": "44"}'),
            (3, "twitch", "t1", datetime(2026, 1, 2), 200, '{"total": 99}'),
        ],
    )
    assert PlatformRun(src, TWITCH, AS_OF).profiles.collect()[0]["followers"] == 44


def test_missing_response_gives_zero(spark):
    src = hand_sources(spark, follower_responses=[])
    assert PlatformRun(src, TWITCH, AS_OF).profiles.collect()[0]["followers"] == 0


def test_window_edges(spark):
    cutoff = datetime(2025, 12, 1)
    log = [("c", "k", cutoff, "CPM"), ("c", "k", datetime(2025, 12, 1, 0, 0, 1), "CPM"), ("c", "k", datetime(2026, 1, 5), "CPM"), ("c", "k", None, "CPM")]
    src = sources(spark, campaign_log=log)
    kept = targets.trailing_month(src.table("campaign_log"), "date", AS_OF).collect()
    assert sorted(r["date"] for r in kept) == [datetime(2025, 12, 1, 0, 0, 1), datetime(2026, 1, 5)]


def test_month_end_is_clamped(spark):
    src = sources(spark, campaign_log=[("c", "k", datetime(2024, 2, 29, 10, 0), "CPM"), ("c", "k", datetime(2024, 2, 29, 10, 0, 1), "CPM")])
    kept = targets.trailing_month(src.table("campaign_log"), "date", datetime(2024, 3, 31, 10, 0)).count()
    assert kept == 1


@pytest.mark.parametrize("n,kept", [(6, 0), (7, 1)])
def test_more_than_six_ticks(spark, n, kept):
    src = sources(spark, campaign_log=ticks("c", datetime(2025, 12, 5), n) + ticks("c", datetime(2025, 12, 6), 3, "cpm") + ticks("c", datetime(2025, 12, 7), 3, "CPM "))
    assert targets.ad_tick_counts(targets.cpm_ticks(src.table("campaign_log"), AS_OF)).count() == kept


def _exposure(spark, n_ticks, n_polls):
    src = sources(
        spark,
        creator_info=[creator("c", twitch="t")],
        campaign_log=ticks("c", datetime(2025, 12, 5), n_ticks),
        twitch_stream=[("s", "t", datetime(2025, 12, 5, 10), None)],
        twitch_stream_detail=polls("s", datetime(2025, 12, 5, 10), n_polls, 10, "A"),
        twitch_game=[("A", "A", "가")],
    )
    return [r["rip"] for r in PlatformRun(src, TWITCH, AS_OF).exposure.collect()]


def test_exposure_threshold_and_cap(spark):
    assert _exposure(spark, 7, 70) == []
    assert _exposure(spark, 7, 18) == [1.0]


def test_broadcast_before_cutoff_is_excluded(spark):
    start = datetime(2025, 11, 30, 23, 0)
    src = sources(
        spark,
        creator_info=[creator("c", twitch="t")],
        campaign_log=ticks("c", datetime(2025, 12, 5), 10),
        twitch_stream=[("s", "t", start, None)],
        twitch_stream_detail=polls("s", start, 40, 10, "A"),
        twitch_game=[("A", "A", None)],
    )
    assert PlatformRun(src, TWITCH, AS_OF).samples.count() == 0


def _audience(spark, lengths):
    streams, detail = [], []
    for i, n in enumerate(lengths):
        start = datetime(2025, 12, 5 + i, 10)
        streams.append((f"s{i}", "t", start, None))
        detail += polls(f"s{i}", start, n, 10, "A")
    src = sources(
        spark,
        creator_info=[creator("c", twitch="t")],
        campaign_log=ticks("c", datetime(2025, 12, 5), 10),
        twitch_stream=streams,
        twitch_stream_detail=detail,
        twitch_game=[("A", "A", None)],
    )
    return [r.asDict() for r in PlatformRun(src, TWITCH, AS_OF).audience.collect()]


def test_audience_needs_an_hour_on_average(spark):
    assert _audience(spark, [1, 35])[0]["airtime"] == 1
    assert _audience(spark, [17, 18]) == []
    assert _audience(spark, [45])[0]["airtime"] == 2


def _graph(spark, counts, names=None):
    rows = []
    for i, n in enumerate(counts):
        game = f"g{i:02d}"
        label = (names or {}).get(game, game)
        rows.append(("t", "s", game, 20, label, None, n, n, n, 1))
    rollup = spark.createDataFrame(
        rows,
        "streamerId string, streamId string, gameId string, hour int, gameName string, gameNameKr string, "
        "polls bigint, audience_polls bigint, audience_sum bigint, audience_max bigint",
    )
    entries = content.content_entries(content.category_counts(rollup))
    graph = content.content_graph(entries).collect()[0]["contentsGraphData"]
    main = content.main_content(entries).collect()[0]["content"]
    return graph, main


def test_leading_categories_walk(spark):
    g, _ = _graph(spark, [40, 40, 20])
    assert g.endswith('{"gameName":"g02","percent":0.2},{"gameName":"기타","percent":0.0}]}')
    g, _ = _graph(spark, [46, 40, 40, 34, 20, 20])
    assert g.count('"gameName"') == 5 and g.endswith('{"gameName":"기타","percent":0.2}]}')
    g, main = _graph(spark, [90, 18])
    assert g == '{"data":[{"gameName":"g00","percent":0.83},{"gameName":"기타","percent":0.17}]}'
    assert main == "g00"


def test_remainder_can_be_negative(spark):
    g, _ = _graph(spark, [336, 336, 328])
    assert g.endswith('{"gameName":"g02","percent":0.33},{"gameName":"기타","percent":-0.01}]}')


def test_no_leading_category(spark):
    g, main = _graph(spark, [18] * 11)
    assert g == '{"data":[{"gameName":"기타","percent":1.0}]}'
    assert main == "기타"


def test_category_needs_an_hour(spark):
    g, _ = _graph(spark, [18, 17])
    assert g == '{"data":[{"gameName":"g00","percent":1.0},{"gameName":"기타","percent":0.0}]}'


def test_half_even_two_places(spark):
    df = spark.createDataFrame([(23, 40), (575, 1000), (1, 8)], "a long, b long")
    got = [r[0] for r in df.select(r2(F.col("a") / F.col("b"))).collect()]
    assert got == [0.57, 0.57, 0.12]


def test_dayparts(spark):
    df = spark.createDataFrame([(h,) for h in (5, 6, 11, 12, 17, 18, 24)], "h int")
    assert [r[0] for r in df.select(daypart("h")).collect()] == ["새벽", "오전", "오전", "오후", "오후", "저녁", None]


def test_afreeca_keeps_unknown_categories_with_null_names(spark):
    start = datetime(2025, 12, 5, 10)
    src = sources(
        spark,
        creator_info=[creator("c", afreeca="a")],
        campaign_log=ticks("c", datetime(2025, 12, 5), 10),
        afreeca_broad=[("b", "a", start, None)],
        afreeca_broad_detail=[(s, v, g, t) for s, v, g, t in polls("b", start, 20, 10, "00000099")]
        + [("b", 5, None, start)],
        afreeca_category=[("00000001", "이야기")],
    )
    rows = PlatformRun(src, AFREECA, AS_OF).samples.collect()
    assert len(rows) == 20 and all(r["gameName"] is None and r["gameNameKr"] is None for r in rows)
    twitch_like = PlatformRun(src, AFREECA, AS_OF).content_graph.collect()[0]["contentsGraphData"]
    assert twitch_like == '{"data":[{"gameName":null,"percent":1.0},{"gameName":"기타","percent":0.0}]}'


def test_shared_account_gives_each_creator_a_row(spark):
    src = hand_sources(spark, creator_info=[creator("c1", twitch="t1"), creator("c2", twitch="t1")],
                       campaign_log=ticks("c1", datetime(2025, 12, 10, 20), 30) + ticks("c2", datetime(2025, 12, 10, 20), 30),
                       tracking=[(1, "c1", datetime(2025, 12, 10, 21)), (2, "c2", datetime(2025, 12, 10, 21))])
    got = sorted(r["creatorId"] for r in PlatformRun(src, TWITCH, AS_OF).profiles.collect())
    assert got == ["c1", "c2"]
