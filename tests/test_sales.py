"""Similar creators, free audience, prospects and repaired polls: against SQL, and on rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from streamgauge import jobs
from streamgauge.operators import sales, sales_sql, similarity
from tests.builders import AS_OF, creator, polls, sources, ticks
from tests.oracle import diff, duckdb_rows, spark_rows

START = datetime(2025, 12, 10, 20)

CASES = [
    (jobs.similar_creators_job, sales_sql.SIMILAR_CREATORS_SQL),
    (jobs.unsold_audience_job, sales_sql.UNSOLD_AUDIENCE_SQL),
    (jobs.recruitment_prospects_job, sales_sql.RECRUITMENT_PROSPECTS_SQL),
    (jobs.outage_repaired_polls_job, sales_sql.LOST_POLLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    expected = duckdb_rows(sf001, sql)
    assert expected[1]
    problem = diff(spark_rows(job(spark, sf001)), expected)
    assert problem is None, problem


def closest(mixes: dict[str, dict[str, int]], k: int = 5):
    """Each creator's closest others from all pairs."""
    rows = set()
    for name, mix in mixes.items():
        found = []
        for other, theirs in mixes.items():
            dot = sum(polls * theirs.get(game, 0) for game, polls in mix.items())
            if other != name and dot:
                found.append((-round(dot / math.sqrt(sum(x * x for x in mix.values()) * sum(x * x for x in theirs.values())), 9), other))
        rows |= {(name, rank, other, -less) for rank, (less, other) in enumerate(sorted(found)[:k], 1)}
    return rows


def test_similar_creators_equal_all_pairs(spark):
    draw = random.Random(7)
    mixes = {f"one{i:02}": {"talk": 20 + i} for i in range(30)}  # the same mix, whatever the number of polls
    mixes |= {f"c{i:03}": {game: draw.randint(18, 90) for game in draw.sample("abcdefgh", draw.randint(1, 4))} for i in range(150)}
    mixes |= {"both": {"talk": 50, "a": 50}, "alone": {"rare": 40}, "twin1": {"x": 20, "y": 30}, "twin2": {"x": 40, "y": 60}}
    targets = spark.createDataFrame([(name, f"s-{name}") for name in [*mixes, "silent"]], "creatorId string, streamerId string")
    shares = [(f"s-{name}", game, polls / sum(mix.values())) for name, mix in mixes.items() for game, polls in mix.items()]
    shares = spark.createDataFrame(shares, "streamerId string, gameId string, share double")
    found = similarity.similar_creators(targets, shares, part_bits=3)
    assert {(r[0], r[1], r[2], round(r[3], 9)) for r in found.collect()} == closest(mixes)
    assert similarity.similar_creators(targets.limit(0), shares).count() == 0


def test_pairs_of_parts_are_compared_in_many_tasks(spark):
    parts = spark.range(12).repartition(1)
    pairs = similarity._every_two(parts.toDF("part_a"), parts.toDF("part_b"), 12)
    sizes = [row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 12 * 11
    assert max(sizes) < 10


def test_free_audience_is_judged_by_own_ticks(spark):
    minutes = timedelta(minutes=1)
    src = sources(
        spark,
        creator_info=[creator("c", twitch="t"), creator("twin", twitch="t"), creator("none")],
        campaign_log=[("c", "k", START, None), ("c", "k", START, None), ("twin", "k", START - 10 * minutes, "CPM")],
        twitch_stream=[("s", "t", START, None), ("old", "t", datetime(2025, 12, 1), None)],
        twitch_stream_detail=[
            ("s", 30, None, START),
            ("s", 30, None, START),
            ("s", None, "A", START + 9 * minutes),
            ("s", 60, "A", START + 10 * minutes),
            ("old", 999, "A", START),
        ],
    )
    assert {tuple(row) for row in sales.unsold_audience(src, AS_OF).collect()} == {
        ("twitch", "c", "저녁", 4, 3, 20.0),
        ("twitch", "twin", "저녁", 4, 0, 40.0),
    }


def test_prospects_belong_to_nobody(spark):
    names = ["Known", "free", "brief"]
    src = sources(
        spark,
        creator_info=[creator("c", twitch=" known "), creator("d", afreeca="free")],
        campaign_log=ticks("c", START, 9),
        twitch_stream=[(name, name, START, None) for name in names],
        twitch_stream_detail=[p for name in names for p in polls(name, START, 17 if name == "brief" else 36, None, "A")],
        twitch_game=[("A", "Chess", None)],
    )
    assert [tuple(row) for row in sales.recruitment_prospects(src, AS_OF).collect()] == [("twitch", "free", None, None, 2, "Chess", "저녁", None)]
