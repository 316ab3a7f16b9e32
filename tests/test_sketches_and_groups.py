"""Sketch aggregates against brute force, and connected components on made-up links."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from streamgauge.config import PLATFORMS, TWITCH
from streamgauge.operators import approx, graph
from streamgauge.operators.samples import broadcasts, categories, polls
from streamgauge.plans.profiles import PlatformRun
from streamgauge.sources.tables import Sources
from tests.builders import AS_OF, creator, sources, ticks


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    samples = PlatformRun(Sources.from_parquet(spark, sf001), TWITCH, AS_OF).samples
    values = defaultdict(list)
    for r in samples.where(F.col("viewer").isNotNull()).select("streamerId", "viewer").collect():
        values[r[0]].append(r[1])
    for r in approx.approx_audience_quantiles(samples).collect():
        v = sorted(values[r["streamerId"]])
        n = len(v)
        assert r["polls_used"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= slack


def test_reach_close_to_exact(spark, sf001):
    src = Sources.from_parquet(spark, sf001)
    got = {(r[0], r[1]): (r[2], r[3]) for r in approx.approx_category_reach(src, AS_OF).collect()}
    for spec in PLATFORMS.values():
        month = broadcasts(src, spec).where(F.col("startDate") > "2025-12-01")
        exact = (
            polls(src, spec).join(month, "streamId").join(categories(src, spec).select("gameId"), "gameId")
            .groupBy("gameId").agg(F.countDistinct("streamerId").alias("b"), F.count(F.lit(1)).alias("p")).collect()
        )
        for r in exact:
            b, p = got[(spec.name, r["gameId"])]
            assert p == r["p"] and abs(b - r["b"]) <= 0.1 * r["b"]


def test_heavy_categories_threshold(spark, sf001):
    src = Sources.from_parquet(spark, sf001)
    got = {(r[0], r[1]) for r in approx.approx_heavy_categories(src, AS_OF).collect()}
    for spec in PLATFORMS.values():
        month = broadcasts(src, spec).where(F.col("startDate") > "2025-12-01").select("streamId")
        counts = polls(src, spec).where(F.col("gameId").isNotNull()).join(month, "streamId", "left_semi").groupBy("gameId").count().collect()
        n = sum(r["count"] for r in counts)
        for r in counts:
            if r["count"] > 0.01 * n:
                assert (spec.name, r["gameId"]) in got
            if r["count"] <= 0.009 * n:
                assert (spec.name, r["gameId"]) not in got


def test_groups_follow_chains_of_shared_accounts(spark):
    # made-up creators: c1-c2 share a Twitch account, c2-c3 an Afreeca login, c6-c7 another login
    info = [
        creator("c1", twitch="x"),
        creator("c2", twitch="x", afreeca="y"),
        creator("c3", afreeca="y"),
        creator("c4", twitch="solo"),
        creator("c5", twitch=""),
        creator("c8", twitch=""),
        creator("c6", afreeca="z"),
        creator("c7", afreeca="z"),
    ]
    src = sources(spark, creator_info=info)
    got = sorted(tuple(r) for r in graph.shared_account_groups(src.table("creator_info")).collect())
    assert got == [("c1", "c1", 3), ("c2", "c1", 3), ("c3", "c1", 3), ("c6", "c6", 2), ("c7", "c6", 2)]


def test_long_chain_of_accounts_is_one_group(spark):
    # made-up creators: each shares a login with the next, in turn on either platform
    info = [creator(f"c{i:03d}", twitch=f"t{(i + 1) // 2}", afreeca=f"a{i // 2}") for i in range(300)]
    groups = graph.shared_account_groups(sources(spark, creator_info=info).table("creator_info")).collect()
    assert {(r.group_id, r.group_size) for r in groups} == {("c000", 300)}
    assert len(groups) == 300


def test_a_later_run_sees_newly_landed_files(spark, scratch_dir):
    rows = {"creator_info": [creator("c1", twitch="t1"), creator("c2", twitch="t2")]}
    for name, df in ((n, sources(spark, **rows).table(n)) for n in ("creator_info", "campaign_log")):
        df.write.parquet(f"{scratch_dir}/{name}.parquet")
    for n, name in enumerate(("c1", "c2"), start=1):
        landed = sources(spark, campaign_log=ticks(name, datetime(2025, 12, 10), 40)).table("campaign_log")
        landed.write.mode("append").parquet(f"{scratch_dir}/campaign_log.parquet")
        assert PlatformRun(Sources.from_parquet(spark, scratch_dir), TWITCH, AS_OF).targets.count() == n
