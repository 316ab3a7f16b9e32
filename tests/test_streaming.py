"""Streaming jobs: several micro-batches, any arrival order, stop and resume, a repeated batch."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from streamgauge.config import TWITCH
from streamgauge.operators import clicks, followers, samples, targets
from streamgauge.plans.profiles import PlatformRun
from streamgauge.sources.tables import Sources
from streamgauge.streaming import jobs as sj
from tests.builders import AS_OF
from tests.oracle import diff, spark_rows


def _tick_counts(src):
    return targets.ad_tick_counts(targets.cpm_ticks(src.table("campaign_log"), AS_OF))


def _stream_stats(src):
    joined = src.table("twitch_stream_detail").join(samples.broadcasts(src, TWITCH), "streamId")
    return joined.groupBy("streamerId", "streamId").agg(
        F.avg("viewer").alias("viewer"),
        F.max("viewer").alias("peakview"),
        F.count("*").alias("polls"),
        F.max("time").alias("last_time"),
    )


def _audience(src):
    start = F.expr("date_trunc('HOUR', time) + make_dt_interval(0, 0, minute(time) div 10 * 10)").cast("timestamp_ntz")
    per_broadcast = (
        src.table("twitch_stream_detail")
        .groupBy(start.alias("window_start"), "streamId")
        .agg(F.avg("viewer").alias("mean"), F.count("*").alias("polls"))
    )
    return per_broadcast.groupBy(F.lit("twitch").alias("platform"), "window_start").agg(
        F.count("*").alias("broadcasts"), F.sum("mean").alias("audience"), F.sum("polls").alias("polls")
    )


def _latest_followers(src):
    newest = F.max(F.struct("fetchedAt", "responseId", "body")).alias("m")
    return src.table("follower_responses").groupBy("platform", "streamerId").agg(newest).select(
        "platform", "streamerId", followers.follower_of_row("platform", "m.body").alias("follower"), "m.fetchedAt"
    )


def _samples_of_landed(spark, table, src):
    run = PlatformRun(src, TWITCH, AS_OF)
    return samples.samples(run.streams, sj.read_landed_polls(spark, table), run.categories, run.spec)


#: Source table, stream job, reader of its table, and the same result computed at once.
JOBS = {
    "tick counts": (
        "campaign_log", sj.ad_tick_counts_stream, lambda spark, table, src: sj.read_ad_tick_counts(spark, table), _tick_counts
    ),
    "daily clicks": (
        "tracking",
        sj.daily_clicks_stream,
        lambda spark, table, src: sj.read_daily_clicks(spark, table),
        lambda src: clicks.daily_clicks(src.table("tracking"), AS_OF),
    ),
    "broadcast statistics": (
        "twitch_stream_detail",
        sj.stream_stats_stream,
        lambda spark, table, src: sj.read_stream_stats(spark, table, samples.broadcasts(src, TWITCH)),
        _stream_stats,
    ),
    "concurrent audience": (
        "twitch_stream_detail",
        lambda polls, table, progress: sj.concurrent_audience_stream(sj.shared_poll_stream({"twitch": polls}), table, progress),
        lambda spark, table, src: sj.read_concurrent_audience(spark, table),
        _audience,
    ),
    "latest followers": (
        "follower_responses",
        sj.latest_followers_stream,
        lambda spark, table, src: sj.read_latest_followers(spark, table),
        _latest_followers,
    ),
    "samples": (
        "twitch_stream_detail", sj.landed_polls_stream, _samples_of_landed, lambda src: PlatformRun(src, TWITCH, AS_OF).samples
    ),
}


def _files(table: str) -> dict:
    return {str(path): path.stat().st_mtime_ns for path in Path(table).rglob("*.parquet")}


@pytest.mark.parametrize("name", JOBS)
def test_batches_restart_and_repeated_batch(spark, sf0001, scratch_dir, name):
    source, run, read, at_once = JOBS[name]
    src = Sources.from_parquet(spark, sf0001)
    landing, table, progress = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/progress"
    first, second, third = src.table(source).randomSplit([1.0] * 3, seed=11)

    def go():
        run(sj.read_stream(spark, landing, source, 1), table, progress)

    src.table(source).limit(0).coalesce(1).write.parquet(landing)
    go()
    assert read(spark, table, src).count() == 0
    for rows in (first, second):
        rows.coalesce(1).write.mode("append").parquet(landing)
    go()
    before = _files(table)
    third.coalesce(1).write.mode("append").parquet(landing)
    go()
    assert before.items() < _files(table).items()

    # Without its commit record the last batch counts as unfinished and runs again.
    commits = f"{progress}/commits"
    last = max((entry for entry in os.listdir(commits) if entry.isdigit()), key=int)
    for record in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{record}"):
            os.remove(f"{commits}/{record}")
    go()
    assert diff(spark_rows(read(spark, table, src)), spark_rows(at_once(src))) is None


def test_stream_without_files_gives_no_rows(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/in")
    table = f"{scratch_dir}/out"
    sj.daily_clicks_stream(sj.read_stream(spark, f"{scratch_dir}/in", "tracking"), table, f"{scratch_dir}/progress")
    assert sj.read_daily_clicks(spark, table).count() == 0
