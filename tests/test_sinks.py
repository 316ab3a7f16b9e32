"""Replace, merge, snapshot and landing semantics of the table writers."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from streamgauge.config import TWITCH
from streamgauge.plans import maintenance
from streamgauge.plans.profiles import PlatformRun
from streamgauge.plans.refresh import publish_profiles, read_profile_table
from streamgauge.sources import snapshots
from streamgauge.sources.schemas import IMPRESSIONS_SCHEMA, PROFILE_SCHEMA
from streamgauge.sources.sinks import current_version, read_table, replace_table
from streamgauge.sources.tables import Sources
from tests.builders import AS_OF, creator, polls, sources, ticks
from tests.oracle import diff, spark_rows


def test_empty_result_keeps_the_old_table(spark, sf0001, scratch_dir):
    src = Sources.from_parquet(spark, sf0001)
    path = f"{scratch_dir}/profiles"
    first = publish_profiles(PlatformRun(src, TWITCH, AS_OF).profiles, path, "twitch")
    assert first.count() > 0
    empty = spark.createDataFrame([], PROFILE_SCHEMA)
    assert publish_profiles(empty, path, "twitch").count() == 0
    assert diff(spark_rows(read_profile_table(spark, path, "twitch")), spark_rows(first)) is None


def test_replace_removes_previous_rows(spark, sf0001, scratch_dir):
    src = Sources.from_parquet(spark, sf0001)
    path = f"{scratch_dir}/profiles"
    publish_profiles(PlatformRun(src, TWITCH, datetime(2025, 12, 20)).profiles, path, "twitch")
    current = publish_profiles(PlatformRun(src, TWITCH, AS_OF).profiles, path, "twitch")
    assert diff(spark_rows(read_profile_table(spark, path, "twitch")), spark_rows(current)) is None


def test_platforms_replace_independently(spark, sf0001, scratch_dir):
    src = Sources.from_parquet(spark, sf0001)
    path = f"{scratch_dir}/profiles"
    a = publish_profiles(PlatformRun(src, "afreeca", AS_OF).profiles, path, "afreeca")
    publish_profiles(PlatformRun(src, TWITCH, AS_OF).profiles, path, "twitch")
    assert diff(spark_rows(read_profile_table(spark, path, "afreeca")), spark_rows(a)) is None


def test_merge_is_idempotent(spark, sf0001, scratch_dir):
    src = Sources.from_parquet(spark, sf0001)
    from streamgauge.plans.refresh import refresh_rows

    path = f"{scratch_dir}/store"
    standing = refresh_rows(src, datetime(2025, 12, 25)).withColumn("updated", F.lit(False))
    maintenance.replace_profile_store(standing, path)
    new = refresh_rows(src, AS_OF)
    once = spark_rows(maintenance.upsert_profile_store(spark, path, new))
    twice = spark_rows(maintenance.upsert_profile_store(spark, path, new))
    assert diff(once, twice) is None
    flags = {r[1] for r in once[1]}
    assert flags <= {True, False}


def test_snapshot_round_trip_with_odd_text(spark, scratch_dir):
    # made-up rows: quotes, delimiters, line breaks, padding, empty and null text, leading zeros
    rows = [
        ('a"b', "x,y", "007", "s\n1", 5, "0012", datetime(2025, 12, 1, 10), 3),
        ("", None, " u ", "s2", None, None, datetime(2025, 12, 1, 10, 0, 1, 500000), 23),
        ("이야기", "  Pad  ", "x", "s3", 7, "0", datetime(2025, 12, 2), 0),
    ]
    df = spark.createDataFrame(
        rows,
        "gameNameKr string, gameName string, streamerId string, streamId string, viewer bigint, gameId string, "
        "startDate timestamp_ntz, hour int",
    )
    snapshots.write_samples_snapshot(df, scratch_dir, "twitch")
    back = snapshots.read_samples_snapshot(spark, scratch_dir, "twitch")
    assert diff(spark_rows(back), spark_rows(df)) is None


def test_unified_polls_rerun_replaces_only_its_days(spark, sf0001, scratch_dir):
    src = Sources.from_parquet(spark, sf0001)
    path = f"{scratch_dir}/polls"
    polls = maintenance.unified_polls(src)
    maintenance.land_unified_polls(polls, path)
    one_day = polls.where(F.col("day") == F.lit("2025-12-10").cast("date"))
    maintenance.land_unified_polls(one_day, path)
    assert diff(spark_rows(maintenance.read_unified_polls(spark, path)), spark_rows(polls)) is None


def test_restartable_run_reuses_committed_stages_until_it_finished(spark, scratch_dir):
    run_dir, table = f"{scratch_dir}/run", f"{scratch_dir}/profiles"
    polls_of = {n: profiled(spark, viewer=n) for n in (10, 20)}

    class Stopped(Exception):
        pass

    def stop(*_args, **_kwargs):
        raise Stopped

    publish, maintenance.publish_profiles = maintenance.publish_profiles, stop
    try:
        with pytest.raises(Stopped):
            maintenance.checkpointed_refresh(polls_of[10], run_dir, table, AS_OF)
    finally:
        maintenance.publish_profiles = publish
    assert read_profile_table(spark, table, "twitch").count() == 0
    # The stages of the stopped run are used again although the polls have changed since.
    resumed = maintenance.checkpointed_refresh(polls_of[20], run_dir, table, AS_OF)
    assert [r.viewer for r in resumed.collect()] == [10]
    afresh = maintenance.checkpointed_refresh(polls_of[20], run_dir, table, AS_OF)
    assert [r.viewer for r in afresh.collect()] == [20]


def profiled(spark, viewer: int) -> Sources:
    """Made-up sources in which one creator gets a Twitch profile with this audience."""
    start = datetime(2025, 12, 10, 20)
    return sources(
        spark,
        creator_info=[creator("c1", twitch="t1")],
        campaign_log=ticks("c1", start, 30),
        twitch_stream=[("s1", "t1", start, None)],
        twitch_stream_detail=polls("s1", start, 120, viewer, "A"),
        twitch_game=[("A", "A", None)],
        tracking=[(1, "c1", start)],
    )


def test_empty_snapshot_replaces_the_old_one(spark, scratch_dir):
    rows = spark.createDataFrame([("s1", 3.0, "c1")], IMPRESSIONS_SCHEMA)
    assert snapshots.read_impressions_snapshot(spark, scratch_dir, "twitch").count() == 0
    for df, n in ((rows, 1), (rows.limit(0), 0)):
        snapshots.write_impressions_snapshot(df, scratch_dir, "twitch")
        assert snapshots.read_impressions_snapshot(spark, scratch_dir, "twitch").count() == n
    text = "\n".join(r.value for r in spark.read.text(current_version(spark, f"{scratch_dir}/platform=twitch")).collect())
    assert text == "streamerId,impression_time,creatorId"


def test_failed_write_leaves_the_old_table(spark, scratch_dir):
    replace_table(spark.range(3), scratch_dir)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_table(spark.range(3).selectExpr("id div 0 as id"), scratch_dir)
    assert read_table(spark, scratch_dir, "id long").count() == 3


def test_interrupted_stage_is_recomputed_and_left_alone(spark, sf0001, scratch_dir):
    import os

    src = Sources.from_parquet(spark, sf0001)
    run_dir = f"{scratch_dir}/run"
    table = f"{scratch_dir}/profiles"
    # An attempt that stopped before its commit: files but no _SUCCESS marker.
    broken = f"{run_dir}/twitch/profiles/attempt=interrupted"
    os.makedirs(broken)
    with open(f"{broken}/part-00000.txt", "w") as fh:
        fh.write("not a parquet file\n")
    got = spark_rows(maintenance.checkpointed_refresh(src, run_dir, table, AS_OF))
    from streamgauge.plans.refresh import refresh_rows

    assert diff(got, spark_rows(refresh_rows(src, AS_OF))) is None
    assert os.path.exists(f"{broken}/part-00000.txt")
