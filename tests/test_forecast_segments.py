"""Forecast accuracy on held-out weeks, and segment assignments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from streamgauge.config import TWITCH
from streamgauge.operators import forecast
from streamgauge.operators.samples import broadcasts, polls
from streamgauge.plans.refresh import refresh_rows
from streamgauge.sources.tables import Sources
from tests.builders import AS_OF


def test_forecast_beats_naive_baselines_on_held_out_weeks(spark, sf001):
    src = Sources.from_parquet(spark, sf001)
    cut = datetime(2025, 12, 18)
    accounts = broadcasts(src, TWITCH).select("streamerId").distinct()
    weekly = forecast.weekly_audience(src, TWITCH, accounts, cut)
    predicted = forecast.trend_forecast(weekly, cut)
    mean_of_weeks = weekly.groupBy("streamerId").agg(F.avg("viewer").alias("mean_weeks"))
    per = polls(src, TWITCH).groupBy("streamId").agg(F.sum("viewer").alias("s"), F.count("viewer").alias("n"))
    actual = (
        broadcasts(src, TWITCH).where(F.col("startDate") > F.lit(cut)).join(per, "streamId").where("n > 0")
        .groupBy("streamerId").agg(F.avg(F.col("s") / F.col("n")).alias("actual"))
    )
    err = actual.join(predicted, "streamerId").join(mean_of_weeks, "streamerId").agg(
        F.avg(F.abs(F.col("forecast_viewer") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("last_week_viewer") - F.col("actual"))).alias("last_week"),
        F.avg(F.abs(F.col("mean_weeks") - F.col("actual"))).alias("mean_weeks"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    assert err["n"] > 20
    assert err["model"] <= err["last_week"]
    assert err["model"] <= 1.15 * err["mean_weeks"]


def test_flat_history_forecasts_its_level(spark):
    weekly = spark.createDataFrame(
        [("s", datetime(2025, 12, 1).date(), 100.0), ("s", datetime(2025, 12, 8).date(), 100.0)],
        "streamerId string, week_start date, viewer double",
    )
    row = forecast.trend_forecast(weekly, AS_OF).collect()[0]
    assert row["forecast_viewer"] == 100 and row["slope_per_week"] == 0.0 and row["weeks"] == 2


def test_segments_assign_every_profile_once(spark, sf001):
    profiles = refresh_rows(Sources.from_parquet(spark, sf001), AS_OF)
    seg = forecast.creator_segments(profiles, k=3, seed=5)
    rows = seg.collect()
    keys = [(r["platform"], r["creatorId"]) for r in rows]
    assert len(keys) == len(set(keys)) == profiles.count()
    assert all(0 <= r["segment"] < 3 and r["distance"] >= 0 for r in rows)
    again = {(r["platform"], r["creatorId"]): r["segment"] for r in forecast.creator_segments(profiles, k=3, seed=5).collect()}
    assert again == {(r["platform"], r["creatorId"]): r["segment"] for r in rows}


def test_segments_are_tighter_than_one_group(spark, sf001):
    profiles = refresh_rows(Sources.from_parquet(spark, sf001), AS_OF)
    # Standardised features: the squared distance to a single centre sums to
    # (n - 1) per varying feature and platform.
    feats = forecast.segment_features(profiles)
    one = 0.0
    for platform in ("twitch", "afreeca"):
        part = feats.where(F.col("platform") == platform)
        n = part.count()
        varying = sum(1 for c in forecast.FEATURE_NAMES if part.agg(F.stddev(c)).collect()[0][0])
        one += (n - 1) * varying
    four = forecast.creator_segments(profiles, k=4, seed=5).agg(F.sum(F.col("distance") ** 2)).collect()[0][0]
    assert four < 0.8 * one
