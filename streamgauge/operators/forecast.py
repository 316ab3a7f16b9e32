"""Audience forecasts and advertiser segments for profiled creators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import PLATFORMS, ProfileConfig
from streamgauge.functions import as_of_literal, r0
from streamgauge.operators.samples import broadcasts, polls
from streamgauge.plans.profiles import PlatformRun
from streamgauge.sources.sinks import materialize
from streamgauge.sources.tables import Sources

DEFAULT_CONFIG = ProfileConfig()

def _week(day: F.Column) -> F.Column:
    """Monday of the week of a date."""
    return F.date_sub(day, F.weekday(day))


def weekly_audience(sources: Sources, spec, accounts: DataFrame, as_of) -> DataFrame:
    """(streamerId, week_start, viewer): mean of per-broadcast mean audiences per week.

    All of an account's broadcasts that started at or before ``as_of`` count,
    in any category; a broadcast's mean is over its non-null polls. Polls are
    reduced per broadcast before the join, so only one row per broadcast moves.
    """
    per_stream = polls(sources, spec).groupBy("streamId").agg(
        F.sum("viewer").alias("vsum"), F.count("viewer").alias("vn")
    )
    past = broadcasts(sources, spec).where(F.col("startDate") <= as_of_literal(as_of)).join(
        accounts.select("streamerId").distinct(), "streamerId", "left_semi"
    )
    return (
        past.join(per_stream, "streamId", "inner")
        .where(F.col("vn") > 0)
        .groupBy("streamerId", _week(F.to_date("startDate")).alias("week_start"))
        .agg(F.avg(F.col("vsum") / F.col("vn")).alias("viewer"))
    )


def trend_forecast(weekly: DataFrame, as_of, smoothing: float = 0.3) -> DataFrame:
    """Each account's audience forecast: an exponentially weighted mean of its weekly audience.

    Every week is weighted (1 - smoothing) ** age, age in weeks; on held-out weeks this beat a
    least-squares trend by more than half the error, which overreacts to a few
    noisy weeks. The trend slope is still reported. Everything is a sum over
    the account's weeks (a combinable aggregate). The forecast is rounded half
    to even.
    """
    anchor = _week(F.to_date(as_of_literal(as_of)))
    x = F.datediff(F.col("week_start"), anchor) / F.lit(7.0)
    recent = weekly.select("streamerId", "week_start", "viewer", x.alias("x"))
    weight = F.pow(F.lit(1.0 - smoothing), -F.col("x"))
    sums = recent.groupBy("streamerId").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("x").alias("sx"),
        F.sum("viewer").alias("sy"),
        F.sum(F.col("x") * F.col("viewer")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(weight * F.col("viewer")).alias("swy"),
        F.sum(weight).alias("sw"),
        F.max_by("viewer", "week_start").alias("last_week_viewer"),
    )
    denom = F.col("weeks") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom > F.lit(0.0), (F.col("weeks") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(
        F.lit(0.0)
    )
    return sums.select(
        "streamerId",
        "weeks",
        "last_week_viewer",
        slope.alias("slope_per_week"),
        r0(F.col("swy") / F.col("sw")).alias("forecast_viewer"),
    )


def audience_forecast(sources: Sources, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecast typical audience for each creator with an exposure ratio and audience stats, per platform."""
    frames = []
    for spec in PLATFORMS.values():
        run = PlatformRun(sources, spec, as_of, config)
        profiled = run.exposure.join(run.audience.select("streamerId"), "streamerId", "left_semi")
        forecast = trend_forecast(weekly_audience(sources, spec, profiled, as_of), as_of)
        frames.append(
            profiled.join(forecast, "streamerId", "inner").select(
                F.lit(spec.name).alias("platform"),
                "creatorId",
                "streamerId",
                "weeks",
                "last_week_viewer",
                "slope_per_week",
                "forecast_viewer",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


CHART_SCHEMA = "struct<data:array<struct<gameName:string,percent:double>>>"


def segment_features(profiles: DataFrame) -> DataFrame:
    """Numeric features of published profiles: audience, airtime, exposure and content mix.

    Content mix enters as the main category's share and the number of leading
    categories, read back from the chart JSON.
    """
    chart = F.from_json(F.col("contentsGraphData"), CHART_SCHEMA)["data"]
    return profiles.select(
        "platform",
        "creatorId",
        F.log1p(F.col("viewer").cast("double")).alias("log_viewer"),
        F.log1p(F.col("peakview").cast("double")).alias("log_peak"),
        F.col("airtime").cast("double").alias("airtime"),
        F.col("rip"),
        F.coalesce(F.element_at(chart, 1)["percent"], F.lit(0.0)).alias("main_share"),
        (F.size(chart) - F.lit(1)).cast("double").alias("leading_categories"),
    )


FEATURE_NAMES = ("log_viewer", "log_peak", "airtime", "rip", "main_share", "leading_categories")


def creator_segments(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster profiles per platform into ``k`` advertiser segments (distributed k-means).

    Features are standardised per platform so no unit dominates; k-means
    runs on Spark ML (k-means|| initialisation, distributed Lloyd steps).
    Returns (platform, creatorId, segment, distance) with the Euclidean
    distance to the segment centre in standardised units.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = materialize(segment_features(profiles))
    nobody = feats.select("platform", "creatorId", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")).limit(0)
    out = [nobody]
    for name in PLATFORMS:
        part = feats.where(F.col("platform") == F.lit(name))
        if part.isEmpty():
            continue
        vec = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="raw").transform(part)
        scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
        centres = model.clusterCenters()
        assigned = model.transform(scaled)
        centre_cols = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
        diff2 = F.aggregate(
            F.zip_with(vector_to_array("features"), F.element_at(centre_cols, F.col("segment") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
        out.append(
            assigned.select(
                "platform", "creatorId", F.col("segment").cast("int").alias("segment"), F.sqrt(diff2).alias("distance")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), out)
