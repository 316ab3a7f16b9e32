"""Streaming versions of the tick, click, audience and follower maintenance.

Every job reads its source folder as a file stream and appends what each
micro-batch adds (partial counts, sums and maxima) to a table, under the batch's
own partition. Readers combine the parts, so late rows always count, no batch
touches what earlier ones wrote, and no state is held between batches. The
checkpoint folder records which files are consumed; a batch repeated after a
restart replaces its own partition. Table and checkpoint folder belong together:
a table must not be continued with another checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.config import DEFAULT_AS_OF, PLATFORMS, TWITCH, ProfileConfig, platform_spec
from streamgauge.operators import clicks as click_ops
from streamgauge.operators.followers import follower_of_row
from streamgauge.operators.targets import cpm_ticks
from streamgauge.sources.schemas import SOURCE_SCHEMAS, struct_of
from streamgauge.sources.sinks import read_partitions, replace_partitions
from streamgauge.sources.tables import conform

DEFAULT_CONFIG = ProfileConfig()


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table's landing folder (or file glob) as a stream with its declared schema."""
    reader = spark.readStream.schema(struct_of(SOURCE_SCHEMAS[table]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(path), table)


def append_parts(
    rows: DataFrame, part: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, available_now: bool = True
):
    """Append ``part(batch)`` of every micro-batch to the table; wait for the end if only landed rows are read."""

    def append(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(part(batch).withColumn("batch", F.lit(batch_id).cast("long")), table, ["batch"])

    writer = rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _parts(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return read_partitions(spark, table, f"{schema}, batch bigint").drop("batch")


def ad_tick_counts_stream(
    ticks: DataFrame, table: str, checkpoint: str, as_of=DEFAULT_AS_OF, config: ProfileConfig = DEFAULT_CONFIG,
    available_now: bool = True,
):
    """Count CPM ticks per creator as they arrive."""

    def part(batch: DataFrame) -> DataFrame:
        return cpm_ticks(batch, as_of, config).groupBy("creatorId").agg(F.count(F.lit(1)).alias("ticks"))

    return append_parts(ticks, part, table, checkpoint, available_now)


def read_ad_tick_counts(spark: SparkSession, table: str, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current CPM ticks of the creators above the minimum."""
    counts = _parts(spark, table, "creatorId string, ticks bigint").groupBy("creatorId").agg(F.sum("ticks").alias("ticks"))
    return counts.where(F.col("ticks") > F.lit(config.min_ticks_exclusive))


def daily_clicks_stream(
    clicks: DataFrame, table: str, checkpoint: str, as_of=DEFAULT_AS_OF, config: ProfileConfig = DEFAULT_CONFIG,
    available_now: bool = True,
):
    """Count clicks per creator and day as they arrive."""
    return append_parts(clicks, lambda batch: click_ops.daily_clicks(batch, as_of, config), table, checkpoint, available_now)


def read_daily_clicks(spark: SparkSession, table: str) -> DataFrame:
    parts = _parts(spark, table, "creatorId string, day date, clicks bigint")
    return parts.groupBy("creatorId", "day").agg(F.sum("clicks").alias("clicks"))


def stream_stats_stream(polls: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Audience sums, maxima and poll counts per broadcast as polls arrive."""

    def part(batch: DataFrame) -> DataFrame:
        return batch.groupBy("streamId").agg(
            F.sum("viewer").alias("vsum"),
            F.count("viewer").alias("vn"),
            F.max("viewer").alias("peakview"),
            F.count(F.lit(1)).alias("polls"),
            F.max("time").alias("last_time"),
        )

    return append_parts(polls, part, table, checkpoint, available_now)


def read_stream_stats(spark: SparkSession, table: str, streams: DataFrame) -> DataFrame:
    """Current statistics of the broadcasts in ``streams``, also of those that landed after their polls."""
    parts = _parts(
        spark, table, "streamId string, vsum bigint, vn bigint, peakview bigint, polls bigint, last_time timestamp_ntz"
    )
    whole = parts.groupBy("streamId").agg(
        F.try_divide(F.sum("vsum").cast("double"), F.sum("vn")).alias("viewer"),
        F.max("peakview").alias("peakview"),
        F.sum("polls").alias("polls"),
        F.max("last_time").alias("last_time"),
    )
    return whole.join(streams.select("streamId", "streamerId"), "streamId").select(
        "streamerId", "streamId", "viewer", "peakview", "polls", "last_time"
    )


def shared_poll_stream(streams_by_platform: dict[str, DataFrame]) -> DataFrame:
    """Both platforms' poll streams in the shared shape, tagged with the platform."""
    frames = []
    for name, df in streams_by_platform.items():
        spec = PLATFORMS[name]
        frames.append(df.select(F.lit(name).alias("platform"), *[F.col(src).alias(shared) for shared, src in spec.poll_columns]))
    return reduce(lambda a, b: a.unionByName(b), frames)


def concurrent_audience_stream(polls: DataFrame, table: str, checkpoint: str, minutes: int = 10, available_now: bool = True):
    """Poll counts and audience sums per platform, window and broadcast as polls arrive."""

    def part(batch: DataFrame) -> DataFrame:
        window = F.window("time", f"{minutes} minutes")["start"].alias("window_start")
        return batch.groupBy("platform", window, "streamId").agg(
            F.count(F.lit(1)).alias("polls"), F.sum("viewer").alias("vsum"), F.count("viewer").alias("vn")
        )

    return append_parts(polls, part, table, checkpoint, available_now)


def read_concurrent_audience(spark: SparkSession, table: str) -> DataFrame:
    """Platform-wide live audience per window: the sum of the broadcasts' mean audiences."""
    parts = _parts(
        spark, table, "platform string, window_start timestamp_ntz, streamId string, polls bigint, vsum bigint, vn bigint"
    )
    per_broadcast = parts.groupBy("platform", "window_start", "streamId").agg(
        F.sum("polls").alias("polls"), F.try_divide(F.sum("vsum").cast("double"), F.sum("vn")).alias("mean")
    )
    return per_broadcast.groupBy("platform", "window_start").agg(
        F.count(F.lit(1)).alias("broadcasts"), F.sum("mean").alias("audience"), F.sum("polls").alias("polls")
    )


def _latest(responses: DataFrame) -> DataFrame:
    """Each account's response with the latest fetchedAt, ties to the larger responseId."""
    newest = F.max(F.struct("fetchedAt", "responseId", "body")).alias("newest")
    return responses.groupBy("platform", "streamerId").agg(newest).select("platform", "streamerId", "newest.*")


def latest_followers_stream(responses: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Note each account's latest response as responses arrive."""
    return append_parts(responses, _latest, table, checkpoint, available_now)


def read_latest_followers(spark: SparkSession, table: str) -> DataFrame:
    """Each account's latest follower count; a late response never replaces one fetched after it."""
    parts = _parts(
        spark, table, "platform string, streamerId string, fetchedAt timestamp_ntz, responseId bigint, body string"
    )
    return _latest(parts).select(
        "platform", "streamerId", follower_of_row("platform", "body").alias("follower"), "fetchedAt"
    )


def landed_polls_stream(polls: DataFrame, table: str, checkpoint: str, platform=TWITCH, available_now: bool = True):
    """Append newly landed polls of all broadcasts in the shared shape.

    Who is profiled changes from run to run, so the samples of a run are taken
    from these polls when they are read.
    """
    columns = [F.col(src).alias(shared) for shared, src in platform_spec(platform).poll_columns]
    return append_parts(polls, lambda batch: batch.select(*columns), table, checkpoint, available_now)


def read_landed_polls(spark: SparkSession, table: str) -> DataFrame:
    return _parts(spark, table, "streamId string, viewer bigint, gameId string, time timestamp_ntz")
