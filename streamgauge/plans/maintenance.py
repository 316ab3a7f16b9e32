"""Replays, merges, change logs, landing, backfills and restartable runs."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.config import DEFAULT_AS_OF, PLATFORMS, ProfileConfig, platform_spec
from streamgauge.operators.audits import platform_polls
from streamgauge.operators.samples import ROLLUP_COLUMNS, poll_cells, polls
from streamgauge.plans.profiles import PlatformRun, with_platform
from streamgauge.plans.refresh import publish_profiles, refresh_rows
from streamgauge.sources import snapshots
from streamgauge.sources.schemas import PROFILE_COLUMNS, PROFILE_SCHEMA
from streamgauge.sources.sinks import (
    children,
    committed,
    committed_attempt,
    current_version,
    materialize,
    new_attempt,
    read_partitions,
    read_table,
    replace_partitions,
    replace_table,
    run_folder,
)
from streamgauge.sources.tables import Sources

PROFILE_KEY = ["platform", "creatorId"]


def days_before(as_of, days: int):
    base = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))
    return base - timedelta(days=days)


# --- snapshots and replay -------------------------------------------------

def write_snapshots(run: PlatformRun, root: str) -> None:
    """Write the run's samples and impressions as the platform's CSV snapshots."""
    snapshots.write_samples_snapshot(run.samples, f"{root}/samples", run.spec.name)
    snapshots.write_impressions_snapshot(run.impressions, f"{root}/impressions", run.spec.name)


def replay_profiles(
    spark: SparkSession, sources: Sources, root: str, platform, as_of=DEFAULT_AS_OF, out: str | None = None,
    config: ProfileConfig | None = None,
) -> DataFrame:
    """Rebuild a platform's profiles from its snapshots; clicks and followers are read live.

    The profile goes to CSV under ``out`` (default ``root/profiles``); the
    profile tables are never touched.
    """
    spec = platform_spec(platform)
    sample_rows = snapshots.read_samples_snapshot(spark, f"{root}/samples", spec.name)
    impressions = snapshots.read_impressions_snapshot(spark, f"{root}/impressions", spec.name)
    run = PlatformRun(
        sources, spec, as_of, config or ProfileConfig(), given_samples=sample_rows, given_impressions=impressions
    )
    rows = materialize(run.profiles)
    snapshots.write_profile_csv(rows, out or f"{root}/profiles", spec.name)
    return rows


# --- profile tables -------------------------------------------------------

def replace_profile_table(
    sources: Sources, path: str, platform, as_of=DEFAULT_AS_OF, keep_if_empty: bool = True
) -> DataFrame:
    """Replace one platform's profile table with a fresh run for ``as_of``; return its rows."""
    spec = platform_spec(platform)
    return publish_profiles(PlatformRun(sources, spec, as_of).profiles, path, spec.name, keep_if_empty)


def merge_profiles(standing: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` into ``standing`` by (platform, creatorId).

    New keys and changed keys take the new values with ``updated`` true; keys
    only in the standing table keep their values with ``updated`` false.
    Running the merge again with the same inputs gives the same table.
    """
    fresh = new.select("platform", F.lit(True).alias("updated"), *PROFILE_COLUMNS)
    kept = (
        standing.join(new.select(*PROFILE_KEY), PROFILE_KEY, "left_anti")
        .select("platform", F.lit(False).alias("updated"), *PROFILE_COLUMNS)
    )
    return fresh.unionByName(kept)


def upsert_profile_store(spark: SparkSession, path: str, new: DataFrame) -> DataFrame:
    """Merge ``new`` into the profile store at ``path``; return the store."""
    replace_profile_store(merge_profiles(read_profile_store(spark, path), new), path)
    return read_profile_store(spark, path)


def replace_profile_store(rows: DataFrame, path: str) -> None:
    replace_table(rows, path, ("platform",))


def read_profile_store(spark: SparkSession, path: str) -> DataFrame:
    store = read_table(spark, path, f"updated boolean, {PROFILE_SCHEMA}, platform string")
    return store.select("platform", "updated", *PROFILE_COLUMNS)


def profile_change_log(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Creators added, removed or changed per platform between two runs.

    ``changed_columns`` lists the differing profile columns in name order
    (null-safe comparison); it is empty for added and removed creators.
    """
    compared = sorted(c for c in PROFILE_COLUMNS if c != "creatorId")
    p = previous.select(*PROFILE_KEY, *[F.col(c).alias(f"p_{c}") for c in compared], F.lit(True).alias("_in_p"))
    c = current.select(*PROFILE_KEY, *[F.col(x).alias(f"c_{x}") for x in compared], F.lit(True).alias("_in_c"))
    both = p.join(c, PROFILE_KEY, "full_outer")
    diffs = F.array_compact(F.array(*[F.when(~F.col(f"p_{x}").eqNullSafe(F.col(f"c_{x}")), F.lit(x)) for x in compared]))
    change = (
        F.when(F.col("_in_p").isNull(), F.lit("added"))
        .when(F.col("_in_c").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return (
        both.select(
            *PROFILE_KEY,
            change.alias("change"),
            F.when(F.col("_in_p").isNotNull() & F.col("_in_c").isNotNull(), F.array_sort(diffs)).otherwise(empty).alias(
                "changed_columns"
            ),
        )
        .where(F.col("change").isNotNull())
    )


# --- landing and history --------------------------------------------------

def unified_polls(sources: Sources) -> DataFrame:
    """Both platforms' polls in one shape with the poll's calendar day."""
    frames = [platform_polls(sources, spec) for spec in PLATFORMS.values()]
    return reduce(lambda a, b: a.unionByName(b), frames).withColumn("day", F.to_date("time"))


def land_unified_polls(polls: DataFrame, path: str) -> None:
    """Write polls partitioned by (platform, day); a rerun replaces only the days it holds.

    Rebalancing gives a small day one file and splits a large one by size.
    """
    replace_partitions(polls.hint("rebalance", "platform", "day"), path, ["platform", "day"])


def read_unified_polls(spark: SparkSession, path: str) -> DataFrame:
    schema = "streamId string, viewer bigint, gameId string, time timestamp_ntz, platform string, day date"
    return read_partitions(spark, path, schema).select("platform", "streamId", "viewer", "gameId", "time", "day")


# Run dates of the default profile history: four weekly runs and the month end.
DEFAULT_BACKFILL_DATES = (
    datetime(2025, 12, 8),
    datetime(2025, 12, 15),
    datetime(2025, 12, 22),
    datetime(2025, 12, 29),
    datetime(2026, 1, 1),
)


def _stamp(as_of) -> str:
    return (as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))).strftime("%Y-%m-%dT%H%M%S")


def profile_backfill(sources: Sources, path: str, dates=DEFAULT_BACKFILL_DATES, work_dir: str | None = None) -> None:
    """Put both platforms' profiles for each run date into the profile history at ``path``.

    Every date has a versioned table of its own, so a rerun replaces the dates that
    it names and no others. Each date has its own window, targets and follower
    responses. The poll cells do not depend on the date: they are computed
    once per platform into ``work_dir`` (default: a new folder under the
    checkpoint folder) and shared by every date, so the poll table is read
    once for the whole backfill.
    """
    spark = sources.spark
    work = work_dir or run_folder(spark, "backfill")
    cells = {}
    for spec in PLATFORMS.values():
        target = f"{work}/poll_cells/{spec.name}"
        poll_cells(polls(sources, spec)).write.mode("overwrite").parquet(target)
        cells[spec.name] = spark.read.parquet(target)
    for date in dates:
        replace_table(refresh_rows(sources, date, poll_cells=cells), f"{path}/run={_stamp(date)}")


def read_profile_history(spark: SparkSession, path: str, dates=None) -> DataFrame:
    """The profiles of the given run dates, or of all in the history, with the date as ``as_of``."""
    runs = children(spark, path, "run=") if dates is None else [f"{path}/run={_stamp(date)}" for date in dates]
    versions = [version for run in runs if (version := current_version(spark, run))]
    schema = f"platform string, {PROFILE_SCHEMA}, run string, version string"
    reader = spark.read.schema(schema).option("basePath", path)
    df = reader.parquet(*versions) if versions else spark.createDataFrame([], schema)
    return df.select(
        F.to_timestamp_ntz(F.col("run"), F.lit("yyyy-MM-dd'T'HHmmss")).alias("as_of"), "platform", *PROFILE_COLUMNS
    )


# --- a restartable two-platform run ---------------------------------------

def _reuse_or_write(spark: SparkSession, stage: str, build) -> DataFrame:
    """Read a stage's committed output, else compute it into a new attempt folder.

    An interrupted attempt is never overwritten or removed; only a committed
    attempt (its ``_SUCCESS`` marker exists) is reused.
    """
    done = committed_attempt(spark, stage)
    if done is None:
        done = new_attempt(stage)
        build().write.parquet(done)
    return spark.read.parquet(done)


def checkpointed_refresh(
    sources: Sources, run_dir: str, table: str, as_of=DEFAULT_AS_OF, config: ProfileConfig | None = None
) -> DataFrame:
    """The two-platform run with restart points under ``run_dir``.

    Per platform, the impressions and the reduced samples (the poll rollup
    every metric reads) are written as restart points, then the profile rows.
    After a failure, a rerun with the same ``run_dir`` reuses every stage that
    committed and recomputes only the rest. The profile tables are replaced at
    the end, from the stored profile rows, and that finishes the run: the next
    one starts afresh.
    """
    config = config or ProfileConfig()
    spark = sources.spark
    runs = children(spark, run_dir, "run=")
    if not runs or committed(spark, f"{runs[-1]}/finished"):
        runs.append(f"{run_dir}/run={len(runs):08d}")
    run_dir = runs[-1]
    staged = {}
    for spec in PLATFORMS.values():
        base = f"{run_dir}/{spec.name}"
        first = PlatformRun(sources, spec, as_of, config)
        impressions = _reuse_or_write(spark, f"{base}/impressions", lambda: first.impressions)
        rollup = _reuse_or_write(spark, f"{base}/samples_rollup", lambda: first.rollup.select(*ROLLUP_COLUMNS))
        resumed = PlatformRun(sources, spec, as_of, config, given_rollup=rollup, given_impressions=impressions)
        staged[spec.name] = _reuse_or_write(spark, f"{base}/profiles", lambda: resumed.profiles.select(*PROFILE_COLUMNS))
    out = []
    for name, rows in staged.items():
        out.append(with_platform(publish_profiles(rows, table, name), name))
    spark.range(1).write.parquet(f"{run_dir}/finished")
    return out[0].unionByName(out[1])


def profile_trend(history: DataFrame) -> DataFrame:
    """Change of audience, exposure and impressions between a creator's consecutive run dates.

    The previous run is the latest earlier run date at which the creator was
    profiled on the platform; creators' first runs have no row. The window
    holds one row per run date of one creator.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("platform", "creatorId").orderBy("as_of")
    lagged = history.select(
        "platform",
        "creatorId",
        "as_of",
        F.lag("as_of").over(w).alias("prev_as_of"),
        "viewer",
        F.lag("viewer").over(w).alias("prev_viewer"),
        "rip",
        F.lag("rip").over(w).alias("prev_rip"),
        "impression",
        F.lag("impression").over(w).alias("prev_impression"),
    )
    return lagged.where(F.col("prev_as_of").isNotNull()).select(
        "*",
        (F.col("viewer") - F.col("prev_viewer")).alias("viewer_change"),
        (F.col("impression") - F.col("prev_impression")).alias("impression_change"),
    )
