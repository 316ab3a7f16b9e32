"""How categories and title words go together with streamers and their audience."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgauge.config import PLATFORMS, PlatformSpec, ProfileConfig
from streamgauge.functions import in_window
from streamgauge.operators.samples import broadcasts, categories, polls, polls_of
from streamgauge.operators.sequence import neighbour_in_order, runs_in_order
from streamgauge.sources.sinks import materialize
from streamgauge.sources.tables import Sources

DEFAULT_CONFIG = ProfileConfig()


def _per_platform(build, sources: Sources, as_of, config: ProfileConfig) -> DataFrame:
    frames = [build(sources, spec, as_of, config).select(F.lit(spec.name).alias("platform"), "*") for spec in PLATFORMS.values()]
    return reduce(DataFrame.unionByName, frames)


def _month_streams(sources: Sources, spec: PlatformSpec, as_of, config: ProfileConfig) -> DataFrame:
    return materialize(broadcasts(sources, spec).where(in_window("startDate", as_of, config.window_months)).select("streamId", "streamerId"))


def _known(rows: DataFrame, sources: Sources, spec: PlatformSpec) -> DataFrame:
    return rows.join(categories(sources, spec).select("gameId"), "gameId", "left_semi")


def category_affinity(sources: Sources, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs of categories that common streamers broadcast in the window, with how far above chance that is.

    A streamer covers a category with an hour of polls or more. Streamers are
    first reduced to their sets of categories and equal sets are counted; pairs are
    formed once for each distinct set, whose size the category dictionary bounds.
    """
    return _per_platform(_platform_affinity, sources, as_of, config)


def _platform_affinity(sources: Sources, spec: PlatformSpec, as_of, config: ProfileConfig) -> DataFrame:
    streams = _month_streams(sources, spec, as_of, config)
    counts = polls_of(streams, polls(sources, spec)).groupBy("streamId", "gameId").agg(F.count("*").alias("polls"))
    covered = (
        _known(counts, sources, spec)
        .join(streams, "streamId")
        .groupBy("streamerId", "gameId")
        .agg(F.sum("polls").alias("polls"))
        .where(F.col("polls") >= config.polls_per_hour)
    )
    sets = covered.groupBy("streamerId").agg(F.sort_array(F.collect_list("gameId")).alias("games"))
    sets = materialize(sets.groupBy("games").agg(F.count("*").alias("streamers")))
    each = sets.select(F.explode("games").alias("game"), "streamers").groupBy("game").agg(F.sum("streamers").alias("n"))
    later = F.transform("games", lambda a, at: F.transform(F.slice("games", at + 2, F.size("games")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = sets.select(F.explode(F.flatten(later)).alias("pair"), "streamers").groupBy("pair.a", "pair.b").agg(F.sum("streamers").alias("both"))
    total = sets.agg(F.coalesce(F.sum("streamers"), F.lit(0)).alias("n")).first()["n"]
    return (
        pairs.join(each.toDF("a", "n_a"), "a")
        .join(each.toDF("b", "n_b"), "b")
        .select(
            F.col("a").alias("category_a"),
            F.col("b").alias("category_b"),
            "both",
            (F.col("both") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))).alias("lift"),
        )
    )


def title_word_lift(sources: Sources, as_of, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each word of the window's broadcast titles, the audience compared with what its streamers usually have.

    A word counts once per title; letters are lower-cased and only spaces, tabs
    and line breaks separate words. Broadcasts without an audience and streamers
    whose usual audience is 0 are left out.
    """
    return _per_platform(_platform_words, sources, as_of, config)


def _platform_words(sources: Sources, spec: PlatformSpec, as_of, config: ProfileConfig) -> DataFrame:
    title = "title" if spec.name == "twitch" else "broadTitle"
    rows = sources.table(spec.broadcasts_table).select(*(F.col(own).alias(name) for name, own in spec.broadcast_columns), F.col(title).alias("title"))
    streams = materialize(rows.where(in_window("startDate", as_of, config.window_months)))
    audience = polls_of(streams, polls(sources, spec)).groupBy("streamId").agg(F.avg("viewer").alias("audience"))
    seen = materialize(streams.join(audience.where("audience is not null"), "streamId"))
    usual = seen.groupBy("streamerId").agg(F.avg("audience").alias("usual")).where("usual <> 0")
    words = F.array_distinct(F.split(F.lower("title"), r"[ \t\r\n]+"))
    return (
        seen.join(usual, "streamerId")
        .select("streamerId", (F.col("audience") / F.col("usual")).alias("ratio"), F.explode(words).alias("word"))
        .where("word <> ''")
        .groupBy("word", "streamerId")
        .agg(F.count("*").alias("n"), F.sum("ratio").alias("ratio"))
        .groupBy("word")
        .agg(F.sum("n").alias("broadcasts"), F.count("*").alias("streamers"), (F.sum("ratio") / F.sum("n")).alias("lift"))
    )


def category_switch_effect(sources: Sources, as_of, config: ProfileConfig = DEFAULT_CONFIG, chunks: int | None = None) -> DataFrame:
    """How the audience changes when a broadcast goes from one category to another, per pair of categories.

    Compared are the mean audiences of the two neighbouring runs of polls. Polls
    without a known category are ignored. ``mean_change`` leaves out switches
    where an audience is missing or the earlier one is 0.
    """
    return _per_platform(lambda *args: _platform_switches(*args, chunks), sources, as_of, config)


def _platform_switches(sources: Sources, spec: PlatformSpec, as_of, config: ProfileConfig, chunks: int | None) -> DataFrame:
    streams = _month_streams(sources, spec, as_of, config)
    moments = (
        _known(polls_of(streams, polls(sources, spec)), sources, spec)
        .groupBy("streamId", "time", "gameId")
        .agg(F.coalesce(F.sum("viewer"), F.lit(0)).alias("viewers"), F.count("viewer").alias("polls"))
        .join(streams.select("streamId"), "streamId", "left_semi")
    )
    runs = runs_in_order(
        moments.withColumn("category", F.col("gameId")), ["streamId"], ["time", "gameId"], "category", ["viewers", "polls"], chunks
    )
    pairs = neighbour_in_order(runs, ["streamId"], ["time", "gameId"], ["category", "viewers", "polls"], "next", chunks=chunks)
    before = F.try_divide("viewers", "polls")
    change = F.try_divide(F.try_divide("next_viewers", "next_polls"), before) - 1
    return (
        pairs.where("next_category is not null")
        .groupBy(F.col("category").alias("from_category"), F.col("next_category").alias("to_category"))
        .agg(F.count("*").alias("switches"), F.avg(change).alias("mean_change"))
    )
