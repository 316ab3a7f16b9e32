"""Content mix: category counts, shares, leading categories and the chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.config import ProfileConfig
from streamgauge.functions import r2

DEFAULT_CONFIG = ProfileConfig()


def category_counts(rollup: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Polls per streamer and category, keeping categories with an hour of polls."""
    return (
        rollup.groupBy("streamerId", "gameId")
        .agg(
            F.sum("polls").alias("polls"),
            # Names depend only on gameId, so max is a deterministic "first".
            F.max("gameName").alias("gameName"),
            F.max("gameNameKr").alias("gameNameKr"),
        )
        .where(F.col("polls") >= F.lit(config.polls_per_hour))
    )


def category_share(counts: DataFrame) -> DataFrame:
    """Each kept category's share of the streamer's kept polls, raw and rounded.

    The window holds one row per kept category, so its size is bounded by the
    category dictionary however many polls a streamer has.
    """
    w = Window.partitionBy("streamerId")
    share = F.col("polls") / F.sum("polls").over(w)
    return counts.select(
        "streamerId", "gameId", "polls", "gameName", "gameNameKr", share.alias("share")
    ).withColumn("percent", r2(F.col("share")))


def _label(kr: F.Column, name: F.Column) -> F.Column:
    """The Korean name unless null or empty, else the category name."""
    return F.when(kr.isNull() | (kr == F.lit("")), name).otherwise(kr)


def category_entry() -> F.Column:
    """A kept category as an array element; sorting puts polls descending, then gameId."""
    return F.struct(
        (-F.col("polls")).alias("neg_polls"),
        F.col("gameId"),
        F.col("polls"),
        F.col("gameName"),
        F.col("gameNameKr"),
    )


_LEADING_TYPE = "array<struct<rank:int,gameId:string,label:string,share:double,percent:double>>"


def _r2_sql(x: str) -> str:
    # Half-even rounding to two places on doubles, as r2() does.
    return f"(rint(({x}) * 100.0D) / 100.0D)"


def walk(categories: str, config: ProfileConfig = DEFAULT_CONFIG) -> F.Column:
    """The leading categories of one streamer, from the array column ``categories``.

    Categories are walked by polls descending, ties by gameId. The walk stops
    before the first percent under the floor, or after the entry that takes
    the running sum of percents above the coverage. Percents fall along the
    order, so an entry leads exactly when its percent reaches the floor and
    the sum of the earlier percents (double addition, left to right) has not
    passed the coverage. The array holds at most one entry per category of the
    dictionary, however many polls the streamer has. Written as one SQL
    expression of array functions.
    """
    total = f"aggregate({categories}, 0L, (a, y) -> a + y.polls)"
    share = f"(x.polls / {total})"
    shares = (
        f"transform(array_sort({categories}), (x, i) -> named_struct("
        "'rank', i + 1, 'gameId', x.gameId, "
        "'label', CASE WHEN x.gameNameKr IS NULL OR x.gameNameKr = '' THEN x.gameName ELSE x.gameNameKr END, "
        f"'share', {share}, 'percent', {_r2_sql(share)}))"
    )
    step = (
        "(acc, x) -> named_struct('sum', acc.sum + x.percent, 'kept', "
        f"CASE WHEN x.percent >= {float(config.min_category_share)!r}D AND acc.sum <= {float(config.category_coverage)!r}D "
        "THEN array_append(acc.kept, x) ELSE acc.kept END)"
    )
    start = f"named_struct('sum', 0.0D, 'kept', CAST(array() AS {_LEADING_TYPE}))"
    return F.expr(f"aggregate({shares}, {start}, {step}).kept")


def chart_entries(leading: str, config: ProfileConfig = DEFAULT_CONFIG) -> F.Column:
    """Chart entries from the array column ``leading``: the leading categories, then the remainder.

    The remainder is r2((100 - s * 100) / 100) with s the double sum of the
    kept percents; it may be 0.0 or slightly negative.
    """
    covered = f"aggregate({leading}, 0.0D, (a, e) -> a + e.percent)"
    remainder = _r2_sql(f"(100.0D - {covered} * 100.0D) / 100.0D")
    return F.expr(
        f"concat(transform({leading}, e -> named_struct('gameName', e.label, 'percent', e.percent)), "
        f"array(named_struct('gameName', '{config.other_label}', 'percent', {remainder})))"
    )


def chart_json(entries: F.Column) -> F.Column:
    """Compact JSON ``{"data":[{"gameName","percent"},...]}``; a null label prints null."""
    return F.to_json(F.struct(entries.alias("data")), {"ignoreNullFields": "false"})


def categories_per_streamer(counts: DataFrame) -> DataFrame:
    """Each streamer's kept categories as one array (bounded by the dictionary)."""
    return counts.groupBy("streamerId").agg(F.collect_list(category_entry()).alias("categories"))


def leading_categories(counts: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per leading category: streamerId, rank, gameId, label, percent."""
    return (
        categories_per_streamer(counts)
        .select("streamerId", F.explode(walk("categories", config)).alias("e"))
        .select("streamerId", "e.rank", "e.gameId", "e.label", "e.percent")
    )


def content_entries(counts: DataFrame, config: ProfileConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per streamer with a kept category: the chart entries."""
    return (
        categories_per_streamer(counts)
        .select("streamerId", walk("categories", config).alias("leading"))
        .select("streamerId", chart_entries("leading", config).alias("entries"))
    )


def content_graph(entries: DataFrame) -> DataFrame:
    """``contentsGraphData``: compact JSON ``{"data":[{"gameName","percent"},...]}``."""
    return entries.select("streamerId", chart_json(F.col("entries")).alias("contentsGraphData"))


def main_content(entries: DataFrame) -> DataFrame:
    """``content``: the first chart entry's label (the remainder label if none leads)."""
    return entries.select("streamerId", F.element_at("entries", 1)["gameName"].alias("content"))
