"""Creators with the most similar content mix: exact, in tasks of bounded size.

Creators with the same mix are searched once. The distinct mixes are put in order,
so that alike ones are neighbours, and cut into parts of bounded size. Each part is
searched for its own mixes first, which gives every mix a least similarity that its
closest creators reach. Then every two parts are compared, each pair on its own. A
part is gone through in blocks: the largest weight of each category in a block bounds
the cosines with all its mixes, so only mixes whose bound reaches their least
similarity are compared with it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.sources.sinks import stage

#: Mixes in a part, as a power of two.
PART_BITS = 13
#: Mixes in a block.
BLOCK = 256
#: Tasks among which the pairs of parts are spread at most.
MAX_TASKS = 10_000

_CLOSE = "id long, similarity double, creatorId string"


class _Part:
    """The category weights of a part's mixes, one entry after the other."""

    def __init__(self, games: np.ndarray, weights: np.ndarray):
        self.starts = np.cumsum([0, *map(len, games)])
        self.rows = np.repeat(np.arange(len(games)), np.diff(self.starts))
        self.games, self.weights = np.concatenate(games), np.concatenate(weights)

    def table(self, codes: np.ndarray, places: np.ndarray, first: int, last: int) -> np.ndarray:
        """One row for each mix from ``first`` to before ``last``, with a column for each category that has a place."""
        span = slice(self.starts[first], self.starts[last])
        at = places[codes[span]]
        out = np.zeros((last - first, places.max() + 1))
        out[self.rows[span][at >= 0] - first, at[at >= 0]] = self.weights[span][at >= 0]
        return out


def _closest(pair: pd.Series, k: int) -> pd.DataFrame:
    """For each mix of the first part its ``k`` closest creators of the second, from its least similarity on."""
    a, b = _Part(pair["games_a"], pair["weights_a"]), _Part(pair["games_b"], pair["weights_b"])
    codes, names = pd.factorize(np.concatenate([a.games, b.games]))
    a_codes, b_codes = codes[: len(a.games)], codes[len(a.games) :]
    least, mixes, size = np.array(pair["least"], float), len(pair["games_a"]), len(pair["games_b"])
    near = []
    for first in range(0, size, BLOCK):
        last = min(first + BLOCK, size)
        here = np.unique(b_codes[b.starts[first] : b.starts[last]])
        places = np.full(len(names), -1)
        places[here] = np.arange(len(here))
        mine, theirs = a.table(a_codes, places, 0, mixes), b.table(b_codes, places, first, last)
        bound = mine @ theirs.max(axis=0)
        rows = np.flatnonzero((bound > 0) & (bound >= least - 1e-9))
        cosines = np.minimum((mine[rows] @ theirs.T).round(12), 1)
        if last - first >= k:
            least[rows] = np.maximum(least[rows], np.partition(cosines, -k, axis=1)[:, -k])
        row, column = np.nonzero((cosines >= least[rows, None]) & (cosines > 0))
        near.append(pd.DataFrame({"row": rows[row], "similarity": cosines[row, column], "mix": first + column}))
    near = pd.concat(near)
    near = near[near["similarity"] >= least[near["row"]]]
    near = near.assign(id=np.asarray(pair["ids_a"])[near["row"]], creatorId=[list(pair["creators_b"][mix]) for mix in near["mix"]])
    near = near.explode("creatorId").sort_values(["id", "similarity", "creatorId"], ascending=[True, False, True])
    return near.groupby("id").head(k)[["id", "similarity", "creatorId"]].astype({"id": "int64", "creatorId": object})


def _compare(pairs: DataFrame, k: int) -> DataFrame:
    def run(frames):
        for frame in frames:
            for _, pair in frame.iterrows():
                yield _closest(pair, k)

    return pairs.mapInPandas(run, _CLOSE)


def _every_two(mine: DataFrame, theirs: DataFrame, count: int) -> DataFrame:
    """Each of ``count`` parts beside each other one, spread over as many tasks as there are pairs (``MAX_TASKS`` at most)."""
    both, tasks = ["part_a", "part_b"], min(max(count * count, 1), MAX_TASKS)
    left = mine.crossJoin(theirs.select("part_b")).where("part_a <> part_b").repartition(tasks, *both)
    right = theirs.crossJoin(mine.select("part_a")).where("part_a <> part_b").repartition(tasks, *both)
    return left.join(right, both)


def _mixes(shares: DataFrame) -> DataFrame:
    """(streamerId, games, weights): categories by falling share, with weights whose squares add up to 1."""
    mix = F.sort_array(F.collect_list(F.struct((-F.col("share")).alias("less"), "gameId")))
    length = F.sqrt(F.aggregate("mix", F.lit(0.0), lambda total, x: total + x["less"] * x["less"]))
    return (
        shares.groupBy("streamerId")
        .agg(mix.alias("mix"))
        .select("streamerId", F.col("mix.gameId").alias("games"), F.transform("mix", lambda x: -x["less"] / length).alias("weights"))
    )


def similar_creators(targets: DataFrame, shares: DataFrame, k: int = 5, part_bits: int = PART_BITS) -> DataFrame:
    """(creatorId, rank, other_creatorId, similarity): each creator's ``k`` closest others by cosine.

    ``targets`` has creatorId and streamerId, ``shares`` the streamers' category
    shares. Creators without shares are left out, as are others that share no
    category. Similarities are rounded to 12 places; ties go to the smaller id.
    """
    mix, near = ["games", "weights"], k + 1  # one more, as creators find themselves too
    members = stage(targets.select("creatorId", "streamerId").distinct().join(_mixes(shares), "streamerId").drop("streamerId"), "mixes")
    first = F.row_number().over(Window.partitionBy(*mix).orderBy("creatorId"))
    few = members.withColumn("at", first).where(F.col("at") <= near).groupBy(*mix).agg(F.sort_array(F.collect_list("creatorId")).alias("creators"))
    few = stage(few, "distinct-mixes")
    # Ranges differ a little in size, so they are planned to be three quarters full.
    ranges = few.count() * 4 // (3 << part_bits) + 1
    ordered = few.repartitionByRange(ranges, *mix).sortWithinPartitions(*mix).withColumn("id", F.monotonically_increasing_id())
    ordered = stage(ordered.withColumn("part", F.shiftright("id", part_bits)), "ordered-mixes")

    rows = F.sort_array(F.collect_list(F.struct("id", *mix, "creators")))
    parts = ordered.groupBy("part").agg(rows.alias("rows"))
    parts = stage(parts.select("part", F.col("rows.id").alias("ids"), *(f"rows.{name}" for name in (*mix, "creators"))), "mix-parts")
    count = parts.count()
    mine = parts.select(F.col("part").alias("part_a"), *(F.col(name).alias(f"{name}_a") for name in ("ids", *mix)))
    theirs = parts.select(F.col("part").alias("part_b"), *(F.col(name).alias(f"{name}_b") for name in (*mix, "creators")))
    alone = mine.repartition(max(count, 1), "part_a").join(theirs, F.col("part_a") == F.col("part_b"))
    inside = stage(_compare(alone.withColumn("least", F.transform("ids_a", lambda _: F.lit(0.0))), near), "close-in-part")

    reached = inside.groupBy("id").agg(F.count("*").alias("n"), F.min("similarity").alias("last"))
    least = F.when(F.col("n") == near, F.col("last")).otherwise(0.0)
    reached = reached.select(F.shiftright("id", part_bits).alias("part_a"), F.struct("id", least.alias("least")).alias("x"))
    # Every mix finds itself, so these lists match those of the ids.
    reached = reached.groupBy("part_a").agg(F.sort_array(F.collect_list("x"))["least"].alias("least"))
    pairs = _every_two(mine.join(reached, "part_a"), theirs, count)
    order = [F.desc("similarity"), F.asc("creatorId")]
    best = inside.unionByName(_compare(pairs, near)).withColumn("at", F.row_number().over(Window.partitionBy("id").orderBy(*order)))
    best = best.where(F.col("at") <= near).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("at", "creatorId", "similarity"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["creatorId"] != F.col("creatorId")), 1, k)
    return (
        members.join(ordered.select(*mix, "id"), mix)
        .join(best, "id")
        .select("creatorId", F.posexplode(others).alias("at", "other"))
        .select("creatorId", (F.col("at") + 1).alias("rank"), F.col("other.creatorId").alias("other_creatorId"), "other.similarity")
    )
