"""Near-duplicate documents by MinHash with tensored banding.

A table key normally costs minhashes of its own. Here two small collections of
``t`` minhash pairs are computed, and every pair of them (one from each) forms a
key: t * t tables from 4 * t minhashes. Two documents meet in some table when
they agree somewhere in both collections; ``t`` follows from the similarity, so
that a linked pair is missed with a probability below ``MISSED``.

No bucket is expanded into all its pairs. Documents with equal shingle sets are
one node. In each bucket all nodes are compared with one pivot, the node that
meets most others, and what that links is joined into components. Nodes that
share a bucket and still lie in different components are then searched by their
rarest shingles: two similar sets must share one early in that order, while a
variant with too many changes of its own has only these there. Every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.llm.words import WordHashes, mix, shingle_set
from streamgauge.operators.components import connected_components
from streamgauge.sources.sinks import stage

#: Bound on the chance that a linked pair meets in no table.
MISSED = 1e-5
#: Counters by which shingles are ordered; shingles that share one count as equally rare.
RARITY_SLOTS = 1 << 18


def collection_size(percent: int) -> int:
    """Minhash pairs that each of the two collections needs for links of ``percent`` similarity."""
    agree = min(0.9999, (percent / 100) ** 2)
    return math.ceil(math.log(MISSED / 2) / math.log(1 - agree))


def least_agreeing(percent: int) -> int:
    """Minhashes in which a linked pair agrees at least: 4.5 deviations below the mean."""
    hashes, s = 4 * collection_size(percent), percent / 100
    return max(1, math.floor(hashes * s - 4.5 * math.sqrt(hashes * s * (1 - s))))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``shingle_words``-word shingles
    have ``100 * intersection >= percent * union``. ``component_id`` is the
    smallest doc_id reachable over links, and ``kept`` marks the document that
    bears it. A text with fewer words counts as one shingle. Texts that are null
    or have no words, and rows without a doc_id, are linked with nothing and
    kept. Repeated rows are copies of each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stage(_sketches(docs, shingle_words, percent), "sketches")
    linkable = sketched.where("node is not null and doc_id is not null")
    nodes = stage(
        linkable.groupBy("node").agg(
            F.min("doc_id").alias("doc_id"),
            F.first("signature").alias("signature"),
        ),
        "nodes",
    )
    members = stage(_shared_buckets(nodes, collection_size(percent)), "buckets")
    sets = stage(_full_sets(docs, nodes.join(members, "node", "left_semi"), shingle_words), "shingle-sets")

    to_pivot = members.join(_pivots(members), "key").where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    links = _confirmed(_agreeing(to_pivot.distinct(), nodes, percent), sets, percent)
    found = stage(connected_components(links.toDF("src", "dst")), "components")
    late = _confirmed(_across(members, found, sets, percent), sets, percent)
    roots = connected_components(found.toDF("src", "dst").unionByName(late.toDF("src", "dst")))

    rooted = sketched.join(roots, "node", "left").withColumn("root", F.coalesce("component", "node"))
    lowest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    placed = rooted.join(lowest, "root", "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id"))
    )
    return placed.select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept")
    )


def _sketches(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, node, signature); node is a digest of the shingle set, null if that is empty."""
    salts = mix(np.arange(1, 4 * collection_size(percent) + 1, dtype=np.uint64))

    def sketch(frames):
        words = WordHashes()
        for frame in frames:
            sets = [shingle_set(words.of(text), shingle_words) for text in frame["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"].astype("Int64"),
                    "n_shingles": [len(s) for s in sets],
                    "node": [_digest(s) if len(s) else None for s in sets],
                    "signature": [_minhashes(s, salts) if len(s) else None for s in sets],
                }
            )

    return docs.mapInPandas(sketch, "doc_id long, n_shingles long, node binary, signature array<int>")


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _minhashes(shingles: np.ndarray, salts: np.ndarray) -> np.ndarray:
    lowest = np.array([((shingles ^ salt) * (salt | np.uint64(1))).min() for salt in salts], np.uint64)
    return mix(lowest).astype(np.uint32).view(np.int32)


def _shared_buckets(nodes: DataFrame, t: int) -> DataFrame:
    """(key, node, size) for every table bucket with two or more nodes.

    Nodes that meet in a table agree in a key of each collection. So the keys of the
    collections are looked at first, and only those that several nodes have are
    combined to table keys.
    """

    def collection(number: int) -> Column:
        at, first = F.col("signature"), 2 * t * number
        keys = (F.xxhash64(F.lit(first // 2 + i), at[first + 2 * i], at[first + 2 * i + 1]) for i in range(t))
        return F.array(*(F.struct(F.lit(number).alias("collection"), key.alias("part")) for key in keys))

    parts = nodes.select("node", F.inline(F.concat(collection(0), collection(1))))
    met = parts.groupBy("part").agg(F.count("*").alias("nodes")).where("nodes > 1").select("part")
    sides = [F.collect_list(F.when(F.col("collection") == number, F.col("part"))).alias(f"side{number}") for number in (0, 1)]
    agreeing = stage(parts.join(met, "part").groupBy("node").agg(*sides), "agreeing")
    tables = F.transform("side0", lambda x: F.transform("side1", lambda y: F.xxhash64(x, y)))
    keyed = agreeing.select(F.explode(F.flatten(tables)).alias("key"), "node")
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return keyed.join(shared, "key")


def _pivots(members: DataFrame) -> DataFrame:
    """(key, pivot): in each bucket the node that meets most others over all buckets."""
    meets = members.groupBy("node").agg(F.sum("size").alias("meets"))
    ranked = members.join(meets, "node").groupBy("key").agg(F.max(F.struct("meets", "node")).alias("top"))
    return ranked.select("key", F.col("top.node").alias("pivot"))


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) for the wanted nodes, read again from one document of each."""

    def sets(frames):
        words = WordHashes()
        for frame in frames:
            found = [shingle_set(words.of(text), shingle_words) for text in frame["text"]]
            yield pd.DataFrame({"node": [_digest(s) for s in found], "shingles": [s.view(np.int64) for s in found]})

    texts = docs.join(wanted.select("doc_id"), "doc_id", "left_semi")
    # A doc_id that several rows bear can bring the same set twice, or sets that nobody asked for.
    return texts.mapInPandas(sets, "node binary, shingles array<long>").dropDuplicates(["node"])


def _agreeing(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose signatures agree as often as those of linked pairs do."""
    a = nodes.select(F.col("node").alias("a"), F.col("signature").alias("a_signature"))
    b = nodes.select(F.col("node").alias("b"), F.col("signature").alias("b_signature"))
    agree = F.size(F.array_intersect("a_signature", "b_signature")) >= least_agreeing(percent)
    return pairs.join(a, "a").join(b, "b").where(agree).select("a", "b")


def _across(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in different components that may still be similar enough.

    Searched are the nodes of buckets with several components. All shingles have
    one order, the rarest first. If two sets are similar enough, the first one
    they share comes so early in both that enough others can follow.
    """
    placed = members.join(found, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    wanted = placed.join(mixed.select("key"), "key", "left_semi").select("node", "component").distinct()
    searched = stage(sets.join(wanted, "node"), "searched")

    slot = F.col("shingle").bitwiseAND(RARITY_SLOTS - 1).alias("slot")
    counts = searched.select(F.explode("shingles").alias("shingle")).groupBy(slot).count().toPandas()
    common = np.zeros(RARITY_SLOTS, np.int64)
    common[counts["slot"].to_numpy(np.int64)] = counts["count"].to_numpy()

    def rarest(frames):
        for frame in frames:
            for node, shingles, component in zip(frame["node"], frame["shingles"], frame["component"], strict=True):
                size = len(shingles)
                first = np.lexsort((shingles, common[shingles & (RARITY_SLOTS - 1)]))[: size - -(-percent * size // 100) + 1]
                yield pd.DataFrame(
                    {"shingle": shingles[first], "node": node, "component": component, "size": size, "after": size - np.arange(len(first))}
                )

    early = stage(searched.select("node", "shingles", "component").mapInPandas(
        rarest, "shingle long, node binary, component binary, size long, after long"
    ), "rarest")
    a, b = early.alias("a"), early.alias("b")
    may_link = (
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.component") < F.col("b.component"))
        & ((100 + percent) * F.least("a.after", "b.after") >= percent * (F.col("a.size") + F.col("b.size")))
    )
    return a.join(b, may_link).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough by their full shingle sets."""
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    shared = both.withColumn("shared", F.size(F.array_intersect("a_set", "b_set")))
    union = F.size("a_set") + F.size("b_set") - F.col("shared")
    return stage(shared.where(100 * F.col("shared") >= percent * union).select("a", "b"), "links")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents``: links at 85 % of their 3-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, percent=85)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: one row of each group stays, with all its columns.

    Of rows with equal doc_id and text, one stays. Rows without a doc_id all stay.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
