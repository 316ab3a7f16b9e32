"""Benchmark decontamination with spaced seeds.

A spaced seed hashes only some of the words in a short window, at the same
places each time. A changed word spoils a hit only where the seed looks, so with
a few different seeds a leaked passage is found although words were replaced.
Hashes of the benchmark and of the documents are joined, and around each hit the
aligned words are compared to confirm the leak.

Few documents hold any of the benchmark's hashes. A bitmap of these, of bounded
size, lets each task drop the rest at once; only what passes takes part in joins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from streamgauge.llm.words import WordHashes, run_hashes
from streamgauge.sources.sinks import stage

#: Places of the words that count: 8 of 13, so that two words in ten may differ.
SEEDS = ((0, 1, 3, 4, 7, 9, 10, 12), (0, 2, 3, 5, 6, 9, 11, 12), (0, 1, 2, 5, 7, 8, 11, 12), (0, 3, 4, 5, 8, 10, 11, 12))
SPAN = 13
#: Shorter items are found by their first words and have to agree in every word.
LEAST = 5
#: Words in which a passage is compared with the benchmark, and the share of them that has to agree.
COMPARED, AGREEING = 20, 0.75
#: Bits for each hash in the bitmap, and its largest size (64 MB).
BITS_EACH, MOST_BITS = 1024, 1 << 29


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """One row for each seed with its hash at every start; no columns for fewer than 13 words."""
    return np.stack([run_hashes(words, seed) ^ np.uint64(i * 0x9E3779B97F4A7C15 % 2**64) for i, seed in enumerate(SEEDS)])


def first_words(words: np.ndarray) -> np.ndarray:
    """A hash of LEAST successive words at every start."""
    return run_hashes(words, range(LEAST)) ^ np.uint64(len(SEEDS) * 0x9E3779B97F4A7C15 % 2**64)


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """(item_id, words): the hashes of the words of each item (item_id, text)."""

    def hashed(frames):
        words = WordHashes()
        for frame in frames:
            yield pd.DataFrame({"item_id": frame["item_id"], "words": [words.of(x).view(np.int64) for x in frame["text"]]})

    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
    return rows.mapInPandas(hashed, "item_id long, words array<long>")


def benchmark_seeds(items: DataFrame) -> DataFrame:
    """(hash, item_id, item_at) for every seed at every start in every item, and for the first words of short items."""

    def spread(frames):
        for frame in frames:
            for item_id, words in zip(frame["item_id"], frame["words"], strict=True):
                words = np.asarray(words, np.int64).view(np.uint64)
                found = seed_hashes(words) if len(words) >= SPAN else first_words(words)[None, :1]
                at = np.tile(np.arange(found.shape[1]), len(found))
                yield pd.DataFrame({"hash": found.ravel().view(np.int64), "item_id": item_id, "item_at": at})

    return items.mapInPandas(spread, "hash long, item_id long, item_at int")


def bitmap(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the hashes with two bits each, as 64-bit words."""
    count = max(1, seeds.count())
    bits = min(MOST_BITS, 1 << (BITS_EACH * count - 1).bit_length())
    place = F.explode(F.array(*(F.shiftrightunsigned("hash", by).bitwiseAND(bits - 1) for by in (0, 32)))).alias("place")
    words = seeds.select(place).groupBy(F.shiftright("place", 6).alias("word"))
    filled = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits")).toPandas()
    table = np.zeros(bits // 64, np.uint64)
    table[filled["word"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return table


def _may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(hashes.shape, bool)
    for by in (0, 32):
        place = (hashes >> np.uint64(by)) & np.uint64(64 * len(table) - 1)
        found &= (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    return found


def suspicious_regions(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """(doc_id, region, words, hits): stretches of text around hashes that the benchmark may hold.

    ``region`` is a digest of the words, so that copies are compared once.
    """

    def search(frames):
        words = WordHashes()
        for frame in frames:
            out = []
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"], strict=True):
                found = words.of(text)
                starts, values = [], []
                for hashes in (*seed_hashes(found), first_words(found)):
                    at = np.flatnonzero(_may_hold(table, hashes))
                    starts.append(at)
                    values.append(hashes[at])
                starts, values = np.concatenate(starts), np.concatenate(values)
                near = np.unique(starts)
                for group in np.split(near, np.flatnonzero(np.diff(near) > COMPARED) + 1) if len(near) else ():
                    first, last = max(0, group[0] - COMPARED), group[-1] + SPAN + COMPARED
                    own = (starts >= group[0]) & (starts <= group[-1])
                    hits = zip(values[own].view(np.int64).tolist(), (starts[own] - first).tolist(), strict=True)
                    part = found[first:last]
                    region = xxhash.xxh3_128_digest(part.tobytes())
                    out.append((doc_id, region, part.view(np.int64), [{"hash": h, "at": at} for h, at in hits]))
            yield pd.DataFrame(out, columns=["doc_id", "region", "words", "hits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text <> ''")
    return rows.mapInPandas(search, "doc_id long, region binary, words array<long>, hits array<struct<hash: long, at: int>>")


@F.pandas_udf(IntegerType())
def _agreeing_words(passages: pd.Series, items: pd.Series, offsets: pd.Series) -> pd.Series:
    """Words that agree in the best stretch of COMPARED words (or the whole item), with the item at the offset."""
    best = []
    for passage, item, offset in zip(passages, items, offsets, strict=True):
        first, last = max(0, offset), min(len(passage), offset + len(item))
        same = np.append(0, np.cumsum(passage[first:last] == item[first - offset : last - offset]))
        width = min(COMPARED, len(same) - 1)
        best.append(int((same[width:] - same[: len(same) - width]).max()))
    return pd.Series(best, dtype="int32")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_agreeing): documents that hold a passage of a benchmark item.

    A passage counts if, in a stretch of 20 aligned words (or a whole item of 13
    to 19), three quarters agree. Of an item with 5 to 12 words every word has to
    agree. Items of fewer than 5 words stand in clean texts too and are not
    searched for. Repeated rows give one result. Rows
    without a doc_id appear with a null one.
    """
    items = stage(benchmark_words(benchmark), "benchmark-words")
    seeds = stage(benchmark_seeds(items), "benchmark-seeds")
    found = stage(suspicious_regions(docs, bitmap(seeds)), "regions")
    regions = found.dropDuplicates(["region"])
    hits = regions.select("region", F.explode("hits").alias("hit")).select("region", "hit.*")
    offset = (F.col("at") - F.col("item_at")).alias("offset")
    aligned = hits.join(seeds, "hash").select("region", "item_id", offset).distinct()
    compared = aligned.join(regions.select("region", "words"), "region").join(items.withColumnRenamed("words", "item"), "item_id")
    agreeing = _agreeing_words("words", "item", "offset")
    size = F.size("item")
    needed = F.when(size < SPAN, size).otherwise(F.ceil(AGREEING * F.least(F.lit(COMPARED), size)))
    sure = compared.select("region", "item_id", agreeing.alias("n_agreeing"), needed.alias("needed")).where("n_agreeing >= needed")
    sure = sure.groupBy("region", "item_id").agg(F.max("n_agreeing").alias("n_agreeing"))
    return found.select("doc_id", "region").join(sure, "region").groupBy("doc_id", "item_id").agg(F.max("n_agreeing").alias("n_agreeing"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of ``benchmark``."""
    return leaks(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows without a doc_id stay."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
