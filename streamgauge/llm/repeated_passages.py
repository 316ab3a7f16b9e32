"""Repeated passages by content-defined chunking.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash has
its top bits clear. The cut depends on the last 32 bytes only, so an insertion
moves the cuts near it and leaves all later chunks as they were: a passage that
two texts share falls into the same chunks wherever it stands. Chunks are
compared by digest.

Chunks are not aligned to the passage, so they only tell which documents may share
one: those with a long run of chunks that other documents have too. In these
documents every run of 50 words is compared, word by word through its hash, and a
passage is what such runs cover without a gap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgauge.sources.sinks import remove_run_folder, run_folder

GEAR = np.random.default_rng(1).integers(0, 2**32, 256, dtype=np.uint32)
#: Chunks have 16 to 128 bytes, 31 on average: 25 words of a shared passage of 51 then lie in whole chunks in 99 of 100 cases.
SHORTEST, LONGEST, CUT_BITS = 16, 128, 4
#: Candidate documents are marked in so many bits. Documents that share a bit are searched needlessly, which costs time only.
MARKS = 1 << 26
#: Has Spark delete a query's shuffle files once it ends, so that those of successive steps don't add up.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Word runs are compared in so many parts by their hash, one after another: only one part's shuffle files are on disk at a time.
PARTS = 4
#: An odd factor and its inverse, for rolling hashes modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of these bytes end."""
    rolled = GEAR[data]
    for width in (1, 2, 4, 8, 16):  # covers 2, 4, ... and at last 32 bytes
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    ends, start, size = [], 0, len(data)
    for cut in (np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist():
        while cut - start > LONGEST:
            start += LONGEST
            ends.append(start)
        if cut - start >= SHORTEST:
            start = cut
            ends.append(start)
    while size - start > LONGEST:
        start += LONGEST
        ends.append(start)
    return ends + [size] if size > start else ends


def text_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, place, n_words, digest) of every chunk of ``docs`` (doc_id, text).

    place counts the chunks of a text; a word belongs to the chunk in which it
    begins. Digests have 64 bits, since a passage takes several equal chunks in a
    row. Rows without a doc_id or a text have no chunks.
    """

    def cut(frames):
        for frame in frames:
            sizes, places, counts, digests = [], [], [], []
            for text in frame["text"]:
                data = text.encode("utf-8", "surrogatepass")
                codes = np.frombuffer(data, np.uint8)
                ends = chunk_ends(codes)
                blank = _blank(codes)
                words = np.append(0, np.cumsum(~blank & np.append(True, blank[:-1])))
                sizes.append(len(ends))
                places.append(np.arange(len(ends)))
                counts.append(np.diff(words[ends], prepend=0))
                digests += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
            if sizes:
                yield pd.DataFrame(
                    {
                        "doc_id": np.repeat(frame["doc_id"].to_numpy(), sizes),
                        "place": np.concatenate(places),
                        "n_words": np.concatenate(counts),
                        "digest": np.array(digests, np.uint64).view(np.int64),
                    }
                )

    return _full(docs).mapInPandas(cut, "doc_id long, place int, n_words int, digest long")


def _full(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text <> ''")


def _blank(codes: np.ndarray) -> np.ndarray:
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def _mark() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))


def word_runs(text: str, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (characters) and a hash of every run of ``length`` words; white space between words is ignored."""
    data = text.encode("utf-8", "surrogatepass")
    codes = np.frombuffer(data, np.uint8)
    blank = np.concatenate(([True], _blank(codes), [True]))
    starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    if len(starts) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    words = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], np.uint64)
    powers, back = (np.cumprod(np.append(np.uint64(1), np.full(len(words) - 1, x, np.uint64)), dtype=np.uint64) for x in (FACTOR, INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(words * powers, dtype=np.uint64))
    runs = (sums[length:] - sums[:-length]) * back[: len(words) - length + 1]
    chars = np.append(0, np.cumsum(codes & 0xC0 != 0x80))
    return chars[starts[: len(runs)]], chars[ends[length - 1 :]], runs.view(np.int64)


def _freeing_session(spark: SparkSession) -> SparkSession:
    """A session of its own that frees shuffle files, so that the setting touches no other query."""
    session = spark.newSession()
    session.conf.set(FREE_SHUFFLES, "true")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    return session


def _candidates(docs: DataFrame, least_words: int) -> np.ndarray:
    """Marks of the documents in which successive chunks that other documents have too hold ``least_words``."""
    spark = docs.sparkSession
    folder = run_folder(spark, "chunks")
    text_chunks(docs).write.parquet(folder)
    session = _freeing_session(spark)
    chunks = session.read.parquet(folder)
    seen = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
    # Written first: adaptive execution splits very frequent keys only in a join without an aggregation below it.
    shared = run_folder(spark, "shared-chunks")
    seen.where("first_doc_id < last_doc_id").select("digest").write.parquet(shared)
    again = chunks.join(session.read.parquet(shared), "digest").select("doc_id", "place", "n_words")
    island = F.col("place") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("place"))
    runs = again.withColumn("run", island).groupBy("doc_id", "run").agg(F.sum("n_words").alias("n_words"))
    marks = runs.where(F.col("n_words") >= least_words).select(_mark().alias("mark"))
    found = np.zeros((MARKS // 32768, 4096), np.uint8)
    parts = marks.groupBy(F.expr("mark div 32768").alias("part"))
    rows = parts.agg(F.expr("bitmap_construct_agg(mark % 32768)").alias("bits")).collect()
    remove_run_folder(spark, shared)
    remove_run_folder(spark, folder)
    for part, bits in rows:
        found[part] = np.frombuffer(bits, np.uint8)
    return found.reshape(-1)


def _met_before(runs: DataFrame) -> DataFrame:
    """The rows of ``runs`` whose words a document with a smaller doc_id has too, and the smallest such doc_id.

    They are staged: each part is compared and written before the next one begins.
    """
    spark = runs.sparkSession
    folder, found = run_folder(spark, "runs"), run_folder(spark, "met-runs")
    runs.write.parquet(folder)
    session = _freeing_session(spark)
    staged = session.read.parquet(folder)
    for number in range(PARTS):
        part = staged.where(F.pmod("words", F.lit(PARTS)) == number)
        seen = part.groupBy("words").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
        # Written first, as above.
        shared = run_folder(spark, "shared-runs")
        seen.where("first_doc_id < last_doc_id").drop("last_doc_id").write.parquet(shared)
        again = part.join(session.read.parquet(shared), "words").where("first_doc_id < doc_id").drop("words")
        again.write.mode("append").parquet(found)
        remove_run_folder(spark, shared)
    remove_run_folder(spark, folder)
    return spark.read.parquet(found)


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """(doc_id, start, end, n_words, first_doc_ids): passages that documents with a smaller doc_id have too.

    Every ``least_words`` successive words of a passage stand in such a document,
    and it ends where this ends; start and end count characters. ``first_doc_ids``
    are the smallest doc_ids that hold these runs of words. Documents are searched
    if whole chunks in a row that others have too hold half of ``least_words``.
    What repeats within one document only isn't reported.
    """
    marked = docs.sparkSession.sparkContext.broadcast(_candidates(docs, (least_words + 1) // 2))

    def search(frames):
        for frame in frames:
            mark = frame["mark"].to_numpy()
            frame = frame[(marked.value[mark >> 3] >> (mark & 7).astype(np.uint8)) & 1 == 1]
            found = [word_runs(text, least_words) for text in frame["text"]]
            if found:
                sizes = [len(runs) for _, _, runs in found]
                starts, ends, runs = (np.concatenate(x) for x in zip(*found, strict=True))
                # Tells texts with one doc_id apart.
                text_id = [xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1 for text in frame["text"]]
                yield pd.DataFrame(
                    {
                        "doc_id": np.repeat(frame["doc_id"].to_numpy(), sizes),
                        "text_id": np.repeat(np.array(text_id, np.int64), sizes),
                        "place": np.concatenate([np.arange(x) for x in sizes]),
                        "span": (starts << 32) | ends,
                        "words": runs,
                    }
                )

    runs = _full(docs).withColumn("mark", _mark()).mapInPandas(search, "doc_id long, text_id long, place int, span long, words long")
    # Successive places have the same distance from their rank.
    island = F.col("place") - F.dense_rank().over(Window.partitionBy("doc_id", "text_id").orderBy("place"))
    passages = _met_before(runs).withColumn("run", island).groupBy("doc_id", "text_id", "run").agg(
        F.shiftright(F.min("span"), 32).cast("int").alias("start"),
        F.max("span").bitwiseAND(0xFFFFFFFF).cast("int").alias("end"),
        (F.max("place") - F.min("place") + least_words).cast("long").alias("n_words"),
        F.sort_array(F.collect_set("first_doc_id")).alias("first_doc_ids"),
    )
    return passages.drop("text_id", "run")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``documents`` that earlier documents have too."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
