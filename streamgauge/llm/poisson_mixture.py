"""Mixing sources to target weights by Poisson replication.

Each source should fill a given share of the mixture. A document of a source
that has to be repeated r times on average appears k times, where k follows a
Poisson distribution with mean r: the distribution is inverted at a number
hashed from the seed and the document, so reruns and retried tasks agree and no
document waits for another. Copies are then shuffled over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.sources.sinks import materialize

#: Larger means are drawn as a sum of equal parts, so that exp(-mean) keeps its precision.
LARGEST_MEAN = 16.0
#: Up to this number of sources, their rates (under 1 KB each) are broadcast to the documents.
BROADCAST_SOURCES = 20_000


def source_sizes(docs: DataFrame) -> DataFrame:
    """(source, size): characters by source. A null text has none, and null is a source like any other."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))


def tempered_weights(sizes: DataFrame, power: float = 0.7) -> DataFrame:
    """(source, weight): sizes raised to ``power``; below 1, large sources give way to small ones."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """(source, rate): how often a document of each source has to appear on average.

    The mixture gets ``epochs`` times the characters of the corpus, shared out in
    proportion to ``weights`` (source, weight). Sources that have no positive
    weight get rate 0. Sources without any text get it too and take no share.
    """
    wanted = weights.groupBy("source").agg(F.sum("weight").alias("weight")).where("weight > 0").alias("w")
    weight = F.when(F.col("size") > 0, F.coalesce(F.col("w.weight").cast("double"), F.lit(0.0))).otherwise(0.0)
    same = F.col("s.source").eqNullSafe(F.col("w.source"))
    filled = materialize(sizes.alias("s").join(wanted, same, "left").select("s.source", "size", weight.alias("weight")))
    corpus, shares = filled.agg(F.sum("size"), F.sum("weight")).first()
    scale = epochs * corpus / shares if shares else 0.0
    return filled.select("source", F.when(F.col("weight") > 0, scale * F.col("weight") / F.col("size")).otherwise(0.0).alias("rate"))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 1) -> DataFrame:
    """``docs``, each as often as drawn for the rate of its source, in random order over all partitions.

    ``docs`` has doc_id, source and any other columns; ``rates`` is (source,
    rate). Rows with equal doc_id are drawn alike. Sources without a rate are
    left out.
    """
    rates = materialize(rates.where("rate > 0").select("source", *_inverse_parts()))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct("*").alias("doc"))
    found = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("source")))
    copies = found.select("doc", F.explode(F.sequence(F.lit(1), F.nullif(_drawn(seed), F.lit(0)))).alias("copy"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), "doc.doc_id", "copy")
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("doc.*")


def _inverse_parts() -> list[Column]:
    """parts: the number of equal parts of a rate; below: a part's cumulative Poisson probabilities."""
    parts = F.ceil(F.col("rate") / LARGEST_MEAN)
    mean = F.col("rate") / parts
    # Twelve deviations and twenty steps above the mean less than 1e-16 is left.
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    none = F.exp(-mean)
    start = F.struct(none.alias("term"), none.alias("total"), F.array(none).alias("below"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        total = state["total"] + term
        return F.struct(term.alias("term"), total.alias("total"), F.concat(state["below"], F.array(total)).alias("below"))

    below = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["below"])
    return [parts.cast("int").alias("parts"), below.alias("below")]


def _drawn(seed: int) -> Column:
    """Copies of a document: for each part, the number of cumulative probabilities up to a hashed number."""

    def part(total: Column, i: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("draw"), "doc.doc_id", i), 11)
        return total + F.size(F.filter("below", lambda p: p <= bits / float(2**53)))

    return F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), part)


def mix_sources(docs: DataFrame, power: float = 0.7, epochs: float = 1.0, seed: int = 1) -> DataFrame:
    """``docs`` mixed to tempered source weights, in random order; the columns stay the same."""
    sizes = materialize(source_sizes(docs))
    return replicate(docs, repetition_rates(sizes, tempered_weights(sizes, power), epochs), seed)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of ``documents`` with its sources mixed to their sizes to the power 0.7."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
