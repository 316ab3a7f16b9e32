"""Quality classifier with hierarchical empirical Bayes over sites.

A linear classifier over the tokens of a text gives each document evidence of its
own. Documents of one site tend to be alike, so the evidence is combined with
what the rest of the site says, first for the host, then for each path within
it. A site's share of good documents is shrunk toward that of its parent, and
the more so the fewer documents it has; how much follows from how far sites of
that level differ in the whole corpus.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from streamgauge.sources.sinks import stage

BUCKETS = 1 << 18
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")


class TokenBuckets(dict):
    """The buckets of the tokens (letters, digits or symbols in a row) of each word seen by this task."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 500_000:
            self.clear()
        tokens = (token.encode("utf-8", "surrogatepass") for token in TOKEN.findall(word))
        self[word] = buckets = tuple(16 + xxhash.xxh3_64_intdigest(token) % (BUCKETS - 16) for token in tokens)
        return buckets

    def of(self, text: str | None) -> np.ndarray:
        """Distinct buckets of the whole text's tokens, and one that tells how often its words repeat."""
        words = (text or "").lower().split()
        distinct = set(words)
        repeats = min(15, int(2 * np.log2(max(1, len(words)) / max(1, len(distinct)))))
        return np.array([repeats, *set().union(*map(self.__getitem__, distinct))])


def fit_classifier(documents: list[np.ndarray], good: np.ndarray, epochs: int = 10, least_deviations: float = 4.0) -> np.ndarray:
    """Weights by bucket, the last one a constant: logistic regression by AdaGrad, both classes weighing the same.

    Only buckets count whose share of good documents is ``least_deviations``
    away from that of the whole sample; all others keep weight 0.
    """
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-2)
    share = min(max(good.mean(), 1e-3), 1 - 1e-3)
    every, of_good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for found, is_good in zip(documents, good, strict=True):
        every[found] += 1
        of_good[found] += is_good
    telling = np.abs(of_good - share * every) >= least_deviations * np.sqrt(np.maximum(every, 1) * share * (1 - share))
    documents = [np.append(found[telling[found]], BUCKETS) for found in documents]
    balance = np.where(good, 0.5 / share, 0.5 / (1 - share))
    rng = np.random.default_rng(3)
    for _ in range(epochs):
        for i in rng.permutation(len(documents)):
            at = documents[i]
            step = balance[i] * (good[i] - _sigmoid(weights[at].sum()))
            squares[at] += step * step
            weights[at] += 0.05 * step / np.sqrt(squares[at])
    return weights


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def evidence(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000) -> Column:
    """The classifier's log odds, over the text column, that a document is good.

    A label (doc_id, quality, toxic) is good with quality 1 and toxic not 1. At
    most ``labelled_rows`` of them teach, chosen by a hash of their doc_id.
    Without labels all log odds are 0.
    """
    good = F.min((F.col("quality") == 1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("good")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(good)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)

    def read(frames):
        buckets = TokenBuckets()
        for frame in frames:
            yield pd.DataFrame({"good": frame["good"], "found": [buckets.of(text) for text in frame["text"]]})

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
    rows = texts.mapInPandas(read, "good boolean, found array<int>").toPandas()
    if rows.empty:
        return F.lit(0.0)
    weights = fit_classifier([np.asarray(found) for found in rows["found"]], rows["good"].to_numpy(bool)).astype(np.float32)

    @F.pandas_udf(DoubleType())
    def log_odds(texts: pd.Series) -> pd.Series:
        buckets = TokenBuckets()
        return pd.Series([float(weights[-1] + weights[buckets.of(text)].sum()) for text in texts], dtype="float64")

    return log_odds(F.col("text"))


def _log_odds(share: Column) -> Column:
    share = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))
    return F.log(share / (1 - share))


def site_shares(scored: DataFrame, site: str) -> DataFrame:
    """(site, n, total, above, strength): what shrinks the share of good documents of each site.

    ``scored`` has (site, above, p), where ``above`` is the share of the site's
    parent. It weighs as much as ``strength`` documents: few if sites differ more
    than chance explains, many if they don't.
    """
    sites = scored.groupBy(site, "above").agg(F.count("*").alias("n"), F.sum("p").alias("total"))
    chance = F.col("above") * (1 - F.col("above"))
    apart = F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - F.col("above"), 2) - chance) / F.sum("n")
    within, between = sites.agg(F.sum(F.col("n") * chance) / F.sum("n"), apart).first()
    strength = min(1e4, max(1.0, within / between)) if between and between > 0 else 1e4
    return sites.withColumn("strength", F.lit(float(strength)))


def classify(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...], labelled_rows: int = 20_000) -> DataFrame:
    """(doc_id, evidence, site_share, score, kept) for each row of ``docs`` (doc_id, text and the levels).

    ``levels`` names the columns of a document's host and of the path within it,
    from wide to narrow; null is a value like any other. ``site_share`` is the
    posterior share of good documents on its narrowest site, the document itself
    left out. ``score`` is the probability from both, and documents of at least
    one half are kept. Null and empty texts have only their site's evidence and
    the classifier's constant.
    """
    sites = [F.struct(*(F.col(x) for x in levels[:k])).alias(f"site{k}") for k in range(1, len(levels) + 1)]
    rows = docs.select("doc_id", *sites, evidence(docs, labels, labelled_rows).alias("evidence"))
    scored = stage(rows.withColumn("p", 1 / (1 + F.exp(-F.col("evidence")))), "evidence")
    overall = scored.agg(F.coalesce(F.avg("p"), F.lit(0.5))).first()[0]
    placed = scored.withColumn("above", F.lit(overall))
    for k in range(1, len(levels) + 1):
        shares = stage(site_shares(placed, f"site{k}"), "site-shares")
        posterior = (F.col("total") + F.col("strength") * F.col("above")) / (F.col("n") + F.col("strength"))
        placed = scored.join(shares.select(f"site{k}", posterior.alias("above")), f"site{k}")
    rest = F.col("total") - F.col("p") + F.col("strength") * F.col("above")
    found = scored.join(shares, f"site{len(levels)}").withColumn("site_share", rest / (F.col("n") - 1 + F.col("strength")))
    odds = F.col("evidence") + _log_odds(F.col("site_share")) - _log_odds(F.lit(overall))
    return found.select("doc_id", "evidence", "site_share", (1 / (1 + F.exp(-odds))).alias("score"), (odds >= 0).alias("kept"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and, within it, its language."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return classify(docs, labels, ("source", "lang"))
