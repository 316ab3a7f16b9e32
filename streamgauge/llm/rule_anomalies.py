"""Quality rules with an isolation forest over their statistics.

A few plain counts describe each text. Fixed rules reject the clear cases. For
the rest, random splits over the statistics isolate unusual documents after
few steps: the shorter a document's mean path through the trees, the more
anomalous it is. How short is too short is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.llm.words import WordHashes, run_hashes

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_counts(text: str | None, words: WordHashes) -> tuple[int, ...]:
    """The counts named in COUNTS over the whole text (all 0 for a null text).

    n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words counts the words inside 8-word windows that the text holds
    at least twice.
    """
    if not text:
        return (0,) * len(COUNTS)
    found = words.of(text)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = run_hashes(found, range(WINDOW))
    inside = np.zeros(len(found) + 1, np.int64)
    ordered = np.sort(windows)
    if (ordered[1:] == ordered[:-1]).any():
        _, at, seen = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(seen[at] > 1)
        np.add.at(inside, starts, 1)
        np.add.at(inside, starts + WINDOW, -1)
    return (
        len(found),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        int((np.cumsum(inside) > 0).sum()),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """Share of symbols and mean word length, one row per text.

    Neither depends on a text's length. Repeats are left to the fixed rules:
    a clean text with one repeated line would look as unusual as junk.
    """
    n_words, word_chars, n_symbols = counts.T[:3].astype(np.float64)
    return np.stack([n_symbols / np.maximum(word_chars, 1), word_chars / np.maximum(n_words, 1)], axis=1)


class IsolationForest:
    """Trees of random splits; each sees ``sample`` of the given rows."""

    def __init__(self, rows: np.ndarray, trees: int = 200, sample: int = 64, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.sample = min(sample, len(rows))
        self.trees = [self._grow(rows[rng.choice(len(rows), self.sample, replace=False)], rng) for _ in range(trees)]

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Arrays by node: feature (-1 in a leaf), cut, left child (the right one follows), path length."""
        nodes, waiting = [[-1, 0.0, 0, 0.0]], [(0, rows, 0)]
        for at, inside, depth in waiting:
            varied = np.flatnonzero(np.ptp(inside, axis=0)) if len(inside) > 1 else []
            if len(varied) == 0 or depth >= np.log2(self.sample):
                nodes[at][3] = depth + _mean_path(len(inside))
                continue
            feature = rng.choice(varied)
            cut = rng.uniform(inside[:, feature].min(), inside[:, feature].max())
            below = inside[:, feature] <= cut
            nodes[at][:3] = feature, cut, len(nodes)
            waiting += [(len(nodes), inside[below], depth + 1), (len(nodes) + 1, inside[~below], depth + 1)]
            nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
        feature, cut, left, path = zip(*nodes, strict=True)
        return np.array(feature), np.array(cut), np.array(left), np.array(path)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1: near 1 if few splits isolate it."""
        total = np.zeros(len(rows))
        for feature, cut, left, path in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := feature[at] >= 0).any():
                here = at[inner]
                at[inner] = left[here] + (rows[inner, feature[here]] > cut[here])
            total += path[at]
        return 2.0 ** (-total / max(1, len(self.trees)) / max(_mean_path(self.sample), 1.0))


def _mean_path(n: int) -> float:
    """Mean steps of an unsuccessful search in a random binary tree of n rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 1 else 0.0


def least_anomaly(scores: np.ndarray, good: np.ndarray, good_loss: float = 0.005) -> float:
    """The score from which documents are rejected.

    It rejects as many bad labelled rows as it can while it loses at most the
    share ``good_loss`` of the good ones, and lies halfway to the next lower
    score. Without bad rows above that bound nothing is rejected.
    """
    allowed = np.sort(scores[good])[::-1]
    bound = allowed[int(good_loss * len(allowed))] if len(allowed) else 0.0
    caught = scores[~good & (scores > bound)]
    return float((caught.min() + scores[scores < caught.min()].max(initial=bound)) / 2) if len(caught) else np.inf


def describe(forest: IsolationForest | None = None) -> Callable[[Column], Column]:
    """A function of a text column: struct of the counts and the anomaly (0 without a forest)."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS) + ", anomaly double")
    def described(texts: pd.Series) -> pd.DataFrame:
        words = WordHashes(cased=True)
        counts = np.array([rule_counts(text, words) for text in texts], np.int64).reshape(-1, len(COUNTS))
        anomaly = forest.score(features(counts)) if forest else np.zeros(len(counts))
        return pd.DataFrame(counts, columns=COUNTS).assign(anomaly=anomaly)

    return described


def judge(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000) -> DataFrame:
    """(doc_id, the counts, base_failed, anomaly, kept) for each row of ``docs`` (doc_id, text).

    ``base_failed`` marks fewer than 20 words, or more than 30 % of them in
    repeated windows. Other documents are kept unless their anomaly is too high.
    Forest and threshold are fitted on at most ``labelled_rows`` labelled
    documents that pass the fixed rules, chosen by a hash of their doc_id;
    ``labels`` has doc_id and quality (0 or 1, the lower one counts). Without
    labels only the fixed rules decide.
    """
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    taught = texts.select("good", describe()(F.col("text")).alias("x")).select("good", "x.*").toPandas()
    # Filtered here, since a filter in the plan would count every text a second time.
    rows = taught.query("n_words >= 20 and 100 * n_repeat_words <= 30 * n_words").sort_values(["good", *COUNTS])

    forest, bound = None, np.inf
    if len(rows):
        facts = features(rows[[*COUNTS]].to_numpy())
        forest = IsolationForest(facts)
        bound = least_anomaly(forest.score(facts), rows["good"].to_numpy() == 1)
    found = docs.select("doc_id", describe(forest)(F.col("text")).alias("x")).select("doc_id", "x.*")
    found = found.withColumn("base_failed", base_failed)
    return found.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < F.lit(float(bound))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict for every document, with thresholds from ``labels``."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return judge(docs, labels).select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")
