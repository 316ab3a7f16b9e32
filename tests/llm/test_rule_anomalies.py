"""Rule counts against a plain count, and the forest's verdicts on held-out labels."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamgauge.llm.rule_anomalies import document_quality, judge, rule_counts
from streamgauge.llm.words import WordHashes

DOCS = "doc_id long, text string, anomaly string"
LABELS = "doc_id long, quality int"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    inside = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_counts_equal_plain_counts():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["a", "B ", "é", " ", "\n", "# ", "| x ", " ", "a b c d e f g h i\n"], k=rng.randint(0, 60)))
        assert rule_counts(text, WordHashes(cased=True)) == plain_counts(text), repr(text)


def test_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    tested = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = judge(docs, labels.where(~tested)).where("not base_failed").join(labels.where(tested), "doc_id")
    by = {r.quality: r.share for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert by[1] > 0.97
    assert by[0] < 0.25


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "a " * 50_000, None), (2, "", "y")], DOCS)
    for labels in ([], [(1, 1), (2, None), (None, 0)]):
        found = judge(docs, spark.createDataFrame(labels, LABELS)).collect()
        assert sorted((r.doc_id or 0, r.n_words, r.base_failed, r.kept) for r in found) == [
            (0, 50_000, True, False),
            (1, 0, True, False),
            (1, 0, True, False),
            (2, 0, True, False),
        ]


@pytest.mark.parametrize("quality", [0, 1])
def test_labels_of_one_kind_and_empty_documents(spark, quality):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(i, text, "") for i in range(5)], DOCS)
    labels = spark.createDataFrame([(i, quality) for i in range(5)], LABELS)
    assert judge(docs, labels).count() == 5
    assert judge(docs.limit(0), labels).count() == 0


def test_every_document_is_judged(spark, sf001):
    assert document_quality(spark, sf001).count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
