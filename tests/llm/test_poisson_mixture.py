"""Poisson replication: rates, the drawn distribution and odd rows."""

import math
from collections import Counter

import pytest

from streamgauge.llm.poisson_mixture import mix_sources, repetition_rates, replicate, source_sizes

SCHEMA = "doc_id long, text string, source string, rate double, copy string"


@pytest.mark.parametrize("rate", [0.3, 2.5, 40.0])
def test_counts_follow_the_poisson_distribution(spark, rate):
    n = 20_000
    docs = spark.range(n).selectExpr("id as doc_id", "'x' as source")
    rates = spark.createDataFrame([("x", rate)], "source string, rate double")
    seen = Counter(r.doc_id for r in replicate(docs, rates).collect())
    counts = Counter(seen.values())
    counts[0] = n - len(seen)
    assert abs(sum(seen.values()) / n - rate) < 5 * math.sqrt(rate / n)
    for k in range(int(rate + 4 * math.sqrt(rate)) + 2):
        p = math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        assert abs(counts[k] / n - p) < 5 * math.sqrt(p / n) + 1e-3


def test_rates_fill_the_target_weights(spark):
    rows = [(i, "ab" * 5, "big", 0.0, "") for i in range(90)] + [(i, "abcde", None, 0.0, "") for i in range(20)]
    sizes = source_sizes(spark.createDataFrame([*rows, (1, None, "empty", 0.0, ""), (2, "abc", "unwanted", 0.0, "")], SCHEMA))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("empty", 5.0), ("absent", 9.0)], "source string, weight double")
    found = dict(repetition_rates(sizes, weights, epochs=2.0).collect())
    total = 2 * (900 + 100 + 3)
    assert found == pytest.approx({"big": total / 4 / 900, None: total * 3 / 4 / 100, "empty": 0.0, "unwanted": 0.0})


def test_copies_are_whole_rows_repeatable_and_shuffled(spark):
    rows = [(i, f"text {i}", f"s{i % 3}" if i % 4 else None, None, "kept") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, "s1", 1.0, None), rows[0]], SCHEMA)
    first, again = (mix_sources(d).collect() for d in (docs, docs.repartition(3)))
    assert sorted(first, key=str) == sorted(again, key=str)
    assert set(map(tuple, first)) <= {*rows, (None, None, "s1", 1.0, None)}
    ids = [r.doc_id or 0 for r in first]
    rising = sum(a < b for a, b in zip(ids, ids[1:], strict=False)) / len(ids)
    assert 0.45 < rising < 0.55


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
