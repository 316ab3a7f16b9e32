"""Follower counts are read from valid JSON only (all bodies are made up for the tests)."""

import pytest

from streamgauge.functions.core import follower_count, follower_count_problem

CASES = {
    '{"total": 12}': (12, None),
    '{"total": "0012"}': (12, None),
    ' {"total": 12, "x": [1, {}]} ': (12, None),
    None: (0, "null_body"),
    "": (0, "invalid_json"),
    '{"total": 12} trailing': (0, "invalid_json"),
    '{"total": 12}}': (0, "invalid_json"),
    '{"total": 12}]': (0, "invalid_json"),
    '{"total": 12}] trailing': (0, "invalid_json"),
    '{"total": 12, "a": 1, "a": 2}': (12, None),
    '{"total": 12, "a": [1, {"b": "]"}': (0, "invalid_json"),
    '{"total": 12, "a": NaN}': (0, "invalid_json"),
    '{"total": 12} "x"': (0, "invalid_json"),
    "[]": (0, "missing_count"),
    '{"total": 12}, {"total": 13}': (0, "invalid_json"),
    "{'total': 12}": (0, "invalid_json"),
    "{}": (0, "missing_count"),
    '{"total": null}': (0, "missing_count"),
    '{"total": "12\\n"}': (0, "bad_count"),
    '{"total": -1}': (0, "bad_count"),
    '{"total": 12.0}': (0, "bad_count"),
}


@pytest.mark.parametrize("body", CASES)
def test_count_and_reason(spark, body):
    row = spark.createDataFrame([(body,)], "body string").select(
        follower_count("body", "$.total").alias("n"), follower_count_problem("body", "$.total").alias("why")
    )
    assert tuple(row.first()) == CASES[body]
