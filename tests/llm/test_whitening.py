"""Whitening against numpy's eigenvectors (all vectors are made up for the tests)."""

import math

import numpy as np
import pytest

from streamgauge.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<float>, n string"


def vectors(spark, rows, parts=3):
    return spark.createDataFrame([(i, None if row is None else [None if c is None else float(c) for c in row], "x") for i, row in rows], SCHEMA).repartition(parts)


def expected(rows, components):
    """vec_id -> (deviation, whitened by component), and the shares of the variance."""
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in row] for _, row in rows])
    sums, n = x.sum(0), len(x)
    away = x - sums / n
    variance, axes = np.linalg.eigh(away.T @ away / n)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    scores = away @ axes / np.sqrt(variance)
    return {i: (d, s) for (i, _), d, s in zip(rows, deviation, scores, strict=True)}, variance / np.trace(away.T @ away / n)


@pytest.mark.parametrize(("width", "components"), [(12, 8), (3, 3)])
def test_components_equal_eigenvectors(spark, width, components):
    rng = np.random.default_rng(width)
    made = rng.normal(size=(300, width)) * np.logspace(0, -1.5, width) @ np.linalg.qr(rng.normal(size=(width, width)))[0]
    rows = list(enumerate(made.tolist())) + [(900, made[0].tolist())]
    bad = [None, [], [None] * width, [math.nan] * width, [math.inf] + [0] * (width - 1), [1.0] * (width + 1)]
    found = whitened(vectors(spark, rows + [(1000 + i, row) for i, row in enumerate(bad)])).collect()
    scores, explained = expected(rows, components)
    assert len(found) == len(rows) * components
    sign = {row.component: np.sign(row.whitened * scores[0][1][row.component - 1]) for row in found if row.vec_id == 0}
    for row in found:
        deviation, expected_scores = scores[row.vec_id]
        assert (row.n, row.deviation) == (len(rows), deviation)
        assert row.whitened * sign[row.component] == pytest.approx(expected_scores[row.component - 1], abs=1e-8)
        assert row.explained == pytest.approx(explained[row.component - 1], rel=1e-9)
        assert row.identity_error < 1e-9


def test_dependent_dimensions_and_large_entries(spark):
    rng = np.random.default_rng(5)
    two = rng.integers(-50, 50, size=(40, 2))
    rows = [(i, [a, b, a + b, 7, 1e9]) for i, (a, b) in enumerate(two.tolist())]
    found = whitened(vectors(spark, rows)).collect()
    assert {row.component for row in found} == {1, 2}
    scores, explained = expected(rows, 2)
    assert all(row.identity_error < 1e-6 and row.deviation == scores[row.vec_id][0] for row in found)
    assert {row.component: row.explained for row in found} == pytest.approx(dict(enumerate(explained, 1)))


def test_tables_without_variance_have_no_components(spark):
    assert whitened(vectors(spark, [], 1)).count() == 0
    assert whitened(vectors(spark, [(1, [1, 2])], 1)).count() == 0
    assert whitened(vectors(spark, [(1, [1, 2]), (2, [1, 2]), (None, None)], 1)).count() == 0
