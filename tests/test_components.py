"""Connected components on hand-made graphs."""

from streamgauge.operators.components import connected_components


def components(spark, edges):
    return dict(connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(300)]
    assert components(spark, chain[::-1]) == dict.fromkeys(range(301), 0)


def test_stars_loops_and_nulls(spark):
    edges = [(5, 9), (9, 7), (3, 3), (None, 4), (20, 21), (21, 20), (30, 40), (50, 40), (50, 60)]
    expected = {5: 5, 7: 5, 9: 5, 20: 20, 21: 20, 30: 30, 40: 30, 50: 30, 60: 30}
    assert components(spark, edges) == expected


def test_no_edges(spark):
    assert components(spark, []) == {}
