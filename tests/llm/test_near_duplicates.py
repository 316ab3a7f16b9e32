"""Near-duplicate components against a brute-force version (all texts are made up for the tests)."""

import random

import pytest

from streamgauge.llm.near_duplicates import near_duplicates, one_of_each_group

SCHEMA = "doc_id long, text string, node string"


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text, _ in rows:
        words = (text or "").encode().lower().split()
        n = min(width, len(words)) or 1
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    label = {i: i for i in sets}
    changed = True
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    out = []
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.randint(20, 150))
        for copy in range(12):
            edited = list(words)
            for _ in range(copy % 6):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            out.append((len(out), " ".join(edited), "x"))
    odd = [None, "", " \n\t", "one", "ONE", "one two", "one two", "a " * 3000, "é É", "É é"]
    return out + [(1000 + i, text, None) for i, text in enumerate(odd)]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_components_equal_brute_force(spark, rows, width, percent):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width, percent).collect()}
    assert found == brute_force(rows, width, percent)


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "same text here", ""), (None, "same text here", ""), (3, "same text here", "")], SCHEMA)
    assert sorted(map(tuple, near_duplicates(docs, 3, 85).collect()), key=str) == [
        (3, 1, 3, True),
        (None, 1, None, True),
        (None, 1, None, True),
    ]


def test_one_row_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "b"), (3, "other", "c"), (4, None, "d")], SCHEMA)
    assert sorted(map(tuple, one_of_each_group(docs).collect())) == [(1, text, "a"), (3, "other", "c"), (4, None, "d")]
