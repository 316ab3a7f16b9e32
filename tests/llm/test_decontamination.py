"""Spaced-seed search for benchmark passages (all texts are made up for the tests)."""

import random

from streamgauge.llm.decontamination import leaks, without_leaks

DOCS = "doc_id long, text string, words string"
ITEMS = "item_id long, text string"
RNG = random.Random(8)
VOCABULARY = [f"w{i}" for i in range(500)]


def text(n):
    return RNG.choices(VOCABULARY, k=n)


def changed(words, share):
    return [RNG.choice(VOCABULARY) if RNG.random() < share else word for word in words]


def test_whole_partial_and_changed_passages(spark):
    items = [(i, text(RNG.randint(14, 60))) for i in range(40)]
    docs, expected = [], set()
    for i, item in items:
        for share in (0.0, 0.08):
            passage = item if share == 0 or len(item) > 30 else item[:]
            docs.append((len(docs), text(200) + changed(passage, share if len(item) > 30 else 0) + text(100)))
            expected.add((docs[-1][0], i))
    docs += [(1000 + i, text(400)) for i in range(100)]
    docs.append((2000, [w.upper() for w in items[0][1]]))
    expected.add((2000, 0))
    rows = [(i, " ".join(words), None) for i, words in docs]
    found = leaks(spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame([(i, " ".join(w)) for i, w in items], ITEMS))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_odd_rows_and_empty_tables(spark):
    item = " ".join(text(30))
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, ""), (None, item), (5, item)], ITEMS)
    docs = spark.createDataFrame(
        [(1, item, "a"), (1, item, "a"), (None, item, "b"), (2, None, "c"), (3, "", "d"), (4, "too short", None), (5, "x " * 50_000, "")], DOCS
    )
    assert sorted(map(tuple, leaks(docs, items).collect()), key=str) == [(1, 1, 20), (1, 5, 20), (None, 1, 20), (None, 5, 20)]
    assert sorted(r.words or "" for r in without_leaks(docs, items).collect()) == ["", "", "b", "c", "d"]
    assert leaks(docs.limit(0), items).count() == 0
    assert leaks(docs, items.limit(0)).count() == 0
    assert without_leaks(docs, items.limit(0)).count() == 7


def test_short_items_have_to_agree_in_every_word(spark):
    items = {n: text(n) for n in (4, 5, 11, 12)}
    docs = {n: text(50) + item + text(50) for n, item in items.items()} | {n + 100: item for n, item in items.items()}
    docs |= {n + 200: text(30) + item[:-1] + ["other"] + text(30) for n, item in items.items()}
    rows = spark.createDataFrame([(i, " ".join(words), None) for i, words in docs.items()], DOCS)
    found = leaks(rows, spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], ITEMS)).collect()
    assert {(row.doc_id, row.item_id, row.n_agreeing) for row in found} == {(n + more, n, n) for n in (5, 11, 12) for more in (0, 100)}
