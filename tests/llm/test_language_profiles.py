"""Language profiles: held-out accuracy, odd texts and empty tables."""

import numpy as np
from pyspark.sql import functions as F

from streamgauge.llm.language_profiles import (
    _text_cosines,
    document_languages,
    in_known_language,
    language_of,
    learn_prototypes,
)

SCHEMA = "doc_id long, text string, lang string, score double"
# Two made-up languages with different letters.
ROWS = [(i, "baba dede bade " * 5, "aa", 1.0) for i in range(4)] + [(9, "soso riri sori " * 5, "bb", None)]


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    right, every = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert every > 200
    assert right / every > 0.98


def test_odd_texts(spark):
    prototypes = learn_prototypes(spark.createDataFrame([*ROWS, (3, None, "cc", 0.0), (4, "x", None, 0.0)], SCHEMA))
    assert sorted(prototypes) == ["aa", "bb"]
    texts = {None: "und", "": "und", "12 *** \n": "und", "BADE!": "aa", "sori " * 50_000: "bb"}
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    found = docs.select("text", language_of(prototypes)(F.col("text")).alias("x")).collect()
    assert {r.text: r.x.lang_pred for r in found} == texts
    assert all(0 <= r.x.score <= 1 for r in found)


def test_groups_of_texts_change_no_cosine():
    by = np.random.default_rng(3).normal(size=(2048, 2)).astype(np.float32)
    texts = ["abc def", None, "", "12", "some more words", "é", "words " * 50]
    (alone, sizes), (together, same) = _text_cosines(texts, by, most_runs=1), _text_cosines(texts, by)
    assert np.allclose(alone, together, atol=1e-6) and (sizes == same).all()
    assert [size > 0 for size in sizes] == [True, False, False, False, True, True, True]
    assert _text_cosines([], by)[0].shape == (0, 2)


def test_nothing_learned_and_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert learn_prototypes(none) == {}
    assert in_known_language(none).count() == 0
    row = spark.createDataFrame([("abc",)], "text string").select(language_of({})(F.col("text")).alias("x")).first()
    assert tuple(row.x) == ("und", 0.0)


def test_filter_keeps_rows_with_their_columns(spark):
    other = (8, "漢字仮名交文" * 60, None, 1.0)
    odd = [(None, "ba", None, 2.0), (7, "--", "aa", 1.0), (9, None, None, 1.0), (9, "", None, 1.0), other]
    # Too few texts to tell how low another language scores: every text with a letter stays.
    docs = spark.createDataFrame([*ROWS, *odd], SCHEMA)
    kept = in_known_language(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*(r for r in ROWS if r[1]), odd[0], other], key=str)
    # With many labelled texts the other script goes, and these stay.
    words = {"aa": "baba deda bade daba", "bb": "xylo zuxy loxy zulo"}
    many = [(i, " ".join([text] * 3 + text.split()[: i % 5] + [text[: i % 19]] * 2), lang, 1.0) for i in range(90) for lang, text in words.items()]
    kept = in_known_language(spark.createDataFrame([*many, other], SCHEMA)).collect()
    assert other not in map(tuple, kept) and len(kept) >= 0.95 * len(many)
    # One labelled language can't be left out either.
    one = [row for row in many if row[2] == "aa"]
    assert in_known_language(spark.createDataFrame([*one, other], SCHEMA)).count() == len(one) + 1


def test_unlabelled_language_with_the_same_alphabet_is_dropped(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", F.col("lang").alias("true_lang"))
    short = docs.select(F.col("doc_id") + 1_000_000, F.substring("text", 1, 150), "true_lang")
    docs = docs.union(short).withColumn("lang", F.expr("nullif(true_lang, 'es')"))
    kept = {r.doc_id for r in in_known_language(docs).select("doc_id").collect()}
    for is_short in (False, True):
        rows = [r for r in docs.select("doc_id", "lang").collect() if (r.doc_id >= 1_000_000) == is_short]
        strange, known = ([r.doc_id in kept for r in rows if (r.lang is None) == x] for x in (True, False))
        assert sum(strange) < 0.1 * len(strange)
        assert sum(known) > 0.95 * len(known)
