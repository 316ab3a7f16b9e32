"""Content-defined chunks and repeated passages (all texts are made up for the tests)."""

import random
import re

import numpy as np

from streamgauge.llm.repeated_passages import FREE_SHUFFLES, GEAR, LONGEST, SHORTEST, chunk_ends, repeated_passages, text_chunks

SCHEMA = "doc_id long, text string, start string"
RNG = random.Random(4)


def words(n):
    return " ".join("".join(RNG.choices("abcdefgé", k=RNG.randint(2, 9))) for _ in range(n))


def test_cuts_follow_the_rolling_hash():
    data = np.frombuffer(words(3000).encode(), np.uint8)
    rolled, start, ends = 0, 0, []
    for i, code in enumerate(data):
        rolled = (rolled << 1) + int(GEAR[code]) & 0xFFFFFFFF
        if (rolled >> 28 == 0 and i + 1 - start >= SHORTEST) or i + 1 - start == LONGEST:
            start = i + 1
            ends.append(start)
    assert chunk_ends(data) == ends + [len(data)] * (start < len(data))


def test_an_insertion_moves_only_the_chunks_near_it(spark):
    text = words(2000)
    docs = spark.createDataFrame([(1, text, ""), (2, text[:3000] + "new " + text[3000:], "")], SCHEMA)
    by_doc = {1: set(), 2: set()}
    for row in text_chunks(docs).collect():
        by_doc[row.doc_id].add(row.digest)
    assert len(by_doc[2] - by_doc[1]) <= 8 < len(by_doc[1])


def test_shared_passages_are_found_and_others_left_alone(spark):
    shared = [words(70) for _ in range(30)]
    rows = [(i, f"{words(80)}\n{shared[i % 30]} {words(40)}", None) for i in range(60)]
    inside = words(60)
    rows += [(100, words(300), ""), (101, f"{inside} {words(9)} {inside}", ""), (102, None, ""), (103, "", ""), (None, shared[0], "")]
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(found) == list(range(30, 60))
    for i, row in found.items():
        assert row.first_doc_ids == [i - 30]
        assert rows[i][1][row.start : row.end] in f"\n{shared[i - 30]} "


def test_copies_repeated_rows_and_empty_table(spark):
    text = words(100)
    docs = spark.createDataFrame([(1, text, ""), (1, text, ""), (2, text, ""), (2, text, "")], SCHEMA)
    assert [(r.doc_id, r.start, r.end, r.n_words) for r in repeated_passages(docs).collect()] == [(2, 0, len(text), 100)]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_have_their_exact_extent_and_fifty_words(spark):
    rows, expected = [], {}
    for i in range(120):
        n = (30, 45, 49, 50, 51, 80)[i % 6]
        shared, before = words(n), words(60)
        rows += [(i, f"{words(60)} {shared} {words(60)}", ""), (1000 + i, f"{before}\n{shared} {words(60)}", "")]
        if n >= 50:
            expected[1000 + i] = (len(before) + 1, len(before) + 1 + len(shared), n, [i])
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {r.doc_id: (r.start, r.end, r.n_words, r.first_doc_ids) for r in found}
    assert found.items() <= expected.items()
    assert len(found) >= 0.95 * len(expected)


def test_all_documents_against_brute_force(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    first, expected = {}, {}
    for doc_id in sorted(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id])
        runs = [tuple(found[i : i + 50]) for i in range(len(found) - 49)]
        met = [first.setdefault(hash(run), doc_id) < doc_id for run in runs]
        if any(met):
            expected[doc_id] = sum(49 * (here and not before) + here for before, here in zip([False, *met], met, strict=False))
    counted = {}
    for row in repeated_passages(spark.read.parquet(f"{sf001}/documents.parquet")).collect():
        counted[row.doc_id] = counted.get(row.doc_id, 0) + row.n_words
    assert len(expected) > 50
    assert counted.items() <= expected.items()
    assert len(counted) >= 0.99 * len(expected)


def test_session_settings_stay(spark):
    before = spark.conf.get(FREE_SHUFFLES)
    repeated_passages(spark.createDataFrame([(1, words(80), "")], SCHEMA)).collect()
    assert spark.conf.get(FREE_SHUFFLES) == before == "false"
