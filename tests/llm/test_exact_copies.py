"""Exact copies against a brute-force version (all texts are made up for the tests)."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from streamgauge.llm.exact_copies import exact_copies, sha256

SCHEMA = "doc_id long, text string, digest string, batch int"


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        plain = "".join(x for x in text or "" if x not in " \t\n\v\f\r")
        groups.setdefault(plain, []).append((-len(text or ""), doc_id))
    out = {}
    for plain, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            out[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(plain.encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    odd = [None, "", " \n", "a\xa0b", "ab", "é", "é", "long " * 40_000, "long" * 40_000]
    texts = odd + ["".join(rng.choices(["a", "b", " ", "\n"], k=rng.randint(0, 7))) for _ in range(400)] + ["copy"] * 300
    return list(enumerate(texts))


def written(spark, rows, path, files, mode="overwrite"):
    docs = spark.createDataFrame([(i, text, "d", 1) for i, text in rows], SCHEMA)
    docs.repartition(files).write.mode(mode).parquet(path)


def found(df):
    return {row.doc_id: (row.keep_id, row.group_size, row.kept, row.text_sha256) for row in df.collect()}


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_groups_equal_brute_force_also_when_digests_clash(spark, scratch_dir, rows, digest):
    written(spark, rows, f"{scratch_dir}/docs", 3)
    assert found(exact_copies(spark, f"{scratch_dir}/docs", digest=digest, files_per_batch=1)) == brute_force(rows)


def test_state_is_continued_with_later_files(spark, scratch_dir, rows):
    half = rows[::2]
    written(spark, half, f"{scratch_dir}/docs", 2)
    assert found(exact_copies(spark, f"{scratch_dir}/docs", f"{scratch_dir}/known")) == brute_force(half)
    written(spark, rows[1::2], f"{scratch_dir}/docs", 2, mode="append")
    assert found(exact_copies(spark, f"{scratch_dir}/docs", f"{scratch_dir}/known")) == brute_force(rows)


def test_one_of_repeated_rows_stays_and_an_empty_table_works(spark, scratch_dir):
    written(spark, [(5, "a b"), (5, "a b"), (None, "a b"), (None, None)], f"{scratch_dir}/docs", 1)
    rows = exact_copies(spark, f"{scratch_dir}/docs").collect()
    assert sorted((row.doc_id or 0, row.keep_id or 0, row.group_size, row.kept) for row in rows) == [
        (0, 0, 1, True),
        (0, 5, 3, False),
        (5, 5, 3, False),
        (5, 5, 3, True),
    ]
    written(spark, [], f"{scratch_dir}/none", 1)
    assert exact_copies(spark, f"{scratch_dir}/none").count() == 0
