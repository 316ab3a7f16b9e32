"""Tokenizer alignment against a brute-force version (all texts are made up for the tests)."""

import hashlib
import os
import random
from collections import Counter

import pytest

from streamgauge.llm.token_alignment import BYTE_LEVEL_FILE, PIECE_FILE, aligner, group_ends, tokenizer_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)]
PIECES = ["a", "Zz", " ", "  ", "\n", "'s", "é", "한국", "!!", "_", "23", "\xa0", "\x1c", "<|endoftext|>", "<s>", "▁", "the", "international", "\0", "ﬁ"]


def groups_of(text):
    """The groups of a text as lists of (byte-level ids, piece ids); none if a tokenizer loses something."""
    shared, data = aligner(*FILES), f" {text}".encode()
    ends = []
    for vocabulary, ids in (
        (shared.a, shared.encoder.tokenizer.encode(f" {text}", add_special_tokens=False).ids),
        (shared.b, shared.pieces.encode(text)),
    ):
        entries = [vocabulary.entries[x] for x in ids]
        if not text or b"".join(entries) != data:
            return []
        ends.append([(sum(map(len, entries[: i + 1])), x) for i, x in enumerate(ids)])
    out, before = [], 0
    for cut in sorted({end for end, _ in ends[0]} & {end for end, _ in ends[1]}):
        out.append(tuple([x for end, x in side if before < end <= cut] for side in ends))
        before = cut
    return out


def test_common_ends_of_long_and_broken_stretches():
    rng = random.Random(2)
    for _ in range(300):
        size = rng.randint(1, 200)
        a, b = (sorted({size, *rng.sample(range(1, size + 1), rng.randint(0, size))}) for _ in range(2))
        b = a if rng.random() < 0.2 else b
        cuts = [(a.index(x) + 1, b.index(x) + 1) for x in a if x in b]
        assert list(zip(*(found.tolist() for found in group_ends(a, b)), strict=True)) == cuts


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = ["".join(rng.choices(PIECES, k=rng.randint(1, 12))) for _ in range(150)]
    return [*made, *made[:20], None, "", " ", "the cat sat on the mat " * 50, "unbelievably " * 2000]


def test_documents_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, pairs string")
    found = {row.doc_id: row for row in tokenizer_alignment(docs.repartition(3), *FILES).collect()}
    expected = [groups_of(text or "") if len(text or "") < 20_000 else None for text in texts]
    long = aligner(*FILES).of(texts[-1])
    links = [[(a[-1], b[-1]) for a, b in groups or []] for groups in expected]
    links[-1] = [(int(x) >> 32, int(x) & 0xFFFFFFFF) for x in long[1]]
    counts = Counter(pair for each in links for pair in each)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for i, groups in enumerate(expected):
        row = found[i]
        assert row.n_groups == row.n_links == len(links[i])
        assert row.count_sum == sum(counts[pair] for pair in links[i])
        assert row.n_best == sum(counts[pair] == highest[pair[1]] for pair in links[i])
        if groups is not None:
            text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
            assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
            assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert tokenizer_alignment(spark.createDataFrame([], schema), *FILES).count() == 0
    rows = tokenizer_alignment(spark.createDataFrame([(None, "same"), (None, "same")], schema), *FILES).collect()
    assert [(row.doc_id, row.n_links, row.count_sum) for row in rows] == [(None, 1, 2)] * 2
