"""Token files: exact round trips (all texts are made up for the tests)."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamgauge.llm.token_planes import TOKENIZER_FILE, decode_block, encode_block, read_documents, token_chunks
from streamgauge.llm.word_encoder import WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
TEXTS = ["", None, "a", "two words", "  led by spaces", "tab\t \tin  between ", "end \n", "é 漢字 <|endoftext|> x", "a\0 b", "long " * 30000]


@pytest.mark.parametrize("unit", ["byte", "bit"])
@pytest.mark.parametrize("n", [1, 7, 1000])
def test_block_round_trip(unit, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint64).astype("<u4")
    assert (decode_block(encode_block(ids, unit), n, unit) == ids).all()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t\r  ab.é1'!", max_size=30))
def test_words_encode_like_the_whole_text(text):
    encoder = WORDS
    assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


WORDS = WordEncoder(PATH)


@pytest.mark.parametrize("unit", ["byte", "bit"])
def test_file_round_trip(spark, scratch_dir, unit):
    rows = [(i * 3 % 31, TEXTS[i % len(TEXTS)], "clash") for i in range(31)] + [(None, "no id", "x"), (5, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    token_chunks(docs, PATH, unit=unit, block_ids=100, chunk_ids=5000).write.parquet(f"{scratch_dir}/tokens")
    found = read_documents(spark.read.parquet(f"{scratch_dir}/tokens")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(PATH), 0
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert [r.doc_id for r in found] == [r[0] for r in expected]
    for row, (_, text, _) in zip(found, expected, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table(spark, scratch_dir):
    token_chunks(spark.createDataFrame([], "doc_id long, text string"), PATH).write.parquet(f"{scratch_dir}/none")
    assert read_documents(spark.read.parquet(f"{scratch_dir}/none")).count() == 0
