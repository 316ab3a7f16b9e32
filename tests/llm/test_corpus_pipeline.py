"""The whole pipeline: what each stage keeps (texts are made up for the test)."""

import random

import corpus_pipeline
from streamgauge.llm.token_planes import read_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(2)


def text(n=60):
    return " ".join("".join(RNG.choices("abcdefgh", k=RNG.randint(2, 8))) for _ in range(n))


def test_stages_keep_clean_documents_and_their_columns(spark, scratch_dir):
    leaked = text(40)
    clean = [(i, text(), "en", f"s{i % 3}", None) for i in range(60)]
    dropped = [(100, "123 ...", "en", "s0", 7), (101, clean[0][1], "en", "s1", 1), (102, f"{text()} {leaked}", None, None, 3)]
    spark.createDataFrame([*clean, *dropped, clean[5]], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == columns
    assert sorted(map(tuple, docs.collect())) == sorted(clean)


def test_run_over_a_table_and_an_empty_one(spark, sf0001, scratch_dir):
    found = read_documents(corpus_pipeline.run(spark, sf0001))
    assert found.count() > 100
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
