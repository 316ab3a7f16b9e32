"""Quality with evidence from sites: held-out labels, shrinkage and odd rows (made-up texts)."""

from pyspark.sql import functions as F

from streamgauge.llm.site_quality import classify

DOCS = "doc_id long, text string, host string, path string, p double"
LABELS = "doc_id long, quality int, toxic int"


def test_held_out_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    tested = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    found = classify(docs, labels.where(~tested), ("source", "lang")).join(labels.where(tested), "doc_id")
    kept = {
        (r.quality, r.toxic): r.share
        for r in found.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()
    }
    assert kept[1, 0] > 0.97
    assert kept[0, 0] < 0.1
    assert kept[1, 1] < 0.4


def test_sparse_sites_shrink_toward_their_parents(spark):
    rows, labels = [], []
    for i in range(400):
        host = "good" if i % 2 else "bad"
        rows.append((i, ("fine " if i % 2 else "junk ") * 3, host, "main", None))
        labels.append((i, i % 2, 0))
    rows += [(1000, "unseen", "good", "new", 0.0), (1001, "unseen", "bad", "new", 0.0), (1002, "unseen", None, None, 0.0)]
    found = {r.doc_id: r for r in classify(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS), ("host", "path")).collect()}
    assert len(found) == len(rows)
    assert found[1000].evidence == found[1001].evidence == found[1002].evidence
    assert found[1001].site_share < found[1002].site_share < found[1000].site_share
    assert found[1].kept
    assert not found[0].kept


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None, "a", None), (1, None, None, "a", None), (None, "", "h", None, 1.0)], DOCS)
    for labels in ([], [(1, 1, None)], [(1, None, 1), (None, 1, 1)]):
        found = classify(docs, spark.createDataFrame(labels, LABELS), ("host", "path"))
        assert sorted((r.doc_id or 0, r.kept) for r in found.collect()) == [(0, True), (1, True), (1, True)]
        assert classify(docs.limit(0), spark.createDataFrame(labels, LABELS), ("host", "path")).count() == 0
