"""Exact copies among documents that keep arriving.

The documents are read as a stream. For every content seen so far a keyed state on
the executors' disks holds its digest, how many documents have it, and of the
document that stays the doc_id and the place where its text lies (file and row).
Nothing in it expires, so a copy is found however much later it comes. Counts and
minima are combined before they are sent to the state, so that a content with very
many copies costs one row for each task.

A digest alone is not trusted: the texts of all documents whose digest was met
more than once are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.sources.sinks import read_partitions, replace_partitions, run_folder, stage, stream_path

#: Characters that don't count when texts are compared.
BLANKS = " \t\n\x0b\f\r"
#: State on disk, without room set aside in advance: a store for each partition would otherwise take megabytes when nearly empty.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
#: The least of these stays: most characters, then smallest doc_id (null last), then first place.
RANK = "struct<fewer: int, unnamed: boolean, doc_id: bigint, file: string, row: bigint>"
STATE = f"digest string, group_size bigint, first {RANK}, batch bigint"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _contents(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """(plain, digest, first) for each row of a table or stream of files; null texts count as empty."""
    text, doc_id = F.coalesce("text", F.lit("")), F.col("doc_id").cast("long")
    plain = F.translate(text, BLANKS, "")
    place = (F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rank = F.struct((-F.length(text)).alias("fewer"), doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), *place)
    return docs.select(plain.alias("plain"), digest(plain).alias("digest"), rank.alias("first"))


def remember_contents(
    spark: SparkSession, path: str, folder: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None
) -> None:
    """Bring the state in ``folder`` up to date with the files that were added at ``path`` since the last call.

    What each batch changes is also appended to a table in ``folder``; a batch that
    is repeated after a failure replaces its own part.
    """
    # A session of its own, so that the state's settings touch no other query.
    session = spark.newSession()
    for name, value in STATE_SETTINGS.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    reader = session.readStream.schema(spark.read.parquet(path).select("doc_id", "text").schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    contents = _contents(reader.parquet(stream_path(spark, path)), digest)
    state = contents.groupBy("digest").agg(F.count("*").alias("group_size"), F.min("first").alias("first"))

    def publish(changed: DataFrame, batch: int) -> None:
        replace_partitions(changed.withColumn("batch", F.lit(batch).cast("long")), f"{folder}/contents", ["batch"])

    writer = state.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{folder}/state")
    writer.trigger(availableNow=True).start().awaitTermination()


def known_contents(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, group_size, first): the latest state of every content."""
    parts = read_partitions(spark, f"{folder}/contents", STATE)
    return parts.groupBy("digest").agg(F.max_by(F.struct("group_size", "first"), "batch").alias("last")).select("digest", "last.*")


def exact_copies(
    spark: SparkSession,
    path: str,
    folder: str | None = None,
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int | None = None,
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each document in the Parquet files at ``path``.

    Texts are equal if they are identical without white space; null counts as
    empty. Of equal texts the one with the most characters stays, then the one
    with the smallest doc_id. Of repeated rows exactly one stays; a row without a
    doc_id stays only if no equal one of that length has an id. ``folder`` holds the state and is
    continued by the next call with the same files and more; without it the state
    starts empty. ``digest`` maps a text to the key of its state.
    """
    folder = folder or run_folder(spark, "contents")
    remember_contents(spark, path, folder, digest, files_per_batch)
    known = known_contents(spark, folder)
    contents = _contents(spark.read.parquet(path), digest)

    met_again = contents.join(known.where("group_size > 1").select("digest"), "digest", "left_semi")
    # Grouped by the whole text; equal texts have equal digests.
    texts = met_again.groupBy("plain").agg(F.min("digest").alias("digest"))
    clashes = stage(texts.groupBy("digest").count().where("count > 1").select("digest"), "clashes")
    slim = contents.select("digest", F.col("first").alias("own"), sha256(F.col("plain")).alias("text_sha256"))
    if clashes.isEmpty():
        return _placed(slim.join(known, "digest"))
    # Different texts with one digest are told apart by the texts themselves.
    unlike = contents.join(clashes, "digest", "left_semi")
    groups = unlike.groupBy("plain").agg(F.count("*").alias("group_size"), F.min("first").alias("first"))
    apart = unlike.select("plain", F.col("first").alias("own"), sha256(F.col("plain")).alias("text_sha256")).join(groups, "plain")
    return _placed(slim.join(clashes, "digest", "left_anti").join(known, "digest")).unionByName(_placed(apart))


def _placed(rows: DataFrame) -> DataFrame:
    same_place = (F.col("own.file") == F.col("first.file")) & (F.col("own.row") == F.col("first.row"))
    return rows.select(
        F.col("own.doc_id").alias("doc_id"), F.col("first.doc_id").alias("keep_id"), "group_size", same_place.alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all ``documents``, and which of each group stays."""
    return exact_copies(spark, f"{folder}/documents.parquet")
