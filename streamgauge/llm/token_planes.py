"""Token ids of a corpus as compressed byte or bit planes.

The ids of all documents, one after the other, are cut into fixed-size blocks.
A block is transposed: plane k holds byte (or bit) k of every id. The high
planes are then nearly constant and the low ones keep their own statistics, so
zstandard packs them better than whole ids.

The file format is a Parquet table of chunks. A chunk holds whole documents, and
its row is its entry in the index: part and place in the order, doc_ids with
token counts, the first id's place within the part, and the planes of its
blocks. A reader that wants a few documents reads the index columns first, then
only the planes of the chunks that hold them.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgauge.llm.word_encoder import word_encoder
from streamgauge.sources.sinks import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNK_SCHEMA = (
    "part int, chunk long, first_id long, n_ids long, doc_ids array<long>, token_counts array<long>, "
    "unit string, blocks array<struct<n_ids: int, planes: array<binary>>>"
)


def encode_block(ids: np.ndarray, unit: str = "byte") -> list[bytes]:
    """The compressed planes of a block of unsigned 32-bit ids: 4 byte planes or 32 bit planes."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if unit == "bit":
        bits = (planes[:, None, :] >> np.arange(8, dtype=np.uint8)[:, None]) & 1
        planes = np.packbits(bits.reshape(32, -1), axis=1)
    packer = zstandard.ZstdCompressor(level=3)
    return [packer.compress(plane.tobytes()) for plane in planes]


def decode_block(planes: list[bytes], n_ids: int, unit: str = "byte") -> np.ndarray:
    """The ids that ``encode_block`` was given."""
    unpacker = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(unpacker.decompress(plane), np.uint8) for plane in planes])
    if unit == "bit":
        bits = np.unpackbits(rows, axis=1, count=n_ids).reshape(4, 8, n_ids)
        rows = (bits << np.arange(8, dtype=np.uint8)[:, None]).sum(axis=1, dtype=np.uint8)
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def token_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 0,
    unit: str = "byte",
    block_ids: int = 1 << 14,
    chunk_ids: int = 1 << 18,
    in_order: bool = True,
) -> DataFrame:
    """The chunk table of ``docs`` (doc_id, text); written as Parquet it is the token file.

    Every text is encoded whole and followed by ``end_id``; a null text counts as
    empty. Documents go in ascending doc_id order (null first, equal ids by
    text), or with ``in_order=False`` in the order in which they come. A chunk
    is closed once it has ``chunk_ids`` ids. An empty table gives no chunks.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if in_order:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def pack(frames):
        part, chunk, first = TaskContext.get().partitionId(), 0, 0
        encoder, held, doc_ids = word_encoder(tokenizer_file), [], []

        def close() -> pd.DataFrame:
            nonlocal chunk, first
            ids = np.concatenate(held)
            cuts = [ids[i : i + block_ids] for i in range(0, len(ids), block_ids)]
            blocks = [{"n_ids": len(cut), "planes": encode_block(cut, unit)} for cut in cuts]
            row = (part, chunk, first, len(ids), list(doc_ids), [len(x) for x in held], unit, blocks)
            chunk, first = chunk + 1, first + len(ids)
            held.clear()
            doc_ids.clear()
            names = ("part", "chunk", "first_id", "n_ids", "doc_ids", "token_counts", "unit", "blocks")
            return pd.DataFrame([row], columns=names)

        size = 0
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"], strict=True):
                held.append(np.append(encoder.encode(text), np.uint32(end_id)))
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                size += len(held[-1])
                if size >= chunk_ids:
                    yield close()
                    size = 0
        if held:
            yield close()

    return rows.mapInPandas(pack, CHUNK_SCHEMA)


def read_documents(chunks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document of a chunk table.

    ``start`` counts the ids of all documents before it and ``ids`` are
    little-endian unsigned 32-bit integers, the end id included.
    """
    # One row for each part of the file, so the window and the broadcast stay small.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    placed = chunks.join(F.broadcast(starts), "part").select(
        (F.col("part_start") + F.col("first_id")).alias("start"), "doc_ids", "token_counts", "unit", "blocks"
    )

    def unpack(frames):
        for frame in frames:
            for start, doc_ids, counts, unit, blocks in frame.itertuples(index=False, name=None):
                ids = np.concatenate([decode_block(block["planes"], block["n_ids"], unit) for block in blocks])
                ends = np.cumsum(counts)
                texts = [part.tobytes() for part in np.split(ids, ends[:-1])]
                doc_ids = pd.array(doc_ids, "Int64")
                yield pd.DataFrame({"doc_id": doc_ids, "start": start + ends - counts, "n_tokens": counts, "ids": texts})

    return placed.mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``documents`` as a token file and list what it holds, read back from the file.

    The tokenizer comes from the folder in TOKENIZER_DIR; the file goes to a new
    folder under the session's checkpoint folder.
    """
    path = run_folder(spark, "token-planes")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    token_chunks(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).write.parquet(path)
    found = read_documents(spark.read.parquet(path))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
