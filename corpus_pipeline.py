"""From raw documents to a token file, in stages.

Each stage takes the session, the documents that the one before it kept, and the
folder of the source tables. All but the last return documents with their
columns; the last returns the chunks of the token file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamgauge.llm.decontamination import without_leaks
from streamgauge.llm.language_profiles import in_known_language
from streamgauge.llm.near_duplicates import one_of_each_group
from streamgauge.llm.poisson_mixture import mix_sources
from streamgauge.llm.token_planes import TOKENIZER_FILE, token_chunks
from streamgauge.sources.sinks import run_folder


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in none of the corpus's languages."""
    return in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that sources fill their target weights, in random order."""
    return mix_sources(docs)


def token_file(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents in the order of the mixture."""
    return token_chunks(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), in_order=False)


STAGES = [
    ("language ID", known_languages),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("source mixture", source_mixture),
    ("token file", token_file),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``; each one's result is written and read again for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
