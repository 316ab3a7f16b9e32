"""Secret scans over an incremental ledger of text versions.

Every version of every text is addressed by the digest of its content. The
ledger, a Parquet table that only grows, holds what each rule found in each
content. A scan reads only contents that some current rule has not seen yet, so
copies, unchanged files and reruns cost no matching; a rule with a new version is
run again on everything. Findings are then joined back to all paths.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.sources.sinks import path_exists, run_folder


class Rule(NamedTuple):
    """``group`` of each match has to be ``least`` characters long; raise ``version`` with any change."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0


#: In the order in which spans with the same start are listed.
RULES = (
    Rule(
        "assign",
        1,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")
LEDGER_SCHEMA = "content string, rules array<string>, spans array<struct<start: int, rank: int, end: int, rule: string>>"


def rule_name(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def scan_contents(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Run every rule on the contents of ``versions`` (text) that it has not seen, and append to the ledger."""
    spark = versions.sparkSession
    names = [rule_name(rule) for rule in rules]
    texts = versions.select(_content(), "text").where("text <> ''").groupBy("content").agg(F.first("text").alias("text"))
    if path_exists(spark, ledger):
        seen = _read(spark, ledger).groupBy("content").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        texts = texts.join(seen, "content", "left")
    else:
        texts = texts.withColumn("seen", F.array().cast("array<string>"))
    wanted = F.array_except(F.array(*map(F.lit, names)), F.coalesce("seen", F.array().cast("array<string>")))

    def scan(frames):
        compiled = {rule_name(r): (i, r, re.compile(r.pattern, re.ASCII)) for i, r in enumerate(rules)}
        for frame in frames:
            found = [
                [
                    {"start": m.start(), "rank": rank, "end": m.end(), "rule": name}
                    for name in todo
                    for rank, rule, pattern in [compiled[name]]
                    for m in pattern.finditer(text)
                    if m.end(rule.group) - m.start(rule.group) >= rule.least
                ]
                for text, todo in zip(frame["text"], frame["rules"], strict=True)
            ]
            yield pd.DataFrame({"content": frame["content"], "rules": frame["rules"], "spans": found})

    todo = texts.select("content", "text", wanted.alias("rules")).where("size(rules) > 0")
    todo.mapInPandas(scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger)


def findings(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for each row of ``versions`` (doc_id, text), from the ledger.

    ``spans`` lists (start, rank, end, kind) in code points, end exclusive, by
    start and then by the order of ``rules``; null, empty and clean texts have an
    empty list. Only the given rules' current versions count.
    """
    known = _read(versions.sparkSession, ledger).where("size(spans) > 0")
    current = F.filter("spans", lambda x: x["rule"].isin([rule_name(rule) for rule in rules]))
    by_content = known.groupBy("content").agg(F.array_sort(F.flatten(F.collect_list(current))).alias("found"))
    rows = versions.select("doc_id", _content()).join(by_content, "content", "left")
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))

    def named(x):
        kind = F.element_at(kinds, x["rank"] + 1)
        return F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end"), kind.alias("kind"))

    found = F.transform(F.coalesce("found", F.array()), named)
    return rows.select("doc_id", F.array_distinct(found).alias("spans"))


def _content():
    return F.sha2(F.col("text"), 256).alias("content")


def _read(spark: SparkSession, ledger: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document, with a new ledger for this run."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ledger = run_folder(spark, "secret-ledger")
    scan_contents(docs, ledger)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))
    return findings(docs, ledger).select(
        "doc_id",
        *map(counted, BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
