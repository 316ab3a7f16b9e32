"""Secret scans: spans, and what the ledger spares. All credentials here are made up for the test."""

import hashlib
import re

from streamgauge.llm.secret_ledger import RULES, document_secrets, findings, scan_contents

SCHEMA = "doc_id long, text string, content string"
KEY = "AKIA" + "ABCDEFGH12345678"
HEX = "0123456789abcdef" * 2
TEXTS = [
    None,
    "",
    "nothing here",
    f'Api_Key = "abc.def=9" then {KEY}Z, {HEX}',
    "password: token: abcdef12",
    f"é漢 TOKEN:{HEX}",
    "ſecret=abcdefgh",
    "-----BEGIN RSA PRIVATE KEY-----",
    "x " * 60_000 + f"secret={HEX}",
]


def plain_spans(text):
    """The three base kinds by the plain reading of their patterns."""
    text, out = text or "", []
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out += [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text) if len(m[2]) >= 6]
    out += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(x for _, _, x in sorted(out))


def test_spans_equal_plain_spans(spark, scratch_dir):
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS * 2)], SCHEMA)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in document_secrets(spark, scratch_dir).collect()}
    assert len(found) == 2 * len(TEXTS)
    for i, text in enumerate(TEXTS * 2):
        spans = plain_spans(text)
        assert found[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert found[i].n_assign + found[i].n_access + found[i].n_hex == len([x for x in spans.split(",") if x])
        assert set(filter(None, spans.split(","))) <= set(found[i].spans.split(","))
    assert found[7].spans == "private_key:0:31"


def test_only_unseen_contents_and_rules_are_scanned(spark, scratch_dir):
    ledger = f"{scratch_dir}/ledger"

    def scan(texts, rules=RULES):
        docs = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], SCHEMA)
        scan_contents(docs, ledger, rules)
        return {r.doc_id: [s.kind for s in r.spans] for r in findings(docs, ledger, rules).collect()}

    def scanned():
        return sorted(tuple(r.rules) for r in spark.read.parquet(ledger).collect())

    names = tuple(f"{rule.kind}@{rule.version}" for rule in RULES)
    assert scan([HEX, HEX, "clean"]) == {0: ["hex"], 1: ["hex"], 2: []}
    assert scanned() == [names] * 2
    assert scan(["clean", HEX, f"{HEX} new"]) == {0: [], 1: ["hex"], 2: ["hex"]}
    assert scanned() == [names] * 3
    longer = tuple(r._replace(version=2, pattern="[0-9a-f]{40,}") if r.kind == "hex" else r for r in RULES)
    assert scan([HEX, HEX * 2], longer) == {0: [], 1: ["hex"]}
    assert sorted(scanned(), key=len)[0] == ("hex@2",)


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert document_secrets(spark, scratch_dir).count() == 0
