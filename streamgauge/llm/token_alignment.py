"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so their tokens are lined up by where they
end. Between two places where both have a token end lies a group: the smallest
stretch that both cover with whole tokens. Both lists of ends are marked on the
bytes of the text; bytes with two marks are the common ends.

The tokens that end a group are linked. How often two ids are linked over the
whole corpus tells which entry of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import functools
import hashlib
import os
from array import array

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.llm.word_encoder import WordEncoder, byte_letters
from streamgauge.sources.sinks import stage

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A pair of ids as one number: the first in the upper half.
HALF = 32


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either list lie before each common end, in order.

    ``a`` and ``b`` hold the rising ends of tokens that cover the same bytes.
    """
    sides = np.zeros(a[-1] + 1, np.int8)
    sides[a] = 1
    sides[b] += 1
    return np.flatnonzero(sides[a] == 2) + 1, np.flatnonzero(sides[b] == 2) + 1


class Vocabulary:
    """The bytes that each token id stands for."""

    def __init__(self, entries: list[bytes]):
        self.entries = entries
        self.sizes = np.array([len(entry) for entry in entries], np.int64)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.sizes[ids])

    def text(self, ids: bytes) -> bytes:
        """The bytes of all these tokens (unsigned 32-bit integers), one after the other."""
        return b"".join(map(self.entries.__getitem__, memoryview(ids).cast("I")))


class Aligner:
    """Aligns whole texts, with the ids of words remembered (``limit`` words at most, about 350 bytes each).

    No token of either tokenizer reaches over the space before a word, so the ids of
    a text are those of its words, one after the other. Texts in which more white
    space follows a space are encoded whole.
    """

    def __init__(self, byte_level_file: str, piece_file: str, limit: int = 600_000):
        self.encoder = WordEncoder(byte_level_file, limit // 2, plain_specials=True)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        entries = [b""] * self.encoder.tokenizer.get_vocab_size()
        for entry, token in self.encoder.tokenizer.get_vocab().items():
            entries[token] = bytes(letters[x] for x in entry) if letters.keys() >= set(entry) else entry.encode()
        self.a = Vocabulary(entries)
        pieces = [(self.pieces.id_to_piece(x), self.pieces.is_byte(x)) for x in range(self.pieces.get_piece_size())]
        self.b = Vocabulary([bytes([int(x[3:5], 16)]) if is_byte else x.replace("▁", " ").encode() for x, is_byte in pieces])
        self.by_word = self.encoder.by_word and not any("▁" in x.lstrip("▁") for x, _ in pieces)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.limit = limit
        # Every id as written within a group and at its end: those of the first vocabulary, then those of the second.
        self.written = np.array([f"{x}{mark}" for n, marks in ((len(entries), ",|"), (len(pieces), ",;")) for x in range(n) for mark in marks], "S")

    def of(self, text: str | None) -> tuple[bytes, np.ndarray, int, int] | None:
        """Groups as text, the linked pairs, and the token counts of both; None if the tokens don't give the text back."""
        ids = self._encoded(text) if text else None
        if ids is None:
            return None
        a, b = (np.frombuffer(x, "<u4").astype(np.int64) for x in ids)
        a_cuts, b_cuts = group_ends(self.a.ends(a), self.b.ends(b))
        return self._write(a, b, a_cuts, b_cuts), a[a_cuts - 1] << HALF | b[b_cuts - 1], len(a), len(b)

    def _encoded(self, text: str) -> tuple[bytes, bytes] | None:
        line = f" {text}"
        if self.by_word and "\0" not in text:
            words = line.replace(" ", "\0 ").split("\0")[1:]
            if len(self.known) >= self.limit:
                self.known.clear()
            new = list(set(words).difference(self.known))
            self.known.update(zip(new, self._checked(new, [self.encoder[word] for word in new]), strict=True))
            parts = list(map(self.known.__getitem__, words))
            if None not in parts:
                a, b = zip(*parts, strict=True)
                return b"".join(a), b"".join(b)
        return self._checked([line], [self.encoder.whole(line)])[0]

    def _checked(self, words: list[str], a_ids: list[bytes | None]) -> list[tuple[bytes, bytes] | None]:
        """The ids of both tokenizers for each word (with the space before it); None where they don't give it back."""
        out = []
        for word, a, pieces in zip(words, a_ids, self.pieces.encode([word[1:] for word in words], num_threads=1), strict=True):
            b, data = array("I", pieces).tobytes(), word.encode()
            out.append((a, b) if a is not None and self.a.text(a) == data == self.b.text(b) else None)
        return out

    def _write(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> bytes:
        """``a1,a2|b1;a3|b2,b3``: the tokens of both, each group's part of a before its part of b."""
        b_before = np.repeat(np.append(0, b_cuts[:-1]), np.diff(a_cuts, prepend=0))
        a_before = np.repeat(a_cuts, np.diff(b_cuts, prepend=0))
        a_codes, b_codes = 2 * a, 2 * (b + len(self.a.sizes))
        a_codes[a_cuts - 1] += 1
        b_codes[b_cuts - 1] += 1
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + b_before] = a_codes
        codes[np.arange(len(b)) + a_before] = b_codes
        return self.written[codes].tobytes().translate(None, b"\0")[:-1]


@functools.lru_cache(maxsize=1)
def aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """The aligner that all tasks of one Python worker share."""
    return Aligner(byte_level_file, piece_file)


def aligned_texts(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, pairs, times) for each row of ``docs`` (doc_id, text).

    ``groups_sha256`` is the digest of the groups written as ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` are the distinct linked id pairs (byte-level id * 2**32 + piece id)
    and ``times`` how often each is linked in the text. Texts that are null or
    empty, or that a tokenizer doesn't give back byte for byte, have no tokens:
    zeros, an empty digest and no pairs. Repeated rows and rows without a doc_id
    each have their own result.
    """

    def align(frames):
        shared = aligner(byte_level_file, piece_file)
        for frame in frames:
            rows = []
            for text in frame["text"]:
                found = shared.of(text)
                if found is None:
                    rows.append((0, 0, 0, "", [], []))
                    continue
                groups, links, n_a, n_b = found
                pairs, times = np.unique(links, return_counts=True)
                rows.append((n_a, n_b, len(links), hashlib.sha256(groups).hexdigest(), pairs, times))
            names = ["n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]
            found = pd.DataFrame(rows, columns=names)
            found.insert(0, "doc_id", frame["doc_id"].astype("Int64"))
            yield found

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"
    return rows.mapInPandas(align, schema)


def linked_ids(aligned: DataFrame) -> DataFrame:
    """(pair, links): how often each id pair is linked in all texts of ``aligned_texts``.

    Tokens that end together end in the same bytes, so an entry of one vocabulary
    can only be linked with the endings of its own bytes or with entries that end
    in it. The number of rows is thus bounded by the lengths of the entries, about
    600,000 for vocabularies of 50,000, however large the corpus.
    """
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    return each.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("links"))


def tokenizer_alignment(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """``aligned_texts`` with each text's links weighed by the corpus: (..., n_links, n_best, count_sum).

    A link's count says how often its two ids are linked in all of ``docs``.
    ``n_best`` are the links whose count is the highest for their piece id (ties
    included) and ``count_sum`` adds up the counts of all links.
    """
    aligned = stage(aligned_texts(docs, byte_level_file, piece_file), "aligned-texts")
    table = linked_ids(aligned).toPandas().sort_values("pair")
    known, links = table["pair"].to_numpy(np.int64), table["links"].to_numpy(np.int64)
    piece = known & ((1 << HALF) - 1)
    highest = np.zeros(int(piece.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, piece, links)
    shared = docs.sparkSession.sparkContext.broadcast((known, links, links == highest[piece]))

    def weigh(frames):
        known, links, best = shared.value
        for frame in frames:
            n_best, count_sum = [], []
            for pairs, times in zip(frame.pop("pairs"), frame.pop("times"), strict=True):
                at = np.searchsorted(known, pairs)
                n_best.append(int(times[best[at]].sum()))
                count_sum.append(int((times * links[at]).sum()))
            yield frame.assign(doc_id=frame["doc_id"].astype("Int64"), n_links=frame["n_groups"], n_best=n_best, count_sum=count_sum)

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    return aligned.mapInPandas(weigh, schema)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers, found in the folder that TOKENIZER_DIR names, cut each text of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE))
    found = tokenizer_alignment(docs, *files)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
