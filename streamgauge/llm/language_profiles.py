"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is
the product of its letters' vectors, each rotated by its place; vectors of
different runs are then nearly orthogonal. The sum over a language's texts is its
prototype, and a document gets the language whose prototype has the highest
cosine with the document's own sum.

The dot product is linear, so a document's sum is never formed: each distinct
run is compared with the prototypes once and weighted by its count. The length
of a document's sum is taken as that of orthogonal run vectors.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 2048
UNKNOWN = "und"
#: Labelled texts are also scored by their first so many characters, so that cuts for short texts rest on many of them.
BEGINNINGS = (10, 30, 100, 300)


@functools.cache
def _is_letter() -> np.ndarray:
    return np.array([chr(point).isalpha() for point in range(0x110000)])


@functools.lru_cache(maxsize=20_000)
def _letter_vector(point: int) -> np.ndarray:
    return np.random.default_rng([point, DIMENSIONS]).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


def letter_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct three-letter runs of the whole text as numbers, and their counts.

    Case is ignored. Anything between two words counts as one blank letter, and
    so do the ends of the text; a text without letters has no runs.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.concatenate(([0], points, [0])).astype(np.int64)
    letter = _is_letter()[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    points = np.where(letter, points, 0)[kept]
    return np.unique((points[:-2] << 42) | (points[1:-1] << 21) | points[2:], return_counts=True)


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """One bound vector for each run."""
    product = np.ones((len(runs), DIMENSIONS), np.int8)
    for place, shift in enumerate((42, 21, 0)):
        letters, at = np.unique((runs >> shift) & 0x1FFFFF, return_inverse=True)
        product *= np.stack([np.roll(_letter_vector(int(p)), 2 - place) for p in letters])[at]
    return product


def _weighted(runs: np.ndarray, by: np.ndarray, step: int = 4096) -> np.ndarray:
    """``run_vectors(runs) @ by``, a few thousand runs at a time."""
    parts = [run_vectors(runs[i : i + step]).astype(np.float32) @ by for i in range(0, len(runs), step)]
    return np.concatenate(parts) if parts else np.empty((0, by.shape[1]), np.float32)


def _cosines(found: list[tuple[np.ndarray, np.ndarray]], by: np.ndarray) -> np.ndarray:
    """The cosine of each text, given by its runs and counts, with each column of ``by``; 0 for a text without runs."""
    sizes = np.array([len(runs) for runs, _ in found], int)
    cosines = np.zeros((len(found), by.shape[1]))
    if sizes.any():
        counts = np.concatenate([c for _, c in found]).astype(np.float64)
        runs, at = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        dots = np.add.reduceat(_weighted(runs, by)[at] * counts[:, None], starts)
        cosines[sizes > 0] = dots / np.sqrt(DIMENSIONS * np.add.reduceat(counts**2, starts))[:, None]
    return cosines


def _text_cosines(texts: Iterable[str | None], by: np.ndarray, most_runs: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """The cosines of each text with each column of ``by``, and its number of runs.

    Texts are compared in groups of about ``most_runs`` runs, so that memory
    doesn't grow with the number of texts.
    """
    cosines, sizes, found, held = [np.empty((0, by.shape[1]))], [], [], 0
    for text in texts:
        found.append(letter_runs(text))
        sizes.append(found[-1][1].sum())
        held += len(found[-1][0])
        if held >= most_runs:
            cosines.append(_cosines(found, by))
            found, held = [], 0
    return np.concatenate([*cosines, _cosines(found, by)]), np.array(sizes, np.int64)


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each language in ``labelled`` (text, lang); rows without a lang teach nothing."""
    return _scaled(_language_sums(labelled))


def _scaled(sums: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {lang: vector / np.linalg.norm(vector) for lang, vector in sums.items() if vector.any()}


def _language_sums(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The sum of each language's run vectors.

    Run counts are summed per language by Spark over all rows. The driver gets
    one vector for each language.
    """

    def count(frames):
        for frame in frames:
            # In slices, so that few runs are held at once; Spark adds the counts up before its shuffle.
            for (lang, _), texts in frame.groupby(["lang", np.arange(len(frame)) // 1000])["text"]:
                found = [letter_runs(text) for text in texts]
                runs, at = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([c for _, c in found]), len(runs))
                yield pd.DataFrame({"lang": lang, "run": runs, "n": counts.astype(np.int64)})

    def bundle(frames):
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, rows in frame.groupby("lang"):
                runs, counts = rows["run"].to_numpy(), rows["n"].to_numpy(np.float64)
                for i in range(0, len(runs), 4096):
                    part = counts[i : i + 4096] @ run_vectors(runs[i : i + 4096]).astype(np.float64)
                    sums[lang] = sums.get(lang, 0) + part
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": total})

    counts = labelled.where("lang is not null").select("lang", "text").mapInPandas(count, "lang string, run long, n long")
    summed = counts.groupBy("lang", "run").agg(F.sum("n").alias("n"))
    parts = summed.mapInPandas(bundle, "lang string, place int, value double")
    vectors = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    return {lang: rows.sort_values("place")["value"].to_numpy() for lang, rows in vectors.groupby("lang")}


def language_of(prototypes: dict[str, np.ndarray]) -> Callable[[Column], Column]:
    """A function of a text column: struct(lang_pred, score).

    ``score`` is the cosine with the chosen prototype, at least 0; the first
    language in alphabetical order wins a tie. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if nothing was learned.
    """
    names = np.array([*sorted(prototypes), UNKNOWN], object)
    by = _columns(prototypes) if prototypes else None

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        if by is not None:
            cosines, runs = _text_cosines(texts, by)
            full = runs > 0
            best[full] = cosines[full].argmax(axis=1)
            score[full] = np.clip(cosines[full].max(axis=1), 0, 1)
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    return predict


def _columns(prototypes: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([prototypes[x] for x in sorted(prototypes)], axis=1).astype(np.float32)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    language = language_of(learn_prototypes(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def _scores_by_length(labelled: DataFrame, prototypes: dict[str, np.ndarray]) -> pd.DataFrame:
    """(size, score, known, strange): how many texts of 2**size runs have a best score of so many hundredths.

    ``known`` counts them with all prototypes, ``strange`` with that of their own language left out.
    """
    names, by = sorted(prototypes), _columns(prototypes)

    def score(frames):
        for frame in frames:
            for n in (*BEGINNINGS, None):
                texts = frame if n is None else frame[frame["text"].str.len() > n]
                cosines, runs = _text_cosines((text[:n] for text in texts["text"]), by)
                own, cosines = texts["lang"].map(names.index).to_numpy(int)[runs > 0], cosines[runs > 0]
                if not len(own):
                    continue
                size = np.log2(runs[runs > 0]).round().astype(int)
                known = cosines.max(axis=1)
                cosines[np.arange(len(own)), own] = -1
                for kind, best in (("known", known), ("strange", cosines.max(axis=1))):
                    rows = pd.DataFrame({"kind": kind, "size": size, "score": (np.clip(best, 0, 1) * 100).astype(int)})
                    yield rows.value_counts().rename("n").reset_index()

    rows = labelled.where(F.col("lang").isin(names)).select("text", "lang")
    counts = rows.mapInPandas(score, "kind string, size int, score int, n long").groupBy("size", "score")
    return counts.pivot("kind", ["known", "strange"]).agg(F.sum("n")).na.fill(0).toPandas()


def least_scores(scores: pd.DataFrame, most_lost: float = 0.02, least_texts: int = 20) -> dict[int, float]:
    """For each size the score that best parts known from strange texts.

    It makes the sum of both error rates least, but costs no more than
    ``most_lost`` of the known texts. Sizes with few texts are left out.
    """
    cuts = {}
    for size, rows in scores.groupby("size"):
        known, strange = (np.bincount(rows["score"], rows[kind], 101) for kind in ("known", "strange"))
        if min(known.sum(), strange.sum()) >= least_texts:
            lost = (np.cumsum(known) - known) / known.sum()
            passed = 1 - (np.cumsum(strange) - strange) / strange.sum()
            wrong = np.where(lost <= most_lost, lost + passed, np.inf)
            cuts[int(size)] = float(np.median(np.flatnonzero(wrong <= wrong.min() + 1e-9))) / 100
    return cuts


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` (with text and lang) without texts in none of the languages of its lang column.

    Rejected are texts without a letter and those whose best score is too low for
    their length. How low is learned from the labelled texts: each half is scored
    with the prototypes of the other half, with and without its own language.

    With fewer than two languages, or a few texts, nothing tells how low a strange
    language scores. Then every text with a letter stays.
    """
    half = F.crc32("text") % 2 == 0
    halves = [docs.where("lang is not null").where(x) for x in (half, ~half)]
    sums = [_language_sums(x) for x in halves]
    prototypes = _scaled({lang: sum(x[lang] for x in sums if lang in x) for lang in {*sums[0], *sums[1]}})
    learned = [_scaled(x) for x in reversed(sums)]
    scores = [_scores_by_length(x, y) for x, y in zip(halves, learned, strict=True) if len(y) > 1]
    cuts = least_scores(pd.concat(scores).groupby(["size", "score"], as_index=False).sum()) if scores else {}
    if not cuts:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    by, sizes = _columns(prototypes), sorted(cuts)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        cosines, runs = _text_cosines(texts, by)
        least = np.interp(np.log2(np.maximum(runs, 1)), sizes, [cuts[x] for x in sizes])
        return pd.Series((runs > 0) & (np.clip(cosines.max(axis=1), 0, 1) >= least))

    return docs.where(known("text"))
