"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed character n-grams. The vectors
of each language are clustered by spherical k-means, and a text gets the
language of the centroid with the largest cosine. A text that is far from every
centroid is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.storage import read_table, saved

FEATURES_BITS = 13
NGRAMS = (2, 3)
# Texts of each language that the centroids are fitted on, chosen by a hash of doc_id.
SAMPLE_PER_LANGUAGE = 600
CENTROIDS = 4
# A text is rejected when its best cosine is below this share of the lowest one that
# a text with about as many different n-grams has in the sample.
REJECT_SHARE = 0.35
UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: np.ndarray  # language of each centroid
    centroids: np.ndarray  # one unit vector per row
    idf: np.ndarray
    least_cosines: np.ndarray  # by size class


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed n-grams of the letters in ``text``; None if it has no letter."""
    letters = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not letters:
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
    counts = np.zeros(1 << FEATURES_BITS, dtype=np.float32)
    for at in range(0, len(codes), _BLOCK):
        block = codes[at:at + _BLOCK + max(NGRAMS) - 1]
        for n in NGRAMS:
            gram = block[:len(block) - n + 1][:_BLOCK].copy()
            for k in range(1, n):
                gram = gram * np.uint32(0x01000193) ^ block[k:k + len(gram)]
            slots = gram * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURES_BITS)
            counts += np.bincount(slots, minlength=len(counts))
    return counts


def _unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _size_class(counts: np.ndarray) -> np.ndarray:
    """Texts by the number of their different n-grams, in powers of two."""
    return np.log2((counts > 0).sum(axis=1)).astype(np.int64)


def _filled(least: np.ndarray) -> np.ndarray:
    """Bounds for size classes without a sample text: the cosine grows with the root of the number of n-grams."""
    seen = np.flatnonzero(np.isfinite(least))
    return np.array([least[k] if k in seen else least[seen[-1]] if k > seen[-1]
                     else (up := seen[seen > k][0]) and least[up] * 2 ** ((k - up) / 2) for k in range(len(least))])


def _cluster(vectors: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Spherical k-means from the vectors that are farthest apart."""
    centres = [vectors.mean(axis=0)]
    centres[0] = centres[0] / np.linalg.norm(centres[0])
    while len(centres) < min(k, len(vectors)):
        centres.append(vectors[np.argmin(np.max(vectors @ np.stack(centres).T, axis=1))])
    centres = np.stack(centres)
    for _ in range(steps):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i]
                         for i in range(len(centres))])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
                  centroids: int = CENTROIDS) -> LanguageModel:
    """Fit the model on ``text`` and non-null ``lang`` of ``labelled``.

    About ``per_language`` texts of each language are used, chosen by a hash of
    ``doc_id``; each language is clustered in a task of its own. If no labelled
    text has a letter, the model has no language and rejects every text.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    shares = F.create_map([F.lit(x) for x in chain.from_iterable(
        (lang, min(1.0, per_language / n)) for lang, n in {"": 1, **sizes}.items())])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if (c := ngram_counts(t)) is None else c.tobytes())

    sample = saved(known.where(draw < shares[F.col("lang")]).select("lang", packed("text").alias("counts"))
                   .where("counts IS NOT NULL"), "language-sample")
    if sample.isEmpty():
        return LanguageModel(np.empty(0, object), np.empty((0, 1 << FEATURES_BITS), np.float32),
                             np.ones(1 << FEATURES_BITS, np.float32), np.zeros(FEATURES_BITS + 1))

    def counts_of(rows: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(len(rows), -1)

    def document_frequency(rows: pd.DataFrame) -> pd.DataFrame:
        found = (counts_of(rows) > 0).sum(axis=0).astype(np.float32)
        return pd.DataFrame({"n": [len(rows)], "found": [found.tobytes()]})

    frequency = sample.groupBy("lang").applyInPandas(document_frequency, "n long, found binary").toPandas()
    found = np.sum([np.frombuffer(x, np.float32) for x in frequency["found"]], axis=0)
    idf = np.log((1 + frequency["n"].sum()) / (1 + found)).astype(np.float32) + 1

    def centres_of(rows: pd.DataFrame) -> pd.DataFrame:
        counts = counts_of(rows)
        vectors = _unit_vectors(counts, idf)
        centres = _cluster(vectors, centroids).astype(np.float32)
        least = np.full(FEATURES_BITS + 1, np.inf)
        np.minimum.at(least, _size_class(counts), np.max(vectors @ centres.T, axis=1))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [c.tobytes() for c in centres],
                             "least": least.tobytes()})

    fitted = (sample.groupBy("lang").applyInPandas(centres_of, "lang string, centre binary, least binary")
              .toPandas().sort_values(["lang", "centre"]))
    least = np.min([np.frombuffer(x) for x in fitted["least"]], axis=0)
    return LanguageModel(fitted["lang"].to_numpy(object),
                         np.stack([np.frombuffer(c, np.float32) for c in fitted["centre"]]), idf,
                         REJECT_SHARE * _filled(least))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` (the best cosine) and ``rejected`` for each text.

    Null texts and texts without letters get ``und`` with score 0 and are
    rejected, and so is every text if the model has no language. Of languages
    with equal cosines the first in the alphabet is taken.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "rejected": True}, index=texts.index)
        if not len(model.languages):
            return out
        for at in range(0, len(texts), 256):
            counts = [ngram_counts(t) for t in texts.iloc[at:at + 256]]
            rows = [i for i, c in enumerate(counts) if c is not None]
            if rows:
                known = np.stack([counts[i] for i in rows])
                vectors = _unit_vectors(known, model.idf)
                cosines = vectors @ model.centroids.T
                best = np.argmax(cosines, axis=1)
                score = np.clip(cosines[np.arange(len(rows)), best], 0, 1).astype(float)
                where = out.index[np.array(rows) + at]
                out.loc[where, "lang_pred"] = model.languages[best]
                out.loc[where, "score"] = score
                out.loc[where, "rejected"] = score < model.least_cosines[_size_class(known)]
        return out

    return predict(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept out of fitting."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2


def language_predictions(spark, folder: str) -> DataFrame:
    """The predicted language of every document, fitted on the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), predict_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score", "p.rejected")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that are in no language the labelled documents show."""
    model = fit_languages(docs.where(~held_out()))
    return docs.where(~predict_language(F.col("text"), model)["rejected"])
