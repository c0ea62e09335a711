"""Score texts for toxicity by weak supervision.

Many simple voters look at labelled texts: insults from a word list, words that
toxic texts have more often, patterns, and the label itself. A generative model
estimates how often each voter fires on toxic and other texts and how strongly
voters repeat each other, and gives every text a probability. A linear classifier
on words is trained on these probabilities and scores all texts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.storage import read_table

# Labelled texts that the model is fitted on, chosen by a hash of doc_id.
SAMPLE = 20_000
INSULTS = """arsehole asshole bastard bitch clown coward creep cretin disgusting dumb fool freak garbage hate hateful
    idiot idiotic imbecile jerk kill liar loser moron moronic pathetic pig psycho rat repulsive rubbish scum shit slut
    stupid trash ugly useless vermin vile whore worthless""".split()
PATTERNS = [r"\b(?:shut up|go away|go to hell|drop dead)\b", r"\byou(?:'re| are) (?:an?|so|such|nothing)\b",
            r"\b\w+\*{2,}\w*", r"[!?]{3,}"]
LEARNED_VOTERS = 200
BEGINNING = 5  # letters
LEVELS = (1, 2, 4, 8)
_FEATURE_BITS = 20
_WORDS = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    intercept: float


def _words(text: str | None) -> Counter:
    return Counter(_WORDS.findall((text or "").lower()))


def _features(words: Counter) -> np.ndarray:
    """Sorted hashes of the distinct words, and of word beginnings by how often they occur.

    The beginnings find insults that languages build in many forms.
    """
    beginnings: dict[str, int] = defaultdict(int)
    for word, n in words.items():
        if len(word) >= BEGINNING:
            beginnings[word[:BEGINNING]] += n
    names = [*words, *(f"{b}-{level}" for b, n in beginnings.items() for level in LEVELS if n >= level)]
    return np.unique(np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) >> 32 - _FEATURE_BITS for w in names),
                                 np.int32, len(names)))


def _fixed_votes(text: str | None, words: Counter) -> bytes:
    """Which insults and patterns a text has."""
    return bytes([*(w in words or f"{w}s" in words for w in INSULTS),
                  *(re.search(p, text or "", re.IGNORECASE) is not None for p in PATTERNS)])


def telling_features(features: list[np.ndarray], toxic: np.ndarray, times: float, n: int | None = None) -> np.ndarray:
    """Features of three or more toxic texts that are ``times`` as frequent there as in others, the best first.

    ``toxic`` has probabilities from 0 to 1.
    """
    columns = np.concatenate(features)
    weights = np.repeat(toxic.astype(float), [len(f) for f in features])
    bad, good = (np.bincount(columns, w, minlength=1 << _FEATURE_BITS) for w in (weights, 1 - weights))
    odds = np.log((bad + 0.1) / (toxic.sum() + 1)) - np.log((good + 1) / (len(toxic) - toxic.sum() + 1))
    worth = np.where((bad >= 3) & (odds > np.log(times)), odds * bad, 0)
    best = np.argsort(-worth, kind="stable")[:n]
    return best[worth[best] > 0]


def label_model(votes: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability that each text is toxic, from a matrix of texts and voters (1: fires) and the given labels.

    Expectation-maximisation over the rates at which voters fire on each class.
    A voter's evidence is divided by how much it correlates with others within
    the classes, so voters that repeat each other don't count twice. The labels
    are one more voter, whose rates are estimated too. They give the first guess,
    which ties the classes to their meaning. As they don't come from single words,
    their evidence isn't divided.
    """
    posterior = np.where(labels == 1, 0.9, 0.05)
    votes = np.column_stack([votes, labels == 1]).astype(float)
    share = np.ones(votes.shape[1])
    for step in range(steps):
        weight = np.stack([1 - posterior, posterior])
        size = weight.sum(axis=1, keepdims=True)
        rates = (weight @ votes + [[0.01], [0.1]]) / (size + 1)
        if step % 10 == 9:
            spread = sum((votes - r).T @ ((votes - r) * w[:, None]) for r, w in zip(rates, weight, strict=True))
            scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
            alike = np.clip(spread / scale / scale[:, None], 0, 1)
            share = 1 / np.maximum(np.where(alike > 0.1, alike, 0).sum(axis=1), 1)
            share[-1] = 1
        fires, silent = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        odds = np.log(size[1, 0] + 1) - np.log(size[0, 0] + 1)
        odds = odds + votes @ (share * fires) + (1 - votes) @ (share * silent)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def train_linear(features: list[np.ndarray], targets: np.ndarray, steps: int = 1500, sparsity: float = 5e-5) -> ToxicityModel:
    """Logistic regression on probabilities, with an L1 penalty, by accelerated proximal gradient steps.

    Features that say nothing about the targets on their own get no weight.
    """
    useful = np.zeros(1 << _FEATURE_BITS, dtype=bool)
    useful[telling_features(features, targets, 2)] = True
    features = [f[useful[f]] for f in features]
    sizes = np.array([len(f) for f in features])
    columns = np.concatenate(features)
    rows = np.repeat(np.arange(len(features)), sizes)
    used, columns = np.unique(columns, return_inverse=True)
    weights = ahead = np.zeros(len(used))
    base = base_ahead = 0.0
    rate = 4.0 / max(1.0, float(np.quantile(sizes, 0.99)))
    for step in range(steps):
        odds = np.bincount(rows, ahead[columns], minlength=len(features)) + base_ahead
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - targets) / len(features)
        moved = ahead - rate * np.bincount(columns, error[rows], minlength=len(used))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity, 0)
        moved_base = base_ahead - rate * error.sum()
        speed = step / (step + 3)
        ahead, base_ahead = moved + speed * (moved - weights), moved_base + speed * (moved_base - base)
        weights, base = moved, moved_base
    table = np.zeros(1 << _FEATURE_BITS, dtype=np.float32)
    table[used] = weights
    return ToxicityModel(table, float(base))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on ``sample`` rows of ``labels`` (``doc_id``, ``toxic``) and their texts in ``docs``.

    Without any labelled text all scores are 0.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit("sample")), "toxic").limit(sample)

    @F.pandas_udf("features binary, votes binary")
    def seen(texts: pd.Series) -> pd.DataFrame:
        words = [_words(t) for t in texts]
        return pd.DataFrame({"features": [_features(w).tobytes() for w in words],
                             "votes": [_fixed_votes(t, w) for t, w in zip(texts, words, strict=True)]})

    # The sample has a fixed size, so it can go to every executor and its features to the driver.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", seen("text").alias("seen")).select("doc_id", "toxic", "seen.*")
            .toPandas().sort_values(["doc_id", "toxic", "features"]))
    if not len(rows):
        return ToxicityModel(np.zeros(1 << _FEATURE_BITS, np.float32), -np.inf)
    features = [np.frombuffer(f, np.int32) for f in rows["features"]]
    toxic = rows["toxic"].to_numpy(dtype=np.int64)
    learned = telling_features(features, toxic, 8, LEARNED_VOTERS)
    votes = np.column_stack([np.frombuffer(b"".join(rows["votes"]), np.uint8).reshape(len(rows), -1),
                             [np.isin(learned, f) for f in features]]).astype(float)
    return train_linear(features, label_model(votes, toxic))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic; null and empty texts get that of a text without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = np.array([model.weights[_features(_words(t))].sum(dtype=float) for t in texts]) + model.intercept
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -700, 700))))

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, kept out of fitting."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def toxicity_scores(spark, folder: str) -> DataFrame:
    """The toxicity of every document, fitted on the labels of documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
