"""Toxicity of texts from class-conditional Kneser-Ney models of the letters of their words.

Two models, of toxic and of ordinary texts, predict each letter from the five
before it. Both discount their own counts and hand what is left to the same
backoff model of shorter contexts, learned from all training words, so an
expression that is rare in one class is judged by how it is spelled. The difference of the two
log-likelihoods, by letter, is then turned into a probability.

As the backoff model is shared, it cancels where a class-specific count is missing:
one value for each letter sequence seen and one for each context seen are all that scoring needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.components import written

ORDER, CODE_BITS = 6, 10
WORDS = re.compile(r"[^\W\d_]+")
#: Bound of the labelled sample of each class; the rarer class is usually used whole.
MAX_LABELLED = 4_000
#: Documents of each class that calibration needs.
LEAST_CALIBRATED = 5
#: Words whose scores a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


def letter_sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every letter with the five before it, packed in a long, and where each word's sequences start."""
    pad = " " * (ORDER - 1)
    codes = np.frombuffer("".join(f"{pad}{w} " for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = (codes & ((1 << CODE_BITS) - 1)).astype(np.int64)
    packed = np.zeros(len(codes) - ORDER + 1, np.int64)
    for k in range(ORDER):
        packed = (packed << CODE_BITS) | codes[k : len(codes) - ORDER + 1 + k]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths + ORDER - 1)
    first = ends - lengths - (ORDER - 1)
    keep = np.zeros(len(codes) + 1, np.int64)
    np.add.at(keep, first, 1)
    np.add.at(keep, first + lengths, -1)
    return packed[np.cumsum(keep)[: len(packed)] > 0], np.cumsum(lengths) - lengths


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    distinct, at = np.unique(keys, return_inverse=True)
    return (distinct, *(np.bincount(at, v, len(distinct)) for v in values))


def _at(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of keys that are all in the sorted table."""
    return np.searchsorted(table, keys)


def _discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(once / max(1, once + 2 * twice), 0.1, 0.9))


def shared_backoff(grams: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of the last letter given one letter less of context, for distinct sequences."""
    levels = [grams]
    for k in range(ORDER - 1, 0, -1):
        levels.append(np.unique(levels[-1] & ((1 << (CODE_BITS * k)) - 1)))
    lower = np.full(len(levels[-1]), 1.0 / (1 << CODE_BITS))
    for k in range(1, ORDER):
        keys, longer = levels[ORDER - k], levels[ORDER - k - 1]
        mask = (1 << (CODE_BITS * k)) - 1
        left = np.bincount(_at(keys, longer & mask), minlength=len(keys)).astype(float)
        d = _discount(left)
        contexts, total, kinds = _sums(keys >> CODE_BITS, left, np.ones(len(keys)))
        c = _at(contexts, keys >> CODE_BITS)
        here = np.maximum(left - d, 0) / total[c] + d * kinds[c] / total[c] * lower
        lower = here[_at(keys, longer & mask)]
    return lower


@dataclass
class ToxicityModel:
    """What scoring needs: log-likelihood ratios by letter sequence and by context, and the calibration."""

    grams: np.ndarray
    gram_ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))
    known: dict[str, tuple[float, float]] = field(default_factory=dict)
    informed: bool = True

    def word_ratios(self, words: list[str]) -> list[tuple[float, float]]:
        """Log-likelihood ratio of each word and the same by letter."""
        found, starts = letter_sequences(words)

        def look(table: np.ndarray, values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if not len(table):
                return np.zeros(len(keys)), np.zeros(len(keys), bool)
            at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
            return values[at], table[at] == keys

        ratio, seen = look(self.grams, self.gram_ratios, found)
        fallback, context_seen = look(self.contexts, self.context_ratios, found >> CODE_BITS)
        sums = np.add.reduceat(np.where(seen, ratio, np.where(context_seen, fallback, 0.0)), starts)
        return list(zip(sums.tolist(), (sums / (np.diff(starts, append=len(found)))).tolist()))

    def features(self, text: str | None) -> list[float]:
        """Mean ratio by letter, the two strongest expressions, and how many strong ones there are."""
        words = WORDS.findall((text or "").lower())
        if not words:
            return [1.0, 0.0, 0.0, 0.0, 0.0]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if new := [w for w in set(words) if w not in self.known]:
            self.known.update(zip(new, self.word_ratios(new)))
        ratios = np.array([self.known[w] for w in words])
        top = np.sort(np.partition(ratios[:, 0], -2)[-2:] if len(words) > 1 else np.r_[0.0, ratios[:, 0]])
        mean = ratios[:, 0].sum() / (sum(map(len, words)) + len(words))
        return [1.0, float(np.clip(mean, -1, 1)) * 10, *np.clip(top[::-1], -5, 15) / 5, float(np.log1p((ratios[:, 0] > 5).sum()))]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, self.features(text)), -30, 30))))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}


def fit_ratios(words: list[str], toxic: np.ndarray, ordinary: np.ndarray) -> ToxicityModel:
    """Learn both models from distinct words with how often each class has them."""
    if not words:
        none = np.zeros(0, np.int64)
        return ToxicityModel(none, np.zeros(0), none, np.zeros(0))
    found, starts = letter_sequences(words)
    of = np.repeat(np.arange(len(words)), np.diff(starts, append=len(found)))
    grams, *counts = _sums(found, toxic[of], ordinary[of])
    backoff = shared_backoff(grams)
    contexts = np.unique(grams >> CODE_BITS)
    c = _at(contexts, grams >> CODE_BITS)
    gram_logs, context_logs = [], []
    for n in counts:
        d = _discount(n)
        total, kinds = np.bincount(c, n, len(contexts)), np.bincount(c, n > 0, len(contexts))
        left = np.where(total > 0, d * np.minimum(kinds, total) / np.maximum(total, 1e-9), 1.0)
        own = np.where(total[c] > 0, np.maximum(n - d, 0) / np.maximum(total[c], 1e-9), 0.0)
        gram_logs.append(np.log(own + left[c] * backoff))
        context_logs.append(np.log(left))
    return ToxicityModel(
        grams, (gram_logs[0] - gram_logs[1]).astype(np.float32), contexts, (context_logs[0] - context_logs[1]).astype(np.float32)
    )


def calibrated(features: np.ndarray, toxic: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weight * (p - toxic)) + ridge * w
        curve = (features * (weight * p * (1 - p) + 1e-9)[:, None]).T @ features + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def uninformed(rate: float) -> ToxicityModel:
    """A model that can't tell texts apart and scores all of them with one rate."""
    model = fit_ratios([], np.zeros(0), np.zeros(0))
    model.weights[0] = np.clip(np.log(max(rate, 1e-13) / max(1 - rate, 1e-13)), -30, 30)
    model.informed = False
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Train on at most ``max_labelled`` documents of each class, chosen by a hash of their ids.

    Three quarters of them teach the letter models; the rest, which the models have
    not seen, teach how a ratio becomes a probability at the labels' own rate. Null
    labels, and labels without a document, are left out. Where fewer than ``LEAST_CALIBRATED``
    documents of either class are left to learn the probability from, the model is not
    ``informed``: it scores every text with the rate of toxic labels.
    """
    marked = labels.select(F.col(id_column).alias("doc"), F.col(label_column).cast("int").alias("toxic")).where("toxic in (0, 1)")
    totals = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return uninformed(float(totals.get(1, 0) > 0))
    order = F.xxhash64("doc", F.lit(3))
    chosen = [marked.where(F.col("toxic") == t).orderBy(order, "doc").limit(max_labelled) for t in (0, 1)]
    sample = written(  # both parts are bounded, so the ids may be broadcast
        docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
        .join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "doc")
        .withColumn("learn", F.pmod(order, F.lit(4)) != 0),
        "labelled",
    )
    words = (
        sample.where("learn").select("toxic", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")).toPandas()
    )
    model = fit_ratios(words["word"].tolist(), words["t"].to_numpy(float), words["o"].to_numpy(float))

    @F.pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.features(t) for t in batch])

    rest = sample.where("not learn").select("toxic", features("text").alias("x")).toPandas()
    toxic = rest["toxic"].to_numpy(float)
    if min(toxic.sum(), (1 - toxic).sum()) < LEAST_CALIBRATED:
        return uninformed(totals[1] / sum(totals.values()))
    share = np.where(toxic == 1, totals[1] / toxic.sum(), totals[0] / (1 - toxic).sum())
    model.weights = calibrated(np.array(rest["x"].tolist()), toxic, share * len(rest) / sum(totals.values()))
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic, by its whole text; null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(t) for t in batch], dtype=float)

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below the threshold.

    A model that isn't informed can't single out documents, so all of them stay.
    """
    if not model.informed:
        return docs
    return docs.where(toxicity_score(F.col(text_column), model) < threshold)
