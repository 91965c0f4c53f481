"""Toxicity scores from confirmed toxic examples and unlabelled text.

Few toxic documents are ever confirmed, and everything else is unlabelled rather
than clean. The classifiers here are trained with the non-negative
positive-unlabelled risk: the loss of calling unlabelled text toxic is corrected
by the share of toxic text expected in it, and when the corrected part turns
negative, which is a sign of over-fitting, its gradient is reversed.

Features are the words of a text and their first four and five letters, so that
inflected forms count together. Only features that are clearly more frequent in
toxic examples than elsewhere enter the model; a text without any gets the
score of the intercept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import LOWER_CODES, chunks, span_hashes

#: Most confirmed texts, and most unlabelled ones, read to fit the classifiers.
CONFIRMED, UNLABELLED = 2_500, 7_500

#: Most features of a classifier.
FEATURES = 20_000

#: Classifiers trained on different parts of the sample; their scores are averaged.
MODELS = 3

#: Score from which a text counts as toxic.
REJECT = 0.3

_PREFIXES = (4, 5)

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (number of texts, text number, feature hash) for runs of texts; a feature may come twice."""
    for lo, hi, data, offsets in chunks(column):
        inside = np.concatenate(([False], _LETTER[data], [False]))
        breaks = np.zeros(len(data) + 1, dtype=bool)
        breaks[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
        text = np.searchsorted(offsets, starts, side="right") - 1
        # letters begin where no continuation byte stands
        letters = np.concatenate((np.flatnonzero((data & 0xC0) != 0x80), [len(data)]))
        first = np.searchsorted(letters, starts)
        hashes, owners = [span_hashes(data, starts, ends, LOWER_CODES)], [text]
        for size in _PREFIXES:
            stop = letters[np.minimum(first + size, len(letters) - 1)]
            long = stop < ends
            hashes.append(span_hashes(data, starts[long], stop[long], LOWER_CODES) ^ np.uint64(size))
            owners.append(text[long])
        yield hi - lo, np.concatenate(owners), np.concatenate(hashes)


def _matrix(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of some texts, as two columns."""
    owners, features, before = [], [], 0
    for n, owner, feature in text_features(pa.array(texts, pa.string())):
        order = np.lexsort((feature, owner))
        owner, feature = owner[order], feature[order]
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (feature[1:] != feature[:-1])
        owners.append(owner[new] + before)
        features.append(feature[new])
        before += n
    return np.concatenate([*owners, np.zeros(0, np.int64)]), np.concatenate([*features, np.zeros(0, np.uint64)])


def choose_features(owner: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Sorted features whose frequency in toxic texts clearly exceeds that in the others."""
    found, which = np.unique(feature, return_inverse=True)
    in_toxic = np.bincount(which, toxic[owner], len(found))
    in_rest = np.bincount(which, ~toxic[owner], len(found))
    share, rest_share = in_toxic / max(1, toxic.sum()), in_rest / max(1, (~toxic).sum())
    # standard errors above an equal frequency; few chance finds reach the limit
    error = np.sqrt((share + rest_share + 1e-9) / max(1, toxic.sum()))
    gain = np.where((in_toxic >= 3) & (share > 3 * rest_share), (share - rest_share) / error, 0)
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    return np.sort(found[best[gain[best] > 1.5]])


def fit_classifier(owner: np.ndarray, column: np.ndarray, size: int, toxic: np.ndarray, prior: float,
                   steps: int = 300, rate: float = 0.5, decay: float = 1e-4) -> tuple[np.ndarray, int]:
    """Weights (the intercept last) that minimise the non-negative positive-unlabelled risk, and the number of corrected steps.

    ``owner`` and ``column`` list which text has which feature. ``toxic`` marks the
    confirmed texts; the others are unlabelled, and a share ``prior`` of them is toxic. The loss is logistic.
    """
    n = len(toxic)
    confirmed = toxic.sum()
    weights = np.zeros(size + 1)
    weights[-1] = np.log(prior / (1 - prior))
    if not 0 < confirmed < n:
        return weights, 0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    positive, unlabelled = toxic / confirmed, ~toxic / (n - confirmed)
    corrected = 0
    for step in range(1, steps + 1):
        score = np.bincount(owner, weights[column], n) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_clean = np.logaddexp(0, score)  # loss when called clean
        negative_risk = unlabelled @ as_clean - prior * (positive @ as_clean)
        of_negative = (unlabelled - prior * positive) * chance
        if negative_risk >= 0:
            slope = prior * positive * (chance - 1) + of_negative
        else:  # no such risk exists: the classifier has learned single texts, so step back
            slope, corrected = -of_negative, corrected + 1
        gradient = np.append(np.bincount(column, slope[owner], size), slope.sum()) + decay * np.append(weights[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6) / np.sqrt(step)
    return weights, corrected


def toxic_share(score: np.ndarray, toxic: np.ndarray) -> float:
    """The share of toxic texts among unlabelled ones, from scores of both; never 0 or 1.

    Among the unlabelled texts, those above any limit include the toxic ones above it. So the share can't be more
    than their frequency there, divided by that among confirmed texts. The limit that allows the least is taken.
    """
    if not 0 < toxic.sum() < len(toxic):
        return 1e-3
    limits = np.quantile(score[toxic], np.arange(0.1, 0.65, 0.1))
    above = [(score[~toxic] >= limit).mean() / (score[toxic] >= limit).mean() for limit in limits]
    return float(np.clip(min(above), 1e-3, 1 - 1e-3))


class ToxicityModel:
    """Averaged classifiers over a common list of features."""

    def __init__(self, features: np.ndarray, weights: np.ndarray):
        self.features, self.weights = features, weights

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, prior: float) -> ToxicityModel:
        """Train on some texts of which ``toxic`` marks the confirmed ones; ``prior`` is a first guess at the toxic share of the others."""
        owner, feature = _matrix(texts)
        features = choose_features(owner, feature, toxic)
        at = np.searchsorted(features, feature)
        known = at < len(features)
        known[known] = features[at[known]] == feature[known]
        owner, column = owner[known], at[known]
        shares = []
        parts = [np.arange(len(toxic)) % MODELS != part for part in range(MODELS)]  # each leaves out another part of the texts

        def fitted(own: np.ndarray, share: float) -> np.ndarray:
            used = own[owner]
            return fit_classifier((np.cumsum(own) - 1)[owner[used]], column[used], len(features), toxic[own], share)[0]

        for own in parts:  # scores of texts that were not learned tell how many are toxic
            score = np.bincount(owner, fitted(own, prior)[column], len(toxic))
            shares.append(toxic_share(score[~own], toxic[~own]))
        return cls(features, np.stack([fitted(own, float(np.mean(shares))) for own in parts]))

    def score(self, column: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        out = []
        for n, owner, feature in text_features(column):
            at = np.minimum(np.searchsorted(self.features, feature), max(0, len(self.features) - 1))
            known = self.features[at] == feature if len(self.features) else np.zeros(len(feature), dtype=bool)
            pairs = np.unique(np.stack((owner[known], at[known]), 1), axis=0)
            sums = [np.bincount(pairs[:, 0], w[pairs[:, 1]], n) + w[-1] for w in self.weights]
            out.append((1 / (1 + np.exp(-np.clip(sums, -30, 30)))).mean(axis=0))
        return np.concatenate([*out, np.zeros(0)])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``CONFIRMED`` toxic texts and at most ``UNLABELLED`` others.

    ``labels`` (``doc_id``, ``toxic``) tells which texts are confirmed. Unlabelled texts are drawn from all
    ``docs`` (``doc_id``, ``text``), whatever their labels. Both are chosen by a hash of their id. Toxic texts
    are labelled more readily than others, so their share of all labelled rows is only a first guess at the
    prior, which is then estimated; it is never taken as 0 or 1. Null labels say nothing and are left out.

    One task fits the classifiers, and only their weights reach the driver.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("toxic") == 1).alias("toxic"))
    counts = dict(labels.groupBy("toxic").count().collect())
    prior = min(1 - 1e-3, max(1e-3, counts.get(True, 0) / max(1, sum(counts.values()))))
    chosen = [ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("toxic", F.lit(toxic))
              for ids, most, toxic in ((labels.where("toxic").select("doc_id"), CONFIRMED, True),
                                       (docs.select("doc_id").where("doc_id is not null"), UNLABELLED, False))]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        model = ToxicityModel.fit([text for text, _ in rows], np.array([toxic for _, toxic in rows], dtype=bool), prior)
        yield pa.RecordBatch.from_arrays([pa.array([model.features.tobytes()]), pa.array([model.weights.tobytes()])], names=["features", "weights"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic")
    found = texts.coalesce(1).mapInArrow(fit, "features binary, weights binary").first()
    return ToxicityModel(np.frombuffer(found.features, np.uint64), np.frombuffer(found.weights).reshape(MODELS, -1))


def score_documents(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add ``column`` to all rows of ``docs``, from ``text`` alone; a null text scores like an empty one."""
    rest = [c for c in docs.columns if c != column]
    schema = docs.select(*rest).withColumn(column, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*rest, column])

    return docs.select(*rest).mapInArrow(run, schema)
