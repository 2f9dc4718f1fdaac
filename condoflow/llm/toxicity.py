"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier over hashed words and word beginnings is trained by non-negative
positive-unlabelled learning.  Only the toxic examples are taken at their word; the
risk on clean text is what the unlabelled texts show, less the share that toxic texts
have in it, and is kept from going below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condoflow.llm.decontamination import LOWER, NOT_WORD
from condoflow.llm.texts import SpanHashes, buffer, map_texts, mix, spans

FEATURE_BITS = 20
#: Bytes of a word's beginning that count as features, besides the whole word.
BEGINNINGS = (4, 5)
#: Most examples of each kind that a model is fitted on, and the passes over them.
MAX_EXAMPLES = 6000
PASSES = 20
BATCH_EXAMPLES = 500
LEARNING_RATE = 0.05
DECAY = 1e-4
#: Bound on the prior, away from 0 and 1.
LEAST_PRIOR = 1e-3
#: Standard errors taken off the evidence of a feature.
DOUBT = 1.5
#: How far the share of texts called toxic may be from the prior, as a part of it.
PRIOR_MARGIN = 0.2


def text_features(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature numbers of the distinct features in each text, in order of text.

    ``known`` marks the features to look at; the default is all.
    """
    data, offsets = buffer(column)
    data = LOWER[data]
    starts, ends, text = spans(data, offsets, NOT_WORD)
    hashes = SpanHashes(data)
    kinds = [hashes.of(starts, ends)]
    kinds += [mix(hashes.of(starts, np.minimum(starts + size, ends)) + np.uint64(size)) for size in BEGINNINGS]
    features = np.concatenate(kinds) >> np.uint64(64 - FEATURE_BITS)
    text = np.tile(text, len(kinds)).astype(np.uint64)
    if known is not None:
        chosen = known[features]
        text, features = text[chosen], features[chosen]
    pairs = np.unique((text << np.uint64(FEATURE_BITS)) | features)
    return (pairs >> np.uint64(FEATURE_BITS)).astype(np.int64), (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        text, features = text_features(column, self.weights != 0)
        return 1 / (1 + np.exp(-self.bias - np.bincount(text, self.weights[features], len(column))))


def _rows(examples: list[np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own = [examples[k] for k in chosen]
    return np.repeat(np.arange(len(own)), [len(x) for x in own]), np.concatenate([np.zeros(0, np.int64), *own])


def _evidence(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> np.ndarray:
    """How strongly each feature sets toxic texts apart from clean ones: log ratio of its
    shares, less its own doubt.  Clean texts have what the unlabelled have beyond their toxic part."""
    in_toxic, in_all = (
        np.bincount(np.concatenate([np.zeros(0, np.int64), *x]), minlength=1 << FEATURE_BITS) for x in (toxic, unlabelled)
    )
    clean = np.maximum(in_all - prior * len(unlabelled) / max(len(toxic), 1) * in_toxic, 0)
    n_clean = (1 - prior) * len(unlabelled)
    ratio = np.log((in_toxic + 0.5) / (len(toxic) + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    doubt = np.sqrt(1 / (in_toxic + 0.5) + 1 / (clean + 0.5))
    return np.sign(ratio) * np.maximum(np.abs(ratio) - DOUBT * doubt, 0)


def _threshold(logits: np.ndarray, prior: float) -> float:
    """A logit that leaves about the prior's share of texts above it, in the widest gap near there."""
    logits = np.sort(logits)
    low, high = (int(len(logits) * (1 - share * prior)) for share in (1 + PRIOR_MARGIN, 1 - PRIOR_MARGIN))
    near = logits[max(low - 1, 0) : high + 1]
    gap = int(np.argmax(np.diff(near))) if len(near) > 1 else 0
    return float(near[gap : gap + 2].mean()) if len(near) else 0.0


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, seed: int = 0) -> ToxicityModel:
    """Fit on the feature numbers of toxic and unlabelled texts; ``prior`` is the share of toxic text.

    Each feature is scaled by its evidence, so the many words that a few texts happen
    to have cannot stand in for the words that make texts toxic.
    """
    if not toxic:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), LEAST_PRIOR - 1)
    scale = _evidence(toxic, unlabelled, prior)
    toxic, unlabelled = ([x[scale[x] != 0] for x in kind] for kind in (toxic, unlabelled))
    random = np.random.default_rng(seed)
    weights, bias = np.zeros(len(scale)), np.log(prior / (1 - prior))
    speed, bias_speed = np.full(len(scale), 1e-8), 1e-8
    steps = max(1, -(-len(unlabelled) // BATCH_EXAMPLES))
    for _ in range(PASSES):
        for own_p, own_u in zip(
            np.array_split(random.permutation(len(toxic)), steps),
            np.array_split(random.permutation(len(unlabelled)), steps),
            strict=True,
        ):
            if not len(own_p) or not len(own_u):
                continue
            (row_p, at_p), (row_u, at_u) = _rows(toxic, own_p), _rows(unlabelled, own_u)
            p, u = (
                1 / (1 + np.exp(-bias - np.bincount(row, (weights * scale)[at], len(own))))
                for row, at, own in ((row_p, at_p, own_p), (row_u, at_u, own_u))
            )
            # Logistic loss: -log(1 - score) for clean text, -log(score) for toxic text.
            clean_risk = -np.log1p(1e-9 - u).mean() + prior * np.log1p(1e-9 - p).mean()
            if clean_risk >= 0:
                slope_p, slope_u = prior * (p - 1) - prior * p, u
            else:  # step back from fitting the unlabelled texts as clean
                slope_p, slope_u = prior * p, -u
            slope_p, slope_u = slope_p / len(own_p), slope_u / len(own_u)
            slope = np.bincount(at_p, slope_p[row_p], len(scale)) + np.bincount(at_u, slope_u[row_u], len(scale))
            slope = slope * scale + DECAY * weights
            speed += slope**2
            weights -= LEARNING_RATE * slope / np.sqrt(speed)
            bias_slope = slope_p.sum() + slope_u.sum()
            bias_speed += bias_slope**2
            bias -= LEARNING_RATE * bias_slope / np.sqrt(bias_speed)
    weights = weights * scale
    row, at = _rows(unlabelled, np.arange(len(unlabelled)))
    # A text without any telling feature has logit 0 and is not toxic.
    threshold = max(_threshold(np.bincount(row, weights[at], len(unlabelled)), prior), LEAST_PRIOR)
    return ToxicityModel(weights.astype(np.float32), -threshold)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Fit a model on documents with a ``toxic`` label of 1, and on as many labelled ones taken as unlabelled.

    At most ``examples`` of each kind are used, chosen by a hash of their id.  The prior
    is the share of ones over all ``labels``.  Without a toxic example no text scores 0.5.
    """
    labels = labels.select(F.col(id_column).alias("id"), "toxic").dropna()
    chosen = labels.orderBy(F.xxhash64("id"), "toxic").limit(examples).withColumn("kind", F.lit(0))
    toxic = labels.filter("toxic = 1").orderBy(F.xxhash64("id")).limit(examples).withColumn("kind", F.lit(1))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0
    # Both samples are bounded by the parameter, so they can be sent to every task.
    texts = docs.select(F.col(id_column).alias("id"), "text").join(F.broadcast(chosen.union(toxic)), "id")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, features = text_features(batch.column(1))
        offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(features.astype(np.int32)))
        return pa.RecordBatch.from_arrays([batch.column(0), lists], ["kind", "features"])

    found = map_texts(texts.select("kind", "text"), run, "kind int, features array<int>").toArrow()
    kinds = [[], []]
    for kind, features in zip(found["kind"].to_pylist(), found["features"], strict=True):
        kinds[kind].append(features.values.to_numpy())
    return fit(kinds[1], kinds[0], min(max(prior, LEAST_PRIOR), 1 - LEAST_PRIOR))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """Id and ``score`` (0 to 1, toxic from 0.5 on) of each row, by its text alone.

    Null and empty texts get the score of a text without telling words, which is below 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = pa.array(shared.value.scores(batch.column(1)), pa.float64())
        return pa.RecordBatch.from_arrays([batch.column(0), scores], [id_column, "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs.select(id_column, "text"), run, f"`{id_column}` {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, all columns, that score below 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(shared.value.scores(batch.column("text")) < 0.5))

    return map_texts(docs, run, docs.schema)


def in_fold(id_column: str, folds: int = 5) -> Column:
    """Whether a row belongs to the fold kept out of training: crc32 of the id's text divides by ``folds``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0, F.lit(False))
