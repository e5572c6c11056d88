"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: every coordinate has its own learning rate, and an L1 penalty
leaves few weights, which fit into every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.llm.words import in_pieces, mixed, powers, word_hashes

#: Features fall into 2 ** FEATURE_BITS places.
FEATURE_BITS = 20
#: Words of each feature, as offsets from its first: single words, pairs, and pairs that skip one or two words.
GRAMS = ((0,), (0, 1), (0, 2), (0, 3))


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature place, and the score without any feature as log odds."""

    places: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature place of every n-gram and skip-gram, repeats included."""
    words, begin = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(begin))
    factor, of, places = powers(0xA0761D6478BD642F, 8)[1:], [], []
    for number, offsets in enumerate(GRAMS):
        count = max(0, len(words) - offsets[-1])
        gram = np.full(count, number, np.uint64)
        for offset in offsets:
            gram += words[offset:offset + count] * factor[offset]
        inside = text[:count] == text[offsets[-1]:offsets[-1] + count]
        of.append(text[:count][inside])
        places.append((mixed(gram[inside]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    return np.concatenate(of), np.concatenate(places)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, passes: int = 3, alpha: float = 1.0,
             beta: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> ToxicityModel:
    """Fit on distinct feature places per text, in the order given.

    A weight follows from its sum of adjusted gradients ``pull`` and sum of squared gradients
    ``seen``, and is zero while the pull does not exceed ``l1``.  The bias has no penalty.
    """
    pull, seen = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)
    penalty = np.full(len(pull), l1)
    penalty[-1] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        strength = np.maximum(np.abs(pull[at]) - penalty[at], 0.0)
        return -np.sign(pull[at]) * strength / ((beta + np.sqrt(seen[at])) / alpha + l2)

    bias = np.int32(len(pull) - 1)
    for _ in range(passes):
        for places, label in zip(examples, labels, strict=True):
            at = np.append(places, bias)
            now = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(now.sum(), -35, 35))) - label
            grown = seen[at] + gradient * gradient
            pull[at] += gradient - (np.sqrt(grown) - np.sqrt(seen[at])) / alpha * now
            seen[at] = grown
    final = weights(slice(None))
    places = np.flatnonzero(final[:-1])
    return ToxicityModel(places, final[places], float(final[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 16384) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    At most ``most_rows`` labelled rows are used, chosen by a fixed hash of the id, so one task can
    take them one after the other; the ids chosen are few and broadcast.  Null labels do not count,
    of several labels the highest does.  Without labels every text scores 0.5.
    """
    draw = F.xxhash64("doc_id", F.lit(11))
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .withColumn("draw", draw).orderBy("draw", "doc_id").limit(most_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("draw", "doc_id", "text", "toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, truth = [], []
        for batch in batches:
            for _, texts in in_pieces(batch["text"]):
                text, place = features(texts)
                by_text = np.argsort(text, kind="stable")
                parts = np.split(place[by_text], np.cumsum(np.bincount(text, minlength=len(texts)))[:-1])
                examples.extend(np.unique(p).astype(np.int32) for p in parts)
            truth.append(batch["toxic"].to_numpy())
        if examples:
            model = fit_ftrl(examples, np.concatenate(truth))
            yield pa.record_batch({"place": np.append(model.places, -1), "weight": np.append(model.weights, model.bias)})

    fitted = (sample.repartition(1).sortWithinPartitions("draw", "doc_id")
              .mapInArrow(fit, "place long, weight double").toPandas())
    weight = dict(zip(fitted["place"].tolist(), fitted["weight"].tolist(), strict=True))
    bias = weight.pop(-1, 0.0)
    return ToxicityModel(np.array(list(weight), np.int64), np.array(list(weight.values()), np.float64), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with ``score``, the probability that its text is toxic.

    The whole text counts, each feature once.  Null and empty texts get the model's bias.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.places] = model.weights
        for batch in batches:
            odds = np.full(len(batch), model.bias)
            for begin, texts in in_pieces(batch["text"]):
                text, place = features(texts)
                telling = weights[place] != 0
                once = np.unique((text[telling] << FEATURE_BITS) + place[telling])
                odds[begin:begin + len(texts)] += np.bincount(
                    once >> FEATURE_BITS, weights[once & ((1 << FEATURE_BITS) - 1)], minlength=len(texts))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(odds, -35, 35)))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a row's label is kept for testing: a quarter of all ids, by CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose text scores below ``threshold`` under a model fitted on ``labels``.

    Rows without a doc_id are kept; rows that repeat one stay only if all of their texts pass.
    """
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out(F.col("doc_id")))))
    rejected = scores.where(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
