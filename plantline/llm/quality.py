"""Quality scores from supervised subword embeddings.

Words, word pairs and character n-grams are hashed to places of a table of small vectors.  A text is
the average of its features' vectors, and a softmax layer turns that into a probability.  Vectors and
layer are learned together by stochastic gradient descent.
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
FEATURE_BITS = 18
#: Lengths of character n-grams; one may begin or end with the space beside a word, but none spans it.
CHARACTER_GRAMS = (3, 4)
FACTORS = powers(0xE7037ED1A0B428DB, 8)[1:]


@dataclass(frozen=True)
class QualityModel:
    """What each place adds to the log odds of a text made of it alone, and the odds of an empty text.

    Average and layer are linear up to the softmax, so a place's vector is needed only as this product.
    """

    pull: np.ndarray
    bias: float


def _places(grams: np.ndarray, kind: int) -> np.ndarray:
    return (mixed(grams + np.uint64(kind)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature place of every word, word pair and character n-gram, repeats included."""
    words, begin = word_hashes(texts)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(begin))
    beside = text[:-1] == text[1:]
    of, places = [text, text[:-1][beside]], [_places(words, 1)]
    # all pairs of a word with itself are one feature, as stuttering tells more than what is stuttered
    pairs = np.where(words[:-1] == words[1:], np.uint64(0), words[:-1] * FACTORS[0] + words[1:] * FACTORS[1])
    places.append(_places(pairs[beside], 2))

    # every text stands between spaces; its letters keep their case
    spaced = [f" {t or ''} " for t in texts.to_pylist()]
    letters = np.frombuffer("".join(spaced).encode("utf-32-le", "replace"), np.uint32)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in spaced])
    space = (letters <= 32) | (letters == 0xA0) | (letters == 0x3000)
    spaces, codes = np.cumsum(space, dtype=np.int32), np.where(space, 32, letters).astype(np.uint64)
    for n in CHARACTER_GRAMS:
        count = max(0, len(codes) - n + 1)
        grams = np.zeros(count, np.uint64)
        for k in range(n):
            grams += codes[k:k + count] * FACTORS[k]
        whole = spaces[n - 2:n - 2 + count] == spaces[:count]
        of.append(text[:count][whole])
        places.append(_places(grams[whole], n))
    return np.concatenate(of), np.concatenate(places)


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 4, width: int = 8,
          rate: float = 8.0, seed: int = 3) -> QualityModel:
    """Learn from each text's distinct places and their shares of its features, in seeded order.

    The rate falls evenly to zero.  Labels are 0 or 1.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / width, 1 / width, (1 << FEATURE_BITS, width)).astype(np.float32)
    layer, bias = np.zeros((2, width), np.float32), np.zeros(2, np.float32)
    steps = passes * len(examples)
    for step, at in enumerate(np.concatenate([draw.permutation(len(examples)) for _ in range(passes)])):
        places, share = examples[at]
        used = vectors[places]
        mean = share @ used
        odds = layer @ mean + bias
        wrong = np.exp(odds - odds.max())
        wrong /= wrong.sum()
        wrong[labels[at]] -= 1
        wrong *= rate * (1 - step / steps)
        # a feature's part of the gradient is its share of the text; the root keeps rare ones learning
        vectors[places] = used - np.sqrt(share)[:, None] * (wrong @ layer) * 0.1
        layer -= np.outer(wrong, mean)
        bias -= 0.1 * wrong
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 16384) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers.

    At most ``most_rows`` labelled rows are used, chosen by a fixed hash of the id, so that one task
    can learn from them one after the other; the ids chosen are few and broadcast.  Null labels do not
    count, of several labels the highest does.  Without labels every text scores 0.5.
    """
    draw = F.xxhash64("doc_id", F.lit(29))
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max("quality").cast("int").alias("quality")).withColumn("draw", draw)
              .orderBy("draw", "doc_id").limit(most_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("draw", "doc_id", "text", "quality")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, truth = [], []
        for batch in batches:
            for _, texts in in_pieces(batch["text"]):
                text, place = subwords(texts)
                pair, count = np.unique((text.astype(np.int64) << FEATURE_BITS) + place, return_counts=True)
                ends = np.searchsorted(pair, np.arange(1, len(texts)) << FEATURE_BITS)
                places = np.split((pair & ((1 << FEATURE_BITS) - 1)).astype(np.int32), ends)
                examples.extend((p, (c / max(1, c.sum())).astype(np.float32)) for p, c in zip(places, np.split(count, ends)))
            truth.append(batch["quality"].to_numpy())
        if examples:
            model = train(examples, np.concatenate(truth))
            yield pa.record_batch({"pull": pa.array([model.pull.astype(np.float32).tobytes()]), "bias": [model.bias]})

    fitted = sample.repartition(1).sortWithinPartitions("draw", "doc_id").mapInArrow(fit, "pull binary, bias double").collect()
    if not fitted:
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted[0]["pull"], np.float32), fitted[0]["bias"])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with ``score``, the probability that its text is good.

    All features of the whole text count alike.  Null and empty texts get the score that the model
    gives without any feature.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in batches:
            odds = np.full(len(batch), model.bias)
            for begin, texts in in_pieces(batch["text"]):
                text, place = subwords(texts)
                total = np.bincount(text, model.pull[place], minlength=len(texts))
                odds[begin:begin + len(texts)] += total / np.maximum(1, np.bincount(text, minlength=len(texts)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(odds, -35, 35)))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a row's label is kept for testing: a fifth of all ids, by CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
