"""Document quality by attention-based multiple-instance learning.

Labels exist per document, but what makes a text poor often sits in a part of it.
So a document is a bag of *passages* of 64 words. Each passage is described by the
make-up of its letters and words and encoded by a small layer. A gated attention
network, trained on the document labels alone, weighs the passages; the weighted
mean of their encodings is scored. Every passage of every text takes part.

The model is fitted on the driver on a bounded sample of labelled documents
(``sample_docs``); the features of the sample are computed on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from timeledger.llm.tables import read_table
from timeledger.llm.words import shingles, words

PASSAGE_WORDS = 64
SAMPLE_DOCS = 6_000
THRESHOLD = 0.3  # a document scoring less is rejected
HIDDEN, GATE = 16, 8
EPOCHS, BATCH_DOCS, RATE = 40, 64, 0.01

#: Kinds of bytes counted in a passage; the last takes what the others leave.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?()-", b"!", b"|", b"#*$%&<>@^~=+_/\\{}[]`", b"\n")
KIND = np.full(256, len(KINDS), np.int64)
for number, letters in enumerate(KINDS):
    KIND[list(letters)] = number
N_FEATURES = len(KINDS) + 6


def passage_features(text: str | None) -> np.ndarray:
    """One row per passage: shares of byte kinds, word length, repetition, and length of the passage.

    A text without words is one passage of zeros.
    """
    data = (text or "").encode("utf-8", "replace")
    starts, ends, hashes = words(data)
    n = len(starts)
    if not n:
        return np.zeros((1, N_FEATURES), np.float32)
    first = np.arange(0, n, PASSAGE_WORDS)
    count = np.diff([*first, n])
    begins = np.array([0, *starts[first[1:]]])
    size = np.diff([*begins, len(data)])
    kinds = KIND[np.frombuffer(data, np.uint8)]
    passage = np.repeat(np.arange(len(first)), size)
    shares = np.bincount(passage * (len(KINDS) + 1) + kinds, minlength=len(first) * (len(KINDS) + 1))
    shares = shares.reshape(len(first), -1)[:, :len(KINDS)] / count[:, None]

    of_word = np.repeat(np.arange(len(first)), count)
    distinct = np.unique(hashes ^ (of_word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    distinct = np.bincount(of_word[distinct], minlength=len(first)) / count
    doubled = np.bincount(of_word[1:], hashes[1:] == hashes[:-1], len(first)) / count
    runs = shingles(hashes, 4)
    _, back, often = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.bincount(of_word[:len(runs)], often[back] > 1, len(first)) / count
    length = np.add.reduceat(ends - starts, first) / count
    spread = np.sqrt(np.add.reduceat((ends - starts).astype(float) ** 2, first) / count - length ** 2 + 1e-9)
    rest = np.stack([distinct, doubled, again, length / 10, spread / 10, np.log1p(count) / 4], axis=1)
    return np.hstack([np.minimum(shares, 20), rest]).astype(np.float32)


class QualityModel(NamedTuple):
    """Weights of the passage encoder, the gated attention and the score; mean and scale of the features."""

    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    score: np.ndarray


def with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def forward(model: QualityModel, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """All intermediate values for the bags that begin at ``starts``; ``p`` is the score of each."""
    x = with_one((features - model.mean) / model.scale)
    h = np.tanh(x @ model.encode)
    h1 = with_one(h)
    a, g = np.tanh(h1 @ model.attend), 1 / (1 + np.exp(-(h1 @ model.gate)))
    bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
    e = (a * g) @ model.weigh
    e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
    w = e / np.add.reduceat(e, starts)[bag]
    z = with_one(np.add.reduceat(w[:, None] * h, starts))
    return {"x": x, "h": h, "h1": h1, "a": a, "g": g, "bag": bag, "w": w, "z": z, "p": 1 / (1 + np.exp(-(z @ model.score)))}


def gradients(model: QualityModel, v: dict[str, np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean logistic loss, in the order of the model's weights."""
    error = (v["p"] - labels) / len(labels)
    dz = error[:, None] * model.score[:-1]
    to_weight = (dz[v["bag"]] * v["h"]).sum(axis=1)
    mean = np.bincount(v["bag"], v["w"] * to_weight)
    de = v["w"] * (to_weight - mean[v["bag"]])
    inner = de[:, None] * model.weigh
    da, dg = inner * v["g"] * (1 - v["a"] ** 2), inner * v["a"] * v["g"] * (1 - v["g"])
    dh = v["w"][:, None] * dz[v["bag"]] + da @ model.attend[:-1].T + dg @ model.gate[:-1].T
    dh *= 1 - v["h"] ** 2
    return [v["x"].T @ dh, v["h1"].T @ da, v["h1"].T @ dg, (v["a"] * v["g"]).T @ de, v["z"].T @ error]


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> QualityModel:
    """Train on documents' passage features with Adam; the same input gives the same model."""
    rng = np.random.default_rng(seed)
    every = np.concatenate(bags).astype(np.float64)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    model = QualityModel(every.mean(axis=0), every.std(axis=0) + 0.05, draw(N_FEATURES + 1, HIDDEN), draw(HIDDEN + 1, GATE),
                         draw(HIDDEN + 1, GATE), draw(GATE), draw(HIDDEN + 1))
    weights = list(model[2:])
    first, second, step = [w * 0 for w in weights], [w * 0 for w in weights], 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(bags))
        for at in range(0, len(bags), BATCH_DOCS):
            chosen = order[at:at + BATCH_DOCS]
            own = [bags[k] for k in chosen]
            starts = np.cumsum([0, *map(len, own[:-1])])
            now = QualityModel(*model[:2], *weights)
            step += 1
            for k, grad in enumerate(gradients(now, forward(now, np.concatenate(own), starts), labels[chosen])):
                grad = grad + 1e-4 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.99 * second[k] + 0.01 * grad ** 2
                rate = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                weights[k] = weights[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-8)
    return QualityModel(*model[:2], *weights)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_docs: int) -> DataFrame:
    """(doc_id, quality, features) of at most ``sample_docs`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            packed = [passage_features(t.as_py()).tobytes() for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["quality"], pa.array(packed, pa.binary())],
                                             ["doc_id", "quality", "features"])

    # At most sample_docs narrow rows are broadcast.
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
            .mapInArrow(per_batch, "doc_id long, quality int, features binary"))


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel | None:
    """The model for the labels of these documents; None if no labelled document is there.

    ``docs``: doc_id, text; ``labels``: doc_id, quality (0 or 1; other values are left out).
    """
    rows = sorted(labelled_sample(docs, labels, sample_docs).collect())
    if not rows:
        return None
    bags = [np.frombuffer(r.features, np.float32).reshape(-1, N_FEATURES) for r in rows]
    return fit(bags, np.array([r.quality for r in rows], float))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Score of a text column from 0 to 1: how likely its documents are labelled good.

    Null and empty texts are scored like texts without words. Without a model every score is 1.
    """
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for at in range(0, len(texts), 500):
            bags = [passage_features(t.as_py()) for t in texts[at:at + 500]]
            scores.append(forward(model, np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))["p"])
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_on_folder(spark: SparkSession, folder: str, docs: DataFrame) -> QualityModel | None:
    labels = read_table(spark, folder, "labels", "doc_id", "quality")
    return train(docs, labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it passes the threshold."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), train_on_folder(spark, folder, docs)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
