"""Text quality from random-indexing word vectors and a small neural network.

Texts are read as runs of lower-case letters, of capitals, of digits and of
other marks. Each kind of token, hashed into ``BUCKETS``, has a fixed sparse
random index vector; its word vector is the sum of the index vectors of its
neighbours over the whole corpus. A text is the mean of its tokens' vectors.
A two-layer numpy network trained on labelled texts gives the score, and a
temperature fitted on texts kept out of training calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.labelled import labelled_ids
from tablewright.llm.text_arrays import BYTE_VALUES, byte_class, mix, prefix_sums, slices, stretch_hashes, utf8, words

BUCKETS = 1 << 13
WIDTH = 32
ENTRIES = 2    # non-zero places of an index vector
KINDS = [byte_class((0x61, 0x7A), (0x80, 0xFF)), byte_class((0x41, 0x5A)), byte_class((0x30, 0x39)),
         byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))]


def token_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every token, in order."""
    sums = prefix_sums(data, BYTE_VALUES)
    parts = [words(data, offsets, kind) for kind in KINDS]
    starts = np.concatenate([p[0] for p in parts])
    order = np.argsort(starts, kind="stable")
    starts, ends, owner = (np.concatenate([p[i] for p in parts])[order] for i in range(3))
    return (stretch_hashes(sums, starts, ends) % np.uint64(BUCKETS)).astype(np.int64), owner


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of every bucket's index vector."""
    hashes = mix(np.arange(BUCKETS * ENTRIES, dtype=np.uint64) + np.uint64(1)).reshape(BUCKETS, ENTRIES)
    return (hashes % np.uint64(WIDTH)).astype(np.int64), np.where(hashes >> np.uint64(63), 1.0, -1.0)


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors of all buckets (unit length) from the neighbours of every token of every document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        total = np.zeros(BUCKETS * WIDTH)
        for batch in slices(batches, "text"):
            tokens, owner = token_buckets(*utf8(batch.column("text")))
            near = owner[1:] == owner[:-1]
            left, right = tokens[:-1][near], tokens[1:][near]
            for word, other in ((left, right), (right, left)):
                for entry in range(ENTRIES):
                    total += np.bincount(word * WIDTH + places[other, entry], signs[other, entry], BUCKETS * WIDTH)
        grid = total.reshape(BUCKETS, WIDTH)
        used = np.flatnonzero(np.abs(grid).sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(grid[used, i]) for i in range(WIDTH)]],
                                         ["bucket", *[f"v{i}" for i in range(WIDTH)]])

    columns = [f"v{i}" for i in range(WIDTH)]
    sums = (docs.select("text").mapInArrow(count, "bucket long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())    # at most BUCKETS rows
    vectors = np.zeros((BUCKETS, WIDTH))
    vectors[sums.column("bucket").to_numpy()] = np.column_stack([sums.column(c).to_numpy() for c in columns])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text and the log of its number of tokens. A text without tokens is all zero."""
    tokens, owner = token_buckets(data, offsets)
    n = np.bincount(owner, minlength=len(offsets) - 1)
    out = np.zeros((len(n), WIDTH + 1))
    used = np.flatnonzero(n)
    if len(used):
        begins = (np.cumsum(n) - n)[used]
        for i in range(WIDTH):    # column by column, to hold one number per token at a time
            out[used, i] = np.add.reduceat(vectors[tokens, i], begins) / n[used]
    out[:, WIDTH] = np.log1p(n) / 10
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    shift: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.shift) / self.scale
        return np.tanh(x @ self.hidden + self.hidden_bias) @ self.output + self.output_bias

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Calibrated probability that each text is of good quality."""
        z = self.logits(pooled(data, offsets, self.vectors)) / self.temperature
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, units: int = 32, epochs: int = 60,
        rate: float = 0.01, penalty: float = 1e-3, seed: int = 7) -> QualityModel:
    """Train the network on nine tenths of the rows and fit the temperature on the rest.

    With rows of one label only, or none, every text gets that label's share (smoothed).
    """
    random = np.random.default_rng(seed)
    width = vectors.shape[1] + 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    model = QualityModel(vectors, np.zeros(width), np.ones(width), random.normal(0, width ** -0.5, (width, units)),
                         np.zeros(units), np.zeros(units), start)
    if len(np.unique(labels)) < 2:
        return model
    model.shift, model.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    order = random.permutation(len(labels))
    check, train = order[:len(order) // 10], order[len(order) // 10:]
    x, y = (features - model.shift) / model.scale, labels.astype(float)
    weights = [model.hidden, model.hidden_bias, model.output, np.array([start])]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        random.shuffle(train)
        for at in range(0, len(train), 256):
            rows = train[at:at + 256]
            inner = np.tanh(x[rows] @ weights[0] + weights[1])
            slope = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(slope, weights[2]) * (1 - inner ** 2)
            gradients = [x[rows].T @ back + penalty * weights[0], back.sum(axis=0),
                         inner.T @ slope + penalty * weights[2], np.array([slope.sum()])]
            step += 1
            for w, g, (first, second) in zip(weights, gradients, moments):
                first += 0.1 * (g - first)
                second += 0.01 * (g ** 2 - second)
                w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    model.output_bias = float(weights[3][0])
    if len(check):
        z, target = model.logits(features[check]), y[check]
        choices = np.geomspace(0.25, 8, 61)
        losses = [np.mean(np.logaddexp(0, z / t) - target * z / t) for t in choices]
        model.temperature = float(choices[int(np.argmin(losses))])
    return model


def train_quality(docs: DataFrame, labels: DataFrame, parts: int = 3, part: int = 1,
                  most_labelled: int = 20_000) -> QualityModel:
    """Word vectors from all documents, and the network from at most ``most_labelled`` labelled ones not held out."""
    vectors = train_word_vectors(docs)
    chosen = F.broadcast(labelled_ids(labels, "quality", parts, part, most_labelled))    # at most most_labelled ids
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = pooled(*utf8(batch.column("text")), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))],
                                             ["label", "features"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select("label", "text")
            .mapInArrow(features, "label int, features array<double>").toArrow())
    cells = rows.column("features").combine_chunks()
    table = cells.flatten().to_numpy().reshape(len(cells), -1) if len(cells) else np.zeros((0, WIDTH + 1))
    return fit(vectors, table, rows.column("label").to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, score (probability of good quality) and predicted (0 or 1). NULL texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)    # a fixed number of weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = shared.value.scores(*utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents whose score reaches the threshold, with their columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(shared.value.scores(*utf8(batch.column("text"))) >= threshold))

    return docs.mapInArrow(run, docs.schema)
