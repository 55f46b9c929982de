"""Toxic documents, learned from confirmed examples and unlabelled text.

A text's features are the words in it and the word beginnings that it has more
than once (so that inflected forms count together), hashed into a fixed number
of columns. The classifier is a numpy logistic model trained on the
non-negative positive-unlabelled risk: confirmed toxic texts give the risk of
missing one, and unlabelled texts, corrected by the share of toxic texts among
them (the class prior), give the risk of a false alarm. Where that corrected
risk turns negative the model has begun to fit noise, and the step is reversed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.labelled import held_out, labelled_ids
from tablewright.llm.text_arrays import FOLDED_VALUES, byte_class, prefix_sums, slices, stretch_hashes, utf8, words

LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
COLUMNS = 1 << 22
BEGINNING = 6    # bytes
ENOUGH = 10
LEAST_SURPRISE = 7.0    # minus the log of (a bound on) the probability that it is chance


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature columns of each text, one text after another, and where each text's begin."""
    starts, ends, owner = words(data, offsets, LETTERS)
    sums, half = prefix_sums(data, FOLDED_VALUES), COLUMNS // 2
    whole = owner * COLUMNS + (stretch_hashes(sums, starts, ends) % np.uint64(half)).astype(np.int64)
    long = ends - starts > BEGINNING
    heads = (stretch_hashes(sums, starts[long], starts[long] + BEGINNING) % np.uint64(half)).astype(np.int64)
    heads, times = np.unique(owner[long] * COLUMNS + half + heads, return_counts=True)
    keys = np.unique(np.concatenate([whole, heads[times > 1]]))
    return keys % COLUMNS, np.searchsorted(keys, np.arange(len(offsets)) * COLUMNS)


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    running = np.concatenate([[0.0], np.cumsum(values)])
    return running[begins[1:]] - running[begins[:-1]]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        columns, begins = text_features(data, offsets)
        return 1 / (1 + np.exp(-np.clip(_sums(self.weights[columns], begins) + self.bias, -30, 30)))


def _telling(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Columns that toxic texts have far more often than chance allows.

    Most words are rare, so without this test some would tell the training
    texts apart by accident. Columns are chosen one after another, each judged
    on toxic texts that have fewer than ``ENOUGH`` of those before, so that the
    other words of a text with many copies do not come in with it.
    """
    usual = (np.bincount(np.concatenate(unlabelled), minlength=COLUMNS) + 1) / (len(unlabelled) + 1)
    chosen = np.zeros(COLUMNS, bool)
    explained = np.zeros(len(positive), int)
    while (explained < ENOUGH).any():
        left = [c for c, n in zip(positive, explained) if n < ENOUGH]
        have = np.bincount(np.concatenate(left), minlength=COLUMNS)
        expected = usual * len(left)
        surprise = np.where((have > expected) & ~chosen, have * np.log(np.maximum(have, 1) / expected) - (have - expected), 0)
        best = int(np.argmax(surprise))
        if surprise[best] < LEAST_SURPRISE:
            break
        chosen[best] = True
        explained += [best in c for c in positive]
    return chosen


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 150,
        rate: float = 0.1, penalty: float = 1e-4) -> ToxicityModel:
    """Fit on the feature columns of confirmed toxic texts and of unlabelled ones.

    ``prior`` is the share of toxic texts among the unlabelled. Without any
    toxic example the model gives every text the prior.
    """
    prior = min(max(prior, 1e-3), 0.999)
    bias = float(np.log(prior / (1 - prior)))
    weights = np.zeros(COLUMNS, np.float32)
    if not positive or not unlabelled:
        return ToxicityModel(weights, bias)
    columns = np.concatenate([*positive, *unlabelled])
    begins = np.concatenate([[0], np.cumsum([len(c) for c in [*positive, *unlabelled]])])
    kept = _telling(positive, unlabelled)[columns]
    begins = np.concatenate([[0], np.cumsum(kept)])[begins]
    used, columns = np.unique(columns[kept], return_inverse=True)
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    n_positive, n_unlabelled = len(positive), len(unlabelled)
    w = np.zeros(len(used))
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        z = np.clip(_sums(w[columns], begins) + bias, -30, 30)
        p = 1 / (1 + np.exp(-z))
        alarm = np.logaddexp(0, z)
        false_risk = alarm[n_positive:].mean() - prior * alarm[:n_positive].mean()
        # Gradients of the loss by z: p - 1 for a missed toxic text, p for a false alarm.
        slope = np.empty(len(z))
        if false_risk >= 0:
            slope[:n_positive] = prior * (p[:n_positive] - 1 - p[:n_positive]) / n_positive
            slope[n_positive:] = p[n_positive:] / n_unlabelled
        else:
            slope[:n_positive] = prior * p[:n_positive] / n_positive
            slope[n_positive:] = -p[n_positive:] / n_unlabelled
        gradient = np.append(np.bincount(columns, slope[text], len(used)) + penalty * w, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        w -= move[:-1]
        bias -= move[-1]
    weights[used] = w
    return ToxicityModel(weights, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, parts: int = 4, part: int = 2, most_positive: int = 4000,
                   most_unlabelled: int = 8000) -> ToxicityModel:
    """Train on documents that are not held out: confirmed toxic ones and as yet unlabelled text.

    The two limits bound the training sample; documents are chosen by a hash
    of their ids. The class prior is the toxic share of all labelled ids that are not held out.
    """
    known = labelled_ids(labels, "toxic", parts, part, most_positive, F.col("label") == 1)
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out("doc_id", parts, part))
    prior = usable.agg(F.avg("toxic")).first()[0] or 0.0
    # Any text may serve as unlabelled; its label, if it has one, is not read.
    others = (docs.where(F.col("doc_id").isNotNull() & ~held_out("doc_id", parts, part)).select("doc_id")
              .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(most_unlabelled)
              .distinct().select("doc_id", F.lit(0).alias("label")))
    chosen = F.broadcast(known.unionAll(others))    # at most most_positive + most_unlabelled ids

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns, begins = text_features(*utf8(batch.column("text")))
            cells = [c.astype("<i4").tobytes() for c in np.split(columns, begins[1:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(cells, pa.binary())], ["label", "columns"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select("label", "text")
            .mapInArrow(features, "label int, columns binary").toArrow())
    by_label: dict[int, list[np.ndarray]] = {0: [], 1: []}
    for label, cell in zip(rows.column("label").to_pylist(), rows.column("columns")):
        by_label[label].append(np.frombuffer(cell.as_buffer(), "<i4").astype(np.int64))
    return fit(by_label[1], by_label[0], float(prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (probability of a toxic text) and predicted (0 or 1). NULL texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)    # a fixed number of weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = shared.value.scores(*utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
