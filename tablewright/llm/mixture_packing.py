"""Packing documents into token sequences that keep a given mix of sources.

Each source has a queue of documents. The queues take turns by deficit round
robin: a round stands for one sequence and credits every queue with its target
share of the tokens. A queue pays in slices of ``quantum`` tokens as soon as its
credit covers one, and carries what is left to the next round. Slices are laid
one after another and fill every sequence but the last.

What a queue has paid after any number of rounds follows from its credit, so no
task has to wait for another: a task needs to know only how many tokens of each
queue lie in the partitions before its own, and takes up the round, the credit
and the place in the sequence where those leave off.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.packing import ENCODED_BYTES, word_encoder
from tablewright.llm.storage import stored
from tablewright.llm.text_arrays import slices

WEIGHT_SCALE = 1 << 20
CELLS = 1 << 20    # rounds times queues that are worked out at once
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class Turns:
    """The order in which queues pay their slices.

    ``tokens`` and ``shares`` give each queue's size and target. A queue that
    runs empty leaves the rounds; the others keep their proportions.
    """

    def __init__(self, tokens: list[int], shares: list[float], quantum: int, length: int):
        self.quantum, self.length = quantum, length
        self.full, self.rest = np.divmod(np.array(tokens, np.int64), quantum)
        weights = np.maximum(1, np.rint(np.array(shares) / (sum(shares) or 1) * WEIGHT_SCALE)).astype(np.int64)
        self.price = int(weights.sum())
        self.credit = weights * (length // quantum)
        # Different opening credits keep small queues from all paying in the same round.
        self.opening = (np.arange(len(weights)) * 0.6180339887 % 1 * self.price).astype(np.int64)
        self.last_round = self.round_of(np.arange(len(weights)), self.full)

    def round_of(self, queue: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The round in which a queue pays its slice of this number, from 1."""
        return -(-((number + 1) * self.price - self.opening[queue]) // self.credit[queue])

    def paid(self, rounds: np.ndarray) -> np.ndarray:
        """Slices that each queue has paid after these rounds: one row per round."""
        credit = np.minimum(rounds[:, None], self.last_round) * self.credit + self.opening
        return np.minimum(credit // self.price, self.full)

    def places(self, queue: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Where slices begin in the stream of all sequences. A queue's last, shorter slice follows all full ones."""
        at_once = max(1, CELLS // len(self.full))
        if len(number) > at_once:
            return np.concatenate([self.places(queue[at:at + at_once], number[at:at + at_once])
                                   for at in range(0, len(number), at_once)])
        rounds, row = np.unique(self.round_of(queue, number), return_inverse=True)
        before, after = self.paid(rounds - 1), self.paid(rounds)
        ahead = np.cumsum(after - before, axis=1) - (after - before)
        full = before.sum(axis=1)[row] + ahead[row, queue] + number - before[row, queue]
        short = self.full.sum() * self.quantum + np.cumsum(self.rest) - self.rest
        return np.where(number < self.full[queue], full * self.quantum, short[queue])

    def pieces(self, queue: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces of documents that take up ``size`` tokens of a queue from ``begin``.

        Gives the document's number, the piece's start in it, its length and its place in the stream.
        """
        first = begin // self.quantum
        count = (begin + size - 1) // self.quantum - first + 1
        row = np.repeat(np.arange(len(begin)), count)
        number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
        start = np.maximum(begin[row], number * self.quantum)
        length = np.minimum(begin[row] + size[row], (number + 1) * self.quantum) - start
        place = self.places(queue[row], number) + start - number * self.quantum
        start -= begin[row]
        # Cut where a sequence ends inside a piece, then join neighbours that follow each other in one sequence.
        inside = np.minimum(self.length - place % self.length, length)
        row, start, length, place = (
            np.stack(pair, axis=1).ravel() for pair in
            ((row, row), (start, start + inside), (inside, length - inside), (place, place + inside)))
        row, start, length, place = (a[length > 0] for a in (row, start, length, place))
        new = np.ones(len(row), bool)
        new[1:] = ((row[1:] != row[:-1]) | (place[1:] != place[:-1] + length[:-1]) | (place[1:] % self.length == 0))
        at = np.flatnonzero(new)
        return row[at], start[at], np.add.reduceat(length, at) if len(at) else length, place[at]


def source_queues(docs: DataFrame, source_col: str, named: list[str], most: int) -> list[str | None]:
    """Sources with a queue of their own: the named ones and those that hold at least 1/``most`` of all bytes."""
    sizes = stored(docs.groupBy(F.col(source_col).cast("string").alias("source"))
                   .agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n_bytes")), "sources")
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    large = [r.source for r in sizes.where(F.col("n_bytes") * most >= total).collect()]
    return sorted({*large, *named}, key=lambda s: (s is not None, s or ""))


def queued_tokens(docs: DataFrame, queues: list[str | None], tokenizer_file: str, separator: int,
                  source_col: str) -> DataFrame:
    """Token ids of each document with its queue, partition and place among the partition's tokens of that queue."""
    end = np.array([separator], "<u4").tobytes()
    numbers = {source: i for i, source in enumerate(queues)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        part = TaskContext.get().partitionId()
        held = [0] * (len(queues) + 1)
        for batch in slices(batches, "text", ENCODED_BYTES):
            encoded = word_encoder(tokenizer_file).encode(batch.column("text"))
            ids = [i + end for i in encoded]
            queue = [numbers.get(s, len(queues)) for s in batch.column("source").to_pylist()]
            at = []
            for q, document in zip(queue, ids):
                at.append(held[q])
                held[q] += len(document) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * len(ids), pa.int32()), pa.array(queue, pa.int32()),
                 pa.array(at, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "part", "queue", "at", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.col(source_col).cast("string").alias("source")).mapInArrow(
        encode, "doc_id long, part int, queue int, at long, doc_tokens long, ids binary")


def pack_mixture(docs: DataFrame, mix: dict[str, float] | None = None, tokenizer_file: str | None = None,
                 length: int = 4096, quantum: int = 256, separator: int = 2, source_col: str = "source",
                 most_queues: int = 1000, with_ids: bool = False) -> DataFrame:
    """Tokenize all documents and pack them by source: one row per piece with its place in a sequence.

    ``mix`` names target shares of tokens by source; a source that it does not
    name keeps its own share of the corpus, so without ``mix`` every sequence
    looks like the whole. Over any stretch of sequences a source departs from
    its target by about one ``quantum``, until it runs out. Smaller slices
    follow the target more closely, larger ones cut documents less often.
    Sources that hold less than 1/``most_queues`` of the text share a queue.

    NULL and empty texts give one piece with the separator only; documents
    without a source form a queue. Rows that share an id are packed separately.
    ``with_ids`` adds each piece's ids (little-endian 32-bit integers).
    """
    if length % quantum:
        raise ValueError("length must be a multiple of quantum")
    mix = mix or {}
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    queues = source_queues(docs, source_col, list(mix), most_queues)
    tokens = stored(queued_tokens(docs, queues, path, separator, source_col), "queued-tokens")
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(tokens.groupBy("part", "queue").agg(F.sum("doc_tokens").alias("n"))
                    .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "queue-starts")
    sizes = [0] * (len(queues) + 1)
    for row in starts.groupBy("queue").agg(F.sum("n").alias("n")).collect():
        sizes[row.queue] = row.n
    shares = [mix.get(source, size / max(1, sum(sizes))) for source, size in zip([*queues, None], sizes)]
    turns = Turns(sizes, shares, quantum, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            queue, begin, size = (batch.column(c).to_numpy() for c in ("queue", "begin", "doc_tokens"))
            row, start, n, place = turns.pieces(queue, begin, size)
            ids = [memoryview(b.as_buffer()) for b in batch.column("ids")]
            parts = [ids[r][4 * a:4 * (a + m)] for r, a, m in zip(row.tolist(), start.tolist(), n.tolist())]
            columns = [batch.column("doc_id").take(pa.array(row)), start, n, [zlib.crc32(p) for p in parts], size[row],
                       place // length, place % length]
            columns = [pa.array(c, pa.int64()) for c in columns]
            if with_ids:
                columns.append(pa.array([bytes(p) for p in parts], pa.binary()))
            names = [field.split()[0] for field in PIECES.split(", ")] + ["ids"] * with_ids
            yield pa.RecordBatch.from_arrays(columns, names)

    placed = tokens.join(starts, ["part", "queue"]).select(
        "doc_id", "queue", (F.col("before") + F.col("at")).alias("begin"), "doc_tokens", "ids")
    return placed.mapInArrow(cut, PIECES + (", ids binary" if with_ids else ""))
