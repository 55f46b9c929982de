"""Phrases whose words stand together more often than chance, by set-oriented mining.

Texts are cut into pieces at punctuation and line ends, and pieces into words.
A stored relation lists where frequent phrases of one length occur, sorted by
piece and position. A merge join of neighbouring positions gives the occurrences
one word longer, grouping counts them, and a semi join with the frequent groups
leaves the relation that the next length starts from.

Relations and groups hold 64-bit hashes. The semi join tests a bitmap of bounded
size, so it may keep an infrequent phrase but never loses a frequent one. At the
end the words of all phrases that are left are read from the texts and counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.llm.text_arrays import (FOLDED_VALUES, byte_class, mix, prefix_sums, slices, stretch_hashes, utf8,
                                         words)

PIECE_ENDS = byte_class((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])
WORD_BYTES = ~(PIECE_ENDS | byte_class((0x20, 0x20), (0x09, 0x09)))
CHUNK = 2 << 20
LONG_WORD = 256
COUNTED_AT_ONCE = 1 << 20
SENT_AT_ONCE = 1 << 16
MOST_BITS = 30


def _stretches(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes of a batch into stretches of about ``CHUNK`` bytes that end where a text or piece does."""
    begin = 0
    while begin < len(data):
        end = begin + CHUNK
        if end < len(data):
            text_end = int(offsets[np.searchsorted(offsets, end)])
            while end < text_end and not PIECE_ENDS[data[end - 1]]:
                found = np.flatnonzero(PIECE_ENDS[data[end:min(end + CHUNK, text_end)]])
                end = end + int(found[0]) + 1 if len(found) else min(end + CHUNK, text_end)
        yield begin, min(end, len(data))
        begin = end


def _word_places(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """For each stretch of a batch: its bytes, and each word's start, end, text, piece and key (of language and word)."""
    flat, offsets = utf8(batch.column("text"))
    lang = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")
                     for name in batch.column("lang").to_pylist()], np.uint64)
    for begin, end in _stretches(flat, offsets):
        data = flat[begin:end]
        inner = np.clip(offsets - begin, 0, len(data))
        starts, ends, text = words(data, inner, WORD_BYTES)
        if not len(starts):
            continue
        keys = stretch_hashes(prefix_sums(data, FOLDED_VALUES), starts, ends)
        for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():    # sums of powers repeat on some long strings
            word = data[starts[i]:ends[i]].tobytes().lower()
            keys[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        piece = np.searchsorted(np.flatnonzero(PIECE_ENDS[data]), starts) + text
        yield data, starts, ends, text, piece, mix(keys ^ lang[text])


def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _frequent(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    slot = _slot(keys, len(bitmap).bit_length() + 2)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]    # piece, position and key, sorted by piece and position


def _longer(piece: np.ndarray, position: np.ndarray, keys: np.ndarray) -> Occurrences:
    """Merge join of neighbouring positions: phrases one word longer."""
    first = np.flatnonzero((piece[1:] == piece[:-1]) & (position[1:] == position[:-1] + 1))
    return piece[first], position[first], mix(keys[first] * np.uint64(0x9E3779B97F4A7C15) + keys[first + 1])


def _words_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
    for batch in slices(batches, "text", CHUNK):
        for _, starts, _, _, piece, keys in _word_places(batch):
            yield piece, np.arange(len(starts)), keys


def _longer_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
    for batch in batches:
        steps, keys = batch.column("steps"), batch.column("keys").flatten().to_numpy().view(np.uint64)
        piece = np.repeat(np.arange(len(steps)), steps.value_lengths().to_numpy())
        yield _longer(piece, np.cumsum(steps.flatten().to_numpy(), dtype=np.int64), keys)


def frequent_occurrences(source: DataFrame, find: Callable, frequent: Broadcast) -> DataFrame:
    """Semi join of the occurrences that ``find`` reads from ``source`` with the frequent groups.

    One row per piece. Positions are kept as steps from one occurrence to the next, which take little room.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for occurrences in find(batches):
            kept = _frequent(occurrences[2], frequent.value)
            piece, position, keys = (a[kept] for a in occurrences)
            begins = np.flatnonzero(np.diff(piece, prepend=-1))
            offsets = pa.array(np.append(begins, len(piece)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in
                     (np.diff(position, prepend=0).astype(np.int32), keys.view(np.int64))]
            yield pa.RecordBatch.from_arrays(lists, ["steps", "keys"])

    return source.mapInArrow(keep, "steps array<int>, keys array<long>")


def frequent_groups(source: DataFrame, find: Callable, min_count: int) -> Broadcast:
    """A bitmap of the hashes of all phrases that occur ``min_count`` times, at most 2**30 bits (128 MB) long."""
    def counted(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, n = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
        for at in range(0, len(found), SENT_AT_ONCE):
            part = slice(at, at + SENT_AT_ONCE)
            yield pa.RecordBatch.from_arrays([pa.array(found[part]), pa.array(n[part])], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for _, _, keys in find(batches):
            waiting.append(keys.view(np.int64))
            if sum(map(len, waiting)) > COUNTED_AT_ONCE:
                yield from counted(waiting)
                waiting = []
        yield from counted(waiting)

    groups = stored(source.mapInArrow(count, "key long, n long").groupBy("key")
                    .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("key"), "frequent-phrases")
    bits = min(MOST_BITS, max(16, groups.count().bit_length() + 5))
    slot = F.shiftrightunsigned("key", 64 - bits) + 1
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    for number, part in groups.groupBy(F.bitmap_bucket_number(slot).alias("number")) \
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).toLocalIterator():
        begin = (number - 1) * 4096
        bitmap[begin:begin + 4096] = np.frombuffer(part, np.uint8)
    return source.sparkSession.sparkContext.broadcast(bitmap)


def phrase_counts(docs: DataFrame, longest: int = 5, min_count: int = 100) -> DataFrame:
    """How often each phrase of 1 to ``longest`` words occurs per language: lang, phrase, size and n.

    Phrases that occur fewer than ``min_count`` times are left out. A row of
    size 0 per language counts all its words. NULL texts are empty, and rows
    without a language count as ``und``.
    """
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    source, find, filters = texts, _words_of_texts, []
    for size in range(1, longest + 1):
        filters.append(frequent_groups(source, find, min_count))
        if size < longest:
            source = stored(frequent_occurrences(source, find, filters[-1]), f"occurrences-{size}")
            find = _longer_phrases

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CHUNK):
            langs = batch.column("lang").to_pylist()
            for data, starts, ends, text, piece, keys in _word_places(batch):
                position = np.arange(len(starts))
                numbers, n = np.unique(text, return_counts=True)
                rows = [(langs[t], "", 0, c) for t, c in zip(numbers.tolist(), n.tolist())]
                for size, frequent in enumerate(filters, 1):
                    kept = _frequent(keys, frequent.value)
                    piece, position, keys = piece[kept], position[kept], keys[kept]
                    _, first, n = np.unique(keys, return_index=True, return_counts=True)
                    at = position[first]
                    for begin, end, t, c in zip(starts[at].tolist(), ends[at + size - 1].tolist(), text[at].tolist(),
                                                n.tolist()):
                        phrase = b" ".join(data[begin:end].tobytes().lower().split())
                        rows.append((langs[t], phrase.decode(), size, c))
                    piece, position, keys = _longer(piece, position, keys)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    return texts.mapInArrow(read, "lang string, phrase string, size int, n long").groupBy("lang", "phrase", "size") \
        .agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 0))


def collocations(docs: DataFrame, longest: int = 5, min_count: int = 100, covered: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how far their parts attract each other.

    A phrase that occurs ``a`` times is cut in two at its weakest point; with
    ``l`` and ``r`` occurrences of the two parts among ``n`` words, its score is
    ``floor(1000 * a * n / (l * r))``. Phrases that lie inside a longer one with
    at least ``covered`` percent of their occurrences are left out. Ties go to
    the more frequent phrase, then to the first in byte order.
    """
    counts = stored(phrase_counts(docs, longest, min_count), "phrases")
    phrases = counts.where("size > 0").select("lang", "phrase", "n")
    words_of = F.split("phrase", " ")
    longer = counts.where("size > 1").withColumn("words", words_of)

    def joined(begin, length):
        return F.array_join(F.slice("words", begin, length), " ")

    # Counts never grow with length, so a phrase inside any covering phrase is inside one that is one word longer.
    covering = longer.where("size > 2").select(
        "lang", F.explode(F.array(joined(F.lit(1), F.col("size") - 1), joined(F.lit(2), F.col("size") - 1)))
        .alias("phrase"), F.col("n").alias("longer_n")).groupBy("lang", "phrase").agg(F.max("longer_n").alias("longer_n"))
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), "words", "size",
                         F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("first"),
                       joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    totals = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    scored = (cuts.join(phrases.toDF("lang", "first", "l"), ["lang", "first"])
              .join(phrases.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumn("score", F.expr("(1000 * CAST(a AS DECIMAL(16)) * CAST(total AS DECIMAL(18)))"
                                          " div (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")))
    best = scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    kept = best.join(covering, ["lang", "phrase"], "left").where(
        F.col("longer_n").isNull() | (100 * F.col("longer_n") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score"))
