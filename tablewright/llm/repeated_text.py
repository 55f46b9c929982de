"""Removal of long byte strings that occur more than once in a corpus, by suffix arrays.

Every place where a string of ``length`` bytes begins belongs to the lowest
hash among the ``GRAM``-byte strings inside it. Equal strings have equal lowest
hashes, so all occurrences of a string meet under one value. Neighbouring
places with the same value form a segment, and only values that occur more than
once go on. Equal segments are folded into one with a count: all of a folded
segment repeats. The distinct segments of a value then meet in one shard, where
a suffix array (:mod:`tablewright.llm.suffix_array`) and its common prefixes
show every repeated string, wherever in a segment it begins.

Values with more segments than a shard holds are too common for one task.
Their strings are counted one by one, by hash, which gives the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import stored
from tablewright.llm.suffix_array import permuted_common_prefixes, suffix_array
from tablewright.llm.text_arrays import BYTE_VALUES, prefix_sums, slices, stretch_hashes, utf8

GRAM = 128
SHARD_BYTES = 4 << 20
STARTS = "array<struct<first: int, last: int>>"


def _lowest(values: np.ndarray, width: int, best=np.minimum) -> np.ndarray:
    """The lowest of each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return best(values[:-rest], values[rest:]) if rest else values


def segments(data: np.ndarray, offsets: np.ndarray, length: int, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Runs of places with one lowest hash: text number, first place in the text, number of places, value, name of
    the segment's bytes, and whether the lowest hash occurs twice inside the run."""
    width = length - gram + 1
    n = len(data)
    empty = {k: np.zeros(0, np.int64) for k in ("text", "start", "places", "value", "segment")} | {
        "again": np.zeros(0, bool)}
    if n < length:
        return empty
    sums = prefix_sums(data, BYTE_VALUES)
    grams = np.arange(n - gram + 1)
    hashes = stretch_hashes(sums, grams, grams + gram)
    low = _lowest(hashes, width)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(low)]
    valid = np.arange(len(low)) + length <= offsets[1:][owner]
    edge = np.ones(len(low), bool)
    edge[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1]) | ~valid[:-1]
    first = np.flatnonzero(edge & valid)
    if not len(first):
        return empty
    stops = np.flatnonzero(np.append(edge[1:] | ~valid[1:], True) & valid) + 1
    # Places whose hash is the lowest of some string; two neighbours with equal hashes may repeat within a run.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), np.where(valid, low, 0), np.zeros(width - 1, np.uint64)])
    chosen = hashes[_lowest(padded, width, np.maximum) == hashes]
    twice = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
    return {"text": owner[first], "start": first - offsets[owner[first]], "places": stops - first,
            "value": low[first].view(np.int64),
            "segment": stretch_hashes(sums, first, stops - 1 + length).view(np.int64),
            "again": np.isin(low[first], twice)}


def repeated_places(parts: list[bytes], length: int) -> list[np.ndarray]:
    """Places in each part where a string of ``length`` bytes begins that also begins elsewhere in the parts."""
    # 0 ends the text and 1 stands between parts; UTF-8 has no byte above 0xF4, so bytes can move up by 2.
    joined = np.frombuffer(b"\xff".join(parts) + b"\xfe", np.uint8) + np.uint8(2)
    order = suffix_array(joined)
    previous, common = permuted_common_prefixes(joined, order)
    found = np.flatnonzero(common >= length)
    repeats = np.zeros(len(joined), bool)
    repeats[found] = True
    repeats[previous[found]] = True
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])
    return [np.flatnonzero(repeats[a:a + max(0, len(p) - length + 1)]) for a, p in zip(begins, parts)]


def _runs(places: np.ndarray) -> list[dict]:
    """Neighbouring places as ranges, both ends included."""
    if not len(places):
        return []
    cuts = np.flatnonzero(np.diff(places) != 1)
    firsts, lasts = places[np.append(0, cuts + 1)], places[np.append(cuts, len(places) - 1)]
    return [{"first": a, "last": b} for a, b in zip(firsts.tolist(), lasts.tolist())]


_RUNS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _covered(starts: list[dict], length: int) -> list[tuple[int, int]]:
    """Byte ranges that the strings beginning at the given places cover, merged where they touch."""
    spans: list[list[int]] = []
    for a, b in sorted((s["first"], s["last"] + length) for s in starts):
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], b)
        else:
            spans.append([a, b])
    return [(a, b) for a, b in spans]


def repeated_spans(docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Places where repeated strings begin, per distinct (doc_id, text): ``place`` (a hash of both), ``n_bytes``, ``starts``.

    Texts are read as UTF-8 bytes, NULL as empty, and no string crosses documents.
    """
    placed = docs.select(F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("place"),
                         F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            found = segments(data, offsets, length)
            text = pa.array(found["text"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").take(text), pa.array(np.diff(offsets)).take(text),
                 *[pa.array(found[k]) for k in ("start", "places", "value", "segment", "again")]],
                ["place", "n_bytes", "start", "places", "value", "segment", "again"])

    runs = stored(placed.mapInArrow(cut, "place long, n_bytes long, start long, places long, value long, "
                                         "segment long, again boolean"), "segments")
    common = (runs.groupBy("value").agg(F.sum(F.when(F.col("again"), 2).otherwise(1)).alias("n"))
              .where("n > 1").select("value"))
    runs = stored(runs.join(common, "value", "left_semi"), "segments")

    # One place of each distinct segment stands for all. The first values all come from one row, whichever it is.
    one = (runs.groupBy("value", "segment").agg(
        F.count(F.lit(1)).alias("copies"), F.max("again").alias("again"), F.first("place").alias("place"),
        F.first("start").alias("start"), F.first("places").alias("places")))
    one = stored(one, "distinct-segments")
    size = F.col("places") + (length - 1)
    totals = one.groupBy("value").agg(F.count(F.lit(1)).alias("variants"), F.max("again").alias("any_again"),
                                      F.sum(size).alias("bytes"))
    compared = stored(one.join(totals.where("variants > 1 or any_again"), "value"), "compared-segments")
    total = compared.where(F.col("bytes") <= shard_bytes).agg(F.sum(size)).first()[0] or 0
    shards = max(1, -(-2 * total // shard_bytes))    # half full on average, which leaves room for a large value

    wanted = compared.groupBy("place").agg(F.collect_list(F.struct(
        "start", size.alias("size"), "value", "segment", (F.col("bytes") > shard_bytes).alias("crowded"))).alias("parts"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, parts in zip(batch.column("text"), batch.column("parts").to_pylist()):
                data = text.as_buffer().to_pybytes()
                pieces = [data[p["start"]:p["start"] + p["size"]] for p in parts]
                names = ["value", "segment", "crowded"]
                yield pa.RecordBatch.from_arrays([*[pa.array([p[k] for p in parts]) for k in names],
                                                  pa.array(pieces, pa.binary())], [*names, "bytes"])

    texts = (placed.join(wanted, "place").select("text", "parts")
             .mapInArrow(take, "value long, segment long, crowded boolean, bytes binary"))
    texts = stored(texts.dropDuplicates(["value", "segment"]), "segment-texts")

    def search(shard: pa.Table) -> pa.Table:
        found = repeated_places([b.as_buffer().to_pybytes() for b in shard.column("bytes")], length)
        return pa.table({"value": shard.column("value"), "segment": shard.column("segment"),
                         "found": pa.array([_runs(f) for f in found], _RUNS)})

    in_shards = (texts.where("not crowded").withColumn("shard", F.pmod(F.xxhash64("value"), F.lit(shards)))
                 .groupBy("shard").applyInArrow(search, f"value long, segment long, found {STARTS}"))
    found = in_shards.unionAll(_crowded_places(texts.where("crowded"), length))

    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("places") - 1).cast("int").alias("last"))).cast(STARTS)
    found = one.select("value", "segment", "copies", "places").join(found, ["value", "segment"], "left").select(
        "value", "segment", F.when(F.col("copies") > 1, whole).otherwise(F.col("found")).alias("found")) \
        .where(F.size("found") > 0)
    return (runs.join(found, ["value", "segment"])
            .select("place", "n_bytes", F.transform("found", lambda f: F.struct(
                (f["first"] + F.col("start")).cast("int").alias("first"),
                (f["last"] + F.col("start")).cast("int").alias("last"))).alias("starts"))
            .groupBy("place", "n_bytes").agg(F.flatten(F.collect_list("starts")).alias("starts")))


def _crowded_places(texts: DataFrame, length: int) -> DataFrame:
    """The same places for values whose segments fill more than a shard, by counting the hash of every string."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("bytes"))
            counts = np.maximum(np.diff(offsets) - length + 1, 0)
            row = np.repeat(np.arange(batch.num_rows), counts)
            first = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = offsets[row] + first
            hashes = stretch_hashes(prefix_sums(data, BYTE_VALUES), at, at + length).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("value").take(pa.array(row)),
                                              batch.column("segment").take(pa.array(row)), pa.array(first),
                                              pa.array(hashes)], ["value", "segment", "first", "string"])

    each = texts.select("value", "segment", "bytes").mapInArrow(
        strings, "value long, segment long, first long, string long")
    often = each.groupBy("value", "string").count().where("count > 1").select("value", "string")
    at = F.col("first").cast("int")
    return (each.join(often, ["value", "string"]).groupBy("value", "segment")
            .agg(F.collect_list(F.struct(at.alias("first"), at.alias("last"))).alias("found")))


def remove_repeated_text(docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES,
                         with_bytes: bool = False) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also begins elsewhere in the corpus.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and the
    SHA-256 of what is left; ``with_bytes`` adds what is left (binary, since a
    string may begin or end inside a character).
    """
    spans = repeated_spans(docs, length, shard_bytes)
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("place", F.xxhash64("doc_id", "text")).withColumn("n_bytes", F.octet_length("text").cast("long"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column("text"), batch.column("starts").to_pylist()):
                data = text.as_buffer().to_pybytes()
                gone = _covered(starts or [], length)
                edges = [0, *[e for span in gone for e in span], len(data)]
                left = b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])
                rows.append((len(data) - len(left), len(gone), hashlib.sha256(left).hexdigest(), left))
            removed, n_spans, digest, left = zip(*rows) if rows else ((), (), (), ())
            columns = {"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                       "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()),
                       "kept_sha256": pa.array(digest, pa.string())}
            yield pa.RecordBatch.from_pydict(columns | ({"kept": pa.array(left, pa.binary())} if with_bytes else {}))

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return placed.join(spans, ["place", "n_bytes"], "left").select("doc_id", "n_bytes", "text", "starts") \
        .mapInArrow(remove, schema + (", kept binary" if with_bytes else ""))
