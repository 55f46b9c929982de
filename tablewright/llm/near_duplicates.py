"""Near-duplicate documents by MinHash with tensored bands, confirmed on full shingle sets.

A document is the set of its 5-word shingles. Two small collections of MinHash
pairs are computed per distinct set, and every pair of one collection is joined
with every pair of the other to form a table key: 2 x 12 pairs give 144 keys of
four hashes each, for 48 hashes instead of 576. Sets that share a key are
candidates. A pair with a similarity of 0.8 shares none with a probability of
1 in 100,000, one at 0.85 with 4 in 10 million.

Candidates fall into clusters. Sets of one cluster meet in one task, which
compares their full sets by matrix products and returns a tree of confirmed
links rather than all pairs. Clusters too large for one task are cut into
blocks, and each pair of blocks is one task, so no link is lost. Documents with
equal sets count as one, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.storage import stored
from tablewright.llm.text_arrays import (FOLDED_VALUES, byte_class, mix, prefix_sums, slices, stretch_hashes, utf8,
                                         words)

WORD_BYTES = ~byte_class((0x20, 0x20), (0x09, 0x0D))
SHINGLE = 5
COLLECTION = 12    # MinHash pairs in each of the two collections
BLOCK_SETS = 1500
BLOCK_SHINGLES = 1_500_000
_random = np.random.default_rng(11)
_MASKS = _random.integers(0, 1 << 63, 4 * COLLECTION, dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 63, 4 * COLLECTION, dtype=np.uint64) | np.uint64(1)
_WORD_FACTORS = _random.integers(0, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, one text after another, and where each text's begin.

    Words are runs of characters other than white space, with A-Z lower-cased.
    A text of fewer than five words is one shingle; one without words has none.
    """
    starts, ends, owner = words(data, offsets, WORD_BYTES)
    hashes = stretch_hashes(prefix_sums(data, FOLDED_VALUES), starts, ends)
    n_texts = len(offsets) - 1
    n_words = np.bincount(owner, minlength=n_texts)
    first = np.cumsum(n_words) - n_words
    places = np.arange(len(hashes))
    used = places[(places + SHINGLE <= (first + n_words)[owner]) | ((places == first[owner]) & (n_words > 0)[owner])]
    sums = np.zeros(len(used), np.uint64)
    for i, factor in enumerate(_WORD_FACTORS):
        at = used + i
        inside = at < (first + n_words)[owner[used]]
        sums += np.where(inside, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(i + 1)) * factor
    shingles, owner = mix(sums), owner[used]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(n_texts + 1))


def set_names(shingles: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit names of each set, sums over its members. An empty set has 0 and 0."""
    def total(values: np.ndarray) -> np.ndarray:
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        return (running[begins[1:]] - running[begins[:-1]]).view(np.int64)
    return total(shingles), total(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))


def table_keys(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Table keys of each non-empty set: one row of ``COLLECTION`` squared keys per set."""
    least = np.stack([np.minimum.reduceat((shingles ^ mask) * factor, begins)
                      for mask, factor in zip(_MASKS, _FACTORS)], axis=1)
    pairs = mix(least[:, ::2] * np.uint64(3) + mix(least[:, 1::2]))
    left, right = pairs[:, :COLLECTION], pairs[:, COLLECTION:]
    number = np.arange(COLLECTION * COLLECTION, dtype=np.uint64).reshape(COLLECTION, COLLECTION)
    keys = mix(left[:, :, None] * np.uint64(5) + mix(right[:, None, :] + number))
    return keys.reshape(len(keys), -1).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        shingles, begins = shingle_sets(*utf8(batch.column("text")))
        sizes = np.diff(begins)
        keys: list[np.ndarray | None] = [None] * len(sizes)
        filled = np.flatnonzero(sizes)
        if len(filled):
            for text, row in zip(filled.tolist(), table_keys(shingles, begins[:-1][filled])):
                keys[text] = row
        name, second = set_names(shingles, begins)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("place"), pa.array(sizes, pa.int64()), pa.array(name),
             pa.array(second), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "place", "n_shingles", "set_name", "set_check", "keys"])


def linked(shingles: np.ndarray, begins: np.ndarray, threshold: int) -> np.ndarray:
    """Which of the sets have a Jaccard similarity of at least ``threshold`` percent: a matrix of booleans."""
    sizes = np.diff(begins)
    n = len(sizes)
    names, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = times[column] > 1
    new_column = np.cumsum(times > 1) - 1
    row, column = row[shared], new_column[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, n), np.float32)
    width = max(64, (1 << 21) // n)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        has = np.zeros((n, width), np.float32)
        has[row[part], column[part] - at] = 1
        both += has @ has.T
    common = both.astype(np.int64)
    return 100 * common >= threshold * (sizes[:, None] + sizes - common)


def _trees(links: np.ndarray) -> np.ndarray:
    """The first member of each row's component."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        if root[start] < 0:
            frontier = np.array([start])
            while len(frontier):
                root[frontier] = start
                frontier = np.flatnonzero(links[frontier].any(axis=0) & (root < 0))
    return root


def _confirm(threshold: int):
    def confirm(table: pa.Table) -> pa.Table:
        """Confirmed links of the clusters in one task, as an edge from each set to the first one it reaches."""
        table = table.sort_by([("cluster", "ascending"), ("node", "ascending")]).combine_chunks()
        ends_a, ends_b = [], []
        if table.num_rows:
            text = table.column("text").chunk(0) if table.column("text").num_chunks else pa.array([], pa.string())
            shingles, begins = shingle_sets(*utf8(text))
            true_text = set_names(shingles, begins)[0] == table.column("set_name").to_numpy()
            nodes, cluster = table.column("node").to_numpy(), table.column("cluster").to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(cluster)) + 1, [len(cluster)]])
            for a, b in zip(cuts, cuts[1:]):
                rows = np.arange(a, b)[true_text[a:b]]
                if len(rows) < 2:
                    continue
                sizes = np.diff(begins)[rows]
                members = np.concatenate([shingles[begins[r]:begins[r + 1]] for r in rows])
                root = _trees(linked(members, np.concatenate([[0], np.cumsum(sizes)]), threshold))
                moved = np.flatnonzero(root != np.arange(len(rows)))
                ends_a.append(nodes[rows[moved]])
                ends_b.append(nodes[rows[root[moved]]])
        return pa.table({"a": pa.array(np.concatenate([np.zeros(0, np.int64), *ends_a])),
                         "b": pa.array(np.concatenate([np.zeros(0, np.int64), *ends_b]))})
    return confirm


def near_duplicate_groups(docs: DataFrame, threshold: int = 85, block_sets: int = BLOCK_SETS,
                          block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, and ``place``, a hash of id and text.

    Documents are linked where their shingle sets have a Jaccard similarity of
    at least ``threshold`` percent; ``component_id`` is the smallest id that a
    document reaches over links. ``kept`` marks one document of each component:
    the one with that id and, where several texts share it or none has an id,
    the least ``place``.
    NULL texts count as empty, and empty ones are linked with nothing.
    """
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("place", F.xxhash64("doc_id", "text"))
    signed = stored(placed.select("doc_id", "place", "text").mapInArrow(
        _signatures, "doc_id long, place long, n_shingles long, set_name long, set_check long, keys array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "signatures")
    filled = signed.where("n_shingles > 0")
    sets = stored(filled.groupBy("set_name", "set_check").agg(F.min("row").alias("node")), "sets")

    keyed = (filled.select("row", "keys").join(sets.select(F.col("node").alias("row")), "row")
             .select(F.col("row").alias("node"), F.explode("keys").alias("key")).repartition("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    candidates = connected_components(keyed.join(shared, "key").select(F.col("node").alias("a"), "b"))

    wanted = (filled.select(F.col("row").alias("node"), "place", "set_name", "n_shingles").join(candidates, "node")
              .withColumnRenamed("component", "cluster"))
    sizes = wanted.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / block_sets), F.ceil(F.sum("n_shingles") / block_shingles)).cast("int").alias("blocks"))
    n_sets, n_shingles = candidates.count(), wanted.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(1, -(-n_sets // block_sets), -(-n_shingles // block_shingles))
    # Small clusters share tasks; a cluster of several blocks has a task for each pair of blocks.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = wanted.join(sizes, "cluster").select("*", block.alias("block"), other.alias("other")).select(
        "node", "place", "set_name", "cluster", F.when(F.col("blocks") == 1, F.struct(
            F.pmod(F.xxhash64("cluster"), F.lit(tasks)).alias("part"), F.lit(-1).alias("low"), F.lit(-1).alias("high")))
        .otherwise(F.struct(F.col("cluster").alias("part"), F.least("block", "other").alias("low"),
                            F.greatest("block", "other").alias("high"))).alias("task"))
    texts = (placed.select("place", "text").join(dealt, "place")
             .dropDuplicates(["task", "node"]).select("task", "cluster", "node", "set_name", "text"))
    links = texts.groupBy("task").applyInArrow(_confirm(threshold), "a long, b long")
    joined = connected_components(links)

    groups = sets.join(joined, "node", "left").select("set_name", "set_check",
                                                      F.coalesce("component", "node").alias("component"))
    rows = signed.select("doc_id", "place", "n_shingles", "set_name", "set_check", "row") \
        .join(groups, ["set_name", "set_check"], "left") \
        .withColumn("component", F.coalesce("component", -F.col("row") - 1))    # a text without words stands alone
    first = rows.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place")).alias("first"))
    return rows.join(first, "component").select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("place") == F.col("first.place"))).alias("kept"), "place")


def drop_near_duplicates(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """The documents with one of each group of near-duplicates, columns unchanged.

    Rows that repeat both id and text count as one document and stay or go together.
    """
    into = "place" if "place" not in docs.columns else "_".join([*docs.columns, "place"])
    dropped = near_duplicate_groups(docs, threshold).where("not kept").select(F.col("place").alias(into)).distinct()
    return (docs.withColumn(into, F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
            .join(dropped, into, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns]))
