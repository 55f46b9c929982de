"""Short codes for vectors, from codebooks that dual-tree k-means learns exactly.

Vectors become integers and are cut into equal parts; each part is replaced by
the number of its nearest codebook entry. Every block of vectors keeps a tree
over its parts, with a bounding box and a cached sum per node, and each round
builds a tree over the entries. Bounds between two nodes' boxes rule out
entries for all parts of a node at once. A node with one entry left joins it
through its cached sum; leaves with several compare integer distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.storage import stored

LEAF = 64
BLOCK_BYTES = 8 << 20
LARGEST = 1 << 24    # squares of larger integers, summed over a part, could leave 64 bits


@dataclass
class Tree:
    """Points in tree order and, for each node (children of i are 2i+1 and 2i+2), its range, box and sum."""

    order: np.ndarray
    points: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


def build_tree(points: np.ndarray, leaf: int) -> Tree:
    """Halve the points along their widest dimension until a half would hold fewer than ``leaf``."""
    order = np.arange(len(points))
    levels = [np.array([0, len(points)])]
    while len(points) // (2 * (len(levels[-1]) - 1)) >= leaf:
        cuts = levels[-1]
        middle = (cuts[:-1] + cuts[1:]) // 2
        for a, m, b in zip(cuts[:-1], middle, cuts[1:]):
            part = points[order[a:b]]
            widest = part[:, np.argmax(part.max(axis=0) - part.min(axis=0))]
            order[a:b] = order[a:b][np.argpartition(widest, m - a)]
        levels.append(np.sort(np.concatenate([cuts, middle])))
    points = points[order]
    boxes = [(np.minimum.reduceat(points, c[:-1]), np.maximum.reduceat(points, c[:-1]),
              np.add.reduceat(points, c[:-1], dtype=np.int64)) for c in levels]
    return Tree(order, points, np.concatenate([c[:-1] for c in levels]), np.concatenate([c[1:] for c in levels]),
                *(np.concatenate(level) for level in zip(*boxes)))


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point (ties to the lower index), and the sum and number of points of each entry.

    Codes stand in tree order.
    """
    book = build_tree(entries, 1)
    codes = np.empty(len(tree.points), np.int64)
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    largest = max(int(np.abs(tree.points).max()), int(np.abs(entries).max()), 1)
    exact = np.float64 if 4 * largest ** 2 * entries.shape[1] < 1 << 53 else np.int64    # floats use fast products
    points, centres = tree.points.astype(exact), entries.astype(exact)
    norms = (centres ** 2).sum(axis=1)
    pairs = [(0, np.zeros(1, np.int64))]
    unsure = []
    while pairs:
        node, others = pairs.pop()
        low, high = tree.low[node], tree.high[node]
        apart = np.maximum(np.maximum(low - book.high[others], book.low[others] - high), 0)
        across = np.maximum(high - book.low[others], book.high[others] - low)
        others = others[(apart ** 2).sum(axis=1) <= (across ** 2).sum(axis=1).min()]
        begin, end = tree.begin[node], tree.end[node]
        if len(others) == 1 and book.end[others[0]] - book.begin[others[0]] == 1:
            entry = book.order[book.begin[others[0]]]
            codes[begin:end] = entry
            sums[entry] += tree.sums[node]
            counts[entry] += end - begin
        elif 2 * node + 1 >= len(tree.begin):
            left = np.sort(np.concatenate([book.order[book.begin[o]:book.end[o]] for o in others]))
            codes[begin:end] = left[np.argmin(norms[left] - 2 * (points[begin:end] @ centres[left].T), axis=1)]
            unsure.append(np.arange(begin, end))
        else:
            inner = others[2 * others + 1 < len(book.begin)]
            others = np.concatenate([others[2 * others + 1 >= len(book.begin)], 2 * inner + 1, 2 * inner + 2])
            pairs += [(2 * node + 1, others), (2 * node + 2, others)]
    if unsure:
        at = np.concatenate(unsure)
        at = at[np.argsort(codes[at], kind="stable")]
        used, first, number = np.unique(codes[at], return_index=True, return_counts=True)
        sums[used] += np.add.reduceat(tree.points[at], first, dtype=np.int64)
        counts[used] += number
    return codes, sums, counts


TREE_FIELDS = tuple(Tree.__dataclass_fields__)
TREE_TYPES = (np.int64, np.int32, np.int64, np.int64, np.int32, np.int32, np.int64)


def _packed(tree: Tree) -> dict[str, bytes]:
    return {name: a.astype(t).tobytes() for name, t, a in zip(TREE_FIELDS, TREE_TYPES, astuple(tree))}


def _unpacked(fields: dict[str, bytes], width: int) -> Tree:
    arrays = [np.frombuffer(fields[name], t) for name, t in zip(TREE_FIELDS, TREE_TYPES)]
    # Boxes and points widen to 64 bits, so that differences and squares stay exact.
    return Tree(*(a.reshape(-1, width).astype(np.int64) if name in ("points", "low", "high", "sums") else a
                  for name, a in zip(TREE_FIELDS, arrays)))


def vector_blocks(vectors: DataFrame, parts: int, width: int, scale: int) -> DataFrame:
    """Blocks of vectors with the trees of their parts. ``vectors`` has id, label and vector."""
    rows = max(1, BLOCK_BYTES // (8 * width))

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                some = batch.slice(at, rows)
                values = some.column("vector").flatten().to_numpy().reshape(-1, width)
                whole = np.floor(values * scale)
                if np.abs(whole).max() >= LARGEST:
                    raise ValueError(f"vector components must lie below {LARGEST // scale} in size")
                cut = np.split(whole.astype(np.int64), parts, axis=1)
                yield pa.RecordBatch.from_pylist(
                    [{"ids": some.column("id").to_pylist(), "labels": some.column("label").to_pylist(),
                      "trees": [_packed(build_tree(np.ascontiguousarray(c), LEAF)) for c in cut]}], schema)

    label = vectors.schema["label"].dataType
    fields = ", ".join(f"{name}: binary" for name in TREE_FIELDS)
    tables = f"ids array<long>, labels array<{label.simpleString()}>, trees array<struct<{fields}>>"
    schema = to_arrow_schema(StructType.fromDDL(tables))
    return vectors.mapInArrow(block, tables)


def _usable(vector: Column, parts: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & finite


def first_entries(vectors: DataFrame, parts: int, entries: int, width: int, scale: int) -> np.ndarray:
    """The codebooks to start from: the parts of the vectors with the smallest ids, as (part, entry, position).

    Of several vectors with one id, the smallest counts.
    """
    known = vectors.where("id IS NOT NULL")
    last = known.select("id").distinct().orderBy("id").limit(entries).agg(F.max("id")).first()[0]
    rows = known.where(F.col("id") <= F.lit(last)).groupBy("id").agg(F.min("vector").alias("vector")) \
        .orderBy("id").limit(entries).collect()
    if not rows:
        raise ValueError("a codebook needs a vector with an id")
    values = np.floor(np.array([r.vector for r in rows], np.float64) * scale).astype(np.int64)
    return values.reshape(len(rows), parts, width // parts).transpose(1, 0, 2)


def refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: move every used entry to the rounded-down mean of its parts."""
    parts, entries, width = books.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for trees in batch.column("trees").to_pylist():
                for part, fields in enumerate(trees):
                    _, sums, counts = nearest_entries(_unpacked(fields, width), books[part])
                    found[part] += np.column_stack([sums, counts])
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(found.ravel()[slots])], ["slot", "total"])

    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for slot, value in blocks.select("trees").mapInArrow(total, "slot long, total long") \
            .groupBy("slot").agg(F.sum("total")).collect():
        totals[slot] = value
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as (part, entry, position).

    Returns ``id_col``, ``label_col``, ``code`` (two hex digits per part) and
    ``error`` (squared distance of the integer vector to its code's entries).
    Components become ``floor(scale * x)``. Left out are NULL and empty vectors,
    those with a NULL or non-finite component, and those whose length differs
    from the most frequent one that ``parts`` divides. Rows without an id get a
    code but never start an entry; repeated rows each get their code. A table
    without usable vectors gives no rows and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hex digits name at most 256 entries")
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector")) \
        .where(_usable(F.col("vector"), parts))
    names = [F.col("id").alias(id_col), F.col("label").alias(label_col)]
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return (rows.select(*names, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")),
                np.zeros((parts, 0, 0), np.int64))
    width = common["width"]
    rows = rows.where(F.size("vector") == width)
    blocks = stored(vector_blocks(rows, parts, width, scale), "vector-blocks")
    books = first_entries(rows, parts, entries, width, scale)
    for _ in range(rounds):
        books = refined(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch.column("trees").to_pylist()):
                ids, labels = (batch.column(c).slice(i, 1).flatten() for c in ("ids", "labels"))
                codes, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for part, fields in enumerate(trees):
                    tree = _unpacked(fields, width // parts)
                    found, _, _ = nearest_entries(tree, books[part])
                    codes[tree.order, part] = found
                    error[tree.order] += ((tree.points - books[part][found]) ** 2).sum(axis=1)
                digits = codes.tobytes().hex()
                code = [digits[at:at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(code, pa.string()), pa.array(error)],
                                                 ["id", "label", "code", "error"])

    label = vectors.schema[label_col].dataType.simpleString()
    coded = blocks.mapInArrow(encode, f"id long, label {label}, code string, error long")
    return coded.select(*names, "code", "error"), books


def code_report(coded: DataFrame, books: np.ndarray, label_col: str = "label") -> DataFrame:
    """Codes with the summed error of all vectors of their label (no label counts as one) and the codebooks' digest."""
    coded = stored(coded, "vector-codes")
    sums = stored(coded.groupBy(F.col(label_col).alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, coded[label_col].eqNullSafe(sums["of"])).drop("of", label_col) \
        .withColumn("codebooks_sha256", F.lit(digest))
