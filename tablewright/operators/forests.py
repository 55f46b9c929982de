"""Decision trees and random forests for many rows and deep trees.

Measures are coded as bin numbers once. Nodes that hold many rows are split
from histograms that every partition adds to, one pass a level. As soon as a
node's rows fit one group, they are brought together and the tree below it is
grown there to the end. So rows are read a few times however many nodes the
trees have, and what is shuffled grows with the rows.

Trees of a forest are drawn independently and grow from the root down. The
first trees of a forest, each cut at some depth, are thus a forest of that size
and depth: one fit answers for every smaller setting.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import stored

GROUP_ROWS = 25_000      # rows of a node that are brought together, for each tree of a forest
FULL_GROUP = 250_000     # the same at most: many trees fill all cores with fewer and larger groups
MOST_GROUPS = 256        # groups of a tree; a larger table gets larger groups instead of more
BLOCK_ROWS = 1_300_000   # rows times trees that are sent on at once
CELLS = 4_000_000        # histogram cells or entries worked on at once
SUBTREES = "leaf int, copy int, depth int, above binary, feature binary, cut binary, left binary, counts binary"
BAG = np.cumsum(np.exp(-1) / np.array([1, 1, 2, 6, 24, 120, 720, 5040.0]))  # how often a row is drawn: Poisson(1)


@dataclass
class Settings:
    """How trees grow. ``measures`` are the usable columns' numbers; each split tries ``tried`` of them.

    ``bounds`` are those by which measures were coded, so a stored forest can code new rows.
    """

    trees: int
    depth: int
    impurity: str
    measures: list[int]
    tried: int
    bounds: list[list[float]]
    labels: list[int]
    seed: int = 7

    @property
    def n_codes(self) -> list[int]:
        return [len(b) + 1 for b in self.bounds]


@dataclass
class Nodes:
    """Nodes in flat arrays: the right child follows the left one, and a leaf has feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    counts: np.ndarray

    def step(self, codes: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The children that rows go to; rows in leaves stay."""
        feature = self.feature[at]
        return np.where(feature < 0, at, self.left[at] + (codes[row, feature] > self.cut[at]))


# ---------------------------------------------------------------- rows as bin numbers

def _measured(measures: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(f"m{i}") for i, c in enumerate(measures)]


def quantile_bounds(df: DataFrame, measures: Sequence[str], bins: int) -> list[list[float]]:
    """Bounds that deal the values of each measure over at most ``bins`` bins (256 at most)."""
    found = df.select(*_measured(measures)).approxQuantile(
        [f"m{i}" for i in range(len(measures))], np.linspace(0, 1, bins).tolist(), 0.1 / bins)
    return [np.unique(q)[:-1].tolist() for q in found]


def coded_rows(df: DataFrame, measures: Sequence[str], bounds: list[list[float]], id_col: str, label: str,
               keep: Sequence[str] = ()) -> DataFrame:
    """Stores rows with their measures as bin numbers. A missing measure counts as larger than all others."""
    names = [f"m{i}" for i in range(len(measures))]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.stack([np.searchsorted(b, batch.column(n).to_numpy(zero_copy_only=False))
                              for n, b in zip(names, bounds)], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-len(names)], _binary(codes)],
                                             [*batch.schema.names[:-len(names)], "codes"])

    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                     F.col(label).cast("int").alias("label"), *keep, *_measured(measures))
    kept = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in rows.schema.fields[:-len(names)])
    return stored(rows.mapInArrow(code, kept + "codes binary"), "coded_rows")


def _binary(matrix: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    matrix = np.ascontiguousarray(matrix)
    width = matrix.itemsize * matrix.shape[1]
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(ends), pa.py_buffer(matrix)])


def _matrix(column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> np.ndarray:
    """The matrix whose rows are binary values of one length."""
    parts = []
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk):
            ends = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset:chunk.offset + len(chunk) + 1]
            parts.append(np.frombuffer(chunk.buffers()[2], np.uint8)[ends[0]:ends[-1]].reshape(len(chunk), -1))
    return np.concatenate(parts).view(dtype)


def _packets(key: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Each key with its rows of all columns as bytes: one packet instead of many rows."""
    order = np.argsort(key, kind="stable")
    keys, begin = np.unique(key[order], return_index=True)
    for k, rows in zip(keys.tolist(), np.split(order, begin[1:])):
        yield k, *(np.ascontiguousarray(c[rows]).tobytes() for c in columns)


def _joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """The values of all packets in a column."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches joined to tables of at least ``rows`` rows, the last one excepted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


# ---------------------------------------------------------------- splits

def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of whole numbers."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _draws(rows: np.ndarray, s: Settings) -> np.ndarray:
    """How often each tree draws each row; a single tree takes every row once."""
    if s.trees == 1:
        return np.ones((len(rows), 1), np.int32)
    hashes = _mixed(_mixed(rows)[:, None] + _mixed(np.arange(s.trees) + s.seed * 1000)[None, :])
    return np.searchsorted(BAG, hashes / 2.0 ** 64).astype(np.int32)


def _tried(tree: np.ndarray, place: np.ndarray, s: Settings) -> np.ndarray:
    """The measures that each node may split by. ``place`` numbers the nodes of a tree, the root being 1."""
    usable = np.array(s.measures)
    if s.tried >= len(usable):
        return np.broadcast_to(usable, (len(place), len(usable)))
    keys = _mixed(_mixed(place)[:, None] + _mixed(tree * 1000 + s.seed)[:, None] + _mixed(usable)[None, :])
    return usable[np.argpartition(keys, s.tried, axis=1)[:, :s.tried]]


def _histogram(codes: np.ndarray, y: np.ndarray, weight: np.ndarray, row: np.ndarray, node: np.ndarray,
               tried: np.ndarray, s: Settings) -> np.ndarray:
    """Weight by node, tried measure, bin and class, in one flat array."""
    sizes = np.array(s.n_codes)[tried] * len(s.labels)
    begin = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
    out = np.zeros(int(sizes.sum()))
    step = max(1, CELLS // tried.shape[1])
    for at in range(0, len(row), step):
        r, n = row[at:at + step], node[at:at + step]
        cells = begin[n] + codes[r[:, None], tried[n]] * np.int64(len(s.labels)) + y[r][:, None]
        out += np.bincount(cells.ravel(), np.repeat(weight[at:at + step], tried.shape[1]), len(out))
    return out


def _impurity(counts: np.ndarray, kind: str) -> np.ndarray:
    """Impurity times weight."""
    n = counts.sum(axis=1)
    if kind == "gini":
        return n - (counts ** 2).sum(axis=1) / np.maximum(n, 1)
    return n * np.log(np.maximum(n, 1)) - (counts * np.log(np.maximum(counts, 1))).sum(axis=1)


def _best_splits(histogram: np.ndarray, tried: np.ndarray, s: Settings) -> tuple[np.ndarray, ...]:
    """Each node's best split: whether it gains anything, its measure, last bin to the left, and both sides' counts."""
    bins = np.array(s.n_codes)[tried]
    first = np.cumsum(bins) - bins.ravel()
    summed = np.concatenate([np.zeros((1, len(s.labels))), np.cumsum(histogram.reshape(-1, len(s.labels)), axis=0)])
    left = summed[1:] - np.repeat(summed[first], bins.ravel(), axis=0)
    both = summed[first + bins.ravel()] - summed[first]
    right = np.repeat(both, bins.ravel(), axis=0) - left
    cost = _impurity(left, s.impurity) + _impurity(right, s.impurity)
    cost[(left.sum(axis=1) == 0) | (right.sum(axis=1) == 0)] = np.inf
    node = np.repeat(np.arange(len(tried)), bins.sum(axis=1))
    least = np.minimum.reduceat(cost, first[::tried.shape[1]])
    hits = np.flatnonzero(cost == least[node])
    at = hits[np.unique(node[hits], return_index=True)[1]]
    slot = np.searchsorted(first, at, side="right") - 1
    gains = _impurity(both[::tried.shape[1]], s.impurity) - least > 1e-6
    return gains, tried.ravel()[slot], at - first[slot], left[at], right[at]


def _open(counts: np.ndarray, depth: np.ndarray | int, s: Settings) -> np.ndarray:
    """Whether nodes can be split at all: above the last level and with more than one class."""
    return (counts.max(axis=1) < counts.sum(axis=1)) & (depth < s.depth)


def _grow(codes: np.ndarray, y: np.ndarray, weight: np.ndarray, tree: int, place: int, depth: int,
          s: Settings) -> Nodes:
    """The whole tree below one node, level by level."""
    levels, begin = [], 0
    counts = np.bincount(y, weight, len(s.labels))[None, :]
    places, row, node = np.array([place]), np.arange(len(y)), np.zeros(len(y), np.int64)
    while len(counts):
        n = len(counts)
        feature, cut, left = np.full(n, -1, np.int16), np.zeros(n, np.uint8), np.zeros(n, np.int32)
        sides = np.zeros((n, 2, len(s.labels)))
        inside = _open(counts, depth, s)
        order = np.flatnonzero(inside[node])
        order = order[np.argsort(node[order], kind="stable")]
        row, node = row[order], node[order]
        nodes = np.flatnonzero(inside)
        at_once = max(1, CELLS // (s.tried * max(s.n_codes) * len(s.labels)))
        for at in range(0, len(nodes), at_once):
            some = nodes[at:at + at_once]
            a, b = np.searchsorted(node, [some[0], some[-1] + 1])
            tried = _tried(np.full(len(some), tree), places[some], s)
            found = _histogram(codes, y, weight[row[a:b]], row[a:b], np.searchsorted(some, node[a:b]), tried, s)
            gains, by, last, one, other = _best_splits(found, tried, s)
            some = some[gains]
            feature[some], cut[some] = by[gains], last[gains]
            sides[some, 0], sides[some, 1] = one[gains], other[gains]
        split = np.flatnonzero(feature >= 0)
        left[split] = begin + n + 2 * np.arange(len(split))
        levels.append((feature, cut, left, counts))
        going = feature[node] >= 0
        row, node = row[going], node[going]
        node = left[node] - begin - n + (codes[row, feature[node]] > cut[node])
        counts = sides[split].reshape(-1, len(s.labels))
        places = (2 * places[split][:, None] + np.arange(2)).ravel()
        begin, depth = begin + n, depth + 1
    return Nodes(*(np.concatenate(a) for a in zip(*levels)))


# ---------------------------------------------------------------- fitting

class Top:
    """The upper nodes of all trees. Tree t has its root at t; ``place`` and ``depth`` tell where a node stands."""

    def __init__(self, s: Settings, counts: list[int]):
        n = s.trees
        self.nodes = Nodes(np.full(n, -1), np.zeros(n, int), np.zeros(n, int), np.tile(np.array(counts, float), (n, 1)))
        self.tree, self.place = np.arange(n), np.ones(n, int)
        self.depth, self.parent = np.zeros(n, int), np.full(n, -1)
        self.group_rows = max(min(GROUP_ROWS * n, FULL_GROUP), sum(counts) // MOST_GROUPS)

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        row, at = np.divmod(np.arange(len(codes) * (self.tree.max() + 1)), self.tree.max() + 1)
        for _ in range(self.depth.max()):
            at = self.nodes.step(codes, row, at)
        return at.reshape(len(codes), -1)

    def split(self, at: np.ndarray, feature, cut, left, right) -> None:
        new = len(self.tree) + 2 * np.arange(len(at))
        self.nodes.feature[at], self.nodes.cut[at], self.nodes.left[at] = feature, cut, new
        pairs, n = np.repeat(at, 2), 2 * len(at)
        self.nodes = Nodes(
            np.append(self.nodes.feature, np.full(n, -1)), np.append(self.nodes.cut, np.zeros(n, int)),
            np.append(self.nodes.left, np.zeros(n, int)),
            np.concatenate([self.nodes.counts, np.stack([left, right], axis=1).reshape(n, -1)]))
        self.place = np.append(self.place, 2 * self.place[pairs] + np.tile([0, 1], len(at)))
        self.tree, self.depth = np.append(self.tree, self.tree[pairs]), np.append(self.depth, self.depth[pairs] + 1)
        self.parent = np.append(self.parent, pairs)

    def above(self, node: int) -> np.ndarray:
        """Class counts of a node's ancestors, from the root."""
        path = []
        while (node := self.parent[node]) >= 0:
            path.append(self.nodes.counts[node])
        return np.array(path[::-1], np.float32)

    def copies(self) -> np.ndarray:
        """Over how many groups the rows of each leaf are spread when classes are looked up."""
        return 1 + (self.nodes.counts.sum(axis=1) // self.group_rows).astype(int)


def _split_large(rows: DataFrame, top: Top, s: Settings) -> None:
    """Splits nodes by histograms over all partitions until each node's rows fit one group."""
    done = np.zeros(0, int)
    while True:
        large = np.flatnonzero((top.nodes.feature < 0) & (top.nodes.counts.sum(axis=1) > top.group_rows)
                               & _open(top.nodes.counts, top.depth, s))
        large = np.setdiff1d(large, done)
        if not len(large):
            return
        tried = _tried(top.tree[large], top.place[large], s)
        ends = np.cumsum((np.array(s.n_codes)[tried] * len(s.labels)).sum(axis=1))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = np.full(len(top.tree), -1)
            number[large] = np.arange(len(large))
            total = np.zeros(ends[-1])
            for block in _blocks(batches, CELLS // (s.trees * s.tried)):
                codes, y = _matrix(block["codes"]), np.searchsorted(s.labels, block["label"].to_numpy())
                draws, node = _draws(block["row"].to_numpy(), s), number[top.leaves(codes)]
                row, tree = np.nonzero((draws > 0) & (node >= 0))
                total += _histogram(codes, y, draws[row, tree], row, node[row, tree], tried, s)
            cells = [c.astype(np.int64).tobytes() for c in np.split(total, ends[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(large)), pa.int32()), pa.array(cells, pa.binary())],
                                             ["node", "cells"])

        def choose(table: pa.Table) -> pa.Table:
            node = table["node"][0].as_py()
            cells = sum(np.frombuffer(c.as_py(), np.int64) for c in table["cells"]).astype(float)
            gains, by, last, left, right = _best_splits(cells, tried[node:node + 1], s)
            return pa.table({"node": pa.array([node], pa.int32()), "gains": gains, "feature": pa.array(by, pa.int32()),
                             "cut": pa.array(last, pa.int32()), "left": left.tolist(), "right": right.tolist()})

        found = rows.select("row", "label", "codes").mapInArrow(add_up, "node int, cells binary").groupBy("node") \
            .applyInArrow(choose, "node int, gains boolean, feature int, cut int, left array<double>, "
                                  "right array<double>").collect()
        done = np.append(done, large[[r.node for r in found if not r.gains]].astype(int))
        good = [r for r in found if r.gains]
        if good:
            top.split(large[[r.node for r in good]], [r.feature for r in good], [r.cut for r in good],
                      np.array([r.left for r in good]), np.array([r.right for r in good]))


class Forest:
    """Fitted trees: the upper nodes here, the trees below their leaves in a stored table."""

    def __init__(self, top: Top, subtrees: DataFrame, settings: Settings):
        self.top, self.subtrees, self.settings = top, subtrees, settings

    def save(self, path: str) -> None:
        """Stores the forest under ``path``, replacing earlier output."""
        top = {k: v.tolist() for k, v in vars(self.top).items() if isinstance(v, np.ndarray)}
        nodes = {k: v.tolist() for k, v in vars(self.top.nodes).items()}
        text = json.dumps({"settings": asdict(self.settings), "top": top, "nodes": nodes,
                           "group_rows": self.top.group_rows})
        self.subtrees.write.mode("overwrite").parquet(f"{path}/subtrees")
        self.subtrees.sparkSession.createDataFrame([(text,)], "upper string").write.mode("overwrite") \
            .parquet(f"{path}/upper")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Forest:
        held = json.loads(spark.read.parquet(f"{path}/upper").first()["upper"])
        top = Top.__new__(Top)
        vars(top).update({k: np.array(v) for k, v in held["top"].items()}, group_rows=held["group_rows"],
                         nodes=Nodes(**{k: np.array(v) for k, v in held["nodes"].items()}))
        return Forest(top, spark.read.schema(SUBTREES).parquet(f"{path}/subtrees"), Settings(**held["settings"]))

    def classes(self, rows: DataFrame, sizes: Sequence[int] = (), depths: Sequence[int] = ()) -> DataFrame:
        """``row``, ``id``, ``label`` and the predicted classes of coded rows.

        ``classes`` holds one class for every number of trees in ``sizes`` and,
        within it, every depth in ``depths``; by default that of the whole forest.
        A forest's class is the one with the largest mean share in its trees' leaves.
        """
        top, s = self.top, self.settings
        sizes, depths = list(sizes) or [s.trees], list(depths) or [s.depth]
        n_trees, copies = max(sizes), top.copies()

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches, min(BLOCK_ROWS // s.trees, 100_000)):
                codes, number = _matrix(block["codes"]), block["row"].to_numpy()
                leaf = top.leaves(codes)[:, :n_trees]
                copy = number[:, None] % copies[leaf]
                at = np.repeat(np.arange(len(codes)), n_trees)
                packets = [(key >> 32, key & 0xFFFFFFFF, number[some].tobytes(), codes[some].tobytes())
                           for key, some in ((k, np.frombuffer(r, np.int64))
                                             for k, r in _packets(((leaf << 32) + copy).ravel(), at))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*packets), [pa.int32()] * 2 + [pa.binary()] * 2)],
                    ["leaf", "copy", "rows", "codes"])

        def look_up(found: pa.Table, subtree: pa.Table) -> pa.Table:
            packets = []
            if found.num_rows:
                held = subtree.to_pylist()[0]
                nodes = Nodes(np.frombuffer(held["feature"], np.int16), np.frombuffer(held["cut"], np.uint8),
                              np.frombuffer(held["left"], np.int32),
                              np.frombuffer(held["counts"], np.float32).reshape(-1, len(s.labels)))
                above = np.frombuffer(held["above"], np.float32).reshape(-1, len(s.labels))
                number = _joined(found["rows"], np.int64)
                codes = _joined(found["codes"], np.uint8).reshape(len(number), -1)
                row, at = np.arange(len(number)), np.zeros(len(number), np.int64)
                shares = np.zeros((len(number), len(depths), len(s.labels)), np.float32)
                for depth in range(max(depths) + 1):
                    if depth > held["depth"]:
                        at = nodes.step(codes, row, at)
                    if depth in depths:
                        counts = above[depth][None, :] if depth < held["depth"] else nodes.counts[at]
                        shares[:, depths.index(depth)] = counts / counts.sum(axis=1, keepdims=True)
                tree = int(top.tree[held["leaf"]])
                packets = [(some, tree, *rest) for some, *rest in _packets(number >> 12, number, shares)]
            return pa.table([pa.array(c, kind) for c, kind in zip(
                zip(*packets) if packets else [[]] * 4, [pa.int64(), pa.int32(), pa.binary(), pa.binary()])],
                ["some", "tree", "rows", "shares"])

        def vote(base: pa.Table, found: pa.Table) -> pa.Table:
            number = base["row"].to_numpy()
            order = np.argsort(number)
            votes = np.zeros((len(sizes), len(number), len(depths), len(s.labels)))
            for tree, rows, shares in zip(*(found[c].to_pylist() for c in ("tree", "rows", "shares"))):
                at = order[np.searchsorted(number, np.frombuffer(rows, np.int64), sorter=order)]
                new = np.frombuffer(shares, np.float32).reshape(len(at), len(depths), -1)
                for size, total in zip(sizes, votes):
                    if tree < size:
                        total[at] += new
            classes = np.array(s.labels, np.int32)[votes.argmax(axis=3)].transpose(1, 0, 2).reshape(len(number), -1)
            ends = np.arange(len(number) + 1, dtype=np.int32) * classes.shape[1]
            return pa.table([base["row"], base["id"], base["label"], pa.ListArray.from_arrays(ends, classes.ravel())],
                            ["row", "id", "label", "classes"])

        shares = rows.select("row", "codes").mapInArrow(find, "leaf int, copy int, rows binary, codes binary") \
            .groupBy("leaf", "copy").cogroup(self.subtrees.groupBy("leaf", "copy")).applyInArrow(
                look_up, "some long, tree int, rows binary, shares binary")
        return rows.select("row", "id", "label", F.shiftright("row", 12).alias("some")).groupBy("some") \
            .cogroup(shares.groupBy("some")).applyInArrow(vote, "row long, id long, label int, classes array<int>")

    def accuracies(self, rows: DataFrame, sizes: Sequence[int] = (), depths: Sequence[int] = ()) -> list[float]:
        """The share of rows predicted right for each of the forests that ``classes`` tells apart."""
        n = (len(sizes) or 1) * (len(depths) or 1)
        found = self.classes(rows, sizes, depths)
        shares = found.agg(*[F.avg((F.col("classes")[i] == F.col("label")).cast("int")) for i in range(n)]).first()
        return [float("nan") if share is None else share for share in shares]


def fit_forest(rows: DataFrame, bounds: list[list[float]], trees: int, depth: int, impurity: str = "gini",
               measures: Sequence[int] | None = None, seed: int = 7) -> Forest:
    """Grows trees on coded rows; more than one tree draw their rows with replacement and split by random measures.

    Each split of a forest tries as many measures as the root of their number; a single tree tries all.
    """
    found = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    measures = list(measures if measures is not None else range(len(bounds)))
    tried = len(measures) if trees == 1 else int(np.ceil(np.sqrt(len(measures))))
    s = Settings(trees, depth, impurity, measures, tried, bounds, sorted(found), seed)
    top = Top(s, [found[k] for k in s.labels])
    _split_large(rows, top, s)
    copies, leaf = top.copies(), top.nodes.feature < 0
    growing = leaf & _open(top.nodes.counts, top.depth, s) & (top.nodes.counts.sum(axis=1) <= top.group_rows)

    def packed(at: int, copy: int, nodes: Nodes) -> dict:
        return {"leaf": at, "copy": copy, "depth": int(top.depth[at]), "above": top.above(at).tobytes(),
                "feature": nodes.feature.astype(np.int16).tobytes(), "cut": nodes.cut.astype(np.uint8).tobytes(),
                "left": nodes.left.astype(np.int32).tobytes(), "counts": nodes.counts.astype(np.float32).tobytes()}

    def bring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, min(BLOCK_ROWS // s.trees, 100_000)):
            codes, draws = _matrix(block["codes"]), _draws(block["row"].to_numpy(), s)
            at = top.leaves(codes)
            row, tree = np.nonzero((draws > 0) & growing[at])
            y = np.searchsorted(s.labels, block["label"].to_numpy()).astype(np.int32)
            packets = [(leaf, y[some].tobytes(), weight, codes[some].tobytes()) for leaf, some, weight in (
                (k, np.frombuffer(r, np.int64), w) for k, r, w in _packets(at[row, tree], row, draws[row, tree]))]
            if packets:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*packets), [pa.int32()] + [pa.binary()] * 3)],
                    ["leaf", "y", "weight", "codes"])

    def grow(table: pa.Table) -> pa.Table:
        at = table["leaf"][0].as_py()
        nodes = _grow(_joined(table["codes"], np.uint8).reshape(-1, len(bounds)), _joined(table["y"], np.int32),
                      _joined(table["weight"], np.int32), int(top.tree[at]), int(top.place[at]), int(top.depth[at]), s)
        return pa.Table.from_pylist([packed(at, copy, nodes) for copy in range(copies[at])], schema=types)

    types = pa.schema([(n, pa.int32()) for n in ("leaf", "copy", "depth")]
                      + [(n, pa.binary()) for n in ("above", "feature", "cut", "left", "counts")])
    grown = rows.select("row", "label", "codes").mapInArrow(bring, "leaf int, y binary, weight binary, codes binary") \
        .groupBy("leaf").applyInArrow(grow, SUBTREES)
    ended = [packed(int(at), copy, Nodes(np.array([-1]), np.zeros(1), np.zeros(1), top.nodes.counts[at][None, :]))
             for at in np.flatnonzero(leaf & ~growing) for copy in range(copies[at])]
    if ended:
        spark = rows.sparkSession
        grown = grown.unionByName(spark.createDataFrame([tuple(e.values()) for e in ended], SUBTREES))
    return Forest(top, stored(grown, "subtrees"), s)
