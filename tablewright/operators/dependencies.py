"""Functional dependencies and keys discovered from a table's rows.

Two cells are equal when both are NULL or both hold the same value. A column
set S fixes column c when every group of rows equal on S has one value of c;
the test is ``min(struct(c)) == max(struct(c))`` per group, which treats NULL
as a value, aggregates partially on the map side, and is exact.

Many column sets are tested in one job with ``GROUPING SETS``: Spark expands
each row once per set and pre-aggregates before the shuffle. Sets are batched
(32 per job) because each one multiplies the expanded rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import combinations, groupby, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType, StructField,
                               StructType)

from tablewright.session import work_dir

BATCH_SIZE = 32
COMPARED_ROWS = 50_000
DEALT_ROWS = 500_000
FEW_GROUPS = 20_000


def fd_violations(df: DataFrame, lhs: str | Sequence[str], rhs: str) -> DataFrame:
    """Non-NULL left values that occur with several distinct non-NULL right values.

    NULLs on either side are ignored, as a grouped SQL check would. An empty
    result means the dependency holds.
    """
    keys = [lhs] if isinstance(lhs, str) else list(lhs)
    present = F.col(rhs).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.where(present).groupBy(*keys).agg(F.count_distinct(rhs).alias("n_values")) \
        .where(F.col("n_values") > 1)


def dependency_violations(df: DataFrame, dependencies: Sequence[tuple[str, str]], source: str) -> DataFrame:
    """Violations of several single-column dependencies in one scan.

    Each row is unfolded into one (dependency, left text, right text) triple
    per dependency; duplicates are folded before the shuffle, then distinct
    right values are counted per left value. Output: source, lhs, rhs,
    lhs_value (as text), n_values (at least 2).
    """
    triples = F.explode(F.array(*[
        F.struct(F.lit(l).alias("lhs"), F.lit(r).alias("rhs"),
                 F.col(l).cast("string").alias("lhs_value"), F.col(r).cast("string").alias("rhs_value"))
        for l, r in dependencies]))
    pairs = df.select(triples.alias("t")).select("t.*") \
        .where(F.col("lhs_value").isNotNull() & F.col("rhs_value").isNotNull()).distinct()
    return pairs.groupBy("lhs", "rhs", "lhs_value").agg(F.count(F.lit(1)).alias("n_values")) \
        .where(F.col("n_values") > 1) \
        .select(F.lit(source).alias("source"), "lhs", "rhs", "lhs_value", "n_values")


def _grouping_id(all_cols: Sequence[str], subset: Sequence[str]) -> int:
    n = len(all_cols)
    return sum(1 << (n - 1 - i) for i, c in enumerate(all_cols) if c not in subset)


def _fixed(df: DataFrame, wanted: dict[tuple[str, ...], list],
           value: Callable[..., Column]) -> dict[tuple[str, ...], list]:
    """Of the wanted targets (tuples of columns) of each column set, those with one value per group of the set.

    ``value`` makes one value of a target's columns: a 64-bit hash, which
    aggregates without sorting and can only refute, or a struct, which is exact.
    One small row per set reaches the driver.
    """
    found: dict[tuple[str, ...], list] = {}
    sets = [s for s, targets in wanted.items() if targets]
    for start in range(0, len(sets), BATCH_SIZE):
        batch = sets[start:start + BATCH_SIZE]
        group_cols = [c for c in df.columns if any(c in s for s in batch)]
        targets = list(dict.fromkeys(t for s in batch for t in wanted[s]))
        values = [value(*t) for t in targets]
        groups = df.groupingSets([[F.col(c) for c in s] for s in batch], *group_cols).agg(
            F.grouping_id().alias("__gid"), *[(F.min(v) == F.max(v)).alias(f"__same{i}") for i, v in enumerate(values)])
        rows = groups.groupBy("__gid").agg(*[F.bool_and(f"__same{i}").alias(f"__same{i}")
                                             for i in range(len(targets))]).collect()
        by_gid = {r["__gid"]: r for r in rows}
        for s in batch:
            row = by_gid.get(_grouping_id(group_cols, s))    # without rows there is nothing to refute
            found[s] = [t for i, t in enumerate(targets) if t in wanted[s] and (row is None or row[f"__same{i}"])]
    return found


def fixed_targets(df: DataFrame, wanted: dict[tuple[str, ...], list]) -> dict[tuple[str, ...], list]:
    """Of the wanted targets of each column set, those it fixes: refuted by hash over all rows, the rest confirmed."""
    return _fixed(df, _fixed(df, wanted, F.xxhash64), F.struct)


def determined_columns(df: DataFrame, lhs: Sequence[str]) -> DataFrame:
    """Attribute closure in the data: columns outside ``lhs`` that ``lhs`` fixes."""
    left = tuple(lhs)
    found = fixed_targets(df, {left: [(c,) for c in df.columns if c not in lhs]}) if df.take(1) else {}
    return df.sparkSession.createDataFrame([(c,) for (c,) in found.get(left, [])], "column string")


def column_subsets(cols: Sequence[str], max_size: int, proper: bool = True) -> list[tuple[str, ...]]:
    """Subsets of 1..max_size columns in table order; proper subsets only by default."""
    top = min(max_size, len(cols) - 1 if proper else len(cols))
    return [s for k in range(1, top + 1) for s in combinations(cols, k)]


def discover_fds(df: DataFrame, max_lhs: int = 3) -> DataFrame:
    """Every (subset, column) where a proper subset of up to ``max_lhs`` columns fixes the column.

    A subset fixes what any of its own subsets fixes, so the minimal dependencies tell them all.
    """
    minimal = minimal_dependencies(df, max_lhs) if df.take(1) else {}
    rows = [(list(s), c) for s in column_subsets(df.columns, max_lhs) for c in df.columns
            if c not in s and any(left <= set(s) for left in minimal.get(c, ()))]
    return df.sparkSession.createDataFrame(rows, "lhs array<string>, rhs string")


def _cell_codes(df: DataFrame) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """The rows with a number for each cell; equal cells of a column, and only those, have the same number.

    Also gives each column's count of different values and the rows of its most
    frequent one. Numbers are 64-bit hashes. Should two values of a column share
    one, the column is numbered by the position of its values instead. The
    stored rows also tell in ``__no_<column>`` whether a cell is NULL.
    """
    spark = df.sparkSession
    hashed = {c: F.xxhash64(F.struct(c), F.col(c).isNull()) for c in df.columns}
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), h.alias("code"), F.xxhash64(
        F.lit(1), F.struct(c)).alias("check")) for i, (c, h) in enumerate(hashed.items())]))
    values = df.select(cells.alias("cell")).select("cell.*").groupBy("at", "code").agg(
        F.count(F.lit(1)).alias("n"), (F.min("check") != F.max("check")).alias("shared"))
    columns = values.groupBy("at").agg(F.count(F.lit(1)).alias("n_values"), F.max("n").alias("most"),
                                       F.bool_or("shared").alias("shared")).collect()
    names = df.columns
    df = df.withColumns({f"__no_{c}": F.col(c).isNull() for c in names})
    for name in (names[r["at"]] for r in columns if r.shared):
        numbers = df.select(name).distinct().select(F.col(name).alias("__value"), F.monotonically_increasing_id()
                                                    .alias("__code")).checkpoint()
        df = df.join(numbers, F.col(name).eqNullSafe(F.col("__value"))).drop(name, "__value") \
            .withColumnRenamed("__code", name)
        hashed[name] = F.col(name)
    path = work_dir(spark, "cell_codes")
    df.select(*[h.alias(c) for c, h in hashed.items()], *[f"__no_{c}" for c in names]).write.parquet(path)
    return spark.read.parquet(path), {names[r["at"]]: (r.n_values, r.most) for r in columns}


def _dealing(codes: DataFrame, values: dict[str, tuple[int, int]]) -> tuple[int, list[str]]:
    """Into how many partitions to deal the rows, and the columns to deal them by: those without a very frequent value."""
    parts = max(codes.sparkSession.sparkContext.defaultParallelism, codes.count() // DEALT_ROWS)
    return parts, [c for c in sorted(values, key=lambda c: values[c][0], reverse=True) if values[c][1] <= 4 * DEALT_ROWS]


def _agreements(codes: DataFrame, sets: Sequence[tuple[str, ...]], block_rows: int | None = None) -> set[frozenset[str]]:
    """Column sets on which two different rows agree, found among rows that a partition holds together.

    For each of the given column sets, rows equal on it are brought side by side
    and neighbours are compared on all columns, so a column that differs within
    any such group is seen to differ. Rows that no other row equals on the first
    columns of a set are left out before the next column is looked at.
    ``block_rows`` compares that many rows at a time instead of whole partitions.
    """
    names = codes.columns
    wanted = sorted(tuple(names.index(c) for c in s) for s in sets)
    weights = np.random.default_rng(7).integers(1, 1 << 62, len(names))

    def kinds(same: np.ndarray) -> set[bytes]:
        _, first = np.unique(same @ weights, return_index=True)
        return {m.tobytes() for m in np.packbits(same[first], axis=1)}

    def search(rows: np.ndarray, keys: np.ndarray, depth: int, lefts: list[tuple[int, ...]]) -> set[bytes]:
        found = set()
        if depth and len(lefts[0]) == depth:
            left = list(lefts[0])
            same = (rows[1:] == rows[:-1])[keys[1:] == keys[:-1]]
            if not same[:, left].all():    # two groups share a key
                ordered = rows[np.lexsort(rows[:, left].T)]
                same = ordered[1:] == ordered[:-1]
                same = same[same[:, left].all(axis=1)]
            found = kinds(same)
        for column, longer in groupby((s for s in lefts if len(s) > depth), key=lambda s: s[depth]):
            mixed = (keys ^ rows[:, column].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
            order = np.argsort(mixed)
            mixed = mixed[order]
            twin = mixed[1:] == mixed[:-1]
            kept = np.append(twin, False) | np.append(False, twin)
            if kept.any():
                found |= search(rows[order[kept]], mixed[kept], depth + 1, list(longer))
        return found

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def agreeing(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = np.column_stack([c.to_numpy() for c in pa.Table.from_batches(waiting).columns])
            found = search(rows, np.zeros(len(rows), np.uint64), 0, wanted)
            return pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["same"])

        waiting, n_rows = [], 0
        for batch in batches:
            waiting.append(batch)
            n_rows += batch.num_rows
            if block_rows and n_rows >= block_rows:
                yield agreeing(waiting)
                waiting, n_rows = [], 0
        if n_rows:
            yield agreeing(waiting)

    found = codes.mapInArrow(compare, "same binary").distinct().collect()
    bits = [np.unpackbits(np.frombuffer(r.same, np.uint8))[:len(names)] for r in found]
    return {frozenset(np.array(names)[b.astype(bool)].tolist()) for b in bits if not b.all()}


def _smallest_hitting_sets(targets: set[frozenset[str]]) -> set[frozenset[str]]:
    """Minimal sets that share an element with every target."""
    hitting = {frozenset()}
    for target in sorted(targets, key=lambda t: (len(t), sorted(t))):
        missed = {s for s in hitting if not s & target}
        hitting -= missed
        for grown in sorted({s | {c} for s in missed for c in target}, key=len):
            if not any(s <= grown for s in hitting):
                hitting.add(grown)
    return hitting


def minimal_dependencies(df: DataFrame, max_lhs: int | None = None) -> dict[str, set[frozenset[str]]]:
    """For each column, every minimal set of other columns that fixes it, of up to ``max_lhs`` columns (default: any number).

    Two rows that agree on some columns and differ in ``c`` rule out that any
    of those columns alone or together fix ``c``. Pairs of neighbouring rows
    rule out most sets at once; the smallest sets left over are tested on all
    rows, and what fails rules out more, until all that is left holds. To test
    many sets with one shuffle, rows are dealt by a column that these sets
    share and that has no very frequent value; the other sets are tested by
    grouping. The driver sees column names only: one set per kind of agreement,
    2 to the number of columns at most.

    Without rows, and for constant columns, the empty set fixes a column.
    """
    codes, values = _cell_codes(df)
    varied = [c for c in df.columns if c in values and values[c][0] > 1]
    if not varied:
        return {c: {frozenset()} for c in df.columns}
    # Columns with many values first: few rows are left to compare after them.
    varied.sort(key=lambda c: values[c][0], reverse=True)
    codes, everything = codes.select(*varied), frozenset(varied)
    parts, dealers = _dealing(codes, {c: values[c] for c in varied})
    # For each column, the sets of which a left side must hold at least one column.
    needed = {c: {everything - {c}} for c in varied}

    def rule_out(agreements: set[frozenset[str]]) -> None:
        for same in agreements:
            for c in everything - same:
                needed[c].add(everything - same - {c})

    rule_out(_agreements(codes, column_subsets(varied, 2, proper=False), COMPARED_ROWS))
    tested: set[tuple[str, ...]] = set()
    while True:
        smallest = {c: {s for s in _smallest_hitting_sets(needed[c]) if len(s) <= (max_lhs or len(varied))} for c in varied}
        wanted: dict[tuple[str, ...], list] = {}
        for c, sets in smallest.items():
            for s in sets:
                left = tuple(x for x in varied if x in s)
                if left not in tested:
                    wanted.setdefault(left, []).append((c,))
        if not wanted:
            return {c: smallest.get(c, {frozenset()}) for c in df.columns}
        tested |= set(wanted)
        while together := max(([s for s in wanted if c in s] for c in dealers), key=len, default=[]):
            dealer = next(c for c in dealers if all(c in s for s in together))
            rule_out(_agreements(codes.repartition(parts, dealer), together))
            wanted = {s: targets for s, targets in wanted.items() if s not in together}
        for s, fixed in _fixed(codes, {s: [(c,) for c in varied if c not in s] for s in wanted}, F.col).items():
            for c in everything - set(s) - {c for (c,) in fixed}:
                needed[c].add(everything - set(s) - {c})


def superkey_flags(df: DataFrame, sets: Sequence[tuple[str, ...]]) -> dict[tuple[str, ...], bool]:
    """Whether each column set fixes whole rows. Without rows every set does."""
    whole = tuple(df.columns)
    found = fixed_targets(df, {tuple(s): [whole] for s in sets})
    return {tuple(s): bool(found.get(tuple(s))) for s in sets}


def check_superkey(spark: SparkSession, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: whether ``cols`` is a superkey, and whether it is a minimal key."""
    target = tuple(c for c in df.columns if c in cols)
    smaller = [s for s in combinations(target, len(target) - 1) if s]
    flags = superkey_flags(df, [target, *smaller])
    is_superkey = flags[target]
    is_key = is_superkey and not any(flags[s] for s in smaller)
    schema = StructType([StructField("is_superkey", BooleanType()), StructField("is_key", BooleanType())])
    return spark.createDataFrame([(is_superkey, is_key)], schema)


def check_key(spark: SparkSession, df: DataFrame, cols: Sequence[str]) -> bool:
    """Whether ``cols`` is a superkey from which no column can be removed."""
    return bool(check_superkey(spark, df, cols).first()["is_key"])


def _level_wise_superkeys(df: DataFrame, max_size: int) -> list[tuple[str, ...]]:
    """Superkeys of 1..max_size columns (proper subsets), searched level by level.

    A superset of a superkey is a superkey, so it is recorded without a scan.
    """
    cols = df.columns
    found: list[tuple[str, ...]] = []
    for size in range(1, min(max_size, len(cols) - 1) + 1):
        level = list(combinations(cols, size))
        implied = [s for s in level if any(set(k) <= set(s) for k in found)]
        to_scan = [s for s in level if s not in implied]
        flags = superkey_flags(df, to_scan) if to_scan else {}
        found += implied + [s for s in to_scan if flags[s]]
    order = {s: i for i, s in enumerate(column_subsets(cols, max_size))}
    return sorted(found, key=order.get)


def discover_superkeys(spark: SparkSession, df: DataFrame, max_size: int = 3) -> DataFrame:
    """Proper column subsets of up to ``max_size`` columns that fix whole rows."""
    keys = _level_wise_superkeys(df, max_size)
    schema = StructType([StructField("cols", ArrayType(StringType())), StructField("size", IntegerType())])
    return spark.createDataFrame([(list(k), len(k)) for k in keys], schema)


def discover_keys(spark: SparkSession, df: DataFrame, max_size: int = 3,
                  smallest_only: bool = False) -> DataFrame:
    """Minimal keys of up to ``max_size`` columns; ``smallest`` marks those of least size.

    No key within the size cap gives an empty frame rather than an error.
    """
    supers = _level_wise_superkeys(df, max_size)
    super_set = set(supers)
    minimal = [k for k in supers
               if not any(s in super_set for s in combinations(k, len(k) - 1) if s)]
    least = min((len(k) for k in minimal), default=0)
    rows = [(list(k), len(k), len(k) == least) for k in minimal
            if not smallest_only or len(k) == least]
    schema = StructType([StructField("cols", ArrayType(StringType())), StructField("size", IntegerType()),
                         StructField("smallest", BooleanType())])
    return spark.createDataFrame(rows, schema)


def _pair_counts(codes: DataFrame, dealer: int, others: Sequence[int]) -> DataFrame:
    """Rows and most frequent partner per value, for a column by whose values the rows are dealt and each other column.

    A partition holds all rows of its values of the dealing column, so these
    are summed up in it: one row for all of them, named by the first. Values of
    the other columns may go on in other partitions.
    """
    names = codes.columns[:len(codes.columns) // 2]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        left, no_left = rows[names[dealer]].to_numpy(), rows["__no_" + names[dealer]].to_numpy()
        for other in others:
            here = ~(no_left | rows["__no_" + names[other]].to_numpy())
            if not here.any():
                continue
            a, b = left[here], rows[names[other]].to_numpy()[here]
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
            start = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            n, a, b = np.diff(np.append(start, len(a))), a[start], b[start]
            first = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
            yield pa.RecordBatch.from_pydict({
                "lhs": pa.array([dealer], pa.int32()), "rhs": pa.array([other], pa.int32()), "value": a[:1],
                "n": [int(n.sum())], "most": [int(np.maximum.reduceat(n, first).sum())], "n_values": [len(first)]})
            order = np.argsort(b)
            n, b = n[order], b[order]
            first = np.flatnonzero(np.append(True, b[1:] != b[:-1]))
            yield pa.RecordBatch.from_pydict({
                "lhs": np.full(len(first), other, np.int32), "rhs": np.full(len(first), dealer, np.int32), "value": b[first],
                "n": np.add.reduceat(n, first), "most": np.maximum.reduceat(n, first),
                "n_values": np.ones(len(first), np.int64)})

    return codes.mapInArrow(count, "lhs int, rhs int, value long, n long, most long, n_values long")


def near_dependencies(df: DataFrame, source: str) -> DataFrame:
    """For each ordered pair of columns, how many rows keep the first from fixing the second.

    ``n_rows`` counts rows with both cells present and ``n_values`` their
    distinct left values; ``n_exceptions`` is the least number of rows to
    remove so that each left value has one right value. Each unordered pair is
    counted once and serves both directions. Pairs with many combinations of
    values are counted where rows are dealt by one of the columns, so each row
    moves once per column, not once per pair; the others are grouped.
    """
    names = df.columns
    codes, values = _cell_codes(df)
    parts, dealers = _dealing(codes, values)
    waiting, counted = set(combinations(range(len(names)), 2)), []
    for dealer in map(names.index, dealers):
        pairs = {p for p in waiting if dealer in p and values[names[p[0]]][0] * values[names[p[1]]][0] > FEW_GROUPS}
        if pairs:
            others = sorted({i for p in pairs for i in p} - {dealer})
            needed = [names[i] for i in (dealer, *others)]
            dealt = codes.select(*needed, *[f"__no_{c}" for c in needed]).repartition(parts, names[dealer])
            found = _pair_counts(dealt, 0, range(1, len(needed)))
            numbers = F.array(*[F.lit(i) for i in (dealer, *others)])
            counted.append(found.withColumns({"lhs": numbers[F.col("lhs")], "rhs": numbers[F.col("rhs")]}))
            waiting -= pairs
    if waiting:
        cells = F.explode(F.array(*[F.when(~F.col(f"__no_{names[a]}") & ~F.col(f"__no_{names[b]}"), F.struct(
            F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(names[a]).alias("a_value"), F.col(names[b]).alias("b_value")))
            for a, b in sorted(waiting)]))
        groups = codes.select(cells.alias("c")).where("c IS NOT NULL").select("c.*") \
            .groupBy("a", "b", "a_value", "b_value").agg(F.count(F.lit(1)).alias("n"))
        directions = F.explode(F.array(
            F.struct(F.col("a").alias("lhs"), F.col("b").alias("rhs"), F.col("a_value").alias("value")),
            F.struct(F.col("b").alias("lhs"), F.col("a").alias("rhs"), F.col("b_value").alias("value"))))
        counted.append(groups.select(directions.alias("d"), "n").select(
            "d.*", "n", F.col("n").alias("most"), F.lit(1).cast("long").alias("n_values")))
    found = reduce(DataFrame.unionByName, counted).groupBy("lhs", "rhs", "value").agg(
        F.sum("n").alias("n"), F.max("most").alias("most"), F.max("n_values").alias("n_values")) \
        .groupBy(F.col("lhs").alias("l"), F.col("rhs").alias("r")).agg(
            F.sum("n").alias("n_rows"), F.sum("n_values").alias("n_values"), F.sum(F.col("n") - F.col("most")).alias("n_exceptions"))
    pairs = df.sparkSession.createDataFrame([(source, a, b, names.index(a), names.index(b)) for a, b in permutations(names, 2)],
                                            "source string, lhs string, rhs string, l int, r int")
    return pairs.join(found, ["l", "r"], "left").select("source", "lhs", "rhs", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_values", "n_exceptions")])


def key_violations(df: DataFrame, keys: Sequence[Sequence[str]], keep: Sequence[str]) -> DataFrame:
    """Rows that share a key's values with another row: the key, the ``keep`` columns, and how many rows share them.

    NULLs are equal to each other. No keys give no rows.
    """
    values = F.array(*[F.struct(F.array(*map(F.lit, key)).alias("cols"), F.to_json(
        F.struct(*[F.col(c).cast("string").alias(c) for c in key])).alias("key_values")) for key in keys])
    spread = df.select(*keep, F.explode(values.cast("array<struct<cols: array<string>, key_values: string>>")).alias("k")) \
        .select(*keep, "k.*")
    shared = spread.groupBy("cols", "key_values").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
    return spread.join(shared, ["cols", "key_values"]).select("cols", *keep, "n_rows")


__all__ = [
    "check_key", "check_superkey", "column_subsets", "dependency_violations", "determined_columns",
    "discover_fds", "discover_keys", "discover_superkeys", "fd_violations", "key_violations",
    "minimal_dependencies", "near_dependencies", "superkey_flags",
]
