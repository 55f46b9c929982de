"""Splitting a wide table into tables, by a given design or one derived from its rows, and comparing tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_dimension(df: DataFrame, key: str | Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Distinct (key, attrs) rows with a non-NULL key; text compares exactly as stored."""
    keys = [key] if isinstance(key, str) else list(key)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return df.where(present).select(*keys, *attrs).distinct()


def extract_fact(df: DataFrame, required: Sequence[str], cols: Sequence[str], distinct: bool = False) -> DataFrame:
    """Rows having every required column, projected; deduplicated only when asked."""
    present = F.lit(True)
    for c in required:
        present = present & F.col(c).isNotNull()
    out = df.where(present).select(*cols)
    return out.distinct() if distinct else out


@dataclass
class TableSpec:
    """One output table of a normalization: its key (required columns), columns and dedup rule."""

    name: str
    required: Sequence[str]
    cols: Sequence[str]
    distinct: bool = True
    attrs: Sequence[str] = field(default_factory=tuple)


def normalize(df: DataFrame, spec: Sequence[TableSpec], out_dir: str) -> dict[str, DataFrame]:
    """Write each table of the design under ``out_dir`` (replacing earlier output) and return them.

    Each table is its own pruned scan of the wide input, so only the columns
    it needs are read.
    """
    spark = df.sparkSession
    tables = {}
    for t in spec:
        extract_fact(df, t.required, t.cols, t.distinct).write.mode("overwrite").parquet(f"{out_dir}/{t.name}")
        tables[t.name] = spark.read.parquet(f"{out_dir}/{t.name}")
    return tables


@dataclass(frozen=True)
class DesignedTable:
    """Columns of one table of a design, and those of them that form its key."""

    cols: frozenset[str]
    key: frozenset[str]


def _closure(cols: frozenset[str], dependencies: Sequence[tuple[frozenset[str], str]]) -> frozenset[str]:
    """All columns that ``cols`` fix, by the given dependencies."""
    known, before = set(cols), -1
    while len(known) > before:
        before = len(known)
        known |= {right for left, right in dependencies if left <= known}
    return frozenset(known)


def design_tables(cols: Sequence[str], minimal: dict[str, set[frozenset[str]]]) -> list[DesignedTable]:
    """Third-normal-form tables for columns whose minimal dependencies are known.

    Dependencies that follow from others are dropped. Each left side that is
    left becomes the key of a table with the columns it fixes. One more table
    holds a key of the whole unless some table does, so that joining all tables
    gives back the rows. Constant columns form a table of one row without a key.
    """
    place = {c: i for i, c in enumerate(cols)}
    cover = [(left, c) for c in cols for left in sorted(minimal[c], key=lambda s: (len(s), sorted(map(place.get, s))))]
    for dependency in sorted(cover, key=lambda d: len(d[0]), reverse=True):
        others = [d for d in cover if d != dependency]
        if dependency[1] in _closure(dependency[0], others):
            cover = others
    tables = [DesignedTable(left | {c for other, c in cover if other == left}, left)
              for left in dict.fromkeys(left for left, _ in cover)]
    whole = frozenset(cols)
    if not any(_closure(t.cols, cover) == whole for t in tables):
        key = whole
        for c in reversed(cols):
            if _closure(key - {c}, cover) == whole:
                key -= {c}
        tables.append(DesignedTable(key, key))
    return [t for i, t in enumerate(tables)
            if not any(t.cols < o.cols or (t.cols == o.cols and j < i) for j, o in enumerate(tables))]


def join_on_shared_columns(tables: Sequence[DataFrame],
                           minimal: dict[str, set[frozenset[str]]] | None = None) -> DataFrame:
    """Join tables on all columns they share, where NULL matches NULL.

    With the minimal dependencies of the whole, the join starts from a table
    that fixes all columns and goes on with tables that the joined columns fix,
    so that no join on the way has more rows than the first table. Where a
    table is fixed in part only, its fixed column is looked up first and the
    table is joined whole later. Otherwise each next table is one that shares
    most columns with those joined so far. A table that shares none must have
    one row.
    """
    def fixes(left: Sequence[str], cols: Sequence[str]) -> bool:
        return all(c in left or any(s <= set(left) for s in (minimal or {}).get(c, ())) for c in cols)

    whole = {c for t in tables for c in t.columns}
    joined, *waiting = sorted(tables, key=lambda t: (not fixes(t.columns, whole), -len(t.columns)))
    while waiting:
        known = set(joined.columns)
        table = max(waiting, key=lambda t: (fixes(known & set(t.columns), t.columns), len(known & set(t.columns))))
        parts = [(t, left, c) for t in waiting for c in t.columns if c not in known
                 for left in (minimal or {}).get(c, ()) if left <= known & set(t.columns)]
        if parts and not fixes(known & set(table.columns), table.columns):
            source, left, column = min(parts, key=lambda p: len(p[1]))
            table = source.select(*sorted(left), column).distinct()
        else:
            waiting = [t for t in waiting if t is not table]
        shared = [c for c in table.columns if c in joined.columns]
        right = table.select(*[F.col(c).alias(f"__{c}" if c in shared else c) for c in table.columns])
        same = F.lit(True)
        for c in shared:
            same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
        joined = (joined.join(right, same) if shared else joined.crossJoin(right.limit(1))) \
            .drop(*[f"__{c}" for c in shared])
    return joined


def compare_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows found in only one of two tables with the same columns, with ``in_new``. NULL equals NULL."""
    both = old.withColumn("in_new", F.lit(False)).unionByName(new.withColumn("in_new", F.lit(True)))
    return both.groupBy(*old.columns).agg(F.max("in_new").alias("in_new"), F.min("in_new").alias("__only_new")) \
        .where(F.col("in_new") == F.col("__only_new")).drop("__only_new")


def changed_values(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """For keys of both tables, the columns whose set of values differs: the key and ``changed_columns``.

    Values are compared one by one across both tables, so a key with many
    values needs no list of them.
    """
    # Adding 0.0 gives both zeros the same text.
    values = [(F.col(c) + F.lit(0.0) if kind in ("double", "float") else F.col(c)).alias("v")
              for c, kind in old.dtypes if c != key]
    cells = [F.struct(F.lit(i).alias("at"), F.to_json(F.struct(v)).alias("value")) for i, v in enumerate(values)]
    both = old.withColumn("__new", F.lit(1)).unionByName(new.withColumn("__new", F.lit(2)))
    sides = both.select(key, "__new", F.explode(F.array(*cells)).alias("cell")) \
        .groupBy(key, "cell").agg(F.bit_or("__new").alias("sides"))
    names = F.array(*[F.lit(c) for c in old.columns if c != key])
    return sides.groupBy(key).agg(
        F.bit_or("sides").alias("sides"),
        F.array_sort(F.collect_set(F.when(F.col("sides") < 3, F.col("cell.at")))).alias("at")) \
        .where("sides = 3").select(key, F.transform("at", lambda i: names[i]).alias("changed_columns"))


def check_constraints(tables: dict[str, DataFrame], primary_keys: Sequence[tuple[str, str]],
                      references: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Duplicate primary keys and orphaned references, one row per broken (constraint, value).

    ``primary_keys`` lists (table, column); ``references`` lists (table,
    column, target table, target column). Each check is a grouped count or an
    anti join on the key; NULLs break nothing. Output: constraint
    ('table.column'), kind ('duplicate_key' or 'orphan'), value (as text),
    n_rows (the rows involved).
    """
    parts = []
    for table, col in primary_keys:
        dup = tables[table].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows")) \
            .where(F.col("n_rows") > 1)
        parts.append(dup.select(F.lit(f"{table}.{col}").alias("constraint"), F.lit("duplicate_key").alias("kind"),
                                F.col(col).cast("string").alias("value"), "n_rows"))
    for table, col, target, target_col in references:
        referring = tables[table].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
        known = tables[target].select(F.col(target_col).alias(col)).where(F.col(col).isNotNull())
        parts.append(referring.join(known, col, "left_anti").select(
            F.lit(f"{table}.{col}").alias("constraint"), F.lit("orphan").alias("kind"),
            F.col(col).cast("string").alias("value"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
