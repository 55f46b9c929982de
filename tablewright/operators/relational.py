"""Filters, joins, quantified questions (any / none / only / all), ordering and reshaping.

Every operator returns a lazy DataFrame; Catalyst chooses join algorithms from
runtime sizes, and the quantified questions deduplicate (key, item) pairs
before any join so that a buyer holding a large share of all rows is folded
by map-side aggregation instead of flooding one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.session import checkpoint_root


# ---------------------------------------------------------------- predicates

def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of the given keys."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_null_safe(df: DataFrame, col: str, value, negate: bool = False) -> DataFrame:
    """``IS value`` or ``IS NOT value``; the negation keeps NULL rows."""
    cond = F.col(col).eqNullSafe(F.lit(value))
    return df.where(~cond if negate else cond)


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-insensitive wildcard match, as SQL engines with ASCII-folding LIKE do."""
    return df.where(F.coalesce(F.col(col).ilike(pattern), F.lit(False)))


def drop_total_rows(df: DataFrame, cols: Sequence[str], pattern: str = "(?i)total") -> DataFrame:
    """Remove subtotal rows: any listed column matching the pattern drops the row."""
    hit = F.lit(False)
    for c in cols:
        hit = hit | F.coalesce(F.col(c).rlike(pattern), F.lit(False))
    return df.where(~hit)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Bulk casts where bad input becomes NULL instead of failing the job."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def clean_columns(df: DataFrame, drop: Sequence[str] = (), fill: dict | None = None) -> DataFrame:
    """Drop unused columns and fill gaps with constants."""
    out = df.drop(*drop)
    return out.na.fill(fill) if fill else out


# ---------------------------------------------------------------- projections and plain operators

def project(df: DataFrame, cols: Sequence[str | int], renames: dict[str, str] | None = None) -> DataFrame:
    """Pick columns by name or position, then rename some."""
    names = [df.columns[c] if isinstance(c, int) else c for c in cols]
    renames = renames or {}
    return df.select(*[F.col(n).alias(renames.get(n, n)) for n in names])


def derive(df: DataFrame, exprs: dict[str, Column | object]) -> DataFrame:
    """Add or replace computed and constant columns."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in exprs.items()})


def filter_compare(df: DataFrame, cond: Column | str) -> DataFrame:
    """Rows meeting a comparison (``=``, ``<=``, ``>`` ... joined by AND)."""
    return df.where(cond)


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Membership in a literal list."""
    return df.where(F.col(col).isin(list(values)))


def join_inner(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Equi-join; Catalyst picks broadcast or sort-merge from measured sizes."""
    return left.join(right, on, "inner")


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """A fact table joined to each dimension on its key; duplicates kept."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct over the listed columns; NULL is one value."""
    return df.select(*cols).distinct()


def group_sum(df: DataFrame, keys: Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Totals per key (partial sums on the map side, then final)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_count_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str = "n_distinct") -> DataFrame:
    """Exact distinct count of non-NULL values per key."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def group_having(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], cond: Column | str) -> DataFrame:
    """Aggregate per key and keep the groups meeting ``cond``."""
    return df.groupBy(*keys).agg(*aggs).where(cond)


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int, order: Sequence[Column | str] = ()) -> DataFrame:
    """A preview of n rows; give an order for a repeatable result."""
    return (df.orderBy(*order) if order else df).limit(n)


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both."""
    return a.intersect(b)


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of a that are not in b (NULLs compare equal)."""
    return a.subtract(b)


# ---------------------------------------------------------------- joins

def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """``IN (subquery)``: left rows with a match; never multiplies left rows."""
    return left.join(right, on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: str, null_aware: bool = True) -> DataFrame:
    """``NOT IN (subquery)`` on one column.

    With ``null_aware`` it follows SQL: a NULL on the right empties the result
    and a NULL on the left never qualifies against a non-empty right side.
    Otherwise it is a plain left anti join that ignores NULL keys.
    """
    if not null_aware:
        return left.join(right.where(F.col(on).isNotNull()), on, "left_anti")
    # Counting the right side first leaves an ordinary equality join, whatever its size.
    rows = right.agg(F.count(F.lit(1))).scalar()
    nulls = right.agg(F.count_if(F.col(on).isNull())).scalar()
    r = right.where(F.col(on).isNotNull()).select(F.col(on).alias("__r"))
    return left.join(r, left[on] == r["__r"], "left_anti") \
        .where((rows == 0) | (F.col(on).isNotNull() & (nulls == 0)))


def _pairs(facts: DataFrame, key: str, item: str) -> DataFrame:
    """Distinct (key, item) facts with both present; folds hot keys before any shuffle."""
    return facts.where(F.col(key).isNotNull() & F.col(item).isNotNull()) \
        .select(key, item).distinct()


def _distinct_targets(targets: DataFrame, item: str) -> DataFrame:
    return targets.where(F.col(item).isNotNull()).select(item).distinct()


def related_to_any(entities: DataFrame, facts: DataFrame, targets: DataFrame,
                   key: str, item: str) -> DataFrame:
    """Entities with at least one fact whose item is a target."""
    hits = semi_join(_pairs(facts, key, item), _distinct_targets(targets, item), item)
    return semi_join(entities, hits.select(key).distinct(), key)


def related_to_none(entities: DataFrame, facts: DataFrame, targets: DataFrame,
                    key: str, item: str, null_aware: bool = False) -> DataFrame:
    """Entities with no target item, including entities without any fact.

    By default facts with a NULL key are ignored; with ``null_aware`` such a
    fact makes the answer empty, as SQL ``NOT IN`` would.
    """
    hit_facts = semi_join(facts.where(F.col(item).isNotNull()).select(key, item),
                          _distinct_targets(targets, item), item)
    if null_aware:
        return anti_join(entities, hit_facts.select(key).distinct(), key, null_aware=True)
    hits = hit_facts.where(F.col(key).isNotNull()).select(key).distinct()
    return entities.join(hits, key, "left_anti")


def related_to_only(entities: DataFrame, facts: DataFrame, targets: DataFrame,
                    key: str, item: str) -> DataFrame:
    """Entities with at least one target item and no other item."""
    flagged = _pairs(facts, key, item).join(
        _distinct_targets(targets, item).withColumn("__target", F.lit(True)), item, "left")
    ok = flagged.groupBy(key).agg(F.bool_and(F.coalesce("__target", F.lit(False))).alias("__only")) \
        .where("__only").select(key)
    return semi_join(entities, ok, key)


def related_to_all(entities: DataFrame, facts: DataFrame, targets: DataFrame,
                   key: str, item: str) -> DataFrame:
    """Relational division: entities whose facts cover every target item.

    An empty target set selects nobody. The target count enters the plan as a
    scalar subquery, so nothing is collected to the driver.
    """
    distinct_targets = _distinct_targets(targets, item)
    n_targets = distinct_targets.select(F.count(F.lit(1))).scalar()
    covered = semi_join(_pairs(facts, key, item), distinct_targets, item) \
        .groupBy(key).agg(F.count(F.lit(1)).alias("__n")) \
        .where(F.col("__n") == n_targets).select(key)
    return semi_join(entities, covered, key)


# ---------------------------------------------------------------- ordering

def top_k(df: DataFrame, by: str, k: int = 20, tie: str | None = None,
          rank_col: str | None = "rank") -> DataFrame:
    """The k rows with the largest ``by``, ties broken by ``tie`` ascending.

    Planned as a per-partition top-k followed by a k-row merge, never a full
    sort; the rank is numbered over the k survivors only.
    """
    order = [F.col(by).desc()] + ([F.col(tie).asc()] if tie else [])
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows of each group in ``order``, numbered 1..k.

    Written as ``row_number() <= k`` so Spark keeps at most k rows per group
    and partition before the shuffle (a partial ``WindowGroupLimit``).
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k) \
        .withColumn(rank, F.col(rank).cast("int"))


def sequential_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without funnelling them through one task.

    Rows are range-partitioned and sorted, then frozen with a reliable
    checkpoint so partition boundaries are stable. Only the per-partition row
    counts (one number per partition) reach the driver; each row's position is
    its partition's offset plus its index inside the partition.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    counts = dict(
        ranged.groupBy(F.spark_partition_id().alias("pid")).count().collect())
    n_parts = ranged.rdd.getNumPartitions()
    offsets, running = [], 0
    for pid in range(n_parts):
        offsets.append(running)
        running += counts.get(pid, 0)
    ident = F.monotonically_increasing_id()
    pid = F.shiftright(ident, 33)
    local = ident.bitwiseAND(F.lit((1 << 33) - 1))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0)]),
                          (pid + 1).cast("int"))
    return ranged.withColumn(name, offset + local + 1)


def priority_sort(df: DataFrame, first: Column, keys: Sequence[Column], name: str = "position") -> DataFrame:
    """Rows meeting ``first`` come first; each part is ordered by ``keys``."""
    with_flag = df.withColumn("__first", F.coalesce(first, F.lit(False)))
    ranked = sequential_positions(with_flag, [F.col("__first").desc(), *keys], name)
    return ranked.drop("__first")


def last_per_key(df: DataFrame, key: str | Sequence[str], position: Column | str) -> DataFrame:
    """The row with the greatest position for each key, all columns kept.

    ``max_by`` aggregates partially on the map side, so a hot key costs one
    row per partition in the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    pos = F.col(position) if isinstance(position, str) else position
    cols = df.columns
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), pos).alias("__row"))
    return latest.select(*[F.col("__row")[c].alias(c) for c in cols])


# ---------------------------------------------------------------- reshaping

def unpivot_groups(df: DataFrame, ids: Sequence[str], value_cols: Sequence[str],
                   levels: Sequence[str], value_name: str, sep: str = "_") -> DataFrame:
    """Turn columns named ``<level1><sep><level2>`` into rows with one column per level."""
    long = df.unpivot(list(ids), list(value_cols), "__name", value_name)
    first = F.substring_index("__name", sep, 1)
    rest = F.expr(f"substring(__name, length(substring_index(__name, '{sep}', 1)) + 2)")
    return long.select(*ids, first.alias(levels[0]), rest.alias(levels[1]), value_name)


def metrics_by_entity(df: DataFrame, metric: str, entity: str, value: str,
                      entities: Sequence[str] | None = None) -> DataFrame:
    """One row per metric: a column per listed entity, or without a list a map from entity to value.

    An entity with several values for a metric keeps the smallest; one without any is left out of the map.
    """
    if entities is not None:
        return df.groupBy(metric).pivot(entity, list(entities)).agg(F.min(value))
    each = df.where(F.col(entity).isNotNull() & F.col(value).isNotNull()) \
        .groupBy(metric, entity).agg(F.min(value).alias("__value"))
    return each.groupBy(metric).agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct(F.col(entity), F.col("__value"))))).alias(f"{value}_by_{entity}"))
