"""Wine-trade database: normalization, quantified questions, views and changes.

Two wide exports feed everything: ``wine_sales`` (one row per purchase line,
the largest table, with one buyer holding a large share of all rows) and
``wine_harvests`` (one row per wine and producer). They are split into buyer,
place, sale, wine, producer and harvest tables, and the questions are asked
of those.

Scale notes: every join on the buyer key ``nb`` or wine key ``nv`` runs after
the fact side has been reduced to distinct pairs or partial sums, so the hot
buyer contributes one row per partition to the shuffle rather than all its
sales. Joins are left to Catalyst and adaptive execution, which broadcast a
side only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import relational as rel
from tablewright.operators.dependencies import (check_superkey as _check_superkey,
                                                dependency_violations, determined_columns as _closure,
                                                near_dependencies as _near_dependencies)
from tablewright.operators.tables import (compare_snapshot, create_view, insert_rows,
                                          save_table, update_where)
from tablewright.session import unique_name, work_dir
from tablewright.sources.io import read_table, table_path

TARGET_VINTAGE = 1980


# ---------------------------------------------------------------- split tables

def buyers(sales_export: DataFrame) -> DataFrame:
    """Distinct (nb, nom, prenom, type) with a buyer number; one nb may have several rows."""
    return sales_export.where(F.col("nb").isNotNull()).select("nb", "nom", "prenom", "type").distinct()


def sales(sales_export: DataFrame) -> DataFrame:
    """Purchase lines (rows with a wine), repeats kept."""
    return sales_export.where(F.col("nv").isNotNull()).select("nv", "nb", "qte", "dates", "lieu")


def places(sales_export: DataFrame) -> DataFrame:
    """Distinct (lieu, region) with a place."""
    return sales_export.where(F.col("lieu").isNotNull()).select("lieu", "region").distinct()


def wines(harvest_export: DataFrame) -> DataFrame:
    """Distinct (nv, cru, mill, degre) with a wine number."""
    return harvest_export.where(F.col("nv").isNotNull()).select("nv", "cru", "mill", "degre").distinct()


def producers(harvest_export: DataFrame) -> DataFrame:
    """Distinct (np, nom, prenom, region) with a producer number."""
    return harvest_export.where(F.col("np").isNotNull()).select("np", "nom", "prenom", "region").distinct()


def harvests(harvest_export: DataFrame) -> DataFrame:
    """Distinct (nv, np, qte) with both wine and producer; a NULL qte is a value."""
    return harvest_export.where(F.col("nv").isNotNull() & F.col("np").isNotNull()) \
        .select("nv", "np", "qte").distinct()


def vintage_targets(harvest_export: DataFrame, vintage: int = TARGET_VINTAGE) -> DataFrame:
    """Distinct wine numbers of one vintage."""
    return harvest_export.where((F.col("mill") == vintage) & F.col("nv").isNotNull()).select("nv").distinct()


def _exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "wine_sales"), read_table(spark, data_dir, "wine_harvests")


# ---------------------------------------------------------------- normalization

def normalize_wine_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write buyer, place and sale tables; return the stored sale table.

    Each table is one pruned scan of the export (only its columns are read).
    Writing into an existing ``out_dir`` replaces earlier outputs.
    """
    export = read_table(spark, data_dir, "wine_sales")
    out = out_dir or work_dir(spark, "wine_sales_split")
    buyers(export).write.mode("overwrite").parquet(f"{out}/buyer")
    places(export).write.mode("overwrite").parquet(f"{out}/place")
    sales(export).write.mode("overwrite").parquet(f"{out}/sale")
    return spark.read.parquet(f"{out}/sale")


def normalize_wine_production(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write wine, producer and harvest tables; return the stored harvest table."""
    export = read_table(spark, data_dir, "wine_harvests")
    out = out_dir or work_dir(spark, "wine_production_split")
    wines(export).write.mode("overwrite").parquet(f"{out}/wine")
    producers(export).write.mode("overwrite").parquet(f"{out}/producer")
    harvests(export).write.mode("overwrite").parquet(f"{out}/harvest")
    return spark.read.parquet(f"{out}/harvest")


# ---------------------------------------------------------------- quantified questions

def _buyer_question(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    ws, wh = _exports(spark, data_dir)
    entities = buyers(ws)
    facts = sales(ws).select("nb", "nv")
    targets = vintage_targets(wh)
    op = {"any": rel.related_to_any, "none": rel.related_to_none,
          "only": rel.related_to_only, "all": rel.related_to_all}[how]
    return op(entities, facts, targets, "nb", "nv").select("nb", "nom", "prenom").distinct()


def buyers_any_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers who bought at least one wine of the 1980 vintage."""
    return _buyer_question(spark, data_dir, "any")


def buyers_no_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers who bought no 1980 wine, including buyers who bought nothing."""
    return _buyer_question(spark, data_dir, "none")


def buyers_only_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers with at least one purchase, all of them 1980 wines."""
    return _buyer_question(spark, data_dir, "only")


def buyers_every_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers who bought every 1980 wine (relational division)."""
    return _buyer_question(spark, data_dir, "all")


_BUYER_CTES = """
WITH buyer AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL),
sale AS (SELECT nv, nb, qte, dates, lieu FROM wine_sales WHERE nv IS NOT NULL),
target AS (SELECT DISTINCT nv FROM wine_harvests WHERE mill = 1980 AND nv IS NOT NULL)
"""

def wine_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottles harvested and sold per wine, and what is left of the harvest (negative when oversold).

    Repeated harvest rows count once; repeated sales are separate purchases.
    """
    sales_export, harvest_export = _exports(spark, data_dir)
    nothing = F.lit(0).cast("long")
    grown = harvests(harvest_export).groupBy("nv").agg(F.sum("qte").alias("harvested")).withColumn("sold", nothing)
    sold = sales(sales_export).groupBy("nv").agg(F.sum("qte").alias("sold")).withColumn("harvested", nothing)
    return grown.unionByName(sold).groupBy("nv").agg(
        F.coalesce(F.sum("harvested"), nothing).alias("harvested"),
        F.coalesce(F.sum("sold"), nothing).alias("sold")).withColumn("balance", F.col("harvested") - F.col("sold"))


def near_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How nearly each column of the two wide exports fixes each other one."""
    sales_export, harvest_export = _exports(spark, data_dir)
    return _near_dependencies(sales_export, "wine_sales").unionByName(
        _near_dependencies(harvest_export, "wine_harvests"))


# Reference SQL for the four quantified buyer questions.
BUYERS_ANY_TARGET_SQL = _BUYER_CTES + """
SELECT DISTINCT nb, nom, prenom FROM buyer
WHERE nb IN (SELECT nb FROM sale WHERE nb IS NOT NULL AND nv IN (SELECT nv FROM target))
"""

BUYERS_NO_TARGET_SQL = _BUYER_CTES + """
SELECT DISTINCT nb, nom, prenom FROM buyer
WHERE nb NOT IN (SELECT nb FROM sale WHERE nb IS NOT NULL AND nv IN (SELECT nv FROM target))
"""

BUYERS_ONLY_TARGET_SQL = _BUYER_CTES + """
SELECT DISTINCT nb, nom, prenom FROM buyer
WHERE nb IN (SELECT nb FROM sale WHERE nb IS NOT NULL GROUP BY nb
             HAVING bool_and(nv IN (SELECT nv FROM target)))
"""

BUYERS_EVERY_TARGET_SQL = _BUYER_CTES + """
SELECT DISTINCT nb, nom, prenom FROM buyer
WHERE nb IN (SELECT nb FROM sale WHERE nb IS NOT NULL AND nv IN (SELECT nv FROM target)
             GROUP BY nb HAVING count(DISTINCT nv) = (SELECT count(*) FROM target))
"""


# ---------------------------------------------------------------- aggregates

def bottles_per_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bottles per (nb, type, nom) as stored; NULLs form their own groups."""
    ws = read_table(spark, data_dir, "wine_sales")
    return ws.where(F.col("qte") > 0).groupBy("nb", "type", "nom") \
        .agg(F.sum("qte").alias("total_qte"))


BOTTLES_PER_BUYER_SQL = """
SELECT nb, type, nom, sum(qte)::BIGINT AS total_qte FROM wine_sales WHERE qte > 0 GROUP BY nb, type, nom
"""


def _per_buyer_non_gros_totals(ws: DataFrame) -> DataFrame:
    """Sum of qte over (non-'gros' buyer row, sale) pairs per nb, without forming the pairs.

    Each nb's sales are summed first (partial aggregation absorbs hot buyers),
    then multiplied by how many non-'gros' buyer rows the nb has.
    """
    non_gros = buyers(ws).where(~F.col("type").eqNullSafe("gros")) \
        .groupBy("nb").agg(F.count(F.lit(1)).alias("__rows"))
    bought = sales(ws).where(F.col("nb").isNotNull()).groupBy("nb").agg(F.sum("qte").alias("__qte"))
    return non_gros.join(bought, "nb").select("nb", (F.col("__rows") * F.col("__qte")).alias("total_qte"))


def big_buyers_outside_gros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers not typed 'gros' whose bottles bought exceed 100."""
    ws = read_table(spark, data_dir, "wine_sales")
    return _per_buyer_non_gros_totals(ws).where(F.col("total_qte") > 100)


BIG_BUYERS_OUTSIDE_GROS_SQL = """
WITH buyer AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL),
sale AS (SELECT nv, nb, qte FROM wine_sales WHERE nv IS NOT NULL)
SELECT b.nb, sum(s.qte)::BIGINT AS total_qte
FROM buyer b JOIN sale s ON b.nb = s.nb
WHERE b.type IS DISTINCT FROM 'gros'
GROUP BY b.nb HAVING sum(s.qte) > 100
"""


def vineyard_vintage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottles sold per vineyard and vintage; sales are summed per wine before the join."""
    ws, wh = _exports(spark, data_dir)
    per_wine = sales(ws).where(F.col("qte") > 0).groupBy("nv").agg(F.sum("qte").alias("__qte"))
    return per_wine.join(wines(wh), "nv").groupBy("cru", "mill").agg(F.sum("__qte").alias("total"))


VINEYARD_VINTAGE_TOTALS_SQL = """
WITH wine AS (SELECT DISTINCT nv, cru, mill, degre FROM wine_harvests WHERE nv IS NOT NULL)
SELECT w.cru, w.mill, sum(s.qte)::BIGINT AS total
FROM wine_sales s JOIN wine w ON s.nv = w.nv
WHERE s.nv IS NOT NULL AND s.qte > 0
GROUP BY w.cru, w.mill
"""


def _two_vineyards(wh: DataFrame, first: str | None, second: str | None) -> tuple[str | None, str | None]:
    """The given vineyards; each missing one is the most harvested other vineyard, ties by name."""
    if first is not None and second is not None:
        return first, second
    top = wh.where(F.col("cru").isNotNull()).groupBy("cru").count() \
        .orderBy(F.col("count").desc(), F.col("cru").asc()).limit(3).collect()
    others = iter([r["cru"] for r in top if r["cru"] not in (first, second)] + [None, None])
    return (next(others) if first is None else first), (next(others) if second is None else second)


def regions_with_two_vineyards(spark: SparkSession, data_dir: str,
                               vineyard_a: str | None = None, vineyard_b: str | None = None) -> DataFrame:
    """Production regions producing both vineyards (defaults: the two most harvested)."""
    wh = read_table(spark, data_dir, "wine_harvests")
    vineyard_a, vineyard_b = _two_vineyards(wh, vineyard_a, vineyard_b)
    rows = wh.where(F.col("nv").isNotNull() & F.col("np").isNotNull()
                    & F.col("cru").isin(vineyard_a, vineyard_b))
    return rows.groupBy("region").agg(
        F.bool_or(F.col("cru") == vineyard_a).alias("__a"),
        F.bool_or(F.col("cru") == vineyard_b).alias("__b")).where("__a AND __b").select("region")


_TOP_TWO_VINEYARDS_CTE = """
WITH ranked AS (SELECT cru, row_number() OVER (ORDER BY count(*) DESC, cru) AS r
                FROM wine_harvests WHERE cru IS NOT NULL GROUP BY cru),
a AS (SELECT cru FROM ranked WHERE r = 1), b AS (SELECT cru FROM ranked WHERE r = 2)
"""

REGIONS_WITH_TWO_VINEYARDS_SQL = _TOP_TWO_VINEYARDS_CTE + """
SELECT region FROM wine_harvests WHERE nv IS NOT NULL AND np IS NOT NULL AND cru = (SELECT cru FROM a)
INTERSECT
SELECT region FROM wine_harvests WHERE nv IS NOT NULL AND np IS NOT NULL AND cru = (SELECT cru FROM b)
"""


def regions_producing_either(spark: SparkSession, data_dir: str,
                             vineyard_a: str | None = None, vineyard_b: str | None = None) -> DataFrame:
    """(region, cru) for every harvest ⋈ producer ⋈ wine triple of either vineyard, repeats kept."""
    wh = read_table(spark, data_dir, "wine_harvests")
    vineyard_a, vineyard_b = _two_vineyards(wh, vineyard_a, vineyard_b)
    chosen = wines(wh).where(F.col("cru").isin(vineyard_a, vineyard_b)).select("nv", "cru")
    return harvests(wh).join(chosen, "nv").join(producers(wh).select("np", "region"), "np") \
        .select("region", "cru")


REGIONS_PRODUCING_EITHER_SQL = _TOP_TWO_VINEYARDS_CTE + """,
wine AS (SELECT DISTINCT nv, cru, mill, degre FROM wine_harvests WHERE nv IS NOT NULL),
producer AS (SELECT DISTINCT np, nom, prenom, region FROM wine_harvests WHERE np IS NOT NULL),
harvest AS (SELECT DISTINCT nv, np, qte FROM wine_harvests WHERE nv IS NOT NULL AND np IS NOT NULL)
SELECT p.region, w.cru FROM harvest h JOIN producer p ON h.np = p.np JOIN wine w ON h.nv = w.nv
WHERE w.cru IN ((SELECT cru FROM a), (SELECT cru FROM b))
"""


def producers_without_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producers whose number occurs in no harvest."""
    wh = read_table(spark, data_dir, "wine_harvests")
    return rel.anti_join(producers(wh), harvests(wh).select("np").distinct(), "np", null_aware=False) \
        .select("np", "nom", "prenom").distinct()


PRODUCERS_WITHOUT_HARVEST_SQL = """
SELECT DISTINCT np, nom, prenom FROM wine_harvests
WHERE np IS NOT NULL AND np NOT IN (SELECT np FROM wine_harvests WHERE nv IS NOT NULL AND np IS NOT NULL)
"""


def vineyards_with_many_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wines with more than three distinct harvest rows."""
    wh = read_table(spark, data_dir, "wine_harvests")
    return harvests(wh).groupBy("nv").agg(F.count(F.lit(1)).alias("n_producers")) \
        .where(F.col("n_producers") > 3)


VINEYARDS_WITH_MANY_PRODUCERS_SQL = """
SELECT nv, count(*) AS n_producers
FROM (SELECT DISTINCT nv, np, qte FROM wine_harvests WHERE nv IS NOT NULL AND np IS NOT NULL)
GROUP BY nv HAVING count(*) > 3
"""


def vintage_wines_of_buyer(spark: SparkSession, data_dir: str, buyer: int = 7,
                           vintage: int = TARGET_VINTAGE) -> DataFrame:
    """Wine rows of one vintage that one buyer bought, once each."""
    ws, wh = _exports(spark, data_dir)
    bought = sales(ws).where(F.col("nb") == buyer).select("nv").distinct()
    return rel.semi_join(wines(wh).where(F.col("mill") == vintage), bought, "nv")


VINTAGE_WINES_OF_BUYER_SQL = """
SELECT nv, cru, mill, degre
FROM (SELECT DISTINCT nv, cru, mill, degre FROM wine_harvests WHERE nv IS NOT NULL)
WHERE mill = 1980 AND nv IN (SELECT nv FROM wine_sales WHERE nb = 7 AND nv IS NOT NULL)
"""


def wine_dependency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values breaking the expected functional dependencies of both exports, one scan each."""
    ws, wh = _exports(spark, data_dir)
    harvest_deps = [("nv", "cru"), ("nv", "degre"), ("nv", "mill"),
                    ("np", "nom"), ("np", "prenom"), ("np", "region")]
    sales_deps = [("nv", "cru"), ("nv", "degre"), ("nv", "mill"),
                  ("nb", "nom"), ("nb", "prenom"), ("nb", "type"), ("lieu", "region")]
    return dependency_violations(wh, harvest_deps, "wine_harvests") \
        .unionByName(dependency_violations(ws, sales_deps, "wine_sales"))


def _dependency_sql(source: str, lhs: str, rhs: str) -> str:
    return (f"SELECT '{source}' AS source, '{lhs}' AS lhs, '{rhs}' AS rhs, CAST({lhs} AS VARCHAR) AS lhs_value, "
            f"count(DISTINCT CAST({rhs} AS VARCHAR)) AS n_values FROM {source} "
            f"WHERE {lhs} IS NOT NULL AND {rhs} IS NOT NULL GROUP BY {lhs} "
            f"HAVING count(DISTINCT CAST({rhs} AS VARCHAR)) > 1")


WINE_DEPENDENCY_REPORT_SQL = "\nUNION ALL\n".join(
    [_dependency_sql("wine_harvests", l, r) for l, r in
     [("nv", "cru"), ("nv", "degre"), ("nv", "mill"), ("np", "nom"), ("np", "prenom"), ("np", "region")]]
    + [_dependency_sql("wine_sales", l, r) for l, r in
       [("nv", "cru"), ("nv", "degre"), ("nv", "mill"), ("nb", "nom"), ("nb", "prenom"), ("nb", "type"),
        ("lieu", "region")]])


def determined_columns(spark: SparkSession, data_dir: str, lhs: tuple[str, ...] = ("nv",)) -> DataFrame:
    """Columns of wine_sales that the wine number fixes in the data (NULL is a value)."""
    return _closure(read_table(spark, data_dir, "wine_sales"), list(lhs))


def check_superkey(spark: SparkSession, data_dir: str, cols: tuple[str, ...] = ("nv", "np", "qte")) -> DataFrame:
    """Whether (nv, np, qte) fixes whole rows of wine_harvests, and whether it is minimal."""
    return _check_superkey(spark, read_table(spark, data_dir, "wine_harvests"), list(cols))


def discover_fds(spark: SparkSession, data_dir: str, max_lhs: int = 3) -> DataFrame:
    """Functional dependencies of wine_harvests with left sides of up to three columns."""
    from tablewright.operators.dependencies import discover_fds as _discover
    return _discover(read_table(spark, data_dir, "wine_harvests"), max_lhs)


# ---------------------------------------------------------------- stored tables and views

class WineCatalog:
    """Buyer and sale tables stored under one folder and named uniquely in the catalog.

    Views over them are SQL text, so they follow every later change; names
    carry a per-instance suffix so concurrent jobs never collide.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or work_dir(spark, "wine_catalog")
        self.suffix = unique_name("w").split("_", 1)[1]

    def name(self, table: str) -> str:
        return f"{table}_{self.suffix}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def save(self, df: DataFrame, table: str) -> DataFrame:
        return save_table(df, self.name(table), self.path(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def view(self, view: str, sql: str) -> DataFrame:
        return create_view(self.spark, self.name(view), sql.format(**{
            t: self.name(t) for t in ("buyer", "sale", "wine", "good_snapshot", "idle_snapshot")}))

    @classmethod
    def from_exports(cls, spark: SparkSession, data_dir: str, root: str | None = None,
                     with_wines: bool = False) -> "WineCatalog":
        """Store the buyer table (it changes) and define sales as a view over the export.

        The sale view reads the export in place, so registering views never
        copies the purchase lines.
        """
        cat = cls(spark, root)
        ws = read_table(spark, data_dir, "wine_sales")
        cat.save(buyers(ws), "buyer")
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {cat.name('sale')} AS SELECT nv, nb, qte, dates, lieu "
                  f"FROM parquet.`{table_path(data_dir, 'wine_sales')}` WHERE nv IS NOT NULL")
        if with_wines:
            cat.save(wines(read_table(spark, data_dir, "wine_harvests")), "wine")
        return cat


GOOD_BUYERS_VIEW = "SELECT nb, nom, prenom, type FROM {buyer} WHERE type IN ('moyen', 'gros')"
# Sales are folded to distinct buyers before the join, so one buyer's many purchases never meet in one task.
IDLE_BUYERS_VIEW = ("SELECT DISTINCT nb, nom, prenom, type FROM {buyer} b "
                    "WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT nb FROM {sale}) s WHERE s.nb = b.nb)")
ACTIVE_BUYERS_VIEW = ("SELECT nb, nom, prenom, type FROM {buyer} b "
                      "WHERE EXISTS (SELECT 1 FROM (SELECT DISTINCT nb FROM {sale}) s WHERE s.nb = b.nb)")
PLACE_VINEYARD_1983_VIEW = (
    "SELECT s.lieu, w.cru, CAST(sum(s.qte) AS BIGINT) AS qte_bue "
    "FROM (SELECT lieu, nv, sum(qte) AS qte FROM {sale} WHERE dates LIKE '%1983%' GROUP BY lieu, nv) s "
    "JOIN {wine} w ON s.nv = w.nv GROUP BY s.lieu, w.cru")


def good_buyers_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """A live view of buyers typed 'moyen' or 'gros' over the stored buyer table."""
    return WineCatalog.from_exports(spark, data_dir).view("good_buyers", GOOD_BUYERS_VIEW)


def buyers_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """A live view of buyer rows whose number occurs in no sale."""
    return WineCatalog.from_exports(spark, data_dir).view("buyers_without_purchase", IDLE_BUYERS_VIEW)


def buyers_with_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """A live view of buyer rows with at least one sale (the complement of the above)."""
    return WineCatalog.from_exports(spark, data_dir).view("buyers_with_purchase", ACTIVE_BUYERS_VIEW)


def place_vineyard_quantity_1983(spark: SparkSession, data_dir: str) -> DataFrame:
    """A view of bottles bought in 1983 per place and vineyard; sales are summed per wine first."""
    cat = WineCatalog.from_exports(spark, data_dir, with_wines=True)
    return cat.view("place_vineyard_quantity_1983", PLACE_VINEYARD_1983_VIEW)


_WINE_BUYER_CTE = "WITH buyer AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL)\n"

GOOD_BUYERS_VIEW_SQL = _WINE_BUYER_CTE + "SELECT * FROM buyer WHERE type IN ('moyen', 'gros')"
BUYERS_WITHOUT_PURCHASE_SQL = _WINE_BUYER_CTE + \
    "SELECT * FROM buyer WHERE nb NOT IN (SELECT nb FROM wine_sales WHERE nv IS NOT NULL AND nb IS NOT NULL)"
BUYERS_WITH_PURCHASE_SQL = _WINE_BUYER_CTE + \
    "SELECT * FROM buyer WHERE nb IN (SELECT nb FROM wine_sales WHERE nv IS NOT NULL)"
PLACE_VINEYARD_QUANTITY_1983_SQL = """
WITH wine AS (SELECT DISTINCT nv, cru, mill, degre FROM wine_harvests WHERE nv IS NOT NULL)
SELECT s.lieu, w.cru, sum(s.qte)::BIGINT AS qte_bue
FROM wine_sales s JOIN wine w ON s.nv = w.nv
WHERE s.nv IS NOT NULL AND s.dates LIKE '%1983%'
GROUP BY s.lieu, w.cru
"""


def promote(cat: WineCatalog) -> DataFrame:
    """Type 'gros' every buyer row of an nb whose non-'gros' rows bought over 100 bottles.

    The table switches to the new rows once they are complete. Idempotent.
    """
    buyer, sale = cat.table("buyer"), cat.table("sale")
    non_gros = buyer.where(~F.col("type").eqNullSafe("gros")).groupBy("nb") \
        .agg(F.count(F.lit(1)).alias("__rows"))
    bought = sale.where(F.col("nb").isNotNull()).groupBy("nb").agg(F.sum("qte").alias("__qte"))
    qualifying = non_gros.join(bought, "nb").where(F.col("__rows") * F.col("__qte") > 100)
    return update_where(cat.spark, cat.name("buyer"), qualifying, "nb", {"type": F.lit("gros")}, cat.root)


def promote_big_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote big non-'gros' buyers to 'gros' and return the changed buyer table."""
    return promote(WineCatalog.from_exports(spark, data_dir))


PROMOTE_BIG_BUYERS_SQL = """
WITH buyer AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL),
sale AS (SELECT nv, nb, qte FROM wine_sales WHERE nv IS NOT NULL),
big AS (SELECT b.nb FROM buyer b JOIN sale s ON b.nb = s.nb
        WHERE b.type IS DISTINCT FROM 'gros' GROUP BY b.nb HAVING sum(s.qte) > 100)
SELECT nb, nom, prenom, CASE WHEN nb IN (SELECT nb FROM big) THEN 'gros' ELSE type END AS type FROM buyer
"""


def view_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of 'gros' and all rows in two live views and their frozen snapshots.

    Order: snapshot both views, promote big buyers in the stored buyer table,
    insert one new buyer into the idle snapshot, then count. The views see the
    promotion; the snapshots do not.
    """
    cat = WineCatalog.from_exports(spark, data_dir)
    good_view = cat.view("good_view", GOOD_BUYERS_VIEW)
    idle_view = cat.view("idle_view", IDLE_BUYERS_VIEW)
    cat.save(good_view, "good_snapshot")
    cat.save(idle_view, "idle_snapshot")
    promote(cat)
    insert_rows(spark, cat.name("idle_snapshot"), [(101, "Nouveau", "Client", "moyen")])
    relations = {"good_view": cat.spark.table(cat.name("good_view")), "good_snapshot": cat.table("good_snapshot"),
                 "idle_view": cat.spark.table(cat.name("idle_view")), "idle_snapshot": cat.table("idle_snapshot")}
    return compare_snapshot(relations, F.col("type") == "gros", "n_gros")


VIEW_SNAPSHOT_DRIFT_SQL = """
WITH buyer AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL),
sale AS (SELECT nv, nb, qte FROM wine_sales WHERE nv IS NOT NULL),
big AS (SELECT b.nb FROM buyer b JOIN sale s ON b.nb = s.nb
        WHERE b.type IS DISTINCT FROM 'gros' GROUP BY b.nb HAVING sum(s.qte) > 100),
promoted AS (SELECT nb, nom, prenom, CASE WHEN nb IN (SELECT nb FROM big) THEN 'gros' ELSE type END AS type
             FROM buyer),
idle_before AS (SELECT * FROM buyer WHERE nb NOT IN (SELECT nb FROM sale WHERE nb IS NOT NULL)),
idle_after AS (SELECT DISTINCT * FROM promoted WHERE nb NOT IN (SELECT nb FROM sale WHERE nb IS NOT NULL))
SELECT 'good_view' AS relation, count(*) FILTER (WHERE type = 'gros') AS n_gros, count(*) AS n_rows
  FROM promoted WHERE type IN ('moyen', 'gros')
UNION ALL SELECT 'good_snapshot', count(*) FILTER (WHERE type = 'gros'), count(*)
  FROM buyer WHERE type IN ('moyen', 'gros')
UNION ALL SELECT 'idle_view', count(*) FILTER (WHERE type = 'gros'), count(*) FROM idle_after
UNION ALL SELECT 'idle_snapshot', count(*) FILTER (WHERE type = 'gros'), count(*) + 1 FROM idle_before
"""


NORMALIZE_WINE_SALES_SQL = "SELECT nv, nb, qte, dates, lieu FROM wine_sales WHERE nv IS NOT NULL"
NORMALIZE_WINE_PRODUCTION_SQL = \
    "SELECT DISTINCT nv, np, qte FROM wine_harvests WHERE nv IS NOT NULL AND np IS NOT NULL"


def _distinct_rows_sql(table: str, cols) -> str:
    return f"count(DISTINCT {{{', '.join(f'c{i}: {c}' for i, c in enumerate(cols))}}})"


HARVEST_COLUMNS = ["nv", "cru", "degre", "mill", "qte", "np", "nom", "prenom", "region"]
SALES_COLUMNS = ["nv", "cru", "degre", "mill", "dates", "lieu", "qte", "nb", "nom", "prenom", "type", "region"]

# A set S fixes c exactly when adding c to S does not create new distinct values.
DETERMINED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column FROM wine_sales HAVING {_distinct_rows_sql('wine_sales', ['nv'])} = "
    f"{_distinct_rows_sql('wine_sales', ['nv', c])}" for c in SALES_COLUMNS if c != "nv")


def _fd_sql(table: str, columns: list[str], max_lhs: int = 3) -> str:
    from itertools import combinations
    parts = []
    for k in range(1, min(max_lhs, len(columns) - 1) + 1):
        for s in combinations(columns, k):
            lhs = ", ".join(f"'{c}'" for c in s)
            for c in columns:
                if c not in s:
                    parts.append(f"SELECT [{lhs}] AS lhs, '{c}' AS rhs FROM {table} HAVING "
                                 f"{_distinct_rows_sql(table, s)} = {_distinct_rows_sql(table, [*s, c])}")
    return "\nUNION ALL\n".join(parts)


DISCOVER_FDS_SQL = _fd_sql("wine_harvests", HARVEST_COLUMNS)
CHECK_SUPERKEY_SQL = f"""
WITH c AS (SELECT {_distinct_rows_sql('wine_harvests', HARVEST_COLUMNS)} AS whole,
                  {_distinct_rows_sql('wine_harvests', ['nv', 'np', 'qte'])} AS s,
                  {_distinct_rows_sql('wine_harvests', ['nv', 'np'])} AS s1,
                  {_distinct_rows_sql('wine_harvests', ['nv', 'qte'])} AS s2,
                  {_distinct_rows_sql('wine_harvests', ['np', 'qte'])} AS s3 FROM wine_harvests)
SELECT s = whole AS is_superkey, s = whole AND s1 <> whole AND s2 <> whole AND s3 <> whole AS is_key FROM c
"""


def approx_buyers_per_region(spark: SparkSession, data_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per region of sale (HyperLogLog++, mergeable partial sketches)."""
    ws = read_table(spark, data_dir, "wine_sales")
    return ws.where(F.col("region").isNotNull()).groupBy("region") \
        .agg(F.approx_count_distinct("nb", relative_sd).alias("buyers"))


APPROX_BUYERS_PER_REGION_EXACT_SQL = """
SELECT region, count(DISTINCT nb) AS buyers FROM wine_sales WHERE region IS NOT NULL GROUP BY region
"""


# ---------------------------------------------------------------- sales by region

# Purchase dates arrive as YYYY-MM-DD or as DD/MM/YYYY; anything else has no year.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def purchase_year(col: str = "dates"):
    """Year of a purchase date written in either export format, else NULL."""
    text = F.col(col)
    return F.when(text.rlike(ISO_DATE), F.substring(text, 1, 4).cast("int")) \
        .when(text.rlike(DAY_FIRST_DATE), F.substring(text, 7, 4).cast("int"))


def sales_per_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottles sold and purchase lines per region of sale and purchase year (either date format)."""
    ws = read_table(spark, data_dir, "wine_sales")
    return ws.where(F.col("nv").isNotNull() & F.col("region").isNotNull()) \
        .groupBy("region", purchase_year().alias("year")) \
        .agg(F.sum("qte").alias("bottles"), F.count(F.lit(1)).alias("n_lines"))


SALES_PER_REGION_YEAR_SQL = """
SELECT region, CASE WHEN regexp_full_match(dates, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(substr(dates, 1, 4) AS INT)
                    WHEN regexp_full_match(dates, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(substr(dates, 7, 4) AS INT)
               END AS year,
       sum(qte)::BIGINT AS bottles, count(*) AS n_lines
FROM wine_sales WHERE nv IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2
"""


def top_buyers_per_region(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k buyers with the most bottles in each region of sale (ties by buyer number).

    Bottles are summed per (region, buyer) first; the per-region ranking is
    limited to k rows per partition before its shuffle, so a region holding
    most sales still sends only k candidates per partition.
    """
    ws = read_table(spark, data_dir, "wine_sales")
    totals = ws.where(F.col("nv").isNotNull() & F.col("nb").isNotNull() & F.col("region").isNotNull()) \
        .groupBy("region", "nb").agg(F.sum("qte").alias("bottles")).where(F.col("bottles").isNotNull())
    return rel.top_per_group(totals, "region", [F.col("bottles").desc(), F.col("nb").asc()], k) \
        .select("region", "rank", "nb", "bottles")


TOP_BUYERS_PER_REGION_SQL = """
SELECT region, CAST(rank AS INTEGER) AS rank, nb, bottles FROM (
  SELECT region, nb, bottles, row_number() OVER (PARTITION BY region ORDER BY bottles DESC, nb) AS rank FROM (
    SELECT region, nb, sum(qte)::BIGINT AS bottles FROM wine_sales
    WHERE nv IS NOT NULL AND nb IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2) WHERE bottles IS NOT NULL)
WHERE rank <= 3
"""

WINE_STOCK_BALANCE_SQL = """
SELECT nv, coalesce(sum(harvested), 0) AS harvested, coalesce(sum(sold), 0) AS sold,
       coalesce(sum(harvested), 0) - coalesce(sum(sold), 0) AS balance
FROM (SELECT nv, qte AS harvested, 0 AS sold
      FROM (SELECT DISTINCT nv, np, qte FROM wine_harvests WHERE nv IS NOT NULL AND np IS NOT NULL)
      UNION ALL SELECT nv, 0, qte FROM wine_sales WHERE nv IS NOT NULL)
GROUP BY nv
"""
EXPORT_COLUMNS = {
    "wine_sales": ["nv", "cru", "degre", "mill", "dates", "lieu", "qte", "nb", "nom", "prenom", "type", "region"],
    "wine_harvests": ["nv", "cru", "degre", "mill", "qte", "np", "nom", "prenom", "region"]}
NEAR_DEPENDENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS source, '{lhs}' AS lhs, '{rhs}' AS rhs, coalesce(sum(n), 0) AS n_rows, count(*) AS n_values, "
    f"coalesce(sum(n - most), 0) AS n_exceptions FROM (SELECT l, sum(n) AS n, max(n) AS most FROM (SELECT {lhs} AS l, "
    f"count(*) AS n FROM {table} WHERE {lhs} IS NOT NULL AND {rhs} IS NOT NULL GROUP BY {lhs}, {rhs}) GROUP BY l)"
    for table, cols in EXPORT_COLUMNS.items() for lhs in cols for rhs in cols if lhs != rhs)
