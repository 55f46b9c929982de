"""Record extraction over matched HTML elements (the output of ``html_elements``).

Every function here works on element rows keyed by page, so pages are never
re-read: first links per container, labelled table cells, one field per page,
and text clean-up are grouped aggregates and per-page windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.functions.text import WHITE_SPACE_CLASS


def _keys(page: str | Sequence[str]) -> list[str]:
    return [page] if isinstance(page, str) else list(page)


def extract_links(elements: DataFrame, selector: str, base: str = "",
                  page: str | Sequence[str] = "page_id") -> DataFrame:
    """The href of the first match of ``selector`` inside each container, made absolute with ``base``.

    Containers without a link (or whose first link has no href) give nothing.
    Output: page keys, ``anchor`` (the container) and ``link``.
    """
    keys = _keys(page)
    links = elements.where(F.col("selector") == selector)
    first = links.groupBy(*keys, "anchor").agg(F.min_by(F.col("attrs")["href"], "position").alias("href"))
    return first.where(F.col("href").isNotNull()).select(*keys, "anchor", F.concat(F.lit(base), "href").alias("link"))


def first_matching_links(elements: DataFrame, selector: str, contains: str, n: int = 256,
                         page: str | Sequence[str] = "page_id") -> DataFrame:
    """The first ``n`` container links (in page order) whose href holds ``contains``; repeats kept.

    Output: page key, ``position`` (1-based among kept links) and ``href``.
    """
    keys = _keys(page)
    first = elements.where(F.col("selector") == selector).groupBy(*keys, "anchor") \
        .agg(F.min_by(F.col("attrs")["href"], "position").alias("href"))
    kept = first.where(F.col("href").contains(contains))
    w = Window.partitionBy(*keys).orderBy("anchor")
    return kept.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n) \
        .select(*keys, "position", "href")


def first_value(selector: str, value: str | Column = "text", order: str = "position") -> Column:
    """Aggregate: the value of the first match of one selector in a page."""
    hit = F.col("selector") == selector
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(F.when(hit, v), F.when(hit, F.col(order)))


def last_value(selector: str, value: str | Column = "text", order: str = "position") -> Column:
    """Aggregate: the value of the last match of one selector in a page."""
    hit = F.col("selector") == selector
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(F.when(hit, v), F.when(hit, F.col(order)))


def extract_records(elements: DataFrame, fields: dict[str, tuple[str, str]],
                    page: str | Sequence[str] = "page_id") -> DataFrame:
    """One row per page with one column per field.

    ``fields`` maps an output name to (selector, "first" or "last"); the value
    is the text of that match, NULL when the page has none.
    """
    pick = {"first": first_value, "last": last_value}
    return elements.groupBy(*_keys(page)).agg(*[pick[how](sel).alias(name) for name, (sel, how) in fields.items()])


def extract_labelled_cells(elements: DataFrame, selector: str, label: str, offsets: Sequence[int],
                           pick: str = "first", page: str | Sequence[str] = "page_id",
                           prefix: str = "cell") -> DataFrame:
    """Cells ``offsets`` places after a cell whose text is exactly ``label``, per page.

    Cells are the matches of ``selector`` in document order across rows. With
    several label cells, ``pick`` chooses the first or the last. Missing cells
    (a label in the last cell) give NULL. Output columns: ``<prefix>_<k>``.
    """
    keys = _keys(page)
    w = Window.partitionBy(*keys).orderBy("position")
    cells = elements.where(F.col("selector") == selector).select(
        *keys, "position", "text", *[F.lead("text", k).over(w).alias(f"__next{k}") for k in offsets])
    is_label = F.col("text") == label
    agg = F.min_by if pick == "first" else F.max_by
    return cells.groupBy(*keys).agg(*[
        agg(F.when(is_label, F.col(f"__next{k}")), F.when(is_label, F.col("position"))).alias(f"{prefix}_{k}")
        for k in offsets])


def clean_figure(col: Column) -> Column:
    """Each white-space run and each parenthesis becomes one space, then trimmed ('%' and ',' kept)."""
    return F.trim(F.regexp_replace(col, WHITE_SPACE_CLASS + "+|[()]", " "))


def clean_figures(df: DataFrame, cols: Sequence[str], to_number: bool = False) -> DataFrame:
    """Clean figure texts in place; optionally parse '1,234.5' style numbers (NULL when not one)."""
    out = {c: clean_figure(F.col(c)) for c in cols}
    if to_number:
        out = {c: F.regexp_replace(v, ",", "").try_cast("double") for c, v in out.items()}
    return df.withColumns(out)
