"""Record extraction from stored web pages: car listings, stock quotes, contributor lists.

Every job parses pages once, narrowly, with :func:`html_elements`, keeps the
element rows of each url's latest usable fetch (a join on small keys), and then
derives fields with grouped aggregates and per-page windows. A field that is
missing from a page is NULL; a broken page never fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.functions.text import WHITE_SPACE_CLASS
from tablewright.operators.extract import (clean_figure, extract_labelled_cells, extract_links,
                                           first_matching_links, first_value)
from tablewright.operators.html import PAGE_MARKER, latest_fetch
from tablewright.operators.html import html_elements as _html_elements
from tablewright.operators.relational import metrics_by_entity
from tablewright.session import checkpoint_root, work_dir
from tablewright.sources.io import read_table

AD_SITE = "https://autos.example.test"
CODE_HOST = "https://code.example.test/"
RESULTS_PER_PAGE = 16
MAX_LINKS_PER_PAGE = 256
# Trim levels and seller kinds recognised in ad texts.
MODEL_TRIMS = ["LIFE", "ZEN", "INTENS"]
SELLER_KINDS = ["Professionnel", "Particulier"]


def page_elements(spark: SparkSession, data_dir: str, selectors: dict[str, str],
                  url_contains: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Latest usable fetch per url, and the element rows (with url) of those fetches.

    Only pages whose url holds every substring are parsed, and page bodies are
    read once: the parse marks each page that had a body, and the latest
    usable fetch is chosen from those marks and the narrow fetch columns. The
    parsed rows are checkpointed so both uses read them without parsing again.
    Returns ``(winners, elements)``: winners has one (url, page_id) per url with
    a usable fetch, so pages without any match still appear there.
    """
    checkpoint_root(spark)
    pages = read_table(spark, data_dir, "listing_pages").where(_contains_all(url_contains))
    fetched = pages.where(F.col("http_status") == 200)
    parsed = _html_elements(fetched.where(F.col("html").isNotNull()).select("page_id", "html"), selectors,
                            page_marker=True).checkpoint()
    with_body = parsed.where(F.col("selector") == PAGE_MARKER).select("page_id")
    winners = latest_fetch(fetched.select("page_id", "url", "fetched_at").join(with_body, "page_id", "left_semi"))
    elements = parsed.where(F.col("selector") != PAGE_MARKER).join(winners, "page_id")
    return winners, elements


def _contains_all(parts: Sequence[str]) -> Column:
    cond = F.lit(True)
    for part in parts:
        cond = cond & F.col("url").contains(part)
    return cond


def _last_of(words: Sequence[str], text: Column) -> Column:
    """The last occurrence of any of ``words`` in the text, or NULL."""
    return F.nullif(F.regexp_extract(text, "(?s).*(" + "|".join(words) + ")", 1), F.lit(""))


# ---------------------------------------------------------------- car listings

CAR_SELECTORS = {
    "card_link": ".adLineContainer .linkAd",
    "version": ".versionTxt",
    "info": ".infoGeneraleTxt.column2",
    "info_span": ".infoGeneraleTxt.column2 span",
    "price": "strong.sizeD",
    "phone_box": ".phoneNumber1",
    "phone": ".phoneNumber1 span.bold",
    "seller": ".bold.italic.mB10",
}


def ad_links(elements: DataFrame) -> DataFrame:
    """Absolute url of the first link of each result card; cards without a link give nothing."""
    search_pages = elements.where(F.col("url").contains("/listing?"))
    return extract_links(search_pages, "card_link", AD_SITE).select(F.col("link").alias("url")).distinct()


def car_fields(elements: DataFrame) -> DataFrame:
    """Raw text of each listing field per page, following the first-container rules."""
    firsts = elements.groupBy("page_id").agg(
        first_value("version").alias("version_text"),
        first_value("info", "element").alias("info_el"),
        first_value("price").alias("price_text"),
        first_value("phone_box", "element").alias("phone_el"),
        first_value("seller").alias("seller_text"))
    spans = elements.where(F.col("selector") == "info_span").join(firsts.select("page_id", "info_el"), "page_id") \
        .where(F.col("anchor") == F.col("info_el")) \
        .withColumn("__k", F.row_number().over(Window.partitionBy("page_id").orderBy("position"))) \
        .groupBy("page_id").agg(F.max(F.when(F.col("__k") == 1, F.col("text"))).alias("year_text"),
                                F.max(F.when(F.col("__k") == 2, F.col("text"))).alias("km_text"))
    phones = elements.where(F.col("selector") == "phone").join(firsts.select("page_id", "phone_el"), "page_id") \
        .where(F.col("anchor") == F.col("phone_el")).groupBy("page_id") \
        .agg(F.min_by("text", "position").alias("phone_text"))
    return firsts.join(spans, "page_id", "left").join(phones, "page_id", "left")


def clean_listings(raw: DataFrame) -> DataFrame:
    """Typed listing: trim level, year, mileage, price, phone and seller kind."""
    km_groups = F.slice(F.regexp_extract_all(F.col("km_text"), F.lit(r"(\d+)"), 1), 1, 2)
    phone_cut = F.substring_index(F.col("phone_text"), " ", 1)
    return raw.select(
        "url",
        _last_of(MODEL_TRIMS, F.col("version_text")).alias("model"),
        F.nullif(F.regexp_extract("year_text", r"(\d+)", 1), F.lit("")).try_cast("int").alias("year"),
        F.nullif(F.array_join(km_groups, ""), F.lit("")).try_cast("int").alias("km"),
        F.nullif(F.regexp_replace("price_text", r"[^0-9]", ""), F.lit("")).try_cast("int").alias("price"),
        F.regexp_replace(phone_cut, WHITE_SPACE_CLASS + "+", " ").alias("phone"),
        _last_of(SELLER_KINDS, F.col("seller_text")).alias("vendor"))


def car_listing_harvest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Links from search pages, then one cleaned listing per linked ad page; written as a table."""
    out = f"{out_dir or work_dir(spark, 'car_listings')}/car_listings"
    winners, elements = page_elements(spark, data_dir, CAR_SELECTORS)
    targets = winners.join(ad_links(elements), "url")
    fields = car_fields(elements.join(targets.select("page_id"), "page_id", "left_semi")).drop("url")
    clean_listings(targets.join(fields, "page_id", "left")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def listing_price_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, price range, mean price and mean mileage per trim level and year of the cleaned ads.

    Reads the listings written by :func:`car_listing_harvest`; a listing
    without a trim level or year is grouped under NULL.
    """
    listings = car_listing_harvest(spark, data_dir)
    return listings.groupBy("model", "year").agg(
        F.count(F.lit(1)).alias("n_listings"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.avg("price").alias("avg_price"), F.avg("km").alias("avg_km"))


def listing_market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced car ad against the median price of ads of its trim level and year; negative for a cheap ad."""
    listings = car_listing_harvest(spark, data_dir).where("model IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL")
    market = listings.groupBy("model", "year").agg(F.count(F.lit(1)).alias("n_similar"),
                                                   F.median("price").alias("median_price"))
    return listings.join(market, ["model", "year"]).select(
        "url", "model", "year", "km", "price", "n_similar", "median_price",
        (F.col("price") - F.col("median_price")).alias("difference"))


def expand_listing_pages(spark: SparkSession, data_dir: str, per_page: int = RESULTS_PER_PAGE) -> DataFrame:
    """One URL per result page of each first search page, from its hit count."""
    _, elements = page_elements(spark, data_dir, {"hits": ".numAnn"}, ["/listing?", "page=1&"])
    hits = elements.groupBy("url").agg(first_value("hits").alias("hits_text")) \
        .select("url", F.trim("hits_text").try_cast("int").alias("hits"))
    pages = F.ceil(F.col("hits") / per_page).cast("int")
    return hits.where(pages >= 1).select(F.col("url").alias("search"),
                                         F.explode(F.sequence(F.lit(1), pages)).alias("page")) \
        .select("search", F.col("page").cast("int").alias("page"),
                F.replace("search", F.lit("page=1&"), F.concat(F.lit("page="), F.col("page").cast("string"),
                                                               F.lit("&"))).alias("url"))


# ---------------------------------------------------------------- quotes

QUOTE_SELECTORS = {"company": "h2", "price": "span[style]", "change_box": ".valueContentPercent",
                   "change": ".valueContentPercent span", "cell": "td"}
QUARTER_LABEL = "Quarter Ending Dec-18"
SHARES_LABEL = "% Shares Owned:"
YIELD_LABEL = "Dividend Yield"
FIGURES = ["price", "change", "quarter_sales", "institutional_share", "yield_company", "yield_industry",
           "yield_sector"]


def company_figures_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, change and labelled table figures of each stock quote page."""
    winners, elements = page_elements(spark, data_dir, QUOTE_SELECTORS, ["/quote/"])
    heads = elements.groupBy("page_id").agg(
        first_value("company").alias("company"), first_value("price").alias("price"),
        first_value("change_box", "element").alias("box"))
    change = elements.where(F.col("selector") == "change").join(heads.select("page_id", "box"), "page_id") \
        .where(F.col("anchor") == F.col("box")).groupBy("page_id").agg(F.min_by("text", "position").alias("change"))
    quarter = extract_labelled_cells(elements, "cell", QUARTER_LABEL, [2], "first") \
        .withColumnRenamed("cell_2", "quarter_sales")
    shares = extract_labelled_cells(elements, "cell", SHARES_LABEL, [1], "last") \
        .withColumnRenamed("cell_1", "institutional_share")
    yields = extract_labelled_cells(elements, "cell", YIELD_LABEL, [1, 2, 3], "last").withColumnsRenamed(
        {"cell_1": "yield_company", "cell_2": "yield_industry", "cell_3": "yield_sector"})
    joined = winners.join(heads, "page_id", "left").join(change, "page_id", "left") \
        .join(quarter, "page_id", "left").join(shares, "page_id", "left").join(yields, "page_id", "left")
    return joined.select("url", *[clean_figure(F.col(c)).alias(c) for c in ["company", *FIGURES]])


def company_metrics_pivot(spark: SparkSession, data_dir: str, companies: list[str] | None = None) -> DataFrame:
    """One row per metric of the quote figures: a column per given company, or a map of all companies' values."""
    figures = company_figures_harvest(spark, data_dir).where(F.col("company").isNotNull())
    long = figures.unpivot(["company"], FIGURES, "metric", "value")
    return metrics_by_entity(long, "metric", "company", "value", companies)


# ---------------------------------------------------------------- contributor lists

def contributor_links_harvest(spark: SparkSession, data_dir: str, limit: int = MAX_LINKS_PER_PAGE) -> DataFrame:
    """The first ``limit`` code-host links of table cells on each contributor list page, in order."""
    _, elements = page_elements(spark, data_dir, {"cell_link": "td a"}, ["/gist/"])
    return first_matching_links(elements, "cell_link", CODE_HOST, limit, page=["page_id", "url"]) \
        .select("url", "position", "href")


# ---------------------------------------------------------------- generic scan

DEFAULT_SELECTORS = {"links": "a[href]", "cells": "td", "headings": "h2", "card_links": ".adLineContainer .linkAd",
                     "first_list_items": "ul > li:nth-of-type(1)"}


def html_elements(spark: SparkSession, data_dir: str, selectors: dict[str, str] | None = None) -> DataFrame:
    """Matched elements (selector, position, tag, text, attributes) of each url's latest usable page."""
    _, elements = page_elements(spark, data_dir, selectors or DEFAULT_SELECTORS)
    return elements.select("url", "page_id", "selector", "position", "anchor", "element", "tag", "text",
                           "own_text", "attrs")
