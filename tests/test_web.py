"""HTML extraction on hand-made pages with known answers.

All pages here are made up for the test: a search page with a card lacking a
link, ads with no-break spaces and missing fields, a truncated page, quote
pages with repeated labels and a label in the last cell, and a link list.
"""

from __future__ import annotations

import datetime

import pytest

from tablewright.operators.html import html_elements, match_page, parse_selector
from tablewright.plans import web

NBSP = "\u00a0"
T0 = datetime.datetime(2019, 1, 1)

SEARCH = ('<html><body><span class="numAnn">17</span><div class="adLineContainer">'
          '<a class="linkAd ann" href="/auto-occasion-annonce-1.html">x</a>'
          '<a class="linkAd" href="/auto-occasion-annonce-9.html">second</a></div>'
          '<div class="adLineContainer"><div class="pub">ad</div></div>'
          '<div class="adLineContainer"><a class="linkAd" href="/auto-occasion-annonce-2.html">y</a></div>'
          '<div class="adLineContainer"><a class="linkAd" href="/auto-occasion-annonce-3.html">z</a></div>'
          '<p>bas de page</body></html>')
AD1 = ('<html><head><script>var x = \'<div class="phoneNumber1"><span class="bold">00</span>\';</script></head>'
       '<body><div class="versionTxt sizeC"> RENAULT ZOE LIFE INTENS </div>'
       '<strong class="sizeD lH35">20' + NBSP + '850 €</strong>'
       '<ul class="infoGeneraleTxt column2"><li>Année <span>2017</span><li>Km <span>48' + NBSP + '260 km</span></ul>'
       '<div class="phoneNumber1">Tél : <span class="bold">09' + NBSP + '77' + NBSP + '41 (mobile)</span></div>'
       '<div class="bold italic mB10">Particulier - Professionnel<p>Vendeur</div></body></html>')
AD2 = '<html><body><div class="versionTxt">RENAULT ZOE R90</div><ul class="infoGeneraleTxt column2"><li>Année'
QUOTE = ('<html><body><h2>ACME</h2><span style="x">\n 12.50 </span><span class="valueContentPercent">'
         '<span class="neg">(-1.20%)</span></span><table><tr><td>Quarter Ending' + NBSP + 'Dec-18</td><td>1</td>'
         '<td>4,753</td></tr><tr><td>% Shares Owned:</td><td>10%</td></tr><tr><td>% Shares Owned:</td>'
         '<td>\t75.58%\t</td></tr><tr><td>Dividend Yield</td><td>4.52</td></tr><tr><td>Dividend Yield</td></tr>'
         '</table></body></html>')
GIST = ('<html><body><table><tr><td><a href="https://code.example.test/a">a</a> <a href="/x">y</a></td>'
        '<td>plain</td><td><a href="https://elsewhere.example.test/b">b</a></td>'
        '<td><a href="https://code.example.test/c">c</a></td><td><a href="https://code.example.test/d">d</a>'
        '</td></tr></table></body></html>')


def pages(spark, rows):
    return spark.createDataFrame(
        [(i + 1, url, T0 + datetime.timedelta(days=i), status, html) for i, (url, status, html) in enumerate(rows)],
        "page_id long, url string, fetched_at timestamp, http_status int, html string")


@pytest.fixture()
def site(spark, tmp_path):
    rows = [
        ("https://autos.example.test/listing?q=1&page=1&r=0", 200, SEARCH),
        ("https://autos.example.test/auto-occasion-annonce-1.html", 200, AD1.replace("LIFE INTENS", "ZEN")),
        ("https://autos.example.test/auto-occasion-annonce-1.html", 200, AD1),
        ("https://autos.example.test/auto-occasion-annonce-1.html", 503, None),
        ("https://autos.example.test/auto-occasion-annonce-2.html", 200, AD2),
        ("https://autos.example.test/auto-occasion-annonce-3.html", 404, None),
        ("https://finance.example.test/quote/ACME", 200, QUOTE),
        ("https://code.example.test/gist/0", 200, GIST),
    ]
    folder = tmp_path / "pages"
    folder.mkdir()
    pages(spark, rows).write.parquet(str(folder / "listing_pages.parquet"))
    return str(folder)


def test_car_listings(spark, site):
    got = {r["url"].rsplit("-", 1)[1]: r.asDict() for r in web.car_listing_harvest(spark, site).collect()}
    assert set(got) == {"1.html", "2.html"}
    one = got["1.html"]
    assert (one["model"], one["year"], one["km"], one["price"]) == ("INTENS", 2017, 48260, 20850)
    assert one["phone"] == "09 77 41" and one["vendor"] == "Professionnel"
    two = got["2.html"]
    assert two["model"] is None and two["year"] is None and two["price"] is None and two["phone"] is None


def test_expand_pages(spark, site):
    got = sorted((r["page"], r["url"]) for r in web.expand_listing_pages(spark, site).collect())
    assert got == [(1, "https://autos.example.test/listing?q=1&page=1&r=0"),
                   (2, "https://autos.example.test/listing?q=1&page=2&r=0")]


def test_company_figures(spark, site):
    row = web.company_figures_harvest(spark, site).first()
    assert (row["company"], row["price"], row["change"]) == ("ACME", "12.50", "-1.20%")
    assert row["quarter_sales"] == "4,753" and row["institutional_share"] == "75.58%"
    assert row["yield_company"] is None and row["yield_industry"] is None


def test_contributor_links(spark, site):
    got = [(r["position"], r["href"]) for r in web.contributor_links_harvest(spark, site, limit=2).collect()]
    assert sorted(got) == [(1, "https://code.example.test/a"), (2, "https://code.example.test/c")]


def test_selector_grammar_and_lenient_parse():
    chains = {"li1": parse_selector("ul > li:nth-of-type(2) span"), "styled": parse_selector("span[style]")}
    rows = list(match_page("<ul><li>a<span>1</span><li>b<span>2</span><span style=x>3", chains))
    by = {(r[0], r[1]): r for r in rows}
    assert by[("li1", 1)][5] == "2"
    assert by[("styled", 1)][5] == "3"


def test_broken_pages_do_not_fail(spark):
    df = spark.createDataFrame([(1, "<div><p>unclosed <b>bold"), (2, "<<<>>>&&&"), (3, None)],
                               "page_id long, html string")
    rows = html_elements(df, {"b": "b", "p": "div p"}).collect()
    assert {(r["page_id"], r["selector"], r["text"]) for r in rows} == {(1, "b", "bold"), (1, "p", "unclosed bold")}


def test_price_summary_matches_listings(spark, site):
    listings = web.car_listing_harvest(spark, site).collect()
    summary = {(r["model"], r["year"]): r for r in web.listing_price_by_model_year(spark, site).collect()}
    assert sum(r["n_listings"] for r in summary.values()) == len(listings)
    one = summary[("INTENS", 2017)]
    assert (one["min_price"], one["max_price"], one["avg_km"]) == (20850, 20850, 48260.0)


def test_generic_record_and_figure_helpers(spark):
    from tablewright.operators.extract import clean_figures, extract_records
    pages_df = spark.createDataFrame([(1, "<h2>A</h2><h2>B</h2><td>(1,234.5)</td>"), (2, "<p>none</p>")],
                                     "page_id long, html string")
    elements = html_elements(pages_df, {"h": "h2", "cell": "td"})
    rows = {r["page_id"]: r for r in extract_records(
        elements, {"first_h": ("h", "first"), "last_h": ("h", "last"), "cell": ("cell", "first")}).collect()}
    assert (rows[1]["first_h"], rows[1]["last_h"]) == ("A", "B")
    assert 2 not in rows or rows[2]["first_h"] is None
    cleaned = clean_figures(spark.createDataFrame([(" (1,234.5) ",), ("n/a",)], "v string"), ["v"], to_number=True)
    assert [r["v"] for r in cleaned.collect()] == [1234.5, None]


def test_listings_against_the_median_of_their_kind(spark, data_root):
    from tablewright.plans import web

    ads = web.listing_market_comparison(spark, f"{data_root}/sf0.01").toPandas()
    similar = ads.groupby(["model", "year"])["price"]
    assert len(ads) and (ads["median_price"] == similar.transform("median")).all()
    assert (ads["n_similar"] == similar.transform("size")).all() and (ads["difference"] == ads["price"] - ads["median_price"]).all()


def test_selector_tries_farther_ancestors():
    page = "<ul><li><ol><div><li><a>x</a></li></div></ol></li></ul><li><a>y</a></li>"
    assert [m[5] for m in match_page(page, {"a": parse_selector("ul > li a")})] == ["x"]
    assert [m[5] for m in match_page(page, {"a": parse_selector("ul > li > a")})] == []
