"""Quote pages parsed from small hand-built HTML."""

import datetime as dt
from decimal import Decimal

from fintally.plans.portfolio_sheets import refresh_watchlist
from fintally.sources.quotes import failed_pages, html_daily_quotes, html_live_quotes

INSTRUMENTS = [(1, "ACME", "ACME AS & Co", "M1", 10, "CZK", dt.date(2000, 1, 1)),
               (2, "BETA", "Beta Group", "M1", 10, "EUR", dt.date(2000, 1, 1))]
SCHEMA = ("stock_id long, ticker string, company_name string, market string, shares long, "
          "report_currency string, listed_on date")


def test_daily_page(spark):
    # A page made up for the test: known codes, an unknown code and a no-break space.
    html = ("<table><tbody><tr><td>1</td><td>BAAACME</td><td>x</td><td>1 234,50</td></tr>"
            "<tr><td>2</td><td>BAAZZZ</td><td>x</td><td>9,00</td></tr>"
            "<tr><td>3</td><td>BETA</td><td>x</td><td>12 000,00</td></tr></tbody></table>")
    pages = spark.createDataFrame([(dt.date(2020, 1, 2), html)], "quote_day date, html string")
    inst = spark.createDataFrame(INSTRUMENTS, SCHEMA)
    got = sorted((r.ticker, r.price) for r in html_daily_quotes(pages, inst).collect())
    assert got == [("ACME", Decimal("1234.50")), ("BETA", Decimal("12000.00"))]


def test_live_pages_and_watchlist(spark):
    # Pages made up for the test; page 2 names no known company.
    page1 = ("<tbody><tr><td><a href='#'>Nobody</a></td><td>x</td><td>1,00</td></tr>"
             "<tr><td><a href='#'>ACME AS &amp; Co</a></td><td>x</td><td>10,50</td></tr>"
             "<tr><td><a href='#'>beta group</a></td><td>x</td><td>3,00</td></tr>"
             "<tr><td><a href='#'>ACME AS &amp; Co</a></td><td>x</td><td>11,00</td></tr></tbody>")
    page2 = "<tbody><tr><td><a>Unknown</a></td><td>x</td><td>5,00</td></tr></tbody>"
    pages = spark.createDataFrame([(1, page1), (2, page2)], "page_id long, html string")
    inst = spark.createDataFrame(INSTRUMENTS, SCHEMA)
    quotes = html_live_quotes(pages, inst)
    assert sorted(tuple(r) for r in quotes.collect()) == [(1, 2, "ACME", Decimal("10.50")),
                                                          (1, 4, "ACME", Decimal("11.00"))]
    assert [r.page_id for r in failed_pages(pages, quotes).collect()] == [2]
    watch = {r.ticker: r.price for r in refresh_watchlist(inst.select("ticker"), quotes).collect()}
    assert watch == {"ACME": Decimal("10.50"), "BETA": None}


def test_daily_page_keeping_the_prefix(spark):
    # A page made up for the test whose codes are the full tickers.
    html = ("<tbody><tr><td>1</td><td>BAAACME</td><td>x</td><td>5,00</td></tr>"
            "<tr><td>2</td><td>ACME</td><td>x</td><td>6,00</td></tr></tbody>")
    pages = spark.createDataFrame([(dt.date(2020, 1, 2), html)], "quote_day date, html string")
    inst = spark.createDataFrame(INSTRUMENTS + [(3, "BAAACME", "Full code", "M1", 1, "CZK", dt.date(2000, 1, 1))],
                                 SCHEMA)
    got = sorted((r.ticker, r.price) for r in html_daily_quotes(pages, inst, prefix="").collect())
    assert got == [("ACME", Decimal("6.00")), ("BAAACME", Decimal("5.00"))]


def test_cells_of_a_daily_page_are_read_once(spark):
    pages = spark.createDataFrame([], "quote_day date, html string")
    plan = html_daily_quotes(pages, spark.createDataFrame(INSTRUMENTS, SCHEMA))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("</td>") == 1
