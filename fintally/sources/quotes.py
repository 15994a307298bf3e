"""Quote pages: closing prices of a trading day and live quotes.

Each ``<tr>`` in the table bodies of a page is a quote and its ``<td>`` cells are
read by position. Pages are parsed with JVM regular expressions on the
executors: rows and cells are extracted as arrays and exploded, so no HTML
parser runs per row in Python. Prices are written Czech style (space or no-break
space between thousands, comma as the decimal point).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fintally.functions.amounts import czech_style
from fintally.functions.text import strip_ws

_TBODY = r"(?is)<tbody[^>]*>(.*?)</tbody>"
_ROW = r"(?is)<tr[^>]*>(.*?)</tr>"
_CELL = r"(?is)<td[^>]*>(.*?)</td>"
_LINK = r"(?is)<a[^>]*>(.*?)</a>"

# HTML entities decoded in cell text, with their characters.
_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "),
             ("&amp;", "&")]


def unescape(text: Column) -> Column:
    for entity, char in _ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def cell_text(html: Column) -> Column:
    """Text of a cell: tags removed, entities decoded."""
    return unescape(F.regexp_replace(html, "<[^>]*>", ""))


def body_rows(html: Column) -> Column:
    """The ``<tr>`` contents of all table bodies of the page, in order."""
    bodies = F.regexp_extract_all(html, F.lit(_TBODY), 1)
    return F.flatten(F.transform(bodies, lambda body: F.regexp_extract_all(body, F.lit(_ROW), 1)))


def row_cells(row: Column) -> Column:
    return F.regexp_extract_all(row, F.lit(_CELL), 1)


def html_daily_quotes(pages: DataFrame, instruments: DataFrame, prefix: str = "BAA") -> DataFrame:
    """Closing prices from daily quote pages ``(quote_day, html)``.

    The code is the second cell; the prefix is removed from its start and the
    rest must be a known ticker. The price is the fourth cell.
    """
    def quote(cells: Column) -> Column:
        code = strip_ws(cell_text(F.try_element_at(cells, F.lit(2))))
        return F.struct(F.regexp_replace(code, rf"^\Q{prefix}\E", "").alias("ticker"),
                        czech_style(cell_text(F.try_element_at(cells, F.lit(4)))).alias("price"))

    # Quotes are read inside the page's array, so that the join below cannot make Spark parse a row again.
    quotes = pages.select("quote_day", F.inline(F.transform(F.transform(body_rows(F.col("html")), row_cells), quote)))
    known = instruments.select("ticker").distinct()
    return quotes.join(known, "ticker", "left_semi").select("quote_day", "ticker", "price")


def html_live_quotes(pages: DataFrame, instruments: DataFrame) -> DataFrame:
    """Live quotes from pages ``(page_id, html)``: company name in the first cell's link, price in the third.

    Names match instruments' company names exactly (case and spacing matter).
    ``position`` is the 1-based row, counted through all table bodies of the page.
    """
    rows = pages.select("page_id", F.posexplode(body_rows(F.col("html"))).alias("_pos", "_row"))
    cells = rows.select("page_id", (F.col("_pos") + 1).alias("position"),
                        row_cells(F.col("_row")).alias("_c"))
    name = unescape(F.regexp_extract(F.try_element_at("_c", F.lit(1)), _LINK, 1))
    quotes = cells.select("page_id", "position", name.alias("company_name"),
                          czech_style(cell_text(F.try_element_at("_c", F.lit(3)))).alias("price"))
    names = instruments.select("company_name", "ticker")
    return (quotes.join(names, "company_name", "inner")
            .select(F.col("page_id").cast("bigint").alias("page_id"),
                    F.col("position").cast("int").alias("position"), "ticker", "price"))


def failed_pages(pages: DataFrame, quotes: DataFrame) -> DataFrame:
    """Pages on which no row named a known company."""
    return pages.select(F.col("page_id").cast("bigint").alias("page_id")).join(
        quotes.select("page_id").distinct(), "page_id", "left_anti")
