"""Portfolio workbooks and quote pages: typed trades, dividends, reports, instruments, prices.

The exported portfolio workbook arrives as cells (see ``sources.sheets``):
``Trades`` (one lot per row from row 3), ``Dividends`` (from row 2), one report
sheet per ticker (from row 2) and ``Analysis`` (instrument attributes from row
2). Quote pages arrive as HTML (see ``sources.quotes``). The functions below
type them and refresh the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fintally.functions.amounts import plain_number
from fintally.functions.text import strip_ws
from fintally.operators.dimensions import consecutive_ids, update_dimension
from fintally.operators.watermark import append_after_watermark
from fintally.plans.stocks import report_periods
from fintally.sinks.store import exists, read_committed, read_snapshot, write_snapshot, write_tables
from fintally.sources.quotes import html_daily_quotes, html_live_quotes
from fintally.sources.sheets import rows_until_blank, sheet_rows

TRADES, DIVIDENDS, ANALYSIS = "Trades", "Dividends", "Analysis"


def _day(text: Column) -> Column:
    """A day written ``d.m.yyyy``; NULL when blank or invalid."""
    return F.try_to_timestamp(strip_ws(text), F.lit("d.M.yyyy")).cast("date")


def _number(text: Column, precision: int, scale: int) -> Column:
    """A number whose thousands may be set off by commas (``'1,234.50'``)."""
    return plain_number(F.replace(text, F.lit(","), F.lit("")), precision, scale)


def _blank(text: Column) -> Column:
    return text.isNull() | (strip_ws(text) == "")


def _sheet_lots(cells: DataFrame, instruments: DataFrame) -> DataFrame:
    """Typed lots of each book's Trades sheet with their ticker, read from row 3 until the first blank ticker."""
    rows = rows_until_blank(cells, [TRADES], 3, 1, [2, 3, 4, 5, 15, 16, 17])
    sold = ~_blank(F.col("c15"))
    return (rows.join(_ticker_ids(instruments, "c1"), "c1", "left")
            .select("book_id", "row_no", F.col("c1").alias("ticker"), "stock_id",
                    _thousands(F.col("c4")).try_cast("int").alias("quantity"),
                    _day(F.col("c2")).alias("buy_date"),
                    _number(F.col("c3"), 10, 2).alias("buy_price"),
                    _number(F.col("c5"), 10, 2).alias("buy_charge"),
                    F.when(sold, _day(F.col("c15"))).alias("sell_date"),
                    F.when(sold, _number(F.col("c16"), 10, 2)).alias("sell_price"),
                    F.when(sold, _number(F.col("c17"), 10, 2)).alias("sell_charge")))


def _ticker_ids(instruments: DataFrame, name: str) -> DataFrame:
    """Stock id of each ticker, the smallest where several stocks share one."""
    return instruments.groupBy(F.col("ticker").alias(name)).agg(F.min("stock_id").alias("stock_id"))


def trade_lots(cells: DataFrame, instruments: DataFrame) -> DataFrame:
    """Lots of each book's Trades sheet, read from row 3 until the first blank ticker.

    Charges are rounded half up to cents; a blank sell date clears all three sell fields.
    """
    return _sheet_lots(cells, instruments).drop("ticker")


def dividend_records(cells: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rows of the Dividends sheet with a ticker; the tax percentage becomes a fraction."""
    rows = (sheet_rows(cells, [DIVIDENDS], [1, 2, 3, 4, 5, 6], first_row=2)
            .filter(~_blank(F.col("c1"))))
    ids = _ticker_ids(instruments, "c1")
    tax = _number(F.col("c4"), 20, 6) / 100
    return (rows.join(ids, "c1", "left")
            .select("row_no", "stock_id", _day(F.col("c2")).alias("record_day"),
                    _number(F.col("c3"), 8, 2).alias("gross_amount"),
                    F.round(tax, 2).cast("decimal(4,2)").alias("tax_rate"),
                    F.when(~_blank(F.col("c5")), _number(F.col("c5"), 8, 2)).alias("fx_rate"),
                    _number(F.col("c6"), 8, 2).alias("net_amount")))


def _thousands(text: Column) -> Column:
    return strip_ws(F.regexp_replace(text, ",", "")).try_cast("bigint")


def financial_reports(cells: DataFrame, instruments: DataFrame) -> DataFrame:
    """Report sheets named by known tickers, unioned; rows from 2 with a label.

    Sheets of unknown tickers are skipped; amounts have their thousands commas deleted.
    """
    tickers = instruments.select(F.col("ticker").alias("sheet"), "stock_id")
    sheets = cells.join(tickers.select("sheet"), "sheet", "left_semi")
    rows = (sheet_rows(sheets, None, [1, 2, 3, 4, 5], first_row=2)
            .filter(~_blank(F.col("c1"))))
    return (rows.join(tickers, "sheet", "inner")
            .select("stock_id", "row_no", F.col("c1").alias("period_label"),
                    _thousands(F.col("c2")).alias("income"), _thousands(F.col("c3")).alias("profit"),
                    _thousands(F.col("c4")).alias("assets"), _thousands(F.col("c5")).alias("equity")))


def analysis_sheet_rows(cells: DataFrame) -> DataFrame:
    """Instrument rows of the Analysis sheet: ticker (1), currency (14) and shares (15)."""
    rows = sheet_rows(cells, [ANALYSIS], [1, 14, 15], first_row=2).filter(~_blank(F.col("c1")))
    return rows.select("row_no", F.col("c1").alias("ticker"),
                       F.coalesce(F.col("c15"), F.lit("")).alias("shares_text"),
                       F.coalesce(F.col("c14"), F.lit("")).alias("currency_text"))


def new_instruments(spark: SparkSession, cells: DataFrame, instruments: DataFrame) -> DataFrame:
    """(stock_id, ticker) of Analysis tickers that ``instruments`` lacks, with ids after its largest.

    Ids follow the order of the sheet; tickers are compared with their case.
    """
    unseen = (analysis_sheet_rows(cells).groupBy("ticker").agg(F.min("row_no").alias("row_no"))
              .join(instruments.select("ticker"), "ticker", "left_anti"))
    start = instruments.agg(F.coalesce(F.max("stock_id"), F.lit(0)).alias("base"))
    return consecutive_ids(spark, unseen, "row_no", start, "stock_id").select("stock_id", "ticker")


def new_ticker_trades_load(spark: SparkSession, cells: DataFrame, root: str) -> DataFrame:
    """Load the trades and dividends of portfolio workbooks, registering new tickers first.

    The store at ``root`` holds ``instruments``. Tickers of the Analysis sheet that it
    lacks get fresh ids; then the stored ``share_trades`` and ``dividend_payments`` are
    replaced in full, with the ids of the enlarged table. All three tables become
    current together: a load that stops before changes none of them, and the next one
    gives the same ids. Loading again adds no ticker. Returns the stored trades; a sold
    lot's blank charge is 0.
    """
    known = read_committed(spark, root, "instruments")
    added = new_instruments(spark, cells, known)
    enlarged = known.unionByName(added, allowMissingColumns=True)
    lots = _sheet_lots(cells, enlarged)
    charge = F.coalesce("sell_charge", F.lit(0)).cast("decimal(10,2)")
    lots = lots.withColumn("sell_charge", F.when(F.col("sell_date").isNotNull(), charge))
    write_tables(spark, root, {"instruments": enlarged, "share_trades": lots,
                               "dividend_payments": dividend_records(cells, enlarged)})
    return read_committed(spark, root, "share_trades")


def portfolio_sheets_load(spark: SparkSession, cells: DataFrame, instruments: DataFrame,
                          root: str) -> DataFrame:
    """Full refresh of trades, dividends, reports and instrument attributes under ``root``.

    Tickers that only the Analysis sheet lists are registered first. Each table is
    replaced as a new snapshot version. Returns one row per table with the number
    of rows it now holds.
    """
    write_snapshot(new_instruments(spark, cells, instruments), f"{root}/new_instruments")
    instruments = instruments.unionByName(read_snapshot(spark, f"{root}/new_instruments"), allowMissingColumns=True)
    updated = update_dimension(instruments, analysis_sheet_rows(cells))
    attrs = instruments.drop("shares", "report_currency").join(
        updated.select("stock_id", "shares", "report_currency"), "stock_id", "left")
    write_snapshot(attrs, f"{root}/instruments")
    known = read_snapshot(spark, f"{root}/instruments")
    tables = {
        "share_trades": trade_lots(cells, known),
        "dividend_payments": dividend_records(cells, known),
        "period_reports": report_periods(financial_reports(cells, known).drop("row_no")),
    }
    counts = [("instruments", known.count())]
    for name, df in tables.items():
        write_snapshot(df, f"{root}/{name}")
        counts.append((name, read_snapshot(spark, f"{root}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def live_quotes_job(spark: SparkSession, pages: DataFrame, instruments: DataFrame, root: str) -> DataFrame:
    """Parse live pages into ``{root}/live_quotes`` and list pages naming no known company in ``{root}/failed_pages``."""
    from fintally.sources.quotes import failed_pages
    write_snapshot(html_live_quotes(pages, instruments), f"{root}/live_quotes")
    stored = read_snapshot(spark, f"{root}/live_quotes")
    write_snapshot(failed_pages(pages, stored), f"{root}/failed_pages")
    return stored


def refresh_watchlist(watchlist: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each watched ticker's first quote (lowest page and position); NULL without a quote."""
    first = (quotes.groupBy("ticker")
             .agg(F.min_by("price", F.struct("page_id", "position")).alias("price")))
    return watchlist.select("ticker").join(first, "ticker", "left").select("ticker", "price")


def refresh_watchlist_job(spark: SparkSession, watchlist: DataFrame, pages: DataFrame,
                          instruments: DataFrame, root: str) -> DataFrame:
    """Parse live pages, record failed pages and write the watchlist back with new prices."""
    stored = live_quotes_job(spark, pages, instruments, root)
    write_snapshot(refresh_watchlist(watchlist, stored), f"{root}/watchlist")
    return read_snapshot(spark, f"{root}/watchlist")


PRICE_HISTORY_SCHEMA = "stock_id bigint, price_date date, price decimal(10,2)"


def price_history_load(spark: SparkSession, pages: DataFrame, instruments: DataFrame,
                       target: str, floor) -> DataFrame:
    """Append quotes from daily pages for days after each stock's last loaded day.

    Page quotes are mapped to stock ids, reduced to one price per stock and day
    (the highest when a day is quoted twice), and appended only after the
    stock's watermark, so a rerun after a stop appends nothing twice.
    """
    quotes = (html_daily_quotes(pages, instruments)
              .join(instruments.select("ticker", "stock_id"), "ticker", "inner")
              .groupBy("stock_id", F.col("quote_day").alias("price_date"))
              .agg(F.max("price").alias("price")))
    current = (spark.read.schema(PRICE_HISTORY_SCHEMA).parquet(target) if exists(spark, target)
               else spark.createDataFrame([], PRICE_HISTORY_SCHEMA))
    new = append_after_watermark(current, quotes, ["stock_id"], "price_date", floor)
    new.write.mode("append").parquet(target)
    return spark.read.schema(PRICE_HISTORY_SCHEMA).parquet(target)
