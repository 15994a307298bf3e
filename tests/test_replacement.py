"""Replacing book-years, pages with several table bodies, payload checks and new tickers.

All ledger lines, pages, payloads and sheets here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fintally.functions.numbers import rounded_quotient
from fintally.operators.latest import latest_per_key
from fintally.plans.portfolio_sheets import new_instruments, new_ticker_trades_load, trade_lots
from fintally.session import new_run_dir
from fintally.sinks import store
from fintally.sinks.partitions import read_ledger, replace_book_years, write_ledger
from fintally.sources.fx import json_fx_rates
from fintally.sources.quotes import html_live_quotes
from fintally.streaming import jobs

LEDGER = "book_id bigint, entry_id string, amount bigint, entry_date date"
CELLS = "book_id bigint, workbook string, sheet string, row_no int, col_no int, value string"


def _ledger(spark, name, rows):
    root = new_run_dir(spark, name) + "/ledger"
    write_ledger(spark.createDataFrame(rows, LEDGER), root, buckets=2)
    return root


def _stored(spark, root):
    return sorted((r.book_id, r.entry_id, r.amount) for r in read_ledger(spark, root, LEDGER).collect())


def test_undated_lines_stay_and_give_way_to_their_own_id(spark):
    root = _ledger(spark, "test_undated", [(1, "a", 1, None), (1, "b", 2, None), (1, "c", 3, dt.date(2020, 1, 1)),
                                           (1, "d", 4, dt.date(2021, 1, 1))])
    batch = spark.createDataFrame([(1, "a", 10, dt.date(2020, 2, 1), 2020), (1, "e", 50, None, None)],
                                  LEDGER + ", year int")
    for _ in range(2):
        replace_book_years(spark, root, batch, LEDGER, buckets=2)
        assert _stored(spark, root) == [(1, "a", 10), (1, "b", 2), (1, "d", 4), (1, "e", 50)]


def test_book_year_without_accepted_lines_is_emptied(spark):
    root = _ledger(spark, "test_emptied", [(1, "a", 1, dt.date(2020, 1, 1)), (1, "b", 2, dt.date(2021, 1, 1))])
    none = spark.createDataFrame([], LEDGER + ", year int")
    replace_book_years(spark, root, none, LEDGER, buckets=2,
                       book_years=spark.createDataFrame([(1, 2020)], "book_id bigint, year int"))
    assert _stored(spark, root) == [(1, "b", 2)]


def test_every_table_body_is_read(spark):
    page = "".join(f"<tbody><tr><td><a>{name}</a></td><td></td><td>{price}</td></tr></tbody>"
                   for name, price in [("One", "1,00"), ("Two", "2,50")])
    pages = spark.createDataFrame([(1, page)], "page_id bigint, html string")
    known = spark.createDataFrame([("One", "ONE"), ("Two", "TWO")], "company_name string, ticker string")
    got = sorted(tuple(r) for r in html_live_quotes(pages, known).collect())
    assert got == [(1, 1, "ONE", Decimal("1.00")), (1, 2, "TWO", Decimal("2.50"))]


def test_payloads_must_be_one_object_with_numbers(spark):
    payloads = ['{"base": "CZK", "rates": {"EUR": 0.04, "USD": "0.05"}}', '{"rates": {"EUR": 0.04}} xx',
                '{"rates": {"EUR": 0.04', "<html></html>", "", None]
    feed = spark.createDataFrame([(dt.date(2020, 1, i + 1), None, p) for i, p in enumerate(payloads)],
                                 "feed_day date, fetched_at timestamp, payload string")
    got = sorted((r.feed_day.day, r.currency, r.rate) for r in json_fx_rates(feed).collect())
    assert got == [(1, "CZK", Decimal("1.00")), (1, "EUR", Decimal("25.00"))]


def test_rates_are_rounded_once(spark):
    # 1 / 200.00001 is just below half a cent.
    rates = {"EUR": "200.00001", "USD": "200", "GBP": "199.99999999999"}
    payload = '{"rates": {' + ", ".join(f'"{code}": {rate}' for code, rate in rates.items()) + "}}"
    feed = spark.createDataFrame([(dt.date(2020, 1, 1), None, payload)], "feed_day date, fetched_at timestamp, payload string")
    assert {r.currency: r.rate for r in json_fx_rates(feed).collect()} == {
        "EUR": Decimal("0.00"), "USD": Decimal("0.01"), "GBP": Decimal("0.01"), "CZK": Decimal("1.00")}


def test_quotients_are_rounded_once(spark):
    cases = [("1", "3", "0.33"), ("-1", "8", "-0.13"), ("1", "-8", "-0.13"), ("5.00", "0", None), (None, "1", None), ("0", "7", "0.00"),
             ("4999999999999.00", "1000000000000000.00", "0.00"), ("5000000000000.00", "1000000000000000.00", "0.01")]
    df = spark.createDataFrame([(a and Decimal(a), b and Decimal(b)) for a, b, _ in cases], "a decimal(20,2), b decimal(20,2)")
    got = [r[0] for r in df.coalesce(1).select(rounded_quotient(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [q and Decimal(q) for *_, q in cases]


def test_new_tickers_and_thousands_commas(spark):
    cells = spark.createDataFrame(
        [(1, "w", "Analysis", 2, 1, "OLD"), (1, "w", "Analysis", 3, 1, "NEW")]
        + [(1, "w", "Trades", 3, col, value) for col, value in
           [(1, "NEW"), (2, "5.1.2020"), (3, "1,234.50"), (4, "1,000"), (5, "2.00")]], CELLS)
    known = spark.createDataFrame([(7, "OLD")], "stock_id bigint, ticker string")
    new = new_instruments(spark, cells, known)
    assert [tuple(r) for r in new.collect()] == [(8, "NEW")]
    lot = trade_lots(cells, known.unionByName(new)).first()
    assert (lot.stock_id, lot.quantity, lot.buy_price) == (8, 1000, Decimal("1234.50"))


def test_trades_of_new_tickers_load_twice_with_the_same_ids(spark, monkeypatch):
    def row(sheet, number, **values):
        return [(1, "w", sheet, number, int(col[1:]), value) for col, value in values.items()]

    cells = spark.createDataFrame(
        row("Analysis", 2, c1="ZED") + row("Analysis", 3, c1="old") + row("Analysis", 4, c1="OLD")
        + row("Trades", 3, c1="old", c2="5.1.2020", c3="1,234.50", c4="1,000", c5="2.00", c15="6.1.2020", c16="2,000.00", c17="")
        + row("Trades", 4, c1="OLD", c2="5.1.2020", c3="1.00", c4="1", c5="0.00", c15="", c16="9.00", c17="9.00")
        + row("Dividends", 2, c1="ZED", c2="1.6.2021", c3="1,000.00", c4="15.00", c5="", c6="850.00"), CELLS)
    root = new_run_dir(spark, "test_new_tickers")
    stocks = spark.createDataFrame([(9, "OLD"), (7, "OLD")], "stock_id bigint, ticker string")
    store.write_tables(spark, root, {"instruments": stocks})

    def stop(*_):
        raise KeyboardInterrupt("stopped for the test before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(store, "write_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            new_ticker_trades_load(spark, cells, root)
    assert store.read_committed(spark, root, "instruments").count() == 2
    for _ in range(2):
        lots = sorted(new_ticker_trades_load(spark, cells, root).collect(), key=lambda r: r.row_no)
        # Ids follow the sheet, case matters, and of two stocks with one ticker the smaller id counts.
        assert [(r.ticker, r.stock_id, r.quantity) for r in lots] == [("old", 11, 1000), ("OLD", 7, 1)]
        assert (lots[0].buy_price, lots[0].sell_price, lots[0].sell_charge) == (
            Decimal("1234.50"), Decimal("2000.00"), Decimal("0.00"))
        assert (lots[1].sell_date, lots[1].sell_price, lots[1].sell_charge) == (None, None, None)
        assert store.read_committed(spark, root, "instruments").count() == 4
        paid = store.read_committed(spark, root, "dividend_payments").first()
        assert (paid.stock_id, paid.gross_amount, paid.tax_rate, paid.fx_rate) == (10, Decimal("1000.00"), Decimal("0.15"), None)


def test_a_year_that_loses_its_last_line_leaves_the_yearly_report(spark):
    when = dt.datetime(2022, 1, 1)
    lines = "book_id bigint, entry_id string, account_id bigint, version_id bigint, amount bigint, " \
            "note string, entry_date date, loaded_at timestamp"
    chart = spark.createDataFrame([(1, "Revenue", "Other")], "account_id bigint, type_name string, category_name string")
    run = new_run_dir(spark, "test_dead_year")
    for i, day in enumerate([dt.date(2020, 5, 1), dt.date(2021, 5, 1)]):
        line = spark.createDataFrame([(1, "2020_1", 1, 1, 100, None, day, when + dt.timedelta(days=i))], lines)
        latest_per_key(line, ["book_id", "entry_id"], ["loaded_at"]).write.mode("append").parquet(f"{run}/in")
        jobs.cashflow_month_stream(spark, jobs.read_landed(spark, f"{run}/in", lines), chart, f"{run}/out",
                                   f"{run}/checkpoint").awaitTermination()
    assert [(r.year, r.cashflow) for r in jobs.read_year_table(spark, f"{run}/out").collect()] == [(2021, 100)]
