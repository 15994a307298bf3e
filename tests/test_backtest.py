"""The signal on history equals the signal computed from only what each year end knew."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fintally.plans import backtest
from fintally.sources.tables import Tables


def test_return_of_the_next_year(spark):
    days = spark.createDataFrame(
        [(1, "AA", dt.date(2020, 12, 30), Decimal("100.00")), (1, "AA", dt.date(2021, 6, 1), Decimal("300.00")),
         (1, "AA", dt.date(2021, 11, 1), Decimal("110.00")), (2, "BB", dt.date(2020, 12, 30), Decimal("3.00")),
         (3, "CC", dt.date(2020, 12, 30), Decimal("0.00")), (3, "CC", dt.date(2021, 1, 4), Decimal("5.00"))],
        "stock_id bigint, ticker string, b_date date, price decimal(10,2)")
    paid = spark.createDataFrame([(1, dt.date(2021, 1, 5), Decimal("4.50"))] * 2 + [(1, dt.date(2022, 1, 5), Decimal("9.00"))],
                                 "stock_id bigint, record_day date, net_amount decimal(8,2)")
    out = backtest.next_year_returns(days, paid, F.when(F.year("b_date") == 2020, F.lit(dt.date(2020, 12, 30))))
    # 110.00 + 4.50 over 100.00 is 0.145, rounded away from zero.
    assert {(r.ticker, r.year, r.next_year_return) for r in out.collect()} == {
        ("AA", 2020, Decimal("0.15")), ("BB", 2020, None), ("CC", 2020, None)}


def test_no_full_year_gives_no_rows(spark, small):
    t = Tables(spark, small)
    none = t.daily_prices.filter(F.year("price_date") == 2020)
    assert backtest.valuation_signal_backtest(none, t.instruments, t.share_splits, t.period_reports,
                                              t.dividend_payments, t.fx_feed).count() == 0
