"""Holdings over time: hand-computed cases, SQL over the tables, and laws."""

import datetime as dt
import tracemalloc
from decimal import Decimal

import numpy as np
import pytest

from fintally.plans import holdings
from tests.helpers import assert_same_as_sql, spark_rows

TRADES = ("lot_id bigint, book_id bigint, stock_id bigint, quantity int, buy_date date, buy_price decimal(10,2), "
          "buy_charge decimal(10,2), sell_date date, sell_price decimal(10,2), sell_charge decimal(10,2)")


def day(text):
    return dt.date.fromisoformat(text) if text else None


def money(value):
    return None if value is None else Decimal(value)


def trades(spark, rows):
    """Rows of (book, stock, quantity, bought, price, charge, sold, price, charge)."""
    return spark.createDataFrame(
        [(i, b, s, q, day(bought), money(p), money(c), day(sold), money(sp), money(sc))
         for i, (b, s, q, bought, p, c, sold, sp, sc) in enumerate(rows)], TRADES)


def dividends(spark, rows):
    return spark.createDataFrame([(s, day(d), Decimal(a)) for s, d, a in rows],
                                 "stock_id bigint, record_day date, net_amount decimal(8,2)")


def prices(spark, rows):
    return spark.createDataFrame([(s, day(d), Decimal(p)) for s, d, p in rows],
                                 "stock_id bigint, b_date date, price decimal(10,2)")


@pytest.mark.parametrize("fn,sql", [
    (holdings.run_net_worth_month, holdings.NET_WORTH_MONTH_SQL),
    (holdings.run_dividend_income_year, holdings.DIVIDEND_INCOME_YEAR_SQL),
    (holdings.run_investment_statement_year, holdings.INVESTMENT_STATEMENT_YEAR_SQL),
])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, request, fn, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_as_sql(fn(spark, folder), folder, sql)


LOTS = [(1, 7, 10, "2020-01-15", "5.00", "1.00", "2020-03-31", "8.00", None),
        (1, 7, 5, "2020-02-10", "6.00", "0.50", None, None, None),
        (1, 8, 2, "2020-02-10", "100.00", "0.00", None, None, None),
        (2, 7, 3, "2020-05-05", "5.00", "0.00", "2020-05-05", "5.00", "0.00")]


def test_net_worth_carries_prices_and_quantities_forward(spark):
    balances = spark.createDataFrame([(1, 2020, m, 100 * m) for m in (1, 2, 3, 6)] + [(3, 2020, 1, 9)],
                                     "book_id bigint, year int, month int, balance_eop bigint")
    quotes = prices(spark, [(7, "2020-01-31", "5.50"), (7, "2020-02-27", "7.00"), (7, "2020-04-01", "9.00")])
    out = holdings.net_worth_month(balances, trades(spark, LOTS), quotes)
    # January: 10 x 5.50; February: 15 x 7.00; March: the lot sold on the 31st is gone; June: the price of April.
    assert spark_rows(out) == [(1, 2020, 1, 100, 55.0, 155.0), (1, 2020, 2, 200, 105.0, 305.0),
                               (1, 2020, 3, 300, 35.0, 335.0), (1, 2020, 6, 600, 45.0, 645.0), (3, 2020, 1, 9, 0.0, 9.0)]


def test_dividends_count_from_the_buy_day_to_before_the_sell_day(spark):
    paid = dividends(spark, [(7, "2020-01-14", "1.00"), (7, "2020-01-15", "1.00"), (7, "2020-01-15", "1.00"),
                             (7, "2020-01-15", "0.50"), (7, "2020-03-31", "2.00"), (7, "2021-06-01", "0.10"),
                             (7, "2027-01-01", "9.00"), (9, "2020-02-01", "9.00")])
    out = holdings.dividend_income_year(trades(spark, LOTS), paid)
    # 10 x (1.00 + 0.50), then 5 x 2.00; book 2 sold its lot on the day it bought it.
    assert spark_rows(out) == [(1, 2020, 25.0), (1, 2021, 0.5)]
    split = [(b, s, n, *rest) for b, s, q, *rest in LOTS for n in (1, q - 1)]
    assert spark_rows(holdings.dividend_income_year(trades(spark, split), paid)) == spark_rows(out)


def test_statement_carries_closing_values_into_the_next_year(spark):
    quotes = prices(spark, [(7, "2020-12-30", "7.00"), (7, "2021-12-31", "6.00"), (7, "2022-03-01", "10.00")])
    paid = dividends(spark, [(7, "2021-06-01", "0.10"), (7, "2022-06-02", "1.00")])
    out = holdings.investment_statement_year(trades(spark, LOTS[:2] + LOTS[3:]), paid, quotes, today="2022-06-01")
    assert spark_rows(out) == [
        (1, 2020, 0.0, 81.5, 80.0, 0.0, 35.0, 29.0, 33.5),
        (1, 2021, 35.0, 0.0, 0.0, 0.5, 30.0, 0.0, -4.5),
        (1, 2022, 30.0, 0.0, 0.0, 0.0, 50.0, 0.0, 20.0),
        (2, 2020, 0.0, 15.0, 15.0, 0.0, 0.0, 0.0, 0.0)]


def test_sale_without_a_price_leaves_the_year_open(spark):
    lots = [(1, 7, 1, "2019-05-01", "5.00", "0.00", "2020-05-01", None, None)]
    out = holdings.investment_statement_year(trades(spark, lots), dividends(spark, []), prices(spark, []))
    assert spark_rows(out) == [(1, 2019, 0.0, 5.0, 0.0, 0.0, 0.0, 0.0, -5.0), (1, 2020, 0.0, 0.0, None, 0.0, 0.0, None, None)]
    growth = holdings.portfolio_money_return(trades(spark, lots), dividends(spark, []), prices(spark, []))
    assert spark_rows(growth) == [(1, None)]


def test_statement_results_add_up(spark, small):
    """Over all years, the results of a book are its last closing value plus all it received minus all it paid."""
    rows = holdings.run_investment_statement_year(spark, small).toPandas()
    for _, book in rows.groupby("book_id"):
        book = book.sort_values("year")
        if book["sales"].notna().all():
            paid = book["sales"].sum() + book["dividends"].sum() - book["purchases"].sum()
            assert book["result"].sum() == book["closing_value"].iloc[-1] + paid


def test_growth_of_known_series():
    def growth(*payments):
        return holdings.growth_factor(np.array([p[0] for p in payments]), np.array([p[1] for p in payments], float))

    assert growth((0, -100), (365, 107)) == pytest.approx(1.07, abs=1e-12)
    assert growth((0, -100), (730, 121)) == pytest.approx(1.1, abs=1e-12)
    # Two factors fit, 1.1 and 1.4; the one nearer 1 counts.
    assert growth((0, -100), (365, 250), (730, -154)) == pytest.approx(1.1, abs=1e-9)
    # Factors 0.5, 2 and 3, of which 0.5 is nearest 1.
    assert growth((0, 2), (365, -11), (730, 17), (1095, -6)) == pytest.approx(0.5, abs=1e-9)
    # The sum only touches zero at 1.
    assert growth((0, -100), (365, 200), (730, -100)) == pytest.approx(1, abs=1e-6)
    assert growth((0, -100), (365, 0)) is None
    assert growth((0, -100), (10, 1000)) is None
    assert growth((0, 0)) == 1


@pytest.mark.parametrize("seed", range(30))
def test_growth_equals_a_fine_search(seed):
    rng = np.random.default_rng(seed)
    days = np.sort(rng.choice(5000, 60, replace=False))
    amounts = rng.integers(-500, 500, 60).astype(float)
    amounts[0] = -1000
    got = holdings.growth_factor(days, amounts)
    grid = np.linspace(np.log(0.001), np.log(1000), 400_001)
    sums = np.zeros(len(grid))
    for d, a in zip(days, amounts, strict=True):
        sums += a * np.exp(-grid * (d - days.mean()) / 365)
    found = np.exp(grid[:-1][np.sign(sums[:-1]) != np.sign(sums[1:])])
    if len(found):
        assert got == pytest.approx(found[np.abs(found - 1).argmin()], rel=1e-4)
    else:
        assert got is None


def test_growth_of_a_busy_book_needs_little_memory():
    """Payments that change their sign daily take memory in proportion to their number, not to its square."""
    days = np.arange(1000)
    amounts = np.where(days % 2 == 0, -100.0, 100 * 1.07 ** (1 / 365))
    tracemalloc.start()
    try:
        growth = holdings.growth_factor(days, amounts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert growth == pytest.approx(1.07, abs=1e-9)
    assert peak < 2_000_000


def test_growth_is_open_when_a_payment_is_unknown():
    assert holdings.growth_factor(np.array([0, 10, 20]), np.array([-100.0, np.nan, 120.0])) is None


def test_money_return_of_lots_dividends_and_holdings(spark):
    lots = [(1, 7, 10, "2020-01-01", "10.00", "0.00", "2021-12-31", "12.00", "1.00"),
            (1, 7, 10, "2020-01-01", "10.00", "0.00", None, None, None),
            (2, 7, 1, "2030-01-01", "10.00", "0.00", None, None, None)]
    quotes, paid = prices(spark, [(7, "2021-12-01", "11.00")]), dividends(spark, [(7, "2021-12-30", "0.05")])
    out = holdings.portfolio_money_return(trades(spark, lots), paid, quotes, today="2021-12-31").collect()
    # 200 paid in; 20 x 0.05 after 729 days, 119 and 110 after 730.
    assert [r.book_id for r in out] == [1]
    growth = out[0].growth
    assert growth ** (-729 / 365) + 229 * growth ** (-730 / 365) == pytest.approx(200, abs=1e-9)
