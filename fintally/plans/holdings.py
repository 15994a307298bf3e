"""What books held, earned and were worth over time.

A book's lots of one stock are first reduced to their daily changes and then to
runs: spans of days over which the quantity held stays the same. Month ends, year
ends and dividend days are looked up within the runs, so no lot is paired with every
day or dividend, and the lots of a busy book or stock are added up before they are
shuffled. Windows run per book and stock over at most one row per calendar day.

A lot is held from its buy date up to the day before its sell date.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fintally import DEFAULT_TODAY
from fintally.operators.asof import latest_on
from fintally.plans.cashflow import MONTHLY_BALANCE_SQL, balance_month
from fintally.plans.prices import SPLIT_ADJUSTED_PRICES_SQL, split_adjusted_prices
from fintally.session import ship_by_value
from fintally.sources.tables import Tables

MONEY = "decimal(22,2)"
# Yearly growth factors that a money-weighted return can have.
LEAST_GROWTH, MOST_GROWTH = 0.001, 1000.0
# On spans of rates that change no payment by more than e ** REACH either way,
# polynomials of DEGREE are exact to the last digits.
REACH, DEGREE = 1.0, 18
HALVINGS = 55
TOUCHING = 1e-13


def _date(day) -> Column:
    return F.lit(dt.date.fromisoformat(str(day)))


def _stacked(*rows: dict[str, Column]) -> Column:
    """Several rows for each row, with the same columns."""
    return F.inline(F.array(*[F.struct(*[value.alias(name) for name, value in row.items()]) for row in rows]))


def held_runs(trades: DataFrame) -> DataFrame:
    """Spans over which a book holds the same quantity of a stock: from_day up to the day before to_day.

    ``to_day`` is NULL while the lots are held. A lot sold on or before its buy date is never held.
    """
    kept = trades.filter(F.col("sell_date").isNull() | (F.col("sell_date") > F.col("buy_date")))
    quantity = F.col("quantity").cast("bigint")
    changes = kept.select("book_id", "stock_id", _stacked(
        {"from_day": F.col("buy_date"), "quantity": quantity, "lots": F.lit(1)},
        {"from_day": F.col("sell_date"), "quantity": -quantity, "lots": F.lit(-1)}))
    daily = (changes.filter(F.col("from_day").isNotNull()).groupBy("book_id", "stock_id", "from_day")
             .agg(F.sum("quantity").alias("quantity"), F.sum("lots").alias("lots")))
    days = Window.partitionBy("book_id", "stock_id").orderBy("from_day")
    upto = days.rowsBetween(Window.unboundedPreceding, 0)
    return (daily.select("book_id", "stock_id", "from_day", F.lead("from_day").over(days).alias("to_day"),
                         F.sum("quantity").over(upto).alias("quantity"), F.sum("lots").over(upto).alias("lots"))
            .filter(F.col("lots") > 0).drop("lots"))


def _in_run(day: Column) -> Column:
    return (day >= F.col("from_day")) & F.coalesce(day < F.col("to_day"), F.lit(True))


def positions_on(runs: DataFrame, days: Column, prices: DataFrame) -> DataFrame:
    """Value of each book's holdings on those of ``days`` (an array of dates) on which it holds any.

    ``prices`` are split-adjusted; a stock counts at its latest price on or before the
    day, and a stock without one adds nothing.
    """
    held = runs.select("book_id", "stock_id", "quantity", F.explode(F.filter(days, _in_run)).alias("day"))
    quotes = latest_on(held, prices.select("stock_id", F.col("b_date").alias("day"), "price"), "stock_id", "day", "price")
    return (held.groupBy("book_id", "stock_id", "day").agg(F.sum("quantity").alias("quantity"))
            .join(quotes, ["stock_id", "day"])
            .groupBy("book_id", "day")
            .agg(F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).cast(MONEY).alias("positions")))


def net_worth_month(balances: DataFrame, trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Cash, holdings at the month's last known prices, and their sum, per month of ``balances``.

    ``balances`` are rows of ``balance_month``; months after the last quote or trade
    keep the last known prices and quantities.
    """
    month_end = F.last_day(F.make_date("year", "month", F.lit(1)))
    # One list per book, of one entry per month, serves the lookup of holdings and the result.
    books = balances.groupBy("book_id").agg(F.collect_list(
        F.struct(month_end.alias("day"), "year", "month", F.col("balance_eop").alias("cash"))).alias("months"))
    runs = held_runs(trades).join(books, "book_id")
    positions = positions_on(runs, F.col("months.day"), prices)
    worth = F.coalesce("positions", F.lit(0).cast(MONEY))
    return (books.select("book_id", F.inline("months")).join(positions, ["book_id", "day"], "left")
            .select("book_id", "year", "month", "cash", worth.alias("positions"),
                    (F.col("cash") + worth).cast(MONEY).alias("net_worth")))


def dividend_receipts(trades: DataFrame, dividends: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Net dividends up to ``today`` on the holdings of each book: book_id, stock_id, record_day, amount.

    Identical dividend rows count once; different rows for one stock and day all count.
    """
    paid = (dividends.filter(F.col("record_day") <= _date(today)).distinct()
            .groupBy("stock_id", "record_day").agg(F.sum("net_amount").alias("net"))
            .groupBy("stock_id").agg(F.collect_list(F.struct("record_day", "net")).alias("paid")))
    return (held_runs(trades).join(paid, "stock_id")
            .select("book_id", "stock_id", "quantity",
                    F.inline(F.filter("paid", lambda dividend: _in_run(dividend["record_day"]))))
            .select("book_id", "stock_id", "record_day", (F.col("quantity") * F.col("net")).cast(MONEY).alias("amount")))


def dividend_income_year(trades: DataFrame, dividends: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Net dividends received per book and year of the record day; years without any have no row."""
    return (dividend_receipts(trades, dividends, today)
            .groupBy("book_id", F.year("record_day").alias("year"))
            .agg(F.sum("amount").cast(MONEY).alias("dividends_net")))


def _known_lots(trades: DataFrame, today) -> DataFrame:
    """Lots as they stood on ``today``, with their purchase cost and sale proceeds."""
    sold = F.col("sell_date") <= _date(today)
    proceeds = F.col("quantity") * F.col("sell_price") - F.coalesce("sell_charge", F.lit(0))
    return (trades.filter(F.col("buy_date") <= _date(today))
            .select("book_id", "stock_id", "quantity", "buy_date", F.when(sold, F.col("sell_date")).alias("sell_date"),
                    (F.col("quantity") * F.col("buy_price") + F.col("buy_charge")).cast(MONEY).alias("cost"),
                    F.when(sold, proceeds).cast(MONEY).alias("proceeds")))


def investment_statement_year(trades: DataFrame, dividends: DataFrame, prices: DataFrame,
                              today=DEFAULT_TODAY) -> DataFrame:
    """Opening value, purchases, sales, dividends, closing value and results per book and year.

    A year has a row if the book held, bought or sold a lot in it. The closing value is
    that of 31 December, or of ``today`` in today's year, and opens the next year. A sale
    without a price leaves the year's sales, realised gain and result NULL.
    """
    lots, end = _known_lots(trades, today), _date(today)
    runs = held_runs(lots)
    last_held = F.coalesce(F.date_sub("to_day", 1), end)
    year_ends = F.transform(F.sequence(F.year("from_day"), F.year(last_held)),
                            lambda year: F.least(F.make_date(year, F.lit(12), F.lit(31)), end))
    values = positions_on(runs, year_ends, prices)
    year, none = F.year("day"), F.lit(None).cast(MONEY)
    traded = lots.select("book_id", _stacked(
        {"year": F.year("buy_date"), "purchases": F.col("cost"), "sales": none, "sold_cost": none, "unpriced": F.lit(0)},
        {"year": F.year("sell_date"), "purchases": none, "sales": F.col("proceeds"), "sold_cost": F.col("cost"),
         "unpriced": F.col("proceeds").isNull().cast("int")})).filter(F.col("year").isNotNull())
    carried = values.select("book_id", _stacked(
        {"year": year, "opening_value": none, "closing_value": F.col("positions")},
        {"year": year + 1, "opening_value": F.col("positions"), "closing_value": none})).filter(F.col("year") <= F.year(end))
    income = dividend_income_year(lots, dividends, today).withColumnRenamed("dividends_net", "dividends")
    rows = traded.unionByName(carried, True).unionByName(income, True)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(MONEY).alias(name)

    names = ["opening_value", "purchases", "sales", "dividends", "closing_value", "sold_cost"]
    sums = rows.groupBy("book_id", "year").agg(*[total(n) for n in names], F.sum("unpriced").alias("unpriced"))
    priced = F.coalesce("unpriced", F.lit(0)) == 0
    result = (F.col("closing_value") + F.col("sales") + F.col("dividends") - F.col("purchases") - F.col("opening_value"))
    return sums.select("book_id", "year", "opening_value", "purchases", F.when(priced, F.col("sales")).alias("sales"),
                       "dividends", "closing_value",
                       F.when(priced, F.col("sales") - F.col("sold_cost")).cast(MONEY).alias("realised_gain"),
                       F.when(priced, result).cast(MONEY).alias("result"))


def _zeros_within(years: np.ndarray, amounts: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Where the payments, discounted at rates from -1 to 1, sum to 0, with at most one crossing between two parts."""
    def terms(rates: np.ndarray) -> np.ndarray:
        return amounts * np.exp(np.multiply.outer(rates, -years))

    edges = np.unique(np.concatenate([[-1.0], parts[np.abs(parts) < 1], [1.0]]))
    at_edges = terms(edges)
    at = at_edges.sum(axis=1)
    at[np.abs(at) <= TOUCHING * np.abs(at_edges).sum(axis=1)] = 0
    crossed = np.flatnonzero(at[:-1] * at[1:] < 0)
    low, high, rising = edges[crossed], edges[crossed + 1], at[crossed + 1] > 0
    for _ in range(HALVINGS if len(crossed) else 0):
        middle = (low + high) / 2
        beyond = (terms(middle).sum(axis=1) > 0) == rising
        low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)
    return np.concatenate([edges[at == 0], (low + high) / 2])


def growth_factor(days: np.ndarray, amounts: np.ndarray) -> float | None:
    """The yearly factor at which discounted payments sum to 0, the one nearest 1 if there are several.

    The logarithmic rates are cut into spans so short that the sum is a polynomial of
    ``DEGREE`` on each, to the last digits. Most polynomials stay clear of 0; the others
    are parted at their turning points, between which the sum crosses 0 at most once.
    The number of spans depends on the years covered, not on the number of payments.
    """
    kept = amounts != 0
    years, amounts = days[kept] / 365.0, amounts[kept]
    if not len(amounts):
        return 1.0
    if not (amounts.min() < 0 < amounts.max()):
        return None
    years, amounts = years - (years.min() + years.max()) / 2, amounts / np.abs(amounts).max()
    least, most = np.log([LEAST_GROWTH, MOST_GROWTH])
    spans = max(1, int(np.ceil((most - least) * np.abs(years).max() / (2 * REACH))))
    half = (most - least) / (2 * spans)
    middles = least + half * (2 * np.arange(spans) + 1)
    powers = np.multiply.outer(middles, -years)
    weighted = amounts * np.exp(powers - powers.max(axis=1, keepdims=True))
    points = chebyshev.chebpts1(DEGREE + 1)
    fit = chebyshev.chebvander(points, DEGREE) * 2 / len(points)
    fit[:, 0] /= 2
    # A positive factor for each span, which moves no zero, keeps one large payment from bending the polynomial.
    sizes = np.abs(weighted).sum(axis=1)
    level = np.exp(half * np.multiply.outer(np.abs(weighted) @ years / sizes, points))
    polynomials = (weighted @ np.exp(np.multiply.outer(-half * years, points)) * level) @ fit
    distance = np.abs(polynomials[:, 0]) - np.abs(polynomials[:, 1:]).sum(axis=1)
    near = distance <= TOUCHING * np.exp(2 * REACH) * sizes
    zeros = []
    for span in np.flatnonzero(near):
        slope = chebyshev.chebder(polynomials[span])
        turns = np.zeros(0)
        if np.abs(slope[0]) <= np.abs(slope[1:]).sum():
            turns = chebyshev.chebroots(chebyshev.chebtrim(slope, 1e-15 * np.abs(slope).max())).real
        zeros.append(middles[span] + half * _zeros_within(half * years, weighted[span], turns))
    factors = np.exp(np.concatenate(zeros)) if zeros else np.zeros(0)
    return float(factors[np.abs(factors - 1).argmin()]) if len(factors) else None


def _book_growth(payments: pd.DataFrame) -> pd.DataFrame:
    payments = payments.sort_values("day")
    days = pd.to_datetime(payments["day"]).to_numpy().astype("datetime64[D]").astype(np.int64)
    growth = None
    if not payments["unpriced"].any():
        growth = growth_factor(days - days[0], payments["amount"].to_numpy(dtype=np.float64))
    return pd.DataFrame({"book_id": payments["book_id"].iloc[:1], "growth": pd.Series([growth], dtype="float64",
                                                                                     index=payments.index[:1])})


def portfolio_payments(trades: DataFrame, dividends: DataFrame, prices: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """What each book's portfolio paid out (positive) and took in per day, with today's holdings as a last payment."""
    lots, end = _known_lots(trades, today), _date(today)
    traded = lots.select("book_id", _stacked(
        {"day": F.col("buy_date"), "amount": (-F.col("cost")).cast(MONEY), "unpriced": F.lit(False)},
        {"day": F.col("sell_date"), "amount": F.col("proceeds"), "unpriced": F.col("proceeds").isNull()}))
    received = dividend_receipts(lots, dividends, today).select("book_id", F.col("record_day").alias("day"), "amount")
    held = positions_on(held_runs(lots), F.array(end), prices).withColumnRenamed("positions", "amount")
    return (traded.filter(F.col("day").isNotNull()).unionByName(received, True).unionByName(held, True)
            .groupBy("book_id", "day")
            .agg(F.sum("amount").cast("double").alias("amount"), F.coalesce(F.max("unpriced"), F.lit(False)).alias("unpriced")))


def portfolio_money_return(trades: DataFrame, dividends: DataFrame, prices: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Money-weighted yearly growth of each book's portfolio: 1.07 means 7 percent a year.

    NULL when no factor from 0.001 to 1000 fits or a sale lacks its price. A book has at
    most one payment per calendar day, so its series fits into one task.
    """
    ship_by_value(__name__)
    payments = portfolio_payments(trades, dividends, prices, today)
    return payments.groupBy("book_id").applyInPandas(_book_growth, "book_id bigint, growth double")


# Runners over a folder of stored tables.

def _adjusted(t: Tables) -> DataFrame:
    return split_adjusted_prices(t.daily_prices, t.instruments, t.share_splits)


def run_net_worth_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return net_worth_month(balance_month(t.cash_entries, t.balance_anchors), t.share_trades, _adjusted(t))


def run_dividend_income_year(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dividend_income_year(t.share_trades, t.dividend_payments)


def run_investment_statement_year(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return investment_statement_year(t.share_trades, t.dividend_payments, _adjusted(t))


def run_portfolio_money_return(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return portfolio_money_return(t.share_trades, t.dividend_payments, _adjusted(t))


# The same results stated in SQL (DuckDB dialect), with every lot paired with every day and dividend.

NET_WORTH_MONTH_SQL = f"""
WITH b AS ({MONTHLY_BALANCE_SQL}), p AS ({SPLIT_ADJUSTED_PRICES_SQL}),
e AS (SELECT *, last_day(make_date(year, month, 1)) AS day FROM b),
q AS (SELECT e.book_id, e.day, l.quantity,
        (SELECT p.price FROM p WHERE p.stock_id = l.stock_id AND p.b_date <= e.day ORDER BY p.b_date DESC LIMIT 1) AS price
      FROM e JOIN share_trades l ON l.book_id = e.book_id AND l.buy_date <= e.day
        AND (l.sell_date IS NULL OR l.sell_date > e.day)),
s AS (SELECT book_id, day, sum(quantity * price) AS positions FROM q GROUP BY 1, 2)
SELECT e.book_id, e.year, e.month, e.balance_eop AS cash, coalesce(s.positions, 0)::DECIMAL(22,2) AS positions,
  (e.balance_eop + coalesce(s.positions, 0))::DECIMAL(22,2) AS net_worth
FROM e LEFT JOIN s ON s.book_id = e.book_id AND s.day = e.day
"""

DIVIDEND_INCOME_YEAR_SQL = f"""
SELECT l.book_id, CAST(year(d.record_day) AS INTEGER) AS year, sum(d.net_amount * l.quantity)::DECIMAL(22,2) AS dividends_net
FROM (SELECT DISTINCT * FROM dividend_payments) d JOIN share_trades l ON l.stock_id = d.stock_id
  AND l.buy_date <= d.record_day AND (l.sell_date IS NULL OR l.sell_date > d.record_day)
WHERE d.record_day <= DATE '{DEFAULT_TODAY}' GROUP BY 1, 2
"""

INVESTMENT_STATEMENT_YEAR_SQL = f"""
WITH p AS ({SPLIT_ADJUSTED_PRICES_SQL}), d AS ({DIVIDEND_INCOME_YEAR_SQL}),
l AS (SELECT * REPLACE (CASE WHEN sell_date <= DATE '{DEFAULT_TODAY}' THEN sell_date END AS sell_date)
      FROM share_trades WHERE buy_date <= DATE '{DEFAULT_TODAY}'),
y AS (SELECT DISTINCT l.book_id, CAST(t.y AS INTEGER) AS year, least(make_date(t.y, 12, 31), DATE '{DEFAULT_TODAY}') AS day
      FROM l, range(1990, {DEFAULT_TODAY[:4]} + 1) t(y)
      WHERE t.y >= year(l.buy_date) AND t.y <= year(coalesce(l.sell_date, DATE '{DEFAULT_TODAY}'))),
c AS (SELECT y.book_id, y.year, coalesce((SELECT sum(l.quantity * (SELECT p.price FROM p WHERE p.stock_id = l.stock_id
          AND p.b_date <= y.day ORDER BY p.b_date DESC LIMIT 1)) FROM l WHERE l.book_id = y.book_id
          AND l.buy_date <= y.day AND (l.sell_date IS NULL OR l.sell_date > y.day)), 0) AS closing_value
      FROM y),
t AS (SELECT y.book_id, y.year,
        coalesce((SELECT sum(quantity * buy_price + buy_charge) FROM l WHERE l.book_id = y.book_id AND year(buy_date) = y.year), 0) AS purchases,
        coalesce((SELECT sum(quantity * sell_price - coalesce(sell_charge, 0)) FROM l
                  WHERE l.book_id = y.book_id AND year(sell_date) = y.year), 0) AS sales,
        coalesce((SELECT sum(quantity * buy_price + buy_charge) FROM l WHERE l.book_id = y.book_id AND year(sell_date) = y.year), 0) AS sold_cost,
        EXISTS (SELECT 1 FROM l WHERE l.book_id = y.book_id AND year(sell_date) = y.year AND sell_price IS NULL) AS unpriced
      FROM y),
a AS (SELECT t.*, c.closing_value, coalesce(d.dividends_net, 0) AS dividends, coalesce(o.closing_value, 0) AS opening_value
      FROM t JOIN c ON c.book_id = t.book_id AND c.year = t.year
      LEFT JOIN c o ON o.book_id = t.book_id AND o.year = t.year - 1
      LEFT JOIN d ON d.book_id = t.book_id AND d.year = t.year)
SELECT book_id, year, opening_value::DECIMAL(22,2) AS opening_value, purchases::DECIMAL(22,2) AS purchases,
  CASE WHEN NOT unpriced THEN sales END::DECIMAL(22,2) AS sales, dividends::DECIMAL(22,2) AS dividends,
  closing_value::DECIMAL(22,2) AS closing_value, CASE WHEN NOT unpriced THEN sales - sold_cost END::DECIMAL(22,2) AS realised_gain,
  CASE WHEN NOT unpriced THEN closing_value + sales + dividends - purchases - opening_value END::DECIMAL(22,2) AS result
FROM a
"""
