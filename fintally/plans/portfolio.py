"""Portfolio valuation per book: cash plus open stock positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fintally.plans.cashflow import cash_position
from fintally.plans.prices import current_prices
from fintally.session import new_run_dir
from fintally.sinks.store import read_snapshot, write_snapshot
from fintally.sources.tables import Tables


def open_positions(trades: DataFrame, instruments: DataFrame, prices: DataFrame) -> DataFrame:
    """Unsold quantity per book and stock valued at the price of the latest quoted day.

    The day is the largest price date of the whole price table, one day for all
    books; stocks not quoted that day drop out.
    """
    cur = current_prices(prices)
    last_day = prices.select(F.max("price_date")).scalar()
    quoted = cur.filter(F.col("price_date") == last_day).select("stock_id", "price")
    held = (trades.filter(F.col("sell_date").isNull())
            .groupBy("book_id", "stock_id")
            .agg(F.sum("quantity").cast("bigint").alias("quantity")))
    return (held.join(instruments.select("stock_id", "ticker"), "stock_id", "inner")
            .join(quoted, "stock_id", "inner")
            .select("book_id", "stock_id", "ticker", "quantity", "price",
                    (F.col("quantity") * F.col("price")).cast("decimal(22,2)").alias("value")))


def portfolio(cash: DataFrame, positions: DataFrame) -> DataFrame:
    """Distinct union of cash rows and positions as ``(book_id, asset, value)`` in whole units."""
    stocks = positions.select("book_id", F.col("ticker").alias("asset"),
                              F.round("value", 0).cast("bigint").alias("value"))
    return cash.select("book_id", "asset", "value").unionByName(stocks).distinct()


def portfolio_valuation(t: Tables) -> DataFrame:
    return portfolio(cash_position(t.cash_entries, t.balance_anchors),
                     open_positions(t.share_trades, t.instruments, t.daily_prices))


def run_open_positions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return open_positions(t.share_trades, t.instruments, t.daily_prices)


def run_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio_valuation(Tables(spark, folder))


def run_portfolio_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Value every book and replace the stored portfolio table with the result."""
    root = new_run_dir(spark, "portfolio_valuation") + "/portfolio"
    write_snapshot(portfolio_valuation(Tables(spark, folder)), root)
    return read_snapshot(spark, root)


OPEN_POSITIONS_SQL = """
WITH cur AS (
  SELECT stock_id, price_date, max(price) AS price FROM daily_prices p
  WHERE price_date IS NOT NULL
    AND loaded_at = (SELECT max(x.loaded_at) FROM daily_prices x
                     WHERE x.stock_id = p.stock_id AND x.price_date = p.price_date)
  GROUP BY 1, 2),
held AS (SELECT book_id, stock_id, sum(quantity)::BIGINT AS quantity FROM share_trades
         WHERE sell_date IS NULL GROUP BY 1, 2)
SELECT h.book_id, h.stock_id, i.ticker, h.quantity, c.price,
       (h.quantity * c.price)::DECIMAL(22,2) AS value
FROM held h JOIN instruments i ON i.stock_id = h.stock_id
JOIN cur c ON c.stock_id = h.stock_id AND c.price_date = (SELECT max(price_date) FROM cur)
"""


def _portfolio_sql() -> str:
    from fintally.plans.cashflow import CASH_POSITION_SQL
    return f"""
SELECT DISTINCT * FROM (
  SELECT book_id, asset, value FROM ({CASH_POSITION_SQL})
  UNION ALL
  SELECT book_id, ticker, CAST(round(value) AS BIGINT) FROM ({OPEN_POSITIONS_SQL}))
"""


PORTFOLIO_SQL = _portfolio_sql()
