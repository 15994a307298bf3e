"""Daily closing prices: current quotes and split adjustment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fintally.operators.latest import latest_per_key
from fintally.sources.tables import Tables


def current_prices(prices: DataFrame) -> DataFrame:
    """One price per stock and day: the latest loaded quote, the higher price on a tie."""
    dated = prices.filter(F.col("price_date").isNotNull())
    return latest_per_key(dated, ["stock_id", "price_date"], ["loaded_at", "price"])


def split_factors(splits: DataFrame) -> DataFrame:
    """Per ticker, its distinct splits as an array of (last_unsplit_date, factor)."""
    return (splits.distinct().groupBy("ticker")
            .agg(F.collect_list(F.struct("last_unsplit_date", "factor")).alias("_splits")))


def adjusted_days(days: DataFrame, instruments: DataFrame, splits: DataFrame, before: Column | None = None) -> DataFrame:
    """``days`` (stock_id, b_date, price) with ticker, shares, currency and the price divided by later splits.

    ``raw_price`` keeps the price as quoted. A price dated on or before a split's
    ``last_unsplit_date`` is divided by the split's factor (by the product of factors
    when several qualify) and rounded half away from zero to 2 decimals. Splits dated
    on or after ``before`` are not known yet. A ticker has only a handful of splits, so
    they travel as one small array per ticker instead of being joined row by row.
    """
    attrs = instruments.select("stock_id", "ticker", "shares", "report_currency")
    joined = (days.withColumnRenamed("price", "raw_price").join(attrs, "stock_id", "left")
              .join(split_factors(splits), "ticker", "left"))

    def applies(split: Column) -> Column:
        later = split["last_unsplit_date"] >= F.col("b_date")
        return later if before is None else later & (split["last_unsplit_date"] < before)

    later = F.filter(F.coalesce(F.col("_splits"), F.array()), applies)
    factor = F.aggregate(later, F.lit(1).cast("decimal(38,12)"),
                         lambda acc, s: (acc * s["factor"]).cast("decimal(38,12)"))
    adjusted = F.when(F.size(later) == 0, F.col("raw_price")).otherwise(
        F.round(F.col("raw_price") / factor, 2)).cast("decimal(10,2)")
    return joined.withColumn("price", adjusted).drop("_splits")


def price_days(prices: DataFrame) -> DataFrame:
    """Current prices as (stock_id, b_date, price)."""
    return current_prices(prices).select("stock_id", F.col("price_date").alias("b_date"), "price")


def split_adjusted_prices(prices: DataFrame, instruments: DataFrame,
                          splits: DataFrame) -> DataFrame:
    """Current prices with ticker, shares and currency, divided by later splits."""
    return adjusted_days(price_days(prices), instruments, splits).select(
        "stock_id", "b_date", "price", "ticker", "shares", "report_currency")


def run_current_prices(spark: SparkSession, folder: str) -> DataFrame:
    return current_prices(Tables(spark, folder).daily_prices)


def run_split_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return split_adjusted_prices(t.daily_prices, t.instruments, t.share_splits)


CURRENT_PRICES_SQL = """
SELECT stock_id, price_date, max(price) AS price, loaded_at
FROM daily_prices p
WHERE price_date IS NOT NULL
  AND loaded_at = (SELECT max(x.loaded_at) FROM daily_prices x
                   WHERE x.stock_id = p.stock_id AND x.price_date = p.price_date)
GROUP BY stock_id, price_date, loaded_at
"""

# Split adjustment in exact integer arithmetic: price in cents times 10^4 per
# split over the product of the factors in units of 10^-4, rounded half up.
SPLIT_FACTORS_SQL = """
s AS (SELECT DISTINCT * FROM share_splits),
f AS (SELECT c.stock_id, c.b_date,
        list_reduce(list(CAST(round(s.factor * 10000) AS HUGEINT)), lambda a, b: a * b) AS den,
        list_reduce(list(CAST(10000 AS HUGEINT)), lambda a, b: a * b) AS scale
      FROM cur c JOIN instruments i ON i.stock_id = c.stock_id
      JOIN s ON s.ticker = i.ticker AND s.last_unsplit_date >= c.b_date
      GROUP BY 1, 2)
"""

SPLIT_ADJUSTED_PRICE_EXPR = """CASE WHEN f.den IS NULL THEN c.price
       ELSE ((2 * CAST(c.price * 100 AS HUGEINT) * f.scale + f.den) // (2 * f.den)) / 100
  END::DECIMAL(10,2)"""

SPLIT_ADJUSTED_PRICES_SQL = f"""
WITH cur0 AS ({CURRENT_PRICES_SQL}),
cur AS (SELECT stock_id, price_date AS b_date, price FROM cur0),
{SPLIT_FACTORS_SQL}
SELECT c.stock_id, c.b_date, {SPLIT_ADJUSTED_PRICE_EXPR} AS price,
  i.ticker, i.shares, i.report_currency
FROM cur c LEFT JOIN instruments i ON i.stock_id = c.stock_id
LEFT JOIN f ON f.stock_id = c.stock_id AND f.b_date = c.b_date
"""
