"""The valuation signal on history: what it said at each year end, and what followed.

Every past year end is a vantage day. Prices, reports and dividends are repeated for
each vantage day that already knew them, and the stock and ticker keys carry the
vantage year, so that the analysis and the signal run for all years at once in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fintally.functions.numbers import rounded_quotient
from fintally.plans.fx import daily_rates
from fintally.plans.prices import adjusted_days, price_days
from fintally.plans.signals import valuation_signal
from fintally.plans.stocks import analysis_of, report_periods
from fintally.sources.tables import Tables

BACKTEST_COLUMNS = "year int, ticker string, signal_day date, ratio decimal(18,2), next_year_return decimal(18,2)"


def _in_vantage(key: str) -> Column:
    """``key`` of one vantage year; NULL stays NULL."""
    return F.when(F.col(key).isNotNull(), F.struct("year", F.col(key).alias("key")))


def next_year_returns(days: DataFrame, dividends: DataFrame, signal_day: Column) -> DataFrame:
    """Return of each ticker from the year's signal day to its last quote of the next year, dividends included.

    ``days`` are split-adjusted over all data; ``signal_day`` is that of the year of ``b_date``.
    """
    quoted = (days.withColumn("year", F.year("b_date")).groupBy("stock_id", "ticker", "year")
              .agg(F.max(F.when(F.col("b_date") == signal_day, F.col("price"))).alias("start"),
                   F.max_by("price", "b_date").alias("end")))
    paid = (dividends.distinct().groupBy("stock_id", (F.year("record_day") - 1).alias("year"))
            .agg(F.sum("net_amount").alias("paid")))
    later = quoted.select("stock_id", (F.col("year") - 1).alias("year"), "end")
    gain = F.col("end") + F.coalesce("paid", F.lit(0)) - F.col("start")
    return (quoted.filter(F.col("start").isNotNull()).drop("end")
            .join(later, ["stock_id", "year"], "left").join(paid, ["stock_id", "year"], "left")
            .groupBy("ticker", "year")
            .agg(F.min_by(rounded_quotient(gain, F.col("start"), 2), "stock_id").alias("next_year_return")))


def valuation_signal_backtest(prices: DataFrame, instruments: DataFrame, splits: DataFrame, reports: DataFrame,
                              dividends: DataFrame, fx_feed: DataFrame) -> DataFrame:
    """Each year end's signal as it stood then, beside the stock's return in the following year.

    A vantage day knows prices, reports and dividends dated up to it and splits before
    it. Every year with a quote counts, except the last.
    """
    last_days = {row["year"]: row["day"] for row in
                 prices.filter(F.col("price_date").isNotNull()).groupBy(F.year("price_date").alias("year"))
                 .agg(F.max("price_date").alias("day")).collect()}  # one row for each calendar year
    years = sorted(last_days)[:-1]
    if not years:
        return prices.sparkSession.createDataFrame([], BACKTEST_COLUMNS)

    def known(rows: DataFrame, day: str) -> DataFrame:
        later = F.filter(F.array(*[F.lit(y) for y in years]), lambda year: year >= F.year(day))
        return rows.select("*", F.explode(later).alias("year"))

    def keyed(rows: DataFrame) -> DataFrame:
        keys = {name: _in_vantage(name) for name in ("stock_id", "ticker") if name in rows.columns}
        return rows.withColumns(keys).drop("year")

    def signal_day(year: Column) -> Column:
        return F.try_element_at(F.create_map(*[F.lit(x) for y in years for x in (y, last_days[y])]), year)

    current = price_days(prices)
    year_end = F.make_date("year", F.lit(12), F.lit(31))
    days = keyed(adjusted_days(known(current, "b_date"), instruments, splits, before=year_end))
    vantage = F.col("stock_id.year")
    analysis = analysis_of(days, keyed(known(report_periods(reports), "report_date")),
                           keyed(known(dividends, "record_day")), daily_rates(fx_feed),
                           today=F.make_date(vantage, F.lit(12), F.lit(31)))
    signals = valuation_signal(analysis, last_day=signal_day(vantage)).select(
        "ticker.year", F.col("ticker.key").alias("ticker"), "ratio")
    returns = next_year_returns(adjusted_days(current, instruments, splits), dividends, signal_day(F.year("b_date")))
    return (signals.join(returns, ["year", "ticker"], "left")
            .select("year", "ticker", signal_day(F.col("year")).alias("signal_day"), "ratio", "next_year_return"))


def run_valuation_signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return valuation_signal_backtest(t.daily_prices, t.instruments, t.share_splits, t.period_reports,
                                     t.dividend_payments, t.fx_feed)
