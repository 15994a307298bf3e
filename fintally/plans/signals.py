"""Valuation signals from the daily analysis table.

The valuation score of a stock on a day is ``ln(dy / (pe * pb))``: high when the
stock is cheap relative to its dividend. Each ticker's history defines a buy
level (the lowest score seen on days whose later yearly return stayed modest)
and a sell level (the highest score seen on days that still returned
something); the latest score is placed between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fintally.functions.numbers import safe_div, truncate2
from fintally.plans.stocks import run_stock_analysis
from fintally.sources.tables import Tables


def valuation_score(analysis: DataFrame) -> F.Column:
    """``ln(dy / (pe * pb))`` from the stored decimals; NULL unless the quotient is above 0."""
    quotient = safe_div(F.col("dy"), F.col("pe") * F.col("pb"))
    return F.when(quotient > 0, F.ln(quotient.cast("double")))


def valuation_bands(analysis: DataFrame, buy_max: float = 0.2, sell_min: float = 0.0) -> DataFrame:
    """Per ticker: lowest score on days with yearly return <= ``buy_max`` and highest on days >= ``sell_min``."""
    scored = (analysis.filter(F.col("ticker").isNotNull())
              .withColumn("score", valuation_score(analysis)))
    pa = F.col("change_percent_pa")
    return (scored.groupBy("ticker")
            .agg(F.min(F.when(pa <= F.lit(buy_max), F.col("score"))).alias("buy_when_under"),
                 F.max(F.when(pa >= F.lit(sell_min), F.col("score"))).alias("sell_when_over"),
                 F.count("score").alias("_scored"))
            .filter(F.col("_scored") > 0)
            .drop("_scored"))


def valuation_signal(analysis: DataFrame, last_day=None, buy_max: float = 0.2,
                     sell_min: float = 0.0) -> DataFrame:
    """Score on the latest analysis day between the ticker's levels: 1 is buy, -1 is sell.

    The levels, the latest score and whether the ticker is quoted on the latest
    day come from one aggregation over the analysis. All three values are
    truncated toward zero to 2 decimals first; the ratio is
    ``2 * (buy - current) / (sell - buy) + 1``, not clamped. ``last_day`` is the
    latest analysis day (computed from ``analysis`` when not given).
    """
    if last_day is None:
        last_day = analysis.select(F.max("b_date")).scalar()
    score, pa = valuation_score(analysis), F.col("change_percent_pa")
    on_last = F.col("b_date") == last_day
    levels = (analysis.filter(F.col("ticker").isNotNull())
              .groupBy("ticker")
              .agg(F.min(F.when(pa <= F.lit(buy_max), score)).alias("buy_when_under"),
                   F.max(F.when(pa >= F.lit(sell_min), score)).alias("sell_when_over"),
                   F.max(F.when(on_last, score)).alias("_current"),
                   F.max(on_last).alias("_on_last")))
    kept = levels.filter(F.col("_on_last") & F.col("buy_when_under").isNotNull()
                         & F.col("sell_when_over").isNotNull())
    joined = kept.select(
        "ticker", truncate2(F.col("buy_when_under")).alias("buy_when_under"),
        truncate2(F.col("_current")).alias("current"),
        truncate2(F.col("sell_when_over")).alias("sell_when_over"))
    return joined.withColumn("ratio", placement(F.col("buy_when_under"), F.col("current"),
                                                F.col("sell_when_over")))


def placement(buy: F.Column, current: F.Column, sell: F.Column) -> F.Column:
    """``2 * (buy - current) / (sell - buy) + 1`` to 2 decimals: 1 at the buy level, -1 at the sell level."""
    return F.round(safe_div(2 * (buy - current), sell - buy) + 1, 2).cast("decimal(18,2)")


def stock_latest_snapshot(analysis: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each stock's most recent analysis row with its market, for screening."""
    cols = ["ticker", "b_date", "price", "pe", "pb", "ps", "dy", "change_percent_pa"]
    latest = (analysis.groupBy("stock_id")
              .agg(F.max_by(F.struct(*cols), "b_date").alias("_r"))
              .select("stock_id", *[F.col(f"_r.{c}").alias(c) for c in cols]))
    return (latest.join(instruments.select("stock_id", "market"), "stock_id", "left")
            .select("stock_id", "ticker", "market", *cols[1:]))


def run_valuation_bands(spark: SparkSession, folder: str) -> DataFrame:
    return valuation_bands(run_stock_analysis(spark, folder))


def run_valuation_signal(spark: SparkSession, folder: str) -> DataFrame:
    """The signal; the latest analysis day is the latest dated quote, read from the price table."""
    last_day = Tables(spark, folder).daily_prices.select(F.max("price_date")).scalar()
    return valuation_signal(run_stock_analysis(spark, folder), last_day)


def run_stock_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return stock_latest_snapshot(run_stock_analysis(spark, folder), Tables(spark, folder).instruments)


def stock_analysis_build(spark: SparkSession, t: Tables, out_root: str,
                         today=None) -> DataFrame:
    """Rebuild the daily analysis table and the signal table under ``out_root``.

    The analysis table is written first and the signal is computed from the
    written version, so the two tables agree and the analysis plan runs once.
    Returns the stored signal table.
    """
    from fintally import DEFAULT_TODAY
    from fintally.plans.stocks import stock_analysis
    from fintally.sinks.store import read_snapshot, write_snapshot
    analysis = stock_analysis(t.daily_prices, t.instruments, t.share_splits, t.period_reports,
                              t.dividend_payments, t.fx_feed, today or DEFAULT_TODAY)
    write_snapshot(analysis, f"{out_root}/stock_analysis")
    stored = read_snapshot(spark, f"{out_root}/stock_analysis")
    write_snapshot(valuation_signal(stored), f"{out_root}/valuation_signal")
    return read_snapshot(spark, f"{out_root}/valuation_signal")


def run_stock_analysis_build(spark: SparkSession, folder: str) -> DataFrame:
    from fintally.session import new_run_dir
    return stock_analysis_build(spark, Tables(spark, folder), new_run_dir(spark, "stock_analysis_build"))
