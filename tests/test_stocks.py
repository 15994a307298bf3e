"""Stock analysis: oracle SQL per column group, and hand-computed cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fintally.plans import fx, portfolio, prices, signals
from tests.helpers import assert_same_as_sql

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("fn,sql", [
    (prices.run_current_prices, prices.CURRENT_PRICES_SQL),
    (prices.run_split_adjusted_prices, prices.SPLIT_ADJUSTED_PRICES_SQL),
    (fx.run_json_fx_rates, fx.JSON_FX_RATES_SQL),
    (portfolio.run_open_positions, portfolio.OPEN_POSITIONS_SQL),
    (portfolio.run_portfolio, portfolio.PORTFOLIO_SQL),
])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, request, fn, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_as_sql(fn(spark, folder), folder, sql)


def _reports(spark, rows):
    return spark.createDataFrame(rows, "stock_id long, period_label string, income long, profit long, "
                                       "assets long, equity long")


def _prices(spark, rows):
    return spark.createDataFrame([(s, d, Decimal(p), T0) for s, d, p in rows],
                                 "stock_id long, price_date date, price decimal(10,2), loaded_at timestamp")


def test_signal_placement(spark):
    df = spark.createDataFrame([(Decimal(c),) for c in ["-8", "-6", "-4", "-9"]], "c decimal(18,2)")
    out = df.select(signals.placement(F.lit(Decimal("-8")), F.col("c"), F.lit(Decimal("-4")))).collect()
    assert [r[0] for r in out] == [Decimal("1.00"), Decimal("0.00"), Decimal("-1.00"), Decimal("1.50")]
    same = spark.createDataFrame([(Decimal("-5"),)], "c decimal(18,2)")
    assert same.select(signals.placement(F.col("c"), F.col("c"), F.col("c"))).collect()[0][0] is None
