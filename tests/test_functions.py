"""Scalar parsing and rounding rules on small hand-built rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from fintally.functions.amounts import czech_style, decimal_style, int_style, signed_int
from fintally.functions.numbers import rounded_quotient, truncate2
from fintally.functions.periods import parse_period_label, period_end_date
from fintally.sources.fx import json_fx_rates


def test_integer_and_decimal_styles(spark):
    rows = [("1,234.9",), ("-5",), ("",), ("abc",), ("  42x",), ("12.50",), ("n/a",), (None,), ("-",)]
    df = spark.createDataFrame(rows, "t string").select(
        int_style(F.col("t")).alias("i"), decimal_style(F.col("t")).alias("d"))
    got = [tuple(r) for r in df.collect()]
    assert [g[0] for g in got] == [1234, -5, 0, 0, 42, 12, 0, 0, 0]
    assert [g[1] for g in got] == [Decimal("1234.90"), Decimal("-5.00"), Decimal("0.00"),
                                   Decimal("0.00"), Decimal("42.00"), Decimal("12.50"),
                                   Decimal("0.00"), Decimal("0.00"), Decimal("0.00")]


def test_czech_style_and_signed_year(spark):
    df = spark.createDataFrame([("1 234,50", " 2024 "), ("1 000,00", "+7"), ("12,5", "x")],
                               "p string, y string")
    got = df.select(czech_style(F.col("p")).alias("p"), signed_int(F.col("y")).alias("y")).collect()
    assert [r.p for r in got] == [Decimal("1234.50"), Decimal("1000.00"), Decimal("12.50")]
    assert [r.y for r in got] == [2024, 7, 0]


def test_period_labels(spark):
    labels = ["2015Q1", "2015H1", "2015", " 2015q4 ", "2015H3", "2015Q0", "15Q1", "2015X1"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    p = parse_period_label(F.col("label"))
    out = df.select(period_end_date(p["period_year"], p["periods_per_year"], p["period_number"])
                    .alias("d"), p["periods_per_year"].alias("k")).collect()
    assert [r.d for r in out] == [dt.date(2015, 4, 1), dt.date(2015, 7, 1), dt.date(2016, 1, 1),
                                  dt.date(2016, 1, 1), None, None, None, None]
    assert [r.k for r in out][:4] == [4, 2, 1, 4]


def test_truncate_toward_zero(spark):
    df = spark.createDataFrame([(-8.567,), (3.149,), (-0.001,)], "x double")
    assert [r[0] for r in df.select(truncate2(F.col("x"))).collect()] == [
        Decimal("-8.56"), Decimal("3.14"), Decimal("0.00")]


def test_json_rates(spark):
    # Payloads made up for the test: a good one, an integer rate, a zero rate, a broken body.
    feed = spark.createDataFrame([
        (dt.date(2020, 1, 1), '{"base": "CZK", "rates": {"EUR": 0.04, "USD": 0.05, "GBP": 0.032}}'),
        (dt.date(2020, 1, 2), '{"base": "CZK", "rates": {"EUR": 2, "USD": 0, "GBP": "x"}}'),
        (dt.date(2020, 1, 3), '{"base": "CZK", "rates": {"EUR": 0.0'),
        (dt.date(2020, 1, 4), "<html><body>503</body></html>"),
    ], "feed_day date, payload string").withColumn("fetched_at", F.current_timestamp())
    got = {(r.feed_day.day, r.currency): r.rate for r in json_fx_rates(feed).collect()}
    assert got == {(1, "EUR"): Decimal("25.00"), (1, "USD"): Decimal("20.00"),
                   (1, "GBP"): Decimal("31.25"), (1, "CZK"): Decimal("1.00"),
                   (2, "EUR"): Decimal("0.50"), (2, "CZK"): Decimal("1.00")}


def test_quotients_of_small_and_large_operands(spark):
    amounts = [0, 1, 3, 7, 199, 10**12 - 1, 10**12, 10**12 + 1, 10**14 - 1, 10**14, 10**14 + 1, 10**16, 10**16 + 1, 3 * 10**17]
    pairs = [(sign * a, b) for a in amounts for b in amounts for sign in (1, -1)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint").coalesce(1)
    exact = Context(prec=60)
    for scale, decimals in ((2, 2), (4, 2), (2, 0), (4, 0)):
        got = df.select("a", "b", rounded_quotient(F.col("a"), F.col("b"), scale, 38, decimals).alias("q")).collect()
        for a, b, q in got:
            assert q == (exact.divide(a, b).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP, exact) if b else None), (a, b)
    whole = spark.createDataFrame([(2_000_000_000, 1_500_000_000)], "a int, b int")
    assert whole.select(rounded_quotient(F.col("a"), F.col("b"), 2)).first()[0] == Decimal("1.33")


def test_many_quotients_give_methods_that_the_jvm_compiles(spark):
    # The JVM only interprets methods of more than 8,000 bytes.
    names = [f"c{i}" for i in range(13)]
    df = spark.range(5).select(*[(F.col("id") + i).alias(name) for i, name in enumerate(names)])
    ratios = df.select(*[rounded_quotient(F.col(a), F.col(b), 2).alias(a) for a, b in zip(names, names[1:])])
    generated = ratios._jdf.queryExecution().debug().codegenToSeq()
    assert max([generated.apply(i)._3().maxMethodCodeSize() for i in range(generated.size())], default=0) <= 8000
