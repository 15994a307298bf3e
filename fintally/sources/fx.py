"""Exchange-rate feed payloads parsed on the executors.

A payload is JSON ``{"base": "CZK", "date": ..., "rates": {CODE: units per 1 base}}``.
Rates are read from their JSON text as decimals, so integer rates divide as
fractions, and the published base-per-unit rate is ``1 / rate`` rounded half up
to 2 decimals. Payloads that are not a JSON object with an object ``rates``
(truncated bodies, HTML error pages, empty bodies) do not parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from fintally.functions.numbers import rounded_quotient

DEFAULT_CURRENCIES = ("EUR", "USD", "GBP")
DEFAULT_BASE = "CZK"

_RATES_SCHEMA = "array<struct<rates: map<string, string>>>"
_QUOTED_RATE = r'(:\s*)"[^"]*"(?=\s*[,}])'


def parsed_rates(payload: Column) -> Column:
    """The ``rates`` object of a payload as ``map<string, string>``; NULL when it does not parse.

    The payload is read as the first of two array elements, so that text after
    its object makes it invalid. A quoted rate is not a number and reads as NULL.
    """
    numbers_only = F.regexp_replace(payload, _QUOTED_RATE, "$1null")
    parsed = F.from_json(F.concat(F.lit("["), numbers_only, F.lit(",{}]")), _RATES_SCHEMA, {"mode": "PERMISSIVE"})
    return F.when(F.size(parsed) == 2, parsed[0].getField("rates"))


def base_per_unit(rate_text: Column) -> Column:
    """``1 / rate`` rounded half up once to 2 decimals; NULL unless the rate is a number above 0."""
    rate = rate_text.try_cast("decimal(38,18)")
    return rounded_quotient(F.lit(1), F.when(rate > 0, rate), 2, precision=10, decimals=18)


def json_fx_rates(feed: DataFrame, currencies: Sequence[str] = DEFAULT_CURRENCIES,
                  base: str = DEFAULT_BASE) -> DataFrame:
    """One row per listed currency with a positive rate, plus the base at 1.00, per payload.

    Every input row is parsed once and on its own: repeated rows give repeated output.
    """
    rates = F.array(*[F.struct(F.lit(code).alias("currency"), F.try_element_at("_rates", F.lit(code)).alias("text"))
                      for code in currencies], F.struct(F.lit(base).alias("currency"), F.lit("1").alias("text")))
    return (feed.withColumn("_rates", parsed_rates(F.col("payload"))).filter(F.col("_rates").isNotNull())
            .select("feed_day", "fetched_at", F.inline(rates))
            .select("feed_day", "fetched_at", "currency", base_per_unit(F.col("text")).alias("rate"))
            .filter(F.col("rate").isNotNull()))


def all_codes_rates(payloads: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Every positive rate of each payload as ``(rate_day, currency, rate)``, plus the base at 1.00.

    ``payloads`` has ``feed_day`` and a parsed ``_rates`` map; currency codes are
    upper-cased so that lookups ignore case.
    """
    codes = (payloads.select("feed_day", F.explode("_rates").alias("code", "text"))
             .select(F.col("feed_day").alias("rate_day"), F.upper("code").alias("currency"),
                     base_per_unit(F.col("text")).alias("rate"))
             .filter(F.col("rate").isNotNull() & (F.col("currency") != base))
             .groupBy("rate_day", "currency").agg(F.max("rate").alias("rate")))
    base_rows = payloads.select(F.col("feed_day").alias("rate_day"), F.lit(base).alias("currency"),
                                F.lit(1).cast("decimal(10,2)").alias("rate"))
    return codes.unionByName(base_rows)
