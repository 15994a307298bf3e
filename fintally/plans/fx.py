"""Daily exchange rates from the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fintally.operators.latest import latest_per_key
from fintally.sources.fx import DEFAULT_BASE, all_codes_rates, json_fx_rates, parsed_rates
from fintally.sources.tables import Tables


def daily_rates(feed: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Per feed day, every rate of the latest-fetched payload that parses.

    ``(rate_day, currency, rate)`` with codes upper-cased; the base currency is
    1.00 on every day with a parsed payload.
    """
    parsed = (feed.withColumn("_rates", parsed_rates(F.col("payload")))
              .filter(F.col("_rates").isNotNull())
              .select("feed_day", "fetched_at", "payload", "_rates"))
    latest = latest_per_key(parsed, ["feed_day"], ["fetched_at", "payload"])
    return all_codes_rates(latest, base)


def run_json_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    return json_fx_rates(Tables(spark, folder).fx_feed)


# The same results stated in SQL (DuckDB dialect).

_PAYLOAD_OK = "(json_valid(payload) AND json_type(payload) = 'OBJECT' " \
              "AND json_type(payload, '$.rates') = 'OBJECT')"

JSON_FX_RATES_SQL = f"""
WITH f AS (SELECT feed_day, fetched_at, payload, row_number() OVER () AS rid
           FROM fx_feed WHERE {_PAYLOAD_OK}),
c AS (SELECT f.*, code FROM f, (VALUES ('EUR'), ('USD'), ('GBP')) v(code)),
r AS (SELECT feed_day, fetched_at, code AS currency,
        TRY_CAST(json_extract_string(payload, '$.rates.' || code) AS DECIMAL(38,18)) AS x
      FROM c WHERE json_type(payload, '$.rates.' || code) IN ('DOUBLE', 'UBIGINT', 'BIGINT'))
SELECT feed_day, fetched_at, currency, round(1 / x, 2)::DECIMAL(10,2) AS rate FROM r WHERE x > 0
UNION ALL
SELECT feed_day, fetched_at, 'CZK', 1.00::DECIMAL(10,2) FROM f
"""
