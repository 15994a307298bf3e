"""fintally: finance analytics as Spark DataFrame jobs.

Budget workbooks, quote pages, exchange-rate feeds and economic series are
turned into clean, incrementally loaded tables; from them the library builds
cash-flow reports, anchored balances, budget forecasts, portfolio values,
point-in-time stock ratios, valuation signals and index-to-GDP statistics.

Every operator is a function of DataFrames that returns a DataFrame, so a
whole report is one lazy plan that Catalyst optimises end to end. Operators
run across many books, instruments and markets at once; the grouping keys
(``book_id``, ``stock_id``, ``market``) are ordinary columns.
"""

DEFAULT_TODAY = "2026-09-15"
