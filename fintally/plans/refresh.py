"""The full refresh: every load and rebuild, in dependency order, into one store.

Order: budget workbooks (ledger, chart, anchors) and the cash-flow reports;
portfolio workbooks (trades, dividends, reports, instruments); daily quote
pages (price history); the exchange-rate feed; the portfolio valuation; the
daily stock analysis and signals; index and GDP series and the report. Each
step reads what earlier steps stored, so the run is restartable step by step
and every table is replaced or appended atomically per step.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from fintally import DEFAULT_TODAY
from fintally.plans import loads, macro, portfolio, portfolio_sheets, signals
from fintally.sinks.partitions import read_ledger
from fintally.sinks.store import read_snapshot, write_snapshot
from fintally.sources.tables import Tables


@dataclass
class RefreshInputs:
    """Landed inputs of one refresh run."""

    workbook_cells: DataFrame
    portfolio_cells: DataFrame
    quote_pages: DataFrame
    fx_feed: DataFrame
    macro_file_rows: DataFrame
    share_splits: DataFrame


class StoredTables(Tables):
    """The store's current tables, shaped like the landed tables the jobs read."""

    def __init__(self, spark: SparkSession, root: str, splits: DataFrame, fx_feed: DataFrame):
        super().__init__(spark, root)
        self._splits, self._fx = splits, fx_feed
        self._loaded = F.lit(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))

    def __getattr__(self, name: str) -> DataFrame:
        spark, root = self.spark, self.folder
        if name == "cash_entries":
            return read_ledger(spark, f"{root}/ledger", loads.LEDGER_SCHEMA).drop(
                "year", "book_bucket").withColumn("loaded_at", self._loaded)
        if name == "balance_anchors":
            return read_snapshot(spark, f"{root}/anchors").withColumn("loaded_at", self._loaded)
        if name == "account_chart":
            chart = read_snapshot(spark, f"{root}/account_chart")
            names = chart.filter(F.col("type_name").isNotNull()).select(
                "category_id", "category_name", "type_id", "type_name").distinct()
            return chart.select("account_id", "account_name", "category_id").join(names, "category_id", "left")
        if name == "daily_prices":
            return spark.read.parquet(f"{root}/prices").withColumn("loaded_at", self._loaded)
        if name == "period_reports":
            return read_snapshot(spark, f"{root}/report_rows")
        if name in ("instruments", "share_trades", "dividend_payments"):
            return read_snapshot(spark, f"{root}/{name}")
        if name == "share_splits":
            return self._splits
        if name == "fx_feed":
            return self._fx
        raise AttributeError(name)


def finance_refresh_run(spark: SparkSession, inputs: RefreshInputs, root: str,
                        today=DEFAULT_TODAY, price_floor=dt.date(2007, 1, 1)) -> DataFrame:
    """Run every load and rebuild into the store at ``root`` (seeded by ``loads.init_finance_store``).

    Returns one row per step with the table it wrote and that table's row count.
    """
    log: list[tuple[str, str, int, float]] = []

    def step(name: str, table: str, fn) -> None:
        start = time.time()
        result = fn()
        log.append((name, table, result.count(), round(time.time() - start, 3)))

    stored = StoredTables(spark, root, inputs.share_splits, inputs.fx_feed)
    step("workbooks", "ledger", lambda: loads.budget_workbook_load(spark, inputs.workbook_cells, root, today))
    step("cashflow reports", "cashflow_month",
         lambda: loads.cashflow_reports_build(spark, stored, f"{root}/reports"))
    instruments = read_snapshot(spark, f"{root}/instruments")

    def sheets():
        counts = portfolio_sheets.portfolio_sheets_load(spark, inputs.portfolio_cells, instruments,
                                                        f"{root}/sheets")
        for name in ("instruments", "share_trades", "dividend_payments"):
            write_snapshot(read_snapshot(spark, f"{root}/sheets/{name}"), f"{root}/{name}")
        reports = portfolio_sheets.financial_reports(inputs.portfolio_cells, instruments).drop("row_no")
        write_snapshot(reports, f"{root}/report_rows")
        return counts

    step("portfolio sheets", "share_trades", sheets)
    step("prices", "prices", lambda: portfolio_sheets.price_history_load(
        spark, inputs.quote_pages, stored.instruments, f"{root}/prices", price_floor))
    step("fx", "rates", lambda: loads.fx_rates_load(spark, inputs.fx_feed, f"{root}/fx", today))

    def valuation():
        write_snapshot(portfolio.portfolio_valuation(stored), f"{root}/portfolio")
        return read_snapshot(spark, f"{root}/portfolio")

    step("valuation", "portfolio", valuation)
    step("stock analysis", "valuation_signal",
         lambda: signals.stock_analysis_build(spark, stored, f"{root}/stocks", today))
    step("index and gdp", "series",
         lambda: macro.index_gdp_load(spark, inputs.macro_file_rows, f"{root}/macro/series"))
    step("index report", "report", lambda: macro.index_gdp_report_job(
        spark, inputs.macro_file_rows, f"{root}/macro/report", macro.REPORT_AFTER))
    return spark.createDataFrame(log, "step string, table_name string, row_count bigint, seconds double")
