"""Load jobs: workbooks into the ledger, validation, report rebuilds, incremental appends.

Each job reads its inputs, writes its tables below a root folder given by the
caller, and returns the rows the job produced. Replacements go through the
snapshot store (atomic for readers) or the book-year partitioned ledger;
appends go through a per-key watermark, so rerunning a job after a stop neither
loses nor duplicates rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from fintally import DEFAULT_TODAY
from fintally.functions.text import strip_ws
from fintally.operators.dimensions import new_dimension_members, resolve_keys
from fintally.operators.watermark import append_after_watermark, missing_days
from fintally.plans.cashflow import balance_month, cashflow_month, cashflow_year, current_anchors
from fintally.plans.ledger import current_entries, lean_current_entries, transactions_view, validate_ledger
from fintally.plans.stocks import report_periods
from fintally.plans.workbooks import forecast_remainder, ledger_entries
from fintally.session import new_run_dir
from fintally.sinks.partitions import columns_of, read_ledger, replace_book_years, write_ledger
from fintally.sinks.store import exists, read_snapshot, write_snapshot
from fintally.sources.fx import DEFAULT_BASE, DEFAULT_CURRENCIES, json_fx_rates, parsed_rates
from fintally.sources.sheets import sheet_parameters, sheet_ranges
from fintally.sources.tables import Tables

LEDGER_SCHEMA = ("book_id bigint, entry_id string, account_id bigint, version_id bigint, "
                 "amount bigint, note string, entry_date date")
YEAR_LEDGER_SCHEMA = ("book_id bigint, entry_id string, amount bigint, version_id bigint, "
                      "entry_date date, note string")
ANCHOR_SCHEMA = "book_id bigint, anchor_date date, balance bigint"
PRICE_SCHEMA = "stock_id bigint, price_date date, price decimal(10,2), loaded_at timestamp"
RATE_SCHEMA = "rate_day date, currency string, rate decimal(10,2)"


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# Ledger replacement by book-year.

def workbook_batch(cells: DataFrame) -> DataFrame:
    """Ledger lines of all month sheets, each with the year of its workbook."""
    return ledger_entries(cells).withColumn("year", F.year("entry_date"))


def replace_year(spark: SparkSession, ledger_root: str, batch: DataFrame) -> DataFrame:
    """Replace every (book_id, year) of ``batch`` in the ledger at ``ledger_root``; returns the ledger."""
    replace_book_years(spark, ledger_root, batch.select(
        *columns_of(YEAR_LEDGER_SCHEMA), "year"), YEAR_LEDGER_SCHEMA)
    return read_ledger(spark, ledger_root, YEAR_LEDGER_SCHEMA).drop("year", "book_bucket")


def run_replace_year(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    root = new_run_dir(spark, "replace_year") + "/ledger"
    cols = columns_of(YEAR_LEDGER_SCHEMA)
    write_ledger(current_entries(t.cash_entries).select(*cols), root)
    return replace_year(spark, root, workbook_batch(t.workbook_cells))


# Balance anchors.

def upsert_balance(anchors: DataFrame, params: DataFrame) -> DataFrame:
    """Current anchors with each workbook's 1 January balance put in place.

    ``anchors`` are current anchors ``(book_id, anchor_date, balance)``;
    ``params`` rows of the workbook parameters. Of two workbooks giving the same
    book and date the greater workbook name wins; a missing balance changes nothing.
    """
    new = (params.filter(F.col("balance_boy").isNotNull() & F.col("anchor_date").isNotNull())
           .groupBy("book_id", "anchor_date")
           .agg(F.max_by("balance_boy", "workbook").alias("balance")))
    kept = anchors.join(new.select("book_id", "anchor_date"), ["book_id", "anchor_date"], "left_anti")
    return kept.select("book_id", "anchor_date", "balance").unionByName(new)


def run_upsert_balance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    root = new_run_dir(spark, "upsert_balance") + "/anchors"
    write_snapshot(current_anchors(t.balance_anchors), root)
    write_snapshot(upsert_balance(read_snapshot(spark, root), sheet_parameters(t.workbook_cells)), root)
    return read_snapshot(spark, root)


# Chart of accounts and name resolution.

def register_accounts(spark: SparkSession, cells: DataFrame, chart_root: str) -> DataFrame:
    """Append to the chart at ``chart_root`` the Metrics account names it lacks; returns them."""
    chart = read_snapshot(spark, chart_root)
    new = new_dimension_members(spark, sheet_ranges(cells), chart)
    version = write_snapshot(new, chart_root + "__new")
    added = spark.read.parquet(version)
    write_snapshot(chart.unionByName(added, allowMissingColumns=True), chart_root)
    return added


def run_new_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    root = new_run_dir(spark, "new_dimension_members") + "/account_chart"
    write_snapshot(t.account_chart, root)
    return register_accounts(spark, t.workbook_cells, root)


def run_resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the account names of workbook lines; rejected lines go to a quarantine table."""
    t = Tables(spark, folder)
    root = new_run_dir(spark, "resolve_keys")
    resolved = resolve_keys(ledger_entries(t.workbook_cells), t.account_chart).select(
        "book_id", "entry_id", "account_name", "account_id", "amount", "entry_date", "status")
    write_snapshot(resolved, root + "/resolved")
    stored = read_snapshot(spark, root + "/resolved")
    write_snapshot(stored.filter(F.col("status") == "reject"), root + "/quarantine")
    return stored


# Whole workbook load.

def budget_batch(cells: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Actual lines of the month sheets plus forecast remainders, names trimmed, blank notes NULL."""
    actual = ledger_entries(cells)
    remainder = forecast_remainder(cells, today)
    cols = ["book_id", "entry_id", "account_name", "version_id", "amount", "note", "entry_date"]
    both = actual.select(*cols).unionByName(remainder.select(*cols))
    return both.select("book_id", "entry_id", strip_ws(F.col("account_name")).alias("account_name"),
                       "version_id", "amount", F.when(F.col("note") != "", F.col("note")).alias("note"),
                       "entry_date")


def budget_workbook_load(spark: SparkSession, cells: DataFrame, root: str,
                         today=DEFAULT_TODAY) -> DataFrame:
    """Load every workbook under ``root`` (tables ``account_chart``, ``ledger``, ``anchors``).

    Registers unseen account names, replaces each workbook's book-year in the
    ledger with its actual lines and forecast remainders (lines whose account
    cannot be resolved go to ``quarantine``), and upserts the 1 January anchor.
    Rerunning with the same workbooks changes nothing. Returns the batch.
    """
    cells = cells.dropDuplicates(["workbook", "sheet", "row_no", "col_no"])
    register_accounts(spark, cells, f"{root}/account_chart")
    chart = read_snapshot(spark, f"{root}/account_chart")
    batch_root = f"{root}/batches"
    write_snapshot(budget_batch(cells, today), batch_root)
    batch = read_snapshot(spark, batch_root)
    resolved = resolve_keys(batch, chart)
    write_snapshot(resolved.filter(F.col("status") == "reject").drop("status"), f"{root}/quarantine")
    ok = (resolved.filter(F.col("status") == "ok")
          .select(*columns_of(LEDGER_SCHEMA))
          .withColumn("year", F.year("entry_date")))
    # A book-year whose lines are all rejected is replaced too.
    loaded = batch.select("book_id", F.year("entry_date").alias("year"))
    replace_book_years(spark, f"{root}/ledger", ok, LEDGER_SCHEMA, book_years=loaded)
    anchors = upsert_balance(read_snapshot(spark, f"{root}/anchors"), sheet_parameters(cells))
    write_snapshot(anchors, f"{root}/anchors")
    return batch


def init_finance_store(spark: SparkSession, t: Tables, root: str) -> None:
    """Seed a store root with the chart, the current ledger and the current anchors."""
    write_snapshot(t.account_chart, f"{root}/account_chart")
    cols = columns_of(LEDGER_SCHEMA)
    write_ledger(current_entries(t.cash_entries).select(*cols), f"{root}/ledger")
    write_snapshot(current_anchors(t.balance_anchors), f"{root}/anchors")


def run_budget_workbook_load(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    root = new_run_dir(spark, "budget_workbook_load")
    init_finance_store(spark, t, root)
    return budget_workbook_load(spark, t.workbook_cells, root)


# Ledger validation and report rebuilds.

def ledger_validation(spark: SparkSession, entries: DataFrame, chart: DataFrame, root: str) -> DataFrame:
    """Write quarantined lines (with reason) and the clean current ledger; return the quarantine."""
    quarantine, passed = validate_ledger(entries, chart)
    write_snapshot(quarantine, f"{root}/quarantine")
    write_snapshot(passed, f"{root}/current_ledger")
    return read_snapshot(spark, f"{root}/quarantine")


def run_ledger_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_validation(spark, t.cash_entries, t.account_chart,
                             new_run_dir(spark, "ledger_validation"))


def cashflow_reports_build(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Rebuild the monthly and yearly cash-flow tables and the monthly balance table.

    The load log is reduced to its current lines once and stored (without
    notes); the monthly and balance tables are built from that smaller table,
    and the yearly table is summed from the stored monthly table, so the two
    agree by construction. Returns the stored monthly table.
    """
    write_snapshot(lean_current_entries(t.cash_entries), f"{root}/current_ledger")
    current = read_snapshot(spark, f"{root}/current_ledger")
    write_snapshot(cashflow_month(transactions_view(current, t.account_chart, with_note=False)),
                   f"{root}/cashflow_month")
    monthly = read_snapshot(spark, f"{root}/cashflow_month")
    write_snapshot(cashflow_year(monthly), f"{root}/cashflow_year")
    write_snapshot(balance_month(current, t.balance_anchors), f"{root}/balance_month")
    return monthly


def run_cashflow_reports_build(spark: SparkSession, folder: str) -> DataFrame:
    return cashflow_reports_build(spark, Tables(spark, folder), new_run_dir(spark, "cashflow_reports_build"))


# Incremental appends.

APPEND_CUTOFF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
APPEND_FLOOR = dt.date(2007, 1, 1)


def append_prices(spark: SparkSession, target: str, incoming: DataFrame, floor) -> DataFrame:
    """Append to the price table at ``target`` the incoming quotes dated after each stock's last day."""
    current = (spark.read.schema(PRICE_SCHEMA).parquet(target) if exists(spark, target)
               else spark.createDataFrame([], PRICE_SCHEMA))
    new = append_after_watermark(current, incoming.filter(F.col("price_date").isNotNull()),
                                 ["stock_id"], "price_date", floor)
    new.write.mode("append").parquet(target)
    return spark.read.schema(PRICE_SCHEMA).parquet(target)


def run_append_after_watermark(spark: SparkSession, folder: str) -> DataFrame:
    prices = Tables(spark, folder).daily_prices.filter(F.col("price_date").isNotNull())
    target = new_run_dir(spark, "append_after_watermark") + "/prices"
    cutoff = F.lit(APPEND_CUTOFF)
    prices.filter(F.col("loaded_at") < cutoff).write.parquet(target)
    return append_prices(spark, target, prices.filter(F.col("loaded_at") >= cutoff), APPEND_FLOOR)


MISSING_DAYS_FLOOR = dt.date(2007, 1, 2)


def run_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return missing_days(t.instruments, t.daily_prices, "stock_id", "price_date",
                        MISSING_DAYS_FLOOR, DEFAULT_TODAY)


def run_replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored reports table with the typed reports, twice; the result is the same."""
    root = new_run_dir(spark, "replace_table") + "/reports"
    reports = report_periods(Tables(spark, folder).period_reports)
    write_snapshot(reports, root)
    write_snapshot(reports, root)
    return read_snapshot(spark, root)


# Exchange-rate load.

FX_FLOOR = dt.date(2007, 1, 1)


def fx_day_payloads(feed: DataFrame, floor, today) -> DataFrame:
    """Per feed day in ``[floor, today)``, the latest-fetched payload (parsed or not)."""
    days = feed.filter((F.col("feed_day") >= F.lit(_date(floor))) & (F.col("feed_day") < F.lit(_date(today))))
    return (days.groupBy("feed_day")
            .agg(F.max_by(F.struct("fetched_at", "payload"), F.struct("fetched_at", "payload")).alias("_p"))
            .select("feed_day", F.col("_p.fetched_at").alias("fetched_at"),
                    F.col("_p.payload").alias("payload")))


def fx_rates_load(spark: SparkSession, feed: DataFrame, root: str, today=DEFAULT_TODAY,
                  floor=FX_FLOOR, currencies=DEFAULT_CURRENCIES, base=DEFAULT_BASE) -> DataFrame:
    """Append to ``{root}/rates`` the rates of days after the latest loaded day.

    Only the latest payload of a day counts; a day whose latest payload does not
    parse is listed in ``{root}/rejected`` and gives no rates. Returns the rates table.
    """
    target = f"{root}/rates"
    loaded = (spark.read.schema(RATE_SCHEMA).parquet(target) if exists(spark, target)
              else spark.createDataFrame([], RATE_SCHEMA))
    last = loaded.select(F.max("rate_day")).scalar()
    start = F.greatest(F.coalesce(F.date_add(last, 1), F.lit(_date(floor))), F.lit(_date(floor)))
    latest = fx_day_payloads(feed, floor, today).filter(F.col("feed_day") >= start)
    rejected = latest.filter(parsed_rates(F.col("payload")).isNull()).select("feed_day", "payload")
    listed_root = f"{root}/rejected"
    if exists(spark, listed_root):
        listed = spark.read.schema("feed_day date, payload string").parquet(listed_root)
        rejected = rejected.join(listed.select("feed_day").distinct(), "feed_day", "left_anti")
    rejected.write.mode("append").parquet(listed_root)
    rates = json_fx_rates(latest, currencies, base).select(
        F.col("feed_day").alias("rate_day"), "currency", "rate")
    rates.write.mode("append").parquet(target)
    return spark.read.schema(RATE_SCHEMA).parquet(target)


FX_RESUME_DAY = dt.date(2015, 6, 1)


def run_fx_rates_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed in two runs, stopping at a day in between, then resuming to today."""
    feed = Tables(spark, folder).fx_feed
    root = new_run_dir(spark, "fx_rates_load")
    fx_rates_load(spark, feed, root, today=FX_RESUME_DAY)
    return fx_rates_load(spark, feed, root)


# The same results stated in SQL (DuckDB dialect).

def _sql():
    from fintally.plans import ledger as _ledger, stocks as _stocks, workbooks as _wb
    trim = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
    out = {}
    out["replace_year"] = f"""
WITH cur AS ({_ledger.CURRENT_LEDGER_SQL}),
b AS ({_wb.LEDGER_ENTRIES_SQL})
SELECT book_id, entry_id, amount, version_id, entry_date, note FROM cur
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.book_id = cur.book_id AND year(b.entry_date) = year(cur.entry_date))
  AND NOT EXISTS (SELECT 1 FROM b WHERE cur.entry_date IS NULL AND b.book_id = cur.book_id AND b.entry_id = cur.entry_id)
UNION ALL
SELECT book_id, entry_id, amount, version_id, entry_date, note FROM b
"""
    out["upsert_balance"] = f"""
WITH cur AS ({_current_anchors_sql()}),
p AS ({_wb.SHEET_PARAMETERS_SQL}),
n AS (SELECT book_id, anchor_date, arg_max(balance_boy, workbook) AS balance FROM p
      WHERE balance_boy IS NOT NULL AND anchor_date IS NOT NULL GROUP BY 1, 2)
SELECT book_id, anchor_date, balance FROM cur
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.book_id = cur.book_id AND n.anchor_date = cur.anchor_date)
UNION ALL SELECT * FROM n
"""
    out["new_dimension_members"] = f"""
WITH r AS ({_wb.SHEET_RANGES_SQL}),
t AS (SELECT workbook, row_no, {trim.format('account_name')} AS account_name,
        {trim.format('category_name')} AS category FROM r),
n AS (SELECT * FROM t WHERE account_name NOT IN (SELECT account_name FROM account_chart)),
f AS (SELECT DISTINCT account_name,
        (SELECT n2.category FROM n n2 WHERE n2.account_name = n.account_name
         ORDER BY n2.workbook, n2.row_no LIMIT 1) AS category FROM n)
SELECT (SELECT max(account_id) FROM account_chart) + row_number() OVER (ORDER BY account_name) AS account_id,
  account_name, (SELECT min(a.category_id) FROM account_chart a WHERE a.category_name = f.category) AS category_id
FROM f
"""
    out["resolve_keys"] = f"""
WITH e AS ({_wb.LEDGER_ENTRIES_SQL}),
a AS (SELECT account_name, min(account_id) AS account_id FROM account_chart GROUP BY 1)
SELECT e.book_id, e.entry_id, e.account_name, a.account_id, e.amount, e.entry_date,
  CASE WHEN a.account_id IS NULL THEN 'reject' ELSE 'ok' END AS status
FROM e LEFT JOIN a ON a.account_name = {trim.format('e.account_name')}
"""
    out["budget_workbook_load"] = f"""
SELECT book_id, entry_id, {trim.format('account_name')} AS account_name, version_id, amount,
       nullif(note, '') AS note, entry_date
FROM ({_wb.LEDGER_ENTRIES_SQL})
UNION ALL
SELECT book_id, entry_id, {trim.format('account_name')}, version_id, amount, NULL, entry_date
FROM ({_wb.FORECAST_REMAINDER_SQL})
"""
    out["ledger_validation"] = _ledger.LEDGER_QUARANTINE_SQL
    out["append_after_watermark"] = f"""
WITH p AS (SELECT * FROM daily_prices WHERE price_date IS NOT NULL),
t AS (SELECT * FROM p WHERE loaded_at < TIMESTAMPTZ '{APPEND_CUTOFF.isoformat()}'),
i AS (SELECT * FROM p WHERE loaded_at >= TIMESTAMPTZ '{APPEND_CUTOFF.isoformat()}')
SELECT stock_id, price_date, price, loaded_at FROM t
UNION ALL
SELECT stock_id, price_date, price, loaded_at FROM i
WHERE price_date > coalesce((SELECT max(t.price_date) FROM t WHERE t.stock_id = i.stock_id),
                            DATE '{APPEND_FLOOR.isoformat()}')
"""
    out["missing_days"] = f"""
WITH s AS (SELECT i.stock_id,
             coalesce((SELECT max(p.price_date) FROM daily_prices p WHERE p.stock_id = i.stock_id) + 1,
                      DATE '{MISSING_DAYS_FLOOR.isoformat()}') AS start
           FROM (SELECT DISTINCT stock_id FROM instruments) i)
SELECT stock_id, CAST(d AS DATE) AS day
FROM s, generate_series(s.start, DATE '{DEFAULT_TODAY}' - 1, INTERVAL 1 DAY) g(d)
WHERE s.start <= DATE '{DEFAULT_TODAY}' - 1
"""
    out["replace_table"] = _stocks.REPORT_PERIODS_SQL
    out["fx_rates_load"] = f"""
WITH d AS (SELECT * FROM fx_feed WHERE feed_day >= DATE '{FX_FLOOR.isoformat()}'
             AND feed_day < DATE '{DEFAULT_TODAY}'),
l AS (SELECT DISTINCT feed_day, fetched_at, payload FROM d
      WHERE (fetched_at, payload) = (SELECT (x.fetched_at, x.payload) FROM d x WHERE x.feed_day = d.feed_day
                                     ORDER BY x.fetched_at DESC, x.payload DESC LIMIT 1)),
r AS ({_json_rates_sql('l')})
SELECT feed_day AS rate_day, currency, rate FROM r
"""
    return out


def _current_anchors_sql():
    from fintally.plans.cashflow import CURRENT_ANCHORS_SQL
    return CURRENT_ANCHORS_SQL


def _json_rates_sql(source: str) -> str:
    from fintally.plans.fx import JSON_FX_RATES_SQL
    return JSON_FX_RATES_SQL.replace("FROM fx_feed WHERE", f"FROM {source} WHERE")


_ORACLES = _sql()
REPLACE_YEAR_SQL = _ORACLES["replace_year"]
UPSERT_BALANCE_SQL = _ORACLES["upsert_balance"]
NEW_DIMENSION_MEMBERS_SQL = _ORACLES["new_dimension_members"]
RESOLVE_KEYS_SQL = _ORACLES["resolve_keys"]
BUDGET_WORKBOOK_LOAD_SQL = _ORACLES["budget_workbook_load"]
LEDGER_VALIDATION_SQL = _ORACLES["ledger_validation"]
APPEND_AFTER_WATERMARK_SQL = _ORACLES["append_after_watermark"]
MISSING_DAYS_SQL = _ORACLES["missing_days"]
REPLACE_TABLE_SQL = _ORACLES["replace_table"]
FX_RATES_LOAD_SQL = _ORACLES["fx_rates_load"]
