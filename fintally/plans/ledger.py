"""The ledger: current entries, their joined view, validation and arrival checks.

``cash_entries`` is an append-only log of ledger lines per book. A line is
identified by ``(book_id, entry_id)``; a later ``loaded_at`` corrects it, and an
exact re-delivery repeats it. Reports read the current state of that log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fintally.operators.latest import latest_per_key
from fintally.sources.tables import Tables

REALITY, FORECAST = 1, 2
VERSION_NAMES = {REALITY: "Reality", FORECAST: "Forecast"}


def current_entries(entries: DataFrame) -> DataFrame:
    """One row per ``(book_id, entry_id)``: the line with the greatest ``loaded_at``.

    Rows equal in key and load time are copies, so repeats collapse to one.
    """
    return latest_per_key(entries, ["book_id", "entry_id"], ["loaded_at"])


def version_name(version_id) -> F.Column:
    return (F.when(version_id == REALITY, F.lit(VERSION_NAMES[REALITY]))
            .when(version_id == FORECAST, F.lit(VERSION_NAMES[FORECAST])))


LEAN_COLUMNS = ["book_id", "entry_id", "account_id", "version_id", "amount", "entry_date", "loaded_at"]


def lean_current_entries(entries: DataFrame) -> DataFrame:
    """Current lines without their notes, for reports that never show them.

    Rows equal in key and load time are copies, so projecting before picking the
    latest version is exact; it keeps long notes out of the scan and the shuffle.
    """
    return current_entries(entries.select(*LEAN_COLUMNS))


def transactions_view(entries: DataFrame, chart: DataFrame, with_note: bool = True) -> DataFrame:
    """Current lines of known accounts and versions, with chart names and calendar month.

    A line whose account is missing from the chart, or whose version is neither
    Reality nor Forecast, is left out; its date may be NULL (year and month NULL).
    Without ``with_note`` the note column is NULL and never read.
    """
    current = (current_entries(entries) if with_note else
               lean_current_entries(entries).withColumn("note", F.lit(None).cast("string")))
    current = current.filter(F.col("version_id").isin(REALITY, FORECAST))
    names = chart.select("account_id", "account_name", "category_name", "type_name")
    return (current.join(names, "account_id", "inner")
            .select("book_id", "entry_id",
                    F.year("entry_date").alias("year"), F.month("entry_date").alias("month"),
                    "type_name", "category_name", "account_name", "amount", "note",
                    version_name(F.col("version_id")).alias("version")))


def validate_ledger(entries: DataFrame, chart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ledger rows into quarantined rows (with a reason) and the current ledger.

    Each failing input row is reported once with the first failing check:
    ``null_date``, ``unknown_account``, ``unknown_version``, ``superseded``
    (a later load of the same book and entry exists) or ``repeat`` (of n identical
    rows, n - 1 are repeats). Rows passing every check form the current ledger.
    """
    cols = entries.columns
    distinct = entries.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    known = chart.select("account_id").distinct().withColumn("_known", F.lit(True))
    latest = Window.partitionBy("book_id", "entry_id")
    checked = (distinct.join(known, "account_id", "left")
               .withColumn("_latest", F.max("loaded_at").over(latest))
               .withColumn("_reason",
                           F.when(F.col("entry_date").isNull(), "null_date")
                           .when(F.col("_known").isNull(), "unknown_account")
                           .when(~F.col("version_id").isin(REALITY, FORECAST), "unknown_version")
                           .when(F.col("loaded_at") < F.col("_latest"), "superseded")))
    failed = checked.filter(F.col("_reason").isNotNull()).withColumn("_copies", F.col("_n"))
    repeats = (checked.filter(F.col("_reason").isNull() & (F.col("_n") > 1))
               .withColumn("_reason", F.lit("repeat")).withColumn("_copies", F.col("_n") - 1))
    quarantine = (failed.unionByName(repeats)
                  .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
                  .select(*cols, F.col("_reason").alias("reason")))
    passed = checked.filter(F.col("_reason").isNull()).select(*cols)
    return quarantine, passed


def late_arrivals(entries: DataFrame, grace_days: int = 31) -> DataFrame:
    """Actual lines loaded after their month closed, per book and month.

    A line is late when it was loaded after the start (UTC) of the day
    ``grace_days`` after the last day of its entry month. Identical rows count once.
    """
    deadline = F.unix_date(F.date_add(F.last_day("entry_date"), grace_days)).cast("bigint") * 86400
    # Rows equal in (book_id, entry_id, loaded_at) are copies, so de-duplicating
    # the projected columns is exact and keeps notes out of the shuffle.
    late = (entries
            .filter((F.col("version_id") == REALITY) & F.col("entry_date").isNotNull())
            .filter(F.unix_micros("loaded_at") > deadline * 1_000_000)
            .select("book_id", "entry_id", "loaded_at", "entry_date", "amount")
            .distinct())
    return (late.groupBy("book_id", F.year("entry_date").alias("year"),
                         F.month("entry_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("late_lines"), F.sum("amount").alias("late_amount"),
                 F.max("loaded_at").alias("last_loaded_at")))


def active_books(entries: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate count of distinct books with actual lines per calendar month (HyperLogLog++).

    A relative standard error of 1% keeps estimates well inside 5% of the exact
    count; each month's sketch is a fixed 16K registers, merged after partial
    aggregation, so no task ever holds a month's book ids.
    """
    return (entries
            .filter((F.col("version_id") == REALITY) & F.col("entry_date").isNotNull())
            .groupBy(F.year("entry_date").alias("year"), F.month("entry_date").alias("month"))
            .agg(F.approx_count_distinct("book_id", relative_error).cast("bigint").alias("books")))


# Runners over a folder of stored tables.

def run_ledger_current_entries(spark: SparkSession, folder: str) -> DataFrame:
    return current_entries(Tables(spark, folder).cash_entries)


def run_transactions_view(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return transactions_view(t.cash_entries, t.account_chart)


def run_ledger_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(Tables(spark, folder).cash_entries)


def run_active_books_approx(spark: SparkSession, folder: str) -> DataFrame:
    return active_books(Tables(spark, folder).cash_entries)


# The same results stated in SQL (DuckDB dialect) over the stored tables, stating each result
# declaratively so that the aggregation and window rewrites above can be checked.

CURRENT_LEDGER_SQL = """
SELECT DISTINCT e.book_id, e.entry_id, e.account_id, e.version_id, e.amount, e.note,
       e.entry_date, e.loaded_at
FROM cash_entries e
WHERE e.loaded_at = (SELECT max(x.loaded_at) FROM cash_entries x
                     WHERE x.book_id = e.book_id AND x.entry_id = e.entry_id)
"""

TRANSACTIONS_VIEW_SQL = f"""
WITH cur AS ({CURRENT_LEDGER_SQL})
SELECT c.book_id, c.entry_id, CAST(year(c.entry_date) AS INTEGER) AS year,
       CAST(month(c.entry_date) AS INTEGER) AS month, a.type_name, a.category_name,
       a.account_name, c.amount, c.note,
       CASE c.version_id WHEN 1 THEN 'Reality' WHEN 2 THEN 'Forecast' END AS version
FROM cur c JOIN account_chart a ON a.account_id = c.account_id
WHERE c.version_id IN (1, 2)
"""

LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM cash_entries
           WHERE version_id = 1 AND entry_date IS NOT NULL
             AND epoch_us(loaded_at) > epoch_us(CAST(last_day(entry_date) + INTERVAL 31 DAY AS DATE)::TIMESTAMP))
SELECT book_id, CAST(year(entry_date) AS INTEGER) AS year, CAST(month(entry_date) AS INTEGER) AS month,
       count(*) AS late_lines, sum(amount)::BIGINT AS late_amount, max(loaded_at) AS last_loaded_at
FROM d GROUP BY 1, 2, 3
"""

ACTIVE_BOOKS_EXACT_SQL = """
SELECT CAST(year(entry_date) AS INTEGER) AS year, CAST(month(entry_date) AS INTEGER) AS month,
       count(DISTINCT book_id) AS books
FROM cash_entries WHERE version_id = 1 AND entry_date IS NOT NULL GROUP BY 1, 2
"""

LEDGER_QUARANTINE_SQL = """
WITH g AS (
  SELECT book_id, entry_id, account_id, version_id, amount, note, entry_date, loaded_at,
         count(*) AS n
  FROM cash_entries GROUP BY ALL),
r AS (
  SELECT g.*,
    CASE WHEN entry_date IS NULL THEN 'null_date'
         WHEN NOT EXISTS (SELECT 1 FROM account_chart a WHERE a.account_id = g.account_id)
           THEN 'unknown_account'
         WHEN version_id NOT IN (1, 2) THEN 'unknown_version'
         WHEN EXISTS (SELECT 1 FROM cash_entries x WHERE x.book_id = g.book_id
                      AND x.entry_id = g.entry_id AND x.loaded_at > g.loaded_at) THEN 'superseded'
         WHEN n > 1 THEN 'repeat' END AS reason
  FROM g)
SELECT book_id, entry_id, account_id, version_id, amount, note, entry_date, loaded_at, reason
FROM r, range(CAST(CASE WHEN reason = 'repeat' THEN n - 1 ELSE n END AS BIGINT)) t(i)
WHERE reason IS NOT NULL
"""
