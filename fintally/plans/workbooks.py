"""Budget workbooks: ledger lines, budget matrix and forecast maintenance.

One workbook per book and year holds a ``Metrics`` sheet (accounts, year,
opening balance), twelve month sheets with the booked revenue and cost lines,
and ``Forecast`` / ``Report`` sheets with one row per account and a column per
month. Everything here is computed for all workbooks in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fintally import DEFAULT_TODAY
from fintally.functions.amounts import decimal_style, int_style
from fintally.sources.sheets import (MONTH_SHEETS, distinct_cells, sheet_parameters, sheet_rows,
                                     sheet_until_blank, valid_year, workbook_years)
from fintally.sources.tables import Tables

FORECAST_SHEET, REPORT_SHEET = "Forecast", "Report"
# Account rows of the Forecast and Report sheets: revenues, then costs.
BUDGET_ROWS = ((8, 19, "R"), (23, 40, "C"))


def _month_no(sheet: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTH_SHEETS]), sheet).cast("int")


def _today(today) -> dt.date:
    return today if isinstance(today, dt.date) else dt.date.fromisoformat(str(today))


def _side(row: Column) -> Column:
    side = None
    for lo, hi, name in BUDGET_ROWS:
        cond = row.between(lo, hi)
        side = F.when(cond, F.lit(name)) if side is None else side.when(cond, F.lit(name))
    return side


def _with_year(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """``rows`` with the year of their workbook, 0 where it names none."""
    return (rows.join(workbook_years(cells), "workbook", "left")
            .withColumn("year", F.coalesce("year", F.lit(0))))


def ledger_entries(cells: DataFrame) -> DataFrame:
    """Booked lines of the month sheets as typed ledger lines (version Reality).

    The id is ``{year}_{month}_{R|C}_{row}``; costs are negated; the line is
    dated on the first day of its month; an empty note becomes NULL.
    """
    lines = sheet_until_blank(cells)
    month = _month_no(F.col("sheet"))
    amount = int_style(F.col("amount_text"))
    return (_with_year(lines, cells)
            .select("book_id",
                    F.concat_ws("_", F.col("year").cast("string"), month.cast("string"),
                                F.col("side"), F.col("row_no").cast("string")).alias("entry_id"),
                    F.col("key").alias("account_name"),
                    F.when(F.col("side") == "C", -amount).otherwise(amount).alias("amount"),
                    F.when(F.col("note_text") != "", F.col("note_text")).alias("note"),
                    F.make_date(valid_year(F.col("year")), month, F.lit(1)).alias("entry_date"),
                    F.lit(1).cast("bigint").alias("version_id")))


def parse_amounts(cells: DataFrame) -> DataFrame:
    """Amount cells of month sheets (columns 2 and 6) and budget sheets (2-13) in both styles."""
    picked = (distinct_cells(cells)
              .filter(F.col("row_no") >= 2)
              .filter((F.col("sheet").isin(MONTH_SHEETS) & F.col("col_no").isin(2, 6))
                      | (F.col("sheet").isin(FORECAST_SHEET, REPORT_SHEET)
                         & F.col("col_no").between(2, 13))))
    return picked.select("workbook", "sheet", "row_no", "col_no", "value",
                         int_style(F.col("value")).alias("int_amount"),
                         decimal_style(F.col("value")).alias("dec_amount"))


def _budget_rows(cells: DataFrame, sheets) -> DataFrame:
    return (sheet_rows(cells, sheets, list(range(1, 14)))
            .withColumn("side", _side(F.col("row_no")))
            .filter(F.col("side").isNotNull()))


def _months(prefix: str = "c") -> Column:
    """One struct per month 1..12 holding the month and its cell (column month + 1)."""
    return F.explode(F.array(*[F.struct(F.lit(m).alias("month"), F.col(f"{prefix}{m + 1}").alias("text"))
                               for m in range(1, 13)]))


def budget_matrix(cells: DataFrame) -> DataFrame:
    """Forecast and Report sheets unpivoted to (account row, month) with integer amounts.

    Account rows are 8-19 (revenues) and 23-40 (costs) with a non-empty name in
    column 1; an absent or blank month cell reads as 0. Costs stay positive.
    """
    rows = (_budget_rows(cells, [FORECAST_SHEET, REPORT_SHEET])
            .filter(F.col("c1").isNotNull() & (F.col("c1") != "")))
    return (rows.select("book_id", "workbook", "sheet", "row_no", "side",
                        F.col("c1").alias("account_name"), _months().alias("m"))
            .select("book_id", "workbook", "sheet", "row_no", "side", "account_name",
                    F.col("m.month").alias("month"), int_style(F.col("m.text")).alias("amount")))


def _forecast_vs_report(cells: DataFrame) -> DataFrame:
    """Per workbook, Forecast account row and month: forecast f, actual a (Report, same cell).

    Both sheets are gathered by one aggregation per (workbook, row), so the
    Report value needs no join; a missing Report sheet or cell reads as 0.
    """
    picked = cells.filter(F.col("sheet").isin(FORECAST_SHEET, REPORT_SHEET) & F.col("col_no").between(1, 13))
    rows = picked.groupBy("workbook", "row_no").agg(
        F.first("book_id").alias("book_id"),
        *[F.max(F.when((F.col("sheet") == FORECAST_SHEET) & (F.col("col_no") == c), F.col("value")))
          .alias(f"f{c}") for c in range(1, 14)],
        *[F.max(F.when((F.col("sheet") == REPORT_SHEET) & (F.col("col_no") == c), F.col("value")))
          .alias(f"a{c}") for c in range(2, 14)])
    rows = (rows.withColumn("side", _side(F.col("row_no")))
            .filter(F.col("side").isNotNull() & F.col("f1").isNotNull() & (F.col("f1") != "")))
    months = F.explode(F.array(*[F.struct(F.lit(m).alias("month"),
                                          F.col(f"f{m + 1}").alias("f"),
                                          F.col(f"a{m + 1}").alias("a")) for m in range(1, 13)]))
    rows = rows.select("book_id", "workbook", "row_no", "side", F.col("f1").alias("account_name"), months.alias("m"))
    return (_with_year(rows, cells)
            .select("book_id", "workbook", "year", "row_no", "side", "account_name",
                    F.col("m.month").alias("month"),
                    int_style(F.col("m.f")).alias("forecast"),
                    int_style(F.col("m.a")).alias("actual")))


def _period_cmp(year: Column, month: Column, today) -> Column:
    """-1, 0 or 1 as (year, month) is before, equal to or after today's month."""
    t = _today(today)
    key = year * 12 + month
    now = t.year * 12 + t.month
    return F.when(key < now, -1).when(key == now, 0).otherwise(1)


def forecast_rollforward(cells: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Past months take the actual, the current month the larger of the two, later months stay."""
    fr = _forecast_vs_report(cells)
    cmp = _period_cmp(F.col("year"), F.col("month"), today)
    new = (F.when(cmp < 0, F.col("actual"))
           .when(cmp == 0, F.greatest("forecast", "actual"))
           .otherwise(F.col("forecast")))
    return fr.select("book_id", "workbook", "row_no", "month", "forecast", "actual",
                     new.alias("new_forecast"), (new != F.col("forecast")).alias("changed"))


def rolled_forecast_cells(cells: DataFrame, rolled: DataFrame) -> DataFrame:
    """The cell table with changed Forecast month cells replaced by the rolled-forward values."""
    changed = (rolled.filter("changed")
               .select("workbook", F.lit(FORECAST_SHEET).alias("sheet"), "row_no",
                       (F.col("month") + 1).alias("col_no"),
                       F.col("new_forecast").cast("string").alias("_new"), "book_id"))
    base = distinct_cells(cells)
    kept = base.join(changed.select("workbook", "sheet", "row_no", "col_no"),
                     ["workbook", "sheet", "row_no", "col_no"], "left_anti")
    return kept.unionByName(changed.select("book_id", "workbook", "sheet", "row_no", "col_no",
                                           F.col("_new").alias("value")))


def forecast_remainder(cells: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Unrealised forecast from the current month on, as forecast ledger lines.

    Revenue rows emit ``forecast - actual`` when positive; cost rows emit
    ``actual - forecast`` when negative (costs are positive in the sheet). Ids
    carry the suffix ``_F``; lines are dated on the month's first day.
    """
    fr = _forecast_vs_report(cells).filter(_period_cmp(F.col("year"), F.col("month"), today) >= 0)
    amount = (F.when(F.col("side") == "R", F.col("forecast") - F.col("actual"))
              .otherwise(F.col("actual") - F.col("forecast")))
    keep = F.when(F.col("side") == "R", amount > 0).otherwise(amount < 0)
    return (fr.withColumn("amount", amount).filter(keep)
            .select("book_id",
                    F.concat_ws("_", F.col("year").cast("string"), F.col("month").cast("string"),
                                F.col("side"), F.col("row_no").cast("string"), F.lit("F"))
                    .alias("entry_id"),
                    "account_name", "amount",
                    F.make_date(valid_year(F.col("year")), F.col("month"), F.lit(1)).alias("entry_date"),
                    F.lit(2).cast("bigint").alias("version_id"),
                    F.lit("").alias("note")))


# Runners over a folder of stored tables.

def _cells(spark, folder):
    return Tables(spark, folder).workbook_cells


def run_sheet_ranges(spark: SparkSession, folder: str) -> DataFrame:
    from fintally.sources.sheets import sheet_ranges
    return sheet_ranges(_cells(spark, folder))


def run_sheet_until_blank(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_until_blank(_cells(spark, folder))


def run_sheet_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_parameters(_cells(spark, folder))


def run_parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return parse_amounts(_cells(spark, folder))


def run_ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_entries(_cells(spark, folder))


def run_budget_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return budget_matrix(_cells(spark, folder))


def forecast_rollforward_job(spark: SparkSession, cells: DataFrame, root: str,
                             today=DEFAULT_TODAY) -> DataFrame:
    """Roll every Forecast forward and write the workbooks' cells back with the changed values.

    The rolled rows are stored first, so the written cells and the returned
    rows come from one evaluation. Returns the stored rolled rows.
    """
    from fintally.sinks.store import read_snapshot, write_snapshot
    write_snapshot(forecast_rollforward(cells, today), f"{root}/rolled")
    rolled = read_snapshot(spark, f"{root}/rolled")
    write_snapshot(rolled_forecast_cells(cells, rolled), f"{root}/workbook_cells")
    return rolled


def run_forecast_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    from fintally.session import new_run_dir
    return forecast_rollforward_job(spark, _cells(spark, folder), new_run_dir(spark, "forecast_rollforward"))


def run_forecast_remainder(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_remainder(_cells(spark, folder))


# The same results stated in SQL (DuckDB dialect), stated per cell with correlated subqueries.

def int_style_sql(text: str) -> str:
    """Integer-style amount in DuckDB SQL (commas deleted, leading integer, else 0)."""
    return (f"coalesce(TRY_CAST(nullif(regexp_extract(replace({text}, ',', ''), "
            f"'^\\s*(-?[0-9]+)', 1), '') AS BIGINT), 0)")


_CELLS = "c AS (SELECT DISTINCT ON (workbook, sheet, row_no, col_no) * FROM workbook_cells)"

_YEAR = f"""
wy AS (SELECT w.workbook, any_value(w.book_id) AS book_id,
         coalesce((SELECT TRY_CAST(nullif(regexp_extract(c.value, '^\\s*([+-]?[0-9]+)', 1), '') AS INTEGER)
                   FROM c WHERE c.workbook = w.workbook AND c.sheet = 'Metrics'
                     AND c.row_no = 3 AND c.col_no = 11), 0) AS year
       FROM workbook_cells w GROUP BY w.workbook)
"""

SHEET_RANGES_SQL = f"""
WITH {_CELLS},
r AS (SELECT workbook, row_no, any_value(book_id) AS book_id,
        max(value) FILTER (WHERE col_no = 1) AS c1, max(value) FILTER (WHERE col_no = 2) AS c2
      FROM c WHERE sheet = 'Metrics' GROUP BY 1, 2)
SELECT book_id, workbook, row_no, CASE WHEN row_no <= 14 THEN 'R' ELSE 'C' END AS side,
       c1 AS account_name, c2 AS category_name
FROM r WHERE (row_no BETWEEN 3 AND 14 OR row_no BETWEEN 18 AND 35) AND c1 IS NOT NULL AND c1 <> ''
"""

SHEET_UNTIL_BLANK_SQL = f"""
WITH {_CELLS},
g AS (SELECT workbook, sheet, row_no, any_value(book_id) AS book_id,
        max(value) FILTER (WHERE col_no = 1) AS c1, max(value) FILTER (WHERE col_no = 2) AS c2,
        max(value) FILTER (WHERE col_no = 3) AS c3, max(value) FILTER (WHERE col_no = 5) AS c5,
        max(value) FILTER (WHERE col_no = 6) AS c6, max(value) FILTER (WHERE col_no = 7) AS c7
      FROM c WHERE sheet IN ('JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC')
        AND row_no >= 2 GROUP BY 1, 2, 3),
l AS (SELECT book_id, workbook, sheet, 'R' AS side, row_no, c1 AS key, c2 AS amount_text, c3 AS note_text FROM g
      UNION ALL
      SELECT book_id, workbook, sheet, 'C', row_no, c5, c6, c7 FROM g),
k AS (SELECT * FROM l WHERE key IS NOT NULL AND key <> '')
SELECT * FROM k
WHERE (SELECT count(*) FROM k k2 WHERE k2.workbook = k.workbook AND k2.sheet = k.sheet
         AND k2.side = k.side AND k2.row_no <= k.row_no) = k.row_no - 1
"""

SHEET_PARAMETERS_SQL = f"""
WITH {_CELLS}, {_YEAR},
m AS (SELECT workbook, row_no, max(value) FILTER (WHERE col_no = 10) AS c10,
        max(value) FILTER (WHERE col_no = 11) AS c11
      FROM c WHERE sheet = 'Metrics' GROUP BY 1, 2),
b AS (SELECT wy.*, (SELECT m.c11 FROM m WHERE m.workbook = wy.workbook AND m.c10 = 'Balance BOY'
                    ORDER BY m.row_no LIMIT 1) AS t,
        EXISTS (SELECT 1 FROM m WHERE m.workbook = wy.workbook AND m.c10 = 'Balance BOY') AS has_label
      FROM wy)
SELECT book_id, workbook, year,
  CASE WHEN t IS NOT NULL THEN {int_style_sql('t')} END AS balance_boy,
  CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS anchor_date
FROM b
"""

PARSE_AMOUNTS_SQL = f"""
WITH {_CELLS}
SELECT workbook, sheet, row_no, col_no, value, {int_style_sql('value')} AS int_amount,
  coalesce(round(TRY_CAST(nullif(regexp_extract(replace(value, ',', ''), '^\\s*(-?[0-9]+(\\.[0-9]+)?)', 1), '')
                          AS DECIMAL(38,18)), 2), 0)::DECIMAL(20,2) AS dec_amount
FROM c
WHERE row_no >= 2
  AND ((sheet IN ('JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC') AND col_no IN (2, 6))
       OR (sheet IN ('Forecast', 'Report') AND col_no BETWEEN 2 AND 13))
"""

LEDGER_ENTRIES_SQL = f"""
WITH {_CELLS}, {_YEAR},
u AS ({SHEET_UNTIL_BLANK_SQL}),
j AS (SELECT u.*, wy.year,
        list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], u.sheet) AS month
      FROM u JOIN wy ON wy.workbook = u.workbook)
SELECT book_id, year || '_' || month || '_' || side || '_' || row_no AS entry_id, key AS account_name,
  CASE WHEN side = 'C' THEN -{int_style_sql('amount_text')} ELSE {int_style_sql('amount_text')} END AS amount,
  nullif(note_text, '') AS note,
  CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, month, 1) END AS entry_date,
  CAST(1 AS BIGINT) AS version_id
FROM j
"""

BUDGET_MATRIX_SQL = f"""
WITH {_CELLS},
r AS (SELECT workbook, sheet, row_no, any_value(book_id) AS book_id,
        max(value) FILTER (WHERE col_no = 1) AS c1
      FROM c WHERE sheet IN ('Forecast', 'Report')
        AND (row_no BETWEEN 8 AND 19 OR row_no BETWEEN 23 AND 40) GROUP BY 1, 2, 3)
SELECT r.book_id, r.workbook, r.sheet, r.row_no, CASE WHEN r.row_no <= 19 THEN 'R' ELSE 'C' END AS side,
  r.c1 AS account_name, CAST(m AS INTEGER) AS month,
  {int_style_sql("(SELECT c.value FROM c WHERE c.workbook = r.workbook AND c.sheet = r.sheet AND c.row_no = r.row_no AND c.col_no = m + 1)")} AS amount
FROM r, range(1, 13) t(m) WHERE r.c1 IS NOT NULL AND r.c1 <> ''
"""

_FORECAST_VS_REPORT = f"""
fa AS (
  SELECT f.book_id, f.workbook, wy.year, f.row_no, f.side, f.account_name, f.month, f.amount AS forecast,
    {int_style_sql("(SELECT c.value FROM c WHERE c.workbook = f.workbook AND c.sheet = 'Report' AND c.row_no = f.row_no AND c.col_no = f.month + 1)")} AS actual
  FROM ({BUDGET_MATRIX_SQL}) f JOIN wy ON wy.workbook = f.workbook
  WHERE f.sheet = 'Forecast')
"""


def _rollforward_sql(today: dt.date) -> str:
    now = today.year * 12 + today.month
    return f"""
WITH {_CELLS}, {_YEAR}, {_FORECAST_VS_REPORT},
n AS (SELECT fa.*, CASE WHEN year * 12 + month < {now} THEN actual
                        WHEN year * 12 + month = {now} THEN greatest(forecast, actual)
                        ELSE forecast END AS new_forecast FROM fa)
SELECT book_id, workbook, row_no, month, forecast, actual, new_forecast,
       new_forecast <> forecast AS changed
FROM n
"""


def _remainder_sql(today: dt.date) -> str:
    now = today.year * 12 + today.month
    return f"""
WITH {_CELLS}, {_YEAR}, {_FORECAST_VS_REPORT},
n AS (SELECT fa.*, CASE WHEN side = 'R' THEN forecast - actual ELSE actual - forecast END AS amount
      FROM fa WHERE year * 12 + month >= {now})
SELECT book_id, year || '_' || month || '_' || side || '_' || row_no || '_F' AS entry_id,
  account_name, amount, CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, month, 1) END AS entry_date,
  CAST(2 AS BIGINT) AS version_id, '' AS note
FROM n WHERE (side = 'R' AND amount > 0) OR (side = 'C' AND amount < 0)
"""


FORECAST_ROLLFORWARD_SQL = _rollforward_sql(_today(DEFAULT_TODAY))
FORECAST_REMAINDER_SQL = _remainder_sql(_today(DEFAULT_TODAY))
