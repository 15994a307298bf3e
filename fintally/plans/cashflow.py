"""Cash-flow reports and anchored balances per book.

Monthly cash flow is one conditional aggregation over the ledger view (net,
revenues, costs and the six category totals in a single pass). Balances are
rolled backward and forward from the book's latest known balance: the ledger is
first reduced to daily totals per book, so the per-book window that carries the
running sum sees at most one row per month, however many lines a book has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fintally.operators.latest import latest_per_key
from fintally.plans.ledger import (CURRENT_LEDGER_SQL, FORECAST, REALITY, lean_current_entries,
                                    transactions_view)
from fintally.sources.tables import Tables

# Category names of the chart of accounts, in report column order.
CATEGORIES = ["Job", "Passive", "Rest", "Needs", "Wants", "Savings"]
MEASURES = ["cashflow", "revenues", "costs"] + [c.lower() for c in CATEGORIES]


def cashflow_month(view: DataFrame) -> DataFrame:
    """Nine measures per book and month over both versions.

    ``revenues`` and ``costs`` are NULL in a month without a line of that type;
    category totals are 0 in a month without a line of that category.
    """
    amount = F.col("amount")
    cats = [F.coalesce(F.sum(F.when(F.col("category_name") == c, amount)), F.lit(0))
            .cast("bigint").alias(c.lower()) for c in CATEGORIES]
    return (view.filter(F.col("year").isNotNull())
            .groupBy("book_id", "year", "month")
            .agg(F.sum(amount).alias("cashflow"),
                 F.sum(F.when(F.col("type_name") == "Revenue", amount)).alias("revenues"),
                 F.sum(F.when(F.col("type_name") == "Cost", amount)).alias("costs"),
                 *cats))


def cashflow_year(monthly: DataFrame) -> DataFrame:
    """The monthly measures summed per book and year (NULL only when NULL every month)."""
    return monthly.groupBy("book_id", "year").agg(*[F.sum(m).alias(m) for m in MEASURES])


def current_anchors(anchors: DataFrame) -> DataFrame:
    """One balance per book and date: the latest loaded, the larger balance on a tie."""
    dated = anchors.filter(F.col("anchor_date").isNotNull())
    return (latest_per_key(dated, ["book_id", "anchor_date"], ["loaded_at", "balance"])
            .select("book_id", "anchor_date", "balance"))


def book_anchor(anchors: DataFrame) -> DataFrame:
    """Per book, the anchor with the latest date: ``anchor_date`` A and ``balance`` B."""
    cur = current_anchors(anchors)
    return (cur.groupBy("book_id")
            .agg(F.max_by(F.struct("anchor_date", "balance"), "anchor_date").alias("a"))
            .select("book_id", F.col("a.anchor_date").alias("anchor_date"),
                    F.col("a.balance").alias("balance")))


def balance_month(entries: DataFrame, anchors: DataFrame) -> DataFrame:
    """Opening balance, flow and closing balance per book and month.

    ``balance_eop = B + (amounts dated up to the month end) - (amounts dated before A)``
    for the book's latest anchor (A, B); ``balance_bop = balance_eop - cashflow``.
    Books without an anchor give no rows; months without lines give no row.
    """
    current = (lean_current_entries(entries)
               .filter(F.col("entry_date").isNotNull()
                       & F.col("version_id").isin(REALITY, FORECAST)))
    daily = current.groupBy("book_id", "entry_date").agg(F.sum("amount").alias("amount"))
    anchored = daily.join(book_anchor(anchors), "book_id", "inner")
    monthly = (anchored
               .groupBy("book_id", F.year("entry_date").alias("year"),
                        F.month("entry_date").alias("month"))
               .agg(F.sum("amount").alias("cashflow"),
                    F.sum(F.when(F.col("entry_date") < F.col("anchor_date"), F.col("amount"))
                          .otherwise(0)).alias("_before"),
                    F.first("balance").alias("_b")))
    book = Window.partitionBy("book_id")
    running = book.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    eop = F.col("_b") + F.sum("cashflow").over(running) - F.sum("_before").over(book)
    return (monthly.withColumn("balance_eop", eop.cast("bigint"))
            .select("book_id", "year", "month",
                    (F.col("balance_eop") - F.col("cashflow")).alias("balance_bop"),
                    F.col("cashflow").cast("bigint").alias("cashflow"), "balance_eop"))


def book_monthly_statement(monthly: DataFrame, balances: DataFrame) -> DataFrame:
    """Cash-flow totals and balances side by side per book and month (full outer)."""
    flow = monthly.select("book_id", "year", "month", "revenues", "costs",
                          F.col("cashflow").alias("cashflow_reported"))
    bal = balances.select("book_id", "year", "month", "balance_bop",
                          F.col("cashflow").alias("cashflow_all"), "balance_eop")
    return (flow.join(bal, ["book_id", "year", "month"], "full")
            .select("book_id", "year", "month", "revenues", "costs", "cashflow_reported",
                    "balance_bop", "cashflow_all", "balance_eop"))


def budget_variance_month(view: DataFrame) -> DataFrame:
    """Actual against forecast per book, month and category, and their difference."""
    actual = F.coalesce(F.sum(F.when(F.col("version") == "Reality", F.col("amount"))), F.lit(0))
    forecast = F.coalesce(F.sum(F.when(F.col("version") == "Forecast", F.col("amount"))), F.lit(0))
    return (view.filter(F.col("year").isNotNull())
            .groupBy("book_id", "year", "month", "category_name")
            .agg(actual.cast("bigint").alias("actual"), forecast.cast("bigint").alias("forecast"))
            .withColumn("variance", F.col("actual") - F.col("forecast")))


def cash_position(entries: DataFrame, anchors: DataFrame) -> DataFrame:
    """Current cash per book: latest anchor B plus actual amounts dated on or after A.

    ``value`` is NULL when the book has no such line; books without an anchor give no row.
    """
    actual = (lean_current_entries(entries)
              .filter((F.col("version_id") == REALITY) & F.col("entry_date").isNotNull())
              .groupBy("book_id", "entry_date").agg(F.sum("amount").alias("amount")))
    anchor = book_anchor(anchors)
    after = (actual.join(anchor.select("book_id", "anchor_date"), "book_id", "inner")
             .filter(F.col("entry_date") >= F.col("anchor_date"))
             .groupBy("book_id").agg(F.sum("amount").alias("_flow")))
    return (anchor.join(after, "book_id", "left")
            .select("book_id", F.lit("cash").alias("asset"),
                    (F.col("balance") + F.col("_flow")).cast("bigint").alias("value")))


def balance_reconciliation(entries: DataFrame, anchors: DataFrame) -> DataFrame:
    """Each recorded balance beside the one that the previous balance and the ledger lead to.

    Actual lines dated from the previous anchor up to the day before this one are
    added to the previous balance; ``difference`` is 0 when they explain the change. A
    book's first anchor gives no row. Anchors and daily totals of a book are sorted
    once, with an anchor before the lines of its own day.
    """
    amounts = (lean_current_entries(entries)
               .filter((F.col("version_id") == REALITY) & F.col("entry_date").isNotNull())
               .groupBy("book_id", F.col("entry_date").alias("anchor_date")).agg(F.sum("amount").alias("_amount")))
    events = (current_anchors(anchors).withColumn("_line", F.lit(0))
              .unionByName(amounts.withColumn("_line", F.lit(1)), allowMissingColumns=True))
    book = Window.partitionBy("book_id")
    flow = F.coalesce(F.sum("_amount").over(book.orderBy("anchor_date", "_line")), F.lit(0))
    placed = events.withColumn("_flow", flow).filter(F.col("_line") == 0)

    def previous(name: str) -> Column:
        return F.lag(name).over(book.orderBy("anchor_date"))

    expected = previous("balance") + F.col("_flow") - previous("_flow")
    return (placed.select("book_id", "anchor_date", previous("anchor_date").alias("previous_date"),
                          expected.cast("bigint").alias("expected_balance"), "balance")
            .filter(F.col("previous_date").isNotNull())
            .withColumn("difference", F.col("balance") - F.col("expected_balance")))


# Runners over a folder of stored tables.

def run_balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return balance_reconciliation(t.cash_entries, t.balance_anchors)


def run_cashflow_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cashflow_month(transactions_view(t.cash_entries, t.account_chart, with_note=False))


def run_cashflow_year(spark: SparkSession, folder: str) -> DataFrame:
    return cashflow_year(run_cashflow_month(spark, folder))


def run_balance_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return balance_month(t.cash_entries, t.balance_anchors)


def monthly_statement(entries: DataFrame, chart: DataFrame, anchors: DataFrame) -> DataFrame:
    """The monthly statement in one pass over the ledger.

    The ledger is reduced to current lines once; chart accounts are tagged by a
    left join, so reported totals (chart accounts only) and the full flow come
    from the same daily and monthly aggregations. A month appears when it has a
    chart line (cash-flow columns) or its book has an anchor (balance columns).
    """
    current = (lean_current_entries(entries)
               .filter(F.col("entry_date").isNotNull()
                       & F.col("version_id").isin(REALITY, FORECAST)))
    names = chart.select("account_id", "type_name").withColumn("_known", F.lit(1))
    amount, known = F.col("amount"), F.col("_known") == 1
    daily = (current.join(names, "account_id", "left")
             .groupBy("book_id", "entry_date")
             .agg(F.sum("amount").alias("_all"),
                  F.sum(F.when(known, amount)).alias("_reported"),
                  F.count(F.when(known, 1)).alias("_n_reported"),
                  F.sum(F.when(F.col("type_name") == "Revenue", amount)).alias("_rev"),
                  F.sum(F.when(F.col("type_name") == "Cost", amount)).alias("_cost")))
    anchored = daily.join(book_anchor(anchors), "book_id", "left")
    monthly = (anchored
               .groupBy("book_id", F.year("entry_date").alias("year"), F.month("entry_date").alias("month"))
               .agg(F.sum("_all").alias("cashflow_all"), F.sum("_reported").alias("_reported"),
                    F.sum("_n_reported").alias("_n_reported"), F.sum("_rev").alias("revenues"),
                    F.sum("_cost").alias("costs"),
                    F.sum(F.when(F.col("entry_date") < F.col("anchor_date"), F.col("_all")).otherwise(0))
                    .alias("_before"),
                    F.first("balance", ignorenulls=True).alias("_b")))
    book = Window.partitionBy("book_id")
    running = book.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    eop = (F.col("_b") + F.sum("cashflow_all").over(running) - F.sum("_before").over(book)).cast("bigint")
    reported = F.col("_n_reported") > 0
    return (monthly.withColumn("balance_eop", eop)
            .filter(reported | F.col("_b").isNotNull())
            .select("book_id", "year", "month",
                    F.when(reported, F.col("revenues")).alias("revenues"),
                    F.when(reported, F.col("costs")).alias("costs"),
                    F.when(reported, F.col("_reported")).cast("bigint").alias("cashflow_reported"),
                    (F.col("balance_eop") - F.col("cashflow_all")).alias("balance_bop"),
                    F.when(F.col("_b").isNotNull(), F.col("cashflow_all")).cast("bigint").alias("cashflow_all"),
                    "balance_eop"))


def run_book_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return monthly_statement(t.cash_entries, t.account_chart, t.balance_anchors)


def run_budget_variance_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return budget_variance_month(transactions_view(t.cash_entries, t.account_chart, with_note=False))


def run_current_anchors(spark: SparkSession, folder: str) -> DataFrame:
    return current_anchors(Tables(spark, folder).balance_anchors)


def run_cash_position(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cash_position(t.cash_entries, t.balance_anchors)


# The same results stated in SQL (DuckDB dialect) over the stored tables.

_VIEW = """
WITH cur AS (
  SELECT DISTINCT e.* FROM cash_entries e
  WHERE e.loaded_at = (SELECT max(x.loaded_at) FROM cash_entries x
                       WHERE x.book_id = e.book_id AND x.entry_id = e.entry_id)),
v AS (
  SELECT c.book_id, CAST(year(c.entry_date) AS INTEGER) AS year,
         CAST(month(c.entry_date) AS INTEGER) AS month, a.type_name, a.category_name,
         c.amount, c.version_id
  FROM cur c JOIN account_chart a ON a.account_id = c.account_id
  WHERE c.version_id IN (1, 2) AND c.entry_date IS NOT NULL)
"""

MONTHLY_CASHFLOW_SQL = _VIEW + """
SELECT book_id, year, month, sum(amount)::BIGINT AS cashflow,
  sum(amount) FILTER (WHERE type_name = 'Revenue')::BIGINT AS revenues,
  sum(amount) FILTER (WHERE type_name = 'Cost')::BIGINT AS costs,
  coalesce(sum(amount) FILTER (WHERE category_name = 'Job'), 0)::BIGINT AS job,
  coalesce(sum(amount) FILTER (WHERE category_name = 'Passive'), 0)::BIGINT AS passive,
  coalesce(sum(amount) FILTER (WHERE category_name = 'Rest'), 0)::BIGINT AS rest,
  coalesce(sum(amount) FILTER (WHERE category_name = 'Needs'), 0)::BIGINT AS needs,
  coalesce(sum(amount) FILTER (WHERE category_name = 'Wants'), 0)::BIGINT AS wants,
  coalesce(sum(amount) FILTER (WHERE category_name = 'Savings'), 0)::BIGINT AS savings
FROM v GROUP BY 1, 2, 3
"""

YEARLY_CASHFLOW_SQL = f"""
WITH m AS ({MONTHLY_CASHFLOW_SQL})
SELECT book_id, year, sum(cashflow)::BIGINT AS cashflow, sum(revenues)::BIGINT AS revenues,
  sum(costs)::BIGINT AS costs, sum(job)::BIGINT AS job, sum(passive)::BIGINT AS passive,
  sum(rest)::BIGINT AS rest, sum(needs)::BIGINT AS needs, sum(wants)::BIGINT AS wants,
  sum(savings)::BIGINT AS savings
FROM m GROUP BY 1, 2
"""

_ANCHOR = """
cur_anchor AS (
  SELECT book_id, anchor_date, max(balance) AS balance FROM balance_anchors b
  WHERE anchor_date IS NOT NULL
    AND loaded_at = (SELECT max(x.loaded_at) FROM balance_anchors x
                     WHERE x.book_id = b.book_id AND x.anchor_date = b.anchor_date)
  GROUP BY 1, 2),
anchor AS (
  SELECT * FROM cur_anchor c
  WHERE anchor_date = (SELECT max(y.anchor_date) FROM cur_anchor y WHERE y.book_id = c.book_id))
"""

CURRENT_ANCHORS_SQL = "WITH " + _ANCHOR + " SELECT * FROM cur_anchor"

MONTHLY_BALANCE_SQL = """
WITH cur AS (
  SELECT DISTINCT e.* FROM cash_entries e
  WHERE e.entry_date IS NOT NULL AND e.version_id IN (1, 2)
    AND e.loaded_at = (SELECT max(x.loaded_at) FROM cash_entries x
                       WHERE x.book_id = e.book_id AND x.entry_id = e.entry_id)),
""" + _ANCHOR + """,
months AS (
  SELECT book_id, CAST(year(entry_date) AS INTEGER) AS year,
         CAST(month(entry_date) AS INTEGER) AS month, sum(amount) AS cashflow
  FROM cur GROUP BY 1, 2, 3),
eop AS (
  SELECT m.book_id, m.year, m.month, m.cashflow,
    a.balance
    + (SELECT coalesce(sum(c.amount), 0) FROM cur c WHERE c.book_id = m.book_id
         AND c.entry_date <= last_day(make_date(m.year, m.month, 1)))
    - (SELECT coalesce(sum(c.amount), 0) FROM cur c WHERE c.book_id = m.book_id
         AND c.entry_date < a.anchor_date) AS balance_eop
  FROM months m JOIN anchor a ON a.book_id = m.book_id)
SELECT book_id, year, month, (balance_eop - cashflow)::BIGINT AS balance_bop,
       cashflow::BIGINT AS cashflow, balance_eop::BIGINT AS balance_eop
FROM eop
"""

BALANCE_RECONCILIATION_SQL = "WITH " + _ANCHOR + f""",
e AS (SELECT * FROM ({CURRENT_LEDGER_SQL}) WHERE version_id = 1 AND entry_date IS NOT NULL),
p AS (SELECT c.*, (SELECT max(x.anchor_date) FROM cur_anchor x WHERE x.book_id = c.book_id AND x.anchor_date < c.anchor_date)
        AS previous_date FROM cur_anchor c),
r AS (SELECT p.book_id, p.anchor_date, p.previous_date, p.balance, x.balance
        + (SELECT coalesce(sum(e.amount), 0) FROM e WHERE e.book_id = p.book_id AND e.entry_date >= p.previous_date
             AND e.entry_date < p.anchor_date) AS expected_balance
      FROM p JOIN cur_anchor x ON x.book_id = p.book_id AND x.anchor_date = p.previous_date)
SELECT book_id, anchor_date, previous_date, expected_balance::BIGINT AS expected_balance, balance,
  (balance - expected_balance)::BIGINT AS difference FROM r
"""

BOOK_STATEMENT_SQL = f"""
WITH f AS ({MONTHLY_CASHFLOW_SQL}), b AS ({MONTHLY_BALANCE_SQL})
SELECT coalesce(f.book_id, b.book_id) AS book_id, coalesce(f.year, b.year) AS year,
       coalesce(f.month, b.month) AS month, f.revenues, f.costs, f.cashflow AS cashflow_reported,
       b.balance_bop, b.cashflow AS cashflow_all, b.balance_eop
FROM f FULL JOIN b ON f.book_id = b.book_id AND f.year = b.year AND f.month = b.month
"""

BUDGET_VARIANCE_SQL = _VIEW + """
SELECT book_id, year, month, category_name,
  coalesce(sum(amount) FILTER (WHERE version_id = 1), 0)::BIGINT AS actual,
  coalesce(sum(amount) FILTER (WHERE version_id = 2), 0)::BIGINT AS forecast,
  (coalesce(sum(amount) FILTER (WHERE version_id = 1), 0)
   - coalesce(sum(amount) FILTER (WHERE version_id = 2), 0))::BIGINT AS variance
FROM v GROUP BY 1, 2, 3, 4
"""

CASH_POSITION_SQL = """
WITH cur AS (
  SELECT DISTINCT e.* FROM cash_entries e
  WHERE e.loaded_at = (SELECT max(x.loaded_at) FROM cash_entries x
                       WHERE x.book_id = e.book_id AND x.entry_id = e.entry_id)),
""" + _ANCHOR + """
SELECT a.book_id, 'cash' AS asset,
  (a.balance + (SELECT sum(c.amount) FROM cur c WHERE c.book_id = a.book_id
                AND c.version_id = 1 AND c.entry_date >= a.anchor_date))::BIGINT AS value
FROM anchor a
"""
