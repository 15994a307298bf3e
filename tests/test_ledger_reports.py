"""Ledger, cash-flow and balance reports: oracle SQL, hand-computed cases and laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fintally.plans import cashflow, ledger
from tests.helpers import assert_same_as_sql

CHART = [(1, "Salary", 1, "Job", 1, "Revenue"), (2, "Rent", 4, "Needs", 2, "Cost"),
         (3, "Shares", 5, "Savings", 2, "Cost")]
CHART_SCHEMA = ("account_id long, account_name string, category_id long, category_name string, "
                "type_id long, type_name string")
ENTRY_SCHEMA = ("book_id long, entry_id string, account_id long, version_id long, amount long, "
                "note string, entry_date date, loaded_at timestamp")
T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def entries(spark, rows):
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


@pytest.mark.parametrize("name,fn,sql", [
    ("ledger_current_entries", ledger.run_ledger_current_entries, ledger.CURRENT_LEDGER_SQL),
    ("transactions_view", ledger.run_transactions_view, ledger.TRANSACTIONS_VIEW_SQL),
    ("ledger_late_arrivals", ledger.run_ledger_late_arrivals, ledger.LATE_ARRIVALS_SQL),
    ("cashflow_month", cashflow.run_cashflow_month, cashflow.MONTHLY_CASHFLOW_SQL),
    ("cashflow_year", cashflow.run_cashflow_year, cashflow.YEARLY_CASHFLOW_SQL),
    ("balance_month", cashflow.run_balance_month, cashflow.MONTHLY_BALANCE_SQL),
    ("book_monthly_statement", cashflow.run_book_monthly_statement, cashflow.BOOK_STATEMENT_SQL),
    ("budget_variance_month", cashflow.run_budget_variance_month, cashflow.BUDGET_VARIANCE_SQL),
    ("current_anchors", cashflow.run_current_anchors, cashflow.CURRENT_ANCHORS_SQL),
    ("cash_position", cashflow.run_cash_position, cashflow.CASH_POSITION_SQL),
])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, request, name, fn, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_as_sql(fn(spark, folder), folder, sql)


def test_month_with_one_job_entry(spark):
    e = entries(spark, [(7, "2020_1_R_2", 1, 1, 100, None, dt.date(2020, 1, 1), T0)])
    chart = spark.createDataFrame(CHART, CHART_SCHEMA)
    r = cashflow.cashflow_month(ledger.transactions_view(e, chart)).collect()[0]
    assert (r.cashflow, r.revenues, r.costs, r.job, r.needs, r.savings) == (100, 100, None, 100, 0, 0)


def test_corrections_repeats_and_unknown_rows(spark):
    later = T0 + dt.timedelta(days=40)
    e = entries(spark, [
        (7, "a", 1, 1, 100, None, dt.date(2020, 1, 1), T0),
        (7, "a", 1, 1, 150, None, dt.date(2020, 1, 1), later),   # correction wins
        (7, "b", 2, 1, -30, "x", dt.date(2020, 1, 1), T0),
        (7, "b", 2, 1, -30, "x", dt.date(2020, 1, 1), T0),       # exact repeat
        (7, "c", 99, 1, -5, None, dt.date(2020, 1, 1), T0),      # account not in chart
        (7, "d", 1, 3, 9, None, dt.date(2020, 1, 1), T0),        # unknown version
        (7, "e", 1, 1, 9, None, None, T0),                       # no date
    ])
    chart = spark.createDataFrame(CHART, CHART_SCHEMA)
    r = cashflow.cashflow_month(ledger.transactions_view(e, chart)).collect()
    assert [(x.cashflow, x.revenues, x.costs) for x in r] == [(120, 150, -30)]
    quarantine, passed = ledger.validate_ledger(e, chart)
    reasons = sorted((x.entry_id, x.reason) for x in quarantine.collect())
    assert reasons == [("a", "superseded"), ("b", "repeat"), ("c", "unknown_account"),
                       ("d", "unknown_version"), ("e", "null_date")]
    assert sorted(x.entry_id for x in passed.collect()) == ["a", "b"]


def test_balance_rolls_both_ways_from_the_anchor(spark):
    rows = [(1, f"x{i}", 1, 1, a, None, d, T0) for i, (a, d) in enumerate([
        (100, dt.date(2015, 11, 1)), (-30, dt.date(2015, 12, 1)),
        (50, dt.date(2016, 1, 1)), (-20, dt.date(2016, 2, 1))])]
    anchors = spark.createDataFrame([(1, dt.date(2016, 1, 1), 1000, T0)],
                                    "book_id long, anchor_date date, balance long, loaded_at timestamp")
    got = [(r.balance_bop, r.balance_eop) for r in
           cashflow.balance_month(entries(spark, rows), anchors).orderBy("year", "month").collect()]
    assert got == [(930, 1030), (1030, 1000), (1000, 1050), (1050, 1030)]


def test_laws_on_small_tables(spark, small):
    monthly = cashflow.run_cashflow_month(spark, small)
    yearly = cashflow.run_cashflow_year(spark, small)
    summed = monthly.groupBy("book_id", "year").agg(F.sum("cashflow").alias("s"))
    assert summed.join(yearly, ["book_id", "year"]).filter(F.col("s") != F.col("cashflow")).count() == 0
    assert monthly.filter(F.col("cashflow") != F.coalesce("revenues", F.lit(0))
                          + F.coalesce("costs", F.lit(0))).count() == 0
    bal = cashflow.run_balance_month(spark, small)
    rows = bal.orderBy("book_id", "year", "month").collect()
    for prev, cur in zip(rows, rows[1:]):
        if prev.book_id == cur.book_id:
            assert cur.balance_bop == prev.balance_eop


def test_active_books_within_five_percent(spark, small, odd):
    for folder in (small, odd):
        approx = {(r.year, r.month): r.books for r in ledger.run_active_books_approx(spark, folder).collect()}
        e = spark.read.parquet(f"{folder}/cash_entries.parquet").filter(
            (F.col("version_id") == 1) & F.col("entry_date").isNotNull())
        exact = {(r.y, r.m): r.n for r in e.groupBy(F.year("entry_date").alias("y"), F.month("entry_date").alias("m"))
                 .agg(F.countDistinct("book_id").alias("n")).collect()}
        assert approx.keys() == exact.keys()
        assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quarantine_matches_sql(spark, odd):
    quarantine, _ = ledger.validate_ledger(spark.read.parquet(f"{odd}/cash_entries.parquet"),
                                           spark.read.parquet(f"{odd}/account_chart.parquet"))
    assert_same_as_sql(quarantine, odd, ledger.LEDGER_QUARANTINE_SQL)
