"""Generic operators on small hand-built rows, including odd rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fintally.operators.dimensions import consecutive_ids, resolve_keys, update_dimension
from fintally.operators.latest import latest_per_key
from fintally.plans.loads import upsert_balance

D = dt.date


def test_consecutive_ids_across_partitions(spark):
    names = spark.range(1000).select(F.format_string("n%04d", 999 - F.col("id")).alias("name")).repartition(8)
    start = spark.createDataFrame([(40,)], "base long")
    got = sorted((r.name, r.new_id) for r in consecutive_ids(spark, names, "name", start, "new_id").collect())
    assert [i for _, i in got] == list(range(41, 1041))
    assert got[0][0] == "n0000"


def test_latest_per_key_ties_and_nulls(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    df = spark.createDataFrame([(1, D(2020, 1, 1), Decimal("5.00"), t1), (1, D(2020, 1, 1), Decimal("7.00"), t2),
                                (1, D(2020, 1, 1), Decimal("6.00"), t2), (2, None, Decimal("1.00"), t1)],
                               "k long, d date, p decimal(10,2), ts timestamp")
    got = {(r.k, r.d): r.p for r in latest_per_key(df, ["k", "d"], ["ts", "p"]).collect()}
    assert got == {(1, D(2020, 1, 1)): Decimal("7.00"), (2, None): Decimal("1.00")}


def test_update_dimension(spark):
    dim = spark.createDataFrame([(1, "AA", 10, "CZK"), (2, "BB", 20, "EUR"), (3, "CC", 30, "USD")],
                                "stock_id long, ticker string, shares long, report_currency string")
    sheet = spark.createDataFrame([(2, "AA", "1,000", ""), (3, "BB", "5", "usd"), (4, "BB", "", "GBP"),
                                   (5, "ZZ", "9", "PLN")],
                                  "row_no int, ticker string, shares_text string, currency_text string")
    got = {r.ticker: (r.shares, r.report_currency) for r in update_dimension(dim, sheet).collect()}
    assert got == {"AA": (1000, None), "BB": (None, "GBP"), "CC": (30, "USD")}


def test_resolve_keys_trims_and_keeps_case(spark):
    dim = spark.createDataFrame([(1, "Salary"), (2, "Rent")], "account_id long, account_name string")
    rows = spark.createDataFrame([("a", " Salary "), ("b", "salary"), ("c", "Rent\t")],
                                 "entry_id string, account_name string")
    got = {r.entry_id: (r.account_id, r.status, r.account_name) for r in resolve_keys(rows, dim).collect()}
    assert got == {"a": (1, "ok", " Salary "), "b": (None, "reject", "salary"), "c": (2, "ok", "Rent\t")}


def test_upsert_balance_greater_workbook_wins(spark):
    anchors = spark.createDataFrame([(1, D(2020, 1, 1), 100), (1, D(2019, 1, 1), 50), (2, D(2020, 1, 1), 7)],
                                    "book_id long, anchor_date date, balance long")
    params = spark.createDataFrame([(1, "cashflow_1_2020", 300, D(2020, 1, 1)),
                                    (1, "cashflow_1_2020b", 400, D(2020, 1, 1)),
                                    (2, "cashflow_2_2020", None, D(2020, 1, 1)),
                                    (3, "cashflow_3_2021", 9, D(2021, 1, 1))],
                                   "book_id long, workbook string, balance_boy long, anchor_date date")
    got = sorted(tuple(r) for r in upsert_balance(anchors, params).collect())
    assert got == [(1, D(2019, 1, 1), 50), (1, D(2020, 1, 1), 400), (2, D(2020, 1, 1), 7), (3, D(2021, 1, 1), 9)]
