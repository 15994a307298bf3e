"""Recorded balances against the ledger."""

import datetime as dt

import pytest

from fintally.plans import cashflow
from tests.helpers import assert_same_as_sql, spark_rows

LOADED = dt.datetime(2022, 1, 1)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_as_sql(cashflow.run_balance_reconciliation(spark, folder), folder, cashflow.BALANCE_RECONCILIATION_SQL)


def test_amounts_of_an_anchors_own_day_come_after_it(spark):
    anchors = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), 100, LOADED), (1, dt.date(2021, 1, 1), 130, LOADED), (1, dt.date(2022, 1, 1), 130, LOADED),
         (1, None, 5, LOADED), (2, dt.date(2020, 1, 1), 7, LOADED)],
        "book_id bigint, anchor_date date, balance bigint, loaded_at timestamp")
    lines = [("a", 1, 20, dt.date(2020, 1, 1)), ("b", 1, 5, dt.date(2020, 12, 31)), ("c", 1, 3, dt.date(2021, 1, 1)),
             ("d", 2, 1000, dt.date(2020, 5, 1)), ("e", 1, 9, dt.date(2019, 5, 1)), ("f", 1, 9, None)]
    entries = spark.createDataFrame([(1, e, 1, v, a, None, d, LOADED) for e, v, a, d in lines],
                                    "book_id bigint, entry_id string, account_id bigint, version_id bigint, amount bigint, "
                                    "note string, entry_date date, loaded_at timestamp")
    # 100 + 20 + 5 leaves 5 of 130 unexplained; 130 + 3 is 3 too much.
    assert spark_rows(cashflow.balance_reconciliation(entries, anchors)) == [
        (1, dt.date(2021, 1, 1), dt.date(2020, 1, 1), 125, 130, 5),
        (1, dt.date(2022, 1, 1), dt.date(2021, 1, 1), 133, 130, -3)]
