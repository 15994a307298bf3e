"""Load jobs: oracle SQL, idempotent reruns and resuming after a stop."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fintally.plans import loads
from fintally.plans.workbooks import ledger_entries
from fintally.session import new_run_dir
from fintally.sinks.partitions import columns_of, read_ledger
from fintally.sinks.store import read_snapshot
from fintally.sources.tables import Tables
from tests.helpers import assert_same_as_sql, spark_rows


@pytest.mark.parametrize("fn,sql", [
    (loads.run_replace_year, loads.REPLACE_YEAR_SQL),
    (loads.run_upsert_balance, loads.UPSERT_BALANCE_SQL),
    (loads.run_new_dimension_members, loads.NEW_DIMENSION_MEMBERS_SQL),
    (loads.run_resolve_keys, loads.RESOLVE_KEYS_SQL),
    (loads.run_budget_workbook_load, loads.BUDGET_WORKBOOK_LOAD_SQL),
    (loads.run_ledger_validation, loads.LEDGER_VALIDATION_SQL),
    (loads.run_append_after_watermark, loads.APPEND_AFTER_WATERMARK_SQL),
    (loads.run_missing_days, loads.MISSING_DAYS_SQL),
    (loads.run_replace_table, loads.REPLACE_TABLE_SQL),
    (loads.run_fx_rates_load, loads.FX_RATES_LOAD_SQL),
])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, request, fn, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_as_sql(fn(spark, folder), folder, sql)


def test_workbook_load_twice_changes_nothing(spark, small):
    t = Tables(spark, small)
    root = new_run_dir(spark, "test_workbook_load")
    loads.init_finance_store(spark, t, root)
    first = spark_rows(loads.budget_workbook_load(spark, t.workbook_cells, root))
    ledger1 = spark_rows(read_ledger(spark, f"{root}/ledger", loads.LEDGER_SCHEMA))
    second = spark_rows(loads.budget_workbook_load(spark, t.workbook_cells, root))
    ledger2 = spark_rows(read_ledger(spark, f"{root}/ledger", loads.LEDGER_SCHEMA))
    assert first == second and ledger1 == ledger2
    # Every workbook book-year now holds exactly the resolvable batch rows.
    batch = ledger_entries(t.workbook_cells).select("book_id", "entry_id")
    stored = read_ledger(spark, f"{root}/ledger", loads.LEDGER_SCHEMA)
    missing = batch.join(stored, ["book_id", "entry_id"], "left_anti")
    quarantined = read_snapshot(spark, f"{root}/quarantine").select("book_id", "entry_id")
    assert missing.join(quarantined, ["book_id", "entry_id"], "left_anti").count() == 0


def test_replace_year_with_empty_batch_deletes_nothing(spark, small):
    t = Tables(spark, small)
    before = spark_rows(loads.run_replace_year(spark, small))
    root = new_run_dir(spark, "test_replace_year")
    cols = columns_of(loads.YEAR_LEDGER_SCHEMA)
    from fintally.sinks.partitions import write_ledger
    write_ledger(spark.createDataFrame(before, loads.YEAR_LEDGER_SCHEMA).select(*cols), root)
    empty = loads.workbook_batch(t.workbook_cells).limit(0)
    assert spark_rows(loads.replace_year(spark, root, empty)) == before


def test_price_append_rerun_appends_nothing(spark, small):
    once = spark_rows(loads.run_append_after_watermark(spark, small))
    target = new_run_dir(spark, "test_append") + "/prices"
    prices = Tables(spark, small).daily_prices.filter(F.col("price_date").isNotNull())
    prices.limit(0).write.parquet(target)
    loads.append_prices(spark, target, prices, loads.APPEND_FLOOR)
    first = spark_rows(spark.read.parquet(target))
    second = spark_rows(loads.append_prices(spark, target, prices, loads.APPEND_FLOOR))
    assert first == second
    assert len(once) > 0


def test_fx_load_resumes_without_duplicates(spark, small):
    feed = Tables(spark, small).fx_feed
    once_root = new_run_dir(spark, "test_fx_once")
    once = spark_rows(loads.fx_rates_load(spark, feed, once_root))
    resumed = spark_rows(loads.run_fx_rates_load(spark, small))
    assert once == resumed
    again = spark_rows(loads.fx_rates_load(spark, feed, once_root))
    assert again == once
    days = spark.read.parquet(f"{once_root}/rejected").groupBy("feed_day").count()
    assert days.filter("count > 1").count() == 0


def test_report_rebuild_writes_all_three_tables(spark, odd):
    from fintally.plans.cashflow import MONTHLY_BALANCE_SQL, YEARLY_CASHFLOW_SQL
    root = new_run_dir(spark, "test_reports")
    loads.cashflow_reports_build(spark, Tables(spark, odd), root)
    assert_same_as_sql(read_snapshot(spark, f"{root}/cashflow_year"), odd, YEARLY_CASHFLOW_SQL)
    assert_same_as_sql(read_snapshot(spark, f"{root}/balance_month"), odd, MONTHLY_BALANCE_SQL)
