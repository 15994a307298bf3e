"""Streaming jobs against their batch definitions, on small landed files."""

import datetime as dt

from pyspark.sql import functions as F

from fintally.plans.cashflow import cashflow_month, cashflow_year
from fintally.plans.ledger import transactions_view
from fintally.plans.prices import current_prices
from fintally.session import new_run_dir
from fintally.sources.tables import SCHEMAS, Tables
from fintally.streaming import jobs
from tests.helpers import spark_rows


def _land(df, ts, folder, spans):
    """Write ``df`` as one file per load-time span, oldest first."""
    for lo, hi in spans:
        df.filter((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi))).coalesce(1).write.parquet(
            f"{folder}/{lo:%Y%m%d}")


SPANS = [(dt.datetime(1990, 1, 1), dt.datetime(2012, 1, 1)),
         (dt.datetime(2012, 1, 1), dt.datetime(2020, 1, 1)),
         (dt.datetime(2020, 1, 1), dt.datetime(2100, 1, 1))]


def _stream(spark, run, table, t):
    schema = ", ".join(f"{c} {ty}" for c, ty in SCHEMAS[table])
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(f"{run}/landing")


def test_stream_cashflow_equals_batch(spark, odd):
    t = Tables(spark, odd)
    run = new_run_dir(spark, "test_cashflow_stream")
    _land(t.cash_entries, "loaded_at", f"{run}/landing", SPANS)
    q = jobs.cashflow_month_stream(spark, _stream(spark, run, "cash_entries", t), t.account_chart,
                                   f"{run}/out", f"{run}/cp")
    q.awaitTermination()
    got = jobs.month_table(jobs.read_month_state(spark, f"{run}/out"))
    want = cashflow_month(transactions_view(t.cash_entries, t.account_chart))
    assert spark_rows(got) == spark_rows(want.select(*got.columns))
    years = jobs.read_year_table(spark, f"{run}/out")
    assert spark_rows(years) == spark_rows(cashflow_year(want).select(*years.columns))


def test_stream_prices_equal_batch_and_restart_is_noop(spark, odd):
    t = Tables(spark, odd)
    run = new_run_dir(spark, "test_price_stream")
    _land(t.daily_prices, "loaded_at", f"{run}/landing", SPANS)
    for _ in range(2):
        q = jobs.current_prices_stream(spark, _stream(spark, run, "daily_prices", t), f"{run}/out", f"{run}/cp")
        q.awaitTermination()
    got = jobs.read_current_prices(spark, f"{run}/out")
    assert spark_rows(got) == spark_rows(current_prices(t.daily_prices))


def test_append_stream_matches_sequential_rule(spark):
    # Quotes made up for the test, in load order: a late day, a repeat and a tie on load time.
    rows = [(1, "2020-01-02", "10", "2020-01-03 00:00:00"), (1, "2020-01-01", "9", "2020-01-04 00:00:00"),
            (1, "2020-01-05", "11", "2020-01-06 00:00:00"), (1, "2020-01-05", "12", "2020-01-06 00:00:00"),
            (1, "2020-01-04", "8", "2020-01-06 00:00:00"), (2, "2020-01-01", "5", "2020-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "stock_id long, d string, p string, ts string").select(
        "stock_id", F.to_date("d").alias("price_date"), F.col("p").cast("decimal(10,2)").alias("price"),
        F.to_timestamp("ts").alias("loaded_at"))
    got = jobs.newer_quotes(df, spark.createDataFrame([], jobs.WATERMARK_SCHEMA))
    assert sorted((r.stock_id, str(r.price_date), str(r.price)) for r in got.collect()) == [
        (1, "2020-01-02", "10.00"), (1, "2020-01-04", "8.00"), (1, "2020-01-05", "12.00"),
        (2, "2020-01-01", "5.00")]


def test_stream_cashflow_resumes_after_a_stop(spark, small):
    t = Tables(spark, small)
    run = new_run_dir(spark, "test_cashflow_resume")
    _land(t.cash_entries, "loaded_at", f"{run}/landing", SPANS[:2])
    first = jobs.cashflow_month_stream(spark, _stream(spark, run, "cash_entries", t), t.account_chart,
                                       f"{run}/out", f"{run}/cp")
    first.awaitTermination()
    _land(t.cash_entries, "loaded_at", f"{run}/landing", SPANS[2:])
    again = jobs.cashflow_month_stream(spark, _stream(spark, run, "cash_entries", t), t.account_chart,
                                       f"{run}/out", f"{run}/cp")
    again.awaitTermination()
    got = jobs.month_table(jobs.read_month_state(spark, f"{run}/out"))
    want = cashflow_month(transactions_view(t.cash_entries, t.account_chart))
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_replayed_batch_counts_once(spark, small):
    """Running a batch's update twice (as after a failure before the commit) changes nothing."""
    t = Tables(spark, small)
    run = new_run_dir(spark, "test_cashflow_replay")
    _land(t.cash_entries, "loaded_at", f"{run}/landing", SPANS)
    q = jobs.cashflow_month_stream(spark, _stream(spark, run, "cash_entries", t), t.account_chart,
                                   f"{run}/out", f"{run}/cp")
    q.awaitTermination()
    before = spark_rows(jobs.month_table(jobs.read_month_state(spark, f"{run}/out")))
    # Replay the last batch: drop its commit so the restarted query runs it again.
    import glob
    import os
    commits = sorted(glob.glob(f"{run.removeprefix('file:')}/cp/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    q = jobs.cashflow_month_stream(spark, _stream(spark, run, "cash_entries", t), t.account_chart,
                                   f"{run}/out", f"{run}/cp")
    q.awaitTermination()
    assert spark_rows(jobs.month_table(jobs.read_month_state(spark, f"{run}/out"))) == before
