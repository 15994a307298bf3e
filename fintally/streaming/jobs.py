"""Streaming versions of the ledger, price and exchange-rate maintenance.

Every job reads a stream of landed load files, keeps what it must remember in
Spark's state store or in stored tables, and writes its result from
``foreachBatch``. Result tables are partitioned (by year, or by the year of the
line id and a book bucket) so that a batch rewrites only the partitions it
touches. Every batch write is idempotent: upserts give the same table when
replayed, additive updates remember the last batch applied, and per-batch
outputs are skipped when already committed, so a batch replayed after a failure
(Spark replays the same data and state) counts once. Restarting a job with the
same checkpoint folder resumes where it stopped.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from fintally.operators.latest import latest_per_key
from fintally.plans.cashflow import CATEGORIES
from fintally.plans.ledger import FORECAST, REALITY
from fintally.sinks.partitions import columns_of, merge_by_key, read_partitioned, replace_partitions
from fintally.sinks.store import exists, has_tag, read_snapshot, write_snapshot
from fintally.sources.fx import DEFAULT_BASE, DEFAULT_CURRENCIES, json_fx_rates, parsed_rates


def read_landed(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet load files landing in ``folder`` as a stream, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _tag(batch_id: int) -> str:
    return f"b{batch_id:012d}"


# Monthly cash flow.

LINE_SCHEMA = ("book_id bigint, entry_id string, loaded_at timestamp, entry_date date, account_id bigint, "
               "version_id bigint, amount bigint, id_year string, book_bucket int")
LINE_PARTITIONS = ["id_year", "book_bucket"]
LINE_BUCKETS = 16
MONTH_STATE_SCHEMA = ("book_id bigint, year int, month int, cashflow bigint, rev_sum bigint, "
                      "rev_n bigint, cost_sum bigint, cost_n bigint, rows_n bigint, "
                      + ", ".join(f"{c.lower()} bigint" for c in CATEGORIES) + ", last_batch bigint")
_MEASURES = ["cashflow", "rev_sum", "rev_n", "cost_sum", "cost_n", "rows_n"] + [c.lower() for c in CATEGORIES]


def _line_partitions(df: DataFrame, buckets: int) -> DataFrame:
    """Stable partition of a ledger line: the year prefix of its id and a bucket of its book."""
    return (df.withColumn("id_year", F.substring_index("entry_id", "_", 1))
            .withColumn("book_bucket", F.pmod(F.xxhash64("book_id"), F.lit(buckets)).cast("int")))


def line_changes(batch_latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Signed changes: each newer version adds itself and retracts the stored version it replaces."""
    old = stored.select("book_id", "entry_id", *[F.col(c).alias(f"_old_{c}") for c in
                                                 ["loaded_at", "entry_date", "account_id", "version_id", "amount"]])
    j = batch_latest.join(old, ["book_id", "entry_id"], "left").filter(
        F.col("_old_loaded_at").isNull() | (F.col("loaded_at") > F.col("_old_loaded_at")))
    add = j.select("book_id", "entry_date", "account_id", "version_id", "amount", F.lit(1).alias("n"))
    retract = j.filter(F.col("_old_loaded_at").isNotNull()).select(
        "book_id", F.col("_old_entry_date").alias("entry_date"), F.col("_old_account_id").alias("account_id"),
        F.col("_old_version_id").alias("version_id"), (-F.col("_old_amount")).alias("amount"),
        F.lit(-1).alias("n"))
    return add.unionByName(retract)


def _month_deltas(changes: DataFrame, chart: DataFrame) -> DataFrame:
    """Signed per-month changes of the cash-flow measures, with row counts per type."""
    d = (changes.filter(F.col("entry_date").isNotNull() & F.col("version_id").isin(REALITY, FORECAST))
         .join(chart.select("account_id", "type_name", "category_name"), "account_id", "inner"))
    amount, n = F.col("amount"), F.col("n")
    rev, cost = F.col("type_name") == "Revenue", F.col("type_name") == "Cost"
    return (d.groupBy("book_id", F.year("entry_date").alias("year"), F.month("entry_date").alias("month"))
            .agg(F.sum(amount).alias("cashflow"),
                 F.sum(F.when(rev, amount).otherwise(0)).alias("rev_sum"),
                 F.sum(F.when(rev, n).otherwise(0)).cast("bigint").alias("rev_n"),
                 F.sum(F.when(cost, amount).otherwise(0)).alias("cost_sum"),
                 F.sum(F.when(cost, n).otherwise(0)).cast("bigint").alias("cost_n"),
                 F.sum(n).cast("bigint").alias("rows_n"),
                 *[F.sum(F.when(F.col("category_name") == c, amount).otherwise(0)).alias(c.lower())
                   for c in CATEGORIES]))


def month_table(state: DataFrame) -> DataFrame:
    """The monthly cash-flow report from the stored running sums and row counts."""
    return _months_with_counts(state).filter(F.col("rows_n") > 0).drop("rows_n")


def _months_with_counts(state: DataFrame) -> DataFrame:
    return state.select(
        "book_id", "year", "month", "cashflow",
        F.when(F.col("rev_n") > 0, F.col("rev_sum")).alias("revenues"),
        F.when(F.col("cost_n") > 0, F.col("cost_sum")).alias("costs"),
        *[c.lower() for c in CATEGORIES], "rows_n")


def cashflow_month_stream(spark: SparkSession, entries: DataFrame, chart: DataFrame, root: str,
                          checkpoint: str, buckets: int = LINE_BUCKETS) -> StreamingQuery:
    """Keep the monthly running sums at ``{root}/cashflow_state`` current from ledger loads.

    Per batch: the latest version of each line in the batch is compared with
    the stored current line (``{root}/lines``, partitioned by the id's year and a
    book bucket, so only touched partitions are read and rewritten); a newer
    version adds itself and retracts the stored one. The signed changes, summed
    per book and month (with row counts, so revenues and costs turn NULL again
    when a month loses its last such line), are written first to
    ``{root}/changes``; then the lines and the month sums (partitioned by year)
    are updated, and the yearly table ``{root}/cashflow_year`` is re-summed for
    the touched years. Month rows remember the last batch applied to them, so a
    batch replayed after a failure is applied once.
    """
    lines, months, changes_root = f"{root}/lines", f"{root}/cashflow_state", f"{root}/changes"
    cols = ["book_id", "entry_id", "loaded_at", "entry_date", "account_id", "version_id", "amount"]
    delta_schema = "book_id bigint, year int, month int, " + ", ".join(f"{m} bigint" for m in _MEASURES)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*cols).persist()
        try:
            _apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply(batch: DataFrame, batch_id: int) -> None:
        latest = _line_partitions(latest_per_key(batch.select(*cols), ["book_id", "entry_id"], ["loaded_at"]),
                                  buckets)
        folder = f"{changes_root}/batch={batch_id}"
        if not exists(spark, f"{folder}/_SUCCESS"):
            touched = latest.select(*LINE_PARTITIONS).distinct()
            stored = read_partitioned(spark, lines, LINE_SCHEMA).join(touched, LINE_PARTITIONS, "left_semi")
            _month_deltas(line_changes(latest, stored), chart).write.mode("overwrite").parquet(folder)
        merge_by_key(spark, lines, _newer(spark, lines, latest), ["book_id", "entry_id"], LINE_PARTITIONS,
                     LINE_SCHEMA)
        delta = spark.read.schema(delta_schema).parquet(folder)
        years = delta.select("year").distinct()
        current = read_partitioned(spark, months, MONTH_STATE_SCHEMA).join(years, "year", "left_semi")
        done = current.filter(F.col("last_batch") >= batch_id).select("book_id", "year", "month")
        todo = (delta.join(done, ["book_id", "year", "month"], "left_anti")
                .withColumn("last_batch", F.lit(batch_id).cast("bigint")))
        merged = (current.unionByName(todo)
                  .groupBy("book_id", "year", "month")
                  .agg(*[F.sum(m).cast("bigint").alias(m) for m in _MEASURES],
                       F.max("last_batch").alias("last_batch")))
        replace_partitions(spark, months, merged.select(*columns_of(MONTH_STATE_SCHEMA)), ["year"])
        touched_months = read_partitioned(spark, months, MONTH_STATE_SCHEMA).join(years, "year", "left_semi")
        replace_partitions(spark, f"{root}/cashflow_year", year_table(_months_with_counts(touched_months)), ["year"])

    return (entries.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _newer(spark: SparkSession, lines: str, latest: DataFrame) -> DataFrame:
    """Batch lines newer than the stored version of the same line (or not stored yet)."""
    touched = latest.select(*LINE_PARTITIONS).distinct()
    stored = (read_partitioned(spark, lines, LINE_SCHEMA).join(touched, LINE_PARTITIONS, "left_semi")
              .select("book_id", "entry_id", F.col("loaded_at").alias("_stored_at")))
    return (latest.join(stored, ["book_id", "entry_id"], "left")
            .filter(F.col("_stored_at").isNull() | (F.col("loaded_at") > F.col("_stored_at")))
            .drop("_stored_at"))


YEAR_SCHEMA = ("book_id bigint, cashflow bigint, revenues bigint, costs bigint, "
               + ", ".join(f"{c.lower()} bigint" for c in CATEGORIES) + ", rows_n bigint, year int")


def year_table(monthly: DataFrame) -> DataFrame:
    """Yearly sums of the monthly report (revenues or costs NULL only when NULL every month).

    A year that lost its last line stays with a row count of 0, which replaces its old sums.
    """
    names = ["cashflow", "revenues", "costs"] + [c.lower() for c in CATEGORIES] + ["rows_n"]
    return (monthly.groupBy("book_id", "year").agg(*[F.sum(m).cast("bigint").alias(m) for m in names])
            .select("book_id", *names, "year"))


def read_year_table(spark: SparkSession, root: str) -> DataFrame:
    """The yearly cash-flow table kept by ``cashflow_month_stream``."""
    t = read_partitioned(spark, f"{root}/cashflow_year", YEAR_SCHEMA).filter(F.col("rows_n") > 0).drop("rows_n")
    return t.select("book_id", "year", *[c for c in t.columns if c not in ("book_id", "year")])


def read_month_state(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, f"{root}/cashflow_state", MONTH_STATE_SCHEMA)


# Current price per stock and day.

PRICE_SCHEMA = "stock_id bigint, price_date date, price decimal(10,2), loaded_at timestamp"
PRICE_TABLE_SCHEMA = PRICE_SCHEMA + ", year int"


def current_prices_stream(spark: SparkSession, quotes: DataFrame, root: str,
                          checkpoint: str) -> StreamingQuery:
    """Upsert into ``{root}/prices`` the latest-loaded price per stock and day, batch by batch.

    The state store keeps the latest quote per stock and day; each batch's
    updated days are merged into the table, partitioned by year, so a batch
    rewrites only the years it quotes. Replaying a batch writes the same rows.
    """
    latest = (quotes.filter(F.col("price_date").isNotNull())
              .groupBy("stock_id", "price_date")
              .agg(F.max(F.struct("loaded_at", "price")).alias("_r"))
              .select("stock_id", "price_date", F.col("_r.price").alias("price"),
                      F.col("_r.loaded_at").alias("loaded_at")))
    target = f"{root}/prices"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(spark, target, batch.withColumn("year", F.year("price_date")),
                     ["stock_id", "price_date"], ["year"], PRICE_TABLE_SCHEMA)

    return (latest.writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_current_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, f"{root}/prices", PRICE_TABLE_SCHEMA).drop("year")


# Append-only price history.

WATERMARK_SCHEMA = "stock_id bigint, last_day date"


def newer_quotes(batch: DataFrame, marks: DataFrame) -> DataFrame:
    """Quotes dated after everything loaded earlier for their stock.

    A quote is kept when its day is later than the stored watermark and than
    every quote of the stock loaded earlier in the batch (a skipped quote never
    raises the bar, so comparing with all earlier quotes equals comparing with
    the appended ones). Of quotes equal in stock, load time and day, the highest
    price is kept.
    """
    q = (batch.filter(F.col("price_date").isNotNull())
         .groupBy("stock_id", "loaded_at", "price_date").agg(F.max("price").alias("price")))
    per_load = q.groupBy("stock_id", "loaded_at").agg(F.max("price_date").alias("_d"))
    earlier = Window.partitionBy("stock_id").orderBy("loaded_at").rowsBetween(
        Window.unboundedPreceding, -1)
    bars = per_load.withColumn("_bar", F.max("_d").over(earlier)).drop("_d")
    return (q.join(bars, ["stock_id", "loaded_at"]).join(marks, "stock_id", "left")
            .filter((F.col("price_date") > F.coalesce(F.col("_bar"), F.lit("0001-01-01").cast("date")))
                    & (F.col("price_date") > F.coalesce(F.col("last_day"), F.lit("0001-01-01").cast("date"))))
            .select("stock_id", "price_date", "price", "loaded_at"))


def price_stream_append(spark: SparkSession, quotes: DataFrame, root: str,
                        checkpoint: str) -> StreamingQuery:
    """Append to ``{root}/prices`` only quotes newer than the stock's stored latest day.

    Quotes arrive in load order. The per-stock latest appended day is kept in
    the small table ``{root}/watermarks``, so a restart resumes from it.
    """
    table, wm = f"{root}/prices", f"{root}/watermarks"

    def append(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(batch_id)
        if has_tag(spark, wm, tag):
            return
        marks = read_snapshot(spark, wm, WATERMARK_SCHEMA)
        folder = f"{table}/batch={batch_id}"
        if not exists(spark, f"{folder}/_SUCCESS"):
            newer_quotes(batch, marks).write.mode("overwrite").parquet(folder)
        added = spark.read.schema(PRICE_SCHEMA).parquet(folder)
        moved = added.groupBy("stock_id").agg(F.max("price_date").alias("last_day"))
        write_snapshot(marks.join(moved, "stock_id", "left_anti").unionByName(moved), wm, tag=tag)

    return (quotes.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_appended_prices(spark: SparkSession, root: str) -> DataFrame:
    """All appended quotes (the batch folders are an implementation detail)."""
    cols = columns_of(PRICE_SCHEMA)
    return spark.read.schema(PRICE_SCHEMA).parquet(f"{root}/prices").select(*cols)


# Exchange rates.

RATE_SCHEMA = "rate_day date, currency string, rate decimal(10,2)"
RATE_TABLE_SCHEMA = RATE_SCHEMA + ", year int"


def fx_rates_stream(spark: SparkSession, feed: DataFrame, root: str, checkpoint: str,
                    currencies=DEFAULT_CURRENCIES, base=DEFAULT_BASE) -> StreamingQuery:
    """Keep ``{root}/rates`` at the rates of each day's latest parseable payload.

    Unparseable payloads are listed in ``{root}/rejected`` and never replace a
    day's rates. Of payloads fetched at the same time the greater text wins.
    The rates table is partitioned by year; a batch replaces the touched days.
    """
    flagged = feed.withColumn("_ok", parsed_rates(F.col("payload")).isNotNull())
    latest = (flagged.filter("_ok").groupBy("feed_day")
              .agg(F.max(F.struct("fetched_at", "payload")).alias("_p"))
              .select("feed_day", F.col("_p.fetched_at").alias("fetched_at"),
                      F.col("_p.payload").alias("payload")))
    rates, rejected = f"{root}/rates", f"{root}/rejected"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        days = batch.select(F.col("feed_day").alias("rate_day"), F.year("feed_day").alias("year")).distinct()
        r = (json_fx_rates(batch, currencies, base)
             .select(F.col("feed_day").alias("rate_day"), "currency", "rate", F.year("feed_day").alias("year")))
        current = read_partitioned(spark, rates, RATE_TABLE_SCHEMA).join(days.select("year").distinct(),
                                                                           "year", "left_semi")
        kept = current.join(days, ["rate_day", "year"], "left_anti")
        replace_partitions(spark, rates, kept.unionByName(r), ["year"])

    def reject(batch: DataFrame, batch_id: int) -> None:
        folder = f"{rejected}/batch={batch_id}"
        if not exists(spark, f"{folder}/_SUCCESS"):
            batch.filter(~F.col("_ok")).select("feed_day", "fetched_at", "payload").write.mode(
                "overwrite").parquet(folder)

    rejects = (flagged.writeStream.foreachBatch(reject)
               .option("checkpointLocation", f"{checkpoint}/rejected").trigger(availableNow=True).start())
    rates_q = (latest.writeStream.outputMode("update").foreachBatch(upsert)
               .option("checkpointLocation", f"{checkpoint}/rates").trigger(availableNow=True).start())
    rejects.awaitTermination()
    return rates_q


def read_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, f"{root}/rates", RATE_TABLE_SCHEMA).drop("year")
