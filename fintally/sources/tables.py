"""Canonical schemas of the stored tables and a reader that enforces them.

Reading selects and casts every column to its declared type, so a plan that
needs two columns still reads only those two (Catalyst prunes the rest from the
Parquet scan) and a file written with a narrower integer type is widened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "account_chart": [
        ("account_id", "bigint"), ("account_name", "string"), ("category_id", "bigint"),
        ("category_name", "string"), ("type_id", "bigint"), ("type_name", "string")],
    "cash_entries": [
        ("book_id", "bigint"), ("entry_id", "string"), ("account_id", "bigint"),
        ("version_id", "bigint"), ("amount", "bigint"), ("note", "string"),
        ("entry_date", "date"), ("loaded_at", "timestamp")],
    "balance_anchors": [
        ("book_id", "bigint"), ("anchor_date", "date"), ("balance", "bigint"),
        ("loaded_at", "timestamp")],
    "workbook_cells": [
        ("book_id", "bigint"), ("workbook", "string"), ("sheet", "string"),
        ("row_no", "int"), ("col_no", "int"), ("value", "string")],
    "instruments": [
        ("stock_id", "bigint"), ("ticker", "string"), ("company_name", "string"),
        ("market", "string"), ("shares", "bigint"), ("report_currency", "string"),
        ("listed_on", "date")],
    "share_splits": [
        ("ticker", "string"), ("last_unsplit_date", "date"), ("factor", "decimal(10,4)")],
    "daily_prices": [
        ("stock_id", "bigint"), ("price_date", "date"), ("price", "decimal(10,2)"),
        ("loaded_at", "timestamp")],
    "share_trades": [
        ("lot_id", "bigint"), ("book_id", "bigint"), ("stock_id", "bigint"),
        ("quantity", "int"), ("buy_date", "date"), ("buy_price", "decimal(10,2)"),
        ("buy_charge", "decimal(10,2)"), ("sell_date", "date"),
        ("sell_price", "decimal(10,2)"), ("sell_charge", "decimal(10,2)")],
    "dividend_payments": [
        ("stock_id", "bigint"), ("record_day", "date"), ("gross_amount", "decimal(8,2)"),
        ("fx_rate", "decimal(8,2)"), ("tax_rate", "decimal(4,2)"),
        ("net_amount", "decimal(8,2)")],
    "period_reports": [
        ("stock_id", "bigint"), ("period_label", "string"), ("income", "bigint"),
        ("profit", "bigint"), ("assets", "bigint"), ("equity", "bigint")],
    "fx_feed": [
        ("feed_day", "date"), ("payload", "string"), ("fetched_at", "timestamp")],
    "macro_file_rows": [
        ("file_name", "string"), ("market", "string"), ("row_no", "int"),
        ("col_a", "string"), ("col_b", "string"), ("col_c", "string")],
}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns and types of table ``name``."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), name)


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, f).cash_entries``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
