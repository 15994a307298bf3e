"""Reading exported worksheets stored as a cell table.

A workbook sheet is a 1-based grid of strings; blank is ``''`` and absent cells
are missing rows. The cell table ``(book_id, workbook, sheet, row_no, col_no,
value)`` holds every sheet of every workbook, so each reader below is one
distributed job over all workbooks at once: cells of a sheet row are gathered
by a single aggregation keyed by (workbook, sheet, row), never by joining the
table to itself column by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from fintally.functions.amounts import int_style, signed_int
from fintally.session import ship_by_value

ship_by_value(__name__)

MONTH_SHEETS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
METRICS = "Metrics"
BALANCE_LABEL = "Balance BOY"


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per cell address; repeated cell rows are copies and count once."""
    return cells.dropDuplicates(["workbook", "sheet", "row_no", "col_no"])


def cell(col_no: int) -> Column:
    """Aggregate picking the value of column ``col_no`` within a grouped sheet row."""
    return F.max(F.when(F.col("col_no") == col_no, F.col("value")))


def sheet_rows(cells: DataFrame, sheets: Sequence[str] | None, cols: Sequence[int],
               first_row: int = 1) -> DataFrame:
    """Rows of the given sheets (all when None) as ``(book_id, workbook, sheet, row_no, c{n}...)``.

    Repeated cell rows are copies and need no removal first: a cell is the largest value at its address.
    """
    picked = cells.filter((F.col("row_no") >= first_row) & F.col("col_no").isin(list(cols)))
    if sheets is not None:
        picked = picked.filter(F.col("sheet").isin(list(sheets)))
    return (picked.groupBy("workbook", "sheet", "row_no")
            .agg(F.first("book_id").alias("book_id"), *[cell(c).alias(f"c{c}") for c in cols]))


def sheet_ranges(cells: DataFrame, sheet: str = METRICS,
                 ranges: Sequence[tuple[int, int, str]] = ((3, 14, "R"), (18, 35, "C"))) -> DataFrame:
    """Account rows of a sheet: given row ranges, skipping rows whose key cell is blank.

    The key (column 1) must exist and not be the empty string; a white-space
    key is kept. ``category_name`` is column 2, NULL when absent.
    """
    rows = sheet_rows(cells, [sheet], [1, 2])
    side = None
    for lo, hi, name in ranges:
        cond = F.col("row_no").between(lo, hi)
        side = F.when(cond, F.lit(name)) if side is None else side.when(cond, F.lit(name))
    return (rows.withColumn("side", side)
            .filter(F.col("side").isNotNull() & F.col("c1").isNotNull() & (F.col("c1") != ""))
            .select("book_id", "workbook", "row_no", "side", F.col("c1").alias("account_name"),
                    F.col("c2").alias("category_name")))


def rows_until_blank(cells: DataFrame, sheets: Sequence[str], start: int, key_col: int,
                     cols: Sequence[int]) -> DataFrame:
    """Rows of each sheet read downward from ``start`` until the first row without a key.

    A row belongs to the list when it and every row above it down to ``start``
    has a non-empty key cell; later rows after a gap are ignored.
    Columns: ``book_id, workbook, sheet, row_no`` and ``c{n}`` for each column.
    """
    rows = sheet_rows(cells, sheets, sorted(set(cols) | {key_col}), first_row=start)
    return _until_blank(rows, f"c{key_col}", ["workbook", "sheet"], start)


def _until_blank(rows: DataFrame, key: str, by: Sequence[str], start: int) -> DataFrame:
    """Keyed rows above the first row (from ``start``) whose key is missing or empty.

    Row numbers are unique within a list, so a row follows no gap exactly when it
    is the n-th keyed row and stands n - 1 rows below ``start``. One task sorts a
    list; a sheet holds about a million rows at most.
    """
    keyed = rows.filter((F.col("row_no") >= start) & F.col(key).isNotNull() & (F.col(key) != ""))
    nth = F.row_number().over(Window.partitionBy(*by).orderBy("row_no"))
    return keyed.withColumn("_nth", nth).filter(F.col("row_no") == F.col("_nth") + (start - 1)).drop("_nth")


def sheet_until_blank(cells: DataFrame, sheets: Sequence[str] = MONTH_SHEETS, start: int = 2,
                      lists: Sequence[tuple[str, int, int, int]] = (("R", 1, 2, 3), ("C", 5, 6, 7))
                      ) -> DataFrame:
    """Revenue and cost lists of the month sheets, each read until its first blank key.

    Each list is (side, key column, amount column, note column) and ends on its
    own: a gap in the cost list does not end the revenue list.
    """
    cols = sorted({c for _, k, a, n in lists for c in (k, a, n)})
    rows = sheet_rows(cells, sheets, cols, first_row=start)
    both = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"c{k}").alias("key"),
                              F.col(f"c{a}").alias("amount_text"), F.col(f"c{n}").alias("note_text"))
                     for side, k, a, n in lists])
    listed = rows.select("book_id", "workbook", "sheet", "row_no", F.inline(both))
    return (_until_blank(listed, "key", ["workbook", "sheet", "side"], start)
            .select("book_id", "workbook", "sheet", "side", "row_no", "key", "amount_text",
                    "note_text"))


def valid_year(year: Column) -> Column:
    return F.when(year.between(1, 9999), year)


def workbook_years(cells: DataFrame) -> DataFrame:
    """(workbook, year) of each workbook with a cell in Metrics row 3, column 11."""
    return (cells.filter((F.col("sheet") == METRICS) & (F.col("row_no") == 3) & (F.col("col_no") == 11))
            .groupBy("workbook").agg(signed_int(F.max("value")).alias("year")))


def sheet_parameters(cells: DataFrame) -> DataFrame:
    """Per workbook: the year (Metrics row 3, column 11) and the opening balance.

    The balance is column 11 of the first Metrics row whose column 10 reads
    ``Balance BOY`` exactly (every row searched), in integer style; NULL when no
    row carries the label or the value cell is absent. It is dated 1 January.
    Cells of other sheets only tell that a workbook exists: they fold into one
    row per workbook before the shuffle.
    """
    in_metrics = F.col("sheet") == METRICS
    rows = (cells.groupBy("workbook", F.when(in_metrics, F.col("row_no")).alias("row_no"))
            .agg(F.first("book_id").alias("book_id"),
                 *[F.max(F.when(in_metrics & (F.col("col_no") == c), F.col("value"))).alias(f"c{c}") for c in (10, 11)]))
    labelled = F.when(F.col("c10") == BALANCE_LABEL, F.col("row_no"))
    books = rows.groupBy("workbook").agg(
        F.first("book_id").alias("book_id"),
        signed_int(F.max(F.when(F.col("row_no") == 3, F.col("c11")))).alias("year"),
        F.min_by("c11", labelled).alias("_text")).withColumn("year", F.coalesce("year", F.lit(0)))
    return books.select("book_id", "workbook", "year",
                        F.when(F.col("_text").isNotNull(), int_style(F.col("_text"))).alias("balance_boy"),
                        F.make_date(valid_year(F.col("year")), F.lit(1), F.lit(1)).alias("anchor_date"))


# Exported CSV files.

_CSV_SCHEMA = "workbook string, sheet string, row_no int, col_no int, value string"


def _parse_csv_files(batches):
    import csv
    import io
    import posixpath

    import pandas as pd

    csv.field_size_limit(2**31 - 1)  # notes can be longer than the reader's default limit
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            workbook = posixpath.basename(posixpath.dirname(path))
            sheet = posixpath.splitext(posixpath.basename(path))[0]
            text = bytes(content).decode("utf-8")
            for r, record in enumerate(csv.reader(io.StringIO(text, newline="")), start=1):
                for c, value in enumerate(record, start=1):
                    if value != "":
                        out.append((workbook, sheet, r, c, value))
        yield pd.DataFrame(out, columns=["workbook", "sheet", "row_no", "col_no", "value"])


def sheet_cells(spark, root: str) -> DataFrame:
    """Cell table of exported sheets stored as ``{root}/{workbook}/{sheet}.csv``.

    Files are read as binary records and parsed on the executors (Python's CSV
    reader, so a quoted line break stays inside its field and the record number
    is the sheet row). Only non-empty fields become cells; values are kept
    exactly as written. ``book_id`` comes from workbook names
    ``cashflow_{book}_{year}``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").load(root).select("path", "content"))
    cells = files.mapInPandas(_parse_csv_files, _CSV_SCHEMA)
    book = F.regexp_extract(F.col("workbook"), r"^cashflow_(-?[0-9]+)_", 1).try_cast("bigint")
    return cells.select(book.alias("book_id"), "workbook", "sheet", "row_no", "col_no", "value")
