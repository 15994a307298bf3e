"""Budget workbook readers and forecast maintenance."""

import datetime as dt
import os
import tempfile

import pytest

from fintally.plans import workbooks
from fintally.sources import sheets
from fintally.sources.sheets import sheet_until_blank
from tests.helpers import assert_same_as_sql

CELLS = "book_id long, workbook string, sheet string, row_no int, col_no int, value string"


@pytest.mark.parametrize("fn,sql", [
    (workbooks.run_sheet_ranges, workbooks.SHEET_RANGES_SQL),
    (workbooks.run_sheet_until_blank, workbooks.SHEET_UNTIL_BLANK_SQL),
    (workbooks.run_sheet_parameters, workbooks.SHEET_PARAMETERS_SQL),
    (workbooks.run_parse_amounts, workbooks.PARSE_AMOUNTS_SQL),
    (workbooks.run_ledger_entries, workbooks.LEDGER_ENTRIES_SQL),
    (workbooks.run_budget_matrix, workbooks.BUDGET_MATRIX_SQL),
    (workbooks.run_forecast_rollforward, workbooks.FORECAST_ROLLFORWARD_SQL),
    (workbooks.run_forecast_remainder, workbooks.FORECAST_REMAINDER_SQL),
])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_sql(spark, request, fn, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_as_sql(fn(spark, folder), folder, sql)


def test_list_stops_at_first_blank_key(spark):
    wb = "cashflow_1_2020"
    cells = spark.createDataFrame([
        (1, wb, "JAN", 2, 1, "Salary"), (1, wb, "JAN", 3, 1, "Bonus"),
        (1, wb, "JAN", 4, 1, ""), (1, wb, "JAN", 5, 1, "Stray"),
        (1, wb, "JAN", 2, 5, "Rent"), (1, wb, "JAN", 2, 5, "Rent"),
    ], CELLS)
    got = sorted((r.side, r.row_no) for r in sheet_until_blank(cells).collect())
    assert got == [("C", 2), ("R", 2), ("R", 3)]


def _budget(spark, forecast: dict, report: dict, year=2016):
    wb = f"cashflow_1_{year}"
    rows = [(1, wb, "Metrics", 3, 11, str(year))]
    for (r, m), v in forecast.items():
        rows += [(1, wb, "Forecast", r, 1, "Acct"), (1, wb, "Forecast", r, m + 1, str(v))]
    for (r, m), v in report.items():
        rows.append((1, wb, "Report", r, m + 1, str(v)))
    return spark.createDataFrame(rows, CELLS).dropDuplicates()


def test_rollforward_past_current_future(spark):
    f = {(8, 5): 100, (8, 6): 100, (8, 7): 100}
    a = {(8, 5): 80, (8, 6): 80, (8, 7): 80}
    got = {r.month: r.new_forecast for r in
           workbooks.forecast_rollforward(_budget(spark, f, a), dt.date(2016, 6, 15)).collect()
           if r.month in (5, 6, 7)}
    assert got == {5: 80, 6: 100, 7: 100}


def test_remainder_signs(spark):
    f = {(8, 6): 100, (23, 6): 100, (24, 6): 100}
    a = {(8, 6): 40, (23, 6): 40, (24, 6): 120}
    got = {(r.entry_id, r.amount) for r in
           workbooks.forecast_remainder(_budget(spark, f, a), dt.date(2016, 6, 15)).collect()}
    assert got == {("2016_6_R_8_F", 60), ("2016_6_C_23_F", -60)}


def test_csv_round_trip(spark, small):
    """Cells written as CSV files (quotes, commas, line breaks) read back unchanged."""
    import csv
    # Values made up for the test: quoting, embedded line breaks and padding.
    values = {(1, 1): "Salary", (1, 2): "1,234", (2, 1): 'say "hi"', (2, 3): "two\nlines",
              (4, 2): "  padded "}
    root = tempfile.mkdtemp(prefix="sheets-")
    os.makedirs(os.path.join(root, "cashflow_5_2020"))
    grid = [["" for _ in range(3)] for _ in range(4)]
    for (r, c), v in values.items():
        grid[r - 1][c - 1] = v
    with open(os.path.join(root, "cashflow_5_2020", "JAN.csv"), "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows(grid)
    got = {(r.row_no, r.col_no): r.value for r in sheets.sheet_cells(spark, root).collect()}
    assert got == values
    assert {r.book_id for r in sheets.sheet_cells(spark, root).collect()} == {5}


def test_budget_matrix_by_hand(spark):
    cells = _budget(spark, {(8, 1): "1,200", (23, 12): 30, (20, 1): 5}, {})
    got = {(r.row_no, r.side, r.month): r.amount for r in workbooks.budget_matrix(cells).collect()}
    # Row 20 lies between the revenues and the costs; months without a cell are 0.
    want = {(row, side, m): 0 for row, side in ((8, "R"), (23, "C")) for m in range(1, 13)}
    assert got == want | {(8, "R", 1): 1200, (23, "C", 12): 30}
