"""Workbook readers on odd hand-built cells."""

import datetime as dt

from fintally.operators.dimensions import new_dimension_members
from fintally.plans.workbooks import forecast_remainder
from fintally.sources.sheets import sheet_parameters, sheet_ranges

CELLS = "book_id long, workbook string, sheet string, row_no int, col_no int, value string"


def test_parameters_padding_missing_balance_and_missing_metrics(spark):
    cells = spark.createDataFrame([
        (1, "cashflow_1_2024", "Metrics", 3, 11, " 2024 "),
        (1, "cashflow_1_2024", "Metrics", 20, 10, "Balance BOY"),
        (1, "cashflow_1_2024", "Metrics", 25, 10, "Balance BOY"),
        (1, "cashflow_1_2024", "Metrics", 25, 11, "999"),
        (2, "cashflow_2_2023", "Metrics", 3, 11, "2023"),
        (2, "cashflow_2_2023", "Metrics", 40, 10, "Balance BOY"),
        (2, "cashflow_2_2023", "Metrics", 40, 11, "1,234.5"),
        (3, "cashflow_3_2022", "JAN", 2, 1, "Salary"),
    ], CELLS)
    got = {r.workbook: (r.year, r.balance_boy, r.anchor_date) for r in sheet_parameters(cells).collect()}
    assert got == {"cashflow_1_2024": (2024, None, dt.date(2024, 1, 1)),
                   "cashflow_2_2023": (2023, 1234, dt.date(2023, 1, 1)),
                   "cashflow_3_2022": (0, None, None)}


def test_new_members_order_trim_and_category(spark):
    chart = spark.createDataFrame([(40, "Salary", 1, "Job", 1, "Revenue"), (7, "Rent", 4, "Needs", 2, "Cost")],
                                  "account_id long, account_name string, category_id long, category_name string, "
                                  "type_id long, type_name string")
    wb = "cashflow_1_2024"
    cells = spark.createDataFrame([
        (1, wb, "Metrics", 3, 1, " Salary "), (1, wb, "Metrics", 3, 2, "Job"),
        (1, wb, "Metrics", 4, 1, "bonus"), (1, wb, "Metrics", 4, 2, " Job "),
        (1, wb, "Metrics", 5, 1, "Bonus"), (1, wb, "Metrics", 5, 2, "Unknown"),
        (1, wb, "Metrics", 18, 1, "bonus"), (1, wb, "Metrics", 18, 2, "Needs"),
        (1, wb, "Metrics", 16, 1, "Outside range"),
    ], CELLS)
    got = sorted(tuple(r) for r in new_dimension_members(spark, sheet_ranges(cells), chart).collect())
    assert got == [(41, "Bonus", None), (42, "bonus", 1)]


def test_remainder_only_from_the_current_month(spark):
    def book(year):
        wb = f"cashflow_1_{year}"
        return [(1, wb, "Metrics", 3, 11, str(year)), (1, wb, "Forecast", 8, 1, "Salary"),
                *[(1, wb, "Forecast", 8, m + 1, "100") for m in range(1, 13)]]
    cells = spark.createDataFrame(book(2025) + book(2026) + book(2027), CELLS)
    got = forecast_remainder(cells, dt.date(2026, 9, 15)).collect()
    months = sorted((r.entry_date.year, r.entry_date.month) for r in got)
    assert months == [(2026, m) for m in range(9, 13)] + [(2027, m) for m in range(1, 13)]
    assert {r.amount for r in got} == {100} and {r.note for r in got} == {""}
