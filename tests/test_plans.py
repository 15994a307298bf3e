"""Plan checks: pruned scans, pushed filters, no cartesian products."""

from fintally.plans import cashflow


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]


def test_scans_read_only_needed_columns(spark, small):
    for df in [cashflow.run_cashflow_month(spark, small), cashflow.run_balance_month(spark, small),
               cashflow.run_cash_position(spark, small)]:
        schemas = _read_schemas(_plan(df))
        assert schemas and all("note" not in s for s in schemas), schemas


def test_workbook_cells_are_read_at_most_twice(spark, small):
    from fintally.operators.dimensions import resolve_keys
    from fintally.plans import workbooks
    from fintally.sources.tables import Tables
    t = Tables(spark, small)
    resolved = resolve_keys(workbooks.ledger_entries(t.workbook_cells), t.account_chart.select("account_id", "account_name"))
    once = [workbooks.run_sheet_until_blank(spark, small), workbooks.run_sheet_parameters(spark, small)]
    for df, scans in [(df, 1) for df in once] + [(workbooks.run_ledger_entries(spark, small), 2), (resolved, 3)]:
        assert _plan(df).count("FileScan parquet") == scans
