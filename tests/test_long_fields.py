"""Sheet fields beyond the default limit of Python's CSV reader."""

from fintally.sources.sheets import sheet_cells


def test_long_note_is_read_whole(spark, tmp_path):
    folder = tmp_path / "cashflow_1_2020"
    folder.mkdir()
    (folder / "JAN.csv").write_text("Rent,5," + "x" * 200_000 + "\n")
    cells = {r.col_no: r.value for r in sheet_cells(spark, str(tmp_path)).collect()}
    assert cells == {1: "Rent", 2: "5", 3: "x" * 200_000}
