"""Report period labels and calendar helpers.

A period label is ``YYYY`` (annual), ``YYYYHn`` (half year, n in 1..2) or
``YYYYQn`` (quarter, n in 1..4), compared ignoring case and surrounding white
space. A report is dated on the first day after its period, because that is the
first day its figures are known: ``2015Q1`` is dated 2015-04-01 and ``2015`` is
dated 2016-01-01.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from fintally.functions.text import strip_ws

_LABEL = r"^([0-9]{4})(?:([HQ])([0-9]))?$"


def parse_period_label(label: Column) -> dict[str, Column]:
    """Expressions for year, periods per year and number; all NULL when not accepted."""
    norm = F.upper(strip_ws(label))
    year = F.regexp_extract(norm, _LABEL, 1)
    kind = F.regexp_extract(norm, _LABEL, 2)
    num = F.regexp_extract(norm, _LABEL, 3)
    ok = F.regexp_like(norm, F.lit(_LABEL))
    periods = (F.when(kind == "", 1).when(kind == "H", 2).when(kind == "Q", 4))
    number = F.when(kind == "", 1).otherwise(num.try_cast("int"))
    valid = ok & (number >= 1) & (number <= periods)
    return {
        "period_year": F.when(valid, year.cast("int")),
        "periods_per_year": F.when(valid, periods.cast("int")),
        "period_number": F.when(valid, number.cast("int")),
    }


def period_end_date(year: Column, periods: Column, number: Column) -> Column:
    """First day after period ``number`` of ``periods`` in ``year``."""
    return F.add_months(F.make_date(year, F.lit(1), F.lit(1)),
                        (F.lit(12) * number / periods).cast("int"))


def month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def quarter_end(year: Column, quarter: Column) -> Column:
    """Last day of quarter ``quarter`` of ``year`` (Q1 is 31 March)."""
    return F.last_day(F.make_date(year, quarter * 3, F.lit(1)))
