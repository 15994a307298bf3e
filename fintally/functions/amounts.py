"""Parsing of amounts typed into sheets and pages, as JVM-side expressions.

Three styles occur:

* integer style: commas are thousands separators and are deleted, leading
  white space is skipped, then an optional minus and the leading digit run
  form the value; anything else reads as 0 (``'1,234.9'`` is 1234);
* decimal style: commas deleted, then an optional minus, digits and an
  optional fraction, rounded half up to 2 decimals; anything else is 0.00;
* Czech style: spaces (also no-break spaces) group thousands and the comma is
  the decimal point (``'1 234,50'`` is 1234.50).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_INT_PATTERN = r"^\s*(-?[0-9]+)"
_SIGNED_INT_PATTERN = r"^\s*([+-]?[0-9]+)"
_DEC_PATTERN = r"^\s*(-?[0-9]+(\.[0-9]+)?)"


def _leading(text: Column, pattern: str) -> Column:
    return F.regexp_extract(F.regexp_replace(text, ",", ""), pattern, 1)


def int_style(text: Column, default: int | None = 0) -> Column:
    """Integer-style amount as bigint; ``default`` when no digits lead the text."""
    digits = _leading(text, _INT_PATTERN)
    value = F.when(digits != "", digits.try_cast("bigint"))
    return F.coalesce(value, F.lit(default).cast("bigint")) if default is not None else value


def signed_int(text: Column, default: int = 0) -> Column:
    """Leading integer with an optional sign after white space, as int."""
    digits = F.regexp_extract(text, _SIGNED_INT_PATTERN, 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(default))


def decimal_style(text: Column, scale: int = 2, precision: int = 20) -> Column:
    """Decimal-style amount rounded half up to ``scale`` decimals; 0 when unreadable."""
    number = _leading(text, _DEC_PATTERN)
    exact = F.when(number != "", number.try_cast("decimal(38,18)"))
    return F.coalesce(F.round(exact, scale), F.lit(0)).cast(f"decimal({precision},{scale})")


def czech_style(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Czech-style number: spaces and no-break spaces deleted, comma read as point."""
    cleaned = F.translate(F.regexp_replace(text, "[\\s\\u00a0\\u202f]", ""), ",", ".")
    return F.round(cleaned.try_cast("decimal(38,18)"), scale).cast(f"decimal({precision},{scale})")


def plain_number(text: Column, precision: int, scale: int) -> Column:
    """A number written with a point (``'1066.00'``), null when blank or not a number."""
    value = F.trim(text).try_cast("decimal(38,18)")
    return F.round(value, scale).try_cast(f"decimal({precision},{scale})")
