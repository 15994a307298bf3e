"""Rounding and division with the semantics the reports need.

Spark's ``round`` rounds half away from zero (half up on magnitudes), which is
what storing a value into a narrower decimal column does; a plain cast would
truncate instead. Division by zero or by NULL yields NULL (``try_divide``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F


def round_long(value: Column) -> Column:
    """Round half away from zero to a whole number, as bigint."""
    return F.round(value, 0).cast("bigint")


def round_dec(value: Column, scale: int, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` decimals, typed ``decimal(precision, scale)``."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def safe_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or either is NULL."""
    return F.try_divide(numerator, denominator)


def rounded_quotient(numerator: Column, denominator: Column, scale: int, precision: int = 18, decimals: int = 2) -> Column:
    """The exact quotient, rounded half away from zero once, typed ``decimal(precision, scale)``.

    A decimal division rounds its result to a type of its own first, which can lift a
    value just below a half; whole numbers are divided here instead. The operands have
    at most ``decimals`` decimals. NULL when an operand is NULL, the denominator is 0,
    or the result does not fit.
    """
    unit, largest = 10**decimals, 10**(18 - decimals)

    def whole(value: Column) -> Column:
        return (F.abs(value) * F.lit(unit).cast("bigint")).cast("bigint")

    def whole_decimal(value: Column, factor: int) -> Column:
        return (F.abs(value) * F.lit(Decimal(factor))).cast("decimal(38,0)")

    # The usual operands fit into long integers, which divide many times faster than decimals.
    small = (numerator.between(-(largest // 10**scale), largest // 10**scale) & denominator.between(-largest, largest))
    least = F.nullif(whole(denominator), F.lit(0))
    quick = F.call_function("div", whole(numerator) * (2 * 10**scale) + least, 2 * least)

    def exact(pair: Column) -> Column:
        twice = 2 * F.nullif(pair["bottom"], F.lit(0))
        total = pair["top"] + pair["bottom"]
        return F.try_divide(total - total % twice, twice)

    # An array function divides the rare large operands: Spark then generates short methods for the row's
    # quotients, which the JVM compiles. A single method with all of them is too long for that and stays slow.
    large = F.transform(F.array(F.struct(whole_decimal(numerator, 2 * unit * 10**scale).alias("top"),
                                         whole_decimal(denominator, unit).alias("bottom"))), exact)[0]
    units = F.when(small, quick.cast("decimal(38,0)")).otherwise(large)
    signed = F.when((numerator < 0) == (denominator < 0), units).otherwise(-units)
    return (signed * F.lit(Decimal(1).scaleb(-scale))).try_cast(f"decimal({precision},{scale})")


def truncate2(value: Column, precision: int = 18) -> Column:
    """Truncate toward zero to 2 decimals (``TRUNCATE(x, 2)``)."""
    return (F.when(value < 0, F.ceil(value, 2)).otherwise(F.floor(value, 2))
            .cast(f"decimal({precision},2)"))
