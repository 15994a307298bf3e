"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def strip_ws(text: Column) -> Column:
    """``text`` without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
