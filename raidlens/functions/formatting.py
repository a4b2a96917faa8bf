"""Compact display text for finding values.

Two decimals with a B, M or K suffix once the magnitude reaches a billion,
million or thousand, otherwise no decimals. ``format_number`` rounds the
exact binary value half-even, like Python's ``format``, so 1125 gives
``1.12K`` and 2675 gives ``2.67K``. There is no digit grouping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units shown after the number, per check id.
CHECK_UNITS = {
    "high-damage": "DPS",
    "low-damage": "DPS",
    "high-healing": "HPS",
    "healing-done": "HPS",
    "glaive-damage": "taken",
}


def _two_decimals(x: Column) -> Column:
    return F.call_function("format_number", x, F.lit("0.00"))


def compact_number(n: Column) -> Column:
    a = F.abs(n)
    return (
        F.when(a >= 1e9, F.concat(_two_decimals(n / 1e9), F.lit("B")))
        .when(a >= 1e6, F.concat(_two_decimals(n / 1e6), F.lit("M")))
        .when(a >= 1e3, F.concat(_two_decimals(n / 1e3), F.lit("K")))
        .otherwise(F.call_function("format_number", n, F.lit("0")))
    )


def with_unit(n: Column, unit: Column) -> Column:
    """Compact number, then a space and the unit when there is one."""
    text = compact_number(n)
    return F.when(unit.isNull(), text).otherwise(F.concat(text, F.lit(" "), unit))


def unit_for(check_id: Column) -> Column:
    out = None
    for k, v in CHECK_UNITS.items():
        out = F.when(check_id == k, F.lit(v)) if out is None else out.when(check_id == k, F.lit(v))
    return out
