"""Shape-tolerant access to parsed JSON payloads.

Payloads are parsed once with ``try_parse_json`` into Spark's VARIANT type.
Every field is then read with ``try_variant_get``, which yields SQL NULL for a
missing key, a variant null for an explicit JSON ``null``, and NULL for a value
that cannot be cast. That keeps "key absent" apart from "key present but null",
which several fallbacks depend on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON texts of the values Python treats as false.
_FALSY_JSON = ("null", "{}", "[]", '""', "0", "0.0", "false")


def parse(col: Column | str) -> Column:
    """Parse JSON text to VARIANT; unparsable text gives NULL."""
    return F.try_parse_json(F.col(col) if isinstance(col, str) else col)


def get(v: Column, path: str, type_: str) -> Column:
    """Typed field at a JSON path, NULL when absent or not castable."""
    return F.try_variant_get(v, path, type_)


def field(v: Column, path: str) -> Column:
    """Sub-value at a JSON path as VARIANT (SQL NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def array(v: Column, path: str = "$") -> Column:
    """Array of VARIANT at a path, NULL unless the value is a JSON array."""
    return F.try_variant_get(v, path, "array<variant>")


def lenient_double(v: Column, path: str, default: float | None = 0.0) -> Column:
    """A number or numeric text as double; anything else gives ``default``."""
    out = F.try_variant_get(v, path, "double")
    return out if default is None else F.coalesce(out, F.lit(default))


def is_object(v: Column) -> Column:
    """True when the value is a JSON object."""
    return F.coalesce(F.startswith(F.to_json(v), F.lit("{")), F.lit(False))


def is_truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: absent, null, empty and zero are false."""
    return v.isNotNull() & ~F.to_json(v).isin(*_FALSY_JSON)


def nonempty(c: Column) -> Column:
    """NULL for NULL or empty text, otherwise the text."""
    return F.nullif(c, F.lit(""))
