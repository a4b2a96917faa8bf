"""Ability-name classification into consumable, defensive or neither.

Patterns come from the ``ability_patterns`` table (kind ``exclude``,
``consumable`` or ``defensive``; lower-case substrings). Each kind's patterns
become one array column through a scalar subquery, so tagging stays a single
JVM-side expression per name: an exclusion wins, then consumable, then
defensive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("exclude", "consumable", "defensive")


def pattern_arrays(patterns: DataFrame) -> dict[str, Column]:
    """One array<string> scalar subquery per kind, lower-cased and sorted."""
    out = {}
    for kind in KINDS:
        agg = patterns.filter(F.col("kind") == kind).agg(
            F.sort_array(F.collect_set(F.lower("pattern")))
        )
        out[kind] = agg.scalar()
    return out


def _matches(low: Column, pats: Column) -> Column:
    return F.exists(pats, lambda p: F.contains(low, p))


def kind_of(name: Column, exclude: Column, consumable: Column, defensive: Column) -> Column:
    """'consumable', 'defensive' or NULL, given the three pattern arrays."""
    low = F.lower(F.coalesce(name, F.lit("")))
    return (
        F.when(_matches(low, exclude), F.lit(None).cast("string"))
        .when(_matches(low, consumable), F.lit("consumable"))
        .when(_matches(low, defensive), F.lit("defensive"))
    )


def with_kind(df: DataFrame, name_col: str, patterns: DataFrame, out: str = "kind") -> DataFrame:
    """Add the ability kind of ``name_col`` as column ``out``."""
    arrays = pattern_arrays(patterns)
    tmp = {k: f"_pat_{k}" for k in KINDS}
    df = df.withColumns({tmp[k]: arrays[k] for k in KINDS})
    df = df.withColumn(out, kind_of(F.col(name_col), *[F.col(tmp[k]) for k in KINDS]))
    return df.drop(*tmp.values())
