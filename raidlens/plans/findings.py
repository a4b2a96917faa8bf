"""Findings: run checks over a dataset and shape headers and ranked rows.

``findings`` has one header per guild, scope and check, even when the check
returns no rows (a left join from the guild-scope universe, since a group-by
emits nothing for an empty group). ``finding_rows`` holds every ranked row
with display text. A check that fails to plan is logged and skipped, so one
broken user check never fails the union of the others.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Iterable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raidlens.functions.formatting import unit_for, with_unit
from raidlens.operators.checks import BUILTIN_CHECKS, CHECKS_BY_ID, GS, Check, CheckOutput, top_k
from raidlens.options import Options
from raidlens.operators.roster import rank_of
from raidlens.plans.dataset import Dataset

log = logging.getLogger(__name__)

SEVERITY_RANK = {"critical": 0, "warn": 1, "good": 2, "info": 3}

HEADER_COLS = ["guild_id", "scope_id", "check_id", "name", "description", "check_order", "category",
               "severity", "n_rows", "leader", "leader_value"]
ROW_COLS = ["guild_id", "scope_id", "check_id", "rank", "subject", "player_class", "value", "display"]


@dataclass
class Findings:
    headers: DataFrame
    rows: DataFrame


def select_checks(only: Iterable[str] | None, boss_view: bool,
                  extra: Iterable[Check] = ()) -> list[Check]:
    """Checks to run: all when ``only`` is empty; unknown ids are ignored.

    Boss-only checks run only in the boss view. Ids must be non-empty and
    unique; checks are ordered by ``order``, then id.
    """
    pool = list(BUILTIN_CHECKS) + list(extra)
    ids = [c.id for c in pool]
    if any(not i for i in ids) or len(set(ids)) != len(ids):
        raise ValueError("check ids must be non-empty and unique")
    wanted = set(only or [])
    chosen = [c for c in pool if (not wanted or c.id in wanted) and (boss_view or not c.boss_only)]
    return sorted(chosen, key=lambda c: (c.order, c.id))


def _header(c: Check, ds: Dataset, out: CheckOutput) -> DataFrame:
    agg = out.rows.groupBy(*GS).agg(
        F.count("*").alias("n_rows"),
        F.min_by("subject", "rank").alias("leader"),
        F.min_by("value", "rank").alias("leader_value"),
    )
    scopes = ds.scopes
    if c.omit_when is not None:
        scopes = scopes.join(c.omit_when(ds).select(*GS).distinct(), GS, "left_semi")
    h = scopes.join(agg, GS, "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0).cast("bigint")))
    if out.stats is not None:
        h = h.join(out.stats, GS, "left")
    return h.select(
        *GS,
        F.lit(c.id).alias("check_id"),
        F.lit(c.name).alias("name"),
        F.lit(c.description).alias("description"),
        F.lit(c.order).cast("int").alias("check_order"),
        F.lit(c.category).alias("category"),
        c.severity().alias("severity"),
        "n_rows", "leader", "leader_value",
    )


def run_checks(ds: Dataset, opts: Options, patterns: DataFrame, checks: list[Check]) -> Findings:
    headers, rows = [], []
    for c in checks:
        try:
            out = c.run(ds, opts, patterns)
            h = _header(c, ds, out)
            r = out.rows.withColumn("check_id", F.lit(c.id))
            h.schema, r.schema  # resolve both plans now so a broken check is skipped here
        except (PySparkException, ValueError, KeyError, TypeError) as exc:
            log.warning("check %s skipped: %s", c.id, exc)
            continue
        headers.append(h)
        rows.append(r.select(
            *GS, "check_id", "rank", "subject", "player_class", "value",
            with_unit(F.col("value"), unit_for(F.col("check_id"))).alias("display"),
        ))
    spark = ds.scopes.sparkSession
    if not headers:
        return Findings(_empty(spark, HEADER_COLS), _empty(spark, ROW_COLS))
    return Findings(_union(headers), _union(rows))


def _union(dfs: list[DataFrame]) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def _empty(spark: SparkSession, cols: list[str]) -> DataFrame:
    types = {"guild_id": "bigint", "scope_id": "bigint", "check_order": "int", "n_rows": "bigint",
             "leader_value": "double", "rank": "int", "value": "double"}
    return spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'string')}" for c in cols))


def triage(headers: DataFrame, category: str | None = None) -> DataFrame:
    """Order headers critical, warn, good, info, then check order and id."""
    h = headers if category is None else headers.filter(F.col("category") == category)
    w = Window.partitionBy(*GS).orderBy(rank_of(F.col("severity"), SEVERITY_RANK), "check_order", "check_id")
    return h.withColumn("position", F.row_number().over(w))


def write(findings: Findings, path: str, fmt: str = "parquet") -> None:
    """Write headers and rows as two folders; a header without rows is an empty check."""
    findings.headers.write.mode("overwrite").format(fmt).save(f"{path}/findings")
    findings.rows.write.mode("overwrite").format(fmt).partitionBy("scope_id").save(f"{path}/finding_rows")


def sql_check(check_id: str, name: str, order: int, category: str, sql: str, k: int = 10,
              descending: bool = True, severity: str = "info") -> Check:
    """A user check written as SQL over the dataset's tables.

    The SQL names them in braces, as in ``SELECT ... FROM {deaths}``: fights, damage, healing, casts,
    deaths, damage_taken, players and reports. It returns ``guild_id, scope_id, subject, player_class,
    value``; the shared top-k ranks it. The session's own views stay as they are.
    """

    def run(ds: Dataset, opts: Options, patterns: DataFrame) -> CheckOutput:
        tables = ("fights", "damage", "healing", "casts", "deaths", "damage_taken", "players", "reports")
        df = ds.scopes.sparkSession.sql(sql, **{t: getattr(ds, t) for t in tables if f"{{{t}}}" in sql})
        order = F.col("value").desc() if descending else F.col("value").asc()
        ranked = top_k(df, [order, F.col("subject")], k)
        return CheckOutput(ranked.select(*GS, F.col("rank").cast("int"), "subject", "player_class",
                                         F.col("value").cast("double")))

    return Check(check_id, name, order, category, run, lambda: F.lit(severity))


def header_view(headers: DataFrame) -> DataFrame:
    """Headers in the overall shape: one row per guild and check."""
    return headers.select("guild_id", "check_id", "check_order", "category", "severity",
                          "n_rows", "leader", "leader_value")


__all__ = ["Findings", "run_checks", "select_checks", "triage", "write", "sql_check",
           "header_view", "CHECKS_BY_ID"]
