"""Quarantine of landed lines whose payload yields nothing usable.

Every landed table is checked in one pass per table; each distinct line gets
the first problem that applies, or none. Good lines are left to the loaders
unchanged (they already skip bad payloads); the quarantine table lets
operators see what was skipped and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.functions import variant as V
from raidlens.session import fresh_dir
from raidlens.sources.landed import ROLE_BUCKETS, Landed, distinct_lines, entries_array
from raidlens.streaming.feed import FEED_DDL, as_feed

COLUMNS = ["source_table", "guild_id", "report_code", "fetched_at", "data_type", "problem"]
#: What the quarantine table keeps: the whole line and its problem.
QUARANTINE_DDL = f"{FEED_DDL}, problem string"


def _problems(lines: DataFrame, table: str, specific) -> DataFrame:
    d = distinct_lines(lines).withColumn("_v", V.parse("payload"))
    v = F.col("_v")
    problem = F.when(v.isNull(), F.lit("unparsable")).when(F.is_variant_null(v), F.lit("null"))
    if specific is not None:
        cond, name = specific(v)
        problem = problem.when(cond, F.lit(name))
    found = d.withColumn("problem", problem).filter(F.col("problem").isNotNull())
    return as_feed(table, found, "problem")


def _no_entries(v):
    return entries_array(v).isNull(), "no_entries"


def _no_fights(v):
    return V.array(v, "$.reportData.report.fights").isNull(), "no_fights"


def _no_roles(v):
    d = F.coalesce(V.field(v, "$.data"), v)
    pd = F.coalesce(V.field(d, "$.playerDetails"), d)
    none = None
    for key, _ in ROLE_BUCKETS:
        missing = V.field(pd, f"$.{key}").isNull()
        none = missing if none is None else none & missing
    return none, "no_roles"


def audit(landed: Landed) -> DataFrame:
    """Every distinct landed line with a problem, whole, and the reason."""
    parts = [
        _problems(landed.log_listing, "log_listing", None),
        _problems(landed.log_detail, "log_detail", _no_fights),
        _problems(landed.log_tables, "log_tables", _no_entries),
        _problems(landed.log_roles, "log_roles", _no_roles),
        _problems(landed.event_pages, "event_pages", None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine(landed: Landed, path: str) -> DataFrame:
    """Write the problem lines, with their reason, to their own table."""
    audit(landed).write.mode("overwrite").partitionBy("source_table").parquet(path)
    spark = landed.log_listing.sparkSession
    return spark.read.schema(QUARANTINE_DDL).parquet(path).select(*COLUMNS)


def landed_payload_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return quarantine(Landed.read(spark, folder), out_dir or fresh_dir(spark, "quarantine"))
