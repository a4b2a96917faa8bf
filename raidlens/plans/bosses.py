"""Boss discovery, menu and summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidlens.plans.dataset import Dataset

GS = ["guild_id", "scope_id"]


def _fights_with_reports(ds: Dataset) -> DataFrame:
    reps = ds.reports.select("guild_id", "report_code", "fetched_at", "scope_id", "start_time", "zone")
    return ds.fights.join(reps.hint("merge"), ["guild_id", "report_code", "fetched_at", "scope_id"], "inner")


def boss_catalog(ds: Dataset) -> DataFrame:
    """Per guild and encounter over whole-report datasets: name, pulls and majority zone.

    ``ds`` is a scope-0 dataset. The zone is the one holding most pulls of
    the encounter, ties by the smaller zone name.
    """
    f = _fights_with_reports(ds).filter(F.col("scope_id") == 0)
    base = f.groupBy("guild_id", "encounter_id").agg(
        F.min_by("name", F.struct("start_time", "report_code", "fight_id")).alias("name"),
        F.count("*").alias("pulls"),
    )
    votes = f.groupBy("guild_id", "encounter_id", "zone").agg(F.count("*").alias("n"))
    zone = votes.groupBy("guild_id", "encounter_id").agg(
        F.min_by("zone", F.struct((-F.col("n")).alias("neg"), "zone")).alias("zone")
    )
    return base.join(zone, ["guild_id", "encounter_id"]).select(
        "guild_id", "encounter_id", F.coalesce("name", F.lit("?")).alias("name"), "pulls", "zone"
    )


def boss_menu(catalog: DataFrame) -> DataFrame:
    """Bosses nested under zones: zones by name, bosses by pulls descending."""
    zw = Window.partitionBy("guild_id").orderBy("zone")
    bw = Window.partitionBy("guild_id", "zone").orderBy(F.col("pulls").desc(), "name", "encounter_id")
    return catalog.withColumn("zone_pos", F.dense_rank().over(zw).cast("int")).withColumn(
        "boss_pos", F.row_number().over(bw).cast("int")
    ).select("guild_id", "zone", "zone_pos", "encounter_id", "boss_pos", "name", "pulls")


def boss_summary(ds: Dataset) -> DataFrame:
    """Per guild and boss scope: pulls, kills, wipes, fastest kill, lowest wipe percentage."""
    f = _fights_with_reports(ds).filter(F.col("scope_id") != 0)
    out = f.groupBy(*GS).agg(
        F.min_by("name", F.struct("start_time", "report_code", "fight_pos")).alias("name"),
        F.min_by("zone", F.struct("start_time", "report_code")).alias("zone"),
        F.count("*").alias("pulls"),
        F.count_if("kill").alias("kills"),
        F.min(F.when(F.col("kill"), F.col("duration_s"))).alias("best_kill_s"),
        F.min(F.when(~F.col("kill"), F.col("fight_percentage"))).alias("best_wipe_pct"),
    )
    return out.select(
        "guild_id", F.col("scope_id").alias("encounter_id"), "name", "zone", "pulls", "kills",
        (F.col("pulls") - F.col("kills")).alias("wipes"), "best_kill_s", "best_wipe_pct",
    )
